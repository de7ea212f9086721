"""Corrections by late events against a fill-down of all events at once."""

import random
from datetime import datetime, timedelta

from schedkit.plans import fill_store

EVENTS = "event_id long, ts timestamp, observed double"


def filled(events):
    """The last value observed at or before each event, events in order."""
    best, out = None, []
    order = sorted(events, key=lambda e: (e[1] is not None, e[1] or datetime.min, e[0]))
    for i, (event_id, ts, _) in enumerate(order):
        tied = [v for e, t, v in order if (e, t) == (event_id, ts) and v is not None]
        best = max(tied) if tied else best
        out.append((event_id, ts, best))
    return out


def stored(spark, root, update):
    return sorted(((r.event_id, r.ts, r.last_value) for r in fill_store.read(spark, root, update).collect()), key=repr)


def test_store_equals_a_full_run_after_every_update(spark):
    rng = random.Random(2)
    start = datetime(2020, 1, 1)
    events = [(rng.randrange(10_000), start + timedelta(seconds=rng.randrange(3_000)), rng.choice([None] * 30 + [1.0, 2.0, 3.0]))
              for _ in range(700)] + [(5, None, 7.0), (6, None, None)]
    events += events[:3]
    waves = [events[:500], [(1, start - timedelta(days=1), 9.0)], [], events[500:]]
    root = fill_store.create(spark, spark.createDataFrame(waves[0], EVENTS), 12)
    known = list(waves[0])
    for update, late in enumerate(waves[1:], start=1):
        before = stored(spark, root, update - 1)
        report = fill_store.add_late(spark, root, update, spark.createDataFrame(late, EVENTS)).collect()
        known += late
        after = stored(spark, root, update)
        assert after == sorted(filled(known), key=repr)
        assert sum(r.change == "new" for r in report) == len(late)
        # What the report says turns the rows before into the rows after.
        for r in report:
            if r.change == "changed":
                before.remove((r.event_id, r.ts, r.old_value))
            before.append((r.event_id, r.ts, r.new_value))
        assert sorted(before, key=repr) == after


def test_untouched_stretches_keep_their_files(spark):
    start = datetime(2020, 1, 1)
    events = [(i, start + timedelta(seconds=i), float(i) if i % 10 == 0 else None) for i in range(1000)]
    root = fill_store.create(spark, spark.createDataFrame(events, EVENTS), 20)
    fill_store.add_late(spark, root, 1, spark.createDataFrame([(5000, start + timedelta(seconds=503), 1.0)], EVENTS))
    versions = [r.version for r in fill_store._manifest(spark, root, 1).collect()]
    assert len(versions) > 15 and 1 <= versions.count(1) <= 2


def test_empty_store(spark):
    root = fill_store.create(spark, spark.createDataFrame([], EVENTS), 4)
    report = fill_store.add_late(spark, root, 1, spark.createDataFrame([(1, datetime(2020, 1, 1), 2.0)], EVENTS))
    assert [tuple(r)[2:] for r in report.collect()] == [("new", None, 2.0)]
    assert stored(spark, root, 1) == [(1, datetime(2020, 1, 1), 2.0)]
