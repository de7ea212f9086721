"""Options of the hierarchy: blank codes and the carry reset, on lines built here."""

from schedkit.plans import schedule as ps

LINES = [
    # chapter_href, table_ord, row_ord, reference_number, goods
    ("c1", 1, 1, "0101", "LIVE HORSES:"),
    ("c1", 1, 2, "0101.21.10", "--- Mares"),
    ("c1", 1, 3, "", "Note: see the chapter notes"),
    ("c1", 1, 4, "0101.21.20", "--- Other"),
    ("c1", 1, 5, None, None),
]


def _frames(spark):
    lines = spark.createDataFrame(
        [(7, *row) for row in LINES],
        "edition_id long, chapter_href string, table_ord int, row_ord int, "
        "reference_number string, goods string")
    order = spark.createDataFrame([(7, "c1", 1)], "edition_id long, chapter_href string, "
                                                  "chapter_ord int")
    return lines, order


def _names(df):
    return {r["row_ord"]: r["heading_name"] for r in df.collect()}


def test_blank_code_is_a_heading_by_default(spark):
    lines, order = _frames(spark)
    names = _names(ps.hierarchy_names(lines, order))
    assert names == {1: "Live horses", 2: "Live horses", 3: "Note: see the chapter notes",
                     4: "Note: see the chapter notes", 5: "Note: see the chapter notes"}


def test_blank_code_as_missing(spark):
    lines, order = _frames(spark)
    out = ps.hierarchy_names(lines, order, blank_code="null")
    assert set(_names(out).values()) == {"Live horses"}
    codes = {r["row_ord"]: r["code8"] for r in out.collect()}
    assert codes[3] is None and codes[5] is None


def test_reset_keeps_names_within_parent(spark):
    lines, order = _frames(spark)
    out = {r["row_ord"]: r["heading_name"]
           for r in ps.hierarchy_names_reset(lines, order).collect()}
    # The note line opens its own group (code 00000000) and does not reach row 4.
    assert out[2] == "Live horses" and out[4] == "Live horses"
    assert out[3] == "Note: see the chapter notes" and out[5] is None
