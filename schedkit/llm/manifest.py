"""A Merkle manifest of a dataset: every row gets a proof that leads from its digest to one root.

Each group of rows has a tree of its own, and the roots of these trees, in order, are the leaves of the last
tree.  The leaves of a tree are cut into aligned blocks.  A block is hashed up to its root in one task; after
that, blocks only swap digests (a butterfly exchange): in every round, the blocks at the same place of
neighbouring subtrees meet in groups as small as the tree's fanout, and each of them hashes their common
ancestor itself.  When a tree's blocks all hold its root, each has gathered the upper part of its proofs on the
way, so nothing is passed down again and no task sees more than a block.

Digests are lower-case hexadecimal SHA-256; a node is the digest of its children's digests as text, one after
the other.  A proof is an array with an entry for every level: the digests to the left and to the right of
one's own (``left``, ``right``), concatenated, each empty if there are none.
"""

from __future__ import annotations

import hashlib

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from schedkit.operators.numbering import with_row_number
from schedkit.session import materialize

_PROOF = "array<struct<left:string,right:string>>"
_STEP = pa.struct([("left", pa.string()), ("right", pa.string())])


def row_digest(*columns: str | Column) -> Column:
    """Digest of a row: each value as its length in bytes of UTF-8, a colon and the value, ``-`` for NULL."""
    texts = [(F.col(c) if isinstance(c, str) else c).cast("string") for c in columns]
    return F.sha2(F.concat(*[F.coalesce(F.concat(F.octet_length(t), F.lit(":"), t), F.lit("-")) for t in texts]), 256)


def folded_root(leaf: Column, proof: Column) -> Column:
    """The root that ``leaf`` leads to by ``proof``; it equals the tree's root only if the leaf is the one proved."""
    return F.aggregate(proof, leaf, lambda own, step: F.sha2(F.concat(step["left"], own, step["right"]), 256))


def proof_digest(proof: Column) -> Column:
    """One digest over all digests of a proof, from the leaf up and from left to right."""
    return F.sha2(F.array_join(F.transform(proof, lambda step: F.concat(step["left"], step["right"])), ""), 256)


def _levels(count: int, fanout: int) -> int:
    """How often ``count`` nodes are hashed together until one is left."""
    levels = 0
    while count > 1:
        count, levels = -(-count // fanout), levels + 1
    return levels


def _parents(nodes: list[str], fanout: int) -> list[str]:
    return [hashlib.sha256("".join(nodes[at:at + fanout]).encode()).hexdigest() for at in range(0, len(nodes), fanout)]


def _block_levels(rows: int, leaves: int, block_rows: int, fanout: int) -> int:
    """Levels inside a block: those of a full block, unless the whole tree is in one."""
    return _levels(rows if leaves <= block_rows else block_rows, fanout)


def _root_of_block(block_rows: int, fanout: int):
    def root(table: pa.Table) -> pa.Table:
        table = table.sort_by("place")
        nodes, first = table.column("leaf").to_pylist(), table.slice(0, 1)
        for _ in range(_block_levels(len(nodes), first["leaves"][0].as_py(), block_rows, fanout)):
            nodes = _parents(nodes, fanout)
        return first.select(["tree", "block", "leaves"]).append_column("digest", pa.array(nodes))
    return root


def _proofs_of_block(block_rows: int, fanout: int):
    def prove(table: pa.Table, upper: pa.Table) -> pa.Table:
        """The rows of a block with their whole proofs; ``upper`` holds what lies above the block."""
        table = table.sort_by("place")
        nodes = table.column("leaf").to_pylist()
        at = np.arange(len(nodes))
        left, right, steps = [], [], []
        for _ in range(_block_levels(len(nodes), table["leaves"][0].as_py(), block_rows, fanout)):
            # One entry a node; leaves below the same node share it.
            steps.append(len(left) + at)
            for i in range(len(nodes)):
                start = i - i % fanout
                left.append("".join(nodes[start:i]))
                right.append("".join(nodes[i + 1:start + fanout]))
            nodes, at = _parents(nodes, fanout), at // fanout
        above = upper["proof"][0].as_py()
        for step in above:
            steps.append(np.full(table.num_rows, len(left)))
            left.append(step["left"])
            right.append(step["right"])
        entries = pa.StructArray.from_arrays([pa.array(left, pa.string()), pa.array(right, pa.string())], fields=list(_STEP))
        places = np.stack(steps, axis=1).ravel() if steps else np.empty(0, np.int64)
        offsets = np.arange(table.num_rows + 1, dtype=np.int32) * len(steps)
        proofs = pa.ListArray.from_arrays(pa.array(offsets), entries.take(pa.array(places)))
        repeated = [pa.array([upper[name][0].as_py()] * table.num_rows, pa.string()) for name in ("subroot", "root")]
        return pa.table([table.column("row"), table.column("leaf"), *repeated, proofs],
                        names=["row", "leaf", "subroot", "root", "proof"])
    return prove


def exchange(nodes: DataFrame, fanout: int) -> DataFrame:
    """``nodes`` (tree, block, blocks, digest, proof) after all rounds: each holds its tree's root as
    ``digest``, and its whole way up as ``proof``.

    ``block`` counts from 0 up to ``blocks`` of its tree.  In a round, subtrees of ``width`` blocks meet, ``fanout`` at a
    time: block ``low`` of one subtree with block ``low`` of its neighbours.  The last subtree of a tree may have
    fewer blocks; these then speak for the missing ones too, each for as many as the others.
    """
    most = nodes.agg(F.max("blocks")).first()[0] or 0
    width = 1
    while width < most:
        at, low = F.expr(f"block div {width}"), F.col("block") % width
        there = F.least(F.lit(width), F.col("blocks") - at * width)
        told = F.when(F.col("blocks") > width, F.sequence(low, F.lit(width - 1).cast("long"), there)).otherwise(F.array(low))
        sent = nodes.withColumns({"node": at, "low": low}).withColumn("to", F.explode(told))
        family = Window.partitionBy("tree", F.expr(f"node div {fanout}"), "to")
        met = sent.withColumn("all", F.sort_array(F.collect_list(F.struct("node", "digest")).over(family))).filter("to = low")

        def digests(side: Column) -> Column:
            return F.array_join(F.transform(side, lambda x: x["digest"]), "")

        step = F.struct(digests(F.filter("all", lambda x: x["node"] < F.col("node"))).alias("left"),
                        digests(F.filter("all", lambda x: x["node"] > F.col("node"))).alias("right"))
        going = F.col("blocks") > width
        nodes = materialize(met.select(
            "tree", "block", "blocks",
            F.when(going, F.sha2(digests(F.col("all")), 256)).otherwise(F.col("digest")).alias("digest"),
            F.when(going, F.concat("proof", F.array(step))).otherwise(F.col("proof")).alias("proof")), "swapped-roots")
        width *= fanout
    return nodes


def merkle_manifest(rows: DataFrame, group: str, order: str, fanout: int = 2, block_levels: int = 10) -> DataFrame:
    """``rows`` with subroot, root and proof of each.

    ``rows`` has ``group``, ``order`` and ``leaf`` (a row's digest) and any other columns.  The rows of a group
    ascend by ``order``, NULL first, equal ones by digest; the groups ascend bytewise as text, NULL first.  Of runs of
    ``fanout`` nodes the last of a level may be shorter, even a single node, and is hashed like the others.  Rows
    that are repeated are separate leaves.  A task holds ``fanout ** block_levels`` leaves.  No rows give no rows.
    """
    block_rows = fanout ** block_levels
    kept = [c for c in rows.columns if c.lower() not in ("leaf", "subroot", "root", "proof")]
    staged = rows.select(F.struct(*[F.col(f"`{c}`") for c in kept]).alias("row"), F.col(f"`{group}`").cast("string").alias("name"),
                         F.col(f"`{order}`").alias("key"), "leaf")
    numbered = with_row_number(staged, ["key", "leaf"], "place", ["name"])
    # A row a group, in order.
    trees = materialize(with_row_number(
        numbered.groupBy("name").agg(F.max("place").alias("leaves")), ["name"], "tree"), "trees")
    leaves = (numbered.join(trees.withColumnRenamed("name", "of"), F.col("name").eqNullSafe(F.col("of")))
              .select("tree", F.expr(f"(place - 1) div {block_rows}").alias("block"), "place", "leaves", "leaf", "row"))
    nothing = F.array().cast(_PROOF).alias("proof")
    roots = materialize(
        leaves.select("tree", "block", "place", "leaves", "leaf").groupBy("tree", "block")
        .applyInArrow(_root_of_block(block_rows, fanout), "tree long, block long, leaves long, digest string")
        .select("tree", "block", F.ceil(F.col("leaves") / block_rows).alias("blocks"), "digest", nothing), "block-roots")
    blocks = exchange(roots, fanout)

    # The groups' roots go through the same exchange; each is a block of the last tree.
    of_trees = materialize(blocks.filter("block = 0").select(
        F.lit(0).cast("long").alias("tree"), (F.col("tree") - 1).alias("block"), F.col("digest"), nothing), "subroots")
    tops = exchange(of_trees.withColumn("blocks", F.lit(of_trees.count())), fanout).select(
        (F.col("block") + 1).alias("tree"), F.col("digest").alias("root"), F.col("proof").alias("last"))
    upper = blocks.join(tops, "tree").select("tree", "block", F.col("digest").alias("subroot"), "root",
                                             F.concat("proof", "last").alias("proof"))
    shape = leaves.select("row", "leaf", F.lit("").alias("subroot"), F.lit("").alias("root"), nothing).schema
    proved = (leaves.groupBy("tree", "block").cogroup(upper.groupBy("tree", "block"))
              .applyInArrow(_proofs_of_block(block_rows, fanout), shape))
    return proved.select("row.*", "leaf", "subroot", "root", "proof")
