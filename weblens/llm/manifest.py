"""A Merkle manifest: digests that prove each row's part in a dataset.

Rows of a language, in the order of their ids, are the leaves of a binary tree;
the trees' roots, in the order of languages, are the leaves of one more. Each
node is labelled with the interval [lo, hi) of leaf ranks that it covers. A
node's ancestors are the nodes whose intervals contain its own, and its sibling
is what is left of its parent's interval.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce
from hashlib import sha256
from operator import or_

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from weblens.llm.numbering import number_rows
from weblens.sources.tables import fresh_folder

#: What a leaf's digest covers, in this order.
FIELDS = ("doc_id", "source", "lang", "n_chars", "text")
#: A column of this name and a field's holds what a received copy has in that field.
RECEIVED = "received_"
#: Levels of a tree that one task builds: blocks of 2 ** BLOCK_LEVELS leaves.
BLOCK_LEVELS = 8
#: The tree over the roots of all languages.
TOP = -1

_NODE = pa.schema([("tree", pa.int64()), ("leaves", pa.int64()), ("level", pa.int32()), ("lo", pa.int64()), ("hi", pa.int64()), ("digest", pa.string())])
_NODES = "tree long, leaves long, level int, lo long, hi long, digest string"
_ROOT = "lo = 0 AND hi = leaves"


def leaf_digest(fields: list[Column]) -> Column:
    """SHA-256 over all ``fields``: '-' for a null, else the value's UTF-8 length, ':' and the value."""
    texts = [f.cast("string") for f in fields]
    parts = [F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts]
    return F.sha2(F.concat(*parts), 256)


def _digest(*parts: str) -> str:
    return sha256("".join(parts).encode()).hexdigest()


def _height(size: int) -> int:
    """Levels above the leaves of a tree of ``size`` leaves."""
    return (size - 1).bit_length()


def _climb(digests: list[str], levels: int) -> list[list[str]]:
    """``digests`` and the ``levels`` above them; the last node of a level may have one child only."""
    every = [digests]
    for _ in range(levels):
        below = every[-1]
        every.append([_digest(*below[i : i + 2]) for i in range(0, len(below), 2)])
    return every


def _block_grower(base: int, least: int, levels: int) -> Callable[[pa.Table], pa.Table]:
    """What builds up to ``levels`` levels over a block of nodes of level ``base``; see ``grow``."""

    def nodes_above(nodes: pa.Table) -> pa.Table:
        nodes = nodes.sort_by("lo")
        tree, size, first = (nodes[c][0].as_py() for c in ("tree", "leaves", "lo"))
        height, rows = _height(size), []
        for level, digests in enumerate(_climb(nodes["digest"].to_pylist(), min(levels, height - base)), base):
            if (level > base or base == 0) and (level >= least or level == height):
                rows += [
                    {"tree": tree, "leaves": size, "level": level, "lo": lo, "hi": min(lo + (1 << level), size), "digest": digest}
                    for lo, digest in zip(range(first, size, 1 << level), digests)]
        return pa.Table.from_pylist(rows, _NODE)

    return nodes_above


def grow(leaves: DataFrame, folder: str, least: int, levels: int = BLOCK_LEVELS) -> DataFrame:
    """The nodes of all trees over ``leaves`` (tree, leaves, lo, digest) from level ``least`` on, and all roots.

    Each pass hands ``levels`` levels of a tree to tasks by blocks of successive
    nodes, and the next one goes on from the blocks' tops.
    """
    spark, base, paths = leaves.sparkSession, 0, []
    while True:
        paths.append(f"{folder}/{base}")
        blocks = leaves.select("tree", "leaves", "lo", "digest").groupBy("tree", F.shiftright("lo", base + levels).alias("block"))
        blocks.applyInArrow(_block_grower(base, least, levels), _NODES).write.parquet(paths[-1])
        base += levels
        leaves = spark.read.schema(_NODES).parquet(paths[-1]).where((F.col("level") == base) & ~F.expr(_ROOT))
        if leaves.isEmpty():
            return spark.read.schema(_NODES).parquet(*paths)


def _levels(first: Column, last: Column) -> Column:
    return F.when(first < last, F.sequence(first, last - 1)).otherwise(F.array().cast("array<int>"))


def block_paths(trees: DataFrame, nodes: DataFrame, levels: int) -> DataFrame:
    """For each block of 2 ** ``levels`` leaves, the siblings on its way to the root of all.

    Level by level, each block meets the children of the one node of the next
    level whose interval contains it. What the child that contains the block
    leaves of that interval is the sibling; a lone child leaves nothing.
    """
    block = F.explode(F.sequence(F.lit(0).cast("long"), F.shiftright(F.col("leaves") - 1, levels))).alias("block")
    blocks = trees.select("tree", "place", "height", "top_height", "subroot", "root", block)

    def step(number: Column, tree: Column, level: Column, leaf: Column) -> Column:
        return F.struct(number.alias("step"), tree.cast("long").alias("of"), level.alias("level"), leaf.alias("leaf"))

    own = F.transform(_levels(F.lit(levels), F.col("height")), lambda level: step(level, F.col("tree"), level, F.shiftleft("block", levels)))
    top = F.transform(_levels(F.lit(0), F.col("top_height")), lambda level: step(F.col("height") + level, F.lit(TOP), level, F.col("place")))
    steps = blocks.select("tree", "block", F.inline(F.concat(own, top))).withColumn("parent", F.expr("shiftright(leaf, level + 1)"))
    children = nodes.select(F.col("tree").alias("of"), "level", F.expr("shiftright(lo, level + 1)").alias("parent"), "lo", "hi", "digest")
    siblings = steps.join(children, ["of", "level", "parent"]).where("leaf < lo OR leaf >= hi")
    paths = siblings.groupBy("tree", "block").agg(F.collect_list(F.struct("step", F.expr("lo < leaf").alias("left"), "digest")).alias("path"))
    return blocks.join(paths, ["tree", "block"], "left").select(
        "tree", "block", "height", (F.col("height") + F.col("top_height")).alias("steps"), "subroot", "root", "path")


def _siblings(i: int, inner: list[list[str]], outer: list) -> list:
    """Per level, whether the sibling of leaf ``i`` is on its left, and its digest; None where it has none."""
    own = []
    for level, nodes in enumerate(inner):
        other = (i >> level) ^ 1
        own.append((other < i >> level, nodes[other]) if other < len(nodes) else None)
    return own + outer


def _fold(digest: str, siblings: list) -> str:
    """The root above a leaf's ``digest``."""
    for sibling in siblings:
        if sibling is None:
            digest = _digest(digest)
        else:
            left, other = sibling
            digest = _digest(other, digest) if left else _digest(digest, other)
    return digest


def _prove_block(leaves: pa.Table, block: pa.Table, levels: int) -> pa.Table:
    """Proofs of a block's leaves, given its row of ``block_paths``."""
    leaves, block = leaves.sort_by("rank"), block.to_pylist()[0]
    digests = leaves["leaf"].to_pylist()
    inner = _climb(digests, min(levels, block["height"]))[:-1]
    above = {p["step"]: (p["left"], p["digest"]) for p in block["path"] or ()}
    outer = [above.get(step) for step in range(len(inner), block["steps"])]
    ways = [_siblings(i, inner, outer) for i in range(len(digests))]
    folded = [_fold(claim or digest, way) for claim, digest, way in zip(leaves["claimed"].to_pylist(), digests, ways)]
    n, root = len(digests), block["root"]
    return pa.table({
        "doc_id": leaves["doc_id"], "leaf": digests, "subroot": [block["subroot"]] * n, "root": [root] * n,
        "proof_sha256": [_digest(*(s[1] for s in way if s)) for way in ways], "folded_root": folded, "verified": [f == root for f in folded]})


def prove_rows(docs: DataFrame, levels: int = BLOCK_LEVELS) -> DataFrame:
    """Each row's digest, its proof, and whether the copy that was received of it is the row.

    ``docs`` has the columns FIELDS, and for any of them may have a column
    ``received_<field>`` with the value in the received copy; the others were
    received as they are. Columns: doc_id, leaf, subroot (of the row's
    language), root (of all rows), proof_sha256 (over the siblings' digests, from
    the leaf to the root), folded_root (from the received copy and the siblings),
    verified (it is the root).

    A null is a value of its own, unlike an empty text; rows without a language
    form a tree of their own, the first. Repeated ids are ordered by their
    digests, and rows that are equal throughout are separate leaves. An empty
    table has no proofs. Other columns are ignored.
    """
    spark = docs.sparkSession
    folder = fresh_folder(spark, "manifest")
    received = {f: F.col(RECEIVED + f) for f in FIELDS if RECEIVED + f in docs.columns}
    altered = reduce(or_, (~copy.eqNullSafe(F.col(f)) for f, copy in received.items()), F.lit(False))
    claimed = F.when(altered, leaf_digest([received.get(f, F.col(f)) for f in FIELDS])).alias("claimed")
    docs.select("doc_id", "lang", leaf_digest([F.col(f) for f in FIELDS]).alias("leaf"), claimed).write.parquet(f"{folder}/digests")
    leaves = number_rows(spark.read.parquet(f"{folder}/digests"), f"{folder}/leaves", "lang", ["doc_id", "leaf"]).select(
        F.col("group_start").alias("tree"), F.col("group_rows").alias("leaves"), "rank", "doc_id", "leaf", "claimed")

    nodes = grow(leaves.select("tree", "leaves", F.col("rank").alias("lo"), F.col("leaf").alias("digest")), f"{folder}/nodes", levels, levels)
    subroots = nodes.where(_ROOT).select(F.lit(TOP).cast("long").alias("top"), "tree", "leaves", F.col("level").alias("height"), F.col("digest").alias("subroot"))
    trees = number_rows(subroots, f"{folder}/trees", "top", ["tree"]).withColumnRenamed("rank", "place")
    top = grow(trees.select(F.col("top").alias("tree"), F.col("group_rows").alias("leaves"), F.col("place").alias("lo"), F.col("subroot").alias("digest")), f"{folder}/top", 0, levels)
    root = top.where(_ROOT).first()
    trees = trees.select("*", F.lit(root.level if root else 0).alias("top_height"), F.lit(root.digest if root else "").alias("root"))
    paths = block_paths(trees, nodes.union(top), levels)

    def prove(leaves: pa.Table, block: pa.Table) -> pa.Table:
        return _prove_block(leaves, block, levels)

    kind = docs.schema["doc_id"].dataType.simpleString()
    strings = "leaf string, subroot string, root string, proof_sha256 string, folded_root string"
    return leaves.groupBy("tree", F.shiftright("rank", levels).alias("block")).cogroup(paths.groupBy("tree", "block")).applyInArrow(
        prove, f"doc_id {kind}, {strings}, verified boolean")
