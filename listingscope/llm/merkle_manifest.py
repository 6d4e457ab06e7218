"""A Merkle manifest: digests that prove which documents a dataset holds.

Every document is a leaf.  The leaves of a source, in order of doc_id, form a
tree in which up to sixteen neighbours have one parent, and the trees' roots form
one more tree.  A leaf's proof is the digests beside its path to the root.

The trees are worked through in the order of their node labels (level, number), as
time-forward processing does.  A priority queue ordered by the receiver's label
carries digests to parents; a second sweep in reverse order carries the upper
parts of the proofs back to the leaves.  The queue of one task spans a block of
256 neighbours.  What leaves a block is addressed to a node of the next round's
blocks, and Spark's shuffle brings it there in order, so neither a large source nor a
large dataset has to fit anywhere.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from hashlib import sha256
from heapq import heappop, heappush

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from listingscope.llm.shared import ascii_lower, settled, table

FANOUT, BLOCK_LEVELS = 16, 2
LEAF_COLUMNS = ("doc_id", "source", "lang", "n_chars", "text")
PATH_SCHEMA = "tree string, block long, steps array<string>, subroot string, root string"
PROOF_SCHEMA = "doc_id long, leaf string, subroot string, root string, proof_sha256 string, folded_root string"

Steps = list[str]  #: the siblings before and after the path's node, level by level upwards


def digest(text: str) -> str:
    return sha256(text.encode()).hexdigest()


def forward(digests: list[str], levels: int) -> tuple[str, dict[tuple[int, int], list[str]]]:
    """The digest at the top of a block, and the children that each node received."""
    queue = [(1, i // FANOUT, i, d) for i, d in enumerate(digests)] if levels else []
    top, received = digests[0], {}
    while queue:
        label = queue[0][:2]
        run = received[label] = []
        while queue and queue[0][:2] == label:
            run.append(heappop(queue)[3])
        top, (level, node) = digest("".join(run)), label
        if level < levels:
            heappush(queue, (level + 1, node // FANOUT, node, top))
    return top, received


def backward(received: dict[tuple[int, int], list[str]], levels: int, above: Steps) -> list[Steps]:
    """The steps from each member of a block to the root, given those from the block's top."""
    if not levels:
        return [above]
    queue, found = [(-levels, 0, above)], {}
    while queue:
        level, node, steps = heappop(queue)
        run = received[-level, node]
        for at in range(len(run)):
            path = ["".join(run[:at]), "".join(run[at + 1:]), *steps]
            if level == -1:
                found[node * FANOUT + at] = path
            else:
                heappush(queue, (level + 1, node * FANOUT + at, path))
    return [found[i] for i in range(len(found))]


def fold(leaf: str, steps: Steps) -> str:
    """The root that a leaf and its proof lead to."""
    for before, after in zip(steps[::2], steps[1::2]):
        leaf = digest(before + leaf + after)
    return leaf


def in_order(nodes: DataFrame, *order: str) -> DataFrame:
    """Number the nodes of each tree from 0 (``place``) and add their count (``nodes``), however large one tree is.

    Ranges of the order are numbered on their own; each starts where the ranges before it end.
    """
    dealt = settled(nodes.repartitionByRange("tree", *order).withColumn("_range", F.spark_partition_id()))
    ranges, tree = Window.partitionBy("tree").orderBy("_range"), Window.partitionBy("tree")
    starts = dealt.groupBy("tree", "_range").agg(F.count(F.lit(1)).alias("_n")) \
        .select("tree", "_range", (F.sum("_n").over(ranges) - F.col("_n")).alias("_start"), F.sum("_n").over(tree).alias("nodes"))
    own = F.row_number().over(Window.partitionBy("tree", "_range").orderBy(*order)) - 1
    return dealt.withColumn("_own", own).join(starts, ["tree", "_range"]) \
        .withColumn("place", F.col("_start") + F.col("_own")).drop("_range", "_own", "_start")


def _blocks(nodes: DataFrame, *members: str) -> DataFrame:
    """One row for every block of neighbours, with an array for each column in ``members``."""
    row = F.struct("place", *members)
    blocks = nodes.groupBy("tree", F.floor(F.col("place") / FANOUT ** BLOCK_LEVELS).alias("block"), "levels") \
        .agg(F.array_sort(F.collect_list(row)).alias("_rows"))
    return settled(blocks.select("tree", "block", "levels", *[F.col(f"_rows.{m}").alias(m) for m in members]))


def _tops(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for b in batches:
        here = b["levels"].clip(upper=BLOCK_LEVELS)
        yield pd.DataFrame({"tree": b["tree"], "place": b["block"], "levels": b["levels"] - here,
                            "digest": [forward(list(d), n)[0] for d, n in zip(b["digest"], here)]})


def _climb(nodes: DataFrame, *carried: str) -> tuple[list[DataFrame], DataFrame]:
    """The blocks of every round up to the roots, and the root of each tree."""
    # the hexadecimal digits of the last place are the levels of a tree with sixteen children a node
    nodes = nodes.withColumn("levels", F.when(F.col("nodes") > 1, F.length(F.hex(F.col("nodes") - 1))).otherwise(0))
    rounds = [_blocks(nodes, "digest", *carried)]
    while True:
        tops = rounds[-1].select("tree", "block", "levels", "digest") \
            .mapInPandas(_tops, "tree string, place long, levels int, digest string")
        if rounds[-1].where(F.col("levels") > BLOCK_LEVELS).isEmpty():
            return rounds, tops.select("tree", F.col("digest").alias("subroot"))
        rounds.append(_blocks(tops, "digest"))


def _spread(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for b in batches:
        out = []
        for row in b.itertuples(index=False):
            levels, size = min(row.levels, BLOCK_LEVELS), FANOUT ** BLOCK_LEVELS
            paths = backward(forward(list(row.digest), levels)[1], levels, list(row.steps))
            out += [(row.tree, row.block * size + i, path, row.subroot, row.root) for i, path in enumerate(paths)]
        yield pd.DataFrame(out, columns=["tree", "block", "steps", "subroot", "root"])


def _prove(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for b in batches:
        out = []
        for row in b.itertuples(index=False):
            levels = min(row.levels, BLOCK_LEVELS)
            paths = backward(forward(list(row.digest), levels)[1], levels, list(row.steps))
            for doc_id, leaf, shown, path in zip(row.doc_id, row.digest, row.shown, paths):
                out.append((doc_id, leaf, row.subroot, row.root, digest("".join(path)), fold(shown, path)))
        yield pd.DataFrame(out, columns=["doc_id", "leaf", "subroot", "root", "proof_sha256", "folded_root"])


def _descend(rounds: list[DataFrame], roots: DataFrame, leaves: Callable, schema: str) -> DataFrame:
    """Carry the steps above each tree's root down through the rounds and apply ``leaves`` to the lowest blocks."""
    above = roots.withColumn("block", F.lit(0).cast("long"))
    for blocks in reversed(rounds[1:]):
        above = blocks.join(above, ["tree", "block"]).mapInPandas(_spread, PATH_SCHEMA)
    return rounds[0].join(above, ["tree", "block"]).mapInPandas(leaves, schema)


def leaf_digest(text: Column) -> Column:
    """The digest of a document's columns, each with its length in front, with ``text`` as its text."""
    values = {c: F.col(c).cast("string") for c in LEAF_COLUMNS} | {"text": text}
    return F.sha2(F.concat(*[F.coalesce(F.concat(F.octet_length(v), F.lit(":"), v), F.lit("-")) for v in values.values()]), 256)


def manifest(docs: DataFrame, shown_text: Column | None = None) -> DataFrame:
    """Digest, roots and proof of every document.

    Returns doc_id, leaf, subroot (of its source), root, proof_sha256 (a digest of
    the whole proof) and folded_root: the root that the proof leads to from
    ``shown_text``, the text that someone holds (default: the document's own).  It
    equals ``root`` only if that text is the document's.

    NULL columns count as missing values, a NULL source comes first.  Repeated
    rows are leaves of their own; columns besides the five of a document are not
    covered; an empty table gives no rows.
    """
    text = F.col("text")
    shown = text if shown_text is None else shown_text
    leaves = settled(docs.select(
        # the prefix keeps the order of the sources and puts NULL in front
        F.coalesce(F.concat(F.lit("."), "source"), F.lit("")).alias("tree"), F.col("doc_id").cast("long").alias("doc_id"),
        leaf_digest(text).alias("digest"), F.when(~shown.eqNullSafe(text), leaf_digest(shown)).alias("shown")))
    leaves = leaves.withColumn("shown", F.coalesce("shown", "digest"))
    rounds, subroots = _climb(in_order(leaves, "doc_id", "digest"), "doc_id", "shown")

    sources = settled(in_order(subroots.withColumnsRenamed({"tree": "source", "subroot": "digest"})
                               .withColumn("tree", F.lit("")), "source"))
    upper, root = _climb(sources)
    start = root.select("tree", F.array().cast("array<string>").alias("steps"), "subroot", F.col("subroot").alias("root"))
    paths = _descend(upper, start, _spread, PATH_SCHEMA).select(F.col("block").alias("place"), "steps", "root")
    roots = sources.join(paths, "place").select(F.col("source").alias("tree"), "steps", F.col("digest").alias("subroot"), "root")
    return _descend(rounds, settled(roots), _prove, PROOF_SCHEMA)


def checked_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The manifest of all documents, checked against a copy in which a fifth of the texts lost their capitals."""
    altered = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0
    shown = F.when(altered, ascii_lower(F.col("text"))).otherwise(F.col("text"))
    found = manifest(table(spark, data_dir, "documents"), shown)
    return found.withColumn("verified", F.col("folded_root") == F.col("root"))
