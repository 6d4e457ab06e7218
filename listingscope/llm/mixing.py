"""Mix sources to target weights without sorting documents.

Every source gets a share of all words by weight, but no more than
``max_epochs`` times its own words; what it cannot use goes to the others.
A document has a fixed hash.  The words of each source are summed by hash
bucket to find the bucket where the budget runs out, and only that bucket is
summed again, by finer buckets, until one document is left in it.  A filter on
the hash then takes the documents.  Thresholds are nested: a larger budget
keeps all that a smaller one took.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from listingscope.llm.shared import settled, table, word_count

#: The hash has LEVELS * BITS bits; each level refines the bucket that holds the boundary.
BITS, LEVELS = 10, 6
TARGET_SCHEMA = "source string, source_size long, target double, epochs int, rest double"


def share_out(sizes: dict[str | None, int], weights: list[float], max_epochs: int) -> dict[str | None, float]:
    """Targets by source, adding up to all words; weights repeat over the sources by code point, None last."""
    names = sorted(sizes, key=lambda s: (s is None, s or ""))
    weight = {s: weights[i % len(weights)] for i, s in enumerate(names)}
    full, total = {s: float(max_epochs * sizes[s]) for s in names}, float(sum(sizes.values()))
    targets: dict[str | None, float] = {}
    while len(targets) < len(names):
        open_ = [s for s in names if s not in targets]
        unit = (total - sum(targets.values())) / sum(weight[s] for s in open_)
        capped = [s for s in open_ if unit * weight[s] > full[s]]
        targets |= {s: full[s] for s in capped} if capped else {s: unit * weight[s] for s in open_}
    return targets


def _cut_hashes(docs: DataFrame, targets: DataFrame) -> DataFrame:
    """Per source the first hash that the unfinished epoch leaves out."""
    open_ = docs.join(F.broadcast(targets.where("rest > 0").select("source", "rest")),
                      docs["source"].eqNullSafe(targets["source"]), "inner") \
        .select(docs["source"], "size", "hash", "rest").where("size > 0")
    done = None
    for level in range(LEVELS):
        shift = BITS * (LEVELS - 1 - level)
        sums = open_.groupBy("source", "rest", F.shiftright("hash", shift).alias("bucket")) \
            .agg(F.sum("size").alias("size"), F.min("hash").alias("low"), F.max("hash").alias("high"))
        upto = F.sum("size").over(Window.partitionBy("source").orderBy("bucket"))
        edge = sums.withColumn("before", upto - F.col("size")) \
            .where("before < rest and before + size >= rest")
        edge = settled(edge)
        # one hash left, or none finer: take the document if that comes nearer to the budget
        last = (F.col("low") == F.col("high")) if level < LEVELS - 1 else F.lit(True)
        found = edge.where(last).select(
            "source", (F.col("low") + F.when(F.col("rest") - F.col("before") > F.col("size") / 2, 1).otherwise(0))
            .alias("cut"))
        done = found if done is None else done.unionByName(found)
        edge = edge.where(~last)
        if edge.isEmpty():
            break
        near = F.broadcast(edge.select(F.col("source").alias("_source"), F.col("bucket").alias("_bucket"),
                                       (F.col("rest") - F.col("before")).alias("_rest")))
        open_ = open_.join(near, F.col("source").eqNullSafe(F.col("_source"))
                           & (F.shiftright("hash", shift) == F.col("_bucket"))) \
            .select("source", "size", "hash", F.col("_rest").alias("rest"))
    return done


def _hash() -> Column:
    return F.shiftrightunsigned(F.xxhash64("doc_id"), 64 - BITS * LEVELS)


def _plan(rows: DataFrame, weights: list[float], max_epochs: int) -> DataFrame:
    """For each source (``_source``) how often all its documents are taken, and below which hash once more."""
    sizes = {r["source"]: r["n"] for r in rows.groupBy("source").agg(F.sum("size").alias("n")).collect()}
    targets = []
    for source, target in share_out(sizes, list(weights), max_epochs).items():
        epochs = min(max_epochs, int(target // sizes[source])) if sizes[source] else 0
        targets.append((source, sizes[source], target, epochs, target - epochs * sizes[source]))
    plan = rows.sparkSession.createDataFrame(targets, TARGET_SCHEMA)
    cuts = _cut_hashes(rows, plan).withColumnRenamed("source", "_source")
    return plan.join(cuts, F.col("source").eqNullSafe(F.col("_source")), "left").drop("_source") \
        .select(F.col("source").alias("_source"), F.struct(
            "source_size", "target", "epochs", F.coalesce("cut", F.lit(0)).alias("cut")).alias("_plan"))


def _copies() -> Column:
    return (F.col("_plan.epochs") + F.when(_hash() < F.col("_plan.cut"), 1).otherwise(0)).cast("int")


def _measured(docs: DataFrame, *keep: str) -> DataFrame:
    return settled(docs.select("doc_id", "source", word_count().alias("size"), _hash().alias("hash"), *keep))


def mix(docs: DataFrame, weights: list[float] = (1, 2, 3), max_epochs: int = 3, keep: list[str] = ()) -> DataFrame:
    """How often the mix takes each document, in whole documents.

    Returns doc_id, size (words), source_size, target (both of its source),
    copies and taken (words, repeats counted), then the columns in ``keep``.
    NULL texts have no words; NULL is a source of its own and comes last.  Rows
    with the same doc_id are taken or left together.  The per-source table is
    kept in memory: one small row for each source.
    """
    rows = _measured(docs, *keep)
    return rows.join(F.broadcast(_plan(rows, weights, max_epochs)), F.col("source").eqNullSafe(F.col("_source"))) \
        .select("doc_id", "size", "_plan.source_size", "_plan.target", _copies().alias("copies"),
                (F.col("size") * _copies()).cast("long").alias("taken"), *keep)


def repeat_documents(docs: DataFrame, weights: list[float] = (1, 2, 3), max_epochs: int = 3) -> DataFrame:
    """The mix itself: every document as often as it is taken, all columns unchanged and no text moved."""
    plan = _plan(_measured(docs), weights, max_epochs)
    return docs.join(F.broadcast(plan), docs["source"].eqNullSafe(plan["_source"])) \
        .select(*[docs[c] for c in docs.columns], F.explode(F.array_repeat(F.lit(0), _copies())).alias("_copy")).drop("_copy")


def mixed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents mixed with the weights 1, 2, 3 repeating over the sources, three epochs at most."""
    return mix(table(spark, data_dir, "documents"))
