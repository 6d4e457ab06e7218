"""Shards of equal row counts that keep linked documents together.

Documents with equal texts are linked.  Balanced label propagation: each
group's documents start where a hash puts them, and in every round move to the
open shard where most of their group already is, as far as that shard's quota
allows.  A shard that had to turn documents away is closed, so what is left
of a group larger than a shard gathers in the next one, and of two equal parts
the one in a closed shard moves to the other.  A group split over closed shards
meets in an open one with room for all of it.  Unlinked documents
then fill every shard up to its quota.

Copies move in packets (a hash of doc_id within the group), counted before the
first shuffle, so one text held by a third of all documents is a few hundred
rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from listingscope.llm.shared import numbered, settled, table, text_of

PACKETS = 240
#: Moves to a shard are admitted by hash slice until its quota is reached.
SLICES = 256


def _packets(rows: DataFrame, shards: int) -> DataFrame:
    """Packets of documents whose text repeats, with their first shard."""
    packets = rows.groupBy("digest", "packet").agg(F.count(F.lit(1)).alias("n"))
    linked = packets.groupBy("digest").agg(F.sum("n").alias("total")).where("total > 1").select("digest")
    return packets.join(linked, "digest") \
        .withColumn("shard", F.pmod(F.xxhash64("digest", "packet"), F.lit(shards)).cast("int"))


def _admitted(moves: DataFrame, free: dict[int, int], closed: set[int]) -> list[int]:
    """For each shard the first slice it turns away; closes the shards that turn any away."""
    cut = [SLICES] * len(free)
    used = dict.fromkeys(free, 0)
    for r in sorted(moves.groupBy("target", "slice").agg(F.sum("n").alias("n")).collect(), key=lambda r: r["slice"]):
        shard = r["target"]
        used[shard] += r["n"]
        if used[shard] > free[shard] and cut[shard] == SLICES:
            cut[shard] = r["slice"]
            closed.add(shard)
    return cut


def propagate(packets: DataFrame, quota: list[int]) -> DataFrame:
    """Move packets towards their group's largest part until nothing moves."""
    packets, closed = settled(packets), set()
    while True:
        load = {r["shard"]: r["n"] for r in packets.groupBy("shard").agg(F.sum("n").alias("n")).collect()}
        free = {s: q - load.get(s, 0) for s, q in enumerate(quota)}
        closed |= {s for s, room in free.items() if room <= 0}
        open_ = [s for s in free if s not in closed]
        if not load or not open_:
            return packets
        here = packets.groupBy("digest", "shard").agg(F.sum("n").alias("here")) \
            .withColumn("pull", F.struct("here", F.xxhash64("digest", "shard").alias("tie"), "shard"))
        groups = here.groupBy("digest").agg(F.max(F.when(F.col("shard").isin(open_), F.col("pull"))).alias("best"),
                                            F.sum("here").alias("total"), F.count(F.lit(1)).alias("places"))
        # a group split over closed shards only meets in a new one, if it fits
        roomy = [s for s in open_ if 2 * free[s] >= max(free[o] for o in open_)]
        stranded = F.col("best").isNull() & (F.col("places") > 1) & (F.col("total") <= min(free[s] for s in roomy))
        meeting = F.get(F.array(*map(F.lit, roomy)), F.pmod(F.xxhash64("digest"), F.lit(len(roomy))).cast("int"))
        moves = settled(packets.join(here, ["digest", "shard"]).join(groups, "digest").select(
            "digest", "packet", "n", "shard",
            F.when((F.col("best") > F.col("pull")) | (~F.col("shard").isin(open_) & (F.col("best.here") >= F.col("here"))),
                   F.col("best.shard")).when(stranded, meeting).alias("target"),
            F.pmod(F.xxhash64("packet", "digest"), F.lit(SLICES)).cast("int").alias("slice")))
        wanted = moves.where("target is not null")
        if wanted.isEmpty():
            return packets
        cut = F.array(*map(F.lit, _admitted(wanted, free, closed)))
        goes = F.col("slice") < F.get(cut, F.col("target"))
        packets = settled(moves.select("digest", "packet", "n", F.when(goes, F.col("target"))
                                       .otherwise(F.col("shard")).alias("shard")))


def shard_documents(docs: DataFrame, shards: int = 24, keep: list[str] = ()) -> DataFrame:
    """Put every document into one of ``shards`` shards whose row counts differ by one at most.

    Returns doc_id, size (UTF-8 bytes of the text and 8 for its id), text_crc32,
    shard and slot (from 0 without gaps), then the columns in ``keep``.  NULL
    texts count as empty, and empty texts are equal texts.  Repeated rows are
    rows of their own.  An empty table gives no rows.
    """
    text = text_of()
    rows = settled(docs.select(
        "doc_id", (F.octet_length(text) + 8).cast("long").alias("size"), F.crc32(text.cast("binary")).alias("text_crc32"),
        F.unhex(F.sha2(text.cast("binary"), 256)).alias("digest"),
        F.pmod(F.xxhash64("doc_id"), F.lit(PACKETS)).cast("int").alias("packet"), *keep))
    total = rows.count()
    quota = [total // shards + (s < total % shards) for s in range(shards)]
    home = propagate(_packets(rows, shards), quota).select("digest", "packet", "shard")
    placed = settled(rows.join(home, ["digest", "packet"], "left").drop("digest", "packet")
                     .withColumn("home", F.coalesce("shard", F.lit(shards))).drop("shard"))
    load = {r["home"]: r["count"] for r in placed.groupBy("home").count().collect()}

    # documents without a home, then those beyond a quota, fill the gaps in order
    fixed = [min(load.get(s, 0), quota[s]) for s in range(shards)]
    beyond, starts, waiting, gap = [], [], load.get(shards, 0), 0
    for s in range(shards):
        beyond.append(waiting - quota[s])
        waiting += load.get(s, 0) - fixed[s]
        starts.append(gap)
        gap += quota[s] - fixed[s]
    longs = lambda values: F.array(*(F.lit(v).cast("long") for v in values))
    number, home = F.col("number"), F.col("home")
    stays = (home < shards) & (number < F.get(longs([*quota, 0]), home))
    place = number + F.get(longs([*beyond, 0]), home)
    filled = F.size(F.filter(longs(starts), lambda start: start <= F.col("place"))) - 1
    return numbered(placed, "home", "doc_id", "number") \
        .withColumn("place", F.when(~stays, place)) \
        .withColumn("shard", F.when(stays, home).otherwise(filled).cast("int")) \
        .withColumn("slot", F.when(stays, number).otherwise(
            F.col("place") - F.get(longs(starts), F.col("shard")) + F.get(longs(fixed), F.col("shard")))) \
        .select("doc_id", "size", "text_crc32", "shard", "slot", *keep)


def deal_rows(docs: DataFrame, shards: int = 24) -> DataFrame:
    """Every row with all its columns and its size, text_crc32, shard and slot; columns that had these names are replaced.

    Only hashes of the rows go through the rounds; the texts are moved once, at
    the end, and equal rows only once for all of them.
    """
    row = ["_row_a", "_row_b"]
    keyed = docs.withColumn(row[0], F.xxhash64(*docs.columns)).withColumn(row[1], F.xxhash64(F.lit("row"), *docs.columns))
    places = shard_documents(keyed, shards, keep=row).drop("doc_id")
    rest = [c for c in docs.columns if c not in places.columns]
    return keyed.select(*rest, *row).dropDuplicates(row).join(places, row).drop(*row)


def sharded_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents in 24 shards with equal row counts; copies of a text share a shard."""
    return shard_documents(table(spark, data_dir, "documents")).select(
        "doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot",
        F.lit(None).cast("int").alias("grown_shard"))
