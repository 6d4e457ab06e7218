"""A versioned store for a type-2 history on plain Parquet.

Parquet has no MERGE, and overwriting a path that is being read destroys it,
so every update writes a new folder and then publishes it by writing a small
commit file last.  Readers only ever see committed batches.

Layout under the store root::

    gen=<G>/batch=<N>/state=closed/   versions closed by batch N (append-only)
    gen=<G>/batch=<N>/state=open/     every open version after batch N
    _commits/<N>.json                 {"gen", "batch", "max_ts", "applied", "notes"}

An update only reads the open versions of the last batch: closed versions
never change, so they are neither read nor rewritten.  The snapshot is every
closed part of the generation plus the last open part.  A rebuild (a crawl
older than one already applied) starts a new generation.  The commit file
lists every applied crawl, so replaying a crawl is detected and skipped.
Generations have unique names, so jobs that build one store at the same time
write apart and the first to commit wins.  Later steps assume one writer.
"""

from __future__ import annotations

import json
import uuid
from datetime import datetime

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T


class NotPublished(RuntimeError):
    """A file could not be moved into place, as when another job has published the same number."""


class HadoopFiles:
    """Small-file operations through the cluster's Hadoop file system."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        jvm = spark.sparkContext._jvm
        self._jvm = jvm
        self._Path = jvm.org.apache.hadoop.fs.Path
        conf = spark.sparkContext._jsc.hadoopConfiguration()
        self.fs = self._Path(root).getFileSystem(conf)

    def exists(self, path: str) -> bool:
        return bool(self.fs.exists(self._Path(path)))

    def fingerprint(self, path: str) -> str:
        """Full name, size and modification time of a file or folder."""
        p = self.fs.makeQualified(self._Path(path))
        return f"{p} {self.fs.getContentSummary(p).getLength()} {self.fs.getFileStatus(p).getModificationTime()}"

    def list_names(self, path: str) -> list[str]:
        p = self._Path(path)
        if not self.fs.exists(p):
            return []
        return [s.getPath().getName() for s in self.fs.listStatus(p)]

    def write_text_atomic(self, path: str, text: str) -> None:
        """Write to a hidden temporary name, then rename into place."""
        final = self._Path(path)
        tmp = self._Path(final.getParent(), f".{final.getName()}.{uuid.uuid4().hex}.tmp")
        out = self.fs.create(tmp, True)
        try:
            out.write(bytearray(text.encode("utf-8")))
        finally:
            out.close()
        if not self.fs.rename(tmp, final):
            raise NotPublished(f"could not publish {path}")

    def read_text(self, path: str) -> str:
        stream = self.fs.open(self._Path(path))
        try:
            reader = self._jvm.java.io.BufferedReader(self._jvm.java.io.InputStreamReader(stream, "UTF-8"))
            lines = []
            line = reader.readLine()
            while line is not None:
                lines.append(line)
                line = reader.readLine()
            return "\n".join(lines)
        finally:
            stream.close()


def _ts_text(v) -> str | None:
    return None if v is None else v.isoformat(sep=" ")


def _ts_value(s: str | None):
    return None if s is None else datetime.fromisoformat(s)


class SnapshotStore:
    """Committed versions of one market's history under a root folder."""

    def __init__(self, spark: SparkSession, root: str, schema: T.StructType):
        self.spark = spark
        self.root = root.rstrip("/")
        self.schema = schema
        self.columns = [f.name for f in schema.fields]
        self.files = HadoopFiles(spark, self.root)
        self._commit_cache: dict | None = None

    # -- reading -------------------------------------------------------------
    def last_commit(self) -> dict | None:
        names = sorted(n for n in self.files.list_names(f"{self.root}/_commits") if n.endswith(".json"))
        if not names:
            return None
        return json.loads(self.files.read_text(f"{self.root}/_commits/{names[-1]}"))

    def _generation(self, commit: dict) -> DataFrame:
        full = T.StructType(list(self.schema.fields) + [
            T.StructField("batch", T.IntegerType()), T.StructField("state", T.StringType())])
        return self.spark.read.schema(full).parquet(f"{self.root}/gen={commit['gen']}")

    def open_versions(self) -> DataFrame | None:
        """The open versions after the last batch (all an update needs)."""
        c = self.last_commit()
        if c is None:
            return None
        # Read the one folder directly: no listing of every batch of the generation.
        path = f"{self.root}/gen={c['gen']}/batch={c['batch']}/state=open"
        if not self.files.exists(path):
            return self.spark.createDataFrame([], self.schema)
        return self.spark.read.schema(self.schema).parquet(path).select(*self.columns)

    def snapshot(self) -> DataFrame | None:
        """The published snapshot: every closed part plus the last open part."""
        c = self.last_commit()
        if c is None:
            return None
        g = self._generation(c)
        keep = (((F.col("state") == "closed") & (F.col("batch") <= c["batch"]))
                | ((F.col("state") == "open") & (F.col("batch") == c["batch"])))
        return g.where(keep).select(*self.columns)

    def closed_versions(self) -> DataFrame:
        """Every closed version of the published snapshot."""
        return self.snapshot().where(F.col("valid_to").isNotNull())

    def applied(self) -> list[tuple[int, datetime]]:
        """Every crawl applied so far, as (crawl_id, crawl_ts)."""
        c = self.last_commit()
        return [] if c is None else [(a[0], _ts_value(a[1])) for a in c["applied"]]

    def max_time(self):
        c = self.last_commit()
        return None if c is None else _ts_value(c["max_ts"])

    # -- writing -------------------------------------------------------------
    def _write(self, gen: str, batch: int, rows: DataFrame, applied: list, max_ts, notes: dict | None) -> dict:
        """Write one batch, then its commit file; the history's latest time is taken while writing."""
        seen = Observation()
        state = F.when(F.col("valid_to").isNull(), "open").otherwise("closed")
        (rows.select(*self.columns).observe(seen, F.max(F.greatest("valid_from", "valid_to")).alias("latest"))
             .withColumn("state", state).write.mode("overwrite").partitionBy("state")
             .parquet(f"{self.root}/gen={gen}/batch={batch}"))
        max_ts = max([t for t in (seen.get.get("latest"), max_ts) if t is not None], default=None)
        commit = {"gen": gen, "batch": batch, "max_ts": _ts_text(max_ts),
                  "applied": [[int(i), _ts_text(t)] for i, t in applied], "notes": notes or {}}
        self.files.write_text_atomic(f"{self.root}/_commits/{batch:09d}.json", json.dumps(commit))
        return commit

    def publish_full(self, snapshot: DataFrame, applied: list, notes: dict | None = None) -> dict:
        """Write a whole snapshot as a new generation (first load or rebuild).

        ``applied`` lists the crawls the snapshot includes beyond the stored
        history; a rebuild keeps the record of everything applied before.
        ``notes`` are kept in the commit.
        """
        prev = self.last_commit()
        done = dict(self.applied() + list(applied))
        return self._write(uuid.uuid4().hex, 0 if prev is None else prev["batch"] + 1, snapshot,
                           sorted(done.items(), key=lambda x: (x[1], x[0])), None, notes)

    def publish_step(self, rows: DataFrame, applied: list, notes: dict | None = None) -> dict:
        """Publish the result of applying later crawls to the open versions.

        ``rows`` is that result: versions it closed plus every open version.
        """
        prev = self.last_commit()
        if prev is None:
            raise RuntimeError("publish a full snapshot first")
        return self._write(prev["gen"], prev["batch"] + 1, rows, self.applied() + list(applied), _ts_value(prev["max_ts"]), notes)
