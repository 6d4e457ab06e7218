"""Relations that analysts read by name, in this session and later ones.

Every load of a relation goes to a folder of its own and is announced by a small file
written last.  Readers follow the newest such file, so they see the old rows until the
new ones are complete, and each load's row count stays on record.

Layout under the root (by default the session's warehouse folder)::

    <name>/load=<id>/       the rows of one load
    <name>/_loads/<N>.json  {"load", "rows", "loaded_at"}

Earlier loads stay until someone removes their folders.
"""

from __future__ import annotations

import json
import uuid
from datetime import datetime, timezone

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from listingscope.sources.store import HadoopFiles


class Relations:
    """Named relations under one root folder."""

    def __init__(self, spark: SparkSession, root: str | None = None):
        self.spark = spark
        self.root = (root or f"{spark.conf.get('spark.sql.warehouse.dir').rstrip('/')}/listingscope").rstrip("/")
        self.files = HadoopFiles(spark, self.root)

    def loads(self, name: str) -> list[dict]:
        """Every load of a relation, oldest first."""
        folder = f"{self.root}/{name}/_loads"
        return [json.loads(self.files.read_text(f"{folder}/{n}")) for n in sorted(self.files.list_names(folder)) if n.endswith(".json")]

    def publish(self, name: str, rows: DataFrame) -> int:
        """Replace a relation once its new rows are all written; returns their number."""
        load, seen = uuid.uuid4().hex, Observation()
        rows.observe(seen, F.count(F.lit(1)).alias("rows")).write.parquet(f"{self.root}/{name}/load={load}")
        count = seen.get.get("rows", 0)
        entry = {"load": load, "rows": count, "loaded_at": datetime.now(timezone.utc).isoformat()}
        number = len(self.files.list_names(f"{self.root}/{name}/_loads"))
        self.files.write_text_atomic(f"{self.root}/{name}/_loads/{number:09d}.json", json.dumps(entry))
        return count

    def read(self, name: str) -> DataFrame:
        """The rows of the newest complete load."""
        loads = self.loads(name)
        if not loads:
            raise LookupError(f"no relation {name!r} under {self.root}")
        return self.spark.read.parquet(f"{self.root}/{name}/load={loads[-1]['load']}")

    def attach(self) -> list[str]:
        """Make every relation a view of its name, for SQL in this session."""
        names = sorted(n for n in self.files.list_names(self.root) if self.files.exists(f"{self.root}/{n}/_loads"))
        for name in names:
            self.read(name).createOrReplaceTempView(name)
        return names
