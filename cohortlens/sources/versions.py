"""Tables that later runs replace, as a whole or in part, without removing a file.

Every run writes new folders and then one row to a commit log, which names the
folders that count. Readers follow the last commit. A run that stops part way
leaves folders that no commit names, and the tables stay as they were. Old folders
can be deleted when no reader needs them. One writer at a time is expected.
"""

from __future__ import annotations

import json
import posixpath
import re
import uuid
from dataclasses import dataclass, field

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

LOG = "_commits"


@dataclass(frozen=True)
class Commit:
    """State of the tables under one root: the run that wrote each part, and facts that the next run needs."""

    number: int = -1
    runs: list[str | None] = field(default_factory=list)
    info: dict = field(default_factory=dict)


def last_commit(spark: SparkSession, root: str) -> Commit:
    """The latest commit under ``root``; number -1 if there is none. Reads one row, however long the log."""
    try:
        log = spark.read.schema("runs array<string>, info string, number long").parquet(posixpath.join(root, LOG))
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return Commit()
    numbers = [int(found[1]) for path in log.inputFiles() if (found := re.search(r"/number=(\d+)/", path))]
    if not numbers:
        return Commit()
    row = log.where(F.col("number") == max(numbers)).first()
    return Commit(row.number, row.runs, json.loads(row.info))


def commit(spark: SparkSession, root: str, after: Commit, runs: list[str | None], info: dict | None = None) -> None:
    """Make ``runs`` the state that readers see from now on."""
    row = spark.createDataFrame([(runs, json.dumps(info or {}), after.number + 1)], "runs array<string>, info string, number long")
    row.coalesce(1).write.mode("append").partitionBy("number").parquet(posixpath.join(root, LOG))


def new_run() -> str:
    return f"run-{uuid.uuid4().hex}"


def current_folder(spark: SparkSession, root: str) -> str:
    """Folder of the last committed run under ``root``, for tables that each run replaces as a whole."""
    runs = last_commit(spark, root).runs
    if not runs:
        raise FileNotFoundError(f"no completed run under {root}")
    return posixpath.join(root, runs[0])


class BucketedTables:
    """Tables split by a hash of a key column, of which a run rewrites only the buckets it touches.

    All tables of a root share the buckets and change together. Their number is
    fixed by the first run; a bucket should fit one task.
    """

    def __init__(self, spark: SparkSession, root: str, key: str = "customer_id", buckets: int = 64):
        self.spark, self.root, self.key = spark, root, key
        self.last = last_commit(spark, root)
        self.buckets = len(self.last.runs) or buckets

    def bucket(self) -> Column:
        return F.pmod(F.xxhash64(F.col(self.key).cast("string")), F.lit(self.buckets)).cast("int")

    def dealt(self, rows: DataFrame) -> DataFrame:
        """``rows`` with their ``bucket``, each bucket in a task of its own."""
        return rows.withColumn("bucket", self.bucket()).repartitionById(self.buckets, "bucket")

    def touched(self, *incoming: DataFrame) -> list[int]:
        """Buckets that hold a key of the given rows."""
        found = set()
        for rows in incoming:
            found.update(r.bucket for r in rows.select(self.bucket().alias("bucket")).distinct().collect())
        return sorted(found)

    def read(self, name: str, buckets: list[int] | None = None) -> DataFrame | None:
        """The table as last committed, or only some of its buckets; None before it is first written."""
        if name not in self.last.info.get("schemas", {}):
            return None
        schema = StructType.fromJson(self.last.info["schemas"][name])
        parts: dict[str, list[int]] = {}
        for bucket in range(self.buckets) if buckets is None else buckets:
            if self.last.runs[bucket]:
                parts.setdefault(self.last.runs[bucket], []).append(bucket)
        if not parts:
            return self.spark.createDataFrame([], schema)
        base = posixpath.join(self.root, name)
        stored = self.spark.read.schema(StructType([*schema]).add("run", "string").add("bucket", "integer")).option("basePath", base)
        live = F.lit(False)
        for run, held in parts.items():
            live = live | ((F.col("run") == run) & F.col("bucket").isin(held))
        return stored.parquet(*(posixpath.join(base, f"run={run}") for run in parts)).where(live).drop("run", "bucket")

    def replace(self, tables: dict[str, DataFrame], buckets: list[int], **info) -> None:
        """Write the whole new content of the given buckets and commit it with ``info``.

        Tables made from ``dealt`` rows keep their ``bucket`` and are written as they lie; others are dealt here.
        """
        run = new_run()
        schemas = dict(self.last.info.get("schemas", {}))
        for name, table in tables.items():
            schemas[name] = json.loads(table.drop("bucket").schema.json())
            # One file for each bucket.
            rows = table if "bucket" in table.columns else self.dealt(table)
            rows.write.partitionBy("bucket").parquet(posixpath.join(self.root, name, f"run={run}"))
        runs = list(self.last.runs) or [None] * self.buckets
        for bucket in buckets:
            runs[bucket] = run
        commit(self.spark, self.root, self.last, runs, {**self.last.info, **info, "schemas": schemas})
        self.last = last_commit(self.spark, self.root)
