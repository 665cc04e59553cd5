"""Writing result tables: Parquet tables of a job and headed CSV exports."""

from __future__ import annotations

import posixpath
import uuid

from pyspark.sql import DataFrame, DataFrameWriter, Observation, SparkSession
from pyspark.sql import functions as F

CUSTOMER_EXPORT_COLUMNS = (
    "customer_id", "signup_date", "acquisition_channel", "initial_plan", "cac", "country", "payment_method",
)
EVENT_EXPORT_COLUMNS = ("customer_id", "month", "mrr")
#: Stands for an empty field while reading; control characters keep it apart from any text.
NO_VALUE = "\x01null\x01"


def _counted(df: DataFrame, write) -> int:
    """Rows written by ``write``, counted on their way into the files."""
    rows = Observation()
    write(df.observe(rows, F.count(F.lit(1)).alias("n")).write)
    return rows.get["n"]


def write_table(df: DataFrame, root: str, name: str) -> int:
    """Write ``df`` as Parquet to the new folder ``root/name``; return the rows written.

    Fails if the folder exists, so no earlier table is ever removed.
    """
    return _counted(df, lambda writer: writer.parquet(posixpath.join(root, name)))


def read_written(spark: SparkSession, root: str, name: str) -> DataFrame:
    return spark.read.parquet(posixpath.join(root, name))


def stored(df: DataFrame, root: str, name: str) -> DataFrame:
    """Write ``df`` to ``root/name`` and return the table as written."""
    df.write.parquet(posixpath.join(root, name))
    return read_written(df.sparkSession, root, name)


def stored_by_key(df: DataFrame, root: str, name: str, key: str, order: str, buckets: int | None = None) -> DataFrame:
    """Write ``df`` to ``root/name`` in buckets of ``key``, sorted by ``key`` and ``order``, and return the table.

    Windows, joins and aggregations by ``key`` then read it without a shuffle. The
    number of buckets is that of the session's shuffle partitions unless given.
    Later sessions find the same layout with ``read_by_key``.
    """
    spark = df.sparkSession
    buckets = buckets or int(spark.conf.get("spark.sql.shuffle.partitions"))
    table = f"{name}_{uuid.uuid4().hex}"
    rows = df.repartition(buckets, key).write.bucketBy(buckets, key).sortBy(key, order)
    rows.option("path", posixpath.join(root, name)).format("parquet").saveAsTable(table)
    return spark.table(table)


def read_by_key(spark: SparkSession, root: str, name: str, key: str, order: str, buckets: int) -> DataFrame:
    """A table that ``stored_by_key`` wrote in another session, with its layout declared again."""
    path, table = posixpath.join(root, name), f"{name}_{uuid.uuid4().hex}"
    columns = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in spark.read.parquet(path).schema)
    layout = f"CLUSTERED BY (`{key}`) SORTED BY (`{key}`, `{order}`) INTO {buckets} BUCKETS"
    spark.sql(f"CREATE TABLE {table} ({columns}) USING parquet {layout} LOCATION :path", args={"path": path})
    return spark.table(table)


def write_csv(df: DataFrame, path: str) -> int:
    """Write ``df`` as CSV with a header row to a new folder; return the data rows written.

    Dates print as ``yyyy-MM-dd``, nulls as empty fields, empty text as ``""``, and
    white space inside values is kept. Quotes inside values are doubled, and
    values may hold line breaks.
    """
    return _counted(df, lambda writer: _csv(writer, path))


def _csv(writer: DataFrameWriter, path: str) -> None:
    (
        writer.option("header", True)
        .option("dateFormat", "yyyy-MM-dd")
        .option("nullValue", "")
        .option("escape", '"')
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .csv(path)
    )


def read_csv_as_text(spark: SparkSession, path: str) -> DataFrame:
    """Read a headed CSV folder with every column as text, so ids keep their leading zeros.

    An empty field is null, and ``""`` is empty text.
    """
    return (
        spark.read.option("header", True)
        .option("multiLine", True)
        .option("escape", '"')
        .option("nullValue", NO_VALUE)
        .option("emptyValue", "")
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .csv(path)
    )


def write_dataset(customers: DataFrame, events: DataFrame, root: str) -> DataFrame:
    """Export the canonical customer and revenue tables as headed CSV folders under ``root``.

    Returns one row per folder (``customers``, ``events``) with the data rows written.
    """
    spark = customers.sparkSession
    counts = [
        ("customers", write_csv(customers.select(*CUSTOMER_EXPORT_COLUMNS), posixpath.join(root, "customers"))),
        ("events", write_csv(events.select(*EVENT_EXPORT_COLUMNS), posixpath.join(root, "events"))),
    ]
    return spark.createDataFrame(counts, "table_name string, n_rows bigint")


def counts_frame(spark: SparkSession, counts: list[tuple[str, int]]) -> DataFrame:
    return spark.createDataFrame(counts, "table_name string, n_rows bigint").select(
        "table_name", F.col("n_rows").cast("bigint")
    )
