"""Segment columns: what can be used as one, and restricting the panel to chosen values."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortlens import defaults
from cohortlens.functions.columns import strip_ws


def with_segment(df: DataFrame, segment_col: str) -> DataFrame:
    """Add a string ``segment`` column from ``segment_col`` and drop rows where it is null.

    Null segments are left out of every per-segment result; pooled results
    keep those customers.
    """
    if segment_col not in df.columns:
        raise ValueError(f"segment column {segment_col!r} not in {df.columns}")
    return df.withColumn("segment", F.col(segment_col).cast("string")).filter(F.col("segment").isNotNull())


def segment_columns(customers: DataFrame) -> list[str]:
    """Text columns of a customer table usable as segments (everything but the id)."""
    return [f.name for f in customers.schema.fields if f.dataType.typeName() == "string" and f.name != "customer_id"]


def segment_catalog(customers: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """One row per segment column and distinct non-null value, with the customers holding it.

    The columns are unpivoted into (column, value) pairs and counted in one
    aggregation, so the table is scanned once whatever the number of columns.
    """
    cols = list(columns) if columns else segment_columns(customers)
    pairs = F.array(*[F.struct(F.lit(c).alias("segment_column"), F.col(c).alias("segment_value")) for c in cols])
    long = customers.select(F.inline(pairs)).filter(F.col("segment_value").isNotNull())
    return long.groupBy("segment_column", "segment_value").agg(F.count(F.lit(1)).alias("n_customers"))


def filter_segments(
    panel: DataFrame,
    segment_col: str = defaults.SEGMENT_COLUMN,
    values: list[str] | tuple[str, ...] = ("paid_search", "paid_social"),
    check_activity: bool = True,
) -> DataFrame:
    """Panel rows whose segment value is one of ``values``.

    Values compare after trimming and case-sensitively; null never matches.
    The latest month stays that of the full panel. An empty list, or a
    selection without any active month, raises ``ValueError``.
    """
    chosen = [v for v in (values or []) if v is not None]
    if not chosen:
        raise ValueError("no segment values chosen")
    selected = panel.filter(strip_ws(F.col(segment_col).cast("string")).isin(chosen))
    if check_activity and selected.filter(F.col("is_active")).isEmpty():
        raise ValueError(f"no active month among {segment_col} in {chosen}")
    return selected
