"""Mix sources to target weights by repeating or thinning whole documents."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cohortlens.llm.storage import written

WORD = r"[^\x20\x09-\x0D]+"
#: Weights of the sources in their order, repeating.
CYCLE = (5, 2, 1)
#: Draws that each source tries.
TRIALS = 64


def word_count(text: Column) -> Column:
    """Runs of characters other than ASCII white space; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def cyclic_weights(sources: DataFrame, weights: tuple[int, ...] = CYCLE) -> DataFrame:
    """Add ``weight``: the given weights, handed out in turn to the sources by code point, a null source last."""
    place = F.row_number().over(Window.orderBy(F.asc_nulls_last("source"))) - 1
    return sources.withColumn("weight", F.element_at(F.array(*map(F.lit, weights)), place % len(weights) + 1).cast("double"))


def share_out(sources: DataFrame, max_repeats: int) -> DataFrame:
    """Add ``target``: each source's share by ``weight`` of the sum of ``source_size``.

    A target stops at ``max_repeats`` times its source's size, and the others
    share the excess by weight. In order of the level at which they fill up, a
    source is full if the level without it is at least its own.
    """
    full = F.col("source_size") * F.lit(float(max_repeats))
    every = Window.partitionBy()
    earlier = Window.orderBy("fills_at", F.asc_nulls_last("source")).rowsBetween(Window.unboundedPreceding, -1)
    rest = F.sum("source_size").over(every) - F.coalesce(F.sum(full).over(earlier), F.lit(0.0))
    weights = F.sum("weight").over(every) - F.coalesce(F.sum("weight").over(earlier), F.lit(0.0))
    leveled = sources.withColumn("fills_at", full / F.col("weight")).withColumn("level", rest / weights)
    open_level = F.when(F.col("level") < F.col("fills_at"), F.struct("fills_at", "level"))
    level = F.min(open_level).over(every)["level"]
    return leveled.withColumn("target", F.least(full, F.coalesce(level * F.col("weight"), full))).drop("fills_at", "level", "weight")


def _copies(seed: int) -> Column:
    """floor(rate) copies, and one more if a hash of the document and the trial falls below the fraction."""
    draw = F.shiftrightunsigned(F.xxhash64(F.lit(seed), "trial", "doc_id"), 11) * F.lit(2.0**-53)
    return (F.floor("rate") + (draw < F.col("rate") - F.floor("rate")).cast("int")).cast("long")


def _rates(sizes: DataFrame, max_repeats: int, seed: int, weights: tuple[int, ...]) -> DataFrame:
    """Size, target and rate of each ``_source``, and the trial whose draws come nearest to the target."""
    totals = sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    rate = F.coalesce(F.try_divide(F.col("target"), F.col("source_size")), F.lit(0.0))
    # Written first, so that Spark knows its size when it chooses how to join.
    targets = written(share_out(cyclic_weights(totals, weights), max_repeats).withColumn("rate", rate), "targets")
    targets = targets.withColumnRenamed("source", "_source")
    tried = sizes.join(targets, F.col("source").eqNullSafe(F.col("_source"))).withColumn("trial", F.explode(F.sequence(F.lit(1), F.lit(TRIALS))))
    taken = tried.groupBy("_source", "target", "trial").agg(F.sum(F.col("size") * _copies(seed)).alias("taken"))
    nearest = taken.groupBy("_source").agg(F.min(F.struct(F.abs(F.col("taken") - F.col("target")).alias("miss"), "trial")).alias("best"))
    nearest = nearest.select(F.col("_source").alias("_tried"), "best.trial")
    return written(targets.join(nearest, F.col("_source").eqNullSafe(F.col("_tried"))).drop("_tried"), "rates")


def _sizes(documents: DataFrame) -> DataFrame:
    return written(documents.select("doc_id", "source", word_count(F.col("text")).alias("size")), "sizes")


def planned_copies(documents: DataFrame, max_repeats: int = 3, seed: int = 0, weights: tuple[int, ...] = CYCLE) -> DataFrame:
    """How often the mix takes each document: ``doc_id, size, source_size, target, copies``.

    A source's rate is its target over its size. Each of its documents is taken
    floor(rate) times, and once more if a hash of its id falls below the fraction,
    so reruns agree and no order or count is needed. Few or uneven documents can
    draw far from the target, so each source tries several hashes and keeps the one
    that comes nearest. ``documents`` needs ``doc_id``, ``source`` and ``text``; a
    null source is a source of its own, and a null text has size 0.
    """
    sizes = _sizes(documents)
    planned = sizes.join(_rates(sizes, max_repeats, seed, weights), F.col("source").eqNullSafe(F.col("_source")))
    return planned.select("doc_id", "size", "source_size", "target", _copies(seed).alias("copies"))


def mixed_documents(documents: DataFrame, max_repeats: int = 3, seed: int = 0, weights: tuple[int, ...] = CYCLE) -> DataFrame:
    """The mix itself: every document as many times as it is taken, with its own columns only."""
    rates = _rates(_sizes(documents), max_repeats, seed, weights).select("_source", "rate", "trial")
    rows = documents.select("doc_id", "source", F.struct(*documents.columns).alias("document"))
    taken = rows.join(rates, F.col("source").eqNullSafe(F.col("_source"))).withColumn("copies", _copies(seed)).where("copies > 0")
    return taken.select("document", F.explode(F.sequence(F.lit(1).cast("long"), "copies"))).select("document.*")


def source_mix_report(spark, data_dir: str) -> DataFrame:
    """Words that the mix takes from each document, beside its source's size and target."""
    planned = planned_copies(spark.read.parquet(f"{data_dir}/documents.parquet"))
    return planned.select("doc_id", "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken"))
