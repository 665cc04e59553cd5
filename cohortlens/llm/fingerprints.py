"""Document fingerprints that add up: a multiset hash over the passages of a text.

Every passage is hashed to a wide vector with few non-zero lanes, and the
vectors are summed lane by lane modulo powers of two. The sum does not depend on
the order of passages, and a passage is added or deleted by adding or
subtracting its vector. Four wide lanes take part in every vector and tell
unequal texts apart. The others each take a share of the passages, in levels
that each sample a quarter of what the one before does, so that some level has
lanes without a passage up to tens of millions of passages; the share of lanes
that agree there tells how alike two texts are.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: A passage ends at a line break or after punctuation.
PASSAGE_END = r"\n|(?<=[.,;:!?])\s"
LEVELS, LANES, WIDE = 12, 16, 4
#: A level counts as readable if no more of its lanes than this are in use.
READABLE = 12
#: Text handled in one group when documents are put in order, and the most groups.
GROUP_BYTES, GROUPS = 8 << 20, 100_000
_LOW32 = (1 << 32) - 1


def _wide_lanes(passage: Column) -> list[Column]:
    """Lanes that every passage takes part in."""
    first, second = F.xxhash64(passage), F.xxhash64(F.lit("wide"), passage)
    low = F.lit(_LOW32)
    return [first.bitwiseAND(low), F.shiftrightunsigned(first, 32), second.bitwiseAND(low), F.shiftrightunsigned(second, 32)]


def sketches(texts: DataFrame, keys: list[str]) -> DataFrame:
    """Lanes of each row's ``text``, as an array beside ``keys``; keys must tell rows apart."""
    passages = texts.select(*keys, F.explode(F.split("text", PASSAGE_END)).alias("passage"))
    mixed = F.xxhash64(F.lit("lane"), "passage")
    high = F.shiftrightunsigned(mixed, 32)
    # Each pair of zero bits at the end, one in four, leads to the next level.
    zeros = F.bit_count(high.bitwiseAND(-high) - 1)
    placed = passages.select(
        *keys,
        "passage",
        F.least(F.floor(zeros / 2), F.lit(LEVELS - 1)).cast("int").alias("level"),
        F.shiftrightunsigned(mixed, 8).bitwiseAND(F.lit(LANES - 1)).cast("int").alias("lane"),
        F.shiftrightunsigned(mixed, 16).bitwiseAND(F.lit(0xFFFF)).alias("value"),
    )
    wide = [F.sum(lane).alias(f"w{k}") for k, lane in enumerate(_wide_lanes(F.col("passage")))]
    lanes = [F.sum(F.when(F.col("lane") == k, F.col("value")).otherwise(0)).alias(f"s{k}") for k in range(LANES)]
    # Most texts reach few levels, so each level is summed as a row of its own.
    summed = placed.groupBy(*keys, "level").agg(*wide, *lanes)
    level = F.array(*(F.pmod(f"s{k}", F.lit(1 << 16)) for k in range(LANES)))
    whole = summed.groupBy(*keys).agg(
        F.array(*(F.pmod(F.sum(f"w{k}"), F.lit(1 << 32)) for k in range(WIDE))).alias("wide"),
        F.map_from_entries(F.collect_list(F.struct("level", level))).alias("levels"),
    )
    unused = F.array_repeat(F.lit(0).cast("long"), LANES)
    rest = F.flatten(F.array(*(F.coalesce(F.try_element_at("levels", F.lit(k)), unused) for k in range(LEVELS))))
    return whole.select(*keys, F.concat("wide", rest).alias("lanes"))


def _lanewise(a: Column, b: Column, combine) -> Column:
    return F.transform(F.zip_with(a, b, combine), lambda x, k: F.pmod(x, F.when(k < WIDE, 1 << 32).otherwise(1 << 16)))


def with_passages(lanes: Column, added: Column) -> Column:
    """Lanes of a text after the passages of another sketch are added to it."""
    return _lanewise(lanes, added, lambda x, y: x + y)


def without_passages(lanes: Column, deleted: Column) -> Column:
    """Lanes of a text after passages that it holds are deleted, given their sketch."""
    return _lanewise(lanes, deleted, lambda x, y: x - y)


def fingerprint(lanes: Column) -> Column:
    """Lanes as lower-case hexadecimal digits: eight for each wide lane, four for each other."""
    wide = F.transform(F.slice(lanes, 1, WIDE), lambda x: F.lpad(F.hex(x), 8, "0"))
    rest = F.transform(F.slice(lanes, WIDE + 1, LEVELS * LANES), lambda x: F.lpad(F.hex(x), 4, "0"))
    return F.lower(F.array_join(F.concat(wide, rest), ""))


def likeness(a: Column, b: Column) -> Column:
    """Share of passages that two texts have in common, from 0 to 1, by their lanes; 1 for equal sums."""

    def compared(level: int) -> Column:
        """Lanes in use that agree, and a thousand for each that differs."""
        start = WIDE + level * LANES + 1
        lanes = F.zip_with(F.slice(a, start, LANES), F.slice(b, start, LANES), lambda x, y: F.when(x != y, 1000).when(x != 0, 1).otherwise(0))
        return F.aggregate(lanes, F.lit(0), lambda total, x: total + x)

    levels = F.array(*(compared(k) for k in range(LEVELS)))

    def in_use(x: Column) -> Column:
        return x % 1000 + F.floor(x / 1000)

    readable = F.filter(levels, lambda x: in_use(x) <= READABLE)
    total = F.aggregate(readable, F.lit(0), lambda sum_, x: sum_ + x)
    total = F.when(total > 0, total).otherwise(F.aggregate(levels, F.lit(0), lambda sum_, x: sum_ + x))
    return F.when(a == b, 1.0).otherwise(F.coalesce(F.try_divide((total % 1000).cast("double"), in_use(total)), F.lit(0.0)))


def _cuts_below(value: Column, cuts: list[int]) -> Column:
    """How many of the ascending ``cuts`` are less than ``value``, by halving steps."""
    steps = F.array(*(F.lit(1 << k) for k in reversed(range(len(cuts).bit_length()))))
    table = F.lit(np.array(cuts, dtype=np.int64))
    return F.aggregate(steps, F.lit(0), lambda at, step: F.when(F.try_element_at(table, at + step) < value, at + step).otherwise(at))


def in_order_groups(documents: DataFrame) -> DataFrame:
    """Texts in ``group``s of neighbouring ids and bounded size, so that no task orders them all.

    Each group also receives, with ``turn`` 1 instead of 0, the document that
    follows its last one in descending order of ids; after the smallest id
    comes the largest.
    """
    texts = documents.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    size = texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    groups = min(size // GROUP_BYTES + 1, GROUPS)
    shares = F.lit(np.arange(1, groups + 1) / groups)
    cuts = sorted(set(texts.agg(F.percentile_approx("doc_id", shares, F.lit(max(10_000, 10 * groups)))).first()[0] or []))
    placed = texts.withColumn("group", _cuts_below(F.col("doc_id"), cuts) if cuts else F.lit(0)).withColumn("turn", F.lit(0))
    # One row for each group, so this window and the broadcast are bounded by GROUPS.
    upwards = Window.orderBy("group")
    tops = placed.groupBy("group").agg(F.max("doc_id").alias("doc_id"))
    tops = tops.select("doc_id", F.coalesce(F.lead("group").over(upwards), F.first("group").over(upwards)).alias("group"))
    guests = texts.join(F.broadcast(tops), "doc_id").withColumn("turn", F.lit(1))
    return placed.unionByName(guests)


def compare_with_edits(documents: DataFrame) -> DataFrame:
    """Fingerprints of every text and of an edit whose second half comes from the next document.

    The next document is the one with the next smaller id; after the smallest
    comes the largest. The edit replaces the last half of the characters, rounded
    down, by as many first characters of the next text, or all of it.
    ``documents`` needs ``doc_id`` (not null) and ``text``; null counts as empty.
    Returns ``doc_id, n_chars, edited_sha256, fingerprint, edited_fingerprint``
    and the likeness of the text to its edit (``near_edited``) and to the next
    text (``near_next``), one row for each row of ``documents``.

    Texts are shuffled once: all later steps stay within their group.
    """
    order = Window.partitionBy("group").orderBy("turn", F.desc("doc_id"), "text")
    rows = in_order_groups(documents).select("*", F.row_number().over(order).alias("place"), F.lead("text").over(order).alias("next_text"))
    length = F.char_length("text").cast("long")
    half = F.floor(length / 2).cast("int")
    edited = F.concat(F.substring("text", F.lit(1), (length - half).cast("int")), F.substring("next_text", F.lit(1), half))
    keys = ["group", "turn", "place", "doc_id", "n_chars", "edited_sha256"]
    rows = rows.select(*keys[:4], length.alias("n_chars"), "text", edited.alias("edited")).withColumn("edited_sha256", F.sha2("edited", 256))
    versions = rows.select(*keys, F.posexplode(F.array("text", "edited")).alias("version", "text"))
    found = sketches(versions, [*keys, "version"]).groupBy(*keys).agg(F.array_sort(F.collect_list(F.struct("version", "lanes")))["lanes"].alias("lanes"))
    own, edit = F.col("lanes")[0], F.get("lanes", F.lit(1))
    compared = found.select(*keys, own.alias("own"), edit.alias("edit"), F.lead(own).over(Window.partitionBy("group").orderBy("place")).alias("following"))
    return compared.where("turn = 0").select(
        *keys[3:],
        fingerprint(F.col("own")).alias("fingerprint"),
        fingerprint(F.col("edit")).alias("edited_fingerprint"),
        likeness(F.col("own"), F.col("edit")).alias("near_edited"),
        likeness(F.col("own"), F.col("following")).alias("near_next"),
    )


def fingerprint_report(spark, data_dir: str) -> DataFrame:
    """Fingerprints of all documents, and how they follow an edit of half the text."""
    return compare_with_edits(spark.read.parquet(f"{data_dir}/documents.parquet"))
