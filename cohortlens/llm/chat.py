"""Chat formatting: drop logged snapshots of conversations that went on, then render the rest."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Turns summed in one step; longer conversations are added up block by block.
BLOCK_TURNS = 256
_SUMS = ["n_turns", "sum_a", "sum_b", "sum_c", "sum_d"]


def _hashed(turns: DataFrame) -> DataFrame:
    """Each turn's hash, which holds its number, as sums that cannot overflow."""
    parts = ["turn", F.col("role").isNull(), "role", F.col("text").isNull(), "text"]
    first, second = F.xxhash64(*parts), F.xxhash64(F.lit("second"), *parts)
    low = F.lit((1 << 32) - 1)
    return turns.select(
        "conv_id",
        "turn",
        F.lit(1).cast("long").alias("n_turns"),
        first.bitwiseAND(low).alias("sum_a"),
        F.shiftrightunsigned(first, 32).alias("sum_b"),
        second.bitwiseAND(low).alias("sum_c"),
        F.shiftrightunsigned(second, 32).alias("sum_d"),
    )


def maximal_conversations(conversations: DataFrame) -> DataFrame:
    """Ids of the conversations that are no beginning of a longer one.

    A prefix of a conversation is known by the running sum of its turns'
    hashes, so a log entry that stops earlier has the same sums as a prefix of
    the longer entry. Of equal conversations the smallest id stays. Repeated
    rows of a conversation count once; rows that share a turn number belong
    together, in any order; a null turn comes first.
    """
    turns = _hashed(conversations.select("conv_id", "turn", "role", "text").distinct())
    by_turn = turns.groupBy("conv_id", "turn").agg(*(F.sum(c).alias(c) for c in _SUMS))
    by_turn = by_turn.withColumn("block", F.floor(F.col("turn") / BLOCK_TURNS))
    whole = by_turn.groupBy("conv_id").agg(*(F.sum(c).alias(c) for c in _SUMS))

    so_far = Window.partitionBy("conv_id", "block").orderBy("turn")
    earlier = Window.partitionBy("conv_id").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    blocks = by_turn.groupBy("conv_id", "block").agg(*(F.sum(c).alias(c) for c in _SUMS))
    offsets = blocks.select("conv_id", "block", *(F.coalesce(F.sum(c).over(earlier), F.lit(0)).alias(f"before_{c}") for c in _SUMS))
    running = by_turn.select("conv_id", "block", "turn", *(F.sum(c).over(so_far).alias(c) for c in _SUMS))
    joined = running.alias("r").join(offsets.alias("o"), (F.col("r.conv_id") == F.col("o.conv_id")) & F.col("r.block").eqNullSafe(F.col("o.block")))
    prefixes = joined.select("r.conv_id", *(F.col(f"r.{c}") + F.col(f"before_{c}") for c in _SUMS)).toDF("conv_id", *_SUMS)

    total = whole.select("conv_id", F.col("n_turns").alias("all_turns"))
    begun = prefixes.join(total, "conv_id").where("n_turns < all_turns").select(*_SUMS).distinct()
    return whole.groupBy(*_SUMS).agg(F.min("conv_id").alias("conv_id")).join(begun, _SUMS, "left_anti").select("conv_id", "n_turns")


def escaped(text: Column) -> Column:
    """Text in which no mark can begin or end: each ``<|`` and ``|>`` gets a backslash between its two characters.

    One with backslashes there already gets one more, so taking one out of each gives the text back.
    """
    return F.regexp_replace(F.regexp_replace(text, r"<(\\*)\|", r"<\\$1|"), r"\|(\\*)>", r"|\\$1>")


def rendered_conversations(conversations: DataFrame) -> DataFrame:
    """One training text per maximal conversation: ``conv_id, n_turns, text``.

    Every turn is rendered as its role in a header line, its text and an end
    mark. A null role is ``user``, a null text is empty. Marks inside a role or
    text are escaped, so no turn can pass for the end of one or for another role.
    """
    turns = conversations.select("conv_id", "turn", "role", "text").distinct().join(maximal_conversations(conversations), "conv_id")
    ordered = F.array_sort(F.collect_list(F.struct("turn", escaped(F.coalesce("role", F.lit("user"))).alias("role"), escaped(F.coalesce("text", F.lit(""))).alias("text"))))
    def piece(turn):
        return F.concat(F.lit("<|"), turn["role"], F.lit("|>\n"), turn["text"], F.lit("<|end|>\n"))

    return turns.groupBy("conv_id", "n_turns").agg(ordered.alias("turns")).select(
        "conv_id", "n_turns", F.array_join(F.transform("turns", piece), "").alias("text")
    )


def chat_texts(spark, data_dir: str) -> DataFrame:
    """Training texts of all logged conversations, without the snapshots that a longer log contains."""
    return rendered_conversations(spark.read.parquet(f"{data_dir}/conversations.parquet"))
