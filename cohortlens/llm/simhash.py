"""Near-duplicate documents by SimHash fingerprints that differ in a few bits.

Fingerprints are cut into as many segments as bits may differ, one segment
fewer than an index of equal segments needs. Two linked fingerprints then agree
in a segment, or differ in exactly one bit of every segment. So each fingerprint
is indexed by its segments and by the variants of its first segment with one bit
left out. Each variant is narrowed by a part of the remaining bits that has to be
equal as well. Equal variants are joined and the distance is verified.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cohortlens.llm.components import connected_components
from cohortlens.llm.storage import written

BITS = 64
#: Shingles whose bits are counted at once.
BLOCK_SHINGLES = 1 << 16


def fingerprint(text: str | None, length: int) -> int:
    """Bits set in more than half the hashes of the text's shingles; 0 without words."""
    words = (text or "").encode().lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum(np.fromiter(map(len, words), dtype=np.int64, count=len(words)) + 1) - 1
    length = min(length, len(words))
    starts = np.concatenate([[0], ends[:-1] + 1])[: len(words) - length + 1]
    ends = ends[length - 1 :]
    votes = np.zeros(BITS, dtype=np.int64)
    for i in range(0, len(starts), BLOCK_SHINGLES):
        spans = zip(starts[i : i + BLOCK_SHINGLES].tolist(), ends[i : i + BLOCK_SHINGLES].tolist())
        hashes = np.array([xxhash.xxh64_intdigest(joined[a:b], 42) for a, b in spans], dtype=">u8")
        votes += np.unpackbits(hashes.view(np.uint8)).reshape(-1, BITS).sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * votes > len(starts)).view(">i8")[0])


def _sign(length: int):
    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [fingerprint(text.as_py(), length) for text in batch.column("text")]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(found, pa.int64())], ["doc_id", "fingerprint"])

    return sign


def _cut(bits: list[int], parts: int) -> list[list[int]]:
    return [part.tolist() for part in np.array_split(np.array(bits, dtype=int), parts)]


def variants(distance: int) -> list[int]:
    """Masks such that fingerprints within ``distance`` (at least 1) are equal under one of them.

    Either some segment is equal, and the other bits hold all differences: one of
    ``distance + 1`` parts of them is equal. Or each segment has one difference:
    then the first is equal without one of its bits, and so is one of
    ``distance`` parts of the others.
    """
    every = list(range(BITS))
    segments = _cut(every, distance)
    kept = [segment + part for segment in segments for part in _cut([b for b in every if b not in segment], distance + 1)]
    rest = [b for b in every if b not in segments[0]]
    kept += [[b for b in segments[0] if b != left_out] + part for left_out in segments[0] for part in _cut(rest, distance)]
    masks = {sum(1 << b for b in bits) for bits in kept}
    return [mask - (1 << BITS) if mask >> (BITS - 1) else mask for mask in sorted(masks)]


def _near(a: str, b: str, distance: int) -> Column:
    return F.bit_count(F.col(a).bitwiseXOR(F.col(b))) <= distance


def simhash_groups(documents: DataFrame, distance: int = 4, words_in_shingle: int = 4) -> DataFrame:
    """Group documents whose fingerprints differ in at most ``distance`` bits.

    ``documents`` needs ``doc_id`` (unique, not null) and ``text``; further
    columns are ignored. Words are runs without ASCII white space, A-Z folded to
    lower case; a text with fewer words than a shingle is one shingle. A null or
    blank text has the fingerprint 0 and is linked like any other. Groups are
    connected: a document belongs to all that it reaches over links. Returns
    ``doc_id, fingerprint`` and ``component_id`` (the smallest id of the group).

    Only distinct fingerprints are compared, so copies cost nothing. Each one is
    compared with one member of every set of equal variants; only fingerprints that
    these links leave in different groups are then compared with each other.
    """
    signed = written(documents.select("doc_id", "text").mapInArrow(_sign(words_in_shingle), "doc_id long, fingerprint long"), "fingerprints")
    distinct = signed.groupBy("fingerprint").agg(F.min("doc_id").alias("first_id"))

    masks = F.array(*map(F.lit, variants(distance)))
    indexed = distinct.select("fingerprint", F.posexplode(masks).alias("variant", "mask"))
    indexed = indexed.select("fingerprint", F.xxhash64("variant", F.col("fingerprint").bitwiseAND(F.col("mask"))).alias("key"))
    # The key scrambles the order, so that each set picks a member of its own.
    equal = Window.partitionBy("key")
    scrambled = F.min(F.col("fingerprint").bitwiseXOR(F.col("key"))).over(equal)
    sets = indexed.select("key", "fingerprint", scrambled.bitwiseXOR(F.col("key")).alias("picked"), F.count("*").over(equal).alias("size"))
    sets = written(sets.where("size > 1"), "equal_variants")
    links = written(sets.where("fingerprint <> picked").where(_near("fingerprint", "picked", distance)).selectExpr("fingerprint as a", "picked as b").distinct(), "links")
    groups = written(connected_components(links), "groups")

    # In a set of two, both have been compared.
    grouped = sets.where("size > 2").join(groups, F.col("fingerprint") == F.col("id"), "left")
    grouped = grouped.select("key", "fingerprint", F.coalesce("component", "fingerprint").alias("component"))
    apart = grouped.groupBy("key").agg(F.min("component").alias("low"), F.max("component").alias("high")).where("low < high")
    open_sets = written(grouped.join(apart.select("key"), "key", "left_semi"), "open_variants")
    across = open_sets.alias("x").join(open_sets.alias("y"), "key").where("x.component < y.component").where(_near("x.fingerprint", "y.fingerprint", distance))
    late = written(across.selectExpr("x.fingerprint as a", "y.fingerprint as b").distinct(), "late_links")
    if not late.isEmpty():
        groups = written(connected_components(links.unionAll(late)), "groups")

    placed = distinct.join(groups, F.col("fingerprint") == F.col("id"), "left").withColumn("component", F.coalesce("component", "fingerprint"))
    first = placed.groupBy("component").agg(F.min("first_id").alias("component_id"))
    component_of = placed.join(first, "component").select("fingerprint", "component_id")
    return signed.join(component_of, "fingerprint").select("doc_id", "fingerprint", "component_id")


def simhash_report(spark, data_dir: str) -> DataFrame:
    """Fingerprint of every document in hexadecimal, and its group at four differing bits."""
    groups = simhash_groups(spark.read.parquet(f"{data_dir}/documents.parquet"))
    return groups.withColumn("fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")))
