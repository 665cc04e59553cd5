"""Near-duplicate documents by HyperMinHash registers, banding and exact verification.

A document is its set of distinct word shingles. Hashes of the shingles fall
into 128 buckets; each bucket keeps the smallest hash, compressed to 16 bits:
its count of leading zeros and the ten bits after them. Four registers make one
band key of 64 bits, and documents that agree in a band are candidates. The
registers also give an estimate of the similarity, corrected for registers that
agree by chance, which rules out most candidates before their sets are compared.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortlens.llm.components import connected_components
from cohortlens.llm.storage import written
from cohortlens.llm.text_arrays import blocks, mix, shingles, text_bytes, words

REGISTERS = 128
BAND = 4
MANTISSA_BITS = 10
#: An estimate from 128 registers is further below the truth than this less than once in 10**9 cases.
MARGIN = 0.25

# Where a register takes its value from, in order of preference: itself, then the others in an order of its own.
_BORROW = np.argsort(np.random.default_rng(1618).random((REGISTERS, REGISTERS)) - np.eye(REGISTERS), axis=1)


def shingle_sets(texts: pa.Array, length: int) -> Iterator[np.ndarray]:
    """Sorted distinct shingle hashes of each text; fewer words than ``length`` count as one shingle."""
    data, offsets = text_bytes(texts)
    for i, j in blocks(offsets):
        hashes, _, _, first = words(data[offsets[i] : offsets[j]], offsets[i : j + 1] - offsets[i])
        runs = shingles(hashes, length)
        for a, b in zip(first[:-1], first[1:]):
            if b - a >= length:
                yield np.unique(runs[a : b - length + 1])
            elif b > a:
                yield shingles(hashes[a:b], b - a) + np.uint64(b - a)
            else:
                yield np.zeros(0, dtype=np.uint64)


def registers(hashes: np.ndarray) -> np.ndarray:
    """HyperMinHash registers of a sorted, non-empty set of hashes."""
    bucket = (hashes >> np.uint64(57)).astype(np.int64)
    first = np.searchsorted(bucket, np.arange(REGISTERS))
    filled = (first < len(bucket)) & (bucket[np.minimum(first, len(bucket) - 1)] == np.arange(REGISTERS))
    rest = (hashes[np.minimum(first, len(bucket) - 1)] & np.uint64((1 << 57) - 1)).astype(np.float64) + 1
    # A double holds the position of the leading one in its exponent and the bits after it in its mantissa.
    packed = (rest.view(np.uint64) >> np.uint64(52 - MANTISSA_BITS)) - np.uint64(1023 << MANTISSA_BITS)
    packed = packed[_BORROW[np.arange(REGISTERS), filled[_BORROW].argmax(axis=1)]]
    return packed.astype(np.uint16)


def _sign(length: int):
    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes, keys, bands = [], [], []
            for found in shingle_sets(batch.column("text"), length):
                sizes.append(len(found))
                keys.append([int(mix(found).sum()), int(mix(found + np.uint64(1)).sum())])
                bands.append(registers(found).view(np.int64) if len(found) else np.zeros(0, dtype=np.int64))
            keys = np.array(keys, dtype=np.uint64).reshape(-1, 2).view(np.int64)
            ends = np.cumsum([0, *map(len, bands)], dtype=np.int32)
            flat = np.concatenate(bands) if bands else np.zeros(0, dtype=np.int64)
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(sizes, pa.int64()), pa.array(keys[:, 0]), pa.array(keys[:, 1]), pa.ListArray.from_arrays(ends, flat)],
                ["doc_id", "n_shingles", "key_a", "key_b", "bands"],
            )

    return sign


def _sets(length: int):
    def sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = pa.array([x.tobytes() for x in shingle_sets(batch.column("text"), length)], pa.binary())
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), found], ["doc_id", "shingles"])

    return sets


def estimated_similarity(a: np.ndarray, b: np.ndarray, size_a: np.ndarray, size_b: np.ndarray) -> np.ndarray:
    """Jaccard similarity from registers, less the share that agrees by chance.

    Least hashes of sets of n and m elements are exponential with rates n and
    m; two independent ones fall in the same register value with probability
    about 0.68 * n * m / (n + m)**2 / 2**mantissa bits.
    """
    agree = (a == b).mean(axis=1)
    chance = 0.68 * size_a * size_b / (size_a + size_b) ** 2 / 2**MANTISSA_BITS
    return (agree - chance) / (1 - chance)


def _likely(percent: int):
    def likely(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                sides = [batch.column(c).flatten().to_numpy().view(np.uint16).reshape(-1, REGISTERS) for c in ("bands_a", "bands_b")]
                sizes = [batch.column(c).to_numpy().astype(float) for c in ("size_a", "size_b")]
                kept = estimated_similarity(*sides, *sizes) >= percent / 100 - MARGIN
                yield pa.RecordBatch.from_arrays([batch.column("a"), batch.column("b")], ["a", "b"]).filter(pa.array(kept))

    return likely


def _linked(percent: int):
    def linked(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            kept = []
            for a, b in zip(batch.column("shingles_a"), batch.column("shingles_b")):
                a, b = (np.frombuffer(x.as_buffer(), dtype=np.uint64) for x in (a, b))
                both = np.concatenate([a, b])
                both.sort(kind="stable")
                shared = int((both[1:] == both[:-1]).sum())
                kept.append(100 * shared >= percent * (len(both) - shared))
            yield pa.RecordBatch.from_arrays([batch.column("a"), batch.column("b")], ["a", "b"]).filter(pa.array(kept, pa.bool_()))

    return linked


def _cells(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    count = np.zeros(CELLS, dtype=np.int64)
    for batch in batches:
        for found in batch.column("shingles"):
            count += np.bincount((np.frombuffer(found.as_buffer(), dtype=np.uint64) % np.uint64(CELLS)).astype(np.int64), minlength=CELLS)
    used = np.flatnonzero(count)
    yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(count[used])], ["cell", "uses"])


def _rarest(percent: int, uses: np.ndarray):
    def rarest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows, kept, places, sizes = [], [], [], []
            for row, found in enumerate(batch.column("shingles")):
                found = np.frombuffer(found.as_buffer(), dtype=np.uint64)
                prefix = len(found) - -(-percent * len(found) // 100) + 1
                kept.append(found[np.lexsort((found, uses[(found % np.uint64(CELLS)).astype(np.int64)]))[:prefix]])
                rows.append(np.full(prefix, row))
                places.append(np.arange(prefix))
                sizes.append(len(found))
            if rows:
                at = np.concatenate(rows)
                yield pa.RecordBatch.from_arrays(
                    [
                        batch.column("doc_id").take(pa.array(at)),
                        batch.column("component").take(pa.array(at)),
                        pa.array(np.array(sizes)[at]),
                        pa.array(np.array(sizes)[at] - np.concatenate(places)),
                        pa.array(np.concatenate(kept).view(np.int64)),
                    ],
                    ["doc_id", "component", "size", "remaining", "shingle"],
                )

    return rarest


#: Buckets of up to this many documents are compared pair by pair.
SMALL_BUCKET = 8
#: Cells of the table of shingle frequencies that tasks receive: half a megabyte, whatever the corpus.
CELLS = 1 << 16


def near_duplicate_groups(documents: DataFrame, percent: int = 80, words_in_shingle: int = 5) -> DataFrame:
    """Group documents whose shingle sets have a Jaccard similarity of ``percent`` / 100 or more.

    ``documents`` needs ``doc_id`` (unique, not null) and ``text``. Words are
    runs without ASCII white space, A-Z folded to lower case. A text with fewer
    words than a shingle is one shingle; a null or blank text has none and is
    linked with nothing. Groups are connected: a document belongs to all that
    it reaches over links. Returns ``doc_id, n_shingles, component_id`` (the
    smallest id of the group) and ``kept`` (whether that is the document itself).

    Documents with equal sets are one class, and only its first document is
    compared. Small buckets are compared pair by pair and large ones with their
    first document, which joins most near copies. Links between the groups
    left in large buckets are then found exactly: two linked sets share one of
    their rarest shingles, so only documents that do are compared.
    """
    texts = documents.select("doc_id", "text")
    signed = written(
        texts.mapInArrow(_sign(words_in_shingle), "doc_id long, n_shingles long, key_a long, key_b long, bands array<long>"), "signatures"
    )
    key = ["key_a", "key_b", "n_shingles"]
    first = signed.where("n_shingles > 0").groupBy(*key).agg(F.min("doc_id").alias("class_id"))
    classes = written(signed.join(first.select("class_id"), signed.doc_id == F.col("class_id"), "left_semi"), "classes")

    banded = classes.select("doc_id", F.posexplode("bands").alias("band", "value"))
    buckets = banded.groupBy("band", "value").agg(F.min("doc_id").alias("leader"), F.count("*").alias("size")).where("size > 1")
    members = written(banded.join(buckets, ["band", "value"]), "buckets")
    small = members.where(F.col("size") <= SMALL_BUCKET)
    pairs = small.alias("x").join(small.alias("y"), ["band", "value"]).where("x.doc_id > y.doc_id").selectExpr("x.doc_id as a", "y.doc_id as b")
    led = members.where((F.col("size") > SMALL_BUCKET) & (F.col("doc_id") != F.col("leader"))).selectExpr("doc_id as a", "leader as b")
    sets = written(
        texts.join(members.select("doc_id").distinct(), "doc_id").mapInArrow(_sets(words_in_shingle), "doc_id long, shingles binary"), "shingles"
    )

    def side(table: DataFrame, name: str, *columns: tuple[str, str]) -> DataFrame:
        return table.select(F.col("doc_id").alias(name), *(F.col(c).alias(f"{to}_{name}") for c, to in columns))

    def verified(candidates: DataFrame) -> DataFrame:
        signs = [("bands", "bands"), ("n_shingles", "size")]
        likely = (
            candidates.distinct()
            .join(side(classes, "a", *signs), "a")
            .join(side(classes, "b", *signs), "b")
            .mapInArrow(_likely(percent), "a long, b long")
        )
        full = [("shingles", "shingles")]
        return likely.join(side(sets, "a", *full), "a").join(side(sets, "b", *full), "b").mapInArrow(_linked(percent), "a long, b long")

    links = written(verified(pairs.unionAll(led)), "links")
    groups = written(connected_components(links), "groups")

    large = members.where(F.col("size") > SMALL_BUCKET).join(groups.withColumnRenamed("id", "doc_id"), "doc_id", "left")
    large = large.withColumn("component", F.coalesce("component", "doc_id"))
    apart = large.groupBy("band", "value").agg(F.min("component").alias("low"), F.max("component").alias("high")).where("low < high")
    open_documents = large.join(apart, ["band", "value"], "left_semi").select("doc_id", "component").distinct()
    open_sets = written(sets.join(open_documents, "doc_id"), "open")
    uses = np.zeros(CELLS, dtype=np.int64)
    for cell, count in open_sets.mapInArrow(_cells, "cell long, uses long").groupBy("cell").agg(F.sum("uses")).collect():
        uses[cell] = count
    rare = written(open_sets.mapInArrow(_rarest(percent, uses), "doc_id long, component long, size long, remaining long, shingle long"), "rare")
    across = rare.alias("x").join(rare.alias("y"), "shingle").where("x.component < y.component")
    # From the rarest shingle that both hold on, they can share no more than either has left.
    across = across.where(F.expr(f"{100 + percent} * least(x.remaining, y.remaining) >= {percent} * (x.size + y.size)"))
    late = written(verified(across.selectExpr("x.doc_id as a", "y.doc_id as b")), "late_links")
    if not late.isEmpty():
        groups = written(connected_components(links.unionAll(late)), "groups")

    of_class = first.join(groups, F.col("class_id") == F.col("id"), "left").select(*key, F.coalesce("component", "class_id").alias("component_id"))
    return (
        signed.select("doc_id", *key)
        .join(of_class, key, "left")
        .select("doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id"))
        .withColumn("kept", F.col("doc_id") == F.col("component_id"))
    )


def near_duplicate_report(spark, data_dir: str) -> DataFrame:
    """Group of every document under links of 85 % shared five-word shingles, and whether it stays."""
    return near_duplicate_groups(spark.read.parquet(f"{data_dir}/documents.parquet"), percent=85)
