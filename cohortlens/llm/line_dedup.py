"""Line dedup: drop lines that stand, with at most one word changed, earlier in the corpus.

Two lines are within one word of each other exactly if leaving one word out of
one of them, or of both at the same place, makes them equal. So every line emits
a hashed key for each place, once with the word there left out and once with
none left out, and lines that share a key are compared. As that is many keys,
a line emits only those that can matter: one changed word leaves a half as it
was, so a line that shares a half with another one emits the places of the other half.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortlens.llm.storage import written
from cohortlens.llm.text_arrays import blocks, mix, span_hashes, text_bytes, words

#: Shorter lines are dropped only if they are repeated word for word.
LEAST_WORDS = 8


def _line_words(texts: pa.Array) -> Iterator[tuple[int, int, np.ndarray, np.ndarray, np.ndarray]]:
    """Blocks of texts: first and last text, word hashes, first word of each line (one more at the end), text of each line."""
    data, offsets = text_bytes(texts)
    for i, j in blocks(offsets):
        part, ends = data[offsets[i] : offsets[j]], offsets[i : j + 1] - offsets[i]
        hashes, starts, _, _ = words(part, ends)
        # Empty texts have one line that begins where the next text does.
        begins = np.concatenate([ends[:-1], np.flatnonzero(part == ord("\n")) + 1])
        text = np.concatenate([np.arange(j - i), np.searchsorted(ends, begins[j - i :] - 1, "right") - 1])
        order = np.lexsort((begins, text))
        begins, text = begins[order], text[order]
        yield i, j, hashes, np.append(np.searchsorted(starts, begins), len(hashes)), text


def _numbered(text: np.ndarray) -> np.ndarray:
    """Number of each line within its text."""
    first = np.searchsorted(text, text)
    return np.arange(len(text)) - first


def _list_lines(batches: Iterator[pa.RecordBatch], least_words: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        ids = batch.column("doc_id").to_numpy(zero_copy_only=False)
        for i, _, hashes, first, text in _line_words(batch.column("text")):
            a, b = first[:-1], first[1:]
            size = b - a
            halves = []
            # As the longer or an equal line of a pair, and as the shorter one: halves of a line of `longer` words.
            for longer in (size, size + 1):
                cut = longer // 2
                tag = (longer * 2).astype(np.uint64)
                halves += [mix(span_hashes(hashes, a, np.minimum(a + cut, b)) + tag), mix(span_hashes(hashes, np.maximum(b - longer + cut, a), b) + tag + np.uint64(1))]
            whole = span_hashes(hashes, a, b)
            paired = size + 1 >= least_words
            flat = pa.ListArray.from_arrays(np.append(0, np.cumsum(4 * paired)).astype(np.int32), np.stack(halves, axis=1)[paired].ravel().view(np.int64))
            other = mix(span_hashes(mix(hashes), a, b))
            yield pa.RecordBatch.from_arrays(
                [pa.array(ids[i:][text]), pa.array(_numbered(text)), pa.array(size), pa.array(whole.view(np.int64)), pa.array(other.view(np.int64)), flat],
                ["doc_id", "line", "n_words", "key_a", "key_b", "halves"],
            )


def _fetch_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Word hashes of the asked lines, and which of a line's four halves are ``shared``, one bit for each."""
    for batch in batches:
        ids, asked = batch.column("doc_id").to_numpy(), batch.column("asked")
        for i, j, hashes, first, text in _line_words(batch.column("text")):
            lists = asked.slice(i, j - i)
            codes = lists.flatten().to_numpy()
            row = np.searchsorted(text, np.repeat(np.arange(j - i), lists.value_lengths().to_numpy())) + (codes >> 2)
            shared = np.zeros(len(text), dtype=np.int32)
            np.bitwise_or.at(shared, row, (1 << (codes & 3)).astype(np.int32))
            # Each slice stays small, however many lines were asked for.
            for rows in np.array_split(np.flatnonzero(shared), max(1, len(row) // 5000)):
                size = first[rows + 1] - first[rows]
                word = np.repeat(first[rows] - np.cumsum(size) + size, size) + np.arange(size.sum())
                lines = pa.ListArray.from_arrays(np.append(0, np.cumsum(size)).astype(np.int32), hashes[word].view(np.int64))
                yield pa.RecordBatch.from_arrays([pa.array(ids[i:][text[rows]]), pa.array(_numbered(text)[rows]), pa.array(shared[rows]), lines], ["doc_id", "line", "shared", "words"])


def _variants(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Keys of each line for every place outside a shared half."""
    for batch in batches:
        for start in range(0, batch.num_rows, 2000):
            part = batch.slice(start, 2000)
            hashes = part.column("words").flatten().to_numpy().view(np.uint64)
            sizes = part.column("words").value_lengths().to_numpy().astype(np.int64)
            begins = np.cumsum(sizes) - sizes
            shared = part.column("shared").to_numpy()
            for half in range(4):
                # A shorter line leaves nothing out and has one more place, after its last word.
                left_out, places = (1, sizes) if half < 2 else (0, sizes + 1)
                low, high = (places // 2, places) if half % 2 == 0 else (0 * places, places // 2)
                count = np.where(shared >> half & 1, high - low, 0)
                row = np.repeat(np.arange(len(sizes)), count)
                here = (begins + low - np.cumsum(count) + count)[row] + np.arange(len(row))
                left = span_hashes(hashes, begins[row], here) * np.uint64(0x9E3779B97F4A7C15)
                keys = mix(left + span_hashes(hashes, here + left_out, (begins + sizes)[row]))
                at = pa.array(row)
                yield pa.RecordBatch.from_arrays([pa.array(keys.view(np.int64)), part.column("doc_id").take(at), part.column("line").take(at)], ["variant", "doc_id", "line"])


def within_one_word(a: np.ndarray, b: np.ndarray) -> bool:
    """Whether one word changed, added or left out at most turns ``a`` into ``b``."""
    if len(a) < len(b):
        a, b = b, a
    if len(a) - len(b) > 1:
        return False
    differ = np.flatnonzero(a[: len(b)] != b)
    first = int(differ[0]) if len(differ) else len(b)
    return np.array_equal(a[first + 1 :], b[first + (len(a) == len(b)) :])


def _verify(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        near = [within_one_word(a.values.to_numpy(), b.values.to_numpy()) for a, b in zip(batch.column("words"), batch.column("earlier_words"))]
        yield batch.select(["doc_id", "line"]).filter(pa.array(near, pa.bool_()))


def repeated_lines(documents: DataFrame, least_words: int = LEAST_WORDS) -> DataFrame:
    """Every line to drop: ``doc_id, line`` (from 0).

    A line goes if an earlier one, in order of ``doc_id`` and line, has the same
    words or, for a line of ``least_words`` or more, if one word changed, added
    or left out turns one into the other. Lines are judged on the input. Blank
    lines and null texts have no words and stay.
    """
    texts = documents.select("doc_id", "text")
    listed = partial(_list_lines, least_words=least_words)
    lines = texts.mapInArrow(listed, "doc_id long, line long, n_words long, key_a long, key_b long, halves array<long>")
    lines = written(lines.where("n_words > 0"), "lines")
    key = ["key_a", "key_b"]
    own = F.struct("doc_id", "line")
    first = written(lines.groupBy(*key).agg(F.min(F.struct("doc_id", "line", "n_words", "halves")).alias("first")).select(*key, "first.*"), "first_lines")
    halves = first.select("doc_id", "line", "n_words", F.posexplode("halves").alias("place", "half"))
    # A line one word short of the least is compared only as the shorter one.
    halves = halves.where((F.col("n_words") >= least_words) | (F.col("place") >= 2)).drop("n_words")
    shared = halves.groupBy("half").agg(F.count("*").alias("n")).where("n > 1")
    asked = halves.join(shared, "half", "left_semi").groupBy("doc_id").agg(F.collect_list(F.col("line") * 4 + F.col("place")).alias("asked"))
    compared = written(texts.join(asked, "doc_id").mapInArrow(_fetch_words, "doc_id long, line long, shared int, words array<long>"), "line_words")

    variants = compared.mapInArrow(_variants, "variant long, doc_id long, line long")
    earliest = variants.groupBy("variant").agg(F.min(own).alias("earlier"))
    pairs = variants.join(earliest, "variant").where(own > F.col("earlier")).select("doc_id", "line", "earlier.*").toDF("doc_id", "line", "earlier_doc", "earlier_line").distinct()
    compared = compared.drop("shared")
    other = compared.toDF("earlier_doc", "earlier_line", "earlier_words")
    near = pairs.join(compared.where(F.size("words") >= least_words), ["doc_id", "line"]).join(other, ["earlier_doc", "earlier_line"])
    near = near.mapInArrow(_verify, "doc_id long, line long").distinct().select(own.alias("first"), F.lit(True).alias("near"))
    dropped = first.select(*key, own.alias("first")).join(near, "first", "left")
    return lines.join(dropped, key).where(F.col("near") | (own != F.col("first"))).select("doc_id", "line")


def without_repeated_lines(documents: DataFrame, least_words: int = LEAST_WORDS) -> DataFrame:
    """Texts without their repeated lines: ``doc_id, text, n_lines, n_removed``, one row per document."""
    gone = repeated_lines(documents, least_words).groupBy("doc_id").agg(F.collect_set("line").alias("gone"))
    lines = F.split(F.coalesce("text", F.lit("")), "\n")
    joined = documents.select("doc_id", lines.alias("lines")).join(gone, "doc_id", "left")
    stay = F.array_except(F.sequence(F.lit(0).cast("long"), F.size("lines").cast("long") - 1), "gone")
    kept = F.when(F.col("gone").isNull(), F.col("lines")).otherwise(F.transform(stay, lambda k: F.get("lines", k.cast("int"))))
    return joined.select(
        "doc_id",
        F.array_join(kept, "\n").alias("text"),
        F.size("lines").cast("long").alias("n_lines"),
        F.coalesce(F.size("gone"), F.lit(0)).cast("long").alias("n_removed"),
    )


def line_dedup_report(spark, data_dir: str) -> DataFrame:
    """Lines removed from each document and a digest of the text that stays."""
    found = without_repeated_lines(spark.read.parquet(f"{data_dir}/documents.parquet"))
    return found.select("doc_id", "n_lines", "n_removed", F.sha2("text", 256).alias("kept_sha256"))
