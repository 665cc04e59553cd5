"""Exact substring dedup: remove long byte strings that an earlier document already holds.

A suffix array over every byte of a corpus would shuffle many times its size.
This one is sparse. Of each window of ``length`` bytes only the suffix at its
anchor, the position whose leading 16 bytes hash least, is kept: equal windows
have equal anchors wherever they stand. Consecutive windows with one anchor
form one suffix record, so about one byte in seventeen has a record.

1. ``suffix_records`` cuts the texts into records.
2. Sampled splitters range-partition the records by a hash of their leading
   bytes, so equal leads always share a bucket; each bucket is sorted key by key, where a further key orders only what is still
   tied. A record whose windows all stand in an earlier document is settled.
   Leading bytes so common that they alone would fill a bucket are dealt by
   content instead, after each batch of texts has settled its own repeats.
3. The few records that share only their leading bytes with an earlier
   document lie where a repeated passage begins or ends. Their bytes are
   fetched and their windows are sorted and compared one by one. Where very
   many records share their leading bytes, each window is dealt by its own hash.
4. The covered bytes are cut out of each document.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortlens.llm.storage import written
from cohortlens.llm.text_arrays import (
    blocks,
    byte_span_hashes,
    group_starts,
    leading_words,
    mix,
    multikey_order,
    sliding_minimum,
    spread,
    text_bytes,
)

LEAD = 16
_POSITION = np.uint64((1 << 24) - 1)
_BLOCK = 1 << 18
#: Suffix records in a bucket, about; a task holds one bucket in memory.
BUCKET_RECORDS = 500_000
#: Records with equal leading bytes that one task compares; the windows of larger groups are dealt over many tasks.
GROUP_RECORDS = 20_000
#: Bytes of text, and records, that a task works on at once.
_PIECE = 1 << 23
_FETCHED = 1 << 15
#: Texts whose suffixes choose the splitters between buckets.
SAMPLED_TEXTS = 2_000


def suffix_records(data: np.ndarray, offsets: np.ndarray, length: int):
    """Anchored suffixes of some texts: text number, first window, number of windows, lead hash, content hash."""
    windows = len(data) - length + 1
    if windows < 1:
        return tuple(np.zeros(0, dtype=np.int64) for _ in range(3)) + tuple(np.zeros(0, dtype=np.uint64) for _ in range(2))
    eight = leading_words(data)
    lead = eight[:-8] * np.uint64(0x9E3779B97F4A7C15)
    lead ^= lead >> np.uint64(31)
    lead += eight[8:] * np.uint64(0xC2B2AE3D27D4EB4F)
    lead ^= lead >> np.uint64(29)
    lead *= np.uint64(0xD6E8FEB86659FD93)
    least = sliding_minimum((lead & ~_POSITION) | (np.arange(len(lead), dtype=np.uint64) & _POSITION), length - LEAD + 1)
    anchor = least[:windows] & _POSITION
    sizes = np.diff(offsets)
    last = np.repeat(offsets[1:] - length, sizes)[:windows]
    inside = last >= np.arange(windows)
    first = np.ones(windows, dtype=bool)
    first[1:] = (anchor[1:] != anchor[:-1]) | (last[1:] != last[:-1]) | (inside[1:] != inside[:-1])
    starts = np.flatnonzero(first)
    counts = np.diff(np.append(starts, windows))
    kept = inside[starts]
    starts, counts = starts[kept], counts[kept]
    # Positions are kept modulo 2**24; the anchor lies within one window of the start.
    at = starts + ((anchor[starts].astype(np.int64) - starts) & int(_POSITION))
    text = np.repeat(np.arange(len(sizes)), sizes)[starts]
    content = byte_span_hashes(data, starts, starts + counts - 1 + length)
    return text, starts - offsets[text], counts, mix(lead[at]), content


def _pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Slices of the batches with a bounded size of text, or one longer text."""
    for batch in batches:
        for i, j in blocks(text_bytes(batch.column("text"))[1], _PIECE):
            yield batch.slice(i, j - i)


@dataclass(frozen=True)
class Buckets:
    """How suffix records are dealt: by ranges of their lead hash, and the most common leads by content."""

    splitters: np.ndarray
    common: np.ndarray
    common_buckets: int

    @property
    def ranges(self) -> int:
        return len(self.splitters) + 1

    def of(self, records: np.ndarray) -> np.ndarray:
        """Bucket of each record of a batch; negative if the batch itself holds its content in an earlier document."""
        bucket = np.searchsorted(self.splitters, records[0], "right").astype(np.int32)
        rows = np.flatnonzero(np.isin(records[0], self.common)) if len(self.common) else []
        if len(rows):
            lead, content, doc = records[:3, rows]
            bucket[rows] = self.ranges + (content.view(np.uint64) % np.uint64(self.common_buckets)).astype(np.int32)
            order = np.lexsort((doc, content, lead))
            same = group_starts(lead[order], content[order])
            later = doc[order] > spread(doc[order][same], same, len(order))
            bucket[rows[order[later]]] = -1 - int(mix(doc[:1].view(np.uint64))[0] >> np.uint64(34))
        return bucket


def _cut(length: int, buckets: Buckets):
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Suffix records by bucket, packed: a row holds the records of one bucket from one piece of a batch."""
        for batch in _pieces(batches):
            data, offsets = text_bytes(batch.column("text"))
            ids = batch.column("doc_id").to_numpy(zero_copy_only=False)
            found = []
            for i, j in blocks(offsets, _BLOCK):
                text, start, count, lead, content = suffix_records(data[offsets[i] : offsets[j]], offsets[i : j + 1] - offsets[i], length)
                found.append(np.stack([lead.view(np.int64), content.view(np.int64), ids[i:j][text], start * 64 + count]))
            records = np.concatenate(found, axis=1)
            bucket = buckets.of(records)
            order = np.argsort(bucket, kind="stable")
            records, bucket = records[:, order], bucket[order]
            starts = group_starts(bucket)
            packed = [np.ascontiguousarray(records[:, a:b]).tobytes() for a, b in zip(starts, np.append(starts[1:], len(bucket)))]
            yield pa.RecordBatch.from_arrays([pa.array(bucket[starts]), pa.array(packed, pa.binary())], ["bucket", "records"])

    return cut


def _sampled_buckets(texts: DataFrame, length: int) -> Buckets:
    """Buckets of about ``BUCKET_RECORDS`` suffixes, from a sample of the texts."""
    size, count = texts.agg(F.coalesce(F.sum(F.octet_length("text")), F.lit(0)), F.count("*")).first()
    buckets = max(1, round(size / (length - LEAD + 1) * 2 / BUCKET_RECORDS))

    def leads(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            data, offsets = text_bytes(batch.column("text"))
            for i, j in blocks(offsets, _BLOCK):
                lead = suffix_records(data[offsets[i] : offsets[j]], offsets[i : j + 1] - offsets[i], length)[3]
                yield pa.RecordBatch.from_arrays([pa.array(lead.view(np.int64))], ["lead"])

    sample = texts.sample(min(1.0, SAMPLED_TEXTS / max(count, 1)), seed=7).mapInArrow(leads, "lead long")
    shares = [k / buckets for k in range(1, buckets)]
    found = sample.agg(F.percentile_approx("lead", F.array(*map(F.lit, shares)), F.lit(10_000))).first()[0] if shares else []
    splitters, times = np.unique(np.array(found or [], dtype=np.int64), return_counts=True)
    # A splitter that comes twice is a lead with at least a whole bucket of records.
    return Buckets(splitters, splitters[times > 1], int(times[times > 1].sum()))


def _whole_groups(batches: Iterator[pa.RecordBatch], key: str) -> Iterator[pa.Table]:
    """Regroup batches sorted by ``key`` so that no group of equal keys is divided."""
    held: list[pa.RecordBatch] = []
    for batch in batches:
        if not batch.num_rows:
            continue
        keys = batch.column(key).to_numpy()
        cut = int(np.searchsorted(keys, keys[-1], "left"))
        if cut or (held and held[-1].column(key)[-1].as_py() != keys[0]):
            yield pa.Table.from_batches([*held, batch.slice(0, cut)])
            held = []
        held.append(batch.slice(cut))
    if held:
        yield pa.Table.from_batches(held)


def _settle(ranges: int, group_records: int):
    def settle(key: tuple[pa.Scalar, ...], table: pa.Table) -> pa.Table:
        """Sort the suffixes of one bucket; tell covered ones from those to compare in full.

        ``lead`` comes back null for a covered record. Of the others only the first
        document with each content is returned, as it stands for the later ones;
        ``common`` says that too many share their lead for one task.
        """
        bucket = key[0].as_py()
        parts = [np.frombuffer(x.as_buffer(), dtype=np.int64).reshape(4, -1) for x in table.column("records")]
        lead, content, doc, windows = np.concatenate(parts, axis=1)
        if bucket < 0:
            every = np.ones(len(doc), dtype=bool)
            return _marks(doc, windows, lead, every, ~every)
        if bucket < ranges:
            order = np.argsort(lead)
            starts = group_starts(lead[order])
            order = order[spread(np.diff(np.append(starts, len(order))) > 1, starts, len(order))]
            lead, content, doc, windows = (x[order] for x in (lead, content, doc, windows))
        order = multikey_order([lead, content, doc])
        lead, content, doc, windows = (x[order] for x in (lead, content, doc, windows))
        if not len(doc):
            none = np.zeros(0, dtype=bool)
            return _marks(doc, windows, lead, none, none)
        same, group = group_starts(lead, content), group_starts(lead)
        covered = doc > spread(doc[same], same, len(doc))
        if bucket < ranges:
            differ = [np.minimum.reduceat(x, group) != np.maximum.reduceat(x, group) for x in (content, doc)]
            kept = covered | spread(differ[0] & differ[1], group, len(doc))
            common = spread(np.add.reduceat(~covered, group, dtype=np.int64) > group_records, group, len(doc))
        else:
            # Other contents with this lead lie in other buckets.
            kept = common = np.ones(len(doc), dtype=bool)
        return _marks(*(x[kept] for x in (doc, windows, lead, covered, common)))

    return settle


def _marks(doc: np.ndarray, windows: np.ndarray, lead: np.ndarray, covered: np.ndarray, common: np.ndarray) -> pa.Table:
    return pa.table({"doc_id": doc, "windows": windows, "lead": pa.array(lead, mask=covered), "common": common})


def _fetch(length: int):
    def fetch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """The bytes of the records to compare in full; a record with a common lead comes as single windows, led by their hash."""
        for batch in _pieces(batches):
            data, offsets = text_bytes(batch.column("text"))
            asked, ids = batch.column("asked"), batch.column("doc_id").to_numpy()
            every = np.repeat(np.arange(len(asked)), np.diff(asked.offsets.to_numpy()))
            fields = asked.flatten()
            columns = [every, *(fields.field(c).to_numpy(zero_copy_only=False) for c in ("windows", "lead", "common"))]
            for at in range(0, len(every), _FETCHED):
                rows, windows, lead, common = (x[at : at + _FETCHED] for x in columns)
                if common.any():
                    times = np.where(common, windows % 64, 1)
                    number = np.arange(times.sum()) - np.repeat(np.cumsum(times) - times, times)
                    rows, windows, lead, common = (np.repeat(x, times) for x in (rows, windows, lead, common))
                    windows = np.where(common, (windows // 64 + number) * 64 + 1, windows)
                    first = (offsets[rows] + windows // 64)[common]
                    lead[common] = byte_span_hashes(data, first, first + length).view(np.int64)
                for k in range(0, len(rows), _FETCHED):
                    part = slice(k, k + _FETCHED)
                    starts = offsets[rows[part]] + windows[part] // 64
                    sizes = windows[part] % 64 - 1 + length
                    ends = np.cumsum(sizes)
                    places = np.arange(ends[-1]) + np.repeat(starts - (ends - sizes), sizes)
                    content = pa.Array.from_buffers(
                        pa.binary(), len(starts), [None, pa.py_buffer(np.append(0, ends).astype(np.int32)), pa.py_buffer(data[places])]
                    )
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(lead[part]), pa.array(ids[rows[part]]), pa.array(windows[part]), content],
                        ["lead", "doc_id", "windows", "content"],
                    )

    return fetch


def _compare(length: int):
    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """The windows of each record that an earlier document holds, from the first to the last of them."""
        for table in _whole_groups(batches, "lead"):
            table = table.combine_chunks()
            doc, windows, lead = (table.column(c).to_numpy() for c in ("doc_id", "windows", "lead"))
            content = table.column("content").combine_chunks().cast(pa.large_binary())
            content = content.chunk(0) if isinstance(content, pa.ChunkedArray) else content
            offsets = np.frombuffer(content.buffers()[1], dtype=np.int64)[content.offset : content.offset + len(content) + 1]
            data = np.frombuffer(content.buffers()[2], dtype=np.uint8)
            counts = windows % 64
            record = np.repeat(np.arange(len(doc)), counts)
            number = np.arange(len(record)) - np.repeat(np.cumsum(counts) - counts, counts)
            starts = offsets[record] + number
            key = byte_span_hashes(data, starts, starts + length)
            order = np.lexsort((doc[record], key, lead[record]))
            group = group_starts(lead[record][order], key[order])
            found = np.zeros(len(record), dtype=bool)
            found[order] = doc[record][order] > spread(doc[record][order][group], group, len(order))
            record, number = record[found], number[found]
            edge = group_starts(record)
            if len(edge):
                first, last = number[edge], number[np.append(edge[1:], len(record)) - 1]
                of = record[edge]
                # Windows of one record overlap, so everything from the first to the last is covered.
                yield pa.RecordBatch.from_arrays([pa.array(doc[of]), pa.array((windows[of] // 64 + first) * 64 + last - first + 1)], ["doc_id", "windows"])

    return compare


def _remove(length: int):
    def remove(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in _pieces(batches):
            data, offsets = text_bytes(batch.column("text"))
            found = [batch.column(c) for c in ("covered", "compared")]
            out = []
            for row in range(batch.num_rows):
                text = data[offsets[row] : offsets[row + 1]]
                windows = np.concatenate([x[row].values.to_numpy() if x[row].is_valid else np.zeros(0, dtype=np.int64) for x in found])
                step = np.zeros(len(text) + 1, dtype=np.int64)
                np.add.at(step, windows // 64, 1)
                np.add.at(step, windows // 64 + windows % 64 - 1 + length, -1)
                gone = np.cumsum(step)[:-1] > 0
                starts = np.flatnonzero(gone & ~np.append(False, gone[:-1]))
                ends = np.flatnonzero(gone & ~np.append(gone[1:], False)) + 1
                kept = text[~gone].tobytes()
                out.append((len(text), int(gone.sum()), [{"start": int(a), "end": int(b)} for a, b in zip(starts, ends)], kept))
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column("doc_id"),
                    pa.array([x[0] for x in out], pa.int64()),
                    pa.array([x[1] for x in out], pa.int64()),
                    pa.array([x[2] for x in out], pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))),
                    pa.array([x[3] for x in out], pa.binary()),
                ],
                ["doc_id", "n_bytes", "n_removed", "removed", "kept"],
            )

    return remove


def remove_repeated_substrings(documents: DataFrame, length: int = 50) -> DataFrame:
    """Cut every byte string of ``length`` or more bytes that a document with a smaller id also holds.

    ``documents`` needs ``doc_id`` (unique, not null) and ``text``; a null text
    counts as empty, and other columns are ignored. Matches are judged on the
    input and never cross documents. A string repeated only inside one
    document stays. Returns ``doc_id, n_bytes, n_removed, removed`` (maximal
    runs as byte ranges) and ``kept`` (the other bytes, joined), one row per document.
    """
    if not LEAD < length <= LEAD + 46:
        raise ValueError(f"length must be from {LEAD + 1} to {LEAD + 46} bytes")
    texts = documents.select("doc_id", "text")
    buckets = _sampled_buckets(texts, length)
    records = texts.mapInArrow(_cut(length, buckets), "bucket int, records binary")
    settle = _settle(buckets.ranges, GROUP_RECORDS)
    settled = records.groupBy("bucket").applyInArrow(settle, "doc_id long, windows long, lead long, common boolean")
    marks = written(settled, "suffixes")
    asked = marks.where("lead is not null").groupBy("doc_id").agg(F.collect_list(F.struct("windows", "lead", "common")).alias("asked"))
    compared = (
        texts.join(asked, "doc_id")
        .mapInArrow(_fetch(length), "lead long, doc_id long, windows long, content binary")
        .repartitionByRange("lead")
        .sortWithinPartitions("lead")
        .mapInArrow(_compare(length), "doc_id long, windows long")
    )
    covered = marks.where("lead is null")
    spans = [x.groupBy("doc_id").agg(F.collect_list("windows").alias(name)) for x, name in ((covered, "covered"), (compared, "compared"))]
    return (
        texts.join(spans[0], "doc_id", "left")
        .join(spans[1], "doc_id", "left")
        .mapInArrow(_remove(length), "doc_id long, n_bytes long, n_removed long, removed array<struct<start:long,end:long>>, kept binary")
    )


def substring_dedup_report(spark, data_dir: str) -> DataFrame:
    """Bytes removed from each document as repeats of 50 bytes or more, with a digest of what stays."""
    found = remove_repeated_substrings(spark.read.parquet(f"{data_dir}/documents.parquet"))
    return found.select("doc_id", "n_bytes", "n_removed", F.size("removed").cast("long").alias("n_spans"), F.sha2("kept", 256).alias("kept_sha256"))
