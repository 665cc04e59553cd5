"""Near-duplicate passages by compact windows.

A text is a row of word shingles. Under one hash function, the position of the
least hash in a run of shingles stays the same for all runs within some range
around it: a node of the Cartesian tree over the hashes, with its subtree as the
range. Such a compact window stands for all runs in it at once, and only nodes
that are least in some run of the wanted length matter, about two in forty.
Windows with equal least hashes are joined, overlapping joins of several hash
functions make a candidate, and its two passages are compared shingle by shingle.

A window is joined with one earlier document, which may share no more with it than
a common phrase. Runs that are in no passage after that are compared with every
earlier document that has the same least hashes under two functions at once. A run
copied word for word from an earlier document is left out there: the first document
that holds it stands for all.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortlens.llm.storage import written
from cohortlens.llm.text_arrays import blocks, group_starts, mix, shingles, sliding_minimum, spread, text_bytes, words

SHINGLE = 5
HASHES, AGREEING = 4, 2
#: Windows and candidates that one task holds, about.
BUCKET_RECORDS = 500_000
#: Passages may be moved against each other by this many words within a candidate.
DRIFT = 16
#: Runs with their shingles that one task compares, about.
COMPARED_RECORDS = 20_000
_POSITION = np.uint64((1 << 24) - 1)
#: Runs that one stretch holds at most; a longer stretch is continued by another.
STRETCH_RUNS = 1 << 20


def _placed(hashes: np.ndarray) -> np.ndarray:
    """Hashes with their place in the lower bits; 0 stays 0."""
    return np.where(hashes == 0, np.uint64(0), (hashes & ~_POSITION) | (np.arange(len(hashes), dtype=np.uint64) & _POSITION))


def _hashed(runs: np.ndarray, k: int) -> np.ndarray:
    """Shingles under hash function ``k``; 0 stays 0."""
    return np.where(runs == 0, np.uint64(0), mix(runs + np.uint64(k * 0x9E3779B9 + 1)))


def compact_windows(hashes: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Left end, place and right end of the nodes that are least in some run of ``width``; a hash of 0 ends a text."""
    if len(hashes) < width:
        return (np.zeros(0, dtype=np.int64),) * 3
    keyed = _placed(hashes)
    least = sliding_minimum(keyed, width)
    begins = group_starts(least)
    begins = begins[least[begins] > 0]
    # Runs that begin at these places have a new least hash; it lies within one run of the beginning.
    place = np.unique(begins + ((least[begins] & _POSITION).astype(np.int64) - begins & int(_POSITION)))
    place = place[keyed[place] > 0]
    value = keyed[place]
    levels = [keyed]
    while 2 << (len(levels) - 1) <= len(keyed):
        step = 1 << (len(levels) - 1)
        levels.append(np.minimum(levels[-1][:-step], levels[-1][step:]))
    right, left = place + 1, place.copy()
    for level in reversed(range(len(levels))):
        step, table = 1 << level, levels[level]
        ahead = np.minimum(right, len(table) - 1)
        right = np.where((right < len(table)) & (table[ahead] > value), right + step, right)
        behind = np.maximum(left - step, 0)
        left = np.where((left >= step) & (table[behind] > value), left - step, left)
    return left, place, right - 1


def _text_shingles(texts: pa.Array) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """Blocks of texts: first and last text, shingle hashes (0 where a shingle would leave its text), first word of each text."""
    data, offsets = text_bytes(texts)
    for i, j in blocks(offsets):
        hashes, _, _, first = words(data[offsets[i] : offsets[j]], offsets[i : j + 1] - offsets[i])
        runs = np.append(shingles(hashes, SHINGLE), np.zeros(min(SHINGLE - 1, len(hashes)), dtype=np.uint64))
        for k in range(1, SHINGLE):
            runs[np.maximum(first[1:] - k, 0)[first[1:] >= k]] = 0
        yield i, j, runs, first


def _packed(records: np.ndarray, buckets: int) -> pa.RecordBatch:
    """Records by bucket of their first row."""
    bucket = (records[0].view(np.uint64) % np.uint64(buckets)).astype(np.int64)
    order = np.argsort(bucket, kind="stable")
    records, bucket = records[:, order], bucket[order]
    starts = group_starts(bucket)
    packed = [np.ascontiguousarray(records[:, a:b]).tobytes() for a, b in zip(starts, np.append(starts[1:], len(bucket)))]
    return pa.RecordBatch.from_arrays([pa.array(bucket[starts]), pa.array(packed, pa.binary())], ["bucket", "records"])


def _windows(least_words: int, buckets: int):
    def windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Compact windows by bucket of their least hash, packed by batch."""
        for batch in batches:
            ids = batch.column("doc_id").to_numpy(zero_copy_only=False)
            found = [np.zeros((6, 0), dtype=np.int64)]
            for i, j, runs, first in _text_shingles(batch.column("text")):
                for k in range(HASHES):
                    hashes = _hashed(runs, k)
                    left, place, right = compact_windows(hashes, least_words - SHINGLE + 1)
                    text = np.searchsorted(first, place, "right") - 1
                    found.append(np.stack([hashes[place].view(np.int64), ids[i:j][text], place - first[text], place - left, right - place, np.full(len(place), k)]))
            yield _packed(np.concatenate(found, axis=1), buckets)

    return windows


def _join(least_words: int):
    def join(table: pa.Table) -> pa.Table:
        """Pair every window with the first document that has its least hash, or with the document before it."""
        parts = [np.frombuffer(x.as_buffer(), dtype=np.int64).reshape(6, -1) for x in table.column("records")]
        records = np.concatenate(parts, axis=1)
        records = records[:, np.lexsort((records[2], records[1], records[5], records[0]))]
        starts = group_starts(records[0], records[5])
        first = np.repeat(starts, np.diff(np.append(starts, records.shape[1])))
        document = group_starts(records[0], records[5], records[1])
        before = np.repeat(document, np.diff(np.append(document, records.shape[1]))) - 1
        before = np.maximum(before, first)
        # Equal surroundings speak for the same passage, so they decide between the two.
        alike = [(records[3:5] == records[3:5, other]).all(axis=0) & (records[1] != records[1][other]) for other in (first, before)]
        other = np.where(alike[1] & ~alike[0], before, first)
        pair = np.flatnonzero(records[1] != records[1][other])
        _, doc, place, left, right, number = records[:, pair]
        _, doc_b, place_b, left_b, right_b, _ = records[:, other[pair]]
        left, right = np.minimum(left, left_b), np.minimum(right, right_b)
        wide = left + right + SHINGLE >= least_words
        out = np.stack([doc, doc_b, place - left, place + right, place_b - place, 1 << number])[:, wide]
        return pa.table(dict(zip(["doc_id", "other_id", "first", "last", "shift", "hashes"], out)))

    return join


def _overlap(table: pa.Table) -> pa.Table:
    """Unite joined windows of two documents that overlap at about the same shift; keep those of enough hash functions."""
    names = ["doc_id", "other_id", "first", "last", "shift", "hashes"]
    doc, other, first, last, shift, hashes = (table.column(c).to_numpy() for c in names)
    order = np.lexsort((first, shift // DRIFT, other, doc))
    doc, other, first, last, shift, hashes = (x[order] for x in (doc, other, first, last, shift, hashes))
    pair = np.zeros(len(doc), dtype=np.int64)
    pair[group_starts(doc, other, shift // DRIFT)[1:]] = 1
    pair = np.cumsum(pair)
    reach = np.maximum.accumulate(last + pair * (1 << 40)) - pair * (1 << 40)
    apart = np.ones(len(doc), dtype=bool)
    apart[1:] = (pair[1:] != pair[:-1]) | (first[1:] > reach[:-1])
    at = np.flatnonzero(apart)
    if not len(at):
        return pa.table({c: np.zeros(0, dtype=np.int64) for c in ["doc_id", "first", "last", "other_id", "other_first", "other_last"]})
    agreeing = np.bitwise_count(np.bitwise_or.reduceat(hashes, at)) >= AGREEING
    end, low, high = np.maximum.reduceat(last, at), np.minimum.reduceat(shift, at), np.maximum.reduceat(shift, at)
    columns = [doc[at], first[at], end, other[at], np.maximum(first[at] + low, 0), end + high]
    return pa.table(dict(zip(["doc_id", "first", "last", "other_id", "other_first", "other_last"], (x[agreeing] for x in columns))))


def _fetch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Half of the bits of each shingle of the asked passages, enough to tell apart those of two passages."""
    names = ["doc_id", "first", "last", "shingles"]
    for batch in batches:
        ids, asked = batch.column("doc_id").to_pylist(), batch.column("asked")
        for i, j, runs, first in _text_shingles(batch.column("text")):
            runs = (runs >> np.uint64(32)).astype(np.uint32)
            for t in range(i, j):
                text = runs[first[t - i] : first[t - i + 1]]
                rows = [(ids[t], x["first"], x["last"], text[x["first"] : x["last"] + 1].tobytes()) for x in asked[t].as_py()]
                yield pa.RecordBatch.from_arrays([pa.array(c, y) for c, y in zip(zip(*rows), [pa.int64()] * 3 + [pa.binary()])], names)


def alike_runs(a: np.ndarray, b: np.ndarray, percent: int, least: int) -> list[tuple[int, int]]:
    """First and last shingle of the parts of ``a`` where every run of ``least`` shingles is as similar to ``b`` as asked."""
    if len(a) < least:
        return []
    shared = np.append(0, np.cumsum(np.isin(a, b[b > 0])))
    shared = shared[least:] - shared[:-least]
    alike = np.flatnonzero(100 * shared >= percent * (2 * least - shared))
    parts = np.split(alike, np.flatnonzero(np.diff(alike) > least) + 1)
    return [(int(part[0]), int(part[-1]) + least - 1) for part in parts if len(part)]


def equal_runs(a: np.ndarray, b: np.ndarray, least: int) -> list[tuple[int, int]]:
    """First and last shingle of the parts of ``a``, ``least`` shingles or longer, that stand in ``b`` as they are.

    A shingle that ``b`` repeats counts at its first place only, so a part may come back shorter than it is.
    """
    if min(len(a), len(b)) < least:
        return []
    order = np.argsort(b, kind="stable")
    place = order[np.minimum(np.searchsorted(b, a, sorter=order), len(b) - 1)]
    place = np.where((b[place] == a) & (a > 0), place, -2)
    edges = np.concatenate([[0], np.flatnonzero(np.diff(place) != 1) + 1, [len(a)]])
    long = np.flatnonzero(np.diff(edges) >= max(least, 2))
    return [(int(edges[k]), int(edges[k + 1]) - 1) for k in long]


def _verify(percent: int, least_words: int):
    width = least_words - SHINGLE + 1

    def verify(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Passages alike, and with ``copied`` set the parts of them that are equal word for word."""
        for batch in batches:
            rows = []
            for doc, first, other, a, b in zip(*(batch.column(c).to_pylist() for c in ("doc_id", "first", "other_id", "shingles", "other_shingles"))):
                a, b = np.frombuffer(a, dtype=np.uint32), np.frombuffer(b, dtype=np.uint32)
                for copied, runs in enumerate((alike_runs(a, b, percent, width), equal_runs(a, b, width))):
                    rows += [(doc, first + low, first + high + SHINGLE, other, copied) for low, high in runs]
            columns = zip(*rows) if rows else [[]] * 5
            names = ["doc_id", "start_word", "end_word", "other_id", "copied"]
            yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in columns], names)

    return verify


def _pairs_of_least(least_words: int, buckets: int):
    width = least_words - SHINGLE + 1

    def pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Stretches of runs with the same least hashes under two functions, packed by bucket of these; the last bit tells runs outside of ``covered``. Copied runs are left out."""
        for batch in batches:
            ids, covered = batch.column("doc_id").to_numpy(zero_copy_only=False), batch.column("covered").to_pylist()
            found = [np.zeros((3, 0), dtype=np.int64)]
            for i, j, runs, first in _text_shingles(batch.column("text")):
                if len(runs) < width:
                    continue
                depth = np.zeros((2, len(runs) + 1), dtype=np.int64)
                for t in range(i, j):
                    for x in covered[t] or ():
                        depth[x["copied"], first[t - i] + x["start_word"]] += 1
                        depth[x["copied"], first[t - i] + x["end_word"] - least_words + 1] -= 1
                depth = np.cumsum(depth, axis=1)
                uncovered = np.append(0, np.cumsum(depth[0] == 0))
                copied = depth[1, : len(runs) - width + 1] > 0
                edge = np.append(True, copied[1:] != copied[:-1])
                edge[::STRETCH_RUNS] = True
                least = [sliding_minimum(_placed(_hashed(runs, k)), width) for k in range(HASHES)]
                # Only the hash counts, not its place: a phrase said over and over is one stretch.
                changed = [np.append(True, x[1:] | _POSITION != x[:-1] | _POSITION) for x in least]
                for number, (k, m) in enumerate(combinations(range(HASHES), 2)):
                    begins = np.flatnonzero(changed[k] | changed[m] | edge)
                    ends = np.append(begins[1:], len(least[k]))
                    whole = (least[k][begins] > 0) & ~copied[begins]
                    begins, ends = begins[whole], ends[whole]
                    key = mix(mix((least[k][begins] | _POSITION) + np.uint64(number)) + (least[m][begins] | _POSITION))
                    text = np.searchsorted(first, begins, "right") - 1
                    place = (begins - first[text]) * STRETCH_RUNS + ends - begins - 1
                    found.append(np.stack([key.view(np.int64), ids[i:j][text], 2 * place + (uncovered[ends] > uncovered[begins])]))
            yield _packed(np.concatenate(found, axis=1), buckets)

    return pairs


def _open_keys(width: int):
    def stretches(table: pa.Table) -> pa.Table:
        """Stretches of the keys under which an open one has an earlier document, up to the last open one."""
        records = np.concatenate([np.frombuffer(x.as_buffer(), dtype=np.int64).reshape(3, -1) for x in table.column("records")], axis=1)
        key, doc, place = records[:, np.lexsort((records[1], records[0]))]
        starts = group_starts(key)
        if len(starts):
            last = np.maximum.reduceat(np.where(place % 2 == 1, doc, np.iinfo(np.int64).min), starts)
            last = np.where(last > doc[starts], last, np.iinfo(np.int64).min)
            wanted = (doc <= spread(last, starts, len(key))) & spread(last > doc[starts], starts, len(key))
            key, doc, place = key[wanted], doc[wanted], place[wanted]
        first, more = place // 2 // STRETCH_RUNS, place // 2 % STRETCH_RUNS
        return pa.table({"key": key, "doc_id": doc, "first": first, "last": first + more + width - 1, "open": place % 2 == 1})

    return stretches


def _fetch_stretches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Half of the bits of each shingle of the asked stretches, enough to tell apart those under one key."""
    names = ["key", "doc_id", "first", "open", "shingles"]
    types = [pa.int64(), pa.int64(), pa.int64(), pa.bool_(), pa.binary()]
    for batch in batches:
        ids, asked = batch.column("doc_id").to_pylist(), batch.column("asked")
        for i, j, runs, first in _text_shingles(batch.column("text")):
            runs = (runs >> np.uint64(32)).astype(np.uint32)
            for t in range(i, j):
                text = runs[first[t - i] : first[t - i + 1]]
                rows = [(x["key"], ids[t], x["first"], x["open"], text[x["first"] : x["last"] + 1].tobytes()) for x in asked[t].as_py()]
                yield pa.RecordBatch.from_arrays([pa.array(c, y) for c, y in zip(zip(*rows), types)], names)


def _compare_all(percent: int, width: int):
    def alike(shared: np.ndarray) -> np.ndarray:
        """Whether the run from each shingle on shares enough."""
        total = np.append(0, np.cumsum(shared))
        total = total[width:] - total[:-width]
        return np.append(100 * total >= percent * (2 * width - total), np.zeros(width - 1, dtype=bool))

    def compare(table: pa.Table) -> pa.Table:
        """Compare open stretches with those of all earlier documents under their key, until each run is matched or ruled out."""
        key, doc, first, is_open = (table.column(c).to_numpy() for c in ("key", "doc_id", "first", "open"))
        order = np.lexsort((first, doc, key))
        key, doc, first, is_open = key[order], doc[order], first[order], is_open[order]
        texts = table.column("shingles").to_pylist()
        texts = [np.frombuffer(texts[k], dtype=np.uint32) for k in order]
        ends = np.cumsum([len(x) for x in texts])
        begins = np.append(0, ends[:-1])
        starts = group_starts(key)
        group = np.repeat(np.arange(len(starts)), np.diff(np.append(starts, len(key))))
        owner = np.repeat(np.arange(len(texts)), ends - begins)
        values = mix(np.concatenate(texts) + mix(group.astype(np.uint64) + np.uint64(1))[owner])
        # A run can only be matched if earlier documents together have enough of its shingles.
        by_value = np.argsort(values, kind="stable")
        same = group_starts(values[by_value])
        earliest = np.repeat(doc[owner[by_value[same]]], np.diff(np.append(same, len(values))))
        known = np.zeros(len(values), dtype=bool)
        known[by_value] = earliest < doc[owner[by_value]]
        inside = np.arange(len(values)) + width <= ends[owner]
        left = alike(known) & inside & is_open[owner]
        rows, turn = [], 0
        waiting = np.unique(owner[left])
        while len(waiting):
            other = starts[group[waiting]] + turn
            waiting, other = waiting[doc[other] < doc[waiting]], other[doc[other] < doc[waiting]]
            if not len(waiting):
                break
            asked = np.concatenate([np.arange(begins[k], ends[k]) for k in waiting])
            offered = np.concatenate([values[begins[k] : ends[k]] for k in np.unique(other)])
            matched = asked[alike(np.isin(values[asked], offered)) & left[asked]]
            partner = dict(zip(waiting.tolist(), other.tolist()))
            for k in np.unique(owner[matched]).tolist():
                found = alike_runs(texts[k], texts[partner[k]], percent, width)
                rows += [(doc[k], first[k] + low, first[k] + high + SHINGLE, doc[partner[k]]) for low, high in found]
            left[matched] = False
            waiting = waiting[np.logical_or.reduceat(left[asked], np.append(0, np.cumsum(ends[waiting] - begins[waiting])[:-1]))]
            turn += 1
        columns = zip(*rows) if rows else [[]] * 4
        return pa.table([pa.array(c, pa.int64()) for c in columns], ["doc_id", "start_word", "end_word", "other_id"])

    return compare


def _unite(table: pa.Table) -> pa.Table:
    """Unite overlapping passages that a document shares with the same other one."""
    names = ["doc_id", "other_id", "start_word", "end_word"]
    doc, other, start, end = (table.column(c).to_numpy() for c in names)
    order = np.lexsort((start, other, doc))
    doc, other, start, end = (x[order] for x in (doc, other, start, end))
    pair = np.zeros(len(doc), dtype=np.int64)
    pair[group_starts(doc, other)[1:]] = 1
    pair = np.cumsum(pair) << 40
    reach = np.maximum.accumulate(end + pair)
    at = np.flatnonzero(np.append(True, start[1:] + pair[1:] > reach[:-1]))
    return pa.table(dict(zip(names, (doc[at], other[at], start[at], np.maximum.reduceat(end, at)))))


def _missed_passages(texts: DataFrame, found: DataFrame, least_words: int, percent: int, size: int) -> DataFrame:
    """Passages outside of those ``found``, by comparison with every earlier document that may have them."""
    width = least_words - SHINGLE + 1
    buckets = size * HASHES // (least_words * BUCKET_RECORDS) + 1
    covered = found.groupBy("doc_id").agg(F.collect_set(F.struct("start_word", "end_word", "copied")).alias("covered"))
    pairs = texts.join(covered, "doc_id", "left").mapInArrow(_pairs_of_least(least_words, buckets), "bucket long, records binary")
    stretches = pairs.groupBy("bucket").applyInArrow(_open_keys(width), "key long, doc_id long, first long, last long, open boolean")
    stretches = written(stretches, "stretches")
    asked = stretches.groupBy("doc_id").agg(F.collect_list(F.struct("key", "first", "last", "open")).alias("asked"))
    shingled = texts.join(asked, "doc_id").mapInArrow(_fetch_stretches, "key long, doc_id long, first long, open boolean, shingles binary")
    part = F.pmod("key", F.lit(stretches.count() // COMPARED_RECORDS + 1))
    passage = "doc_id long, start_word long, end_word long, other_id long"
    compared = shingled.groupBy(part.alias("part")).applyInArrow(_compare_all(percent, width), passage)
    return compared.groupBy(F.pmod(F.xxhash64("doc_id"), F.lit(buckets)).alias("part")).applyInArrow(_unite, passage)


def repeated_passages(documents: DataFrame, least_words: int = 50, percent: int = 80) -> DataFrame:
    """Passages of ``least_words`` or more that stand, nearly the same, in an earlier document.

    ``documents`` needs ``doc_id`` (unique, not null) and ``text``. Passages are
    alike if their five-word shingles have a Jaccard similarity of ``percent`` /
    100. Returns ``doc_id, start_word, end_word`` (exclusive) and ``other_id``, an
    earlier document with the passage: mostly the first of those that share it or
    the one before, so a passage in many documents gives a chain and not all pairs.
    Null, empty and shorter texts have no passages.
    """
    texts = documents.select("doc_id", "text")
    size = texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    buckets = size * HASHES // (3 * least_words * BUCKET_RECORDS) + 1
    joined = (
        texts.mapInArrow(_windows(least_words, buckets), "bucket long, records binary")
        .groupBy("bucket")
        .applyInArrow(_join(least_words), "doc_id long, other_id long, first long, last long, shift long, hashes long")
    )
    places = "doc_id long, first long, last long, other_id long, other_first long, other_last long"
    candidates = written(joined.groupBy(F.pmod(F.xxhash64("doc_id", "other_id"), F.lit(buckets)).alias("part")).applyInArrow(_overlap, places), "candidates")
    other = candidates.selectExpr("other_id as doc_id", "other_first as first", "other_last as last")
    asked = candidates.select("doc_id", "first", "last").unionAll(other).groupBy("doc_id").agg(F.collect_set(F.struct("first", "last")).alias("asked"))
    passages = written(texts.join(asked, "doc_id").mapInArrow(_fetch, "doc_id long, first long, last long, shingles binary"), "passages")
    others = passages.toDF("other_id", "other_first", "other_last", "other_shingles")
    found = (
        candidates.join(passages, ["doc_id", "first", "last"])
        .join(others, ["other_id", "other_first", "other_last"])
        .mapInArrow(_verify(percent, least_words), "doc_id long, start_word long, end_word long, other_id long, copied long")
        .distinct()
    )
    found = written(found, "found")
    return found.where("copied = 0").drop("copied").unionByName(_missed_passages(texts, found, least_words, percent, size))


def repeated_passages_report(spark, data_dir: str) -> DataFrame:
    """Passages of fifty words or more that an earlier document holds too."""
    return repeated_passages(spark.read.parquet(f"{data_dir}/documents.parquet"))
