"""Runs of words that repeat with a period, such as a phrase said over and over.

All texts of a batch form one array of words, in which words of different texts
never agree. Its suffix array is built by doubling, and each step's classes of
equal blocks are kept, as they measure common extensions in either direction.
Every boundary between neighbouring suffixes joins two groups that share a prefix
of the boundary's depth. If two suffixes, one in each group, lie that depth apart,
the prefix stands twice in a row and the second copy's period breaks off after it.
So the smaller group's suffixes look for such partners in the other one. Each of
these squares is then moved back as far as its period holds, which gives the run.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import compress

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortlens.llm.text_arrays import blocks, byte_span_hashes, group_starts, mix, spread, text_bytes, words

#: Suffixes that look for a partner at once.
BLOCK_SUFFIXES = 1 << 21
RUNS = "array<struct<start: long, length: long, period: long>>"


def equal_blocks(values: np.ndarray) -> tuple[list[np.ndarray], np.ndarray]:
    """Classes of equal blocks of 1, 2, 4, .. values by their start, and the suffix array.

    A class is the place of its first suffix in sorted order. The start one past
    the end has class -1. The last class table is left out: there all differ.
    """
    count = len(values)
    order = np.argsort(values, kind="stable")
    starts = group_starts(values[order])
    tables, width = [], 1
    while True:
        classes = np.full(count + 1, -1, dtype=np.int32)
        classes[order] = spread(starts, starts, count)
        if len(starts) == count:
            return tables, order
        tables.append(classes)
        sizes = np.diff(np.append(starts, count))
        tied = np.flatnonzero(np.repeat(sizes > 1, sizes))
        rows = order[tied]
        key = classes[rows].astype(np.int64) * (count + 1) + classes[np.minimum(rows + width, count)] + 1
        sorting = np.argsort(key, kind="stable")
        order[tied], key = rows[sorting], key[sorting]
        first = np.ones(count, dtype=bool)
        first[tied[1:]] = (key[1:] != key[:-1])
        starts = np.flatnonzero(first)
        width *= 2


def common_extension(tables: list[np.ndarray], a: np.ndarray, b: np.ndarray, backwards: bool = False) -> np.ndarray:
    """How many values are equal from ``a`` and ``b`` on, or right before both."""
    found = np.zeros(len(a), dtype=np.int64)
    for level in reversed(range(len(tables))):
        width = 1 << level
        if backwards:
            i, j = a - found - width, b - found - width
            equal = (np.minimum(i, j) >= 0) & (tables[level][i] == tables[level][j])
        else:
            equal = tables[level][a + found] == tables[level][b + found]
        found += equal * width
    return found


def _reach(depths: np.ndarray, at: np.ndarray, forwards: bool, ties: bool) -> np.ndarray:
    """How many boundaries right after (or before) each of ``at`` are deeper than it, or as deep with ``ties``."""
    least, tables = depths, []
    while len(least) and least.any():
        tables.append(least)
        width = 1 << (len(tables) - 1)
        least = np.minimum(least[:-width], least[width:]) if len(least) > width else least[:0]
    found = np.zeros(len(at), dtype=np.int64)
    for level in reversed(range(len(tables))):
        width, table = 1 << level, tables[level]
        first = at + 1 + found if forwards else at - found - width
        inside = (first >= 0) & (first < len(table))
        deepest = np.where(inside, table[np.clip(first, 0, len(table) - 1)], 0)
        found += ((deepest >= depths[at]) if ties else (deepest > depths[at])) * width
    return found


def periodic_runs(values: np.ndarray, exponent: int, least_length: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start, length and smallest period of every maximal run, sorted by start and period.

    A run is at least ``exponent`` (2 or more) times its period and ``least_length`` long.
    """
    count = len(values)
    tables, suffixes = equal_blocks(values)
    place = np.empty(count, dtype=np.int64)
    place[suffixes] = np.arange(count)
    depths = np.zeros(count, dtype=np.int64)
    depths[1:] = common_extension(tables, suffixes[1:], suffixes[:-1])

    at = np.flatnonzero(depths)
    # Suffixes [low, at) and [at, high) are the two groups that the boundary joins.
    low, high = at - 1 - _reach(depths, at, False, False), at + 1 + _reach(depths, at, True, True)
    left_is_smaller = at - low <= high - at
    first, last = np.where(left_is_smaller, low, at), np.where(left_is_smaller, at, high)
    other_first, other_last = np.where(left_is_smaller, at, low), np.where(left_is_smaller, high, at)
    sizes = last - first
    total, squares = np.concatenate([[0], np.cumsum(sizes)]), []
    for i, j in blocks(total, BLOCK_SUFFIXES):
        boundary = np.repeat(np.arange(i, j), sizes[i:j])
        suffix = suffixes[first[boundary] + np.arange(total[i], total[j]) - total[boundary]]
        depth = depths[at[boundary]]
        for step in (depth, -depth):
            partner = suffix + step
            inside = (partner >= 0) & (partner < count)
            where = place[np.clip(partner, 0, count - 1)]
            found = inside & (where >= other_first[boundary]) & (where < other_last[boundary])
            squares.append(np.stack([np.minimum(suffix, partner)[found], depth[found]]))
    start, period = np.concatenate([np.zeros((2, 0), dtype=np.int64), *squares], axis=1)

    back = common_extension(tables, start, start + period, backwards=True)
    start, length = start - back, back + 2 * period
    # A stretch also repeats with multiples of its smallest period.
    order = np.lexsort((period, length, start))
    order = order[group_starts(start[order], length[order])]
    start, length, period = start[order], length[order], period[order]
    long_enough = length >= np.maximum(least_length, exponent * period)
    start, length, period = start[long_enough], length[long_enough], period[long_enough]
    order = np.lexsort((period, start))
    return start[order], length[order], period[order]


def _collapsed(text: str, start: np.ndarray, length: np.ndarray, period: np.ndarray) -> str:
    found = text.encode().split()
    if not len(start):
        return b" ".join(found).decode()
    dropped = np.zeros(len(found) + 1, dtype=np.int64)
    np.add.at(dropped, start + period, 1)
    np.add.at(dropped, start + length, -1)
    return b" ".join(compress(found, (np.cumsum(dropped) == 0).tolist())).decode()


def _runs(exponent: int, least_length: int):
    def runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            data, offsets = text_bytes(batch.column("text"))
            for i, j in blocks(offsets):
                part = data[offsets[i] : offsets[j]]
                _, starts, ends, first = words(part, offsets[i : j + 1] - offsets[i])
                text_of = np.repeat(np.arange(j - i, dtype=np.uint64), np.diff(first))
                start, length, period = periodic_runs(mix(byte_span_hashes(part, starts, ends) + text_of), exponent, least_length)
                edges = np.searchsorted(start, first)
                start -= np.repeat(first[:-1], np.diff(edges))
                found = pa.StructArray.from_arrays([pa.array(x) for x in (start, length, period)], ["start", "length", "period"])
                rows = batch.slice(i, j - i)
                texts = [
                    _collapsed(text.as_py() or "", start[a:b], length[a:b], period[a:b])
                    for text, a, b in zip(rows.column("text"), edges[:-1], edges[1:])
                ]
                yield pa.RecordBatch.from_arrays(
                    [rows.column("doc_id"), pa.ListArray.from_arrays(pa.array(edges, pa.int32()), found), pa.array(texts, pa.string())],
                    ["doc_id", "runs", "collapsed"],
                )

    return runs


def collapse_periodic_runs(documents: DataFrame, exponent: int = 4, least_length: int = 6) -> DataFrame:
    """Find the periodic runs of every text and keep only the first period of each.

    A run is a stretch of words in which words one period apart are equal, that
    no neighbouring word extends, of at least ``exponent`` periods and
    ``least_length`` words. Words are runs without ASCII white space. Needs
    ``doc_id`` and ``text``; further columns are ignored, every row gives a row.
    Returns ``doc_id``, ``runs`` (start word, length and smallest period, by start
    and period) and ``collapsed``: the kept words, joined by single spaces. A null
    or blank text has no runs and an empty ``collapsed``.
    """
    return documents.select("doc_id", "text").mapInArrow(_runs(exponent, least_length), f"doc_id long, runs {RUNS}, collapsed string")


def periodic_run_summary(documents: DataFrame) -> DataFrame:
    """Per document the number of runs, the one with the most periods, and digests of all runs and of the kept words."""
    most = F.expr("reduce(runs, get(runs, 0), (best, x) -> IF(x.length * best.period > best.length * x.period, x, best))")
    lines = F.expr("array_join(transform(runs, x -> concat(x.start, ',', x.length, ',', x.period, '\\n')), '')")
    found = collapse_periodic_runs(documents).select("doc_id", "runs", "collapsed", F.when(F.size("runs") > 0, most).alias("most"))
    return found.select(
        "doc_id",
        F.size("runs").cast("long").alias("n_runs"),
        "most.start",
        "most.length",
        "most.period",
        F.expr("1000 * most.length div most.period").alias("exponent_milli"),
        F.sha2(lines, 256).alias("runs_sha256"),
        F.sha2("collapsed", 256).alias("collapsed_sha256"),
    )
