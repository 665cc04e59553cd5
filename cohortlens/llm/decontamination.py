"""Find test items that leaked into documents, with a bounded number of changed words.

An item of n words is split into pieces of five words, one more than its error
budget. A copy with no more changes than that keeps at least one piece whole, so
documents are searched for exact pieces only. Around each hit, Myers'
bit-parallel algorithm measures the word edit distance to the whole item.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from itertools import islice

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from cohortlens.llm.text_arrays import SPACE_AND_PUNCTUATION, blocks, shingles, text_bytes, words

PIECE_WORDS = 5
#: Items sent to the tasks at once, about 10 MB; more items mean more passes over the documents.
ITEMS_PER_PASS = 20_000
_BITS = 20


def least_distance(item: list[int], text: list[int]) -> tuple[int, int]:
    """Least edit distance between ``item`` and any run of ``text``, and where that run ends."""
    masks: dict[int, int] = defaultdict(int)
    for k, word in enumerate(item):
        masks[word] |= 1 << k
    full, top = (1 << len(item)) - 1, 1 << len(item) - 1
    up, down, distance = full, 0, len(item)
    best = (distance, 0)
    for end, word in enumerate(text, 1):
        same = masks.get(word, 0)
        diagonal = (((same & up) + up) ^ up) | same | down
        right_up, right_down = down | (full & ~(diagonal | up)), up & diagonal
        distance += bool(right_up & top) - bool(right_down & top)
        right_up, right_down = right_up << 1 & full, right_down << 1 & full
        up, down = right_down | (full & ~(diagonal | right_up)), right_up & diagonal
        best = min(best, (distance, end))
    return best


class ItemIndex:
    """Pieces of a bounded number of test items, by hash."""

    def __init__(self, items: list[tuple[int, str | None]]):
        data, offsets = text_bytes(pa.array([text for _, text in items], pa.string()))
        hashes, _, _, first = words(data, offsets, SPACE_AND_PUNCTUATION)
        runs = shingles(hashes, PIECE_WORDS)
        self.items: list[tuple[int, list[int]]] = []
        pieces = defaultdict(list)
        for (item_id, _), a, b in zip(items, first[:-1], first[1:]):
            for start in range(0, (b - a) // PIECE_WORDS * PIECE_WORDS, PIECE_WORDS):
                pieces[int(runs[a + start])].append((len(self.items), start))
            self.items.append((item_id, hashes[a:b].tolist()))
        self.pieces = dict(pieces)
        self.maybe = np.zeros(1 << _BITS, dtype=bool)
        self.maybe[np.array(list(pieces), dtype=np.uint64) >> np.uint64(64 - _BITS)] = True

    def leaks(self, texts: pa.Array) -> Iterator[tuple[int, int, int, int]]:
        """Text number, item id, changed words and last word of the best copy, for each leaked item."""
        data, offsets = text_bytes(texts)
        for i, j in blocks(offsets):
            hashes, _, _, first = words(data[offsets[i] : offsets[j]], offsets[i : j + 1] - offsets[i], SPACE_AND_PUNCTUATION)
            runs = shingles(hashes, PIECE_WORDS)
            places = np.flatnonzero(self.maybe[runs >> np.uint64(64 - _BITS)])
            near = defaultdict(set)
            for place, run, text in zip(places.tolist(), runs[places].tolist(), (np.searchsorted(first, places, "right") - 1).tolist()):
                for item, start in self.pieces.get(run, ()):
                    near[text, item].add(place - start)
            for (text, item), starts in near.items():
                item_id, item_words = self.items[item]
                budget = len(item_words) // PIECE_WORDS - 1
                best, done = (budget + 1, 0), -1
                for start in sorted(starts):
                    low, high = max(first[text], start - budget), min(first[text + 1], start + len(item_words) + budget)
                    if high > done and best[0]:
                        distance, end = least_distance(item_words, hashes[low:high].tolist())
                        best, done = min(best, (distance, int(low - first[text]) + end)), high
                if best[0] <= budget:
                    yield i + text, item_id, *best


def _passes(benchmark: DataFrame) -> Iterator[ItemIndex]:
    rows = benchmark.select("item_id", "text").where("text is not null").toLocalIterator()
    while block := list(islice(rows, ITEMS_PER_PASS)):
        yield ItemIndex([tuple(row) for row in block])


def leaked_items(documents: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Every test item found in a document: ``doc_id, item_id, changed_words, end_word``.

    Words are compared without case and punctuation. An item of n words may
    have up to n // 5 - 1 words changed, added or lost; items with fewer than
    five words are too common to count as leaks. Null and empty texts match nothing.
    """

    def search(index: ItemIndex):
        def found(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                hits = np.array(list(index.leaks(batch.column("text"))), dtype=np.int64).reshape(-1, 4)
                ids = batch.column("doc_id").take(pa.array(hits[:, 0]))
                yield pa.RecordBatch.from_arrays([ids, *map(pa.array, hits[:, 1:].T)], ["doc_id", "item_id", "changed_words", "end_word"])

        return found

    schema = "doc_id long, item_id long, changed_words long, end_word long"
    result = documents.sparkSession.createDataFrame([], schema)
    for index in _passes(benchmark):
        result = result.unionAll(documents.select("doc_id", "text").mapInArrow(search(index), schema))
    return result


def without_leaks(documents: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The documents that hold no test item, where they are: nothing is moved between executors."""

    def clean(index: ItemIndex):
        def kept(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                keep = np.ones(batch.num_rows, dtype=bool)
                keep[[text for text, *_ in index.leaks(batch.column("text"))]] = False
                yield batch.filter(pa.array(keep))

        return kept

    for index in _passes(benchmark):
        documents = documents.mapInArrow(clean(index), documents.schema)
    return documents


def leaked_items_report(spark, data_dir: str) -> DataFrame:
    """Test items found in the documents."""
    return leaked_items(spark.read.parquet(f"{data_dir}/documents.parquet"), spark.read.parquet(f"{data_dir}/benchmark.parquet"))
