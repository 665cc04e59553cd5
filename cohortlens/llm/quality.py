"""Text quality by a generalised additive model with pairwise interactions.

A model is a table of scores per feature and per pair of features, added up for
the bins that a text falls into. Boosting visits the features in turn and adds a
shallow tree of one feature at a small rate; the pairs that explain most of what
is left are boosted afterwards.
"""

from __future__ import annotations

import string
from collections.abc import Iterator
from dataclasses import dataclass, field
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cohortlens.llm.storage import written
from cohortlens.llm.text_arrays import blocks, shingles, text_bytes, words

#: Labelled texts that a model is fitted on at most, chosen by a hash of their id.
TRAINING_ROWS = 60_000
BINS, PAIR_BINS, PAIRS = 32, 8, 8
ROUNDS, RATE = 300, 0.1

_KINDS = [string.ascii_lowercase, string.ascii_uppercase, string.digits, " \t\r\v\f", "\n", ".,", "'\"-:;()?", "!", "|", "#$%&*", "@/\\<>=_+[]{}^~`"]
_KIND = np.full(256, len(_KINDS), dtype=np.int64)
for _number, _characters in enumerate(_KINDS):
    _KIND[list(_characters.encode())] = _number
_WIDTH = len(_KINDS) + 1
FEATURES = _WIDTH + 8


def text_features(texts: pa.Array) -> np.ndarray:
    """One row of numbers per text: shares of kinds of characters, lengths and repetition."""
    data, offsets = text_bytes(texts)
    result = np.zeros((len(texts), FEATURES))
    for i, j in blocks(offsets):
        part, ends = data[offsets[i] : offsets[j]], offsets[i : j + 1] - offsets[i]
        sizes = np.diff(ends)
        counts = np.bincount(np.repeat(np.arange(j - i) * _WIDTH, sizes) + _KIND[part], minlength=(j - i) * _WIDTH)
        out = result[i:j]
        out[:, :_WIDTH] = counts.reshape(-1, _WIDTH) / np.maximum(sizes, 1)[:, None]
        hashes, starts, stops, first = words(part, ends)
        lengths, triples = stops - starts, shingles(hashes, 3)
        same = np.append(False, hashes[1:] == hashes[:-1])
        for row, (a, b) in enumerate(zip(first[:-1], first[1:])):
            n = b - a
            if n:
                distinct, uses = np.unique(hashes[a:b], return_counts=True)
                out[row, _WIDTH:] = (
                    np.log1p(n),
                    lengths[a:b].mean(),
                    lengths[a:b].std(),
                    len(distinct) / n,
                    uses.max() / n,
                    same[a:b].mean(),
                    len(np.unique(triples[a : max(b - 2, a + 1)])) / max(n - 2, 1),
                    n / (1 + counts[row * _WIDTH + 4]),
                )
    return result


def _tree(gradient: np.ndarray, weight: np.ndarray, depth: int = 2) -> np.ndarray:
    """Leaf values of a shallow tree over ordered bins, by best split of the summed gradients."""
    g, w = np.cumsum(gradient), np.cumsum(weight)
    if depth and len(gradient) > 1:
        gain = g[:-1] ** 2 / (w[:-1] + 1) + (g[-1] - g[:-1]) ** 2 / (w[-1] - w[:-1] + 1)
        cut = int(gain.argmax()) + 1
        return np.concatenate([_tree(gradient[:cut], weight[:cut], depth - 1), _tree(gradient[cut:], weight[cut:], depth - 1)])
    return np.full(len(gradient), g[-1] / (w[-1] + 1))


def _pair_tree(gradient: np.ndarray, weight: np.ndarray) -> np.ndarray:
    """A tree that splits the rows of a grid once and each side's columns on its own."""
    best, result = -1.0, np.zeros_like(gradient)
    for cut in range(1, len(gradient)):
        sides = [(gradient[:cut].sum(axis=0), weight[:cut].sum(axis=0)), (gradient[cut:].sum(axis=0), weight[cut:].sum(axis=0))]
        leaves = [_tree(g, w, 1) for g, w in sides]
        gain = sum(float(leaf @ g) for leaf, (g, _) in zip(leaves, sides))
        if gain > best:
            best, result = gain, np.vstack([np.tile(leaves[0], (cut, 1)), np.tile(leaves[1], (len(gradient) - cut, 1))])
    return result


@dataclass
class AdditiveModel:
    """Lookup tables over binned features; scores are log-odds."""

    base: float = 0.0
    edges: list[np.ndarray] = field(default_factory=list)
    pair_edges: list[np.ndarray] = field(default_factory=list)
    tables: list[np.ndarray] = field(default_factory=list)
    pairs: dict[tuple[int, int], np.ndarray] = field(default_factory=dict)

    def score(self, features: np.ndarray) -> np.ndarray:
        """Probability of label 1 for each row."""
        total = np.full(len(features), self.base)
        for column, edges, table in zip(features.T, self.edges, self.tables):
            total += table[np.searchsorted(edges, column, "right")]
        for (a, b), table in self.pairs.items():
            total += table[np.searchsorted(self.pair_edges[a], features[:, a], "right"), np.searchsorted(self.pair_edges[b], features[:, b], "right")]
        return 1 / (1 + np.exp(-total))


def fit_additive_model(features: np.ndarray, labels: np.ndarray) -> AdditiveModel:
    """Fit by cyclic boosting; without both labels the model is a constant."""
    if not len(labels):
        return AdditiveModel()
    share = (labels.sum() + 0.5) / (len(labels) + 1)
    model = AdditiveModel(float(np.log(share / (1 - share))))
    if labels.min() == labels.max():
        return model

    def cuts(n: int) -> list[np.ndarray]:
        return [np.unique(np.quantile(c, np.arange(1, n) / n)) for c in features.T]

    model.edges, model.pair_edges = cuts(BINS), cuts(PAIR_BINS)
    binned = [np.searchsorted(e, c, "right") for e, c in zip(model.edges, features.T)]
    coarse = [np.searchsorted(e, c, "right") for e, c in zip(model.pair_edges, features.T)]
    model.tables = [np.zeros(len(e) + 1) for e in model.edges]
    total = np.full(len(labels), model.base)

    def sums(cells: np.ndarray, count: int) -> tuple[np.ndarray, np.ndarray]:
        chance = 1 / (1 + np.exp(-total))
        return np.bincount(cells, labels - chance, count), np.bincount(cells, chance * (1 - chance), count)

    for _ in range(ROUNDS):
        for bins, table in zip(binned, model.tables):
            step = RATE * _tree(*sums(bins, len(table)))
            table += step
            total += step[bins]

    grids = {}
    for a, b in combinations(range(len(coarse)), 2):
        shape = (len(model.pair_edges[a]) + 1, len(model.pair_edges[b]) + 1)
        if min(shape) > 1:
            cells = coarse[a] * shape[1] + coarse[b]
            gradient, weight = (x.reshape(shape) for x in sums(cells, shape[0] * shape[1]))
            grids[a, b] = (float((_pair_tree(gradient, weight) * gradient).sum()), cells, shape)
    chosen = sorted(grids, key=lambda pair: -grids[pair][0])[:PAIRS]
    model.pairs = {pair: np.zeros(grids[pair][2]) for pair in chosen}
    for _ in range(ROUNDS // 6):
        for pair, table in model.pairs.items():
            _, cells, shape = grids[pair]
            step = RATE * _pair_tree(*(x.reshape(shape) for x in sums(cells, table.size)))
            table += step
            total += step.ravel()[cells]
    return model


def _measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        rows = text_features(batch.column("text"))
        flat = pa.ListArray.from_arrays(np.arange(0, rows.size + 1, FEATURES, dtype=np.int32), rows.ravel())
        yield pa.RecordBatch.from_arrays([batch.column("doc_id"), flat], ["doc_id", "features"])


def held_out(doc_id: Column) -> Column:
    """The third of the documents whose labels no model sees."""
    return F.crc32(doc_id.cast("string").cast("binary")) % 3 == 1


def measured(documents: DataFrame) -> DataFrame:
    """Features of every whole text, as a table of its own."""
    return written(documents.select("doc_id", "text").mapInArrow(_measure, "doc_id long, features array<double>"), "features")


def fit_quality(features: DataFrame, labels: DataFrame) -> AdditiveModel:
    """Fit on labelled documents outside the held-out third, ``TRAINING_ROWS`` at most."""
    known = labels.where("quality is not null").select("doc_id", "quality").where(~held_out(F.col("doc_id")))
    rows = features.join(known, "doc_id").orderBy(F.xxhash64("doc_id"), "doc_id").limit(TRAINING_ROWS).select("features", "quality").toArrow()
    values = rows.column("features").combine_chunks()
    matrix = np.asarray(values.flatten()).reshape(-1, FEATURES) if len(rows) else np.zeros((0, FEATURES))
    return fit_additive_model(matrix, np.asarray(rows.column("quality")).astype(float))


def scored_documents(documents: DataFrame, labels: DataFrame) -> DataFrame:
    """Quality score from 0 to 1 of every document: ``doc_id, score``. Null texts are scored as empty."""
    features = measured(documents)
    model = fit_quality(features, labels)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = np.asarray(batch.column("features").flatten()).reshape(-1, FEATURES)
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(model.score(rows))], ["doc_id", "score"])

    return features.mapInArrow(score, "doc_id long, score double")


def good_documents(documents: DataFrame, labels: DataFrame) -> DataFrame:
    """The documents scored 0.5 or more, with all their columns and where they are."""
    labelled = documents.select("doc_id", "text").join(labels.select("doc_id"), "doc_id", "left_semi")
    model = fit_quality(measured(labelled), labels)

    def good(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.filter(pa.array(model.score(text_features(batch.column("text"))) >= 0.5))

    return documents.mapInArrow(good, documents.schema)


def quality_report(spark, data_dir: str) -> DataFrame:
    """Quality score and verdict for every document, with the held-out third marked."""
    tables = (spark.read.parquet(f"{data_dir}/{name}.parquet") for name in ("documents", "labels"))
    scored = scored_documents(*tables)
    return scored.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))
