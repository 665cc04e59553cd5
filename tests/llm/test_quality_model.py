"""The quality model and its features against plain row-by-row versions."""

import bisect
import math
import random

import numpy as np
import pyarrow as pa
import pytest

from cohortlens.llm.quality import fit_additive_model, text_features
from tests.llm.corpus import folded_words, rows


def either_but_not_both(seed: int, count: int) -> tuple[np.ndarray, np.ndarray]:
    """Labels that no single feature tells anything about, only the first two together."""
    features = np.random.default_rng(seed).random((count, 4))
    return features, ((features[:, 0] > 0.5) != (features[:, 1] > 0.5)).astype(float)


def test_pairs_of_features_are_learnt_and_hold_on_other_rows():
    model = fit_additive_model(*either_but_not_both(1, 3000))
    features, labels = either_but_not_both(2, 1000)
    assert (0, 1) in model.pairs
    assert ((model.score(features) >= 0.5) == labels).mean() > 0.9


def test_scores_are_sums_of_looked_up_values():
    model = fit_additive_model(*either_but_not_both(3, 500))
    features, _ = either_but_not_both(4, 50)
    for row, score in zip(features.tolist(), model.score(features)):
        total = model.base + sum(table[bisect.bisect_right(edges, x)] for x, edges, table in zip(row, model.edges, model.tables))
        for (a, b), table in model.pairs.items():
            total += table[bisect.bisect_right(model.pair_edges[a], row[a])][bisect.bisect_right(model.pair_edges[b], row[b])]
        assert score == pytest.approx(1 / (1 + math.exp(-total)))


def test_one_label_or_none_gives_a_constant():
    features = np.random.default_rng(5).random((20, 3))
    assert set(fit_additive_model(features[:0], np.zeros(0)).score(features)) == {0.5}
    scores = fit_additive_model(features, np.ones(20)).score(features)
    assert len(set(scores)) == 1 and scores[0] > 0.9


def test_features_match_a_count_of_each_text():
    texts = [text for _, text in rows()]
    random.Random(6).shuffle(texts)
    for text, found in zip(texts, text_features(pa.array(texts, pa.string()))):
        data, words = (text or "").encode(), folded_words(text)
        lower = sum(97 <= x <= 122 for x in data) / max(len(data), 1)
        assert found[0] == pytest.approx(lower)
        lengths = [len(w.encode()) for w in words]
        triples = {tuple(words[k : k + 3]) for k in range(len(words) - 2)}
        n, count = len(words), found[-8:]
        if not n:
            assert not count.any()
            continue
        most = max(words.count(w) for w in set(words)) if n < 500 else None
        assert count[:4] == pytest.approx([math.log1p(n), np.mean(lengths), np.std(lengths), len(set(words)) / n])
        assert most is None or count[4] == pytest.approx(most / n)
        assert n < 3 or count[6] == pytest.approx(len(triples) / (n - 2))
