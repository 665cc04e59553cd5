"""Group the spelling variants of a corpus' words under their common forms.

Letters are mapped to four symbols. Words that differ in one letter have equal
reduced words, or reduced words that differ in one symbol, so each word looks its
reduced neighbours up among the reduced words and compares the originals. A
reduced word is one hash, from which those of its neighbours follow by arithmetic.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cohortlens.llm.storage import written
from cohortlens.llm.text_arrays import mix, powers

#: A word is a run of Latin letters.
RUN = r"[A-Za-zÀ-ÿ]+"
SYMBOLS = 4
#: Longer words are compared by digest first, so that their neighbours do not carry them.
LONG_WORD = 64
#: Latin letters from common to rare, dealt to the symbols in turn; others go by code point.
COMMON_LETTERS = "enatiorhsulcdfgbmzwyqxvpkj"

_BASE = 0x9E3779B97F4A7C15
_INVERSE = np.uint64(pow(_BASE, -1, 1 << 64))
_VALUES = np.random.default_rng(5772).integers(1, 1 << 63, SYMBOLS, dtype=np.uint64)
_SYMBOL = np.arange(256) % SYMBOLS
_SYMBOL[[ord(letter) for letter in COMMON_LETTERS]] = np.arange(len(COMMON_LETTERS)) % SYMBOLS


def fold_case(text: Column) -> Column:
    """A-Z to lower case; other letters stay."""
    return F.translate(text, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def word_counts(documents: DataFrame, least_letters: int = 7, least_count: int = 2) -> DataFrame:
    """Occurrences ``n`` of every ``word`` of at least so many letters and occurrences."""
    runs = documents.select(F.explode(F.regexp_extract_all("text", F.lit(RUN), 0)).alias("run")).where(F.length("run") >= least_letters)
    # Case is folded on distinct runs only.
    folded = runs.groupBy("run").count().groupBy(fold_case(F.col("run")).alias("word"))
    return folded.agg(F.sum("count").alias("n")).where(F.col("n") >= least_count)


def reduced(words: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Per letter its word, symbol and place value, and the hash of every reduced word."""
    letters = np.frombuffer("".join(words).encode("utf-32-le"), dtype=np.uint32)
    lengths = np.fromiter(map(len, words), dtype=np.int64, count=len(words))
    symbols = np.where(letters < len(_SYMBOL), _SYMBOL[np.minimum(letters, len(_SYMBOL) - 1)], letters % SYMBOLS)
    word = np.repeat(np.arange(len(words)), lengths)
    place = np.arange(len(letters)) - np.repeat(np.cumsum(lengths) - lengths, lengths)
    weight = powers(_BASE, int(lengths.max(initial=0)))[place]
    sums = np.concatenate([np.zeros(1, dtype=np.uint64), np.cumsum(_VALUES[symbols] * weight)])
    ends = np.cumsum(lengths)
    return word, symbols, weight, sums[ends] - sums[ends - lengths]


def reduced_neighbours(words: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Word number and hash of its reduced neighbours, each once: one symbol less, or one replaced by a lower one.

    Longer neighbours and those with a higher symbol find the word from their side.
    """
    word, symbols, weight, whole = reduced(words)
    terms = _VALUES[symbols] * weight
    first = np.searchsorted(word, np.arange(len(words)))
    before = np.cumsum(terms) - terms
    before -= before[np.minimum(first, max(len(word) - 1, 0))][word] if len(word) else before
    # Any one of several equal symbols in a row gives the same shorter word.
    new = np.ones(len(word), dtype=bool)
    new[1:] = (symbols[1:] != symbols[:-1]) | (word[1:] != word[:-1])
    shorter = before + (whole[word] - before - terms) * _INVERSE
    owners, keys = [word[new]], [shorter[new]]
    for symbol in range(SYMBOLS - 1):
        higher = symbols > symbol
        owners.append(word[higher])
        keys.append((whole[word] + (_VALUES[symbol] - _VALUES[symbols]) * weight)[higher])
    return np.concatenate(owners), np.concatenate(keys)


def _keyed(neighbours: bool):
    def keyed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            words = batch.column("word").to_pylist()
            names = pa.array([w if len(w) <= LONG_WORD else "#" + hashlib.sha256(w.encode()).hexdigest() for w in words], pa.string())
            row, key = reduced_neighbours(words) if neighbours else (np.arange(len(words)), reduced(words)[3])
            rows = pa.array(row)
            yield pa.RecordBatch.from_arrays([pa.array(mix(key).view(np.int64)), names.take(rows), batch.column("n").take(rows)], ["key", "name", "n"])

    return keyed


def _digest(name: str) -> Column:
    return F.col(name).startswith("#")


def near_words(counts: DataFrame) -> DataFrame:
    """Every ``word, near, near_n`` of words that differ by one inserted, deleted or replaced letter, in both directions."""
    schema = "key long, name string, n long"
    known = written(counts.mapInArrow(_keyed(False), schema), "reduced_words").alias("y")
    around = counts.mapInArrow(_keyed(True), schema).alias("x")
    near = _digest("x.name") | _digest("y.name") | (F.levenshtein("x.name", "y.name", 1) == 1)
    pairs = known.alias("x").join(known, "key").where("x.name < y.name").where(near).unionAll(around.join(known, "key").where(near))
    pairs = written(pairs.selectExpr("x.name as a", "x.n as a_n", "y.name as b", "y.n as b_n"), "near_words")

    spelled = counts.where(F.length("word") > LONG_WORD).select(F.concat(F.lit("#"), F.sha2("word", 256)).alias("name"), "word")
    with_digest = _digest("a") | _digest("b")
    long_pairs = pairs.where(with_digest)
    for side in ("a", "b"):
        long_pairs = long_pairs.join(spelled.withColumnRenamed("name", side), side, "left").withColumn(side, F.coalesce("word", side)).drop("word")
    long_pairs = long_pairs.where(F.levenshtein("a", "b", 1) == 1).select(pairs.columns)
    pairs = pairs.where(~with_digest).unionAll(long_pairs)
    return pairs.selectExpr("stack(2, a, b, b_n, b, a, a_n) as (word, near, near_n)")


def with_roots(forms: DataFrame) -> DataFrame:
    """Add ``root`` to ``word, form``: the last word reached by following forms. Each pass doubles the steps taken."""
    reached = written(forms.select("word", F.col("form").alias("root")), "roots")
    while True:
        further = reached.select(F.col("word").alias("root"), F.col("root").alias("next"))
        if reached.join(further, "root", "left_semi").isEmpty():
            return forms.join(reached, "word")
        reached = written(reached.join(further, "root", "left").select("word", F.coalesce("next", "root").alias("root")), "roots")


def spelling_variants(documents: DataFrame, least_letters: int = 7, least_count: int = 2, ratio: int = 10) -> DataFrame:
    """Find the common form of every word of the texts.

    ``documents`` needs ``text``; a null text has no words. Words are runs of
    Latin letters, A-Z folded to lower case, with at least ``least_letters``
    letters and ``least_count`` occurrences ``n`` over all texts. Words that differ
    by one letter are near. A word's ``form`` is its most frequent near word (ties:
    the first in code-point order), if that one occurs ``ratio`` times as often or
    more; else null. Returns one row per word: ``word, form, root`` (reached by
    following forms, the word itself without one), ``n, n_near`` (near words) and
    ``form_n`` (occurrences of the form).
    """
    counts = written(word_counts(documents, least_letters, least_count), "words")
    best = near_words(counts).groupBy("word").agg(F.count("*").alias("n_near"), F.min(F.struct((-F.col("near_n")).alias("n"), "near")).alias("best"))
    joined = counts.join(best, "word", "left")
    common = -F.col("best.n") >= ratio * F.col("n")
    found = written(
        joined.select(
            "word",
            F.when(common, F.col("best.near")).alias("form"),
            "n",
            F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"),
            F.when(common, -F.col("best.n")).alias("form_n"),
        ),
        "forms",
    )
    rooted = with_roots(found.where("form is not null").select("word", "form")).select("word", "root")
    return found.join(rooted, "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
