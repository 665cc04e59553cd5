"""Duplicate operators against brute force on small tables."""

import random

import numpy as np
import pyarrow as pa
import pytest

from cohortlens.llm import substring_dedup
from cohortlens.llm.line_dedup import without_repeated_lines
from cohortlens.llm.near_duplicates import near_duplicate_groups
from cohortlens.llm.passages import equal_runs, repeated_passages
from cohortlens.llm.substring_dedup import remove_repeated_substrings
from tests.llm.corpus import documents, folded_words, rows, sentence


def test_substrings_match_brute_force(spark):
    seen, expected = set(), {}
    for doc_id, text in rows():
        data = (text or "").encode()
        starts = range(len(data) - 49)
        gone = {k for p in starts if data[p : p + 50] in seen for k in range(p, p + 50)}
        seen |= {data[p : p + 50] for p in starts}
        expected[doc_id] = (len(data), bytes(b for k, b in enumerate(data) if k not in gone))
    found = remove_repeated_substrings(documents(spark)).collect()
    assert {r.doc_id: (r.n_bytes, bytes(r.kept)) for r in found} == expected
    assert all(r.n_removed == sum(x.end - x.start for x in r.removed) == r.n_bytes - len(r.kept) for r in found)


@pytest.mark.parametrize("group_records", [0, 20_000])
def test_a_phrase_in_every_text_is_dealt_over_many_tasks(spark, monkeypatch, group_records):
    """Made-up texts that all hold one phrase, with the same or other words around it."""
    rng = random.Random(8)
    phrase, texts = sentence(rng, 12), []
    for k in range(300):
        around = [sentence(rng, 3), sentence(rng, 4)] if k % 3 else ["before it", "after it"]
        texts.append(f"{around[0]} {phrase} {around[1]}")
    seen, expected = set(), {}
    for doc_id, text in enumerate(texts):
        data = text.encode()
        gone = {k for p in range(len(data) - 49) if data[p : p + 50] in seen for k in range(p, p + 50)}
        seen |= {data[p : p + 50] for p in range(len(data) - 49)}
        expected[doc_id] = bytes(b for k, b in enumerate(data) if k not in gone)
    monkeypatch.setattr(substring_dedup, "BUCKET_RECORDS", 100)
    monkeypatch.setattr(substring_dedup, "GROUP_RECORDS", group_records)
    documents = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    assert {r.doc_id: bytes(r.kept) for r in remove_repeated_substrings(documents).collect()} == expected

    buckets = substring_dedup._sampled_buckets(documents, 50)
    assert len(buckets.common)
    lead, content, doc = np.full(900, buckets.common[0]), np.arange(900) % 300, np.arange(900)
    dealt = buckets.of(np.stack([lead, content, doc, doc]))
    assert (dealt[:300] >= buckets.ranges).all() and (dealt[300:] < 0).all()


def test_bytes_to_compare_are_fetched_in_bounded_pieces():
    text = "".join(map(str, range(20_000)))
    windows = [{"windows": k * 64 + 30, "lead": k, "common": False} for k in range(80_000)]
    batch = pa.RecordBatch.from_pylist([{"doc_id": 1, "text": text, "asked": windows}])
    fetched = list(substring_dedup._fetch(50)(iter([batch])))
    assert max(x.num_rows for x in fetched) <= 1 << 15
    found = [x for part in fetched for x in part.column("content").to_pylist()]
    assert found == [text[k : k + 79].encode() for k in range(80_000)]


def test_near_duplicates_match_brute_force(spark):
    sets = {}
    for doc_id, text in rows():
        w = folded_words(text)
        sets[doc_id] = {tuple(w[k : k + 5]) for k in range(len(w) - 4)} or ({tuple(w)} if w else set())
    group = {i: i for i in sets}
    for _ in sets:
        for a in sets:
            for b in sets:
                if sets[a] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]):
                    group[a] = min(group[a], group[b])
    found = near_duplicate_groups(documents(spark)).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id, r.kept) for r in found} == {i: (len(sets[i]), g, g == i) for i, g in group.items()}


def test_repeated_passages_are_found_and_others_left(spark):
    seen, expected = set(), set()
    for doc_id, text in rows():
        w = folded_words(text)
        runs = {tuple(w[k : k + 50]) for k in range(len(w) - 49)}
        if runs & seen:
            expected.add(doc_id)
        seen |= runs
    found = repeated_passages(documents(spark)).collect()
    assert {r.doc_id for r in found} == expected
    assert all(r.other_id < r.doc_id and r.end_word - r.start_word >= 50 for r in found)


def test_equal_runs_are_the_longest_parts_that_another_row_holds():
    rng = random.Random(31)
    for _ in range(300):
        b = rng.sample(range(1, 60), 40)
        a = [rng.randint(1, 60) for _ in range(8)] + b[rng.randint(0, 20) :][: rng.randint(0, 20)] + [0, 0] + b[:7]
        expected = []
        for low in range(len(a)):
            for high in range(low + 4, len(a)):
                part = a[low : high + 1]
                if any(b[k : k + len(part)] == part for k in range(len(b))):
                    expected.append((low, high))
        longest = [x for x in expected if not any(y != x and y[0] <= x[0] and x[1] <= y[1] for y in expected)]
        assert equal_runs(np.array(a, dtype=np.uint32), np.array(b, dtype=np.uint32), 5) == longest


def test_a_phrase_said_over_and_over_is_a_passage_of_every_later_text(spark):
    rng = random.Random(37)
    texts = [f"{sentence(rng, 30 + k)} {'over and ' * (40 + 300 * (k % 2))}{sentence(rng, 30)}" for k in range(12)]
    found = repeated_passages(documents(spark, list(enumerate(texts)))).collect()
    assert {row.doc_id for row in found} == set(range(1, 12))
    assert all(row.other_id < row.doc_id for row in found)
    for k in range(1, 12):
        words = {w for row in found if row.doc_id == k for w in range(row.start_word, row.end_word)}
        assert words >= set(range(30 + k, 30 + k + 80))


def test_passages_of_common_phrases_are_found(spark):
    rng = random.Random(8)
    passage = sentence(rng, 60).split(" ")

    def phrases():
        """Texts that hold every run of five words of the passage, but no long part of it."""
        return [f"{sentence(rng, 30)} {' '.join(passage[k : k + 12])} {sentence(rng, 30)}" for k in range(0, 52, 4)]

    texts = [*phrases(), f"{sentence(rng, 20)} {' '.join(passage)}", *phrases(), f"{' '.join(passage)} {sentence(rng, 20)}", *phrases()]
    first, second = (k for k, text in enumerate(texts) if " ".join(passage) in text)
    found = repeated_passages(documents(spark, list(enumerate(texts)))).collect()
    assert {(r.doc_id, r.other_id) for r in found} == {(second, first)}
    assert min(r.start_word for r in found) == 0 and max(r.end_word for r in found) >= 60


def test_lines_go_if_an_earlier_one_differs_in_one_word(spark):
    line = "one two three four five six seven eight nine"
    texts = [line, f"{line}\nshort line", "one two THREE four five changed seven eight nine", "zero " + line, "short line\nother line", "nine " + line[4:-5] + " x y", "\n\n", None]
    found = without_repeated_lines(documents(spark, list(enumerate(texts)))).collect()
    assert {r.doc_id: r.text for r in found} == {0: line, 1: "short line", 2: "", 3: "", 4: "other line", 5: texts[5], 6: "\n\n", 7: ""}


def test_empty_tables(spark):
    empty = documents(spark, [])
    for operator in (remove_repeated_substrings, near_duplicate_groups, repeated_passages, without_repeated_lines):
        assert operator(empty).count() == 0


def one_word_apart(a: list[str], b: list[str]) -> bool:
    """By trying every place at which a word may be left out of either line."""
    if len(a) == len(b):
        return any(a[:k] + a[k + 1 :] == b[:k] + b[k + 1 :] for k in range(len(a)))
    short, long = sorted((a, b), key=len)
    return any(long[:k] + long[k + 1 :] == short for k in range(len(long)))


def test_lines_match_brute_force(spark):
    rng = random.Random(5)
    bases, texts = [sentence(rng, n).split(" ") for n in (2, 4, 5, 6, 7, 9, 9, 12)], []
    for _ in range(120):
        lines = []
        for _ in range(rng.randrange(5)):
            line = list(rng.choice(bases))
            for _ in range(rng.randrange(3)):
                at = rng.randrange(len(line) + 1)
                line[at : at + rng.randrange(2)] = rng.choice([[], ["new"], ["kan"]])
            lines.append(" ".join(line))
        texts.append("\n".join(lines))
    for least in (5, 8):
        seen, expected = [], {}
        for doc_id, text in enumerate(texts):
            kept = []
            for line in text.split("\n"):
                own = line.split()
                if not own or own not in seen and not (len(own) >= least and any(len(x) >= least - 1 and abs(len(x) - len(own)) < 2 and one_word_apart(own, x) for x in seen)):
                    kept.append(line)
                seen.append(own)
            expected[doc_id] = "\n".join(kept)
        found = without_repeated_lines(documents(spark, list(enumerate(texts))), least).collect()
        assert {r.doc_id: r.text for r in found} == expected


def test_a_document_of_very_many_repeated_lines(spark):
    found = without_repeated_lines(documents(spark, [(1, "same words\n" * 100_000 + "end")])).first()
    assert (found.text, found.n_lines, found.n_removed) == ("same words\nend", 100_001, 99_999)
