"""SimHash groups, periodic runs and spelling variants against brute force on small tables."""

import random
import re
from itertools import combinations

import pytest
import xxhash
from pyspark.sql import functions as F

from cohortlens.llm.periodic_runs import collapse_periodic_runs, periodic_run_summary
from cohortlens.llm.simhash import BITS, simhash_groups, variants
from cohortlens.llm.spelling_variants import near_words, spelling_variants, with_roots
from tests.llm.corpus import WORDS, documents, folded_words, rows, sentence


def groups_of(near):
    """Least reachable id of every id, given its near ids."""
    group = {i: i for i in near}
    for _ in near:
        for a in near:
            group[a] = min([group[a], *(group[b] for b in near[a])])
    return group


def test_simhash_groups_match_brute_force(spark):
    rng = random.Random(2)
    base = sentence(rng, 400).split(" ")
    # Made-up near copies, whose fingerprints differ in few bits.
    edits = [" ".join(base[:k] + ["changed"] * (k % 4) + base[k + k % 3 :]) for k in range(0, 400, 9)]
    texts = rows() + [(1000 + k, text) for k, text in enumerate(edits)]
    prints = {}
    for doc_id, text in texts:
        w = folded_words(text)
        n = min(4, len(w))
        hashes = [xxhash.xxh64_intdigest(" ".join(w[k : k + n]), 42) for k in range(len(w) - n + 1)] if w else []
        prints[doc_id] = sum(1 << b for b in range(BITS) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))
    for distance in (1, 4, 6):
        near = {a: [b for b in prints if (prints[a] ^ prints[b]).bit_count() <= distance] for a in prints}
        expected = groups_of(near)
        found = simhash_groups(documents(spark, texts), distance).collect()
        assert {r.doc_id: (r.fingerprint % (1 << 64), r.component_id) for r in found} == {i: (prints[i], expected[i]) for i in prints}


@pytest.mark.parametrize("distance", [1, 2, 3, 4, 5])
def test_some_variant_is_equal_within_the_distance(distance):
    masks = [m % (1 << BITS) for m in variants(distance)]
    rng = random.Random(distance)
    for _ in range(3000):
        changed = sum(1 << b for b in rng.sample(range(BITS), rng.randrange(distance + 1)))
        assert any(changed & mask == 0 for mask in masks)


def runs_of(words, exponent, least):
    found = {}
    for q in range(1, len(words) // exponent + 1):
        k = 0
        while k < len(words) - q:
            end = k
            while end < len(words) - q and words[end] == words[end + q]:
                end += 1
            if end > k and end + q - k >= max(least, exponent * q):
                found.setdefault((k, end + q - k), q)
            k = max(end, k + 1)
    return sorted(((s, n, q) for (s, n), q in found.items()), key=lambda r: (r[0], r[2]))


def repetitive_texts():
    rng = random.Random(9)
    texts = [None, "", " \n ", "a", "a " * 5, "a " * 6, "a a b " * 40, "x " + "a b " * 4 + "a", "é é\t" * 9, "A a " * 3]
    for letters in (1, 2, 3):
        texts += [" ".join(rng.choice("abc"[:letters]) for _ in range(rng.randrange(120))) for _ in range(40)]
    phrase = sentence(rng, 700)
    texts += [f"{sentence(rng, 50)} {' '.join([phrase] * 4)} {sentence(rng, 50)}", "kan " * 30000]
    return list(enumerate(texts))


@pytest.mark.parametrize("exponent, least", [(4, 6), (2, 2), (3, 10)])
def test_runs_match_brute_force(spark, exponent, least):
    texts = [(i, t) for i, t in repetitive_texts() if exponent == 4 or len(t or "") < 1000] + rows()[:-1]
    found = collapse_periodic_runs(documents(spark, texts), exponent, least).collect()
    assert len(found) == len(texts)
    for row, (doc_id, text) in zip(sorted(found, key=lambda r: (r.doc_id, r.collapsed)), sorted(texts, key=lambda t: t[0])):
        assert row.doc_id == doc_id
    by_text = {t: sorted(tuple(x) for x in r.runs) for r in found for i, t in texts if i == r.doc_id and i >= 0}
    for doc_id, text in texts:
        if doc_id < 0 or sum(i == doc_id for i, _ in texts) > 1 or len(text or "") > 100000:
            continue
        words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
        expected = runs_of(words, exponent, least)
        row = next(r for r in found if r.doc_id == doc_id)
        assert [tuple(x) for x in row.runs] == expected
        dropped = {k for s, n, q in expected for k in range(s + q, s + n)}
        assert row.collapsed == " ".join(w for k, w in enumerate(words) if k not in dropped)
    assert by_text


def test_summary_names_the_run_with_most_periods(spark):
    texts = [(1, "a b a b a b a b x x x x x x x y"), (2, "a b c"), (3, None), (4, "x " * 6 + "z " + "y " * 6)]
    found = {r.doc_id: tuple(r)[1:6] for r in periodic_run_summary(documents(spark, texts)).collect()}
    assert found == {1: (2, 8, 7, 1, 7000), 2: (0, None, None, None, None), 3: (0, None, None, None, None), 4: (2, 0, 6, 1, 6000)}


def one_edit(a, b):
    if len(a) > len(b):
        a, b = b, a
    if len(b) - len(a) > 1 or a == b:
        return False
    k = next((k for k, (x, y) in enumerate(zip(a, b)) if x != y), len(a))
    return a[k + 1 :] == b[k + 1 :] if len(a) == len(b) else a[k:] == b[k + 1 :]


def expected_variants(counts, ratio):
    near = {w: [v for v in counts if one_edit(w, v)] for w in counts}
    best = {w: min(near[w], key=lambda v: (-counts[v], v)) for w in counts if near[w]}
    form = {w: v for w, v in best.items() if counts[v] >= ratio * counts[w]}
    expected = {}
    for w, n in counts.items():
        root = w
        while root in form:
            root = form[root]
        expected[w] = (form.get(w), root, n, len(near[w]), counts.get(form.get(w)))
    return expected


def test_variants_match_brute_force(spark):
    rng = random.Random(7)
    words = [a + b + c for a in WORDS[:6] for b in WORDS[6:9] for c in ("", "é", "ss")]
    # Made-up misspellings; some long words differ by one letter, too.
    for word in list(words):
        for _ in range(6):
            k = rng.randrange(len(word))
            words.append(word[:k] + rng.choice(["", "a", "ü", word[k] * 2]) + word[k + 1 :])
    long = "".join(rng.choice("abcdefg") for _ in range(5000))
    words += [long, long[:2000] + long[2001:], long[:-1] + "x", "y" + long, long[:70], long[:64], long[:65], long[:66]]
    texts = [" ".join([w.title() if k % 2 else w] * rng.choice([1, 2, 3, 30, 400]) if len(w) < 100 else [w] * 2) for k, w in enumerate(words)]
    table = documents(spark, list(enumerate([None, "", "1 2 ! 中", *texts])))
    counts = {}
    for text in texts:
        for run in re.findall("[A-Za-zÀ-ÿ]+", text):
            run = re.sub("[A-Z]", lambda m: m[0].lower(), run)
            counts[run] = counts.get(run, 0) + 1
    counts = {w: n for w, n in counts.items() if len(w) >= 7 and n >= 2}
    expected = expected_variants(counts, ratio=3)
    found = {r.word: tuple(r)[1:] for r in spelling_variants(table, ratio=3).collect()}
    assert found == expected
    assert any(v[0] for v in expected.values()) and sum(v[3] > 0 for w, v in expected.items() if len(w) > 100) == 4


def test_pairs_appear_once_in_each_direction(spark):
    words = sorted({"aaaaaaa", "aaaaaa", "aaaaaaaa", "aabaaaa", "eaaaaaa", "aaeaaaa"})
    counts = spark.createDataFrame([(w, k + 1) for k, w in enumerate(words)], "word string, n long")
    found = sorted((r.word, r.near) for r in near_words(counts).collect())
    assert found == sorted(p for a, b in combinations(words, 2) if one_edit(a, b) for p in ((a, b), (b, a)))


def test_roots_follow_long_chains(spark):
    forms = spark.createDataFrame([(f"w{k}", f"w{k + 1}") for k in range(19)] + [("x", "w7")], "word string, form string")
    assert {r.root for r in with_roots(forms).collect()} == {"w19"}


def test_empty_tables(spark):
    empty = documents(spark, [])
    for operator in (simhash_groups, collapse_periodic_runs, periodic_run_summary, spelling_variants):
        assert operator(empty).count() == 0
    assert simhash_groups(documents(spark, [(5, None), (3, "")])).where(F.col("component_id") == 3).count() == 2
