"""Small texts, made up for the tests, with copies, edits and odd rows."""

from __future__ import annotations

import random
import re

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, size string, bucket int"
WORDS = [a + b for a in ("ka", "lo", "mi", "ru", "te", "so", "vu") for b in ("n", "r", "st", "la", "mo", "pi", "xe", "do")]


def sentence(rng: random.Random, count: int) -> str:
    return " ".join(rng.choice(WORDS) for _ in range(count))


def rows(seed: int = 1) -> list[tuple[int, str | None]]:
    rng = random.Random(seed)
    base, passage = sentence(rng, 120), sentence(rng, 60)
    edited = base.split(" ")
    edited[40] = "changed"
    texts = [None, "", " \n\t ", "one", "one", "a b c", "Ünïcödé wörds — héré", base, base, " ".join(edited), base.upper(), "kan " * 300]
    texts += [f"{sentence(rng, 40)}\n{passage}\n{sentence(rng, 30)}." for _ in range(6)]
    texts += [sentence(rng, rng.randrange(5, 200)) for _ in range(20)]
    texts.append("\n".join(sentence(rng, 12) for _ in range(2000)))
    return [(7 * k - 20, text) for k, text in enumerate(texts)]


def documents(spark, texts=None):
    """The rows as a table whose further columns clash with names used inside the operators."""
    found = rows() if texts is None else texts
    return spark.createDataFrame([(i, t, "en", [None, "a", "b", "c"][i % 4], len(t or ""), "x", 1) for i, t in found], SCHEMA)


def folded_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
