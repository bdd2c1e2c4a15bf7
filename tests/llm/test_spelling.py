"""Spelling variants against a comparison of all words with each other, on made-up words."""

from __future__ import annotations

import random
from collections import Counter

import pytest

from claimwise.llm import spelling


def apart_by_one(a: str, b: str) -> bool:
    if a == b or abs(len(a) - len(b)) > 1:
        return False
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    short, long = sorted((a, b), key=len)
    return any(long[:i] + long[i + 1:] == short for i in range(len(long)))


def grouped(counts: dict[str, int], ratio: int = 10) -> dict:
    near = {w: [v for v in counts if apart_by_one(w, v)] for w in counts}
    form = {}
    for w, n in counts.items():
        best = min(near[w], key=lambda v: (-counts[v], v), default=None)
        form[w] = best if best and counts[best] >= ratio * n else None
    rows = {}
    for w, n in counts.items():
        root = w
        while form[root]:
            root = form[root]
        rows[w] = (form[w], root, n, len(near[w]), counts.get(form[w]))
    return rows


def found(df) -> dict:
    rows = df.collect()
    assert len({r["word"] for r in rows}) == len(rows)
    return {r["word"]: tuple(r)[1:] for r in rows}


@pytest.mark.parametrize("block", [4096, 4])
def test_equals_a_comparison_of_all_words(spark, monkeypatch, block):
    monkeypatch.setattr(spelling, "BLOCK", block)
    r = random.Random(4)
    # Few letters make many near words and many repeated letters.
    counts = {"".join(r.choice("abé") for _ in range(r.randint(1, 7))): r.choice([1, 2, 3, 20, 40, 500, 6000])
              for _ in range(500)}
    words = spark.createDataFrame(list(counts.items()), "word string, n long").repartition(5)
    assert found(spelling.group_variants(words)) == grouped(counts)


def test_words_of_texts(spark, monkeypatch):
    monkeypatch.setattr(spelling, "SLICE", 10)
    monkeypatch.setattr(spelling, "DISTINCT", 3)
    texts = [None, "", "Grünwald GRüNWALD grÜnwald", "received received Recieved x" * 3, "received," * 30 + "recived recived",
             "a" * 5000 + " " + "a" * 4999, ("a" * 5000 + " " + "a" * 4999 + "\n") * 2, "×÷" * 4, "łódź1"]
    docs = spark.createDataFrame([(i, t, 1) for i, t in enumerate(texts)], "doc_id long, text string, n int")
    counts = Counter(w for t in texts for w in spelling.LETTERS.findall(spelling.lower_ascii(t or "")))
    expected = grouped({w: n for w, n in counts.items() if len(w) >= 7 and n >= 2})
    assert found(spelling.spelling_variants(docs)) == expected
    assert expected["recived"][:2] == ("received", "received")


def test_no_words(spark):
    assert spelling.spelling_variants(spark.createDataFrame([], "doc_id long, text string")).isEmpty()
