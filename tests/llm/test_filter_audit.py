"""The filter audit against a plain replay of every order on made-up documents."""

from __future__ import annotations

import re
from itertools import permutations

from claimwise.llm.filter_audit import audit_filters

LONG = " ".join(f"word{i}" for i in range(60))
# Made-up rows: doc_id, text, source.
DOCS = [
    (1, LONG, "a"), (2, LONG, "a"), (3, LONG, None), (4, None, "a"), (5, "", ""), (6, "SHOUT " * 70, "b"),
    (7, "one two " * 40, "b"), (8, LONG + " #tag", "b"), (9, LONG.upper(), "b"), (10, LONG.upper(), "a"),
    (11, "é | É\x0b" * 30, "a"), (12, "  \n", "b"), (13, LONG + " x", "c"), (14, "one two " * 40, "a"),
]
LABELS = [(1, 1, 0), (2, 1, 1), (3, 0, 1), (6, None, 1), (9, 1, None), (10, 1, 1), (14, 0, 0), (99, 1, 1)]


def fails(docs):
    found = {}
    for i, text, _ in docs:
        text = text or ""
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        earlier = any((t or "") == text and k < i for k, t, _ in docs)
        found[i] = {"A": len(words) < 50, "B": 100 * len(set(words)) < 65 * len(words),
                    "C": 100 * len(re.findall("[A-Z]", text)) > 5 * len(text),
                    "D": bool(re.search(r"[#$%&*|]", text)), "E": earlier}
    return found


def replay(docs, labels):
    failed, marks = fails(docs), {i: (q, t) for i, q, t in labels}
    rows = {}
    for part in {s or "" for _, _, s in docs}:
        ids = [i for i, _, s in docs if (s or "") == part]
        shapley = dict.fromkeys("ABCDE", 0)
        steps = []
        for order in permutations("ABCDE"):
            left = set(ids)
            for step, name in enumerate(order, 1):
                hit = {i for i in ids if failed[i][name]}
                gone = hit & left
                left -= gone
                shapley[name] += len(gone)
                only = sum(1 for i in hit if sum(failed[i].values()) == 1)
                good = sum(marks.get(i, (0, 0))[0] == 1 for i in gone)
                toxic = sum(marks.get(i, (0, 0))[1] == 1 for i in gone)
                steps.append(("".join(order), step, name, len(left), len(gone), len(hit) - len(gone), only, good, toxic))
        for order, step, name, *counts in steps:
            rows[part, order, step] = (*counts, shapley[name])
    return rows


def test_equals_a_replay_of_all_orders(spark):
    docs = spark.createDataFrame([(*d, 7) for d in DOCS], "doc_id long, text string, source string, good int")
    labels = spark.createDataFrame(LABELS, "doc_id long, quality int, toxic int")
    rows = audit_filters(docs.repartition(3), labels).collect()
    found = {tuple(r[:3]): tuple(r[3:]) for r in rows}
    assert len(rows) == len(found) == 4 * 120 * 5
    assert found == replay(DOCS, LABELS)


def test_no_documents_give_no_rows(spark):
    docs = spark.createDataFrame([], "doc_id long, text string, source string")
    assert audit_filters(docs, spark.createDataFrame([], "doc_id long, quality int, toxic int")).isEmpty()
