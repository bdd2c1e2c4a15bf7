"""The secret scanner: its patterns, its field against brute force, and secrets the patterns miss.

All credentials here are made up for the tests."""

from __future__ import annotations

import random
from itertools import product

import numpy as np

from claimwise.llm import secret_spans as secrets


def prose(r: random.Random, n: int) -> str:
    return " ".join("".join(r.choice("aeinrstlo") for _ in range(r.randint(1, 9))) for _ in range(n))


def key(r: random.Random, letters: str, n: int) -> str:
    return "".join(r.choice(letters) for _ in range(n))


def test_known_forms():
    text = 'é Password:"abcdefgh1" token = short, API_KEY=\'x/y+z=_-9\' AKIAABCDEFGHIJKL AKIASHORT ' + "0a" * 16 + " " + "f" * 31
    found = secrets.known_secrets(text)
    assert [(kind, text[a:b]) for kind, a, b in found] == [
        ("assign", 'Password:"abcdefgh1'), ("assign", "API_KEY='x/y+z=_-9"), ("access", "AKIAABCDEFGHIJKL"), ("hex", "0a" * 16)]
    assert [kind for kind, _, _ in secrets.known_secrets("secret=" + "a" * 40)] == ["assign", "hex"]
    assert secrets.known_secrets("ſecret=abcdefghijk toKen=abcdefghijk") == []


def test_tagging_is_the_best_one():
    r = np.random.default_rng(1)
    for _ in range(200):
        field, n = secrets.Field(set()), int(r.integers(1, 7))
        field.moves[:] = r.normal(0, 1, (3, 3))
        field.moves[0, 2] = -1e3
        scores = r.normal(0, 2, (n, 3))

        def worth(tags):
            path = [0, *tags]
            return sum(field.moves[a, b] for a, b in zip(path, [*tags, 0])) + sum(scores[i, t] for i, t in enumerate(tags))

        best = max(product(range(3), repeat=n), key=worth)
        spans = [(i, next((j for j in range(i + 1, n) if best[j] != 2), n)) for i, t in enumerate(best) if t == 1]
        assert field.decode(scores) == spans


def test_slopes_are_those_of_the_likelihood():
    r = np.random.default_rng(3)
    field = secrets.Field(set())
    field.weights[1:6] = r.normal(0, 1, (5, 3))
    slots, real = r.integers(1, 6, (4, 5, 2)), np.arange(5) < np.array([[5], [3], [4], [1]])
    tags = np.where(real, np.array([[0, 1, 2, 0, 1], [0, 0, 1, 0, 0], [1, 2, 2, 0, 0], [0, 0, 0, 0, 0]]), 0)

    def loss():
        total = 0.0
        for i in range(4):
            n = int(real[i].sum())
            scores = field.weights[slots[i, :n]].sum(axis=1)

            def worth(path):
                return sum(scores[t, k] for t, k in enumerate(path)) + sum(field.moves[a, b] for a, b in zip([0, *path], path))
            total += np.logaddexp.reduce([worth(p) for p in product(range(3), repeat=n)]) - worth(tags[i, :n])
        return total / 4

    slopes, _ = field._slopes(slots, tags, real)
    for slot, k in product(range(1, 6), range(3)):
        field.weights[slot, k] += 1e-4
        up = loss()
        field.weights[slot, k] -= 2e-4
        slope = (up - loss()) / 2e-4
        field.weights[slot, k] += 1e-4
        assert abs(slope - slopes[slot, k]) < 2e-3


def test_finds_secrets_that_the_patterns_miss(spark):
    r = random.Random(8)
    rows = [(i, f'{prose(r, 20)} {"token = " if i % 2 else ""}"{key(r, "0123456789abcdef", 40)}" {prose(r, 20)}')
            for i in range(150)]
    rows += [(i, f"{prose(r, 30)} user{i}@mail.example.org, {r.randint(10 ** 9, 10 ** 10)} {prose(r, 10)}") for i in range(150, 400)]
    missed = key(r, "0123456789ABCDEF", 40)
    odd = [(400, None), (401, ""), (402, " \n"), (403, f'{prose(r, 20)} auth key = "{missed}" {prose(r, 20)}'),
           (404, "z" * 300_000 + " " + prose(r, 50_000)), (404, None)]
    columns = "doc_id long, text string, words string"
    field = secrets.learn_secrets(spark.createDataFrame([(*d, "x") for d in rows], columns))
    docs = spark.createDataFrame([(*d, "x") for d in rows + odd], columns).repartition(3)
    found = [(row["doc_id"], [tuple(s) for s in row["secrets"]]) for row in secrets.find_secrets(docs, field).collect()]
    assert sorted(i for i, _ in found) == sorted(i for i, _ in rows + odd)
    texts = dict(rows + odd)
    for i, spans in found:
        if i < 150:
            assert [s[0] for s in spans] == (["assign", "hex"] if i % 2 else ["hex"])
        elif i == 403:
            assert len(spans) == 1 and spans[0][0] == secrets.MODEL and missed in texts[i][spans[0][1]:spans[0][2]]
        else:
            assert spans == [], texts[i]


def test_nothing_to_learn_from(spark):
    docs = spark.createDataFrame([(1, "plain words"), (2, None)], "doc_id long, text string")
    assert [row["secrets"] for row in secrets.find_secrets(docs).collect()] == [[], []]
    assert secrets.find_secrets(docs.limit(0)).isEmpty()
