"""Corpus operators on small made-up texts, odd rows included, against plain Python versions."""

from __future__ import annotations

import collections
import json
import os
import random
import re

import numpy as np
import pytest

from claimwise.llm import (benchmark_leaks, bpe, markov_model, near_duplicates, quality_classifier, quality_rules,
                           repeats, toxicity)
from claimwise.llm.tool_calls import Parameter, link_tool_calls

_words = random.Random(1)
VOCABULARY = ["".join(_words.choice("abcdefgh") for _ in range(_words.randint(1, 7))) for _ in range(400)]


def prose(seed: int, n: int) -> str:
    """Made-up text of n words."""
    r = random.Random(seed)
    return "".join(r.choice(VOCABULARY) + r.choice([" ", " ", " ", ".\n", "  "]) for _ in range(n))


PASSAGE = prose(99, 70)
ODD = [None, "", "  \n\t", "one", "ß É <|endoftext|> 12 😀 ΣΑΣ", "a" * 500, "x y " * 300]
TEXTS = [*ODD, *ODD, *(prose(i, 150) for i in range(12)), prose(3, 150), prose(3, 150) + " end", prose(20, 60) + PASSAGE,
         PASSAGE + prose(21, 60), PASSAGE.replace("\n", " "), PASSAGE + PASSAGE, prose(7, 4000)]


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i, t, "x", 1.5) for i, t in enumerate(TEXTS)]
    return spark.createDataFrame(rows, "doc_id long, text string, label string, score double").repartition(3)


@pytest.fixture(scope="module")
def nothing(spark):
    return spark.createDataFrame([], "doc_id long, text string")


def by_id(df):
    return {r["doc_id"]: r for r in df.collect()}


def test_quality_measures_match_a_plain_count(docs):
    found = by_id(quality_rules.judge_documents(docs))
    for i, text in enumerate(TEXTS):
        words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
        places = collections.defaultdict(list)
        for k in range(len(words) - 2):
            places[tuple(words[k:k + 3])].append(k)
        repeated = {k + j for at in places.values() if len(at) > 1 for k in at for j in range(3)}
        assert (found[i]["n_words"], found[i]["n_repeat_words"]) == (len(words), len(repeated)), text


def test_good_documents_keep_their_columns(docs):
    kept = quality_rules.keep_good_documents(docs.withColumnRenamed("label", "n_words"), rules=())
    assert kept.columns == ["doc_id", "text", "n_words", "score"]
    assert kept.filter("doc_id = 15").count() == 1 and kept.filter("doc_id < 4").count() == 0


def test_token_ids_and_decoding_match_the_library(docs):
    from tokenizers import Tokenizer
    path = f"{os.environ['TOKENIZER_DIR']}/word_bpe_49k.json"
    library = Tokenizer.from_file(path)
    found = by_id(bpe.decode(bpe.encode(docs, path), path))
    for i, text in enumerate(TEXTS):
        ids = library.encode(text or "", add_special_tokens=False).ids
        assert found[i]["ids"] == ids
        assert found[i]["decoded"] == library.decode(ids, skip_special_tokens=False)


def test_chained_blocks_give_the_plain_forward_likelihood():
    r, states, classes = np.random.default_rng(0), markov_model.STATES, 20
    model = (r.dirichlet(np.ones(states)), r.dirichlet(np.ones(states), size=states),
             r.dirichlet(np.ones(classes), size=states).T)
    texts = [r.integers(0, classes, n).astype(np.uint16) for n in (1, 5, 1024, 1025, 3000)]
    for code, found in zip(texts, markov_model.log_likelihoods(model, texts)):
        weights, total = model[0] * model[2][code[0]], 0.0
        for c in code[1:]:
            total += np.log(weights.sum())
            weights = weights / weights.sum() @ model[1] * model[2][c]
        assert found == pytest.approx(total + np.log(weights.sum()))


def test_base_score_is_that_of_token_counts(docs):
    from pyspark.sql import functions as F
    found = by_id(markov_model.score_texts(docs.withColumn("training", F.col("doc_id") % 3 != 0)))
    tokens = [[*(t or "").encode().lower().split(), b"\n"] for t in TEXTS]
    counts = collections.Counter(w for i, t in enumerate(tokens) if i % 3 for w in t)
    whole = sum(counts.values()) + len(counts) + 1
    for i, words in enumerate(tokens):
        assert found[i]["base_score"] == pytest.approx(sum(np.log10((counts[w] + 1) / whole) for w in words))
        assert found[i]["n_known"] == sum(w in counts for w in words)


@pytest.mark.parametrize("kind", ["bytes", "words"])
def test_repeats_are_removed_as_by_comparing_every_window(docs, kind):
    size = 200 if kind == "bytes" else 50
    units = [(t or "").encode() if kind == "bytes" else tuple((t or "").encode().split()) for t in TEXTS]
    places = collections.defaultdict(list)
    for i, u in enumerate(units):
        for k in range(len(u) - size + 1):
            places[u[k:k + size]].append(i)
    remove = repeats.remove_repeated_bytes if kind == "bytes" else repeats.remove_repeated_passages
    found = by_id(remove(docs))
    for i, u in enumerate(units):
        gone = set()
        for k in range(len(u) - size + 1):
            at = places[u[k:k + size]]
            if (len(at) > 1) if kind == "bytes" else (at[0] < i):
                gone.update(range(k, k + size))
        rest = [x for k, x in enumerate(u) if k not in gone]
        assert bytes(found[i]["kept"]) == (bytes(rest) if kind == "bytes" else b" ".join(rest)), i


def groups_by_comparing_all(texts):
    """The smallest position reachable over links, from every pair of whole shingle sets."""
    sets = []
    for t in texts:
        w = (t or "").lower().split()
        sets.append({tuple(w[k:k + 5]) for k in range(max(1, len(w) - 4))} if w else set())
    near = [[b for b, y in enumerate(sets) if x and y and 100 * len(x & y) >= 80 * len(x | y)] for x in sets]
    group = list(range(len(texts)))
    while True:
        step = [min([group[a], *(group[b] for b in near[a])]) for a in range(len(texts))]
        if step == group:
            return dict(enumerate(group))
        group = step


def test_near_duplicate_groups(docs):
    found = {i: r["component_id"] for i, r in by_id(near_duplicates.group_near_duplicates(docs)).items()}
    assert found == groups_by_comparing_all(TEXTS)


def test_loose_variations_of_one_text_are_grouped_in_blocks(spark, monkeypatch):
    """Made-up variations: some pairs lie just above the threshold and some just below it."""
    monkeypatch.setattr(near_duplicates, "PAIRED", 4)
    monkeypatch.setattr(near_duplicates, "BLOCK_DOCS", 16)
    base, texts = prose(77, 150).split(), [None, "", "one"]
    for i in range(120):
        r = random.Random(i)
        words = list(base)
        for k in r.sample(range(150), r.choice([1, 2, 4, 5, 6, 8])):
            words[k] = r.choice(VOCABULARY)
        texts.append(" ".join(words))
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = {i: r["component_id"] for i, r in by_id(near_duplicates.group_near_duplicates(docs)).items()}
    expected = groups_by_comparing_all(texts)
    assert found == expected and 5 < len({*expected.values()}) < 110


def test_similar_documents_with_unlike_sketches_are_grouped(spark):
    """Made-up words; those that only one document has are mostly in the sketches. The similarity is 80 % exactly."""
    hashes = near_duplicates.Hashes()
    words = sorted((f"word{k}" for k in range(1_000)), key=lambda w: near_duplicates.shingles(hashes, w, 1)[0])
    single = words[:56:2] + words[-172:]
    texts = [" ".join(w for w in words if w not in single[k::2]) for k in range(2)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = by_id(near_duplicates.group_near_duplicates(docs, size=1))
    assert [found[i]["component_id"] for i in range(2)] == [0, 0]


def test_leaked_items_are_found_whole_or_paraphrased(spark, docs):
    words = PASSAGE.split()[:40]
    changed = " ".join("new" if k % 7 == 3 else w for k, w in enumerate(words))
    benchmark = spark.createDataFrame([(1, " ".join(words)), (2, prose(500, 30)), (3, None), (4, changed)],
                                      "item_id long, text string")
    found = {(r["doc_id"], r["item_id"]) for r in benchmark_leaks.find_leaks(docs, benchmark).collect()}
    holders = {i for i, t in enumerate(TEXTS) if " ".join(words) in " ".join((t or "").lower().split())}
    assert found == {(i, item) for i in holders for item in (1, 4)}


def test_items_leaked_into_many_documents_are_found(spark):
    """Made-up items: every tenth document holds the first one, and as many hold one rewording of the second."""
    items = [[f"{name}{k}" for k in range(30)] for name in ("alpha", "beta")]
    reworded = ["new" if k % 3 == 1 else w for k, w in enumerate(items[1])]
    added = {0: items[0], 5: reworded}
    texts = [" ".join([prose(i, 60), *added.get(i % 10, [])]) for i in range(1_200)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    benchmark = spark.createDataFrame([(i, " ".join(w)) for i, w in enumerate(items)], "item_id long, text string")
    found = {(r["doc_id"], r["item_id"]) for r in benchmark_leaks.find_leaks(docs, benchmark).collect()}
    assert found == {(i, int(i % 10 == 5)) for i in range(0, 1_200, 5)}


def test_learned_scores_tell_made_up_classes_apart(spark):
    """Quality: shouting with signs is bad. Toxicity: two made-up insults."""
    rows, labels = [], []
    for i in range(240):
        bad = i % 4 == 0
        text = prose(1000 + i, 80)
        rows.append((i, text.upper().replace(" ", "!! ") if bad else text))
        labels.append((i, int(not bad), int(i % 3 == 0)))
        if i % 3 == 0:
            rows[-1] = (i, rows[-1][1] + (" zorgling" if i % 2 else " vilefink") * 3)
    docs = spark.createDataFrame([*rows, (900, None), (901, "")], "doc_id long, text string")
    known = spark.createDataFrame(labels, "doc_id long, quality int, toxic int")
    train = known.filter("doc_id < 160")
    quality = {i: r["score"] for i, r in by_id(quality_classifier.score_quality(docs, train)).items()}
    toxic = {i: r["score"] for i, r in by_id(toxicity.score_toxicity(docs, train)).items()}
    held_out = labels[160:]
    assert sum((quality[i] >= 0.5) == bool(q) for i, q, _ in held_out) >= 0.95 * len(held_out)
    assert sum((toxic[i] >= 0.5) == bool(t) for i, _, t in held_out) >= 0.95 * len(held_out)
    assert toxic[900] < 0.5 and toxic[901] < 0.5 and 0 <= quality[900] <= 1


def test_empty_tables_give_empty_results(spark, nothing):
    labels = spark.createDataFrame([], "doc_id long, quality int, toxic int")
    benchmark = spark.createDataFrame([(1, "some item text")], "item_id long, text string")
    path = f"{os.environ['TOKENIZER_DIR']}/word_bpe_49k.json"
    for result in (quality_rules.judge_documents(nothing), bpe.encode(nothing, path),
                   near_duplicates.group_near_duplicates(nothing), repeats.remove_repeated_bytes(nothing),
                   repeats.remove_repeated_passages(nothing), benchmark_leaks.find_leaks(nothing, benchmark),
                   quality_classifier.score_quality(nothing, labels), toxicity.score_toxicity(nothing, labels),
                   markov_model.score_texts(nothing.selectExpr("*", "true as training"))):
        assert result.count() == 0


def test_tool_calls_are_linked_ordered_and_checked(spark):
    """Made-up calls: a chain, a circle, a wrong type, a result without a call."""
    calls = spark.createDataFrame(
        [(1, "a", 0, "count", '{"limit": 2}', None), (1, "b", 2, "count", '{"limit":"x","a":1}', ["a", "gone"]),
         (1, "c", 4, "count", "[1]", ["b"]), (2, "a", 0, "count", '{"limit":1}', ["b"]),
         (2, "b", 1, "other", "{}", ["a"]), (None, "z", 1, "count", None, None)],
        "conv_id long, call_id string, turn int, tool string, arguments string, after array<string>")
    results = spark.createDataFrame([(1, "a", 1, "first"), (1, "a", 3, "second"), (3, "q", 1, None)],
                                    "conv_id long, call_id string, turn int, result string")
    found = {(r["conv_id"], r["call_id"]): r for r in
             link_tool_calls(calls, results, {"count": [Parameter("limit", "integer")]}).collect()}
    assert {k: r["step"] for k, r in found.items()} == {
        (1, "a"): 0, (1, "b"): 1, (1, "c"): 2, (2, "a"): None, (2, "b"): None, (3, "q"): None}
    assert found[1, "a"]["valid"] and json.loads(found[1, "a"]["json"])["result"] == "first"
    assert found[1, "b"]["errors"] == ["unknown parameter a", "limit is not of type integer"]
    assert found[1, "b"]["json"] == '{"arguments":{"a":1,"limit":"x"},"id":"b","name":"count"}'
    assert found[2, "b"]["errors"] == ["unknown tool"] and found[3, "q"]["errors"] == ["no call"]
