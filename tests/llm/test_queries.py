"""The corpus queries and every pipeline stage on a folder of small made-up tables."""

from __future__ import annotations

import hashlib
import os
import re
import zlib

import pytest

import corpus_pipeline
from claimwise.llm import queries, repeats
from tests.llm.test_corpus import PASSAGE, TEXTS, by_id, prose

WORDS = r"[^\x20\x09-\x0D]+"
LINES = "\n".join(prose(70 + i, 12).replace("\n", " ") for i in range(9))
MADE_UP = [*TEXTS, "first line\n" + LINES + "\nlast line", LINES, None]


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    path = str(tmp_path_factory.mktemp("corpus"))
    rows = [(i, t, "en", f"s{i % 3}", len(t or "")) for i, t in enumerate(MADE_UP)]
    spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long").write.parquet(
        f"{path}/documents.parquet")
    spark.createDataFrame([(i, i % 2, int(i % 5 == 0)) for i in range(0, len(rows), 2)],
                          "doc_id long, quality int, toxic int").write.parquet(f"{path}/labels.parquet")
    spark.createDataFrame([(1, " ".join(PASSAGE.split()[:30]))], "item_id long, text string").write.parquet(
        f"{path}/benchmark.parquet")
    return path


def digest(data: bytes) -> str:
    return hashlib.sha256(data).hexdigest()


def windows(units, n):
    return [tuple(units[i:i + n]) for i in range(len(units) - n + 1)]


def kept_and_removed(units, n, repeated):
    gone = {i + k for i, w in enumerate(windows(units, n)) if repeated(w) for k in range(n)}
    return [u for i, u in enumerate(units) if i not in gone], sorted(gone)


def test_repeated_bytes(spark, folder):
    data = [(t or "").encode() for t in MADE_UP]
    seen = {}
    for d in data:
        for w in windows(d, 200):
            seen[w] = seen.get(w, 0) + 1
    for i, row in by_id(queries.repeated_bytes_removed(spark, folder)).items():
        kept, gone = kept_and_removed(data[i], 200, lambda w: seen[w] > 1)
        runs = sum(g - 1 not in set(gone) for g in gone)
        assert tuple(row)[1:] == (len(data[i]), len(gone), runs, digest(bytes(kept)))


def test_repeated_passages(spark, folder):
    words = [re.findall(WORDS, t or "") for t in MADE_UP]
    first = {}
    for i, w in enumerate(words):
        for window in windows(w, 50):
            first.setdefault(window, i)
    for i, row in by_id(queries.repeated_passages_removed(spark, folder)).items():
        kept, gone = kept_and_removed(words[i], 50, lambda w: first[w] < i)
        assert tuple(row)[1:] == (len(words[i]), len(gone), digest(" ".join(kept).encode()))


def test_long_words_that_are_much_alike_differ():
    """Polynomial hashes modulo 2 ** 64 take these two words of the Thue-Morse sequence for one."""
    word = "".join("ab"[bin(i).count("1") % 2] for i in range(2048))
    units = repeats.word_units(word + " " + word.translate(str.maketrans("ab", "ba")))
    assert units[0] != units[1]


@pytest.mark.skipif(not os.environ.get("TOKENIZER_DIR"), reason="TOKENIZER_DIR is not set")
def test_token_ids(spark, folder):
    from tokenizers import Tokenizer
    reference = Tokenizer.from_file(f"{os.environ['TOKENIZER_DIR']}/word_bpe_49k.json")
    for i, row in by_id(queries.document_token_ids(spark, folder)).items():
        ids = reference.encode(MADE_UP[i] or "", add_special_tokens=False).ids
        assert tuple(row)[1:] == (len(ids), digest(" ".join(map(str, ids)).encode()),
                                  digest(reference.decode(ids, skip_special_tokens=False).encode()))


def test_scores_and_folds(spark, folder):
    for query, parts, fold, limit in ((queries.document_quality_scores, 4, 2, 0.7), (queries.document_toxicity, 5, 0, 0.5)):
        rows = by_id(query(spark, folder))
        assert len(rows) == len(MADE_UP)
        for i, row in rows.items():
            assert row["held_out"] == (zlib.crc32(str(i).encode()) % parts == fold)
            assert 0 <= row["score"] <= 1 and row["predicted"] == int(row["score"] >= limit)
    rows = by_id(queries.document_likelihoods(spark, folder))
    tokens = {i: len(re.findall(WORDS, t or "")) + 1 for i, t in enumerate(MADE_UP)}
    assert {i: r["n_tokens"] for i, r in rows.items()} == tokens
    assert {r["train_tokens"] for r in rows.values()} == {sum(n for i, n in tokens.items() if not rows[i]["held_out"])}


def test_near_duplicates_and_rules(spark, folder):
    rows = by_id(queries.near_duplicate_documents(spark, folder))
    assert all(r["kept"] == (i == r["component_id"]) for i, r in rows.items()) and len(rows) == len(MADE_UP)
    rules = by_id(queries.document_quality_rules(spark, folder))
    for i, row in rules.items():
        n = len(re.findall(WORDS, MADE_UP[i] or ""))
        assert row["n_words"] == n and row["base_failed"] == (n < 50 or 2 * row["n_repeat_words"] > n)
        assert not (row["base_failed"] and row["kept"])


def test_secrets_as_text(spark, folder):
    rows = by_id(queries.document_secrets(spark, folder))
    assert rows[5]["spans"] == "hex:0:500" and rows[5]["base_sha256"] == digest(b"hex:0:500")
    assert rows[0]["spans"] == "" and rows[0]["base_sha256"] == digest(b"") and rows[0]["n_hex"] == 0


def test_stages_keep_what_they_should(spark, folder):
    docs = queries.read_documents(spark, folder)
    stage = dict(corpus_pipeline.STAGES)
    good = stage["quality rules"](spark, docs, folder)
    assert good.columns == docs.columns
    assert {r["doc_id"] for r in good.collect()} == {i for i, r in by_id(queries.document_quality_rules(spark, folder)).items() if r["kept"]}
    single = stage["near duplicates"](spark, docs, folder)
    assert single.columns == docs.columns and single.count() < len(MADE_UP)
    cut = by_id(stage["repeated passages"](spark, docs, folder))
    framed = len(MADE_UP) - 3
    assert cut[framed]["text"] == MADE_UP[framed] and framed + 1 not in cut and 0 in cut
    inside = next(i for i, t in enumerate(MADE_UP) if t and t.startswith(PASSAGE) and t != PASSAGE * 2)
    assert cut[inside]["text"] == MADE_UP[inside][len(PASSAGE):] and cut[inside]["n_chars"] == len(cut[inside]["text"])
    clean = by_id(stage["benchmark leaks"](spark, docs, folder))
    assert inside not in clean and set(clean) == {i for i, t in enumerate(MADE_UP) if " ".join(PASSAGE.split()[:30]) not in " ".join((t or "").split())}


def test_cutting_keeps_line_breaks():
    text = "a b\n c d\te\n\nf g "
    assert repeats.without_words(text, [(2, 4)]) == "a b\n e\n\nf g "
    assert repeats.without_words(text, [(0, 2), (5, 7)]) == "c d\te\n\n"


@pytest.mark.skipif(not os.environ.get("TOKENIZER_DIR"), reason="TOKENIZER_DIR is not set")
def test_whole_pipeline(spark, folder):
    result = corpus_pipeline.run(spark, folder)
    assert result.columns == ["doc_id", "ids"] and 0 < result.count() < len(MADE_UP)


@pytest.mark.parametrize("contexts", [0, 3])
def test_anchors_with_many_contexts(spark, folder, monkeypatch, contexts):
    """However few contexts are compared in one task, the result stays the same."""
    docs = queries.read_documents(spark, folder)
    for remove in (repeats.remove_repeated_bytes, repeats.remove_repeated_passages):
        usual = by_id(remove(docs))
        with monkeypatch.context() as changed:
            changed.setattr(repeats, "CONTEXTS", contexts)
            assert by_id(remove(docs)) == usual
