"""Toxic documents by weak supervision.

1. Voters. Beginnings of words that toxic labelled documents hold far more
   often than clean ones become lexicon voters, each of which says "toxic" where
   such a word occurs; fixed patterns of abuse are voters too.
2. Label model. Expectation-maximisation over the votes estimates how often
   each voter speaks up for toxic and for clean documents, without looking at
   labels. Voters that agree beyond what the class explains share their weight.
3. Classifier. A logistic regression on the share of hits learns the posterior
   labels and scores every document.

Mining and fitting use bounded samples; every document is scored on its whole
text. Null and empty texts get no votes and so the lowest score.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from claimwise.llm.columns import labelled_sample

LABELLED_ROWS = 12_000  # labelled documents used to mine and to fit
VOTERS = 160  # lexicon voters at most
LENGTHS = range(3, 9)  # letters of a word's beginning
LEAST = 4  # toxic documents that a lexicon entry must occur in

# Word patterns of direct abuse, whatever the language of the text around them.
PATTERNS = (
    r"(?:shut|drop) (?:up|dead)", r"go to hell", r"kill yourself", r"you(?:'re| are) (?:an? )?(?:\w+ )?(?:idiot|moron|loser)",
    r"piece of (?:trash|garbage|shit)", r"\bi hate you\b",
)
WORD = re.compile(r"\w+")


def beginnings(word: str) -> list[str]:
    """What a word can match in the lexicon: its first letters, and the whole word (marked by a full stop)."""
    return [word[:k] for k in LENGTHS if len(word) > k] + [f"{word}."]


def mine_lexicon(sample: DataFrame) -> list[str]:
    """The entries that speak most clearly for toxic documents, best first."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found = (Counter(), Counter())
        for batch in batches:
            for text, label in zip(batch["text"].to_pylist(), batch["label"].to_pylist()):
                found[bool(label)].update({b for w in set(WORD.findall((text or "").lower())) for b in beginnings(w)})
        for toxic, counts in enumerate(found):
            yield pa.RecordBatch.from_arrays(
                [pa.array(list(counts), pa.string()), pa.array([n * toxic for n in counts.values()], pa.int64()),
                 pa.array([n * (1 - toxic) for n in counts.values()], pa.int64())], ["entry", "toxic", "clean"])

    docs = {bool(label): n for label, n in sample.groupBy("label").count().collect()}
    toxic, clean = docs.get(True, 0), docs.get(False, 0)
    if not toxic or not clean:
        return []
    counts = sample.select("text", "label").mapInArrow(run, "entry string, toxic long, clean long")
    counts = counts.groupBy("entry").agg(F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean"))
    lift = F.log((F.col("toxic") + 0.5) / (toxic + 1) / ((F.col("clean") + 0.5) / (clean + 1)))
    best = (counts.filter((F.col("toxic") >= LEAST) & (lift >= math.log(20)) & (F.col("clean") <= 0.02 * F.col("toxic")))
            .orderBy(F.desc(F.col("toxic") * lift), F.length("entry"), "entry").limit(VOTERS))
    return [r.entry for r in best.collect()]


class Voters(dict):
    """The lexicon voters that each word calls up, kept once computed; `count` gives all voters' hits in a text."""

    def __init__(self, lexicon: list[str]):
        super().__init__()
        self.entries = {entry: i for i, entry in enumerate(lexicon)}
        self.patterns = [re.compile(p) for p in PATTERNS]
        self.any_pattern = re.compile("|".join(PATTERNS))

    def __missing__(self, word: str) -> tuple[int, ...]:
        hits = tuple(self.entries[b] for w in WORD.findall(word) for b in beginnings(w) if b in self.entries)
        if len(self) < 500_000:
            self[word] = hits
        return hits

    def count(self, text: str | None) -> np.ndarray:
        counts = np.zeros(len(self.entries) + len(PATTERNS))
        low = (text or "").lower()
        for hits in filter(None, map(self.__getitem__, low.split())):
            counts[list(hits)] += 1
        if self.any_pattern.search(low):
            counts[len(self.entries):] = [len(p.findall(low)) for p in self.patterns]
        return counts


def label_model(votes: np.ndarray, prior: float) -> np.ndarray:
    """Posterior probability of "toxic" for each row of 0/1 votes, from the votes alone."""
    posterior = np.clip(votes.any(axis=1) * 0.9 + 0.01, 0, 1)
    quiet = ~votes.any(axis=1)
    for _ in range(30):
        speaks = [(share @ votes + 0.01) / (share.sum() + 1) for share in (posterior, 1 - posterior)]
        # Correlation of the voters beyond what the class explains: a group of alike voters counts about once.
        rest = votes - np.outer(posterior, speaks[0]) - np.outer(1 - posterior, speaks[1])
        size = np.sqrt((rest ** 2).sum(axis=0)) + 1e-9
        weight = 1 / np.clip((np.clip((rest.T @ rest) / np.outer(size, size), 0, 1) ** 2).sum(axis=1), 1, None)
        # A silent voter abstains: that abuse in one language is missing says nothing about the others. That all
        # voters are silent does count.
        silence = [(share @ quiet + 1) / (share.sum() + 2) for share in (posterior, 1 - posterior)]
        logit = (math.log(prior / (1 - prior)) + votes @ (weight * np.log(speaks[0] / speaks[1]))
                 + quiet * math.log(silence[0] / silence[1]))
        posterior = 1 / (1 + np.exp(-np.clip(logit, -30, 30)))
    return posterior


def features(counts: np.ndarray) -> np.ndarray:
    """Voters' hits, damped, with the number of voters that speak up."""
    return np.column_stack([np.log1p(counts), np.minimum((counts > 0).sum(axis=1), 3)])


def fit_linear(x: np.ndarray, target: np.ndarray) -> np.ndarray:
    """Logistic regression by Newton steps with a small penalty; the last weight is the constant."""
    x = np.column_stack([x, np.ones(len(x))])
    weights = np.zeros(x.shape[1])
    for _ in range(25):
        p = 1 / (1 + np.exp(-np.clip(x @ weights, -30, 30)))
        slope = x.T @ (p - target) + 0.1 * weights
        weights -= np.linalg.solve((x * (p * (1 - p))[:, None]).T @ x + 0.1 * np.eye(len(weights)), slope)
    return weights


def score_toxicity(docs: DataFrame, labels: DataFrame, label: str = "toxic") -> DataFrame:
    """doc_id and score (0 to 1) of every document of `docs`; without labels of both kinds only patterns vote."""
    spark = docs.sparkSession
    sample = labelled_sample(docs, labels, label, LABELLED_ROWS)
    lexicon = mine_lexicon(sample)

    def votes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        voters = Voters(lexicon)
        for batch in batches:
            counts = [voters.count(t) for t in batch["text"].to_pylist()]
            yield pa.RecordBatch.from_arrays([batch["label"], pa.array(counts, pa.list_(pa.float64()))], ["label", "counts"])

    rows = sample.select("text", "label").mapInArrow(votes, "label int, counts array<double>").collect()
    counts = np.array([r.counts for r in rows]).reshape(len(rows), len(lexicon) + len(PATTERNS))
    prior = float(np.clip(np.mean([r.label for r in rows]) if rows else 0.1, 0.01, 0.5))
    target = label_model((counts > 0).astype(float), prior) if rows else np.zeros(0)
    weights = spark.sparkContext.broadcast(fit_linear(features(counts), target))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        voters = Voters(lexicon)
        for batch in batches:
            counts = np.array([voters.count(t) for t in batch["text"].to_pylist()])
            logit = features(counts) @ weights.value[:-1] + weights.value[-1]
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"], pa.array(1 / (1 + np.exp(-np.clip(logit, -30, 30))))], ["doc_id", "score"])

    return docs.select("doc_id", "text").mapInArrow(run, "doc_id long, score double")
