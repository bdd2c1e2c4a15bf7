"""Hidden Markov language model: trained by Baum-Welch over the whole corpus, exact likelihoods for whole texts.

Words are white-space separated, A-Z lower-cased; every text ends in one end
token. The latent states emit word classes: each of the most frequent words is
a class of its own, the others are grouped by their last letters. Within a
class, words have their smoothed relative frequency. The likelihood of a text
is thus the forward recursion over its classes times its words' shares of them.

Expected counts are computed per task and summed by Spark; what reaches the
driver (class weights, the frequent words) is bounded by the parameters below.
Rare words' counts are looked up by a join, never broadcast.
"""

from __future__ import annotations

import math
import zlib
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from claimwise.llm.columns import stored

STATES = 6
ITERATIONS = 4
OWN_CLASS = 2_000  # frequent words that are classes of their own
ENDINGS = 256  # classes for all other words
KNOWN_WORDS = 200_000  # frequent words whose counts every task holds
BLOCK = 1_024  # tokens of one lane of the recursion
CELLS = 1_000_000  # tokens worked on at once
END = "\n"  # stands for the end token; no word holds a line break


def words_of(text: str | None) -> list[bytes]:
    return (text or "").encode().lower().split()


def count_tokens(docs: DataFrame) -> DataFrame:
    """token, n: how often each token occurs; pre-summed in each task."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found: Counter = Counter()

        def flush() -> pa.RecordBatch:
            batch = pa.RecordBatch.from_arrays([pa.array(list(found), pa.string()),
                                                pa.array(list(found.values()), pa.int64())], ["token", "n"])
            found.clear()
            return batch

        for batch in batches:
            for text in batch["text"]:
                found.update(words_of(text.as_py()))
                found[END.encode()] += 1
                if len(found) > 500_000:
                    yield flush()
        yield flush()

    return docs.select("text").mapInArrow(run, "token string, n long").groupBy("token").agg(F.sum("n").alias("n"))


class Classes(dict):
    """The class of a word; others than the frequent ones go by their last two bytes."""

    def __init__(self, frequent: list[str]):
        super().__init__((w.encode(), i) for i, w in enumerate(frequent))
        self.own = len(frequent)

    def __missing__(self, word: bytes) -> int:
        return self.own + zlib.crc32(word[-2:]) % ENDINGS


def _class_weights(counts: DataFrame, frequent: list[str]) -> np.ndarray:
    """Sum of n + 1 over the tokens of each class, and 1 more for the unseen words of an ending."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        classes, total = Classes(frequent), np.zeros(len(frequent) + ENDINGS)
        for batch in batches:
            code = [classes[w.encode()] for w in batch["token"].to_pylist()]
            total += np.bincount(code, weights=batch["n"].to_numpy() + 1.0, minlength=len(total))
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(total))), pa.array(total)], ["class", "weight"])

    rows = counts.mapInArrow(run, "class long, weight double").groupBy("class").agg(F.sum("weight")).collect()
    weights = np.zeros(len(frequent) + ENDINGS)
    for code, weight in rows:
        weights[code] = weight
    weights[len(frequent):] += 1
    return weights


def _encode(docs: DataFrame, keep: list[str], frequent: list[str], known: dict[bytes, int]) -> DataFrame:
    """Each document's classes as two-byte numbers, the sums over its known words, and its other words."""
    shared = docs.sparkSession.sparkContext.broadcast((frequent, known))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names, counts = shared.value
        classes = Classes(names)
        logs = {w: math.log10(n + 1) for w, n in counts.items()}
        for batch in batches:
            codes, sizes, seen, sums, rest = [], [], [], [], []
            for text in batch["text"].to_pylist():
                words = [*words_of(text), END.encode()]
                codes.append(np.fromiter(map(classes.__getitem__, words), np.uint16, len(words)).tobytes())
                found = [x for x in map(logs.get, words) if x is not None]
                sizes.append(len(words))
                seen.append(len(found))
                sums.append(math.fsum(found))
                rest.append(list(Counter(w for w in words if w not in logs).items()) if len(found) < len(words) else [])
            pairs = [x for r in rest for x in r]
            other = pa.ListArray.from_arrays(
                pa.array(np.cumsum([0, *map(len, rest)]), pa.int32()),
                pa.StructArray.from_arrays([pa.array([w for w, _ in pairs], pa.string()),
                                            pa.array([n for _, n in pairs], pa.int64())], ["token", "k"]))
            yield pa.RecordBatch.from_arrays(
                [*(batch[c] for c in keep), pa.array(codes, pa.binary()), pa.array(sizes, pa.int64()),
                 pa.array(seen, pa.int64()), pa.array(sums, pa.float64()), other],
                [*keep, "codes", "n_tokens", "n_seen", "log_sum", "other"])

    kept = ", ".join(f"{c} {t}" for c, t in docs.select(*keep).dtypes)
    return docs.select(*keep, "text").mapInArrow(
        run, f"{kept}, codes binary, n_tokens long, n_seen long, log_sum double, other array<struct<token:string,k:long>>")


def _lanes(codes: list[np.ndarray]) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Sequences as columns of equal-length groups, longest first: (their numbers, lengths, classes by step)."""
    sizes = np.array([len(c) for c in codes], dtype=np.int64)
    order = np.argsort(-sizes, kind="stable")
    start = 0
    while start < len(order):
        longest = max(int(sizes[order[start]]), 1)
        group = order[start:start + max(1, CELLS // longest)]
        grid = np.zeros((longest, len(group)), dtype=np.uint16)
        for k, i in enumerate(group):
            grid[:sizes[i], k] = codes[i]
        yield group, sizes[group], grid
        start += len(group)


def _forward(model: tuple, grid: np.ndarray, sizes: np.ndarray, first: np.ndarray, history: list | None = None):
    """Scaled forward recursion over all lanes at once; the last state weights and each lane's log likelihood.

    `first` holds the state weights before the first token of each lane."""
    _, moves, emits = model
    weights, logs = first.copy(), np.zeros(len(sizes))
    active = np.searchsorted(-sizes, -np.arange(len(grid)), side="left")
    for t, m in enumerate(active.tolist()):
        step = (weights[:m] if t == 0 else weights[:m] @ moves) * emits[grid[t, :m]]
        scale = step.sum(axis=1)
        weights[:m] = step / scale[:, None]
        logs[:m] += np.log(scale)
        if history is not None:
            history.append((weights[:m].copy(), scale))
    return weights, logs


def _expected_counts(model: tuple, codes: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Baum-Welch: expected starts, moves and emissions (class by state) over the sequences."""
    start, moves, emits = model
    starts, moved, emitted = np.zeros_like(start), np.zeros_like(moves), np.zeros_like(emits)
    for _, sizes, grid in _lanes(codes):
        history: list = []
        _forward(model, grid, sizes, np.tile(start, (len(sizes), 1)), history)
        later = np.ones((len(sizes), len(start)))
        share = np.zeros((*grid.shape, len(start)))
        for t in range(len(grid) - 1, -1, -1):
            weights, _ = history[t]
            m = len(weights)
            share[t, :m] = weights * later[:m]
            if t:
                before, scale = history[t - 1][0][:m], history[t][1]
                ahead = emits[grid[t, :m]] * later[:m] / scale[:, None]
                moved += moves * (before.T @ ahead)
                later[:m] = ahead @ moves.T
        starts += share[0].sum(axis=0)
        flat = grid.ravel()
        for k in range(len(start)):
            emitted[:, k] += np.bincount(flat, weights=share[:, :, k].ravel(), minlength=len(emits))
    return starts, moved, emitted


def _blocks(code: np.ndarray) -> list[np.ndarray]:
    return [code[i:i + BLOCK] for i in range(0, len(code), BLOCK)]


def train(encoded: DataFrame, weights: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Baum-Welch over all encoded documents; long ones count as several sequences."""
    spark, size = encoded.sparkSession, len(weights)
    random = np.random.default_rng(7)
    prior = weights / weights.sum()
    emits = prior[:, None] * random.gamma(2.0, size=(size, STATES))
    model = (np.full(STATES, 1 / STATES), 0.9 * np.eye(STATES) + 0.1 / STATES, emits / emits.sum(axis=0))
    for _ in range(ITERATIONS):
        shared = spark.sparkContext.broadcast(model)

        def run(batches: Iterator[pa.RecordBatch], shared=shared) -> Iterator[pa.RecordBatch]:
            total = np.zeros((1 + STATES + size, STATES))
            for batch in batches:
                codes = [b for c in batch["codes"].to_pylist() for b in _blocks(np.frombuffer(c, np.uint16))]
                total += np.vstack(_expected_counts(shared.value, codes))
            yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(total))), *map(pa.array, total.T.copy())],
                                             ["row", *(f"s{k}" for k in range(STATES))])

        columns = [f"s{k}" for k in range(STATES)]
        rows = (encoded.select("codes").mapInArrow(run, "row long, " + ", ".join(f"{c} double" for c in columns))
                .groupBy("row").agg(*[F.sum(c) for c in columns]).collect())
        total = np.zeros((1 + STATES + size, STATES))
        for row in rows:
            total[row[0]] = row[1:]
        # Every class keeps some weight in every state, so no text is impossible.
        starts, moved, emitted = total[0] + 1, total[1:1 + STATES] + 1, total[1 + STATES:] + 100 * prior[:, None]
        model = (starts / starts.sum(), moved / moved.sum(axis=1, keepdims=True), emitted / emitted.sum(axis=0))
    return model


def log_likelihoods(model: tuple, codes: list[np.ndarray]) -> np.ndarray:
    """Exact natural-log likelihood of each class sequence.

    Long sequences are cut into blocks. For all but the first block the
    recursion runs once from each state, which gives the block's whole effect;
    the blocks are then chained."""
    start, moves, _ = model
    lanes, firsts, owner = [], [], []
    for i, code in enumerate(codes):
        for j, block in enumerate(_blocks(code)):
            for first in moves if j else [start]:
                lanes.append(block)
                firsts.append(first)
                owner.append((i, j))
    ends, logs = np.zeros((len(lanes), len(start))), np.zeros(len(lanes))
    first = np.array(firsts).reshape(-1, len(start))
    for group, sizes, grid in _lanes(lanes):
        ends[group], logs[group] = _forward(model, grid, sizes, first[group])
    result, weights, k = np.zeros(len(codes)), None, 0
    while k < len(lanes):
        i, j = owner[k]
        if j == 0:
            weights, result[i], k = ends[k], logs[k], k + 1
            continue
        part = slice(k, k + len(start))
        top = logs[part].max()
        mixed = (weights * np.exp(logs[part] - top)) @ ends[part]
        result[i] += top + math.log(mixed.sum())
        weights, k = mixed / mixed.sum(), k + len(start)
    return result


def _most_frequent(counts: DataFrame, most: int) -> list:
    """The most frequent tokens with their counts: `most` of them at most, and as many as one limit gives.

    The limit comes from a histogram of the counts, so no task sends more than what is used."""
    size = F.floor(16 * F.log2("n"))
    limit, total = None, 0
    for row in counts.groupBy(size.alias("size")).agg(F.count(F.lit(1)).alias("tokens")).orderBy(F.desc("size")).collect():
        total += row["tokens"]
        if total > most:
            break
        limit = row["size"]
    return [] if limit is None else counts.filter(size >= limit).select("token", "n").collect()


def score_texts(docs: DataFrame, training: str = "training") -> DataFrame:
    """doc_id, n_tokens, n_known, train_tokens, base_score and score (log10) of every text.

    Learns from the rows whose boolean column `training` is true. The base
    score is that of single-token frequencies with one added. Null and empty
    texts consist of the end token alone; without training rows every token is
    unknown and the model is the untrained one."""
    spark = docs.sparkSession
    docs = docs.select("doc_id", "text", F.col(training).alias("training"))
    counts = stored(count_tokens(docs.filter("training")), "token-counts")
    total, distinct = counts.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count(F.lit(1))).first()
    top = sorted(_most_frequent(counts, KNOWN_WORDS), key=lambda row: (-row[1], row[0]))
    known = {w.encode(): n for w, n in top}
    frequent = [END] + [w for w, _ in top[:OWN_CLASS] if w != END]
    weights = _class_weights(counts, frequent)
    weights[0] = max(weights[0], 1.0)
    encoded = stored(_encode(docs, ["doc_id", "training"], frequent, known), "encoded-texts")
    model = train(encoded.filter("training"), weights)
    shared = spark.sparkContext.broadcast((model, np.log10((total + distinct + 1) / weights)))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model, lift = shared.value
        for batch in batches:
            codes = [np.frombuffer(c, np.uint16) for c in batch["codes"].to_pylist()]
            # A word's share of its class is its base probability times the lift of the class.
            score = log_likelihoods(model, codes) / math.log(10) + [float(lift[c].sum()) for c in codes]
            yield pa.RecordBatch.from_arrays([*(batch[c] for c in ("doc_id", "n_tokens", "n_seen", "log_sum")),
                                              pa.array(score)], ["doc_id", "n_tokens", "n_seen", "log_sum", "lift"])

    scored = encoded.select("doc_id", "n_tokens", "n_seen", "log_sum", "codes").mapInArrow(
        run, "doc_id long, n_tokens long, n_seen long, log_sum double, lift double")
    rare = (encoded.select("doc_id", F.inline("other")).join(counts, "token")
            .groupBy("doc_id").agg(F.sum("k").alias("_k"), F.sum(F.col("k") * F.log10(F.col("n") + 1)).alias("_log")))
    base = (F.col("log_sum") + F.coalesce("_log", F.lit(0.0))
            - F.col("n_tokens") * F.lit(math.log10(total + distinct + 1)))
    return scored.join(rare, "doc_id", "left").select(
        "doc_id", "n_tokens", (F.col("n_seen") + F.coalesce("_k", F.lit(0))).alias("n_known"),
        F.lit(total).cast("long").alias("train_tokens"), base.alias("base_score"), (base + F.col("lift")).alias("score"))
