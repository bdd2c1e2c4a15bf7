"""Documents that hold benchmark items, word for word or paraphrased.

1. Documents are cut into overlapping passages. A passage's vector has the
   TF-IDF weights of the benchmark's telling words; document frequencies come
   from the whole corpus.
2. A randomised singular value decomposition of all passages gives the latent
   space: every task multiplies its passages with a random matrix and Spark sums
   the small products.
3. Passages close to an item in that space are candidates, and so are places
   that hold an item word for word. A candidate is a leak
   if the longest common subsequence of words covers most of the item and of
   its answer, which is the item's last sentence.

The benchmark is small by nature and is given to every task; its size is
checked. Null and empty texts, and items without words, are never leaks.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

HALF = 20  # words of half a passage; a new one starts every half
PASSAGE = 2 * HALF
GROUP = 600_000  # bytes of text that are looked up and multiplied at once
RANK = 64
COMMON = 0.05  # words in a larger share of documents than this tell nothing, except an item's rarest ones
RAREST = 8  # words of an item that tell at any frequency, at least
PRESENT = 3  # of them, words that every leak holds, whichever it lacks
CLOSE = 0.35  # least cosine of a candidate
COVERED = 0.6  # least share of the item, and of its answer, in the common subsequence
MAX_BENCHMARK_BYTES = 64_000_000

EDGE = "".join(map(chr, range(33, 48))) + ":;<=>?@[]^_`{|}~"


def words_of(text: str | None) -> list[str]:
    return (text or "").lower().split()


def _words(texts: pa.Array) -> pa.ListArray:
    """The words of many texts at once, punctuation around them aside; a text without words has one empty word."""
    split = pc.utf8_split_whitespace(pc.utf8_trim_whitespace(pc.utf8_lower(pc.fill_null(texts, ""))))
    return pa.ListArray.from_arrays(np.append(0, np.cumsum(split.value_lengths())).astype(np.int32),
                                    pc.utf8_trim(split.flatten(), characters=EDGE))


def word_columns(texts: pa.Array, names: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The place in `names` of every word of the texts, or -1, and the number of words of each text."""
    words = _words(texts)
    found = pc.index_in(words.values, value_set=names.cast(words.values.type))
    return pc.fill_null(found, -1).to_numpy(), words.value_lengths().to_numpy()


def _groups(texts: pa.Array, names: pa.Array) -> Iterator[tuple[int, pa.Array]]:
    """The texts in slices of bounded size, with the number of each slice's first text; a longer text has a slice of its own."""
    limit = max(GROUP, 20 * len(names))  # every lookup first goes through the names
    ends = np.cumsum(pc.fill_null(pc.binary_length(texts), 0).to_numpy(), dtype=np.int64)
    start = 0
    while start < len(texts):
        before = ends[start - 1] if start else 0
        stop = max(start + 1, int(np.searchsorted(ends, before + limit, side="right")))
        yield start, texts.slice(start, stop - start)
        start = stop


class Passages:
    """The telling words of many texts, by passage. Passages are numbered through all texts.

    text, at and code tell for every telling word its text, its place there and its column. Passage p consists of the
    halves p and p + 1; a text's first half belongs to its first passage only."""

    def __init__(self, texts: pa.Array, names: pa.Array):
        code, sizes = word_columns(texts, names)
        place = np.flatnonzero(code >= 0)
        ends = np.cumsum(sizes, dtype=np.int64)
        self.text = np.searchsorted(ends, place, side="right")
        self.at, self.code = place - (ends - sizes)[self.text], code[place]
        self.first = np.append(0, np.cumsum(sizes // HALF + 1, dtype=np.int64))  # number of each text's first passage
        half = self.at // HALF + self.first[self.text]
        self.starts = np.flatnonzero(np.append(True, half[1:] != half[:-1])) if len(half) else half
        self.half, self.inner = half[self.starts], self.at[self.starts] >= HALF
        self.part = np.union1d(self.half, self.half[self.inner] - 1)
        self.own, self.earlier = np.searchsorted(self.part, self.half), np.searchsorted(self.part, self.half[self.inner] - 1)

    def vectors(self, basis: np.ndarray) -> np.ndarray:
        """For each passage in `part`, those with telling words, the sum of its words' rows in the basis."""
        out = np.zeros((len(self.part), basis.shape[1]))
        if len(self.half):
            sums = np.add.reduceat(basis[self.code], self.starts, axis=0)
            out[self.own] = sums
            out[self.earlier] += sums[self.inner]
        return out

    def near(self, pairs: np.ndarray, part: np.ndarray, item: np.ndarray, reach: np.ndarray) -> np.ndarray:
        """For each passage and item given, how many words of the item lie in the passage or up to `reach` halves around it.

        `pairs` holds the items of every column, in the columns' order. Repeated words count each time."""
        total = self.first[-1]
        start, stop = np.searchsorted(pairs[:, 0], self.code), np.searchsorted(pairs[:, 0], self.code, side="right")
        word = np.repeat(np.arange(len(self.code)), stop - start)
        entry = np.arange(len(word)) - np.repeat(np.cumsum(stop - start) - stop, stop - start)
        places = np.sort(pairs[entry, 1] * total + self.at[word] // HALF + self.first[self.text[word]])
        low, high = np.maximum(part - reach, 0), np.minimum(part + 1 + reach, total - 1)
        return np.searchsorted(places, item * total + high, side="right") - np.searchsorted(places, item * total + low)

    def by_column(self, rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The columns of the telling words, and for each the sum of `rows` over the passages that its words lie in."""
        if not len(self.half):
            return self.code, rows
        of_half = rows[self.own]
        of_half[self.inner] += rows[self.earlier]
        lengths = np.diff(np.append(self.starts, len(self.code)))
        order = np.argsort(self.code, kind="stable")
        code = self.code[order]
        starts = np.flatnonzero(np.append(True, code[1:] != code[:-1]))
        return code[starts], np.add.reduceat(of_half[np.repeat(np.arange(len(lengths)), lengths)[order]], starts, axis=0)


def common_subsequence(item: list[str], text: list[str]) -> np.ndarray:
    """Which words of `item` belong to one longest common subsequence with `text`."""
    number = {w: i for i, w in enumerate(dict.fromkeys(item))}
    x = np.array([number[w] for w in item])
    y = np.array([number.get(w, -1) for w in text])
    best = np.zeros((len(x) + 1, len(y) + 1), dtype=np.int32)
    for i, w in enumerate(x):
        best[i + 1, 1:] = np.maximum.accumulate(np.maximum(best[i, 1:], (best[i, :-1] + 1) * (y == w)))
    used, j = np.zeros(len(x), dtype=bool), len(y)
    for i in range(len(x), 0, -1):
        if best[i, j] > best[i - 1, j]:
            used[i - 1] = True
            j = int(np.searchsorted(best[i, :j + 1], best[i, j])) - 1
    return used


def _sum_rows(docs: DataFrame, task, names: list[str]) -> np.ndarray:
    """Sum the matrices that `task` makes of each task's texts; their size does not depend on the corpus."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = task(batch["text"] for batch in batches)
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(total))), *map(pa.array, total.T.copy())], ["row", *names])

    rows = (docs.select("text").mapInArrow(run, "row long, " + ", ".join(f"{n} double" for n in names))
            .groupBy("row").agg(*[F.sum(n) for n in names]).orderBy("row").collect())
    return np.array([r[1:] for r in rows], dtype=float).reshape(-1, len(names))


def _item_columns(texts: pa.Array, names: pa.Array) -> list[list[int]]:
    """The column of every word of each text, or -1."""
    code, sizes = word_columns(texts, names)
    return [own.tolist() for own in np.split(code, np.cumsum(sizes)[:-1])]


def find_leaks(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """doc_id, item_id, cosine and covered (share of the item found) for every leak of an item into a document."""
    spark = docs.sparkSession
    size = benchmark.agg(F.coalesce(F.sum(F.octet_length("text")), F.lit(0))).first()[0]
    if size > MAX_BENCHMARK_BYTES:
        raise ValueError(f"the benchmark has {size} bytes; split it into parts of {MAX_BENCHMARK_BYTES} at most")
    rows = benchmark.filter("item_id is not null").select("item_id", "text").distinct().orderBy("item_id", "text").collect()
    items = [(r.item_id, w) for r in rows if (w := words_of(r.text))]
    texts = pa.array([" ".join(words) for _, words in items], pa.string())
    names = pc.unique(_words(texts).values).drop_null() if items else texts
    names = names.filter(pc.not_equal(names, ""))
    found = "doc_id long, item_id long, cosine double, covered double"
    if not len(names):
        return spark.createDataFrame([], found)

    def frequencies(texts: Iterator[pa.Array]) -> np.ndarray:
        total = np.zeros((len(names) + 1, 1))
        for batch in texts:
            for _, group in _groups(batch, names):
                code, sizes = word_columns(group, names)
                pairs = np.sort((np.repeat(np.arange(len(sizes)), sizes) * len(names) + code)[code >= 0])
                distinct = pairs[np.append(True, pairs[1:] != pairs[:-1])] if len(pairs) else pairs
                total[:-1, 0] += np.bincount(distinct % len(names), minlength=len(names))
            total[-1] += len(batch)
        return total

    counts = _sum_rows(docs, frequencies, ["n"])[:, 0]
    if not len(counts) or not counts[-1]:
        return spark.createDataFrame([], found)
    # Words of a benchmark are telling if they are rare in the corpus; a small corpus keeps all but the most common.
    telling = counts[:-1] <= max(COMMON * counts[-1], 50)
    # Many copies of an item make all its words common. Its rarest words tell nevertheless, and more of them than a leak
    # may lack: where all copies have the same changes, the words that they lack are the rarest.
    for words, columns in zip((w for _, w in items), _item_columns(texts, names)):
        own = sorted(set(columns) - {-1}, key=lambda c: (counts[c], c))
        telling[own[:max(RAREST, int((1 - COVERED) * len({*words})) + PRESENT)]] = True
    telling &= counts[:-1] > 0  # a word that no document holds would only turn the item's vector away from its leaks
    weight = np.log((counts[-1] + 1) / (counts[:-1][telling] + 1)) + 1
    names = names.filter(pa.array(telling))

    rank = min(RANK, len(weight))
    random = np.random.default_rng(17).normal(size=(len(weight), rank)) * weight[:, None]

    def sketch(texts: Iterator[pa.Array]) -> np.ndarray:
        total = np.zeros((len(weight), rank))
        for _, group in (g for batch in texts for g in _groups(batch, names)):
            found = Passages(group, names)
            column, sums = found.by_column(found.vectors(random))
            total[column] += sums * weight[column][:, None]
        return total

    # One pass of the range finder: the columns of (A'A) times a random matrix span the leading directions.
    space = np.linalg.qr(_sum_rows(docs, sketch, [f"c{i}" for i in range(rank)]))[0] if rank else np.zeros((0, 0))
    basis = space * weight[:, None]
    columns = _item_columns(texts, names)
    wanted = np.array([basis[[c for c in own if c >= 0]].sum(axis=0) for own in columns]).reshape(-1, rank)
    wanted /= np.maximum(np.linalg.norm(wanted, axis=1, keepdims=True), 1e-9)
    # A word-for-word copy is found by the rarest word of its item, whatever the cosine: column, item, place in the item.
    marks: dict[int, list[tuple[int, int]]] = {}
    for i, own in enumerate(columns):
        places = [(weight[c], -k) for k, c in enumerate(own) if c >= 0]
        if places:
            k = -max(places)[1]
            marks.setdefault(own[k], []).append((i, k))
    # Every (column, item) that belong together, in order. A leak holds all but a share of its item's words, so it holds at
    # least so many of these columns.
    pairs = np.array(sorted({(c, i) for i, own in enumerate(columns) for c in own if c >= 0}), dtype=np.int64).reshape(-1, 2)
    least = np.bincount(pairs[:, 1], minlength=len(items)) - (1 - COVERED) * np.array([len({*w}) for _, w in items]) - 1e-9
    shared = spark.sparkContext.broadcast((names, basis, wanted, items, marks, pairs, least))

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names, basis, wanted, items, marks, pairs, least = shared.value
        reach = np.array([-(-len(words) // HALF) for _, words in items])  # halves around a passage that an item may extend to
        marked = np.isin(np.arange(len(basis)), list(marks))
        distinct = [frozenset(words) for _, words in items]
        bare = [[w.strip(EDGE) for w in words] for _, words in items]
        answers = [len(re.split(r"(?<=[.!?]) ", " ".join(w))[-1].split()) for _, w in items]

        def leaks(group: pa.Array) -> dict[tuple[int, int], tuple[float, float]]:
            """(text, item): share of the item found and cosine, for all leaks in a group of texts."""
            found = Passages(group, names)
            part, rows = found.part, found.vectors(basis)
            cosine = rows @ wanted.T / np.maximum(np.linalg.norm(rows, axis=1, keepdims=True), 1e-9)
            words = lru_cache(maxsize=1)(lambda text: words_of(group[text].as_py()))
            best: dict[tuple[int, int], tuple[float, float]] = {}
            hits = marked[found.code]
            for text, at, code in zip(*(x[hits].tolist() for x in (found.text, found.at, found.code))):
                for i, k in marks[code]:
                    if at >= k and [w.strip(EDGE) for w in words(text)[at - k:at - k + len(bare[i])]] == bare[i]:
                        p = np.searchsorted(part, found.first[text] + at // HALF)
                        best[text, i] = max(best.get((text, i), (0.0, 0.0)), (1.0, float(cosine[p, i])))
            close, item_of = np.nonzero(cosine >= CLOSE)
            enough = found.near(pairs, part[close], item_of, reach[item_of]) >= least[item_of]
            close, item_of = close[enough], item_of[enough]
            text_of = np.searchsorted(found.first, part[close], side="right") - 1
            start_of = (part[close] - found.first[text_of]) * HALF
            for p, i, text, start in zip(*(x.tolist() for x in (close, item_of, text_of, start_of))):
                item = items[i][1]
                near = words(text)[max(0, start - len(item)):start + PASSAGE + len(item)]
                if len(distinct[i].intersection(near)) < COVERED * len(distinct[i]) or best.get((text, i), (0.0,))[0] == 1:
                    continue
                used = common_subsequence(item, near)
                if used.mean() >= COVERED and used[-answers[i]:].mean() >= COVERED:
                    best[text, i] = max(best.get((text, i), (0.0, 0.0)), (float(used.mean()), float(cosine[p, i])))
            return best

        for batch in batches:
            ids, rows = batch["doc_id"], []
            for first, group in _groups(batch["text"], names):
                rows += [(ids[first + text].as_py(), items[i][0], c, share) for (text, i), (share, c) in leaks(group).items()]
            lists = list(zip(*rows)) or [(), (), (), ()]
            kinds = (pa.int64(), pa.int64(), pa.float64(), pa.float64())
            yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(lists, kinds)],
                                             ["doc_id", "item_id", "cosine", "covered"])

    return docs.select("doc_id", "text").mapInArrow(search, found)
