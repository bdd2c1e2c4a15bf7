"""Byte-pair encoding and decoding with a given vocabulary.

Each task keeps the distinct words it has met. New words are encoded together:
their symbols lie in one array, and an index maps every mergeable pair to all
of its positions. The ranks that occur are applied in ascending order; each
merge updates only the index entries of the neighbours it touches. A document
is then assembled from its words' ids.

The vocabulary file describes byte-level BPE with word ends: texts are
NFC-normalised and lower-cased, white space separates words and is dropped.
Null and empty texts have no ids and decode to the empty text.
"""

from __future__ import annotations

import heapq
import itertools
import json
import re
import unicodedata
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute
from pyspark import SparkFiles
from pyspark.sql import DataFrame
from pyspark.sql import types as T

# Texts are worked through in slices of about this many characters; longer texts are cut at white space.
SLICE_CHARS = 3_000_000
# Distinct words a task remembers before it starts afresh.
MAX_WORDS = 200_000


def byte_letters() -> list[str]:
    """The letter that stands for each byte: itself if printable, else the next one from code point 256 on."""
    printable = {*range(33, 127), *range(161, 173), *range(174, 256)}
    spare = iter(range(256, 512))
    return [chr(b) if b in printable else chr(next(spare)) for b in range(256)]


class PairMerger:
    """Encodes many words at once by applying merge ranks over an index of pair positions."""

    def __init__(self, vocab: dict[str, int], merges: list[tuple[str, str]], word_end: str):
        letters = byte_letters()
        self.inner = np.array([vocab[c] for c in letters], dtype=np.int64)
        self.last = np.array([vocab[c + word_end] for c in letters], dtype=np.int64)
        self.pairs = [(vocab[a], vocab[b], vocab[a + b]) for a, b in merges]
        keys = np.array([a << 32 | b for a, b, _ in self.pairs], dtype=np.int64)
        self.rank_of = np.argsort(keys)
        self.keys = keys[self.rank_of]

    def ranks(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Merge rank of each pair of symbols, -1 where they never merge."""
        key = left << 32 | right
        at = np.minimum(np.searchsorted(self.keys, key), len(self.keys) - 1)
        return np.where(self.keys[at] == key, self.rank_of[at], -1)

    def encode(self, words: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """All ids of the words, one after another, and how many each word has. Words are not empty."""
        sizes = np.fromiter(map(len, words), dtype=np.int64, count=len(words))
        data = np.frombuffer(b"".join(words), dtype=np.uint8)
        ends = np.cumsum(sizes)
        n = len(data)
        # Position n is a sentinel whose symbol pairs with nothing.
        symbol = np.append(self.inner[data], -1)
        symbol[ends - 1] = self.last[data[ends - 1]]
        after, before = np.arange(1, n + 2), np.arange(-1, n)
        after[ends - 1] = n
        before[ends - sizes] = n
        places: dict[int, list[np.ndarray]] = {}
        active: list[int] = []

        def index(at: np.ndarray) -> None:
            """Enter the pairs that start at these positions into the index."""
            right = symbol[after[at]]
            fits = (right >= 0) & (symbol[at] >= 0)
            at, rank = at[fits], self.ranks(symbol[at[fits]], right[fits])
            at, rank = at[rank >= 0], rank[rank >= 0]
            order = np.argsort(rank, kind="stable")
            at, rank = at[order], rank[order]
            cuts = np.flatnonzero(rank[1:] != rank[:-1]) + 1
            for r, group in zip(rank[np.append(0, cuts)].tolist() if len(rank) else (), np.split(at, cuts)):
                if r not in places:
                    places[r] = []
                    heapq.heappush(active, r)
                places[r].append(group)

        index(np.arange(n))
        while active:
            rank = heapq.heappop(active)
            a, b, merged = self.pairs[rank]
            groups = places.pop(rank)
            at = np.sort(np.concatenate(groups))
            at = at[np.append(True, at[1:] != at[:-1])]
            at = at[(symbol[at] == a) & (symbol[after[at]] == b)]
            if a == b and len(at) > 1:
                at = _every_other(at, after)
            if not len(at):
                continue
            gone = after[at]
            symbol[at], symbol[gone] = merged, -2
            after[at] = after[gone]
            before[after[at]] = at
            left = before[at]
            index(np.concatenate([left[left < n], at]))
        alive = symbol[:n] >= 0
        owner = np.repeat(np.arange(len(words)), sizes)
        return symbol[:n][alive].astype(np.int32), np.bincount(owner[alive], minlength=len(words))


def _every_other(at: np.ndarray, after: np.ndarray) -> np.ndarray:
    """Of overlapping pairs (as in 'aaa'), the first, third, ... of each chain."""
    starts = np.append(True, after[at[:-1]] != at[1:])
    chain = np.maximum.accumulate(np.where(starts, np.arange(len(at)), 0))
    return at[(np.arange(len(at)) - chain) % 2 == 0]


class Numbered(dict):
    """Numbers its keys in the order in which they are first asked for."""

    def __missing__(self, key: str) -> int:
        self[key] = number = len(self)
        return number


def token_texts(spec: dict) -> list[str]:
    """The text of every token, by its id."""
    texts = {i: token for token, i in spec["model"]["vocab"].items()} | {t["id"]: t["content"] for t in spec["added_tokens"]}
    return [texts.get(i, "") for i in range(max(texts) + 1)]


class Tokenizer:
    """Splits texts into words and keeps the ids of the words met so far."""

    def __init__(self, spec: dict):
        import regex

        model = spec["model"]
        merges = [tuple(m.split(" ")) if isinstance(m, str) else tuple(m) for m in model["merges"]]
        self.merger = PairMerger(model["vocab"], merges, model["end_of_word_suffix"] or "")
        self.special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        self.cut = re.compile("(" + "|".join(map(re.escape, self.special)) + ")") if self.special else None
        steps = spec["pre_tokenizer"].get("pretokenizers", [spec["pre_tokenizer"]])
        self.words = regex.compile(next(s["pattern"]["Regex"] for s in steps if s["type"] == "Split"))
        self.forget()

    def forget(self) -> None:
        self.known, self.ids, self.counts = Numbered(), np.empty(0, np.int32), np.empty(0, np.int64)

    def split(self, text: str) -> list[str]:
        """The pieces of a text that are encoded each on its own; a special token is one, after a NUL."""
        found: list[str] = []
        for k, part in enumerate(self.cut.split(text) if self.cut else [text]):
            if k % 2:
                found.append(f"\0{part}")
            elif part:
                # Lower-casing goes letter by letter, without the special form of a sigma at a word's end.
                plain = part if part.isascii() else unicodedata.normalize("NFC", part).replace("Σ", "σ")
                found += self.words.findall(plain.lower())
        return found

    def learn(self, words: list[str]) -> None:
        """Append the ids of new words."""
        pieces = [self.split(w) for w in words]
        flat = [p for word in pieces for p in word]
        merged = [i for i, p in enumerate(flat) if p[0] != "\0" or p[1:] not in self.special]
        ids, counts = self.merger.encode([flat[i].encode() for i in merged])
        if len(merged) < len(flat):
            size = np.ones(len(flat), dtype=np.int64)
            size[merged] = counts
            whole = np.zeros(size.sum(), dtype=np.int32)
            own = np.isin(np.arange(len(flat)), merged)
            whole[np.repeat(own, size)] = ids
            whole[np.repeat(~own, size)] = [self.special[p[1:]] for p, plain in zip(flat, own) if not plain]
            ids, counts = whole, size
        until = np.append(0, np.cumsum(counts))[np.cumsum([0, *map(len, pieces)])]
        self.ids, self.counts = np.append(self.ids, ids), np.append(self.counts, np.diff(until))

    def encode(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """All ids of the texts, one after another, and how many each text has."""
        if len(self.known) > MAX_WORDS:
            self.forget()
        first, codes, owners = len(self.known), [], []
        for i, text in enumerate(texts):
            for part in _parts(text):
                words = part.replace("\n", " ").split(" ")
                codes.append(np.fromiter(map(self.known.__getitem__, words), dtype=np.int64, count=len(words)))
                owners.append(i)
        if len(self.known) > first:
            self.learn(list(itertools.islice(self.known, first, None)))
        totals = np.zeros(len(texts), dtype=np.int64)
        np.add.at(totals, owners, [int(self.counts[c].sum()) for c in codes])
        code = np.concatenate(codes or [np.empty(0, np.int64)])
        sizes, starts = self.counts[code], np.cumsum(self.counts) - self.counts
        ends = np.cumsum(sizes)
        at = np.arange(ends[-1] if len(ends) else 0) + np.repeat(starts[code] - (ends - sizes), sizes)
        return self.ids[at], totals


def _parts(text: str) -> Iterator[str]:
    """A long text in parts that end at white space, so that no word is cut."""
    start = 0
    while len(text) - start > SLICE_CHARS:
        space = re.compile(r"[ \n]").search(text, start + SLICE_CHARS)
        if space is None:
            break
        yield text[start:space.start()]
        start = space.start()
    yield text[start:] if start else text


def _slices(batches: Iterator[pa.RecordBatch], column: str) -> Iterator[pa.RecordBatch]:
    """Batches cut into runs of rows of bounded text length."""
    for batch in batches:
        sizes = np.asarray(pa.compute.fill_null(pa.compute.binary_length(batch[column]), 0), dtype=np.int64)
        group = np.cumsum(sizes) // SLICE_CHARS
        cuts = [0, *(np.flatnonzero(group[1:] != group[:-1]) + 1).tolist(), len(sizes)]
        for a, b in zip(cuts, cuts[1:]):
            if b > a:
                yield batch.slice(a, b - a)


def _read(name: str) -> dict:
    with open(SparkFiles.get(name), encoding="utf-8") as file:
        return json.load(file)


def _share(df: DataFrame, vocabulary: str) -> str:
    """Have Spark copy the vocabulary file to every executor; its name there."""
    df.sparkSession.sparkContext.addFile(vocabulary)
    return vocabulary.rstrip("/").rpartition("/")[2]


def encode(docs: DataFrame, vocabulary: str, text_col: str = "text", ids_col: str = "ids") -> DataFrame:
    """`docs` with the token ids of each text as an array; a column of that name is replaced."""
    name, others = _share(docs, vocabulary), [c for c in docs.columns if c not in (text_col, ids_col)]
    docs = docs.select(*[f"`{c}`" for c in [*others, text_col]])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer = Tokenizer(_read(name))
        for batch in _slices(batches, text_col):
            ids, counts = tokenizer.encode([t or "" for t in batch[text_col].to_pylist()])
            offsets = pa.array(np.append(0, np.cumsum(counts)), type=pa.int32())
            yield pa.RecordBatch.from_arrays(
                [*batch.columns, pa.ListArray.from_arrays(offsets, pa.array(ids))], [*batch.schema.names, ids_col])

    return docs.mapInArrow(run, T.StructType([*docs.schema, T.StructField(ids_col, T.ArrayType(T.IntegerType()))]))


def decode(encoded: DataFrame, vocabulary: str, ids_col: str = "ids", text_col: str = "decoded") -> DataFrame:
    """`encoded` with the tokens of each id array, joined by spaces; a column of that name is replaced."""
    name, others = _share(encoded, vocabulary), [c for c in encoded.columns if c != text_col]
    encoded = encoded.select(*[f"`{c}`" for c in others])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokens = token_texts(_read(name))
        for batch in batches:
            texts = [" ".join([tokens[i] for i in ids.values.tolist()]) if ids.is_valid else "" for ids in batch[ids_col]]
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(texts, pa.string())],
                                             [*batch.schema.names, text_col])

    return encoded.mapInArrow(run, T.StructType([*encoded.schema, T.StructField(text_col, T.StringType())]))
