"""Exact long repeats across a corpus: which stretches of a text also occur elsewhere.

A text is a sequence of units (bytes or words), and a window is a run of a
fixed number of them. Comparing every window of every text would move the
corpus many times over, so windows are met through anchors:

1. Anchors. Each window holds at least one anchor, a short run whose hash is
   the smallest in some window. Its choice depends on the window's content
   only, so equal windows have equal anchors. There are about two anchors per
   window length. An anchor's context is everything that a window around it
   can reach.
2. Equal contexts settle all windows around an anchor at once. That is the bulk
   of every copied text, and it needs one row per anchor.
3. Where an anchor occurs in different contexts, as at the edges of a copied
   passage, these contexts are sent to one place, each of them once, and their
   windows are compared there. An anchor with very many contexts is compared by
   an aggregation over the hashes of its windows instead.

So no group of copies, however large, has to fit into one task.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from claimwise.llm.columns import stored

BASE = 0x9E3779B97F4A7C15
INVERSE = pow(BASE, -1, 2 ** 64)
ROWS = 200_000  # rows of one output batch, about
CONTEXTS = 100_000  # contexts of an anchor that are compared in one task
TOGETHER = 2_000_000  # units that are compared at once

_powers = [np.ones(1, np.uint64), np.ones(1, np.uint64)]


def _power(n: int) -> tuple[np.ndarray, np.ndarray]:
    """BASE ** i and BASE ** -i (modulo 2 ** 64) for i up to n."""
    if len(_powers[0]) <= n:
        for k, base in enumerate((BASE, INVERSE)):
            steps = np.full(2 * n + 1, base, np.uint64)
            steps[0] = 1
            _powers[k] = np.multiply.accumulate(steps)
    return _powers[0], _powers[1]


def _mixed(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(31))) * np.uint64(0xBF58476D1CE4E5B9)
    return x ^ (x >> np.uint64(29))


class Hasher:
    """Hashes of any run of units of one sequence, by prefix sums."""

    def __init__(self, units: np.ndarray):
        up, self.down = _power(len(units))
        self.sums = np.append(np.uint64(0), np.add.accumulate(units * up[:len(units)]))

    def runs(self, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        return _mixed((self.sums[end] - self.sums[start]) * self.down[start])

    def windows(self, width: int) -> np.ndarray:
        """Hashes of all runs of `width` units, in order."""
        at = np.arange(max(len(self.sums) - width, 0))
        return self.runs(at, at + width)


def _sliding(values: np.ndarray, width: int, pick: Callable) -> np.ndarray:
    """pick (minimum or maximum) over every `width` neighbours, by doubling."""
    done = 1
    while done * 2 <= width:
        values, done = pick(values[:-done], values[done:]), done * 2
    return pick(values[:len(values) - (width - done)], values[width - done:]) if width > done else values


def _anchors(units: np.ndarray, window: int, short: int) -> tuple[Hasher, np.ndarray, np.ndarray, np.ndarray]:
    """The hasher, hashes of all short runs, the smallest in each window, and the anchors' positions."""
    hasher, width = Hasher(units), window - short + 1
    at = np.arange(len(units) - short + 1)
    runs = hasher.runs(at, at + short)
    least = _sliding(runs, width, np.minimum)
    edge = np.zeros(width - 1, np.uint64)
    reach = _sliding(np.concatenate([edge, least, edge]), width, np.maximum)
    return hasher, runs, least, np.flatnonzero(runs == reach)


def _table(columns: dict[str, list[np.ndarray]]) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays(
        [pa.array(np.concatenate(c).view(np.int64) if c else np.empty(0, np.int64)) for c in columns.values()],
        list(columns))


def _as_units(data: bytes) -> np.ndarray:
    return np.frombuffer(data, np.uint64)


def repeated_spans(docs: DataFrame, units: Callable[[str | None], np.ndarray], window: int, short: int,
                   earlier_only: bool, pack: Callable = np.ndarray.tobytes, unpack: Callable = _as_units) -> DataFrame:
    """doc_id and spans (start, end in units; they may overlap) of all text that repeated windows cover.

    `pack` and `unpack` turn units into bytes and back when they are sent.

    A window counts as repeated when it starts anywhere else, or, with
    `earlier_only`, when it starts in a document with a smaller id."""
    reach = window - short

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = ("anchor", "context", "doc_id", "at", "low", "high")
        out, size = {n: [] for n in names}, 0
        for batch in batches:
            for doc_id, text in zip(batch["doc_id"].to_pylist(), batch["text"]):
                sequence = units(text.as_py())
                if len(sequence) < window:
                    continue
                hasher, runs, _, at = _anchors(sequence, window, short)
                low, high = np.maximum(at - reach, 0), np.minimum(at + window, len(sequence))
                # Contexts are equal only if they reach equally far to both sides.
                context = hasher.runs(low, high) ^ ((at - low) * 1_000_003 + high - at).astype(np.uint64)
                for n, values in zip(names, (runs[at], context, np.full(len(at), doc_id), at, low, high)):
                    out[n].append(values.view(np.int64))
                size += len(at)
                if size > ROWS:
                    yield _table(out)
                    out, size = {n: [] for n in names}, 0
        yield _table(out)

    def parts(batch: pa.RecordBatch) -> Iterator[tuple]:
        """doc_id, anchor, at, low, high and `many` of every context to compare, with its text's units."""
        for doc_id, text, contexts in zip(*(batch[c] for c in ("doc_id", "text", "contexts"))):
            sequence = units(text.as_py())
            for c in contexts.as_py():
                yield doc_id.as_py(), c["anchor"], c["at"], c["low"], c["high"], c["many"], sequence

    def send(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Contexts whole, or the hashes of their windows where an anchor has many."""
        for batch in batches:
            rows, size = [], 0
            for doc_id, anchor, at, low, high, many, sequence in parts(batch):
                if many:
                    hashes = Hasher(sequence[low:high]).windows(window).view(np.int64).tolist()
                    rows += [(None, h, doc_id, low + i, None, None) for i, h in enumerate(hashes)]
                else:
                    rows.append((anchor, None, doc_id, low, at - low, pack(sequence[low:high])))
                if len(rows) - size > ROWS // 4:
                    yield _rows(rows, sent)
                    rows, size = [], 0
            yield _rows(rows, sent)

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Spans of repeated windows. The contexts of one anchor come one after another."""
        group, size = [], 0
        for batch in batches:
            for row in zip(*(c.to_pylist() for c in batch.columns)):
                if size > TOGETHER and row[0] != group[-1][0]:
                    yield _rows(_repeated(group, unpack, window, reach, earlier_only), found)
                    group, size = [], 0
                group.append(row)
                size += len(row[-1])
        yield _rows(_repeated(group, unpack, window, reach, earlier_only), found)

    sent = {"anchor": pa.int64(), "window": pa.int64(), "doc_id": pa.int64(), "start": pa.int64(),
            "lead": pa.int64(), "units": pa.binary()}
    found = {"doc_id": pa.int64(), "start": pa.int64(), "end": pa.int64()}
    docs = docs.select("doc_id", "text")
    anchors = docs.mapInArrow(find, "anchor long, context long, doc_id long, at long, low long, high long")
    contexts = stored(anchors.groupBy("anchor", "context").agg(
        F.count(F.lit(1)).alias("n"), F.min(F.struct("doc_id", "at")).alias("first")), "contexts")
    several = contexts.groupBy("anchor").agg(F.count(F.lit(1)).alias("n_contexts"), F.sum("n").alias("total"))
    contexts = contexts.join(several.filter("total > 1"), "anchor").drop("total")
    met = stored(anchors.join(contexts, ["anchor", "context"]), "anchors")
    lone = F.col("doc_id") == F.col("first.doc_id")
    if earlier_only:
        settled, to_compare = ~lone, lone
    else:
        settled, to_compare = F.col("n") > 1, lone & (F.col("at") == F.col("first.at"))
    spans = met.filter(settled).select("doc_id", F.col("low").alias("start"), F.col("high").alias("end"))
    many = (F.col("n_contexts") > CONTEXTS).alias("many")
    opened = (met.filter(to_compare & (F.col("n_contexts") > 1)).groupBy("doc_id")
              .agg(F.collect_list(F.struct("anchor", "at", "low", "high", many)).alias("contexts")))
    rows = stored(docs.join(opened, "doc_id").mapInArrow(
        send, "anchor long, window long, doc_id long, start long, lead long, units binary"), "compared")
    near = (rows.filter("anchor IS NOT NULL").select("anchor", "doc_id", "start", "lead", "units").repartition("anchor")
            .sortWithinPartitions("anchor").mapInArrow(compare, "doc_id long, start long, end long"))
    # Two anchors of one window may both send it, so places are compared, not rows counted.
    place = F.col("doc_id") if earlier_only else F.struct("doc_id", "start")
    windows = rows.filter("anchor IS NULL").select("window", "doc_id", "start")
    repeated = windows.groupBy("window").agg(F.min(place).alias("low"), F.max(place).alias("high")).filter("low != high")
    repeated = windows.join(repeated.select("window", "low"), "window")
    if earlier_only:
        repeated = repeated.filter("low < doc_id")
    more = repeated.select("doc_id", "start", (F.col("start") + window).alias("end"))
    return spans.union(near).union(more).groupBy("doc_id").agg(F.collect_set(F.struct("start", "end")).alias("spans"))


def _rows(rows: list[tuple], kinds: dict[str, pa.DataType]) -> pa.RecordBatch:
    columns = list(zip(*rows)) or [()] * len(kinds)
    return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds.values())], list(kinds))


def _repeated(group: list[tuple], unpack: Callable, window: int, reach: int, earlier_only: bool) -> list[tuple]:
    """Spans (doc_id, start, end) of the windows that several places of one anchor share.

    Rows are anchor, doc_id, start, lead (units in front of the anchor) and units. Equal windows have the anchor at
    the same place, so windows are compared for one place after the other. That needs little memory."""
    if not group:
        return []
    anchor, doc_id, low, lead = (np.array([row[k] for row in group]) for k in range(4))
    # One column for each place in a window that the anchor can have, the last one first.
    hashes, valid = np.zeros((len(group), reach + 1), np.uint64), np.zeros((len(group), reach + 1), bool)
    for row, (*_, data) in enumerate(group):
        found = Hasher(unpack(data)).windows(window)
        at = reach - int(lead[row])
        hashes[row, at:at + len(found)] = found
        valid[row, at:at + len(found)] = True
    hashes ^= _mixed(anchor.view(np.uint64))[:, None]
    hit = np.zeros((len(group), reach + 3), bool)
    for column in range(reach + 1):
        rows = np.flatnonzero(valid[:, column])
        order = rows[np.argsort(hashes[rows, column])]
        if not len(order):
            continue
        value = hashes[order, column]
        starts = np.flatnonzero(np.append(True, value[1:] != value[:-1]))
        sizes = np.diff(np.append(starts, len(order)))
        if earlier_only:
            hit[order, column + 1] = doc_id[order] > np.repeat(np.minimum.reduceat(doc_id[order], starts), sizes)
        else:
            hit[order, column + 1] = np.repeat(sizes > 1, sizes)
    edges = np.diff(hit.astype(np.int8), axis=1)
    (row, first), (_, end) = np.nonzero(edges == 1), np.nonzero(edges == -1)
    origin = low[row] + lead[row] - reach
    return list(zip(doc_id[row].tolist(), (origin + first).tolist(), (origin + end - 1 + window).tolist()))


def merged(spans: list[dict] | None) -> list[tuple[int, int]]:
    """Overlapping and touching spans joined, in order."""
    result: list[tuple[int, int]] = []
    for start, end in sorted((s["start"], s["end"]) for s in spans or ()):
        if result and start <= result[-1][1]:
            result[-1] = (result[-1][0], max(end, result[-1][1]))
        else:
            result.append((start, end))
    return result


def cut(docs: DataFrame, spans: DataFrame, parts: Callable[[str], bytes | list[bytes]], glue: bytes) -> DataFrame:
    """doc_id, n_units, removed (merged spans) and kept (bytes) of every document."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes, removed, kept = [], [], []
            for text, found in zip(batch["text"], batch["spans"]):
                units, gone = parts(text.as_py() or ""), merged(found.as_py())
                edges = [0, *(x for span in gone for x in span), len(units)]
                rest = [units[a:b] for a, b in zip(edges[::2], edges[1::2])]
                sizes.append(len(units))
                removed.append([{"start": a, "end": b} for a, b in gone])
                kept.append(glue.join(rest if isinstance(units, bytes) else [w for r in rest for w in r]))
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"], pa.array(sizes, pa.int64()),
                 pa.array(removed, pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))),
                 pa.array(kept, pa.binary())], ["doc_id", "n_units", "removed", "kept"])

    return docs.select("doc_id", "text").join(spans, "doc_id", "left").mapInArrow(
        run, "doc_id long, n_units long, removed array<struct<start:long,end:long>>, kept binary")


# A random number for each byte, the same in every task.
BYTE_HASHES = np.random.default_rng(5).integers(0, 2 ** 63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)


BYTE_OF = np.argsort(BYTE_HASHES)


def _pack_bytes(units: np.ndarray) -> bytes:
    """The bytes whose units these are."""
    return BYTE_OF[np.searchsorted(BYTE_HASHES, units, sorter=BYTE_OF)].astype(np.uint8).tobytes()


def _unpack_bytes(data: bytes) -> np.ndarray:
    return BYTE_HASHES[np.frombuffer(data, np.uint8)]


def byte_units(text: str | None) -> np.ndarray:
    return BYTE_HASHES[np.frombuffer((text or "").encode(), np.uint8)]


def word_units(text: str | None) -> np.ndarray:
    """One hash per word. It mixes all of a word's letters, so long words that are much alike differ, too."""
    words = (text or "").encode().split()
    return np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words)) | np.uint64(1)


def remove_repeated_bytes(docs: DataFrame, length: int = 200) -> DataFrame:
    """Every document without the bytes that any string of `length` covers which also starts elsewhere.

    Null and empty texts, and texts shorter than `length`, stay as they are."""
    spans = repeated_spans(docs, byte_units, length, 64, earlier_only=False, pack=_pack_bytes, unpack=_unpack_bytes)
    return cut(docs, spans, lambda text: text.encode(), b"")


def remove_repeated_passages(docs: DataFrame, length: int = 50) -> DataFrame:
    """Every document without the passages of `length` words or more that an earlier document has."""
    spans = repeated_spans(docs, word_units, length, 24, earlier_only=True)
    return cut(docs, spans, lambda text: text.encode().split(), b" ")


def without_words(text: str, gone: list[tuple[int, int]]) -> str:
    """The text without the words of these spans. What is left keeps the white space in front of it."""
    places = [m.span() for m in re.finditer(r"[^ \t-\r]+", text)]
    parts, end = [], 0
    for first, last in gone:
        parts.append(text[end:places[first][0]])
        end = places[last][0] if last < len(places) else len(text)
    return "".join(parts) + text[end:]


def cut_repeated_passages(docs: DataFrame, length: int = 50) -> DataFrame:
    """`docs` with repeated passages cut out of the column text; documents of which nothing is left go.

    Passages are those of `remove_repeated_passages`. Line breaks and all other columns stay as they are."""
    spans = repeated_spans(docs, word_units, length, 24, earlier_only=True)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = zip(batch["text"].to_pylist(), batch["spans"])
            texts = [without_words(text, merged(found.as_py())) if found.is_valid else text for text, found in rows]
            yield pa.RecordBatch.from_arrays([batch["doc"], batch["spans"].is_valid(), pa.array(texts, pa.string())],
                                             ["doc", "changed", "text"])

    # The columns travel as one, so none of them can clash with those of the spans.
    whole = docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("doc"), "doc_id", "text")
    cut_texts = whole.join(spans, "doc_id", "left").select("doc", "text", "spans").mapInArrow(
        run, T.StructType([whole.schema["doc"], T.StructField("changed", T.BooleanType()), T.StructField("text", T.StringType())]))
    left = cut_texts.filter(~F.col("changed") | F.col("text").rlike(r"[^ \t-\r]"))
    return left.select(*[F.col("text") if c == "text" else F.col("doc").getField(c).alias(c) for c in docs.columns])
