"""Groups of near-duplicate documents from bottom-k sketches of one hash function.

1. A document is the set of its distinct word shingles. Its sketch is the k
   smallest shingle hashes. Documents with equal sets form a class, and only
   the class's first document takes part in what follows.
2. Inverted lists: documents that retain the same value are candidates. Each
   document enters the lists of its rarest values only; similar documents still
   meet, and a phrase that a third of all documents share brings nobody together.
3. In each list every document is first compared with one hub, the document
   whose values are the most widely shared. Only documents that are in
   different groups after that are compared with each other, so a group of n
   near copies costs about n comparisons and not n * n.
4. A pair's union sketch estimates its similarity; pairs that may reach the
   threshold are confirmed on their whole shingle sets.
5. Long lists whose documents are still apart, such as many loose variations of
   one text, are not written out as pairs. Lists with one hub are merged and cut
   into blocks, and whole blocks of shingle sets are compared by matrix products.

Null, empty and white-space-only texts have no shingles and are linked with nothing.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from claimwise.llm.columns import stored
from claimwise.llm.components import connected_components

SKETCH = 64  # retained values
LISTED = 32  # of them, values considered for the inverted lists
PREFIX = 20  # rarest values whose lists a document enters; more than LISTED - PREFIX common values always meet
MARGIN = 0.3  # how far an estimate may lie below the threshold (six standard deviations of a sketch of 64)
SET_BYTES = 5  # of each shingle hash in a stored set
PAIRED = 64  # documents of a list that is written out as pairs; longer lists are compared in blocks
BLOCK_DOCS = 1_024  # documents of a block, about
BLOCK_SHINGLES = 2_000_000  # shingles of a block, about
COLUMNS = 4_096  # shingles of one matrix product


class Hashes(dict):
    """64-bit hashes of words, kept once computed."""

    def __missing__(self, word: bytes) -> int:
        value = xxhash.xxh3_64_intdigest(word)
        if len(self) < 500_000:
            self[word] = value
        return value


def shingles(hashes: Hashes, text: str | None, size: int) -> np.ndarray:
    """Sorted distinct hashes of the text's word shingles; a shorter text is one shingle."""
    words = (text or "").encode().lower().split()
    if not words:
        return np.empty(0, np.uint64)
    word = np.fromiter(map(hashes.__getitem__, words), np.uint64, len(words))
    size = min(size, len(word))
    total = np.full(len(word) - size + 1, size, dtype=np.uint64)
    for i in range(size):
        total = (total ^ word[i:len(word) - size + 1 + i]) * np.uint64(0x9E3779B97F4A7C15)
        total ^= total >> np.uint64(29)
    return np.unique(total * np.uint64(0xBF58476D1CE4E5B9))


def sketches(docs: DataFrame, size: int) -> DataFrame:
    """doc_id, n_shingles, a digest of the whole set, and the sketch of every document."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hashes = Hashes()
        for batch in batches:
            sets = [shingles(hashes, t.as_py(), size) for t in batch["text"]]
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"], pa.array(map(len, sets), pa.int64()),
                 pa.array([xxhash.xxh3_128_digest(s.tobytes()) for s in sets], pa.binary()),
                 pa.array([(s[:SKETCH] >> np.uint64(1)).astype(np.int64) for s in sets], pa.list_(pa.int64()))],
                ["doc_id", "n_shingles", "set_key", "sketch"])

    return docs.select("doc_id", "text").mapInArrow(
        run, "doc_id long, n_shingles long, set_key binary, sketch array<long>")


def inverted_lists(firsts: DataFrame) -> DataFrame:
    """value, doc_id and how central the document is, for each document's rarest shared values."""
    values = firsts.select("doc_id", F.explode(F.slice("sketch", 1, LISTED)).alias("value"))
    shared = values.groupBy("value").count().filter("count > 1")
    ranked = (values.join(shared, "value").groupBy("doc_id")
              .agg(F.sort_array(F.collect_list(F.struct("count", "value"))).alias("found"))
              .join(firsts.select("doc_id", F.least(F.size("sketch"), F.lit(LISTED)).alias("n")), "doc_id"))
    # Values that no other document retains are the rarest of all and use up their places.
    places = F.greatest(F.lit(PREFIX) - (F.col("n") - F.size("found")), F.lit(0))
    central = F.aggregate("found", F.lit(0.0), lambda total, x: total + F.log(x["count"]))
    return ranked.select("doc_id", central.alias("central"),
                         F.explode(F.slice("found", F.lit(1), places)["value"]).alias("value"))


def shingle_sets(docs: DataFrame, used: DataFrame, size: int) -> DataFrame:
    """doc_id and the whole shingle set of the documents in `used`."""
    def whole(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hashes = Hashes()
        for batch in batches:
            sets = [shingles(hashes, t.as_py(), size) for t in batch["text"]]
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"], pa.array([s.view(np.uint8).reshape(-1, 8)[:, 8 - SET_BYTES:].tobytes() for s in sets],
                                           pa.binary())], ["doc_id", "members"])

    return stored(docs.select("doc_id", "text").join(used, "doc_id", "left_semi")
                  .mapInArrow(whole, "doc_id long, members binary"), "shingle-sets")


def confirm(pairs: DataFrame, firsts: DataFrame, docs: DataFrame, size: int, threshold: int) -> DataFrame:
    """The pairs a, b whose similarity in percent reaches the threshold on their whole sets."""
    def estimate(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            left, right = batch["sketch_a"].to_pylist(), batch["sketch_b"].to_pylist()
            near = []
            for x, y in zip(left, right):
                union = sorted({*x, *y})[:SKETCH]
                near.append(len({*x} & {*y} & {*union}) >= (threshold / 100 - MARGIN) * len(union))
            yield batch.select(["a", "b"]).filter(pa.array(near, pa.bool_()))

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            near = []
            for x, y in zip(batch["members_a"], batch["members_b"]):
                x, y = (np.frombuffer(s.as_buffer(), f"V{SET_BYTES}") for s in (x, y))
                both = len(x) + len(y) - len(np.unique(np.concatenate([_numbers(x), _numbers(y)])))
                near.append(100 * both >= threshold * (len(x) + len(y) - both))
            yield batch.select(["a", "b"]).filter(pa.array(near, pa.bool_()))

    sketch = firsts.select("doc_id", "sketch")
    likely = stored(pairs.join(sketch.toDF("a", "sketch_a"), "a").join(sketch.toDF("b", "sketch_b"), "b")
                    .mapInArrow(estimate, "a long, b long"), "likely-pairs")
    used = likely.select(F.explode(F.array("a", "b")).alias("doc_id")).distinct()
    sets = shingle_sets(docs, used, size)
    return (likely.join(sets.toDF("a", "members_a"), "a").join(sets.toDF("b", "members_b"), "b")
            .mapInArrow(compare, "a long, b long"))


def _numbers(members: np.ndarray) -> np.ndarray:
    """Stored set members as 64-bit numbers."""
    wide = np.zeros((len(members), 8), np.uint8)
    wide[:, :SET_BYTES] = members.view(np.uint8).reshape(-1, SET_BYTES)
    return wide.view(np.uint64).ravel()


def common_members(left: list[np.ndarray], right: list[np.ndarray]) -> np.ndarray:
    """How many members each set of `left` has in common with each set of `right`."""
    values = [np.concatenate(sets) for sets in (left, right)]
    rows = [np.repeat(np.arange(len(sets)), [len(s) for s in sets]) for sets in (left, right)]
    shared = np.intersect1d(*values)
    total = np.zeros((len(left), len(right)), np.float32)
    places = []
    for value, row in zip(values, rows):
        inside = np.isin(value, shared)
        column = np.searchsorted(shared, value[inside])
        order = np.argsort(column, kind="stable")
        places.append((row[inside][order], column[order]))
    for first in range(0, len(shared), COLUMNS):
        parts = []
        for (row, column), sets in zip(places, (left, right)):
            a, b = np.searchsorted(column, [first, first + COLUMNS])
            part = np.zeros((len(sets), min(COLUMNS, len(shared) - first)), np.float32)
            part[row[a:b], column[a:b] - first] = 1
            parts.append(part)
        total += parts[0] @ parts[1].T
    return total


def compare_blocks(members: DataFrame, firsts: DataFrame, docs: DataFrame, size: int, threshold: int) -> DataFrame:
    """Links a, b between documents of one hub that are in different parts; one link for two parts is enough.

    `members` has hub, doc_id and part. A task holds two blocks, whatever the number of documents of a hub."""
    def compare(table: pa.Table) -> pa.Table:
        ids, part, block, low, high = (table[c].to_numpy() for c in ("doc_id", "part", "block", "low", "high"))
        sets = [_numbers(np.frombuffer(s.as_buffer(), f"V{SET_BYTES}")) for s in table["members"]]
        left, right = np.flatnonzero(block == low), np.flatnonzero(block == high)
        if not len(left) or not len(right):
            return pa.table({"a": pa.array([], pa.int64()), "b": pa.array([], pa.int64())})
        length = np.array([len(s) for s in sets])
        both = common_members([sets[i] for i in left], [sets[i] for i in right]).astype(np.int64)
        union = length[left][:, None] + length[right][None] - both
        x, y = np.nonzero((100 * both >= threshold * union) & (part[left][:, None] != part[right][None]))
        x, y = left[x], right[y]
        parts = np.stack([np.minimum(part[x], part[y]), np.maximum(part[x], part[y])], axis=1)
        one = np.unique(parts, axis=0, return_index=True)[1]
        return pa.table({"a": np.minimum(ids[x], ids[y])[one], "b": np.maximum(ids[x], ids[y])[one]})

    sized = stored(members.join(firsts.select("doc_id", "n_shingles"), "doc_id"), "hub-members")
    blocks = sized.groupBy("hub").agg(F.ceil(F.greatest(
        F.count(F.lit(1)) / BLOCK_DOCS, F.sum("n_shingles") / BLOCK_SHINGLES)).cast("int").alias("blocks"))
    block, other = F.col("block"), F.col("other")
    dealt = (sized.join(blocks, "hub").withColumn("block", F.pmod(F.xxhash64("doc_id"), "blocks").cast("int"))
             .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
             .select("hub", "doc_id", "part", "block", F.least(block, other).alias("low"),
                     F.greatest(block, other).alias("high")))
    sets = shingle_sets(docs, sized.select("doc_id").distinct(), size)
    return dealt.join(sets, "doc_id").groupBy("hub", "low", "high").applyInArrow(compare, "a long, b long")


def group_near_duplicates(docs: DataFrame, size: int = 5, threshold: int = 80) -> DataFrame:
    """doc_id, n_shingles and component_id (the smallest doc_id reachable over links) of every document."""
    known = stored(sketches(docs, size), "sketches")
    full = known.filter("n_shingles > 0")
    classes = stored(full.join(full.groupBy("set_key").agg(F.min("doc_id").alias("first")), "set_key")
                     .select("doc_id", "first"), "equal-sets")
    firsts = known.join(classes.filter("doc_id = first").select("doc_id"), "doc_id", "left_semi")
    lists = stored(inverted_lists(firsts), "inverted-lists")
    hubs = lists.groupBy("value").agg(F.max_by("doc_id", F.struct("central", -F.col("doc_id"))).alias("hub"))
    pairs = (lists.join(hubs, "value").filter("doc_id != hub")
             .select(F.least("doc_id", "hub").alias("a"), F.greatest("doc_id", "hub").alias("b")).distinct())
    links = stored(confirm(pairs, firsts, docs, size, threshold), "links")
    groups = connected_components(links)
    # What shares a list but not yet a group: short lists pair by pair, long ones in blocks.
    placed = lists.join(groups, "doc_id", "left").select(
        "value", "doc_id", F.coalesce("component_id", "doc_id").alias("part"))
    mixed = (placed.groupBy("value").agg(F.min("part").alias("low"), F.max("part").alias("high"),
                                         F.count(F.lit(1)).alias("n"))
             .filter("low < high").join(hubs, "value").select("value", "hub", "n"))
    open_lists = stored(placed.join(mixed, "value"), "open-lists")
    short = open_lists.filter(F.col("n") <= PAIRED).select("value", "doc_id", "part")
    left, right = (short.toDF("value", x, f"part_{x}") for x in "ab")
    rest = (left.join(right, "value").filter("a < b and part_a != part_b").select("a", "b").distinct()
            .join(pairs, ["a", "b"], "left_anti"))
    long_lists = open_lists.filter(F.col("n") > PAIRED).select("hub", "doc_id", "part").distinct()
    links = (links.unionByName(confirm(rest, firsts, docs, size, threshold))
             .unionByName(compare_blocks(long_lists, firsts, docs, size, threshold)))
    groups = connected_components(stored(links, "links"))
    return (known.select("doc_id", "n_shingles").join(classes, "doc_id", "left")
            .join(groups.toDF("first", "component_id"), "first", "left")
            .select("doc_id", "n_shingles", F.coalesce("component_id", "first", "doc_id").alias("component_id")))
