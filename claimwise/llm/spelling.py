"""Spelling variants: words one error apart, and the usual form of each rare one.

The words are compared through a bit-sliced index. For every position and
letter it holds one long integer whose bits stand for the words that have that
letter there. A query word walks its letters once and keeps two sets of words,
those that agree without an error so far and those with one; a few bitwise
operations advance both for all indexed words together.

An error leaves either the first or the second half of a word as it is. So the
vocabulary is dealt out by word length and half, and a word is only compared
with the words that share one of its halves. Large groups are indexed in blocks
of a fixed size and every block sees all the queries of its group, so no task
holds more than one block and no pair is lost.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from claimwise.llm.columns import stored

LETTERS = re.compile("[A-Za-zÀ-ÿ]+")
SLICE = 1_000_000  # letters of a text that are split into words at a time
DISTINCT = 300_000  # words that a task counts before it passes the counts on
BLOCK = 4_096  # words of one index


def _slices(text: str) -> Iterator[str]:
    """The text in pieces that end between two words."""
    at = 0
    while len(text) - at > SLICE:
        end = at + SLICE
        word = LETTERS.match(text, end)
        end = word.end() if word else end
        yield text[at:end]
        at = end
    yield text[at:]


def lower_ascii(text: str) -> str:
    """The text with A to Z in lower case and all else as it is."""
    return text.encode("utf-8", "surrogatepass").lower().decode("utf-8", "surrogatepass")


def count_words(docs: DataFrame) -> DataFrame:
    """word and n: how often each word, with A to Z in lower case, occurs in all texts. Null texts have none."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def table() -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays([pa.array(list(counts), pa.string()),
                                               pa.array(list(counts.values()), pa.int64())], ["word", "n"])
        counts: Counter = Counter()
        for batch in batches:
            for text in batch["text"]:
                for piece in _slices(text.as_py() or ""):
                    counts.update(LETTERS.findall(lower_ascii(piece)))
                    if len(counts) > DISTINCT:
                        yield table()
                        counts.clear()
        yield table()

    return docs.select("text").mapInArrow(run, "word string, n long").groupBy("word").agg(F.sum("n").alias("n"))


class WordIndex:
    """Words of one length, at most BLOCK of them, by position and letter. Bit 0 is the first word added."""

    def __init__(self):
        self.words: list[tuple[str, int]] = []
        self.slices: list[dict[str, int]] = []

    def add(self, word: str, n: int) -> None:
        bit = 1 << len(self.words)
        self.words.append((word, n))
        if not self.slices:
            self.slices = [{} for _ in word]
        for letters, letter in zip(self.slices, word):
            letters[letter] = letters.get(letter, 0) | bit

    def near(self, word: str, same_start: bool) -> int:
        """The bits of the indexed words one error away from `word`.

        With `same_start`, of those that agree with it in the first half, else of all others."""
        slices, length = self.slices, len(self.slices)
        exact, one, half = (1 << len(self.words)) - 1, 0, length // 2
        start = exact if half == 0 else 0
        more = length - len(word)  # 1: the indexed words have a letter more, -1: one less, 0: another one
        if more == 1:
            one = exact
        for i, letter in enumerate(word):
            here = slices[i].get(letter, 0) if i < length else 0
            if more == 0:
                one = one & here | exact & ~here
                exact &= here
            elif more == 1:
                exact &= here
                one = one & slices[i + 1].get(letter, 0) | exact
            else:
                one = (one & slices[i - 1].get(letter, 0) if i else 0) | exact
                exact &= here
            if i + 1 == half:
                start = exact
            if not one and not exact:
                return 0
        return one & start if same_start else one & ~start


def _keys(word: str, length: str) -> str:
    """SQL: hashes of the halves that `word` shares with a word of `length` letters, first and second half."""
    return (f"array(xxhash64({length}, 0, left({word}, int({length} / 2))), "
            f"xxhash64({length}, 1, right({word}, {length} - int({length} / 2))))")


def near_words(words: DataFrame) -> DataFrame:
    """word, n_near, near_n and near: how many words are one error away, and the commonest of those.

    `words` has the columns word and n, each word once. Of equally common ones the first in code-point order
    is taken. Words without a near one are left out."""
    spark = words.sparkSession
    sized = words.selectExpr("word", "n", "length(word) AS size")
    indexed = sized.selectExpr("word", "n", "size", f"posexplode({_keys('word', 'size')}) AS (half, key)")
    # A group larger than one block gets as many blocks as it needs; there are at most 2 / BLOCK of them a word.
    large = indexed.groupBy("key").count().filter(F.col("count") > BLOCK).selectExpr(
        "key", f"int(ceil(count / {BLOCK / 2})) AS blocks")
    large = stored(large, "large-groups")
    one = F.coalesce("blocks", F.lit(1))
    indexed = indexed.join(large, "key", "left").select(
        "key", F.pmod(F.xxhash64("word"), one).cast("int").alias("block"), F.lit(False).alias("query"), "half", "word", "n")
    queries = (sized.selectExpr("word", "n", "size", "explode(array(size - 1, size, size + 1)) AS other")
               .filter("other > 0").selectExpr("word", "n", f"posexplode({_keys('word', 'other')}) AS (half, key)")
               .join(large, "key", "left")
               .select("key", F.explode(F.sequence(F.lit(0), one - 1)).alias("block"), F.lit(True).alias("query"),
                       "half", "word", "n"))

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        group, index = None, WordIndex()
        for batch in batches:
            found: list[tuple] = []
            for key, block, query, half, word, n in zip(*(c.to_pylist() for c in batch.columns)):
                if group != (key, block):
                    group, index = (key, block), WordIndex()
                if not query:
                    index.add(word, n)
                elif index.words and (near := index.near(word, half == 0)):
                    # The commonest words were added first.
                    best, best_n = index.words[(near & -near).bit_length() - 1]
                    found.append((word, near.bit_count(), best_n, best))
            columns = list(zip(*found)) or [[], [], [], []]
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, (
                pa.string(), pa.int64(), pa.int64(), pa.string()))], ["word", "n_near", "near_n", "near"])

    pairs = (indexed.unionByName(queries).repartition("key", "block")
             .sortWithinPartitions("key", "block", "query", F.desc("n"), "word")
             .mapInArrow(compare, "word string, n_near long, near_n long, near string"))
    best = F.min(F.struct((-F.col("near_n")).alias("n"), "near")).alias("best")
    return pairs.groupBy("word").agg(F.sum("n_near").alias("n_near"), best).select(
        "word", "n_near", (-F.col("best.n")).alias("near_n"), F.col("best.near").alias("near"))


def group_variants(words: DataFrame, ratio: int = 10) -> DataFrame:
    """word, form, root, n, n_near and form_n of every row of `words` (word and n, each word once).

    form is the commonest near word if it is at least `ratio` times as common, else null. root is where the
    forms lead to. A form is always commoner than its variants, so forms never lead in a circle."""
    near = near_words(words)
    usual = F.col("near_n") >= ratio * F.col("n")
    formed = stored(words.select("word", "n").join(near, "word", "left").select(
        "word", F.when(usual, F.col("near")).alias("form"), "n", F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"),
        F.when(usual, F.col("near_n")).alias("form_n")), "forms")
    # Each step doubles how far a link reaches; a chain has at most log(n, ratio) links.
    links = formed.filter("form IS NOT NULL").select("word", F.col("form").alias("root"))
    while True:
        beyond = links.toDF("root", "beyond")
        longer = stored(links.join(beyond, "root", "left").select("word", F.coalesce("beyond", "root").alias("root"),
                                                                  F.col("beyond").isNotNull().alias("moved")), "roots")
        links = longer.select("word", "root")
        if longer.filter("moved").isEmpty():
            break
    return formed.join(links, "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"),
                                                     "n", "n_near", "form_n")


def spelling_variants(docs: DataFrame, shortest: int = 7, fewest: int = 2, ratio: int = 10) -> DataFrame:
    """The spelling variants among all words of `docs` with `shortest` letters and `fewest` occurrences or more.

    Words are runs of Latin letters. Null and empty texts have none, and without words the result is empty."""
    words = count_words(docs).filter((F.length("word") >= shortest) & (F.col("n") >= fewest))
    return group_variants(stored(words, "words"), ratio)
