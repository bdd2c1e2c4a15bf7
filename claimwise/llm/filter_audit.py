"""How document filters interact: what each one removes, in every order they could be applied in.

A set of filters removes the documents that fail at least one of them. Seen as
a cooperative game whose players are the filters, everything about their order
follows from the number of documents that each coalition removes:

1. Each document becomes a bit mask of the filters it fails, and documents are
   counted by part of the corpus and mask. No text is moved.
2. A coalition removes the documents whose mask meets it.
3. The potential of a coalition is what it removes plus the potentials of the
   coalitions that lack one member, divided by its size. A filter's Shapley
   value, its removals averaged over all orders, is the potential of all
   filters minus the potential without it.
4. A step of an order removes what its coalition removes beyond the one before.

All of it is column expressions on one row per part; with n filters a part has
at most 2 ** n masks.
"""

from __future__ import annotations

import math
import string
from itertools import permutations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from claimwise.llm.columns import stored

MEASURES = ("documents", "good", "toxic")


def text_failures(text: Column) -> dict[str, Column]:
    """The filters that judge a text by itself, by letter; true where the text fails."""
    words = F.array_remove(F.split(text, "[ \\t-\\r]+"), "")
    capitals = F.length(text) - F.length(F.translate(text, string.ascii_uppercase, ""))
    return {
        "A": F.size(words) < 50,
        "B": 100 * F.size(F.array_distinct(words)) < 65 * F.size(words),
        "C": 100 * capitals > 5 * F.length(text),
        "D": text.rlike("[#$%&*|]"),
    }


COPIES = "E"  # the filter that a document fails when an earlier one has the same text


def count_failures(docs: DataFrame, labels: DataFrame, part: str = "source") -> DataFrame:
    """part, mask, documents, good and toxic: how many documents of a part fail exactly the filters of a mask.

    Bit i of a mask stands for the i-th filter; the last one is that of copies. Copies are counted without
    a join: all of them but the first of each text fail, and they agree in every other filter."""
    text = F.coalesce("text", F.lit(""))
    failures = text_failures(text)
    mask = sum((F.when(failed, 1 << i).otherwise(0) for i, failed in enumerate(failures.values())), F.lit(0))
    rows = docs.select("doc_id", F.coalesce(F.col(part).cast("string"), F.lit("")).alias("part"), mask.alias("mask"),
                       F.sha2(text, 256).alias("digest"))
    marks = labels.groupBy("doc_id").agg(F.max((F.col("quality") == 1).cast("long")).alias("good"),
                                         F.max((F.col("toxic") == 1).cast("long")).alias("toxic"))
    marked = stored(rows.join(marks, "doc_id", "left").withColumns(
        {"documents": F.lit(1).cast("long"), "good": F.coalesce("good", F.lit(0)).cast("long"),
         "toxic": F.coalesce("toxic", F.lit(0)).cast("long")}), "failures")
    # A row without an id comes after all others with its text.
    first = F.min(F.struct(F.col("doc_id").isNull(), "doc_id", "part", "mask", *MEASURES)).alias("first")
    firsts = marked.groupBy("digest").agg(first).select("first.*")
    copied = F.col("mask").bitwiseOR(1 << len(failures)).alias("mask")
    counts = (marked.select("part", copied, *MEASURES)
              .union(firsts.select("part", copied, *[-F.col(m) for m in MEASURES]))
              .union(firsts.select("part", "mask", *MEASURES)))
    return (counts.groupBy("part", "mask").agg(*[F.sum(m).alias(m) for m in MEASURES])
            .filter(F.col("documents") > 0))


def _removed(measure: str, n: int) -> Column:
    """What each of the 2 ** n coalitions removes, by its mask."""
    return F.transform(F.sequence(F.lit(0), F.lit(2 ** n - 1)), lambda coalition: F.aggregate(
        "cells", F.lit(0).cast("long"), lambda total, cell: total + F.when(
            cell["mask"].bitwiseAND(coalition) != 0, cell[measure]).otherwise(0)))


def _potentials(removed: str, n: int) -> Column:
    """n! times the potential of every coalition, which is a whole number, from the smallest mask up."""
    def following(known: Column, coalition: Column) -> Column:
        smaller = sum((F.when(coalition.bitwiseAND(1 << i) != 0, F.get(known, coalition.bitwiseXOR(1 << i))).otherwise(0)
                       for i in range(n)), math.factorial(n) * F.get(removed, coalition))
        return F.concat(known, F.array(F.call_function("div", smaller, F.bit_count(coalition))))

    return F.aggregate(F.sequence(F.lit(1), F.lit(2 ** n - 1)), F.array(F.lit(0).cast("long")), following)


def replay_orders(counts: DataFrame, filters: str) -> DataFrame:
    """Every step of every order of `filters` (one letter each) in every part, from `count_failures`.

    kept, removed, redundant (failing the step's filter but removed earlier), unique_fails (failing no other
    filter), good_lost, toxic_lost, and shapley: the filter's removals added up over all orders."""
    n, everything = len(filters), 2 ** len(filters) - 1
    parts = counts.groupBy("part").agg(F.sum("documents").alias("total"),
                                       F.collect_list(F.struct("mask", *MEASURES)).alias("cells"))
    games = parts.select("part", "total", *[_removed(m, n).alias(m) for m in MEASURES])
    games = games.withColumn("potential", _potentials("documents", n))
    orders = F.array(*[F.lit("".join(order)) for order in permutations(filters)])
    steps = (games.withColumn("filter_order", F.explode(orders))
             .withColumn("step", F.explode(F.sequence(F.lit(1), F.lit(n)))))

    def bit(place: Column) -> Column:
        letter = F.substring("filter_order", place, F.lit(1))
        return F.call_function("shiftleft", F.lit(1), F.call_function("locate", letter, F.lit(filters)) - 1)

    steps = steps.withColumn("own", bit(F.col("step"))).withColumn("after", F.aggregate(
        F.sequence(F.lit(1), "step"), F.lit(0), lambda total, place: total + bit(place)))
    before, others = F.col("after") - F.col("own"), F.lit(everything) - F.col("own")
    lost = {m: F.get(m, F.col("after")) - F.get(m, before) for m in MEASURES}
    return steps.select(
        "part", "filter_order", "step", (F.col("total") - F.get("documents", F.col("after"))).alias("kept"),
        lost["documents"].alias("removed"), (F.get("documents", F.col("own")) - lost["documents"]).alias("redundant"),
        (F.get("documents", F.lit(everything)) - F.get("documents", others)).alias("unique_fails"),
        lost["good"].alias("good_lost"), lost["toxic"].alias("toxic_lost"),
        (F.get("potential", F.lit(everything)) - F.get("potential", others)).alias("shapley"))


def audit_filters(docs: DataFrame, labels: DataFrame, part: str = "source") -> DataFrame:
    """What each filter removes from each part of the corpus at each step of every order.

    A null text counts as an empty one and a null part as the part ''. Of several rows with one text, that with
    the smallest doc_id is the original, all others are copies, in other parts too. Documents without a label
    are neither good nor toxic. No documents give no rows."""
    return replay_orders(count_failures(docs, labels, part), "ABCD" + COPIES)
