"""Rule-based document quality: one table of thresholds compiled into Spark expressions.

Every measure is an ordinary column expression over the text, so the whole
check runs inside the scan's own tasks: no shuffle, no Python, and a cost in
proportion to the text (n log n in the longest one, for its repeated phrases).

Null, empty and white-space-only texts have no words; they are rejected.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SPACE = " \t\n\x0b\f\r"
SYMBOLS = "#*$%&|<>"

# Very common words of English, French, German and Spanish.
STOP_WORDS = (
    "a", "al", "and", "are", "as", "au", "auf", "avec", "be", "by", "con", "dans", "das", "de", "del", "dem",
    "den", "der", "des", "die", "du", "ein", "eine", "el", "en", "es", "est", "et", "for", "from", "für", "il",
    "in", "is", "ist", "it", "la", "las", "le", "les", "los", "mit", "no", "of", "on", "par", "para", "pas",
    "por", "pour", "que", "qui", "se", "sich", "su", "sur", "that", "the", "this", "to", "un", "una", "und",
    "une", "von", "was", "with", "y", "zu",
)


@dataclass(frozen=True)
class Rule:
    """A document passes when `measure` lies within the bounds, both included."""
    measure: str
    low: float | None = None
    high: float | None = None


# The production thresholds. Each measure is a column that `with_measures` adds.
RULES = (
    Rule("n_words", low=50),
    Rule("repeat_word_ratio", high=0.5),
    Rule("mean_word_chars", low=2.0, high=12.0),
    Rule("symbol_ratio", high=0.05),
    Rule("dup_line_ratio", high=0.5),
    Rule("stop_word_ratio", low=0.05),
)



def _ratio(part: str, whole: str) -> Column:
    """part / whole; 0 where the whole is 0."""
    return F.when(F.col(whole) > 0, F.col(part) / F.col(whole)).otherwise(F.lit(0.0))


def with_measures(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """`docs` with its counts and ratios; columns of the same names are replaced.

    A 3-word window is repeated when its words occur again in the text. To find
    those windows, the low bits of each window's fingerprint are replaced by
    the window's position, so that one sort of plain numbers brings equal
    windows together. The few neighbours that agree in the other bits are
    compared on their whole fingerprints; then the words that repeated windows
    cover are counted from the gaps between window starts."""
    text = F.coalesce(F.col(text_col), F.lit(""))
    bare = F.btrim(text, F.lit(SPACE))
    words = F.when(bare == "", F.array().cast("array<string>")).otherwise(F.split(bare, "[ \\t-\\r]+"))
    lines = F.filter(F.split(text, "\n"), lambda line: F.btrim(line, F.lit(SPACE)) != "")
    symbols = F.when(text.rlike(f"[{SYMBOLS}]"), F.length(text) - F.length(F.translate(text, SYMBOLS, "")))
    taken = ["_words", "_lines", "_hashes", "_low", "_windows", "_alike", "_starts"]
    kept = [c for c in docs.columns if c not in taken]
    step = docs.select(*kept, words.alias("_words"), lines.alias("_lines"))
    step = step.withColumns({
        "n_words": F.size("_words").cast("long"),
        "word_chars": F.length(F.array_join("_words", "")).cast("long"),
        "n_symbols": F.coalesce(symbols, F.lit(0)).cast("long"),
        "n_lines": F.size("_lines").cast("long"),
        "n_dup_lines": (F.size("_lines") - F.size(F.array_distinct("_lines"))).cast("long"),
        "n_stop_words": F.size(F.filter("_words", lambda w: w.isin(*STOP_WORDS, *map(str.capitalize, STOP_WORDS)))).cast("long"),
        "_hashes": F.transform("_words", lambda w: F.xxhash64(w)),
        # All ones in as many low bits as the largest position needs.
        "_low": F.call_function("shiftleft", F.lit(1).cast("long"), F.length(F.bin(F.size("_words")))) - 1,
    })
    low, high = F.col("_low"), F.bitwise_not("_low")
    step = step.withColumn("_windows", F.sort_array(F.slice(
        F.transform("_hashes", lambda h, i: F.shiftright(_window("_hashes", h, i), 1).bitwiseAND(high).bitwiseOR(i)),
        F.lit(1), F.greatest(F.size("_hashes") - 2, F.lit(0)))))
    alike = (F.filter("_windows", lambda x, j: x.bitwiseXOR(F.get("_windows", j + 1)) <= low),
             F.filter("_windows", lambda x, j: x.bitwiseXOR(F.get("_windows", j - 1)) <= low))
    step = step.withColumn("_alike", F.transform(F.array_union(*alike), lambda x: x.bitwiseAND(low).cast("int")))
    step = step.withColumn("_alike", F.sort_array(F.transform(
        "_alike", lambda i: F.struct(_window("_hashes", F.get("_hashes", i), i).alias("h"), i.alias("i")))))
    step = step.withColumn("_starts", F.sort_array(F.transform(
        F.filter("_alike", lambda x, j: F.coalesce(x["h"] == F.get("_alike", j + 1)["h"], F.lit(False))
                 | F.coalesce(x["h"] == F.get("_alike", j - 1)["h"], F.lit(False))), lambda x: x["i"])))
    step = step.withColumn("n_repeat_words", F.aggregate(
        F.transform("_starts", lambda s, j: F.least(F.lit(3), F.coalesce(F.get("_starts", j + 1) - s, F.lit(3)))),
        F.lit(0).cast("long"), lambda total, gap: total + gap))
    return step.withColumns({
        "repeat_word_ratio": _ratio("n_repeat_words", "n_words"),
        "mean_word_chars": _ratio("word_chars", "n_words"),
        "symbol_ratio": _ratio("n_symbols", "word_chars"),
        "dup_line_ratio": _ratio("n_dup_lines", "n_lines"),
        "stop_word_ratio": _ratio("n_stop_words", "n_words"),
    }).drop(*taken)


def _window(hashes: str, first: Column, i: Column) -> Column:
    """Fingerprint of the three words from position i on."""
    return F.xxhash64(first, F.get(hashes, i + 1), F.get(hashes, i + 2))


def verdict(rules: tuple[Rule, ...] = RULES) -> Column:
    """The threshold table as one boolean expression: true when every rule holds."""
    passed = F.lit(True)
    for rule in rules:
        if rule.low is not None:
            passed = passed & (F.col(rule.measure) >= F.lit(rule.low))
        if rule.high is not None:
            passed = passed & (F.col(rule.measure) <= F.lit(rule.high))
    return passed


def judge_documents(docs: DataFrame, text_col: str = "text", rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """`docs` with its measures, `base_failed` (too short, or mostly repeated phrases) and `kept`."""
    base_failed = (F.col("n_words") < 50) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))
    return (with_measures(docs, text_col).withColumn("base_failed", base_failed)
            .withColumn("kept", ~F.col("base_failed") & verdict(rules)))


def keep_good_documents(docs: DataFrame, text_col: str = "text", rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """The documents that pass every rule, with the columns they came with."""
    # The measures are computed on a copy of the text under a name of their own, so no column of `docs` is touched.
    whole = docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("_doc"), F.col(text_col).alias("_text"))
    # The partition number is not deterministic to Spark, which keeps the filter above the measures: pushed below
    # them, it would repeat each measure's expression wherever a later one uses it.
    judged = judge_documents(whole, "_text", rules).withColumn("_part", F.spark_partition_id())
    judged = judged.filter(F.col("kept") & (F.col("_part") >= 0))
    return judged.select(*[F.col("_doc").getField(c).alias(c) for c in docs.columns])
