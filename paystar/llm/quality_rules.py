"""Rule-based quality filter: a table of thresholds compiled into one projection.

Every figure is a built-in expression over the text, so the filter runs inside
the scan without Python and without a shuffle.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

MIN_WORDS = 50
MAX_REPEATED_SHARE = 0.5

# Frequent function words of English, German, French and Spanish, lower case.
STOP_WORDS = (
    "a and are as at be by for from in is it of on or that the this to was with "
    "als auf auch aus das dem den der des die ein eine für im ist mit nicht sich und von zu "
    "au avec ce dans de des du elle en est et il la le les ne ou par pas pour que qui sur un une "
    "al como con del el es esta la las lo los no para por se su una y"
).split()


@dataclass(frozen=True)
class Rule:
    """Keep a text while ``figure`` lies between ``low`` and ``high`` (inclusive)."""

    name: str
    figure: str
    low: float | None = None
    high: float | None = None


# Thresholds beyond the two base ones; figures are defined in _ratios().
RULES = (
    Rule("too_long", "n_words", high=1_000_000),
    Rule("word_length", "mean_word_chars", low=2.0, high=12.0),
    Rule("symbols", "symbols_per_word", high=0.1),
    Rule("stop_words", "stop_word_share", low=0.05),
    Rule("repeated_lines", "repeated_line_share", high=0.5),
)


BLANKS = "[\\x20\\x09-\\x0D]+"
SYMBOLS = "[#*$%&|<>]"


def text_figures(docs: DataFrame, text: str = "text", keys: tuple[str, ...] = ("doc_id",)) -> DataFrame:
    """``keys`` plus the counts that the rules use, for every row of ``docs``.

    Words are runs of anything but ASCII white space. A NULL or blank text has
    no words and 0 everywhere. ``n_repeat_words`` counts words inside
    three-word windows found at least twice in the text: windows become 64-bit
    hashes, and only where one repeats are (hash, position) pairs sorted so
    that equal windows meet, which stays n log n for any text.
    """
    body = F.coalesce(F.col(text), F.lit(""))
    words = F.array_remove(F.split(body, BLANKS), "")
    n = F.size("_words")
    step = docs.select(*keys, body.alias("_text"), words.alias("_words"))
    triples = F.arrays_zip(*[F.slice("_words", k, F.greatest(n - 2, F.lit(0))) for k in (1, 2, 3)])
    lines = F.filter(F.split("_text", "\n"), lambda line: line.rlike("[^\\x20\\x09-\\x0D]"))
    step = step.select(
        *keys,
        n.cast("long").alias("n_words"),
        F.length(F.concat_ws("", "_words")).cast("long").alias("word_chars"),
        F.regexp_count("_text", F.lit(SYMBOLS)).cast("long").alias("n_symbols"),
        F.size(F.filter("_words", lambda w: w.isin(*STOP_WORDS))).cast("long").alias("n_stop_words"),
        lines.alias("_lines"),
        F.transform(triples, lambda t: F.xxhash64(t["0"], t["1"], t["2"])).alias("_windows"),
    )
    ordered = F.when(
        F.size(F.array_distinct("_windows")) < F.size("_windows"),
        F.sort_array(F.transform("_windows", lambda h, i: F.struct(h.alias("h"), i.alias("i")))),
    )
    step = step.select(
        *keys, "n_words", "word_chars", "n_symbols", "n_stop_words",
        F.size("_lines").cast("long").alias("n_lines"),
        (F.size("_lines") - F.size(F.array_distinct("_lines"))).cast("long").alias("n_dup_lines"),
        ordered.alias("_ordered"),
    )
    m = F.size("_ordered") - 1
    equal = F.filter(F.arrays_zip(F.slice("_ordered", 1, m), F.slice("_ordered", 2, m)), lambda p: p["0"]["h"] == p["1"]["h"])
    step = step.withColumn("_equal", F.when(F.col("_ordered").isNotNull(), equal)).drop("_ordered")
    starts = F.array_union(F.transform("_equal", lambda p: p["0"]["i"]), F.transform("_equal", lambda p: p["1"]["i"]))
    step = step.withColumn("_starts", starts).drop("_equal")
    second, third = F.transform("_starts", lambda i: i + 1), F.transform("_starts", lambda i: i + 2)
    covered = F.size(F.array_union(F.array_union("_starts", second), third))
    return step.withColumn(
        "n_repeat_words", F.when(F.col("_starts").isNull(), 0).otherwise(covered).cast("long")
    ).drop("_starts")


def _ratios() -> dict[str, Column]:
    words = F.greatest(F.col("n_words"), F.lit(1))
    return {
        "n_words": F.col("n_words"),
        "mean_word_chars": F.col("word_chars") / words,
        "symbols_per_word": F.col("n_symbols") / words,
        "stop_word_share": F.col("n_stop_words") / words,
        "repeated_line_share": F.col("n_dup_lines") / F.greatest(F.col("n_lines"), F.lit(1)),
    }


def _verdict(rules: tuple[Rule, ...]) -> Column:
    """The threshold table as one expression: the broken rules' names."""
    ratios = _ratios()
    broken = []
    for rule in rules:
        value, outside = ratios[rule.figure], F.lit(False)
        if rule.low is not None:
            outside = outside | (value < rule.low)
        if rule.high is not None:
            outside = outside | (value > rule.high)
        broken.append(F.when(outside, F.lit(rule.name)))
    return F.array_compact(F.array(*broken))


def judge_quality(
    docs: DataFrame, text: str = "text", keys: tuple[str, ...] = ("doc_id",), rules: tuple[Rule, ...] = RULES
) -> DataFrame:
    """One row per row of ``docs``: keys, figures, ``base_failed``,
    ``broken_rules`` (names) and ``kept``.

    ``base_failed``: fewer than MIN_WORDS words, or more than half of the words
    inside repeated three-word windows. A text is kept when it passes that and
    breaks no rule of the table. NULL and empty texts fail.
    """
    figures = text_figures(docs, text, keys)
    base = (F.col("n_words") < MIN_WORDS) | (F.col("n_repeat_words") > MAX_REPEATED_SHARE * F.col("n_words"))
    return (
        figures.withColumn("base_failed", base)
        .withColumn("broken_rules", _verdict(rules))
        .withColumn("kept", ~F.col("base_failed") & (F.size("broken_rules") == 0))
    )
