"""Quality rules for texts: one table of thresholds, compiled into a projection."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quadro.llm.common import documents

SPACE = " \t\n\x0b\x0c\r"
SYMBOLS = "#*$%&|<>"

# Frequent function words of English, German, French and Spanish.
STOP_WORDS = (
    "the be to of and that have with in is it for on as was by this from or are "
    "der die das und in den von zu mit ist im für auf ein eine nicht dem des "
    "le la les de et un une est que dans pour du en au par sur "
    "el los las y que en un una por con para se del al lo su"
).split()

# Each rule keeps a text whose measure lies within the two limits.
RULES = [
    # (rule, measure, at least, at most)
    ("length", "n_words", 50, 100_000),
    ("word length", "try_divide(word_chars, n_words)", 2, 12),
    ("symbols", "try_divide(n_symbols, n_words)", 0, 0.1),
    ("stop words", "try_divide(n_stop_words, n_words)", 0.02, 1),
    ("repeated words", "try_divide(n_repeat_words, n_words)", 0, 0.5),
    ("repeated lines", "try_divide(n_dup_lines, n_lines)", 0, 0.5),
    ("shouting", "try_divide(n_capitals, word_chars)", 0, 0.3),
]


def bind(value: Column, use) -> Column:
    """`use(value)` with `value` computed once, however often it is used."""
    return F.get(F.transform(F.array(value), use), F.lit(0))


def _repeated_words(words: Column) -> Column:
    """Words lying in a run of three words that occurs twice or more."""
    runs = F.when(
        F.size(words) > 2,
        F.transform(
            F.sequence(F.lit(0), F.size(words) - 3),
            lambda i: F.xxhash64(F.get(words, i), F.get(words, i + 1), F.get(words, i + 2)),
        ),
    ).otherwise(F.array().cast("array<bigint>"))

    # Words under the runs that begin at the given places.
    covered = lambda places: F.size(F.array_distinct(F.flatten(F.transform(places, lambda i: F.array(i, i + 1, i + 2)))))

    def by_lookup(runs: Column, again: Column) -> Column:
        return covered(F.array_compact(F.transform(runs, lambda x, i: F.when(F.array_contains(again, x), i))))

    def by_order(runs: Column) -> Column:
        placed = F.sort_array(F.transform(runs, lambda x, i: F.struct(x.alias("run"), i.alias("at"))))
        same = lambda a, b: F.coalesce(a["run"] == b["run"], F.lit(False))
        twice = lambda p: F.filter(p, lambda x, i: same(x, F.get(p, i - 1)) | same(x, F.get(p, i + 1)))
        return bind(placed, lambda p: covered(F.transform(twice(p), lambda x: x["at"])))

    # Most texts repeat a few runs only, and looking those up is cheaper than
    # sorting all runs with their places; both ways give the same count.
    repeated = lambda s: F.array_distinct(F.filter(s, lambda x, i: F.coalesce(x == F.get(s, i - 1), F.lit(False))))
    return bind(
        runs,
        lambda r: bind(
            bind(F.sort_array(r), repeated),
            lambda again: F.when(F.size(again) == 0, 0).when(F.size(again) <= 64, by_lookup(r, again)).otherwise(by_order(r)),
        ),
    )


def text_measures(text: Column) -> Column:
    """Counts of one text as a struct; null counts as empty."""
    text = F.coalesce(text, F.lit(""))
    bare = F.btrim(text, F.lit(SPACE))
    words = F.when(bare == "", F.array().cast("array<string>")).otherwise(F.split(bare, "[ \\x09-\\x0D]+"))
    lines = F.filter(F.split(text, "\n"), lambda x: F.btrim(x, F.lit(SPACE)) != "")
    line_hashes = F.transform(lines, lambda x: F.xxhash64(x))
    count = lambda c, name: c.cast("long").alias(name)
    return bind(
        words,
        lambda w: bind(
            line_hashes,
            lambda h: F.struct(
                count(F.size(w), "n_words"),
                count(F.char_length(F.array_join(w, "")), "word_chars"),
                count(F.char_length(F.regexp_replace(text, f"[^{SYMBOLS}]+", "")), "n_symbols"),
                count(F.size(h) - F.size(F.array_distinct(h)), "n_dup_lines"),
                count(_repeated_words(w), "n_repeat_words"),
                count(F.size(h), "n_lines"),
                count(F.size(F.filter(w, lambda x: x.isin(STOP_WORDS))), "n_stop_words"),
                count(F.char_length(F.regexp_replace(text, "[^A-Z]+", "")), "n_capitals"),
            ),
        ),
    )


def quality_verdicts(docs: DataFrame, rules: list[tuple] = RULES) -> DataFrame:
    """The measures and verdict of every row of `docs` (doc_id, text): doc_id,
    n_words, word_chars (code points in words), n_symbols, n_dup_lines,
    n_repeat_words, further counts, base_failed, failed_rules and kept.

    base_failed marks texts under 50 words or with over half of their words in
    repeated runs of three; kept is true for the others if no rule fails.
    Words are what white space (ASCII) separates. Null, empty and blank texts
    have zero words and are not kept. Rows are never merged or dropped, so
    repeated and null doc_ids stay as they are; further columns are ignored."""
    counted = docs.select("doc_id", text_measures(F.col("text")).alias("m")).select("doc_id", "m.*")
    base = F.expr("n_words < 50 or 100 * n_repeat_words > 50 * n_words")
    failed = [
        F.when(F.expr(f"not coalesce({measure} between {low} and {high}, false)"), rule)
        for rule, measure, low, high in rules
    ]
    return counted.withColumns({"base_failed": base, "failed_rules": F.array_compact(F.array(*failed))}).withColumn(
        "kept", ~F.col("base_failed") & (F.size("failed_rules") == 0)
    )


def document_quality(spark: SparkSession, base_dir: str) -> DataFrame:
    """Measures and verdict of every row of `documents`."""
    return quality_verdicts(documents(spark, base_dir))
