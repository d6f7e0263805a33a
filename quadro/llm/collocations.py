"""Collocations: phrases whose words stand together more often than apart."""

from __future__ import annotations

from collections import Counter
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quadro.llm.common import GOLDEN, WordHashes, documents, mix, stored, text_bytes

LONGEST = 4
WORDS = [f"w{i}" for i in range(1, LONGEST + 1)]
# The product may pass 64 bits.
SCORE = "cast(a as decimal(20, 0)) * 2000000 div (l + r)"

BREAK = b"."
# Lower-cases A-Z, makes each byte that ends a piece a full stop and tabs spaces.
TO_PIECES = bytes(b + 32 if 65 <= b <= 90 else 46 if b in b".,;:!?\n\x0b\x0c\r" else 32 if b == 9 else b for b in range(256))

# The filter of word pairs has a fixed size: 2**28 bits, or 32 MB. Beyond some
# 10**8 frequent pairs it lets more rare ones through, which are dropped later.
FILTER_BITS = 28
BLOCK_BITS = 20
# Words that a task counts before it sends the counts on.
WORDS_HELD = 500_000


def _by_language(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[str, list[bytes]]]:
    """The words of many texts of one language at a time, with a full stop
    after each piece."""
    held: dict[str, list[bytes]] = {}
    size = 0
    for batch in batches:
        for lang, text in zip(batch["lang"].to_pylist(), text_bytes(batch["text"]), strict=True):
            words = text.translate(TO_PIECES).replace(BREAK, b" . ").split(b" ")
            held.setdefault(lang, []).extend([*filter(None, words), BREAK])
            size += len(words)
            if size >= WORDS_HELD:
                yield from held.items()
                held, size = {}, 0
    yield from held.items()


def _pairs(lang: str, words: list[bytes], hashes: WordHashes) -> tuple[np.ndarray, np.ndarray]:
    """A hash for each word and the next, and whether both lie in one piece."""
    h = hashes.of(words)
    joined = h != np.uint64(hashes[BREAK])
    return mix((h[:-1] ^ np.uint64(hashes[lang.encode()])) * GOLDEN + h[1:]), joined[:-1] & joined[1:]


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    hashes = WordHashes()
    for lang, words in _by_language(batches):
        pairs, inside = _pairs(lang, words, hashes)
        pairs, n = np.unique(pairs[inside].view(np.int64), return_counts=True)
        yield pa.RecordBatch.from_arrays([pa.nulls(len(n), pa.string()), pa.nulls(len(n), pa.string()), pa.array(pairs), pa.array(n)], ["lang", "word", "pair", "n"])
        counts = Counter(words)
        counts.pop(BREAK)
        size = len(counts) + 1
        yield pa.RecordBatch.from_arrays(
            [pa.array([lang] * size), pa.array([None, *counts], pa.string()), pa.nulls(size, pa.int64()), pa.array([counts.total(), *counts.values()], pa.int64())],
            ["lang", "word", "pair", "n"],
        )


def _pair_filter(pairs: DataFrame) -> np.ndarray:
    """One bit for each possible top of a pair's hash, set for the given pairs."""
    place = F.shiftrightunsigned("pair", 64 - FILTER_BITS)
    blocks = pairs.select(F.shiftright(place, BLOCK_BITS).alias("block"), place.bitwiseAND(2**BLOCK_BITS - 1).cast("int").alias("bit"))

    def fill(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        filled: dict[int, np.ndarray] = {}
        for batch in batches:
            block, bit = batch["block"].to_numpy(), batch["bit"].to_numpy()
            for b in np.unique(block):
                filled.setdefault(int(b), np.zeros(2**BLOCK_BITS, bool))[bit[block == b]] = True
        for b, bits in filled.items():
            yield pa.RecordBatch.from_arrays([pa.array([b], pa.int64()), pa.array([np.packbits(bits).tobytes()], pa.binary())], ["block", "bits"])

    whole = np.zeros((2 ** (FILTER_BITS - BLOCK_BITS), 2**BLOCK_BITS // 8), np.uint8)
    # Each block lies in one partition, so at most 256 rows of 128 KB come here.
    for row in blocks.repartition("block").mapInArrow(fill, "block long, bits binary").toLocalIterator():
        whole[row["block"]] = np.frombuffer(row["bits"], np.uint8)
    return whole.reshape(-1)


def _windows(frequent) -> Callable:
    """Each word with up to three that follow it, as far as all neighbouring
    pairs may be frequent; equal windows are counted together."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hashes, bits = WordHashes(), frequent.value
        for lang, words in _by_language(batches):
            pairs, inside = _pairs(lang, words, hashes)
            at = (pairs >> np.uint64(64 - FILTER_BITS)).astype(np.int64)
            chained = np.append(inside & ((bits[at >> 3] >> (7 - (at & 7)).astype(np.uint8)) & 1).astype(bool), np.zeros(LONGEST, bool))
            first = np.flatnonzero(chained)
            length = np.full(len(first), 2)
            for k in range(1, LONGEST - 1):
                length += (length == k + 1) & chained[first + k]
            counts = Counter([tuple(words[i : i + k]) for i, k in zip(first.tolist(), length.tolist(), strict=True)])
            columns = [pa.array([w[k] if k < len(w) else None for w in counts], pa.string()) for k in range(LONGEST)]
            yield pa.RecordBatch.from_arrays([pa.array([lang] * len(counts), pa.string()), *columns, pa.array(counts.values(), pa.int64())], ["lang", *WORDS, "n"])

    return run


def _prefix_counts(min_count: int) -> Callable:
    """Counts of all prefixes of two words or more, from windows in prefix order.

    A prefix's windows follow one another, so its count is complete when the
    next prefix begins, and no table of phrases is held. Prefixes at the edges
    of a batch may go on beyond it: their parts always leave, to be summed
    later; others leave only from `min_count` on."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not batch.num_rows:
                continue
            begins = np.arange(batch.num_rows) == 0
            for k, name in enumerate(["lang", *WORDS]):
                column = batch[name]
                absent = column.is_null().to_numpy(zero_copy_only=False)
                equal = pc.equal(column[1:], column[:-1]).fill_null(False).to_numpy(zero_copy_only=False)
                begins[1:] |= ~(equal | (absent[1:] & absent[:-1]))
                if k < 2:
                    continue
                starts = np.flatnonzero(begins)
                sums = np.add.reduceat(batch["n"].to_numpy(), starts)
                leaves = sums >= min_count
                leaves[[0, -1]] = True
                leaves &= ~absent[starts]
                phrases = batch.select(["lang", *WORDS[:k]]).take(pa.array(starts[leaves]))
                beyond = [pa.nulls(phrases.num_rows, pa.string())] * (LONGEST - k)
                yield pa.RecordBatch.from_arrays([*phrases.columns, *beyond, pa.array(sums[leaves])], ["lang", *WORDS, "n"])

    return run


def phrase_counts(docs: DataFrame, min_count: int) -> tuple[DataFrame, DataFrame]:
    """The phrases of up to four words that occur `min_count` times or more in
    their language (lang, phrase, size, f), and all words by language (lang, n).

    A first pass counts words and pairs of neighbours. No phrase is more
    frequent than its pairs, so the second pass takes longer windows only where
    all pairs are frequent, and one window a place gives the counts of all
    phrases that begin there."""
    spark = docs.sparkSession
    docs = docs.select(F.coalesce("lang", F.lit("und")).alias("lang"), "text")
    counts = docs.mapInArrow(_count, "lang string, word string, pair long, n long").groupBy("lang", "word", "pair").agg(F.sum("n").alias("n"))
    counts = stored(counts.where((F.col("n") >= min_count) | F.expr("word is null and pair is null")), "counts")
    frequent = spark.sparkContext.broadcast(_pair_filter(counts.where("pair is not null").select("pair")))

    words = ", ".join(f"{w} string" for w in WORDS)
    windows = stored(docs.mapInArrow(_windows(frequent), f"lang string, {words}, n long"), "windows")
    in_prefix_order = windows.repartitionByRange("lang", *WORDS).sortWithinPartitions("lang", *WORDS)
    parts = in_prefix_order.mapInArrow(_prefix_counts(min_count), f"lang string, {words}, n long")
    phrases = parts.groupBy("lang", *WORDS).agg(F.sum("n").alias("f")).where(F.col("f") >= min_count)
    size = F.size(F.array_compact(F.array(*WORDS)))
    found = phrases.select("lang", F.concat_ws(" ", *WORDS).alias("phrase"), size.alias("size"), "f").unionByName(
        counts.where("word is not null").select("lang", F.col("word").alias("phrase"), F.lit(1).alias("size"), F.col("n").alias("f"))
    )
    return stored(found, "phrases"), counts.where("word is null and pair is null").select("lang", "n")


def collocations(docs: DataFrame, min_count: int = 30, covered_percent: int = 80, top: int = 2000) -> DataFrame:
    """The `top` phrases of two to four words of each language in `docs` (lang,
    text): lang, rank (from 1), phrase, a, l, r, n, score.

    Texts are cut into pieces at . , ; : ! ? and line ends, and pieces into
    words at spaces and tabs, with A-Z in lower case. a is how often the phrase
    occurs within pieces, at least `min_count` times, and n counts all words of
    the language. Cut in two, a phrase has a first part, found l times, and a
    rest, found r times; score is 2,000,000 a / (l + r), rounded down, for the
    cut where that is lowest (at a tie the first one). A phrase goes if a longer
    one holds it in at least `covered_percent` of its places. Ties in score go
    by a, then by the phrase.

    A null lang is the language `und`. Null and empty texts have no words;
    repeated rows count each time; further columns are ignored; an empty table
    gives no rows."""
    counts, words = phrase_counts(docs, min_count)
    phrases = counts.where("size > 1")
    # Both parts of a frequent phrase are frequent, so each join finds its row:
    # first parts in prefix order, rests in suffix order.
    cuts = phrases.withColumn("cut", F.explode(F.sequence(F.lit(1), F.col("size") - 1))).selectExpr(
        "lang", "phrase", "f as a", "cut", "substring_index(phrase, ' ', cut) as first", "substring_index(phrase, ' ', cut - size) as rest"
    )
    part = lambda name, count: counts.select("lang", F.col("phrase").alias(name), F.col("f").alias(count)).hint("merge")
    cuts = cuts.join(part("first", "l"), ["lang", "first"]).join(part("rest", "r"), ["lang", "rest"])
    scored = cuts.groupBy("lang", "phrase", "a").agg(F.min(F.struct(F.expr(SCORE).alias("score"), "cut", "l", "r")).alias("least"))

    # A phrase held by one two words longer is held by one a word longer as often.
    within = F.explode(F.array(F.expr("substring_index(phrase, ' ', size - 1)"), F.expr("substring_index(phrase, ' ', 1 - size)")))
    longer = phrases.where("size > 2").select("lang", within.alias("phrase"), "f").groupBy("lang", "phrase").agg(F.max("f").alias("longer"))
    own = scored.join(longer.hint("merge"), ["lang", "phrase"], "left").where(F.expr(f"longer is null or 100 * longer < {covered_percent} * a"))

    best = Window.partitionBy("lang").orderBy(F.desc("least.score"), F.desc("a"), "phrase")
    ranked = own.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= top)
    return ranked.join(words, "lang").select("lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "least.l", "least.r", "n", "least.score")


def document_collocations(spark: SparkSession, base_dir: str) -> DataFrame:
    """Collocations of each language in `documents`."""
    return collocations(documents(spark, base_dir))
