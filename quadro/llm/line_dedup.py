"""Removing passages of whole lines that an earlier document already has."""

from __future__ import annotations

from bisect import bisect_left
from collections import Counter
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quadro.llm.common import documents, stored

# Shorter lines neither bring documents together nor go without company.
BLOCK_CHARS = 25


def _longest_rising(pairs: list[tuple[int, int]]) -> list[tuple[int, int]]:
    """The longest run of pairs, given in order of the first number, in which
    the second number rises too."""
    piles: list[int] = []
    tops: list[int] = []
    back: list[int] = []
    for i, (_, b) in enumerate(pairs):
        pile = bisect_left(piles, b)
        piles[pile : pile + 1] = [b]
        tops[pile : pile + 1] = [i]
        back.append(tops[pile - 1] if pile else -1)
    chain, i = [], tops[-1] if tops else -1
    while i >= 0:
        chain.append(pairs[i])
        i = back[i]
    return chain[::-1]


def common_subsequence(a: list[int], b: list[int]) -> list[tuple[int, int]]:
    """Places (i, j) of a longest common subsequence. `rows` has a bit for each
    place of `b`, cleared where one more line of `b` makes it longer."""
    places: dict[int, int] = {}
    for j, line in enumerate(b):
        places[line] = places.get(line, 0) | 1 << j
    full = (1 << len(b)) - 1
    a_places = [i for i, line in enumerate(a) if line in places]
    rows = [full]
    for i in a_places:
        shared = rows[-1] & places[a[i]]
        rows.append((rows[-1] + shared | rows[-1] - shared) & full)
    pairs, row, j = [], len(a_places), len(b)
    while row and j:
        if a[a_places[row - 1]] == b[j - 1]:
            row, j = row - 1, j - 1
            pairs.append((a_places[row], j))
        elif rows[row] >> j - 1 & 1:
            j -= 1
        else:
            row -= 1
    return pairs[::-1]


def patience_align(a: list[int], b: list[int]) -> list[tuple[int, int]]:
    """Places (i, j) of equal lines of `a` and `b`, both rising: lines found
    once on either side anchor the alignment, which then goes on between them;
    equal lines at the edges of a stretch are matched without anchors, and a
    stretch without anchors by a longest common subsequence."""
    matched, stretches = [], [(0, len(a), 0, len(b))]
    while stretches:
        a0, a1, b0, b1 = stretches.pop()
        while a0 < a1 and b0 < b1 and a[a0] == b[b0]:
            matched.append((a0, b0))
            a0, b0 = a0 + 1, b0 + 1
        while a0 < a1 and b0 < b1 and a[a1 - 1] == b[b1 - 1]:
            a1, b1 = a1 - 1, b1 - 1
            matched.append((a1, b1))
        if a0 == a1 or b0 == b1:
            continue
        in_a, in_b = Counter(a[a0:a1]), Counter(b[b0:b1])
        place = {b[j]: j for j in range(b0, b1) if in_b[b[j]] == 1}
        anchors = _longest_rising([(i, place[a[i]]) for i in range(a0, a1) if in_a[a[i]] == 1 and a[i] in place])
        if anchors:
            stops = [(a0, b0), *anchors, (a1, b1)]
            stretches += [(i, i2, j, j2) for (i, j), (i2, j2) in zip(stops[:-1], stops[1:], strict=True)]
        else:
            matched += [(a0 + i, b0 + j) for i, j in common_subsequence(a[a0:a1], b[b0:b1])]
    return sorted(matched)


def common_blocks(a: list[int], a_chars: list[int], b: list[int], least: int = BLOCK_CHARS) -> list[int]:
    """Places in `a` of the lines in blocks of at least `least` characters that
    `b` has as well: those of the alignment, then those that stand in another
    order or more often in `a`, each around a line of that length."""
    found, block, last = [], [], None
    for pair in [*patience_align(a, b), None]:
        if block and (pair is None or pair != (last[0] + 1, last[1] + 1)):
            if sum(a_chars[i] for i in block) >= least:
                found += block
            block = []
        if pair:
            block.append(pair[0])
            last = pair
    gone, place = set(found), {line: j for j, line in reversed([*enumerate(b)])}
    for i, line in enumerate(a):
        if i not in gone and a_chars[i] >= least and line in place:
            for step in (-1, 1):
                x, y = i, place[line]
                while 0 <= x < len(a) and 0 <= y < len(b) and a[x] == b[y] and (x == i or x not in gone):
                    gone.add(x)
                    x, y = x + step, y + step
    return sorted(gone)


def _align(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        rows = zip(*(batch[c].to_pylist() for c in ("lines", "chars", "earlier_lines")), strict=True)
        gone = [common_blocks(*row) for row in rows]
        yield pa.RecordBatch.from_arrays([batch["doc_id"], batch["text_hash"], pa.array(gone, pa.list_(pa.int32()))], ["doc_id", "text_hash", "gone"])


def _lines(text: Column) -> Column:
    return F.split(F.coalesce(text, F.lit("")), "\n")


def repeated_lines(docs: DataFrame) -> DataFrame:
    """doc_id, text_hash and the sorted places (from 0) of the lines that an
    earlier document has in an aligned block; only documents with such lines.

    Shared lines bring documents together: of all holders of a line only the
    first counts as partner, so a line in a third of all documents gives one
    pair for each of them, never pairs among them. Each document is then
    compared with each of its partners, as lists of line hashes. As no line of
    25 characters or more that a partner has is left, further holders of it
    have nothing to add."""
    key = F.struct("doc_id", "text_hash")
    lines = docs.select(F.col("doc_id"), F.xxhash64("text").alias("text_hash"), _lines(F.col("text")).alias("l"))
    lines = lines.select(
        key.alias("doc"), F.transform("l", lambda x: F.xxhash64(x)).alias("lines"), F.transform("l", lambda x: F.char_length(F.btrim(x))).alias("chars")
    )
    lines = stored(lines, "lines")
    long_lines = lines.select("doc", F.explode(F.arrays_zip("lines", "chars")).alias("l")).where(F.col("l.chars") >= BLOCK_CHARS)
    holders = long_lines.select("doc", F.col("l.lines").alias("line"))
    first = holders.groupBy("line").agg(F.min("doc").alias("earlier"), F.max("doc").alias("last")).where("earlier < last").drop("last")
    pairs = stored(holders.join(first, "line").where("earlier < doc").select("doc", "earlier").distinct(), "pairs")
    both = pairs.join(lines.dropDuplicates(["doc"]), "doc").join(
        lines.dropDuplicates(["doc"]).select(F.col("doc").alias("earlier"), F.col("lines").alias("earlier_lines")), "earlier"
    )
    gone = both.select("doc.*", "lines", "chars", "earlier_lines").mapInArrow(_align, "doc_id long, text_hash long, gone array<int>")
    gone = gone.select("doc_id", "text_hash", F.explode("gone").alias("at"))
    return gone.groupBy("doc_id", "text_hash").agg(F.sort_array(F.collect_set("at")).alias("gone"))


def without_repeated_lines(docs: DataFrame) -> DataFrame:
    """`docs` with repeated passages taken out of `text`, and the column
    lines_removed (long) added.

    A passage is a block of whole lines, 25 characters or more, that an
    earlier document (smaller doc_id) has as well, in whatever order and
    however often. It stays in its first document, with its repetitions there.
    Short lines on their own stay. n_chars, if there, is brought up to date.

    Null texts stay null and empty ones empty. A null doc_id counts as the
    smallest. Rows repeating a doc_id are told apart by their texts; those
    that repeat both are treated alike. An empty table stays empty."""
    found = stored(repeated_lines(docs), "repeated").select(F.struct("doc_id", "text_hash").alias("_doc"), F.col("gone").alias("_gone"))
    keyed = docs.withColumn("_doc", F.struct("doc_id", F.xxhash64("text").alias("text_hash"))).join(found, "_doc", "left")
    lines = _lines(F.col("text"))
    stay = F.array_except(F.sequence(F.lit(0), F.size(lines) - 1), F.col("_gone"))
    rest = F.transform(F.array(lines), lambda all_: F.array_join(F.transform(stay, lambda i: F.get(all_, i)), "\n"))
    out = keyed.withColumns({
        "text": F.when(F.col("_gone").isNull(), F.col("text")).otherwise(F.get(rest, F.lit(0))),
        "lines_removed": F.coalesce(F.size("_gone"), F.lit(0)).cast("long"),
    })
    if "n_chars" in docs.columns:
        kind = docs.schema["n_chars"].dataType
        out = out.withColumn("n_chars", F.when(F.col("_gone").isNull(), F.col("n_chars")).otherwise(F.char_length("text").cast(kind)))
    return out.select(*docs.columns, "lines_removed")


def documents_without_repeated_lines(spark: SparkSession, base_dir: str) -> DataFrame:
    """All `documents`, each without the passages an earlier one has."""
    return without_repeated_lines(documents(spark, base_dir))
