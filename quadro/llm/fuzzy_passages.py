"""Finding passages that documents share, edits included."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quadro.llm.common import GOLDEN, WordHashes, documents, mix, shingles, stored, text_bytes
from quadro.sources.tables import bounded_side

SEED_WORDS = 6
SEED_WINDOW = 16  # any 21 equal words in a row share a seed
MIN_WORDS = 50
MOST_GAP = 60  # words between two seeds of one passage
NEXT_SEEDS = 3  # how many of the following seeds each seed is paired with
FAR_SEEDS = 2  # how many more of those that a passage lies between
GAP_COST = 0.1
EDIT_COST = 3  # an edited word, beside the word it takes up
MOST_DROP = 10  # how far the score may fall before a passage ends
LEAST_REACH = 2 * MOST_DROP // EDIT_COST  # words compared before the score of differing ones has fallen so far
WORD = 1 << 32
AROUND = 64  # words compared beyond the outermost seeds, at first


def seeds_of(words: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Places and hashes of the runs of SEED_WORDS words with the smallest hash
    in some window of SEED_WINDOW runs: the same text picks the same seeds
    wherever it stands. Where one run is repeated over and over, such as one
    word, the first, the last and one in each SEED_WINDOW words stand for all."""
    runs = shingles(words, SEED_WORDS) if len(words) >= SEED_WORDS else words[:0]
    if len(runs) <= SEED_WINDOW:
        at = np.array([int(runs.argmin())] if len(runs) else [], np.int64)
    else:
        windows = np.lib.stride_tricks.sliding_window_view(runs, SEED_WINDOW)
        at = windows.argmin(axis=1) + np.arange(len(windows))  # in rising order
        at = at[np.append(True, at[1:] != at[:-1])]
        new = np.append(True, (runs[at[1:]] != runs[at[:-1]]) | (at[1:] - at[:-1] >= SEED_WINDOW))
        step = (at - at[new][np.cumsum(new) - 1]) // SEED_WINDOW
        at = at[new | np.append(new[1:], True) | np.append(True, step[1:] != step[:-1])]
    return at, runs[at]


def _seeds(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    known = WordHashes()
    for batch in batches:
        sizes, places, hashes = [], [], []
        for text in text_bytes(batch["text"]):
            words = known.of(text.lower().split())
            at, runs = seeds_of(words)
            sizes.append(len(words))
            places.append(at.astype(np.int32))
            hashes.append(runs.view(np.int64))
        yield pa.RecordBatch.from_arrays(
            [batch["doc_id"], batch["text_hash"], pa.array(sizes, pa.int64()), pa.array(hashes, pa.list_(pa.int64())), pa.array(places, pa.list_(pa.int32()))],
            ["doc_id", "text_hash", "words", "seed", "at"],
        )


def seed_keys(seeds: np.ndarray, at: np.ndarray, holder: np.ndarray, there: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Keys for finding documents that share several seeds, as (key, first
    place, last place): each seed with the next few, each with the first ones
    that a whole passage lies between, whatever edits it has, and all seeds of
    each stretch as long as a passage. `seeds` are in the order of their places.
    Seeds that their first `holder` has as close together too, at `there`, need
    no key: that document is compared anyway."""
    n, here, least, most = len(seeds), np.arange(len(seeds)), MIN_WORDS - SEED_WORDS, MIN_WORDS + MOST_GAP
    step = there[1:] - there[:-1]
    # How many breaks there are before each seed: none between two means that their first holder has the whole stretch.
    breaks = np.concatenate([[0], np.cumsum((holder[1:] != holder[:-1]) | (step <= 0) | (step > MOST_GAP + SEED_WORDS))])
    end = np.searchsorted(at, at + least)
    keys, first, last = [], [], []
    for ahead in range(NEXT_SEEDS + FAR_SEEDS):
        far = ahead >= NEXT_SEEDS
        j = end + ahead - NEXT_SEEDS if far else here + 1 + ahead
        i = here[j < n]
        j = j[j < n]
        span, gap = at[j] - at[i], there[j] - there[i]
        asked = (span >= least) == far
        asked &= (span <= most) & ((holder[i] != holder[j]) | (gap <= 0) | (gap > most) | (far & (gap < least)))
        i, j = i[asked], j[asked]
        keys.append(mix(seeds[i] * GOLDEN + seeds[j] + np.uint64(far)))
        first.append(i)
        last.append(j)
    i = here[end < n]
    i = i[(breaks[end[i]] > breaks[i]) & (at[end[i]] - at[i] <= MIN_WORDS + MOST_GAP)]
    # Differences of running sums: the same seeds at the same distances give the same key.
    total = np.concatenate([np.zeros(1, np.uint64), np.cumsum(mix(seeds), dtype=np.uint64)])
    keys.append(mix(total[end[i] + 1] - total[i] + GOLDEN * (at[end[i]] - at[i]).astype(np.uint64)))
    first.append(i)
    last.append(end[i])
    return np.concatenate(keys), at[np.concatenate(first)], at[np.concatenate(last)]


def _keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        found, rows = [], []
        for i, held in enumerate(batch["held"]):
            columns = [held.values.field(name).to_numpy() for name in ("at", "seed", "holder", "there")]
            order = np.argsort(columns[0], kind="stable")
            at, seeds, holder, there = (column[order] for column in columns)
            found.append(seed_keys(seeds.view(np.uint64), at, holder, there))
            rows.append(np.full(len(found[-1][0]), i))
        if found:
            keys, first, last = map(np.concatenate, zip(*found, strict=True))
            doc = batch["doc"].take(pa.array(np.concatenate(rows)))
            yield pa.RecordBatch.from_arrays([doc, pa.array(keys.view(np.int64)), pa.array(first), pa.array(last)], ["doc", "key", "at", "to"])


class Fenwick:
    """The best (score, seed) among places below a given one."""

    def __init__(self, size: int):
        self.best = [(-1e18, -1)] * (size + 1)

    def put(self, place: int, value: tuple[float, int]) -> None:
        place += 1
        while place < len(self.best):
            self.best[place] = max(self.best[place], value)
            place += place & -place

    def below(self, place: int) -> tuple[float, int]:
        value = (-1e18, -1)
        while place > 0:
            value = max(value, self.best[place])
            place &= place - 1
        return value


def chains(matches: list[tuple[int, int]]) -> list[list[tuple[int, int]]]:
    """Seeds (place here, place there) joined to passages: chains in which
    both places rise, the best first. A chain that meets a better one waits
    until what is left is chained again. A seed counts its words, a gap costs
    its length on both sides."""
    left, found = sorted(set(matches)), []
    while left:
        ranks = {b: i for i, b in enumerate(sorted({b for _, b in left}))}
        tree, back, scores, waiting = Fenwick(len(ranks)), [], [], []
        for i, (a, b) in enumerate(left):
            if waiting and waiting[0][0] < a:  # seeds at one place don't follow one another
                for _, rank, value in waiting:
                    tree.put(rank, value)
                waiting = []
            before, j = tree.below(ranks[b])
            score = before - GAP_COST * (a + b)
            back.append(j if score > 0 else -1)
            scores.append(SEED_WORDS + max(score, 0))
            waiting.append((a, ranks[b], (scores[-1] + GAP_COST * (a + b), i)))
        met = [False] * len(left)
        waits = []
        for i in sorted(range(len(left)), key=scores.__getitem__, reverse=True):
            chain = []
            while i >= 0 and not met[i]:
                met[i] = True
                chain.append(left[i])
                i = back[i]
            if i >= 0:
                waits += chain
                continue
            for k, seed in enumerate(reversed(chain)):
                if k == 0 or max(seed[0] - found[-1][-1][0], seed[1] - found[-1][-1][1]) > MOST_GAP + SEED_WORDS:
                    found.append([])
                found[-1].append(seed)
        left = sorted(waits)
    return found


def _extend(a: list, b: list, i: int, j: int, step: int) -> tuple[int, int, int, bool, bool]:
    """How many words of `a` and of `b` to go on from a[i], b[j] while they
    mostly agree, how many of them are equal, and whether the end of `a` or of
    `b` was met on the way. Replaced, inserted and deleted words are allowed:
    for each number of edits, `reach` has the furthest word of `a` by how many
    more words `b` has gone on, as that word times WORD plus the equal words.
    An equal word counts 1, an edit costs about 2."""
    n, m = (len(a) - i, len(b) - j) if step > 0 else (i + 1, j + 1)
    if n > LEAST_REACH < m:  # without a common word among the first ones the search ends before any other
        here, there = (a[i : i + LEAST_REACH], b[j : j + LEAST_REACH]) if step > 0 else (a[n - LEAST_REACH : n], b[m - LEAST_REACH : m])
        if set(here).isdisjoint(there):
            return 0, 0, 0, False, False
    reach, edits, top, best, a_ends, b_ends = {0: 0}, 0, 0.0, (0, 0, 0), False, False
    while reach:
        alive = []
        for more, value in reach.items():
            x = start = value // WORD
            y = x + more
            while x < n and y < m and a[i + step * x] == b[j + step * y]:
                x, y = x + 1, y + 1
            a_ends, b_ends = a_ends or x == n, b_ends or y == m
            value += (x - start) * (WORD + 1)
            score = (x + y) / 2 - EDIT_COST * edits
            if score > top:
                top, best = score, (x, y, value % WORD)
            if score > top - MOST_DROP:
                alive.append((x, more, value))
        reach, edits = {}, edits + 1
        for x, more, value in alive:
            if x < n:
                if x + more < m and reach.get(more, -1) < value + WORD:
                    reach[more] = value + WORD
                if reach.get(more - 1, -1) < value + WORD:
                    reach[more - 1] = value + WORD
            if x + more < m and reach.get(more + 1, -1) < value:
                reach[more + 1] = value
    return *best, a_ends, b_ends


def common_words(x: list, y: list) -> int:
    """The most words that `x` and `y` have in common in the same order. The
    bits of `row` that are 0 mark the places of `x` where that number grows."""
    if x == y:
        return len(x)
    places: dict = {}
    for i, word in enumerate(x):
        places[word] = places.get(word, 0) | 1 << i
    full = row = (1 << len(x)) - 1
    for word in y:
        hit = row & places.get(word, 0)
        row = ((row + hit) | (row - hit)) & full
    return len(x) - row.bit_count()


def align(a: list, b: list, seeds: list[tuple[int, int]]) -> tuple[tuple[int, int, int, int, int], tuple[bool, bool, bool, bool]]:
    """The passage around a chain of seeds: its start and end in `a` and in
    `b`, and how many of its words agree; and whether the search met the start
    of `a`, of `b`, the end of `a`, of `b`."""
    (a0, b0), (a1, b1) = seeds[0], (seeds[-1][0] + SEED_WORDS, seeds[-1][1] + SEED_WORDS)
    x0, y0, before, *starts = _extend(a, b, a0 - 1, b0 - 1, -1)
    x1, y1, after, *ends = _extend(a, b, a1, b1, 1)
    same, n = before + SEED_WORDS + after, SEED_WORDS
    for (i, j), (next_i, next_j) in zip(seeds, seeds[1:]):
        same += common_words(a[i + n : next_i + n], b[j + n : next_j + n])
    return (a0 - x0, a1 + x1, b0 - y0, b1 + y1, same), (*starts, *ends)


def _cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The asked stretch of each text, and whether the text goes on before and after it."""
    last, words = None, []
    for batch in batches:
        starts, parts, before, after = [], [], [], []
        for text, low, high in zip(text_bytes(batch["text"]), batch["low"].to_pylist(), batch["high"].to_pylist(), strict=True):
            if text != last:  # rows of one text follow one another
                last, words = text, text.lower().split()
            low = max(low, 0)
            starts.append(low)
            parts.append(b" ".join(words[low:high]))
            before.append(low > 0)
            after.append(high < len(words))
        kept = [batch[name] for name in ("doc", "earlier", "matches")]
        cut = [pa.array(starts, pa.int32()), pa.array(parts, pa.binary()), pa.array(before, pa.bool_()), pa.array(after, pa.bool_())]
        yield pa.RecordBatch.from_arrays([*kept, *cut], ["doc", "earlier", "matches", "start", "part", "before", "after"])


def passages(a: list, b: list, matches: list[tuple[int, int]], more: tuple[bool, bool, bool, bool]) -> list[tuple[int, int, int, int, int]] | None:
    """The passages that two stretches share, or None if one may go on where
    a text was cut (`more`: before `a`, before `b`, after `a`, after `b`).
    Even a single seed may be all that edits have left of a passage."""
    found = []
    for seeds in chains(matches):
        at, there = seeds[0]
        if len(seeds) == 1 and any(a0 <= at < a1 and b0 <= there < b1 for a0, a1, b0, b1, _ in found):
            continue  # its words are in a passage already
        (a0, a1, b0, b1, same), met = align(a, b, seeds)
        if any(m and goes_on for m, goes_on in zip(met, more, strict=True)):
            return None
        if a1 - a0 >= MIN_WORDS and same >= 0.7 * max(a1 - a0, b1 - b0):
            found.append((a0, a1, b0, b1, same))
    return found


PASSAGE = "doc_id long, start_word long, n_words long, source_doc_id long, source_start_word long, source_words long, equal_words long"
DOC = "struct<doc_id: long, text_hash: long>"
PAIR = f"doc {DOC}, earlier {DOC}, matches array<struct<at: int, there: int>>"


def _align(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The passages of each pair, whose two stretches follow one another, that
    of the earlier document first. A pair that needs more of its texts gives
    itself, with its matches, instead."""
    names = ["start_word", "n_words", "source_start_word", "source_words", "equal_words"]
    source = None
    for batch in batches:
        rows, at = [], []
        columns = [batch[name].to_pylist() for name in ("matches", "start", "part", "before", "after")]
        for i, (matches, start, part, before, after) in enumerate(zip(*columns, strict=True)):
            if matches is None:
                source = (start, part.split(), before, after)
                continue
            there, b, source_before, source_after = source
            found = passages(part.split(), b, [(m["at"] - start, m["there"] - there) for m in matches], (before, source_before, after, source_after))
            found = [(None,) * 5] if found is None else [(a0 + start, a1 - a0, b0 + there, b1 - b0, same) for a0, a1, b0, b1, same in found]
            rows += found
            at += [i] * len(found)
        values = [pa.array(v, pa.int64()) for v in (zip(*rows, strict=True) if rows else [[]] * len(names))]
        again = pa.array([i if row[0] is None else None for i, row in zip(at, rows, strict=True)], pa.int64())
        kept = [batch["doc"].take(pa.array(at, pa.int64())), batch["earlier"].take(pa.array(at, pa.int64())), batch["matches"].take(again)]
        yield pa.RecordBatch.from_arrays([*kept, *values], ["doc", "earlier", "matches", *names])


def aligned(pairs: DataFrame, texts: DataFrame, around: int) -> DataFrame:
    """The passages of `pairs`, compared up to `around` words beyond their
    outermost seeds. Pairs that need more have a null start_word."""
    stretch = lambda whose, place, matches: pairs.select(
        F.col(whose).alias("whose"), "doc", "earlier", matches.alias("matches"),
        (F.array_min(f"matches.{place}") - around).alias("low"), (F.array_max(f"matches.{place}") + SEED_WORDS + around).alias("high"),
    )
    asked = stretch("doc", "at", F.col("matches")).union(stretch("earlier", "there", F.lit(None)))
    parts = texts.join(asked, "whose").select("doc", "earlier", "matches", "low", "high", "text")
    parts = parts.mapInArrow(_cut, f"{PAIR}, start int, part binary, before boolean, after boolean")
    parts = parts.repartition("doc", "earlier").sortWithinPartitions("doc", "earlier", F.col("matches").isNotNull())
    numbers = "start_word long, n_words long, source_start_word long, source_words long, equal_words long"
    return stored(parts.mapInArrow(_align, f"{PAIR}, {numbers}"), "passages")


def repeated_passages(docs: DataFrame) -> DataFrame:
    """Passages of 50 words or more that an earlier document (smaller doc_id)
    has as well, up to some edits: doc_id, start_word, n_words, source_doc_id,
    source_start_word, source_words, equal_words.

    Seeds are runs of six words picked by hash. Each document is compared with
    the first other holder of each of its seeds, of two seeds close together, of
    two with a passage's length between them, and of all seeds in each stretch
    of 50 words. So a passage in
    very many documents gives one pair for each, and one whose parts all occur
    earlier, in different documents, is found as well. The seeds of a pair are
    chained in order, and the texts aligned around each chain; seven tenths of
    the words must agree, A-Z lower-cased.

    A copy of a whole text has one row, which names the first document with
    that text; what this one shares with others holds for its copies. Null and
    short texts have no passages. Rows repeating a doc_id are told apart by
    their texts, and a null doc_id counts as the smallest. Further columns are
    ignored; an empty table gives no rows."""
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.xxhash64("text").alias("text_hash"), "text")
    seeds = stored(docs.mapInArrow(_seeds, "doc_id long, text_hash long, words long, seed array<long>, at array<int>"), "seeds")
    several = seeds.groupBy("text_hash").agg(F.min(F.struct("doc_id")).alias("first"), F.max(F.struct("doc_id")).alias("last")).where("first < last")
    seeds = seeds.join(bounded_side(stored(several.drop("last"), "copied")), "text_hash", "left")
    copy = F.col("first").isNotNull() & ~F.col("doc_id").eqNullSafe(F.col("first.doc_id"))
    zero, words = F.lit(0).cast("long"), F.col("words")
    copies = seeds.where(copy & (words >= MIN_WORDS)).select("doc_id", zero, words, "first.doc_id", zero, words, words)

    each = seeds.where(~copy).select("doc_id", "text_hash", F.explode(F.arrays_zip("seed", "at")).alias("s")).select("doc_id", "text_hash", "s.seed", "s.at")
    holders, doc = Window.partitionBy("seed"), F.struct("doc_id", "text_hash")
    shared = each.withColumns({"first": F.min(F.struct("doc_id", "text_hash", "at")).over(holders), "last": F.max(doc).over(holders)})
    shared = shared.select(doc.alias("doc"), "seed", "at", F.struct("first.doc_id", "first.text_hash").alias("earlier"), F.col("first.at").alias("there"), "last")
    shared = stored(shared.where("earlier < last").drop("last"), "shared")
    held = shared.groupBy("doc").agg(F.collect_set(F.struct("at", "seed", F.col("earlier.text_hash").alias("holder"), "there")).alias("held"))
    keys = held.mapInArrow(_keys, f"doc {DOC}, key long, at int, to int")
    in_order = Window.partitionBy("key").orderBy("doc", "at").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    keys = keys.withColumn("first", F.first(F.struct("doc", "at", "to")).over(in_order)).where("first.doc < doc")
    both = F.array(F.struct("at", F.col("first.at").alias("there")), F.struct(F.col("to").alias("at"), F.col("first.to").alias("there")))
    matches = shared.where("earlier < doc").select("doc", "earlier", F.struct("at", "there").alias("match"))
    matches = matches.union(keys.select("doc", F.col("first.doc").alias("earlier"), F.explode(both).alias("match")))
    pairs = stored(matches.groupBy("doc", "earlier").agg(F.collect_set("match").alias("matches")), "pairs")

    texts = docs.select(F.struct("doc_id", "text_hash").alias("whose"), "text")
    near = aligned(pairs, texts, AROUND)
    more = near.where("start_word is null").select("doc", "earlier", "matches")
    needed = stored(more.select(F.col("doc").alias("whose")).union(more.select("earlier")).distinct(), "needed")
    far = aligned(more, texts.join(bounded_side(needed), "whose", "left_semi"), 1 << 30)
    found = near.where("start_word is not null").union(far)
    found = found.select("doc.doc_id", "start_word", "n_words", F.col("earlier.doc_id").alias("source_doc_id"), "source_start_word", "source_words", "equal_words")
    return found.union(copies).distinct()


def document_passages(spark: SparkSession, base_dir: str) -> DataFrame:
    """The repeated passages of all `documents`."""
    return repeated_passages(documents(spark, base_dir))
