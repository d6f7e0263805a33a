"""Spelling variants: words of a corpus that lie one edit apart, and the common
form that each rare one goes back to."""

from __future__ import annotations

import itertools
import re
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quadro.llm.common import stored

LETTER_RUN = re.compile("[A-Za-zÀ-ÿ]+")
LOWER_ASCII = {upper: upper + 32 for upper in range(ord("A"), ord("Z") + 1)}

# Words whose groups are searched together, and search states held at once.
WORDS_PER_SEARCH = 200_000
STATES_PER_STEP = 2_000_000


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        counts: Counter[str] = Counter()
        for text in batch["text"]:
            counts.update(LETTER_RUN.findall((text.as_py() or "").translate(LOWER_ASCII)))
        yield pa.RecordBatch.from_arrays([pa.array(counts.keys(), pa.string()), pa.array(counts.values(), pa.int64())], ["word", "n"])


def vocabulary(docs: DataFrame, min_length: int = 7, min_count: int = 2) -> DataFrame:
    """(word, n): the letter runs of all texts with A-Z in lower case, of
    `min_length` code points or more and found `min_count` times or more."""
    counts = docs.select("text").mapInArrow(_count_words, "word string, n long").where(F.char_length("word") >= min_length)
    return counts.groupBy("word").agg(F.sum("n").alias("n")).where(F.col("n") >= min_count)


def edit_groups(words: DataFrame, min_length: int) -> DataFrame:
    """`words` (word, n), each in the groups where a word one edit away can be:
    (slot, rest, word, n).

    One edit lies in the first, middle or last third of the shorter word, and
    outside that third both words agree. So two such words share `rest`, the
    word without the third, in the slot of the shorter word's length and of
    that third. A word is the shorter or equal one in the slots of its own
    length, and the longer one in those of a length less. No group is larger
    than the number of ways to fill a third of a word."""
    size = F.char_length("word")
    slots = []
    for longer in (0, 1):
        length = size - longer
        for third in range(3):
            begin, end = F.floor(length * third / 3).cast("int"), F.floor(length * (third + 1) / 3).cast("int") + longer
            rest = F.concat(F.substring("word", F.lit(1), begin), F.lit(" "), F.substring("word", end + 1, size))
            slots.append(F.when(length >= min_length, F.struct((length * 3 + third).alias("slot"), rest.alias("rest"))))
    return words.withColumn("at", F.explode(F.array_compact(F.array(*slots)))).select("at.slot", F.xxhash64("at.rest").alias("rest"), "word", "n")


def near_pairs(codes: np.ndarray, sizes: np.ndarray, starts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Row pairs (a, b) of words that differ by exactly one edit, both ways
    round, within groups of a sorted word list.

    `codes` holds one word a row, as code points padded with 0 and two columns
    wider than the longest word; `starts` the first row of each group, whose
    words are distinct and sorted.

    Every word is compared with its whole group by walking down the sorted
    list's common prefixes. A state is a word, a range of rows that share their
    first `depth` letters, and the three cells around the diagonal of the edit
    matrix for that prefix. So a row of the matrix is worked out once for all
    words that share it, and a range goes as soon as its prefix is more than
    one edit away."""
    n = len(sizes)
    differs = codes[1:] != codes[:-1]
    common = np.where(differs.any(1), differs.argmax(1), codes.shape[1])
    common = np.concatenate([[-1], common])  # letters shared with the row before
    common[starts] = -1
    ends = np.append(starts[1:], n)
    group = np.repeat(np.arange(len(starts)), ends - starts)
    found = []
    rows_per_step = max(1, STATES_PER_STEP // 32)
    for first in range(0, n, rows_per_step):
        word = np.arange(first, min(first + rows_per_step, n))
        low, high = starts[group[word]], ends[group[word]]
        # Edit distances of the empty prefix to the word's first -1, 0 and 1 letters.
        left, mid, right = (np.full(len(word), d, np.int8) for d in (2, 0, 1))
        for depth in range(codes.shape[1] - 1):
            if not len(word):
                break
            # Split each range where the letter at `depth` changes.
            cuts = np.flatnonzero(common <= depth)
            at = np.searchsorted(cuts, low, "right")
            parts = np.searchsorted(cuts, high, "left") - at + 1
            state = np.repeat(np.arange(len(word)), parts)
            place = np.arange(len(state)) - np.repeat(np.cumsum(parts) - parts, parts)
            cut = at[state] + place
            begin = np.where(place == 0, low[state], cuts[np.maximum(cut - 1, 0)])
            high = np.where(place == parts[state] - 1, high[state], cuts[np.minimum(cut, len(cuts) - 1)])
            word, low, left, mid, right = word[state], begin, left[state], mid[state], right[state]
            letter = codes[low, depth]

            done = letter == 0  # this word of the list ends here
            gap = sizes[word] - depth
            distance = np.select([gap == -1, gap == 0, gap == 1], [left, mid, right], 2)
            hit = done & (distance == 1)
            found.append((word[hit], low[hit]))

            cost = lambda column: (codes[word, column] != letter).astype(np.int8)
            new_left = np.minimum(mid + 1, left + (cost(depth - 1) if depth else 1))
            new_mid = np.minimum(np.minimum(right + 1, mid + cost(depth)), new_left + 1)
            new_right = np.minimum(right + cost(depth + 1), new_mid + 1)
            live = ~done & (np.minimum(np.minimum(new_left, new_mid), new_right) <= 1)
            word, low, high = word[live], low[live], high[live]
            left, mid, right = (np.minimum(x[live], 2).astype(np.int8) for x in (new_left, new_mid, new_right))
    a, b = (np.concatenate(x) for x in zip(*found, strict=True))
    return a, b


def _by_length(table: pa.Table) -> Iterator[pa.Table]:
    """Whole groups of like length, so that one very long word doesn't widen
    the letter matrix of all others. Rows come sorted by slot, hence by length."""
    scale = np.frexp(table["slot"].to_numpy() // 3)[1]
    cuts = [0, *(np.flatnonzero(np.diff(scale)) + 1).tolist(), table.num_rows]
    for begin, end in itertools.pairwise(cuts):
        yield table.slice(begin, end - begin)


def _nearest_in_groups(table: pa.Table) -> pa.RecordBatch:
    """For each word of each group: how many near words it has there, and the
    most frequent of them."""
    words = table["word"].to_pylist()
    slot, rest, n = (table[c].to_numpy() for c in ("slot", "rest", "n"))
    sizes = np.fromiter(map(len, words), np.int64, len(words))
    width = int(sizes.max()) + 2
    codes = np.array(words, f"<U{width}").view("<u4").reshape(len(words), width)
    new_group = np.concatenate([[True], (slot[1:] != slot[:-1]) | (rest[1:] != rest[:-1])])
    a, b = near_pairs(codes, sizes, np.flatnonzero(new_group))
    # A pair counts in one slot only: that of its shorter word, and of the third
    # in which the words first differ.
    length, third = np.divmod(slot[a], 3)
    differ = (codes[a] != codes[b]).argmax(1)
    begin, end = length * third // 3, np.where(third == 2, length + 1, length * (third + 1) // 3)
    own = (np.minimum(sizes[a], sizes[b]) == length) & (begin <= differ) & (differ < end)
    a, b = a[own], b[own]
    order = np.lexsort((b, -n[b], a))  # rows of a group follow code-point order
    a, b = a[order], b[order]
    first = np.flatnonzero(np.concatenate([[True], a[1:] != a[:-1]])) if len(a) else a
    near = np.diff(np.append(first, len(a)))
    pick = lambda rows: table["word"].combine_chunks().take(pa.array(rows))
    return pa.RecordBatch.from_arrays([pick(a[first]), pa.array(near), pick(b[first]), pa.array(n[b[first]])], ["word", "n_near", "near", "near_n"])


def _search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Search whole groups as they come, sorted by group and word."""
    held: list[pa.RecordBatch] = []
    for batch in batches:
        if not batch.num_rows:
            continue
        held.append(batch)
        if sum(b.num_rows for b in held) < WORDS_PER_SEARCH:
            continue
        table = pa.Table.from_batches(held)
        slot, rest = table["slot"].to_numpy(), table["rest"].to_numpy()
        same = np.flatnonzero((slot != slot[-1]) | (rest != rest[-1]))
        whole = int(same[-1]) + 1 if len(same) else 0  # the last group may go on
        if whole:
            yield from map(_nearest_in_groups, _by_length(table.slice(0, whole)))
        held = table.slice(whole).to_batches()
    if held:
        yield from map(_nearest_in_groups, _by_length(pa.Table.from_batches(held)))


def variant_forms(words: DataFrame, min_length: int = 7, ratio: int = 10) -> DataFrame:
    """Near words of a vocabulary `words` (word, n; distinct): word, form, root,
    n, n_near, form_n. See `spelling_variants`."""
    words = stored(words.select("word", "n"), "vocabulary")
    grouped = edit_groups(words, min_length).repartition("slot", "rest").sortWithinPartitions("slot", "rest", "word")
    near = grouped.mapInArrow(_search, "word string, n_near long, near string, near_n long")
    none = words.select("word", "n", F.lit(0).alias("n_near"), F.lit(None).cast("string").alias("near"), F.lit(None).cast("long").alias("near_n"))
    best = F.min(F.when(F.col("near").isNotNull(), F.struct((-F.col("near_n")).alias("less"), "near")))
    merged = none.unionByName(near.withColumn("n", F.lit(None).cast("long"))).groupBy("word").agg(F.max("n").alias("n"), F.sum("n_near").alias("n_near"), best.alias("best"))
    common = F.expr(f"-best.less >= {ratio} * n")
    found = stored(merged.select("word", "n", "n_near", F.when(common, F.col("best.near")).alias("form"), F.when(common, -F.col("best.less")).alias("form_n")), "variants")

    # Each step is at least `ratio` times as frequent, so the ways are short;
    # every round doubles the steps taken.
    roots = found.where("form is not null").select("word", F.col("form").alias("root"))
    while True:
        onward = roots.select(F.col("word").alias("root"), F.col("root").alias("next"))
        step = stored(roots.join(onward, "root", "left").select("word", F.coalesce("next", "root").alias("root"), F.col("next").isNotNull().alias("moved")), "roots")
        roots = step.select("word", "root")
        if step.where("moved").isEmpty():
            break
    return found.join(roots, "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")


def spelling_variants(docs: DataFrame, min_length: int = 7, min_count: int = 2, ratio: int = 10) -> DataFrame:
    """The words of `docs` (text), each with the form it is a variant of: word,
    form, root, n, n_near, form_n.

    Words are runs of letters with A-Z in lower case; those under `min_length`
    letters or `min_count` occurrences (n) are left out. Two words are near if
    one inserted, deleted or replaced letter turns one into the other; n_near
    counts a word's near words. Its form is the most frequent of them (at a tie
    the first in code-point order), if that one is at least `ratio` times as
    frequent as the word (form_n times); else null. root is the last word
    reached from form to form, and the word itself if it has no form.

    Null and empty texts have no words; repeated rows count each time; further
    columns are ignored; an empty table gives no rows."""
    return variant_forms(vocabulary(docs, min_length, min_count), min_length, ratio)
