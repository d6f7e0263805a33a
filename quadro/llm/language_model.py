"""Scoring texts with a hashed maximum-entropy language model."""

from __future__ import annotations

import zlib
from collections import Counter
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quadro.llm.common import documents, mix, stored, text_bytes

END = b"\n"  # no word contains it
FREQUENT_WORDS = 200_000  # looked up in memory; the rest by a join
HEAD_CLASSES, CLASS_WORDS, TAIL_CLASSES = 32, 32, 32
CLASSES = HEAD_CLASSES + TAIL_CLASSES
HEAD_WORDS = HEAD_CLASSES * CLASS_WORDS
CONTEXTS = 2**12
ROUNDS = 3
PIECE = 2**16  # parameters that travel together


def words_of(text: bytes) -> list[bytes]:
    return [*text.lower().split(), END]


def ending(word: bytes) -> int:
    """The tail class of a word: its last two bytes, hashed."""
    return zlib.crc32(word[-2:]) % TAIL_CLASSES


ENDING = f"crc32(substring(word, -2, 2)) % {TAIL_CLASSES}"


class Codes(dict):
    """Codes of frequent words; any other word gets the code of its ending."""

    def __missing__(self, word: bytes) -> int:
        return len(self) + ending(word)


@dataclass
class Vocabulary:
    """Frequent words and how each is coded. Codes below the number of frequent
    words are words; the codes after them stand for all others by ending, and
    the last one for the place before a text."""

    codes: Codes
    counts: np.ndarray
    word_class: np.ndarray  # of every code
    word_slot: np.ndarray  # place within a head class, -1 for tail words
    class_start: np.ndarray  # log share of each class
    slot_start: np.ndarray  # log share of each word in its head class
    tail_mass: np.ndarray

    def read(self, texts: list[bytes]) -> tuple[np.ndarray, np.ndarray, list[list[bytes]]]:
        """The texts' codes laid end to end with two starts before each, their
        sizes, and the words of each text that are not frequent."""
        start = len(self.word_class) - 1
        codes, sizes, rare = [np.zeros(0, np.int64)], [], []
        for text in texts:
            words = words_of(text)
            own = np.fromiter(chain((start, start), map(self.codes.__getitem__, words)), np.int64, len(words) + 2)
            codes.append(own)
            sizes.append(len(words))
            rare.append([words[i] for i in np.flatnonzero(own[2:] >= len(self.codes))])
        return np.concatenate(codes), np.array(sizes, np.int64), rare


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    counts: Counter = Counter()

    def flush():
        out = pa.RecordBatch.from_arrays([pa.array(counts.keys(), pa.binary()), pa.array(counts.values(), pa.int64())], ["word", "n"])
        counts.clear()
        return out

    for batch in batches:
        for text in text_bytes(batch["text"]):
            counts.update(words_of(text))
            if len(counts) > 1_000_000:
                yield flush()
    yield flush()


def build_vocabulary(counts: DataFrame) -> Vocabulary:
    """From the counts (word, n) of all words: the frequent ones in the
    driver, and what the tail classes weigh in total."""
    top = counts.orderBy(F.desc("n"), "word").limit(FREQUENT_WORDS).toArrow().to_pydict()
    # Head words of like endings share a class.
    head = sorted(range(min(HEAD_WORDS, len(top["word"]))), key=lambda i: (ending(top["word"][i]), top["word"][i]))
    order = head + list(range(len(head), len(top["word"])))
    words, n = [top["word"][i] for i in order], np.array([top["n"][i] for i in order], np.float64)
    codes = np.arange(len(words))
    tail = np.array([ending(w) for w in words], np.int64)
    in_head = codes < len(head)
    word_class = np.concatenate([np.where(in_head, codes // CLASS_WORDS, HEAD_CLASSES + tail), HEAD_CLASSES + np.arange(TAIL_CLASSES), [0]])
    word_slot = np.concatenate([np.where(in_head, codes % CLASS_WORDS, -1), np.full(TAIL_CLASSES + 1, -1)])
    mass = np.full(TAIL_CLASSES, 0.1)  # each tail class holds words never seen
    for r in counts.groupBy(F.expr(ENDING).alias("k")).agg((F.sum("n") + 0.1 * F.count("*")).alias("m")).collect():
        mass[r["k"]] += r["m"]
    np.subtract.at(mass, tail[: len(head)], n[: len(head)] + 0.1)
    slots = np.full(HEAD_WORDS, 1e-30)
    slots[: len(head)] = n[: len(head)] + 0.1
    slots = slots.reshape(HEAD_CLASSES, CLASS_WORDS)
    classes = np.concatenate([slots.sum(axis=1), np.maximum(mass, 0.1)])
    return Vocabulary(
        Codes(zip(words, range(len(words)), strict=True)), n, word_class, word_slot,
        np.log(classes / classes.sum()).astype(np.float32), np.log(slots / slots.sum(axis=1, keepdims=True)).astype(np.float32), np.maximum(mass, 0.1),
    )


class Weights:
    """The model: P(word | words before) = P(class | words before) * P(word | class, class before).

    The first factor is a softmax over classes with a weight for each class
    and hashed feature (the word before, the one before that, and the pair);
    the second, for head classes, a softmax over the class's words. Tail
    words share their class in proportion to their counts. With all weights
    at zero the model is the smoothed word frequency."""

    def __init__(self, flat: np.ndarray | None = None):
        cut = CONTEXTS * CLASSES
        self.flat = np.zeros(cut + CLASSES * HEAD_WORDS, np.float32) if flat is None else flat
        self.by_context = self.flat[:cut].reshape(CONTEXTS, CLASSES)
        self.by_class = self.flat[cut:].reshape(CLASSES * HEAD_CLASSES, CLASS_WORDS)


def features(codes: np.ndarray, at: np.ndarray) -> list[np.ndarray]:
    one, two = codes[at - 1].astype(np.uint64), codes[at - 2].astype(np.uint64)
    hashed = (mix(one * np.uint64(3)), mix(two * np.uint64(3) + np.uint64(1)), mix(mix(one) + two * np.uint64(3) + np.uint64(2)))
    return [(h % np.uint64(CONTEXTS)).astype(np.uint16) for h in hashed]


def _softmax(x: np.ndarray) -> np.ndarray:
    """Shares that sum to one. Values lie within a few units of a log share;
    the clipping only keeps the exponentials of outliers finite."""
    np.exp(np.clip(x, -80, 80, out=x), out=x)
    x /= (x @ np.ones(x.shape[1], x.dtype))[:, None]
    return x


def predict(weights: Weights, vocabulary: Vocabulary, codes: np.ndarray, at: np.ndarray):
    """Class probabilities at the places `at`, and word probabilities at those of them with head words."""
    found = features(codes, at)
    logits = weights.by_context[found[0]] + vocabulary.class_start
    for f in found[1:]:
        logits += weights.by_context[f]
    head = np.flatnonzero(vocabulary.word_slot[codes[at]] >= 0)
    target = vocabulary.word_class[codes[at[head]]]
    rows = vocabulary.word_class[codes[at[head] - 1]] * HEAD_CLASSES + target
    return found, _softmax(logits), head, rows, _softmax(weights.by_class[rows] + vocabulary.slot_start[target])


def _sum_groups(values: np.ndarray, starts: np.ndarray, few: int = 4) -> np.ndarray:
    """Sums of consecutive rows, a group beginning at each of `starts`. Small
    groups are added side by side, the i-th rows of all at once."""
    sizes = np.diff(np.append(starts, len(values)))
    total, small = values[starts], sizes <= few
    for i in range(1, few):
        some = np.flatnonzero(small & (sizes > i))
        total[some] += values[starts[some] + i]
    ones = np.ones(sizes.max(), values.dtype)
    for i in np.flatnonzero(~small):
        total[i] = ones[: sizes[i]] @ values[starts[i] : starts[i] + sizes[i]]
    return total


def _descend(weights: np.ndarray, squares: np.ndarray, rows: np.ndarray, gradient: np.ndarray, rate: float) -> None:
    """One step on the touched rows: gradients of equal rows are summed first."""
    order = np.argsort(rows, kind="stable")
    ordered = rows[order]
    starts = np.flatnonzero(np.r_[True, ordered[1:] != ordered[:-1]])
    total = _sum_groups(gradient[order], starts)
    touched = ordered[starts]
    squares[touched] += (total**2).mean(axis=1)
    weights[touched] -= rate * total / np.sqrt(squares[touched])[:, None]


def _learn(shared, rate: float = 0.1, batch: int = 4096) -> Callable:
    """Each task descends on its own texts from the common weights and gives
    the change it made, piece by piece."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        vocabulary, flat = shared.value
        weights = Weights(flat.copy())
        squares = [np.ones(len(x), np.float32) for x in (weights.by_context, weights.by_class)]
        tokens = 0
        for texts in batches:
            codes, sizes, _ = vocabulary.read(list(text_bytes(texts["text"])))
            places = np.flatnonzero(codes != len(vocabulary.word_class) - 1)
            tokens += len(places)
            for at in np.array_split(places, len(places) // batch + 1):
                if not len(at):
                    continue
                found, classes, head, rows, words = predict(weights, vocabulary, codes, at)
                classes[np.arange(len(at)), vocabulary.word_class[codes[at]]] -= 1
                for f in found:
                    _descend(weights.by_context, squares[0], f, classes, rate)
                if len(head):
                    words[np.arange(len(head)), vocabulary.word_slot[codes[at[head]]]] -= 1
                    _descend(weights.by_class, squares[1], rows.astype(np.uint16), words, rate)
        if tokens:
            change = (weights.flat - flat) * tokens
            pieces = [change[i : i + PIECE].tobytes() for i in range(0, len(change), PIECE)]
            n = len(pieces)
            yield pa.RecordBatch.from_arrays(
                [pa.array(range(n), pa.int32()), pa.array([int(mix(np.array([tokens], np.uint64))[0] % 64)] * n, pa.int32()), pa.array([tokens] * n, pa.int64()), pa.array(pieces, pa.binary())],
                ["piece", "branch", "tokens", "change"],
            )

    return run


CHANGES = "piece int, branch int, tokens long, change binary"


def _add_up(table: pa.Table) -> pa.Table:
    total = np.zeros(len(table["change"][0].as_py()) // 4, np.float32)
    for change in table["change"]:
        total += np.frombuffer(change.as_py(), np.float32)
    return pa.table([table["piece"][:1], table["branch"][:1], pa.array([sum(table["tokens"].to_pylist())], pa.int64()), pa.array([total.tobytes()], pa.binary())], ["piece", "branch", "tokens", "change"])


def train(texts: DataFrame, vocabulary: Vocabulary) -> np.ndarray:
    """The model's parameters after one pass over all `texts`, dealt by hash
    into rounds. The changes of a round's tasks are averaged by their number
    of words, summed by Spark in two steps, and added to the common weights."""
    flat = Weights().flat
    for i in range(ROUNDS):
        shared = texts.sparkSession.sparkContext.broadcast((vocabulary, flat))
        own = texts.where(F.pmod(F.xxhash64("text"), F.lit(ROUNDS)) == i)
        changes = own.mapInArrow(_learn(shared), CHANGES)
        changes = changes.groupBy("piece", "branch").applyInArrow(_add_up, CHANGES).groupBy("piece").applyInArrow(_add_up, CHANGES)
        flat = flat.copy()
        for r in changes.toArrow().to_pylist():
            flat[r["piece"] * PIECE : (r["piece"] + 1) * PIECE] += np.frombuffer(r["change"], np.float32) / r["tokens"]
        shared.unpersist()
    return flat


def _score(shared) -> Callable:
    names = ["doc_id", "n_tokens", "n_known", "count_score", "model_score", "rare"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        vocabulary, flat = shared.value
        weights = Weights(flat)
        log_counts = np.log10(np.concatenate([vocabulary.counts + 0.1, np.ones(TAIL_CLASSES + 1)]))
        log_mass = np.log10(vocabulary.tail_mass)
        for batch in batches:
            codes, sizes, rare = vocabulary.read(list(text_bytes(batch["text"])))
            starts = np.cumsum(sizes + 2) - (sizes + 2)
            model = np.zeros(len(codes))
            for at in np.array_split(np.flatnonzero(codes != len(vocabulary.word_class) - 1), len(codes) // 8192 + 1):
                if not len(at):
                    continue
                _, classes, head, _, words = predict(weights, vocabulary, codes, at)
                target = vocabulary.word_class[codes[at]]
                own = np.log10(np.maximum(classes[np.arange(len(at)), target], 1e-30).astype(np.float64))
                own[head] += np.log10(np.maximum(words[np.arange(len(head)), vocabulary.word_slot[codes[at[head]]]], 1e-30))
                tail = target >= HEAD_CLASSES
                own[tail] += log_counts[codes[at[tail]]] - log_mass[target[tail] - HEAD_CLASSES]
                model[at] = own
            add = lambda x: np.add.reduceat(x, starts) if len(starts) else np.zeros(0)
            known = sizes - np.array([len(r) for r in rare], np.int64)
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"], pa.array(sizes, pa.int64()), pa.array(known, pa.int64()), pa.array(add(log_counts[codes]), pa.float64()), pa.array(add(model), pa.float64()), pa.array(rare, pa.list_(pa.binary()))],
                names,
            )

    return run


def language_scores(docs: DataFrame, held_out: str) -> DataFrame:
    """Language-model scores of every row of `docs` (doc_id, text), learned
    from all rows but those of the SQL condition `held_out`: doc_id, held_out,
    n_tokens, n_known (tokens seen in training), train_tokens, base_score (log10
    probability by smoothed word frequency) and score (by the model).

    Tokens are the words between ASCII white space, A-Z lower-cased, and one
    end of text. Null, empty and blank texts are that end alone. Repeated rows
    and null doc_ids are scored like others (a null `held_out` counts as
    false); further columns are ignored; an empty table gives no rows."""
    spark = docs.sparkSession
    held = F.coalesce(F.expr(held_out), F.lit(False))
    learned = docs.where(~held).select(F.coalesce("text", F.lit("")).alias("text"))
    counts = stored(learned.mapInArrow(_count_words, "word binary, n long").groupBy("word").agg(F.sum("n").alias("n")), "words")
    total, distinct = counts.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count("*")).first()
    vocabulary = build_vocabulary(counts)
    shared = spark.sparkContext.broadcast((vocabulary, train(learned, vocabulary)))  # of bounded size
    scored = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(
        _score(shared), "doc_id long, n_tokens long, n_known long, count_score double, model_score double, rare array<binary>"
    )
    scored = stored(scored.withColumn("row", F.monotonically_increasing_id()), "scores")
    least = int(vocabulary.counts.min()) if len(vocabulary.counts) else 0
    rare = scored.select("row", F.explode("rare").alias("word")).join(counts.where(F.col("n") <= least), "word", "left")
    rare = rare.groupBy("row").agg(F.count("n").alias("more"), F.sum(F.log10(F.coalesce("n", F.lit(0)) + F.lit(0.1))).alias("added"))
    added = F.coalesce("added", F.lit(0.0))
    return scored.join(rare, "row", "left").select(
        "doc_id",
        held.alias("held_out"),
        "n_tokens",
        (F.col("n_known") + F.coalesce("more", F.lit(0))).alias("n_known"),
        F.lit(total).cast("long").alias("train_tokens"),
        (F.col("count_score") + added - F.col("n_tokens") * float(np.log10(total + 0.1 * (distinct + 1)))).alias("base_score"),
        (F.col("model_score") + added).alias("score"),
    )


def document_language_scores(spark: SparkSession, base_dir: str) -> DataFrame:
    """Language-model scores of every row of `documents`; a tenth of the rows is held out of training."""
    return language_scores(documents(spark, base_dir), "crc32(cast(doc_id as string)) % 10 = 0")
