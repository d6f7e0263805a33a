"""Packing tokenized documents into fixed windows that follow a source mixture."""

from __future__ import annotations

import math
import os
import zlib
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quadro.llm.common import documents, stored, text_bytes

WINDOW = 4096
DOCUMENTS_PER_BUCKET = 20_000


class WordIds(dict):
    """Token ids of white-space separated words as bytes, remembered up to a
    bounded number of words. White space never joins tokens, so a text's ids
    are those of its words in turn."""

    def __init__(self, tokenizer_json: str, dtype: np.dtype, limit: int = 1_500_000):
        from tokenizers import Tokenizer

        super().__init__()
        self.tokenizer = Tokenizer.from_str(tokenizer_json)
        self.dtype, self.limit = dtype, limit

    def __missing__(self, word: bytes) -> bytes:
        # A closing comma or full stop after a letter is a token of its own.
        if word[-1:] in (b",", b".") and word[-2:-1].isalpha():
            ids = self[word[:-1]] + self[word[-1:]]
        else:
            found = self.tokenizer.encode(word.decode("utf-8", "replace"), add_special_tokens=False).ids
            ids = np.array(found, self.dtype).tobytes()
        self[word] = ids
        return ids

    def of(self, text: bytes) -> bytes:
        if len(self) > self.limit:
            self.clear()
        # Markers such as <|endoftext|> are told apart by case; all else is lower-cased anyway.
        return b"".join(map(self.__getitem__, (text if b"<|" in text else text.lower()).split()))


def _tokenize(tokenizer_json: str, end_id: int, dtype: np.dtype) -> Callable:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        words, end = WordIds(tokenizer_json, dtype), np.array([end_id], dtype).tobytes()
        for batch in batches:
            ids = [words.of(text) + end for text in text_bytes(batch["text"])]
            sizes = pa.array([len(x) // dtype.itemsize for x in ids], pa.int64())
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"], batch["source"], sizes, pa.array(ids, pa.binary())], ["doc_id", "source", "doc_tokens", "ids"]
            )

    return run


def _start_of(groups: DataFrame, keys: list[str], order: str, block: str, tokens: str = "tokens") -> DataFrame:
    """`groups` with `start`, the tokens of all groups before each one in
    `order`, within `keys`. Sums run within blocks of groups and over the
    blocks' totals, so no task orders all groups."""
    zero = lambda c: F.coalesce(c, F.lit(0))
    before = lambda by, *within: Window.partitionBy(*within).orderBy(by).rowsBetween(Window.unboundedPreceding, -1)
    blocks = groups.groupBy(*keys, block).agg(F.sum(tokens).alias("in_block"))
    blocks = blocks.withColumn("before_block", zero(F.sum("in_block").over(before(block, *keys, F.lit(0))))).drop("in_block")
    same = [F.col(k).eqNullSafe(F.col(f"_{k}")) for k in [*keys, block]]
    joined = groups.join(blocks.toDF(*[f"_{k}" for k in [*keys, block]], "before_block"), same)
    return joined.select(*groups.columns, (F.col("before_block") + zero(F.sum(tokens).over(before(order, *keys, block)))).alias("start"))


def window_order(sizes: DataFrame, window: int = WINDOW, mixture: dict[str, float] | None = None) -> DataFrame:
    """The position of every document on one endless token axis, cut into
    windows of `window` tokens: the columns of `sizes` (doc, source,
    doc_tokens) and `position`.

    Deficit round-robin: in each round every source earns its share of a
    window, added to what it has left, and sends its next documents as far as
    that covers them. So the round in which a document leaves follows from the
    running total of its source alone: that total over the source's share of a
    window, rounded up. No queue is simulated, and a deficit carries on over
    all windows and partitions.

    `mixture` gives target shares by source; sources missing there, and all by
    default, get their share of all tokens. A source holds its share until it
    runs out; rounds are shorter from there on, and the others fill the windows."""
    n = sizes.count()
    buckets = math.ceil(n / DOCUMENTS_PER_BUCKET) or 1
    sizes = sizes.withColumn("bucket", F.pmod(F.xxhash64("doc"), F.lit(buckets))).withColumn("bucket_block", F.floor(F.col("bucket") / 1000))
    loads = stored(sizes.groupBy("source", "bucket", "bucket_block").agg(F.sum("doc_tokens").alias("tokens")), "loads")
    total = loads.agg(F.sum("tokens")).first()[0] or 1
    shares = loads.groupBy("source").agg((F.sum("tokens") / F.lit(total)).alias("share"))
    for source, share in (mixture or {}).items():
        shares = shares.withColumn("share", F.when(F.col("source") == source, F.lit(max(float(share), 1e-9))).otherwise(F.col("share")))
    starts = _start_of(loads, ["source"], "bucket", "bucket_block").select(F.col("source").alias("of"), F.col("bucket").alias("in"), "start")
    starts = starts.join(shares, F.col("of").eqNullSafe(F.col("source"))).drop("source")
    queue = Window.partitionBy("source", "bucket").orderBy(F.xxhash64("doc"), "doc").rowsBetween(Window.unboundedPreceding, 0)
    sent = (
        sizes.join(starts, F.col("source").eqNullSafe(F.col("of")) & (F.col("bucket") == F.col("in")))
        .withColumn("sent", F.col("start") + F.sum("doc_tokens").over(queue))
        .withColumn("round", F.ceil(F.col("sent") / (F.col("share") * window)))
        .select("doc", "source", "doc_tokens", "sent", "round", F.floor(F.col("round") / 10_000).alias("round_block"))
    )
    sent = stored(sent, "rounds")
    rounds = _start_of(sent.groupBy("round", "round_block").agg(F.sum("doc_tokens").alias("tokens")), [], "round", "round_block")
    in_round = Window.partitionBy("round").orderBy("source", "sent", "doc").rowsBetween(Window.unboundedPreceding, 0)
    return sent.join(rounds.select("round", "start"), "round").select(
        "doc", "source", "doc_tokens", (F.col("start") + F.sum("doc_tokens").over(in_round) - F.col("doc_tokens")).alias("position")
    )


def _cut(window: int, dtype: np.dtype) -> Callable:
    names = ["doc_id", "source", "start", "length", "ids_crc32", "doc_tokens", "sequence_id", "offset"]
    types = [pa.int64(), pa.string(), *[pa.int64()] * 6]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for doc_id, source, position, ids in zip(*(batch[c].to_pylist() for c in ("doc_id", "source", "position", "ids")), strict=True):
                ids = np.frombuffer(ids, dtype).astype("<u4")
                start = 0
                while start < len(ids):
                    sequence, offset = divmod(position + start, window)
                    piece = ids[start : start + window - offset]
                    rows.append((doc_id, source, start, len(piece), zlib.crc32(piece.tobytes()), len(ids), sequence, offset))
                    start += len(piece)
            columns = zip(*rows, strict=True) if rows else [[]] * len(names)
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types, strict=True)], names)

    return run


def pack_documents(docs: DataFrame, tokenizer_file: str, end_id: int = 2, window: int = WINDOW, mixture: dict[str, float] | None = None) -> DataFrame:
    """`docs` (doc_id, source, text) as pieces of sequences of `window` tokens:
    doc_id, source, start (the document's tokens before the piece), length,
    ids_crc32 (of the ids as little-endian 32-bit integers), doc_tokens,
    sequence_id, offset (place in the sequence).

    A document is the ids of its text and `end_id`. Documents follow one
    another without gaps and are cut where a sequence is full, so only the very
    last sequence is shorter. Each window follows the source mixture as far as
    whole documents allow (see `window_order`).

    Null and empty texts are the end id alone. A null source is a source of
    its own, a null doc_id is kept, and repeated rows are packed each time.
    Further columns are ignored; an empty table gives no rows.
    Markers in a text such as <|endoftext|> become their special ids."""
    with open(tokenizer_file, encoding="utf-8") as file:  # a vocabulary of fixed size, sent with the tasks
        tokenizer_json = file.read()
    from tokenizers import Tokenizer

    largest = max(end_id, Tokenizer.from_str(tokenizer_json).get_vocab_size() - 1)
    dtype = np.dtype("<u2" if largest < 2**16 else "<u4")
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "source", "text")
    tokens = docs.mapInArrow(_tokenize(tokenizer_json, end_id, dtype), "doc_id long, source string, doc_tokens long, ids binary")
    # Every row has a number of its own, which the stored table keeps.
    tokens = stored(tokens.withColumn("doc", F.monotonically_increasing_id()), "tokens")
    placed = window_order(tokens.select("doc", "source", "doc_tokens"), window, mixture).select("doc", "position")
    return (
        tokens.join(placed, "doc").select("doc_id", "source", "position", "ids")
        .mapInArrow(_cut(window, dtype), "doc_id long, source string, start long, length long, ids_crc32 long, doc_tokens long, sequence_id long, offset long")
    )


def packed_sequences(spark: SparkSession, base_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """All `documents` packed with the lower-casing word tokenizer of
    `tokenizer_dir` (default: the folder named by TOKENIZER_DIR)."""
    folder = tokenizer_dir or os.environ["TOKENIZER_DIR"]
    return pack_documents(documents(spark, base_dir), os.path.join(folder, "word_bpe_49k.json"))
