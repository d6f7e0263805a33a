"""Helpers shared by the corpus operators: reading documents, storing
intermediate tables in the shared folder, hashing words, and labelling
connected groups."""

from __future__ import annotations

import atexit
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quadro.session import scratch_path
from quadro.sources.tables import read_table

_stored: list[str] = []


def documents(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "documents")


def stored(df: DataFrame, name: str) -> DataFrame:
    """`df` written once as Parquet under the shared checkpoint folder and
    read back: the lineage ends there, any executor can read it again, and
    Spark knows its true size when it plans joins. The folder is removed when
    the process that made it exits."""
    path = scratch_path(df.sparkSession, name)
    df.write.parquet(path)
    if not _stored:
        atexit.register(remove_stored, df.sparkSession)
    _stored.append(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def remove_stored(spark: SparkSession) -> None:
    """Delete the intermediate tables that this process wrote."""
    jsc = spark.sparkContext._jsc
    while _stored and jsc is not None:
        path = spark._jvm.org.apache.hadoop.fs.Path(_stored.pop())
        path.getFileSystem(jsc.hadoopConfiguration()).delete(path, True)


# 64-bit mixing constants (SplitMix64).
GOLDEN = np.uint64(0x9E3779B97F4A7C15)
_MIX1 = np.uint64(0xBF58476D1CE4E5B9)
_MIX2 = np.uint64(0x94D049BB133111EB)


def mix(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit integers so that every output bit depends on all input bits."""
    x = (x ^ (x >> np.uint64(30))) * _MIX1
    x = (x ^ (x >> np.uint64(27))) * _MIX2
    return x ^ (x >> np.uint64(31))


class WordHashes(dict):
    """64-bit hashes of words, remembered up to a bounded number of words."""

    def __init__(self, limit: int = 500_000):
        super().__init__()
        self.limit = limit

    def __missing__(self, word: bytes) -> int:
        if len(self) >= self.limit:
            self.clear()
        value = self[word] = xxhash.xxh3_64_intdigest(word)
        return value

    def of(self, words: list[bytes]) -> np.ndarray:
        return np.fromiter(map(self.__getitem__, words), np.uint64, len(words))


def shingles(words: np.ndarray, size: int) -> np.ndarray:
    """Hashes of every run of `size` words; a shorter text is one run."""
    if not len(words):
        return words
    size = min(size, len(words))
    n = len(words) - size + 1
    total = np.zeros(n, np.uint64)
    for i in range(size):
        total = mix(total + GOLDEN) + words[i : i + n]
    return mix(total)


def text_bytes(column: pa.Array) -> Iterator[bytes]:
    """The texts of an Arrow column as UTF-8 bytes, null as empty."""
    for value in column.cast(pa.large_binary()):
        yield value.as_py() or b""


def connected(links: DataFrame) -> DataFrame:
    """Connected groups of the undirected links (a, b): (node, label), the
    label being the smallest node of the group. Nodes without links are absent.

    Every round each node takes the smallest label among its neighbours and
    then its label's own label, so a chain settles in logarithmic rounds; the
    loop ends when nothing moves. Only that count reaches the driver."""
    both = stored(
        links.select("a", "b").union(links.select("b", "a")).distinct(), "links"
    )
    label = both.groupBy(F.col("a").alias("node")).agg(F.min("b").alias("near"))
    label = stored(label.select("node", F.least("node", "near").alias("label")), "labels")
    while True:
        offers = both.join(label.withColumnRenamed("node", "b"), "b").groupBy(F.col("a").alias("node"))
        taken = label.join(offers.agg(F.min("label").alias("offer")), "node").select(
            "node", "label", F.least("label", "offer").alias("new")
        )
        jump = taken.select(F.col("node").alias("new"), F.col("new").alias("next"))
        step = stored(taken.join(jump, "new").select("node", "label", F.least("new", "next").alias("new")), "labels")
        moved = step.filter("new < label").limit(1).count()
        label = step.select("node", F.col("new").alias("label"))
        if not moved:
            return label
