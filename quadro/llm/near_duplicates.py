"""Near-duplicate documents: weighted minwise signatures from hashed darts,
banded joins, and an exact similarity check of what the bands bring together."""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quadro.llm.common import GOLDEN, WordHashes, connected, documents, mix, shingles, stored, text_bytes

SHINGLE_WORDS = 5
SIMILARITY = 0.8
# A pair at similarity 0.8 shares no band with probability (1 - 0.8^6)^28 = 0.0002.
BANDS, BAND_WIDTH = 28, 6
FIRST_SLAB = 0.125
CELLS_AT_ONCE = 50_000


@lru_cache
def _dart_counts(mean: float) -> np.ndarray:
    """Cumulative Poisson probabilities of 0, 1, 2, ... darts in an area."""
    most = int(mean + 12 * math.sqrt(mean) + 12)
    return np.cumsum([math.exp(i * math.log(mean) - mean - math.lgamma(i + 1)) for i in range(most)])


def throw_darts(cells: np.ndarray, owner: np.ndarray, n: int, k: int) -> np.ndarray:
    """Weighted minwise signatures, n rows of k ranks.

    An element of weight w owns w unit cells. Darts rain on every cell over
    an endless time axis, one per unit of time on average, at moments and with
    coordinates (0..k-1) that depend only on the cell's hash. A signature
    holds the earliest dart of each coordinate, so two documents agree in a
    coordinate with a probability equal to their weighted Jaccard similarity.
    Time is read in slabs of doubling length, and a document stops once all
    its coordinates are hit: about k log k darts whatever its length."""
    ranks = np.full(n * k, np.inf)
    start, end, slab = 0.0, FIRST_SLAB, 0
    while len(cells):
        slab += 1
        seed = mix(cells ^ mix(np.full(1, slab, np.uint64)))
        uniform = (seed >> np.uint64(11)) * 2.0**-53
        darts = np.searchsorted(_dart_counts(end - start), uniform, side="right")
        cell = np.repeat(np.arange(len(cells)), darts)
        nth = np.arange(len(cell)) - np.repeat(np.cumsum(darts) - darts, darts)
        dart = mix(seed[cell] + GOLDEN * (nth.astype(np.uint64) + np.uint64(1)))
        moment = start + (end - start) * ((mix(dart) >> np.uint64(11)) * 2.0**-53)
        np.minimum.at(ranks, owner[cell] * k + (dart % np.uint64(k)).astype(np.int64), moment)
        open_ = np.isinf(ranks.reshape(n, k)).any(axis=1)[owner]
        cells, owner = cells[open_], owner[open_]
        start, end = end, 2 * end
    return ranks.reshape(n, k)


def unit_cells(hashes: np.ndarray) -> np.ndarray:
    """One hash per unit of weight: the i-th occurrence of a shingle is its i-th cell."""
    hashes = np.sort(hashes)
    first = np.searchsorted(hashes, hashes)
    return mix(hashes + GOLDEN * (np.arange(len(hashes)) - first).astype(np.uint64))


def _sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """doc_id, the hash of the text, its number of runs, and the band keys
    (null without words)."""
    known = WordHashes()
    k = BANDS * BAND_WIDTH

    def flush(ids, prints, cells):
        owner = np.repeat(np.arange(len(cells)), [len(c) for c in cells])
        ranks = throw_darts(np.concatenate(cells), owner, len(cells), k).view(np.uint64)
        keys = np.zeros((len(cells), BANDS), np.uint64) + np.arange(BANDS, dtype=np.uint64)
        for i in range(BAND_WIDTH):
            keys = mix(keys * GOLDEN + ranks[:, i::BAND_WIDTH])
        # Texts without words have no neighbours.
        bands = pa.array([b if len(c) else None for b, c in zip(keys.view(np.int64), cells, strict=True)], pa.list_(pa.int64()))
        runs = pa.array([len(c) for c in cells], pa.int64())
        return pa.RecordBatch.from_arrays([pa.array(ids, pa.int64()), pa.array(prints, pa.string()), runs, bands], ["doc_id", "print", "runs", "bands"])

    for batch in batches:
        ids, prints, cells, size = [], [], [], 0
        for doc_id, text_hash, text in zip(batch["doc_id"].to_pylist(), batch["print"].to_pylist(), text_bytes(batch["text"]), strict=True):
            ids.append(doc_id)
            prints.append(text_hash)
            cells.append(unit_cells(shingles(known.of(text.lower().split()), SHINGLE_WORDS)))
            size += len(cells[-1])
            if size > CELLS_AT_ONCE:
                yield flush(ids, prints, cells)
                ids, prints, cells, size = [], [], [], 0
        if ids:
            yield flush(ids, prints, cells)


def weighted_distance(a: np.ndarray, b: np.ndarray) -> float:
    """1 - weighted Jaccard similarity of two sorted arrays of unit cells."""
    shared = len(np.intersect1d(a, b, assume_unique=True))
    return 1.0 - shared / (len(a) + len(b) - shared)


def _measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    known, last, pivot = WordHashes(), None, None
    cells = lambda text: unit_cells(shingles(known.of(text.lower().split()), SHINGLE_WORDS))
    for batch in batches:
        found = []
        for b, text, pivot_text in zip(batch["b"].to_pylist(), text_bytes(batch["text"]), text_bytes(batch["pivot_text"]), strict=True):
            if b != last:  # rows of one pivot usually follow one another
                last, pivot = b, cells(pivot_text)
            found.append(weighted_distance(cells(text), pivot))
        yield pa.RecordBatch.from_arrays([batch["a"], batch["b"], pa.array(found, pa.float64())], ["a", "b", "distance"])


def _runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    known = WordHashes()
    for batch in batches:
        for doc, text in zip(batch["doc"].to_pylist(), text_bytes(batch["text"]), strict=True):
            cells = unit_cells(shingles(known.of(text.lower().split()), SHINGLE_WORDS))
            yield pa.RecordBatch.from_arrays([pa.array(np.full(len(cells), doc)), pa.array(cells.view(np.int64))], ["doc", "run"])


def own_runs(texts: DataFrame) -> DataFrame:
    """How many runs of each text (doc, text) no other one of them has: (doc,
    own), without the texts that share all of theirs."""
    runs = texts.mapInArrow(_runs, "doc long, run long").groupBy("run").agg(F.count("*").alias("n"), F.min("doc").alias("doc"))
    return runs.where("n = 1").groupBy("doc").agg(F.count("*").alias("own"))


def several_groups(active: DataFrame) -> DataFrame:
    """The rows of bands whose members don't all belong to one group yet, with
    the length of the band's shortest text."""
    bands = active.groupBy("band").agg(F.min("label").alias("low"), F.max("label").alias("high"), F.min("runs").alias("shortest"))
    return active.join(bands.where("low < high").select("band", "shortest"), "band")


def similar_links(bands: DataFrame, docs: DataFrame, similarity: float = SIMILARITY) -> DataFrame:
    """Enough links (a, b) between different documents to connect all that a
    chain of pairs in a common band and of at least `similarity` connects.

    Comparing all members of a band grows with the square of its size.
    Instead, each round compares a band's members with a few pivots only, one
    at first and eight times as many each round, until every member has been a
    pivot or the band has nothing left to connect. Members of one group are
    not compared any more. Nor are members whose distances to the band's first
    pivot differ by more than a link spans: the distance is a metric.

    After the first round, texts are also judged by the runs they share with
    any other text still compared. No pair can have more in common than the
    poorer of the two shares, so most texts that have no partner leave without
    being compared, and those with the fewest runs of their own become pivots."""
    least, reach = similarity - 1e-9, 1 - similarity + 1e-9
    sizes = bands.groupBy("band").agg(F.count("*").alias("n")).where("n > 1")
    active = stored(bands.join(sizes, "band").select("band", "doc", "runs"), "bands")
    texts = docs.select(F.col("doc_id").alias("doc"), "text").join(active.select("doc").distinct(), "doc", "left_semi")
    texts = stored(texts.dropDuplicates(["doc"]), "texts")
    active = active.withColumns({"label": F.col("doc"), "near": F.lit(0.0), "own": F.lit(0)})
    links, pivots = bands.sparkSession.createDataFrame([], "a long, b long"), 1
    while active.limit(1).count():
        # The same documents lead in every band, so that pairs repeat and are measured once.
        part = F.pmod(F.xxhash64("doc"), F.lit(pivots)).alias("part")
        lead = active.groupBy("band", part).agg(F.min(F.struct("own", "doc", "label", "near", "runs")).alias("lead")).select("band", "lead")
        worthwhile = F.col("label") != F.col("lead.label")
        if pivots > 1:
            common = F.least(F.col("runs") - F.col("own"), F.col("lead.runs") - F.col("lead.own"))
            worthwhile &= F.abs(F.col("near") - F.col("lead.near")) <= reach
            worthwhile &= common >= least * (F.col("runs") + F.col("lead.runs") - common)
        pairs = active.join(lead, "band").where(worthwhile)
        pairs = stored(pairs.select("band", "runs", F.col("doc").alias("a"), F.col("lead.doc").alias("b")), "pairs")
        once = pairs.select(F.least("a", "b").alias("b"), F.greatest("a", "b").alias("a")).distinct()
        named = once.join(texts.withColumnRenamed("doc", "a"), "a")
        named = named.join(texts.select(F.col("doc").alias("b"), F.col("text").alias("pivot_text")), "b")
        measured = stored(named.select("a", "b", "text", "pivot_text").mapInArrow(_measure, "a long, b long, distance double"), "distances")
        links = stored(links.union(measured.where(F.col("distance") <= reach).select("a", "b")), "links")
        if pivots == 1:
            active = pairs.join(measured, ["a", "b"]).select("band", F.col("a").alias("doc"), "runs", F.col("distance").alias("near"))
        else:
            active = active.join(lead.select("band", F.col("lead.doc").alias("doc")), ["band", "doc"], "left_anti")
        groups = connected(links).withColumnRenamed("node", "doc")
        active = active.select("band", "doc", "runs", "near").join(groups, "doc", "left").withColumn("label", F.coalesce("label", "doc"))
        active = stored(several_groups(active), "bands")
        own = stored(own_runs(texts.join(active.select("doc").distinct(), "doc", "left_semi")), "own")
        active = active.join(own, "doc", "left").fillna(0, "own")
        # Any partner is at least as long as the band's shortest text, and as what it shares.
        active = active.where(F.col("runs") - F.col("own") >= least * F.greatest(F.col("runs"), F.col("own") + F.col("shortest")))
        active = stored(several_groups(active.drop("shortest")), "bands")
        pivots *= 8
    return links


def near_duplicate_classes(docs: DataFrame) -> DataFrame:
    """The near-duplicate class of every document: doc_id, class_id (the
    smallest doc_id of the class) and n_links (links to different texts that
    were kept to connect the class; 0 for a text on its own and its copies).

    Two texts are near duplicates if the weighted Jaccard similarity of their
    five-word runs, lower-cased in A-Z and counted as often as they occur, is
    at least 0.8; classes are what such pairs connect. Equal texts
    are copies and enter the search once. A text shorter than five words is
    one run. Null, empty and blank texts are each a class of their own, rows
    without a doc_id are left out, and a repeated doc_id is one document with
    the greatest of its texts. Further columns are ignored."""
    docs = docs.where("doc_id is not null").select(
        F.col("doc_id").cast("long").alias("doc_id"), F.md5(F.coalesce("text", F.lit(""))).alias("print"), "text"
    )
    sketches = stored(docs.mapInArrow(_sketch, "doc_id long, print string, runs long, bands array<long>"), "sketches")
    several = sketches.groupBy("doc_id").agg(F.min("print").alias("low"), F.max("print").alias("high")).where("low < high")
    passed_over = stored(sketches.join(several, "doc_id").where("print < high").select("doc_id", "print").distinct(), "passed")
    docs = docs.join(passed_over, ["doc_id", "print"], "left_anti")
    sketches = sketches.join(passed_over, ["doc_id", "print"], "left_anti")

    firsts = sketches.where("bands is not null").groupBy("print").agg(F.min("doc_id").alias("first"))
    copies = sketches.select("doc_id", "print").distinct().join(firsts, "print", "left")
    copies = stored(copies.select("doc_id", F.coalesce("first", "doc_id").alias("doc")), "copies")
    leaders = copies.where("doc_id = doc").select("doc_id")
    bands = sketches.join(leaders, "doc_id").select(F.explode("bands").alias("band"), F.col("doc_id").alias("doc"), "runs").distinct()
    links = similar_links(bands, docs)
    links = stored(links, "links")
    groups = connected(links)
    degree = links.select("a").union(links.select("b")).groupBy(F.col("a").alias("doc")).agg(F.count("*").alias("n_links"))
    return (
        copies.join(groups.withColumnRenamed("node", "doc"), "doc", "left")
        .join(degree, "doc", "left")
        .select("doc_id", F.coalesce("label", "doc").alias("class_id"), F.coalesce("n_links", F.lit(0)).alias("n_links"))
    )


def near_duplicates(spark: SparkSession, base_dir: str) -> DataFrame:
    """The near-duplicate class of every row of `documents`."""
    return near_duplicate_classes(documents(spark, base_dir))


def keep_first_of_each_class(docs: DataFrame) -> DataFrame:
    """`docs` with one document, the one of smallest doc_id, of each
    near-duplicate class. Rows without a doc_id stay."""
    classes = near_duplicate_classes(docs).where("class_id <> doc_id").select("doc_id")
    return docs.join(classes, "doc_id", "left_anti")
