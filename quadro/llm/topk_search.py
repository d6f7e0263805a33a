"""Exact top-k inner-product search by reading sorted lists without random access."""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quadro.llm.common import stored
from quadro.sources.tables import read_table

RESULT = "query_id long, vec_id long, score long"


def read_lists(items: np.ndarray, ids: np.ndarray, queries: np.ndarray, query_ids: np.ndarray, k: int):
    """The k best items of each query within one block, as (query row, item
    row, score); an item with the query's own id never counts.

    Each component is a list of the items sorted by value. A query reads a
    list from its high end where its own component is positive and from the
    low end where it is negative, all lists equally deep. What is still unread
    in a list lies between the value read last and the list's far end; that
    bounds every item's score from above and below. A query stops as soon as
    few items can still reach its k-th best lower bound, and only their final
    scores are summed. Bounds of many queries and items are evaluated
    together as matrix products."""
    n, width = items.shape
    x = items.astype(np.float64)
    lists = np.sort(x, axis=0)
    up, down = np.maximum(queries, 0).astype(np.float64), np.minimum(queries, 0).astype(np.float64)
    weights = np.hstack([up, down])
    # Room for rounding in the bounds, which are floating-point sums.
    slack = 1e-9 * (np.abs(weights).sum(axis=1) * (np.abs(x).max() if x.size else 0) + 1)
    best = min(k + 1, n)  # one more, as the query itself may be among the items
    few = max(4 * best, n // 64)
    left = np.arange(len(queries))
    depth = max(best, n // 16)
    while len(left):
        depth = min(depth, n)
        high, low = lists[n - depth], lists[depth - 1]
        most = np.hstack([np.maximum(x, high), np.minimum(x, low)])
        least = np.hstack([np.where(x >= high, x, lists[0]), np.where(x <= low, x, lists[-1])])
        going = []
        for part in np.array_split(left, math.ceil(len(left) / 256)):
            floor = np.partition(weights[part] @ least.T, n - best, axis=1)[:, n - best]
            open_ = weights[part] @ most.T >= (floor - slack[part])[:, None]
            for q, rows in zip(part, open_, strict=True):
                if depth < n and np.count_nonzero(rows) > few:
                    going.append(q)
                    continue
                rows = np.flatnonzero(rows)
                rows = rows[ids[rows] != query_ids[q]]
                scores = items[rows] @ queries[q]
                first = np.lexsort((ids[rows], -scores))[:k]
                yield from ((q, r, s) for r, s in zip(rows[first], scores[first], strict=True))
        left = np.array(going, dtype=np.int64)
        depth *= 2


def _search_block(k: int):
    def search(table: pa.Table) -> pa.Table:
        ids = table["vec_id"].to_numpy()
        is_query = table["is_query"].to_numpy()
        parts = table["parts"].combine_chunks().flatten().to_numpy(zero_copy_only=False)
        parts = parts.reshape(len(ids), -1)
        found = []
        if is_query.any() and not is_query.all():
            found = list(read_lists(parts[~is_query], ids[~is_query], parts[is_query], ids[is_query], k))
        q, r, s = (np.array(c, dtype=np.int64) for c in (zip(*found, strict=True) if found else ([], [], [])))
        return pa.table({"query_id": ids[is_query][q], "vec_id": ids[~is_query][r], "score": s})

    return search


def top_k_search(
    vectors: DataFrame,
    is_query: str,
    k: int = 5,
    scale: int = 256,
    items_per_block: int = 16_384,
    queries_per_block: int = 1_024,
) -> DataFrame:
    """The k highest integer inner products of each query vector with all
    other vectors: query_id, rank (from 1), vec_id, score.

    `vectors` has vec_id and embedding; the SQL condition `is_query` picks the
    queries. Components become floor(scale * x). Items and queries are dealt
    by hash into blocks of bounded size, every pair of blocks is searched in a
    task of its own, and the blocks' best rows are merged.

    Null vectors, vectors holding null, NaN or infinity, and rows without an
    id take no part. Of rows repeating an id the one with the greatest vector
    counts. Only vectors of equal length are compared. Ties go to the smaller
    vec_id. Scores are exact as long as they fit a long. Further columns of
    `vectors` are ignored; an empty table gives no rows."""
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    rows = (
        vectors.where(F.col("vec_id").isNotNull() & F.col("embedding").isNotNull() & finite)
        .select(
            F.col("vec_id").cast("long").alias("vec_id"),
            F.transform("embedding", lambda x: F.floor(F.lit(scale) * x.cast("double"))).alias("parts"),
        )
        .groupBy("vec_id")
        .agg(F.max("parts").alias("parts"))
        .select("vec_id", "parts", F.size("parts").alias("width"), F.expr(is_query).alias("is_query"))
    )
    rows = stored(rows, "vectors")
    n, n_queries = rows.agg(F.count("*"), F.coalesce(F.sum(F.col("is_query").cast("long")), F.lit(0))).first()
    across = max(1, math.ceil(n / items_per_block))
    down = max(1, math.ceil(n_queries / queries_per_block))
    deal = lambda blocks, seed: F.pmod(F.xxhash64("vec_id", F.lit(seed)), F.lit(blocks)).cast("int")
    every = lambda blocks: F.explode(F.sequence(F.lit(0), F.lit(blocks - 1)))
    items = rows.select("width", deal(across, 1).alias("column"), every(down).alias("row"), F.lit(False).alias("is_query"), "vec_id", "parts")
    asked = rows.where("is_query").select("width", every(across).alias("column"), deal(down, 2).alias("row"), "is_query", "vec_id", "parts")
    found = items.unionByName(asked).groupBy("width", "column", "row").applyInArrow(_search_block(k), RESULT)
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def nearest_embeddings(spark: SparkSession, base_dir: str) -> DataFrame:
    """The five nearest vectors of every fiftieth row of `embeddings`."""
    return top_k_search(read_table(spark, base_dir, "embeddings"), "vec_id % 50 = 0")
