"""Column profiling: nulls, blanks, distinct values, frequencies and top-k.

Wide profiles are computed from one *frequency table*: every column is cast to
comparable text, the table is unpivoted to (column_name, value) and counted by
(column_name, value). The count is partially aggregated before the shuffle, so
low-cardinality columns collapse on the map side and high-cardinality ones
spread over all reducers by hash of the value. No column is ever gathered into
one task: top-k uses a window limit that Spark applies on both sides of the
exchange, keeping at most k values per column per partition.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from quadro.functions.text import as_text, is_blank

COLUMN = "column_name"
VALUE = "value"


def _q(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"


def column_list(df: DataFrame, cols: list[str] | None = None) -> DataFrame:
    """(position, column_name) of the profiled columns, in table order."""
    names = cols or df.columns
    spark = df.sparkSession
    return spark.createDataFrame(
        [(i + 1, n) for i, n in enumerate(names)], "position INT, column_name STRING"
    )


def text_columns(df: DataFrame, cols: list[str] | None = None) -> DataFrame:
    """Every profiled column as comparable text, keeping original names."""
    names = cols or df.columns
    types = dict(df.dtypes)
    return df.select(*[as_text(F.col(_q(n)), types[n]).alias(n) for n in names])


def long_values(df: DataFrame, cols: list[str] | None = None) -> DataFrame:
    """Unpivoted (column_name, value) pairs, nulls included."""
    names = cols or df.columns
    text = text_columns(df, names)
    return text.unpivot([], names, COLUMN, VALUE)


def frequency_table(df: DataFrame, cols: list[str] | None = None) -> DataFrame:
    """(column_name, value, n) including one null-value group per column that
    has nulls. Partial aggregation runs before the shuffle."""
    return long_values(df, cols).groupBy(COLUMN, VALUE).agg(F.count(F.lit(1)).alias("n"))


def value_counts(df: DataFrame, cols: list[str] | None = None) -> DataFrame:
    """Frequency of each non-null value of each column."""
    return frequency_table(df, cols).filter(F.col(VALUE).isNotNull())


def null_counts(df: DataFrame, cols: list[str] | None = None) -> DataFrame:
    """(column_name, nulls) in one aggregate pass; an empty table gives 0."""
    names = cols or df.columns
    one = df.agg(*[F.count_if(F.col(_q(n)).isNull()).alias(n) for n in names])
    return one.unpivot([], names, COLUMN, "nulls").select(COLUMN, F.col("nulls").cast("bigint"))


def completeness(df: DataFrame, cols: list[str] | None = None) -> DataFrame:
    """(column_name, nulls, blanks, missing_pct): blank is text that is empty
    once surrounding white space is removed (0 for non-text columns)."""
    names = cols or df.columns
    types = dict(df.dtypes)
    aggs = [F.count(F.lit(1)).alias("_rows")]
    for i, n in enumerate(names):
        c = F.col(_q(n))
        aggs.append(F.count_if(c.isNull()).alias(f"_n{i}"))
        blank = F.count_if(is_blank(c)) if types[n] == "string" else F.lit(0)
        aggs.append(blank.cast("bigint").alias(f"_b{i}"))
    one = df.agg(*aggs)
    structs = [
        F.struct(
            F.lit(n).alias(COLUMN),
            F.col(f"_n{i}").cast("bigint").alias("nulls"),
            F.col(f"_b{i}").cast("bigint").alias("blanks"),
        )
        for i, n in enumerate(names)
    ]
    out = one.select(F.col("_rows"), F.explode(F.array(*structs)).alias("s")).select("_rows", "s.*")
    pct = F.when(F.col("_rows") > 0, 100.0 * (F.col("nulls") + F.col("blanks")) / F.col("_rows"))
    return out.select(COLUMN, "nulls", "blanks", pct.alias("missing_pct"))


def distinct_counts(df: DataFrame, cols: list[str] | None = None, freq: DataFrame | None = None) -> DataFrame:
    """(column_name, n_distinct): exact distinct non-null values per column,
    counted from the frequency table; every column keeps its row."""
    freq = freq if freq is not None else frequency_table(df, cols)
    per = freq.groupBy(COLUMN).agg(F.count_if(F.col(VALUE).isNotNull()).alias("n_distinct"))
    names = column_list(df, cols)
    return (
        names.join(per, COLUMN, "left")
        .select(COLUMN, F.coalesce(F.col("n_distinct"), F.lit(0)).cast("bigint").alias("n_distinct"))
    )


def top_k_values(df: DataFrame, k: int = 5, cols: list[str] | None = None, freq: DataFrame | None = None) -> DataFrame:
    """(column_name, rank, value, n): the k most frequent non-null values of
    each column, by count descending then value text ascending (byte order).

    Null groups are ranked last rather than filtered before the window, so the
    frequency exchange can be shared with the other profile measures."""
    freq = freq if freq is not None else frequency_table(df, cols)
    w = Window.partitionBy(COLUMN).orderBy(
        F.col(VALUE).isNull().asc(), F.col("n").desc(), F.col(VALUE).asc()
    )
    ranked = freq.withColumn("rank", F.row_number().over(w)).filter(F.col("rank") <= k)
    return ranked.filter(F.col(VALUE).isNotNull()).select(
        COLUMN, F.col("rank").cast("int"), VALUE, F.col("n").cast("bigint")
    )


def top_as_json(top: str):
    """An array of (rank, value, n), sorted, as a JSON object of counts by value."""
    return F.to_json(F.map_from_entries(F.transform(F.col(top), lambda s: F.struct(s[VALUE], s["n"]))))


def profile_table(df: DataFrame, k: int = 5, cols: list[str] | None = None) -> DataFrame:
    """The audit data dictionary: (Coluna, Nulos, Unicos, Exemplos), one row
    per column in table order. Exemplos is a JSON object of the top-k values
    and their counts in rank order, e.g. {"III":2,"-1":1}; {} when a column
    has no values. Nulls, distinct counts and top values come from one
    frequency table."""
    freq = frequency_table(df, cols)
    stats = freq.groupBy(COLUMN).agg(
        F.sum(F.when(F.col(VALUE).isNull(), F.col("n")).otherwise(0)).alias("Nulos"),
        F.count_if(F.col(VALUE).isNotNull()).alias("Unicos"),
    )
    top = (
        top_k_values(df, k, cols, freq)
        .groupBy(COLUMN)
        .agg(F.sort_array(F.collect_list(F.struct("rank", VALUE, "n"))).alias("top"))
    )
    exemplos = top_as_json("top")
    names = column_list(df, cols)
    return (
        names.join(stats, COLUMN, "left")
        .join(top, COLUMN, "left")
        .select(
            "position",
            F.col(COLUMN).alias("Coluna"),
            F.coalesce("Nulos", F.lit(0)).cast("bigint").alias("Nulos"),
            F.coalesce("Unicos", F.lit(0)).cast("bigint").alias("Unicos"),
            F.coalesce(exemplos, F.lit("{}")).alias("Exemplos"),
        )
    )


def approx_distinct_counts(
    df: DataFrame, cols: list[str] | None = None, lg_k: int = 14, buckets: int = 256
) -> DataFrame:
    """(column_name, approx_distinct) from one pass of HyperLogLog sketches
    (2^lg_k registers each, about 0.8% standard error at lg_k=14). Small
    cardinalities are held as exact coupon lists inside the sketch. Values
    are prefixed with one character before hashing because the sketch skips
    empty strings, which are values here.

    The sketches merge as a two-level tree: first per bucket of input
    partitions (spread over the shuffle), then a union of at most `buckets`
    sketches per column, so no single task merges one sketch per input
    partition."""
    names = cols or df.columns
    text = text_columns(df, names).withColumn("_b", F.pmod(F.spark_partition_id(), F.lit(buckets)))
    level1 = text.groupBy("_b").agg(
        *[F.hll_sketch_agg(F.concat(F.lit("v"), F.col(_q(n))), lg_k).alias(n) for n in names]
    )
    one = level1.agg(*[F.hll_sketch_estimate(F.hll_union_agg(F.col(_q(n)))).alias(n) for n in names])
    return one.unpivot([], names, COLUMN, "approx_distinct").select(
        COLUMN, F.coalesce(F.col("approx_distinct"), F.lit(0)).cast("bigint").alias("approx_distinct")
    )


def frequent_values(df: DataFrame, support: float = 0.01, cols: list[str] | None = None, buckets: int = 256) -> DataFrame:
    """(column_name, value, n_est) for values held by at least `support` of
    the rows, in bounded memory.

    A first pass keeps a frequent-items sketch per column and bucket of input
    partitions, and the sketches merge to one per column. They track so many
    items that a count is off by less than a thirtieth of the support, so the
    candidates, at most twice as many as values can reach the support, hold every
    value wanted. A second pass counts those candidates exactly."""
    tracked = math.ceil(100 / support)
    rows = df.agg(F.count(F.lit(1))).scalar()
    long = long_values(df, cols or df.columns).filter(F.col(VALUE).isNotNull())
    sketches = long.groupBy(COLUMN, F.pmod(F.spark_partition_id(), F.lit(buckets)).alias("_b")).agg(
        F.expr(f"approx_top_k_accumulate({VALUE}, {tracked})").alias("sketch")
    )
    merged = sketches.groupBy(COLUMN).agg(F.expr(f"approx_top_k_combine(sketch, {tracked})").alias("sketch"))
    found = F.explode(F.expr(f"approx_top_k_estimate(sketch, {math.ceil(2 / support)})")).alias("x")
    candidates = merged.select(COLUMN, found).select(COLUMN, F.col("x.item").alias(VALUE))
    counted = long.join(F.broadcast(candidates), [COLUMN, VALUE], "left_semi").groupBy(COLUMN, VALUE).agg(F.count(F.lit(1)).alias("n_est"))
    return counted.filter(F.col("n_est") >= F.lit(support) * rows).select(COLUMN, VALUE, F.col("n_est").cast("bigint"))
