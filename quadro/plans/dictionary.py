"""Type discovery over whole tables and the data dictionary built on it."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quadro.functions.register import INTEGER_PATTERN, NUMBER_PATTERN
from quadro.plans.common import bronze

# What the register's main columns hold.
REGISTER_DESCRIPTIONS = [
    ("id_servidor_portal", "Código da pessoa no portal; repete-se entre vínculos e meses."),
    ("nome", "Nome da pessoa, como digitado no órgão."),
    ("cpf", "CPF em qualquer notação; pode vir mascarado ou ausente."),
    ("matricula", "Número do vínculo no órgão, com sete dígitos."),
    ("descricao_cargo", "Título do cargo ocupado."),
    ("padrao_cargo", "Padrão de vencimento, em algarismos romanos ou arábicos."),
    ("uorg_lotacao", "Unidade em que a pessoa trabalha."),
]


def column_types(df: DataFrame) -> DataFrame:
    """(position, column_name, data_type, sql_type) from one aggregate pass
    over every value. Stored BIGINT and TIMESTAMP columns keep their type; a
    text column is bigint when every non-null value is an integer that fits
    64 bits, else double when every value is a decimal number, else boolean
    when every value is true or false in any case, else string (also when it
    holds no value at all)."""
    types = dict(df.dtypes)
    aggs = []
    text_cols = [c for c in df.columns if types[c] == "string"]
    for i, c in enumerate(text_cols):
        v = F.col(f"`{c}`")
        aggs += [
            F.count(v).alias(f"f{i}"),
            F.count_if(v.rlike(INTEGER_PATTERN) & v.try_cast("bigint").isNotNull()).alias(f"i{i}"),
            F.count_if(v.rlike(NUMBER_PATTERN)).alias(f"d{i}"),
            F.count_if(F.lower(v).isin("true", "false")).alias(f"b{i}"),
        ]
    one = df.agg(*aggs) if aggs else df.sparkSession.range(1).select()
    entries = []
    for pos, c in enumerate(df.columns, start=1):
        if types[c] == "string":
            i = text_cols.index(c)
            f, n_i, n_d, n_b = (F.col(f"{p}{i}") for p in "fidb")
            t = (
                F.when(f == 0, F.lit("string"))
                .when(n_i == f, F.lit("bigint"))
                .when(n_d == f, F.lit("double"))
                .when(n_b == f, F.lit("boolean"))
                .otherwise(F.lit("string"))
            )
        elif types[c] in ("bigint", "int", "smallint", "tinyint"):
            t = F.lit("bigint")
        elif types[c].startswith("timestamp"):
            t = F.lit("timestamp")
        else:
            t = F.lit(types[c])
        entries.append(F.struct(F.lit(pos).alias("position"), F.lit(c).alias("column_name"), t.alias("data_type")))
    out = one.select(F.explode(F.array(*entries)).alias("e")).select("e.*")
    return out.withColumn(
        "sql_type", F.when(F.col("data_type") == "bigint", "BIGINT").otherwise("VARCHAR(255)")
    ).select(F.col("position").cast("int"), "column_name", "data_type", "sql_type")


def infer_column_types(spark: SparkSession, base_dir: str) -> DataFrame:
    """The narrowest type every value of each bronze column supports."""
    return column_types(bronze(spark, base_dir))


def data_dictionary_of(df: DataFrame, descriptions: DataFrame) -> DataFrame:
    """(column_name, sql_type, description): the SQL type found in the data
    (TIMESTAMP for timestamps) and the caller's description, null when
    absent. Descriptions naming no column are ignored; a name given twice is
    an error."""
    dup = descriptions.groupBy("column_name").count().filter(F.col("count") > 1).limit(1).collect()
    if dup:
        raise ValueError(f"description given twice for column {dup[0]['column_name']!r}")
    types = column_types(df)
    sql_type = F.when(F.col("data_type") == "timestamp", "TIMESTAMP").otherwise(F.col("sql_type"))
    return (
        types.join(F.broadcast(descriptions), "column_name", "left")
        .select("column_name", sql_type.alias("sql_type"), "description")
    )


def data_dictionary(spark: SparkSession, base_dir: str, descriptions: list[tuple[str, str]] | None = None) -> DataFrame:
    """The bronze data dictionary with the register's column descriptions."""
    desc = spark.createDataFrame(descriptions or REGISTER_DESCRIPTIONS, "column_name STRING, description STRING")
    return data_dictionary_of(bronze(spark, base_dir), desc)


INFER_COLUMN_TYPES_SQL = """
WITH u AS (UNPIVOT (SELECT COLUMNS(* EXCLUDE (id_servidor_portal, cod_uorg_lotacao, cod_org_lotacao, _carregado_em))
                    FROM cadastro_bronze)
           ON COLUMNS(*) INTO NAME column_name VALUE v),
t AS (SELECT column_name,
             CASE WHEN bool_and(regexp_full_match(v, '[+-]?[0-9]+') AND TRY_CAST(v AS BIGINT) IS NOT NULL) THEN 'bigint'
                  WHEN bool_and(regexp_full_match(v, '[+-]?([0-9]+\\.?[0-9]*|\\.[0-9]+)([eE][+-]?[0-9]+)?')) THEN 'double'
                  WHEN bool_and(lower(v) IN ('true', 'false')) THEN 'boolean'
                  ELSE 'string' END AS data_type
      FROM u GROUP BY 1),
c AS (SELECT column_name, column_index, data_type AS stored FROM duckdb_columns() WHERE table_name = 'cadastro_bronze')
SELECT CAST(c.column_index AS INTEGER) AS position, c.column_name,
       CASE WHEN c.stored = 'BIGINT' THEN 'bigint' WHEN c.stored LIKE 'TIMESTAMP%' THEN 'timestamp'
            ELSE coalesce(t.data_type, 'string') END AS data_type,
       CASE WHEN c.stored = 'BIGINT' OR (c.stored = 'VARCHAR' AND t.data_type = 'bigint') THEN 'BIGINT'
            ELSE 'VARCHAR(255)' END AS sql_type
FROM c LEFT JOIN t USING (column_name)
"""
