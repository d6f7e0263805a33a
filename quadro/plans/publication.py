"""Files for readers outside the platform: staff open data and the audit report."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quadro.functions.text import strip_ws
from quadro.operators import cleaning, profiling
from quadro.plans.common import bronze
from quadro.session import scratch_path
from quadro.sources import exports

REPORT_FILE = "dicionario_dados_auditado.csv"


def masked_cpf(cpf: Column) -> Column:
    """`***.ddd.ddd-**` with digits 4 to 9 of a CPF of eleven digits. Masked
    values stay; anything else is null, as it may hold parts of a real CPF."""
    plain = strip_ws(cpf)
    digits = F.translate(plain, ".-", "")
    shown = F.concat(F.lit("***."), F.substring(digits, 4, 3), F.lit("."), F.substring(digits, 7, 3), F.lit("-**"))
    return F.when(digits.rlike("^[0-9]{11}$") & (F.char_length(digits) == 11), shown).when(
        plain.rlike(r"^\*{3}\.[0-9]{3}\.[0-9]{3}-\*{2}$") & (F.char_length(plain) == 14), plain
    )


def export_staff_open_data(spark: SparkSession, base_dir: str, path: str | None = None) -> DataFrame:
    """Publish the silver staff table with masked CPFs as CSV files under `path`,
    in place of the earlier export, and return the rows read back."""
    staff = cleaning.build_silver(bronze(spark, base_dir)).withColumn("cpf", masked_cpf(F.col("cpf")))
    path = path or scratch_path(spark, "dados-abertos")
    exports.export_csv(staff, path)
    return exports.read_csv_export(spark, path, staff.schema)


def report_lines(report: DataFrame) -> DataFrame:
    """(linha, texto): the audit report as the lines of its CSV file, the header
    being line 0. Only fields with a ';' or a quote stand in quotes; values
    break no line, as JSON escapes line breaks."""
    columns = ["Coluna", "Nulos", "Unicos", "Exemplos"]
    text = [F.col(c).cast("string") for c in columns]
    fields = [F.when(t.rlike('[;"]'), F.concat(F.lit('"'), F.replace(t, F.lit('"'), F.lit('""')), F.lit('"'))).otherwise(t) for t in text]
    header = report.sparkSession.createDataFrame([(0, ";".join(columns))], "linha INT, texto STRING")
    return header.union(report.select(F.col("position").cast("int"), F.concat_ws(";", *fields)))


def export_report(profile: DataFrame, path: str) -> str:
    """Write the profile of a table (one row per column) as one file."""
    lines = report_lines(profile).repartition(1).sortWithinPartitions("linha").select("texto")
    return exports.write_export(lines, path, lambda writer, folder: writer.text(folder))


def export_profile_report_csv(spark: SparkSession, base_dir: str, path: str | None = None) -> DataFrame:
    """Write the audit report of the active register as a CSV file under `path`
    and return its lines as read back: (linha, texto)."""
    path = path or f"{scratch_path(spark, 'auditoria')}/{REPORT_FILE}"
    export_report(profiling.profile_table(bronze(spark, base_dir)), path)
    lines = spark.read.text(exports.current_export(spark, path), lineSep="\n").withColumn("at", F.monotonically_increasing_id())
    # One file of one line per column, so one small task numbers it.
    return lines.select((F.row_number().over(Window.orderBy("at")) - 1).cast("int").alias("linha"), F.col("value").alias("texto"))
