"""CSV exports on storage.

An export path is a folder that holds one numbered folder per export. Spark
marks a folder as finished once all its files are there, and readers take the
finished folder with the greatest number, so they see an old export or a new
one, never a part. An export that replaces one of the same process removes it;
older ones stay for whoever keeps the folder.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql.types import StructType

# Text comes back as written: quotes are doubled, backslashes, surrounding
# spaces, line breaks and words such as NA are data, and only empty is null.
CSV_TEXT = {
    "sep": ";",
    "quote": '"',
    "escape": '"',
    "encoding": "UTF-8",
    "header": True,
    "nullValue": "",
    "emptyValue": "",
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
    "timestampNTZFormat": "yyyy-MM-dd HH:mm:ss.SSSSSS",
}

# Text with line breaks can't be split between readers, so a file of any size
# would be one task; this many rows make some 100 MB.
ROWS_PER_FILE = 300_000

_own: dict[str, str] = {}


def _numbered(spark: SparkSession, path: str, finished: bool) -> list[int]:
    folder = spark._jvm.org.apache.hadoop.fs.Path(path)
    files = folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not files.exists(folder):
        return []
    names = [s.getPath().getName() for s in files.listStatus(folder)]
    done = lambda name: files.exists(spark._jvm.org.apache.hadoop.fs.Path(f"{path}/{name}/_SUCCESS"))
    return sorted(int(n) for n in names if n.isdigit() and (not finished or done(n)))


def current_export(spark: SparkSession, path: str) -> str | None:
    """The folder of the newest finished export under `path`."""
    numbers = _numbered(spark, path, finished=True)
    return f"{path}/{numbers[-1]:06d}" if numbers else None


def write_export(df: DataFrame, path: str, save: Callable[[DataFrameWriter, str], None]) -> str:
    """Write `df` as the newest export under `path`; `save` picks the format."""
    spark = df.sparkSession
    folder = f"{path}/{(_numbered(spark, path, finished=False) or [0])[-1] + 1:06d}"
    save(df.write, folder)
    before, _own[path] = _own.get(path), folder
    if before:
        old = spark._jvm.org.apache.hadoop.fs.Path(before)
        old.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(old, True)
    return folder


def export_csv(df: DataFrame, path: str, rows_per_file: int = ROWS_PER_FILE) -> str:
    """Write any table as ';'-separated CSV files with a header, each of at
    most `rows_per_file` rows."""
    return write_export(df, path, lambda writer, folder: writer.options(**CSV_TEXT, maxRecordsPerFile=rows_per_file).csv(folder))


def read_csv_export(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """The newest CSV export under `path`; empty text comes back as null."""
    return spark.read.options(**CSV_TEXT, multiLine=True, mode="FAILFAST").schema(schema).csv(current_export(spark, path))
