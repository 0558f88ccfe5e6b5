"""CSV exports and imports.

Exports carry a header row. Imports bind columns by header name, never by
position: an export written with a leading unnamed index column (Spark names
it ``_c0``) would otherwise shift every column by one.
"""

from __future__ import annotations

import re
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T


# Spaces around text, quotes and line breaks within it survive writing and reading.
EXACT_TEXT = {"ignoreLeadingWhiteSpace": False, "ignoreTrailingWhiteSpace": False, "escape": '"'}
# Files hold nothing for null and two quotes for empty text. The reader replaces a missing field by its null
# value before it compares, so one that no text equals keeps the two apart.
EXACT_FIELDS = EXACT_TEXT | {"header": True, "multiLine": True, "nullValue": "\x00"}


def write_csv(df: DataFrame, path: str, date_format: str = "yyyy-MM-dd") -> None:
    """Write ``df`` as CSV with a header, replacing any earlier output at ``path``."""
    (df.write.mode("overwrite")
       .option("header", True)
       .option("dateFormat", date_format)
       .options(**EXACT_TEXT)
       .csv(path))


def read_csv_by_name(spark: SparkSession, path: str | list[str],
                     columns: T.StructType) -> DataFrame:
    """Read CSV files with a header and return ``columns``, matched by name and cast.

    Every field is read as text first, so extra columns (such as an unnamed
    index) are ignored and missing ones are reported by Spark's analyser.
    Dates are parsed as year-month-day; numbers with the usual casts.
    """
    raw = spark.read.options(**EXACT_FIELDS).csv(path)
    out = []
    for field in columns.fields:
        col = F.col(f"`{field.name}`")
        if isinstance(field.dataType, T.DateType):
            out.append(F.to_date(col, "yyyy-M-d").alias(field.name))
        else:
            out.append(col.cast(field.dataType).alias(field.name))
    return raw.select(*out)


# Column names of the original CSV exports that do not follow from the snake_case rule.
EXPORT_NAMES = {"LCLid": "household_id", "Bank holidays": "holiday_date", "Type": "holiday_name"}


def snake_case(name: str) -> str:
    """'temperatureMax' -> 'temperature_max', 'Bank holidays' -> 'bank_holidays'."""
    spaced = re.sub(r"(?<=[a-z0-9])(?=[A-Z])", "_", name.strip())
    return re.sub(r"[\s\-]+", "_", spaced).lower()


def header_layouts(spark: SparkSession, path: str | list[str]) -> list[list[str]]:
    """CSV files grouped by their first line: one list of files for every different header."""
    lines = spark.read.text(path).select(
        "value", F.col("_metadata.file_path").alias("file"),
        F.struct("_metadata.file_block_start", F.monotonically_increasing_id()).alias("place"))
    headers = lines.groupBy("file").agg(F.min_by("value", "place").alias("header"))
    return [row.files for row in headers.groupBy("header").agg(F.sort_array(F.collect_list("file")).alias("files"))
            .orderBy("header").collect()]


def read_feed_csv(spark: SparkSession, path: str | list[str], schema: T.StructType) -> DataFrame:
    """Read CSV exports with a header into ``schema``, binding columns by name.

    Header names are mapped with ``EXPORT_NAMES`` or the snake_case rule, so
    a daily-readings export (``LCLid``, ``day``, ``energy_sum``), the
    daily weather export (``temperatureMax``, ...) or the holiday calendar
    (``Bank holidays``, ``Type``) lands in the raw table layouts the ingest
    jobs validate. Columns a file lacks are NULL; extra columns, such as an
    unnamed index, are ignored; numbers and times that can't be read are NULL.
    Several files are read as one, each by its own header, so their columns may differ in order.
    """
    parts = []
    for files in header_layouts(spark, path):
        raw = spark.read.options(**EXACT_FIELDS).csv(files)
        named = {EXPORT_NAMES.get(c, snake_case(c)): c for c in raw.columns}
        parts.append(raw.select(*[
            (F.col(f"`{named[field.name]}`") if field.name in named else F.lit(None))
            .try_cast(field.dataType).alias(field.name) for field in schema.fields]))
    return reduce(DataFrame.unionAll, parts) if parts else spark.createDataFrame([], schema)
