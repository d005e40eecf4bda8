"""Read invoice data delivered as files.

* Delimited text with a header line: every column is read as text and named
  by the header; spaces in header names become underscores so the columns can
  be written to any format. Quoted fields may hold commas, doubled quotes and
  line breaks; white space inside and around values is kept; an empty
  unquoted field is null. Multi-line parsing skips only the first line of each
  file, so a repeated header line inside a file stays a data row.
* Parquet, ORC and JSON: each brings its own schema; JSON, which carries no
  types, is read with a declared schema and full microsecond timestamps. JSON
  repeats every column name in every row, so its files are compressed.
"""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

# Text layout of timestamps without time zone in JSON files, to the microsecond.
JSON_TIMESTAMP_NTZ_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"

# A compressed JSON file is read by one task, so its rows are bounded.
JSON_ROWS_PER_FILE = 1_000_000


def column_name(header: str) -> str:
    """Header text as a column name: runs of white space become one underscore."""
    return re.sub(r"\s+", "_", header.strip())


def read_delimited(spark: SparkSession, path: str, sep: str = ",", encoding: str = "UTF-8") -> DataFrame:
    """Delimited files with a header line as string columns named by that header."""
    df = (
        spark.read.option("header", True)
        .option("sep", sep)
        .option("encoding", encoding)
        .option("multiLine", True)
        .option("quote", '"')
        .option("escape", '"')
        .option("inferSchema", False)
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .option("mode", "FAILFAST")
        .csv(path)
    )
    return df.toDF(*[column_name(c) for c in df.columns])


def read_format(
    spark: SparkSession, path: str, fmt: str, schema: T.StructType | None = None
) -> DataFrame:
    """Files of any Spark format; ``schema`` is required for JSON and optional otherwise."""
    reader = spark.read.format(fmt)
    if fmt == "json":
        if schema is None:
            raise ValueError("JSON files carry no types: pass the declared schema")
        reader = reader.option("timestampNTZFormat", JSON_TIMESTAMP_NTZ_FORMAT)
    if schema is not None:
        reader = reader.schema(schema)
    return reader.load(path)


def write_format(df: DataFrame, path: str, fmt: str) -> None:
    """Write ``df`` in ``fmt`` so :func:`read_format` reads back the same rows."""
    writer = df.write.mode("overwrite").format(fmt)
    if fmt == "json":
        writer = (
            writer.option("timestampNTZFormat", JSON_TIMESTAMP_NTZ_FORMAT)
            .option("ignoreNullFields", False)
            .option("compression", "gzip")
            .option("maxRecordsPerFile", JSON_ROWS_PER_FILE)
        )
    writer.save(path)
