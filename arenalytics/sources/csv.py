"""Loading headed CSV seed files into raw tables with a declared schema."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from arenalytics import schemas as S
from arenalytics.sources.warehouse import read_stored, write_table


def read_csv(spark: SparkSession, path: str, schema: T.StructType, multi_line: bool = False) -> DataFrame:
    """Read headed CSV files typed by ``schema``.

    Columns are matched to header names, and a header that does not match
    the declared names fails the read instead of binding by position. A
    UTF-8 byte-order mark, CRLF line endings and a missing final newline are
    accepted; field text is kept exactly (no trimming; quotes inside a quoted
    field are doubled, backslashes are plain text). An empty field is NULL, a
    quoted empty field is empty text. Malformed rows fail the job.

    Set ``multi_line`` for files with line breaks inside fields; a file is then
    read by one task instead of being split.
    """
    return spark.read.csv(
        path,
        schema=schema,
        header=True,
        enforceSchema=False,
        mode="FAILFAST",
        encoding="UTF-8",
        multiLine=multi_line,
        escape='"',
        nullValue="\0",
        ignoreLeadingWhiteSpace=False,
        ignoreTrailingWhiteSpace=False,
    )


def load_csv(spark: SparkSession, path: str, schema: T.StructType, out_dir: str) -> DataFrame:
    """Load a CSV seed into a raw Parquet table at ``out_dir`` and return the stored table."""
    write_table(read_csv(spark, path, schema), out_dir)
    return read_stored(spark, out_dir, schema)


def load_installs_csv(spark: SparkSession, path: str, out_dir: str) -> DataFrame:
    """Load the install attribution seed (all four columns as text)."""
    return load_csv(spark, path, S.RAW_INSTALLS_SCHEMA, out_dir)


def load_spend_csv(spark: SparkSession, path: str, out_dir: str) -> DataFrame:
    """Load the marketing spend seed (spend as a double)."""
    return load_csv(spark, path, S.RAW_SPEND_SCHEMA, out_dir)
