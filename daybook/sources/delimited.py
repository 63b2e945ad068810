"""Read and write warehouse exports as UTF-8 CSV with a header and LF line endings.

Null is an empty field and an empty string is ``""``. Embedded quotes are doubled, backslashes are
literal, and quoted fields may span lines. Multiline CSV files are not splittable, so a large
export should consist of many files to be read in parallel.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from daybook.sources.schemas import get_ddl

CORRUPT_RECORD_COLUMN = "unparsed_record"

_CSV_OPTIONS = {
    "header": True,
    "encoding": "UTF-8",
    "quote": '"',
    "escape": '"',
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
    "dateFormat": "yyyy-MM-dd",
    "timestampNTZFormat": "yyyy-MM-dd HH:mm:ss[.SSSSSS]",
}

# Spark reads any field equal to nullValue as null, even if quoted. Using a random sentinel that
# appears in no export ensures that only unquoted empty fields become null.
_NO_NULL_MARKER = uuid.uuid4().hex


def write_export(df: DataFrame, path: str) -> None:
    """Write a DataFrame to a new directory in the CSV export format."""
    df.write.options(**_CSV_OPTIONS).csv(path, nullValue="", emptyValue='""')


def read_export(spark: SparkSession, path: str, table: str) -> DataFrame:
    """Read a CSV export with the table's declared schema. A header mismatch fails the read.

    ``CORRUPT_RECORD_COLUMN`` holds the raw text of malformed records and is null otherwise.
    """
    return (
        spark.read.schema(f"{get_ddl(table)}, {CORRUPT_RECORD_COLUMN} string")
        .options(**_CSV_OPTIONS)
        .csv(
            path,
            multiLine=True,
            enforceSchema=False,
            nullValue=_NO_NULL_MARKER,
            columnNameOfCorruptRecord=CORRUPT_RECORD_COLUMN,
        )
    )
