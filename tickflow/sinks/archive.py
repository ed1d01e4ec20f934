"""CSV batch archive and console output.

The archive writes one headerless CSV directory ``batch_<id>.csv`` per
micro-batch; a replayed batch id overwrites its own directory.  Payload
bytes are carried as ISO-8859-1 text (one character per byte), so the
files hold the payload bytes unchanged, valid UTF-8 or not, and quoting
follows RFC 4180 (quotes doubled, newlines kept inside quotes).
"""

from __future__ import annotations

import sys

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

CSV_OPTIONS = {"header": "false", "quote": '"', "escape": '"', "encoding": "ISO-8859-1",
               "multiLine": "true", "nullValue": "", "ignoreLeadingWhiteSpace": "false",
               "ignoreTrailingWhiteSpace": "false"}
WRITE_OPTIONS = {**CSV_OPTIONS, "emptyValue": '""'}
READ_OPTIONS = {**CSV_OPTIONS, "emptyValue": ""}
BYTE_CHARSET = "ISO-8859-1"


def bytes_as_text(value: Column) -> Column:
    """Bytes -> text with one character per byte, so they survive a text file."""
    return F.decode(value, BYTE_CHARSET)


def text_as_bytes(text: Column) -> Column:
    return F.encode(text, BYTE_CHARSET)


def archived_value(value: Column) -> Column:
    """A payload as archived text.  A NULL payload becomes an empty (quoted)
    field, so its line is kept: a one-column CSV line that is empty would be
    skipped when read."""
    return F.coalesce(bytes_as_text(value), F.lit(""))


def restored_value(text: Column) -> Column:
    """Archived text back to the payload text (an empty field reads as NULL)."""
    return F.when(text != "", text_as_bytes(text).cast("string"))


def write_csv_batch(batch: DataFrame, batch_id: int, path: str) -> None:
    """Write one micro-batch as ``<path>/batch_<id>.csv`` (overwriting a replay)."""
    batch.write.mode("overwrite").options(**WRITE_OPTIONS).csv(f"{path}/batch_{batch_id}.csv")


def read_csv_batches(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """Read every batch directory of an archive back."""
    return spark.read.options(**READ_OPTIONS).schema(schema).csv(f"{path}/batch_*.csv")


def print_rows(batch: DataFrame, batch_id: int) -> None:
    """Print every row of a micro-batch to the console of the process that holds it, so that no rows are sent to the driver."""
    def show(rows) -> None:
        for row in rows:
            print(batch_id, *row)
        sys.stdout.flush()

    batch.foreachPartition(show)


def show_batch(batch: DataFrame, batch_id: int, rows: int = 20) -> None:
    """Print a micro-batch to the console for inspection."""
    print(f"-------------------------------------------\nBatch: {batch_id}\n"
          f"-------------------------------------------")
    batch.show(rows, truncate=True)
