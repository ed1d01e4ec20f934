"""Topic records: reading, de-duplicating landing replays and decoding payloads.

A topic record has the envelope ``(key, value, topic, partition, offset,
timestamp)`` of a streaming topic source.  Landed copies of the same record
share ``(topic, partition, offset)``; :func:`distinct_records` keeps one.
Only ids are shuffled for it, in blocks of offsets, so neither a hot symbol nor a large
partition can skew it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..functions.json import utf8_text, utf8_valid
from ..operators import offsets

RAW_TOPIC = "kline_raw"
HEARTBEAT_TOPIC = "feed_heartbeat"
RECORD_ID = ["topic", "partition", "offset"]
ANY_AGE = "36500d"  # a file stream skips files that are older than this against the newest one

ENVELOPE_SCHEMA = T.StructType([
    T.StructField("key", T.BinaryType()),
    T.StructField("value", T.BinaryType()),
    T.StructField("topic", T.StringType()),
    T.StructField("partition", T.IntegerType()),
    T.StructField("offset", T.LongType()),
    T.StructField("timestamp", T.TimestampType()),
    T.StructField("headers", T.ArrayType(T.StructType([T.StructField("key", T.StringType()), T.StructField("value", T.BinaryType())]))),
])


def read_topic(spark: SparkSession, path: str | None = None, *, streaming: bool = False,
               servers: str | None = None, topics: str | None = None,
               starting: str = "earliest", max_files_per_trigger: int | None = None) -> DataFrame:
    """Read topic records as a table or a stream.

    With ``servers`` the records come from a Kafka subscription (``topics`` is
    a comma-separated list); otherwise from landed Parquet envelopes at
    ``path``.  Both give the same envelope columns, headers included; a column that
    landed envelopes lack is NULL.
    """
    if servers:
        reader = spark.readStream if streaming else spark.read
        df = (reader.format("kafka")
              .option("kafka.bootstrap.servers", servers)
              .option("subscribe", topics)
              .option("startingOffsets", starting)
              .option("includeHeaders", "true")
              .load())
        return df.select(*ENVELOPE_SCHEMA.fieldNames())
    if streaming:
        reader = spark.readStream.schema(ENVELOPE_SCHEMA).option("maxFileAge", ANY_AGE)
        if max_files_per_trigger:
            reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
        return reader.parquet(path)
    return spark.read.schema(ENVELOPE_SCHEMA).parquet(path)


def spread(df: DataFrame, scan: DataFrame | None = None) -> DataFrame:
    """Deal rows over the cluster's cores if ``scan`` (by default ``df`` itself) has fewer partitions, as a few
    large files do, so per-row parsing runs in parallel.  A scan with enough splits is not shuffled.
    """
    cores = df.sparkSession.sparkContext.defaultParallelism
    few = (df if scan is None else scan).rdd.getNumPartitions() < cores
    return df.repartition(cores, "partition", "offset") if few else df


def distinct_records(df: DataFrame) -> DataFrame:
    """One row per record id of a table read from Parquet files; landed copies of a record are identical.

    Copies are found by id alone and dropped by their place in the files, so payloads are not sorted for it.
    """
    return spread(offsets.new_records(offsets.with_position(df)), df)


def topic_records(df: DataFrame, topic: str, columns: list[str], dedup: bool = True) -> DataFrame:
    """``partition``, ``offset`` and ``columns`` of one topic's records, landed copies dropped unless ``dedup`` is off."""
    names = list(dict.fromkeys(["partition", "offset", *columns]))
    out = df.filter(F.col("topic") == topic).select("topic", *names)
    return (distinct_records(out) if dedup else spread(out)).select(*names)


def decode(df: DataFrame, value_col: str = "value", text_col: str = "text") -> DataFrame:
    """Add the payload as UTF-8 text (NULL when NULL or undecodable) and its validity."""
    value = F.col(value_col)
    return df.withColumn(text_col, utf8_text(value)).withColumn("valid_utf8", utf8_valid(value))


def decode_payloads(records: DataFrame) -> DataFrame:
    """Every record's payload decoded: ``topic, partition, offset, text, valid_utf8``."""
    value = F.col("value")
    return records.select("topic", "partition", "offset",
                          utf8_text(value).alias("text"), utf8_valid(value).alias("valid_utf8"))
