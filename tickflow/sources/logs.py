"""Container log records: one JSON object per line, written by the container runtime.

A line is ``{"log": text, "stream": "stdout"|"stderr", "time": RFC 3339}``
read from ``.../containers/<id>/<id>-json.log``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions import json as J

RFC3339 = r"^\d{4}-\d{2}-\d{2}[Tt ]\d{2}:\d{2}:\d{2}(\.\d+)?([Zz]|[+-]\d{2}:\d{2})$"


def rfc3339_utc(text: F.Column) -> F.Column:
    """RFC 3339 text -> UTC timestamp, fraction truncated to microseconds; NULL if it has another form."""
    return F.when(text.rlike(RFC3339), F.upper(text).try_cast("timestamp"))


def container_id(path: F.Column) -> F.Column:
    """The path segment after ``/containers/``."""
    seg = F.regexp_extract(path, r"/containers/([^/]*)", 1)
    return F.when(path.contains("/containers/"), seg)


def parse_log_lines(lines: DataFrame) -> DataFrame:
    """Parse each line that is a JSON object; other lines are not returned.

    Returns ``host, container_id, stream, time, log`` plus ``parsed`` (always
    true) so callers can route unreadable lines with :func:`split_log_lines`.
    """
    return split_log_lines(lines)[0]


def _parsed(lines: DataFrame) -> DataFrame:
    v = J.json_value(F.col("line"))
    return lines.select("host", "path", "line", v.alias("_v"))


def split_log_lines(lines: DataFrame, keep: tuple[str, ...] = ()) -> tuple[DataFrame, DataFrame]:
    """(parsed records, unreadable lines) of a log-line table; ``keep`` names columns that records carry along."""
    parsed = _parsed(lines).withColumn("_ok", J.is_object(F.col("_v")))
    v = F.col("_v")
    records = parsed.filter("_ok").select(
        "host", container_id(F.col("path")).alias("container_id"),
        J.get_raw_text(v, "$.stream").alias("stream"),
        rfc3339_utc(F.try_variant_get(v, "$.time", "string")).alias("time"),
        F.when(J.vtype(v, "$.log") == "STRING", F.try_variant_get(v, "$.log", "string")).alias("log"), *keep,
    )
    rejects = parsed.filter(~F.col("_ok")).select("host", "path", "line")
    return records, rejects
