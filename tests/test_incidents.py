"""Incidents in container logs against a version that walks through all records in order."""

import datetime as dt

import pyarrow.parquet as pq
import pytest

from tickflow.operators import incidents
from tickflow.plans import logs
from tickflow.sources import logs as log_source


def sequential_incidents(records):
    """``(host, container_id) -> [start, end, errors, first_error]`` lists from distinct records."""
    pieces, errors, found = {}, {}, {}
    for r in sorted(records, key=lambda r: (r["time"], r["line"].encode())):
        writer = (r["host"], r["container_id"], r["stream"])
        message = pieces.setdefault(writer, [r["time"], r["line"].encode(), ""])
        message[2] += r["log"]
        if r["log"].endswith("\n"):
            errors.setdefault(writer, []).append(pieces.pop(writer))
    for writer, message in pieces.items():
        errors.setdefault(writer, []).append(message)
    for (host, container, stream), messages in errors.items():
        if stream != "stderr":
            continue
        groups = found.setdefault((host, container), [])
        for time, _, text in messages:
            if groups and time - groups[-1][1] <= dt.timedelta(minutes=30):
                groups[-1][1:3] = [time, groups[-1][2] + 1]
            else:
                groups.append([time, time, 1, text])
    return {k: v for k, v in found.items() if v}


def by_container(rows):
    found = {}
    for r in sorted(rows, key=lambda r: r["start_time"]):
        found.setdefault((r["host"], r["container_id"]), []).append([r["start_time"], r["end_time"], r["errors"], r["first_error"]])
    return found


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_incidents_equal_a_sequential_version(spark, folder, request):
    path = request.getfixturevalue(folder)
    lines = spark.read.parquet(f"{path}/log_lines.parquet").distinct()
    records, _ = log_source.split_log_lines(lines, ("path", "line"))
    rows = [r.asDict() for r in records.where("time is not null and log is not null").collect()]
    got = logs.log_incidents(spark, path).collect()
    assert by_container(got) == sequential_incidents(rows) != {}
    hosts = {h["host"]: h for h in pq.read_table(f"{path}/log_hosts.parquet").to_pylist()}
    assert all(r["provider"] == hosts.get(r["host"], {}).get("provider") for r in got)


def test_pieces_join_across_hours_and_repeats(spark):
    # Made-up records: a line in three pieces over two hours, one of them read twice, and an unfinished last line.
    time = lambda *at: dt.datetime(2024, 5, 6, *at)
    rows = [("a", "c", "stderr", time(9, 59, 59), "one ", "p", "1"), ("a", "c", "stderr", time(9, 59, 59), "one ", "p", "1"),
            ("a", "c", "stderr", time(10, 0, 1), "two ", "p", "2"), ("a", "c", "stdout", time(10, 0, 2), "other\n", "p", "3"),
            ("a", "c", "stderr", time(12, 0, 3), "three\n", "p", "4"), ("a", "c", "stderr", time(12, 0, 4), "open", "p", "5"),
            ("a", None, None, time(12, 0, 4), "no stream\n", "p", "6"), ("a", "c", "stderr", None, "lost\n", "p", "7")]
    table = spark.createDataFrame(rows, "host string, container_id string, stream string, time timestamp, log string, path string, line string")
    found = {(r["stream"], r["time"], r["log"]) for r in incidents.joined_messages(table).collect()}
    assert found == {("stderr", time(9, 59, 59), "one two three\n"), ("stdout", time(10, 0, 2), "other\n"),
                     ("stderr", time(12, 0, 4), "open"), (None, time(12, 0, 4), "no stream\n")}
