"""Tables that are kept current file by file, against plain-Python versions over all landed records."""

import datetime as dt
import glob
import os
import shutil
from collections import defaultdict

import pyarrow.parquet as pq
import pytest

from tickflow import tables
from tickflow.operators import offsets, rollups
from tickflow.plans import upkeep

import bruteforce as bf


def landed_records(path):
    """``(topic, partition, offset) -> (file, row)``, from the lowest-numbered file that holds the record."""
    found = {}
    for number, file in enumerate(sorted(glob.glob(f"{path}/kline_landed_*.parquet")), 1):
        for r in pq.read_table(file).to_pylist():
            found.setdefault((r["topic"], r["partition"], r["offset"]), (number, r))
    return found


def dated_rows(path):
    """``(file, event time, order, enriched row)`` of every raw record with an event time."""
    rows = []
    for (topic, partition, offset), (number, r) in landed_records(path).items():
        row = bf.enrich(r["value"]) if topic == "kline_raw" else {"event_time": None}
        if row["event_time"]:
            time = dt.datetime.strptime(row["event_time"], "%Y-%m-%dT%H:%M:%SZ")
            last = row["last_trade_id"]
            rows.append((number, time, (time, last is not None, last or 0, partition, offset), row))
    return rows


def land_some(source, folder, numbers, age_days=0):
    """Copy landed files; ``age_days`` sets their modification times back."""
    os.makedirs(folder, exist_ok=True)
    for n in numbers:
        target = f"{folder}/kline_landed_{n}.parquet"
        shutil.copyfile(f"{source}/kline_landed_{n}.parquet", target)
        time = dt.datetime.now().timestamp() - age_days * 86400
        os.utime(target, (time, time))


@pytest.mark.parametrize("block", [5, 1_000_000])
def test_ledger_accounts_for_every_offset(spark, block):
    # Made-up landings: late and repeated records, gaps within and across blocks, two partitions.
    day = lambda n: dt.datetime(2024, 5, n)
    files = {1: [(0, o, day(3)) for o in (0, 1, 2, 3, 9, 10, 22)] + [(1, 4, day(1))], 2: [(0, o, day(2)) for o in (4, 5, 11, 12, 2)],
             3: [(0, 6, day(4)), (0, 7, day(1)), (1, 5, day(9)), (1, 4, day(1))]}
    rows = [("t", p, o, t, n) for n, some in files.items() for p, o, t in some]
    table = spark.createDataFrame(rows, "topic string, partition int, offset long, timestamp timestamp, file int")
    found = sorted((tuple(r)[1:] for r in offsets.file_runs(table, block).collect()))
    assert found == [(0, 0, 3, 4, 1, False, 0), (0, 4, 5, 2, 2, True, 2), (0, 6, 7, 2, 3, True, 1), (0, 8, 8, 1, None, None, 0),
                     (0, 9, 10, 2, 1, False, 0), (0, 11, 12, 2, 2, True, 2), (0, 13, 21, 9, None, None, 0), (0, 22, 22, 1, 1, False, 0),
                     (1, 4, 4, 1, 1, False, 0), (1, 5, 5, 1, 3, False, 0)]


def test_ledger_covers_the_landed_files(spark, odd):
    runs = upkeep.landing_ledger(spark, odd).collect()
    records = landed_records(odd)
    owner = {key: number for key, (number, _) in records.items()}
    assert sum(r["offsets"] for r in runs if r["file"]) == len(records)
    assert all(owner.get((r["topic"], r["partition"], o)) == r["file"] for r in runs for o in range(r["first_offset"], r["last_offset"] + 1))


def test_rollups_are_the_same_however_files_land(spark, odd, tmp_path):
    tables_dir, folder = str(tmp_path / "tables"), str(tmp_path / "out")
    land_some(odd, tables_dir, [1, 2])
    upkeep.update_rollups(spark, tables_dir, folder)
    land_some(odd, tables_dir, [3, 4], age_days=30)
    table = upkeep.update_rollups(spark, tables_dir, folder)
    version = table.versions()
    assert upkeep.update_rollups(spark, tables_dir, folder).versions() == version  # nothing is taken in twice
    buckets = defaultdict(list)
    for _, time, order, row in dated_rows(odd):
        seconds = int(time.replace(tzinfo=dt.timezone.utc).timestamp())
        for width, size in rollups.WIDTHS.items():
            buckets[width, dt.datetime(1970, 1, 1) + dt.timedelta(seconds=seconds // size * size)].append((order, row))
    found = {(r["width"], r["bucket_start"]): r for r in rollups.finished(table.read()).collect()}
    assert found.keys() == buckets.keys()
    for key, rows in buckets.items():
        got = found[key]
        assert got["documents"] == len(rows)
        for name, source in rollups.MEANS.items():
            values = [r[source] for _, r in rows if r[source] is not None]
            assert bf.same(got[name], sum(values) / len(values) if values else None)
        for name in rollups.LATEST:
            known = [(order, r[name]) for order, r in rows if r[name] is not None]
            assert bf.same(got[name], max(known)[1] if known else None)
        volumes = sorted(r["volume"] for _, r in rows if r["volume"] is not None)
        ranks = [i for i, v in enumerate(volumes, 1) if v == got["median_volume"]]
        assert (not volumes and got["median_volume"] is None) or min(abs(r - len(volumes) / 2) for r in ranks) <= 0.01 * len(volumes) + 1


def test_late_records_correct_their_hour(spark, odd, tmp_path):
    folder = str(tmp_path / "out")
    panel, log = upkeep.update_hours(spark, odd, folder)
    hours = defaultdict(list)
    for number, time, order, row in dated_rows(odd):
        hours[time.replace(minute=0, second=0)].append((number, order, row))
    want = {}
    for hour, rows in hours.items():
        for version, number in enumerate(sorted({n for n, _, _ in rows}), 1):
            some = [(order, r) for n, order, r in rows if n <= number]
            column = lambda name: [r[name] for _, r in some if r[name] is not None]
            closes = [(order, r["close_price"]) for order, r in some if r["close_price"] is not None]
            want[number, hour] = (version, sum(n == number for n, _, _ in rows), len(some), max(closes)[1] if closes else None,
                                  max(column("high_price"), default=None), min(column("low_price"), default=None))
    got = {(r["file"], r["bucket_start"]): (r["version"], r["new_updates"], r["updates"], r["close"] and r["close"]["close_price"], r["high_price"], r["low_price"])
           for r in log.read().collect()}
    assert got == want
    current = {r["bucket_start"]: (r["version"], r["updates"]) for r in panel.read().collect()}
    assert current == {hour: (max(v[0] for (_, h), v in want.items() if h == hour), len(rows)) for hour, rows in hours.items()}


def test_compaction_keeps_every_document(spark, odd, tmp_path):
    table = upkeep.land_file_documents(spark, odd, str(tmp_path / "out"))
    before, versions = table.read(), table.versions()
    columns = before.columns
    rows = sorted(map(repr, before.select(*columns).collect()))
    upkeep.compact_documents(table, 100)
    assert len(table.versions()) == len(versions) + 1
    assert sorted(map(repr, table.read().select(*columns).collect())) == rows
    assert sorted(map(repr, table.read(version=versions[-1]).select(*columns).collect())) == rows  # readers of the old version go on
    for r in upkeep.file_counts(table).groupBy("event_date").agg({"documents": "sum", "*": "count"}).collect():
        assert r["count(1)"] == -(-r["sum(documents)"] // 100)
    again = table.versions()
    upkeep.compact_documents(table, 100)
    assert table.versions() == again
