"""Market snapshot, funding and open-interest joins, coin fundamentals.

All joins are equi-joins on ``(poll_ts, pair)`` or ``(poll_ts, id)``, so
any number of polls is processed at once.  Where one key could carry
several rows (differing responses of one poll), a single row is chosen
before joining so joins never multiply rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.numbers import to_double
from ..session import land
from .joins import ascii_lower, with_latest_before, with_latest_by_day

SNAPSHOT_COLUMNS = ["weighted_avg_price", "volume", "last_price", "market_cap", "nvt_ratio",
                    "last_funding_rate", "last_open_interest"]
FUNDAMENTALS = ["circulating_supply", "max_supply", "market_cap_usd", "ath_usd", "ath_date_usd", "last_updated"]


def ticker_guard(tickers: DataFrame) -> DataFrame:
    """Mark tickers complete when weighted average price and volume are both numeric."""
    complete = F.col("weighted_avg_price").isNotNull() & F.col("volume").isNotNull()
    return tickers.select("poll_ts", "request_key", "pos", "symbol", complete.alias("complete"))


def last_funding(funding: DataFrame) -> DataFrame:
    """Rate text of the last element (by position) of each (poll, pair) history."""
    return funding.groupBy("poll_ts", "pair").agg(F.max_by("funding_rate", "pos").alias("funding_rate"))


def one_open_interest(oi: DataFrame) -> DataFrame:
    """One open-interest text per (poll, pair)."""
    return oi.groupBy("poll_ts", "pair").agg(F.max("open_interest").alias("open_interest"))


def with_funding(tickers: DataFrame, funding: DataFrame) -> DataFrame:
    """Each ticker plus the last funding rate of its poll and symbol (left join)."""
    last = last_funding(funding).withColumnRenamed("pair", "symbol")
    return (tickers.join(last, ["poll_ts", "symbol"], "left")
            .select("poll_ts", "request_key", "pos", "symbol", F.col("funding_rate").alias("last_funding_rate")))


def with_open_interest(tickers: DataFrame, oi: DataFrame) -> DataFrame:
    """Each ticker plus the open interest of its poll and symbol (left join)."""
    one = one_open_interest(oi).withColumnRenamed("pair", "symbol")
    return (tickers.join(one, ["poll_ts", "symbol"], "left")
            .select("poll_ts", "request_key", "pos", "symbol", F.col("open_interest").alias("last_open_interest")))


def market_snapshot(tickers: DataFrame, funding: DataFrame, oi: DataFrame, pairs: DataFrame) -> DataFrame:
    """Per poll and watched pair: ticker, turnover market cap, NVT ratio, last
    funding rate and open interest.  Incomplete tickers get none of the four."""
    watched = pairs.select(F.col("pair").alias("request_key")).distinct()
    single = tickers.filter(F.col("request_key").isNotNull()).join(watched, "request_key", "left_semi")
    pick = F.max(F.struct("weighted_avg_price", "volume", "last_price", "pos")).alias("_t")
    one = (single.groupBy("poll_ts", F.col("request_key").alias("pair")).agg(pick)
           .select("poll_ts", "pair", "_t.weighted_avg_price", "_t.volume", "_t.last_price"))
    complete = F.col("weighted_avg_price").isNotNull() & F.col("volume").isNotNull()
    cap = F.col("weighted_avg_price") * F.col("volume")
    joined = (one.join(last_funding(funding), ["poll_ts", "pair"], "left")
              .join(one_open_interest(oi), ["poll_ts", "pair"], "left"))
    return joined.select(
        "poll_ts", "pair", "weighted_avg_price", "volume", "last_price",
        F.when(complete, cap).alias("market_cap"),
        F.when(complete, F.try_divide(cap, F.col("volume"))).alias("nvt_ratio"),
        F.when(complete, F.col("funding_rate")).alias("last_funding_rate"),
        F.when(complete, F.col("open_interest")).alias("last_open_interest"),
    )


def snapshot_key_values(snapshot: DataFrame) -> DataFrame:
    """The snapshot as (key, value) text rows, one per non-NULL field."""
    cols = [F.col(c).cast("string").alias(c) for c in SNAPSHOT_COLUMNS]
    long = snapshot.select("poll_ts", "pair", *cols).unpivot(["poll_ts", "pair"], SNAPSHOT_COLUMNS, "key", "value")
    return long.filter(F.col("value").isNotNull())


def fundamentals(details: DataFrame) -> DataFrame:
    """Supplies, USD market cap, USD all-time high and its date, last update."""
    return details.select(
        "poll_ts", F.col("request_key").alias("id"), "circulating_supply",
        F.col("total_supply").alias("max_supply"),
        F.try_element_at("market_cap", F.lit("usd")).alias("market_cap_usd"),
        F.try_element_at("ath", F.lit("usd")).alias("ath_usd"),
        F.try_element_at("ath_date", F.lit("usd")).alias("ath_date_usd"),
        "last_updated")


def latest_fundamentals(details: DataFrame) -> DataFrame:
    """Per coin id, the fundamentals of its latest detail that has market data."""
    rows = fundamentals(details.filter("has_market_data"))
    return latest_per_key(rows, ["id"], FUNDAMENTALS)


def latest_per_key(rows: DataFrame, keys: list[str], values: list[str], time_col: str = "poll_ts") -> DataFrame:
    """The row with the greatest ``time_col`` per key (any one on ties)."""
    pick = F.max_by(F.struct(*values), F.col(time_col)).alias("_v")
    return rows.groupBy(*keys).agg(F.max(time_col).alias(time_col), pick).select(
        *keys, time_col, *[F.col(f"_v.{v}").alias(v) for v in values])


def latest_spot_prices(spots: DataFrame) -> DataFrame:
    """The most recent non-NULL price per pair."""
    return latest_per_key(spots.filter(F.col("price").isNotNull()), ["pair"], ["price"])


def per_poll_and_symbol(polls: DataFrame, prefixes: DataFrame, name: str) -> DataFrame:
    """Every watched symbol, as column ``name``, for every poll."""
    watched = prefixes.agg(F.collect_set("prefix")).scalar()
    return polls.select("poll_ts", watched.alias("_watched")).select("poll_ts", F.explode("_watched").alias(name))


def resolve_ids(coin_list: DataFrame, polls: DataFrame, prefixes: DataFrame) -> DataFrame:
    """Per (poll, watched symbol): id of the first listed coin whose symbol equals
    it ignoring ASCII case; NULL when none.  Every poll gets every symbol.

    Coins are equi-joined with the watched symbols on the case-folded symbol.
    """
    spine = per_poll_and_symbol(polls, prefixes, "prefix")
    folded = prefixes.select("prefix").distinct().withColumn("_f", ascii_lower(F.col("prefix")))
    matches = (coin_list.withColumn("_f", ascii_lower(F.col("symbol"))).join(folded, "_f")
               .groupBy("poll_ts", "prefix").agg(F.min_by("id", "pos").alias("id")))
    return spine.join(matches, ["poll_ts", "prefix"], "left")


def fundamentals_report(ids: DataFrame, details: DataFrame) -> DataFrame:
    """Resolved watched symbols joined with their coin details of the same poll."""
    funda = fundamentals(details)
    return (ids.filter(F.col("id").isNotNull()).join(funda, ["poll_ts", "id"])
            .select("poll_ts", F.col("prefix").alias("coin"), "id", *FUNDAMENTALS))


def unresolved(ids: DataFrame, report: DataFrame, polls: DataFrame, prefixes: DataFrame) -> DataFrame:
    """Watched symbols per poll without fundamentals: 'no_id' or 'no_detail'."""
    spine = per_poll_and_symbol(polls, prefixes, "coin")
    resolved = ids.select("poll_ts", F.col("prefix").alias("coin"), "id")
    reported = report.select("poll_ts", "coin").distinct()
    missing = spine.join(reported, ["poll_ts", "coin"], "left_anti").join(resolved, ["poll_ts", "coin"], "left")
    reason = F.when(F.col("id").isNull(), F.lit("no_id")).otherwise(F.lit("no_detail"))
    return missing.select("poll_ts", "coin", reason.alias("reason"))


def daily_market_cap(bars: DataFrame, products: DataFrame, coins: DataFrame, details: DataFrame) -> DataFrame:
    """Market capitalisation and NVT ratio of daily bars by the coin's real circulating supply.

    Pair, base asset, coin id and supply are looked up one after another, each as last
    polled by the end of the bar's day.  Bars without a supply stay, with NULLs.
    """
    bases = products.groupBy("symbol", "poll_ts").agg(F.max_by("base", "pos").alias("base"))
    ids = coins.groupBy(ascii_lower(F.col("symbol")).alias("_folded"), "poll_ts").agg(F.min_by("id", "pos").alias("coin_id"))
    supplies = details.select(F.col("request_key").alias("coin_id"), "poll_ts", "circulating_supply")
    known = with_latest_by_day(bars.select("symbol", "interval", "day", "close", "volume"), bases, "symbol", "base")
    known = with_latest_by_day(known.withColumn("_folded", ascii_lower(F.col("base"))), ids, "_folded", "coin_id")
    known = with_latest_by_day(known.drop("_folded"), supplies, "coin_id", "circulating_supply")
    supply = F.col("circulating_supply")
    return known.select("symbol", "interval", "day", "close", "volume", "base", "coin_id", "circulating_supply",
                        (F.col("close") * supply).alias("market_cap"),
                        F.try_divide("volume", supply).alias("nvtratio"))


def feed_check(tickers: DataFrame, parsed: DataFrame) -> DataFrame:
    """Every whole-market ticker with the feed's latest price at its close time, that price's age and the deviation.

    ``parsed`` holds kline wire columns.  Updates count by event time; of several at one
    time the one with the last trade id counts, so re-sent updates change nothing.
    """
    lists = F.col("request_key").isNull() & F.col("symbol").isNotNull()
    asked = (tickers.filter(lists & F.col("last_price").isNotNull() & F.col("close_time").isNotNull())
             .select("poll_ts", "pos", "symbol", "last_price", F.col("close_time").alias("ms")))
    price = to_double(F.col("k_close"))
    updates = (parsed.filter((F.col("evt") == "kline") & F.col("k_sym").isNotNull() & F.col("evt_ms").isNotNull()
                             & (F.abs(price) < float("inf")))
               .groupBy(F.col("k_sym").alias("symbol"), F.col("evt_ms").alias("ms"))
               .agg(F.max_by(price, F.coalesce("k_last_id", F.lit(-2 ** 63))).alias("feed_price")))
    matched = with_latest_before(asked, land(updates, "feed_prices"), "symbol", "ms", "feed_price")
    age = (F.col("ms").cast("double") - F.col("known_time").cast("double")) / 1000
    deviation = F.try_divide(F.col("last_price") - F.col("feed_price"), F.col("feed_price")) * 100
    return matched.select("poll_ts", "pos", "symbol", "last_price", "feed_price", age.alias("age_seconds"),
                          deviation.alias("deviation_pct"))


def _versions(spark, state_dir: str) -> list[int]:
    from ..session import list_subdirs
    return sorted(int(n[2:]) for n in list_subdirs(spark, state_dir) if n.startswith("v=") and n[2:].isdigit())


def _next_version(spark, state_dir: str) -> tuple[DataFrame | None, str]:
    versions = _versions(spark, state_dir)
    current = spark.read.parquet(f"{state_dir}/v={versions[-1]}") if versions else None
    return current, f"{state_dir}/v={(versions[-1] + 1) if versions else 0}"


def upsert_latest(spark, state_dir: str, updates: DataFrame, keys: list[str], values: list[str],
                  time_col: str = "poll_ts") -> DataFrame:
    """Merge ``updates`` into a current-state table keyed by ``keys``; the newer
    ``time_col`` wins.  Each merge writes a new version of the table, so a
    failed merge leaves the previous version intact; merging in any order or
    in several batches gives the same table."""
    current, target = _next_version(spark, state_dir)
    cols = [*keys, time_col, *values]
    merged = updates.select(*cols) if current is None else current.select(*cols).unionByName(updates.select(*cols))
    latest_per_key(merged, keys, values, time_col).write.parquet(target)
    return spark.read.parquet(target).select(*cols)


def merge_funding_history(spark, state_dir: str, funding: DataFrame) -> DataFrame:
    """Merge funding-history elements of new polls into the history table keyed
    by (pair, funding_time); returns the merged table with rates as doubles.  A poll merged again changes nothing."""
    per_poll = funding.groupBy("pair", "funding_time", "poll_ts").agg(
        F.max_by(F.struct("funding_rate", "mark_price"), F.col("pos")).alias("_v"))
    updates = per_poll.select("pair", "funding_time", F.col("poll_ts").alias("last_poll"),
                              "_v.funding_rate", "_v.mark_price", F.col("poll_ts").alias("first_seen"),
                              F.array("poll_ts").alias("poll_times"))
    current, target = _next_version(spark, state_dir)
    merged = updates if current is None else current.unionByName(updates)
    state = merged.groupBy("pair", "funding_time").agg(
        F.max("last_poll").alias("last_poll"),
        F.max_by(F.struct("funding_rate", "mark_price"), F.col("last_poll")).alias("_v"),
        F.min("first_seen").alias("first_seen"), F.array_distinct(F.flatten(F.collect_list("poll_times"))).alias("poll_times"))
    state.select("pair", "funding_time", "last_poll", "_v.funding_rate", "_v.mark_price", "first_seen",
                 "poll_times").write.parquet(target)
    out = spark.read.parquet(target)
    return out.select("pair", "funding_time", F.col("funding_rate").try_cast("double").alias("funding_rate"),
                      F.col("mark_price").try_cast("double").alias("mark_price"), "first_seen",
                      F.size("poll_times").cast("long").alias("polls"))
