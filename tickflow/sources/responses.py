"""Typed scans of polled REST responses.

``responses`` is the table ``(poll_ts, endpoint, request_key, status_code,
body)``: one row per response of a poll cycle.  Each scan keeps ``poll_ts``,
so everything downstream runs over any number of polls at once.  Exact
repeated response rows are counted once.  Bodies are parsed once each into a
VARIANT and read with case-sensitive paths; absent, null or mistyped values
give NULL.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions import json as J

# Reference SQL (DuckDB dialect) of the usable-response filter, over table api_responses.
OK_RESPONSES_SQL = """
SELECT poll_ts, endpoint, request_key, status_code, body
FROM api_responses
WHERE status_code = 200 AND body IS NOT NULL
  AND regexp_replace(body, '^[ \t\n\r\f\x0B]+|[ \t\n\r\f\x0B]+$', '', 'g') <> 'null'
"""

TICKER = "ticker_24h"
PRODUCTS = "product_list"
COINS = "coin_list"
FUNDING = "funding_history"
OPEN_INTEREST = "open_interest"
SPOT = "spot_price"
COIN_DETAIL = "coin_detail"

# Ticker fields read as doubles, then as longs: (output column, JSON key).
TICKER_DOUBLES = [
    ("weighted_avg_price", "weightedAvgPrice"), ("volume", "volume"), ("last_price", "lastPrice"),
    ("open_price", "openPrice"), ("high_price", "highPrice"), ("low_price", "lowPrice"),
    ("price_change", "priceChange"), ("price_change_percent", "priceChangePercent"),
    ("quote_volume", "quoteVolume"),
]
TICKER_LONGS = [("open_time", "openTime"), ("close_time", "closeTime"), ("first_id", "firstId"),
                ("last_id", "lastId"), ("count", "count")]
PRODUCT_DOUBLES = [("open", "o"), ("high", "h"), ("low", "l"), ("close", "c"), ("volume", "v"),
                   ("quote_volume", "qv")]


def responses_of(responses: DataFrame, endpoint: str, ok_only: bool = True) -> DataFrame:
    """Distinct responses of one endpoint (status 200 only unless ``ok_only`` is off)."""
    out = responses.filter(F.col("endpoint") == endpoint)
    if ok_only:
        out = out.filter(F.col("status_code") == 200)
    return out.distinct()


def _parsed(df: DataFrame, *keep: str) -> DataFrame:
    return df.select(*keep, J.json_value(F.col("body")).alias("_v"), F.col("body").alias("_raw"))


def _elements(v: Column) -> Column:
    """The VARIANT array's elements (empty unless ``v`` is an array)."""
    return F.when(J.is_array(v), v.try_cast("array<variant>"))


def tickers(responses: DataFrame) -> DataFrame:
    """One row per ticker object, from single-pair objects (pos 0) or whole-market arrays."""
    parsed = _parsed(responses_of(responses, TICKER), "poll_ts", "request_key")
    v = F.col("_v")
    items = (F.when(J.is_array(v), v.try_cast("array<variant>"))
             .when(J.is_object(v), F.array(v)))
    exploded = parsed.select("poll_ts", "request_key", F.posexplode(items).alias("pos", "e"))
    e = F.col("e")
    return exploded.filter(J.is_object(e)).select(
        "poll_ts", "request_key", F.col("pos").cast("int").alias("pos"),
        F.try_variant_get(e, "$.symbol", "string").alias("symbol"),
        *[J.get_double(e, f"$.{k}").alias(n) for n, k in TICKER_DOUBLES],
        *[J.get_long(e, f"$.{k}").alias(n) for n, k in TICKER_LONGS],
    )


def products(responses: DataFrame) -> DataFrame:
    """One row per element of a product list's ``data`` array, with its position."""
    parsed = _parsed(responses_of(responses, PRODUCTS), "poll_ts")
    v = F.col("_v")
    items = F.when(J.is_object(v) & J.is_array(v, "$.data"), F.try_variant_get(v, "$.data", "array<variant>"))
    e = F.col("e")
    return parsed.select("poll_ts", F.posexplode(items).alias("pos", "e")).select(
        "poll_ts", F.col("pos").cast("int").alias("pos"),
        J.get_raw_text(e, "$.s").alias("symbol"), J.get_raw_text(e, "$.st").alias("status"),
        J.get_raw_text(e, "$.b").alias("base"), J.get_raw_text(e, "$.q").alias("quote"),
        *[J.get_double(e, f"$.{k}").alias(n) for n, k in PRODUCT_DOUBLES],
        F.when(J.is_array(e, "$.tags"), F.try_variant_get(e, "$.tags", "array<string>")).alias("tags"),
        J.get_bool(e, "$.etf").alias("etf"),
    )


def spot_prices(responses: DataFrame) -> DataFrame:
    """Price and HTTP status per (poll, pair), every status kept."""
    parsed = _parsed(responses_of(responses, SPOT, ok_only=False), "poll_ts", "request_key", "status_code")
    v = F.col("_v")
    price = F.when((F.col("status_code") == 200) & J.is_object(v), J.get_double(v, "$.price"))
    return parsed.select("poll_ts", F.col("request_key").alias("pair"), "status_code", price.alias("price"))


def with_literals(items: Column, raw: Column, keys: list[str]) -> Column:
    """Array elements ``e`` with the literal text of the numbers under ``keys``; NULL where the value is no number.

    The n-th number under a key belongs to the n-th element that has a number there.
    """
    def literal(key: str, i: Column) -> Column:
        is_number = lambda e: J.is_number_type(J.vtype(e, f"$.{key}"))
        place = F.size(F.filter(F.slice(items, 1, i + 1), lambda e: F.coalesce(is_number(e), F.lit(False))))
        found = F.regexp_extract_all(raw, F.lit(J.number_pattern(key)), F.lit(1))
        return F.when(is_number(F.element_at(items, i + 1)), F.try_element_at(found, place)).alias(key)

    return F.transform(items, lambda e, i: F.struct(e.alias("e"), *[literal(key, i) for key in keys]))


def funding_rates(responses: DataFrame) -> DataFrame:
    """One row per funding-history element: pair, position, time, rate and mark price text."""
    parsed = _parsed(responses_of(responses, FUNDING), "poll_ts", "request_key")
    items = with_literals(_elements(F.col("_v")), F.col("_raw"), ["fundingRate", "markPrice"])
    text = lambda key: F.coalesce(f"item.{key}", J.get_text(F.col("item.e"), f"$.{key}"))
    return parsed.select("poll_ts", "request_key", F.posexplode(items).alias("pos", "item")).select(
        "poll_ts", F.col("request_key").alias("pair"), F.col("pos").cast("int").alias("pos"),
        J.get_long(F.col("item.e"), "$.fundingTime").alias("funding_time"),
        text("fundingRate").alias("funding_rate"), text("markPrice").alias("mark_price"),
    )


def open_interest(responses: DataFrame) -> DataFrame:
    """Open interest text per (poll, pair); NULL when the object lacks it."""
    parsed = _parsed(responses_of(responses, OPEN_INTEREST), "poll_ts", "request_key")
    v = F.col("_v")
    return parsed.filter(J.is_object(v)).select(
        "poll_ts", F.col("request_key").alias("pair"),
        J.get_text(v, "$.openInterest", F.col("_raw"), "openInterest").alias("open_interest"))


def coins(responses: DataFrame) -> DataFrame:
    """The coin directory: one (position, id, symbol, name) row per listed coin."""
    parsed = _parsed(responses_of(responses, COINS), "poll_ts")
    e = F.col("e")
    return parsed.select("poll_ts", F.posexplode(_elements(F.col("_v"))).alias("pos", "e")).select(
        "poll_ts", F.col("pos").cast("int").alias("pos"),
        J.get_raw_text(e, "$.id").alias("id"), J.get_raw_text(e, "$.symbol").alias("symbol"),
        J.get_raw_text(e, "$.name").alias("name"))


def coin_details(responses: DataFrame) -> DataFrame:
    """The nested detail document per (poll, coin id) whose body is an object."""
    parsed = _parsed(responses_of(responses, COIN_DETAIL), "poll_ts", "request_key")
    v = F.col("_v")
    md = "$.market_data"
    return parsed.filter(J.is_object(v)).select(
        "poll_ts", "request_key",
        J.get_raw_text(v, "$.id").alias("id"), J.get_raw_text(v, "$.symbol").alias("symbol"),
        J.get_raw_text(v, "$.name").alias("name"), J.get_raw_text(v, "$.last_updated").alias("last_updated"),
        J.get_double(v, f"{md}.circulating_supply").alias("circulating_supply"),
        J.get_double(v, f"{md}.total_supply").alias("total_supply"),
        _map(v, f"{md}.market_cap", "double").alias("market_cap"),
        _map(v, f"{md}.ath", "double").alias("ath"),
        _map(v, f"{md}.ath_date", "string").alias("ath_date"),
        J.is_object(v, md).alias("has_market_data"),
    )


def _map(v: Column, path: str, value_type: str) -> Column:
    return F.when(J.is_object(v, path), F.try_variant_get(v, path, f"map<string,{value_type}>"))


def is_ok() -> Column:
    """Whether a response has status 200 and a body that is neither missing nor JSON null."""
    trimmed = F.regexp_replace(F.col("body"), r"^[ \t\n\r\f\x0B]+|[ \t\n\r\f\x0B]+$", "")
    return F.coalesce((F.col("status_code") == 200) & (trimmed != "null"), F.lit(False))


def ok_responses(responses: DataFrame) -> DataFrame:
    """The usable responses."""
    return responses.filter(is_ok())
