"""Jobs over polled REST responses: scans, snapshots, watchlist and coin reports."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .. import session, tables
from ..operators import market, turnover, watchlist
from ..sources import responses as R
from . import common
from .candles import symbol_daily_ohlc


def _responses(spark: SparkSession, tables_dir: str) -> DataFrame:
    return tables.load(spark, tables_dir, tables.API_RESPONSES)


def _prefixes(spark: SparkSession, tables_dir: str) -> DataFrame:
    return tables.load(spark, tables_dir, tables.WATCH_PREFIXES)


def ticker_scan(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One typed row per 24-hour ticker, from single-pair and whole-market responses."""
    return R.tickers(_responses(spark, tables_dir))


def product_scan(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One typed row per product-list element."""
    return R.products(_responses(spark, tables_dir))


def spot_price_scan(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Price and HTTP status per pair and poll."""
    return R.spot_prices(_responses(spark, tables_dir))


def funding_scan(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per funding-history element."""
    return R.funding_rates(_responses(spark, tables_dir))


def open_interest_scan(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Open interest text per pair and poll."""
    return R.open_interest(_responses(spark, tables_dir))


def coin_list_scan(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The coin directory of each poll."""
    return R.coins(_responses(spark, tables_dir))


def coin_detail_scan(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The nested coin detail document per coin id and poll."""
    return R.coin_details(_responses(spark, tables_dir)).drop("has_market_data")


def response_ok_filter(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Usable responses: status 200 with a body that is not missing or JSON null."""
    return R.ok_responses(_responses(spark, tables_dir))


def ticker_guard(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which tickers are complete (weighted average price and volume present)."""
    return market.ticker_guard(ticker_scan(spark, tables_dir))


def symbol_prefix_filter(spark: SparkSession, tables_dir: str, prefix: str = "BTC") -> DataFrame:
    """Product rows whose pair starts with a literal prefix, case-sensitively."""
    return product_scan(spark, tables_dir).filter(F.col("symbol").startswith(prefix)).select(
        "poll_ts", "pos", "symbol")


def last_funding_rate(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Last funding rate (by position) per poll and pair."""
    return market.last_funding(funding_scan(spark, tables_dir))


def funding_join(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each ticker with the last funding rate of its poll and pair."""
    resp = _responses(spark, tables_dir)
    return market.with_funding(R.tickers(resp), R.funding_rates(resp))


def open_interest_join(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each ticker with the open interest of its poll and pair."""
    resp = _responses(spark, tables_dir)
    return market.with_open_interest(R.tickers(resp), R.open_interest(resp))


def market_snapshot(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per poll and watched pair: ticker, market cap, NVT ratio, funding rate, open interest."""
    resp = _responses(spark, tables_dir)
    pairs = tables.load(spark, tables_dir, tables.SNAPSHOT_PAIRS)
    return market.market_snapshot(R.tickers(resp), R.funding_rates(resp), R.open_interest(resp), pairs)


def snapshot_key_values(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The market snapshot as key/value text rows, one per present field."""
    return market.snapshot_key_values(market_snapshot(spark, tables_dir))


def watchlist_prefix_join(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every (watched prefix, product) pair where the pair starts with the prefix."""
    matched = watchlist.match_watchlist(product_scan(spark, tables_dir), _prefixes(spark, tables_dir))
    return matched.select("poll_ts", "pos", "prefix", "symbol", "base")


def watchlist_price_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per poll, prefix and base asset: rounded prices of the last matching product."""
    return watchlist.product_prices(product_scan(spark, tables_dir), _prefixes(spark, tables_dir))


def watchlist_ticker_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per poll and prefix: the last matching whole-market ticker, readable."""
    return watchlist.ticker_summary(ticker_scan(spark, tables_dir), _prefixes(spark, tables_dir))


def _coin_ids(spark: SparkSession, tables_dir: str) -> DataFrame:
    coin_list = coin_list_scan(spark, tables_dir)
    polls = coin_list.select("poll_ts").distinct()
    return market.resolve_ids(coin_list, polls, _prefixes(spark, tables_dir))


def coin_id_lookup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per poll and watched symbol: the first listed coin id, ignoring case."""
    return _coin_ids(spark, tables_dir)


def coin_fundamentals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fundamentals of every coin detail response."""
    return market.fundamentals(R.coin_details(_responses(spark, tables_dir)))


def coin_fundamentals_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per poll and watched symbol: resolved id and its fundamentals."""
    details = R.coin_details(_responses(spark, tables_dir))
    return market.fundamentals_report(_coin_ids(spark, tables_dir), details)


def unresolved_symbols(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per poll: watched symbols without fundamentals, with the reason."""
    resp = _responses(spark, tables_dir)
    ids = _coin_ids(spark, tables_dir)
    report = market.fundamentals_report(ids, R.coin_details(resp))
    polls = resp.filter(F.col("endpoint") == R.COINS).select("poll_ts").distinct()
    return market.unresolved(ids, report, polls, _prefixes(spark, tables_dir))


def latest_spot_prices(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The most recent successfully polled price per pair."""
    return market.latest_spot_prices(spot_price_scan(spark, tables_dir)).select("pair", "poll_ts", "price")


def market_cap_daily(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily market capitalisation per traded pair from the coin's polled circulating supply."""
    resp = _responses(spark, tables_dir)
    return market.daily_market_cap(symbol_daily_ohlc(spark, tables_dir), R.products(resp), R.coins(resp), R.coin_details(resp))


def feed_ticker_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Live feed against the polled market: the feed's price at each ticker's time, its age and the deviation."""
    return market.feed_check(ticker_scan(spark, tables_dir), common.parsed_klines(spark, tables_dir, dedup=False))


def coin_fundamentals_latest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Current-state table of coin fundamentals, upserted from the polls (newer poll wins)."""
    state = os.path.join(session.run_dir(spark, "coin_fundamentals_latest"), "state")
    updates = market.latest_fundamentals(R.coin_details(_responses(spark, tables_dir)))
    return market.upsert_latest(spark, state, updates, ["id"], market.FUNDAMENTALS)


def funding_rate_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """De-duplicated funding-rate history per pair, merged into a history table."""
    state = os.path.join(session.run_dir(spark, "funding_rate_history"), "state")
    return market.merge_funding_history(spark, state, funding_scan(spark, tables_dir))


def market_turnover_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The market's coins ranked by turnover in every poll, whatever currency their pairs are quoted in."""
    resp = _responses(spark, tables_dir)
    return turnover.coin_turnover(R.tickers(resp), R.products(resp))


def return_correlation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which pairs move together: the correlation of the daily returns of every two."""
    return turnover.return_correlations(session.land(turnover.daily_returns(ticker_scan(spark, tables_dir)), "daily-returns"))
