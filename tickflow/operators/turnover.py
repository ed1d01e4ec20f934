"""Turnover of the market's coins, and how their prices move together, from polled tickers."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

DOLLAR = "USDT"
MIN_COMMON_DAYS = 3


def market_lists(tickers: DataFrame) -> DataFrame:
    """Tickers of whole-market lists that name their pair."""
    return tickers.where(F.col("request_key").isNull() & F.col("symbol").isNotNull())


def coin_turnover(tickers: DataFrame, products: DataFrame, dollar: str = DOLLAR) -> DataFrame:
    """Turnover, share and rank of every base asset per poll, all quote currencies converted to ``dollar``.

    A pair's assets are those last polled for it.  A quote currency is worth what its own
    pair with ``dollar`` last traded at in the same poll; without one the pair has no turnover.
    """
    one = market_lists(tickers).groupBy("poll_ts", "symbol").agg(F.max(F.struct("pos", "quote_volume", "last_price")).alias("_t"))
    one = one.select("poll_ts", "symbol", "_t.quote_volume", "_t.last_price")
    assets = (products.where("symbol is not null").groupBy("symbol")
              .agg(F.max(F.struct("poll_ts", "pos", "base", "quote")).alias("_p")).select("symbol", "_p.base", "_p.quote"))
    rates = one.where(F.endswith("symbol", F.lit(dollar))).select(
        "poll_ts", F.expr(f"left(symbol, length(symbol) - {len(dollar)})").alias("quote"), F.col("last_price").alias("_rate"))
    rate = F.when(F.col("quote") == dollar, 1.0).otherwise(F.col("_rate"))
    pairs = one.join(assets, "symbol").where("base is not null").join(rates, ["poll_ts", "quote"], "left").withColumn("_turnover", F.col("quote_volume") * rate)
    bases = pairs.groupBy("poll_ts", "base").agg(F.count("*").alias("pairs"), F.count("_turnover").alias("priced_pairs"), F.sum("_turnover").alias("turnover_usdt"))
    poll = Window.partitionBy("poll_ts")
    total = F.sum("turnover_usdt").over(poll)
    rank = F.rank().over(poll.orderBy(F.col("turnover_usdt").desc_nulls_last())).cast("long")
    return bases.select("*", F.try_divide(F.col("turnover_usdt") * 100, total).alias("share_pct"),
                        F.when(F.col("turnover_usdt").isNotNull(), rank).alias("rank"))


def daily_returns(tickers: DataFrame) -> DataFrame:
    """``symbol, day, change``: logarithm of a day's last price over that of the calendar day before."""
    price = F.col("last_price")
    last = (market_lists(tickers).where((price > 0) & (price < float("inf"))).groupBy("symbol", F.to_date("poll_ts").alias("day"))
            .agg(F.max(F.struct("poll_ts", "last_price")).alias("_p")).select("symbol", "day", F.col("_p.last_price").alias("price")))
    days = Window.partitionBy("symbol").orderBy("day")
    before = F.when(F.lag("day").over(days) == F.date_sub("day", 1), F.lag("price").over(days))
    return last.select("symbol", "day", (F.ln("price") - F.ln(before)).alias("change")).where("change is not null")


def return_correlations(returns: DataFrame, min_days: int = MIN_COMMON_DAYS) -> DataFrame:
    """Pearson's correlation of every two symbols over the days on which both have a return.

    Symbols meet by day, and the pairs of a day are reduced before they are shuffled.  There
    are as many pairs as the result has rows: the market's symbols squared, whatever the number of polls.
    """
    one, other = (returns.select("day", F.col("symbol").alias(f"symbol_{s}"), F.col("change").alias(s)) for s in "ab")
    # Spark's own corr fails where the returns of a symbol do not differ at all.
    r = F.try_divide(F.covar_pop("a", "b"), F.stddev_pop("a") * F.stddev_pop("b"))
    both = one.join(other, "day").where("symbol_a < symbol_b").groupBy("symbol_a", "symbol_b").agg(
        F.count("*").alias("days"), r.alias("_r"), *[f(c).alias(f"_{n}_{c}") for c in "ab" for n, f in (("low", F.min), ("high", F.max))])
    # Equal returns may differ in their last digits.
    varies = [F.col(f"_high_{c}") - F.col(f"_low_{c}") > 1e-12 for c in "ab"]
    return both.where(F.col("days") >= min_days).select(
        "symbol_a", "symbol_b", "days", F.when(varies[0] & varies[1], F.greatest(F.lit(-1.0), F.least(F.lit(1.0), "_r"))).alias("correlation"))
