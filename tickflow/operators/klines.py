"""Kline (candle update) parsing, flattening and enrichment.

A kline payload is one JSON object ``{"e","E","s","k":{...17 fields}}``.  Each
message becomes one row: parsing never drops or multiplies rows, so the
operators are shuffle-free projections that work unchanged on streams.

Columns follow the feed's published layout: 20 typed wire columns, then 13
price, return and liquidity metrics.  Two metrics use the raw (unrounded)
high, low and volume; the others use the columns already rounded to 3
decimals.  Every division by zero gives NULL.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from ..functions import json as J
from ..functions.numbers import r3, safe_div, to_double
from ..functions.times import iso_text, ms_to_second

# Circulating supply used for market cap and NVT ratio of every symbol.
DEFAULT_SUPPLY = 18_800_000

# Wire fields of a kline payload: (output name, JSON path, kind, key name).
# kind: "text" keeps strings and number literals, "long" accepts integers and
# integer text, "bool" accepts JSON true/false only.
WIRE_FIELDS = [
    ("evt", "$.e", "text", "e"),
    ("evt_ms", "$.E", "long", "E"),
    ("sym", "$.s", "text", "s"),
    ("k_start_ms", "$.k.t", "long", "t"),
    ("k_end_ms", "$.k.T", "long", "T"),
    ("k_sym", "$.k.s", "text", "s"),
    ("k_interval", "$.k.i", "text", "i"),
    ("k_first_id", "$.k.f", "long", "f"),
    ("k_last_id", "$.k.L", "long", "L"),
    ("k_open", "$.k.o", "text", "o"),
    ("k_close", "$.k.c", "text", "c"),
    ("k_high", "$.k.h", "text", "h"),
    ("k_low", "$.k.l", "text", "l"),
    ("k_volume", "$.k.v", "text", "v"),
    ("k_trades", "$.k.n", "long", "n"),
    ("k_closed", "$.k.x", "bool", "x"),
    ("k_quote_volume", "$.k.q", "text", "q"),
    ("k_buy_volume", "$.k.V", "text", "V"),
    ("k_buy_quote_volume", "$.k.Q", "text", "Q"),
    ("k_ignore", "$.k.B", "text", "B"),
]
WIRE_COLUMNS = [name for name, *_ in WIRE_FIELDS]
# Prices and quantities: text on the wire, numbers in the enriched row.
AMOUNTS = ["k_open", "k_close", "k_high", "k_low", "k_volume", "k_quote_volume", "k_buy_volume", "k_buy_quote_volume", "k_ignore"]


def _payload_type(names: list[str]) -> StructType:
    """The payload's fields as text, called ``names`` in the order of ``WIRE_FIELDS``."""
    outer = [StructField(name, StringType()) for name, field in zip(names, WIRE_FIELDS) if not field[1].startswith("$.k.")]
    candle = [StructField(name, StringType()) for name, field in zip(names, WIRE_FIELDS) if field[1].startswith("$.k.")]
    return StructType([*outer, StructField("k", StructType(candle))])


PAYLOAD_SCHEMA = _payload_type([key for *_, key in WIRE_FIELDS])
RENAMED_PAYLOAD = _payload_type(WIRE_COLUMNS)

FLAT_COLUMNS = [
    "event_type", "event_time", "symbol", "start_time", "end_time", "kline_symbol", "interval",
    "first_trade_id", "last_trade_id", "open_price", "close_price", "high_price", "low_price",
    "volume", "number_of_trades", "is_kline_closed", "quote_asset_volume", "active_buy_volume",
    "active_buy_quote_volume", "ignore",
]
METRIC_COLUMNS = [
    "bid_ask_spread", "liquidity_ratio", "profit_margin", "roi", "price_spread_percentage",
    "market_cap", "nvtratio", "price_change", "high_low_range", "average_price", "price_spread",
    "price_range", "trade_liquidity",
]
ENRICHED_COLUMNS = FLAT_COLUMNS + METRIC_COLUMNS


def parse_klines(df: DataFrame, text_col: str = "text", keep: tuple[str, ...] = (), exact_amounts: bool = True) -> DataFrame:
    """Extract the 20 wire fields of each payload into typed, case-safe columns.

    ``text_col`` holds the decoded payload text (NULL when undecodable).  An
    unparsable payload, or one that is not strictly one JSON value, gives
    NULL in every wire column; absent keys, JSON null and wrong types give
    NULL in their column.  ``keep`` lists input columns carried along.

    One pass over the text reads all fields as text.  That loses which values stood in quotes, so a
    text or flag that is not found as expected in the payload is looked up by type; few payloads need it.
    Without ``exact_amounts`` the ``AMOUNTS`` are not looked up, which takes half the time. Read as numbers they
    are the same, but the text may spell a number in another way, or show a value that is none.
    The work is staged so that every sub-expression is computed once as its own column,
    which keeps the generated code small.  A filter on the result stays above the parse: pushed
    below, it would parse every payload a second time.  The task number stops it, as Spark moves
    no filter past a value that depends on where it runs.
    """
    raw = F.col(text_col)
    wrapped = df.select(*keep, raw.alias("_raw"), J.parse_wrapped(raw).alias("_w"))
    single = J.is_single_value(F.col("_w")) & J.closes_itself(F.col("_raw"))
    valid = wrapped.select(*keep, "_w", F.when(single, F.col("_raw")).alias("_raw"))
    # Struct fields whose names differ only by case cannot be told apart by name, so they are renamed by position.
    texts = valid.select(*keep, "_w", "_raw", F.from_json("_raw", PAYLOAD_SCHEMA).cast(RENAMED_PAYLOAD).alias("_p"),
                         F.try_variant_get("_w", "$[0].k", "struct<t:variant>").isNotNull().alias("_has_k"))
    fields = texts.select(*keep, "_w", "_raw", *[
        F.when(F.col("_has_k"), F.col(f"_p.k.{name}")).alias(name) if path.startswith("$.k.") else F.col(f"_p.{name}")
        for name, path, _, _ in WIRE_FIELDS])
    plain = [] if exact_amounts else AMOUNTS
    unclear = [field for field in WIRE_FIELDS if field[2] != "long" and field[0] not in plain]
    quote = {"text": '"', "bool": ""}
    typed = fields.select(*keep, "_w", "_raw", *WIRE_COLUMNS, *[
        F.when(~F.contains("_raw", F.concat(F.lit(f'"{key}":{quote[kind]}'), F.col(name), F.lit(quote[kind]))),
               F.schema_of_variant(F.try_variant_get("_w", "$[0]" + path[1:], "variant"))).alias(f"_t_{name}")
        for name, path, kind, key in unclear])
    literals = typed.select(*keep, "_w", *WIRE_COLUMNS, *[f"_t_{name}" for name, *_ in unclear], *[
        F.when(J.is_number_type(F.col(f"_t_{name}")), J.number_literal(F.col("_raw"), key)).alias(f"_n_{name}")
        for name, _, kind, key in unclear if kind == "text"])
    values = literals.select(*keep, F.spark_partition_id().alias("_task"), *[
        (_plain_amount(name) if name in plain else _wire_value(name, path, kind)).alias(name) for name, path, kind, _ in WIRE_FIELDS])
    return values.where("_task >= 0").select(*keep, *WIRE_COLUMNS)


def _plain_amount(name: str) -> Column:
    """An amount as text that converts to the right number; one too large for a double is read as infinity in quotes."""
    return F.when(F.col(name).isin('"Infinity"', '"-Infinity"'), F.btrim(F.col(name), F.lit('"'))).otherwise(F.col(name))


def _wire_value(name: str, path: str, kind: str) -> Column:
    """A wire field from its text, and from its type and number literal where these were looked up."""
    text = F.col(name)
    if kind == "long":
        return F.when(text.rlike(r"^-?[0-9]+$"), text.try_cast("bigint"))
    found = F.col(f"_t_{name}")
    if kind == "bool":
        return F.when(found.isNull() | (found == "BOOLEAN"), F.when(text == "true", True).when(text == "false", False))
    literal, number = F.col(f"_n_{name}"), F.try_variant_get("_w", "$[0]" + path[1:], "string")
    return (F.when(found.isNull() | (found == "STRING"), text)
            .when(literal.try_cast("double") == number.try_cast("double"), literal).when(literal.isNotNull(), number))


def compiled_apart(rows: DataFrame) -> DataFrame:
    """``rows`` unchanged and in place, with what follows compiled apart from what made them.

    Parsing alone nearly fills the code that the JVM allows a stage, so an aggregate on top
    would not compile.  A coalesce to more partitions than there are moves nothing.
    """
    return rows.coalesce(1_000_000)


def flat_columns(wire: dict[str, Column]) -> list[Column]:
    """Columns 1-20 of the enriched row from the wire columns."""
    return [
        wire["evt"].alias("event_type"),
        iso_text(ms_to_second(wire["evt_ms"])).alias("event_time"),
        wire["sym"].alias("symbol"),
        iso_text(ms_to_second(wire["k_start_ms"])).alias("start_time"),
        iso_text(ms_to_second(wire["k_end_ms"])).alias("end_time"),
        wire["k_sym"].alias("kline_symbol"),
        wire["k_interval"].alias("interval"),
        wire["k_first_id"].alias("first_trade_id"),
        wire["k_last_id"].alias("last_trade_id"),
        r3(to_double(wire["k_open"])).alias("open_price"),
        r3(to_double(wire["k_close"])).alias("close_price"),
        r3(to_double(wire["k_high"])).alias("high_price"),
        r3(to_double(wire["k_low"])).alias("low_price"),
        r3(to_double(wire["k_volume"])).alias("volume"),
        wire["k_trades"].alias("number_of_trades"),
        wire["k_closed"].alias("is_kline_closed"),
        r3(to_double(wire["k_quote_volume"])).alias("quote_asset_volume"),
        r3(to_double(wire["k_buy_volume"])).alias("active_buy_volume"),
        r3(to_double(wire["k_buy_quote_volume"])).alias("active_buy_quote_volume"),
        r3(to_double(wire["k_ignore"])).alias("ignore"),
    ]


def metric_columns(raw_high: Column, raw_low: Column, raw_volume: Column,
                   O: Column, C: Column, H: Column, L: Column, V: Column,
                   supply: Column | float = DEFAULT_SUPPLY) -> list[Column]:
    """The 13 derived metrics, in published order.

    ``raw_*`` are the unrounded wire values; ``O C H L V`` the rounded
    open, close, high, low and volume columns.  ``supply`` may be a column.
    """
    supply = supply if isinstance(supply, Column) else F.lit(float(supply))
    return [
        r3((raw_high - raw_low) / 2).alias("bid_ask_spread"),
        r3(safe_div(raw_volume, raw_high - raw_low)).alias("liquidity_ratio"),
        r3(safe_div(C - O, C)).alias("profit_margin"),
        r3(safe_div(C - O, O) * 100).alias("roi"),
        r3(safe_div(H - L, O) * 100).alias("price_spread_percentage"),
        r3(C * supply).alias("market_cap"),
        r3(safe_div(V, supply)).alias("nvtratio"),
        r3(C - O).alias("price_change"),
        r3(H - L).alias("high_low_range"),
        r3((O + C + H + L) / 4).alias("average_price"),
        r3(H - L).alias("price_spread"),
        r3(C - O).alias("price_range"),
        r3(safe_div(V, C - O)).alias("trade_liquidity"),
    ]


def normalize_klines(parsed: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Wire columns -> the first 20 enriched columns (renamed, timed, rounded)."""
    wire = {name: F.col(name) for name in WIRE_COLUMNS}
    return parsed.select(*keep, *flat_columns(wire))


def enrich_klines(parsed: DataFrame, supply: Column | float = DEFAULT_SUPPLY,
                  keep: tuple[str, ...] = (), event_ts: bool = False) -> DataFrame:
    """Wire columns -> the complete 33-column enriched row, one out per row in.

    A single projection: no shuffle and no Python, so it stays inside one
    generated stage and applies to streams as well as tables.  With
    ``event_ts`` an ``event_ts`` timestamp column (event time, whole seconds)
    is added for time bucketing.
    """
    wire = {name: F.col(name) for name in WIRE_COLUMNS}
    extra = [ms_to_second(wire["evt_ms"]).alias("event_ts")] if event_ts else []
    keep = (*keep, "event_ts") if event_ts else keep
    flat = parsed.select(
        *keep[:len(keep) - len(extra)], *extra, *flat_columns(wire),
        to_double(F.col("k_high")).alias("_h"),
        to_double(F.col("k_low")).alias("_l"),
        to_double(F.col("k_volume")).alias("_v"),
    )
    metrics = metric_columns(
        F.col("_h"), F.col("_l"), F.col("_v"),
        F.col("open_price"), F.col("close_price"), F.col("high_price"), F.col("low_price"),
        F.col("volume"), supply)
    return flat.select(*keep, *FLAT_COLUMNS, *metrics)


def enrich_payloads(df: DataFrame, text_col: str = "text", keep: tuple[str, ...] = (),
                    supply: Column | float = DEFAULT_SUPPLY, event_ts: bool = False) -> DataFrame:
    """Decoded payload text -> the 33-column enriched row (parse + enrich)."""
    return enrich_klines(parse_klines(df, text_col, keep, exact_amounts=False), supply, keep, event_ts)


def enriched_schema(spark: SparkSession) -> StructType:
    """Names and types of the 33 enriched columns."""
    empty = spark.createDataFrame([], "text string")
    return enrich_payloads(empty, "text", ()).select(*ENRICHED_COLUMNS).schema
