"""Plain-Python versions of the feed rules, row by row, for comparison in tests."""

from __future__ import annotations

import datetime as dt
import json
import math
import re
from decimal import ROUND_HALF_UP, Decimal

NUMBER_RE = r'-?(?:0|[1-9][0-9]*)(?:\.[0-9]+)?(?:[eE][-+]?[0-9]+)?'


def _reject_constant(name):
    raise ValueError(name)


def decode(value: bytes | None) -> str | None:
    if value is None:
        return None
    try:
        return bytes(value).decode("utf-8")
    except UnicodeDecodeError:
        return None


def loads(text: str | None):
    """Strict JSON: returns (ok, value)."""
    if text is None:
        return False, None
    try:
        return True, json.loads(text, parse_constant=_reject_constant)
    except (ValueError, RecursionError):
        return False, None


def _get(obj, path):
    cur = obj
    for part in path:
        if not isinstance(cur, dict) or part not in cur:
            return None
        cur = cur[part]
    return cur


def as_long(x):
    if isinstance(x, bool):
        return None
    if isinstance(x, int):
        return x if -2**63 <= x < 2**63 else None
    if isinstance(x, str) and re.fullmatch(r"-?[0-9]+", x):
        v = int(x)
        return v if -2**63 <= v < 2**63 else None
    return None


def as_text(x, raw: str, key: str):
    if isinstance(x, bool) or x is None:
        return None
    if isinstance(x, str):
        return x
    if isinstance(x, (int, float)):
        m = re.search('"' + key + r'"\s*:\s*(' + NUMBER_RE + ')', raw)
        return m.group(1) if m else None
    return None


def as_bool(x):
    return x if isinstance(x, bool) else None


WIRE = [
    ("evt", ("e",), "text"), ("evt_ms", ("E",), "long"), ("sym", ("s",), "text"),
    ("k_start_ms", ("k", "t"), "long"), ("k_end_ms", ("k", "T"), "long"), ("k_sym", ("k", "s"), "text"),
    ("k_interval", ("k", "i"), "text"), ("k_first_id", ("k", "f"), "long"), ("k_last_id", ("k", "L"), "long"),
    ("k_open", ("k", "o"), "text"), ("k_close", ("k", "c"), "text"), ("k_high", ("k", "h"), "text"),
    ("k_low", ("k", "l"), "text"), ("k_volume", ("k", "v"), "text"), ("k_trades", ("k", "n"), "long"),
    ("k_closed", ("k", "x"), "bool"), ("k_quote_volume", ("k", "q"), "text"),
    ("k_buy_volume", ("k", "V"), "text"), ("k_buy_quote_volume", ("k", "Q"), "text"),
    ("k_ignore", ("k", "B"), "text"),
]


def parse_kline(value: bytes | None) -> dict:
    text = decode(value)
    ok, obj = loads(text)
    out = {}
    for name, path, kind in WIRE:
        x = _get(obj, path) if ok else None
        if kind == "long":
            out[name] = as_long(x)
        elif kind == "bool":
            out[name] = as_bool(x)
        else:
            out[name] = as_text(x, text, path[-1]) if ok else None
    return out


def to_double(s):
    if s is None:
        return None
    try:
        return float(s)
    except ValueError:
        return None


def r3(x):
    if x is None:
        return None
    if math.isnan(x) or math.isinf(x):
        return x
    return float(Decimal(repr(x)).quantize(Decimal("0.001"), rounding=ROUND_HALF_UP))


def div(a, b):
    if a is None or b is None or b == 0:
        return None
    return a / b


def sub(a, b):
    return None if a is None or b is None else a - b


def mul(a, b):
    return None if a is None or b is None else a * b


def iso(ms):
    if ms is None:
        return None
    secs = int(ms / 1000) if ms >= 0 else -int(-ms / 1000)
    secs = ms // 1000 if ms >= 0 else -((-ms) // 1000)
    return (dt.datetime(1970, 1, 1) + dt.timedelta(seconds=secs)).strftime("%Y-%m-%dT%H:%M:%SZ")


def enrich(value: bytes | None, supply: float = 18_800_000.0) -> dict:
    w = parse_kline(value)
    O, C, H, L, V = (r3(to_double(w[k])) for k in ("k_open", "k_close", "k_high", "k_low", "k_volume"))
    h, l, v = (to_double(w[k]) for k in ("k_high", "k_low", "k_volume"))
    row = {
        "event_type": w["evt"], "event_time": iso(w["evt_ms"]), "symbol": w["sym"],
        "start_time": iso(w["k_start_ms"]), "end_time": iso(w["k_end_ms"]),
        "kline_symbol": w["k_sym"], "interval": w["k_interval"],
        "first_trade_id": w["k_first_id"], "last_trade_id": w["k_last_id"],
        "open_price": O, "close_price": C, "high_price": H, "low_price": L, "volume": V,
        "number_of_trades": w["k_trades"], "is_kline_closed": w["k_closed"],
        "quote_asset_volume": r3(to_double(w["k_quote_volume"])),
        "active_buy_volume": r3(to_double(w["k_buy_volume"])),
        "active_buy_quote_volume": r3(to_double(w["k_buy_quote_volume"])),
        "ignore": r3(to_double(w["k_ignore"])),
    }
    hl = sub(h, l)
    row.update({
        "bid_ask_spread": r3(div(hl, 2.0) if hl is not None else None),
        "liquidity_ratio": r3(div(v, hl)),
        "profit_margin": r3(div(sub(C, O), C)),
        "roi": r3(mul(div(sub(C, O), O), 100.0)),
        "price_spread_percentage": r3(mul(div(sub(H, L), O), 100.0)),
        "market_cap": r3(mul(C, supply)),
        "nvtratio": r3(div(V, supply)),
        "price_change": r3(sub(C, O)),
        "high_low_range": r3(sub(H, L)),
        "average_price": r3(None if None in (O, C, H, L) else (O + C + H + L) / 4),
        "price_spread": r3(sub(H, L)),
        "price_range": r3(sub(C, O)),
        "trade_liquidity": r3(div(V, sub(C, O))),
    })
    return row


def same(a, b, rel=1e-9) -> bool:
    """Equality with NULL == NULL and a relative tolerance for floats."""
    if a is None or (isinstance(a, float) and math.isnan(a)):
        return b is None or (isinstance(b, float) and math.isnan(b))
    if b is None or (isinstance(b, float) and math.isnan(b)):
        return False
    if isinstance(a, float) or isinstance(b, float):
        return math.isclose(float(a), float(b), rel_tol=rel, abs_tol=1e-12)
    return a == b
