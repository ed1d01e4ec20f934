"""Chart indicators of candles: moving averages, relative strength and Bollinger bands.

Each value follows from the one before it, so the candles of a symbol and interval pass in
order through one task, which keeps the running values and the last ``WINDOW`` closes only.
"""

from __future__ import annotations

import math
from collections import deque

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

EMA_SPANS = (12, 26)
RSI_SPAN = 14
WINDOW = 20
KEYS = ["symbol", "interval"]
RESULT = ["ema_12", "ema_26", "rsi_14", "sma_20", "band_upper", "band_lower"]


class Running:
    """The indicators of one series, close by close."""

    def __init__(self, close: float):
        self.before, self.emas, self.gain, self.loss = close, [close] * len(EMA_SPANS), 0.0, 0.0
        self.closes: deque[float] = deque(maxlen=WINDOW)

    def add(self, close: float) -> tuple:
        change, self.before = close - self.before, close
        self.emas = [e + 2 / (n + 1) * (close - e) for e, n in zip(self.emas, EMA_SPANS)]
        self.gain += (max(change, 0.0) - self.gain) / RSI_SPAN
        self.loss += (max(-change, 0.0) - self.loss) / RSI_SPAN
        self.closes.append(close)
        moved = self.gain + self.loss
        rsi = 100 * self.gain / moved if moved else None
        if len(self.closes) < WINDOW:
            return *self.emas, rsi, None, None, None
        mean = math.fsum(self.closes) / WINDOW
        spread = 2 * math.sqrt(math.fsum((c - mean) ** 2 for c in self.closes) / WINDOW)
        return *self.emas, rsi, mean, mean + spread, mean - spread


def technical_indicators(candles: DataFrame) -> DataFrame:
    """Every candle with a finite close above 0, with its indicators; an average is NULL for the first ``WINDOW - 1`` candles."""
    close = F.col("close")
    rows = candles.where((close > 0) & (close < float("inf"))).select(*KEYS, "start_time", "close")

    def run(batches):
        key, series = None, None
        for batch in batches:
            found = []
            for *this, value in zip(*(batch.column(c).to_pylist() for c in [*KEYS, "close"])):
                if this != key:
                    key, series = this, Running(value)
                found.append(series.add(value))
            columns = zip(*found) if found else [()] * len(RESULT)
            yield pa.RecordBatch.from_arrays([*batch.columns, *(pa.array(c, pa.float64()) for c in columns)], [*batch.schema.names, *RESULT])

    schema = "symbol string, interval string, start_time timestamp, close double, " + ", ".join(f"{c} double" for c in RESULT)
    return rows.repartition(*KEYS).sortWithinPartitions(*KEYS, "start_time").mapInArrow(run, schema)
