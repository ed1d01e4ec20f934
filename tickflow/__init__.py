"""tickflow: Spark-native analytics for cryptocurrency market-data feeds.

Raw topic messages carrying candle ("kline") updates, polled REST responses,
container logs and time-series points are turned into typed tables, dashboard
panels, market snapshots and watchlist reports with DataFrame and Structured
Streaming operators.  Every operator is a plain ``DataFrame -> DataFrame`` or
``Column -> Column`` function, so the same code serves batch and streaming
input.
"""

__version__ = "0.1.0"
