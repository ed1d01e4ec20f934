"""The console output of a micro-batch."""

from tickflow.sinks import archive


def test_console_takes_no_rows_to_the_driver(spark, monkeypatch):
    def refuse(*_, **__):
        raise AssertionError("rows were sent to the driver")

    rows = spark.range(5)
    for method in ("toLocalIterator", "collect", "toPandas", "toArrow"):
        monkeypatch.setattr(type(rows), method, refuse)
    archive.print_rows(rows, 0)
