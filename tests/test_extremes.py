"""Values at the edge of what a column can hold never stop a job."""

import pytest
from pyspark.sql import functions as F

from sluice.functions.timefmt import plain_double_text, utc_text
from sluice.operators.watermark import tag_late
from sluice.streaming.runner import until_done


@pytest.mark.parametrize("value, text", [
    (0.0006666666666665, "0.0006666666666665"), (1e-13, "0.0000000000001"), (1e30, "1" + "0" * 30 + ".0"),
    (-1.25e-5, "-0.0000125"), (12345678.5, "12345678.5"), (123456789.0, "123456789.0"), (-1.5e9, "-1500000000.0"),
    (21.0, "21.0"), (0.0, "0.0"), (float("nan"), "NaN"), (float("-inf"), "-Infinity"),
])
def test_doubles_as_plain_decimals(spark, value, text):
    assert spark.createDataFrame([(value,)], "x double").select(plain_double_text(F.col("x"))).first()[0] == text


def test_extreme_times(spark):
    rows = spark.createDataFrame([(2**63 - 1, 5), (0, 10_000)], "ts_ms long, watermark long")
    assert [r.is_late for r in tag_late(rows, "ts_ms", 5000).orderBy("ts_ms").collect()] == [True, False]
    assert rows.select(utc_text(F.col("ts_ms"))).orderBy("ts_ms").collect()[1][0] is None


def test_only_a_given_limit_stops_a_drained_stream():
    class Slow:
        """A query that needs longer than any limit asked for."""

        name, stopped = "slow", False

        def awaitTermination(self, timeout=None):
            return None if timeout is None else False

        def exception(self):
            return None

        def stop(self):
            self.stopped = True

    until_done(Slow())
    query = Slow()
    with pytest.raises(TimeoutError):
        until_done(query, timeout_s=0.01)
    assert query.stopped
