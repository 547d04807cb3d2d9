"""Size thresholds for selecting execution strategies. They do not affect results."""

from pyspark.sql import SparkSession

HOT_KEY_ROWS = "spark.hazecast.hotKeyRows"
BROADCAST_BYTES = "spark.hazecast.broadcastBytes"
HISTOGRAM_BYTES = "spark.hazecast.histogramBytes"

_DEFAULT_BYTES = str(64 << 20)


def get_hot_key_rows(spark: SparkSession) -> int | None:
    """Return the row count above which a skewed key is split across tasks.

    None means the threshold is derived from the data.
    """
    value = spark.conf.get(HOT_KEY_ROWS, None)
    return None if value is None else int(value)


def get_broadcast_bytes(spark: SparkSession) -> int:
    """Return the maximum measured size, in bytes, at which a lookup table is broadcast."""
    return int(spark.conf.get(BROADCAST_BYTES, _DEFAULT_BYTES))


def get_histogram_bytes(spark: SparkSession) -> int:
    """Return the size limit, in bytes, for collecting histogram sums to the driver.

    The limit applies to the total size of the histograms in one training pass.
    """
    return int(spark.conf.get(HISTOGRAM_BYTES, _DEFAULT_BYTES))
