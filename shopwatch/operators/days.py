"""Distinguish regular traffic days from low-volume outlier days."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

MIN_VOLUME_SHARE = 0.05


def with_regular_day_flag(
    days: DataFrame, volume_col: str, min_share: float = MIN_VOLUME_SHARE
) -> DataFrame:
    """Add ``regular``, true for days with at least `min_share` of the typical daily volume.

    `days` has one row per day. The typical volume is the event-weighted mean of `volume_col`, which
    is robust to even a large number of near-empty days.
    """
    volume = F.col(volume_col).cast("double")
    all_days = Window.partitionBy()
    typical_volume = F.try_divide(
        F.sum(volume * volume).over(all_days), F.sum(volume).over(all_days)
    )
    return days.withColumn("regular", volume >= typical_volume * min_share)
