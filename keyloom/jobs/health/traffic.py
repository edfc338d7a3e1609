"""Day-ahead forecasting of hourly topic load."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from keyloom.functions.times import HOUR, floor_div, slot, time_bucket_start
from keyloom.sources.tables import ID_TOPICS, read_topics

_HOURS_PER_DAY = 24


def backtest_last_day(records: DataFrame) -> DataFrame:
    """Return actual and forecast hourly record counts for the last UTC day of each ``topic``.

    The forecast is the mean count for that hour of day over all earlier days, including days with
    no records. Topics with no earlier day are omitted.
    """
    hourly = records.groupBy("topic", slot("ts", HOUR).alias("hour")).count()
    day = floor_div(F.col("hour"), _HOURS_PER_DAY)
    # Window partitions stay small: each topic has one row per hour, regardless of record volume.
    topic_window = Window.partitionBy("topic")
    hourly = hourly.select(
        "topic",
        F.max(day).over(topic_window).alias("test_day"),
        (F.max(day).over(topic_window) - F.min(day).over(topic_window)).alias(
            "training_days"
        ),
        F.pmod("hour", F.lit(_HOURS_PER_DAY)).alias("hour_of_day"),
        day.alias("day"),
        "count",
    ).filter("training_days > 0")
    group_keys = ["topic", "test_day", "training_days"]
    all_hours = F.explode(F.sequence(F.lit(0), F.lit(_HOURS_PER_DAY - 1))).alias(
        "hour_of_day"
    )

    def sum_if(condition: str) -> Column:
        return F.zeroifnull(F.sum(F.when(F.expr(condition), F.col("count"))))

    return (
        hourly.unionByName(
            hourly.select(group_keys).distinct().select("*", all_hours), True
        )
        .groupBy(*group_keys, "hour_of_day")
        .agg(
            sum_if("day = test_day").alias("records"),
            sum_if("day < test_day").alias("trained_on"),
        )
        .select(
            "topic",
            time_bucket_start(
                F.col("test_day") * _HOURS_PER_DAY + F.col("hour_of_day"), HOUR
            ).alias("hour_start"),
            "records",
            (F.col("trained_on") / F.col("training_days")).alias("forecast"),
        )
    )


def traffic_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the forecast and actual hourly load of the three ID topics on their last day."""
    return backtest_last_day(read_topics(spark, data_dir, ID_TOPICS))
