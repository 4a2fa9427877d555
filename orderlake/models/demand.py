"""Forecast daily unit sales per category.

Individual categories are noisy, so the forecast is top-down: the recent shop-wide level, times a
day-of-week seasonal factor, times the category's recent share. The level and seasonal factors are
medians, which makes them robust to outliers such as bulk orders or holiday weeks.
"""

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    date_add,
    date_diff,
    explode,
    floor,
    lit,
    median,
    pmod,
    posexplode,
    sequence,
    when,
)

from orderlake.functions.money import ratio
from orderlake.functions.text import or_default
from orderlake.workspace import materialize

_LEVEL_DAYS = 28
_SHARE_HALF_LIFE_DAYS = 90


def forecast_demand(
    order_lines: DataFrame, start_date: date, horizon_days: int = 28
) -> DataFrame:
    """Forecast `horizon_days` days from `start_date`, using only earlier order lines.

    Each row also includes the actual quantity and a seasonal naive baseline that repeats the last week.
    """
    day = col("day")
    daily_units = order_lines.groupBy(
        "category", date_diff("order_date", lit(start_date)).alias("day")
    )
    daily_units = materialize(
        daily_units.agg(F.sum("quantity").alias("units")), "daily_units"
    )
    history = daily_units.filter(day < 0)

    weights = history.groupBy("category").agg(
        F.sum(col("units") * 2 ** (day / _SHARE_HALF_LIFE_DAYS)).alias("weight")
    )
    shares = weights.select(
        "category",
        ratio(col("weight"), weights.select(F.sum("weight")).scalar()).alias("share"),
    )
    last_week = history.filter(day >= -7).select(
        "category", (day + 7).alias("weekday"), col("units").alias("naive")
    )
    return (
        shares.withColumn("day", explode(sequence(lit(0), lit(horizon_days - 1))))
        .withColumn("weekday", day % 7)
        .join(_forecast_weekday_totals(history), "weekday", "left")
        .join(daily_units, ["category", "day"], "left")
        .join(last_week, ["category", "weekday"], "left")
        .select(
            "category",
            date_add(lit(start_date), day).alias("sales_date"),
            or_default("units", 0).alias("actual_quantity"),
            or_default("naive", 0).alias("naive_quantity"),
            or_default(col("share") * col("expected"), 0).alias("forecast_quantity"),
        )
    )


def _forecast_weekday_totals(history: DataFrame) -> DataFrame:
    """Return the `expected` shop-wide units per `weekday`, where weekday 0 is the first forecast day."""
    day, units = col("day"), col("units")
    weekday_sums = [
        F.sum(when(pmod(day, lit(7)) == weekday, units).otherwise(0))
        for weekday in range(7)
    ]
    daily = (
        history.groupBy(floor(day / 7).alias("week"))
        .agg(array(*weekday_sums).alias("days"), (F.sum(units) / 7).alias("week_mean"))
        .select("week", "week_mean", posexplode("days").alias("weekday", "units"))
        .withColumn(
            "factor",
            median(units / col("week_mean")).over(Window.partitionBy("weekday")),
        )
    )
    recent_days = daily.filter(col("week") >= -_LEVEL_DAYS // 7)
    # Weeks without sales have no rows here, so scale the level down proportionally.
    level = recent_days.select(
        median(ratio(units, col("factor"))) * count("*") / _LEVEL_DAYS
    ).scalar()
    return (
        daily.select("weekday", "factor")
        .distinct()
        .select("weekday", (col("factor") * level).alias("expected"))
    )
