"""Daily revenue forecasting by region."""

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderlens.functions.money import total
from orderlens.sales.summary import total_revenue
from orderlens.workspace import materialize

_RECENT_DAYS = 28
# Exactly 52 weeks, so that weekdays align year over year.
_YEAR_DAYS = 364
# Pseudo-count of orders that shrinks each ratio towards 1 (no effect).
_PRIOR_ORDERS = 100


def revenue_forecast(clean_df: DataFrame, cutoff: str, horizon: int = 28) -> DataFrame:
    """Return actual, baseline and forecast revenue per region and day, starting at ``cutoff``.

    The baseline is the recent daily mean. The forecast uses only orders before the cutoff and
    multiplies the region's level by a weekday factor and a seasonal factor (the change between the
    same two periods a year earlier). Both factors come from order counts across all regions, which
    are far less noisy than a single region's revenue.
    """
    if horizon < 1:
        raise ValueError(f"The horizon is at least one day, not {horizon}")
    start_date = F.lit(date.fromisoformat(cutoff))
    day = F.col("day")
    daily_df = materialize(
        clean_df.groupBy("region", F.datediff("order_date", start_date).alias("day"))
        .agg(F.count("*").alias("orders"), total_revenue())
        .filter(day < horizon)
    )
    history_df = daily_df.filter(day < 0)

    # The level is the recent daily order count times the region's long-run average order value,
    # so that a few large orders do not skew the forecast.
    avg_order_value = F.greatest(
        F.sum("revenue").cast("double") / F.sum("orders"), F.lit(0.0)
    )
    regions_df = history_df.groupBy("region").agg(
        (
            _sum_over_days("revenue", -_RECENT_DAYS, 0).cast("double") / _RECENT_DAYS
        ).alias("baseline"),
        (
            _sum_over_days("orders", -_RECENT_DAYS, 0) / _RECENT_DAYS * avg_order_value
        ).alias("level"),
    )
    factor = F.get(F.lit(_daily_factors(history_df, horizon)), day % 7)
    return (
        regions_df.withColumn(
            "day", F.explode(F.sequence(F.lit(0), F.lit(horizon - 1)))
        )
        .join(daily_df, ["region", "day"], "left")
        .select(
            "region",
            F.date_add(start_date, day).alias("forecast_date"),
            F.zeroifnull("revenue").alias("actual"),
            "baseline",
            (F.col("level") * factor).alias("forecast"),
        )
    )


def _daily_factors(history_df: DataFrame, horizon: int) -> list[float]:
    """Return the combined weekday and seasonal factors for the cutoff day and the next six days."""
    season_days = min(horizon, _YEAR_DAYS)
    year_ago = -_YEAR_DAYS
    weekday_aggs = [
        total(F.when(F.pmod("day", F.lit(7)) == n, F.col("orders"))) for n in range(7)
    ]
    first_day, orders_before, orders_after, *weekday_counts = history_df.agg(
        F.zeroifnull(F.min("day")),
        _sum_over_days("orders", year_ago - _RECENT_DAYS, year_ago),
        _sum_over_days("orders", year_ago, year_ago + season_days),
        *weekday_aggs,
    ).first()

    has_last_year = first_day <= year_ago - _RECENT_DAYS
    seasonality = (
        _smoothed_ratio(orders_after * _RECENT_DAYS / season_days, orders_before)
        if has_last_year
        else 1.0
    )
    return [
        seasonality * _smoothed_ratio(count, sum(weekday_counts) / 7)
        for count in weekday_counts
    ]


def _sum_over_days(column: str, start_day: int, end_day: int) -> Column:
    return total(F.when(F.col("day").between(start_day, end_day - 1), F.col(column)))


def _smoothed_ratio(observed: float, expected: float) -> float:
    return (observed + _PRIOR_ORDERS) / (expected + _PRIOR_ORDERS)
