"""Daily forecasts of new contracts per group."""

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from allotra.functions.clock import to_utc_date
from allotra.keys import GROUP_KEYS, MARKET_KEYS
from allotra.staging import broadcast_if_small


def forecast_arrivals(
    events: DataFrame, first_day: date, last_day: date, days_ahead: int = 14
) -> DataFrame:
    """Return daily ``forecast`` and ``actual`` (to date) openings per group after ``last_day``.

    The model is fitted only on the valid ``events`` from ``first_day`` to ``last_day``. Individual
    groups are too sparse to model, so weekday levels and a shared growth rate are fitted across
    all groups, and the forecast volume is split by each group's historical share.
    """
    daily_openings = broadcast_if_small(
        events.filter("change_kind = 'open'")
        .dropna(subset=list(MARKET_KEYS))
        .groupBy(*GROUP_KEYS, to_utc_date("changed_at").alias("day"))
        .agg(F.count_distinct("event_id").alias("openings"))
    )
    training = daily_openings.filter(F.col("day").between(first_day, last_day))
    calendar = events.sparkSession.range(1).select(
        _explode_date_range(first_day, last_day), F.lit(0).alias("openings")
    )
    day_number = F.datediff("day", F.lit(first_day))
    weekday_stats = broadcast_if_small(
        training.select("day", "openings")
        .union(calendar)
        .groupBy("day")
        .agg(F.sum("openings").alias("openings"))
        .groupBy(F.weekday("day").alias("weekday"))
        .agg(
            F.sum("openings").alias("volume"),
            F.avg("openings").alias("level"),
            F.avg(day_number).alias("middle_day"),
            F.regr_sxy("openings", day_number).alias("covariation"),
            F.regr_sxx("openings", day_number).alias("variation"),
        )
    )
    # Least-squares estimate of growth in: openings = level * (1 + growth * (day - middle_day)).
    growth = weekday_stats.agg(
        F.expr(
            "coalesce(try_divide(sum(level * covariation), sum(level * level * variation)), 0)"
        )
    ).scalar()
    share = F.col("group_volume") / weekday_stats.agg(F.sum("volume")).scalar()
    expected = (
        share * F.col("level") * (1 + growth * (day_number - F.col("middle_day")))
    )

    return (
        training.groupBy(*GROUP_KEYS)
        .agg(F.sum("openings").alias("group_volume"))
        .select(
            "*",
            _explode_date_range(
                last_day + timedelta(1), last_day + timedelta(days_ahead)
            ),
        )
        .join(weekday_stats, F.weekday("day") == F.col("weekday"), "left")
        .join(daily_openings, [*GROUP_KEYS, "day"], "left")
        .select(
            *GROUP_KEYS,
            F.col("day").alias("forecast_day"),
            F.expr("coalesce(openings, 0) AS actual"),
            F.greatest(expected, F.lit(0.0)).alias("forecast"),
        )
    )


def _explode_date_range(first_day: date, last_day: date) -> Column:
    return F.explode(F.sequence(F.lit(first_day), F.lit(last_day))).alias("day")
