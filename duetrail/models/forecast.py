"""Forecast each account's weekly net collections.

A forecast is the account's recent weekly mean times a seasonal factor: the ratio of the same weeks
a year ago to the weeks preceding them. A single account's data is too noisy to show seasonality,
so the factor is computed across all accounts.
"""

from __future__ import annotations

from collections.abc import Mapping
from datetime import date, timedelta
from statistics import fmean

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    date_add,
    datediff,
    floor,
    greatest,
    least,
    lit,
    posexplode,
)

from duetrail.functions.money import total
from duetrail.sources.storage import materialize

LEVEL_WEEKS = 26
WEEKS_PER_YEAR = 52
# Last year's week is averaged with this many weeks on either side.
SMOOTHING_WEEKS = 2
LEAST_FACTOR, GREATEST_FACTOR = 0.5, 2.0


def compute_seasonal_factors(history: Mapping[int, float], horizon: int) -> list[float]:
    """Compute seasonal factors for weeks 0 to `horizon` - 1.

    `history` maps negative week offsets to weekly totals. All factors are 1 unless it covers last
    year's baseline window and that window's mean is positive.
    """

    def prior_year_mean(weeks: range) -> float:
        return fmean(history.get(week - WEEKS_PER_YEAR, 0.0) for week in weeks)

    level = prior_year_mean(range(-LEVEL_WEEKS, 0))
    if level <= 0 or min(history) > -LEVEL_WEEKS - WEEKS_PER_YEAR:
        return [1.0] * horizon
    windows = (
        range(week - SMOOTHING_WEEKS, week + SMOOTHING_WEEKS + 1)
        for week in range(horizon)
    )
    return [
        min(max(prior_year_mean(weeks) / level, LEAST_FACTOR), GREATEST_FACTOR)
        for weeks in windows
    ]


def forecast_collections(ledger: DataFrame, start: date, horizon: int = 8) -> DataFrame:
    """Return forecast and actual collections for `horizon` weeks from the Monday of `start`'s week.

    The forecasts use only ledger lines paid before that Monday.
    """
    monday = lit(start - timedelta(days=start.weekday()))
    week = col("week")
    weekly_totals = materialize(
        ledger.dropna(subset=["account_name", "paid_at", "credit"])
        .withColumn("week", floor(datediff(col("paid_at").cast("date"), monday) / 7))
        .groupBy("account_name", week)
        .agg(F.sum("credit").alias("credit"))
    )
    # Bucket older weeks together, so the driver collects at most 18 months of totals.
    week_bucket = greatest(week, lit(-LEVEL_WEEKS - WEEKS_PER_YEAR - 1))
    history = (
        weekly_totals.where(week < 0)
        .groupBy(week_bucket)
        .agg(F.sum("credit").cast("double"))
    )
    factors = compute_seasonal_factors(dict(history.collect()), horizon)

    history_weeks = least(-F.min(week), lit(LEVEL_WEEKS))
    accounts = weekly_totals.groupBy("account_name").agg(
        total("credit", week.between(-LEVEL_WEEKS, -1)).cast("double").alias("recent"),
        history_weeks.alias("weeks_known"),
        array(*(total("credit", week == offset) for offset in range(horizon))).alias(
            "actuals"
        ),
    )
    level = col("recent") / col("weeks_known")
    return (
        accounts.where(col("weeks_known") > 0)
        .select("*", posexplode("actuals").alias("week", "actual_credit"))
        .select(
            "account_name",
            date_add(monday, week * 7).alias("week_start"),
            "actual_credit",
            (level * lit(factors)[week]).alias("forecast_credit"),
        )
    )
