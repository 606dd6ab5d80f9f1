"""Entry points that train and apply each model on a data directory."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from duetrail.models.anomalies import detect_anomalous_invoices
from duetrail.models.days import predict_later_invoices
from duetrail.models.forecast import forecast_collections
from duetrail.models.reversals import score_later_instruments
from duetrail.models.segments import segment_customers
from duetrail.plans.indicator import build_direct_rollup
from duetrail.plans.preparation import read_prepared
from duetrail.sources.exports import read_exports

TRAINING_CUTOFF = date(2024, 7, 1)
FORECAST_START = date(2024, 11, 4)


def predict_days_outstanding(
    spark: SparkSession, data_dir: str, cutoff: date = TRAINING_CUTOFF
) -> DataFrame:
    """Return predicted and actual days outstanding for invoices dated on or after `cutoff`."""
    return predict_later_invoices(
        build_direct_rollup(read_prepared(spark, data_dir)), cutoff
    )


def reversal_risk(
    spark: SparkSession, data_dir: str, cutoff: date = TRAINING_CUTOFF
) -> DataFrame:
    """Return reversal risk and actual outcome for instruments credited on or after `cutoff`."""
    return score_later_instruments(read_prepared(spark, data_dir), cutoff)


def customer_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster customers into four segments by payment speed, variability and frequency."""
    return segment_customers(build_direct_rollup(read_prepared(spark, data_dir)))


def weekly_collections_forecast(
    spark: SparkSession, data_dir: str, start: date = FORECAST_START
) -> DataFrame:
    """Return each account's forecast and actual collections for eight weeks from `start`."""
    return forecast_collections(read_exports(spark, data_dir, ["ledger"]).ledger, start)


def unusual_collections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank invoices whose days, amount, gap or reversals are anomalous for their customer."""
    return detect_anomalous_invoices(
        build_direct_rollup(read_prepared(spark, data_dir))
    )
