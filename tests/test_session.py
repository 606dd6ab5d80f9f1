"""Tests for concurrent actions and temporary session settings."""

import time

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import xxhash64

from duetrail.session import default_settings, run_concurrently


def test_run_concurrently_preserves_action_order(spark):
    assert run_concurrently(spark, [spark.range(n).count for n in (30, 1, 2)]) == [
        30,
        1,
        2,
    ]
    assert run_concurrently(spark, []) == []


def test_failure_cancels_other_actions(spark):
    def failing_action():
        raise LookupError("the real cause")

    slow_action = (
        spark.range(10**11, numPartitions=2).agg(F.max(xxhash64("id"))).collect
    )
    start = time.monotonic()
    with pytest.raises(LookupError, match="the real cause"):
        run_concurrently(spark, [slow_action, failing_action])
    assert time.monotonic() - start < 30


def test_default_settings_keep_existing_values_and_are_unset_on_exit(spark):
    session = spark.newSession()
    session.conf.set("duetrail.given", "mine")
    with default_settings(
        session, {"duetrail.given": "default", "duetrail.unset": "default"}
    ):
        assert session.conf.get("duetrail.given") == "mine"
        assert session.conf.get("duetrail.unset") == "default"
    assert session.conf.get("duetrail.given") == "mine"
    assert session.conf.get("duetrail.unset", None) is None
