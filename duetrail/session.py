"""Helpers for creating a Spark session and running concurrent actions on it."""

from __future__ import annotations

import re
import uuid
from collections.abc import Callable, Iterable, Iterator, Mapping
from concurrent.futures import FIRST_EXCEPTION, ThreadPoolExecutor, wait
from contextlib import contextmanager
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

T = TypeVar("T")

SHUFFLE_PARTITIONS = "spark.sql.shuffle.partitions"
# When set, AQE uses this as the initial partition count instead of the shuffle partitions.
INITIAL_PARTITIONS = "spark.sql.adaptive.coalescePartitions.initialPartitionNum"
SCAN_PARTITIONS = "spark.sql.files.minPartitionNum"

# Cluster and command-line settings take precedence over these defaults.
RUNTIME_DEFAULTS = {
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.sql.session.timeZone": "UTC",
}
STARTUP_SETTINGS = {
    # A single report generates more classes than the default codegen cache size of 100.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Capturing a call site for every column expression slows down plan construction.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def apply_default_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> list[str]:
    """Apply any `settings` not already set on the session and return the applied keys."""
    unset_keys = [key for key in settings if spark.conf.get(key, None) is None]
    for key in unset_keys:
        spark.conf.set(key, settings[key])
    return unset_keys


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Return a session tuned for the jobs. Job results do not depend on this tuning."""
    builder = SparkSession.builder.appName("duetrail")
    if master:
        builder = builder.master(master)
    spark = builder.config(map={**STARTUP_SETTINGS, **(settings or {})}).getOrCreate()
    apply_default_settings(spark, RUNTIME_DEFAULTS)
    return spark


def is_local(spark: SparkSession) -> bool:
    """Return whether the session runs in local mode."""
    return re.fullmatch(r"local(\[.*\])?", spark.sparkContext.master) is not None


def get_task_count(spark: SparkSession) -> int:
    """Return the target tasks per stage: the shuffle partition count, and at least one per core.

    Spark's default of 200 partitions is meant for a cluster and is ignored in local mode.
    """
    cores = spark.sparkContext.defaultParallelism
    min_tasks = max(int(spark.conf.get(INITIAL_PARTITIONS, None) or 0), cores)
    if is_local(spark) and spark.conf.get(SHUFFLE_PARTITIONS, None) is None:
        return min_tasks
    return max(int(spark.conf.get(SHUFFLE_PARTITIONS)), min_tasks)


def run_concurrently(
    spark: SparkSession, actions: Iterable[Callable[[], T]]
) -> list[T]:
    """Run a few independent Spark actions concurrently to make use of idle cores.

    If one fails, the others are cancelled and its error is raised.
    """
    actions, sc, job_tag = list(actions), spark.sparkContext, uuid.uuid4().hex

    def run_with_tag(action: Callable[[], T]) -> T:
        sc.addJobTag(job_tag)
        return action()

    with ThreadPoolExecutor(max(len(actions), 1)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(run_with_tag), action)
            for action in actions
        ]
        finished, running = wait(futures, return_when=FIRST_EXCEPTION)
        while running:
            sc.cancelJobsWithTag(job_tag)
            running = wait(running, timeout=1).not_done
    for future in finished:
        future.result()
    return [future.result() for future in futures]


@contextmanager
def default_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Apply any `settings` not already set on the session, and unset them on exit."""
    applied_keys = apply_default_settings(spark, settings)
    try:
        yield
    finally:
        for key in applied_keys:
            spark.conf.unset(key)
