"""Registry of built-in queries. Each takes a session and a data folder, and returns a DataFrame.

A data folder contains each export as `<name>.parquet`, plus `uploads.parquet` and
`selections.parquet` for the queries that need them.
"""

from __future__ import annotations

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from duetrail.analysis import queries as analysis
from duetrail.audit import queries as audit
from duetrail.models import queries as models
from duetrail.plans import queries as plans
from duetrail.quality import queries as quality
from duetrail.streaming import queries as streaming
from duetrail.workbooks import queries as workbooks

Query = Callable[[SparkSession, str], DataFrame]

QUERIES: dict[str, Query] = {
    name: function
    for module in (plans, workbooks, analysis, audit, quality, models, streaming)
    for name, function in inspect.getmembers(module, inspect.isfunction)
    if function.__module__ == module.__name__ and not name.startswith("_")
}
