"""Replay historical data through a streaming job to bootstrap or rebuild its tables."""

from __future__ import annotations

from collections.abc import Mapping
from functools import partial
from itertools import pairwise

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import zeroifnull

from duetrail.operators.joins import union_all
from duetrail.session import run_concurrently
from duetrail.streaming.runner import StreamJob, open_stream


def backfill(
    job: StreamJob,
    history: Mapping[str, DataFrame],
    landing_dir: str,
    offset_col: Column,
    num_batches: int = 3,
) -> None:
    """Write `history` unchanged to `landing_dir`/<input> in batches, running the job after each.

    Batches are equal-width, ascending ranges of `offset_col`, which must be a non-null integer.
    The files within a range are unordered, so each range is processed as a single micro-batch.
    """
    offsets = union_all(
        history[name].select(offset_col.alias("at")) for name in job.inputs
    )
    min_offset, max_offset = offsets.agg(
        zeroifnull(F.min("at")), zeroifnull(F.max("at"))
    ).first()
    boundaries = [
        min_offset + (max_offset + 1 - min_offset) * i // num_batches
        for i in range(num_batches + 1)
    ]
    folders = {name: f"{landing_dir}/{name}" for name in job.inputs}
    for start, next_start in pairwise(dict.fromkeys(boundaries)):
        in_batch = offset_col.between(start, next_start - 1)
        write_actions = [
            partial(history[name].where(in_batch).write.parquet, folder, mode="append")
            for name, folder in folders.items()
        ]
        run_concurrently(job.spark, write_actions)
        job.run(
            *(
                open_stream(job.spark, *name_and_folder, bounded=False)
                for name_and_folder in folders.items()
            )
        )
