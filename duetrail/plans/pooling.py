"""Pre-aggregate credits, collapsing each hot key into one pool instead of one sum per payment time.

A catch-all key is credited every minute of every day, so each receipt joined to it would otherwise
fan out to all of those sums. Instead, the dated credits of each hot key are pooled and joined to
the invoices as a single row. The time-dependent values an invoice needs are looked up afterwards,
using a number of rows that is independent of the pool size. The results are exact.

A `grain` is the granularity of payment time kept during aggregation. Days outstanding only needs
`paid_time`, the time of day: elapsed days are the difference between two epoch days, minus one if
the payment's time of day is earlier than the invoice's.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_get,
    broadcast,
    call_function,
    coalesce,
    col,
    explode,
    lit,
    posexplode_outer,
    sequence,
    transform,
    when,
    xxhash64,
    zeroifnull,
)

from duetrail.functions.money import amount_days
from duetrail.functions.times import (
    SECONDS_PER_DAY,
    to_epoch_day,
    truncate_to_period,
    time_of_day,
)
from duetrail.operators.joins import (
    find_frequent_keys,
    is_broadcastable,
    join_summary,
    union_all,
)
from duetrail.operators.running import with_running_aggregates
from duetrail.plans.linking import PersistFn, unshared
from duetrail.sources.storage import materialize

GRAINS: dict[str, Callable[[Column], Column]] = {
    "paid_at": lambda paid_at: paid_at,
    "paid_on": lambda paid_at: paid_at.cast("date"),
    "paid_month": lambda paid_at: truncate_to_period(paid_at, "month"),
    "paid_quarter": lambda paid_at: truncate_to_period(paid_at, "quarter"),
    "paid_time": time_of_day,
}
# High-cardinality grains, which are set to null in pooled sums.
FINE_GRAINS = ("paid_at", "paid_on", "paid_time")
# A key with more lines than this is treated as hot and pooled.
BUSY_KEY_LINES = 64

# `credit_day` is the credit multiplied by the epoch day of its payment. `n_sums` counts how many
# times a per-key sum is included.
ADDITIVE_COLUMNS = ("n_rows", "credit", "reversed", "credit_day", "n_sums")

_MICROSECONDS = 1_000_000
_BITS_PER_DAY = (SECONDS_PER_DAY * _MICROSECONDS).bit_length()


class PooledSums(NamedTuple):
    """The `sums` with a nullable `pool` column, and the pooled terms in `held` (zero or one table)."""

    sums: DataFrame
    held: list[DataFrame]


def additive_aggs() -> list[Column]:
    """Return the aggregate expressions that merge credit terms or their partial sums."""
    sums = [F.sum(name).alias(name) for name in ADDITIVE_COLUMNS]
    return [*sums, F.max("last_paid_at").alias("last_paid_at")]


def to_credit_terms(
    lines: DataFrame, key: Sequence[str], grain: Sequence[str]
) -> DataFrame:
    """Convert each line with `paid_at` and `credit` columns into a single-row partial aggregate."""
    credit = col("credit")
    paid_at = col("paid_at")
    return lines.select(
        *key,
        *(GRAINS[name](paid_at).alias(name) for name in grain),
        lit(1).alias("n_rows"),
        credit,
        when(credit < 0, credit).alias("reversed"),
        amount_days(to_epoch_day(paid_at), credit).alias("credit_day"),
        lit(1).alias("n_sums"),
        paid_at.alias("last_paid_at"),
    )


def _sum_terms(terms: DataFrame, by: Sequence[str]) -> DataFrame:
    return terms.groupBy(*by).agg(*additive_aggs()).withColumn("n_sums", lit(1))


def sum_credits(
    lines: DataFrame, key: Sequence[str], grain: Sequence[str]
) -> DataFrame:
    """Aggregate lines with `paid_at` and `credit` columns by key and grain."""
    return _sum_terms(to_credit_terms(lines, key, grain), [*key, *grain])


def pool_busy_keys(
    terms: DataFrame, key: Sequence[str], deal: PersistFn = unshared
) -> PooledSums:
    """Aggregate terms by key and grain, setting the fine grain to null for hot keys.

    The pool ID is the value of the last key column. `deal` repartitions the terms before aggregation.
    """
    grain = [name for name in terms.columns if name in GRAINS]
    fine_grain = next((name for name in grain if name in FINE_GRAINS), None)
    hot_keys = find_frequent_keys(terms, key, BUSY_KEY_LINES) if fine_grain else None
    if hot_keys is None:
        null_pool = lit(None).cast("string")
        return PooledSums(
            _sum_terms(deal(terms), [*key, *grain]).withColumn("pool", null_pool), []
        )
    is_pooled = col("_rows").isNotNull() & col(fine_grain).isNotNull()
    flagged = terms.join(hot_keys, list(key), "left")
    flagged = flagged.withColumn("pool", when(is_pooled, col(key[-1])))
    coarsened = flagged.withColumn(fine_grain, when(~is_pooled, col(fine_grain)))
    return PooledSums(
        _sum_terms(deal(coarsened), [*key, *grain, "pool"]), [flagged.where(is_pooled)]
    )


def _dyadic_interval_ids(time: Column, bit_value: int) -> Column:
    """Return IDs of the day's dyadic intervals that precede `time` (bit value 1) or contain it (0).

    An ID encodes a bit position and all higher bits. One time is earlier than another if and only
    if it has the 0 at their first differing bit. Only in that case do they share an ID, exactly one.
    """
    micros = (time.cast("decimal(11,6)") * _MICROSECONDS).cast("bigint")
    bit_positions = sequence(lit(0), lit(_BITS_PER_DAY - 1))
    return transform(
        F.filter(bit_positions, lambda bit: bit_get(micros, bit) == bit_value),
        lambda bit: call_function("shiftright", micros, bit + 1) * _BITS_PER_DAY + bit,
    )


def with_amount_days(
    credit_sums: DataFrame,
    pooled_terms: Sequence[DataFrame],
    by: Sequence[str],
    persist: PersistFn = unshared,
) -> DataFrame:
    """Add `amount_days` since `invoiced_at` to sums by `paid_time`. `by` and `pool` identify a pool.

    A pool is first treated as paid at the end of the day. This overcounts by one day for credits
    whose time of day is earlier than the invoice's, so their amount is subtracted. The range from
    midnight to the invoice time splits into a few dyadic (power-of-two) intervals, and the pool is
    summed per interval, so that amount can be found with an equi-join.
    Each pooled row is exploded to one row per interval, and only the first keeps the original sums.
    The interval sums are broadcast unless the pools have too many distinct times of day. In that
    case `credit_sums` is shuffled and the result is passed to `persist`.
    """
    invoice_time = time_of_day(col("invoiced_at"))
    is_pooled = col("pool").isNotNull()
    day_offset = when(col("paid_time") < invoice_time, 1).otherwise(0)
    start_day = to_epoch_day(col("invoiced_at")) + day_offset
    credit_sums = credit_sums.withColumn(
        "amount_days", col("credit_day") - amount_days(start_day, col("credit"))
    )
    if not pooled_terms:
        return credit_sums

    join_key = [*by, "pool", "stretch"]
    interval_sums = (
        union_all(pooled_terms)
        .withColumn(
            "stretch",
            explode(when(is_pooled, _dyadic_interval_ids(col("paid_time"), 0))),
        )
        .groupBy(join_key)
        .agg(F.sum("credit").alias("earlier"))
    )
    prior_intervals = posexplode_outer(
        when(is_pooled, _dyadic_interval_ids(invoice_time, 1))
    )
    # Salt rows without an interval with negative IDs that never match, to avoid null-key skew.
    null_key_salt = xxhash64("invoice_no", "credit").bitwiseOR(-(2**63))
    exploded = credit_sums.select("*", prior_intervals.alias("piece", "stretch"))
    exploded = exploded.withColumn("stretch", coalesce("stretch", null_key_salt))
    sum_cols = {*ADDITIVE_COLUMNS, "amount_days", "payment_sum"}.intersection(
        credit_sums.columns
    )
    first_row_sums = {
        name: when(zeroifnull("piece") == 0, col(name)) for name in sorted(sum_cols)
    }
    overcount = col("earlier") * col("n_sums")
    corrected = coalesce(
        first_row_sums["amount_days"] - overcount,
        first_row_sums["amount_days"],
        -overcount,
    )

    def apply_correction(joined: DataFrame) -> DataFrame:
        return joined.withColumns({**first_row_sums, "amount_days": corrected}).select(
            credit_sums.columns
        )

    if is_broadcastable(
        union_all(pooled_terms).select(*by, "pool", "paid_time").distinct()
    ):
        return apply_correction(
            exploded.join(broadcast(interval_sums), join_key, "left")
        )
    return persist(
        apply_correction(join_summary(exploded, interval_sums, join_key, "left"))
    )


def with_prior_pool_sum(
    queries: DataFrame, pooled_terms: DataFrame, value: str
) -> DataFrame:
    """Add `before`: the sum of `value` over the terms in the row's `pool` paid before `until`.

    Query rows and terms are unioned and sorted by time, and each query row takes the running sum.
    """
    payments = pooled_terms.groupBy("pool", col("paid_at").alias("until")).agg(
        F.sum(value).alias("_paid")
    )
    tiebreakers = [name for name in queries.columns if name not in ("pool", "until")]
    events = materialize(union_all([queries, payments]))
    # Query rows sort before payments with the same timestamp because their `_paid` is null.
    running_sums = with_running_aggregates(
        events,
        ["pool"],
        ["until", "_paid", *tiebreakers],
        sums={"before": zeroifnull("_paid")},
    )
    return running_sums.where(col("_paid").isNull()).drop("_paid")
