"""Row-level lineage from each invoice of the full report to its export rows, with their totals.

A detail row is one join path: application, receipt, entry, entry line, credit. The totals of an
export row are summed over all paths through it. Most applications have a few paths, which are
enumerated and aggregated. For an invoice with a high-fan-out application, the sum is factorized:
the number of paths from the invoice to the row, times the credit metrics downstream of it. A
forward pass counts paths from the invoices to the credits and a backward pass sums the credit
metrics, so the detail rows are never materialized. In these passes, a claim holds the path metrics
for one combination of invoice, invoice time of day and join key.

Elapsed days are the difference of two epoch days, minus one if the payment's time of day is earlier
than the invoice's. Epoch days are propagated as sums, so only the invoice's time of day has to stay
in the grouping key.
"""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_size,
    coalesce,
    col,
    count,
    inline,
    inline_outer,
    isnotnull,
    isnull,
    lit,
    struct,
    when,
    zeroifnull,
)

from duetrail.functions.money import amount_days, total_or_zero
from duetrail.functions.times import to_epoch_day, elapsed_days, time_of_day
from duetrail.operators.dealing import KeyPartitioner
from duetrail.operators.joins import (
    anti_join,
    join_salted,
    join_summary,
    semi_join,
    union_all,
)
from duetrail.operators.lists import collect_bounded_lists
from duetrail.operators.running import with_running_aggregates
from duetrail.operators.screens import bloom_filter_rows
from duetrail.plans.linking import filter_credit_lines
from duetrail.plans.rollup import build_link_partitioner
from duetrail.sources.schemas import Sources
from duetrail.sources.storage import compact, compact_all, drop_scratch_tables

# An application with more paths than this is high-fan-out, and its paths are not enumerated.
MAX_ENUMERATED_PATHS = 64

_CLAIM_KEY = ["invoice_no", "time"]
_SOURCE_ROW_COLUMNS = ["src_row", "exported_on"]
# `n_ways` is the path count, and `day_sum` is the invoice's epoch day summed over those paths.
_PATH_METRICS = ("n_ways", "day_sum")
# `credit_day` sums each dated credit times its epoch day, using the previous day if the payment's
# time of day is earlier than the invoice's.
_CREDIT_METRICS = ("n_credits", "credit", "dated_credit", "credit_day")


class _Link(NamedTuple):
    """One join step: export `rows` that map a `near` join key to a nullable `far` join key."""

    role: str
    source: str
    rows: DataFrame
    near: str
    far: str
    is_optional: bool = True

    @property
    def ends(self) -> list[str]:
        return list(dict.fromkeys([self.near, self.far]))


def _build_time_columns(timestamp_col: str) -> dict[str, Column]:
    seconds = time_of_day(col(timestamp_col)).cast("decimal(11,6)")
    return {
        "time": seconds,
        "day": to_epoch_day(col(timestamp_col)).cast("decimal(38,0)"),
    }


def _build_detail_metrics() -> dict[str, Column]:
    """Build the detail-row totals from upstream path metrics and downstream credit metrics."""
    path_count = col("n_ways")
    invoice_day_offset = col("day_sum") * col("dated_credit")
    return {
        "times_used": path_count * col("n_credits"),
        "credit": path_count * col("credit"),
        "amount_days": path_count * col("credit_day") - invoice_day_offset,
    }


def _select_trail_rows(df: DataFrame, role: str, source: Column) -> DataFrame:
    totals = [total_or_zero(name).alias(name) for name in ("credit", "amount_days")]
    labels = lit(role).alias("role"), source.alias("source")
    return df.select(
        "invoice_no",
        *labels,
        *_SOURCE_ROW_COLUMNS,
        col("times_used").cast("bigint"),
        *totals,
    )


def _propagate_metrics(
    edges: DataFrame, key: str, metric_names: Sequence[str]
) -> DataFrame:
    """Sum path or credit metrics by claim key and `key`, weighting each edge by its row count."""
    sums = (F.sum(col(name) * col("n_rows")).alias(name) for name in metric_names)
    return edges.groupBy(*_CLAIM_KEY, key).agg(*sums)


def _build_claim_edges(claims: DataFrame, link: _Link) -> DataFrame:
    """Join claims to the link's edges and materialize the result, with `n_rows` per edge.

    An optional link is left-joined, so an unmatched claim is kept with a null `far` key.
    """
    edges = link.rows.groupBy(link.ends).agg(count("*").alias("n_rows"))
    if not link.is_optional:
        return compact(join_summary(claims, edges, [link.near]))
    claims, edges = compact_all(claims, edges)
    claim_edges = join_salted(claims, edges, [link.near], "left", spread_by=link.far)
    claim_edges = compact(claim_edges.fillna({"n_rows": 1}))
    drop_scratch_tables(claims, edges)
    return claim_edges


def _union_claims_and_credits(claims: DataFrame, sources: Sources) -> DataFrame:
    """Union the claims with each invoice's credits for the claimed payment references.

    For a null reference, the credits are the payments in the invoice's own receipt details.
    """
    payment_ref = col("payment_ref")
    invoice_refs = claims.select("invoice_no", "payment_ref")
    claims, invoice_refs = compact_all(claims, invoice_refs.distinct())
    lines = filter_credit_lines(sources.ledger).select(
        "payment_ref", "paid_at", "credit", *_SOURCE_ROW_COLUMNS
    )
    payments = sources.receipt_details.where(col("payment").isNotNull()).select(
        "invoice_no",
        col("value_date").alias("paid_at"),
        col("payment").alias("credit"),
        *_SOURCE_ROW_COLUMNS,
    )
    traced = join_salted(
        invoice_refs,
        bloom_filter_rows(lines, invoice_refs, ["payment_ref"]),
        ["payment_ref"],
    )
    recovered = semi_join(
        payments, invoice_refs.where(payment_ref.isNull()), ["invoice_no"]
    )
    credits = (
        union_all([traced, recovered])
        .withColumns(_build_time_columns("paid_at"))
        .drop("paid_at")
    )
    events = compact(union_all([claims, credits]))
    drop_scratch_tables(claims, invoice_refs)
    return events


def _match_claims_to_credits(
    claims: DataFrame, sources: Sources
) -> tuple[DataFrame, DataFrame]:
    """Return the credit metrics of each claim and the audit trail rows for the credits.

    Claims and credits are sorted together by time of day, with claims first on ties. Each side gets
    the other's totals from running sums, which avoids a many-to-many join.
    """
    is_dated = col("time").isNotNull()
    is_claim = col("src_row").isNull()
    credit, day = col("credit"), col("day")
    dated_path_count, dated_credit = (
        when(is_dated, col(name)) for name in ("n_ways", "credit")
    )
    running_exprs = {"ways_so_far": dated_path_count, "credit_so_far": dated_credit}
    total_exprs = {
        "all_ways": col("n_ways"),
        "all_dated_ways": dated_path_count,
        "all_day_sum": col("day_sum"),
        "all_credits": (~is_claim).cast("int"),
        "all_credit": credit,
        "all_dated_credit": dated_credit,
        "all_credit_day": credit * day,
    }
    events = _union_claims_and_credits(claims, sources)
    sums, totals = (
        {name: zeroifnull(exprs[name]) for name in exprs}
        for exprs in (running_exprs, total_exprs)
    )
    partition_cols = ["invoice_no", "payment_ref"]
    order_cols = ["time", "src_row"]
    windowed = compact(
        with_running_aggregates(
            events, partition_cols, order_cols, sums=sums, totals=totals
        )
    )
    drop_scratch_tables(events)

    # Recovery repeats every pair once for each link of its invoice that has no payment reference.
    is_traced = col("payment_ref").isNotNull()
    repeats = when(is_traced, 1).otherwise(col("all_ways"))
    credit_exprs = {
        "n_credits": col("all_credits"),
        "credit": col("all_credit"),
        "dated_credit": col("all_dated_credit"),
        "credit_day": col("all_credit_day") - col("credit_so_far"),
    }
    credit_metrics = windowed.where(is_claim & (col("all_credits") > 0)).select(
        *_CLAIM_KEY,
        "payment_ref",
        *((repeats * expr).alias(name) for name, expr in credit_exprs.items()),
    )
    days = col("all_dated_ways") * (day - 1) + col("ways_so_far") - col("all_day_sum")
    times_used = repeats * col("all_ways")
    trail_exprs = {
        "times_used": times_used,
        "credit": times_used * credit,
        "amount_days": repeats * credit * days,
    }
    source = when(is_traced, "ledger").otherwise("receipt_details")
    return credit_metrics, _select_trail_rows(
        windowed.where(~is_claim).withColumns(trail_exprs), "credit", source
    )


def _build_link_trail_rows(edge_metrics: DataFrame, link: _Link) -> DataFrame:
    """Build the audit trail rows for a link. All export rows of an edge get the same totals."""
    edge = struct(*link.ends).alias("edge")
    sums = (F.sum(expr).alias(name) for name, expr in _build_detail_metrics().items())
    edge_totals = compact(edge_metrics.groupBy("invoice_no", edge).agg(*sums))
    rows = join_salted(
        edge_totals, link.rows.select(edge, *_SOURCE_ROW_COLUMNS), ["edge"]
    )
    return _select_trail_rows(rows, link.role, lit(link.source))


def _build_factorized_trail(
    applications: DataFrame, links: list[_Link], sources: Sources
) -> DataFrame:
    """Build the audit trail for the invoices in `applications` without enumerating paths.

    Intermediate tables stay about as large as the result.
    """
    reachable, filtered_links = applications, []
    for link in links:
        rows = link.rows.select(*link.ends, *_SOURCE_ROW_COLUMNS)
        reachable = compact(bloom_filter_rows(rows, reachable, [link.near]))
        filtered_links.append(link._replace(rows=reachable))
    applications = applications.withColumns(
        {**_build_time_columns("invoiced_at"), "n_ways": lit(1)}
    ).select(
        *_CLAIM_KEY,
        "receipt_no",
        *_SOURCE_ROW_COLUMNS,
        "n_ways",
        col("day").alias("day_sum"),
    )

    claims = _propagate_metrics(
        applications.withColumn("n_rows", lit(1)), "receipt_no", _PATH_METRICS
    )
    edge_dfs = []
    for link in filtered_links:
        edge_dfs.append(_build_claim_edges(claims, link))
        claims = _propagate_metrics(edge_dfs[-1], link.far, _PATH_METRICS)
    credit_metrics, *trail_dfs = _match_claims_to_credits(claims, sources)
    for link, edges in zip(reversed(filtered_links), reversed(edge_dfs)):
        edge_metrics = compact(
            join_summary(edges, credit_metrics, [*_CLAIM_KEY, link.far], null_safe=True)
        )
        drop_scratch_tables(edges)
        trail_dfs.append(_build_link_trail_rows(edge_metrics, link))
        credit_metrics = _propagate_metrics(edge_metrics, link.near, _CREDIT_METRICS)
    joined = join_summary(
        applications, credit_metrics, [*_CLAIM_KEY, "receipt_no"], null_safe=True
    )
    trail_dfs.append(
        _select_trail_rows(
            joined.withColumns(_build_detail_metrics()),
            "application",
            lit("applications"),
        )
    )
    return union_all(trail_dfs)


def _alias_source_row_columns(role: str) -> list[Column]:
    return [col(name).alias(f"{role}_{name}") for name in _SOURCE_ROW_COLUMNS]


def _extended(
    paths: DataFrame,
    rows: DataFrame,
    key: str,
    step_cols: Sequence[Column | str],
    partitioner: KeyPartitioner,
) -> DataFrame:
    """Extend each path by left-joining `rows` on `key` and adding their `step_cols`.

    `n_paths` is the product of the path's fan-outs. If it would exceed `MAX_ENUMERATED_PATHS`, it
    becomes null and the path stops expanding. `had_key` marks paths whose `key` was not null.
    """
    steps_by_key = collect_bounded_lists(
        rows, key, array(struct(*step_cols)), partitioner
    )
    # Replace null keys with a surrogate so that they do not all land in one partition.
    surrogate_key = coalesce(key, col("application_src_row").cast("string"))
    paths = paths.withColumns({"had_key": isnotnull(key), key: surrogate_key})
    is_matched = col("had_key") & col("found")
    n_paths = col("n_paths") * when(is_matched, array_size("listed")).otherwise(1)
    return (
        partitioner.join(
            paths, steps_by_key.withColumn("found", lit(True)), key, "left"
        )
        .withColumn("n_paths", when(n_paths <= MAX_ENUMERATED_PATHS, n_paths))
        .select(
            "*", inline_outer(when(is_matched & isnotnull("n_paths"), col("listed")))
        )
        .drop("listed", "found")
    )


def _enumerate_paths(
    applications: DataFrame,
    links: list[_Link],
    sources: Sources,
    partitioner: KeyPartitioner,
) -> DataFrame:
    """Enumerate the applications' paths, each with its multiplicity in `repeats`.

    Paths that exceed the fan-out limit have a null `n_paths`.
    """
    initial_cols = *_alias_source_row_columns("application"), lit(1).alias("n_paths")
    paths = applications.select(
        "invoice_no", "invoiced_at", "receipt_no", *initial_cols
    )
    for link in links:
        step_cols = [*_alias_source_row_columns(link.role), *link.ends[1:]]
        paths = _extended(paths, link.rows, link.near, step_cols, partitioner)
        if not link.is_optional:
            paths = paths.where(isnotnull(f"{link.role}_src_row") | isnull("n_paths"))
    credit_cols = [*_alias_source_row_columns("credit"), "paid_at", "credit"]
    paths = _extended(
        paths,
        filter_credit_lines(sources.ledger),
        "payment_ref",
        credit_cols,
        partitioner,
    )
    paths = paths.drop(*(link.far for link in links))
    paths = compact(paths.withColumnRenamed("had_key", "is_traced"))

    payments = sources.receipt_details.where(col("payment").isNotNull())
    payments = payments.withColumns(
        {"credit": col("payment"), "paid_at": col("value_date")}
    )
    untraced = paths.where("NOT is_traced").drop(*payments.select(credit_cols).columns)
    # Recovery repeats every pair once for each link of its invoice that has no payment reference.
    repeat_counts = untraced.groupBy("invoice_no").agg(count("*").alias("repeats"))
    untraced = partitioner.join(untraced, repeat_counts, "invoice_no")
    recovered = compact(
        _extended(untraced, payments, "invoice_no", credit_cols, partitioner).drop(
            "had_key"
        )
    )
    traced = paths.where("is_traced").withColumn("repeats", lit(1).cast("bigint"))
    return union_all([traced, recovered])


def _build_trail_from_paths(
    paths: DataFrame, links: list[_Link], partitioner: KeyPartitioner
) -> DataFrame:
    """Build the audit trail for invoices whose paths are fully enumerated."""
    source_by_role = {
        "application": lit("applications"),
        **{link.role: lit(link.source) for link in links},
        "credit": when(col("is_traced"), "ledger").otherwise("receipt_details"),
    }
    steps = [
        struct(
            lit(role).alias("role"),
            source.alias("source"),
            *(col(f"{role}_{name}").alias(name) for name in _SOURCE_ROW_COLUMNS),
        )
        for role, source in source_by_role.items()
    ]
    credit = col("credit")
    repeats = col("repeats")
    credit_days = amount_days(elapsed_days(col("invoiced_at"), col("paid_at")), credit)
    return (
        partitioner.deal(paths.where(credit.isNotNull()), "invoice_no")
        .withColumns({"credit": repeats * credit, "amount_days": repeats * credit_days})
        .select("invoice_no", "repeats", "credit", "amount_days", inline(array(*steps)))
        .where(col("src_row").isNotNull())
        .groupBy("invoice_no", "role", "source", *_SOURCE_ROW_COLUMNS)
        .agg(
            F.sum(repeats).alias("times_used"),
            *(
                total_or_zero(F.sum(name)).alias(name)
                for name in ("credit", "amount_days")
            ),
        )
    )


def audit_trail(sources: Sources, invoices: Sequence[str] = ()) -> DataFrame:
    """Return one row per invoice, `role` and export row that contributes to its detail rows.

    The roles are `application`, `receipt`, `entry`, `entry_line` and `credit`; a recovered amount
    may have no entry or no entry line. An export row is identified by `source` and `src_row`.
    `times_used` counts the detail rows derived from it, duplicates included, and `credit` and
    `amount_days` are their exact sums, with null as 0. Pass `invoices` to trace only those.
    """
    invoice_no = col("invoice_no")
    invoice_filter = invoice_no.isin(*invoices) if invoices else invoice_no.isNotNull()
    applications = sources.applications.where(invoice_filter)
    entry_lines = sources.ledger.where(col("entry_id").isNotNull())
    links = [
        _Link(
            "receipt", "receipts", sources.receipts, "receipt_no", "receipt_no", False
        ),
        _Link("entry", "receivables", sources.receivables, "receipt_no", "entry_id"),
        _Link("entry_line", "ledger", entry_lines, "entry_id", "payment_ref"),
    ]
    if invoices:
        return _build_factorized_trail(compact(applications), links, sources)

    partitioner = build_link_partitioner(sources)
    paths = _enumerate_paths(applications, links, sources, partitioner)
    high_fan_out = compact(paths.where(isnull("n_paths")).select(invoice_no).distinct())
    trail_dfs = [
        _build_trail_from_paths(
            anti_join(paths, high_fan_out, ["invoice_no"]), links, partitioner
        )
    ]
    if not high_fan_out.isEmpty():
        applications = compact(semi_join(applications, high_fan_out, ["invoice_no"]))
        trail_dfs.append(_build_factorized_trail(applications, links, sources))
    return union_all(trail_dfs)
