"""Clusters of linked receipts that must be reconciled together."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lit

from duetrail.functions.money import total
from duetrail.operators.graph import connected_components
from duetrail.operators.joins import join_summary, semi_join, union_all
from duetrail.plans.indicator import summarise_receipt_payments
from duetrail.sources.schemas import Sources
from duetrail.sources.storage import materialize

_LINK_KEY = ["tie", "kind"]


def _build_memberships(sources: Sources) -> DataFrame:
    """Return (kind, tie, receipt_no) rows. Receipts that share a `kind` and `tie` are linked.

    Only an entry's lowest receipt number is linked to its payment references, which avoids a join
    fan-out between the receipts and ledger lines of a shared entry.
    """
    lines = sources.ledger.where(col("payment_ref").isNotNull())
    applications = semi_join(sources.applications, sources.receipts, ["receipt_no"])
    receivables = semi_join(sources.receivables, sources.receipts, ["receipt_no"])
    representatives = receivables.groupBy("entry_id").agg(
        F.min("receipt_no").alias("receipt_no")
    )
    members_by_kind = {
        "invoice_no": applications,
        "entry_id": semi_join(receivables, lines, ["entry_id"]),
        "payment_ref": join_summary(lines, representatives, ["entry_id"]),
    }
    return union_all(
        df.select(lit(kind).alias("kind"), col(kind).alias("tie"), "receipt_no")
        for kind, df in members_by_kind.items()
    ).where(col("tie").isNotNull())


def settlement_clusters(sources: Sources) -> DataFrame:
    """Assign each receipt to a cluster of receipts connected by shared invoices and references.

    The cluster ID is the lowest receipt number in the cluster. Cluster totals count each receipt,
    invoice and ledger line once.
    """
    memberships = materialize(_build_memberships(sources))
    hub = F.min("receipt_no")
    is_shared = F.min("receipt_no") != F.max("receipt_no")
    hubs = materialize(
        memberships.groupBy(_LINK_KEY).agg(hub.alias("hub"), is_shared.alias("shared"))
    )
    edges = join_summary(memberships, hubs.where("shared"), _LINK_KEY).select(
        "receipt_no", "hub"
    )
    components = connected_components(edges).withColumnRenamed("node", "receipt_no")

    def with_cluster_id(df: DataFrame) -> DataFrame:
        joined = join_summary(df, components, ["receipt_no"], "left")
        return joined.withColumn("cluster_id", coalesce("component", "receipt_no"))

    def get_link_keys(kind: str) -> DataFrame:
        """Return one row per invoice or payment reference, with its lowest linked receipt number."""
        return (
            hubs.where(col("kind") == kind)
            .select("hub", "tie")
            .toDF("receipt_no", kind)
        )

    receipts = summarise_receipt_payments(sources).select(
        "receipt_no", "payment", "n_rows"
    )
    credits = sources.ledger.groupBy("payment_ref").agg(F.sum("credit").alias("credit"))
    linked_credits = get_link_keys("payment_ref").join(credits, "payment_ref")
    totals = (
        with_cluster_id(
            union_all([receipts, get_link_keys("invoice_no"), linked_credits])
        )
        .groupBy("cluster_id")
        .agg(
            count("n_rows").alias("n_receipts"),
            count("invoice_no").alias("n_invoices"),
            total("payment").alias("cluster_payment"),
            total("credit").alias("cluster_credit"),
        )
    )
    members = with_cluster_id(receipts).select("receipt_no", "cluster_id")
    return join_summary(members, totals, ["cluster_id"]).select(
        "receipt_no", *totals.columns
    )
