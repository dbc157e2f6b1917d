"""Subscription chains: connected components of orders linked by references."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def order_links(invoice_lines: DataFrame, invoice_archive: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Orders (distinct order numbers of both extracts) and undirected links
    between an order and a reference that is itself an order number."""
    pairs = invoice_lines.select("customer_purchase_order_number", "your_reference").unionByName(
        invoice_archive.select("customer_purchase_order_number", "your_reference")
    )
    orders = pairs.select(F.col("customer_purchase_order_number").alias("node")).where(F.col("node").isNotNull()).distinct()
    links = (
        pairs.where(
            F.col("customer_purchase_order_number").isNotNull()
            & F.col("your_reference").isNotNull()
            & (F.col("customer_purchase_order_number") != F.col("your_reference"))
        )
        .select(F.col("customer_purchase_order_number").alias("a"), F.col("your_reference").alias("b"))
        .distinct()
        .join(orders.select(F.col("node").alias("b")), "b", "left_semi")
    )
    edges = links.select(F.col("a").alias("src"), F.col("b").alias("dst")).unionByName(
        links.select(F.col("b").alias("src"), F.col("a").alias("dst"))
    ).distinct()
    return orders, edges


def connected_roots(
    nodes: DataFrame,
    edges: DataFrame,
    cut_lineage: Callable[[DataFrame], DataFrame],
) -> DataFrame:
    """Smallest node (code-point order) of each node's component.

    Min-label propagation with pointer jumping: every round each node takes the
    smallest label among itself and its neighbours, then the label of its
    label.  Labels only decrease and stay inside the component, so the loop
    ends when a round changes nothing (at most about the component diameter,
    usually far fewer rounds thanks to the jumps).  Each round's labels are
    written with ``cut_lineage`` together with a changed flag, so the plan does
    not grow and the convergence test reads the written rows; the driver only
    receives one number per round.
    """
    labels = cut_lineage(nodes.select("node", F.col("node").alias("label")))
    while True:
        own = labels.select("node", "label", F.lit(True).alias("_own"))
        from_neighbours = edges.join(labels, edges["src"] == labels["node"]).select(
            F.col("dst").alias("node"), F.col("label"), F.lit(False).alias("_own")
        )
        stepped = own.unionByName(from_neighbours).groupBy("node").agg(
            F.min("label").alias("label"), F.min(F.when(F.col("_own"), F.col("label"))).alias("_old")
        )
        hop = stepped.select(F.col("node").alias("_via"), F.col("label").alias("_via_label"))
        jumped = stepped.join(hop, stepped["label"] == hop["_via"], "left").select(
            "node",
            F.least(F.col("label"), F.coalesce(F.col("_via_label"), F.col("label"))).alias("label"),
            "_old",
        )
        new = cut_lineage(jumped.select("node", "label", (F.col("label") < F.col("_old")).alias("_changed")))
        labels = new.select("node", "label")
        if new.where(F.col("_changed")).limit(1).count() == 0:
            return labels


def subscription_chain_roots(
    invoice_lines: DataFrame, invoice_archive: DataFrame, cut_lineage: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Per order: the root (smallest order number) of its chain and the chain size."""
    nodes, edges = order_links(invoice_lines, invoice_archive)
    # Every round reads the links, so they are written once.
    roots = connected_roots(nodes, cut_lineage(edges), cut_lineage)
    sizes = roots.groupBy("label").agg(F.count(F.lit(1)).alias("group_size"))
    return roots.join(sizes, "label").select(
        F.col("node").alias("order_number"),
        F.col("label").alias("root_order"),
        F.col("group_size").cast("bigint").alias("group_size"),
    )
