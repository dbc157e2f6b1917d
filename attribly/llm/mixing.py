"""Mixing of sources to target weights by capped water-filling."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from attribly.llm.common import WORD, small_side, stored

#: Slices of each source's seeded order; only the slice in which a source's
#: share ends is ordered document by document.
SLICES = 4096


def word_count(text: Column) -> Column:
    """Number of words of a text; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("bigint")


def cycled_weights(sources: DataFrame, cycle: tuple[int, ...] = (3, 1, 2)) -> DataFrame:
    """``sources`` (distinct values of column ``source``) with weights that
    repeat ``cycle`` in code-point order, null last."""
    place = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    return sources.withColumn("weight", F.element_at(F.array(*map(F.lit, cycle)), (place % len(cycle) + 1).cast("int")))


def water_fill(sources: DataFrame, total_share: float, max_epochs: float) -> DataFrame:
    """Adds ``target`` to a stored table of ``source``, ``source_size``, ``weight``.

    The budget is ``total_share`` of all sizes, split by weight.  Sources above
    ``max_epochs`` times their size are clamped there and their excess is
    shared among the others by weight, until none is above.  A round sends two
    sums to the driver.  If every source is clamped, the budget stays unspent.
    """
    size, weight = F.col("source_size").cast("decimal(38,6)"), F.col("weight").cast("decimal(28,9)")
    cap = size * F.lit(max_epochs).cast("decimal(9,4)")
    budget = float(sources.agg(F.sum("source_size")).first()[0] or 0) * total_share
    level, clamped = 0.0, None
    while True:
        over = cap.cast("double") <= F.lit(level) * weight.cast("double")
        row = sources.agg(
            F.sum(F.when(over, cap)).alias("used"), F.sum(F.when(~over, weight)).alias("open"), F.count(F.when(over, 1)).alias("clamped")
        ).first()
        if not row["open"] or row["clamped"] == clamped:
            break
        clamped, level = row["clamped"], max(0.0, budget - float(row["used"] or 0)) / float(row["open"])
    return sources.withColumn("target", F.least(cap.cast("double"), F.when(F.lit(not row["open"]), cap.cast("double")).otherwise(F.lit(level) * weight.cast("double"))))


def mix_sources(
    docs: DataFrame,
    weights=cycled_weights,
    total_share: float = 1.5,
    max_epochs: float = 2.0,
    seed: int = 17,
    whole_rows: bool = False,
) -> DataFrame:
    """Per row of ``docs`` (``doc_id``, ``text``, ``source``): ``doc_id``, ``source``,
    ``size`` in words, ``source_size``, ``target`` of the source, ``taken`` words
    and whole ``copies``.

    ``weights`` maps the distinct sources to a table with a column ``weight``.
    Every document is taken as often as its source's target holds the whole
    source; the rest of the target is filled with one more repetition of
    documents in an order seeded by ``seed``.  The last of them counts in part
    in ``taken`` and, where at least half of it fits, as a copy in ``copies``.
    A null source is a source of its own; texts without words take 0.
    Repeated rows count each for itself.  With ``whole_rows``, ``document`` holds
    all columns of the row, whose id may then be null or repeated.
    """
    document = [F.struct(*(docs[c] for c in docs.columns)).alias("document")] if whole_rows else []
    order = F.xxhash64(F.lit(seed), F.coalesce("doc_id", F.lit(-1)), F.col("doc_id").isNull())
    sized = stored(
        docs.select(F.col("doc_id"), F.col("source"), word_count(F.col("text")).alias("size"), order.alias("place"), *document), "sizes"
    ).withColumn("slice", F.pmod("place", F.lit(SLICES)))
    slices = stored(sized.groupBy("source", "slice").agg(F.sum("size").alias("slice_size")), "slices")
    totals = slices.groupBy("source").agg(F.sum("slice_size").alias("source_size"))
    totals = totals.join(weights(totals.select("source")).withColumnRenamed("source", "_source"), F.col("source").eqNullSafe(F.col("_source"))).drop("_source")
    plan = water_fill(stored(totals, "sources"), total_share, max_epochs)
    whole = F.when(F.col("source_size") > 0, F.floor(F.col("target") / F.col("source_size"))).otherwise(0)
    plan = plan.withColumn("whole", whole).withColumn("rest", F.round(F.col("target")).cast("bigint") - F.col("whole") * F.col("source_size"))

    before = F.coalesce(F.sum("slice_size").over(Window.partitionBy("source").orderBy("slice").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    parts = slices.withColumn("before", before).withColumnRenamed("source", "_source")
    parts = parts.join(F.broadcast(plan) if plan.count() <= 10_000 else plan, F.col("_source").eqNullSafe(F.col("source"))).drop("_source")
    left = F.col("rest") - F.col("before")
    parts = stored(
        parts.select(
            F.col("source").alias("_source"), F.col("slice").alias("_slice"), "source_size", "target", "whole",
            F.greatest(F.lit(0), F.least(left, F.col("slice_size"))).alias("extra"), "slice_size",
        ),
        "shares",
    )
    joined = sized.join(small_side(parts), F.col("source").eqNullSafe(F.col("_source")) & (F.col("slice") == F.col("_slice")))
    edge = (F.col("extra") > 0) & (F.col("extra") < F.col("slice_size"))
    inner = Window.partitionBy("source", "slice").orderBy("place", "doc_id", "size").rowsBetween(Window.unboundedPreceding, -1)
    split = joined.where(edge).withColumn("_before", F.coalesce(F.sum("size").over(inner), F.lit(0))).withColumn(
        "more", F.greatest(F.lit(0), F.least(F.col("size"), F.col("extra") - F.col("_before")))
    )
    plain = joined.where(~edge).withColumn("more", F.when(F.col("extra") > 0, F.col("size")).otherwise(0))
    return plain.unionByName(split.drop("_before")).select(
        "doc_id", "source", "size", "source_size", "target",
        (F.col("whole") * F.col("size") + F.col("more")).cast("bigint").alias("taken"),
        (F.col("whole") + F.when((F.col("more") > 0) & (2 * F.col("more") >= F.col("size")), 1).otherwise(0)).cast("int").alias("copies"),
        *(["document"] if whole_rows else []),
    )
