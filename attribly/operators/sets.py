"""Set membership and bounded broadcasts used by several operators."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def bounded_broadcast(df: DataFrame, row_bound: int, row_limit: int) -> DataFrame:
    """Mark ``df`` for broadcast only when its proven row bound fits the limit.

    ``row_bound`` must be an upper bound on the rows of ``df`` that follows from
    its construction (for instance the row count of the fixed table it was
    filtered from).  Above the limit the join is left to the planner, which
    shuffles both sides (and AQE may still broadcast after measuring it).
    """
    return F.broadcast(df) if row_bound <= row_limit else df


def where_not_in(rows: DataFrame, row_key: Column, keys: DataFrame, key_col: str) -> DataFrame:
    """Rows whose ``row_key`` is ``NOT IN`` the ``key_col`` values of ``keys``,
    with SQL's three-valued logic.

    A row passes when the key set is empty, or when the set holds no NULL, the
    row key is not NULL and it equals no key.  Instead of Spark's null-aware
    anti join, which always broadcasts the whole key set, this uses a regular
    anti join on the non-NULL keys (shuffled or broadcast by size) plus two
    scalar facts about the key set: whether it is empty and whether it holds a
    NULL.
    """
    k = keys.select(F.col(key_col).alias("_nin_key"))
    n_keys, has_null = key_set_facts(k, "_nin_key")
    tagged = rows.withColumn("_nin_row", row_key)
    non_null = k.where(F.col("_nin_key").isNotNull()).distinct()
    kept = tagged.join(non_null, tagged["_nin_row"] == non_null["_nin_key"], "left_anti")
    return kept.where((n_keys == 0) | (~has_null & F.col("_nin_row").isNotNull())).drop("_nin_row")


def key_set_facts(keys: DataFrame, key_col: str):
    """Two scalar Columns about a key set: its row count and whether it holds a
    NULL.  Both come from one aggregate evaluated once as a scalar subquery."""
    facts = keys.select(
        F.struct(
            F.count(F.lit(1)).alias("n"),
            F.coalesce(F.max(F.col(key_col).isNull()), F.lit(False)).alias("has_null"),
        )
    ).scalar()
    return facts.getField("n"), facts.getField("has_null")
