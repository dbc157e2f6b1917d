"""Misspelled tracking codes: the known code that each of them stands for."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Characters that may be inserted, deleted or replaced.
MAX_DISTANCE = 2


def deletion_keys(text: Column, deletions: int = MAX_DISTANCE) -> Column:
    """Hashes of ``text`` and of what is left of it after up to so many deletions.

    Two texts within an edit distance share such a remainder: where one has a
    character that the other lacks or replaces, deleting it on both sides makes them equal.
    """
    remainders = F.array(text)
    for _ in range(deletions):
        shorter = F.transform(remainders, lambda t: F.transform(F.sequence(F.lit(1), F.greatest(F.length(t), F.lit(1))), lambda i: F.concat(F.substring(t, F.lit(1), i - 1), F.substring(t, i + 1, F.length(t)))))
        remainders = F.array_distinct(F.concat(remainders, F.flatten(shorter)))
    return F.transform(remainders, lambda t: F.xxhash64(t))


def tracking_code_repair(coverage: DataFrame, revenue: DataFrame, materialize=lambda df: df) -> DataFrame:
    """For each web tracking code that no campaign has: the most similar code of a
    campaign within distance 2 (``repaired_code``), their ``distance``, how many codes are as near
    (``candidates``), and the ``revenue`` that the repair would give to campaigns.

    Case doesn't count, nor does what follows ``&`` in a campaign's code.  Both codes
    must hold the same digits, since numbers tell campaigns apart.  ``coverage``
    says which codes campaigns have, ``revenue`` is monthly.  The join runs on
    digits and a shared remainder (:func:`deletion_keys`), so that only similar
    codes meet; codes that compare alike are one row there.  A code has hundreds of
    remainders, which Spark's size estimates miss, so the join is told to shuffle them.
    """
    known = F.col("in_crm") | F.col("in_legacy")
    text = F.lower("code")
    texts = materialize(coverage.select("code", known.alias("known"), F.when(known, F.substring_index(text, "&", 1)).otherwise(text).alias("text")))
    # A few MB of codes become GBs of remainders: a fixed number of parts keeps Spark from merging them into one task.
    parts = int(texts.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    groups = texts.repartition(parts, "text").groupBy("text", "known").agg(F.min("code").alias("first_code"), F.count(F.lit(1)).alias("n"))
    keyed = groups.select("text", "known", F.regexp_replace("text", "[^0-9]", "").alias("digits"), F.explode(deletion_keys(F.col("text"))).alias("key"))
    lost, found = keyed.where("not known"), keyed.where("known").select("digits", "key", F.col("text").alias("known_text"))
    pairs = lost.join(found.hint("merge"), ["digits", "key"]).select("text", "known_text").distinct().withColumn("distance", F.levenshtein("text", "known_text")).where(F.col("distance") <= MAX_DISTANCE)
    names = groups.where("known").select(F.col("text").alias("known_text"), "first_code", "n")
    nearest = pairs.join(names, "known_text").groupBy("text", "distance").agg(F.min("first_code").alias("repaired_code"), F.sum("n").alias("candidates"))
    best = nearest.groupBy("text").agg(F.min_by(F.struct("distance", "repaired_code", "candidates"), "distance").alias("best"))
    regained = revenue.groupBy("code").agg(F.sum("revenue").cast("double").alias("revenue"))
    return (
        texts.where("not known").join(best, "text").join(regained, "code", "left")
        .select("code", "best.repaired_code", F.col("best.distance").cast("int").alias("distance"), "best.candidates", F.coalesce("revenue", F.lit(0.0)).alias("revenue"))
    )
