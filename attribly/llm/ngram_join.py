"""Join of documents with similar sets of word n-grams, by parity sketches.

A sketch splits the hash range of a document's n-grams into cells and keeps the
XOR of the hashes in each.  An n-gram in only one of two documents changes one
cell, so the number of differing cells is a lower bound of their symmetric
difference, and similar documents agree in many cells.  Documents of one size
band have cells of equal width and are joined on (cell, XOR); what meets there
is verified on the whole sets.  Large groups are linked first, through one
member a cell; documents that then still share a cell with others they are not
connected with meet once more by their rarest n-grams, so that every pair is
verified or cannot be similar.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from attribly.llm.common import mix64, release_memory, small_side, stored, text_blocks
from attribly.llm.words import BASE, window_hashes, word_hashes
from attribly.operators.chains import connected_roots

#: Cells of a sketch that are joined, at least; small sets get them in several
#: rounds, each with cells of its own.  Two documents at a similarity of 0.75
#: agree in at least a fifth of them on average; all differ with a
#: probability under one in a million.
CELLS = 64
#: N-grams in a cell at most, for the smallest sets of a size band.
PER_CELL = 3
#: Turns end when fewer than one in so many of the pairs they test are similar.
WORTHWHILE = 20
#: Counters of n-gram frequencies, and slices in which they are added up.
COUNTERS, SLICES = 1 << 22, 1024


def shingle_sets(texts: pa.Array, width: int) -> list[np.ndarray]:
    """The sorted distinct hashes of each text's n-grams of ``width`` words, in
    lower case; a shorter text is one n-gram, a text without words has none."""
    words, _, _, first = word_hashes(texts, lower=True)
    windows = window_hashes(words, width)
    out = []
    for a, b in zip(first[:-1], first[1:]):
        if b - a >= width:
            out.append(np.unique(windows[a : b - width + 1]))
        elif b > a:
            out.append(window_hashes(np.concatenate((words[a:b], np.array([b - a], np.uint64))), int(b - a) + 1))
        else:
            out.append(words[:0])
    return out


def sketch_keys(grams: np.ndarray, similarity: float) -> np.ndarray:
    """Join keys of a set: one for each cell of its size band that holds two or
    more n-grams, and those of the next band if a similar set may lie there."""
    keys = []
    band = len(grams).bit_length()
    for band in {band, int(len(grams) / similarity).bit_length()}:
        cells = max(2, -(-(1 << band >> 1) // PER_CELL))
        rounds = -(-CELLS // cells)
        seeds = mix64(np.arange(1, rounds + 1, dtype=np.uint64) * np.uint64(BASE >> 8) + np.uint64(band))
        spread = mix64(grams[None, :] ^ seeds[:, None])
        cell = ((spread >> np.uint64(32)) * np.uint64(cells)) >> np.uint64(32)
        near = cell < np.uint64(CELLS)
        place = (cell + np.arange(rounds, dtype=np.uint64)[:, None] * np.uint64(cells))[near]
        order = np.argsort(place, kind="stable")
        place, values = place[order], spread[near][order]
        if not len(place):
            continue
        starts = np.flatnonzero(np.concatenate(([True], place[1:] != place[:-1])))
        full = np.diff(np.append(starts, len(place))) > 1
        parity = np.bitwise_xor.reduceat(values, starts)
        keys.append(mix64(parity ^ mix64(place[starts] + (np.uint64(band) << np.uint64(40))))[full])
    return np.concatenate(keys) if keys else grams[:0]


def similar_documents(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", width: int = 5, similarity: float = 0.75
) -> DataFrame:
    """Per row of ``docs``: ``doc_id``, ``n_shingles`` and ``component_id``, the
    smallest id reachable over links of at least ``similarity`` (Jaccard).

    Documents with equal sets are linked and go on as one.  Texts that are null
    or without words have no n-grams, link with nothing and keep their own id.
    Rows with a null id take part under the smallest id; among themselves they
    have a null component.  Repeated rows get equal results.
    """
    percent = round(similarity * 100)
    texts = docs.select(F.col(id_col).cast("bigint").alias("doc_id"), F.col(text_col).alias("text"))

    def sketch(batches):
        for batch in batches:
            for part in text_blocks(batch):
                sets = shingle_sets(part.column("text"), width)
                marks = [np.array([len(s), np.bitwise_xor.reduce(s), np.bitwise_xor.reduce(mix64(s))], np.uint64).tobytes() if len(s) else None for s in sets]
                yield pa.RecordBatch.from_arrays(
                    [part.column("doc_id"), pa.array([len(s) for s in sets], pa.int64()), pa.array(marks, pa.binary()), pa.array([sketch_keys(s, similarity).view(np.int64) for s in sets], pa.list_(pa.int64()))],
                    ["doc_id", "n_shingles", "mark", "keys"],
                )

    sketches = stored(texts.mapInArrow(sketch, "doc_id bigint, n_shingles bigint, mark binary, keys array<bigint>"), "sketches")
    classes = stored(sketches.where("mark is not null").groupBy("mark").agg(F.min("doc_id").alias("class_id")), "classes")
    members = (
        sketches.join(small_side(classes.select(F.col("class_id").alias("doc_id"))), "doc_id", "left_semi")
        .select(F.col("doc_id").alias("node"), F.explode("keys").alias("key"))
    )
    shared = members.groupBy("key").agg(F.min("node").alias("low"), F.max("node").alias("high")).where("low < high").select("key")
    members = stored(members.join(small_side(stored(shared, "cells")), "key", "left_semi"), "members")

    def merge(labels: DataFrame, found: DataFrame) -> DataFrame:
        # Groups found so far go on as one node each, so only what the new links touch is labelled.
        known = small_side(labels)
        ends = [known.select(F.col("node").alias(x), F.col("label").alias(y)) for x, y in (("a", "src"), ("b", "dst"))]
        joined = found.join(ends[0], "a").join(ends[1], "b").where("src != dst").select("src", "dst").distinct()
        both = stored(joined.select(F.explode(F.array(F.struct("src", "dst"), F.struct(F.col("dst").alias("src"), F.col("src").alias("dst")))).alias("e")).select("e.*"), "joined")
        merged = connected_roots(both.select(F.col("src").alias("node")).distinct(), both, lambda df: stored(df, "roots"))
        merged = small_side(merged.select(F.col("node").alias("label"), F.col("label").alias("root")))
        return stored(labels.join(merged, "label", "left").select("node", F.coalesce("root", "label").alias("label")), "labels")

    tested = None
    labels = stored(members.select("node").distinct().withColumn("label", F.col("node")), "labels")
    for turn in range(1 << 30):
        # In each cell, everything meets one member; a member already connected with it needs no test.
        # The first turn takes the smallest id, so that most of a group shares one partner; later ones vary.
        rank = F.col("node") if turn == 0 else F.xxhash64("node", "key", F.lit(turn))
        placed = members.join(small_side(labels), "node")
        heads = placed.groupBy("key").agg(F.min(F.struct(rank.alias("rank"), "node", "label")).alias("head"), F.min("label").alias("low"), F.max("label").alias("high"))
        heads = heads.where("low < high").select("key", F.col("head.node").alias("head"), F.col("head.label").alias("head_label"))
        pairs = placed.join(heads, "key").where("label != head_label").select(F.least("node", "head").alias("a"), F.greatest("node", "head").alias("b")).distinct()
        if tested is not None:
            pairs = pairs.join(tested, ["a", "b"], "left_anti")
        pairs = stored(pairs, "pairs")
        found = stored(verified(texts, pairs, width, percent), "links")
        tested = pairs if tested is None else tested.unionByName(pairs)
        links = found.count()
        if links:
            labels = merge(labels, found)
        if links * WORTHWHILE <= pairs.count():
            break

    # The first turn has tested the only pair of a cell with two members.
    cells = members.join(small_side(labels), "node").groupBy("key").agg(F.min("label").alias("low"), F.max("label").alias("high"), F.count(F.lit(1)).alias("n"))
    cells = small_side(stored(cells.where("low < high and n > 2").select("key"), "open_cells"))
    left = stored(members.join(cells, "key", "left_semi").select("node").distinct().join(small_side(labels), "node"), "open")
    if not left.isEmpty():
        pairs = stored(possible_pairs(texts, left, width, percent).join(tested, ["a", "b"], "left_anti"), "pairs")
        found = stored(verified(texts, pairs, width, percent), "links")
        if not found.isEmpty():
            labels = merge(labels, found)

    roots = small_side(labels.where("node != label").select(F.col("node").alias("class_id"), "label"))
    classes_side = small_side(stored(classes.join(roots, "class_id", "left").select("mark", F.coalesce("label", "class_id").alias("class_id")), "components"))
    return sketches.select("doc_id", "n_shingles", "mark").join(classes_side, "mark", "left").select(
        "doc_id", "n_shingles", F.when(F.col("mark").isNull(), F.col("doc_id")).otherwise(F.col("class_id")).alias("component_id")
    )


def possible_pairs(texts: DataFrame, nodes: DataFrame, width: int, percent: int) -> DataFrame:
    """All pairs (``a`` < ``b``) of ``nodes`` (``node``, ``label``) with different
    labels that may be similar.

    Similar sets share one of their first n-grams in any common order.  With the
    rarest first, a passage that many documents hold comes last, and those that
    have only this in common do not meet.
    """
    chosen = texts.join(small_side(nodes.withColumnRenamed("node", "doc_id")), "doc_id").select("doc_id", "label", "text")
    per_slice = COUNTERS // SLICES

    def counters(grams: np.ndarray) -> np.ndarray:
        return (mix64(grams) % np.uint64(COUNTERS)).astype(np.int32)

    def scatter(batches):
        for batch in batches:
            for part in text_blocks(batch):
                places = np.sort(counters(np.concatenate(shingle_sets(part.column("text"), width))))
                slices, starts = np.unique(places // per_slice, return_index=True)
                yield pa.RecordBatch.from_arrays([pa.array(slices, pa.int32()), pa.array([x.tobytes() for x in np.split(places, starts[1:])][: len(slices)], pa.binary())], ["slice", "places"])

    def add(table: pa.Table) -> pa.Table:
        number, counts = table.column("slice")[0].as_py(), np.zeros(per_slice, np.int64)
        for places in table.column("places"):
            counts += np.bincount(np.frombuffer(places.as_buffer(), np.int32) - number * per_slice, minlength=per_slice)
        return pa.table([pa.array([number], pa.int32()), pa.array([np.uint8(8 * np.log2(1 + counts)).tobytes()], pa.binary())], ["slice", "levels"])

    frequency = np.zeros((SLICES, per_slice), np.uint8)
    for row in chosen.select("text").mapInArrow(scatter, "slice int, places binary").groupBy("slice").applyInArrow(add, "slice int, levels binary").collect():
        frequency[row["slice"]] = np.frombuffer(row["levels"], np.uint8)
    frequency = frequency.reshape(-1)

    def rarest(batches):
        for batch in batches:
            for part in text_blocks(batch):
                sets = shingle_sets(part.column("text"), width)
                first = [s[np.lexsort((s, frequency[counters(s)]))[: len(s) - -(-percent * len(s) // 100) + 1]].view(np.int64) for s in sets]
                yield pa.RecordBatch.from_arrays(
                    [part.column("doc_id"), part.column("label"), pa.array([len(s) for s in sets], pa.int64()), pa.array(first, pa.list_(pa.int64()))], ["node", "label", "size", "grams"]
                )

    first = stored(chosen.mapInArrow(rarest, "node bigint, label bigint, size bigint, grams array<bigint>"), "rarest")
    postings = first.select("node", "label", "size", F.posexplode("grams").alias("place", "gram")).withColumn("rest", F.col("size") - F.col("place"))
    # Of two members with different labels, one at least is outside the largest group.
    groups = postings.groupBy("gram", "label").agg(F.count(F.lit(1)).alias("n")).groupBy("gram").agg(F.max(F.struct("n", "label")).alias("main"), F.count(F.lit(1)).alias("labels"))
    groups = groups.where("labels > 1").select("gram", F.col("main.label").alias("main"))
    postings = stored(postings.join(groups, "gram").select("gram", "node", "label", "size", "rest", (F.col("label") == F.col("main")).alias("main")), "postings")
    one = postings.where("not main").select("gram", *(F.col(c).alias(f"{c}_1") for c in ("node", "label", "size", "rest")))
    other = postings.select("gram", "main", *(F.col(c).alias(f"{c}_2") for c in ("node", "label", "size", "rest")))
    # No more than the rest of either set, from the shared n-gram on, can be common to both.
    enough = (100 + percent) * F.least("rest_1", "rest_2") >= percent * (F.col("size_1") + F.col("size_2"))
    met = one.join(other, (one["gram"] == other["gram"]) & (F.col("label_1") != F.col("label_2")) & (F.col("main") | (F.col("node_1") < F.col("node_2"))) & enough)
    return met.select(F.least("node_1", "node_2").alias("a"), F.greatest("node_1", "node_2").alias("b")).distinct()


def verified(texts: DataFrame, pairs: DataFrame, width: int, percent: int) -> DataFrame:
    """The rows of ``pairs`` (``a``, ``b``) whose sets have an intersection of at
    least ``percent`` hundredths of their union."""

    def gather(batches):
        for batch in batches:
            for part in text_blocks(batch):
                yield pa.RecordBatch.from_arrays([part.column("doc_id"), pa.array([s.tobytes() for s in shingle_sets(part.column("text"), width)], pa.binary())], ["node", "grams"])

    def compare(batches):
        for batch in batches:
            keep = []
            for one, other in zip(batch.column("one"), batch.column("other")):
                one, other = np.frombuffer(one.as_buffer(), np.uint64), np.frombuffer(other.as_buffer(), np.uint64)
                place = np.minimum(np.searchsorted(one, other), len(one) - 1)
                common = int((one[place] == other).sum())
                keep.append(100 * common >= percent * (len(one) + len(other) - common))
            yield batch.select(["a", "b"]).filter(pa.array(keep, pa.bool_()))
            release_memory()

    involved = stored(pairs.select(F.explode(F.array("a", "b")).alias("doc_id")).distinct(), "involved")
    sets = stored(texts.join(small_side(involved), "doc_id", "left_semi").mapInArrow(gather, "node bigint, grams binary"), "sets").dropDuplicates(["node"])
    one, other = (sets.select(F.col("node").alias(x), F.col("grams").alias(y)) for x, y in (("a", "one"), ("b", "other")))
    return pairs.join(other, "b").join(one, "a").select("a", "b", "one", "other").mapInArrow(compare, "a bigint, b bigint")
