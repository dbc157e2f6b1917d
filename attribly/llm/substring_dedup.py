"""Removal of passages that earlier documents contain, by Rabin-Karp hashes of word windows.

Tasks hash every window of their documents and send the hashes, packed by hash
range, to owners.  Owners find the smallest document of each hash and mark the
windows of all others.  The marks of a document merge into maximal intervals.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from attribly.llm.common import mix64, stored, text_blocks
from attribly.llm.words import BASE, window_hashes, word_hashes

#: Bytes of text whose windows one owner compares at once.
TEXT_PER_OWNER = 4 << 20
#: Tables of at most this many intervals (8 bytes each) are broadcast.
BROADCAST_SPANS = 2_000_000


def planes(values: np.ndarray, size: int = 8) -> bytes:
    """Differences of integers, lowest bytes first, so that the mostly equal
    higher bytes lie together and compress in the shuffle."""
    return np.diff(values, prepend=0).astype("<i8").view(np.uint8).reshape(-1, 8)[:, :size].T.tobytes()


def from_planes(data: bytes) -> np.ndarray:
    return np.cumsum(np.ascontiguousarray(np.frombuffer(data, np.uint8).reshape(8, -1).T).view("<i8").ravel())


def low_bytes(hashes: np.ndarray) -> bytes:
    return np.ascontiguousarray(hashes, "<u8").view(np.uint8).reshape(-1, 8)[:, :7].tobytes()


def from_low_bytes(data: bytes) -> np.ndarray:
    full = np.zeros((len(data) // 7, 8), np.uint8)
    full[:, :7] = np.frombuffer(data, np.uint8).reshape(-1, 7)
    return full.view("<i8").ravel()


def merged(starts: np.ndarray, width: int) -> np.ndarray:
    """Maximal intervals (first word, end) that windows of ``width`` words cover."""
    starts = np.unique(starts)
    opens = np.concatenate(([True], np.diff(starts) > width))
    return np.stack((starts[opens], starts[np.append(opens[1:], True)] + width), axis=1)


def remove_repeats(docs: DataFrame, width: int = 13, text_per_owner: int = TEXT_PER_OWNER) -> DataFrame:
    """Per row of ``docs`` (``doc_id``, ``text``): ``doc_id``, ``n_words``, ``n_removed``, the
    removed ``spans`` (first word and end, in turn) and the ``kept`` words joined by spaces.

    Every word goes that lies in a window of ``width`` words which also starts
    in a document with a smaller id.  Null and shorter texts lose nothing.  A
    null id counts as the smallest.  Rows may repeat an id only with the same
    text; they lose the same words.
    """
    docs = docs.select(F.coalesce(F.col("doc_id").cast("bigint"), F.lit(-(1 << 63))).alias("doc_id"), F.col("doc_id").isNull().alias("no_id"), "text")
    volume = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    bits = max(0, math.ceil(math.log2(max(1, volume) / text_per_owner)))
    ranges = max(1, (1 << bits) // 4)

    def send(batches):
        for batch in batches:
            for part in text_blocks(batch):
                part = part.sort_by("doc_id")  # so that the first window of a hash has the smallest id
                words, _, _, first = word_hashes(part.column("text"))
                hashes = window_hashes(words, width)
                row = np.repeat(np.arange(part.num_rows), np.diff(first))
                whole = np.flatnonzero(row[: len(hashes)] == row[width - 1 :]) if len(hashes) else np.empty(0, np.int64)
                hashes, ids = hashes[whole], part.column("doc_id").to_numpy()[row[whole]]
                places = whole - first[row[whole]]
                order = np.argsort(hashes, kind="stable")
                fresh = np.concatenate(([True], np.diff(hashes[order]) != 0))[: len(order)]
                smallest = np.empty_like(ids)
                smallest[order] = ids[order][np.flatnonzero(fresh)][np.cumsum(fresh) - 1] if len(order) else ids
                known = ids > smallest
                owners = (hashes >> np.uint64(64 - bits)).astype(np.int64) if bits else np.zeros(len(hashes), np.int64)
                # Windows known to repeat need no owner of their hash and pass through any: dealt by
                # document and place, a passage that all documents share spreads over all owners.
                relays = mix64(ids.view(np.uint64) + (places >> 12).view(np.uint64) * np.uint64(BASE)) % np.uint64(1 << bits)
                owners = np.where(known, relays.astype(np.int64), owners)
                by_owner = np.argsort(owners, kind="stable")
                cuts = np.searchsorted(owners[by_owner], np.arange((1 << bits) + 1))
                out = []
                for owner, (a, b) in enumerate(zip(cuts, cuts[1:])):
                    if b > a:
                        own = by_owner[a:b]
                        open_, done = own[~known[own]], own[known[own]]
                        out.append((owner, low_bytes(hashes[open_]), planes(ids[open_]), planes(places[open_]), planes(ids[done]), planes(places[done])))
                if out:
                    yield pa.RecordBatch.from_arrays([pa.array(x, t) for x, t in zip(zip(*out), [pa.int64()] + [pa.binary()] * 5)], ["owner", "hashes", "ids", "places", "known_ids", "known_places"])

    def mark(table: pa.Table) -> pa.Table:
        def column(name, read):
            return np.concatenate([read(x) for x in table.column(name).to_pylist()])

        hashes, ids, places = column("hashes", from_low_bytes), column("ids", from_planes), column("places", from_planes)
        if len(hashes):
            order = np.argsort(hashes)
            starts = np.flatnonzero(np.concatenate(([True], np.diff(hashes[order]) != 0)))
            smallest = np.repeat(np.minimum.reduceat(ids[order], starts), np.diff(np.append(starts, len(order))))
            later = order[ids[order] > smallest]
            ids, places = ids[later], places[later]
        ids, places = np.concatenate((ids, column("known_ids", from_planes))), np.concatenate((places, column("known_places", from_planes)))
        target = (mix64(ids.view(np.uint64)) % np.uint64(ranges)).astype(np.int64)
        order = np.lexsort((places, ids, target))
        cuts = np.searchsorted(target[order], np.arange(ranges + 1))
        out = [(r, planes(ids[order[a:b]]), planes(places[order[a:b]])) for r, (a, b) in enumerate(zip(cuts, cuts[1:])) if b > a]
        return pa.table([pa.array([x[k] for x in out], t) for k, t in enumerate((pa.int64(), pa.binary(), pa.binary()))], ["range", "ids", "places"])

    def merge(table: pa.Table) -> pa.Table:
        ids, places = (np.concatenate([from_planes(x) for x in table.column(name).to_pylist()]) for name in ("ids", "places"))
        order = np.argsort(ids, kind="stable")
        ids, places = ids[order], places[order]
        starts = np.flatnonzero(np.concatenate(([True], np.diff(ids) != 0)))
        spans = [merged(x, width).ravel() for x in np.split(places, starts[1:])]
        return pa.table({"doc_id": pa.array(ids[starts]), "spans": pa.array(spans, pa.list_(pa.int64()))})

    def cut(batches):
        for batch in batches:
            out = []
            for text, spans in zip(batch.column("text").to_pylist(), batch.column("spans").to_pylist()):
                words = (text or "").encode().split()  # at the ASCII white space characters alone
                count, end, kept = len(words), 0, []
                for a, b in zip((spans or [])[::2], (spans or [])[1::2]):
                    kept += words[end:a]
                    end = b
                kept = kept + words[end:] if end else words
                out.append((count, count - len(kept), b" ".join(kept).decode()))
            columns = [pa.array([x[k] for x in out], t) for k, t in enumerate((pa.int64(), pa.int64(), pa.string()))]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), batch.column("no_id"), *columns[:2], batch.column("spans"), columns[2]], ["doc_id", "no_id", "n_words", "n_removed", "spans", "kept"])

    messages = docs.select("doc_id", "text").mapInArrow(send, "owner bigint, hashes binary, ids binary, places binary, known_ids binary, known_places binary")
    marks = messages.groupBy("owner").applyInArrow(mark, "range bigint, ids binary, places binary")
    spans = stored(marks.groupBy("range").applyInArrow(merge, "doc_id bigint, spans array<bigint>"), "spans")
    if (spans.agg(F.sum(F.size("spans") + 1)).first()[0] or 0) <= 2 * BROADCAST_SPANS:
        spans = F.broadcast(spans)
    return docs.join(spans, "doc_id", "left").select("doc_id", "no_id", "text", "spans").mapInArrow(
        cut, "doc_id bigint, no_id boolean, n_words bigint, n_removed bigint, spans array<bigint>, kept string"
    ).select(F.when(~F.col("no_id"), F.col("doc_id")).alias("doc_id"), "n_words", "n_removed", "spans", "kept")
