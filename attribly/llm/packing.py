"""Packing of documents into training sequences: best-fit decreasing, certified by lower bounds."""

from __future__ import annotations

import base64
import os
import re
import zlib
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from attribly.llm.common import stored, text_blocks

#: Pieces that one task packs at once.
PIECES_PER_TASK = 250_000
#: Distinct words whose token ids a worker remembers (about 100 bytes each).
REMEMBERED = 200_000
#: A single space between two visible characters: no token crosses it.
BREAK = re.compile(r"(?<=\S) (?=\S)")
#: The vocabulary's special token and its id.
END_MARK, END_MARK_ID = "<|endoftext|>", 50256
#: How byte-level BPE splits texts into words.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


class WordTokens:
    """Token ids of texts by a byte-level BPE vocabulary, from remembered words.

    Texts are split into words before bytes are merged, and a space belongs to
    the word after it, so each stretch between breaks has the same ids wherever
    it stands.  ``END_MARK`` within a text is a token of its own.
    """

    def __init__(self, ranks: bytes):
        import tiktoken

        vocabulary = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, ranks.splitlines())}
        self.tokenizer = tiktoken.Encoding("byte_bpe", pat_str=SPLIT, mergeable_ranks=vocabulary, special_tokens={})
        self.known: dict[str, bytes] = {}
        self.mark = self.tokenizer.encode_ordinary("\r")[0]

    def ids(self, text: str) -> np.ndarray:
        return np.array(self.tokenizer.encode_ordinary(text), "<u4")

    def learn(self, words: set[str]) -> None:
        """Remembers the ids of words that follow a space.  Many are encoded as one
        text, with carriage returns between them, which are tokens of their own."""
        plain = [w for w in words if "\r" not in w]
        for k in range(0, len(plain), 1000):
            run = plain[k : k + 1000]
            ids = self.ids(" " + "\r ".join(run))
            data, start = ids.tobytes(), 0
            for word, end in zip(run, [*(4 * np.flatnonzero(ids == self.mark)).tolist(), len(data)]):
                self.known[word] = data[start:end]
                start = end + 4
        self.known.update((w, self.ids(" " + w).tobytes()) for w in words.difference(plain))

    def encode(self, texts: list[str]) -> list[bytes]:
        """Little-endian unsigned 32-bit ids of each text."""
        mark = np.array([END_MARK_ID], "<u4").tobytes()
        between = [text.split(END_MARK) if END_MARK in text else [text] for text in texts]
        parts = iter(self.encode_plain([part for parts in between for part in parts]))
        return [mark.join(next(parts) for _ in text_parts) for text_parts in between]

    def encode_plain(self, texts: list[str]) -> list[bytes]:
        """The ids of texts without ``END_MARK``."""
        if len(self.known) > REMEMBERED:
            self.known.clear()
        split, new = [], set()
        for text in texts:
            parts = text.split(" ")
            unknown = set(parts[1:]).difference(self.known)
            if text and (not all(parts) or parts[0][-1].isspace() or any(x[0].isspace() or x[-1].isspace() for x in unknown)):
                parts = BREAK.split(text)
                unknown = set(parts[1:]).difference(self.known)
            split.append(parts)
            new |= unknown
        self.learn(new)
        find = self.known.__getitem__
        return [self.ids(parts[0]).tobytes() + b"".join(map(find, parts[1:])) for parts in split]


def token_pieces(docs: DataFrame, ranks: bytes, capacity: int = 2048, end_id: int = 0) -> DataFrame:
    """``doc_id``, ``piece``, ``start``, ``length``, ``ids_crc32`` of each document's
    token ids followed by ``end_id``.  A document longer than ``capacity`` is cut
    into pieces of that length, of which the first may be shorter."""

    def cut(batches):
        tokens = WordTokens(ranks)
        end = np.array([end_id], "<u4").tobytes()
        for batch in batches:
            for part in text_blocks(batch):
                rows = []
                for doc_id, ids in zip(part.column("doc_id").to_pylist(), tokens.encode([x or "" for x in part.column("text").to_pylist()])):
                    ids += end
                    total = len(ids) // 4
                    cuts = [0, *range(total % capacity or capacity, total, capacity), total]
                    rows += [(doc_id, k, a, b - a, zlib.crc32(ids[4 * a : 4 * b])) for k, (a, b) in enumerate(zip(cuts, cuts[1:]))]
                yield pa.RecordBatch.from_arrays([pa.array(x, pa.int64()) for x in zip(*rows)], ["doc_id", "piece", "start", "length", "ids_crc32"])

    return docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), "text").mapInArrow(cut, "doc_id bigint, piece bigint, start bigint, length bigint, ids_crc32 bigint")


def best_fit_decreasing(lengths: np.ndarray, capacity: int) -> tuple[np.ndarray, np.ndarray]:
    """Bin and offset of each length: the longest first, each into the fullest bin that holds it."""
    bins, offsets = np.empty(len(lengths), np.int64), np.empty(len(lengths), np.int64)
    with_room: list[list[int]] = [[] for _ in range(capacity + 1)]
    rooms, count = 0, 0  # bit r of rooms: some bin has room for exactly r
    sizes = lengths.tolist()
    for i in np.argsort(-lengths, kind="stable").tolist():
        fitting = rooms >> sizes[i]
        if fitting:
            room = sizes[i] + (fitting & -fitting).bit_length() - 1
            chosen = with_room[room].pop()
            if not with_room[room]:
                rooms ^= 1 << room
        else:
            room, chosen, count = capacity, count, count + 1
        bins[i], offsets[i] = chosen, capacity - room
        room -= sizes[i]
        with_room[room].append(chosen)
        rooms |= 1 << room
    return bins, offsets


def fewest_bins(lengths: np.ndarray, capacity: int) -> int:
    """Lower bound of the bins needed, the best over a family of dual feasible
    functions: for a threshold t, lengths above ``capacity - t`` count as a full
    bin, those under t as nothing, and all others as they are."""
    counts = np.bincount(lengths, minlength=capacity + 1).astype(np.int64)
    number, total = np.cumsum(counts), np.cumsum(counts * np.arange(capacity + 1))
    t = np.arange(capacity // 2 + 1)
    full = number[capacity] - number[capacity - t]
    middle = total[capacity - t] - np.where(t > 0, total[t - 1], 0)
    by_volume = full + -(-middle // capacity)
    half = number[capacity - t] - number[capacity // 2]
    return int(max(by_volume.max(), (full + half).max()))


def pack(pieces: DataFrame, capacity: int = 2048, per_task: int = PIECES_PER_TASK) -> DataFrame:
    """Adds ``sequence_id`` and ``offset`` to a table with a column ``length``
    (1 to ``capacity``); sequences have no gaps.

    Tasks pack their shares on their own.  A share that needs more sequences
    than its lower bound, and the last sequence of every share, give the pieces
    of sequences with room back; these are dealt anew and packed again, as long
    as that saves sequences.
    """
    columns = pieces.columns

    def fit(table: pa.Table) -> pa.Table:
        lengths = table.column("length").to_numpy()
        bins, offsets = best_fit_decreasing(lengths, capacity)
        room = capacity - np.bincount(bins, weights=lengths).astype(np.int64)
        certified = len(room) == fewest_bins(lengths, capacity)
        free = room == room.max() if certified else room > 0
        base = table.column("share")[0].as_py() << 32
        return table.select(columns).append_column("sequence_id", pa.array(bins + base)).append_column("offset", pa.array(offsets)).append_column("free", pa.array((free & (room > 0))[bins]))

    kinds = ", ".join(f"`{n}` {t}" for n, t in pieces.dtypes)

    def packed(rows: DataFrame, shares: int, turn: int) -> DataFrame:
        share = F.pmod(F.xxhash64(F.lit(turn), *columns), F.lit(shares)) + (turn << 20)
        return stored(rows.select(*columns, share.alias("share")).groupBy("share").applyInArrow(fit, f"{kinds}, sequence_id bigint, offset bigint, free boolean"), "sequences")

    shares = max(1, -(-pieces.count() // per_task))
    done, turn = [], 0
    rows = packed(pieces, shares, turn)
    while shares > 1:
        free = rows.where("free")
        before = free.where("offset = 0").count()
        shares, turn = max(1, -(-free.count() // per_task)), turn + 1
        again = packed(free, shares, turn)
        if again.where("offset = 0").count() >= before:
            break
        done.append(rows.where("not free"))
        rows = again
    for part in done:
        rows = rows.unionByName(part)
    return rows.drop("free")


def pack_documents(docs: DataFrame, tokenizer: str | None = None, capacity: int = 2048) -> DataFrame:
    """Per piece of a document: ``doc_id``, ``piece``, ``start``, ``length``, ``ids_crc32``,
    ``sequence_id`` and ``offset``.

    ``tokenizer`` is the path of a byte-level BPE vocabulary with ranks (default:
    ``byte_bpe_50k.tiktoken`` in the folder ``TOKENIZER_DIR``, which gives the same
    ids as ``byte_bpe_50k.json``); tasks get its content with the job.  A null or empty text is the end token alone.
    Repeated rows and null ids are packed like any others.
    """
    tokenizer = tokenizer or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    return pack(stored(token_pieces(docs, Path(tokenizer).read_bytes(), capacity), "pieces"), capacity)
