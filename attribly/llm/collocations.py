"""Phrases whose words stand together more often than their parts would suggest.

The most frequent phrases of a sample form a double-array trie that every task
gets.  Numpy moves the states of all text positions through it at once, one
word a level, and counts how often each state is reached.  A phrase beyond the
trie is counted through a shuffle, but only where its parts are frequent: a
phrase can't occur more often than they do.  Which parts are frequent, a
bounded bit filter tells; it may let too much pass, never too little.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from attribly.llm.common import mix64, release_memory, stored, text_blocks
from attribly.llm.words import BASE, LOWER, SPACE, text_bytes, word_hashes

#: Phrases in the trie, and bytes of text that they are chosen from.
TRIE_PHRASES, SAMPLE_BYTES = 1 << 16, 1 << 24
#: Bits of the filter as a power of two, and bytes of text whose keys one task sums up for it.
FILTER_BITS, OWNER_BYTES = 27, 1 << 25
#: Keys that a task gathers before it merges equal ones.
GATHERED = 1 << 20

STOP = np.zeros(256, bool)
STOP[[*b".,;:!?", *range(0x0A, 0x0E)]] = True


def add_up(keys: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Distinct keys in order, the sum of the counts of each, and where each key stands."""
    order = np.argsort(keys, kind="stable")
    keys = keys[order]
    first = np.flatnonzero(np.concatenate(([True], keys[1:] != keys[:-1]))) if len(keys) else np.empty(0, np.int64)
    return keys[first], np.add.reduceat(counts[order], first) if len(first) else counts[:0], order[first]


def word_keys(texts: pa.Array, langs: np.ndarray):
    """Of each word of the texts, which have languages hashed to ``langs``: its key,
    whether the next word belongs to the same piece of text, its first byte and its end byte."""
    hashes, starts, ends, bounds = word_hashes(texts, lower=True, space=SPACE | STOP)
    text = np.repeat(np.arange(len(texts)), np.diff(bounds))
    stops = np.cumsum(STOP[text_bytes(texts)[0]], dtype=np.int32)[starts] if len(starts) else starts
    joined = np.zeros(len(hashes), bool)
    joined[:-1] = (stops[1:] == stops[:-1]) & (text[1:] == text[:-1])
    return mix64(hashes ^ langs[text]), joined, starts, ends


def phrase_keys(words: np.ndarray, joined: np.ndarray, longest: int):
    """For each length up to ``longest``: the keys of the phrases that start at each word, and
    which of them lie in one piece of text."""
    keys, whole = words, np.ones(len(words), bool)
    yield keys, whole
    for distance in range(1, longest):
        with np.errstate(over="ignore"):
            keys = mix64(keys * np.uint64(BASE) + np.roll(words, -distance))
        whole = whole & np.roll(joined, 1 - distance)
        yield keys, whole


class FrequentKeys:
    """A bit for each range of keys: whether any key in it may be frequent."""

    def __init__(self, bits: np.ndarray):
        self.bits = bits
        self.shift = np.uint64(64 - (len(bits) * 8 - 1).bit_length())

    def test(self, keys: np.ndarray) -> np.ndarray:
        place = keys >> self.shift
        return (self.bits[place >> np.uint64(3)] >> (place & np.uint64(7)).astype(np.uint8)) & np.uint8(1) != 0


def frequent_keys(texts: DataFrame, min_count: int, size: int, longest: int, known: FrequentKeys | None = None) -> FrequentKeys:
    """Keys of phrases up to ``longest`` words that may occur ``min_count`` times.  With
    ``known``, which tells that of shorter ones, only phrases without rare parts are looked at.

    Each key belongs to an owner by its first bits.  Tasks send every owner the
    next 32 bits with counts up to 255; the owner adds them up.
    """
    owner_bits = min(FILTER_BITS - 3, max(3, (size // OWNER_BYTES).bit_length()))

    def send(batches):
        def flush():
            keys, counts, _ = add_up(np.concatenate(gathered), np.concatenate(weights))
            gathered.clear(), weights.clear()
            owners = keys >> np.uint64(64 - owner_bits)
            rest = (keys >> np.uint64(32 - owner_bits)).astype(np.uint32)
            counts = np.minimum(counts, 255).astype(np.uint8)
            first = np.flatnonzero(np.concatenate(([True], owners[1:] != owners[:-1])))
            last = [*first[1:], len(keys)]
            return pa.RecordBatch.from_arrays(
                [pa.array(owners[first].astype(np.int64)), pa.array([rest[a:b].tobytes() for a, b in zip(first, last)], pa.binary()), pa.array([counts[a:b].tobytes() for a, b in zip(first, last)], pa.binary())],
                ["owner", "keys", "counts"],
            )

        gathered, weights = [], []
        for batch in batches:
            for block in text_blocks(batch):
                words, joined, _, _ = word_keys(block.column("text"), block.column("lang_hash").to_numpy().view(np.uint64))
                *shorter, (keys, whole) = phrase_keys(words, joined, longest)
                if known:
                    likely = known.test(shorter[-1][0])
                    keys = keys[whole & likely & np.roll(likely, -1)]
                else:
                    keys = np.concatenate([keys[whole] for keys, whole in (*shorter, (keys, whole))])
                keys, counts, _ = add_up(keys, np.ones(len(keys), np.int64))
                gathered.append(keys), weights.append(counts)
                if sum(map(len, gathered)) >= GATHERED:
                    yield flush()
        if sum(map(len, gathered)):
            yield flush()
        release_memory()

    def merge(table: pa.Table) -> pa.Table:
        keys = np.frombuffer(b"".join(table.column("keys").to_pylist()), np.uint32)
        counts = np.frombuffer(b"".join(table.column("counts").to_pylist()), np.uint8).astype(np.int64)
        keys, counts, _ = add_up(keys, counts)
        bits = np.zeros(1 << (FILTER_BITS - owner_bits), np.uint8)
        bits[keys[counts >= min_count] >> np.uint32(32 - FILTER_BITS + owner_bits)] = 1
        return pa.table([table.column("owner")[:1], pa.array([np.packbits(bits, bitorder="little").tobytes()], pa.binary())], ["owner", "bits"])

    sent = texts.mapInArrow(send, "owner bigint, keys binary, counts binary")
    parts = sent.groupBy("owner").applyInArrow(merge, "owner bigint, bits binary").toArrow()
    bits = np.zeros((1 << owner_bits, 1 << (FILTER_BITS - owner_bits - 3)), np.uint8)
    for owner, part in zip(parts.column("owner").to_pylist(), parts.column("bits").to_pylist()):
        bits[owner] = np.frombuffer(part, np.uint8)
    return FrequentKeys(bits.ravel() | known.bits if known else bits.ravel())


class PhraseTrie:
    """A double array over words: from state ``s``, word ``w`` leads to
    ``base[s] + w`` if ``check`` holds ``s`` there.  State 0 is the root, and
    also where a phrase ends up that the trie doesn't hold.

    ``phrases`` are distinct, and with each come its words and what it begins with."""

    def __init__(self, phrases: pa.Array, langs: np.ndarray):
        words, *_, bounds = word_hashes(phrases, lower=True)
        keys = mix64(words ^ np.repeat(langs, np.diff(bounds)))
        self.words, ids = np.unique(keys, return_inverse=True)
        self.check = np.full(max(1 << 10, 8 * len(keys)), -1, np.int32)
        self.base = np.zeros(len(self.check), np.int32)
        self.check[0], self.base[0] = 0, 1
        self.check[1 : len(self.words) + 1] = 0
        self.phrase_state = np.zeros(len(phrases), np.int64)
        lengths = np.diff(bounds)
        for level in range(lengths.max(initial=0)):
            longer = np.flatnonzero(lengths > level)
            parent, word = self.phrase_state[longer], ids[bounds[longer] + level]
            if level:
                self._place(*np.unique(np.stack((parent, word)), axis=1))
            self.phrase_state[longer] = self.base[parent] + word

    def _place(self, parents: np.ndarray, words: np.ndarray) -> None:
        """Gives each parent a base at which all its words find free places, those with most words first."""
        rng = np.random.default_rng(0)
        groups = np.split(np.arange(len(parents)), np.flatnonzero(np.diff(parents)) + 1)
        for group in sorted(groups, key=len, reverse=True):
            tries = 0
            while True:
                base = rng.integers(1, len(self.check) - len(self.words))
                places = base + words[group]
                if (self.check[places] < 0).all():
                    break
                tries += 1
                if tries % 2000 == 0:
                    self.check = np.concatenate((self.check, np.full(len(self.check), -1, np.int32)))
                    self.base = np.concatenate((self.base, np.zeros(len(self.base), np.int32)))
            self.check[places], self.base[parents[group[0]]] = parents[group], base

    def word_ids(self, keys: np.ndarray) -> np.ndarray:
        """Number of each word, -1 for words that the trie doesn't know."""
        if not len(self.words):
            return np.full(len(keys), -1)
        ids = np.minimum(np.searchsorted(self.words, keys), len(self.words) - 1)
        return np.where(self.words[ids] == keys, ids, -1)

    def step(self, states: np.ndarray, words: np.ndarray) -> np.ndarray:
        """Where the words lead from the states; 0 if nowhere."""
        places = self.base[states] + words
        return np.where((words >= 0) & (self.check[places] == states), places, 0)


def count_phrases(texts: DataFrame, frequent: FrequentKeys, trie: PhraseTrie, longest: int) -> DataFrame:
    """Partial counts of phrases up to ``longest`` words: of trie states (``state``), of
    other phrases with frequent parts (``lang``, ``phrase``), and of all words of a
    language (empty ``phrase``)."""

    def count(batches):
        reached = np.zeros(len(trie.check), np.int64)
        visited, keys, counts, phrases, langs = [], [], [], [], []

        def note(states):
            visited.append(states[states > 0])
            if sum(map(len, visited)) >= GATHERED:
                tally()

        def tally():
            if visited:
                reached[:] += np.bincount(np.concatenate(visited), minlength=len(reached))
                visited.clear()

        def flush():
            distinct, sums, first = add_up(np.concatenate(keys), np.concatenate(counts))
            first = pa.array(first)
            out = [pa.nulls(len(first), pa.int64()), pa.concat_arrays(langs).take(first), pa.concat_arrays(phrases).take(first), pa.array(sums)]
            for part in (keys, counts, phrases, langs):
                part.clear()
            return pa.RecordBatch.from_arrays(out, ["state", "lang", "phrase", "n"])

        for batch in batches:
            for block in text_blocks(batch):
                hashes = block.column("lang_hash").to_numpy().view(np.uint64)
                ones, joined, starts, ends = word_keys(block.column("text"), hashes)
                if not len(ones):
                    continue
                data, bounds = text_bytes(block.column("text"))
                text = np.searchsorted(bounds, starts, side="right") - 1
                words = trie.word_ids(ones)
                states = np.zeros(len(ones), np.int64)
                for level, (key, whole) in enumerate(phrase_keys(ones, joined, longest)):
                    on = whole & (states > 0) if level else whole
                    states = np.where(on, trie.step(states, np.roll(words, -level)), 0)
                    note(states)
                    rest = np.flatnonzero(whole & (states == 0) & frequent.test(key))
                    distinct, sums, first = add_up(key[rest], np.ones(len(rest), np.int64))
                    at = rest[first]
                    keys.append(distinct), counts.append(sums)
                    phrases.append(slices(data, starts[at], ends[at + level])), langs.append(block.column("lang").take(pa.array(text[at])))
                of_text = np.bincount(text, minlength=block.num_rows)
                keys.append(mix64(hashes)), counts.append(of_text)
                phrases.append(pa.array([""] * block.num_rows)), langs.append(block.column("lang"))
                if sum(map(len, keys)) >= GATHERED // 2:
                    yield flush()
        if keys:
            yield flush()
        tally()
        seen = np.flatnonzero(reached)
        yield pa.RecordBatch.from_arrays([pa.array(seen), pa.nulls(len(seen), pa.string()), pa.nulls(len(seen), pa.string()), pa.array(reached[seen])], ["state", "lang", "phrase", "n"])
        release_memory()

    return texts.mapInArrow(count, "state bigint, lang string, phrase string, n bigint")


def slices(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> pa.Array:
    """The given stretches of bytes in lower case as strings."""
    offsets = np.concatenate(([0], np.cumsum(ends - starts)))
    places = np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], ends - starts)
    return pa.StringArray.from_buffers(len(starts), pa.py_buffer(offsets.astype(np.int32)), pa.py_buffer(LOWER[data[places]]))


def phrase_counts(documents: DataFrame, min_count: int = 10, longest: int = 3) -> DataFrame:
    """``lang``, ``phrase`` and ``n`` of all phrases up to ``longest`` words that occur
    ``min_count`` times in a language, and an empty phrase with its number of words."""
    lang = F.coalesce(F.col("lang").cast("string"), F.lit("und"))
    texts = documents.select("text", lang.alias("lang"), F.xxhash64(lang).alias("lang_hash"))
    size = texts.agg(F.coalesce(F.sum(F.octet_length("text")), F.lit(0))).first()[0]
    frequent = frequent_keys(texts, min_count, size, min(longest, 2))
    for length in range(3, longest + 1):
        frequent = frequent_keys(texts, min_count, size, length, frequent)

    def counted(texts: DataFrame, trie: PhraseTrie) -> DataFrame:
        phrase = F.regexp_replace("phrase", "[ \t]+", " ").alias("phrase")
        return count_phrases(texts, frequent, trie, longest).groupBy("state", "lang", phrase).agg(F.sum("n").alias("n"))

    nothing = PhraseTrie(pa.array([], pa.string()), np.empty(0, np.uint64))
    sample = counted(texts.sample(min(1.0, SAMPLE_BYTES / max(size, 1)), seed=1), nothing)
    common = sample.where("phrase != ''").orderBy(F.desc("n"), "lang", "phrase").limit(TRIE_PHRASES)
    parts = set()
    for lang, phrase in common.select("lang", "phrase").toPandas().itertuples(index=False):
        words = phrase.split(" ")
        parts.update((lang, part) for k in range(len(words)) for part in (words[k], " ".join(words[: k + 1])))
    head = documents.sparkSession.createDataFrame(pa.table(list(map(pa.array, zip(*sorted(parts)))) or [pa.array([], pa.string())] * 2, ["lang", "phrase"]))
    head = head.select("lang", "phrase", F.xxhash64("lang").alias("lang_hash")).toArrow().combine_chunks()
    trie = PhraseTrie(head.column("phrase").combine_chunks(), head.column("lang_hash").to_numpy().view(np.uint64))
    names = documents.sparkSession.createDataFrame(head.select(["lang", "phrase"]).append_column("state", pa.array(trie.phrase_state)))

    counts = stored(counted(texts, trie).where((F.col("n") >= min_count) | (F.col("phrase") == "")), "phrases")
    in_trie = counts.where("state is not null").select("state", "n").join(F.broadcast(names), "state")
    return in_trie.select("lang", "phrase", "n").unionByName(counts.where("state is null").select("lang", "phrase", "n"))


def collocations(documents: DataFrame, min_count: int = 10, longest: int = 3, top: int = 2000, absorbed: int = 50) -> DataFrame:
    """The ``top`` phrases of two to ``longest`` words of each language, best first.

    A phrase that occurs ``a`` times scores ``a * a / (l * r)`` in millionths, cut
    into two parts with counts ``l`` and ``r`` where that is least.  A phrase is left out if a longer one
    that holds it occurs at least ``absorbed`` percent as often.  ``n`` is the
    number of words of the language.

    Words stand between spaces, tabs and the marks ``. , ; : ! ?`` or line ends;
    phrases don't cross the last two.  A to Z count as a to z.  Null texts are
    empty, a null ``lang`` is ``und``, and repeated rows count each time.  Only
    ``text`` and ``lang`` are read.
    """
    counts = stored(phrase_counts(documents, min_count, longest), "phrase_counts")
    words = F.split("phrase", " ")
    phrases = counts.where("phrase like '% %'").select("lang", "phrase", F.col("n").alias("a"), words.alias("words"))

    def part(start, length):
        return F.array_join(F.slice("words", start, length), " ")

    k = F.col("k")
    cuts = phrases.withColumn("k", F.explode(F.expr("sequence(1, size(words) - 1)"))).select("lang", "phrase", "a", "k", part(F.lit(1), k).alias("left"), part(k + 1, F.size("words") - k).alias("right"))
    for side, n in (("left", "l"), ("right", "r")):
        cuts = cuts.join(counts.select("lang", F.col("phrase").alias(side), F.col("n").alias(n)), ["lang", side])
    wide = {c: F.col(c).cast("decimal(19,0)") for c in "alr"}
    score = F.call_function("div", wide["a"] * wide["a"] * F.lit(1_000_000), wide["l"] * wide["r"])
    best = cuts.groupBy("lang", "phrase", "a").agg(F.min(F.struct(score.alias("score"), "k", "l", "r")).alias("cut"))

    inside = F.expr("flatten(transform(sequence(2, greatest(size(words) - 1, 2)), n -> transform(sequence(1, size(words) - n + 1), k -> array_join(slice(words, k, n), ' '))))")
    longer = phrases.where("size(words) > 2").select("lang", F.explode(inside).alias("phrase"), "a").groupBy("lang", "phrase").agg(F.max("a").alias("longer"))
    kept = best.join(longer, ["lang", "phrase"], "left").where(F.col("longer").isNull() | (100 * F.col("longer") < absorbed * F.col("a")))

    # A language's phrases are ranked in 64 parts first, so that the last ranking sees few of them.
    ranked = kept.select("lang", "phrase", "a", "cut.*", (F.xxhash64("phrase") % 64).alias("part"))
    for keys in (("lang", "part"), ("lang",)):
        order = Window.partitionBy(*keys).orderBy(F.desc("score"), F.desc("a"), "phrase")
        ranked = ranked.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= top)
    totals = counts.where("phrase = ''").select("lang", "n")
    return ranked.join(totals, "lang").select("lang", F.col("rank").cast("bigint").alias("rank"), "phrase", "a", "l", "r", "n", "score")
