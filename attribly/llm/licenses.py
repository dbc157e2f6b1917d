"""Licence scans: parts of licence notices in documents, by a suffix automaton."""

from __future__ import annotations

import pyarrow as pa
from pyspark.sql import DataFrame

from attribly.llm.common import text_blocks
from attribly.llm.license_texts import LINES, NOTICES, PHRASES

#: Shortest match with a notice, in words, that counts.
SHORTEST = 8
#: Share of a notice that a document must hold to get its label.
COVERED = 0.5
#: Lower case for A to Z; a space for every other ASCII character but digits and a to z.
WORD_BYTES = bytes(b if b >= 0x80 or chr(b).isdigit() or 0x61 <= b <= 0x7A else b + 32 if 0x41 <= b <= 0x5A else 0x20 for b in range(256))


def words_of(text: str | None) -> list[bytes]:
    return (text or "").encode().translate(WORD_BYTES).split()


class SuffixAutomaton:
    """Generalised suffix automaton of token lists: long texts, of which parts
    count, and short phrases, which count as a whole.

    A state knows, for each text that holds its words, the place after their
    first occurrence there, and which phrases its words end with.
    """

    def __init__(self, texts: dict[str, list[bytes]], phrases: list[list[bytes]] = ()):
        self.next: list[dict[bytes, int]] = [{}]
        self.link, self.length = [-1], [0]
        for words in (*texts.values(), *phrases):
            last = 0
            for word in words:
                last = self._extend(last, word)
        # States are split while texts are added, so places are noted at the end.
        self.ends: list[dict[str, int]] = [{} for _ in self.next]
        for label, words in texts.items():
            state = length = 0
            for place, word in enumerate(words, 1):
                state, length = self.step(state, length, word)
                s = state
                while s > 0 and label not in self.ends[s]:
                    self.ends[s][label] = place
                    s = self.link[s]
        self.phrases: list[list[tuple[int, int]]] = [[] for _ in self.next]  # length and number of each phrase
        for number, words in enumerate(phrases):
            state = length = 0
            for word in words:
                state, length = self.step(state, length, word)
            self.phrases[state].append((length, number))
        for state in sorted(range(1, len(self.next)), key=self.length.__getitem__):
            self.phrases[state] += self.phrases[self.link[state]]

    def _add(self, length: int, moves: dict[bytes, int], link: int) -> int:
        self.next.append(moves)
        self.link.append(link)
        self.length.append(length)
        return len(self.next) - 1

    def _split(self, state: int, word: bytes, onward: int) -> int:
        if self.length[onward] == self.length[state] + 1:
            return onward
        clone = self._add(self.length[state] + 1, dict(self.next[onward]), self.link[onward])
        self.link[onward] = clone
        while state >= 0 and self.next[state].get(word) == onward:
            self.next[state][word] = clone
            state = self.link[state]
        return clone

    def _extend(self, last: int, word: bytes) -> int:
        if word in self.next[last]:
            return self._split(last, word, self.next[last][word])
        new, state = self._add(self.length[last] + 1, {}, 0), last
        while state >= 0 and word not in self.next[state]:
            self.next[state][word] = new
            state = self.link[state]
        if state >= 0:
            self.link[new] = self._split(state, word, self.next[state][word])
        return new

    def step(self, state: int, length: int, word: bytes) -> tuple[int, int]:
        """State and length of the longest match that ends with ``word``."""
        while state > 0 and word not in self.next[state]:
            state = self.link[state]
            length = self.length[state]
        onward = self.next[state].get(word)
        return (0, 0) if onward is None else (onward, length + 1)

    def matches(self, words: list[bytes], shortest: int) -> tuple[list[tuple[int, int, dict[str, int]]], list[tuple[int, int, int]]]:
        """Longest matches of at least ``shortest`` words (first word, end, and the end
        in each text that holds them) and all phrases (first word, end, number)."""
        out, found, state, length = [], [], 0, 0
        for place, word in enumerate(words):
            before, reached = state, length
            state, length = self.step(state, length, word)
            if length != reached + 1 and reached >= shortest:
                out.append((place - reached, place, self.ends[before]))
            if self.phrases[state]:
                found += [(place + 1 - size, place + 1, number) for size, number in self.phrases[state] if size <= length]
        if length >= shortest:
            out.append((len(words) - length, len(words), self.ends[state]))
        return out, found


def outermost(places: list[tuple[int, int, int]]) -> list[tuple[int, int, int]]:
    """Places (first word, end, number) that lie in no other one."""
    out, reached = [], 0
    for place in sorted(places, key=lambda p: (p[0], -p[1])):
        if place[1] > reached:
            out.append(place)
            reached = place[1]
    return out


def chained(matches: list[tuple[int, int, dict[str, int]]], sizes: dict[str, int]) -> list[tuple[str, int, int, float]]:
    """Chains of matches in the order of their notice: label, first word, end and covered share."""
    open_: dict[str, tuple[int, int, int, int]] = {}  # first word, end, end in the notice, words covered
    out = []
    for first, end, places in matches:
        for label, place in places.items():
            start = place - (end - first)
            if label in open_:
                a, b, reached, covered = open_[label]
                if place > reached and first - b <= sizes[label]:
                    open_[label] = (a, end, place, covered + place - max(start, reached))
                    continue
                out.append((label, a, b, covered / sizes[label]))
            open_[label] = (first, end, place, end - first)
    return out + [(label, a, b, covered / sizes[label]) for label, (a, b, _, covered) in open_.items()]


def scan_licenses(docs: DataFrame, notices: dict[str, str] = NOTICES, phrases: dict[str, str] = PHRASES, lines: dict[str, str] = LINES) -> DataFrame:
    """Per row of ``docs`` (``doc_id``, ``text``): ``n_words``; of the places of ``phrases`` their
    number ``n_base``, ``first_word``, ``last_word`` and ``base_labels``; all ``labels``; a
    ``score``; and the ``spans`` of notices (label, first word, end, covered share).

    A notice gives its label if at least half of it is there, in order.  One of
    ``lines`` gives its label where it stands in no longer line ("CC BY-NC" isn't
    "CC BY").  The score is the largest covered share, or 1 where a phrase or
    line names a licence.  A null or empty text has no words, no labels and a
    score of 0.  Repeated rows are scanned and returned each on its own.
    """
    texts = {label: words_of(text) for label, text in notices.items()}
    named = [(words_of(name), label) for name, label in (*phrases.items(), *lines.items())]
    automaton, sizes = SuffixAutomaton(texts, [words for words, _ in named]), {label: len(words) for label, words in texts.items()}
    # Every phrase and every match of the shortest length holds one of these words, so documents without them need no scan.
    anchors: set[bytes] = set()
    for part in [words for words, _ in named] + [words[k : k + SHORTEST] for words in texts.values() for k in range(len(words) - SHORTEST + 1)]:
        if anchors.isdisjoint(part):
            anchors.add(max(part, key=len))

    def scan(batches):
        for batch in batches:
            for part in text_blocks(batch):
                rows = []
                for text in part.column("text").to_pylist():
                    words = words_of(text)
                    matches, places = ([], []) if anchors.isdisjoint(words) else automaton.matches(words, SHORTEST)
                    spans = chained(matches, sizes)
                    starts = [first for first, _, number in places if number < len(phrases)]
                    base = {named[number][1] for _, _, number in places if number < len(phrases)}
                    stated = base | {named[number][1] for _, _, number in outermost([p for p in places if p[2] >= len(phrases)])}
                    rows.append((
                        len(words), len(starts), min(starts, default=None), max(starts, default=None), ",".join(sorted(base)),
                        ",".join(sorted(stated | {s[0] for s in spans if s[3] >= COVERED})),
                        1.0 if stated else min(1.0, max((s[3] for s in spans), default=0.0)),
                        [dict(zip(("label", "first", "end", "covered"), s)) for s in spans],
                    ))
                kinds = [pa.int64()] * 4 + [pa.string()] * 2 + [pa.float64(), pa.list_(pa.struct([("label", pa.string()), ("first", pa.int64()), ("end", pa.int64()), ("covered", pa.float64())]))]
                names = ["n_words", "n_base", "first_word", "last_word", "base_labels", "labels", "score", "spans"]
                yield pa.RecordBatch.from_arrays([part.column("doc_id"), *(pa.array(c, t) for c, t in zip(zip(*rows), kinds))], ["doc_id", *names])

    return docs.selectExpr("cast(doc_id as bigint) doc_id", "text").mapInArrow(
        scan,
        "doc_id bigint, n_words bigint, n_base bigint, first_word bigint, last_word bigint, base_labels string, labels string, "
        "score double, spans array<struct<label: string, first: bigint, end: bigint, covered: double>>",
    )
