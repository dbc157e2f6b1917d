"""Collocations, nearest vectors and conversation repair against plain Python.  All rows are made up for the tests."""

from __future__ import annotations

import hashlib
import heapq
import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from attribly.llm import collocations as phrases
from attribly.llm import conversations, neighbours
from attribly.llm.collocations import collocations
from attribly.llm.conversations import audit_conversations, conversation_digests, repair, repaired_turns
from attribly.llm.neighbours import nearest_vectors
from attribly.llm.toxicity import FactorizationMachine


def best_phrases(rows, min_count: int, top: int) -> list[tuple]:
    words, counts = Counter(), Counter()
    for lang, text in rows:
        lang = lang or "und"
        for piece in re.split("[.,;:!?\n-\r]", re.sub("[A-Z]", lambda m: m[0].lower(), text or "")):
            w = re.findall("[^ \t]+", piece)
            words[lang] += len(w)
            counts.update((lang, *w[i : i + k]) for k in (1, 2, 3) for i in range(len(w) - k + 1))
    longer = Counter()
    for p, a in counts.items():
        if len(p) == 4 and a >= min_count:
            for inner in (p[:3], (p[0], *p[2:])):
                longer[inner] = max(longer[inner], a)
    found = defaultdict(list)
    for p, a in counts.items():
        if len(p) > 2 and a >= min_count and not 100 * longer[p] >= 50 * a:
            cuts = [(counts[p[:k]], counts[(p[0], *p[k:])]) for k in range(2, len(p))]
            score, _, (l, r) = min((1_000_000 * a * a // (l * r), k, (l, r)) for k, (l, r) in enumerate(cuts))
            text = " ".join(p[1:])
            found[p[0]].append((-score, -a, text.encode(), text, a, l, r, words[p[0]], score))
    return sorted((lang, rank, *row[3:]) for lang, rows in found.items() for rank, row in enumerate(sorted(rows)[:top], 1))


@pytest.mark.parametrize("in_trie", [0, 30, 10_000])
def test_collocations(documents, monkeypatch, in_trie):
    monkeypatch.setattr(phrases, "TRIE_PHRASES", in_trie)
    rng = random.Random(3)
    vocabulary = [f"w{k}" for k in range(30)] + ["É", "The", "THE", "new york", "new\tyork  City", "a b c d"]
    rows = [("en", None), (None, "the the the " * 9), ("en", ""), ("fr", " .,\r\n"), ("en", "Long " * 20_000)]
    for _ in range(400):
        weights = [1 / (k + 1) for k in range(len(vocabulary))]
        text = "".join(w + rng.choice([" "] * 8 + ["  ", "\t", ". ", "\n", ",", "\v"]) for w in rng.choices(vocabulary, weights, k=rng.randint(1, 40)))
        rows.append((rng.choice(["en", "en", "fr", None]), text))
    table = documents([(k, text, None, lang) for k, (lang, text) in enumerate(rows)]).withColumn("phrase", F.lit("other")).repartition(3)
    got = collocations(table, 5, top=40).select("lang", "rank", "phrase", "a", "l", "r", "n", "score").collect()
    assert sorted(map(tuple, got)) == best_phrases(rows, 5, 40)


def test_no_collocations(documents):
    assert collocations(documents([])).collect() == []
    assert collocations(documents([(1, None), (2, "once")])).collect() == []


def test_nearest_vectors(spark, monkeypatch):
    for name, size in (("LEAF", 10), ("STRIP", 7), ("SHARD_BYTES", 3000), ("QUERY_BYTES", 700)):
        monkeypatch.setattr(neighbours, name, size)
    rng = np.random.default_rng(5)
    vectors = [v.tolist() for v in rng.integers(-2, 3, (300, 4)).astype(float)] + [[1.0, 2.0, 0.0, 1.0]] * 60 + [[3.0], None, [], [1.0, None], [float("nan")] * 4, [float("inf"), 1.0]]
    rows = [(k, v) for k, v in enumerate(vectors)] + [(None, [1.0] * 4)]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>").withColumn("score", F.lit("other"))
    sound = {k: np.array(v + [0.0] * (4 - len(v))) for k, v in rows[:361] if v and any(v)}
    expected = {}
    for q in (k for k in sound if k % 7 == 0):
        near = sorted((-round(float(sound[q] @ v / np.sqrt((sound[q] @ sound[q]) * (v @ v))), 12), k) for k, v in sound.items() if k != q)
        expected[q] = [(k, -s) for s, k in near[:5]]
    got = defaultdict(list)
    for r in nearest_vectors(table, F.col("vec_id") % 7 == 0).orderBy("query_id", "rank").collect():
        got[r.query_id].append((r.vec_id, round(r.score, 12)))
    assert {q: [s for _, s in found] for q, found in got.items()} == {q: [s for _, s in found] for q, found in expected.items()}
    copies = {q: found for q, found in expected.items() if 300 <= q < 360}
    assert {q: got[q] for q in copies} == copies
    assert nearest_vectors(table.limit(0), F.lit(True)).collect() == []
    assert [tuple(r) for r in nearest_vectors(table.where("vec_id in (300, 301)"), F.lit(True), factor=3.0).select("query_id", "rank", "vec_id").orderBy("query_id").collect()] == [(300, 1, 301), (301, 1, 300)]


def cheapest(turns: str) -> tuple[int, str]:
    """Shortest path over (turns read, state), ties by the letters of the path."""
    heap, seen = [(0, "", 0, "start")], set()
    while True:
        cost, audit, i, state = heapq.heappop(heap)
        if (i, state) in seen:
            continue
        seen.add((i, state))
        if i == len(turns) and state in ("start", "a"):
            return cost, audit
        role = "a" if state == "u" else "u"
        heapq.heappush(heap, (cost + 2, audit + "I", i, role))
        if i < len(turns):
            heapq.heappush(heap, (cost + 3, audit + "D", i + 1, state))
            own, cut = turns[i].lower(), turns[i].isupper()
            if own != "-":
                heapq.heappush(heap, (cost + cut + 2 * (own != role), audit + ("K" if own == role else "R"), i + 1, role))
                if own == "s" and state == "start":
                    heapq.heappush(heap, (cost + cut, audit + "K", i + 1, "s"))


def test_repairs_are_cheapest():
    rng = random.Random(6)
    for k in range(1500):
        turns = "".join(rng.choices("uuuaaasxUAS-", k=rng.randint(0, 8 if k < 1400 else 45)))
        assert repair(turns) == cheapest(turns), turns


def test_conversations(spark):
    rows = [
        (1, 0, "system", "Be kind."), (1, 1, "user", "Hi."), (1, 2, "assistant", "Hello!"),
        (2, 0, "user", "Hi."), (2, 0, "user", "Hi."), (2, 3, "user", "and then"), (2, 4, "assistant", " \t"),
        (3, None, None, None), (3, None, "assistant", "Why?"),
        (None, 5, "assistant", "x" * 200_000 + ".\n"),
    ]
    table = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string").withColumn("audit", F.lit("other"))
    audits = audit_conversations(table)
    assert {tuple(r) for r in audits.collect()} == {
        (1, 0, 0, 0, 0, 0, 0, "KKK"), (2, 2, 1, 1, 1, 2, 9, "KDRD"), (3, 0, 1, 0, 0, 1, 5, "DIK"), (None, 0, 0, 0, 0, 0, 2, "IK"),
    }
    repaired = repaired_turns(table, audits)
    assert [tuple(r) for r in repaired.where("conv_id = 2").orderBy("place").collect()] == [(2, 0, "user", "Hi.", "K"), (2, 1, "assistant", "and then", "R")]
    digests = {r.conv_id: r.sha256 for r in conversation_digests(repaired).collect()}
    assert digests[1] == hashlib.sha256(b"system:Be kind.\nuser:Hi.\nassistant:Hello!").hexdigest() and len(digests) == 4
    assert repaired_turns(table.limit(0), audits.limit(0)).count() == audit_conversations(table.limit(0)).count() == 0
    text_ids = table.withColumn("conv_id", F.concat(F.lit("c"), "conv_id"))
    assert audit_conversations(text_ids).where("conv_id = 'c2'").first().audit == "KDRD"
    assert conversations.PART < 45


def test_toxic_pair_among_many_stronger_terms():
    """Terms 1 and 2 are toxic only together, while 1500 others are toxic on their own."""
    rng = random.Random(7)

    def row(strong: bool):
        own = [k for k in (1, 2) if rng.random() < 0.5]
        toxic = rng.sample(range(5000, 6500), 40) if strong and rng.random() < 0.5 else []
        return np.array(own + toxic + rng.sample(range(100, 2000), 30)), int(len(own) == 2 or bool(toxic))

    train, test = [row(True) for _ in range(4000)], [row(False) for _ in range(500)]
    model = FactorizationMachine.fit([d for d, _ in train], np.array([y for _, y in train]))
    place = {b: k for k, b in enumerate(model.buckets)}
    assert len(place) > 1024
    right = sum((model.score([place[b] for b in d if b in place]) >= 0.5) == bool(y) for d, y in test)
    assert right >= 475
