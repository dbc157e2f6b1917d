"""The document operators against plain Python over small tables.  All texts are made up for the tests."""

from __future__ import annotations

import hashlib
import os
import random
import re
import zlib

import numpy as np
import pytest
from pyspark.sql import functions as F

from attribly.llm.exact_dedup import exact_dedup, golomb_decode, golomb_encode
from attribly.llm.licenses import SuffixAutomaton, scan_licenses
from attribly.llm.license_texts import NOTICES
from attribly.llm.mixing import mix_sources
from attribly.llm.ngram_join import similar_documents, sketch_keys
from attribly.llm.packing import WordTokens, best_fit_decreasing, fewest_bins, pack, pack_documents
from attribly.llm.quality import QuadraticDiscriminant, statistics
from attribly.llm.substring_dedup import remove_repeats
from attribly.llm.toxicity import FactorizationMachine, score_toxicity, term_buckets

WORDS = [f"w{k}" for k in range(400)]


def some_texts(seed: int, n: int = 60) -> list[tuple[int, str | None]]:
    """Texts with shared passages, near copies, copies, odd white space, and empty, null and long ones."""
    rng = random.Random(seed)
    passage = rng.choices(WORDS, k=40)
    texts: list[str | None] = [None, "", " \t\n", "one", "One", "a b  c\td", "x " * 3000, "É è f", "w1 w2 w3 w4", "w1 w2 w3 w4"]
    for _ in range(n):
        words = rng.choices(WORDS, k=rng.randint(1, 120))
        if rng.random() < 0.3:
            words[5:5] = passage
        texts.append(" ".join(words))
        if rng.random() < 0.5:
            for _ in range(rng.randint(1, 3)):
                copy = list(words)
                for _ in range(rng.randint(0, 4)):
                    copy[rng.randrange(len(copy))] = rng.choice(WORDS)
                texts.append(" \n"[rng.random() < 0.1].join(copy))
    ids = rng.sample(range(10_000), len(texts))
    return list(zip(ids, texts))


def words_of(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


@pytest.mark.parametrize("values", [[0], [0, 1, 2], [5, 9, 1000, 1 << 40], list(range(0, 5000, 7))])
def test_golomb_codes_are_exact(values):
    assert golomb_decode(golomb_encode(np.array(values))).tolist() == values


def test_exact_dedup(documents):
    rows = some_texts(1) + [(20_001, "same"), (20_003, "same"), (20_002, "same")]
    for per_owner in (1 << 20, 8):
        got = {r.doc_id: (r.keep_id, r.group_size, r.kept, r.text_sha256) for r in exact_dedup(documents(rows).repartition(5), per_owner=per_owner).collect()}
        groups: dict[str, list[int]] = {}
        for i, t in rows:
            groups.setdefault(t or "", []).append(i)
        assert got == {i: (max(g := groups[t or ""]), len(g), i == max(g), hashlib.sha256((t or "").encode()).hexdigest()) for i, t in rows}


def test_similar_documents(documents):
    rows = some_texts(2, 90)
    sets = {}
    for i, t in rows:
        w = words_of(re.sub("[A-Z]", lambda m: m[0].lower(), t or ""))
        sets[i] = {tuple(w[k : k + 5]) for k in range(len(w) - 4)} or ({tuple(w)} if w else set())
    label = {i: i for i in sets}
    linked = [(a, b) for a in sets for b in sets if a < b and sets[a] and 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b])]
    assert len(linked) > 20
    for _ in label:
        for a, b in linked:
            label[a] = label[b] = min(label[a], label[b])
    got = {r.doc_id: (r.n_shingles, r.component_id) for r in similar_documents(documents(rows)).collect()}
    assert got == {i: (len(sets[i]), label[i]) for i in sets}


def test_similar_documents_within_a_large_family(documents):
    """Two documents are alike mainly through a passage that many others hold."""
    passage = " ".join(f"p{k}" for k in range(244))
    rows = [(k, passage + "".join(f" own{k}x{j}" for j in range(35 if k >= 60 else 90))) for k in range(62)]
    got = {r.doc_id: r.component_id for r in similar_documents(documents(rows)).collect()}
    assert got == {k: min(k, 60) for k in range(62)}


def test_short_similar_sets_share_a_key():
    sets = np.random.default_rng(9).integers(0, 1 << 63, (40_000, 12), np.uint64)
    assert all(np.isin(sketch_keys(s[:9], 0.75), sketch_keys(s, 0.75)).any() for s in sets)


def test_remove_repeats(documents):
    rows = some_texts(3)
    first: dict[tuple, int] = {}
    for i, t in sorted(rows):
        w = words_of(t)
        for k in range(len(w) - 12):
            first.setdefault(tuple(w[k : k + 13]), i)
    expected = {}
    for i, t in rows:
        w = words_of(t)
        gone = {j for k in range(len(w) - 12) if first[tuple(w[k : k + 13])] < i for j in range(k, k + 13)}
        expected[i] = (len(w), len(gone), " ".join(x for j, x in enumerate(w) if j not in gone))
    assert any(n for _, n, _ in expected.values())
    for size in (4 << 20, 500):
        got = {r.doc_id: (r.n_words, r.n_removed, r.kept) for r in remove_repeats(documents(rows).repartition(3), text_per_owner=size).collect()}
        assert got == expected


def test_empty_tables_and_null_ids(documents):
    none = documents([])
    for result in (exact_dedup(none), similar_documents(none), remove_repeats(none), mix_sources(none), scan_licenses(none), pack_documents(none)):
        assert result.collect() == []
    odd = documents([(None, "a b"), (None, "a b"), (3, "a b"), (4, None)])
    assert [r.keep_id for r in exact_dedup(odd).orderBy("doc_id").collect()] == [3, 3, 3, 4]
    for result in (similar_documents(odd), remove_repeats(odd), mix_sources(odd), scan_licenses(odd), pack_documents(odd)):
        assert result.count() == 4


def test_mixing_meets_targets(documents):
    rng = random.Random(4)
    rows = [(k, "w " * rng.randint(0, 50), rng.choice(["a", "a", "a", "b", "c", None])) for k in range(400)] + [(900, None, "d")]
    mixed = mix_sources(documents(rows).withColumn("size", F.lit("other"))).collect()
    assert sorted(map(tuple, mixed), key=str) == sorted(map(tuple, mix_sources(documents(rows).repartition(7)).collect()), key=str)
    total = sum(r["size"] for r in mixed)
    by_source = {r.source: (r.source_size, r.target) for r in mixed}
    assert all(t <= 2 * s + 1e-6 for s, t in by_source.values())
    assert sum(t for _, t in by_source.values()) == pytest.approx(1.5 * total)
    open_ = {s: t / w for (s, w) in (("a", 3), ("b", 1), ("c", 2), (None, 1)) for size, t in [by_source[s]] if t < 2 * size - 1e-6}
    assert max(open_.values()) == pytest.approx(min(open_.values()))
    for source, (_, target) in by_source.items():
        own = [r for r in mixed if r.source == source]
        assert abs(sum(r.taken for r in own) - target) <= 1
        assert all(0 <= r.taken <= 2 * r["size"] for r in own)


def test_tokens_equal_the_tokenizers():
    from tokenizers import Tokenizer

    folder = os.environ["TOKENIZER_DIR"]
    plain = Tokenizer.from_file(os.path.join(folder, "byte_bpe_50k.json"))
    texts = ["", " ", "a", " a  b", "it's, we're. ok.", ". , ., x.", "a \n b\n\nc", "tab\tx y", "é. 日本. 12, 3.", "<|endoftext|> x", "a <|endoftext|> b<|endoftext|><|endoftext|>", " \n<|endoftext|>\n z", "a\rb c\r\n d \r e", "x  y", *(t or "" for _, t in some_texts(5))]
    with open(os.path.join(folder, "byte_bpe_50k.tiktoken"), "rb") as f:
        tokens = WordTokens(f.read())
    for _ in range(2):
        assert [np.frombuffer(x, "<u4").tolist() for x in tokens.encode(texts)] == [plain.encode(t, add_special_tokens=False).ids for t in texts]


def test_packing(spark, documents):
    rng = np.random.default_rng(6)
    lengths = rng.integers(1, 101, 3000)
    bins, _ = best_fit_decreasing(lengths, 100)
    assert fewest_bins(lengths, 100) <= bins.max() + 1 <= 1.02 * fewest_bins(lengths, 100)
    table = spark.createDataFrame([(k, int(x)) for k, x in enumerate(lengths)], "doc_id long, length long")
    for per_task in (10_000, 400):
        packed = pack(table, 100, per_task).toPandas()
        assert sorted(packed.doc_id) == list(range(3000))
        ends = packed.sort_values(["sequence_id", "offset"])
        expected = ends.groupby("sequence_id").length.cumsum() - ends.length
        assert (ends.offset == expected).all() and (ends.offset + ends.length <= 100).all()
        assert packed.sequence_id.nunique() <= 1.03 * fewest_bins(lengths, 100)
    pieces = pack_documents(documents([(1, "a b " * 3000), (2, None)])).orderBy("doc_id", "piece").collect()
    assert [p.length for p in pieces if p.doc_id == 1][1:] == [2048] * (len(pieces) - 2)
    assert pieces[-1].length == 1 and pieces[-1].ids_crc32 == zlib.crc32(bytes(4))


def test_factorization_machine_learns_pairs(documents):
    """Only an insult together with a group is toxic in this made-up data; a linear model cannot tell."""
    rng = random.Random(7)
    def row():
        insult, group = rng.random() < 0.5, rng.random() < 0.5
        text = rng.choices(WORDS, k=8) + ["rotten"] * insult + ["villagers"] * group
        return " ".join(rng.sample(text, len(text))), int(insult and group)
    rows = [row() for _ in range(1500)]
    terms = [np.array([b for w in set(re.findall("[a-z]+", t)) for b in term_buckets(w)]) for t, _ in rows]
    model = FactorizationMachine.fit(terms[:1000], np.array([y for _, y in rows[:1000]]))
    scored = score_toxicity(documents([(k, t) for k, (t, _) in enumerate(rows)] + [(9000, None)]), model).collect()
    right = sum((r.score >= 0.5) == bool(rows[r.doc_id][1]) for r in scored if 1000 <= r.doc_id < 1500)
    assert right >= 490
    assert all(0 <= r.score <= 1 for r in scored)


def test_quadratic_discriminant():
    rng = random.Random(8)
    good = [" ".join(rng.choices(WORDS, k=80)) + "." for _ in range(200)]
    bad = [" ".join(x + rng.choice(["###", "$$", "!!"]) for x in rng.choices(WORDS, k=80)) for _ in range(150)] + ["spam " * rng.randint(20, 200) for _ in range(50)]
    x = [np.array([statistics(t) for t in texts[:150]]) for texts in (bad, good)]
    model = QuadraticDiscriminant.fit(np.array([150.0, 150.0]), np.array([a.sum(0) for a in x]), np.array([a.T @ a for a in x]))
    assert (model.score(np.array([statistics(t) for t in good[150:]])) > 0.5).mean() > 0.95
    assert (model.score(np.array([statistics(t) for t in bad[:150]])) < 0.5).mean() > 0.95
    assert np.isfinite(model.score(np.array([statistics(None), statistics("")]))).all()


def test_licenses(documents):
    mit = NOTICES["mit"]
    rows = {
        r.doc_id: r
        for r in scan_licenses(documents([(1, "x " + mit + " y"), (2, mit[: len(mit) // 4]), (3, "The MIT\nLicense, and GENERAL public-license"), (4, None), (5, "license mit")])).collect()
    }
    assert (rows[1].labels, rows[1].n_base, rows[1].score) == ("mit", 0, 1.0)
    assert (rows[2].labels, len(rows[2].spans)) == ("", 1)
    assert (rows[3].base_labels, rows[3].n_base, rows[3].first_word, rows[3].last_word) == ("gpl,mit", 2, 1, 4)
    assert (rows[4].n_words, rows[4].score, rows[5].n_base) == (0, 0.0, 0)


def test_short_licence_lines(documents):
    """The lines are made up for the test."""
    rows = [(1, "Licensed under CC BY-NC 4.0."), (2, "CC BY, or cc-by-sa"), (3, "GNU Lesser General Public License"), (4, "by cc"), (4, "by cc")]
    found = [(r.doc_id, r.base_labels, r.labels, r.n_base) for r in scan_licenses(documents(rows)).collect()]
    assert sorted(found) == [(1, "", "cc-by-nc", 0), (2, "", "cc-by,cc-by-sa", 0), (3, "gpl", "gpl,lgpl", 1), (4, "", "", 0), (4, "", "", 0)]


def test_automaton_finds_all_that_plain_search_finds():
    rng = random.Random(12)

    def some(low, high):
        return [rng.choice((b"a", b"b", b"c")) for _ in range(rng.randint(low, high))]

    for _ in range(300):
        texts, phrases, words = {"x": some(4, 14), "y": some(4, 14)}, [some(1, 4) for _ in range(4)], some(0, 30)
        automaton = SuffixAutomaton(texts, phrases)
        matches, places = automaton.matches(words, 3)
        assert sorted(places) == sorted((k, k + len(p), n) for n, p in enumerate(phrases) for k in range(len(words) - len(p) + 1) if words[k : k + len(p)] == p)

        def ends(part):
            found = {label: [k + len(part) for k in range(len(t) - len(part) + 1) if t[k : k + len(part)] == part] for label, t in texts.items()}
            return {label: at[0] for label, at in found.items() if at}

        known = {label: t for label, t in (*texts.items(), *enumerate(phrases))}
        longest = [max((n for n in range(k + 1) if any(words[k - n : k] == t[i : i + n] for t in known.values() for i in range(len(t) - n + 1))), default=0) for k in range(len(words) + 1)]
        stops = [k for k in range(1, len(words) + 1) if longest[k] >= 3 and (k == len(words) or longest[k + 1] != longest[k] + 1)]
        assert matches == [(k - longest[k], k, ends(words[k - longest[k] : k])) for k in stops]
