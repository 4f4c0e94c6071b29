"""Near duplicates, repeated passages and suffix arrays against brute force."""

from __future__ import annotations

import hashlib
import itertools
import random
from collections import Counter

import numpy as np

from starledger.llm import near_dedup, repeated_text
from starledger.llm.components import component_labels
from starledger.llm.suffix_array import common_prefixes, suffix_array
from tests.llm.texts import documents, empty


def grouped(links, vertices):
    parent = {v: v for v in vertices}

    def top(v):
        while parent[v] != v:
            v = parent[v]
        return v

    for a, b in links:
        a, b = sorted((top(a), top(b)))
        parent[b] = a
    return {v: top(v) for v in vertices}


def test_near_duplicates_match_all_pairs(spark):
    docs = documents(spark)
    sets = {}
    for r in docs.collect():
        words = (r.text or "").encode().lower().split()
        sets[r.doc_id] = {tuple(words[k: k + 5]) for k in range(max(1, len(words) - 4))} if words else set()
    links = [(a, b) for a, b in itertools.combinations(sets, 2)
             if sets[a] and sets[b] and 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b])]
    want = grouped(links, sets)
    got = {r.doc_id: r for r in near_dedup.near_duplicate_groups(docs).collect()}
    assert len(links) > 5
    assert {k: r.component_id for k, r in got.items()} == want
    assert {k: r.n_shingles for k, r in got.items()} == {k: len(s) for k, s in sets.items()}
    assert all(r.kept == (r.doc_id == r.component_id) for r in got.values())


def test_near_duplicates_of_rows_without_ids_and_of_nothing(spark):
    rows = spark.createDataFrame([(None, "a b c d e f"), (None, "a b c d e f"), (3, "a b c d e f")], "doc_id int, text string")
    assert sorted((r.doc_id or 0, r.component_id or 0, r.kept) for r in near_dedup.near_duplicate_groups(rows).collect()) \
        == [(0, 0, True), (0, 0, True), (3, 3, True)]
    assert near_dedup.near_duplicate_groups(empty(spark)).count() == 0


def test_superminhash_estimates_similarity():
    rng = np.random.default_rng(1)
    errors = []
    for _ in range(30):
        common, own = rng.integers(0, 1 << 50, 300, dtype=np.uint64), rng.integers(0, 1 << 50, (2, 50), dtype=np.uint64)
        elements = np.concatenate([common, own[0], common, own[1]])
        slots = near_dedup.signatures(2, np.repeat([0, 1], 350), elements)
        errors.append((slots[0] == slots[1]).mean() - 300 / 400)
    assert abs(np.mean(errors)) < 0.02
    assert np.std(errors) < 0.045


def test_components_of_a_long_chain_and_a_hub(spark):
    links = [(k, k + 1) for k in range(100, 180)] + [(5, k) for k in range(200, 260)] + [(7, 7)]
    got = {r.vertex: r.component for r in component_labels(spark.createDataFrame(links, "x long, y long"), "x", "y").collect()}
    assert got == {**dict.fromkeys(range(100, 181), 100), **dict.fromkeys([5, *range(200, 260)], 5)}


def test_suffix_array_and_common_prefixes():
    rng = random.Random(2)
    for _ in range(400):
        text = [rng.randint(1, rng.choice([1, 2, 3, 9])) for _ in range(rng.randint(0, 40))] + [0]
        want = sorted(range(len(text)), key=lambda k: text[k:])
        order = suffix_array(np.array(text))
        assert order.tolist() == want
        shared = common_prefixes(np.array(text), order)
        for before, at in itertools.pairwise(want):
            equal = sum(1 for _ in itertools.takewhile(lambda p: p[0] == p[1], zip(text[before:], text[at:], strict=False)))
            assert shared[at] == equal


def without_repeats(texts, length):
    strings = Counter(t[k: k + length] for t in texts.values() for k in range(len(t) - length + 1))
    out = {}
    for key, text in texts.items():
        covered = set()
        for k in range(len(text) - length + 1):
            if strings[text[k: k + length]] > 1:
                covered.update(range(k, k + length))
        spans = sum(k - 1 not in covered for k in covered)
        rest = bytes(b for k, b in enumerate(text) if k not in covered)
        out[key] = (len(text), len(covered), spans, hashlib.sha256(rest).hexdigest())
    return out


def test_repeated_text_matches_counting_every_string(spark, monkeypatch):
    docs = documents(spark)
    want = without_repeats({r.doc_id: (r.text or "").encode() for r in docs.collect()}, 200)
    assert sum(x[1] for x in want.values()) > 5000
    # The second limit sends every substring with several stretches to the counting of single strings.
    for limit in (repeated_text.MOST_ANCHOR_BYTES, 100):
        monkeypatch.setattr(repeated_text, "MOST_ANCHOR_BYTES", limit)
        got = repeated_text.without_repeats(docs).collect()
        assert {r.doc_id: (r.n_bytes, r.n_removed, r.n_spans, r.kept_sha256) for r in got} == want
    assert repeated_text.without_repeats(empty(spark)).count() == 0
