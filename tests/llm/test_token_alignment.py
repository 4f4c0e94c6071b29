"""Aligned tokens against a plain loop over all token pairs, and pair bitmaps against sets."""

from __future__ import annotations

import hashlib
import os
import random
from collections import Counter

import numpy as np
import pytest
import sentencepiece
from tokenizers import Tokenizer

from starledger.llm.token_alignment import aligned_documents, bitmaps, byte_level_letters, indexed_alignments, pair_counts, postings
from tests.llm.texts import documents, empty


@pytest.fixture(scope="module")
def files():
    folder = os.environ.get("TOKENIZER_DIR")
    if not folder:
        pytest.skip("TOKENIZER_DIR is not set")
    return os.path.join(folder, "byte_bpe_50k.json"), os.path.join(folder, "piece_bpe_32k.model")


def plain_alignments(texts, files):
    """Per text: both token counts, groups and links, by comparing byte ranges."""
    first, second = Tokenizer.from_file(files[0]), sentencepiece.SentencePieceProcessor(model_file=files[1])
    first.encode_special_tokens = True
    letters = byte_level_letters()
    out = []
    for text in texts:
        a = [(k, bytes(letters[c] for c in first.id_to_token(k))) for k in first.encode(f" {text}", add_special_tokens=False).ids] if text else []
        b = [(k, bytes([int(p[3:5], 16)]) if second.is_byte(k) else p.replace("▁", " ").encode())
             for k, p in ((k, second.id_to_piece(k)) for k in (second.encode(text) if text else []))]
        if not text or not (b"".join(x for _, x in a) == b"".join(x for _, x in b) == f" {text}".encode()):
            out.append((0, 0, [], []))
            continue
        spans = []
        for tokens in (a, b):
            at, found = 0, []
            for k, x in tokens:
                found.append((k, at, at + len(x)))
                at += len(x)
            spans.append(found)
        links = [(i, j) for i, s, e in spans[0] for j, t, f in spans[1] if s < f and t < e]
        cuts = sorted({e for *_, e in spans[0]} & {e for *_, e in spans[1]})
        groups = [[[k for k, s, e in x if low <= s and e <= high] for x in spans] for low, high in zip([0, *cuts], cuts, strict=False)]
        out.append((len(a), len(b), groups, links))
    return out


def test_alignments_match_a_plain_loop(spark, files):
    odd = ["a  b ", "x▁y", "½ ﬁ <s> </s> <|endoftext|>", "\x00\n\t", "你好 世界 🙂", " ", "it's 12,345.6!!", "the cat", "the cat", "é"]
    given = documents(spark, 30).unionByName(spark.createDataFrame([(100 + k, t, *"abcdef") for k, t in enumerate(odd)], documents(spark, 9).schema))
    rows = [(r.doc_id, r.text) for r in given.collect()]
    rows = [(k, t if t is None or len(t) < 1500 else t[:1500]) for k, t in rows]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string")
    want = plain_alignments([t for _, t in rows], files)
    counts = Counter(link for *_, links in want for link in links)
    most = {}
    for (_, j), n in counts.items():
        most[j] = max(most.get(j, 0), n)
    got = {r.doc_id: tuple(r)[1:] for r in aligned_documents(docs, *files).collect()}
    for (key, _), (n_a, n_b, groups, links) in zip(rows, want, strict=True):
        listed = ";".join("|".join(",".join(map(str, ids)) for ids in g) for g in groups)
        assert got[key] == (n_a, n_b, len(groups), len(links), sum(counts[x] == most[x[1]] for x in links), sum(counts[x] for x in links),
                            hashlib.sha256(listed.encode()).hexdigest() if listed else ""), key
    _, index = indexed_alignments(docs, *files)
    holding = Counter(link for *_, links in want for link in set(links))
    assert {(r.a, r.b): (r.documents, r.links) for r in pair_counts(index).collect()} == {x: (holding[x], n) for x, n in counts.items()}


def test_bitmaps_give_their_postings_back():
    rng = random.Random(2)
    want = {(rng.randrange(40), rng.randrange(70_000)): rng.choice([1, 1, 2, 3, 700]) for _ in range(5000)}
    pair, doc, times = np.array([(*k, n) for k, n in want.items()]).T
    pairs, documents_, links, first, words = bitmaps(pair, doc, times)
    owner = np.repeat(pairs, np.diff(np.append(first, len(words))))
    word, found, n = postings(words)
    got = Counter()
    for key, d, x in zip(owner[word].tolist(), found.tolist(), n.tolist(), strict=True):
        got[key, d] += x
    assert got == want
    for p, d, n in zip(pairs.tolist(), documents_.tolist(), links.tolist(), strict=True):
        mine = [x for (q, _), x in want.items() if q == p]
        assert (d, n) == (len(mine), sum(mine))


def test_no_and_empty_documents(spark, files):
    assert aligned_documents(empty(spark), *files).count() == 0
    blank = spark.createDataFrame([(None, None), (1, ""), (1, "")], "doc_id int, text string")
    assert sorted(tuple(r)[1:] for r in aligned_documents(blank, *files).collect()) == [(0, 0, 0, 0, 0, 0, "")] * 3
