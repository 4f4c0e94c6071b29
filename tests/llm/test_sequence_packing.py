"""Packed sequences by round trip: every id once, no holes, and padding at powers of two alone."""

from __future__ import annotations

import os
import random
from collections import Counter, defaultdict

import numpy as np
import pytest
from tokenizers import Tokenizer

from starledger.llm.sequence_packing import packed_pieces, packed_sequences, placements, shortest_first
from starledger.llm.word_ids import WordEncoder
from tests.llm.texts import documents, empty


@pytest.fixture(scope="module")
def tokenizer_file():
    folder = os.environ.get("TOKENIZER_DIR")
    if not folder:
        pytest.skip("TOKENIZER_DIR is not set")
    return os.path.join(folder, "word_bpe_49k.json")


@pytest.mark.parametrize("name", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_word_encoder_gives_the_tokenizers_ids(tokenizer_file, name):
    path = os.path.join(os.path.dirname(tokenizer_file), name)
    plain = Tokenizer.from_file(path)
    with open(path, encoding="utf-8") as f:
        encoder = WordEncoder(f.read())
    texts = ["", " ", "a  b", "It's a don't 's 12 3", "x 　y  z", "é\n\nb c", "a\t b", "<|endoftext|> hi<|startoftext|>x", "ΑΣ Σ b",
             "<|StartOfText|> A., b,. c", "é a ́b", "İ ² ½. Ⅷ", "你好 世界", "a\r\nb\x1cc\x85d", "🙂 🙂x!? $$$", "the cat\nThe cat's"]
    for _ in range(2):
        assert [np.frombuffer(x, np.uint32).tolist() for x in encoder.encode(texts)] \
            == [plain.encode(t, add_special_tokens=False).ids for t in texts]


def laid_out(counts, size):
    """Every piece's parts, from the placements alone: (length, rank) -> [(start, sequence, offset, n)]."""
    parts = defaultdict(list)
    for length, first, last, line, gap, gaps, sequence, at in placements(counts, size):
        for rank in range(first, last + 1):
            x = line + (rank - first) * length
            for k in range(max(0, x // gap), min(gaps - 1, (x + length - 1) // gap) + 1):
                low, high = max(x, k * gap), min(x + length, (k + 1) * gap)
                parts[length, rank].append((low - x, sequence + k, at + low - k * gap, high - low))
    return parts


def test_placements_cover_all_pieces_once():
    rng = random.Random(4)
    for trial in range(120):
        size = rng.choice([8, 16, 64])
        counts = [0] + [rng.choice([0, 0, 1, 2, rng.randint(0, 60)]) for _ in range(size)]
        if trial % 5 == 0:
            counts = [0] * (size + 1)
            counts[rng.randint(1, size)] = rng.randint(1, 300)
        parts = laid_out(counts, size)
        assert set(parts) == {(n, k) for n, c in enumerate(counts) for k in range(c)}
        sequences = defaultdict(list)
        for (length, _), found in parts.items():
            found.sort()
            assert [a for a, *_ in found] == [sum(x[3] for x in found[:k]) for k in range(len(found))]
            assert sum(x[3] for x in found) == length
            for _, sequence, offset, n in found:
                sequences[sequence].append((offset, n))
        for pieces in sequences.values():
            pieces.sort()
            assert [a for a, _ in pieces] == [sum(n for _, n in pieces[:k]) for k in range(len(pieces))]
            total = sum(n for _, n in pieces)
            assert total == size or (total < size and total & (total - 1) == 0)


def test_plan_does_not_grow_with_the_counts():
    rng = random.Random(9)
    shape = [0] + [rng.randint(0, 9) for _ in range(2048)]
    small, large = (len(placements([c * factor for c in shape], 2048)) for factor in (100, 100_000_000))
    assert large < 2 * small + 2048
    filled = [f for f, packs, _ in shortest_first([c * 100 for c in shape], 2048) for _ in range(packs)]
    assert sum(filled) / len(filled) / 2048 > 0.99


@pytest.mark.parametrize("length", [2048, 64])
def test_documents_read_back_from_sequences(spark, tokenizer_file, length):
    docs = documents(spark).unionByName(documents(spark, 12))
    docs = docs.selectExpr("nullif(doc_id, 3) as doc_id", "text", "id", "row", "size")
    pieces = packed_pieces(docs, tokenizer_file, sequence_length=length).cache()
    sequences = {r.sequence_id: np.frombuffer(r.ids, "<u4").tolist() for r in packed_sequences(pieces).collect()}
    assert all(len(x) == length or (len(x) < length and len(x).bit_count() == 1) for x in sequences.values())
    plain = Tokenizer.from_file(tokenizer_file)
    want = sorted((-1 if r.doc_id is None else r.doc_id, *plain.encode(r.text or "", add_special_tokens=False).ids, 1) for r in docs.collect())
    rows = pieces.collect()
    for r in rows:
        assert np.frombuffer(r.ids, "<u4").tolist() == sequences[r.sequence_id][r.offset: r.offset + r.length]
    assert sum(r.length for r in rows) == sum(map(len, sequences.values())) == sum(len(x) - 1 for x in want)
    once = {k for k, n in Counter(x[0] for x in want).items() if n == 1}
    got = defaultdict(list)
    for r in sorted((r for r in rows if r.doc_id in once), key=lambda r: (r.doc_id, r.start)):
        assert r.start == len(got[r.doc_id])
        got[r.doc_id] += np.frombuffer(r.ids, "<u4").tolist()
    assert got == {x[0]: list(x[1:]) for x in want if x[0] in once}


def test_no_documents_give_no_pieces(spark, tokenizer_file):
    assert packed_pieces(empty(spark), tokenizer_file).count() == 0
