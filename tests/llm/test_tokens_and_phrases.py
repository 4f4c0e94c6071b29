"""Token shards by round trip, and benchmark phrases by brute force."""

from __future__ import annotations

import os
import re
import tracemalloc
import zlib
from types import SimpleNamespace

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from starledger.llm import phrase_index, token_grammar
from starledger.llm.tokens import TextEncoder
from starledger.session import fresh_path
from tests.llm.texts import documents, empty


@pytest.fixture(scope="module")
def tokenizer_file():
    folder = os.environ.get("TOKENIZER_DIR")
    if not folder:
        pytest.skip("TOKENIZER_DIR is not set")
    return os.path.join(folder, "byte_bpe_50k.json")


@pytest.mark.parametrize("plain_special", [False, True])
@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_encoder_gives_the_tokenizers_ids(tokenizer_file, name, plain_special):
    path = os.path.join(os.path.dirname(tokenizer_file), name)
    plain = Tokenizer.from_file(path)
    plain.encode_special_tokens = plain_special
    with open(path, encoding="utf-8") as f:
        encoder = TextEncoder(f.read(), plain_special)
    texts = ["", " ", "a  b", " a", "a ", "a \n b", "it's  don't 's 12 3", "x 　y  z", "é\n\nb c", "a\t b", "\n",
             "<|endoftext|> hi", "x<|endoftext|>", "a <|endoftext|> b", "你好 世界", "\n", "\na", "a\n", "a b\n", "a\nb\nc.\nd e",
             "a\n b", "a b\n\nc", "a b\n\tc d", "a \u3000b", "a b\u3000c\nd", "q\n\n", "a b\u00a0\nc", "a\x85b c\x1cd", "a\rb c\r\nd", "a\n b\r\n c", "!!! ???", "🙂 🙂x", "the cat the cat's the"]
    for _ in range(2):
        got = encoder.encode(texts)
        assert [x.tolist() for x in got] == [plain.encode(t, add_special_tokens=False).ids for t in texts]


def test_known_words_with_other_signs_are_not_encoded_again(tokenizer_file):
    with open(tokenizer_file, encoding="utf-8") as f:
        encoder = TextEncoder(f.read())
    plain, read = Tokenizer.from_file(tokenizer_file), []

    def counting(tokenizer):
        def encode(texts, **options):
            read.extend(texts)
            return tokenizer.encode_batch_fast(texts, **options)
        return SimpleNamespace(encode_batch_fast=encode)

    encoder.tokenizer, encoder.letters = counting(encoder.tokenizer), counting(getattr(encoder, "letters", None))
    # Made-up words of letters, some beyond ASCII.
    words = [a + b + c for a in ("zor", "quél", "Übr", "ñak") for b in ("ima", "ouß", "TEK") for c in ("", "s", "œn", "ly")]
    for sign in ("", ",", "!!", "$$$", "'", ".\n"):
        read.clear()
        text = "so " + " ".join(w + sign for w in words) + " it's"
        assert encoder.encode([text])[0].tolist() == plain.encode(text, add_special_tokens=False).ids
        assert sign in ("", ".\n") or sum(map(len, read)) < 30


def test_grammar_leaves_no_frequent_pair():
    rng = np.random.default_rng(5)
    tokens = (rng.random(60_000) ** 3 * 300).astype(np.uint32)
    closes = np.arange(1, len(tokens) + 1) % 500 == 0
    for first_rule in (300, 70_000):
        rules, symbols = token_grammar.repair(tokens, closes, first_rule)
        assert (token_grammar.expand(symbols, rules, first_rule) == tokens).all()
        lengths = token_grammar.expansion_lengths(rules, first_rule)
        assert [len(token_grammar.expand(np.array([first_rule + k], np.uint32), rules, first_rule)) for k in range(0, len(rules), 50)] \
            == lengths[::50].tolist()
        ends = np.cumsum(np.where(symbols < first_rule, 1, lengths[np.maximum(symbols, first_rule) - first_rule]))
        inside = ends[:-1] % 500 != 0
        pairs = np.stack([symbols[:-1], symbols[1:]], axis=1)[inside]
        assert np.unique(pairs, axis=0, return_counts=True)[1].max() < token_grammar.LEAST_USES


def test_grammar_round_trip_and_random_access():
    rng = np.random.default_rng(3)
    phrases = [rng.integers(0, 500, 12, dtype=np.uint32) for _ in range(5)]
    tokens = np.concatenate([phrases[k] for k in rng.integers(0, 5, 400)] + [np.full(99, 7, np.uint32)])
    closes = np.zeros(len(tokens), bool)
    closes[[1000, len(tokens) - 1]] = True
    for first_rule in (500, 70_000):
        rules, symbols = token_grammar.repair(tokens, closes, first_rule)
        lengths = token_grammar.expansion_lengths(rules, first_rule)
        assert len(symbols) < len(tokens) / 4
        assert (token_grammar.expand(symbols, rules, first_rule) == tokens).all()
        for a, b in ((0, 1), (17, 18), (990, 1100), (4800, len(tokens))):
            part = token_grammar.token_range(symbols, rules, lengths, first_rule, a, b)
            assert (part == tokens[a:b]).all()


def test_shards_read_back_as_encoded(spark, tokenizer_file):
    docs = documents(spark)
    path = fresh_path(spark, "tokens")
    token_grammar.write_token_shards(docs, path, tokenizer_file, shard_tokens=2000)
    got = sorted(map(tuple, token_grammar.token_digests(spark, path).collect()))
    plain, start, want = Tokenizer.from_file(tokenizer_file), 0, []
    for r in sorted(docs.collect(), key=lambda r: r.doc_id):
        ids = np.array([*plain.encode(r.text or "", add_special_tokens=False).ids, 0], "<u4")
        want.append((r.doc_id, start, len(ids), zlib.crc32(ids.tobytes())))
        start += len(ids)
    assert got == want
    assert spark.read.parquet(path).count() > 3


def test_no_documents_give_no_tokens(spark, tokenizer_file):
    path = fresh_path(spark, "tokens")
    token_grammar.write_token_shards(empty(spark), path, tokenizer_file)
    assert token_grammar.token_digests(spark, path).count() == 0


def phrase_hits(docs, items, width=10):
    word = re.compile(rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
    phrases = {}
    for item, text in items:
        words = word.findall((text or "").encode().lower())
        for k in range(max(1, len(words) - width + 1) if words else 0):
            phrases.setdefault(tuple(words[k: k + width]), set()).add(item)
    out = {}
    for key, text in docs:
        words, hit, named = word.findall((text or "").encode().lower()), set(), set()
        for length in {len(p) for p in phrases}:
            for k in range(len(words) - length + 1):
                if found := phrases.get(tuple(words[k: k + length])):
                    hit.update(range(k, k + length))
                    named |= found
        out[key] = (len(words), len(hit), sorted(str(x) for x in named if x is not None))
    return out


def test_benchmark_phrases_match_brute_force(spark):
    docs = documents(spark)
    rows = [(r.doc_id, r.text) for r in docs.collect()]
    long = [t for _, t in rows if t and len(t.split()) > 30]
    items = [(2, " ".join(long[0].split()[4:30])), (10, " ".join(long[1].split()[:11]).upper()), (3, "one"), (4, None), (5, "?!"),
             (None, " ".join(long[2].split()[3:15])), (2, " ".join(long[3].split()[3:15]))]
    benchmark = spark.createDataFrame(items, "item_id int, text string")
    want = phrase_hits(rows, items)
    assert sum(x[1] > 0 for x in want.values()) >= 4
    for slice_words in (phrase_index.SLICE_WORDS, 20):
        got = phrase_index.benchmark_matches(docs, benchmark, slice_words=slice_words).collect()
        assert {r.doc_id: (r.n_words, r.n_hit, r["items"]) for r in got} == want


def test_near_phrases_allow_moved_words(spark):
    phrase = "alpha beta gamma delta epsilon zeta eta theta iota kappa"
    moved = phrase.replace("delta epsilon", "epsilon delta")
    docs = spark.createDataFrame([(1, f"so {phrase} it is"), (2, f"so {moved} it is"), (3, "alpha beta gamma")], "doc_id int, text string")
    benchmark = spark.createDataFrame([(7, phrase)], "item_id int, text string")
    got = {r.doc_id: (r["items"], r.near_items) for r in phrase_index.benchmark_matches(docs, benchmark).collect()}
    assert got == {1: (["7"], ["7"]), 2: ([], ["7"]), 3: ([], [])}
    assert [r.n_hit for r in phrase_index.benchmark_matches(docs, benchmark.limit(0)).collect()] == [0, 0, 0]
    assert phrase_index.benchmark_matches(empty(spark), benchmark).count() == 0


def test_indexing_takes_a_few_times_the_memory_of_the_text(monkeypatch):
    monkeypatch.setattr(phrase_index, "TaskContext", SimpleNamespace(get=lambda: SimpleNamespace(partitionId=lambda: 0)))
    texts = pa.array([f"some words of text {n} " * 100 for n in range(1000)])
    batch = pa.RecordBatch.from_arrays([pa.array(range(1000)), texts], names=["id", "text"])
    phrases = phrase_index.Phrases([("q", [1, 2, 3])], 10)
    list(phrase_index._indexed(iter([batch]), phrases, 2))
    tracemalloc.start()
    try:
        list(phrase_index._indexed(iter([batch]), phrases, 2))
        assert tracemalloc.get_traced_memory()[1] < 12 * texts.nbytes
    finally:
        tracemalloc.stop()
