"""Alignment of two tokenizers' ids over the same texts, from an inverted index of id pairs.

Both tokenizers spell out the bytes of a text. Where tokens of both end, the text
falls into groups; an id of each whose bytes overlap are linked. How far a link
can be trusted follows from how often the corpus links the same two ids.

Documents are numbered within blocks. For each id pair a block holds compressed
bitmaps over its documents, one per binary digit (plane) of how often the
document has the pair: the bitmaps of all planes, joined by OR, count its
documents, and each plane counts 2, 4, 8 ... links per bit. As blocks share no
document, a pair's counts are sums over blocks. The postings then carry the
counts back from pairs to documents.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starledger.llm.storage import staged
from starledger.llm.tokens import encoder
from starledger.llm.words import row_runs, text_bytes

# A block ends with the numpy run in which it reaches this size.
BLOCK_BYTES = 1 << 24
BLOCK_DOCUMENTS = 1 << 18
RUN_BYTES = 1 << 20
BYTE_PIECE = re.compile(r"<0x([0-9A-F]{2})>")
DOCUMENT = ("doc", "id", "n_a", "n_b", "n_groups", "n_links", "groups")


def byte_level_letters() -> dict[str, int]:
    """The byte that each letter of a byte-level vocabulary stands for: printable ones themselves, the rest from 256 on."""
    plain = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    other = [b for b in range(256) if b not in set(plain)]
    return {chr(b): b for b in plain} | {chr(256 + k): b for k, b in enumerate(other)}


class Spelling:
    """The bytes of every id of a vocabulary."""

    def __init__(self, tokens: list[bytes]):
        self.length = np.array([len(t) for t in tokens], np.int64)
        self.start = np.cumsum(self.length) - self.length
        self.data = np.frombuffer(b"".join(tokens), np.uint8)

    def __call__(self, ids: np.ndarray) -> np.ndarray:
        length = self.length[ids]
        ends = np.cumsum(length)
        return self.data[np.repeat(self.start[ids] - ends + length, length) + np.arange(ends[-1] if len(ids) else 0)]


class Aligner:
    """Both tokenizers and the bytes of their tokens."""

    def __init__(self, definition: str, model: bytes):
        self.first = encoder(definition, plain_special=True)
        letters, tokens = byte_level_letters(), [b""] * self.first.vocabulary_size
        for token, k in self.first.tokenizer.get_vocab(with_added_tokens=True).items():
            tokens[k] = bytes(letters[c] for c in token) if set(token) <= letters.keys() else token.encode()
        self.second = sentencepiece.SentencePieceProcessor(model_proto=model)
        pieces = [self.second.id_to_piece(k) for k in range(self.second.vocab_size())]
        self.spell_a = Spelling(tokens)
        self.spell_b = Spelling([bytes.fromhex(m[1]) if (m := BYTE_PIECE.fullmatch(p)) else p.replace("▁", " ").encode()
                                 for p in pieces])

    def tokens(self, texts: list[str]) -> tuple[list[np.ndarray], list[np.ndarray]]:
        """Ids by both; none for a text that either does not spell out."""
        a = self.first.encode([" " + t for t in texts])
        b = [np.array(x, np.uint32) for x in self.second.encode(texts, num_threads=1)]
        none = np.empty(0, np.uint32)
        for k, text in enumerate(texts):
            want = np.frombuffer((" " + text).encode(), np.uint8)
            if not text or not all(np.array_equal(s(x), want) for s, x in ((self.spell_a, a[k]), (self.spell_b, b[k]))):
                a[k] = b[k] = none
        return a, b


_ALIGNERS: dict[int, Aligner] = {}


def aligner(definition: str, model: bytes) -> Aligner:
    """The worker's aligner for two tokenizer files, made once per process."""
    key = hash((definition, model))
    if key not in _ALIGNERS:
        _ALIGNERS[key] = Aligner(definition, model)
    return _ALIGNERS[key]


def _listed(ids: np.ndarray, marks: np.ndarray) -> tuple[bytes, np.ndarray]:
    """Ids in decimal, each followed by its mark; and where each one ends."""
    digits = np.zeros((len(ids), 11), np.uint8)
    digits[:, 10] = marks
    rest = ids.astype(np.int64)
    for place in range(9, -1, -1):
        digits[:, place] = np.where((rest > 0) | (place == 9), 48 + rest % 10, 0)
        rest //= 10
        if not rest.any():
            break
    return digits[digits > 0].tobytes(), np.cumsum((digits > 0).sum(axis=1))


def aligned(a: list[np.ndarray], b: list[np.ndarray], spell_a: Spelling, spell_b: Spelling
            ) -> tuple[list[np.ndarray], list[str], np.ndarray, np.ndarray, np.ndarray]:
    """(counts, groups, row, a id, b id): per text its numbers of tokens, groups and links and its listed groups, and all links."""
    sizes = [np.array([len(x) for x in ids]) for ids in (a, b)]
    ids = [np.concatenate(x).astype(np.int64) for x in (a, b)]
    ends = [np.cumsum(s.length[x]) - 1 for s, x in zip((spell_a, spell_b), ids, strict=True)]
    size = int(ends[0][-1]) + 1 if len(ends[0]) else 0
    closes = np.zeros((2, size), bool)
    for side in (0, 1):
        closes[side, ends[side]] = True
    # The token that holds each byte, and the group; links are the stretches between any two ends.
    token = np.cumsum(closes, axis=1) - closes
    both, either = closes[0] & closes[1], np.flatnonzero(closes[0] | closes[1])
    group = np.cumsum(both) - both
    text_end = np.append(0, np.cumsum(spell_a.length[ids[0]]))[np.cumsum(sizes[0])]
    totals = [np.append(0, np.cumsum(x))[text_end] for x in (both, closes[0] | closes[1])]
    n_groups, n_links = (np.diff(t, prepend=0) for t in totals)

    # Groups in order, each with its first kind of ids before the second.
    side = np.repeat([0, 1], [len(ids[0]), len(ids[1])])
    rank = np.concatenate([group[ends[0]], group[ends[1]]]) * 2 + side
    order = np.argsort(rank, kind="stable")
    rank, side = rank[order], side[order]
    last = np.append(rank[1:] != rank[:-1], True) if len(rank) else np.empty(0, bool)
    text, stops = _listed(np.concatenate(ids)[order], np.where(~last, ord(","), np.where(side == 0, ord("|"), ord(";"))))
    borders = np.append(0, stops)[np.append(0, np.cumsum(sizes[0] + sizes[1]))].tolist()
    groups = [hashlib.sha256(text[x: y - 1]).hexdigest() if y > x else "" for x, y in zip(borders, borders[1:], strict=False)]
    row = np.repeat(np.arange(len(a)), n_links)
    return [*sizes, n_groups, n_links], groups, row, ids[0][token[0][either]], ids[1][token[1][either]]


def bitmaps(pair: np.ndarray, doc: np.ndarray, times: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """(pair, documents, links, first word, words): compressed bitmaps of each pair, for distinct (pair, doc).

    A word is a non-zero byte of a bitmap: its plane in the top 8 bits, its place
    in the next 16, its bits in the last 8.
    """
    parts = []
    for plane in range(int(times.max(initial=0)).bit_length()):
        has = (times >> plane & 1).astype(bool)
        parts.append(np.stack([pair[has], plane << 16 | doc[has] >> 3, 1 << (doc[has] & 7)]))
    pair, place, bits = np.concatenate(parts, axis=1) if parts else np.empty((3, 0), np.int64)
    order = np.lexsort((place, pair))
    pair, place, bits = pair[order], place[order], bits[order]
    new = np.flatnonzero(np.append(True, (np.diff(pair) != 0) | (np.diff(place) != 0))) if len(pair) else np.empty(0, int)
    bits = np.bitwise_or.reduceat(bits, new) if len(new) else bits
    pair, place = pair[new], place[new]
    first = np.flatnonzero(np.append(True, np.diff(pair) != 0)) if len(pair) else new
    links = np.add.reduceat(np.bitwise_count(bits).astype(np.int64) << (place >> 16), first) if len(first) else first
    # Planes joined by OR: a document counts once.
    order = np.lexsort((place & 0xFFFF, pair))
    owner, at = pair[order], place[order] & 0xFFFF
    whole = np.flatnonzero(np.append(True, (np.diff(owner) != 0) | (np.diff(at) != 0))) if len(owner) else new
    present = np.bitwise_count(np.bitwise_or.reduceat(bits[order], whole)).astype(np.int64) if len(whole) else whole
    documents = np.add.reduceat(present, np.searchsorted(owner[whole], pair[first])) if len(first) else first
    return pair[first], documents, links, first, (place << 8 | bits).astype(np.uint32)


def postings(words: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(word, document, times) of every bit in bitmap words."""
    bit, word = np.nonzero((words & 0xFF)[None] >> np.arange(8, dtype=np.uint32)[:, None] & 1)
    place = words[word].astype(np.int64) >> 8
    return word, (place & 0xFFFF) * 8 + bit, 1 << (place >> 16)


def _rows(names: pa.Schema, **columns) -> pa.RecordBatch:
    """A batch with the given columns and nulls in the others."""
    n = len(next(iter(columns.values())))
    return pa.RecordBatch.from_arrays([pa.array(columns[f.name], f.type) if f.name in columns else pa.nulls(n, f.type) for f in names],
                                      schema=names)


def _indexed(batches: Iterator[pa.RecordBatch], definition: str, model: bytes) -> Iterator[pa.RecordBatch]:
    """Rows for documents, and rows for the id pairs of each block."""
    tools = aligner(definition, model)
    n_second = tools.second.vocab_size()
    block, docs, size = TaskContext.get().partitionId() << 32, 0, 0
    found: list[tuple[np.ndarray, ...]] = []
    names = None

    def pairs() -> pa.RecordBatch:
        pair, documents, links, first, words = bitmaps(*[np.concatenate(x) for x in zip(*found, strict=True)])
        borders = np.append(first, len(words)).astype(np.int32) * 4
        packed = pa.Array.from_buffers(pa.binary(), len(pair), [None, pa.py_buffer(borders.tobytes()), pa.py_buffer(words.tobytes())])
        return _rows(names, block=np.full(len(pair), block), a=pair // n_second, b=pair % n_second,
                     documents=documents, links=links, bitmaps=packed)

    for batch in batches:
        names = names or pa.schema([("block", pa.int64()), ("doc", pa.int32()), ("id", batch.column(0).type),
                                    *[(c, pa.int64()) for c in DOCUMENT[2:6]], ("groups", pa.string()), ("a", pa.int32()), ("b", pa.int32()),
                                    ("documents", pa.int64()), ("links", pa.int64()), ("bitmaps", pa.binary())])
        _, offsets = text_bytes(batch.column(1))
        for start, stop in row_runs(offsets, RUN_BYTES):
            texts = [t or "" for t in batch.column(1).slice(start, stop - start).to_pylist()]
            counts, groups, row, a, b = aligned(*tools.tokens(texts), tools.spell_a, tools.spell_b)
            yield _rows(names, block=np.full(len(texts), block), doc=np.arange(docs, docs + len(texts)),
                        id=batch.column(0).slice(start, stop - start), groups=groups, **dict(zip(DOCUMENT[2:6], counts, strict=True)))
            keys, times = np.unique((a * n_second + b) << 20 | (row + docs), return_counts=True)
            found.append((keys >> 20, keys & 0xFFFFF, times))
            docs, size = docs + len(texts), size + int(offsets[stop] - offsets[start])
            if size >= BLOCK_BYTES or docs >= BLOCK_DOCUMENTS:
                yield pairs()
                block, docs, size, found = block + 1, 0, 0, []
    if found:
        yield pairs()


def _returned(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Per document of each block: links that are the best of their second id, and the sum of all links' counts."""
    for batch in batches:
        blocks, which = np.unique(batch.column(0).to_numpy(), return_inverse=True)
        count, best = batch.column(2).to_numpy(), batch.column(3).to_numpy(zero_copy_only=False)
        parts = [np.frombuffer(x.as_buffer(), np.uint32) for x in batch.column(1)]
        pair = np.repeat(np.arange(len(parts)), [len(x) for x in parts])
        word, doc, times = postings(np.concatenate(parts) if parts else np.empty(0, np.uint32))
        pair = pair[word]
        keys, at = np.unique(which[pair] << 20 | doc, return_inverse=True)
        n_best, total = np.zeros((2, len(keys)), np.int64)
        np.add.at(n_best, at, times * best[pair])
        np.add.at(total, at, times * count[pair])
        yield pa.RecordBatch.from_arrays([pa.array(blocks[keys >> 20]), pa.array((keys & 0xFFFFF).astype(np.int32)), pa.array(n_best), pa.array(total)],
                                         names=["block", "doc", "n_best", "count_sum"])


def indexed_alignments(docs: DataFrame, tokenizer_file: str, piece_model: str, id_col: str = "doc_id",
                       text_col: str = "text") -> tuple[DataFrame, DataFrame]:
    """(documents, index), written once: each document's counts and groups, and the pair bitmaps of each block."""
    with open(tokenizer_file, encoding="utf-8") as f:
        definition = f.read()
    with open(piece_model, "rb") as f:
        model = f.read()
    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    kind = texts.schema["id"].dataType.simpleString()
    rows = staged(texts.mapInArrow(
        lambda batches: _indexed(batches, definition, model),
        f"block bigint, doc int, id {kind}, n_a bigint, n_b bigint, n_groups bigint, n_links bigint, groups string, "
        "a int, b int, documents bigint, links bigint, bitmaps binary"), "alignments")
    return (rows.where("doc is not null").select("block", *DOCUMENT),
            rows.where("a is not null").select("block", "a", "b", "documents", "links", "bitmaps"))


def pair_counts(index: DataFrame) -> DataFrame:
    """(a, b, documents, links, best) for every linked id pair; ``best``: no other ``a`` has more links to this ``b``."""
    counts = staged(index.groupBy("a", "b").agg(F.sum("documents").alias("documents"), F.sum("links").alias("links")), "pair-counts")
    # As many rows as the second vocabulary has ids.
    most = counts.groupBy("b").agg(F.max("links").alias("most"))
    return counts.join(F.broadcast(most), "b").select("a", "b", "documents", "links", (F.col("links") == F.col("most")).alias("best"))


def aligned_documents(docs: DataFrame, tokenizer_file: str, piece_model: str, id_col: str = "doc_id",
                      text_col: str = "text") -> DataFrame:
    """One row per document: how two tokenizers' ids line up in it, and how common its links are.

    ``tokenizer_file`` is a byte-level definition for the text after a space,
    ``piece_model`` a model that puts the space there itself. Columns: ``n_a``,
    ``n_b`` (tokens), ``n_groups``, ``n_links``, ``n_best`` (links whose pair is the
    most linked one of its second id), ``count_sum`` (over the links: how many
    links the corpus has of the same pair) and ``groups_sha256`` (of the groups,
    listed as ``a1,a2|b1;a3|b2,b3``).

    Null and empty texts, and those that either tokenizer does not spell out byte
    by byte, have zeros and an empty ``groups_sha256``. Rows that repeat an id, or
    have none, count each for itself; other columns are ignored; no rows give none.
    """
    documents, index = indexed_alignments(docs, tokenizer_file, piece_model, id_col, text_col)
    # One plan at every size: the number of pairs has no bound that would allow a broadcast.
    scored = (index.select("block", "a", "b", "bitmaps").join(pair_counts(index).hint("merge"), ["a", "b"])
              .select("block", "bitmaps", "links", "best").repartition("block"))
    sums = (scored.mapInArrow(_returned, "block bigint, doc int, n_best bigint, count_sum bigint")
            .groupBy("block", "doc").agg(F.sum("n_best").alias("n_best"), F.sum("count_sum").alias("count_sum")))
    return (documents.join(sums, ["block", "doc"], "left")
            .select(F.col("id").alias(id_col), "n_a", "n_b", "n_groups", "n_links", F.coalesce("n_best", F.lit(0)).alias("n_best"),
                    F.coalesce("count_sum", F.lit(0)).alias("count_sum"), F.col("groups").alias("groups_sha256")))
