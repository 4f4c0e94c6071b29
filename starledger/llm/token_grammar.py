"""Token ids in compressed binary shards: Re-Pair grammars with random access.

Texts are encoded in ascending id order and packed into shards of about
``SHARD_TOKENS`` ids. In each shard the most frequent neighbouring pairs of
symbols are replaced by new symbols (nonterminals), again and again, until no
pair is frequent enough. The shard stores the rules (pairs), how many ids each
of them expands to, and the remaining symbols; no symbol spans two documents.
With the expansion lengths any stretch of ids is decoded from the symbols that
cover it alone.

File format: a Parquet table with one row per shard.

* ``shard``: number; ascending numbers hold ascending document ids
* ``ids``, ``tokens``, ``symbol_start``: per document its id, its number of ids
  and where its symbols start
* ``n_tokens``: ids in the shard
* ``first_rule``: the first nonterminal; smaller symbols are token ids
* ``rules``, ``lengths``, ``symbols``: little-endian unsigned 32-bit integers:
  two symbols per rule, ids per rule, and the symbols
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starledger.llm.storage import sized
from starledger.llm.tokens import Runs, encoder
from starledger.llm.words import release_memory, row_runs, text_bytes

SHARD_TOKENS = 1 << 20
END_ID = 0
# Texts encoded at once: the more, the fewer words are looked up twice.
RUN_BYTES = 1 << 22
# A round finds many pairs at once; its rules replace pairs of the symbols before it.
ROUND_RULES = 4000
# A rule takes three numbers, so fewer uses than this gain nothing.
LEAST_USES = 6


def _folded(keys: np.ndarray, bits: int) -> np.ndarray:
    """A pair's place in a table of 2**18 entries; pairs may share one."""
    kind = keys.dtype.type
    return (keys ^ (keys >> kind(bits - 7))) & kind((1 << 18) - 1)


def repair(symbols: np.ndarray, closes: np.ndarray, first_rule: int) -> tuple[np.ndarray, np.ndarray]:
    """(rules, symbols): frequent pairs replaced in rounds. ``closes`` marks each document's last symbol.

    A pair that was rare once stays so, hence a round counts only those that
    were frequent in the one before or hold one of its new symbols.
    """
    rules = []
    next_rule = first_rule
    symbols = symbols.copy()
    pairs = np.flatnonzero(~closes[:-1])
    while len(pairs):
        # Keys of 32 bits, while symbols are short enough, sort twice as fast.
        wide = next_rule + ROUND_RULES > 1 << 16
        kind, bits = (np.uint64, 32) if wide else (np.uint32, 16)
        keys = (symbols[pairs].astype(kind) << kind(bits)) | symbols[pairs + 1].astype(kind)
        ordered = np.sort(keys)
        first = np.flatnonzero(np.append(True, ordered[1:] != ordered[:-1]))
        uses = np.diff(first, append=len(ordered))
        frequent = np.flatnonzero(uses >= LEAST_USES)
        if not len(frequent):
            break
        # 0: rare, 1: frequent, from 2: the number of a chosen pair.
        look = np.zeros(1 << 18, np.int32)
        look[_folded(ordered[first[frequent]], bits)] = 1
        if len(frequent) > ROUND_RULES:
            frequent = np.sort(frequent[np.argsort(-uses[frequent], kind="stable")[:ROUND_RULES]])
        chosen = ordered[first[frequent]]
        look[_folded(chosen, bits)] = np.arange(len(chosen)) + 2
        found = look[_folded(keys, bits)]
        live = np.zeros(len(symbols), bool)
        live[pairs[found > 0]] = True
        maybe = np.flatnonzero(found > 1)
        keys, rule, at = keys[maybe], found[maybe] - 2, pairs[maybe]
        other = np.flatnonzero(chosen[rule] != keys)
        rule[other] = np.minimum(np.searchsorted(chosen, keys[other]), len(chosen) - 1)
        hit = chosen[rule] == keys
        at, rule = at[hit], rule[hit]
        # Of pairs that overlap in a row, every second one is replaced, from the left.
        starts = np.append(True, np.diff(at) > 1)
        run = np.maximum.accumulate(np.where(starts, np.arange(len(at)), 0))
        every_second = (np.arange(len(at)) - run) % 2 == 0
        at, rule = at[every_second], rule[every_second]
        symbols[at] = next_rule + rule
        closes = closes.copy()
        closes[at] = closes[at + 1]
        live[at] = live[at - 1] = True
        keep = np.ones(len(symbols), bool)
        keep[at + 1] = False
        symbols, closes, live = symbols[keep], closes[keep], live[keep]
        pairs = np.flatnonzero(live[:-1] & ~closes[:-1])
        rules.append(np.stack([chosen >> kind(bits), chosen & kind((1 << bits) - 1)], axis=1).astype(np.uint32))
        next_rule += len(chosen)
    return np.concatenate(rules) if rules else np.empty((0, 2), np.uint32), symbols


def expansion_lengths(rules: np.ndarray, first_rule: int) -> np.ndarray:
    """How many token ids each rule stands for. A rule only refers to earlier ones."""
    lengths = np.zeros(len(rules), np.uint32)
    compound = rules >= first_rule
    earlier = np.where(compound, rules, first_rule) - np.uint32(first_rule)
    while not lengths.all():
        sides = np.where(compound, lengths[earlier], 1)
        lengths = np.where(sides.all(axis=1), sides.sum(axis=1), 0).astype(np.uint32)
    return lengths


def expand(symbols: np.ndarray, rules: np.ndarray, first_rule: int) -> np.ndarray:
    """The token ids of symbols: all nonterminals are replaced by their pairs until none is left."""
    if len(symbols) > len(rules) > 0:
        # Many symbols share few rules, so each rule is expanded once.
        size = expansion_lengths(rules, first_rule).astype(np.int64)
        ids = expand(np.arange(first_rule, first_rule + len(rules), dtype=np.uint32), rules, first_rule)
        tokens = Runs(np.arange(first_rule, dtype=np.uint32), np.arange(first_rule), np.ones(first_rule, np.int64))
        return Runs.chained([tokens, Runs(ids, np.cumsum(size) - size, size)]).take(symbols)
    while len(symbols) and (compound := symbols >= first_rule).any():
        place = np.cumsum(1 + compound) - 1 - compound
        out = np.empty(len(symbols) + int(compound.sum()), np.uint32)
        out[place] = symbols
        pairs = rules[symbols[compound] - first_rule]
        out[place[compound]], out[place[compound] + 1] = pairs[:, 0], pairs[:, 1]
        symbols = out
    return symbols


def token_range(symbols: np.ndarray, rules: np.ndarray, lengths: np.ndarray, first_rule: int,
                start: int, stop: int) -> np.ndarray:
    """Ids ``start`` to ``stop`` of what ``symbols`` stand for, from the symbols that cover them alone."""
    size = np.ones(len(symbols), np.int64)
    compound = symbols >= first_rule
    size[compound] = lengths[symbols[compound] - first_rule]
    ends = np.cumsum(size)
    a, b = np.searchsorted(ends, start, side="right"), np.searchsorted(ends, stop, side="left") + 1
    skipped = int(ends[a - 1]) if a else 0
    return expand(symbols[a:b], rules, first_rule)[start - skipped: stop - skipped]


def _shard_row(number: int, ids: list[pa.Array], tokens: list[np.ndarray], first_rule: int) -> pa.RecordBatch:
    counts = np.array([len(t) for t in tokens], np.int64)
    closes = np.zeros(int(counts.sum()), bool)
    closes[np.cumsum(counts) - 1] = True
    rules, symbols = repair(np.concatenate(tokens), closes, first_rule)
    lengths = expansion_lengths(rules, first_rule)
    size = np.ones(len(symbols), np.int64)
    compound = symbols >= first_rule
    size[compound] = lengths[symbols[compound] - first_rule]
    symbol_start = np.searchsorted(np.cumsum(size), np.cumsum(counts) - counts, side="right")

    def one(values: pa.Array) -> pa.Array:
        return pa.ListArray.from_arrays(pa.array([0, len(values)], pa.int32()), values)

    return pa.RecordBatch.from_arrays(
        [pa.array([number]), one(pa.concat_arrays(ids)), one(pa.array(counts)), one(pa.array(symbol_start)),
         pa.array([int(counts.sum())]), pa.array([first_rule]),
         *[pa.array([np.ascontiguousarray(x, "<u4").tobytes()], pa.binary()) for x in (rules, lengths, symbols)]],
        names=["shard", "ids", "tokens", "symbol_start", "n_tokens", "first_rule", "rules", "lengths", "symbols"])


def _shards(batches: Iterator[pa.RecordBatch], definition: str, end_id: int, shard_tokens: int
            ) -> Iterator[pa.RecordBatch]:
    texts = encoder(definition)
    number = TaskContext.get().partitionId() << 32
    first_rule = max(texts.vocabulary_size, end_id + 1)
    end = np.array([end_id], np.uint32)
    ids: list[pa.Array] = []
    tokens: list[np.ndarray] = []
    gathered = 0
    for batch in batches:
        _, offsets = text_bytes(batch.column(1))
        for a, b in row_runs(offsets, RUN_BYTES):
            found = texts.encode([t or "" for t in batch.column(1).slice(a, b - a).to_pylist()])
            first = 0
            for k, document in enumerate(found):
                tokens.append(np.concatenate([document, end]))
                gathered += len(tokens[-1])
                if gathered >= shard_tokens or k == len(found) - 1:
                    ids.append(batch.column(0).slice(a + first, k + 1 - first))
                    first = k + 1
                if gathered >= shard_tokens:
                    yield _shard_row(number, ids, tokens, first_rule)
                    number, ids, tokens, gathered = number + 1, [], [], 0
    if tokens:
        yield _shard_row(number, ids, tokens, first_rule)
    release_memory()


def write_token_shards(docs: DataFrame, path: str, tokenizer_file: str, id_col: str = "doc_id",
                       text_col: str = "text", end_id: int = END_ID, shard_tokens: int = SHARD_TOKENS) -> None:
    """Write the token ids of every text to a new folder ``path``, in ascending id order (null first).

    Each document is closed by ``end_id``; a null or empty text is that id
    alone. Rows that repeat an id are kept, next to each other. The tokenizer's
    definition travels with the tasks, so only the caller needs the file.
    """
    with open(tokenizer_file, encoding="utf-8") as f:
        definition = f.read()
    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    kind = texts.schema["id"].dataType.simpleString()
    (texts.repartitionByRange("id").sortWithinPartitions("id")
     .mapInArrow(lambda batches: _shards(batches, definition, end_id, shard_tokens),
                 f"shard bigint, ids array<{kind}>, tokens array<bigint>, symbol_start array<bigint>, "
                 "n_tokens bigint, first_rule bigint, rules binary, lengths binary, symbols binary")
     .write.parquet(path))


def _digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for k in range(len(batch)):
            before, ids, counts = batch.column(0)[k].as_py(), batch.column(1)[k].values, batch.column(2)[k].values
            first_rule = batch.column(3)[k].as_py()
            rules, symbols = (np.frombuffer(batch.column(c)[k].as_buffer(), "<u4") for c in (4, 5))
            data = memoryview(expand(symbols, rules.reshape(-1, 2), first_rule).astype("<u4").tobytes())
            ends = np.cumsum(counts.to_numpy())
            starts = ends - counts.to_numpy()
            sums = [zlib.crc32(data[4 * a: 4 * b]) for a, b in zip(starts.tolist(), ends.tolist(), strict=True)]
            yield pa.RecordBatch.from_arrays([ids, pa.array(before + starts), counts, pa.array(sums, pa.int64())],
                                             names=["id", "start", "n_tokens", "ids_crc32"])
    release_memory()


def token_digests(spark: SparkSession, path: str, id_col: str = "doc_id") -> DataFrame:
    """One row per document of written shards: id, start, n_tokens, ids_crc32.

    ``start`` counts the ids of all documents before it, ``n_tokens`` includes
    the closing id, and ``ids_crc32`` is taken over the decoded ids as
    little-endian unsigned 32-bit integers.
    """
    shards = spark.read.parquet(path)
    # One row per shard of about a million ids.
    before = shards.select(F.col("shard").alias("of"), (F.sum("n_tokens").over(
        Window.orderBy("shard").rowsBetween(Window.unboundedPreceding, 0)) - F.col("n_tokens")).alias("before"))
    kind = shards.schema["ids"].dataType.elementType.simpleString()
    return (shards.join(sized(before), F.col("shard") == F.col("of"))
            .select("before", "ids", "tokens", "first_rule", "rules", "symbols")
            .mapInArrow(_digests, f"id {kind}, start bigint, n_tokens bigint, ids_crc32 bigint")
            .withColumnRenamed("id", id_col))
