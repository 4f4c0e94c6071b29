"""Exact removal of repeated passages with suffix arrays over content-defined shards.

A passage is a string of ``length`` bytes that also starts anywhere else. To
compare every string with every other one without a suffix array of the whole
corpus, the texts are first cut by content: each string belongs to its smallest
40-byte substring (by hash, the leftmost of equal ones). Equal strings agree in
it, so only stretches of text around the same substring need comparison:

* a substring that occurs once has no repeated string around it;
* equal stretches are repeated as a whole and are kept once;
* what remains is put into small shards, and each shard's suffix array is built
  by induced sorting. Neighbours in it that share ``length`` bytes or more, by
  their permuted common prefixes, are the repeated strings.

A substring with more different stretches around it than a shard should hold is
spread over many tasks instead: its strings are counted one by one, by hash.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starledger.llm.key_map import LIKELY, likely_among
from starledger.llm.storage import staged
from starledger.llm.suffix_array import common_prefixes, suffix_array
from starledger.llm.words import BASE, BYTE_VALUES, INVERSE, mixed, powers, row_runs, text_bytes

LENGTH = 200
ANCHOR = 40
# Positions within one numpy run; the other bits of a hash decide which substring is smallest.
POSITION_BITS = 24
# Suffix arrays of this many bytes stay in the processor's cache.
SHARD_BYTES = 1 << 15
MOST_ANCHOR_BYTES = 1 << 21
# Text per task, as building suffix arrays is slow next to reading it.
TASK_BYTES = 1 << 20


def _prefix_sums(data: np.ndarray) -> np.ndarray:
    return np.append(np.uint64(0), np.cumsum(BYTE_VALUES[data] * powers(BASE, len(data)), dtype=np.uint64))


def stretches(data: np.ndarray, offsets: np.ndarray, length: int) -> tuple[np.ndarray, ...]:
    """(row, first, strings, anchor, content): runs of strings in a row that belong to the same substring.

    ``first`` is the byte of the row where the first of ``strings`` strings starts.
    """
    n, size = len(data), min(ANCHOR, length)
    if n < length:
        return (np.empty(0, np.int64),) * 3 + (np.empty(0, np.uint64),) * 2
    sums, inverse = _prefix_sums(data), powers(INVERSE, n)
    hashes = mixed((sums[size:] - sums[:-size]) * inverse[:n - size + 1])
    position = np.uint64((1 << max(POSITION_BITS, n.bit_length())) - 1)
    smallest = (hashes & ~position) | np.arange(len(hashes), dtype=np.uint64)
    span, width = 1, length - size + 1
    while 2 * span <= width:
        smallest, span = np.minimum(smallest[:-span], smallest[span:]), 2 * span
    if width > span:
        smallest = np.minimum(smallest[:span - width], smallest[width - span:])
    at = (smallest & position).astype(np.int64)
    row = np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))[:len(at)]
    inside = np.arange(len(at)) + length <= offsets[row + 1]
    first = np.flatnonzero(np.append(True, (at[1:] != at[:-1]) | (row[1:] != row[:-1]) | (inside[1:] != inside[:-1])))
    strings = np.diff(np.append(first, len(at)))
    first, strings = first[inside[first]], strings[inside[first]]
    content = mixed((sums[first + strings - 1 + length] - sums[first]) * inverse[first])
    return row[first], first - offsets[row[first]], strings, hashes[at[first]], content


def _cut(batches: Iterator[pa.RecordBatch], length: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        data, offsets = text_bytes(batch.column(1))
        for a, b in row_runs(offsets, 1 << 19):
            row, first, strings, anchor, content = stretches(data[offsets[a]: offsets[b]], offsets[a: b + 1] - offsets[a],
                                                             length)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0).slice(a, b - a).take(pa.array(row)), pa.array(first.astype(np.int32)),
                 pa.array(strings.astype(np.int32)), pa.array(anchor.view(np.int64)), pa.array(content.view(np.int64))],
                names=["row", "first", "strings", "anchor", "content"])


def _texts_of(batches: Iterator[pa.RecordBatch], length: int) -> Iterator[pa.RecordBatch]:
    """The bytes of the wanted stretches (first, strings, anchor, content) of each text."""
    for batch in batches:
        for a in range(0, len(batch), 256):
            part = batch.slice(a, 256)
            out = []
            for text, wanted in zip(part.column(0), part.column(1).to_pylist(), strict=True):
                data = memoryview(text.as_buffer())
                out += [(w["anchor"], w["content"], bytes(data[w["first"]: w["first"] + w["strings"] - 1 + length]))
                        for w in wanted]
            yield pa.RecordBatch.from_arrays(
                [pa.array([x[k] for x in out], kind) for k, kind in enumerate((pa.int64(), pa.int64(), pa.binary()))],
                names=["anchor", "content", "text"])


def _covered_runs(repeated: np.ndarray, length: int) -> list[int]:
    """Borders of the bytes covered by strings that start at ``repeated``: start, end, start, end, ..."""
    if not len(repeated):
        return []
    gap = np.flatnonzero(np.diff(repeated) > length)
    starts, ends = repeated[np.append(0, gap + 1)], repeated[np.append(gap, len(repeated) - 1)] + length
    return np.stack([starts, ends], axis=1).ravel().tolist()


def repeated_in_shard(texts: list[bytes], length: int) -> list[list[int]]:
    """For each text: the bytes covered by strings that start twice or more in all of them."""
    symbols = np.frombuffer(b"".join(t + b"\0" for t in texts), np.uint8).astype(np.int64) + 2
    ends = np.cumsum([len(t) + 1 for t in texts])
    symbols[ends - 1] = 1
    symbols = np.append(symbols, 0)
    order = suffix_array(symbols)
    shared = common_prefixes(symbols, order)[order]
    same = np.flatnonzero(shared >= length)
    repeated = np.unique(np.append(order[same], order[same - 1]))
    # A common prefix may run over a text's end; such a string is none.
    text = np.searchsorted(ends, repeated, side="right")
    valid = repeated + length < ends[text]
    repeated, text = repeated[valid], text[valid]
    borders = np.searchsorted(text, np.arange(len(texts) + 1))
    starts = ends - [len(t) + 1 for t in texts]
    return [_covered_runs(repeated[a:b] - s, length) for a, b, s in zip(borders, borders[1:], starts, strict=False)]


def _compared(batches: Iterator[pa.RecordBatch], length: int) -> Iterator[pa.RecordBatch]:
    """Shards of whole anchors from rows in anchor order."""
    shard: list[tuple[int, int, bytes]] = []
    gathered = 0

    def result() -> pa.RecordBatch:
        runs = repeated_in_shard([x[2] for x in shard], length) if shard else []
        return pa.RecordBatch.from_arrays(
            [pa.array([x[0] for x in shard], pa.int64()), pa.array([x[1] for x in shard], pa.int64()),
             pa.array(runs, pa.list_(pa.int32()))], names=["anchor", "content", "runs"])

    for batch in batches:
        for anchor, content, text in zip(*(c.to_pylist() for c in batch.columns), strict=True):
            if gathered >= SHARD_BYTES and anchor != shard[-1][0]:
                yield result()
                shard, gathered = [], 0
            shard.append((anchor, content, text))
            gathered += len(text)
    yield result()


def _string_hashes(batches: Iterator[pa.RecordBatch], length: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for k, text in enumerate(batch.column(2)):
            data = np.frombuffer(text.as_buffer(), np.uint8)
            sums = _prefix_sums(data)
            hashes = mixed((sums[length:] - sums[:-length]) * powers(INVERSE, len(data))[:len(data) - length + 1])
            yield pa.RecordBatch.from_arrays(
                [batch.column(0).slice(k, 1).take(pa.array(np.zeros(len(hashes), np.int64))),
                 batch.column(1).slice(k, 1).take(pa.array(np.zeros(len(hashes), np.int64))),
                 pa.array(np.arange(len(hashes), dtype=np.int32)), pa.array(hashes.view(np.int64))],
                names=["anchor", "content", "at", "string"])


def _kept(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        columns: list[list] = [[], [], [], []]
        for text, runs in zip(batch.column(1), batch.column(2), strict=True):
            data = memoryview(text.as_buffer()) if text.is_valid else memoryview(b"")
            removed = spans = done = 0
            rest = hashlib.sha256()
            if runs.is_valid:
                borders = runs.values.to_numpy(zero_copy_only=False).reshape(-1, 2)
                borders = borders[np.argsort(borders[:, 0], kind="stable")].astype(np.int64)
                reach = np.maximum.accumulate(borders[:, 1])
                # Runs that touch or overlap are one.
                new = np.append(True, borders[1:, 0] > reach[:-1])
                for start, end in zip(borders[new, 0].tolist(), reach[np.append(np.flatnonzero(new)[1:] - 1, -1)].tolist(),
                                      strict=True):
                    rest.update(data[done:start])
                    removed, spans, done = removed + end - start, spans + 1, end
            rest.update(data[done:])
            for column, value in zip(columns, (len(data), removed, spans, rest.hexdigest()), strict=True):
                column.append(value)
        yield pa.RecordBatch.from_arrays(
            [batch.column(0), *[pa.array(c, pa.int64()) for c in columns[:3]], pa.array(columns[3], pa.string())],
            names=["id", "n_bytes", "n_removed", "n_spans", "kept_sha256"])


def repeated_runs(rows: DataFrame, length: int = LENGTH) -> DataFrame:
    """(row, runs) for every text of ``rows`` (row, text) with a repeated string: borders of covered byte runs."""
    cut = staged(rows.select("row", "text").mapInArrow(
        lambda batches: _cut(batches, length), "row bigint, first int, strings int, anchor bigint, content bigint"),
        "stretches")
    anchors = (cut.groupBy("anchor").agg(F.count(F.lit(1)).alias("n"), F.min("content").alias("low"),
                                         F.max("content").alias("high"))
               .where(F.col("n") > 1).select("anchor", (F.col("low") < F.col("high")).alias("several")))
    # Written first, so that the join is free to split the rows of a very common substring.
    anchors = staged(anchors, "common-anchors")
    repeated = staged(likely_among(anchors, "anchor")(cut).where(LIKELY).drop(LIKELY).join(anchors, "anchor"), "repeated-anchors")
    several = (repeated.where("several").groupBy("anchor", "content")
               .agg(F.count(F.lit(1)).alias("n"), F.min(F.struct("row", "first", "strings")).alias("place")))
    several = staged(several, "different-stretches")
    size = several.groupBy("anchor").agg(F.sum(F.col("place.strings") - 1 + length).alias("bytes"))
    tasks = 1 + (size.agg(F.sum("bytes")).first()[0] or 0) // TASK_BYTES
    large = staged(size.where(F.col("bytes") > MOST_ANCHOR_BYTES).select("anchor"), "large-anchors")

    wanted = staged(several.groupBy("place.row").agg(F.collect_list(F.struct(
        "place.first", "place.strings", "anchor", "content")).alias("wanted")), "wanted-stretches")
    # Equal rows have equal texts, so one of them is enough.
    texts = staged(likely_among(wanted, "row")(rows).where(LIKELY).join(wanted, "row").select(F.col("text").cast("binary"), "wanted", "row")
                   .mapInArrow(lambda batches: _texts_of(batches, length), "anchor bigint, content bigint, text binary"),
                   "stretch-texts").dropDuplicates(["anchor", "content"])
    small_ones = (texts.join(large, "anchor", "left_anti").repartition(tasks, "anchor").sortWithinPartitions("anchor")
                  .mapInArrow(lambda batches: _compared(batches, length),
                              "anchor bigint, content bigint, runs array<int>"))
    strings = texts.join(large, "anchor", "left_semi").mapInArrow(
        lambda batches: _string_hashes(batches, length), "anchor bigint, content bigint, at int, string bigint")
    twice = strings.groupBy("anchor", "string").agg(F.count(F.lit(1)).alias("n")).where(F.col("n") > 1)
    large_ones = (strings.join(twice, ["anchor", "string"]).groupBy("anchor", "content")
                  .agg(F.flatten(F.collect_list(F.array(F.col("at"), F.col("at") + length))).alias("runs")))
    compared = several.select("anchor", "content", "n").join(
        small_ones.unionByName(large_ones).where(F.size("runs") > 0), ["anchor", "content"], "left")
    compared = staged(compared.where((F.col("n") > 1) | F.col("runs").isNotNull()), "compared-stretches")

    whole = F.array(F.lit(0), F.col("strings") - 1 + length)
    found = (repeated.where(~F.col("several")).select("row", "first", whole.alias("runs"))
             .unionByName(repeated.where("several").join(compared, ["anchor", "content"])
                          .select("row", "first", F.when(F.col("n") > 1, whole).otherwise(F.col("runs")).alias("runs"))))
    moved = F.transform("runs", lambda x: x + F.col("first"))
    return found.groupBy("row").agg(F.flatten(F.collect_list(moved)).alias("runs"))


def without_repeats(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", length: int = LENGTH) -> DataFrame:
    """One row per row of ``docs``: id, n_bytes, n_removed, n_spans, kept_sha256.

    Removed is every byte covered by a string of ``length`` bytes that also
    starts anywhere else, in the same or another text; strings never cross
    texts. A null text is empty; a repeated row repeats all its strings.
    """
    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"),
                       F.xxhash64(F.col(id_col), F.col(text_col)).alias("row"))
    kind = rows.schema["id"].dataType.simpleString()
    runs = staged(repeated_runs(rows, length), "removed-runs")
    # Only texts that may have a run meet the runs; the others are digested where they are read.
    marked = likely_among(runs, "row")(rows)
    both = (marked.where(LIKELY).join(runs, "row", "left")
            .unionByName(marked.where(~F.col(LIKELY)).withColumn("runs", F.lit(None).cast("array<int>"))))
    return (both.select("id", F.col("text").cast("binary"), "runs")
            .mapInArrow(_kept, f"id {kind}, n_bytes bigint, n_removed bigint, n_spans bigint, kept_sha256 string")
            .withColumnRenamed("id", id_col))
