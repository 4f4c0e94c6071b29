"""Token ids packed into sequences of one length with no padding to speak of.

Every document gives full sequences and a rest. Only the lengths of the rests
matter for packing, so a plan is made for their histogram: lengths are placed
longest first, each into the pattern of packs that is shortest so far, for all
packs of the pattern at once. A pattern says how many packs look alike and which
lengths, by their ranks, they hold. Once all lengths are placed, the emptiest
packs are taken apart again and fill the gaps of the others, cut where needed;
what then remains goes into sequences whose lengths are powers of two.

The plan is a small table of placements: how the rests of one length, from one
rank to another, are laid end to end over equal gaps. Documents are joined to it
by length and rank, so neither texts nor lengths ever meet in one place.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from starledger.llm.storage import sized, staged
from starledger.llm.word_ids import word_encoder
from starledger.llm.words import row_runs, text_bytes

SEQUENCE_LENGTH = 2048
END_ID = 1
PLACEMENT = ("length int, first bigint, last bigint, line bigint, gap int, gaps bigint, sequence bigint, at int")


def shortest_first(counts: list[int], size: int) -> list[tuple[int, int, list[tuple[int, int, int]]]]:
    """Patterns (filled, packs, slots) that hold ``counts[n]`` pieces of each length ``n``.

    A slot (length, first rank, copies) gives each pack the next ``copies``
    pieces of that length. The number of steps depends on ``size``, not on the counts.
    """
    patterns: list[tuple[int, int, int, list]] = []
    made = 0

    def put(filled: int, packs: int, slots: list) -> None:
        nonlocal made
        made += 1
        heapq.heappush(patterns, (filled, made, packs, slots))

    for length in range(size, 0, -1):
        rank, left = 0, counts[length]
        while left:
            if patterns and patterns[0][0] + length <= size:
                filled, _, packs, slots = heapq.heappop(patterns)
                if left < packs:
                    put(filled, packs - left, [(n, first + left * copies, copies) for n, first, copies in slots])
                    packs = left
                # As many for each pack as keep it the shortest.
                lead = (patterns[0][0] if patterns else size) - filled
                copies = min((size - filled) // length, left // packs, max(1, -(-lead // length)))
            else:
                copies = min(size // length, left)
                filled, packs, slots = 0, left // copies, []
            put(filled + copies * length, packs, [*slots, (length, rank, copies)])
            rank += packs * copies
            left -= packs * copies
    return [(filled, packs, slots) for filled, _, packs, slots in sorted(patterns)]


def placements(counts: list[int], size: int) -> list[tuple[int, ...]]:
    """Rows of ``PLACEMENT``: pieces of ``length`` with ranks ``first`` to ``last`` lie end to end from ``line`` on.

    The line is cut into ``gaps`` stretches of ``gap`` tokens; stretch k belongs
    to sequence ``sequence`` + k, from place ``at`` on.
    """
    patterns = shortest_first(counts, size)
    missing = sum((size - filled) * packs for filled, packs, _ in patterns)
    # Take the emptiest packs apart until their tokens fill the gaps of all others.
    loose, loose_tokens = [], 0
    while patterns and loose_tokens < missing:
        filled, packs, slots = patterns.pop(0)
        taken = min(packs, -(-(missing - loose_tokens) // size))
        if taken < packs:
            patterns.insert(0, (filled, packs - taken, [(n, first + taken * copies, copies) for n, first, copies in slots]))
        loose += [(n, first, taken * copies) for n, first, copies in slots]
        loose_tokens += taken * filled
        missing -= taken * (size - filled)

    rows, open_gaps, sequence = [], [], 0
    for filled, packs, slots in patterns:
        at = 0
        for length, first, copies in slots:
            rows.append((length, first, first + packs * copies - 1, 0, copies * length, packs, sequence, at))
            at += copies * length
        if filled < size:
            open_gaps.append((size - filled, packs, sequence, filled))
        sequence += packs
    rest = loose_tokens - missing
    for power in range(rest.bit_length()):
        if rest >> power & 1:
            open_gaps.append((1 << power, 1, sequence, 0))
            sequence += 1

    # Loose pieces and gaps lie along one line of the same length; each overlap is a placement.
    gap_start, k = 0, 0
    start = 0
    for length, first, pieces in loose:
        end = start + length * pieces
        while k < len(open_gaps):
            gap, gaps, target, at = open_gaps[k]
            gap_end = gap_start + gap * gaps
            low, high = max(start, gap_start), min(end, gap_end)
            if low < high:
                a, b = (low - start) // length, (high - 1 - start) // length
                rows.append((length, first + a, first + b, start + a * length - gap_start, gap, gaps, target, at))
            if gap_end > end:
                break
            gap_start, k = gap_end, k + 1
        start = end
    return rows


def _encoded(batches: Iterator[pa.RecordBatch], definition: str, end_id: int, size: int) -> Iterator[pa.RecordBatch]:
    """Full sequences and the rest of every document, numbered by length within the task."""
    encoder = word_encoder(definition)
    part = TaskContext.get().partitionId()
    end = np.array([end_id], np.uint32).tobytes()
    seen = np.zeros(size + 1, np.int64)
    for batch in batches:
        _, offsets = text_bytes(batch.column(1))
        for a, b in row_runs(offsets):
            ids = [x + end for x in encoder.encode([t or "" for t in batch.column(1).slice(a, b - a).to_pylist()])]
            tokens = np.array([len(x) // 4 for x in ids])
            pieces = -(-tokens // size)
            row = np.repeat(np.arange(b - a), pieces)
            start = (np.arange(len(row)) - np.repeat(np.cumsum(pieces) - pieces, pieces)) * size
            length = np.minimum(tokens[row] - start, size)
            order = np.argsort(length, kind="stable")
            rank = np.empty(len(row), np.int64)
            count = np.bincount(length, minlength=size + 1)
            rank[order] = np.arange(len(row)) - np.repeat(np.cumsum(count) - count, count) + seen[length[order]]
            seen += count
            data = [ids[r][4 * s: 4 * (s + n)] for r, s, n in zip(row.tolist(), start.tolist(), length.tolist(), strict=True)]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0).slice(a, b - a).take(pa.array(row)), pa.array(tokens[row]), pa.array(start),
                 pa.array(length, pa.int32()), pa.array(np.full(len(row), part), pa.int32()), pa.array(rank), pa.array(data, pa.binary())],
                names=["id", "doc_tokens", "start", "length", "part", "place", "ids"])


def packed_pieces(docs: DataFrame, tokenizer_file: str, id_col: str = "doc_id", text_col: str = "text",
                  end_id: int = END_ID, sequence_length: int = SEQUENCE_LENGTH) -> DataFrame:
    """One row per piece of a document: where it lies in which sequence, and its token ids.

    ``start`` and ``length`` locate the piece in its document of ``doc_tokens``
    ids (the closing ``end_id`` included), ``sequence_id`` and ``offset`` in its
    sequence, and ``ids`` holds unsigned 32-bit little-endian integers. Every
    sequence has ``sequence_length`` ids, but for a few whose lengths are powers
    of two. A null or empty text is ``end_id`` alone; rows that repeat an id, or
    have none, are packed each for itself; other columns are ignored, and no rows
    give no pieces.
    """
    with open(tokenizer_file, encoding="utf-8") as f:
        definition = f.read()
    spark = docs.sparkSession
    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    kind = texts.schema["id"].dataType.simpleString()
    pieces = staged(texts.mapInArrow(lambda batches: _encoded(batches, definition, end_id, sequence_length),
                                     f"id {kind}, doc_tokens bigint, start bigint, length int, part int, place bigint, ids binary"),
                    "token-pieces")

    # The rank of a piece among all of its length: those of earlier tasks come first.
    by_part = staged(pieces.groupBy("part", "length").agg(F.count("*").alias("pieces")), "piece-lengths")
    before = by_part.select("part", "length", (F.sum("pieces").over(
        Window.partitionBy("length").orderBy("part").rowsBetween(Window.unboundedPreceding, 0)) - F.col("pieces")).alias("before"))
    counts = [0] * (sequence_length + 1)
    for length, count in by_part.groupBy("length").agg(F.sum("pieces")).collect():
        counts[length] = count
    # As many rows as the histogram has patterns, however many documents there are.
    plan = spark.createDataFrame(placements(counts, sequence_length), PLACEMENT)

    ranked = pieces.join(sized(before), ["part", "length"]).withColumn("rank", F.col("before") + F.col("place"))
    from_line = F.col("line") + (F.col("rank") - F.col("first")) * F.col("length")
    placed = (ranked.join(F.broadcast(plan), "length").where(F.col("rank").between(F.col("first"), F.col("last")))
              .withColumn("line", from_line)
              .withColumn("k", F.explode(F.sequence(
                  F.greatest(F.lit(0), F.expr("line div gap")),
                  F.least(F.col("gaps") - 1, F.expr("(line + length - 1) div gap"))))))
    low = F.greatest(F.col("line"), F.col("k") * F.col("gap"))
    high = F.least(F.col("line") + F.col("length"), (F.col("k") + 1) * F.col("gap"))
    return (placed.withColumns({"low": low, "n": high - low, "skipped": low - F.col("line")})
            .select(F.col("id").alias(id_col), (F.col("start") + F.col("skipped")).alias("start"), F.col("n").alias("length"),
                    "doc_tokens", (F.col("sequence") + F.col("k")).alias("sequence_id"),
                    (F.col("at") + F.col("low") - F.col("k") * F.col("gap")).alias("offset"),
                    F.expr("substring(ids, cast(4 * skipped + 1 as int), cast(4 * n as int))").alias("ids")))


def packed_sequences(pieces: DataFrame) -> DataFrame:
    """One row per sequence of ``packed_pieces``: its ids as one value, and where each document starts in it."""
    parts = F.array_sort(F.collect_list(F.struct("offset", "ids")))
    return (pieces.groupBy("sequence_id").agg(parts.alias("parts"))
            .select("sequence_id", F.expr("aggregate(parts, cast('' as binary), (a, x) -> concat(a, x.ids))").alias("ids"),
                    F.col("parts.offset").alias("starts")))
