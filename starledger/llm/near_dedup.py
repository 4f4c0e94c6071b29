"""Near-duplicate documents: SuperMinHash signatures, banding, exact verification, union-find grouping.

A document is the set of its distinct runs of five words (ASCII capitals made
small; a shorter text is one run). Two documents are linked when their sets
have a Jaccard similarity of at least 0.75, and linked documents form groups.

* Every element of a set deals its ranks 0, 1, 2, ... to the signature's slots
  in an order of its own, and a slot keeps its smallest (rank, random) value.
  As one element's ranks are spread over distinct slots, the slots are less
  noisy than independent minima, and a text is done as soon as every slot holds
  a rank below the next one: after two or three steps for most texts.
* Equal sets are one class from here on, so thousands of exact copies cost one
  row. Classes that agree in a whole band of slots share a bucket.
* In a bucket all classes are compared with its smallest one, on their full
  sets, and where that leaves several groups, with one of the largest group.
  Classes of groups still apart are compared with each other only where their
  distances to that one, and the shingles they share with other groups, allow a link.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce
from operator import add

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starledger.llm.components import component_labels
from starledger.llm.key_map import LIKELY, likely_among
from starledger.llm.storage import staged
from starledger.llm.words import NOT_SPACE, mixed, release_memory, row_runs, shingles_of, text_bytes, words_of

SHINGLE_WORDS = 5
MIN_PERCENT = 75
# At a similarity of 0.75 a pair shares no band with a chance of 5 in a million.
BANDS, BAND_SLOTS = 32, 4
SLOTS = BANDS * BAND_SLOTS
# Rows of one numpy run; an element keeps the other 52 bits of its hash.
ROW_BITS = 12
# Text bytes of one numpy run.
RUN_BYTES = 1 << 19
# 64-bit words of the bitmap that stands for a set when candidates are sifted.
BITMAP_WORDS = 16


def shingle_sets(column: pa.Array) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """(rows, row of each element, element) for runs of rows: the distinct shingles of every text, sorted."""
    data, offsets = text_bytes(column)
    for a, b in row_runs(offsets, RUN_BYTES, 1 << ROW_BITS):
        words = words_of(data[offsets[a]: offsets[b]], offsets[a: b + 1] - offsets[a], NOT_SPACE)
        hashes, rows = shingles_of(words, SHINGLE_WORDS)
        keys = np.sort((rows.astype(np.uint64) << np.uint64(64 - ROW_BITS)) | (hashes >> np.uint64(ROW_BITS)))
        keys = keys[np.append(True, keys[1:] != keys[:-1])] if len(keys) else keys
        yield b - a, (keys >> np.uint64(64 - ROW_BITS)).astype(np.int64), keys & np.uint64((1 << 64 - ROW_BITS) - 1)


def slot_of(element: np.ndarray, rank: int) -> np.ndarray:
    """The slot to which an element deals ``rank``: over all ranks, each slot once (a keyed bijection)."""
    last = np.uint64(SLOTS - 1)
    key = mixed(element + np.uint64(0x5851F42D4C957F2D))
    x = (np.uint64(rank) ^ key) & last
    for shift in (7, 22, 37):
        x = (x * ((key >> np.uint64(shift)) | np.uint64(1)) + (key >> np.uint64(shift + 8))) & last
        x ^= x >> np.uint64(4)
    return x.astype(np.int64)


def signatures(rows: int, row: np.ndarray, element: np.ndarray) -> np.ndarray:
    """SuperMinHash values of every row's set, one line of ``SLOTS`` per row (all ones for an empty set)."""
    out = np.full(rows * SLOTS, np.iinfo(np.uint64).max, np.uint64)
    for rank in range(SLOTS):
        value = (np.uint64(rank) << np.uint64(32)) | (mixed(element + np.uint64(rank + 1)) >> np.uint64(32))
        np.minimum.at(out, row * SLOTS + slot_of(element, rank), value)
        # A row is done when no slot can still fall: later ranks are all larger.
        open_rows = out.reshape(rows, SLOTS).max(axis=1) >= np.uint64((rank + 1) << 32)
        left = open_rows[row]
        if not left.any():
            break
        row, element = row[left], element[left]
    return out.reshape(rows, SLOTS)


def _list_column(values: np.ndarray, counts: np.ndarray) -> pa.Array:
    return pa.ListArray.from_arrays(pa.array(np.append(0, np.cumsum(counts)).astype(np.int32)),
                                    pa.array(values.astype(np.int64)))


def _signed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        done = 0
        for rows, row, element in shingle_sets(batch.column(1)):
            slots = signatures(rows, row, element)
            bands = np.zeros((rows, BANDS), np.uint64)
            for k in range(BAND_SLOTS):
                bands = mixed(bands + slots.reshape(rows, BANDS, BAND_SLOTS)[:, :, k])
            bands = mixed(bands + np.arange(BANDS, dtype=np.uint64))
            sums = [np.zeros(rows, np.uint64) for _ in range(2)]
            for k, total in enumerate(sums):
                np.add.at(total, row, mixed(element + np.uint64(1 << 60 + k)))
            yield pa.RecordBatch.from_arrays(
                [batch.column(0).slice(done, rows), pa.array(np.bincount(row, minlength=rows)),
                 *[pa.array(x.view(np.int64)) for x in sums],
                 _list_column(bands.view(np.int64).ravel(), np.full(rows, BANDS))],
                names=["id", "n_shingles", "set_a", "set_b", "bands"])
            done += rows
    release_memory()


def _with_sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        done = 0
        for rows, row, element in shingle_sets(batch.column(1)):
            bitmap = np.zeros(rows * BITMAP_WORDS, np.uint64)
            word = row * BITMAP_WORDS + ((element >> np.uint64(6)) % np.uint64(BITMAP_WORDS)).astype(np.int64)
            np.bitwise_or.at(bitmap, word, np.uint64(1) << (element & np.uint64(63)))
            yield pa.RecordBatch.from_arrays(
                [batch.column(0).slice(done, rows), _list_column(element, np.bincount(row, minlength=rows)),
                 _list_column(bitmap.view(np.int64), np.full(rows, BITMAP_WORDS))],
                names=["id", "shingles", "bitmap"])
            done += rows
    release_memory()


def _overlaps(pairs: DataFrame, sets: DataFrame) -> DataFrame:
    """Pairs (a, b) with the sizes of the overlap and the union of their full sets."""
    both = (pairs.join(sets.select(F.col("id").alias("a"), F.col("shingles").alias("in_a")), "a")
            .join(sets.select(F.col("id").alias("b"), F.col("shingles").alias("in_b")), "b")
            .select("a", "b", (F.size("in_a") + F.size("in_b")).alias("sizes"),
                    F.size(F.array_intersect("in_a", "in_b")).alias("shared")))
    return both.select("a", "b", "shared", (F.col("sizes") - F.col("shared")).alias("union"))


def _most_shared(a: str, b: str) -> Column:
    """A bound on the overlap of two sets: each bit that only one bitmap has stands for a shingle only that set has."""
    def without(x: str, y: str) -> Column:
        own = [F.bit_count(F.col(f"{x}_bitmap")[k].bitwiseAND(F.bitwise_not(F.col(f"{y}_bitmap")[k])))
               for k in range(BITMAP_WORDS)]
        return F.col(f"{x}_n") - reduce(add, own)

    return F.least(without(a, b), without(b, a))


def _links(overlaps: DataFrame) -> DataFrame:
    return overlaps.where(100 * F.col("shared") >= MIN_PERCENT * F.col("union")).select("a", "b")


def _with_leader(members: DataFrame) -> DataFrame:
    """Pairs (a, b), a < b, of every member of a neighbourhood and its leader."""
    return (members.where(F.col("id") != F.col("leader"))
            .select(F.least("leader", "id").alias("a"), F.greatest("leader", "id").alias("b")).distinct())


def _undecided(members: DataFrame, links: DataFrame) -> DataFrame:
    """(leader, id, component, main) in neighbourhoods that hold several groups by ``links``; main is the largest."""
    labels = component_labels(links, "a", "b").withColumnRenamed("vertex", "id")
    grouped = members.join(labels, "id", "left").select("leader", "id", F.coalesce("component", "id").alias("component"))
    several = (grouped.groupBy("leader", "component").agg(F.count(F.lit(1)).alias("n"))
               .groupBy("leader").agg(F.count(F.lit(1)).alias("groups"), F.max(F.struct("n", "component")).alias("most"))
               .where(F.col("groups") > 1).select("leader", F.col("most.component").alias("main")))
    return staged(grouped.join(several, "leader"), "undecided")


def near_duplicate_groups(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per row of ``docs``: id, n_shingles, component_id, kept.

    ``component_id`` is the smallest id of the document's group and ``kept``
    marks that document. A null, empty or blank text has no shingles and is a
    group of its own. Rows that repeat an id are the same document to the
    grouping; a row without an id is never grouped, has no component and is kept.
    """
    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    id_type = texts.schema["id"].dataType.simpleString()
    signed = staged(texts.mapInArrow(
        _signed, f"id {id_type}, n_shingles bigint, set_a bigint, set_b bigint, bands array<bigint>"), "signatures")
    usable = signed.where(F.col("id").isNotNull() & (F.col("n_shingles") > 0))
    key = ["n_shingles", "set_a", "set_b"]
    classes = staged(usable.groupBy(*key).agg(F.min("id").alias("rep")), "set-classes")

    dealt = (usable.join(classes.select(F.col("rep").alias("id")), "id", "left_semi")
             .select("id", F.explode("bands").alias("bucket")))
    leaders = (dealt.groupBy("bucket").agg(F.min("id").alias("leader"), F.max("id").alias("last"))
               .where(F.col("leader") < F.col("last")).select("bucket", "leader"))
    # Two documents with a common bucket are in the neighbourhood of its leader.
    members = staged(dealt.join(leaders, "bucket").select("leader", "id").distinct(), "neighbourhoods")

    # Sets are made where the texts are read, so no text is shuffled.
    involved = members.select("id").distinct()
    sets = staged(likely_among(involved, "id")(texts).where(LIKELY).select("id", "text").mapInArrow(
        _with_sets, f"id {id_type}, shingles array<bigint>, bitmap array<bigint>")
        .join(involved, "id", "left_semi").dropDuplicates(["id"]), "shingle-sets")
    overlaps = staged(_overlaps(_with_leader(members), sets), "overlaps")
    open_members = _undecided(members, _links(overlaps))

    # Where several groups are left, the first document of the largest one leads next.
    members = staged(open_members.select(F.col("main").alias("leader"), "id").distinct(), "neighbourhoods")
    more = _with_leader(members).join(overlaps, ["a", "b"], "left_anti")
    overlaps = overlaps.unionByName(staged(_overlaps(more, sets), "overlaps"))
    links = _links(overlaps)
    open_members = _undecided(members, links)

    # Only shingles found in several groups can be in an overlap across groups. How many of
    # them a document has bounds its overlap with each document of another group, and a
    # linked one has three quarters of its own shingles in the overlap.
    elements = (sets.drop("bitmap").join(open_members.select("id", "component").distinct(), "id")
                .select("id", "component", F.size("shingles").alias("n"),
                        F.explode("shingles").alias("shingle")))
    in_several = (elements.groupBy("shingle").agg(F.min("component").alias("low"), F.max("component").alias("high"))
                  .where(F.col("low") < F.col("high")).select("shingle"))
    sizes = (elements.join(in_several, "shingle", "left_semi").groupBy("id", "n")
             .agg(F.count(F.lit(1)).alias("shared")).where(100 * F.col("shared") >= MIN_PERCENT * F.col("n")))
    # The Jaccard distance is a metric: two linked documents are about as far from their
    # leader as each other. In rings as wide as a link may be long, only documents of the
    # same or the next ring are compared, and none of the largest group with its own kind.
    # Bitmaps then sift the pairs before the full sets are compared.
    ring = (100 * (F.col("union") - F.col("shared")) / ((100 - MIN_PERCENT) * F.col("union"))).cast("int")
    sized = staged(open_members.join(sizes.join(sets.select("id", "bitmap"), "id"), "id")
                   .select("*", F.least("leader", "id").alias("a"), F.greatest("leader", "id").alias("b"))
                   .join(overlaps.select("a", "b", ring.alias("ring")), ["a", "b"], "left")
                   .select("leader", F.coalesce("ring", F.lit(0)).alias("ring"), "main", "id", "component", "n",
                           "shared", "bitmap"), "open-sizes")
    facts = ["id", "component", "n", "shared", "bitmap"]
    outside = (sized.where(F.col("component") != F.col("main"))
               .select("leader", F.explode(F.array(*[F.col("ring") + k for k in (-1, 0, 1)])).alias("ring"),
                       *[F.col(c).alias(f"a_{c}") for c in facts]))
    others = sized.select("leader", "ring", *[F.col(c).alias(f"b_{c}") for c in facts])
    least_shared = MIN_PERCENT * (F.col("a_n") + F.col("b_n"))
    across = (outside.join(others, ["leader", "ring"])
              .where((F.col("a_component") != F.col("b_component"))
                     & ((100 + MIN_PERCENT) * F.least("a_shared", "b_shared") >= least_shared)
                     & ((100 + MIN_PERCENT) * _most_shared("a", "b") >= least_shared))
              .select(F.least("a_id", "b_id").alias("a"), F.greatest("a_id", "b_id").alias("b")).distinct()
              .join(overlaps, ["a", "b"], "left_anti"))
    across = staged(across, "pairs-across")
    links = links.unionByName(staged(_links(_overlaps(across, sets)), "links"))
    labels = component_labels(links, "a", "b")

    found = (classes.join(labels.withColumnRenamed("vertex", "rep"), "rep", "left")
             .select(*key, F.coalesce("component", "rep").alias("component_id")))
    component = F.when(F.col("n_shingles") > 0, F.coalesce("component_id", "id")).otherwise(F.col("id"))
    return (signed.drop("bands").join(found, key, "left")
            .select(F.col("id").alias(id_col), "n_shingles", F.when(F.col("id").isNotNull(), component)
                    .alias("component_id"))
            .withColumn("kept", F.col(id_col).eqNullSafe(F.col("component_id"))))
