"""A map of bounded size that tells which rows cannot be in a join, before anything is shuffled."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starledger.llm.storage import staged

# Places in the map, as a power of two. Its table has one row per 64 places at most: a million, however many keys there are.
BITS = 26
LIKELY = "__likely"


def likely_among(keys: DataFrame, key: str) -> Callable[[DataFrame], DataFrame]:
    """A step that adds ``LIKELY`` to a table with the column ``key``: false for rows that are surely not in ``keys``.

    Every key marks the place that its hash gives it. A value whose place is not
    marked is no key; the others still need the join, which then moves few rows
    besides those it keeps.
    """
    place = F.xxhash64(key).bitwiseAND((1 << BITS) - 1)
    marks = F.broadcast(staged(keys.select(place.alias("place")).groupBy(F.shiftright("place", 6).alias("__word")).agg(
        F.bit_or(F.expr("shiftleft(1L, cast(place & 63 as int))")).alias("__marks")), "key-map"))

    def step(rows: DataFrame) -> DataFrame:
        placed = rows.withColumn("__place", place)
        found = placed.join(marks, F.shiftright("__place", 6) == F.col("__word"), "left")
        return found.withColumn(LIKELY, F.coalesce(F.expr("getbit(__marks, cast(__place & 63 as int)) = 1"), F.lit(False))) \
            .drop("__place", "__word", "__marks")

    return step
