"""From raw documents to training tokens, in five stages.

Each stage is a function of (spark, docs, folder with the other tables) and
works on all that the one before it kept. ``run`` writes every stage's result
to the shared folder and hands on what it reads back, so a lost executor never
costs more than the stage at work.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starledger.llm import near_dedup, phrase_index, quality_vote, source_mix
from starledger.llm.key_map import LIKELY, likely_among
from starledger.llm.queries import fitted_votes, token_shards
from starledger.llm.storage import staged

# Ids can be missing or repeated. Filters decide by a row's id and text, so equal rows fare alike.
KEY = "__key"


def good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents whose labelled neighbours vote for them."""
    keyed = _keyed(docs)
    scored = quality_vote.quality_scores(keyed.select(KEY, "text"), fitted_votes(spark, docs, sf_dir))
    return _without(keyed, scored.where(F.col("score") < quality_vote.THRESHOLD), "rejected")


def without_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each near-duplicate group, the one with the smallest id; rows without an id come last.

    Of equal rows one stays, but rows without words are no duplicates.
    """
    keyed = _keyed(docs)
    groups = near_dedup.near_duplicate_groups(keyed, id_col=KEY).groupBy(KEY).agg(
        F.first("component_id").alias("component_id"), F.count("*").alias("rows"), F.first("n_shingles").alias("n_shingles"))
    named = staged(groups.join(keyed.select(KEY, "doc_id").distinct(), KEY), "near-duplicate-groups")
    order = F.struct(F.col("doc_id").isNull(), "doc_id", F.col(KEY).alias("key"))
    first = named.groupBy("component_id").agg(F.min(order).alias("first")).select(F.col("first.key").alias(KEY), F.lit(True).alias("stays"))
    repeated = (F.col("rows") > 1) & (F.col("n_shingles") > 0)
    return _without(keyed, named.join(first, KEY, "left").where(F.col("stays").isNull() | repeated), "near-duplicates", once=F.col("stays"))


def without_benchmarks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without any benchmark phrase."""
    keyed = _keyed(docs)
    matches = phrase_index.benchmark_matches(keyed, spark.read.parquet(f"{sf_dir}/benchmark.parquet"), id_col=KEY)
    return _without(keyed, matches.where(F.col("n_hit") > 0), "contaminated")


def mixed_by_source(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents as often as the source weights take them, in shuffled shards."""
    return source_mix.mixed_documents(docs)


def as_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Compressed token shards of the mix, and a digest of each document read back from them."""
    return token_shards(docs)


def _keyed(docs: DataFrame) -> DataFrame:
    return docs.withColumn(KEY, F.xxhash64("doc_id", "text"))


def _without(keyed: DataFrame, found: DataFrame, label: str, once: Column | None = None) -> DataFrame:
    """The documents whose keys are not ``found``; of those for which ``once`` holds there, one row stays.

    A map of the found keys lets all other documents pass where they are read, so
    only what is likely to go is shuffled.
    """
    found = staged(found.select(KEY, F.coalesce(F.lit(False) if once is None else once, F.lit(False)).alias("once")).distinct(), label)
    marked = likely_among(found, KEY)(keyed)
    some = marked.where(LIKELY)
    parts = [marked.where(~F.col(LIKELY)), some.join(found, KEY, "left_anti")]
    if once is not None:
        parts.append(some.join(found.where("once"), KEY, "left_semi").dropDuplicates([KEY]))
    return reduce(DataFrame.unionByName, parts).drop(KEY, LIKELY)


STAGES = [
    ("quality votes", good_quality),
    ("near duplicates", without_near_duplicates),
    ("benchmark decontamination", without_benchmarks),
    ("source mix", mixed_by_source),
    ("token shards", as_tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the folder's documents."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = staged(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
