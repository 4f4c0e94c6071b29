"""The corpus operators over a dataset folder, each reduced to one row per document or page."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starledger.llm import (
    html_text,
    license_rules,
    near_dedup,
    phrase_index,
    quality_rules,
    quality_vote,
    repeated_text,
    sanitise,
    sequence_packing,
    source_mix,
    token_alignment,
    token_grammar,
)
from starledger.session import fresh_path

TOKENIZER = "byte_bpe_50k.json"
PACKING_TOKENIZER = "word_bpe_49k.json"
PIECE_MODEL = "piece_bpe_32k.model"


def _table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{base_dir}/{name}.parquet")


def _documents(spark: SparkSession, base_dir: str) -> DataFrame:
    return _table(spark, base_dir, "documents")


def held_out(doc_id: Column) -> Column:
    """The fifth of all documents whose labels are kept for measuring."""
    return F.crc32(doc_id.cast("string")) % 5 == 0


def run_quality_rules(spark: SparkSession, base_dir: str) -> DataFrame:
    """Counts of every document, whether it fails the fixed rules, and whether the adaptive ones keep it."""
    return (quality_rules.judged_documents(_documents(spark, base_dir))
            .select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed",
                    "kept", *quality_rules.MEASURES))


def run_token_shards(spark: SparkSession, base_dir: str) -> DataFrame:
    """Write all documents as compressed token shards, read them back and digest each document's ids."""
    return token_shards(_documents(spark, base_dir))


def token_shards(docs: DataFrame) -> DataFrame:
    path = fresh_path(docs.sparkSession, "token-shards")
    token_grammar.write_token_shards(docs, path, os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER))
    return token_grammar.token_digests(docs.sparkSession, path)


def run_page_texts(spark: SparkSession, base_dir: str) -> DataFrame:
    """The main text of every web page."""
    return html_text.page_texts(_table(spark, base_dir, "pages")).select("page_id", "url", "text", "n_chars")


def run_source_mix(spark: SparkSession, base_dir: str) -> DataFrame:
    """How many words of each document a mix by source weights takes."""
    return (source_mix.draw_documents(_documents(spark, base_dir))
            .select("doc_id", "size", "source_size", "target", (F.col("size") * F.size("draws")).alias("taken"), "source",
                    "draws"))


def _listed(spans: str) -> Column:
    names = F.array(*[F.lit(k) for k in (*sanitise.KINDS, *sanitise.ADDED_KINDS)])
    return F.array_join(F.transform(spans, lambda x: F.concat_ws(
        ":", F.get(names, x["kind"]), x["start"].cast("string"), x["end"].cast("string"))), ",")


def run_personal_data(spark: SparkSession, base_dir: str) -> DataFrame:
    """Personal data in every document: numbers by kind, a digest of the fixed finds, and all spans."""
    found = sanitise.personal_spans(_documents(spark, base_dir))
    counts = [F.size(F.filter("base", _of_kind(k))).cast("long").alias(f"n_{name}") for k, name in enumerate(sanitise.KINDS)]
    return found.select("doc_id", *counts, F.sha2(_listed("base"), 256).alias("base_sha256"), _listed("spans").alias("spans"))


def _of_kind(kind: int):
    return lambda x: x["kind"] == kind


def run_repeated_text(spark: SparkSession, base_dir: str) -> DataFrame:
    """What is left of every document without strings of 200 bytes that start anywhere else too."""
    return repeated_text.without_repeats(_documents(spark, base_dir))


def run_near_duplicates(spark: SparkSession, base_dir: str) -> DataFrame:
    """The near-duplicate group of every document and the one that stays."""
    return near_dedup.near_duplicate_groups(_documents(spark, base_dir))


def fitted_votes(spark: SparkSession, docs: DataFrame, base_dir: str) -> quality_vote.NeighbourVote | None:
    """Labelled vectors without the held-out documents."""
    labels = _table(spark, base_dir, "labels").where(~held_out(F.col("doc_id")))
    return quality_vote.fit_votes(docs, labels)


def run_quality_votes(spark: SparkSession, base_dir: str) -> DataFrame:
    """The quality score of every document, learnt without the held-out fifth."""
    docs = _documents(spark, base_dir)
    scores = quality_vote.quality_scores(docs.select("doc_id", "text"), fitted_votes(spark, docs, base_dir))
    return scores.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), "score",
                         (F.col("score") >= quality_vote.THRESHOLD).cast("int").alias("predicted"))


def run_licenses(spark: SparkSession, base_dir: str) -> DataFrame:
    """The licences stated in every document."""
    return license_rules.recognised_licenses(_documents(spark, base_dir))


def run_benchmark_matches(spark: SparkSession, base_dir: str) -> DataFrame:
    """Benchmark phrases in every document."""
    found = phrase_index.benchmark_matches(_documents(spark, base_dir), _table(spark, base_dir, "benchmark"))
    return found.select("doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
                        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"),
                        (F.col("n_hit") > 0).alias("contaminated"), F.size("near_items").cast("long").alias("n_near_items"))


def run_sequence_packing(spark: SparkSession, base_dir: str) -> DataFrame:
    """Where each piece of every document lies in sequences of 2048 tokens."""
    pieces = sequence_packing.packed_pieces(_documents(spark, base_dir), os.path.join(os.environ["TOKENIZER_DIR"], PACKING_TOKENIZER))
    return pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")


def run_token_alignment(spark: SparkSession, base_dir: str) -> DataFrame:
    """How a byte-level and a piece tokenizer line up in every document, and how common its links are."""
    folder = os.environ["TOKENIZER_DIR"]
    return token_alignment.aligned_documents(_documents(spark, base_dir), os.path.join(folder, TOKENIZER), os.path.join(folder, PIECE_MODEL))
