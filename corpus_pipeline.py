"""Corpus preparation pipeline: quality filtering, deduplication, pseudonymization, source mixing and tokenization.

Each stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` is the input table directory, and processes all of
``docs``. Every stage except the last preserves the input columns, and empty input produces empty output.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from growthmart.llm import bpe, mixing, quality, simhash, surrogates
from growthmart.llm.jobs import DEFAULT_TOKENIZER
from growthmart.llm.tokenizer import Tokenizer
from growthmart.sources.scratch import staging_scope
from growthmart.sources.zone import Zone


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail the base rules (including null or empty text) or thresholds calibrated on ``labels``."""
    return quality.drop_low_quality(docs, Zone(spark, sf_dir).read("labels"))


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the row with the smallest id in each connected component of SimHash matches (Hamming distance <= 2)."""
    return simhash.drop_near_duplicates(docs, shingle_words=3, max_distance=2)


def replace_personal_data(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Replace PII with surrogate values. All rows are kept, and rows without PII are unchanged."""
    return surrogates.pseudonymize_documents(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Downsample or upsample whole documents to cyclic source weights of 5, 2, 1, and shuffle them into shards."""
    return mixing.plan_mix(
        docs, mixing.assign_cyclic_weights(docs), whole_documents=True
    ).rows(docs)


def encode_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace ``text`` with ``n_tokens``, packed token ``ids`` and ``decoded`` text. Null is treated as empty."""
    return bpe.encode(docs, Tokenizer(DEFAULT_TOKENIZER), round_trip=True).drop("text")


STAGES = [
    ("quality_rules", filter_quality),
    ("simhash_near_dedup", drop_near_duplicates),
    ("pii_surrogates", replace_personal_data),
    ("source_mixing", mix_sources),
    ("bpe_encoding", encode_tokens),
]


def run(spark: SparkSession, sf_dir: str, out_dir: str | None = None) -> DataFrame:
    """Run `STAGES` on the ``documents`` table. Each stage reads the previous stage's Parquet output.

    If ``out_dir`` is set, outputs are saved there and an interrupted run resumes after the last completed stage.
    """
    output_zone = Zone(spark, out_dir)
    docs = Zone(spark, sf_dir).read("documents")
    for name, stage in STAGES:
        if not output_zone.holds(name):
            with staging_scope():
                output_zone.replace(name, stage(spark, docs, sf_dir))
        docs = output_zone.read(name)
    return docs
