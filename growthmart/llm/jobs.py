"""Corpus jobs that each apply one operator to a whole table in ``data_dir`` and return per-row results.

Large outputs such as token ids and cleaned texts are reported as SHA-256 digests, which is enough to
compare two runs. The underlying operators return the full values.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    concat_ws,
    length,
    lower,
    lpad,
    sha2,
    size,
    transform,
)

from growthmart.llm import (
    bpe,
    embeddings,
    mixing,
    quality,
    repeats,
    secret_scan,
    simhash,
    surrogates,
    warc,
)
from growthmart.llm.expressions import total
from growthmart.llm.markov import RandomnessModel, generate_labelled_samples
from growthmart.llm.token_counts import (
    TokenRollup,
    count_tokens,
    build_delete_deltas,
    build_insert_deltas,
)
from growthmart.llm.tokenizer import Tokenizer
from growthmart.sources.scratch import create_scratch_folder, stage
from growthmart.sources.zone import Zone

DEFAULT_TOKENIZER = "word_bpe_49k.json"


def simhash_groups(
    spark: SparkSession, data_dir: str, shingle_words: int = 3, max_distance: int = 2
) -> DataFrame:
    """Return each document's hex SimHash fingerprint and the minimum id in its near-duplicate group."""
    groups = simhash.find_near_duplicate_groups(
        _read_documents(spark, data_dir), shingle_words, max_distance
    )
    return groups.withColumn("fingerprint", lower(lpad(F.hex("fingerprint"), 16, "0")))


def bpe_round_trip(
    spark: SparkSession, data_dir: str, tokenizer: str = DEFAULT_TOKENIZER
) -> DataFrame:
    """Encode and decode each document, returning its token count and digests of the token ids and decoded text."""
    encoded = bpe.encode(
        _read_documents(spark, data_dir).select("doc_id", "text"),
        Tokenizer(tokenizer),
        round_trip=True,
    )
    return encoded.select(
        "doc_id",
        "n_tokens",
        sha2("ids", 256).alias("ids_sha256"),
        sha2("decoded", 256).alias("decoded_sha256"),
    )


def quality_verdicts(
    spark: SparkSession,
    data_dir: str,
    stratum: str = "lang",
    max_false_rejection: float = 0.05,
    risk: float = 0.05,
) -> DataFrame:
    """Evaluate each document against the base quality rules and cutoffs calibrated on the ``labels`` table."""
    metrics = stage(quality.measure(_read_documents(spark, data_dir), stratum))
    cutoffs = quality.calibrate_cutoffs(
        metrics,
        Zone(spark, data_dir).read("labels"),
        stratum,
        max_false_rejection,
        risk,
    )
    count_columns = (
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    )
    flagged_df = quality.with_quality_flags(metrics, cutoffs, stratum)
    return flagged_df.select(
        "doc_id", *count_columns, "base_failed", "kept", "failed_rules"
    )


def embedding_groups(
    spark: SparkSession, data_dir: str, min_cosine: float = 0.93
) -> DataFrame:
    """Group each label's near-duplicate vectors by cosine similarity and flag one per group as kept."""
    return embeddings.find_near_duplicate_vectors(
        Zone(spark, data_dir).read("embeddings"), min_cosine
    )


def secret_spans(
    spark: SparkSession, data_dir: str, sample_documents: int = 2000
) -> DataFrame:
    """Detect credentials in each document using patterns and a model fitted on ``sample_documents`` texts."""
    docs = _read_documents(spark, data_dir)
    scanned = secret_scan.with_secrets(
        docs, RandomnessModel.fit(generate_labelled_samples(docs, sample_documents))
    )

    def filter_secrets(*kinds: str) -> Column:
        return F.filter("secrets", lambda span: span["kind"].isin(*kinds))

    return scanned.select(
        "doc_id",
        *[
            size(filter_secrets(kind)).cast("long").alias(f"n_{kind}")
            for kind in secret_scan.PATTERN_KINDS
        ],
        sha2(_format_spans(filter_secrets(*secret_scan.PATTERN_KINDS)), 256).alias(
            "base_sha256"
        ),
        _format_spans(col("secrets")).alias("spans"),
    )


def source_mix(
    spark: SparkSession,
    data_dir: str,
    share: float = 1.0,
    max_epochs: int = 3,
    seed: int = 0,
) -> DataFrame:
    """Mix sources with cyclic weights 5, 2, 1 and return each document's sampled word count and shard positions."""
    docs = _read_documents(spark, data_dir)
    return mixing.plan_mix(
        docs, mixing.assign_cyclic_weights(docs), share, max_epochs, seed=seed
    ).usage()


def warc_round_trip(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write all pages to WARC files, storing duplicates as revisit records, and read them back without the HTML."""
    warc_dir = out_dir or create_scratch_folder(spark)
    warc.write_warc(Zone(spark, data_dir).read("pages"), warc_dir)
    return warc.records_to_pages(warc.read_warc(spark, warc_dir)).drop("html")


def repeated_passages(
    spark: SparkSession, data_dir: str, min_bytes: int = 200
) -> DataFrame:
    """Remove duplicated passages and return per-document removal counts and a digest of the remaining bytes."""
    deduped_df = repeats.remove_repeats(
        _read_documents(spark, data_dir).select("doc_id", "text"), min_bytes
    )
    removed_bytes = total(
        transform("removed", lambda span: span["end"] - span["start"])
    )
    return deduped_df.select(
        "doc_id",
        (length("kept_bytes") + removed_bytes).alias("n_bytes"),
        removed_bytes.alias("n_removed"),
        size("removed").cast("long").alias("n_spans"),
        sha2("kept_bytes", 256).alias("kept_sha256"),
    )


def pii_surrogates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's text with PII replaced by surrogates, along with the replacement count and spans."""
    docs = _read_documents(spark, data_dir).select("doc_id", "text")
    return surrogates.replace_personal_data(docs).select(
        "doc_id",
        "text",
        size("replaced").cast("long").alias("n_replaced"),
        _format_spans(col("replaced")).alias("spans"),
    )


def token_totals(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    withdrawn_dir: str | None = None,
    batch_id: str | None = None,
    tokenizers: Sequence[str] = (DEFAULT_TOKENIZER,),
) -> DataFrame:
    """Add the documents' token counts to the rollup in ``out_dir`` and return totals by source, language and tokenizer.

    Counts for documents in ``withdrawn_dir`` (deleted documents and superseded versions) are subtracted.
    Commits are idempotent per batch, keyed on ``batch_id`` or, if it is unset, on the two input directories.
    """
    loaded_tokenizers = [Tokenizer(path) for path in tokenizers]
    rollup = TokenRollup(Zone(spark, out_dir))
    deltas = build_insert_deltas(
        count_tokens(_read_documents(spark, data_dir), loaded_tokenizers)
    )
    if withdrawn_dir:
        deltas = deltas.unionByName(
            build_delete_deltas(
                count_tokens(_read_documents(spark, withdrawn_dir), loaded_tokenizers)
            )
        )
    rollup.commit(deltas, batch_id or f"{data_dir} for {withdrawn_dir}")
    return rollup.totals()


def _format_spans(spans: Column) -> Column:
    return array_join(
        transform(
            spans, lambda span: concat_ws(":", span["kind"], span["start"], span["end"])
        ),
        ",",
    )


def _read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return Zone(spark, data_dir).read("documents")
