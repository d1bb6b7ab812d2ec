"""Ready-to-run corpus jobs. Each takes a SparkSession and an input folder and returns a DataFrame.

The folder contains the Parquet tables ``documents`` (doc_id, text, lang, source, n_chars),
``benchmark`` (item_id, text) and ``labels`` (doc_id, toxic). Each job returns one row per document.
For output columns that can be expressed in SQL, ``sql/<job>.sql`` has the equivalent DuckDB query.
"""

from __future__ import annotations

import os
import warnings
from hashlib import sha256
from importlib import resources

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    concat_ws,
    crc32,
    lit,
    lower,
    lpad,
    octet_length,
    sha2,
    size,
    transform,
)

from larder.functions.expressions import any_of
from larder.llm.batches import text_bytes
from larder.llm.columns import WORD_PATTERN, matches, text_or_empty
from larder.llm.decontamination import find_contamination
from larder.llm.language import fit_language_model, identify_languages
from larder.llm.measures import TextMetrics
from larder.llm.mixing import plan_mixture, assign_cyclic_weights
from larder.llm.pseudonyms import pseudonymize
from larder.llm.quality import BASE_RULES, apply_rule_cascade, plan_cascade
from larder.llm.secrets import CANDIDATE_PATTERN, KNOWN_SECRET_PATTERNS, find_secrets
from larder.llm.sharding import assign_shards, uniform_shard_weights, shard_for_key
from larder.llm.simhash import near_duplicates
from larder.llm.tokens import count_tokens
from larder.llm.toxicity import fit_toxicity, score_toxicity
from larder.sources.inputs import read_table

NUM_SHARDS = 40
RECORD_OVERHEAD_BYTES = 16
TOKENIZER_FILE = "byte_bpe_50k.json"
CONTEXT_TOKENS = 1024

# Spark redacts config values from its logs when the key contains "secret".
PSEUDONYM_SECRET_CONF = "spark.larder.pseudonyms.secret"


def quality_rules(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's basic metrics, whether it fails a base rule, and whether it is kept."""
    docs = _read_texts(spark, folder)
    metric_cols = [
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    ]
    precomputed = {name: col(name) for name in metric_cols}
    metrics = TextMetrics(
        text_or_empty(), matches(text_or_empty(), WORD_PATTERN), **precomputed
    )
    base_failed = any_of(rule.rejects(metrics) for rule in BASE_RULES).alias(
        "base_failed"
    )
    return apply_rule_cascade(docs, plan_cascade(docs), metric_cols).select(
        "doc_id", *metric_cols, base_failed, "kept"
    )


def pii_pseudonyms(spark: SparkSession, folder: str) -> DataFrame:
    """Pseudonymize the PII in each text and report the number and location of replacements.

    The key is derived from the ``spark.larder.pseudonyms.secret`` config value.
    """
    secret = spark.conf.get(PSEUDONYM_SECRET_CONF, "")
    if not secret:
        warnings.warn(
            f"Without {PSEUDONYM_SECRET_CONF}, anyone can undo the pseudonyms",
            stacklevel=2,
        )
    pseudonymized_df = pseudonymize(
        _read_texts(spark, folder), sha256(secret.encode()).digest()
    )
    n_pseudonyms = size("personal_data").cast("long").alias("n_pseudonyms")
    return pseudonymized_df.select("doc_id", "text", n_pseudonyms, "personal_data")


def sharding(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's placement in 40 equal-weight shards, and its shard after adding one."""
    docs = _read_texts(spark, folder).select(
        "doc_id",
        (octet_length(text_or_empty()).cast("long") + RECORD_OVERHEAD_BYTES).alias(
            "size"
        ),
        crc32(text_bytes()).alias("text_crc32"),
        lit("key").alias("law"),
    )
    shard_after_resize = shard_for_key(
        col("doc_id"), uniform_shard_weights(NUM_SHARDS + 1)
    )
    sharded_df = assign_shards(
        docs, uniform_shard_weights(NUM_SHARDS), ties=["size", "text_crc32"]
    )
    return sharded_df.withColumn("grown_shard", shard_after_resize)


def token_counts(
    spark: SparkSession, folder: str, tokenizer_folder: str | None = None
) -> DataFrame:
    """Count bytes and tokens per document, and flag those over the 1,024-token context length.

    The tokenizer is loaded from ``tokenizer_folder``, which defaults to ``$TOKENIZER_DIR``.
    """
    path = os.path.join(tokenizer_folder or os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)
    return count_tokens(_read_texts(spark, folder), path).select(
        "doc_id",
        octet_length(text_or_empty()).cast("long").alias("n_bytes"),
        "n_tokens",
        (col("n_tokens") > CONTEXT_TOKENS).alias("over_limit"),
    )


def toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Score each document's toxicity, holding out 20% of the documents from training."""
    docs = _read_texts(spark, folder)
    labels = read_table(spark, folder, "labels")
    held_out = _in_fold(0, folds=5)
    model = fit_toxicity(docs.filter(~held_out), labels.filter(~held_out))
    predicted = (col("score") >= 0.5).cast("int").alias("predicted")
    scored_df = score_toxicity(docs, model)
    return scored_df.select("doc_id", held_out.alias("held_out"), "score", predicted)


def decontamination(spark: SparkSession, folder: str) -> DataFrame:
    """Summarize each document's benchmark overlap, matched items and spans to remove."""
    contamination_df = find_contamination(
        _read_texts(spark, folder), read_table(spark, folder, "benchmark")
    )
    return contamination_df.select(
        "doc_id",
        "n_words",
        "n_hit",
        size("item_ids").cast("long").alias("n_items"),
        sha2(array_join("item_ids", ","), 256).alias("items_sha256"),
        (col("n_hit") > 0).alias("contaminated"),
        _format_spans(col("removal_spans"), "start", "end").alias("removal_spans"),
    )


def source_mixing(spark: SparkSession, folder: str) -> DataFrame:
    """Count the words sampled per document for a mixture of 150% of the corpus (max two epochs)."""
    docs = read_table(spark, folder, "documents")
    return plan_mixture(docs, assign_cyclic_weights(docs)).selectExpr(
        "doc_id",
        "size",
        "source_size",
        "target",
        "size * copies AS taken",
        "source",
        "copies",
    )


def simhash_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's SimHash and the smallest ID in its near-duplicate cluster."""
    fingerprint_hex = lpad(lower(F.hex("fingerprint")), 16, "0").alias("fingerprint")
    return near_duplicates(_read_texts(spark, folder)).select(
        "doc_id", fingerprint_hex, "component_id"
    )


def language_id(spark: SparkSession, folder: str) -> DataFrame:
    """Predict each document's language, holding out 25% of the documents from training."""
    docs = read_table(spark, folder, "documents")
    held_out = _in_fold(2, folds=4)
    predictions_df = identify_languages(
        _read_texts(spark, folder), fit_language_model(docs.filter(~held_out))
    )
    return predictions_df.select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score"
    )


def secret_scan(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's secret spans, with counts and a digest of known-pattern matches.

    The span of an assignment runs from its name to the end of its value.
    """

    def count_secrets(kind: str) -> Column:
        return size(F.filter("secrets", lambda span: span["kind"] == kind)).cast("long")

    known_secrets = F.filter(
        "secrets", lambda span: span["kind"] != CANDIDATE_PATTERN.kind
    )
    return find_secrets(_read_texts(spark, folder), whole_matches=True).select(
        "doc_id",
        *(
            count_secrets(pattern.kind).alias(f"n_{pattern.kind}")
            for pattern in KNOWN_SECRET_PATTERNS
        ),
        sha2(_format_spans(known_secrets, "kind", "start", "end"), 256).alias(
            "base_sha256"
        ),
        _format_spans(col("secrets"), "kind", "start", "end").alias("spans"),
    )


def get_expected_sql(job_name: str) -> str:
    """Load the DuckDB reference query for the job's columns that can be expressed in SQL."""
    return (resources.files(__package__) / "sql" / f"{job_name}.sql").read_text("utf-8")


def _read_texts(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "documents").select("doc_id", "text")


def _in_fold(fold: int, folds: int) -> Column:
    """Check whether the CRC32 of ``doc_id`` assigns it to ``fold``. Null IDs belong to no fold."""
    return (crc32(col("doc_id").cast("string").cast("binary")) % folds).eqNullSafe(fold)


def _format_spans(spans: Column, *fields: str) -> Column:
    """Format spans as a comma-separated string, joining each span's fields with colons."""
    entries = transform(
        spans, lambda span: concat_ws(":", *(span[name] for name in fields))
    )
    return array_join(entries, ",")
