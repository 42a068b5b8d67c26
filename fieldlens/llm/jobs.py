"""Jobs that run the operators on a data directory's ``documents``, ``pages``, ``benchmark`` and ``labels`` tables."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array_max, coalesce, lit, sha2, size

from fieldlens.llm import (
    bpe,
    decontamination,
    filter_audit,
    importance,
    line_dedup,
    lm_scoring,
    near_dedup,
    pii,
    quality,
    substring_dedup,
    token_counts,
    toxicity,
    warc,
)
from fieldlens.runtime import materialize
from fieldlens.sources.store import Store
from fieldlens.sources.tables import read_table

# Spark redacts any config value whose key contains "secret" from logs and config listings.
PII_SECRET_CONF = "spark.fieldlens.pii.secret"
_SMALL_TABLE_BYTES = 64 << 20

log = logging.getLogger(__name__)


def encode_documents(
    spark: SparkSession, data_dir: str, ranks_file: str | None = None
) -> DataFrame:
    """Round-trip each document through byte-level BPE and return digests of the token ids and the decoded text."""
    return encode_with_digests(read_documents(spark, data_dir), ranks_file).drop(
        "token_ids"
    )


def assess_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute quality metrics for each document and flag whether it passes the quality rules."""
    # When several rules fail, rejected_by depends on measured timings, so drop it to keep the report deterministic.
    return quality.assess_documents(read_documents(spark, data_dir)).drop("rejected_by")


def find_benchmark_leaks(
    spark: SparkSession, data_dir: str, threshold: float = 0.8
) -> DataFrame:
    """Flag benchmark contamination per document, with the matched items and the highest containment score."""
    benchmark = read_table(spark, data_dir, "benchmark")
    return decontamination.find_benchmark_matches(
        read_documents(spark, data_dir), benchmark, threshold
    ).select(
        "doc_id",
        (size("matches") > 0).alias("contaminated"),
        coalesce(array_max("matches.containment"), lit(0.0)).alias("containment"),
        "matches",
    )


def remove_repeated_passages(
    spark: SparkSession, data_dir: str, min_bytes: int = 50
) -> DataFrame:
    """Remove substrings that occur in an earlier document, and return removal counts and a digest of the remainder."""
    return substring_dedup.remove_duplicate_substrings(
        read_table(spark, data_dir, "documents"), min_bytes
    ).select(
        "doc_id",
        "n_bytes",
        "n_removed",
        size("spans").cast("bigint").alias("n_spans"),
        sha2("kept", 256).alias("kept_sha256"),
    )


def remove_repeated_lines(
    spark: SparkSession, data_dir: str, threshold: float = 0.8
) -> DataFrame:
    """Remove from each document the lines that are word-level near duplicates of an earlier line."""
    return line_dedup.dedup_lines(read_documents(spark, data_dir), threshold)


def pseudonymize_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replace the PII in each document with pseudonyms.

    Set ``spark.fieldlens.pii.secret`` to your key. If it is unset, a key is derived from all the texts, so the
    pseudonyms are reproducible only for this exact table.
    """
    key = spark.conf.get(PII_SECRET_CONF, None)
    docs = read_documents(spark, data_dir)
    if not key:
        log.warning(
            "%s is not set; these stand-ins will not match those of any other table",
            PII_SECRET_CONF,
        )
    return pii.pseudonymize(docs, key or pii.derive_corpus_key(docs))


def archive_pages(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write all pages to WARC files under ``archives``, then read them back and return an index of their records."""
    archive_dir = warc.write_archives(
        read_table(spark, data_dir, "pages"), Store.open(spark, out_dir)
    )
    index = warc.index_pages(warc.read_archives(spark, archive_dir))
    return index.select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to", "url"
    )


def count_document_tokens(
    spark: SparkSession, data_dir: str, model_file: str | None = None
) -> DataFrame:
    """Count the tokens in each document using unigram tokenization with a SentencePiece vocabulary."""
    return token_counts.count_tokens(read_documents(spark, data_dir), model_file)


def score_against_good_documents(
    spark: SparkSession, data_dir: str, order: int = 2
) -> DataFrame:
    """Score each document with a language model trained on those labelled good and non-toxic. Lower is better."""
    good_labels = read_table(spark, data_dir, "labels").filter(
        "quality = 1 AND toxic = 0"
    )
    return lm_scoring.score_documents(
        read_table(spark, data_dir, "documents"), good_labels, order
    )


def group_near_duplicates(
    spark: SparkSession, data_dir: str, threshold: float = 0.85, shingle_words: int = 3
) -> DataFrame:
    """Assign each document to a near-duplicate group and mark the first document in each group as kept."""
    return near_dedup.find_duplicate_groups(
        read_documents(spark, data_dir), threshold, shingle_words
    )


def score_toxicity(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    max_labels: int = toxicity.MAX_LABELS,
) -> DataFrame:
    """Train a toxicity classifier on the 80% training split of the labels and score every document.

    Training is capped at approximately ``max_labels`` labels. The model is saved as ``toxicity_model``.
    """
    train_labels = read_table(spark, data_dir, "labels").filter(~toxicity.is_held_out())
    examples = toxicity.get_labelled_texts(
        read_table(spark, data_dir, "documents"), train_labels, max_labels=max_labels
    )
    model = toxicity.ToxicityModel.fit(examples)
    model.save(Store.open(spark, out_dir))
    scores = model.score(read_documents(spark, data_dir))
    return scores.select(
        "doc_id", toxicity.is_held_out().alias("held_out"), "score", "predicted"
    )


def audit_filter_orders(
    spark: SparkSession, data_dir: str, part: str = "source"
) -> DataFrame:
    """Report removal and label counts per source at each step of all 120 orders of the five filters."""
    return filter_audit.audit_filters(
        read_documents(spark, data_dir),
        read_table(spark, data_dir, "labels"),
        part=part,
    )


def resample_towards_benchmark(
    spark: SparkSession,
    data_dir: str,
    percent: int = 10,
    max_n: int = 1,
    seed: int = 2024,
) -> DataFrame:
    """Weight each document by n-gram similarity to the benchmark and sample ``percent`` of them by weight."""
    target = read_table(spark, data_dir, "benchmark")
    return importance.resample(
        read_documents(spark, data_dir),
        target,
        percent,
        importance.NgramHasher(max_n),
        seed=seed,
    )


def encode_with_digests(docs: DataFrame, ranks_file: str | None = None) -> DataFrame:
    """Return packed ``token_ids``, the token count, and SHA-256 digests of the ids and the decoded text."""
    return bpe.encode_and_decode(docs, bpe.Vocabulary.load(ranks_file)).select(
        "doc_id",
        "n_tokens",
        sha2("token_ids", 256).alias("ids_sha256"),
        sha2("decoded", 256).alias("decoded_sha256"),
        "token_ids",
    )


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the ``documents`` table, repartitioning it if small to parallelize expensive per-row processing."""
    return repartition_if_small(read_table(spark, data_dir, "documents"))


def repartition_if_small(df: DataFrame) -> DataFrame:
    """Repartition a small table across all cores if it has fewer files than cores; otherwise return it unchanged."""
    n_cores = df.sparkSession.sparkContext.defaultParallelism
    is_small = (
        int(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())
        <= _SMALL_TABLE_BYTES
    )
    # Materialize so that the optimiser cannot push an expensive filter below the repartition.
    return (
        materialize(df.repartition(n_cores))
        if is_small and len(df.inputFiles()) < n_cores
        else df
    )
