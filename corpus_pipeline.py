"""Convert raw documents to training token IDs: filter, deduplicate, decontaminate and encode.

Each stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` is the input table directory, and processes the full output
of the previous stage. All stages except the last preserve their input columns, regardless of column names.

Line deduplication can break up near-duplicates and leaked benchmark items. The two stages that follow it therefore
check both the current text of each document and its original text in the ``documents`` table.

Every stage processes full texts of any length and returns no rows for empty input. Rows with a null ID cannot be
ordered, so both deduplication stages pass them through unchanged. Exact duplicate rows count as one document and are
kept or dropped together.

    spark-submit corpus_pipeline.py DATA_DIR OUT_DIR
"""

from __future__ import annotations

import argparse
import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import length, size, struct, to_json, xxhash64

from fieldlens.llm import decontamination, jobs, line_dedup, near_dedup, quality
from fieldlens.llm.columns import named
from fieldlens.llm.scratch import broadcast_ids_if_small, materialize
from fieldlens.llm.uncut import find_original_texts
from fieldlens.session import build_session
from fieldlens.sources.store import Store
from fieldlens.sources.tables import read_table

log = logging.getLogger("fieldlens.corpus_pipeline")


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail a quality rule, including those with null or empty text."""
    return quality.filter_by_quality(docs)


def dedup_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove near-duplicates of earlier lines, drop documents that become too short, and recompute ``n_chars``.

    Null texts and texts without words have no lines to remove and are kept.
    """
    deduped_df = line_dedup.drop_repeated_lines(docs, min_words=quality.MIN_WORDS)
    if "n_chars" not in docs.columns:
        return deduped_df
    return deduped_df.withColumn(
        "n_chars", length("text").cast(docs.schema["n_chars"].dataType)
    )


def dedup_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the first document in each group of near-duplicates.

    Near-duplicates have a five-word shingle similarity of at least 0.8 in their current or original text. Null texts
    and texts without words never match and are kept.
    """
    return near_dedup.drop_near_duplicates(
        docs, versions=find_original_texts(docs, jobs.read_documents(spark, sf_dir))
    )


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents whose current or original text contains a ``benchmark`` item. Null and empty texts are kept."""
    benchmark_df = read_table(spark, sf_dir, "benchmark")
    original_df = find_original_texts(docs, jobs.read_documents(spark, sf_dir))
    contaminated_df = materialize(
        decontamination.find_benchmark_matches(original_df, benchmark_df).filter(
            size("matches") > 0
        )
    )
    remaining_df = docs.join(
        broadcast_ids_if_small(contaminated_df), "doc_id", "left_anti"
    ).select(*map(named, docs.columns))
    return decontamination.drop_contaminated(remaining_df, benchmark_df)


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Encode each document as packed token IDs, with digests of the IDs and of the decoded text.

    Null or empty text produces no tokens.
    """
    return jobs.encode_with_digests(docs)


STAGES = [
    ("quality_rules", filter_quality),
    ("line_dedup", dedup_lines),
    ("near_dedup", dedup_documents),
    ("decontamination", decontaminate),
    ("bpe_encoding", encode),
]


def run(spark: SparkSession, sf_dir: str, out_dir: str | None = None) -> DataFrame:
    """Run all stages on the ``documents`` table and return the output of the final stage.

    Each stage is checkpointed to Parquet under its name and read back. Passing the ``out_dir`` of an interrupted run
    skips the completed stages if the documents and benchmark are unchanged. Otherwise the pipeline restarts.
    """
    store = Store.open(spark, out_dir)
    fingerprints = _table_fingerprints(spark, sf_dir) if out_dir else {}
    progress = store.read_parameters("progress") if store.has("progress") else {}
    n_completed = progress["finished"] if progress.get("inputs") == fingerprints else 0
    docs = read_table(spark, sf_dir, "documents")
    for stage_index, (name, stage) in enumerate(STAGES):
        log.info(
            "%s: %s",
            name,
            "finished earlier" if stage_index < n_completed else "running",
        )
        if stage_index >= n_completed:
            store.write_parameters(
                "progress", {"inputs": fingerprints, "finished": stage_index}
            )
            store.write(name, stage(spark, jobs.repartition_if_small(docs), sf_dir))
        docs = store.read(name)
    store.write_parameters(
        "progress", {"inputs": fingerprints, "finished": len(STAGES)}
    )
    return docs


def _table_fingerprints(spark: SparkSession, sf_dir: str) -> dict[str, str]:
    """Return each input table's schema and a checksum that is independent of row order and file layout."""
    checksum = F.sum(xxhash64(to_json(struct("*"))).cast("decimal(38,0)"))
    tables = {
        name: read_table(spark, sf_dir, name) for name in ("documents", "benchmark")
    }
    return {
        name: f"{table.schema.simpleString()} {table.agg(checksum).first()[0]}"
        for name, table in tables.items()
    }


if __name__ == "__main__":
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument(
        "data_dir", help="the folder with documents.parquet and benchmark.parquet"
    )
    parser.add_argument(
        "out_dir",
        help="a new folder for the stages' tables, or that of a run to resume",
    )
    options = parser.parse_args()
    logging.basicConfig(format="%(levelname)s %(name)s: %(message)s")
    logging.getLogger("fieldlens").setLevel(logging.INFO)
    run(build_session(), options.data_dir, options.out_dir)
