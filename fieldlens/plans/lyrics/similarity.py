"""Word vectors and word similarity for the lyrics corpus.

Jobs with the same ``out_dir`` share the vectors in its ``word_model``, which is retrained if the songs change.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    broadcast,
    coalesce,
    col,
    collect_list,
    desc,
    explode,
    lit,
    sort_array,
    struct,
)

from fieldlens.models.projection import compute_mds_layout
from fieldlens.models.svd import fit_randomized_pca
from fieldlens.models.word_vectors import DIMENSION, train_word_vectors
from fieldlens.operators.corpus import (
    MAX_FEATURES,
    count_terms,
    compute_tfidf,
    get_top_terms,
)
from fieldlens.operators.joins import join_lookup
from fieldlens.operators.neighbor_graph import run_nn_descent
from fieldlens.operators.neighbors import find_cosine_neighbors
from fieldlens.operators.shaping import create_names_df
from fieldlens.plans.lyrics.terms import SONG_KEY, corpus_statistics, extract_song_terms
from fieldlens.runtime import materialize, run_concurrently, create_local_df
from fieldlens.sources.store import Store
from fieldlens.sources.tables import read_table

NUM_SIMILAR_WORDS = 5
NUM_PROJECTED_TERMS = 15
# Default query words: Russian for "brother", "I smoke", "smoke" and "cold".
DEFAULT_QUERY_WORDS = ("брат", "курю", "дым", "холодный")
NUM_FREQUENT_QUERY_WORDS = 10
THESAURUS_RECALL = 0.95
WORD_MODEL = "word_model"


def lyrics_word_vectors(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Train a skip-gram vector for every recurring term.

    If ``out_dir`` is set, the vectors are saved as ``word_model`` for other lyrics jobs, and interrupted runs resume.
    """
    return _vectors_of(materialize(extract_song_terms(spark, data_dir)), out_dir)


def nearest_vectors(
    spark: SparkSession, data_dir: str, k: int = NUM_SIMILAR_WORDS, dimension: int = 64
) -> DataFrame:
    """Find each stored embedding's ``k`` nearest neighbors by cosine similarity. Invalid vectors get rank 0."""
    vectors_df = read_table(spark, data_dir, "embeddings").selectExpr(
        "vec_id AS id", "embedding AS vector"
    )
    return find_cosine_neighbors(
        vectors_df, vectors_df, k, dimension
    ).withColumnRenamed("id", "vec_id")


def lyrics_similar_words(
    spark: SparkSession,
    data_dir: str,
    probes: Sequence[str] = DEFAULT_QUERY_WORDS,
    frequent: int = NUM_FREQUENT_QUERY_WORDS,
    out_dir: str | None = None,
) -> DataFrame:
    """Return the five most similar terms, with both vectors, for the ``probes`` and the most ``frequent`` terms.

    An out-of-vocabulary word gets a single row with rank 0.
    """
    corpus = materialize(extract_song_terms(spark, data_dir))
    vectors_df = _vectors_of(corpus, out_dir).select("term", "vector")
    frequent_terms_df = (
        count_terms(corpus).orderBy(desc("n"), "term").limit(frequent).select("term")
    )
    neighbors_df = find_similar_words(
        frequent_terms_df.union(create_names_df(spark, "term", probes)).distinct(),
        vectors_df,
    )
    result_df = materialize(neighbors_df.toDF("probe", "rank", "neighbor", "cosine"))
    # Fetch the few output vectors in one scan with a broadcast semi join, so the vocabulary is not copied or shuffled.
    result_terms_df = result_df.select(
        explode(array("probe", "neighbor")).alias("term")
    )
    result_vectors_df = materialize(
        vectors_df.join(broadcast(result_terms_df), "term", "left_semi")
    )
    for join_key in ("probe", "neighbor"):
        result_df = result_df.join(
            result_vectors_df.toDF(join_key, f"{join_key}_vector"), join_key, "left"
        )
    return result_df.select(
        "probe", "rank", "neighbor", "cosine", "probe_vector", "neighbor_vector"
    )


def lyrics_thesaurus(
    spark: SparkSession,
    data_dir: str,
    recall: float = THESAURUS_RECALL,
    out_dir: str | None = None,
) -> DataFrame:
    """Find five approximate nearest neighbors for every term, running NN-descent until it reaches the target ``recall``."""
    vectors_df = lyrics_word_vectors(spark, data_dir, out_dir).select(
        col("term").alias("id"), "vector"
    )
    neighbors_df = run_nn_descent(vectors_df, NUM_SIMILAR_WORDS, DIMENSION, recall).rows
    neighbor_lists_df = neighbors_df.groupBy("id").agg(
        collect_list(struct("rank", "neighbor_id", "cosine")).alias("similar")
    )
    sorted_neighbors = sort_array(coalesce("similar", array()))
    return vectors_df.join(neighbor_lists_df, "id", "left").select(
        col("id").alias("term"),
        "vector",
        sorted_neighbors.neighbor_id.alias("similar_terms"),
        sorted_neighbors.cosine.alias("cosines"),
    )


def lyrics_word_map(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Project the top 15 TF-IDF terms that have a vector to 2D, keeping similar words close together."""
    return word_map(
        *_compute_scores_and_vectors(
            materialize(extract_song_terms(spark, data_dir)), out_dir
        )
    )


def lyrics_vocabulary_map(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Project every word vector onto the first two principal components and report their explained variance."""
    return project_vectors_2d(lyrics_word_vectors(spark, data_dir, out_dir))


def analyse_lyrics(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    probes: Sequence[str] = DEFAULT_QUERY_WORDS,
) -> DataFrame:
    """Rank the top terms by TF-IDF, each with its five most similar words.

    Also writes ``word_counts`` per song, ``corpus_statistics``, ``term_scores`` for a word cloud, the
    ``word_map``, and ``probe_words``: the nearest neighbors of ``probes``, with out-of-vocabulary words flagged.
    """
    corpus = materialize(extract_song_terms(spark, data_dir))
    scores_df, vectors_df = _compute_scores_and_vectors(corpus, out_dir)
    queries_df = create_names_df(spark, "term", set(probes))
    neighbors_df = materialize(
        find_similar_words(
            scores_df.select("term").union(queries_df).distinct(), vectors_df
        )
    )
    outputs = {
        "word_counts": corpus.select(
            *SONG_KEY, "words_before", F.size("terms").alias("words_after")
        ),
        "corpus_statistics": corpus_statistics(corpus),
        "term_scores": scores_df,
        "word_map": word_map(scores_df, vectors_df),
        "probe_words": neighbors_df.join(queries_df, "term").withColumn(
            "has_vector", col("rank") > 0
        ),
    }
    Store.open(spark, out_dir).write_all(outputs)

    sorted_neighbors = array_compact(
        sort_array(collect_list(struct("rank", "similar_term")))["similar_term"]
    )
    return scores_df.join(
        neighbors_df.groupBy("term").agg(sorted_neighbors.alias("similar_terms")),
        "term",
    )


def find_similar_words(
    words_df: DataFrame, vectors_df: DataFrame, k: int = NUM_SIMILAR_WORDS
) -> DataFrame:
    """Return ``(term, rank, similar_term, cosine)`` for a small set of terms; out-of-vocabulary terms get rank 0."""
    candidates_df = vectors_df.select(col("term").alias("id"), "vector")
    query_ids_df = materialize(words_df.select(col("term").alias("id")))
    queries_df = materialize(
        query_ids_df.join(
            join_lookup(candidates_df, query_ids_df, "id", "left_semi"), "id", "left"
        )
    )
    return find_cosine_neighbors(
        queries_df, candidates_df, k, DIMENSION, method="scan"
    ).toDF("term", "rank", "similar_term", "cosine")


def word_map(
    scores_df: DataFrame, vectors_df: DataFrame, size: int = NUM_PROJECTED_TERMS
) -> DataFrame:
    """Compute a 2D MDS layout of the top ``size`` terms that have a vector, with distances reflecting cosine similarity."""
    top_rows = scores_df.join(vectors_df, "term").orderBy("rank").limit(size).collect()
    unit_vectors = np.array(
        [np.divide(row.vector, np.linalg.norm(row.vector)) for row in top_rows]
    )
    positions = compute_mds_layout(unit_vectors).tolist() if top_rows else []
    rows = [
        (row.term, row.rank, row.score, *position)
        for row, position in zip(top_rows, positions, strict=True)
    ]
    return create_local_df(
        scores_df.sparkSession,
        rows,
        "term string, rank int, score double, x double, y double",
    )


def project_vectors_2d(vectors_df: DataFrame) -> DataFrame:
    """Add PCA coordinates ``x`` and ``y`` and their explained variance ratios to materialized rows with a ``vector``."""
    pca = fit_randomized_pca(vectors_df)
    output_cols = ("x", "y", "explained_1", "explained_2")
    if pca is None:
        return vectors_df.withColumns(dict.fromkeys(output_cols, lit(0.0)))
    coordinates = [pca.coordinate_of(axis, "vector") for axis in range(2)]
    return vectors_df.withColumns(
        dict(
            zip(
                output_cols, [*coordinates, *map(lit, pca.shares.tolist())], strict=True
            )
        )
    )


def _vectors_of(corpus: DataFrame, out_dir: str | None) -> DataFrame:
    return train_word_vectors(
        corpus,
        store=(
            Store.open(corpus.sparkSession, out_dir).child(WORD_MODEL)
            if out_dir
            else None
        ),
    )


def _compute_scores_and_vectors(
    corpus: DataFrame, out_dir: str | None
) -> list[DataFrame]:
    def compute_scores() -> DataFrame:
        return materialize(
            get_top_terms(compute_tfidf(corpus, SONG_KEY), MAX_FEATURES).select(
                "term", "rank", "score"
            )
        )

    return run_concurrently(
        corpus.sparkSession, [compute_scores, lambda: _vectors_of(corpus, out_dir)]
    )
