"""Split lyrics files into songs, extract terms and compute TF-IDF weights."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    count,
    count_if,
    posexplode_outer,
    size,
    when,
    zeroifnull,
)

from fieldlens.models.word_vectors import MIN_COUNT
from fieldlens.operators.corpus import (
    extract_terms,
    split_documents,
    build_term_table,
    compute_tfidf,
    get_top_terms,
)
from fieldlens.runtime import materialize, get_shuffle_partition_count
from fieldlens.sources.tables import read_table

# Song header line: the Russian word for "song" followed by a number.
SONG_HEADER_PATTERN = r"Песня [0-9]+\n"
SONG_KEY = ("file_id", "song_no")
# Lemmas are Russian, so only the Russian stop word list applies to them.
LEMMA_STOPWORD_LANGUAGE = "ru"


def split_into_songs(files_df: DataFrame) -> DataFrame:
    """Split ``(file_id, file_text)`` rows into one ``(file_id, song_no, text)`` row per song."""
    return split_documents(
        files_df.select("file_id", "file_text"), "file_text", SONG_HEADER_PATTERN
    ).toDF(*SONG_KEY, "text")


def extract_song_terms(
    spark: SparkSession, data_dir: str, lexicon_df: DataFrame | None = None
) -> DataFrame:
    """Return ``(file_id, song_no, words_before, terms)`` for every song, including songs with no remaining terms."""
    lexicon_df = (
        read_table(spark, data_dir, "lexicon") if lexicon_df is None else lexicon_df
    )
    # Repartitioning by song reduces skew from long files and avoids a token-level shuffle when tokens are regrouped.
    songs_df = split_into_songs(read_table(spark, data_dir, "track_files")).repartition(
        get_shuffle_partition_count(spark), *SONG_KEY
    )
    return extract_terms(
        songs_df,
        SONG_KEY,
        materialize(build_term_table(lexicon_df, LEMMA_STOPWORD_LANGUAGE)),
    )


def build_cleaned_songs(corpus: DataFrame) -> DataFrame:
    """Return cleaned text and before/after word counts for the non-empty songs from :func:`extract_song_terms`."""
    return corpus.filter(size("terms") > 0).select(
        *SONG_KEY,
        array_join("terms", " ").alias("clean_text"),
        "words_before",
        size("terms").cast("bigint").alias("words_after"),
    )


def corpus_statistics(corpus: DataFrame) -> DataFrame:
    """Aggregate the output of :func:`extract_song_terms` into one row of song, word and vocabulary counts in one pass."""
    song_length = size("terms").alias("length")
    exploded_df = corpus.select(
        "words_before", song_length, posexplode_outer("terms").alias("position", "term")
    )
    is_song_start = zeroifnull("position") == 0
    term_stats_df = exploded_df.groupBy("term").agg(
        count_if(is_song_start).alias("songs"),
        F.sum(when(is_song_start, col("words_before"))).alias("words_before"),
        count("position").alias("n"),
        count_if(col("length") > 1).alias("n_with_context"),
    )
    return term_stats_df.agg(
        F.sum("songs").alias("n_songs"),
        F.sum(when(col("term").isNotNull(), col("songs"))).alias("n_kept_songs"),
        F.sum("words_before").alias("words_before"),
        F.sum("n").alias("words_after"),
        count("term").alias("n_terms"),
        count_if(col("n_with_context") >= MIN_COUNT).alias("vocabulary_size"),
    ).fillna(0)


def split_songs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split the lyrics files on their numbered headers into one row per song."""
    return split_into_songs(
        read_table(spark, data_dir, "track_files")
    ).withColumnRenamed("text", "song_text")


def clean_lyrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lemmatize each song and remove stop words, preserving word order. Songs with no remaining terms are dropped."""
    return build_cleaned_songs(extract_song_terms(spark, data_dir))


def lyrics_corpus_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count songs, words and vocabulary before and after cleaning."""
    return corpus_statistics(extract_song_terms(spark, data_dir))


def lyrics_tfidf(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute per-song TF-IDF weights for the 50 most frequent terms in the corpus."""
    return compute_tfidf(materialize(extract_song_terms(spark, data_dir)), SONG_KEY)


def lyrics_top_terms(spark: SparkSession, data_dir: str, limit: int = 10) -> DataFrame:
    """Rank the terms by their TF-IDF weight summed over all songs."""
    return get_top_terms(lyrics_tfidf(spark, data_dir), limit).withColumnRenamed(
        "n_documents", "n_songs"
    )
