"""Lemma inference for out-of-vocabulary (OOV) words: those in the lyrics but not in the lexicon."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, count_if, explode, length

from fieldlens.functions.text import tokenize
from fieldlens.operators.lemmas import (
    learn_suffix_rules,
    infer_lemmas,
    select_primary_lemmas,
)
from fieldlens.operators.splitting import train_test_split
from fieldlens.plans.lyrics.terms import (
    build_cleaned_songs,
    split_into_songs,
    extract_song_terms,
)
from fieldlens.runtime import materialize, repartition_small_scan
from fieldlens.sources.tables import read_table


def guess_unlisted_lemmas(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer a lemma for each OOV word in the lyrics using suffix rules learned from the lexicon."""
    lexicon_df = read_table(spark, data_dir, "lexicon")
    songs_df = split_into_songs(
        repartition_small_scan(read_table(spark, data_dir, "track_files"), "file_id")
    )
    word_counts_df = (
        songs_df.select(explode(tokenize(col("text"))).alias("word"))
        .groupBy("word")
        .agg(count("*").alias("n"))
    )
    oov_df = word_counts_df.join(
        lexicon_df.select(col("form").alias("word")).distinct(), "word", "left_anti"
    )
    return infer_lemmas(
        materialize(oov_df), learn_suffix_rules(select_primary_lemmas(lexicon_df))
    )


def lemma_guess_accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate lemma inference on a 20% holdout of the lexicon forms, reporting accuracy by suffix length.

    ``n_right_unchanged`` is the identity baseline: the number of forms that already equal their lemma.
    """
    forms_df = train_test_split(
        materialize(select_primary_lemmas(read_table(spark, data_dir, "lexicon"))),
        "form",
    ).rows
    test_df = forms_df.filter("is_test").selectExpr("form AS word", "lemma AS listed")
    predictions_df = infer_lemmas(
        test_df, learn_suffix_rules(forms_df.filter("NOT is_test"))
    )
    n_correct = count_if(col("lemma") == col("listed"))
    return predictions_df.groupBy(length("ending").alias("ending_length")).agg(
        count("*").alias("n_forms"),
        n_correct.alias("n_right"),
        count_if(col("word") == col("listed")).alias("n_right_unchanged"),
        (n_correct / count("*")).alias("accuracy"),
    )


def clean_lyrics_with_guesses(
    spark: SparkSession, data_dir: str, min_support: int = 2
) -> DataFrame:
    """Clean each song, also lemmatizing OOV words whose suffix rule is supported by at least ``min_support`` forms."""
    inferred_df = guess_unlisted_lemmas(spark, data_dir).filter(
        col("support") >= min_support
    )
    new_entries_df = inferred_df.selectExpr("0L AS entry_no", "word AS form", "lemma")
    lexicon_df = read_table(spark, data_dir, "lexicon").unionByName(
        new_entries_df, allowMissingColumns=True
    )
    return build_cleaned_songs(extract_song_terms(spark, data_dir, lexicon_df))
