"""Term extraction and TF-IDF weighting for raw text. Documents are identified by their ``keys`` columns."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_intersect,
    array_remove,
    coalesce,
    col,
    collect_list,
    concat,
    count_if,
    desc,
    explode,
    inline_outer,
    length,
    lit,
    log,
    map_from_arrays,
    min_by,
    nullif,
    posexplode,
    posexplode_outer,
    replace,
    size,
    sort_array,
    split,
    sqrt,
    struct,
    transform,
    when,
)

from fieldlens.functions.text import count_words, strip_space, tokenize
from fieldlens.operators.joins import join_lookup
from fieldlens.operators.ordering import top_k
from fieldlens.operators.vectors import squared_norm

MIN_TERM_LENGTH = 3
MAX_FEATURES = 50


def split_documents(
    files_df: DataFrame, text_col: str, delimiter_pattern: str
) -> DataFrame:
    """Split ``text_col`` on ``delimiter_pattern`` into trimmed, non-blank ``(document_no, text)`` rows."""
    segments = split(replace(col(text_col), lit("\r\n"), lit("\n")), delimiter_pattern)
    documents = array_remove(transform(segments, strip_space), "")
    other_cols = [name for name in files_df.columns if name != text_col]
    numbered_df = files_df.select(
        *other_cols, posexplode(documents).alias("document_no", "text")
    )
    return numbered_df.withColumn("document_no", col("document_no") + 1)


def build_term_table(lexicon_df: DataFrame, lemma_stop_list: str) -> DataFrame:
    """Build a lookup table that maps each ``form`` in the lexicon to its ``term``.

    The term is the form's most likely lemma. It is an empty string if the form is on any stop list
    or the lemma is on ``lemma_stop_list``.
    """
    stop_list = nullif(col("stop_list"), lit(""))
    forms_df = lexicon_df.groupBy("form").agg(
        min_by("lemma", "entry_no").alias("lemma"),
        (F.count(stop_list) > 0).alias("is_stop_form"),
    )
    stop_lemmas_df = (
        lexicon_df.filter(col("stop_list") == lemma_stop_list)
        .select(col("form").alias("lemma"))
        .distinct()
    )
    flagged_df = forms_df.join(
        stop_lemmas_df.withColumn("is_stop_lemma", lit(True)), "lemma", "left"
    )
    is_stop_word = col("is_stop_form") | col("is_stop_lemma").isNotNull()
    return flagged_df.select(
        "form", when(is_stop_word, "").otherwise(col("lemma")).alias("term")
    )


def extract_terms(
    documents_df: DataFrame, keys: Sequence[str], terms_df: DataFrame
) -> DataFrame:
    """Return one row per document with ``words_before`` and an ordered, possibly empty ``terms`` array.

    Words missing from ``terms_df`` (see :func:`build_term_table`) are used as terms unchanged.
    """
    tokenized_df = documents_df.select(
        *keys,
        count_words(col("text")).alias("words_before"),
        tokenize(col("text")).alias("forms"),
    )
    tokens_df = tokenized_df.select(
        *keys, "words_before", posexplode_outer("forms").alias("position", "form")
    )
    term = coalesce("term", "form")
    valid_term = when(
        length(term) >= MIN_TERM_LENGTH, struct("position", term.alias("term"))
    )
    ordered_terms = sort_array(collect_list(valid_term))["term"]
    return (
        join_lookup(tokens_df, terms_df, "form")
        .groupBy(*keys, "words_before")
        .agg(ordered_terms.alias("terms"))
    )


def count_terms(corpus_df: DataFrame) -> DataFrame:
    """Return the number of occurrences ``n`` of each term."""
    return (
        corpus_df.select(explode("terms").alias("term"))
        .groupBy("term")
        .agg(F.count("*").alias("n"))
    )


def compute_tfidf(
    corpus_df: DataFrame, keys: Sequence[str], max_features: int = MAX_FEATURES
) -> DataFrame:
    """Compute each document's ``term_count`` and L2-normalized TF-IDF ``weight`` for the most frequent terms.

    The IDF is ``ln((1 + N) / (1 + document frequency)) + 1``. MLlib's IDF omits the final 1, which would give zero
    weight to terms that occur in every document. ``corpus_df`` is scanned three times, so materialize it first.
    Only per-term totals are shuffled; documents are weighted within their own partitions.
    """
    idf = _compute_idf(corpus_df, max_features)
    vocabulary = lit(list(idf)).cast("array<string>")
    idf_map = map_from_arrays(vocabulary, lit(list(idf.values())).cast("array<double>"))

    def build_entry(term: Column) -> Column:
        count = (size("terms") - size(array_remove("terms", term))).cast("bigint")
        return struct(
            term.alias("term"),
            count.alias("term_count"),
            (count * idf_map[term]).alias("raw"),
        )

    documents_df = corpus_df.select(
        *keys,
        transform(array_intersect("terms", vocabulary), build_entry).alias("entries"),
    )
    with_norm_df = documents_df.withColumn("length", sqrt(squared_norm("entries.raw")))
    # Use an outer generator: for an inner one, Spark adds a filter that would evaluate the array a second time.
    entries_df = with_norm_df.select(*keys, "length", inline_outer("entries")).filter(
        "term IS NOT NULL"
    )
    return entries_df.select(
        *keys, "term", "term_count", (col("raw") / col("length")).alias("weight")
    )


def get_top_terms(weights_df: DataFrame, k: int) -> DataFrame:
    """Return the ``k`` terms with the highest total weight, along with their document frequency."""
    scores_df = weights_df.groupBy("term").agg(
        F.count("*").alias("n_documents"), F.sum("weight").alias("score")
    )
    # Round so that scores differing only by floating-point summation order are treated as ties.
    return top_k(scores_df, [F.round("score", 9).desc(), "term"], k)


def _compute_idf(corpus_df: DataFrame, max_features: int) -> dict[str, float]:
    # Append each document's distinct terms to its terms so one aggregation gives both term and document frequency.
    exploded_terms = posexplode(concat("terms", array_distinct("terms"))).alias(
        "position", "term"
    )
    is_occurrence = col("position") < col("length")
    frequencies_df = (
        corpus_df.select(size("terms").alias("length"), "terms")
        .select("length", exploded_terms)
        .groupBy("term")
        .agg(
            count_if(is_occurrence).alias("n"),
            count_if(~is_occurrence).alias("n_documents"),
        )
    )
    total_documents = corpus_df.select(count_if(size("terms") > 0)).scalar()
    idf = log((1 + total_documents) / (1 + col("n_documents"))) + 1
    return dict(
        frequencies_df.orderBy(desc("n"), "term")
        .limit(max_features)
        .select("term", idf)
        .collect()
    )
