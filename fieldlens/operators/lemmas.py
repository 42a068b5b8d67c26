"""Lemmatization of out-of-vocabulary words using suffix rules learned from a lexicon.

Each known form defines a rule: after the longest prefix shared with its lemma, replace the form's suffix with the
lemma's. The form supports that rule for each of its suffixes that includes the whole replaced part. An unknown word
uses the best-supported rule for its longest matching suffix. Rules are a DataFrame, applied by an equi-join on suffix.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat,
    count,
    explode,
    greatest,
    least,
    left,
    lit,
    max_by,
    min_by,
    right,
    sequence,
    struct,
    substr,
    transform,
    when,
)

from fieldlens.operators.joins import join_lookup
from fieldlens.runtime import materialize


def select_primary_lemmas(lexicon_df: DataFrame) -> DataFrame:
    """Return ``(form, lemma)`` from the entry with the lowest ``entry_no`` for each form."""
    return lexicon_df.groupBy("form").agg(min_by("lemma", "entry_no").alias("lemma"))


def learn_suffix_rules(forms_df: DataFrame) -> DataFrame:
    """Learn the best ``replacement`` and its ``support`` count per ``ending`` from distinct ``(form, lemma)`` rows.

    Ties in support go to the rule that produces the smaller lemma in code-point order.
    """
    form = col("form")
    lemma = col("lemma")
    form_length = F.length("form")
    prefix_lengths = sequence(lit(0), least(form_length - 1, F.length(lemma)))
    stem_lengths = F.filter(
        prefix_lengths, lambda length: left(form, length) == left(lemma, length)
    )
    stems_df = forms_df.filter(form_length > 0).select(
        "form", "lemma", explode(stem_lengths).alias("stem")
    )
    suffix, replacement = (substr(word, col("stem") + 1) for word in (form, lemma))
    support_df = stems_df.groupBy(
        suffix.alias("ending"), replacement.alias("replacement")
    ).agg(count("*").alias("support"))
    best_replacement = min_by("replacement", struct(-col("support"), "replacement"))
    return support_df.groupBy("ending").agg(
        best_replacement.alias("replacement"), F.max("support").alias("support")
    )


def infer_lemmas(words_df: DataFrame, rules_df: DataFrame) -> DataFrame:
    """Add ``lemma``, ``ending`` and ``support`` to rows with a unique ``word``, using :func:`learn_suffix_rules` output.

    The matched suffix is always shorter than the word. A word with no matching rule is its own lemma, with an empty
    ``ending`` and a ``support`` of 0.
    """
    rules_df = materialize(rules_df)
    max_suffix_length = rules_df.agg(F.max(F.length("ending"))).first()[0] or 0
    suffix_lengths = sequence(
        lit(0), greatest(least(F.length("word") - 1, lit(max_suffix_length)), lit(0))
    )
    suffixes_df = words_df.withColumn(
        "ending",
        explode(transform(suffix_lengths, lambda length: right("word", length))),
    )
    has_rule = col("support").isNotNull()
    longest_match = max_by(
        struct("ending", "replacement", "support"), when(has_rule, F.length("ending"))
    )
    matched_df = (
        join_lookup(suffixes_df, rules_df, "ending")
        .groupBy(*words_df.columns)
        .agg(longest_match.alias("_rule"))
    )
    filled_df = matched_df.select(*words_df.columns, "_rule.*").fillna(
        {"ending": "", "replacement": "", "support": 0}
    )
    return filled_df.select(
        *words_df.columns, _replace_suffix().alias("lemma"), "ending", "support"
    )


def _replace_suffix() -> Column:
    return concat(left("word", F.length("word") - F.length("ending")), "replacement")
