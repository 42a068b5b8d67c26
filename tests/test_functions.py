from statistics import NormalDist

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import bround, col, lit, when

from fieldlens.functions.distributions import (
    normal_quantile,
    normal_upper_tail,
    t_two_sided_p_value,
)
from fieldlens.functions.text import count_words, strip_space, tokenize
from fieldlens.functions.values import exact_mean
from fieldlens.runtime import create_local_df


def evaluate_column_function(spark, function, inputs, data_type="string"):
    df = create_local_df(spark, [(value,) for value in inputs], f"x {data_type}")
    return dict(df.select("x", function(col("x"))).collect())


def test_text_functions_handle_unicode(spark):
    text = "\N{NO-BREAK SPACE}Ёж_ик, Él ab12cd\N{EM SPACE}я\n"
    assert evaluate_column_function(spark, tokenize, [text]) == {
        text: ["ёж_ик", "él", "ab", "cd"]
    }
    assert evaluate_column_function(spark, count_words, [text]) == {text: 4}
    assert evaluate_column_function(spark, strip_space, [text, " \t"]) == {
        text: text[1:-1],
        " \t": "",
    }


def test_exact_mean_respects_half_up_and_half_even_rounding(spark):
    mean = exact_mean(when(col("id") == 0, 2).otherwise(1))
    assert [
        float(x)
        for x in spark.range(200).agg(F.round(mean, 2), bround(mean, 2)).first()
    ] == [1.01, 1.0]


def test_normal_distribution(spark):
    probabilities = [1e-12, 0.001, 0.02425, 0.3, 0.5, 0.975, 0.99999]
    assert evaluate_column_function(
        spark, normal_quantile, probabilities, "double"
    ) == pytest.approx({p: NormalDist().inv_cdf(p) for p in probabilities})
    assert evaluate_column_function(
        spark, normal_upper_tail, [1.959964, None], "double"
    ) == pytest.approx({1.959964: 0.025, None: None})


@pytest.mark.parametrize(
    ("degrees_of_freedom", "critical"), [(1, 12.7062), (10, 2.228139), (1e9, 1.959964)]
)
def test_student_t_p_values_match_published_critical_values(
    spark, degrees_of_freedom, critical
):
    p_values = evaluate_column_function(
        spark,
        lambda t: t_two_sided_p_value(t, lit(degrees_of_freedom)),
        [critical, -critical, 0.0],
        "double",
    )
    assert p_values == pytest.approx(
        {critical: 0.05, -critical: 0.05, 0.0: 1.0}, rel=1e-5
    )
