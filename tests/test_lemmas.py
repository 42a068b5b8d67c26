from fieldlens.operators.lemmas import learn_suffix_rules, infer_lemmas
from fieldlens.plans.lyrics import unlisted
from fieldlens.runtime import create_local_df
from tests.support import append_rows, collect_sorted_rows

LEMMA_BY_FORM = {
    "walked": "walk",
    "talked": "talk",
    "baked": "bake",
    "tried": "try",
    "lied": "lie",
    "went": "go",
    "run": "running",
    "café": "café",
    "": "nothing",
}


def test_infer_lemmas_prefers_longest_suffix_then_highest_support(spark, at_scale):
    expected = [
        ("", "", "", 0),
        ("begun", "begunning", "un", 1),
        ("cafe", "cafe", "", 0),
        ("faked", "fake", "aked", 1),
        ("parked", "park", "ked", 2),
        ("sent", "sent", "", 0),
        ("spied", "spie", "ied", 1),
        ("thé", "thé", "é", 1),
        ("underwent", "undergo", "went", 1),
        ("went", "went", "", 0),
        ("z" * 50_000 + "ed", "z" * 50_000, "ed", 2),
    ]
    rules = learn_suffix_rules(
        create_local_df(spark, LEMMA_BY_FORM.items(), "form string, lemma string")
    )
    assert (
        collect_sorted_rows(
            infer_lemmas(
                create_local_df(spark, [row[:1] for row in expected], "word string"),
                rules,
            )
        )
        == expected
    )


def test_most_held_out_forms_are_lemmatized_correctly(spark, small_dir):
    totals = unlisted.lemma_guess_accuracy(spark, small_dir).toPandas().sum()
    assert (
        totals.n_right > 0.5 * totals.n_forms
        and totals.n_right > 2 * totals.n_right_unchanged
    )


def test_cleaning_uses_inferred_lemmas_with_sufficient_support(spark, tmp_path):
    append_rows(
        tmp_path,
        "lexicon",
        [
            {"entry_no": n, "form": form, "lemma": LEMMA_BY_FORM[form]}
            for n, form in enumerate(LEMMA_BY_FORM)
        ],
    )
    data_dir = append_rows(
        tmp_path, "track_files", [{"file_id": 1, "file_text": "Parked, tried, faked"}]
    )
    assert collect_sorted_rows(
        unlisted.clean_lyrics_with_guesses(spark, data_dir), "clean_text"
    ) == [("park try faked",)]
