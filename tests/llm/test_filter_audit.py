import re
from collections import Counter
from itertools import permutations

import pytest

from fieldlens.llm import filter_audit, jobs, jobs_sql
from fieldlens.runtime import create_local_df
from tests.llm.corpora import EDGE_CASE_TEXTS, random_text
from tests.support import (
    assert_same_rows,
    collect_sorted_rows,
    run_sql,
    session_settings,
)

DOCS = "doc_id bigint, text string, source string"
LABELS = "doc_id bigint, quality int, toxic int"


def get_failed_filter_codes(doc_id, text, rows):
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    earlier_texts = {
        other_text or ""
        for other_id, other_text, _ in rows
        if None not in (other_id, doc_id) and other_id < doc_id
    }
    failed_by_code = {
        "A": len(words) < 200,
        "B": 100 * len(set(words)) < 50 * len(words),
        "C": 100 * len(re.findall("[A-Z]", text)) > 2 * len(text),
        "D": re.search("[#$%&*|]", text),
        "E": text in earlier_texts,
    }
    return {code for code, failed in failed_by_code.items() if failed}


def apply_filter_permutations(rows, labels):
    high_quality_ids, toxic_ids = (
        {row[0] for row in labels if row[label_index] == 1} - {None}
        for label_index in (1, 2)
    )
    evaluated_docs = [
        (source or "", doc_id, get_failed_filter_codes(doc_id, text or "", rows))
        for doc_id, text, source in rows
    ]
    steps, shapley = [], Counter()
    for source_name in {source_name for source_name, _, _ in evaluated_docs}:
        for order in map("".join, permutations("ABCDE")):
            remaining, already_removed = [
                doc[1:] for doc in evaluated_docs if doc[0] == source_name
            ], []
            for step, code in enumerate(order, 1):
                removed, remaining = (
                    [doc for doc in remaining if (code in doc[1]) == failed]
                    for failed in (True, False)
                )
                overlap = sum(
                    code in failed_codes for _, failed_codes in already_removed
                ), sum(failed_codes == {code} for _, failed_codes in removed)
                removed_by_label = (
                    sum(doc_id in ids for doc_id, _ in removed)
                    for ids in (high_quality_ids, toxic_ids)
                )
                steps.append(
                    (
                        source_name,
                        order,
                        step,
                        len(remaining),
                        len(removed),
                        *overlap,
                        *removed_by_label,
                    )
                )
                shapley[source_name, code] += len(removed)
                already_removed += removed
    return sorted((*row, shapley[row[0], row[1][row[2] - 1]]) for row in steps)


def test_audit_matches_applying_every_filter_permutation(spark, at_scale):
    distinct_words = " ".join(f"w{i}" for i in range(100))
    boundary_texts = [
        random_text(199, 1),
        random_text(200, 1),
        f"{distinct_words} {distinct_words}",
        f"{distinct_words} {distinct_words} w0",
    ]
    boundary_texts += ["A" + "😀" * 49, "A" + "😀" * 48]
    texts = [
        *EDGE_CASE_TEXTS,
        *boundary_texts,
        random_text(60_000, 2) + "|",
        "A # " * 150,
        random_text(300, 3).upper(),
        random_text(300, 4),
    ]
    rows = [
        (doc_id, text, [None, "", "web", "it's {x}"][doc_id % 4])
        for doc_id, text in enumerate(texts * 3)
    ]
    rows += [
        (None, random_text(300, 4), "web"),
        (None, random_text(300, 5), "web"),
        *[(99, random_text(300, 5), "clean")] * 2,
    ]
    labels = [
        (doc_id, doc_id % 2, [0, 1, None][doc_id % 3]) for doc_id in range(45)
    ] + [(1, 1, 0), (None, 1, 1)]
    conflicting_columns = (
        f"1 AS `{name}`" for name in ("mask", "toxic", "part", "digest", "kept", "a.b")
    )
    docs = create_local_df(spark, rows, DOCS).selectExpr("*", *conflicting_columns)
    with session_settings(spark, {"spark.sql.cteRecursionRowLimit": 100}):
        result = filter_audit.audit_filters(
            docs.repartition(3), create_local_df(spark, labels, LABELS)
        )
    assert collect_sorted_rows(result) == apply_filter_permutations(rows, labels)


def test_supports_custom_filters(spark):
    docs = create_local_df(
        spark, [(1, "ad", "a"), (2, "ad", "a"), (3, "news", "a")], DOCS
    )
    labels = create_local_df(spark, [], LABELS)
    filters = {"X": lambda text, _: text == "ad"}
    result = filter_audit.audit_filters(docs, labels, filters, copy_filter="Y")
    expected = [("XY", 1, 2, 3), ("XY", 2, 0, 1), ("YX", 1, 1, 1), ("YX", 2, 1, 3)]
    assert (
        collect_sorted_rows(result, "filter_order", "step", "removed", "shapley")
        == expected
    )
    with pytest.raises(ValueError, match="one letter each"):
        filter_audit.audit_filters(docs, labels, filters, copy_filter="X")


def test_empty_input_returns_no_rows(spark):
    assert (
        filter_audit.audit_filters(
            create_local_df(spark, [], DOCS), create_local_df(spark, [], LABELS)
        ).count()
        == 0
    )


def test_job_matches_reference_sql(spark, medium_dir):
    assert_same_rows(
        jobs.audit_filter_orders(spark, medium_dir),
        run_sql(jobs_sql.FILTER_ORDER_AUDIT_SQL, medium_dir),
    )
