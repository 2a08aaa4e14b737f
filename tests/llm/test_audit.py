"""Test the filter audit against a reference that applies the filters row by row in every order."""

import re
from collections import Counter, defaultdict
from itertools import compress, permutations

import pandas as pd
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from fourleaf.llm import jobs
from fourleaf.llm.audit.diagram import FilterDecisionDiagram
from fourleaf.llm.audit.orders import audit_filter_orders
from fourleaf.llm.audit.signals import compute_document_signals
from fourleaf.sources.tables import create_small_table, get_table_path
from tests.llm.corpus import (
    CONFLICTING_COLUMN_NAMES,
    EDGE_CASE_TEXTS,
    documents,
    generate_text,
    stored,
    add_conflicting_columns,
    words_of,
)
from tests.support import assert_matches_statement, assert_same_rows


def reference_audit(rows, filter_names):
    """Yield the expected audit rows for input rows of (group, failed filters, label flags)."""
    rows_by_group = defaultdict(list)
    for group, *row in rows:
        rows_by_group[group or ""].append(row)
    for group, group_rows in rows_by_group.items():
        records, shapley = [], Counter()
        for order in permutations(filter_names):
            remaining, previously_removed = group_rows, []
            for step, name in enumerate(order, 1):
                removed, remaining = [row for row in remaining if name in row[0]], [
                    row for row in remaining if name not in row[0]
                ]
                fail_counts = sum(name in row[0] for row in previously_removed), sum(
                    row[0] == {name} for row in group_rows
                )
                label_counts = (
                    sum(row[1][i] for row in removed)
                    for i in range(len(group_rows[0][1]))
                )
                records.append(
                    (
                        name,
                        group,
                        "".join(order),
                        step,
                        len(remaining),
                        len(removed),
                        *fail_counts,
                        *label_counts,
                    )
                )
                previously_removed += removed
                shapley[name] += len(removed)
        yield from ((*record, shapley[name]) for name, *record in records)


def reference_filter_failures(docs, labels):
    min_id_by_text = {
        text or "": id_ for id_, text, _ in sorted(docs, key=lambda row: -row[0])
    }
    for id_, text, source in docs:
        text, words = text or "", words_of(text)
        failures = {
            "A": len(words) < 200,
            "B": 2 * len(set(words)) < len(words),
            "C": 50 * len(re.findall("[A-Z]", text)) > len(text),
            "D": re.search("[#$%&*|]", text),
            "E": min_id_by_text[text] < id_,
        }
        yield source, set(filter(failures.get, failures)), [
            label == 1 for label in labels.get(id_, (0, 0))
        ]


@settings(deadline=None)
@given(
    st.integers(1, 5).flatmap(
        lambda n: st.tuples(st.just(n), st.lists(st.integers(0, 2**n - 1), min_size=1))
    )
)
def test_diagram_enumerates_all_orders_with_correct_step_counts(case):
    n, masks = case
    orders = list(
        FilterDecisionDiagram(
            {mask: (count,) for mask, count in Counter(masks).items()}, n
        ).steps_of_all_orders()
    )
    assert sorted(tuple(step.filter for step in steps) for steps in orders) == list(
        permutations(range(n))
    )
    for steps in orders:
        applied_mask = 0
        for filter_index, remaining, (removed,), redundant, unique_fails in steps:
            failing = [mask for mask in masks if mask >> filter_index & 1]
            assert (
                redundant
                == sum(mask & applied_mask > 0 for mask in failing)
                == len(failing) - removed
            )
            applied_mask |= 1 << filter_index
            assert (remaining, unique_fails) == (
                sum(not mask & applied_mask for mask in masks),
                masks.count(1 << filter_index),
            )


def test_diagram_shares_identical_subgraphs_in_any_order():
    # Filters 0 and 2 always agree, as do 1 and 3, so the diagram is compact only when each pair is adjacent.
    diagram = FilterDecisionDiagram(
        dict.fromkeys([0b0000, 0b0101, 0b1010, 0b1111], (7,)), 4
    )
    sizes = [diagram.size()]
    for _ in range(2):
        diagram.swap(1)
        sizes.append(diagram.size())
    assert (
        sizes == [9, 6, 9]
        and FilterDecisionDiagram(dict.fromkeys(range(32), (1,)), 5).size() == 5
    )


def test_audit_handles_null_conditions_null_groups_and_skew(cluster):
    df = cluster.range(3000).selectExpr(
        "IF(id % 3 = 0, IF(id % 2 = 0, NULL, ''), string(id % 7)) AS counts",
        "nullif(id % 11, 4) AS mask",
        "id AS part",
    )
    fail_conditions = {
        "x": F.expr("mask < 6"),
        "y": F.expr("part % 5 = 0"),
        "z": F.lit(False),
    }
    result_df = audit_filter_orders(
        df.union(df),
        fail_conditions,
        "counts",
        {"odd_lost": F.expr("mask % 2 = 1")},
        separator="",
    )
    evaluated_rows = (
        df.select("counts", *fail_conditions.values(), F.expr("mask % 2 = 1")).collect()
        * 2
    )
    failures = [
        (group, set(compress(fail_conditions, failed)), [bool(is_odd)])
        for group, *failed, is_odd in evaluated_rows
    ]
    assert_same_rows(result_df.collect(), reference_audit(failures, fail_conditions))
    assert audit_filter_orders(df.limit(0), fail_conditions, "counts").collect() == []
    with pytest.raises(ValueError, match="1 to 8 filters"):
        audit_filter_orders(df, {}, "counts")


def test_signals_handle_duplicate_rows_and_null_ids(spark):
    docs = add_conflicting_columns(
        documents(
            spark, [(2, "A a a#"), (2, "A a a#"), (3, "A a a#"), (None, "A a a#")]
        )
    )
    signals = compute_document_signals(docs, CONFLICTING_COLUMN_NAMES).toPandas()
    counts = signals[
        ["n_words", "n_distinct_words", "n_code_points", "n_capitals", "n_markup_signs"]
    ]
    assert (counts == [3, 3, 6, 1, 1]).all(axis=None) and (
        signals.key == "own key"
    ).all()
    assert len(signals) == 4 and signals.doc_id[signals.is_copy].tolist() == [3]
    assert compute_document_signals(docs.limit(0)).collect() == []


def test_job_handles_edge_case_texts_and_threshold_boundaries(cluster, tmp_path):
    boundary_texts = [
        generate_text(0, 199),
        generate_text(0, 200),
        "a b a b",
        "a b a b a",
        "A" + "é" * 49,
        "A" + "é" * 48,
        "<>",
    ]
    docs = [
        (-id_, text, [None, "", "web"][id_ % 3])
        for id_, text in enumerate([*EDGE_CASE_TEXTS, *boundary_texts] * 2)
    ]
    labels = {-id_: ([1, 0, None][id_ // 2 % 3], id_ % 2) for id_ in range(-3, 30)}
    schema = "doc_id bigint, text string, source string"
    create_small_table(cluster, docs, schema).write.parquet(
        get_table_path(tmp_path, "documents")
    )
    labels_pdf = pd.DataFrame(
        [(id_, *flags) for id_, flags in labels.items()],
        columns=["doc_id", "quality", "toxic"],
    )
    pd.concat([labels_pdf, labels_pdf]).astype("Int64").to_parquet(
        get_table_path(tmp_path, "labels")
    )
    actual = jobs.filter_interactions(cluster, str(tmp_path)).collect()
    assert_same_rows(
        actual, reference_audit(reference_filter_failures(docs, labels), "ABCDE")
    )


def test_job_matches_python_and_sql_references(spark, data_dir):
    docs = stored(data_dir, "documents")
    labels = stored(data_dir, "labels")
    labels_by_id = dict(zip(labels.doc_id, zip(labels.quality, labels.toxic)))
    failures = reference_filter_failures(
        list(zip(docs.doc_id, docs.text, docs.source)), labels_by_id
    )
    result_df = jobs.filter_interactions(spark, data_dir)
    assert_same_rows(result_df.collect(), reference_audit(failures, "ABCDE"))
    assert_matches_statement(result_df, data_dir, "filter_interactions")
