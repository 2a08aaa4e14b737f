"""Tests for joining verdicts to texts: correctness against a dict lookup and the number of texts shuffled."""

import pytest

from fourleaf.llm import verdicts
from fourleaf.llm.verdicts import join_verdicts
from fourleaf.sources.tables import create_small_table
from fourleaf.workspace import materialize
from tests.support import assert_same_rows

VERDICTS_BY_ID = {id_: f"verdict {id_}" for id_ in range(0, 6600, 20)}
PLAIN_ROWS = [(id_, f"text {id_}") for id_ in range(6000)]
EDGE_CASE_ROWS = [
    *PLAIN_ROWS,
    *[(20, "hot")] * 3000,
    *[(None, "no id")] * 3,
    (40, None),
    (41, ""),
]


@pytest.fixture
def session(spark, monkeypatch):
    """Return a session with broadcast joins and adaptive query execution disabled."""
    monkeypatch.setattr(verdicts, "BROADCAST_IDS", 0)
    new_session = spark.newSession()
    new_session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    new_session.conf.set("spark.sql.adaptive.enabled", "false")
    return new_session


def joined(session, rows, how):
    """Join verdicts to ``rows``, using a narrower join key type for the texts (int) than the verdicts (bigint)."""
    verdicts_df = materialize(
        create_small_table(
            session, VERDICTS_BY_ID.items(), "id bigint, verdict string"
        ).coalesce(1)
    )
    return join_verdicts(
        create_small_table(session, rows, "id int, text string"),
        verdicts_df,
        "id",
        how,
        len(VERDICTS_BY_ID),
    )


def reference_join(rows, how):
    if how == "left":
        return [(*row, VERDICTS_BY_ID.get(row[0])) for row in rows]
    return [row for row in rows if (row[0] in VERDICTS_BY_ID) == (how == "semi")]


def count_text_shuffles(plan):
    children, shuffles_text = (
        plan.children(),
        plan.nodeName() == "Exchange" and "text#" in plan.output().toString(),
    )
    records_written = (
        plan.metrics().apply("shuffleRecordsWritten").value() if shuffles_text else 0
    )
    return records_written + sum(
        count_text_shuffles(children.apply(i)) for i in range(children.size())
    )


@pytest.mark.parametrize("how", ["left", "semi", "anti"])
def test_shuffles_only_matched_texts_and_few_false_positives(session, how):
    result_df = joined(session, EDGE_CASE_ROWS, how)
    n_matched = len(reference_join(EDGE_CASE_ROWS, "semi"))
    assert_same_rows(result_df.collect(), reference_join(EDGE_CASE_ROWS, how))
    assert (
        0
        <= count_text_shuffles(result_df._jdf.queryExecution().executedPlan())
        - n_matched
        < 0.04 * len(PLAIN_ROWS)
    )


@pytest.mark.parametrize(
    ("words", "least", "most"),
    [(11, 0.3, 0.55), (10, 1, 1)],
    ids=["crowded", "too full"],
)
def test_undersized_bloom_filter_increases_shuffle_without_changing_results(
    session, monkeypatch, words, least, most
):
    monkeypatch.setattr(verdicts, "FILTER_WORDS", words)
    result_df = joined(session, PLAIN_ROWS, "left")
    assert_same_rows(result_df.collect(), reference_join(PLAIN_ROWS, "left"))
    assert (
        least
        <= count_text_shuffles(result_df._jdf.queryExecution().executedPlan())
        / len(PLAIN_ROWS)
        <= most
    )
