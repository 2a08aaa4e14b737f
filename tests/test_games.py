"""Tests for the game catalog, index and search. All games, requests, responses and models are synthetic."""

import shutil
from datetime import datetime
from unittest import mock

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from fourleaf.plans.games import (
    answers,
    catalog,
    indexing,
    recommend,
    search,
    text_models,
)
from fourleaf.plans.games.requests import parse_requests, parse_search_requests
from fourleaf.sources.tables import load_table, load_tables, get_table_path
from tests.support import (
    assert_matches_statement,
    assert_same_rows,
    principal_axes,
    run_statement,
    write_tables,
)


def make_request(request_id, query, response=None):
    return {
        "request_id": request_id,
        "requested_at": datetime(2030, 1, 1),
        "query": query,
        "rewrite_response": response,
    }


def test_tag_parsing_preserves_source_order(spark, tmp_path):
    cases = {
        '{"z": 1, "a": 2, "z": 3}': (["z", "a"], [3, 2]),
        '["b", "a", "b"]': (["b", "a", "b"], []),
        **dict.fromkeys(
            ['{"a": 1.5}', '{"a": "1"}', '{"a": null}', "{'a': 1}", '{"a": 1} 2', "{}"],
            ([], []),
        ),
    }
    games = [
        {"appid": appid, "name": "\t", "tags_json": tags_json}
        for appid, tags_json in enumerate(cases)
    ]
    games.append({"appid": -1, "name": "  "})
    catalog_df = catalog.game_catalog(
        spark, write_tables(tmp_path, games=games)
    ).orderBy("appid")
    assert catalog_df.select("tags", "tag_votes").collect() == list(cases.values())


def test_rewrite_responses_are_parsed_strictly(spark, tmp_path):
    fallback = ("ok", "typed", False)
    off_topic = ("off_topic", None, False)
    cases = {
        '```json\n{"search_string": "a", "filters": {"is_free": true}}\n```': (
            "ok",
            "a",
            True,
        ),
        '```{"search_string": "", "filters": {"is_free": "true"}}xyz': (
            "ok",
            "",
            False,
        ),
        '{"search_string": 5, "filters": {"is_free": true}}': ("ok", "typed", True),
        '{"filters": [true], "search_string": "not_relevant"}': (
            "ok",
            "not_relevant",
            False,
        ),
        '{"search_string": "a", "filters": {"is_free": true}} Hope this helps!': fallback,
        '```json\n{"search_string": "a"}': fallback,
        '[{"search_string": "a"}]': fallback,
        "```": fallback,
        None: fallback,
        '{"search_string": "NOT_RELEVANT", "filters": {"is_free": true}}': off_topic,
        " Not_Relevant, sorry": off_topic,
    }
    requests = [
        make_request(request_id, " typed\n", response)
        for request_id, response in enumerate(cases)
    ]
    requests.append(make_request(99, "\xa0", "NOT_RELEVANT"))
    parsed_df = parse_search_requests(
        spark, write_tables(tmp_path, search_requests=requests)
    ).orderBy("request_id")
    assert parsed_df.select("status", "search_string", "free_only").collect() == [
        *cases.values(),
        ("empty", None, False),
    ]


def test_unmatched_games_outrank_negative_scores(spark, tmp_path):
    games = [
        {"appid": i, "name": "a b c d" if i < 70 else "a b c", "price": float(i % 2)}
        for i in range(80)
    ]
    requests = [
        make_request(1, "d"),
        make_request(2, "unknown"),
        make_request(3, "x", '{"search_string": "D d", "filters": {"is_free": true}}'),
    ]
    input_dir = write_tables(
        tmp_path, games=games, game_vectors=[], search_requests=requests
    )
    result_df = search.keyword_search(spark, input_dir)
    assert result_df.agg(F.min("score")).first()[0] < 0
    assert_matches_statement(result_df, input_dir, "keyword_search")


def test_free_only_filter_is_skipped_when_index_has_no_price_column(spark, tiny_dir):
    games = load_table(spark, tiny_dir, "games")
    requests = search.load_requests(spark, tiny_dir).where("free_only")
    index = indexing.build_index_entries(
        games, load_table(spark, tiny_dir, "game_vectors")
    )
    unfiltered = (
        search.GameSearch(games, index)
        .by_vector(requests.withColumn("free_only", F.lit(False)))
        .collect()
    )
    assert unfiltered
    assert_same_rows(
        search.GameSearch(games, index.drop("price")).by_vector(requests).collect(),
        unfiltered,
    )


@pytest.mark.parametrize("data", ["large_dir", "odd_dir"])
def test_approximate_search_has_high_recall(spark, request, data):
    input_dir = request.getfixturevalue(data)
    approximate = search.vector_search_approximate(spark, input_dir).toPandas()
    exact = pd.DataFrame(run_statement(input_dir, "vector_search")).merge(
        pd.DataFrame(run_statement(input_dir, "parse_search_requests"))
    )
    joined = exact.merge(
        approximate, "left", ["request_id", "appid"], suffixes=("", "_found")
    )
    assert joined.similarity_found.notna().groupby(joined.free_only).mean().min() > 0.95
    assert (joined.similarity - joined.similarity_found).abs().max() < 1e-9
    assert set(approximate.request_id) == set(exact.request_id)


def test_indexing_is_resumable_and_idempotent(spark, tiny_dir, tmp_path):
    index = indexing.open_index(spark, str(tmp_path))
    inputs = load_table(spark, tiny_dir, "games"), load_table(
        spark, tiny_dir, "game_vectors"
    )
    assert indexing.update_index(index, *inputs, limit=1) == 3
    assert indexing.update_index(index, *inputs) == 0
    assert index.stored_keys().count() == index.read().count()
    files_before = sorted(tmp_path.rglob("*"))
    assert_matches_statement(
        indexing.game_index_upsert(spark, tiny_dir, str(tmp_path)),
        tiny_dir,
        "game_index_upsert",
    )
    assert sorted(tmp_path.rglob("*")) == files_before


def test_projection_matches_dense_svd(spark, data_dir):
    embeddings = (
        pd.DataFrame(run_statement(data_dir, "game_index_upsert"))
        .set_index("appid")
        .embedding.dropna()
    )
    centered = np.array(embeddings.tolist()) - np.mean(embeddings.tolist(), axis=0)
    projected = (
        indexing.game_vector_projection(spark, data_dir)
        .toPandas()
        .set_index("appid")
        .loc[embeddings.index]
    )
    assert np.allclose(
        projected[["x", "y"]], centered @ principal_axes(centered, 2)[0].T, atol=1e-7
    )


@pytest.mark.parametrize(
    "job", [text_models.rerank_candidates, recommend.rerank_by_word_overlap]
)
def test_reranking_reorders_fused_candidates(spark, tiny_dir, job):
    reranked = job(spark, tiny_dir).toPandas().sort_values(["request_id", "rank"])
    fused = {
        (row["request_id"], row["appid"], row["rank"])
        for row in run_statement(tiny_dir, "hybrid_search")
    }
    assert set(zip(reranked.request_id, reranked.appid, reranked.fused_rank)) == fused
    assert reranked.groupby("request_id").score.is_monotonic_decreasing.all()
    assert (reranked["rank"] != reranked.fused_rank).any()


def test_every_request_gets_an_answer(spark, tiny_dir):
    names = {
        row["request_id"]: row["fallback_names"]
        for row in run_statement(tiny_dir, "recommendation_context")
    }
    rows = answers.recommendation_answers(spark, tiny_dir).collect()
    assert len(rows) == load_table(spark, tiny_dir, "search_requests").count()
    assert all(
        names.get(request_id, answers.REFUSAL_MESSAGES[status]) in answer
        for request_id, status, answer in rows
    )


def test_search_with_text_model(spark, tmp_path):
    vocab = {
        "kart": (1, [2, 0]),
        "farm": (1, [0, 1]),
        "quiet": (3, [1, 1]),
        "racing": (2, [4, 3]),
        "my": (1, [0, -1]),
    }
    model = [
        {"token": token, "weight": weight, "embedding": [*vec, *[0] * 62]}
        for token, (weight, vec) in vocab.items()
    ]
    games = [
        {"appid": appid, "name": name}
        for appid, name in enumerate(["Quiet Farm", "Kart!", "Unheard of"], 1)
    ]
    requests = [
        make_request(1, "my Racing racing"),
        make_request(2, "taxes"),
        make_request(3, None),
    ]
    input_dir = write_tables(
        tmp_path, games=games, search_requests=requests, text_model=model
    )
    games, requests, model = load_tables(
        spark, input_dir, "games", "search_requests", "text_model"
    )

    embedded_df = text_models.embed_game_documents(spark, input_dir)
    assert_same_rows(
        embedded_df.selectExpr("appid", "slice(embedding, 1, 2)").collect(),
        [(1, [0.6, 0.8]), (2, [1, 0]), (3, None)],
        1e-6,
    )
    engine = search.GameSearch(
        games,
        indexing.build_index_entries(games, text_models.to_vector_records(embedded_df)),
    )
    parsed_df = text_models.embed_requests(parse_requests(requests), model)
    result_df = recommend.recommend(
        engine,
        parsed_df,
        text_models.build_model_scorer(model),
        "https://store.example/%d",
    )
    # "racing" has total weight 4 and "my" has 1. Request 2 is out of vocabulary, so it keeps its fused order.
    assert sorted(
        result_df.where("rank < 3")
        .select("request_id", "rank", "score", "store_page")
        .collect()
    ) == [
        (1, 1, round((4 * 1.4 - 1) / 5 / 2**0.5, 4), "https://store.example/1"),
        (1, 2, 0.64, "https://store.example/2"),
        (2, 1, 0, "https://store.example/1"),
        (2, 2, 0, "https://store.example/2"),
        (3, 0, None, None),
    ]


def test_embed_and_recommend_matches_individual_steps(spark, tiny_dir, tmp_path):
    games, model = load_tables(spark, tiny_dir, "games", "text_model")
    for name in ("games", "text_model"):
        shutil.copy(get_table_path(tiny_dir, name), tmp_path)
    requests = load_table(spark, tiny_dir, "search_requests").drop("query_vector")
    embedded_df = text_models.embed_requests(
        parse_search_requests(spark, tiny_dir), model
    )
    tables = {
        "game_vectors": text_models.to_vector_records(
            text_models.embed_documents(games, model)
        ),
        "search_requests": requests.join(
            embedded_df.select("request_id", "query_vector"), "request_id"
        ),
    }
    input_dir = write_tables(
        tmp_path, **{name: df.toArrow().to_pylist() for name, df in tables.items()}
    )
    names = {
        row["appid"]: row["name"] for row in run_statement(input_dir, "game_catalog")
    }
    reranked = pd.DataFrame(run_statement(input_dir, "rerank_candidates")).sort_values(
        "rank"
    )
    expected = []
    for request in run_statement(input_dir, "parse_search_requests"):
        candidates = [
            (row.appid, names[row.appid], row.fused_rank, round(row.score, 4))
            for row in reranked[
                reranked.request_id == request["request_id"]
            ].itertuples()
            if names[row.appid].lower() not in request["raw_query"].lower()
        ]
        ranked = enumerate(candidates[:5], 1) if candidates else [(0, [None] * 4)]
        expected += [
            (request["request_id"], rank, request["status"], *game)
            for rank, game in ranked
        ]
    assert_same_rows(
        text_models.embed_and_recommend(spark, tiny_dir).collect(), expected
    )


def test_only_new_games_are_embedded(spark, tiny_dir, tmp_path):
    games, model = load_tables(spark, tiny_dir, "games", "text_model")
    index = indexing.open_index(spark, str(tmp_path))
    text_models.index_new_games(index, games.where("hash(appid) > 0"), model)
    with mock.patch.object(
        text_models, "embed_documents", wraps=text_models.embed_documents
    ) as embed_spy:
        text_models.index_new_games(index, games, model)
    assert (
        catalog.parse_catalog(embed_spy.call_args.args[0])
        .where("hash(appid) > 0")
        .isEmpty()
    )
    assert (
        index.read().dropna(subset="embedding").count()
        == text_models.embed_documents(games, model).dropna().count()
    )


def test_scored_game_counts_are_reported_for_every_valid_request(spark, large_dir):
    stats = search.search_effort(spark, large_dir).toPandas()
    valid_ids = [
        row["request_id"]
        for row in run_statement(large_dir, "parse_search_requests")
        if row["status"] == "ok"
    ]
    fractions = stats[["n_scored_by_keywords", "n_scored_by_vector"]].div(
        stats.n_games, axis=0
    )
    assert (
        sorted(stats.request_id) == sorted(valid_ids) and fractions.max(axis=None) <= 1
    )
    assert (
        0 < fractions.n_scored_by_keywords.mean() < 0.5
        and fractions.n_scored_by_vector.mean() > 0
    )
