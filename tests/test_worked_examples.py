"""Check jobs against hand-computed expected results. The shop, game and graph data is synthetic."""

from datetime import date, datetime, timedelta
from math import log, sqrt

import pytest
from fourleaf.plans.customers import LABEL_COLUMN
from fourleaf.plans.customers.cleaning import RarityThresholds
from fourleaf.plans.customers.feature_catalog import FEATURE_NAMES
from fourleaf.plans.customers.features import build_features
from fourleaf.sources.tables import load_tables
from tests.support import write_tables


def records(columns, *rows):
    return [dict(zip(columns.split(), row)) for row in rows]


def make_shop_tables():
    purchase_lines = records(
        """cust_id order_id prod_id order_date prod_size prod_brand sale_revenue sale_discount_applied
           pack_date prod_type_1 prod_color prod_outlet returned_to_shop_id""",
        (
            1,
            1,
            1,
            date(2016, 6, 1),
            "36",
            "b",
            10,
            -5,
            date(2016, 6, 3),
            "women",
            "red",
        ),
        (
            1,
            2,
            2,
            date(2017, 1, 1),
            "37",
            "a",
            50,
            0,
            date(2016, 12, 31),
            "Women",
            "blue",
            False,
            "s1",
        ),
        (1, 3, 2, date(2017, 3, 1), "37", "a", 20, -1, None, "men", None, True),
        *[
            (
                1,
                3,
                3,
                date(2017, 3, 1),
                "39",
                "b",
                40,
                None,
                date(2017, 3, 6),
                None,
                "red",
            )
        ]
        * 2,
        (1, 4, 4, date(2017, 4, 1), "XS", "A"),
        (
            2,
            5,
            1,
            date(2017, 3, 31),
            "40",
            "b",
            0,
            None,
            date(2017, 3, 31) + timedelta(100),
        ),
        (3, 6, 1, date(2016, 1, 1), "40", "a", 240),
        (4, 7, 1, date(2017, 12, 31), "40", "c", 5),
    )
    scores = {"A b": (20, -1, 40, 100), "c": (45, 10, 4, 2)}
    predictions = [
        (m, "score" if id == 4 else "oof", id, p)
        for m in scores
        for id, p in enumerate(scores[m], 1)
    ]
    return {
        "purchase_lines": purchase_lines,
        "customer_targets": records(
            f"cust_id {LABEL_COLUMN}", (1, 30), (2, 0), (3, 60), (4, None)
        ),
        "model_predictions": records("model split cust_id prediction", *predictions),
    }


def make_game_tables():
    now, padding = datetime(2030, 1, 1), [0] * 62
    reviews = [(0.9, ""), (0.5, "good"), (None, "meh"), (0.5, "x" * 300)]
    return {
        "games": records(
            "appid name short_description price",
            (1, "Kart Kart", "fast"),
            (2, "Farm", "calm", 10),
            (3, "Maze", "fast", 0),
        ),
        "game_vectors": records(
            "appid embedded_at embedding",
            (2, now, [1, 0, *padding]),
            (3, now, [3, 4, *padding]),
            (9, now),
        ),
        "search_requests": records(
            "request_id requested_at query query_vector",
            (1, now, "kart kart", [0, 1, *padding]),
        ),
        "game_reviews": records(
            "review_id appid language weighted_vote_score review",
            *((id, 3, "english", *review) for id, review in enumerate(reviews, 1)),
            (5, 3, "English", 1, "wrong case"),
        ),
    }


def make_graph_tables():
    names_by_label = {
        "Entity": {1: "Ann", 2: "Bo", 3: "Jet One", 4: "$5", 5: "ANNIE"},
        "Location": {10: "Town", 11: "Old Town", 12: "Europe"},
        "Tag": {20: "Air travel"},
    }
    nodes = [
        (id, label, name)
        for label, names_by_id in names_by_label.items()
        for id, name in names_by_id.items()
    ]
    nodes += [
        (30, "Cluster", None, None, 7),
        (100, "Claim", None, "met"),
        *((id, "Claim") for id in range(101, 109)),
    ]
    relations = [(1, 2, "Flew With"), (1, 3, "flew on"), *[(2, 5, "paid")] * 5]
    relations += [(1, 4, "saw"), (5, 5, "Money talk"), (3, 5, "toured Europe")]
    edges = [("RELATED_TO", *relation) for relation in relations]
    for claim_id, location_id in enumerate([10] * 5 + [11, 11, 12, 12], 100):
        edges += [("ACTOR", claim_id, 1), ("AT_LOCATION", claim_id, location_id)] + [
            ("TARGET", claim_id, 2)
        ] * (location_id == 11)
    edges += [("IN_CLUSTER", 100, 30), ("IN_CLUSTER", 101, 30)]
    return {
        "graph_nodes": records("node_id label name action cluster_id", *nodes),
        "graph_edges": records(
            "edge_id edge_type src dst action",
            *((id, *edge) for id, edge in enumerate(edges)),
        ),
        "name_aliases": records(
            "variant canonical label",
            ("Annie", "Ann", "Entity"),
            ("Old Town", "Town", "Location"),
        ),
    }


# After cleaning, customer 1 has four purchase lines, which are 303, 89, 30 and 30 days old.
EXPECTED_CUSTOMER_1_FEATURES = {
    **{
        "n_orders": 3,
        "n_products": 3,
        "n_brands": 2,
        "n_categories": 2,
        "n_colors": 2,
        "n_returns": 1,
    },
    **{
        "returned_flag": 1,
        "has_returns": 1,
        "return_rate": 1 / 4,
        "outlet_rate": 1 / 4,
        "avg_days_to_pack": 2,
    },
    **{
        "product_diversity_ratio": 1,
        "brand_diversity_ratio": 2 / 3,
        "returns_per_order": 1 / 3,
    },
    **{
        "total_spent": 120,
        "avg_order_value": 30,
        "max_order_value": 50,
        "revenue_std": sqrt(1000 / 3),
    },
    **{
        "revenue_median": 30,
        "total_discount": -6,
        "avg_discount": -2,
        "max_discount": -5,
        "discount_std": sqrt(7),
    },
    **{
        "discount_ratio": -0.05,
        "avg_unit_price": 40,
        "full_price_affinity": 1 / 4,
        "first_order_value": 10,
    },
    **{
        "last_order_value": 40,
        "spending_trend": 30,
        "log_total_spent": log(121),
        "log_avg_order_value": log(31),
    },
    **{
        "customer_lifetime_days": 273,
        "recency_days": 30,
        "orders_per_day_raw": 3 / 274,
        "orders_per_day": 3 / 303,
    },
    **{
        "recency_tenure_ratio": 30 / 274,
        "avg_days_between_orders": 91,
        "recent_active_flag": 1,
    },
    **{
        "orders_last_90d": 2,
        "revenue_last_90d": 110,
        "log_revenue_last_90d": log(111),
        "has_recent_orders": 1,
    },
    **{
        "recent_revenue_ratio": 110 / 121,
        "frequency_deceleration": 1,
        "month_std": sqrt(4.25),
        "unique_months": 3,
    },
    **{
        "favorite_brand_orders": 2,
        "favorite_brand_share": 2 / 3,
        "brand_stickiness": 1 / 3,
    },
    **{
        "unique_sizes": 3,
        "size_growth": 3,
        "size_velocity": 3 / 274,
        "size_stability_ratio": 3 / 4,
    },
    **{"favorite_brand_encoded": 0, "favorite_brand_freq": 2 / 3},
}

RARE_IDF = log(2.5 / 1.5)
COMMON_IDF = 0.25 * (4 * RARE_IDF - RARE_IDF - log(7)) / 6
EXPECTED_VISITS = [
    (1, "Ann", 10, "Town", 5),
    (1, "Ann", 11, "Old Town", 2),
    (2, "Bo", 11, "Old Town", 2),
]
EXPECTED_CONTEXT = f"""Rank #1 (Relevance Score: 1.00)\nGame: Maze\nPrice: Free/Unknown | Released: Unknown\nTop Tags: \
\nReception: 0 Positive vs 0 Negative reviews\nDescription: fast\nPlayer Reviews:\n- good...\n- {"x" * 200}...

Rank #2 (Relevance Score: 0.67)\nGame: Farm\nPrice: $10.0 | Released: Unknown\nTop Tags: \
\nReception: 0 Positive vs 0 Negative reviews\nDescription: calm\nPlayer Reviews:\nNo English reviews available."""


@pytest.fixture(scope="module")
def folder(tmp_path_factory):
    return write_tables(
        tmp_path_factory.mktemp("worked"),
        **make_shop_tables(),
        **make_game_tables(),
        **make_graph_tables(),
    )


def test_customer_features_match_expected_values(spark, folder):
    features = build_features(
        *load_tables(spark, folder, "purchase_lines", "customer_targets"),
        RarityThresholds(1, 1),
    )
    assert features.filter("cust_id = 1").select(
        *FEATURE_NAMES
    ).first().asDict() == pytest.approx(EXPECTED_CUSTOMER_1_FEATURES)
