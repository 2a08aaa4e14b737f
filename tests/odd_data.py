"""Build a test copy of a data directory with injected nulls, duplicates and skewed keys."""

import random

import pyarrow.parquet as pq

from fourleaf.sources.schemas import SCHEMAS
from fourleaf.sources.tables import get_table_path
from tests.support import write_tables

NON_NULLABLE_COLUMNS = {
    "purchase_lines": {"cust_id", "order_date", "order_id", "prod_id"},
    "customer_targets": {"cust_id"},
    "model_predictions": {"model", "split"},
    "figure_records": {"figure_id"},
    "figure_images": {"path"},
    "games": {"appid"},
    "game_vectors": {"appid", "embedded_at"},
    "game_reviews": {"appid", "review_id"},
    "search_requests": {"request_id", "requested_at"},
    "graph_nodes": {"label", "node_id"},
    "graph_edges": {"dst", "edge_id", "edge_type", "src"},
    "name_aliases": {"canonical", "label", "variant"},
    "text_model": {"embedding", "token", "weight"},
    "image_network": {"bias", "channel", "filter_id", "layer", "weights"},
}
# To simulate skew, a third of the rows are assigned the same value in these columns.
SKEWED_COLUMNS = {
    "purchase_lines": "cust_id",
    "model_predictions": "prediction",
    "figure_records": "minifig_number",
    "game_vectors": "embedding",
    "game_reviews": "appid",
}


def _allows_duplicates(table_name, row):
    return table_name in ("purchase_lines", "game_vectors") or (
        table_name == "model_predictions" and row["split"] == "score"
    )


def _corrupt_rows(table_name, rows, rng):
    if table_name in SKEWED_COLUMNS:
        for row in rng.sample(rows, len(rows) // 3):
            row[SKEWED_COLUMNS[table_name]] = rows[0][SKEWED_COLUMNS[table_name]]
    if table_name == "graph_edges":
        hub_id = next(row["src"] for row in rows if row["action"] == "flew with")
        for row in rng.sample(rows, len(rows) // 4):
            row["dst"] = hub_id if rng.random() < 0.9 else -1
    for row in rows:
        for column in row:
            if column not in NON_NULLABLE_COLUMNS[table_name] and rng.random() < 0.04:
                row[column] = None
    rows += [
        row
        for row in rows
        if _allows_duplicates(table_name, row) and rng.random() < 0.1
    ]
    rng.shuffle(rows)
    return rows


def write_edge_case_copy(source_dir, target_dir):
    rng = random.Random(7)
    tables = {
        name: _corrupt_rows(
            name, pq.read_table(get_table_path(source_dir, name)).to_pylist(), rng
        )
        for name in SCHEMAS
    }
    return write_tables(target_dir, **tables)
