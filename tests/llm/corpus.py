"""Small test corpora and helpers. All texts are synthetic, and the malformed ones are deliberate edge cases."""

import random
import re

import pandas as pd
from pyspark.sql import functions as F

from fourleaf.sources.tables import create_small_table, get_table_path

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n\v\f\r ",
    "one",
    "One",
    "two words",
    "same line\nsame line\n\n \nsame line \nsame line",
    "no\xa0break and\x1cother\x85blanks \x00 nul",
    "ΟΔΟΣ İstanbul ǅ é straße 冒険の書 🙂🙂 ²½ ﻿",
    "it's we'll 'd ''s  don'T <|endoftext|> <|startoftext|>x <|ENDOFTEXT|>",
    "#*$%&|<> 12345 ... ---",
    "x" * 70_000,
    "ab" * 40 + "c",
    "ab" * 40 + "d",
    "la " * 30_000,
]

# Names that the operators use for intermediate and output columns.
CONFLICTING_COLUMN_NAMES = """id key node range place position size kind value start language result ids n_words score row window
    document lines shard slot spans rejected_by sequence_id offset component_id lang_pred n_lines n_dropped""".split()


def words_of(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def generate_text(
    seed,
    n_words,
    syllables=("ta", "ren", "sho", "mi", "ble", "ou", "kin", "da", "wel", "ist"),
):
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(syllables, k=rng.randint(1, 4))) for _ in range(n_words)
    )


def documents(spark, texts):
    """Create a documents DataFrame from (id, text) tuples or plain texts, which use their index as the ID."""
    rows = [
        text if isinstance(text, tuple) else (index, text)
        for index, text in enumerate(texts)
    ]
    return create_small_table(spark, rows, "doc_id bigint, text string").coalesce(3)


def add_conflicting_columns(df):
    return df.withColumns(
        {name: F.lit(f"own {name}") for name in CONFLICTING_COLUMN_NAMES}
    )


def assert_preserves_conflicting_columns(rows, *excluded):
    assert all(
        row[name] == f"own {name}"
        for row in rows
        for name in CONFLICTING_COLUMN_NAMES
        if name not in excluded
    )


def stored(data_dir, table_name):
    return pd.read_parquet(get_table_path(data_dir, table_name))


def reference_component_ids(ids, edges):
    """Map each ID to the smallest ID in its connected component."""
    component_ids = {id_: id_ for id_ in ids}
    while unmerged_edges := [
        (a, b) for a, b in edges if component_ids[a] != component_ids[b]
    ]:
        for a, b in unmerged_edges:
            component_ids[a] = component_ids[b] = min(
                component_ids[a], component_ids[b]
            )
    return component_ids
