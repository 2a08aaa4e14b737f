"""End-to-end pipeline tests on a fully synthetic corpus with injected data quality issues."""

import numpy as np
import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from fourleaf.llm.jobs import PACKING_TOKENIZER
from fourleaf.llm.vocabularies import resolve_tokenizer_path
from fourleaf.sources.tables import create_small_table, get_table_path
from fourleaf.workspace import materialize
from tests.llm.corpus import (
    assert_preserves_conflicting_columns,
    generate_text,
    add_conflicting_columns,
)

SCHEMA = "doc_id bigint, text string, lang string, source string, n_chars bigint"
CLEAN_TEXTS = {id_: generate_text(id_, 60 + 40 * id_**2) for id_ in range(8)} | {
    8: generate_text(8, 150_000)
}
PII_TEXT = generate_text("personal", 80) + " ann@mail.example"
DROPPED_TEXTS_BY_STAGE = {
    "language_id": {10: None, 11: "", 12: "1234 " * 60},
    "quality_rules": {13: generate_text(13, 20), 14: "again " * 100},
    "near_duplicates": {15: CLEAN_TEXTS[3], 16: CLEAN_TEXTS[4] + " and more"},
    "pii": {},
}


@pytest.fixture(scope="module")
def planted(spark):
    texts = [
        *CLEAN_TEXTS.items(),
        (0, CLEAN_TEXTS[0]),
        (9, PII_TEXT),
        *(row for rows in DROPPED_TEXTS_BY_STAGE.values() for row in rows.items()),
    ]
    rows = [
        (id_, text, "aa" if id_ % 3 else None, None, len(text or ""))
        for id_, text in texts
    ]
    return add_conflicting_columns(create_small_table(spark, rows, SCHEMA))


def test_each_stage_drops_expected_documents(spark, planted):
    docs, remaining_ids = planted, {row.doc_id for row in planted.collect()}
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs, remaining_ids = (
            materialize(stage(spark, docs, "unused")),
            remaining_ids - DROPPED_TEXTS_BY_STAGE[name].keys(),
        )
        assert (
            docs.dtypes == planted.dtypes
            and {row.doc_id for row in docs.collect()} == remaining_ids
        )
    redacted_texts = CLEAN_TEXTS | {9: PII_TEXT.replace("ann@mail.example", "[EMAIL]")}
    assert sorted(docs.select("doc_id", "text", "n_chars").collect()) == [
        (*row, len(row[1])) for row in redacted_texts.items()
    ]
    assert_preserves_conflicting_columns(docs.collect())


def test_run_packs_filtered_and_redacted_documents(spark, planted, tmp_path):
    planted.write.parquet(get_table_path(tmp_path, "documents"))
    pieces_pdf = (
        corpus_pipeline.run(spark, str(tmp_path)).orderBy("doc_id", "piece").toPandas()
    )
    tokenizer = Tokenizer.from_file(resolve_tokenizer_path(PACKING_TOKENIZER))
    redacted_texts = CLEAN_TEXTS | {9: PII_TEXT.replace("ann@mail.example", "[EMAIL]")}
    token_ids_by_doc = pieces_pdf.groupby("doc_id").ids.agg(
        lambda parts: np.frombuffer(b"".join(parts), "<u4").tolist()
    )
    assert token_ids_by_doc.to_dict() == {
        id_: [*tokenizer.encode(text, add_special_tokens=False).ids, 0]
        for id_, text in redacted_texts.items()
    }
    assert pieces_pdf.groupby("sequence_id").length.sum().max() == 2048


def test_empty_input_produces_empty_output(spark, tmp_path):
    create_small_table(spark, [], SCHEMA).write.parquet(
        get_table_path(tmp_path, "documents")
    )
    assert corpus_pipeline.run(spark, str(tmp_path)).collect() == []
