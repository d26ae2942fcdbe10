"""Test the output of each pipeline stage, and that every job handles empty tables."""

import os
from collections import Counter
from pathlib import Path

import numpy as np
import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from playweave.cli import discover_jobs
from playweave.llm import jobs
from playweave.llm.packing import TOKENIZER_FILE
from playweave.llm.tables import DOCUMENTS
from playweave.sources.inputs import read_table
from playweave.sources.scratch import materialize
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    assert_extra_columns_preserved,
    create_corpus_dataset,
    generate_text,
    table,
    add_extra_columns,
)

JOBS = discover_jobs(jobs).values()


@pytest.fixture
def planted(tmp_path):
    """Build a corpus where each document with an ID of 100 or more is dropped or redacted by one stage."""
    texts = {doc_id: generate_text(doc_id, 60 * doc_id) for doc_id in range(1, 21)}
    texts |= {100: None, 101: "123 !!!", 102: "日本語のテキスト"}
    texts |= {103: texts[3], 104: f"{texts[20].upper()} ba"}
    texts |= {105: f"{generate_text(50, 80)} {generate_text(51, 30)}"}
    texts |= {106: f"{generate_text(52, 40)} someone@example.com"}
    texts |= {
        107: f'{generate_text(53, 40)} token = "{"0a1b" * 10}" {generate_text(54, 9)}'
    }
    rows = [
        (doc_id, text, "en" if doc_id < 100 else None, "a", 0)
        for doc_id, text in texts.items()
    ]
    return (
        create_corpus_dataset(
            tmp_path, documents=rows, benchmark=[(1, generate_text(51, 30))]
        ),
        texts,
    )


def test_each_stage_drops_only_expected_documents(spark, planted):
    dataset, texts = planted
    docs, expected_ids = read_table(spark, dataset.folder, DOCUMENTS), set(texts)
    dropped_ids_by_stage = [{100, 101, 102}, {103, 104}, {105}, set()]
    for (_, stage), dropped_ids in zip(corpus_pipeline.STAGES, dropped_ids_by_stage):
        docs, expected_ids = (
            materialize(stage(spark, docs, dataset.folder)),
            expected_ids - dropped_ids,
        )
        assert dict(docs.dtypes) == DOCUMENTS.columns
        assert sorted(row.doc_id for row in docs.collect()) == sorted(expected_ids)
    assert all(row.n_chars == len(row.text) for row in docs.collect())


def test_packed_tokens_decode_to_cleaned_documents(spark, planted):
    dataset, texts = planted
    ids_by_doc: dict[int, list[int]] = {}
    for row in (
        corpus_pipeline.run(spark, dataset.folder).sort("doc_id", "piece").collect()
    ):
        ids_by_doc.setdefault(row.doc_id, []).extend(
            np.frombuffer(row.ids, "<u4").tolist()
        )
    tokenizer = Tokenizer.from_file(
        str(Path(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE))
    )
    expected = {doc_id: texts[doc_id] for doc_id in range(1, 21)} | {
        106: f"{generate_text(52, 40)} [EMAIL]"
    }
    expected[107] = texts[107].replace("0a1b" * 10, "[CREDENTIAL]")
    assert {
        doc_id: tokenizer.decode(token_ids[:-1])
        for doc_id, token_ids in ids_by_doc.items()
    } == expected


@pytest.mark.parametrize("lang", ["en", None], ids=["labelled", "unlabelled"])
def test_stages_handle_edge_case_rows_and_column_name_collisions(spark, planted, lang):
    extra_columns = (
        "row",
        "score",
        "fingerprint",
        "digest",
        "spans",
        "piece",
        "length",
        "ids",
    )
    rows = [
        (),
        (None, generate_text(1, 50), lang),
        (2, generate_text(2, 50), lang),
        (3, generate_text(3, 90_000), lang),
    ]
    docs = add_extra_columns(
        table(spark, rows * 2 + [*enumerate(EDGE_CASE_TEXTS, 10)], DOCUMENTS.ddl),
        *extra_columns,
    )
    *cleaning_stages, (_, packing_stage) = corpus_pipeline.STAGES
    for _, stage in cleaning_stages:
        docs = materialize(stage(spark, docs, planted[0].folder))
        assert_extra_columns_preserved(docs, *extra_columns)
    id_counts = Counter(row.doc_id for row in docs.collect())
    assert (id_counts[None], id_counts[2], id_counts[3], id_counts[10]) == (
        (2, 1, 1, 0) if lang else (4, 1, 1, 1)
    )
    first_chunks = packing_stage(spark, docs, planted[0].folder).filter("piece = 0")
    assert Counter(row.doc_id for row in first_chunks.collect()) == id_counts


@pytest.mark.parametrize(
    "job", [*JOBS, corpus_pipeline.run], ids=lambda job: job.__name__
)
def test_empty_tables_produce_empty_results(spark, tmp_path, job):
    assert job(spark, create_corpus_dataset(tmp_path).folder).collect() == []


@pytest.mark.parametrize("job", JOBS, ids=lambda job: job.__name__)
def test_job_output_includes_duplicate_and_all_null_rows(spark, tmp_path, job):
    tables = {
        "documents": [
            (),
            (None, generate_text(0, 30), "en"),
            (1, generate_text(0, 30), "en", "a", 0),
        ]
        * 2,
        "labels": [(), (None, 1), (1, None), (1, 1)] * 2,
        "benchmark": [(), (None, generate_text(0, 30))] * 2,
        "embeddings": [(), (None, []), (1, [0.5] * 16), (1, [0.5] * 16, 3)] * 2,
        "pages": [(), (None, "http://a.net/"), (1, "http://a.net/")] * 2,
    }
    assert (
        len(job(spark, create_corpus_dataset(tmp_path, **tables).folder).collect()) == 6
    )
