"""Test pipeline stages on synthetic and edge-case rows, and every query on empty tables."""

from concurrent.futures import Future
from pathlib import Path

import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from tests.building import make_arrow_table
from tests.comparing import assert_same_rows, sorted_rows
from tests.llm.documents import (
    EDGE_CASE_ROWS,
    generate_text,
    with_conflicting_columns,
    words,
)
from tests.together import run_concurrently
from towerline.llm import bpe, queries
from towerline.llm.corpus import TABLE_SCHEMAS, read_corpus
from towerline.scratch import staged
from towerline.sources.tables import table_path

QUERIES = """
    line_dedup language_id toxicity quality_classifier decontamination quality_rules lm_scoring
    suffix_array_dedup byte_bpe simhash_near_dedup
""".split()


def write_corpus(folder: Path, **tables: list[tuple]) -> str:
    for name, schema in TABLE_SCHEMAS.items():
        pq.write_table(
            make_arrow_table(schema, tables.get(name, [])),
            table_path(str(folder), name),
        )
    return str(folder)


def test_each_stage_drops_only_expected_documents(spark, tmp_path):
    clean_texts = {n: generate_text(n, 90, "bb" if n % 2 else "aa") for n in range(20)}
    benchmark_text = " ".join(words("item", 20))
    injected_texts = {
        30: "γειά σου κόσμε",
        31: clean_texts[0],
        32: f"{clean_texts[2].splitlines()[0]}\n{generate_text(32, 60)}",
        33: clean_texts[4].upper(),
        34: f"{generate_text(34, 30)} {benchmark_text}",
    }
    rows = [
        (n, text, "bb" if n % 2 else "aa", "web", len(text))
        for n, text in clean_texts.items()
    ]
    rows += [
        (n, text, None, None, None)
        for n, text in [*injected_texts.items(), *EDGE_CASE_ROWS[:4]]
    ]
    rows += [rows[6], (None, generate_text("no id", 40), None, None, None)]
    folder = write_corpus(tmp_path, documents=rows, benchmark=[(1, benchmark_text)])

    docs = with_conflicting_columns(read_corpus(spark, folder))
    *filters, (_, tokenize) = corpus_pipeline.STAGES
    dropped_ids_by_stage = [{30, 9001, 9002, 9003, 9004}, {31}, {33}, {34}]
    for (_, stage), dropped_ids in zip(filters, dropped_ids_by_stage, strict=True):
        filtered_df = staged(stage(spark, docs, folder))
        assert filtered_df.dtypes == docs.dtypes
        assert_same_rows(
            docs.select("doc_id").subtract(filtered_df.select("doc_id")),
            zip(dropped_ids),
        )
        docs = filtered_df

    expected_texts = clean_texts | {
        32: generate_text(32, 60),
        None: generate_text("no id", 40),
    }
    expected = [(n, len(text), "extra") for n, text in expected_texts.items()]
    assert_same_rows(docs.select("doc_id", "n_chars", "score"), expected)
    decoded = bpe.decode("ids", queries.load_vocabulary()).cast("string")
    assert_same_rows(
        tokenize(spark, docs, folder).select("doc_id", decoded), expected_texts.items()
    )


@pytest.fixture(scope="module")
def empty_runs(request, spark, tmp_path_factory) -> dict[str, Future]:
    folder = write_corpus(tmp_path_factory.mktemp("empty"))

    def assert_empty_result(name: str) -> None:
        assert (
            sorted_rows(getattr(queries, name, corpus_pipeline.run)(spark, folder))
            == []
        )

    return run_concurrently(request, assert_empty_result)


@pytest.mark.parametrize("name", ["pipeline", *QUERIES])
def test_empty_tables_return_empty_result(empty_runs, name):
    empty_runs[name].result()
