"""Tests for the corpus pipeline stages, in isolation and end to end."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F

from corpus_pipeline import STAGES, main
from starmart.llm.packing import assemble_sequences
from tests.llm.support import (
    make_documents_df,
    make_edge_case_rows,
    generate_random_text,
)
from tests.support import assert_rows_equal, columns


@pytest.fixture(scope="module")
def corpus_dir(spark, tmp_path_factory) -> str:
    # "zorb" is a placeholder for a toxic word.
    rng = random.Random(7)
    output_dir = tmp_path_factory.mktemp("corpus")
    texts = {
        n: generate_random_text(rng, 100) + " zorb" * (n % 5 == 0) for n in range(300)
    }
    injected_texts = {
        400: f"{generate_random_text(rng, 50)} zorb zorb",
        401: texts[1],
        402: f"{texts[2]} and more",
        403: f"{generate_random_text(rng, 60)}\n{texts[3]}",
    }
    docs_df = make_documents_df(
        spark, [*texts.items(), *injected_texts.items(), *make_edge_case_rows()]
    )
    docs_df.withColumn("n_chars", F.length("text").cast("bigint")).write.parquet(
        f"{output_dir}/documents.parquet"
    )
    labels_df = columns(
        spark, [(n, int(n % 5 == 0)) for n in texts], doc_id="bigint", toxic="int"
    )
    labels_df.write.parquet(f"{output_dir}/labels.parquet")
    return str(output_dir)


def test_each_stage_processes_previous_stage_output(spark, corpus_dir, tmp_path):
    docs_df = spark.read.parquet(f"{corpus_dir}/documents.parquet")
    dropped_ids, changed_ids = {}, {}
    for name, stage in STAGES[:-1]:
        stage(spark, docs_df, corpus_dir).write.parquet(f"{tmp_path}/{name}")
        input_df = docs_df
        docs_df = spark.read.parquet(f"{tmp_path}/{name}")
        input_rows, output_rows = input_df.collect(), docs_df.collect()
        assert docs_df.dtypes == input_df.dtypes and len(output_rows) == len(
            {row.doc_id for row in output_rows}
        )
        assert all(
            row.text is None or row.n_chars == len(row.text) for row in output_rows
        )
        dropped_ids[name] = {row.doc_id for row in input_rows} - {
            row.doc_id for row in output_rows
        }
        changed_ids[name] = {row.doc_id for row in set(output_rows) - set(input_rows)}
    assert dropped_ids == {
        "toxicity": {None, 400, *range(0, 300, 5)},
        "exact_dedup": {1, 9000, 9001, 9004},
        "near_dedup": {402},
        "substring_dedup": set(),
    }
    assert changed_ids == {
        "toxicity": set(),
        "exact_dedup": set(),
        "near_dedup": set(),
        "substring_dedup": {403},
    }

    main([corpus_dir, f"{tmp_path}/sequences"])
    assert_rows_equal(
        spark.read.parquet(f"{tmp_path}/sequences"),
        assemble_sequences(STAGES[-1][1](spark, docs_df, corpus_dir)),
    )


@pytest.mark.parametrize(("name", "stage"), STAGES)
def test_stage_handles_edge_cases_and_empty_input_in_isolation(
    spark, corpus_dir, name, stage
):
    duplicate_ids = {"exact_dedup": {9000, 9001, 9004}, "near_dedup": {9005}}
    expected = set(range(9000, 9010)) - duplicate_ids.get(name, set())
    assert {
        row.doc_id
        for row in stage(
            spark, make_documents_df(spark, make_edge_case_rows()), corpus_dir
        ).collect()
    } == expected
    assert stage(spark, make_documents_df(spark, []), corpus_dir).collect() == []
