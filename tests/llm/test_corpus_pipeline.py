"""Tests for the corpus pipeline, using a corpus with one injected case per stage."""

from collections import Counter

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from tests.llm.support import (
    SYLLABLES,
    create_documents_df,
    replace_random_words,
    make_edge_case_rows,
    generate_text,
)
from tests.support import create_df
from tillstar.llm.staging import stored

BENCHMARK_QUESTION = generate_text(500, 30)
CLEAN_TEXTS = {
    seed: generate_text(seed, 120, list(SYLLABLES)[seed % 4]) for seed in range(40)
}


def write_source_tables(spark, source_dir, rows) -> str:
    lang = F.when(
        F.col("doc_id").between(0, 39), F.lit(list(SYLLABLES))[F.col("doc_id") % 4]
    )
    create_documents_df(spark, rows).withColumn("lang", lang).write.parquet(
        f"{source_dir}/documents.parquet"
    )
    benchmark = create_df(spark, [(1, BENCHMARK_QUESTION)], "item_id long, text string")
    benchmark.write.parquet(f"{source_dir}/benchmark.parquet")
    return str(source_dir)


def test_each_stage_drops_only_the_expected_document(spark, tmp_path):
    injected_texts = {
        100: "404 !!!",
        101: CLEAN_TEXTS[1],
        102: replace_random_words(CLEAN_TEXTS[2], 0, 1),
        103: f"Quiz: {BENCHMARK_QUESTION}",
    }
    source_dir = write_source_tables(
        spark, tmp_path, (CLEAN_TEXTS | injected_texts).items()
    )
    docs = spark.read.parquet(f"{source_dir}/documents.parquet")
    *filter_stages, (_, pack) = corpus_pipeline.STAGES
    for (name, apply_filter), dropped_id in zip(
        filter_stages, [100, 1, 102, 103], strict=True
    ):
        filtered_df = stored(apply_filter(spark, docs, source_dir), name)
        assert filtered_df.dtypes == docs.dtypes
        assert sorted(filtered_df.collect()) == sorted(
            docs.filter(F.col("doc_id") != dropped_id).collect()
        )
        docs = filtered_df
    assert {row.doc_id for row in pack(spark, docs, source_dir).collect()} == {
        *CLEAN_TEXTS,
        101,
    } - {1}


@pytest.mark.parametrize(
    "name, dropped",
    [
        ("exact_dedup", [(9001, None), (None, None), (9009, generate_text(900, 40))]),
        (
            "near_dedup",
            [*make_edge_case_rows()[1:3], (None, None), (9009, generate_text(900, 40))],
        ),
        ("decontamination", []),
    ],
)
def test_downstream_filters_handle_edge_cases_in_isolation(
    spark, tmp_path, name, dropped
):
    source_dir = write_source_tables(spark, tmp_path, make_edge_case_rows())
    docs = spark.read.parquet(f"{source_dir}/documents.parquet")
    filtered_df = dict(corpus_pipeline.STAGES)[name](spark, docs, source_dir)
    assert filtered_df.dtypes == docs.dtypes
    assert Counter(row[:2] for row in filtered_df.collect()) == Counter(
        make_edge_case_rows()
    ) - Counter(dropped)


@pytest.mark.parametrize("is_empty", [False, True], ids=["odd rows", "no rows"])
def test_pipeline_runs_end_to_end(spark, tmp_path, is_empty):
    source_dir = write_source_tables(
        spark,
        tmp_path,
        [] if is_empty else [*CLEAN_TEXTS.items(), *make_edge_case_rows()],
    )
    ids = [
        row.doc_id
        for row in corpus_pipeline.run(spark, source_dir).filter("start = 0").collect()
    ]
    expected = {
        **dict.fromkeys([*CLEAN_TEXTS, None, 9006, 9009], 1),
        9010: 2,
        9001: 0,
        9002: 0,
        9003: 0,
    }
    assert (
        ids == []
        if is_empty
        else {doc_id: ids.count(doc_id) for doc_id in expected} == expected
    )
