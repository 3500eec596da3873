"""Tests for benchmark decontamination against a brute-force n-gram search."""

import re

import pytest

from tests.llm.support import (
    assert_matches_sql,
    assert_other_columns_unchanged,
    create_documents_df,
    make_edge_case_rows,
    generate_text,
)
from tests.support import assert_rows_equal, get_final_plan, create_df
from tillstar.llm import queries
from tillstar.llm.decontamination import (
    drop_contaminated,
    mark_contamination,
    remove_benchmark_spans,
)

BENCHMARK_SCHEMA = "item_id long, text string"
BENCHMARK_QUESTION = generate_text(1, 13)


def tokenize_words(text: str | None) -> list[bytes]:
    return re.findall(rb"[a-z0-9\x80-\xff]+", (text or "").encode().lower())


def reference_contamination(text: str | None, items: list[tuple]) -> tuple:
    doc_words = tokenize_words(text)
    hit_positions = set()
    matched_ids = set()
    for item_id, item in items:
        item = tokenize_words(item)
        size = min(len(item), 13)
        ngrams = [item[i : i + size] for i in range(len(item) - size + 1) if size]
        for start in range(len(doc_words)):
            if doc_words[start : start + size] in ngrams:
                hit_positions.update(range(start, start + size))
                matched_ids.add(item_id)
    contaminated = bool(hit_positions) and 20 * len(hit_positions) >= len(doc_words)
    return (
        len(doc_words),
        sorted(hit_positions),
        sorted(map(str, matched_ids - {None})),
        contaminated,
    )


@pytest.mark.parametrize("max_broadcast_bytes", [1 << 20, 0])
def test_contamination_matches_reference(spark, no_broadcast, max_broadcast_bytes):
    items = [
        (2, BENCHMARK_QUESTION),
        (10, BENCHMARK_QUESTION),
        (10, BENCHMARK_QUESTION),
        (3, generate_text(2, 30)),
        (4, "Écho, two"),
    ]
    items += [(5, None), (6, "?!"), (None, "nameless item"), (7, "ab " * 14)]
    rows = [
        (1, BENCHMARK_QUESTION.upper().replace(" ", "_-\n")),
        (2, f"{generate_text(3, 247)} {BENCHMARK_QUESTION}"),
        (3, f"{generate_text(3, 248)} {BENCHMARK_QUESTION}"),
        (4, BENCHMARK_QUESTION.rpartition(" ")[0]),
        (5, f"{generate_text(2, 20)} break {generate_text(2, 30)}"),
        (6, "écho two; ÉCHO TWO"),
        (None, "a nameless item"),
        *make_edge_case_rows(),
    ]
    benchmark = create_df(spark, items, BENCHMARK_SCHEMA)
    result = mark_contamination(
        create_documents_df(spark, rows),
        benchmark,
        max_broadcast_bytes=max_broadcast_bytes,
    )
    actual = result.select("doc_id", "n_words", "hit_words", "item_ids", "contaminated")
    plan = get_final_plan(actual)
    assert ("BroadcastHashJoin" in plan) == bool(
        max_broadcast_bytes
    ) and "Python" not in plan
    assert_rows_equal(
        actual,
        [(doc_id, *reference_contamination(text, items)) for doc_id, text in rows],
    )
    assert_other_columns_unchanged(result)


def test_removes_contaminated_documents_or_spans(spark):
    benchmark = create_df(spark, [(1, BENCHMARK_QUESTION)], BENCHMARK_SCHEMA)
    long_text = generate_text(3, 300)
    rows = [
        (1, f"  Q: {BENCHMARK_QUESTION}? A:\nyes"),
        (2, f"{long_text} {BENCHMARK_QUESTION}"),
        (3, "clean"),
        (4, None),
    ]
    docs = create_documents_df(spark, rows)
    filtered_df = drop_contaminated(docs, benchmark)
    cleaned_df = remove_benchmark_spans(docs, benchmark)
    assert filtered_df.columns == cleaned_df.columns == docs.columns
    assert_rows_equal(filtered_df.select("doc_id", "text"), rows[1:])
    expected = [(1, "  Q: A:\nyes"), (2, f"{long_text} "), *rows[2:]]
    assert_rows_equal(cleaned_df.select("doc_id", "text"), expected)


def test_handles_empty_documents_or_benchmark_table(spark):
    assert (
        mark_contamination(
            create_documents_df(spark, []),
            create_df(spark, [(1, "a")], BENCHMARK_SCHEMA),
        ).collect()
        == []
    )
    assert (
        drop_contaminated(
            create_documents_df(spark, [(1, "a")]),
            create_df(spark, [], BENCHMARK_SCHEMA),
        ).count()
        == 1
    )


def test_query_matches_sql(spark, tiny):
    result = queries.benchmark_contamination(spark, tiny)
    assert_matches_sql(result, "benchmark_contamination", tiny)
