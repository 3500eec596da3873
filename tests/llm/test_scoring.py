"""Tests for language model scoring against reference implementations on short texts."""

import math
import zlib
from collections import Counter
from fractions import Fraction
from functools import partial

import pytest
from pyspark.sql import functions as F

from tests.llm.support import (
    assert_other_columns_unchanged,
    create_documents_df,
    make_edge_case_rows,
    generate_text,
)
from tests.support import assert_rows_equal, get_final_plan
from tillstar.llm import queries
from tillstar.llm.context_tree import score_by_context_tree
from tillstar.llm.corpus import read_table
from tillstar.llm.unigrams import score_by_unigrams
from tillstar.sources import scratch


def get_bit_contexts(text: str | None, depth: int) -> list[tuple]:
    """Return (bit prefix within the byte, preceding bytes in reverse order, bit) for each bit."""
    padded = b"\xff" * depth + (text or "").encode() + b"\xff"
    return [
        (
            f"{padded[i]:08b}"[:bit_pos],
            padded[i - depth : i][::-1],
            f"{padded[i]:08b}"[bit_pos],
        )
        for i in range(depth, len(padded))
        for bit_pos in range(8)
    ]


def weighted_probability(events: list[tuple]) -> Fraction:
    """Recursively compute a context tree node's probability of ``(context, bit)`` events."""
    kt_estimate, bit_counts = Fraction(1), Counter()
    for _, bit in events:
        kt_estimate *= Fraction(2 * bit_counts[bit] + 1, 2 * bit_counts.total() + 2)
        bit_counts[bit] += 1
    if not events or not events[0][0]:
        return kt_estimate
    children_probability = math.prod(
        weighted_probability(
            [(context[1:], bit) for context, bit in events if context[0] == byte]
        )
        for byte in {context[0] for context, _ in events}
    )
    return (kt_estimate + children_probability) / 2


def reference_log10_probability(
    text: str | None, train_texts: list, depth: int
) -> float:
    train_events = [
        event for doc in train_texts for event in get_bit_contexts(doc, depth)
    ]
    total = 0.0
    for bit_prefix, context, bit in get_bit_contexts(text, depth):
        events = [event[1:] for event in train_events if event[0] == bit_prefix]
        joint_probability = weighted_probability([*events, (context, bit)])
        total += math.log10(joint_probability / weighted_probability(events))
    return total


def reference_unigram_scores(rows: list[tuple], is_train) -> list[tuple]:
    tokenized_docs = [
        [*(text or "").encode().lower().split(), None] for _, text in rows
    ]
    counts = Counter(
        token
        for row, doc in zip(rows, tokenized_docs)
        if is_train(row[0])
        for token in doc
    )
    total = counts.total()
    smoothed_total = total + 0.1 * (len(counts) + 1)
    scores = [
        math.fsum(math.log10((counts[t] + 0.1) / smoothed_total) for t in doc)
        for doc in tokenized_docs
    ]
    return [
        (row[0], len(doc), sum(token in counts for token in doc), total, score)
        for row, doc, score in zip(rows, tokenized_docs, scores)
    ]


@pytest.mark.parametrize("depth, broadcast_grams", [(0, 1000), (3, 4)])
def test_context_tree_scores_match_reference(spark, depth, broadcast_grams):
    train_texts = ["abababab", "abcabc é", "abababab", None]
    rows = [
        *zip([1, 2, 1, 3], train_texts),
        (10, "ababc"),
        (10, "zz"),
        (11, ""),
        (None, "ab"),
    ]
    result = score_by_context_tree(
        create_documents_df(spark, rows), F.col("doc_id") < 10, depth, broadcast_grams
    )
    expected = []
    for doc_id, text in rows:
        score = reference_log10_probability(text, train_texts, depth)
        expected.append(
            (doc_id, score, -score / math.log10(2) / (len((text or "").encode()) + 1))
        )
    actual = result.select("doc_id", "log10_probability", "bits_per_byte")
    assert_rows_equal(actual, expected, tolerance=1e-8)


def test_untrained_model_scores_eight_bits_per_byte(spark):
    result = score_by_context_tree(
        create_documents_df(spark, make_edge_case_rows()), F.lit(False), depth=2
    )
    bits_per_byte = [row.bits_per_byte for row in result.collect()]
    assert bits_per_byte == pytest.approx([8] * len(make_edge_case_rows()))
    assert_other_columns_unchanged(result)


@pytest.mark.parametrize("broadcast_words", [0, 50])
def test_unigram_scores_are_independent_of_broadcast_size(
    spark, no_broadcast, broadcast_words
):
    rows = [
        *((n, generate_text(n, 50).title()) for n in range(20)),
        *make_edge_case_rows(),
    ]
    docs = create_documents_df(spark, rows)
    result = score_by_unigrams(
        docs, F.col("doc_id") % 2 == 1, broadcast_words=broadcast_words
    )
    expected = reference_unigram_scores(
        rows, lambda doc_id: doc_id is not None and doc_id % 2 == 1
    )
    assert_rows_equal(
        result.select("doc_id", *result.columns[-4:]), expected, tolerance=1e-10
    )
    assert_other_columns_unchanged(result)


@pytest.mark.parametrize("score", [score_by_context_tree, score_by_unigrams])
def test_empty_input_returns_no_scores(spark, score):
    assert score(create_documents_df(spark, []), F.lit(True)).collect() == []


@pytest.mark.parametrize(
    "score", [score_by_context_tree, partial(score_by_unigrams, broadcast_words=0)]
)
def test_joins_do_not_broadcast_model_or_items(spark, monkeypatch, score):
    plans, original_copy = [], scratch._copy

    def capture_plan_and_copy(df, folder):
        plans.append(get_final_plan(df))
        return original_copy(df, folder)

    monkeypatch.setattr(scratch, "_copy", capture_plan_and_copy)
    score(create_documents_df(spark, [(1, "a b"), (2, "b c")]), F.lit(True))
    assert any("Join" in plan for plan in plans)
    assert not any("Broadcast" in plan for plan in plans)


def test_query_includes_unigram_baseline_and_compresses_held_out_text(spark, tiny):
    def is_train(doc_id: int) -> bool:
        return zlib.crc32(str(doc_id).encode()) % 10 != 0

    rows = read_table(spark, tiny, "documents").select("doc_id", "text").collect()
    actual = queries.language_model_scores(spark, tiny).collect()
    baseline = [(row.doc_id, *row[2:6]) for row in actual]
    assert_rows_equal(
        baseline, reference_unigram_scores(rows, is_train), tolerance=1e-10
    )
    assert all(row.held_out != is_train(row.doc_id) and row.score < 0 for row in actual)
    bits_per_byte = sorted(row.bits_per_byte for row in actual if row.held_out)
    assert bits_per_byte[len(bits_per_byte) // 2] < 3
