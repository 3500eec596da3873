"""Tests for near-duplicate clustering against connected components of an all-pairs comparison."""

import math
import random
from collections import Counter
from itertools import combinations

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tests.llm.support import (
    assert_other_columns_unchanged,
    create_documents_df,
    replace_random_words,
    make_edge_case_rows,
    generate_text,
)
from tests.support import assert_rows_equal, create_df
from tillstar.llm import near_copies, queries
from tillstar.llm.components import connected_components
from tillstar.llm.corpus import read_table
from tillstar.llm.near_copies import (
    SimilarityConfig,
    drop_near_duplicates,
    mark_near_duplicates,
)
from tillstar.llm.probminhash import (
    probability_jaccard,
    compute_signatures,
    weighted_shingles,
)
from tillstar.llm.staging import staging
from tillstar.session import scoped_settings


def shingle_counts(text: str | None, width: int = 5) -> Counter:
    words = (text or "").lower().encode().split()
    return Counter(
        tuple(words[i : i + width]) for i in range(max(len(words) - width + 1, 1))
    )


def similarity(x: Counter, y: Counter) -> float:
    intersection = x.keys() & y.keys()
    union = x.keys() | y.keys()
    pairs = Counter((x[j], y[j]) for j in union) if intersection else {}
    return sum(
        1 / sum(n * max(a / x[i], b / y[i]) for (a, b), n in pairs.items())
        for i in intersection
    )


def reference_clusters(rows: list[tuple]) -> list[tuple]:
    counts, clusters = [shingle_counts(text) for _, text in rows], [
        {n} for n in range(len(rows))
    ]
    for a, b in combinations(range(len(rows)), 2):
        is_candidate = clusters[a] is not clusters[b] and not counts[
            a
        ].keys().isdisjoint(counts[b].keys())
        if is_candidate and similarity(counts[a], counts[b]) >= 0.8 - 1e-9:
            merged = clusters[a] | clusters[b]
            clusters = [
                merged if n in merged else members for n, members in enumerate(clusters)
            ]
    min_ids = [
        min({rows[n][0] for n in members} - {None}, default=None)
        for members in clusters
    ]
    return [
        (row[0], min_id, len(members))
        for row, min_id, members in zip(rows, min_ids, clusters)
    ]


def count_verified_pairs(monkeypatch) -> list[int]:
    original_link = near_copies._ClusterBuilder._link
    verified_counts = []

    def link_spy(builder, pairs):
        original_link(builder, pairs)
        verified_counts.append(builder._tried.count())

    monkeypatch.setattr(near_copies._ClusterBuilder, "_link", link_spy)
    return verified_counts


def make_near_duplicate_rows() -> list[tuple]:
    """Build an edit chain, variants near the similarity threshold, and texts dominated by one passage."""
    chain = [generate_text(1, 200)]
    for step in range(15):
        chain.append(replace_random_words(chain[-1], step, 3))
    random.Random(0).shuffle(chain)
    borderline_texts = [
        replace_random_words(generate_text(2, 150), seed, seed % 5 + 1)
        for seed in range(60)
    ]
    overlapping_texts = [
        f"{generate_text(3, 100)} {generate_text(seed, seed % 40 + 8)}"
        for seed in range(100, 180)
    ]
    repetitive_texts = [
        f"{generate_text(4, 6)} " * (n % 9 * 3 + 5) + generate_text(n, n % 13)
        for n in range(40)
    ]
    return [
        *enumerate(
            [
                *chain,
                *borderline_texts,
                *overlapping_texts,
                *repetitive_texts,
                chain[0].upper(),
            ]
        ),
        *make_edge_case_rows(),
    ]


@pytest.mark.parametrize(
    "likeness",
    [SimilarityConfig(), SimilarityConfig(bands=12, registers_per_band=1)],
    ids=["default", "coarse"],
)
def test_clusters_match_reference(spark, no_broadcast, likeness):
    result = mark_near_duplicates(
        create_documents_df(spark, make_near_duplicate_rows()), likeness
    )
    expected = reference_clusters(make_near_duplicate_rows())
    assert_rows_equal(result.select("doc_id", "class_id", "class_size"), expected)
    assert_other_columns_unchanged(result)


def test_keeps_one_row_per_cluster(spark):
    text = generate_text(1, 100)
    rows = [
        (3, text),
        (2, replace_random_words(text, 0, 1)),
        (2, replace_random_words(text, 0, 1)),
        (None, text),
    ]
    docs = create_documents_df(
        spark, [*rows, (None, "alone"), (None, "alone"), (7, None), (8, " ")]
    )
    deduped_df = drop_near_duplicates(docs)
    assert deduped_df.columns == docs.columns
    assert_rows_equal(
        deduped_df.select("doc_id", "text"), [rows[1], (None, "alone"), (7, None)]
    )


def test_large_groups_avoid_all_pairs_comparison(spark, monkeypatch):
    near_duplicates = [f"{generate_text(1, 120)} copy{i}" for i in range(400)]
    overlapping_texts = [
        f"{generate_text(2, 100)} {generate_text(seed, 18)}"
        for seed in range(1000, 1400)
    ]
    verified_counts = count_verified_pairs(monkeypatch)
    result = mark_near_duplicates(
        create_documents_df(spark, enumerate(near_duplicates + overlapping_texts))
    )
    assert Counter(row.class_size for row in result.collect()) == {400: 400, 1: 400}
    assert verified_counts[-1] < 10 * 800


def test_outliers_are_not_compared_with_every_cluster_member(spark, monkeypatch):
    words = generate_text(1, 150).split()

    def make_variant(seed: int, num_edits: int) -> str:
        positions = random.Random(seed).sample(range(5, 145, 5), num_edits)
        return " ".join(
            f"edit{seed}" if i in positions else word for i, word in enumerate(words)
        )

    texts = [make_variant(seed, 1 if seed < 300 else 4) for seed in range(500)]
    verified_counts = count_verified_pairs(monkeypatch)
    result = mark_near_duplicates(create_documents_df(spark, enumerate(texts)))
    assert Counter(row.class_size for row in result.collect()) == {300: 300, 1: 200}
    assert verified_counts[-1] < 10 * 500


def test_cluster_assignment_spreads_skewed_text_across_partitions(spark, no_broadcast):
    texts = [generate_text(seed if seed < 20 else 0, 30) for seed in range(2000)]
    result = mark_near_duplicates(
        create_documents_df(spark, enumerate(texts)).withColumn("_salt", F.lit(7))
    )
    with scoped_settings(spark, {"spark.sql.adaptive.enabled": "false"}):
        rows = result.select(F.spark_partition_id(), "class_size", "_salt").collect()
    assert Counter(row[1:] for row in rows) == {(1981, 7): 1981, (1, 7): 19}
    assert max(Counter(row[0] for row in rows).values()) < 1000


def test_empty_input_returns_no_clusters(spark):
    assert mark_near_duplicates(create_documents_df(spark, [])).collect() == []


def test_query_matches_reference(spark, tiny):
    rows = read_table(spark, tiny, "documents").select("doc_id", "text").collect()
    expected = [(*row, row[0] == row[1]) for row in reference_clusters(rows)]
    assert_rows_equal(queries.near_copy_classes(spark, tiny), expected)


def test_long_path_forms_one_connected_component(spark):
    edges = create_df(
        spark, [(n + 1, n) for n in range(40)] + [(51, 50)] * 2, "high long, low long"
    )
    with staging(spark) as stage:
        components = connected_components(edges, stage)
        assert_rows_equal(components, [(n, 0) for n in range(1, 41)] + [(51, 50)])


@settings(deadline=None)
@given(st.lists(st.text("ab c", max_size=40), min_size=2, max_size=2))
def test_probability_jaccard_matches_reference(texts):
    shingles = weighted_shingles(pa.array(texts), 2)
    actual = probability_jaccard(shingles.of_text(0), shingles.of_text(1))
    assert actual == pytest.approx(
        similarity(*(shingle_counts(text, 2) for text in texts))
    )


@pytest.mark.parametrize(
    "texts",
    [
        ["a " * 9 + "b", "a " + "b " * 9],
        [generate_text(1, 900), replace_random_words(generate_text(1, 900), 0, 100)],
    ],
)
def test_signature_match_rate_approximates_similarity(texts):
    num_registers = 2048
    signature_a, signature_b = compute_signatures(
        weighted_shingles(pa.array(texts), 1), num_registers
    )
    expected = similarity(*(shingle_counts(text, 1) for text in texts))
    assert (signature_a == signature_b).mean() == pytest.approx(
        expected, abs=2 / math.sqrt(num_registers)
    )


def test_signatures_are_independent_of_batching():
    texts = pa.array([generate_text(1, 3000), "", generate_text(2, 9)])
    batch_signatures = compute_signatures(weighted_shingles(texts, 5), 64)
    for row, signature in enumerate(batch_signatures):
        assert (
            compute_signatures(weighted_shingles(texts[row : row + 1], 5), 64)
            == signature
        ).all()
