"""Tests for exact deduplication against a dictionary-based reference."""

import hashlib
from collections import Counter, defaultdict

import pytest

from tests.llm.support import (
    assert_matches_sql,
    assert_other_columns_unchanged,
    create_documents_df,
    make_edge_case_rows,
    generate_text,
)
from tests.support import assert_rows_equal
from tillstar.llm import exact_copies, queries
from tillstar.llm.exact_copies import (
    ContentHashTable,
    drop_exact_duplicates,
    mark_exact_duplicates,
)
from tillstar.session import scoped_settings


@pytest.mark.parametrize(
    "limits",
    [{}, {"table_bytes": 8000, "max_buckets": 2}],
    ids=["one level", "spilling"],
)
def test_duplicate_groups_match_reference(spark, limits):
    rows = [
        *((n, generate_text(n % 50 if n % 3 else 0, 10)) for n in range(300)),
        *make_edge_case_rows(),
    ]
    ids_by_text = defaultdict(list)
    for doc_id, text in rows:
        ids_by_text[text or ""].append(doc_id)

    result = mark_exact_duplicates(create_documents_df(spark, rows), **limits)
    actual = result.collect()
    assert Counter((row.doc_id, row.text) for row in actual) == Counter(rows)
    for row in actual:
        group = ids_by_text[row.text or ""]
        assert (row.keep_id, row.group_size) == (
            max(set(group) - {None}, default=None),
            len(group),
        )
        assert row.text_sha256 == hashlib.sha256((row.text or "").encode()).hexdigest()
        assert row.doc_id == row.keep_id or not row.kept
    assert sorted(row.text or "" for row in actual if row.kept) == sorted(ids_by_text)
    assert_other_columns_unchanged(result, "kept")


def test_retained_rows_are_unchanged(spark):
    docs = create_documents_df(
        spark, [(1, "a"), (2, "a"), (2, "a"), (3, "A"), (4, ""), (5, None)]
    )
    deduped_df = drop_exact_duplicates(docs)
    assert deduped_df.dtypes == docs.dtypes
    assert_rows_equal(
        deduped_df.select("doc_id", "text"), [(2, "a"), (3, "A"), (5, None)]
    )
    assert_other_columns_unchanged(deduped_df)


def test_empty_input_returns_no_groups(spark):
    assert mark_exact_duplicates(create_documents_df(spark, [])).collect() == []


def test_hash_table_distinguishes_texts_when_all_hashes_collide():
    table = ContentHashTable(1 << 20)
    for row in range(200):
        table.add(row, row, 1, 7, b"text %d" % (row % 100))
    assert [group.rows for group in table.groups] == [[n, n + 100] for n in range(100)]


def test_full_hash_table_accepts_duplicates_of_existing_texts():
    table = ContentHashTable(1)
    assert table.add(0, 0, 1, 1, b"first") and not table.add(1, 1, 1, 2, b"second")
    assert table.add(2, 2, 5, 1, b"first").size == 6


def test_query_matches_sql(spark, typical):
    result = queries.exact_copy_groups(spark, typical)
    assert_matches_sql(result, "exact_copy_groups", typical)


@pytest.mark.parametrize("threshold", ["10m", "-1"], ids=["broadcast", "shuffle"])
def test_skewed_text_is_resolved_in_bounded_groups(spark, monkeypatch, threshold):
    original_resolve = exact_copies._resolve_by_level
    max_group_sizes = []

    def resolve_spy(representatives, *limits):
        max_group_sizes.append(
            max(size for _, size in representatives.groupBy("hash").count().collect())
        )
        return original_resolve(representatives, *limits)

    monkeypatch.setattr(exact_copies, "_resolve_by_level", resolve_spy)
    rows = [
        (doc_id, "again" if doc_id < 500 else f"text {doc_id}") for doc_id in range(520)
    ]
    docs = create_documents_df(
        spark, [*rows, (499, "again"), (None, "again")], partitions=25
    )
    with scoped_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": threshold}):
        actual = mark_exact_duplicates(docs, table_bytes=40_000).collect()
    group_counts = Counter((row.keep_id, row.group_size) for row in actual)
    assert group_counts == {
        (499, 502): 502,
        **{(doc_id, 1): 1 for doc_id in range(500, 520)},
    }
    assert sorted(row.doc_id for row in actual if row.kept) == list(range(499, 520))
    assert max(max_group_sizes) <= 12
