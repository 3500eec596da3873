"""Tests for repeated phrase and byte string removal against a sliding-window reference."""

import hashlib
import random
from unittest import mock

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tests.llm.support import (
    assert_matches_sql,
    assert_other_columns_unchanged,
    create_documents_df,
    replace_random_words,
    make_edge_case_rows,
    generate_text,
)
from tests.support import assert_rows_equal
from tillstar.llm import corpus, passages, queries, repeated_phrases
from tillstar.llm.repeated_bytes import remove_repeated_bytes, repeated_strings
from tillstar.llm.repeated_phrases import remove_repeated_phrases
from tillstar.llm.run_length_index import RunLengthIndex, build_suffix_array
from tillstar.llm.staging import staging

small_alphabet_texts = st.lists(
    st.text("ab c", min_size=1, max_size=60), min_size=1, max_size=6
)


def reference_repeat_flags(texts: list, window: int) -> list[list[bool]]:
    """Flag each position in each text where a previously seen window starts."""
    seen, flags = set(), []
    for tokens in texts:
        flags.append([False] * len(tokens))
        for start in range(len(tokens) - window + 1):
            flags[-1][start] = tokens[start : start + window] in seen
            seen.add(tokens[start : start + window])
    return flags


def reference_masked_texts(texts: list, window: int) -> list[list]:
    """Return each text with every token (word or byte) in a repeated window replaced by None."""
    masked_texts = [list(tokens) for tokens in texts]
    for tokens, flags in zip(masked_texts, reference_repeat_flags(texts, window)):
        for start in np.flatnonzero(flags):
            tokens[start : start + window] = [None] * window
    return masked_texts


def get_masked_spans(tokens: list) -> list[tuple[int, int]]:
    boundaries = np.flatnonzero(
        np.diff([False, *(token is None for token in tokens), False])
    ).tolist()
    return list(zip(boundaries[::2], boundaries[1::2]))


def make_repetitive_rows() -> list[tuple]:
    """Build exact and near duplicates, plus texts sharing a passage surrounded by common words."""
    rng = random.Random(0)
    shared_passage = generate_text(1, 45)
    base_text = generate_text(2, 700)
    rows = [
        (doc_id, replace_random_words(base_text, doc_id, doc_id % 4))
        for doc_id in range(12)
    ]
    for doc_id in range(100, 220):
        prefix, suffix = (
            " ".join(rng.choices(["so", "to", "é"], k=6)) for _ in range(2)
        )
        separator = rng.choice([" ", "\n", "  "])
        rows.append(
            (
                doc_id,
                f"{generate_text(doc_id, 25)} {prefix}{separator}{shared_passage} {suffix}",
            )
        )
    return rows + make_edge_case_rows()


def collect_in_corpus_order(result) -> tuple[list, list]:
    rows = result.withColumn("variant", corpus.doc_key_columns()[1]).collect()
    keys = {
        (row.doc_id is not None, row.doc_id, row.variant, row.text or "")
        for row in rows
    }
    return rows, [key[1::2] for key in sorted(keys)]


@pytest.mark.parametrize(
    "limits", [{}, {"block": 16, "crowd": 4}], ids=["default", "crowded"]
)
def test_phrase_removal_matches_reference_regardless_of_skew(
    spark, no_broadcast, limits
):
    result = remove_repeated_phrases(
        create_documents_df(spark, make_repetitive_rows()), **limits
    )
    rows, keys = collect_in_corpus_order(result)
    expected = dict(
        zip(
            keys,
            reference_masked_texts(
                [tuple(text.encode().split()) for _, text in keys], 20
            ),
        )
    )
    assert len(rows) == len(make_repetitive_rows())
    for row in rows:
        masked_words = expected[row.doc_id, row.text or ""]
        assert (row.n_words, row.removed) == (
            len(masked_words),
            get_masked_spans(masked_words),
        )
        assert row.kept_text.encode().split() == [
            word for word in masked_words if word is not None
        ]
    assert_other_columns_unchanged(result)


@pytest.mark.parametrize(
    "limits", [{}, {"block": 128, "crowd": 4}], ids=["default", "crowded"]
)
def test_byte_removal_matches_reference_regardless_of_skew(spark, limits):
    result = remove_repeated_bytes(
        create_documents_df(spark, make_repetitive_rows()), **limits
    )
    rows, keys = collect_in_corpus_order(result)
    expected = dict(
        zip(keys, reference_masked_texts([text.encode() for _, text in keys], 100))
    )
    assert len(rows) == len(make_repetitive_rows())
    for row in rows:
        masked_bytes = expected[row.doc_id, row.text or ""]
        assert (row.n_bytes, row.removed) == (
            len(masked_bytes),
            get_masked_spans(masked_bytes),
        )
        assert row.kept_bytes == bytes(
            byte for byte in masked_bytes if byte is not None
        )
    assert_other_columns_unchanged(result)


def test_retained_text_preserves_whitespace(spark):
    docs = create_documents_df(spark, [(1, "a b c"), (2, "x\n\ny a  b\tc z\n")])
    result = remove_repeated_phrases(docs, window=3).select("doc_id", "kept_text")
    assert_rows_equal(result, [(1, "a b c"), (2, "x\n\ny z\n")])


@pytest.mark.parametrize("remove", [remove_repeated_phrases, remove_repeated_bytes])
def test_empty_input_returns_no_rows(spark, remove):
    assert remove(create_documents_df(spark, [])).collect() == []


def test_passage_shared_by_all_documents_does_not_skew_shards(spark):
    shared_passage = generate_text(1, 60)
    docs = create_documents_df(
        spark, [(n, f"{generate_text(n, 30)} {shared_passage}") for n in range(2, 600)]
    )
    texts = docs.select(
        *corpus.doc_key_columns(),
        F.lit(0).alias("start"),
        corpus.content().alias("content"),
    )
    with staging(spark) as stage:
        sharded_df = passages._shard_passages(
            texts, passages.MatchConfig(True, 20, 8, 512), 16, stage
        )
        shard_sizes = dict(sharded_df.groupBy("shard").count().collect())
    assert shard_sizes.pop(None) > 598 and max(shard_sizes.values(), default=0) <= 16


def test_word_query_matches_sql(spark, tiny):
    result = queries.words_left_of_repeats(spark, tiny)
    assert_matches_sql(result, "words_left_of_repeats", tiny)


def test_byte_query_matches_reference(spark, tiny):
    docs = sorted(
        corpus.read_table(spark, tiny, "documents").select("doc_id", "text").collect()
    )
    expected = []
    for doc, masked_bytes in zip(
        docs, reference_masked_texts([(doc.text or "").encode() for doc in docs], 100)
    ):
        retained_bytes = bytes(byte for byte in masked_bytes if byte is not None)
        counts = (
            len(masked_bytes),
            len(masked_bytes) - len(retained_bytes),
            len(get_masked_spans(masked_bytes)),
        )
        expected.append(
            (doc.doc_id, *counts, hashlib.sha256(retained_bytes).hexdigest())
        )
    assert_rows_equal(queries.bytes_left_of_repeats(spark, tiny), expected)


@settings(deadline=None)
@given(small_alphabet_texts, st.integers(1, 6))
def test_index_finds_all_repeats(texts, window):
    texts = [text.encode() for text in texts]
    actual = repeated_strings(pa.array(texts), window).values.tolist()
    assert actual == sum(reference_repeat_flags(texts, window), [])


@settings(deadline=None)
@given(small_alphabet_texts, st.integers(1, 3), st.sampled_from([2, 2**63]))
def test_automata_find_all_repeats_despite_hash_collisions(texts, window, hash_modulus):
    original_span_hashes = repeated_phrases.span_hashes

    def compute_weak_hashes(*spans):
        return original_span_hashes(*spans) % np.uint64(hash_modulus)

    with mock.patch.object(repeated_phrases, "span_hashes", compute_weak_hashes):
        actual = repeated_phrases.repeated_phrases(
            pa.array(texts), window
        ).values.tolist()
    assert actual == sum(
        reference_repeat_flags([tuple(text.split()) for text in texts], window), []
    )


@settings(deadline=None)
@given(st.lists(st.integers(0, 2), max_size=80), st.sampled_from([None, 1, 7]))
def test_matching_statistics_agree_with_naive_suffix_array(symbols, stride):
    symbols = [*symbols, 3]
    suffix_array = sorted(range(len(symbols)), key=lambda start: symbols[start:])
    text = np.array(symbols)
    assert build_suffix_array(text).tolist() == suffix_array

    batches = RunLengthIndex.build(text, stride).matching_statistics(text, len(text))
    actual = {
        position: (match_position, length)
        for batch in batches
        for position, match_position, length in zip(*batch)
    }
    for prev_start, start in zip(suffix_array, suffix_array[1:]):
        symbol_matches = [a == b for a, b in zip(symbols[start:], symbols[prev_start:])]
        assert actual[start] == (prev_start, symbol_matches.index(False))


def test_duplicates_add_few_runs_to_index():
    symbols = np.frombuffer(generate_text(1, 200).encode(), np.uint8).astype(np.int32)
    base_index, repeated_index = (
        RunLengthIndex.build(np.append(np.tile(symbols, n), 256)) for n in (1, 50)
    )
    assert len(repeated_index.rows) <= len(base_index.rows) + 10
