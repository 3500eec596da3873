"""Tests for handling invalid UTF-8. The corrupted text is synthetic."""

import pytest
from pyspark.sql import functions as F

from tests.llm.support import generate_text
from tests.support import assert_rows_equal, create_df
from tillstar.llm.exact_copies import mark_exact_duplicates
from tillstar.llm.language_id import identify_languages, train_language_model
from tillstar.llm.near_copies import mark_near_duplicates
from tillstar.llm.packing import pack_documents
from tillstar.llm.personal_data import find_personal_data

CORRUPTED = (
    b"caf\xc3 \xff to a@example.com " + generate_text(1, 40).encode() + b" \xe2\x82"
)
REPAIRED = CORRUPTED.decode(errors="replace").encode()

TEXT_OPERATORS = {
    "language": lambda docs: identify_languages(
        docs, train_language_model(docs)
    ).select("score"),
    "personal data": lambda docs: find_personal_data(docs).select(
        "findings", "masked_text"
    ),
    "near copies": lambda docs: mark_near_duplicates(docs).select("class_id"),
    "tokens": lambda docs: pack_documents(docs).select("ids"),
}


@pytest.fixture
def docs(spark):
    binary_df = create_df(
        spark, [(1, CORRUPTED), (2, REPAIRED)], "doc_id long, text binary"
    )
    return binary_df.withColumns(
        {"text": F.col("text").cast("string"), "lang": F.lit("en")}
    )


@pytest.mark.parametrize("reading", TEXT_OPERATORS)
def test_invalid_utf8_is_decoded_as_replacement_characters(docs, reading):
    first, second = TEXT_OPERATORS[reading](docs).collect()
    assert first == second


def test_exact_dedup_compares_raw_bytes(docs):
    result = mark_exact_duplicates(docs).select(
        F.col("text").cast("binary"), "group_size"
    )
    assert_rows_equal(result, [(CORRUPTED, 1), (REPAIRED, 1)])
