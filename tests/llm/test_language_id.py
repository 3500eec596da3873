"""Tests for language identification, covering held-out accuracy and codeword decoding."""

from dataclasses import replace

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.llm.support import (
    SYLLABLES,
    assert_other_columns_unchanged,
    create_documents_df,
    make_edge_case_rows,
    generate_text,
)
from tests.support import assert_rows_equal, create_df
from tillstar.llm import language_id, queries
from tillstar.llm.corpus import read_table
from tillstar.llm.language_id import (
    codewords,
    drop_unidentified,
    identify_languages,
    train_language_model,
)

LABELLED_SCHEMA = "text string, lang string"


@pytest.fixture(scope="module")
def model(spark):
    rows = [
        (generate_text(seed, 150, lang), lang)
        for lang in SYLLABLES
        for seed in range(15)
    ]
    rows += [(None, "xx"), ("123", "yy"), ("no label", None)]
    return train_language_model(create_df(spark, rows, LABELLED_SCHEMA))


def test_predicts_language_of_unseen_texts(spark, model):
    languages = list(SYLLABLES)
    rows = [
        (seed, generate_text(seed, 4 + seed % 30, languages[seed % 4]))
        for seed in range(100, 300)
    ]
    predictions = identify_languages(create_documents_df(spark, rows), model).collect()
    assert model.languages == ("de", "en", "es", "fr")
    assert all(
        row.lang_pred == languages[row.doc_id % 4] and not row.ambiguous
        for row in predictions
    )


def test_decode_corrects_single_bit_errors(model):
    for language_index, codeword in enumerate(model.codewords):
        for flip_mask in 1 - 2 * np.eye(len(codeword)):
            assert model.decode(3 * codeword * flip_mask).argmax() == language_index


def test_decode_weights_bits_by_reliability(model):
    differing_bits = model.codewords[0] != model.codewords[1]
    bit_weights = model.trust.copy()
    bit_weights[1, differing_bits] = 0
    margins = 3.0 * model.codewords[0]
    assert model.decode(margins).argmax() == 0
    assert replace(model, trust=bit_weights).decode(margins).argmax() == 1


def test_margins_use_full_text_regardless_of_block_size(model, monkeypatch):
    text = f"{generate_text(1, 3000, 'en')} {generate_text(2, 30_000, 'de')}"
    margins = model.margins(text)
    assert model.languages[model.decode(margins).argmax()] == "de"
    monkeypatch.setattr(language_id, "_BLOCK_CHARACTERS", 1001)
    assert model.margins(text) == pytest.approx(margins, rel=1e-3)


def test_drops_evenly_mixed_languages_and_texts_without_letters(spark, model):
    mixed_rows = [
        (n, f"{generate_text(1, n, 'de')} {generate_text(2, 400 - n, 'es')}")
        for n in range(1, 400)
    ]
    docs = create_documents_df(spark, [*mixed_rows, (400, "12 34"), (401, None)])
    filtered_df = drop_unidentified(docs, model)
    dropped_ids = set(range(1, 402)) - {row.doc_id for row in filtered_df.collect()}
    assert filtered_df.columns == docs.columns
    assert {400, 401} < dropped_ids < {400, 401, *range(140, 260)}
    german_rows = drop_unidentified(docs, model, wanted=["de"]).collect()
    assert min(row.doc_id for row in german_rows) > min(dropped_ids)


def test_handles_edge_case_rows(spark, model):
    result = identify_languages(
        create_documents_df(spark, make_edge_case_rows()), model
    )
    predictions = result.collect()
    assert len(predictions) == len(make_edge_case_rows())
    for row in predictions:
        has_letter = any(map(str.isalpha, row.text or ""))
        assert row.lang_pred in (model.languages if has_letter else ["und"])
        assert 0 < row.score <= 1 if has_letter else row.score == 0
    assert_other_columns_unchanged(result, "score")
    assert identify_languages(create_documents_df(spark, []), model).collect() == []


@pytest.mark.parametrize(
    "rows, expected", [([], ("und", 0.0)), ([("one", "en")], ("en", 1.0))]
)
def test_model_supports_zero_or_one_language(spark, rows, expected):
    trained_model = train_language_model(create_df(spark, rows, LABELLED_SCHEMA))
    docs = create_documents_df(spark, [(1, "word")])
    assert_rows_equal(
        identify_languages(docs, trained_model).select("lang_pred", "score"), [expected]
    )
    assert drop_unidentified(docs, trained_model).count() == 1


def test_learns_language_from_duplicates_of_one_text(spark):
    labelled_df = create_df(
        spark,
        [(generate_text(1, 200, lang), lang) for lang in ("de", "es")],
        LABELLED_SCHEMA,
    )
    duplicated_df = labelled_df.withColumn(
        "copy", F.explode(F.sequence(F.lit(1), F.lit(5000)))
    )
    trained_model = train_language_model(duplicated_df, max_examples=100)
    result = identify_languages(
        create_documents_df(spark, [(1, generate_text(2, 50, "es"))]), trained_model
    )
    assert_rows_equal(result.select("lang_pred", "ambiguous"), [("es", False)])


@pytest.mark.parametrize("languages", [4, 5, 6, 30, 180])
def test_codewords_meet_minimum_hamming_distance(languages):
    codebook = codewords(languages)
    distances = (codebook[:, None] != codebook).sum(axis=2)
    assert distances[~np.eye(languages, dtype=bool)].min() >= 4


def test_query_is_accurate_on_held_out_documents(spark, typical):
    docs = read_table(spark, typical, "documents").dropna(subset=["lang", "text"])
    held_out_df = (
        queries.document_languages(spark, typical)
        .filter("held_out")
        .join(docs, "doc_id")
    )
    is_correct = (F.col("lang") == F.col("lang_pred")).cast("int")
    accuracy, count = held_out_df.agg(F.avg(is_correct), F.count("*")).first()
    assert accuracy > 0.98 and count == pytest.approx(docs.count() / 4, rel=0.2)
