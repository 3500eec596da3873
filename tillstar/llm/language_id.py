"""Language identification using error-correcting output codes (ECOC).

Each language has a codeword. One logistic classifier over hashed character n-grams predicts each
bit, and loss-weighted decoding (Escalera, Pujol and Radeva, 2010) picks the nearest codeword, which
tolerates a few bit errors. A text is ambiguous if a second codeword is almost as close.
"""

import math
import unicodedata
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Row, Window
from pyspark.sql import functions as F

from tillstar.llm import corpus

UNDETERMINED = "und"
FEATURE_BITS = 18
MAX_NGRAM_LENGTH = 4

# Training excerpts cycle through these lengths, so the model also learns to classify short texts.
_EXAMPLE_LENGTHS = (24, 60, 150, 400)
_EXAMPLES_PER_DOCUMENT = 5
_EXAMPLES_PER_SLICE = 20
# Added to the n-gram count when normalizing features, so very short texts get low confidence.
_DAMPING = 24
_EPOCHS, _BATCH, _LEARNING_RATE = 4, 16, 3.0
_BLOCK_CHARACTERS = 1 << 16
# All Unicode letters are in the first four planes.
_LETTER_CODES = 0x40000


@dataclass(frozen=True)
class LanguageModel:
    """ECOC model: +1/-1 codewords, per-bit n-gram weights and decoding weights (``trust``)."""

    languages: tuple[str, ...]
    codewords: np.ndarray
    weights: np.ndarray
    trust: np.ndarray
    in_word: np.ndarray

    def margins(self, text: str) -> np.ndarray:
        """Return the log-odds that each bit of the text's codeword is +1."""
        weight_sums = np.zeros(self.codewords.shape[1])
        num_ngrams = 0
        for features in ngram_features(text, self.in_word):
            weight_sums += np.ones(len(features), np.float32) @ self.weights.take(
                features, axis=0
            )
            num_ngrams += len(features)
        return weight_sums / (num_ngrams + _DAMPING)

    def decode(self, margins: np.ndarray) -> np.ndarray:
        """Return per-language scores as a softmax over the negated weighted codeword losses."""
        losses = (self.trust * np.logaddexp(0, -self.codewords * margins)).sum(axis=1)
        exp_scores = np.exp((losses.min() - losses) * math.sqrt(len(margins)))
        return exp_scores / exp_scores.sum()


def codewords(num_languages: int) -> np.ndarray:
    """Build a +1/-1 codeword per language, with any two differing in about half of their bits.

    Up to five languages use an exhaustive code, with one bit per binary split. For more, pick the
    code with the largest minimum Hamming distance from a seeded series of random candidates.
    """
    if num_languages <= 5:
        splits = np.arange(1, 2 ** max(num_languages - 1, 0))
        return 1 - 2 * ((splits >> np.arange(num_languages)[:, None]) & 1)
    num_bits = math.ceil(5 * math.log2(num_languages))
    rng = np.random.default_rng(0)
    balanced_code = np.tile(1 - 2 * (np.arange(num_languages)[:, None] % 2), num_bits)
    candidates = (rng.permuted(balanced_code, axis=0) for _ in range(200))
    return min(
        candidates,
        key=lambda code: (code @ code.T - 2 * num_bits * np.eye(num_languages)).max(),
    )


def ngram_features(text: str, word_char_mask: np.ndarray) -> Iterator[np.ndarray]:
    """Yield hashed character 1- to 4-grams of the text's lowercased words, one block at a time."""
    code_points = np.frombuffer(f" {text.lower()} ".encode("utf-32-le"), np.uint32)
    is_letter = word_char_mask.take(code_points, mode="clip")
    keep_mask = is_letter | np.concatenate([[True], is_letter[:-1]])
    code_points = np.where(is_letter, code_points, np.uint32(0x20))[keep_mask]
    for start in range(0, len(code_points), _BLOCK_CHARACTERS):
        block = code_points[start : start + _BLOCK_CHARACTERS + MAX_NGRAM_LENGTH - 1]
        hashes = np.ones(len(block) + 1, np.uint32)
        ngram_hashes = []
        for offset in range(MAX_NGRAM_LENGTH):
            hashes = (hashes[:-1] ^ (hashes[:-1] >> 15) ^ block[offset:]) * np.uint32(
                0x9E3779B1
            )
            ngram_hashes.append(hashes[:_BLOCK_CHARACTERS])
        yield np.concatenate(ngram_hashes) >> (32 - FEATURE_BITS)


def train_language_model(docs: DataFrame, max_examples: int = 16_000) -> LanguageModel:
    """Train a model on the rows with a non-null ``lang`` and at least one letter in ``text``.

    The classifiers are fitted, one task per bit, on at most ``max_examples`` excerpts of up to 400
    characters. Each language gets an equal quota of at least one. Sampling is hash-based, so it is
    independent of row order and partitioning. If there are no usable rows, the model has no
    languages.
    """
    labelled = docs.filter(F.col("lang").isNotNull() & F.col("text").rlike(r"\p{L}"))
    sample_key = (F.pmod(F.xxhash64("text"), F.lit(2**52)) / 2**52).alias("lot")
    labelled = labelled.select(
        F.col("lang").cast("string").alias("lang"), "text", sample_key
    )
    lang_stats = sorted(
        labelled.groupBy("lang").agg(F.count("*"), F.min("lot")).collect()
    )
    languages = tuple(row.lang for row in lang_stats)
    codebook = codewords(len(lang_stats))
    categories = map(unicodedata.category, map(chr, range(_LETTER_CODES)))
    word_char_mask = np.array([category[0] in "LM" for category in categories])
    weights = np.zeros((1 << FEATURE_BITS, codebook.shape[1]), np.float32)
    decoding_weights = np.ones(codebook.shape)

    def fit_bit(examples: pa.Table) -> pa.Table:
        return _fit_bit_classifier(examples, codebook, word_char_mask)

    if codebook.size:
        bits = F.explode(F.sequence(F.lit(0), F.lit(codebook.shape[1] - 1)))
        examples = _sample_training_examples(
            labelled, lang_stats, max_examples
        ).withColumn("bit", bits)
        by_bit = examples.repartition(4 * codebook.shape[1], "bit").groupBy("bit")
        fitted = by_bit.applyInArrow(
            fit_bit, "bit int, weights binary, accuracy array<double>"
        )
        for bit, weight_bytes, accuracy in fitted.collect():
            weights[:, bit], decoding_weights[:, bit] = (
                np.frombuffer(weight_bytes, np.float32),
                accuracy,
            )
        decoding_weights /= decoding_weights.sum(axis=1, keepdims=True)
    return LanguageModel(languages, codebook, weights, decoding_weights, word_char_mask)


def identify_languages(
    docs: DataFrame, model: LanguageModel, min_lead: float = 0.1
) -> DataFrame:
    """Add the ``lang_pred``, ``score`` (0 to 1), ``runner_up`` and ``ambiguous`` columns.

    A text is ambiguous if its score exceeds the runner-up's by less than ``min_lead``; ties go to
    the language that sorts first. Null texts and texts without letters get ``und`` with score 0, as
    does every text if the model has no languages. Each prediction depends only on the row's own
    text, so duplicate rows get identical results and nulls elsewhere have no effect.

    Texts are never truncated. Existing columns are preserved unless they share a name with an
    output column. Empty input returns no rows.
    """
    broadcast_model = corpus.broadcast(docs.sparkSession, model)

    def predict_language(text: str, model: LanguageModel) -> tuple:
        if not model.languages or not any(map(str.isalpha, text)):
            return UNDETERMINED, 0.0, None, False
        scores = model.decode(model.margins(text))
        best, *others = np.argsort(-scores, kind="stable")[:2]
        runner_up = model.languages[others[0]] if others else None
        ambiguous = bool(others and scores[best] - scores[others[0]] < min_lead)
        return model.languages[best], scores[best], runner_up, ambiguous

    def decode_languages(texts: pa.Array) -> dict:
        predictions = map(
            partial(predict_language, model=broadcast_model.value), texts.to_pylist()
        )
        return dict(
            zip(("lang_pred", "score", "runner_up", "ambiguous"), zip(*predictions))
        )

    schema = "lang_pred string, score double, runner_up string, ambiguous boolean"
    return corpus.with_struct_fields(
        docs, corpus.chunked_arrow_udf(decode_languages, schema)(corpus.text())
    )


def drop_unidentified(
    docs: DataFrame,
    model: LanguageModel,
    wanted: Sequence[str] | None = None,
    **options,
) -> DataFrame:
    """Filter to rows with an unambiguous language, restricted to ``wanted`` if given.

    Rows are returned unchanged. A model with no languages drops only texts without letters.
    """
    if not model.languages:
        return docs.filter(F.col("text").rlike(r"\p{L}"))
    packed = docs.select("text", F.struct("*").alias("given"))
    predictions = identify_languages(packed, model, **options)
    identified = predictions.filter((F.col("score") > 0) & ~F.col("ambiguous"))
    if wanted is not None:
        identified = identified.filter(F.col("lang_pred").isin(list(wanted)))
    return identified.select("given.*")


def _sample_training_examples(
    labelled: DataFrame, lang_stats: Sequence[Row], max_examples: int
) -> DataFrame:
    """Sample each language's lowest-hash excerpts as ``label, excerpt, draw`` rows."""
    quota = max(1, max_examples // len(lang_stats))
    label = (
        F.array_position(F.lit([row.lang for row in lang_stats]), F.col("lang")).cast(
            "int"
        )
        - 1
    )
    # Always include a language's minimum sample key, in case its rows all duplicate a few texts.
    target_docs = max(quota / _EXAMPLES_PER_DOCUMENT, 100)
    thresholds = F.lit(
        [max(target_docs / row_count, min_key) for _, row_count, min_key in lang_stats]
    )
    sampled = labelled.filter(F.col("lot") <= thresholds[label])

    chunk_length = sum(_EXAMPLE_LENGTHS)
    offsets = np.cumsum([0, *_EXAMPLE_LENGTHS]).tolist()
    chunk = F.explode(
        F.regexp_extract_all("text", F.lit(f"(?s).{{1,{chunk_length}}}"), 0)
    )
    substrings = [
        F.substring("stretch", offset + 1, length)
        for offset, length in zip(offsets, _EXAMPLE_LENGTHS)
    ]
    excerpts = (
        sampled.select(label.alias("label"), chunk.alias("stretch"))
        .select("label", F.explode(F.array(*substrings)).alias("excerpt"))
        .filter(F.col("excerpt").rlike(r"\p{L}"))
        .distinct()
        .withColumn("draw", F.xxhash64("excerpt", "label"))
    )
    # Split each language's quota across hash buckets so no single task ranks all of its excerpts.
    num_buckets = math.ceil(quota / _EXAMPLES_PER_SLICE)
    rank = F.row_number().over(
        Window.partitionBy("label", F.pmod("draw", num_buckets)).orderBy("draw")
    )
    return (
        excerpts.withColumn("rank", rank)
        .filter(F.col("rank") <= quota // num_buckets)
        .drop("rank")
    )


def _fit_bit_classifier(
    examples: pa.Table, codebook: np.ndarray, word_char_mask: np.ndarray
) -> pa.Table:
    """Fit one bit's logistic regression with AdaGrad; return weights and per-language accuracy."""
    examples = examples.sort_by("draw")
    bit = examples["bit"][0].as_py()
    labels = examples["label"].to_numpy()
    ngrams = [
        next(ngram_features(text, word_char_mask))
        for text in examples["excerpt"].to_pylist()
    ]
    weights = np.zeros(1 << FEATURE_BITS)
    grad_sq_sums = np.full(1 << FEATURE_BITS, 1e-6)
    is_correct = np.zeros(len(labels))

    batches = []
    for start in range(0, len(labels), _BATCH):
        batch_slice = slice(start, start + _BATCH)
        features, inverse = np.unique(
            np.concatenate(ngrams[batch_slice]), return_inverse=True
        )
        sizes = np.array(list(map(len, ngrams[batch_slice])))
        batches.append((batch_slice, features, inverse.astype(np.int32), sizes))

    # Small samples get more epochs, since confidence depends on the number of gradient steps.
    for epoch in range(max(_EPOCHS, 2000 // len(batches))):
        for batch_slice, features, inverse, sizes in batches:
            targets = codebook[labels[batch_slice], bit]
            scales = 1 / (sizes + _DAMPING)
            margins = (
                np.add.reduceat(weights[features][inverse], np.cumsum(sizes) - sizes)
                * scales
            )
            if epoch == 0:
                # Progressive validation: scoring before the update gives a held-out accuracy.
                is_correct[batch_slice] = margins * targets > 0
            errors = targets * scales * np.exp(-np.logaddexp(0, margins * targets))
            gradient = np.bincount(inverse, np.repeat(errors, sizes))
            grad_sq_sums[features] += gradient**2
            weights[features] += (
                _LEARNING_RATE * gradient / np.sqrt(grad_sq_sums[features])
            )

    num_correct, num_examples = (
        np.bincount(labels, mask, len(codebook)) for mask in (is_correct, None)
    )
    return pa.table(
        {
            "bit": pa.array([bit], pa.int32()),
            "weights": [weights.astype(np.float32).tobytes()],
            "accuracy": [(num_correct + 1) / (num_examples + 2)],
        }
    )
