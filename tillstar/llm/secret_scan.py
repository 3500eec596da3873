"""Scan for credentials, using a random forest to filter out false positives.

High-recall patterns generate candidates: known token formats, values assigned to credential-like
names, passwords in URLs, and any long mix of letters and digits. A random forest trained on manually
labelled findings then scores each candidate by its length, character transitions, dictionary
coverage, path and context words. The scan stage emits only candidates.
"""

import math
import re
import zlib
from collections import Counter
from collections.abc import Collection
from dataclasses import dataclass
from itertools import pairwise, product

import pyarrow as pa
from pyspark.ml.classification import (
    RandomForestClassificationModel,
    RandomForestClassifier,
)
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillstar.llm import corpus
from tillstar.llm.staging import staging

CONTEXT_CHARACTERS = 48
MASK = "[SECRET]"

# Words that are common in identifiers and placeholders. Pass a full word list for more coverage.
DICTIONARY = frozenset(
    """access account admin api application auth base bearer buffer cache change client config
    connection controller create credential data default demo dummy environment error example
    factory fake file get handler here index input insert item key list local manager message name
    none null number object output pass password path placeholder private provider public redacted
    replace request response sample secret server service session set string test the this todo
    token type update user value version with word your""".split()
)
# Context words that make a candidate more (positive) or less (negative) likely to be a credential.
POSITIVE_CONTEXT_WORDS = frozenset(
    "access api apikey auth authorization bearer credential key passwd password private pwd secret"
    " token".split()
)
NEGATIVE_CONTEXT_WORDS = frozenset(
    "checksum commit digest etag example fingerprint guid hash id integrity md revision sample sha"
    " trace uuid version".split()
)
# Path components where credentials tend to be real (positive) or false positives (negative).
POSITIVE_PATH_WORDS = frozenset(
    "config credentials deploy env prod production secrets settings".split()
)
NEGATIVE_PATH_WORDS = frozenset(
    "doc docs example examples fixtures lock mock readme test tests".split()
)

# Each pattern captures the candidate in group 1. Earlier patterns take precedence on overlap.
PATTERNS = {
    "private_key": (
        r"(-----BEGIN [A-Z ]{0,24}PRIVATE KEY-----[\sA-Za-z0-9+/=]++"
        r"(?:-----END [A-Z ]{0,36}-----)?)"
    ),
    "known_format": (
        r"\b((?:AKIA|AIza|eyJ|gh[pousr]_|github_pat_|glpat-|sk[-_]|xox[abprs]-)[\w.-]{15,}\w)"
    ),
    "url_password": r"://[^\s:/@]{1,64}+:([^\s/@]{4,}+)@",
    "assignment": (
        r"""(?i:auth|key|passw(?:or)?d|pwd|secret|token)\w{0,16}+["']? {0,8}+[=:][ >]{0,3}"""
        r"""(?:Basic |Bearer )?+["']?([^\s"',;]{6,})"""
    ),
    "long_token": (
        r"(?<![\w+/-])(?=[\w+/-]{20})(?=[A-Za-z_+/-]*+[0-9])(?=[0-9_+/-]*+[A-Za-z])"
        r"([\w+/-]++={0,2})"
    ),
}
_COMPILED_PATTERNS = {
    kind: re.compile(pattern, re.ASCII) for kind, pattern in PATTERNS.items()
}
_PREFILTER = re.compile(r"[0-9=:_-]|AKIA|AIza|eyJ")
_WORD = re.compile(r"[A-Z]+(?![a-z])|[A-Z]?[a-z]+")
_CHARACTER_CLASSES = ("lower", "upper", "digit", "other")
_WORD_HASH_BUCKETS = 16
_MAX_WORD_LENGTH = 14


@dataclass(frozen=True)
class SecretFilter:
    """A fitted random forest and the dictionary used to extract its features."""

    forest: RandomForestClassificationModel
    dictionary: frozenset[str]

    def score(self, candidates_df: DataFrame) -> DataFrame:
        """Add the predicted secret probability as ``score`` to ``value, before, after, path`` rows."""
        scored_df = self.forest.transform(
            _with_features(candidates_df, self.dictionary)
        )
        return scored_df.select(
            *candidates_df.columns, vector_to_array("probability")[1].alias("score")
        )


def train_secret_filter(
    findings_df: DataFrame,
    dictionary: Collection[str] = DICTIONARY,
    max_findings: int = 20_000,
    n_trees: int = 40,
) -> SecretFilter:
    """Train the random forest on findings with columns ``value, before, after, path, is_secret``.

    ``before`` and ``after`` hold the text around the value, with nulls treated as empty. Rows
    without a value or label are dropped. Training samples at most ``max_findings`` distinct rows by
    hash, up to half of that limit per class. Raises ``ValueError`` if either class is missing.
    """
    columns = [
        "value",
        "before",
        "after",
        "path",
        F.col("is_secret").cast("double").alias("label"),
    ]
    labelled_df = (
        findings_df.select(*columns).dropna(subset=["value", "label"]).distinct()
    )
    hashed_df = labelled_df.withColumn("draw", F.xxhash64(*labelled_df.columns))
    negative_df, positive_df = (
        hashed_df.filter(F.col("label") == label)
        .orderBy("draw")
        .limit(max_findings // 2)
        for label in (0, 1)
    )
    dictionary = frozenset(dictionary)
    with staging(findings_df.sparkSession) as stage:
        train_df = (
            negative_df.union(positive_df).repartition(1).sortWithinPartitions("draw")
        )
        train_df = stage(
            _with_features(train_df, dictionary).select("features", "label"), "findings"
        )
        if train_df.select("label").distinct().count() < 2:
            raise ValueError(
                "training needs findings that are secrets and findings that are not"
            )
        classifier = RandomForestClassifier(numTrees=n_trees, maxDepth=10, seed=0)
        return SecretFilter(classifier.fit(train_df), dictionary)


def find_secrets(
    docs: DataFrame,
    model: SecretFilter,
    path: str | None = None,
    min_score: float = 0.5,
) -> DataFrame:
    """Add ``n_candidates``, ``secrets`` (scoring at least ``min_score``) and ``masked_text`` columns.

    Secrets are non-overlapping ``start, end, kind, score`` structs, with offsets in code points and
    an exclusive end. ``path`` optionally names the column holding each document's source path; null
    paths are treated as empty. Null or empty text has no candidates. Rows with the same id and text
    get the same result, using each candidate's maximum score across their paths.

    Texts are scanned in full regardless of length. Input columns are preserved unless an output
    column has the same name. Empty input returns no rows.
    """
    candidates_udf = corpus.chunked_arrow_udf(
        propose_candidates,
        "found array<struct<start int, end int, kind string, value string, before string,"
        " after string>>",
    )
    path_col = (
        (corpus.column(path) if path else F.lit(None)).cast("string").alias("path")
    )
    candidates_df = docs.select(
        *corpus.doc_key_columns(),
        path_col,
        F.inline(candidates_udf(corpus.text())["found"]),
    )
    grouped_spans = model.score(candidates_df).groupBy(
        *corpus.DOC_KEY, "start", "end", "kind"
    )
    secret = F.when(
        F.col("score") >= min_score, F.struct("start", "end", "kind", "score")
    )
    secrets_df = (
        grouped_spans.agg(F.max("score").alias("score"))
        .groupBy(*corpus.DOC_KEY)
        .agg(
            F.count("*").alias("n"),
            F.sort_array(F.collect_list(secret)).alias("secrets"),
        )
    )

    def fill_defaults(result: Column) -> Column:
        return F.struct(
            F.coalesce(result["n"], F.lit(0)).alias("n_candidates"),
            F.coalesce(result["secrets"], F.array()).alias("secrets"),
        )

    masked_text = F.aggregate(F.reverse("secrets"), corpus.text(), _mask_secret)
    return corpus.join_results(docs, secrets_df, fill_defaults).withColumn(
        "masked_text", masked_text
    )


def find_candidate_spans(text: str) -> list[tuple[int, int, str]]:
    """Return ``(start, end, kind)`` for each candidate credential, sorted by start offset."""
    if not _PREFILTER.search(text):
        return []
    covered, spans = bytearray(len(text)), []
    for kind, pattern in _COMPILED_PATTERNS.items():
        for match in pattern.finditer(text):
            start, end = match.span(1)
            if 1 not in covered[start:end]:
                covered[start:end] = b"\1" * (end - start)
                spans.append((start, end, kind))
    return sorted(spans)


def propose_candidates(texts: pa.Array) -> dict:
    """Return each text's candidate spans with their values and surrounding context."""

    def build_candidate(text: str, start: int, end: int, kind: str) -> tuple:
        before = text[max(0, start - CONTEXT_CHARACTERS) : start]
        return (
            start,
            end,
            kind,
            text[start:end],
            before,
            text[end : end + CONTEXT_CHARACTERS],
        )

    texts = texts.to_pylist()
    return {
        "found": [
            [build_candidate(text, *span) for span in find_candidate_spans(text)]
            for text in texts
        ]
    }


def extract_features(
    value: str, before: str, after: str, path: str, dictionary: frozenset[str]
) -> list[float]:
    """Build the classifier's feature vector for a candidate."""
    length = max(len(value), 1)
    char_classes = list(map(_character_class, value))
    class_counts = Counter(char_classes)
    transition_counts = Counter(pairwise(char_classes))
    delta_counts = Counter(
        ord(second) - ord(first) for first, second in pairwise(value)
    )
    entropy = -sum(n / length * math.log2(n / length) for n in Counter(value).values())

    words_before = _split_words(before[-CONTEXT_CHARACTERS:])
    words_after = _split_words(after[:CONTEXT_CHARACTERS])
    context_windows = (words_before[-1:], words_before[-3:], words_before + words_after)
    return [
        len(value),
        entropy,
        *(class_counts[char_class] / length for char_class in _CHARACTER_CLASSES),
        *(
            transition_counts[pair] / length
            for pair in product(_CHARACTER_CLASSES, repeat=2)
        ),
        delta_counts[0] / length,
        delta_counts[1] / length,
        dictionary_coverage(value, dictionary),
        *(
            len(POSITIVE_CONTEXT_WORDS.intersection(window))
            for window in context_windows
        ),
        *(
            len(NEGATIVE_CONTEXT_WORDS.intersection(window))
            for window in context_windows
        ),
        *_hash_word_features(words_before[-1:]),
        before.endswith(":") and after.startswith("@"),
        *(
            len(keywords.intersection(_split_words(path)))
            for keywords in (POSITIVE_PATH_WORDS, NEGATIVE_PATH_WORDS)
        ),
        *_hash_word_features(_split_words(path)),
    ]


def dictionary_coverage(value: str, dictionary: frozenset[str]) -> float:
    """Return the fraction of characters covered by dictionary words of three or more letters."""
    value, n_covered, covered_end = value.lower(), 0, 0
    for match in re.finditer(r"[a-z]{3,}", value):
        for start in range(match.start(), match.end() - 2):
            ends = range(
                min(match.end(), start + _MAX_WORD_LENGTH),
                max(covered_end, start + 2),
                -1,
            )
            if end := next(
                (end for end in ends if value[start:end] in dictionary), None
            ):
                n_covered = n_covered + end - max(start, covered_end)
                covered_end = end
    return n_covered / max(len(value), 1)


def _character_class(character: str) -> str:
    predicates = (str.islower, str.isupper, str.isdigit, bool)
    return next(
        name
        for name, predicate in zip(_CHARACTER_CLASSES, predicates)
        if predicate(character)
    )


def _split_words(text: str) -> list[str]:
    return [word.lower() for word in _WORD.findall(text)]


def _hash_word_features(words: list[str]) -> list[bool]:
    """Hash words into binary features so the model can also learn words outside the keyword lists."""
    buckets = {zlib.crc32(word.encode()) % _WORD_HASH_BUCKETS for word in words}
    return [bucket in buckets for bucket in range(_WORD_HASH_BUCKETS)]


def _with_features(df: DataFrame, dictionary: frozenset[str]) -> DataFrame:
    def featurize_candidates(*columns: pa.Array) -> dict:
        candidates = zip(*(column.fill_null("").to_pylist() for column in columns))
        return {
            "values": [
                list(map(float, extract_features(*candidate, dictionary)))
                for candidate in candidates
            ]
        }

    features_udf = corpus.chunked_arrow_udf(
        featurize_candidates, "values array<double>"
    )
    features = features_udf("value", "before", "after", "path")["values"]
    return df.withColumn("features", array_to_vector(features))


def _mask_secret(text: Column, secret: Column) -> Column:
    return F.overlay(
        text, F.lit(MASK), secret["start"] + 1, secret["end"] - secret["start"]
    )
