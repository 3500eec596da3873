"""Detect and remove benchmark contamination in training documents using only Spark SQL.

The benchmark's word n-grams form a hash lookup table, which is broadcast after a size check.
Document n-grams probe it in the same stage as the scan, and matches are verified against the actual
words to rule out hash collisions. Only matches and each document's initial probes are shuffled.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillstar.llm import corpus
from tillstar.llm.staging import stored
from tillstar.operators.lookup import anti_join

WINDOW_WORDS = 13
MAX_WORDS_PER_HIT = 20

_ASCII_UPPERCASE = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
# All non-alphanumeric ASCII characters are word separators.
_SEPARATORS = r"\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F"
_BYTES_PER_WINDOW, _BYTES_PER_ITEM = 120, 24


def normalised_words(text: Column) -> Column:
    """Split text into words, lowercasing only ASCII letters. Null produces an empty array."""
    lowercased = F.translate(
        F.coalesce(text, F.lit("")), _ASCII_UPPERCASE, _ASCII_UPPERCASE.lower()
    )
    return F.regexp_extract_all(lowercased, F.lit(f"[^{_SEPARATORS}]+"), 0)


def mark_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    window: int = WINDOW_WORDS,
    max_words_per_hit: int = MAX_WORDS_PER_HIT,
    max_broadcast_bytes: int = 128 << 20,
) -> DataFrame:
    """Add ``n_words, hit_words, item_ids, contaminated`` using a benchmark of ``item_id, text``.

    A benchmark n-gram is ``window`` consecutive words of an item, or the whole item if it is
    shorter. ``hit_words`` holds the zero-based positions of the words covered by any matching
    n-gram, and ``item_ids`` holds the matching items' ids as sorted strings. A document is
    contaminated if at least ``1 / max_words_per_hit`` of its words are covered. Items with no words
    never match, and items with a null id match but are not listed. Null text has no words. Results
    depend only on the text, so duplicate rows and null ids need no special handling.

    Texts are scanned without truncation. Input columns are preserved unless an added column has the
    same name. Empty input produces an empty result.

    Falls back to a shuffle join if the benchmark n-grams exceed ``max_broadcast_bytes``.
    """
    benchmark_ngrams = stored(
        _build_benchmark_ngrams(benchmark, window), "benchmark-windows"
    )
    total_bytes, lengths = benchmark_ngrams.agg(
        F.sum("bytes"), F.collect_set("length")
    ).first()
    ngram_lookup = benchmark_ngrams.groupBy(F.xxhash64("phrase").alias("hash")).agg(
        F.map_from_entries(F.collect_list(F.struct("phrase", "items"))).alias(
            "items_by_phrase"
        )
    )
    if (total_bytes or 0) <= max_broadcast_bytes:
        ngram_lookup = F.broadcast(ngram_lookup)

    doc_ngrams = _build_document_ngrams(docs, sorted(lengths) or [window])
    joined = doc_ngrams.join(
        ngram_lookup, F.xxhash64("phrase") == F.col("hash"), "left"
    )
    verified = joined.withColumn("items", F.try_element_at("items_by_phrase", "phrase"))
    is_hit = F.col("items").isNotNull()
    word_positions = F.sequence("start", F.col("start") + F.size("phrase") - 1)
    # Always keep n-grams at position 0 so documents without matches still get a word count.
    doc_matches = (
        verified.filter(is_hit | (F.col("start") == 0))
        .groupBy(*corpus.DOC_KEY, "n_words")
        .agg(
            _array_union_agg(F.when(is_hit, word_positions)).alias("hit_words"),
            _array_union_agg("items").alias("item_ids"),
        )
    )

    def build_contamination_fields(result: Column) -> Column:
        n_hits = F.size(result["hit_words"]).cast("long")
        is_contaminated = (n_hits > 0) & (
            max_words_per_hit * n_hits >= result["n_words"]
        )
        fields = [
            result[name].alias(name) for name in ("n_words", "hit_words", "item_ids")
        ]
        return F.struct(*fields, is_contaminated.alias("contaminated"))

    return corpus.join_results(docs, doc_matches, build_contamination_fields)


def drop_contaminated(docs: DataFrame, benchmark: DataFrame, **options) -> DataFrame:
    """Drop the rows flagged by ``mark_contamination`` and return the rest unchanged."""
    keyed_docs = docs.select(
        "doc_id",
        "text",
        F.struct(*corpus.doc_key_columns()).alias("key"),
        F.struct("*").alias("given"),
    )
    contaminated_docs = mark_contamination(keyed_docs, benchmark, **options).filter(
        "contaminated"
    )
    contaminated_keys = stored(
        contaminated_docs.select("key").distinct(), "contaminated"
    )
    return anti_join(keyed_docs, contaminated_keys, "key").select("given.*")


def remove_benchmark_spans(
    docs: DataFrame, benchmark: DataFrame, **options
) -> DataFrame:
    """Remove matched words and their trailing separators from ``text``, keeping all rows."""
    packed_docs = docs.select("doc_id", "text", F.struct("*").alias("given"))
    marked_docs = mark_contamination(packed_docs, benchmark, **options)
    text = F.col("given.text")
    hit_positions = F.col("hit_words")

    leading_separators = F.regexp_extract(text, f"^[{_SEPARATORS}]*", 0)
    tokens = F.regexp_extract_all(text, F.lit(f"[^{_SEPARATORS}]+[{_SEPARATORS}]*"), 0)

    def concat_unmatched_tokens(all_tokens: Column) -> Column:
        unmatched_positions = F.array_except(
            F.sequence(F.lit(0), F.size(all_tokens) - 1), hit_positions
        )
        return F.array_join(
            F.transform(unmatched_positions, lambda i: all_tokens[i]), ""
        )

    # Bind the tokens to a lambda variable so they are evaluated once rather than once per word.
    remaining_text = F.transform(F.array(tokens), concat_unmatched_tokens)[0]
    cleaned_text = F.when(
        F.size(hit_positions) > 0, F.concat(leading_separators, remaining_text)
    ).otherwise(text)
    return marked_docs.select(
        F.col("given").withField("text", cleaned_text).alias("row")
    ).select("row.*")


def _build_benchmark_ngrams(benchmark: DataFrame, window: int) -> DataFrame:
    """Return each distinct n-gram as ``phrase``, with ``items``, ``length`` and estimated ``bytes``."""
    items = benchmark.select(
        F.col("item_id").cast("string").alias("item"),
        normalised_words(F.col("text")).alias("words"),
    )
    window_starts = items.filter(F.size("words") > 0).withColumn(
        "start", _explode_window_starts(window)
    )
    by_ngram = window_starts.groupBy(
        F.slice("words", F.col("start") + 1, window).alias("phrase")
    )
    payload_bytes = F.octet_length(F.concat_ws(" ", "phrase", "items"))
    overhead_bytes = _BYTES_PER_WINDOW + _BYTES_PER_ITEM * (
        F.size("phrase") + F.size("items")
    )
    return by_ngram.agg(F.collect_set("item").alias("items")).withColumns(
        {"length": F.size("phrase"), "bytes": payload_bytes + overhead_bytes}
    )


def _build_document_ngrams(docs: DataFrame, lengths: list[int]) -> DataFrame:
    """Return an n-gram ``phrase`` per length and ``start``, truncated at the end of the text."""
    doc_words = docs.select(
        *corpus.doc_key_columns(), normalised_words(F.col("text")).alias("words")
    )
    window_starts = doc_words.withColumn("start", _explode_window_starts(lengths[0]))
    return window_starts.withColumn("length", F.explode(F.lit(lengths))).select(
        *corpus.DOC_KEY,
        F.size("words").cast("long").alias("n_words"),
        "start",
        F.slice("words", F.col("start") + 1, "length").alias("phrase"),
    )


def _explode_window_starts(length: int) -> Column:
    """Emit a row per window start in ``words``, or just position 0 if there are too few words."""
    return F.explode(
        F.sequence(F.lit(0), F.greatest(F.size("words") - length, F.lit(0)))
    )


def _array_union_agg(arrays: Column | str) -> Column:
    return F.sort_array(F.array_distinct(F.flatten(F.collect_set(arrays))))
