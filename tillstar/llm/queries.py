"""Queries that run each operator on a directory's ``documents`` table, hashing long outputs."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillstar.llm.context_tree import context_tree_scores
from tillstar.llm.corpus import DOC_KEY, join_results, in_fold, read_table
from tillstar.llm.decontamination import mark_contamination
from tillstar.llm.exact_copies import mark_exact_duplicates
from tillstar.llm.language_id import identify_languages, train_language_model
from tillstar.llm.near_copies import mark_near_duplicates
from tillstar.llm.packing import pack_documents
from tillstar.llm.personal_data import find_personal_data
from tillstar.llm.repeated_bytes import remove_repeated_bytes
from tillstar.llm.repeated_phrases import remove_repeated_phrases
from tillstar.llm.secret_scan import SecretFilter, find_secrets
from tillstar.llm.unigrams import unigram_scores
from tillstar.operators.frames import union_all

_COUNTED_KINDS = ("email", "ip", "card", "phone")


def document_languages(spark: SparkSession, source: str) -> DataFrame:
    """Predict every document's language, holding a quarter of the documents out of training."""
    docs = read_table(spark, source, "documents")
    held_out = in_fold(2, 4)
    model = train_language_model(docs.filter(~held_out))
    return identify_languages(docs, model).select(
        "doc_id",
        held_out.alias("held_out"),
        "lang_pred",
        "score",
        "runner_up",
        "ambiguous",
    )


def personal_data_spans(spark: SparkSession, source: str) -> DataFrame:
    """Each document's personal data: counts and a digest of four main kinds, and all spans."""

    def filter_findings(*kinds: str) -> Column:
        return F.filter("findings", lambda finding: finding["kind"].isin(*kinds))

    return find_personal_data(_texts(spark, source)).select(
        "doc_id",
        *(
            F.size(filter_findings(kind)).cast("long").alias(f"n_{kind}")
            for kind in _COUNTED_KINDS
        ),
        F.sha2(format_spans(filter_findings(*_COUNTED_KINDS)), 256).alias(
            "base_sha256"
        ),
        format_spans(F.col("findings")).alias("spans"),
        F.col("findings.score").alias("scores"),
    )


def near_copy_classes(spark: SparkSession, source: str) -> DataFrame:
    """Return each document's near-duplicate cluster, marking the smallest id in each as kept."""
    is_kept = F.col("doc_id").eqNullSafe(F.col("class_id")).alias("kept")
    return mark_near_duplicates(_texts(spark, source)).select(
        "doc_id", "class_id", "class_size", is_kept
    )


def words_left_of_repeats(spark: SparkSession, source: str) -> DataFrame:
    """Deduplicate 20-word phrases and return word counts and a digest of each remaining text."""
    single_spaced = F.regexp_replace("kept_text", r"[\t-\r][ \t-\r]*| [ \t-\r]+", " ")
    return remove_repeated_phrases(_texts(spark, source)).select(
        "doc_id",
        "n_words",
        _total_length("removed").alias("n_removed"),
        F.sha2(F.trim(single_spaced), 256).alias("kept_sha256"),
    )


def benchmark_contamination(spark: SparkSession, source: str) -> DataFrame:
    """Count the words in each document covered by 13-grams from the ``benchmark`` table."""
    benchmark = read_table(spark, source, "benchmark")
    return mark_contamination(_texts(spark, source), benchmark).select(
        "doc_id",
        "n_words",
        F.size("hit_words").cast("long").alias("n_hit"),
        F.size("item_ids").cast("long").alias("n_items"),
        F.sha2(F.array_join("item_ids", ","), 256).alias("items_sha256"),
        "contaminated",
    )


def packed_pieces(spark: SparkSession, source: str) -> DataFrame:
    """Pack documents into 1,024-token sequences and return the position of each chunk."""
    return pack_documents(_texts(spark, source)).select(
        "doc_id",
        "start",
        "length",
        F.crc32("ids").alias("ids_crc32"),
        "doc_tokens",
        "sequence_id",
        "offset",
    )


def build_secret_report(docs: DataFrame, model: SecretFilter) -> DataFrame:
    """Report each document's secret spans without their values, using ``source`` as the path."""
    return find_secrets(docs, model, path="source").select(
        "doc_id",
        "n_candidates",
        F.size("secrets").cast("long").alias("n_secrets"),
        format_spans(F.col("secrets")).alias("spans"),
        F.col("secrets.score").alias("scores"),
    )


def bytes_left_of_repeats(spark: SparkSession, source: str) -> DataFrame:
    """Deduplicate 100-byte substrings and return counts and a digest of each remaining text."""
    return remove_repeated_bytes(_texts(spark, source)).select(
        "doc_id",
        "n_bytes",
        _total_length("removed").alias("n_removed"),
        F.size("removed").cast("long").alias("n_spans"),
        F.sha2("kept_bytes", 256).alias("kept_sha256"),
    )


def exact_copy_groups(spark: SparkSession, source: str) -> DataFrame:
    """Map each document to the canonical document of its exact-duplicate group."""
    marked_df = mark_exact_duplicates(_texts(spark, source))
    return marked_df.select("doc_id", "keep_id", "group_size", "kept", "text_sha256")


def language_model_scores(spark: SparkSession, source: str) -> DataFrame:
    """Return each document's log10 probability under unigram and context-tree weighting models.

    A tenth of the documents is held out of training for both models.
    """
    docs = _texts(spark, source)
    held_out = in_fold(0, 10)
    combined_df = union_all(
        [unigram_scores(docs, ~held_out), context_tree_scores(docs, ~held_out)]
    )
    scores_df = combined_df.groupBy(*DOC_KEY).agg(
        *(F.max(name).alias(name) for name in combined_df.drop(*DOC_KEY).columns)
    )
    return join_results(docs, scores_df).select(
        "doc_id",
        held_out.alias("held_out"),
        "n_tokens",
        "n_known",
        "train_tokens",
        F.col("unigram_log10_probability").alias("base_score"),
        F.col("log10_probability").alias("score"),
        "bits_per_byte",
    )


def format_spans(findings: Column) -> Column:
    """Format findings as comma-separated ``kind:start:end`` entries."""
    spans = F.transform(
        findings,
        lambda span: F.concat_ws(":", span["kind"], span["start"], span["end"]),
    )
    return F.array_join(spans, ",")


def _total_length(spans_col: str) -> Column:
    zero = F.lit(0).cast("long")
    return F.aggregate(
        spans_col, zero, lambda total, span: total + span["end"] - span["start"]
    )


def _texts(spark: SparkSession, source: str) -> DataFrame:
    return read_table(spark, source, "documents").select("doc_id", "text")
