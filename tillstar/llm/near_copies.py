"""Near-duplicate clustering using ProbMinHash, LSH banding and exact verification.

Texts whose signatures match in any band are candidate pairs. Clusters are the connected components
of the pairs whose exact similarity meets the threshold. Buckets are never capped or expanded into
all their pairs:

1. Exact duplicates are collapsed into one node.
2. Each bucket member is verified against the bucket's pivot. A bucket is resolved once all its
   members are in one cluster, which handles near-duplicate groups of any size.
3. Members of unresolved buckets, typically texts that share a common passage, are rebucketed by
   their rarest shingles. This prefix filter is exact: it only excludes pairs that cannot match.
4. After a second pivot round, remaining members are verified against their bucket's other clusters.
"""

from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillstar.llm import corpus
from tillstar.llm.arrays import Ragged, to_struct_array, span_hashes
from tillstar.llm.components import connected_components
from tillstar.llm.probminhash import (
    probability_jaccard,
    compute_signatures,
    weighted_shingles,
)
from tillstar.llm.staging import Stage, broadcast_if_small, staging, stored
from tillstar.operators.frequent import hot_keys_from_counts
from tillstar.operators.lookup import (
    MIN_HOT_SHARE,
    bloom_filter_predicate,
    lookup,
    salted_join,
)

# Prevents floating-point error from rejecting a similarity exactly at the threshold.
_TOLERANCE = 1e-9
_SKETCH_BATCH_SIZE = 1 << 17


@dataclass(frozen=True)
class SimilarityConfig:
    """Near-duplicate settings. The default bands miss 1 in 17,000 pairs at the threshold."""

    shingle_words: int = 5
    threshold: float = 0.8
    bands: int = 32
    registers_per_band: int = 6


def mark_near_duplicates(
    docs: DataFrame, likeness: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Add ``class_id`` (the smallest ``doc_id`` in the document's cluster) and ``class_size``.

    Texts are lowercased and split on whitespace, and shingles are weighted by their frequency in
    the text. A text shorter than one shingle matches only texts with the same words, so null, empty
    and blank texts form one cluster. Duplicate rows count towards the size. Null ids are ignored,
    so ``class_id`` is null only if every id in the cluster is null.

    Texts are never truncated. Existing columns are preserved unless they share a name with an
    output column. Empty input returns no rows.
    """
    clusters = _build_clusters(docs, likeness).withColumn(
        "digest", F.hex("fingerprint")
    )
    digest = F.hex(_fingerprint()).alias("digest")
    input_row = F.struct("*").alias("given")
    # Exact duplicates share a digest, so salt the hot keys by doc_id to avoid join skew.
    hot_keys = hot_keys_from_counts(clusters, "digest", "copies", MIN_HOT_SHARE)
    joined = salted_join(
        docs.select("doc_id", digest, input_row), clusters, "digest", "doc_id", hot_keys
    )
    temp_col = corpus.unique_column_name(docs, "class")
    marked = joined.select(
        "given.*", F.struct("class_id", "class_size").alias(temp_col)
    )
    return corpus.with_struct_fields(marked, F.col(temp_col)).drop(temp_col)


def drop_near_duplicates(
    docs: DataFrame, likeness: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return exactly one unchanged row per cluster, with ``doc_id`` equal to the ``class_id``."""
    clusters = _build_clusters(docs, likeness)
    keyed_docs = docs.select(
        *corpus.doc_key_columns(), _fingerprint(), F.struct("*").alias("given")
    )
    # Nearly all rows are singletons; the Bloom filter lets them skip the shuffle.
    maybe_duplicate = bloom_filter_predicate(
        clusters.filter("class_size > 1"), "variant"
    )
    # Spark pushes the rank limit below the shuffle, so each task sends only one row per text.
    by_id = Window.partitionBy("fingerprint").orderBy(F.asc_nulls_last("doc_id"))
    ranked = keyed_docs.filter(maybe_duplicate).withColumn(
        "rank", F.row_number().over(by_id)
    )
    representatives = ranked.filter("rank = 1").join(
        clusters.filter("stays"), "fingerprint"
    )
    return (
        keyed_docs.filter(~maybe_duplicate)
        .select("given.*")
        .union(representatives.select("given.*"))
    )


def _fingerprint() -> Column:
    return F.unhex(F.sha2(corpus.content(), 256)).alias("fingerprint")


def _build_clusters(docs: DataFrame, likeness: SimilarityConfig) -> DataFrame:
    """Return the hashes and ``copies, class_id, class_size`` of each distinct text.

    The ``stays`` column flags each cluster's representative.
    """
    texts = docs.select(
        *corpus.doc_key_columns(), _fingerprint(), corpus.text().alias("text")
    )
    sketch_udf = corpus.chunked_arrow_udf(
        partial(band_keys, likeness=likeness), "keys array<long>", _SKETCH_BATCH_SIZE
    )
    with staging(docs.sparkSession) as stage:
        sketched = texts.withColumn("keys", sketch_udf("text")["keys"])
        distinct = sketched.groupBy("fingerprint", "variant", "keys").agg(
            F.min("doc_id").alias("first_id"), F.count("*").alias("copies")
        )
        nodes = stage(
            distinct.withColumn("node", F.monotonically_increasing_id()), "sketches"
        )
        members = _ClusterBuilder(nodes, texts, likeness, stage).classified_nodes()

        sort_key = F.struct(F.col("first_id").isNull(), "first_id", "fingerprint")
        clusters = members.groupBy("class").agg(
            F.min("first_id").alias("class_id"),
            F.sum("copies").alias("class_size"),
            F.min_by("node", sort_key).alias("staying"),
        )
        is_representative = (F.col("node") == F.col("staying")).alias("stays")
        result = members.join(
            broadcast_if_small(stage(clusters, "class-sizes")), "class"
        )
        result = result.select(
            "fingerprint",
            "variant",
            "copies",
            "class_id",
            "class_size",
            is_representative,
        )
        return stored(result, "text-classes")


class _ClusterBuilder:
    """Builds clusters incrementally from verified pairs.

    Buckets are rows of ``bucket, node, reach``. ``reach`` is an upper bound on a text's overlap
    with a match found in that bucket: the number of distinct ``shingles`` and their ``repeats``,
    out of the text's ``total`` shingle count.
    """

    def __init__(
        self,
        nodes: DataFrame,
        texts: DataFrame,
        likeness: SimilarityConfig,
        stage: Stage,
    ):
        self._nodes = nodes
        self._texts = texts
        self._likeness = likeness
        self._stage = stage
        self._stars = nodes.select(
            F.col("node").alias("high"), F.col("node").alias("low")
        ).limit(0)
        self._tried = self._stars

    def classified_nodes(self) -> DataFrame:
        """Return the nodes with their cluster label (``class``) and without their band keys."""
        bands = self._nodes.select("node", F.explode("keys").alias("bucket"))
        candidates = self._candidates(
            bands.withColumn("reach", _overlap_bound(*map(F.lit, (1, 0, 1))))
        )
        self._fetch_texts_of(candidates)
        unresolved = self._pivot_round(candidates)
        if not unresolved.isEmpty():
            unresolved = self._pivot_round(
                self._candidates(self._by_rarest_shingles(unresolved))
            )
        if not unresolved.isEmpty():
            self._link(self._across_classes(unresolved))
        return self._with_class(self._nodes.drop("keys"))

    def _candidates(self, buckets: DataFrame) -> DataFrame:
        """Return members whose best-case similarity meets the threshold, with their bucket's pivot.

        The pivot, ``other``, has the highest overlap bound. Ties go to the smallest node id, so the
        many buckets of one group mostly generate the same pairs.
        """
        overlap = _max_overlap_fraction("reach")
        best_case = _overlap_bound(
            F.max("reach.shingles"), F.max("reach.repeats"), F.min("reach.total")
        )
        bucket_stats = buckets.groupBy("bucket").agg(
            F.count("*").alias("size"),
            F.max(overlap).alias("best"),
            F.min_by("node", 1 - overlap + F.col("node") * 2.0**-80).alias("other"),
            best_case.alias("ideal"),
        )
        members = buckets.join(
            self._summary(bucket_stats.filter("size > 1"), "shared-buckets"), "bucket"
        )
        members = members.filter(
            self._may_be_alike(
                overlap, F.least("best", _max_overlap_fraction("ideal", "reach"))
            )
        )
        return self._stage(
            members.select("bucket", "node", "reach", "other"), "bucket-members"
        )

    def _pivot_round(self, candidates: DataFrame) -> DataFrame:
        """Verify all members against their pivots and return those in unresolved buckets."""
        non_pivots = candidates.filter(F.col("node") != F.col("other"))
        self._link(non_pivots)
        members = self._with_class(non_pivots.select("bucket", "node", "reach"))
        mixed_buckets = members.groupBy("bucket").agg(
            (F.min("class") < F.max("class")).alias("is_mixed")
        )
        mixed_buckets = self._summary(
            mixed_buckets.filter("is_mixed").select("bucket"), "mixed-buckets"
        )
        return self._stage(members.join(mixed_buckets, "bucket"), "unsettled-members")

    def _by_rarest_shingles(self, members: DataFrame) -> DataFrame:
        """Rebucket texts by each shingle that could be the rarest one shared with a match.

        This is prefix filtering: matching texts share at least the threshold fraction of their
        weight, so that much must remain from this shingle onwards, in ascending frequency order.
        """
        texts = _filter_to_members(self._texts, members)
        shingle_udf = corpus.chunked_arrow_udf(
            partial(weigh_shingles, likeness=self._likeness),
            "found array<struct<bucket long, repeats int, total int>>",
        )
        shingles = self._stage(
            texts.select("node", F.inline(shingle_udf("text")["found"])), "shingles"
        )
        doc_frequencies = shingles.groupBy("bucket").count().filter(F.col("count") > 1)
        shared = shingles.join(
            self._summary(doc_frequencies, "shared-shingles"), "bucket"
        )
        suffix_window = Window.partitionBy("node").orderBy(F.desc("count"), "bucket")
        suffix_window = suffix_window.rowsBetween(
            Window.unboundedPreceding, Window.currentRow
        )
        suffix_counts = F.row_number().over(suffix_window), F.sum("repeats").over(
            suffix_window
        )
        buckets = shared.select(
            "bucket",
            "node",
            _overlap_bound(*suffix_counts, F.col("total")).alias("reach"),
        )
        meets_threshold = (
            _max_overlap_fraction("reach") >= self._likeness.threshold - _TOLERANCE
        )
        return self._stage(buckets.filter(meets_threshold), "rarest-shingles")

    def _across_classes(self, members: DataFrame) -> DataFrame:
        """Within each bucket, pair nodes outside the largest cluster with other clusters' nodes."""
        sizes = members.groupBy("bucket", "class").count()
        largest = sizes.groupBy("bucket").agg(F.max_by("class", "count").alias("class"))
        minority_members = members.join(
            broadcast_if_small(largest, members), ["bucket", "class"], "anti"
        )
        others = members.select(
            "bucket",
            F.col("node").alias("other"),
            F.col("class").alias("other_class"),
            F.col("reach").alias("other_reach"),
        )
        pairs = minority_members.join(broadcast_if_small(others), "bucket").filter(
            "class != other_class"
        )
        overlaps = _max_overlap_fraction("reach", "other_reach"), _max_overlap_fraction(
            "other_reach", "reach"
        )
        return pairs.filter(self._may_be_alike(*overlaps))

    def _link(self, pairs: DataFrame) -> None:
        """Verify unseen ``node, other`` pairs and merge the clusters of those that match."""
        endpoints = F.greatest("node", "other").alias("high"), F.least(
            "node", "other"
        ).alias("low")
        new_pairs = pairs.select(*endpoints).distinct()
        new_pairs = new_pairs.join(
            broadcast_if_small(self._tried), ["high", "low"], "anti"
        )
        new_pairs = with_texts = self._stage(new_pairs, "new-pairs")
        if new_pairs.isEmpty():
            return
        # Pivots appear in many pairs, so salt the join to spread verification across tasks.
        for join_key, salt_col in (("high", "low"), ("low", "high")):
            texts = self._texts.toDF(join_key, f"{join_key}_text")
            with_texts = lookup(
                with_texts, texts, join_key, spread_by=salt_col, profile=new_pairs
            )
        similarity_udf = corpus.chunked_arrow_udf(
            partial(similarities, likeness=self._likeness), "value double"
        )
        similarity = similarity_udf("high_text", "low_text")["value"].alias(
            "similarity"
        )
        verified = self._stage(
            with_texts.select("high", "low", similarity), "verified-pairs"
        )

        edges = verified.filter(
            F.col("similarity") >= self._likeness.threshold - _TOLERANCE
        )
        self._tried = self._tried.union(verified.select("high", "low"))
        self._stars = connected_components(
            self._stars.union(edges.select("high", "low")), self._stage
        )

    def _may_be_alike(self, overlap: Column, other_overlap: Column) -> Column:
        """Check whether the similarity upper bound meets the threshold.

        For overlap fractions a and b, the similarity is at most ``1 / (1/a + 1/b - 1)``.
        """
        return (
            1 / (1 / overlap + 1 / other_overlap - 1)
            >= self._likeness.threshold - _TOLERANCE
        )

    def _fetch_texts_of(self, members: DataFrame) -> None:
        """Stage ``node, text`` for these members only, filtering out other texts at the scan."""
        candidates = self._stage(
            _filter_to_members(self._nodes.drop("keys"), members), "candidates"
        )
        prefiltered = (
            self._texts.filter(bloom_filter_predicate(candidates, "variant"))
            .drop("doc_id")
            .distinct()
        )
        texts = prefiltered.join(broadcast_if_small(candidates), "fingerprint").select(
            "node", "text"
        )
        self._texts = self._stage(texts, "candidate-texts")

    def _summary(self, df: DataFrame, stage_name: str) -> DataFrame:
        """Stage a table for a join: broadcast it if small, otherwise allow skew-join splitting."""
        return broadcast_if_small(self._stage(df, stage_name))

    def _with_class(self, df: DataFrame) -> DataFrame:
        joined = df.join(
            broadcast_if_small(self._stars.toDF("node", "class")), "node", "left"
        )
        return joined.withColumn("class", F.coalesce("class", "node"))


def _filter_to_members(df: DataFrame, members: DataFrame) -> DataFrame:
    return df.join(broadcast_if_small(members.select("node"), members), "node", "semi")


def _overlap_bound(shingles: Column, repeats: Column, total: Column) -> Column:
    return F.struct(
        shingles.alias("shingles"), repeats.alias("repeats"), total.alias("total")
    )


def _max_overlap_fraction(bound_col: str, other_bound_col: str | None = None) -> Column:
    """Return the largest weight fraction a text can share with another (any text if omitted)."""
    max_shared = F.least(
        f"{bound_col}.shingles", f"{other_bound_col or bound_col}.shingles"
    )
    return (max_shared + F.col(f"{bound_col}.repeats")) / F.col(f"{bound_col}.total")


def band_keys(texts: pa.Array, likeness: SimilarityConfig) -> dict:
    """Hash each band of each text's signature, along with its position, into an LSH bucket key."""
    band_width = likeness.registers_per_band
    num_bands = likeness.bands
    registers = compute_signatures(
        weighted_shingles(texts, likeness.shingle_words), band_width * num_bands
    )
    registers = (registers + np.arange(band_width * num_bands, dtype=np.uint64)).ravel()
    keys = span_hashes(
        registers, np.arange(0, len(registers), band_width), band_width
    ).view(np.int64)
    return {"keys": Ragged(keys, np.arange(len(texts) + 1) * num_bands).to_lists()}


def weigh_shingles(texts: pa.Array, likeness: SimilarityConfig) -> dict:
    """Return each text's distinct shingles, their repeat counts and its total shingle count."""
    hashes, weights = weighted_shingles(texts, likeness.shingle_words)
    totals = np.repeat(np.add.reduceat(weights, hashes.bounds[:-1]), hashes.sizes)
    shingles = to_struct_array(
        bucket=hashes.values.view(np.int64), repeats=weights - 1, total=totals
    )
    return {"found": Ragged(shingles, hashes.bounds).to_lists()}


def similarities(texts: pa.Array, others: pa.Array, likeness: SimilarityConfig) -> dict:
    """Compute the exact similarity of each pair, shingling each distinct text only once."""
    encoded = pa.concat_arrays([texts, others]).dictionary_encode()
    shingles = weighted_shingles(encoded.dictionary, likeness.shingle_words)
    shingle_sets = list(map(shingles.of_text, encoded.indices.to_pylist()))
    return {
        "value": list(
            map(
                probability_jaccard,
                shingle_sets[: len(texts)],
                shingle_sets[len(texts) :],
            )
        )
    }
