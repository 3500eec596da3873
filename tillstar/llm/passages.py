"""Shard a corpus so that all occurrences of a window are co-located in one small shard.

The *anchor* of a window is its sub-window with the smallest hash (winnowing; Schleimer, Wilkerson
and Aiken, 2003). Equal windows have equal anchors, and adjacent windows usually share one, so there
are few enough anchors to count across the corpus. A window with a unique anchor cannot be a
duplicate. Every other window is routed to its anchor's *shard*. The shard key comes from a block of
text that contains the anchor, so a duplicated passage stays contiguous.

An anchor too frequent for one shard is *hot* ("crowded" in stage names). Its passages are
deduplicated, duplicate windows are removed within each batch, and the rest is resharded with whole
windows as anchors. Shard size is therefore bounded by the block size and the hot-anchor threshold,
however often a passage recurs. Hashes are used only for routing; matching always compares content.
"""

from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass, replace
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillstar.llm import corpus
from tillstar.llm.arrays import (
    Ragged,
    as_byte_arrays,
    flag_group_starts,
    iter_chunk_slices,
    hash_words,
    concat_ranges,
    to_struct_array,
    find_true_runs,
    rolling_hashes,
    find_word_boundaries,
)
from tillstar.llm.staging import Stage, staging, stored
from tillstar.operators.frames import union_all
from tillstar.operators.frequent import hot_keys_from_counts
from tillstar.operators.lookup import MIN_HOT_SHARE, bloom_filter_predicate, salted_join
from tillstar.session import get_shuffle_partitions

# Takes passages in corpus order and a window size; flags the units where a duplicate window starts.
Matcher = Callable[[pa.Array, int], Ragged]

# This chunk size keeps the working arrays in the per-core CPU cache, which doubles throughput.
_CACHED_BYTES = 48 << 10


@dataclass(frozen=True)
class MatchConfig:
    """Match settings: unit (word or byte), lengths in units and hot-anchor threshold ``crowd``."""

    by_word: bool
    window: int
    anchor: int
    block: int
    crowd: int = 256

    def units(self, texts: pa.Array) -> Ragged:
        """Encode each text as word hashes or byte values."""
        return hash_words(texts) if self.by_word else as_byte_arrays(texts)

    def excerpts(self, content: bytes, spans: Sequence[tuple[int, int]]) -> list[bytes]:
        """Extract the content covered by each span of windows, joining words with single spaces."""
        units, join = (content.split(), b" ".join) if self.by_word else (content, bytes)
        return [join(units[start : end + self.window - 1]) for start, end in spans]


def remove_repeats(
    docs: DataFrame, grain: MatchConfig, matcher: Matcher, names: str
) -> DataFrame:
    """Add three columns: the unit count, the removed spans and the remaining bytes.

    A unit is removed if it is covered by a window whose content also occurs earlier in the corpus.
    """
    with staging(docs.sparkSession) as stage:
        marks = _mark_repeated_spans(docs, grain, matcher, stage).groupBy(
            *corpus.DOC_KEY
        )
        sorted_marks = F.sort_array(F.collect_set(F.struct("step", "start", "end")))
        marks = stored(marks.agg(sorted_marks.alias("marks")), "repeated-windows")

    schema = "{} long, {} array<struct<start long, end long>>, {} binary".format(
        *names.split()
    )
    remove_udf = corpus.chunked_arrow_udf(
        partial(cut_repeats, grain=grain, names=names.split()), schema
    )
    return corpus.join_results(
        docs, marks, lambda result: remove_udf(corpus.content(), result["marks"])
    )


def _mark_repeated_spans(
    docs: DataFrame, grain: MatchConfig, matcher: Matcher, stage: Stage
) -> DataFrame:
    """Return window spans; an even ``step`` marks duplicates unless a later step overrides it.

    This avoids a join back after deduplicating passages: all occurrences are marked, then the first
    is unmarked and is the only one processed further.
    """
    zero_offset = F.lit(0).cast("long").alias("start")
    texts = docs.select(
        *corpus.doc_key_columns(), zero_offset, corpus.content().alias("content")
    )
    passages = _shard_passages(texts, grain, grain.crowd, stage)

    hot_passages = passages.filter(F.col("shard").isNull())
    dedup_batches = partial(without_local_repeats, matcher=matcher, grain=grain)
    hot_deduped = stage(
        _get_first_occurrences(hot_passages).mapInArrow(
            dedup_batches, hot_passages.schema
        ),
        "crowded-passages",
    )
    resharded = _shard_passages(
        hot_deduped, replace(grain, anchor=grain.window), None, stage
    )
    resharded_deduped = stage(_get_first_occurrences(resharded), "crowded-windows")

    shards = passages.filter(F.col("shard").isNotNull()).unionByName(resharded_deduped)
    shards = shards.repartition(get_shuffle_partitions(docs.sparkSession), "shard")
    duplicates = shards.sortWithinPartitions(
        "shard", *corpus.DOC_KEY, "start"
    ).mapInArrow(
        partial(match_shards, matcher=matcher, window=grain.window),
        "doc_id long, variant long, start long, end long",
    )
    steps = enumerate(
        [hot_passages, hot_deduped, resharded, resharded_deduped, duplicates]
    )
    marks = union_all(spans.withColumn("step", F.lit(step)) for step, spans in steps)
    return marks.drop("shard", "content")


def _shard_passages(
    texts: DataFrame, grain: MatchConfig, hot_threshold: int | None, stage: Stage
) -> DataFrame:
    """Return passages with recurring anchors and their ``shard``, which is null for hot anchors.

    A passage is the ``content`` covered by a document's windows from ``start`` to ``end``.
    """
    texts = texts.select(F.struct(*corpus.DOC_KEY, "start").alias("text"), "content")
    anchor_udf = corpus.chunked_arrow_udf(
        partial(find_anchors, grain=grain),
        "runs array<struct<anchor long, occurrences int, start int, windows int>>",
        _CACHED_BYTES,
    )
    anchor_runs = stage(
        texts.select("text", anchor_udf("content")["runs"].alias("runs")), "anchors"
    )
    anchor_runs = anchor_runs.select("text", F.inline("runs"))

    # A document's blocks get adjacent keys, so its duplicates all resolve to the same document.
    block_index = F.floor((F.col("text.start") + F.col("start")) / grain.block)
    shard_key = F.xxhash64("text.doc_id", "text.variant").bitwiseXOR(block_index)
    anchor_counts = anchor_runs.groupBy("anchor").agg(
        F.sum("occurrences").alias("total"), F.min(shard_key).alias("home")
    )
    recurring = stage(anchor_counts.filter(F.col("total") > 1), "recurring-anchors")

    is_hot = F.col("total") > hot_threshold if hot_threshold else F.lit(False)
    run = F.struct("start", "windows", F.when(~is_hot, F.col("home")).alias("shard"))
    prefiltered = anchor_runs.filter(bloom_filter_predicate(recurring, "anchor"))
    hot_keys = hot_keys_from_counts(recurring, "anchor", "total", MIN_HOT_SHARE)
    candidates = salted_join(prefiltered, recurring, "anchor", "text", hot_keys)
    candidates = candidates.filter(F.col("total").isNotNull()).groupBy("text")
    candidate_runs = stage(
        candidates.agg(F.sort_array(F.collect_set(run)).alias("runs")),
        "suspect-windows",
    )

    extract_udf = corpus.chunked_arrow_udf(
        partial(cut_passages, grain=grain),
        "passages array<struct<shard long, start long, end long, content binary>>",
    )
    passages = texts.join(candidate_runs, "text").select(
        "text", F.inline(extract_udf("content", "runs").passages)
    )
    span_cols = [
        (F.col("text.start") + F.col(col_name)).alias(col_name)
        for col_name in ("start", "end")
    ]
    return stage(
        passages.select("text.doc_id", "text.variant", *span_cols, "shard", "content"),
        "passages",
    )


def _get_first_occurrences(passages: DataFrame) -> DataFrame:
    first = F.min(F.struct(*corpus.DOC_KEY, "start", "end")).alias("first")
    return (
        passages.groupBy("shard", "content")
        .agg(first)
        .select("first.*", "shard", "content")
    )


def find_anchors(texts: pa.Array, grain: MatchConfig) -> dict:
    """Return each text's runs of windows that share an anchor, split at block boundaries."""
    units = grain.units(texts)
    hashes = rolling_hashes(units.values, grain.anchor)

    # Pack the position into the low bits so that ties resolve to the leftmost minimum hash.
    position_mask = np.uint64(2**31 - 1)
    minima = (hashes & ~position_mask) | np.arange(len(hashes), dtype=np.uint64)
    width = 1
    while step := min(width, grain.window - grain.anchor + 1 - width):
        minima = np.minimum(minima[:-step], minima[step:])
        width = width + step

    # From here on, process only windows that select a new anchor occurrence or start a block.
    row_offsets = units.bounds[:-1]
    window_counts = np.maximum(units.sizes - grain.window + 1, 0)
    block_counts = -(-window_counts // grain.block)
    is_new = flag_group_starts(minima)
    is_new[row_offsets[window_counts > 0]] = True
    is_split = is_new.copy()
    is_split[
        np.repeat(row_offsets, block_counts)
        + grain.block * concat_ranges(0, block_counts)
    ] = True
    splits = np.flatnonzero(is_split)
    rows = np.searchsorted(units.bounds, splits, "right") - 1
    in_bounds = splits < (row_offsets + window_counts)[rows]
    splits, rows = splits[in_bounds], rows[in_bounds]

    anchors = hashes[minima[splits] & position_mask].view(np.int64)
    starts = splits - row_offsets[rows]
    group_starts = np.flatnonzero(
        flag_group_starts(anchors) | (starts % grain.block == 0)
    )
    rows = rows[group_starts]
    starts = starts[group_starts]
    ends = np.where(np.roll(starts, -1) > 0, np.roll(starts, -1), window_counts[rows])
    occurrences = np.add.reduceat(is_new[splits], group_starts, dtype=np.int64)
    runs = to_struct_array(
        anchor=anchors[group_starts],
        occurrences=occurrences,
        start=starts,
        windows=ends - starts,
    )
    return {
        "runs": Ragged.of_sizes(
            runs, np.bincount(rows, minlength=len(texts))
        ).to_lists()
    }


def cut_passages(texts: pa.Array, wanted: pa.Array, grain: MatchConfig) -> dict:
    """Extract each text's ``wanted`` runs, merging adjacent runs in the same block and shard."""
    starts, window_counts, shards = wanted.flatten().flatten()
    starts, ends = starts.to_numpy(), starts.to_numpy() + window_counts.to_numpy()
    runs_by_text = Ragged.of_sizes(starts, wanted.value_lengths().to_numpy())

    is_group_start = flag_group_starts(
        runs_by_text.row_numbers(),
        starts // grain.block,
        shards.fill_null(0).to_numpy(),
    )
    is_group_start |= shards.is_null().to_numpy(zero_copy_only=False) | (
        starts != np.roll(ends, 1)
    )
    group_starts = np.flatnonzero(is_group_start)
    starts = starts[group_starts]
    ends = ends[np.roll(is_group_start, -1)]
    bounds = np.searchsorted(group_starts, runs_by_text.bounds)

    spans = list(zip(starts.tolist(), ends.tolist()))
    contents = []
    for content, first, last in zip(texts.to_pylist(), bounds, bounds[1:]):
        contents += grain.excerpts(content, spans[first:last])
    passages = to_struct_array(
        shard=shards.take(group_starts),
        start=starts,
        end=ends,
        content=pa.array(contents),
    )
    return {"passages": Ragged(passages, bounds).to_lists()}


def match_shards(
    batches: Iterator[pa.RecordBatch], matcher: Matcher, window: int
) -> Iterator[pa.RecordBatch]:
    """Yield spans of duplicate windows. Passages must be sorted by shard, then corpus order."""
    for passages in _rebatch_by_shard(batches):
        # Duplicate input rows emit the same passages, which must not match each other.
        has_id = passages["doc_id"].is_valid().to_numpy(zero_copy_only=False)
        position_keys = [
            passages[name].fill_null(0).to_numpy()
            for name in (*corpus.DOC_KEY, "start")
        ]
        passages = passages.filter(flag_group_starts(has_id, *position_keys))
        spans = _flagged_spans(matcher(passages["content"], window))
        yield pa.record_batch(_to_document_spans(passages, *spans))


def without_local_repeats(
    batches: Iterator[pa.RecordBatch], matcher: Matcher, grain: MatchConfig
) -> Iterator[pa.RecordBatch]:
    """Deduplicate windows within each batch, e.g. keeping one copy of a line that repeats."""
    for batch in batches:
        for chunk_slice in iter_chunk_slices(batch["content"], _CACHED_BYTES):
            sort_keys = [(name, "ascending") for name in (*corpus.DOC_KEY, "start")]
            passages = batch[chunk_slice].sort_by(sort_keys, null_placement="at_start")
            is_duplicate = matcher(passages["content"], grain.window)
            windows = is_duplicate.windows(grain.window).values
            is_new = np.zeros_like(is_duplicate.values)
            is_new[windows] = ~is_duplicate.values[windows]

            spans = _flagged_spans(Ragged(is_new, is_duplicate.bounds))
            contents = passages["content"].to_pylist()
            excerpts = [
                grain.excerpts(contents[row], [span])[0] for row, *span in zip(*spans)
            ]
            columns = {"shard": [None] * len(excerpts), "content": excerpts}
            yield pa.record_batch(
                _to_document_spans(passages, *spans) | columns, schema=batch.schema
            )


def _flagged_spans(flags: Ragged) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the row index and row-relative start and end of each run of true flags."""
    starts, ends = find_true_runs(np.insert(flags.values, flags.bounds[1:], False))
    row_offsets = flags.bounds + np.arange(len(flags.bounds))
    rows = np.searchsorted(row_offsets, starts, "right") - 1
    return rows, starts - row_offsets[rows], ends - row_offsets[rows]


def _to_document_spans(
    passages: pa.RecordBatch, rows: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> dict:
    passage_offsets = passages["start"].to_numpy()[rows]
    keys = {name: passages[name].take(rows) for name in corpus.DOC_KEY}
    return keys | {"start": passage_offsets + starts, "end": passage_offsets + ends}


def _rebatch_by_shard(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Regroup rows into small batches without splitting a shard across batches."""
    buffered: list[pa.RecordBatch] = []
    for batch in batches:
        for chunk_slice in iter_chunk_slices(batch["content"], _CACHED_BYTES):
            chunk = batch[chunk_slice]
            shards = chunk["shard"].to_numpy()
            last_shard_start = int(np.searchsorted(shards, shards[-1]))
            if last_shard_start or (
                buffered and buffered[-1]["shard"][0].as_py() != shards[-1]
            ):
                yield pa.concat_batches([*buffered, chunk[:last_shard_start]])
                buffered = []
            buffered.append(chunk[last_shard_start:])
    if buffered:
        yield pa.concat_batches(buffered)


def cut_repeats(
    texts: pa.Array, marks: pa.Array, grain: MatchConfig, names: Sequence[str]
) -> dict:
    """Return each text's unit count, removed spans and remaining bytes.

    Removing a word also removes its trailing whitespace.
    """
    text_bytes = as_byte_arrays(texts)
    word_starts = find_word_boundaries(text_bytes)[1] if grain.by_word else None
    bounds = (
        np.searchsorted(word_starts, text_bytes.bounds)
        if grain.by_word
        else text_bytes.bounds
    )
    removed_spans, deduped_texts = [], []
    for row, (content, spans) in enumerate(zip(texts.to_pylist(), marks.to_pylist())):
        is_duplicate = np.zeros(bounds[row + 1] - bounds[row] if spans else 0, bool)
        for span in spans or ():
            is_duplicate[span["start"] : span["end"]] = span["step"] % 2 == 0
        covered = _covered_spans(is_duplicate, grain.window) if spans else []
        removed_spans.append(covered)
        if covered and grain.by_word:
            offsets = (
                word_starts[bounds[row] : bounds[row + 1]] - text_bytes.bounds[row]
            )
            covered = np.append(offsets, len(content))[covered].tolist()
        boundaries = [
            0,
            *(boundary for span in covered for boundary in span),
            len(content),
        ]
        deduped_texts.append(
            b"".join(
                content[start:end]
                for start, end in zip(boundaries[::2], boundaries[1::2])
            )
        )
    return dict(zip(names, (np.diff(bounds), removed_spans, deduped_texts)))


def _covered_spans(is_duplicate: np.ndarray, window: int) -> list[tuple[int, int]]:
    """Merge the flagged windows into maximal spans of units."""
    spans: list[tuple[int, int]] = []
    for start, end in zip(
        *(boundaries.tolist() for boundaries in find_true_runs(is_duplicate))
    ):
        if spans and start <= spans[-1][1]:
            start = spans.pop()[0]
        spans.append((start, end + window - 1))
    return spans
