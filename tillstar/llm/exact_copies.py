"""Exact deduplication using Grace hash partitioning.

Records are partitioned into buckets by text hash, and each bucket is streamed through an
open-addressing hash table that compares full texts. Records that do not fit are spilled and
repartitioned with a new seed until every bucket fits. Partitioning uses a Spark shuffle and spills
are written as tables in shared storage, so nothing depends on a single executor's disk.

Duplicates hash to the same bucket under any seed, so they are merged within each batch before the
first shuffle. Each merged group is represented by one row, its leader. A hot key, meaning a text
that appears in enough batches to still skew its bucket, is first deduplicated in salted groups, and
only the survivors of those groups are merged in a single hash table.
"""

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass, field
from functools import partial
from itertools import count

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tillstar.llm import corpus
from tillstar.llm.arrays import iter_chunk_slices
from tillstar.llm.staging import Stage, staging, stored
from tillstar.operators.frames import union_all
from tillstar.operators.lookup import lookup, anti_join
from tillstar.session import get_shuffle_partitions

TABLE_BYTES, MAX_BUCKETS = 64 << 20, 100_000

# Hash table memory overhead per group, excluding the text itself.
_GROUP_OVERHEAD_BYTES = 400
_HOT_KEY_TABLE_FRACTION = 1 / 8
_BATCH_ROWS = 10_000
_RECORD_SCHEMA = "row long, doc_id long, copies long, hash long, content binary"
_DEDUP_RESULT_SCHEMA = "keep_row long, keep_id long, group_size long"


def mark_exact_duplicates(
    docs: DataFrame, table_bytes: int = TABLE_BYTES, max_buckets: int = MAX_BUCKETS
) -> DataFrame:
    """Group identical texts and add ``text_sha256, keep_id, group_size, kept`` to every row.

    Exactly one row per group is marked as kept: one with the largest ``doc_id``, even if that row
    is duplicated or all ids are null. Null and empty texts form one group. Each task's hash table
    holds up to ``table_bytes``, or a single oversized text, and each partitioning level uses at
    most ``max_buckets`` buckets.

    Texts are compared without truncation. Input columns are preserved unless an added column has
    the same name. Empty input produces an empty result.
    """
    rows, dedup_results = _resolve_duplicates(docs, table_bytes, max_buckets)
    is_kept = (F.col("row") == F.col("keep_row")).alias("kept")
    temp_col = corpus.unique_column_name(docs, "found")
    result_struct = F.struct("text_sha256", "keep_id", "group_size", is_kept).alias(
        temp_col
    )
    # Each leader represents rows from a single batch, so this join has no hot keys.
    marked_docs = rows.join(dedup_results, "leader").select(
        *_original_columns(docs), result_struct
    )
    return corpus.with_struct_fields(marked_docs, F.col(temp_col)).drop(temp_col)


def drop_exact_duplicates(
    docs: DataFrame, table_bytes: int = TABLE_BYTES, max_buckets: int = MAX_BUCKETS
) -> DataFrame:
    """Return the rows that ``mark_exact_duplicates`` marks as kept, with their original columns."""
    rows, dedup_results = _resolve_duplicates(docs, table_bytes, max_buckets)
    duplicate_leaders = dedup_results.where(F.col("leader") != F.col("keep_row"))
    survivors = anti_join(
        rows.where(F.col("row") == F.col("leader")), duplicate_leaders, "leader"
    )
    return survivors.select(*_original_columns(docs))


@dataclass(slots=True)
class DuplicateGroup:
    """A hash table entry that tracks the records sharing the same text."""

    hash: int
    content: bytes
    keep_row: int
    keep_id: int | None
    size: int = 0
    rows: list[int] = field(default_factory=list)

    def add(self, row: int, doc_id: int | None, copies: int) -> None:
        """Add a record representing ``copies`` input rows and update the group's survivor."""
        self.rows.append(row)
        self.size += copies
        if _survivor_priority(doc_id, row) > _survivor_priority(
            self.keep_id, self.keep_row
        ):
            self.keep_row, self.keep_id = row, doc_id


class ContentHashTable:
    """An open-addressing hash table of texts with linear probing and a max load factor of 0.5."""

    def __init__(self, max_bytes: int):
        self._free_bytes = max_bytes
        self._slots: list[DuplicateGroup | None] = [None] * 16
        self.groups: list[DuplicateGroup] = []

    def add(
        self, row: int, doc_id: int | None, copies: int, digest: int, content: bytes
    ) -> DuplicateGroup | None:
        """Add a record and return its group, or None if the text is new and does not fit."""
        slot = self._slot_of(digest, content)
        group = self._slots[slot]
        if group is None:
            # Free space only decreases, so a text that is rejected once is always rejected.
            if self.groups and len(content) + _GROUP_OVERHEAD_BYTES > self._free_bytes:
                return None
            self._free_bytes -= len(content) + _GROUP_OVERHEAD_BYTES
            group = self._slots[slot] = DuplicateGroup(digest, content, row, doc_id)
            self.groups.append(group)
            if 2 * len(self.groups) > len(self._slots):
                self._grow()
        group.add(row, doc_id, copies)
        return group

    def _slot_of(self, digest: int, content: bytes) -> int:
        slot = digest % len(self._slots)
        while (group := self._slots[slot]) and (
            group.hash != digest or group.content != content
        ):
            slot = (slot + 1) % len(self._slots)
        return slot

    def _grow(self) -> None:
        self._slots = [None] * (2 * len(self._slots))
        for group in self.groups:
            self._slots[self._slot_of(group.hash, group.content)] = group


def _survivor_priority(doc_id: int | None, row: int) -> tuple:
    return doc_id is not None, doc_id or 0, row


def _resolve_duplicates(
    docs: DataFrame, table_bytes: int, max_buckets: int
) -> tuple[DataFrame, DataFrame]:
    """Return the rows tagged with row ids and leaders, and the deduplication result per leader."""
    rows = stored(_deduplicate_within_batches(docs, table_bytes), "copies-in-batches")
    leaders = rows.where(F.col("row") == F.col("leader"))
    with staging(docs.sparkSession) as stage:

        def resolve_groups(df: DataFrame) -> DataFrame:
            return union_all(_resolve_by_level(df, table_bytes, max_buckets, stage))

        hot_hashes = stage(_find_hot_hashes(leaders, table_bytes), "crowded-texts")
        dedup_results = (
            resolve_groups(leaders)
            if hot_hashes.isEmpty()
            else _resolve_with_salting(leaders, hot_hashes, resolve_groups)
        )
        return rows, stored(dedup_results, "copy-groups")


def _find_hot_hashes(leaders: DataFrame, table_bytes: int) -> DataFrame:
    """Return each ``hash`` whose leaders would skew a bucket, with its salt count as ``slices``.

    Using the square root of the leader count makes each salted group about the same size as the
    final group of survivors.
    """
    n_salts = F.floor(F.sqrt(F.count("*"))).alias("slices")
    hash_stats = leaders.groupBy("hash").agg(F.sum("bytes").alias("bytes"), n_salts)
    is_hot = (F.col("bytes") > table_bytes * _HOT_KEY_TABLE_FRACTION) & (
        F.col("slices") > 1
    )
    return hash_stats.where(is_hot).drop("bytes")


def _resolve_with_salting(
    leaders: DataFrame,
    hot_hashes: DataFrame,
    resolve_groups: Callable[[DataFrame], DataFrame],
) -> DataFrame:
    """Return the deduplication result for each leader, salting hot keys.

    A leader with a hot key inherits the result of its salted group's survivor.
    """
    flagged = lookup(leaders, hot_hashes, "hash", spread_by="row")
    hot_leaders = flagged.where("slices IS NOT NULL")
    other_leaders = flagged.where("slices IS NULL")
    salted_hash = F.xxhash64("hash", F.pmod(F.xxhash64("row"), "slices"))
    salted_results = resolve_groups(hot_leaders.withColumn("hash", salted_hash))

    survivors = salted_results.where("leader = keep_row").select("leader", "group_size")
    global_results = resolve_groups(
        hot_leaders.drop("copies").join(survivors.toDF("row", "copies"), "row")
    )
    leader_to_survivor = salted_results.select(
        "leader", F.col("keep_row").alias("winner")
    )
    hot_results = leader_to_survivor.join(
        global_results.withColumnRenamed("leader", "winner"), "winner"
    )
    return resolve_groups(other_leaders).unionByName(hot_results.drop("winner"))


def _original_columns(docs: DataFrame) -> list[Column]:
    return [
        (F.col("text") if name.lower() == "text" else F.col("others")[name]).alias(name)
        for name in docs.columns
    ]


def _deduplicate_within_batches(docs: DataFrame, table_bytes: int) -> DataFrame:
    """Assign row ids and add the ``leader`` and ``copies`` count of each row's in-batch group."""

    def merge_duplicates(
        contents: pa.Array, rows: pa.Array, doc_ids: pa.Array, hashes: pa.Array
    ) -> dict:
        hash_table = ContentHashTable(table_bytes)
        row_ids = rows.to_pylist()
        columns = (
            row_ids,
            doc_ids.to_pylist(),
            hashes.to_pylist(),
            contents.to_pylist(),
        )
        groups = [
            hash_table.add(row, doc_id, 1, *key) for row, doc_id, *key in zip(*columns)
        ]
        return {
            "leader": [
                group.keep_row if group else row for row, group in zip(row_ids, groups)
            ],
            "copies": [group.size if group else 1 for group in groups],
        }

    non_text_columns = [
        corpus.column(name) for name in docs.columns if name.lower() != "text"
    ]
    rows = docs.select(
        F.monotonically_increasing_id().alias("row"),
        F.col("doc_id").cast("long").alias("doc_id"),
        F.col("text").alias("text"),
        F.xxhash64(corpus.content()).alias("hash"),
        F.sha2(corpus.content(), 256).alias("text_sha256"),
        (F.octet_length(corpus.content()) + _GROUP_OVERHEAD_BYTES).alias("bytes"),
        F.struct(*non_text_columns).alias("others"),
    )
    merge_udf = corpus.chunked_arrow_udf(
        merge_duplicates, "leader long, copies long", table_bytes
    )
    return corpus.with_struct_fields(
        rows, merge_udf(corpus.content(), "row", "doc_id", "hash")
    )


def _resolve_by_level(
    leaders: DataFrame, table_bytes: int, max_buckets: int, stage: Stage
) -> Iterator[DataFrame]:
    """Yield the results of each partitioning level, passing spilled records to the next level."""
    records = leaders.select(
        "row", "doc_id", "copies", "hash", corpus.content().alias("content")
    )
    remaining_bytes = leaders.agg(F.sum("bytes")).first()[0] or 0
    schema = StructType.fromDDL(f"{_RECORD_SCHEMA}, {_DEDUP_RESULT_SCHEMA}")
    resolve_partition = partial(
        _resolve_bucket, table_bytes=table_bytes, schema=to_arrow_schema(schema)
    )
    for level in count():
        target_buckets = math.ceil(2 * remaining_bytes / table_bytes)
        n_buckets = min(
            max_buckets,
            max(get_shuffle_partitions(records.sparkSession), target_buckets),
        )
        partitioned = records.repartition(n_buckets, F.xxhash64(F.lit(level), "hash"))
        level_output = stage(
            partitioned.mapInArrow(resolve_partition, schema), "copy-buckets"
        )
        yield level_output.where(F.col("keep_row").isNotNull()).select(
            F.col("row").alias("leader"), "keep_row", "keep_id", "group_size"
        )
        records = level_output.where(F.col("keep_row").isNull()).select(
            *records.columns
        )
        remaining_bytes = records.agg(
            F.sum(F.octet_length("content") + _GROUP_OVERHEAD_BYTES)
        ).first()[0]
        if remaining_bytes is None:
            return


def _resolve_bucket(
    batches: Iterator[pa.RecordBatch], table_bytes: int, schema: pa.Schema
) -> Iterator[pa.RecordBatch]:
    """Yield the records that spill from the hash table, then a result for each record that fit."""
    hash_table = ContentHashTable(table_bytes)
    for batch in batches:
        for chunk_slice in iter_chunk_slices(batch["content"]):
            records = batch[chunk_slice].to_pylist()
            if spilled := [
                record for record in records if not hash_table.add(*record.values())
            ]:
                yield pa.RecordBatch.from_pylist(spilled, schema)

    results = []
    for group in hash_table.groups:
        result = {
            "keep_row": group.keep_row,
            "keep_id": group.keep_id,
            "group_size": group.size,
        }
        for row in group.rows:
            results.append({"row": row, **result})
            if len(results) == _BATCH_ROWS:
                yield pa.RecordBatch.from_pylist(results, schema)
                results = []
    yield pa.RecordBatch.from_pylist(results, schema)
