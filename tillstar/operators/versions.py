"""Upsert a change feed with duplicate and out-of-order records into a table with a unique key."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

INSERTED = "inserted"
UPDATED = "updated"
KEPT = "kept"


def latest_versions(feed: DataFrame, key: str, precedence: Sequence[str]) -> DataFrame:
    """Return the latest record for each key, as ordered by ``precedence``.

    Uses an aggregate rather than a window so that keys with many versions are reduced before the
    shuffle.
    """
    value_cols = [name for name in feed.columns if name != key]
    latest = F.max_by(F.struct(*value_cols), F.struct(*precedence))
    return feed.groupBy(key).agg(latest.alias("winner")).select(key, "winner.*")


def upsert(target_df: DataFrame, updates_df: DataFrame, key: str) -> DataFrame:
    """Merge ``updates_df`` into ``target_df``, replacing rows with matching keys and adding the rest."""
    unchanged_df = target_df.join(updates_df.select(key), key, "left_anti")
    return unchanged_df.unionByName(updates_df.select(*target_df.columns))


def with_merge_action(
    merged_df: DataFrame, updates_df: DataFrame, replaced_df: DataFrame, key: str
) -> DataFrame:
    """Add ``merge_action`` to an upsert result; ``replaced_df`` has the keys that were overwritten."""
    upserted_keys_df = updates_df.select(key, F.lit(INSERTED).alias("_applied"))
    matched_keys_df = replaced_df.select(key, F.lit(UPDATED).alias("_known"))
    action = F.coalesce("_known", "_applied", F.lit(KEPT)).alias("merge_action")
    joined_df = merged_df.join(upserted_keys_df, key, "left").join(
        matched_keys_df, key, "left"
    )
    return joined_df.select(*merged_df.columns, action)
