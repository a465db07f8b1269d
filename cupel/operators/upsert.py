"""Change sets for a target DataFrame. Source and target must have one row per key; key matching is null-safe."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, struct, when

OUTCOME = "outcome"
DELETED = "deleted"


def upsert(
    target_df: DataFrame,
    source_df: DataFrame,
    keys: Sequence[str],
    should_update: Callable[[Column, Column], Column],
) -> DataFrame:
    """Return the source rows to upsert: 'inserted' for new keys, 'updated' where ``should_update(new, old)`` holds."""
    old, new = col("old"), col("new")
    outcome = when(old.isNull(), "inserted").when(should_update(new, old), "updated")
    return (
        _join_old_and_new(target_df, source_df, keys, "right")
        .select("new.*", outcome.alias(OUTCOME))
        .dropna(subset=OUTCOME)
    )


def compute_changes(
    target_df: DataFrame, source_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return the changes that sync `target_df` to `source_df`, with `outcome` 'inserted', 'updated' or 'deleted'."""
    old, new = col("old"), col("new")
    outcome = (
        when(old.isNull(), "inserted")
        .when(new.isNull(), DELETED)
        .when(old != new, "updated")
    )
    diff_df = _join_old_and_new(target_df, source_df, keys, "full").select(
        coalesce(new, old).alias("row"), outcome.alias(OUTCOME)
    )
    return diff_df.select("row.*", OUTCOME).dropna(subset=OUTCOME)


def _join_old_and_new(
    target_df: DataFrame, source_df: DataFrame, keys: Sequence[str], how: str
) -> DataFrame:
    old_df, new_df = (
        df.select(struct(*target_df.columns).alias(side))
        for side, df in (("old", target_df), ("new", source_df))
    )
    return old_df.join(
        new_df, [col("old")[key].eqNullSafe(col("new")[key]) for key in keys], how
    )
