"""The current transactions table: one row per transaction, whereas silver keeps a version from every batch."""

from pyspark.sql import DataFrame

from cupel.layers.silver import newest_copies
from cupel.operators.skew import reduce_by_key_range
from cupel.operators.upsert import upsert
from cupel.schema import KEY, BATCH_TIMESTAMP
from cupel.sources.keyed import KeyedTable


def merge_transactions(target: KeyedTable, cleaned_df: DataFrame) -> None:
    """Upsert cleaned rows. A stored row is only replaced by one from a later batch, so the merge is idempotent.

    Reads only the weeks that contain the incoming transactions, and writes only changed rows.
    """

    def upsert_if_newer(target_df: DataFrame, source_df: DataFrame) -> DataFrame:
        return upsert(
            target_df,
            source_df,
            KEY,
            lambda new, old: new[BATCH_TIMESTAMP] > old[BATCH_TIMESTAMP],
        )

    def deduplicate_by_key_range(df: DataFrame) -> DataFrame:
        # The timestamp is the leading key column, so each key range spans only a few weeks.
        return reduce_by_key_range(df, KEY, newest_copies)

    target.merge_by_key(cleaned_df, upsert_if_newer, deduplicate_by_key_range)
