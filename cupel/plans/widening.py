"""Schema evolution: propagate undeclared columns from the landing files to silver, extending each layer's schema."""

from cupel.functions.text import clean_name
from cupel.layers.bronze import to_float_bronze
from cupel.layers.promotion import promote
from cupel.layers.silver import to_silver_any_schema
from cupel.schema import (
    LANDING_COLUMNS,
    RAW_SCHEMA,
    RAW_BATCH_TIMESTAMP,
    TRANSACTIONS_SCHEMA,
)
from cupel.sources.landing import LandingFolder
from cupel.sources.warehouse import Warehouse


def load_with_extra_columns(landing: LandingFolder, warehouse: Warehouse) -> list[str]:
    """Load all pending uploads into the wide layers with the lenient loaders and return all extra column names.

    Each undeclared column is added as a string column under its cleaned name, unless that name is empty or collides
    with a declared column. Existing batches are not rewritten and read as null in columns added later.
    """
    raw = warehouse.wide_raw
    bronze = warehouse.wide_bronze
    silver = warehouse.wide_silver
    loaded_batches = set(raw.batches())
    pending_files = landing.with_headers(
        file for file in landing.list_csv() if file.updated_at not in loaded_batches
    )
    files = [file for file in pending_files if file.has_rows]
    all_cols = {clean_name(name) for file in files for name in file.header}.union(
        raw.schema.names
    )
    extra_cols = sorted(all_cols - {"", *RAW_SCHEMA.names, *TRANSACTIONS_SCHEMA.names})
    for layer in (raw, bronze, silver):
        layer.widen(extra_cols)

    landing_df = landing.read(files, clean_headers=True, extras=extra_cols).drop("path")
    raw.write(
        landing_df.toDF(*LANDING_COLUMNS, *extra_cols, RAW_BATCH_TIMESTAMP),
        {file.updated_at for file in files},
    )
    promote(
        raw,
        bronze,
        lambda batch_df: to_float_bronze(batch_df, keep_extras=True),
        raw.batches(),
    )
    promote(bronze, silver, to_silver_any_schema, bronze.batches())
    return extra_cols
