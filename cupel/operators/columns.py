"""Row-level cleaning of column names, strings and types. None of these transformations shuffle."""

from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, lit, raise_error
from pyspark.sql.types import StringType, StructField, StructType, TimestampNTZType

from cupel.functions.text import clean_name, normalized, null_if_in
from cupel.functions.times import ntz_to_utc


def column(name: str) -> Column:
    """Return the top-level column `name`, quoted so that dots and backticks are treated literally."""
    return col("`" + name.replace("`", "``") + "`")


def text_columns(df: DataFrame) -> list[str]:
    return [field.name for field in df.schema if isinstance(field.dataType, StringType)]


def clean_column_names(df: DataFrame) -> DataFrame:
    """Rename every column using `clean_name`. If cleaned names collide, keep only the first column."""
    positions = {}
    for position, name in enumerate(df.columns):
        positions.setdefault(clean_name(name), position)
    positional_df = df.toDF(
        *(f"column_{position}" for position in range(len(df.columns)))
    )
    return positional_df.select(
        *(f"column_{position}" for position in positions.values())
    ).toDF(*positions)


def normalize_text(df: DataFrame, columns: Iterable[str] | None = None) -> DataFrame:
    """Trim and lowercase `columns` (all string columns by default), preserving nulls."""
    names = text_columns(df) if columns is None else columns
    return df.withColumns({name: normalized(column(name)) for name in names})


def nullify_placeholders(
    df: DataFrame, columns: Iterable[str], placeholders: Iterable[str]
) -> DataFrame:
    """Replace values in `columns` that exactly match one of `placeholders` with null."""
    literals = [lit(placeholder) for placeholder in placeholders]
    return df.withColumns(
        {name: null_if_in(column(name), literals) for name in columns}
    )


def localize_timestamps_to_utc(df: DataFrame) -> DataFrame:
    """Convert TIMESTAMP_NTZ columns to TIMESTAMP, interpreting their values as UTC."""
    ntz_cols = [
        field.name
        for field in df.schema
        if isinstance(field.dataType, TimestampNTZType)
    ]
    return (
        df.withColumns({name: ntz_to_utc(column(name)) for name in ntz_cols})
        if ntz_cols
        else df
    )


def conform_to_schema(df: DataFrame, schema: StructType) -> DataFrame:
    """Validate the columns against `schema` by name and reorder them to match.

    Mismatched columns or types raise `ValueError` instead of being cast. A null in a non-nullable column fails the
    job at execution time.
    """
    df = localize_timestamps_to_utc(df)
    actual, expected = (
        {(field.name, field.dataType.simpleString()) for field in struct}
        for struct in (df.schema, schema)
    )
    if actual != expected:
        raise ValueError(
            f"the table expects {sorted(expected - actual)}, but the rows have {sorted(actual - expected)}"
        )

    def enforce_nullability(field: StructField) -> Column:
        if field.nullable:
            return column(field.name)
        return coalesce(
            column(field.name), raise_error(f"{field.name} must not be null")
        ).alias(field.name)

    return df.select(*map(enforce_nullability, schema))


def union_all(dfs: Sequence[DataFrame]) -> DataFrame:
    """Union one or more DataFrames by column name, using a balanced tree to keep the query plan shallow."""
    if len(dfs) == 1:
        return dfs[0]
    middle = len(dfs) // 2
    return union_all(dfs[:middle]).unionByName(union_all(dfs[middle:]))
