"""DataFrame helpers for adding columns and filtering rows without column name collisions."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from jobatlas.operators import skew


def pack_rows(df: DataFrame, *columns: Column | str) -> DataFrame:
    """Pack all input columns into a ``row`` struct to avoid name collisions, and select ``columns`` alongside it."""
    return df.select(F.struct("*").alias("row"), *columns)


def unpack_rows(df: DataFrame, *added_cols: str) -> DataFrame:
    """Unpack the ``row`` struct and append ``added_cols``, which replace any fields with the same names."""
    retained_fields = [
        name
        for name in df.schema["row"].dataType.names
        if name.lower() not in added_cols
    ]
    return df.select(
        *(F.col("row").getField(name).alias(name) for name in retained_fields),
        *added_cols,
    )


def expand_struct(struct_col: Column) -> Column:
    """Expand a struct into columns, using a generator so it is evaluated once however many fields are used."""
    return F.inline(F.array(struct_col))


def with_struct_fields(df: DataFrame, struct_col: Column) -> DataFrame:
    """Add the fields of a struct as columns, replacing existing columns with the same names."""
    expanded_df = pack_rows(df, expand_struct(struct_col))
    return unpack_rows(expanded_df, *expanded_df.columns[1:])


def exclude_keys(df: DataFrame, key: Column, excluded_keys: DataFrame) -> DataFrame:
    """Anti-join ``df`` on ``key`` against the single-column ``excluded_keys``. Few retained rows are shuffled."""
    return unpack_rows(
        skew.anti_join(
            pack_rows(df, key.alias("key")), excluded_keys.toDF("key"), "key"
        )
    )
