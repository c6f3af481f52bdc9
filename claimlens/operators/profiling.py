"""Profiling of a table: shape, schema, nulls, numeric and text statistics, a sample.

Each profile is one aggregation pass over the table (global aggregates with
map-side partial results), reshaped afterwards from one wide row into one
row per column. Nothing is collected to the driver.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T


def _sql_type(dt: T.DataType) -> str:
    return dt.simpleString()


def _rows_per_column(wide: DataFrame, entries: list[Column]) -> DataFrame:
    """Turn one wide aggregate row into one row per column via ``inline``."""
    return wide.select(F.inline(F.array(*entries)))


def shape(df: DataFrame) -> DataFrame:
    return df.agg(F.count(F.lit(1)).alias("rows")).select("rows", F.lit(len(df.columns)).cast("int").alias("columns"))


def schema_table(df: DataFrame) -> DataFrame:
    """Column names and SQL type names of ``df``, from its schema, one row per column."""
    spark = df.sparkSession
    rows = [(i + 1, f.name, _sql_type(f.dataType)) for i, f in enumerate(df.schema.fields)]
    return spark.createDataFrame(rows, "position int, column_name string, data_type string")


def null_counts(df: DataFrame, with_schema: bool = False) -> DataFrame:
    """Null count of every column in one pass; NaN and empty strings are values.

    ``count_if`` is 0, never null, on an empty table. With ``with_schema`` the
    rows also carry position, SQL type and the non-null count.
    """
    aggs = [F.count(F.lit(1)).alias("_rows")]
    aggs += [F.count_if(F.col(f"`{c}`").isNull()).alias(f"_n{i}") for i, c in enumerate(df.columns)]
    wide = df.agg(*aggs)
    entries = []
    for i, f in enumerate(df.schema.fields):
        nulls = F.col(f"_n{i}")
        if with_schema:
            entries.append(
                F.struct(
                    F.lit(i + 1).alias("position"),
                    F.lit(f.name).alias("column_name"),
                    F.lit(_sql_type(f.dataType)).alias("data_type"),
                    nulls.alias("null_count"),
                    (F.col("_rows") - nulls).alias("non_null_count"),
                )
            )
        else:
            entries.append(F.struct(F.lit(f.name).alias("column_name"), nulls.alias("null_count")))
    return _rows_per_column(wide, entries)


def numeric_columns(df: DataFrame) -> list[str]:
    return [f.name for f in df.schema.fields if isinstance(f.dataType, T.NumericType)]


def numeric_stats(df: DataFrame) -> DataFrame:
    """Count, mean, sample stddev, min and max of every numeric column, one pass.

    NaN ranks above every number for min and max and makes mean and stddev
    NaN; the sample stddev is null below two values.
    """
    cols = numeric_columns(df)
    aggs = []
    for i, c in enumerate(cols):
        x = F.col(f"`{c}`").cast("double")
        aggs += [
            F.count(x).alias(f"_c{i}"),
            F.avg(x).alias(f"_m{i}"),
            F.stddev_samp(x).alias(f"_s{i}"),
            F.min(x).alias(f"_lo{i}"),
            F.max(x).alias(f"_hi{i}"),
        ]
    wide = df.agg(*aggs)
    entries = [
        F.struct(
            F.lit(c).alias("column_name"),
            F.col(f"_c{i}").alias("count"),
            F.col(f"_m{i}").alias("mean"),
            F.col(f"_s{i}").alias("stddev"),
            F.col(f"_lo{i}").alias("min"),
            F.col(f"_hi{i}").alias("max"),
        )
        for i, c in enumerate(cols)
    ]
    return _rows_per_column(wide, entries)


def text_stats(df: DataFrame) -> DataFrame:
    """Count, exact distinct count, code-point min and max, and longest value of each string column.

    The columns are unpivoted to (column_name, value) and aggregated in two
    levels: per (column, value) first, which combines repeats map-side, then
    per column. A distinct count for many columns thus costs one shuffle of
    pre-combined values instead of one shuffle per column. Columns without a
    value still get a row, with count 0.
    """
    cols = [f.name for f in df.schema.fields if isinstance(f.dataType, T.StringType)]
    spark = df.sparkSession
    long = df.select(
        F.inline(F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(f"`{c}`").alias("value")) for c in cols]))
    )
    per_value = long.groupBy("column_name", "value").agg(F.count(F.lit(1)).alias("n"))
    seed = spark.createDataFrame([(c, None, 0) for c in cols], "column_name string, value string, n bigint")
    per_value = per_value.unionByName(seed)
    return per_value.groupBy("column_name").agg(
        F.sum(F.when(F.col("value").isNotNull(), F.col("n")).otherwise(F.lit(0))).alias("count"),
        # (column, value) is already unique here, so a plain count is the distinct count.
        F.count("value").alias("distinct_values"),
        F.min("value").alias("min"),
        F.max("value").alias("max"),
        F.max(F.char_length("value")).alias("max_length"),
    )


def sample(df: DataFrame, n: int = 5) -> DataFrame:
    """Up to ``n`` whole rows; which ones is left to the scan order."""
    return df.limit(n)
