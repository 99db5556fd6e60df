"""Dataset inspection: row counts, column profiles and ad hoc SQL."""

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillworks.sources.quoting import sql_name


def dataset_sizes(datasets: Mapping[str, DataFrame]) -> DataFrame:
    """Return one row per dataset with its name, row count and column names."""
    sizes = (
        df.select(
            F.lit(name).alias("dataset"),
            F.count("*").alias("row_count"),
            F.lit(",".join(df.columns)).alias("column_names"),
        )
        for name, df in datasets.items()
    )
    return reduce(DataFrame.unionByName, sizes)


def profile_columns(df: DataFrame) -> DataFrame:
    """Return one row per column with its data type and count of non-null, non-NaN values, in a single scan."""
    profiles = [
        F.struct(
            F.lit(name).alias("column_name"),
            F.lit(ordinal).alias("ordinal"),
            F.lit(data_type).alias("data_type"),
            F.count_if(_is_present(F.col(sql_name(name)), data_type)).alias("non_null"),
            F.count("*").alias("row_count"),
        )
        for ordinal, (name, data_type) in enumerate(df.dtypes)
    ]
    return df.agg(F.array(*profiles).alias("profiles")).select(F.inline("profiles"))


def query_views(
    spark: SparkSession, statement: str, views: Mapping[str, DataFrame]
) -> DataFrame:
    """Register `views` as temporary views, replacing any with the same name, and run the SQL statement."""
    for name, df in views.items():
        df.createOrReplaceTempView(name)
    return spark.sql(statement)


def _is_present(column: Column, data_type: str) -> Column:
    return (
        column.isNotNull() & ~F.isnan(column)
        if data_type in ("float", "double")
        else column.isNotNull()
    )
