"""Column profiles and the data dictionary for the data catalog."""

from collections.abc import Mapping
from functools import reduce

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillbook.dictionary import COLUMN_DEFINITIONS, ColumnDefinition
from tillbook.schemas import Table

Tables = Mapping[Table, DataFrame]

EMPTY_COLUMN_METADATA = ColumnDefinition(description="", tag="")


def profile_columns(tables: Tables) -> DataFrame:
    """Compute each column's null count, exact distinct count, top value frequency and maximum string length.

    Each table is scanned once. Values are grouped by column index, which hashes faster than the column name.
    """
    value_dfs, column_offset = [], 0
    for table, df in tables.items():
        string_values = F.array(*[F.col(name).cast("string") for name in table.columns])
        exploded = df.select(F.posexplode(string_values).alias("number", "value"))
        value_dfs.append(exploded.withColumn("number", F.col("number") + column_offset))
        column_offset += len(table.columns)
    is_null = F.col("value").isNull()
    count_aggs = {
        "row_count": F.sum("count"),
        "null_count": F.sum(F.when(is_null, F.col("count"))),
        "distinct_count": F.count("value"),
        "top_count": F.max(F.when(~is_null, F.col("count"))),
    }
    profiles = (
        reduce(DataFrame.unionByName, value_dfs)
        .groupBy("number", "value")
        .count()
        .groupBy("number")
        .agg(
            *[agg.alias(name) for name, agg in count_aggs.items()],
            F.max(F.length("value")).alias("longest")
        )
    )
    max_length = F.when(F.col("data_type") == "string", F.col("longest")).alias(
        "max_length"
    )
    column_stats = (
        _list_declared_columns(tables)
        .join(profiles, "number", "left")
        .fillna(0, list(count_aggs))
    )
    return column_stats.select("table_name", "column_name", *count_aggs, max_length)


def build_data_dictionary(tables: Tables) -> DataFrame:
    """Return each column's type, description, tag and non-null row count."""
    non_null_counts = [
        df.agg(
            F.count("*").alias("row_count"),
            *[F.count(name).alias(name) for name in table.columns]
        )
        .unpivot("row_count", None, "column_name", "filled_rows")
        .withColumn("table_name", F.lit(table.name))
        for table, df in tables.items()
    ]
    join_keys = ["table_name", "column_name"]
    return (
        _list_declared_columns(tables)
        .drop("number")
        .join(reduce(DataFrame.unionByName, non_null_counts), join_keys)
    )


def _list_declared_columns(tables: Tables) -> DataFrame:
    """Return one metadata row per column, indexed consecutively across all tables."""
    columns = [
        (table.name, name, data_type)
        for table in tables
        for name, data_type in table.columns.items()
    ]
    records = [
        {
            "number": index,
            "table_name": table_name,
            "column_name": name,
            "data_type": data_type,
        }
        | COLUMN_DEFINITIONS.get(name, EMPTY_COLUMN_METADATA)._asdict()
        for index, (table_name, name, data_type) in enumerate(columns)
    ]
    return next(iter(tables.values())).sparkSession.createDataFrame(
        pa.Table.from_pylist(records)
    )
