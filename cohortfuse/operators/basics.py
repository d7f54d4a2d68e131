"""Shared DataFrame and Arrow utilities."""

from collections.abc import Iterable, Iterator, Mapping, Sequence
from functools import reduce
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, arrays_zip, inline
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType


class MissingColumnsError(ValueError):
    """Raised when a table is missing required columns."""

    def __init__(self, table_name: str, columns: list[str]):
        super().__init__(f"{table_name} lacks the columns {columns}")
        self.names = columns


def require_columns(df: DataFrame, columns: Iterable[str], table_name: str) -> None:
    existing_columns = set(df.columns)
    missing_columns = [name for name in columns if name not in existing_columns]
    if missing_columns:
        raise MissingColumnsError(table_name, missing_columns)


def drop_columns(df: DataFrame, columns: Iterable[str], table_name: str) -> DataFrame:
    """Drop columns, raising if any are missing. Spark ignores unknown names, which would hide an upstream rename."""
    columns = list(columns)
    require_columns(df, columns, table_name)
    return df.drop(*columns)


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    return reduce(DataFrame.unionByName, dfs)


def list_slices(lists: pa.ListArray, target_elements: int) -> Iterator[slice]:
    """Yield slices of whole lists with about ``target_elements`` elements per slice, to bound intermediate arrays."""
    _, starts = np.unique(
        lists.offsets.to_numpy()[:-1] // target_elements, return_index=True
    )
    return (slice(*bounds) for bounds in pairwise([*starts, len(lists)]))


def repartition_packed(df: DataFrame, num_partitions: int, key: str) -> DataFrame:
    """Repartition by ``key``, packing each batch into one row of arrays per key for the shuffle.

    This reduces shuffle size when there are many narrow rows per key, where the repeated key and row header would
    otherwise take more space than the values.
    """
    value_columns = [name for name in df.columns if name != key]
    packed_schema = df.select(
        key, *(array(name).alias(name) for name in value_columns)
    ).schema

    def pack_by_key(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            grouped = (
                pa.table(batch)
                .group_by(key, use_threads=False)
                .aggregate([(name, "list") for name in value_columns])
            )
            yield from pa.table(
                {key: grouped[key]}
                | {name: grouped[f"{name}_list"] for name in value_columns}
            ).to_batches()

    return (
        df.mapInArrow(pack_by_key, packed_schema)
        .repartition(num_partitions, key)
        .select(key, inline(arrays_zip(*value_columns)))
    )


def create_local_dataframe(
    spark: SparkSession, data: Mapping[str, Sequence] | Sequence[tuple], schema: str
) -> DataFrame:
    """Create a DataFrame of constants or model parameters from a mapping of columns or a sequence of rows."""
    struct_type = StructType.fromDDL(schema)
    if not isinstance(data, Mapping):
        data = {
            name: [row[index] for row in data]
            for index, name in enumerate(struct_type.names)
        }
    return spark.createDataFrame(
        pa.table(dict(data), to_arrow_schema(struct_type)), struct_type
    )
