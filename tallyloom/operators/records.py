"""A typed DataFrame wrapper that exposes columns as dataclass fields instead of string names."""

from collections.abc import Callable, Iterator, Sequence
from typing import Generic, TypeVar, get_type_hints

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    BooleanType,
    DoubleType,
    LongType,
    StringType,
    StructField,
    StructType,
)

Record = TypeVar("Record")

_SPARK_TYPES = {
    str: StringType(),
    int: LongType(),
    float: DoubleType(),
    bool: BooleanType(),
}


class Records(Generic[Record]):
    """A DataFrame whose schema is defined by a dataclass. Construction fails on a missing or mistyped column.

    Accessor functions are called once with a record of column expressions, so execution stays in the JVM.
    """

    def __init__(self, df: DataFrame, record_type: type[Record]):
        fields = [
            StructField(name, _SPARK_TYPES[field_type])
            for name, field_type in get_type_hints(record_type).items()
        ]
        self.record_type = record_type
        self.df = df.select([field.name for field in fields]).to(StructType(fields))

    def reduce_by(
        self,
        key: Callable[[Record], Sequence[Column]],
        summary: Callable[[Record], Record],
    ) -> "Records":
        """Aggregate to one record per ``key``, built by ``summary`` from key fields and aggregates of the others."""
        column_record = self.record_type(*map(F.col, self.df.columns))
        aggregated = summary(column_record)
        record_struct = F.struct(
            *(getattr(aggregated, name).alias(name) for name in self.df.columns)
        )
        return Records(
            self.df.groupBy(*key(column_record))
            .agg(record_struct.alias("_record"))
            .select("_record.*"),
            self.record_type,
        )

    def __iter__(self) -> Iterator[Record]:
        """Iterate over the rows as dataclass instances, fetching one partition at a time."""
        return (self.record_type(*row) for row in self.df.toLocalIterator())
