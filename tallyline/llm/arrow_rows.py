"""Plain tuples in, plain tuples out, for functions that run over Arrow batches in tasks."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame

ARROW_TYPES = {
    "long": pa.int64(), "int": pa.int32(), "double": pa.float64(), "boolean": pa.bool_(),
    "string": pa.string(), "binary": pa.binary(), "array<int>": pa.list_(pa.int32()),
    "array<long>": pa.list_(pa.int64()),
}
ROWS_AT_ONCE = 256


def arrow_schema(ddl: str) -> pa.Schema:
    """The Arrow form of a flat schema text such as ``"doc_id long, text string"``."""
    return pa.schema([(name, ARROW_TYPES[kind]) for name, kind in (f.split() for f in ddl.split(", "))])


def read_rows(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple]:
    """Rows one by one; only a few hundred are Python objects at a time."""
    for batch in batches:
        for start in range(0, batch.num_rows, ROWS_AT_ONCE):
            yield from zip(*(c.to_pylist() for c in batch.slice(start, ROWS_AT_ONCE).columns))


def write_rows(rows: Iterable[tuple], schema: pa.Schema) -> Iterator[pa.RecordBatch]:
    held: list[tuple] = []
    for row in rows:
        held.append(row)
        if len(held) == ROWS_AT_ONCE:
            yield pa.RecordBatch.from_arrays(
                [pa.array(c, t) for c, t in zip(zip(*held), schema.types)], schema=schema)
            held = []
    if held:
        yield pa.RecordBatch.from_arrays(
            [pa.array(c, t) for c, t in zip(zip(*held), schema.types)], schema=schema)


def map_rows(df: DataFrame, rows_of: Callable[[Iterator[tuple]], Iterable[tuple]], ddl: str) -> DataFrame:
    """Run ``rows_of`` once per partition, over the partition's rows in their order."""
    schema = arrow_schema(ddl)

    def over_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return write_rows(rows_of(read_rows(batches)), schema)

    return df.mapInArrow(over_batches, ddl)
