"""Per-row evaluation helpers: Python UDFs over Arrow batches, and single evaluation of expensive expressions."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from itertools import pairwise

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DataType
from pyspark.sql.pandas.types import to_arrow_type

from treering.shipping import ship_package

SLICE_BYTES = 2 * 2**20


def slices(
    batch: pa.RecordBatch, most_bytes: int = SLICE_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split a batch into consecutive slices small enough to convert to Python objects. Oversized rows are yielded alone."""
    if batch.num_rows <= 1 or batch.nbytes <= most_bytes:
        yield batch
    else:
        yield from slices(batch.slice(0, batch.num_rows // 2), most_bytes)
        yield from slices(batch.slice(batch.num_rows // 2), most_bytes)


def pages(batches: Iterable[pa.RecordBatch], page_rows: int) -> Iterator[pa.Table]:
    """Rebatch the input into tables of ``page_rows`` rows. The last table may be smaller but is never empty."""
    buffer: list[pa.RecordBatch] = []
    for batch in batches:
        table = pa.Table.from_batches([*buffer, batch])
        while table.num_rows >= page_rows:
            yield table.slice(0, page_rows)
            table = table.slice(page_rows)
        buffer = table.to_batches()
    if any(batch.num_rows for batch in buffer):
        yield pa.Table.from_batches(buffer)


def as_objects(column: pa.Array) -> list:
    """Convert an array like ``to_pylist``, but one child column at a time to avoid an Arrow scalar per value."""
    arrow_type = column.type
    if len(column) and (pa.types.is_list(arrow_type) or pa.types.is_map(arrow_type)):
        offsets = column.offsets.to_numpy()
        items = as_objects(column.values[offsets[0] : offsets[-1]])
        if pa.types.is_map(arrow_type):
            items = [tuple(entry.values()) for entry in items]
        values = [
            items[start:end] for start, end in pairwise((offsets - offsets[0]).tolist())
        ]
    elif pa.types.is_struct(arrow_type) and (names := arrow_type.names):
        values = [
            dict(zip(names, fields))
            for fields in zip(*map(as_objects, column.flatten()))
        ]
    elif pa.types.is_integer(arrow_type):
        values = column.fill_null(0).to_numpy().tolist()
    else:
        return (
            column.to_numpy(zero_copy_only=False).tolist()
            if pa.types.is_string(arrow_type)
            else column.to_pylist()
        )
    for null_index in (
        column.is_null().to_numpy(zero_copy_only=False).nonzero()[0].tolist()
    ):
        values[null_index] = None
    return values


def with_arrow_udf_column(
    rows: DataFrame,
    name: str,
    func: Callable[..., pa.Array],
    return_type: DataType,
    *input_columns: Column | str,
) -> DataFrame:
    """Add the column ``name`` by applying ``func`` to Arrow :func:`slices` of the input columns."""
    ship_package(rows.sparkSession)
    arrow_type = to_arrow_type(return_type)

    def process_batch(*columns: pa.Array) -> pa.Array:
        batch = pa.record_batch(
            {str(index): column for index, column in enumerate(columns)}
        )
        return pa.concat_arrays(
            [
                func(*batch_slice.columns).cast(arrow_type)
                for batch_slice in slices(batch)
            ]
        )

    # Mark the UDF as non-deterministic so the optimizer does not duplicate the call in filters on its result.
    udf = F.arrow_udf(process_batch, return_type).asNondeterministic()
    return rows.withColumn(name, udf(*input_columns))


def with_row_udf_column(
    rows: DataFrame,
    name: str,
    func: Callable,
    return_type: DataType,
    *input_columns: Column | str,
) -> DataFrame:
    """Add the column ``name`` by applying ``func`` to the input columns of each row."""
    arrow_type = to_arrow_type(return_type)

    def process_slice(*columns: pa.Array) -> pa.Array:
        return pa.array(
            list(map(func, *(column.to_pylist() for column in columns))), arrow_type
        )

    return with_arrow_udf_column(rows, name, process_slice, return_type, *input_columns)


def evaluated_once(rows: DataFrame, *columns: str) -> DataFrame:
    """Force the given columns to be evaluated only once per row.

    The optimizer inlines a column that is referenced once, even into a lambda that runs for every array element,
    and duplicates its expression in filters. A generator acts as an optimization barrier that prevents both.
    """
    other_columns = [f"`{name}`" for name in rows.columns if name not in columns]
    return rows.selectExpr(
        *other_columns, f"inline_outer(array(struct({', '.join(columns)})))"
    )


def unique_column_name(rows: DataFrame, name: str) -> str:
    """Return a temporary column name, appending underscores to ``name`` until it collides with no existing column."""
    existing_names = {column.lower() for column in rows.columns}
    while name in existing_names:
        name += "_"
    return name
