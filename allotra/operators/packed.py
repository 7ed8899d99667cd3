"""Serialize a block as one binary value, so loops store and shuffle it without per-row overhead."""

import sys

import pyarrow as pa
from pyspark import cloudpickle

# Pickle this module by value so that executors do not need the library installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def serialize_table(table: pa.Table) -> pa.Array:
    """Serialize the table as a compressed Arrow IPC stream in a single-element binary array."""
    sink = pa.BufferOutputStream()
    options = pa.ipc.IpcWriteOptions(compression="zstd", use_threads=False)
    with pa.ipc.new_stream(sink, table.schema, options=options) as writer:
        writer.write_table(table)
    return pa.array([sink.getvalue().to_pybytes()], pa.binary())


def deserialize_tables(column: pa.Array | pa.ChunkedArray) -> pa.Table:
    """Deserialize and concatenate the tables in ``column``, which must contain at least one."""
    options = pa.ipc.IpcReadOptions(use_threads=False)
    return pa.concat_tables(
        pa.ipc.open_stream(value.as_py(), options=options).read_all()
        for value in column.drop_null()
    )


def concat_with_schema(schema: pa.Schema, *parts: pa.Table | dict) -> pa.Table:
    """Concatenate ``parts`` and cast to ``schema``, filling missing columns with nulls."""
    tables = [schema.empty_table(), *map(pa.table, parts)]
    combined = pa.concat_tables(tables, promote_options="permissive")
    return combined.select(schema.names).cast(schema).combine_chunks()


def columns_by_name(table: pa.Table) -> dict:
    """Return the table's columns as a dict keyed by name."""
    return dict(zip(table.column_names, table.columns))
