"""Tasks whose work is plain Python over rows, handed over in Arrow batches."""

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import from_arrow_schema

# A batch is handed on once it holds this many bytes or rows.
BATCH_BYTES = 8_000_000
BATCH_ROWS = 5_000


def map_rows(df: DataFrame, rows_of, schema: pa.Schema) -> DataFrame:
    """``df`` through ``rows_of``, with columns of ``schema``.

    ``rows_of`` gets an iterator over the rows of one task, as tuples, and yields pairs of
    a new row and its approximate size in bytes.
    """
    def batch_of(rows):
        return pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*rows), schema)], schema=schema)

    def run(batches):
        held, size = [], 0
        for row, n_bytes in rows_of(row for batch in batches for row in zip(*(c.to_pylist() for c in batch.columns))):
            held.append(row)
            size += n_bytes
            if size >= BATCH_BYTES or len(held) >= BATCH_ROWS:
                yield batch_of(held)
                held, size = [], 0
        if held:
            yield batch_of(held)

    return df.mapInArrow(run, from_arrow_schema(schema))
