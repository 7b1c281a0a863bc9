"""Helpers for passing text to NumPy kernels in batches that fit the CPU cache."""

from collections.abc import Callable, Iterable, Iterator, Mapping
from typing import Any

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

from tidebook.llm.arrays import slice_by_weight

SLICE_BYTES = 2**19
_ROW_OVERHEAD_BYTES = 64

Fields = Mapping[str, Any]


def _slice_by_bytes(texts: pa.Array, max_bytes: int) -> Iterator[slice]:
    return slice_by_weight(
        pc.binary_length(texts).fill_null(0).to_numpy() + _ROW_OVERHEAD_BYTES, max_bytes
    )


def split_text_batches(
    batches: Iterable[pa.RecordBatch], max_bytes: int = SLICE_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split batches so each holds at most ``max_bytes`` of ``text``. A longer text gets its own batch."""
    for batch in batches:
        for row_slice in _slice_by_bytes(batch["text"], max_bytes):
            yield batch[row_slice]


def make_text_udf(
    kernel: Callable[..., Fields], schema_ddl: str
) -> Callable[..., Column]:
    """Wrap ``kernel`` in an Arrow UDF that returns a struct with the fields in ``schema_ddl``.

    ``kernel`` takes Arrow arrays, text column first, and returns a mapping from field name to array.
    """
    return_type = StructType.fromDDL(schema_ddl)
    arrow_fields = list(to_arrow_type(return_type))

    def apply(*columns: pa.Array) -> pa.Array:
        chunks = []
        for row_slice in _slice_by_bytes(columns[0], SLICE_BYTES):
            result = kernel(*[column[row_slice] for column in columns])
            values = [
                pa.array(result[field.name], field.type) for field in arrow_fields
            ]
            chunks.append(pa.StructArray.from_arrays(values, fields=arrow_fields))
        return pa.chunked_array(chunks, pa.struct(arrow_fields)).combine_chunks()

    # Kernels are deterministic, but marking the UDF nondeterministic stops the optimizer re-evaluating it per filter.
    return arrow_udf(apply, return_type).asNondeterministic()
