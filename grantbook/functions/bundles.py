"""Bundle short records from :func:`~grantbook.functions.expressions.pack_columns` to reduce shuffle size.

A shuffle adds framing and padding to every row, a large overhead for short rows even after compression.
A single packed record is itself a valid bundle.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from grantbook.functions.expressions import PACKED_RECORD_SEPARATOR


def bundle_by_key(df: DataFrame, key: str, column: str) -> DataFrame:
    """Concatenate the packed records in ``column`` into one or more bundles per ``key``.

    Rows are grouped only within each Arrow batch, which avoids a shuffle or sort and bounds the bundle size.
    """

    def bundle_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            groups = (
                pa.table(batch)
                .group_by(key, use_threads=False)
                .aggregate([(column, "list")])
            )
            separator = pa.scalar(PACKED_RECORD_SEPARATOR.encode(), batch[column].type)
            bundles = pc.binary_join(groups[f"{column}_list"], separator)
            yield from pa.table({key: groups[key], column: bundles}).to_batches()

    binary_df = df.selectExpr(key, f"binary({column}) AS {column}")
    bundled_df = binary_df.mapInArrow(bundle_batches, binary_df.schema.simpleString())
    return bundled_df.selectExpr(key, f"string({column}) AS {column}")


def split_bundle(column: str) -> str:
    """Build an expression that splits a bundle into an array of packed records.

    Invalid UTF-8 is round-tripped through Latin-1 so that the split preserves its bytes.
    """
    latin1_split_expr = (
        f"split(decode(binary({column}), 'ISO-8859-1'), '{PACKED_RECORD_SEPARATOR}')"
    )
    return f"""if(is_valid_utf8({column}), split({column}, '{PACKED_RECORD_SEPARATOR}'),
                  transform({latin1_split_expr}, text -> string(encode(text, 'ISO-8859-1'))))"""
