"""Adding columns computed from a text column in Arrow batches."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

TextFunction = Callable[[pa.Array], list[pa.Array]]


def with_text_columns(docs: DataFrame, text_column: str, make: Callable[[], TextFunction], columns: str,
                      keep: list[str] | None = None) -> DataFrame:
    """(row, *columns): each input row as one struct next to what was computed from its text.

    ``make`` is called once per task and returns a function from an array of
    texts to one array per name in ``columns`` (a DDL string). The struct keeps
    the input's columns, or those in ``keep``, apart from the new ones, so
    equal names do not clash.
    """
    kept = keep or docs.columns
    # A text inside the row is not sent twice.
    apart = [] if text_column in kept else [F.col(f"`{text_column}`").cast("string").alias("text")]
    packed = docs.select(F.struct(*(F.col(f"`{c}`") for c in kept)).alias("row"), *apart)
    added = T.StructType.fromDDL(columns)
    schema = T.StructType([packed.schema["row"], *added.fields])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        function = make()
        for batch in batches:
            if batch.num_rows:
                texts = pc.struct_field(batch.column("row"), [kept.index(text_column)]) if text_column in kept else batch.column("text")
                yield pa.RecordBatch.from_arrays([batch.column("row"), *function(texts.cast(pa.string()))],
                                                 ["row", *added.names])

    return packed.mapInArrow(run, schema)
