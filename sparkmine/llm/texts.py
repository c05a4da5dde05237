"""Running a function over whole texts, batch by batch, inside Spark tasks."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_type

#: Texts handed to a function at a time, so that a task holds few of them in Python form.
TEXTS_PER_CALL = 256


def annotate(docs: DataFrame, name: str, fields: str,
             function: Callable[[list[bytes]], Iterable[tuple]],
             text: str = "text", keep: list[str] | None = None) -> DataFrame:
    """``docs`` with a struct column ``name`` that ``function`` computes from the texts.

    ``function`` takes the UTF-8 bytes of some texts (a null text is empty) and
    yields one tuple of ``fields`` (a DDL string) for each.  ``keep`` names the columns to carry
    along, all by default; a column already called ``name`` is replaced.  Rows stay
    where they are: nothing is shuffled.
    """
    kept = [c for c in (docs.columns if keep is None else keep) if c != name]
    source = docs.select(*kept) if text in kept else docs.select(*kept, text)
    at = source.columns.index(text)
    struct = T.StructType.fromDDL(fields)
    types = [to_arrow_type(f.dataType) for f in struct]
    schema = T.StructType([*docs.select(*kept).schema, T.StructField(name, struct)])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, TEXTS_PER_CALL):
                part = batch.slice(start, TEXTS_PER_CALL)
                raw = part.column(at).cast(pa.binary()).to_pylist()
                found = list(function([b or b"" for b in raw]))
                made = pa.StructArray.from_arrays(
                    [pa.array(v, t) for v, t in zip(zip(*found), types)], struct.names)
                yield pa.RecordBatch.from_arrays(
                    [*part.columns[:len(kept)], made], [*kept, name])

    return source.mapInArrow(run, schema)
