"""Parser for numeric measurement lines: ``v0,v1,v2,v3[,label,...]``.

Blank lines (empty or only white space) are skipped.  Every other line must
start with ``dim`` decimal numbers, plain or in exponent form; a line that does
not makes the job fail, because silently dropping a sample would bias every
centroid computed from the rest.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

_NUMBER = r"^\s*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\s*$"


def scan_vectors(lines: DataFrame, dim: int = 4, line: str = "line",
                 key: str = "line_id") -> DataFrame:
    """``id BIGINT, features ARRAY<DOUBLE>`` for every non-blank line; ``id`` is ``key``."""
    text = F.coalesce(F.col(line), F.lit(""))
    fields = [F.get(F.split(F.col(line), ",", -1), i) for i in range(dim)]
    # Part of the row filter, so that a bad line also fails jobs that need no values.
    good = F.lit(True)
    for i, field in reversed(list(enumerate(fields))):
        bad = F.concat(F.lit("line "), F.col(key).cast("string"), F.lit(f" has no number in field {i}"))
        good = F.when(F.coalesce(field.rlike(_NUMBER), F.lit(False)), good).otherwise(F.raise_error(bad).cast("boolean"))
    values = [F.regexp_replace(f, r"^\s+|\s+$", "").try_cast("double") for f in fields]
    return (lines.where(F.when(text.rlike(r"^\s*$"), False).otherwise(good))
                 .select(F.col(key).cast("long").alias("id"), F.array(*values).alias("features")))
