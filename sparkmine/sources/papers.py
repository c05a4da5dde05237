"""Parser for tagged paper records: comma-separated ``T:value`` fields.

The tag is the first character (case kept) and the value starts at the third,
lower-cased.  The split ignores quotes, so a comma inside an abstract starts a
junk field of its own; fields shorter than two characters are skipped.
Repeated tags keep their order.  Tags in use: ``I`` paper id, ``N`` author
handle, ``A`` abstract, ``Y`` year.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def scan_tagged_records(lines: DataFrame, line: str = "line", key: str = "line_id") -> DataFrame:
    """``key`` and ``record MAP<STRING, ARRAY<STRING>>`` for every line.

    Built per row with higher-order functions, so no shuffle is needed.
    """
    fields = F.filter(F.split(F.col(line), ",", -1), lambda f: F.length(f) >= 2)
    tags = F.array_distinct(F.transform(fields, lambda f: F.substring(f, 1, 1)))
    values = F.transform(
        tags, lambda t: F.transform(F.filter(fields, lambda f: F.substring(f, 1, 1) == t),
                                    lambda f: F.lower(F.substring(f, 3, 1 << 30))))
    return lines.select(key, F.map_from_arrays(tags, values).alias("record"))


def tagged_values(lines: DataFrame, tag: str = "A", line: str = "line", key: str = "line_id",
                  out: str = "values") -> DataFrame:
    """``key`` and the lower-cased values of ``tag`` in order, for the lines that carry it.

    The same values as the tag map's entry, without building the whole map.
    """
    fields = F.filter(F.split(F.col(line), ",", -1), lambda f: F.length(f) >= 2)
    mine = F.filter(fields, lambda f: F.substring(f, 1, 1) == tag)
    return (lines.select(key, F.transform(mine, lambda f: F.lower(F.substring(f, 3, 1 << 30))).alias(out))
                 .where(F.size(out) > 0))


def keep_tagged(records: DataFrame, tag: str = "A") -> DataFrame:
    """Records that carry ``tag``."""
    return records.where(F.map_contains_key("record", F.lit(tag)))


def tag_values(records: DataFrame, tag: str = "A", out: str = "values") -> DataFrame:
    """Add the values of ``tag`` in order, or an empty array."""
    vals = F.coalesce(F.try_element_at("record", F.lit(tag)), F.array().cast("array<string>"))
    return records.withColumn(out, vals)
