"""Parser for the undirected link list ``edge_id,src,dst,since``.

Lines are split at every comma.  A line is valid when it has at least three
fields and fields 1 and 2 are each an optional sign then ASCII digits within
the 32-bit signed range; every other line (headers, short lines, padded,
decimal or empty node fields) is set aside.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sparkmine.functions.strings import strict_int


def _parts(line: str = "line") -> Column:
    return F.split(F.col(line), ",", -1)


def _endpoints(line: str, src: int, dst: int) -> tuple[Column, Column]:
    parts = _parts(line)
    return strict_int(F.get(parts, src)), strict_int(F.get(parts, dst))


def _valid(line: str, src: int, dst: int) -> Column:
    s, d = _endpoints(line, src, dst)
    need = max(src, dst) + 1
    return (F.size(_parts(line)) >= need) & s.isNotNull() & d.isNotNull()


def scan_edges(lines: DataFrame, line: str = "line", key: str = "line_id",
               src: int = 1, dst: int = 2) -> DataFrame:
    """``key, src INT, dst INT`` for every valid line; self-loops and repeats kept."""
    s, d = _endpoints(line, src, dst)
    return (lines.select(key, s.alias("src"), d.alias("dst"))
                 .where(F.col("src").isNotNull() & F.col("dst").isNotNull()))


def quarantined_edges(lines: DataFrame, line: str = "line", key: str = "line_id",
                      src: int = 1, dst: int = 2) -> DataFrame:
    """The lines :func:`scan_edges` skips, unchanged."""
    return lines.where(~F.coalesce(_valid(line, src, dst), F.lit(False))).select(key, line)
