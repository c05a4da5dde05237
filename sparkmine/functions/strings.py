"""String expressions: quote-aware field splitting, tokenising, strict integers.

Everything here is a plain ``Column`` built from ``pyspark.sql.functions``, so
it stays inside whole-stage code generation and never calls Python per row.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Characters that cut a tweet text into tokens: space . , ? ! : and the double quote.
TWEET_DELIMITERS = '[ .,?!:"]'
# Characters that cut a paper abstract into tokens: space , . ; ( and ).
ABSTRACT_DELIMITERS = "[ ,.;()]"

# One field of a line and the comma after it: runs without comma and quote, and whole quoted spans.
_REST = r'(?:[^,"]++|"[^"]*+")*+'
_FIELD = rf"({_REST}),"
# The same for a line that begins inside a quoted span.
_FIELD_FROM_INSIDE = rf'((?:\A[^"]*+")?+{_REST}),'
_INTEGER = r"^[+-]?[0-9]+\z"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_trailing_commas(line) -> Column:
    line = _col(line)
    return F.when(line.endswith(","), F.rtrim(line, F.lit(","))).otherwise(line)


def quote_count(s) -> Column:
    s = _col(s)
    return F.length(s) - F.length(F.replace(s, F.lit('"'), F.lit("")))


def split_quoted(line) -> Column:
    """Split at every comma followed by an even number of double quotes.

    Trailing commas are removed first, quotes stay inside the fields, doubled
    quotes are kept as they are and empty inner fields are kept.

    A line without quotes is simply cut at its commas.  In others, a comma is
    followed by an even number of quotes exactly when the number of quotes before it
    has the parity of the line's total.  With an even total that means outside a
    left-to-right quoted span, which one regex scan finds.  With an odd total the
    line begins inside such a span.  Each line is scanned once: no costly part of
    the expression is used twice, as Spark may work out every use anew.
    """
    stripped = strip_trailing_commas(line)
    return F.when(F.contains(_col(line), F.lit('"')), _split_quoted_linear(stripped)) \
        .otherwise(F.split(stripped, ",", -1))


def _split_quoted_linear(stripped: Column) -> Column:
    ended = F.concat(stripped, F.lit(","))
    return F.when(quote_count(stripped) % 2 == 1, F.regexp_extract_all(ended, F.lit(_FIELD_FROM_INSIDE), 1)) \
        .otherwise(F.regexp_extract_all(ended, F.lit(_FIELD), 1))


def field_or_default(fields, index: int, min_fields: int = 7, default: str = "") -> Column:
    """Field ``index`` of a split record, or ``default`` for records shorter than ``min_fields``."""
    fields = _col(fields)
    return F.when(F.size(fields) < min_fields, F.lit(default)).otherwise(F.get(fields, index))


def split_keep_empty(s, delimiters: str) -> Column:
    """Cut ``s`` at every character of the class ``delimiters``; n cuts give n + 1 pieces."""
    return F.split(_col(s), delimiters, -1)


def pieces_from(s, mark: str, delimiters: str) -> Column:
    """The pieces of ``s``, cut as in :func:`split_keep_empty`, that start with the character ``mark``."""
    inside = f"[^{delimiters[1:]}"
    return F.regexp_extract_all(_col(s), F.lit(f"{mark}(?<!{inside}{mark}){inside}*+"), 0)


def strict_int(s) -> Column:
    """INT when ``s`` is an optional sign then ASCII digits within 32 bits, else null."""
    s = _col(s)
    return F.when(s.rlike(_INTEGER), s.try_cast("int"))


def java_string_hash_bucket(term, num_buckets: int) -> Column:
    """Bucket of a string under the JVM's ``String.hashCode``, reduced modulo ``num_buckets``.

    The hash folds h = 31 h + u over the UTF-16 code units u of the string, in
    32-bit arithmetic; the bucket is its non-negative remainder.  For a power of
    two this equals folding h = (31 h + u) mod num_buckets directly.  Code
    points above U+FFFF count as their two surrogate units.
    """
    if num_buckets <= 0:
        raise ValueError("num_buckets must be positive")
    mask32 = (1 << 32) - 1
    code_points = F.transform(F.split(_col(term), "", -1), lambda ch: F.ascii(ch).cast("long"))

    def step(h, cp):
        one = (h * 31 + cp).bitwiseAND(mask32)
        high = F.lit(0xD800) + F.shiftright(cp - 0x10000, 10)
        low = F.lit(0xDC00) + (cp - 0x10000).bitwiseAND(0x3FF)
        two = (((h * 31 + high).bitwiseAND(mask32)) * 31 + low).bitwiseAND(mask32)
        return F.when(cp < 0x10000, one).otherwise(two)

    h = F.aggregate(code_points, F.lit(0).cast("long"), step)
    signed = F.when(h >= (1 << 31), h - (1 << 32)).otherwise(h)
    return F.pmod(signed, F.lit(num_buckets)).cast("int")
