"""Column functions against plain-Python statements of the same rules."""

from __future__ import annotations

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from sparkmine.functions.strings import (java_string_hash_bucket, split_keep_empty,
                                         split_quoted, strict_int, TWEET_DELIMITERS)


def quoted_split_by_rule(line: str) -> list[str]:
    """Split at each comma followed by an even number of quotes, trailing commas removed."""
    s = line.rstrip(",")
    if s == "":
        return [""]
    fields, start = [], 0
    for i, ch in enumerate(s):
        if ch == "," and s[i + 1:].count('"') % 2 == 0:
            fields.append(s[start:i])
            start = i + 1
    fields.append(s[start:])
    return fields


def java_hash(s: str, buckets: int) -> int:
    h = 0
    for unit in s.encode("utf-16-be").hex(" ", 2).split():
        h = (31 * h + int(unit, 16)) & 0xFFFFFFFF
    if h >= 1 << 31:
        h -= 1 << 32
    return h % buckets


def _eval(spark, values, expr):
    df = spark.createDataFrame([(i, v) for i, v in enumerate(values)], "i int, s string")
    return [r[0] for r in df.orderBy("i").select(expr(F.col("s"))).collect()]


ODD_LINES = [
    "", ",", ",,,", "a", "a,", "a,,b", ',a', '"', '""', '"a,b"', 'a"b,c', '"x,y",z,"',
    '1,x,u1,x,x,x,"hi, #nyc! #NYC"', '5,x,u4,x,x,x,"open #nyc', 'a,"b""c,d",e',
    '"unterminated, with, commas', 'trailing,"q",,,', "tab\there,é,😀,中文",
]


def test_split_quoted_fixed_cases(spark):
    got = _eval(spark, ODD_LINES, split_quoted)
    assert got == [quoted_split_by_rule(s) for s in ODD_LINES]


@settings(max_examples=25, deadline=None)
@given(st.lists(st.text(alphabet='ab ,"#', max_size=14), min_size=1, max_size=25))
def test_split_quoted_matches_rule(spark, lines):
    assert _eval(spark, lines, split_quoted) == [quoted_split_by_rule(s) for s in lines]


def test_tokens_keep_empty_pieces(spark):
    got = _eval(spark, ["", "a b. ", '#x,"#y"'],
                lambda c: split_keep_empty(c, TWEET_DELIMITERS))
    assert got == [[""], ["a", "b", "", ""], ["#x", "", "#y", ""]]


def test_strict_int(spark):
    values = ["7", "+007", "-0", "-12", " 1", "1 ", "1.5", "1e3", "x", "", "2147483647",
              "2147483648", "-2147483648", "4294967296", "٣"]
    got = _eval(spark, values, strict_int)
    assert got == [7, 7, 0, -12, None, None, None, None, None, None, 2147483647,
                   None, -2147483648, None, None]


@settings(max_examples=20, deadline=None)
@given(st.lists(st.text(max_size=12), min_size=1, max_size=20))
def test_java_hash_bucket_matches_string_hash(spark, words):
    got = _eval(spark, words, lambda c: java_string_hash_bucket(c, 1 << 20))
    assert got == [java_hash(w, 1 << 20) for w in words]


def test_java_hash_bucket_fixed(spark):
    words = ["cell", "gene", "", "a", "é", "😀x", "plohea"]
    for buckets in (1 << 20, 1000):
        got = _eval(spark, words, lambda c: java_string_hash_bucket(c, buckets))
        assert got == [java_hash(w, buckets) for w in words]
    assert _eval(spark, ["cell", "gene"], lambda c: java_string_hash_bucket(c, 1 << 20)) == \
        [952674, 23317]


def test_long_lines_take_the_linear_split(spark):
    from sparkmine.functions.strings import _split_quoted_linear, strip_trailing_commas

    long_lines = ['a,"b,' * 700, ',x' * 1500 + '"', '"' + "y," * 1200 + '",z', "q" * 3000]
    got = _eval(spark, long_lines, split_quoted)
    assert got == [quoted_split_by_rule(s) for s in long_lines]
    short = _eval(spark, ODD_LINES, lambda c: _split_quoted_linear(strip_trailing_commas(c)))
    assert short == [quoted_split_by_rule(s) for s in ODD_LINES]


def test_line_reader_and_sorting(spark, tmp_path):
    from sparkmine.operators.relational import sort_rows
    from sparkmine.sources.tables import scan_lines

    path = tmp_path / "lines.txt"
    path.write_text("b,2\na,1\n\nc,3\n")
    lines = scan_lines(spark, str(path))
    assert [r["value"] for r in lines.collect()] == ["b,2", "a,1", "", "c,3"]
    ordered = sort_rows(lines.where("value != ''"), "value", ascending=False)
    assert [r["value"] for r in ordered.collect()] == ["c,3", "b,2", "a,1"]
