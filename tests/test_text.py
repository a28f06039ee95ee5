"""Line and sentence cutting, rendering and number parsing on hand-made rows."""

import pytest
from pyspark.sql import functions as F

from sentvault.functions import parse_long, render, split_lines, split_sentences, text_sentences

SENTENCE_CASES = [
    ("abc", ["abc"]),
    ("a. b", ["a", " b"]),
    ("a.", ["a"]),
    ("a...", ["a"]),
    ("a..b", ["a", "", "b"]),
    (".a", ["", "a"]),
    ("a. ", ["a", " "]),
    ("...", []),
    ("", [""]),
    ("3.14", ["3", "14"]),
    ("a? b! c\u3002d", ["a? b! c\u3002d"]),
    ("a.\u2028", ["a", "\u2028"]),
    ("a.a.a", ["a", "a", "a"]),
    ("   ", ["   "]),
    ("e.g. this", ["e", "g", " this"]),
    ("\ufeffa.b", ["\ufeffa", "b"]),
]

TEXT_CASES = [
    ("abc", ["abc"]),
    ("a.\n\nb.", ["a", "", "b"]),
    ("a\n...\nb", ["a", "b"]),
    ("a\r\nb\rc\n", ["a", "b", "c"]),
    ("\n", [""]),
    ("", []),
    (None, []),
    ("a.\n", ["a"]),
    ("a\n\n", ["a", ""]),
    ("x. .", ["x", " "]),
]

LINE_CASES = [
    ("\n", [""]),
    ("a\r\n\r\nb", ["a", "", "b"]),
    ("a\rb\n", ["a", "b"]),
    ("a b\u0085c\x0cd", ["a b\u0085c\x0cd"]),
    ("\ufeffa\n", ["\ufeffa"]),
    ("a\r\n", ["a"]),
    ("a\n\r", ["a", ""]),
    ("", []),
    (None, []),
]


def _eval(spark, values, expr):
    df = spark.createDataFrame([(i, v) for i, v in enumerate(values)], "i int, v string")
    return [r[0] for r in df.orderBy("i").select(expr(F.col("v"))).collect()]


def test_split_sentences_cases(spark):
    got = _eval(spark, [c for c, _ in SENTENCE_CASES], split_sentences)
    assert got == [e for _, e in SENTENCE_CASES]


def test_text_sentences_cases(spark):
    got = _eval(spark, [c for c, _ in TEXT_CASES], text_sentences)
    assert got == [e for _, e in TEXT_CASES]


def test_split_lines_cases(spark):
    got = _eval(spark, [c for c, _ in LINE_CASES], split_lines)
    assert got == [e for _, e in LINE_CASES]


def test_split_matches_java_split_on_all_short_strings(spark):
    """Every string of up to five characters over {a, '.', ' '} against a direct model of the rule."""
    import itertools

    def model(s):
        if s == "":
            return [""]
        stripped = s.rstrip(".")
        return [] if stripped == "" else stripped.split(".")

    values = ["".join(p) for n in range(6) for p in itertools.product("a. ", repeat=n)]
    got = _eval(spark, values, split_sentences)
    assert got == [model(v) for v in values]


def test_render(spark):
    df = spark.createDataFrame(
        [("a.txt", 1, " second"), ("f", 1, None), ("f", -3, ""), (None, None, "x")],
        "filename string, linenum bigint, line string",
    )
    got = [r[0] for r in df.select(render()).collect()]
    assert got == ["a.txt 1  second", "f 1 null", "f -3 ", "null null x"]


@pytest.mark.parametrize(
    "raw, expected",
    [
        ("3", 3),
        ("+3", 3),
        ("-3", -3),
        ("0007", 7),
        ("３４", 34),  # full-width digits
        ("٣", 3),  # Arabic-Indic digit
        (" 7", None),
        ("7 ", None),
        ("1e3", None),
        ("3.0", None),
        ("0x1F", None),
        ("", None),
        (None, None),
        ("+-3", None),
        ("9223372036854775807", 9223372036854775807),
        ("-9223372036854775808", -9223372036854775808),
        ("9223372036854775808", None),
        ("3\n", None),
        ("\U0001d7ce", None),  # a digit outside the Basic Multilingual Plane
    ],
)
def test_parse_long(spark, raw, expected):
    assert _eval(spark, [raw], parse_long) == [expected]
