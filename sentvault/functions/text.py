"""Column expressions that cut text into lines and sentences and render rows.

Everything here returns a ``pyspark.sql.Column`` built from Spark's own
expressions, so the work runs inside whole-stage codegen on the executors and
no Python runs per row.

Cutting rules
-------------
Lines: a null or empty text has no lines.  Otherwise one final line break is
removed and the rest is cut at every line break, where a line break is CR LF,
a lone CR or a lone LF.  Nothing else (U+2028, U+0085, form feed) breaks a
line, and no character is trimmed, not even a leading U+FEFF.

Sentences: only the full stop U+002E cuts.  An empty line is one empty
sentence.  Otherwise every trailing full stop is dropped; if nothing remains
the line has no sentences, else the rest is cut at every full stop, keeping
empty leading and inner pieces.  Nothing is trimmed.
"""

from __future__ import annotations

import unicodedata

from pyspark.sql import Column
from pyspark.sql import functions as F

# A CR LF pair or a lone CR, both rewritten to LF before cutting at LF.
_CR_BREAK = "\r\n?"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def split_lines(text) -> Column:
    """Array of the physical lines of ``text``; empty array for null or ''."""
    t = _col(text)
    # Only texts holding a CR pay for a regex; the rest are cut by a plain LF split.
    lf = F.when(t.contains("\r"), F.regexp_replace(t, _CR_BREAK, "\n")).otherwise(t)
    body = F.when(lf.endswith("\n"), F.substr(lf, F.lit(1), F.length(lf) - 1)).otherwise(lf)
    return F.when(t.isNull() | (t == ""), F.array().cast("array<string>")).otherwise(F.split(body, "\n", -1))


def split_sentences(line) -> Column:
    """Array of the sentences of one physical line (period-cut, untrimmed)."""
    s = _col(line)
    stripped = F.rtrim(s, F.lit("."))
    return (
        F.when(s == "", F.array(F.lit("")))
        .when(stripped == "", F.array().cast("array<string>"))
        .otherwise(F.split(stripped, "\\.", -1))
    )


def sentence_count(line) -> Column:
    """Number of sentences of one line, without building the array twice."""
    return F.size(split_sentences(line))


def text_sentences(text) -> Column:
    """All sentences of a multi-line text in reading order, as one array."""
    return F.flatten(F.transform(split_lines(text), split_sentences))


def render(filename="filename", linenum="linenum", line="line") -> Column:
    """``filename linenum line`` joined by single spaces; a null field prints as ``null``.

    Nothing is quoted or trimmed, so a sentence with a leading space shows two
    spaces and an empty sentence leaves a trailing space.
    """
    def show(c):
        return F.coalesce(_col(c).cast("string"), F.lit("null"))

    return F.concat(show(filename), F.lit(" "), show(linenum), F.lit(" "), show(line))


def _decimal_digit_table() -> tuple[str, str]:
    """Every decimal digit of the Basic Multilingual Plane and its ASCII digit.

    Built from the Unicode database (general category Nd) rather than listed,
    so that full-width, Arabic-Indic, Devanagari and other digits parse like
    Java's ``Long.parseLong`` does.
    """
    src, dst = [], []
    for cp in range(0x80, 0x10000):
        ch = chr(cp)
        if unicodedata.category(ch) == "Nd":
            src.append(ch)
            dst.append(str(unicodedata.decimal(ch)))
    return "".join(src), "".join(dst)


_DIGITS_FROM, _DIGITS_TO = _decimal_digit_table()


def parse_long(arg) -> Column:
    """Parse a command-line number: optional sign, then BMP decimal digits only.

    Returns null when the text is null, has any other character (spaces,
    exponents, decimal points, hex prefixes) or lies outside the signed 64-bit
    range.  ``+3`` and ``0007`` parse; `` 7``, ``1e3`` and ``3.0`` do not.
    """
    ascii_digits = F.translate(_col(arg), _DIGITS_FROM, _DIGITS_TO)
    well_formed = ascii_digits.rlike("^[+-]?[0-9]+\\z")
    return F.when(well_formed, ascii_digits.try_cast("bigint"))
