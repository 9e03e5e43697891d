"""Text cleaning and keyword matching."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Characters treated as white space when stripping cell ends: ASCII blanks and
# control separators, next line, no-break space, ogham space, the en/em space
# range, line and paragraph separators, narrow no-break, math and ideographic
# spaces.  Plain ``trim`` only removes U+0020.
WHITESPACE_CLASS = (
    r"[\t\n\x0B\f\r \x{1C}-\x{1F}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}"
    r"\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]"
)
_STRIP_PATTERN = rf"^{WHITESPACE_CLASS}+|{WHITESPACE_CLASS}+$"


def strip_text(col: Column | str) -> Column:
    """Remove Unicode white space from both ends; inner spaces stay."""
    c = F.col(col) if isinstance(col, str) else col
    return F.regexp_replace(c, _STRIP_PATTERN, "")


def strip_string_columns(df: DataFrame) -> DataFrame:
    """Strip every STRING column of a frame, leaving other columns as stored."""
    return df.select(
        *[
            strip_text(f.name).alias(f.name)
            if isinstance(f.dataType, T.StringType)
            else F.col(f.name)
            for f in df.schema.fields
        ]
    )


def contains_any(col: Column | str, terms: Iterable[str]) -> Column:
    """Case-insensitive substring match against any of ``terms``.

    With no terms the predicate is false, like an empty ``OR``.
    """
    c = F.lower(F.col(col) if isinstance(col, str) else col)
    result = F.lit(False)
    for term in terms:
        result = result | c.contains(term.lower())
    return result
