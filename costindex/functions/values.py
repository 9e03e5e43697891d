"""Observation value and footnote expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from costindex.functions.text import WHITESPACE_CLASS, strip_text

# A plain decimal number: optional sign, digits, optional fraction.
PLAIN_NUMBER = r"[+-]?[0-9]+(?:\.[0-9]+)?"
NUMBER_IN_BLANKS = rf"^{WHITESPACE_CLASS}*({PLAIN_NUMBER}){WHITESPACE_CLASS}*$"


def coerce_number(col: Column | str) -> Column:
    """Value text to DOUBLE; anything but a plain decimal number is NULL.

    White space at either end is ignored.  ``try_cast`` alone would accept
    ``"5d"`` or ``"1e3"``, and a plain cast fails under ANSI mode on ``"-"``;
    one anchored pattern both checks and extracts the number.
    """
    c = F.col(col) if isinstance(col, str) else col
    number = F.regexp_extract(c, NUMBER_IN_BLANKS, 1)
    return F.when(number != "", number.cast("double"))


def _note_text(note: Column) -> Column:
    text = note["text"]
    return F.when(text.isNotNull() & (text != ""), strip_text(text))


def join_footnotes(notes: Column | str) -> Column:
    """Join the note texts of one observation with ``"; "``.

    Notes whose text is NULL or empty are dropped, the rest are stripped and
    joined in list order.  A NULL or empty list gives ``""``.  Almost every
    observation has at most one note, which is handled with plain element
    access (compiled with the rest of the stage); longer lists go through
    higher-order functions.
    """
    c = F.col(notes) if isinstance(notes, str) else notes
    kept = F.filter(c, lambda n: n["text"].isNotNull() & (n["text"] != ""))
    texts = F.transform(kept, lambda n: strip_text(n["text"]))
    many = F.coalesce(F.array_join(texts, "; "), F.lit(""))
    n = F.size(c)
    return (
        F.when(c.isNull() | (n == 0), F.lit(""))
        .when(n == 1, F.coalesce(_note_text(F.get(c, 0)), F.lit("")))
        .otherwise(many)
    )
