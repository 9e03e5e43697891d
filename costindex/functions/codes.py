"""Series id and classification code expressions.

Spending ids are ``CXU`` + item + demographics (4) + characteristics (2) +
process (1); price ids are ``CU`` + seasonal + periodicity + area (4) + item.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Suffix of the all-consumer-units template id, replaced per household group.
TEMPLATE_GROUP_SUFFIX = "B0101M"

# File names of landed replies: <series>_<start>_<end>.json or
# batch_<start>_<end>.json, the window being two four-digit years.
REPLY_NAME = r"^([^_/]+)_([0-9]{4})_([0-9]{4})\.json$"
BATCH_NAME = "batch"


def _c(col: Column | str) -> Column:
    return F.col(col) if isinstance(col, str) else col


def series_for_group(template_id: Column | str, group_suffix: Column | str) -> Column:
    """Spending series of a household group from the all-units template id."""
    return F.replace(_c(template_id), F.lit(TEMPLATE_GROUP_SUFFIX), _c(group_suffix))


def spending_code(series_id: Column | str) -> Column:
    """Six-character match code: characters 4 to 9 of a spending id."""
    return F.substring(_c(series_id), 4, 6)


def price_code_prep(series_id: Column | str) -> Column:
    """Five characters from position 11 of the price id with ``1`` appended."""
    return F.substring(F.concat(_c(series_id), F.lit("1")), 11, 5)


def price_code(series_id: Column | str) -> tuple[Column, Column]:
    """(match code, match type) of a price series.

    An all-digit stem points at a spending code (``ucc``) and gets a ``0``
    appended; any other stem is a price entry code (``eli``).
    """
    prep = price_code_prep(series_id)
    is_ucc = prep.rlike(r"^[0-9]+$")
    code = F.when(is_ucc, F.concat(prep, F.lit("0"))).otherwise(prep)
    kind = F.when(is_ucc, F.lit("ucc")).otherwise(F.lit("eli"))
    return code, kind


def group_label(code: Column | str, text: Column | str) -> Column:
    """Sortable group label ``code-text``; NULL when either part is NULL."""
    return F.concat(_c(code), F.lit("-"), _c(text))


def file_name(path: Column | str) -> Column:
    """Last segment of a landed file path."""
    return F.regexp_extract(_c(path), r"([^/]*)$", 1)


def reply_name_parts(path: Column | str) -> tuple[Column, Column, Column]:
    """(name stem, window start, window end) of a landed file; NULLs otherwise."""
    name = file_name(path)
    ok = name.rlike(REPLY_NAME)
    stem = F.when(ok, F.regexp_extract(name, REPLY_NAME, 1))
    start = F.when(ok, F.regexp_extract(name, REPLY_NAME, 2).cast("int"))
    end = F.when(ok, F.regexp_extract(name, REPLY_NAME, 3).cast("int"))
    return stem, start, end
