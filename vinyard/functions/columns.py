"""Column expressions used by the jobs. Each returns a ``Column`` and stays
inside Spark's generated code: no Python runs per row."""

from __future__ import annotations

import re
from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

_WS = r"^\s+|\s+$"
INTEGER_TEXT = r"^\s*[+-]?[0-9]+\s*$"
DECIMAL_TEXT = r"^\s*[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?\s*$"
# (?s) lets the dot match line breaks; a class such as [\s\S] takes over thirty times as long.
JSON_LIST_TEXT = r"(?s)^\s*\[.*\]\s*$"
# 0001-01-01 00:00:00 and 9999-12-31 23:59:59 UTC.
FIRST_SECOND, LAST_SECOND = -62_135_596_800, 253_402_300_799
ISO_DATE_TEXT = r"^[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}$"

HVF_ITEM = T.StructType([
    T.StructField("type", T.StringType()),
    T.StructField("description", T.StringType()),
])
HVF_TYPE = T.StructType([
    T.StructField("standard", T.ArrayType(T.StringType())),
    T.StructField("optional", T.ArrayType(T.StringType())),
])


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_ws(c) -> Column:
    """Trim spaces, tabs and line breaks at both ends (``trim`` keeps tabs)."""
    return F.regexp_replace(_col(c), _WS, "")


def split_delimited(c, sep: str = "|") -> Column:
    """Items of a delimited string; NULL or empty text gives an empty list."""
    c = _col(c)
    return F.when(c.isNull() | (c == ""), F.array().cast("array<string>")).otherwise(
        F.split(c, re.escape(sep), -1)
    )


def count_delimited(c, sep: str = "|") -> Column:
    """Number of ``sep``-separated items; NULL or empty text counts 0."""
    return F.size(split_delimited(c, sep))


def null_flag(c, present: bool = False) -> Column:
    """``present``: boolean "is not NULL"; otherwise 0/1 "is NULL"."""
    c = _col(c)
    return c.isNotNull() if present else c.isNull().cast("int")


def merge_delimited(a, b, sep: str = "|") -> Column:
    """Sorted distinct items of two delimited lists, exact text.

    A missing or empty side contributes nothing; NULL when neither side does.
    """
    merged = F.sort_array(F.array_union(split_delimited(a, sep), split_delimited(b, sep)))
    return F.when((_col(a) != "") | (_col(b) != ""), merged)


def json_object_list_ok(c) -> Column:
    """True when the text is a JSON list whose items are all objects."""
    return _json_objects(_col(c)).isNotNull()


def _json_objects(c: Column) -> Column:
    """The items of a JSON list of objects, else NULL. The text is parsed once:
    the lambda's argument stands for the parsed list."""
    parsed = F.array(F.when(c.rlike(JSON_LIST_TEXT), F.from_json(c, T.ArrayType(HVF_ITEM))))
    return F.transform(parsed, lambda items: F.when(~F.exists(items, lambda x: x.isNull()), items))[0]


def parse_feature_json(c) -> Column:
    """Descriptions of items typed exactly ``Standard`` and ``Optional``.

    List order and repeats are kept; other types are ignored. NULL, empty or
    malformed JSON gives two empty lists.
    """
    items = F.coalesce(_json_objects(_col(c)), F.array().cast(T.ArrayType(HVF_ITEM)))

    def of_type(items: Column, name: str) -> Column:
        return F.transform(F.filter(items, lambda x: x["type"] == name), lambda x: x["description"])

    return F.transform(F.array(items), lambda x: F.struct(
        of_type(x, "Standard").alias("standard"), of_type(x, "Optional").alias("optional")))[0]


def unnest_features(c) -> tuple[Column, Column]:
    """The standard and optional lists of a parsed feature struct."""
    c = _col(c)
    return c.getField("standard"), c.getField("optional")


def empty_to_null(c) -> Column:
    """NULL for an empty list or the single placeholder ``['None']``."""
    c = _col(c)
    none_marker = F.array(F.lit("None"))
    return F.when((F.size(c) > 0) & ~((F.size(c) == 1) & (c == none_marker)), c)


def union_tags(a, b) -> Column:
    """Distinct union of two tag lists; a missing list counts as empty."""
    empty = F.array().cast("array<string>")
    return F.array_union(F.coalesce(_col(a), empty), F.coalesce(_col(b), empty))


def epoch_seconds(c) -> Column:
    """Epoch-seconds text as a long; NULL unless the text is an integer that
    lies in the years 1 to 9999 (times in micro- or nanoseconds do not)."""
    c = _col(c)
    seconds = F.when(c.rlike(INTEGER_TEXT), F.trim(c).try_cast("long"))
    return F.when(seconds.between(FIRST_SECOND, LAST_SECOND), seconds)


def from_epoch(c) -> Column:
    """Epoch-seconds text as a timestamp (NULL when not an integer)."""
    return F.timestamp_seconds(epoch_seconds(c))


def epoch_year(c) -> Column:
    """UTC calendar year of epoch-seconds text; unreadable text counts as 0."""
    seconds = F.coalesce(epoch_seconds(c), F.lit(0))
    return F.year(F.date_from_unix_date(F.floor(seconds / 86400).cast("int")))


def parse_date(c, quoted: bool = False) -> Column:
    """Parse year-month-day text with hyphens; anything else gives NULL.

    ``quoted`` strips the single quotes that wrap Texas dates.
    """
    c = _col(c)
    if quoted:
        c = F.regexp_replace(c, r"^'|'$", "")
    return F.when(c.rlike(ISO_DATE_TEXT), F.try_to_date(c, "yyyy-M-d"))


def parse_int(c) -> Column:
    """Integer text as int; NULL when not an integer."""
    c = _col(c)
    return F.when(c.rlike(INTEGER_TEXT), F.trim(c).try_cast("int"))


def parse_decimal(c) -> Column:
    """Decimal text as double; NULL when not a decimal number."""
    c = _col(c)
    return F.when(c.rlike(DECIMAL_TEXT), F.trim(c).try_cast("double"))


def recode(c, mapping: Mapping[str, str], default: str | None = None) -> Column:
    """Look ``c`` up in ``mapping``; unmapped values and NULL take ``default``."""
    c = _col(c)
    expr = None
    for key, value in mapping.items():
        expr = (F.when if expr is None else expr.when)(c == F.lit(key), F.lit(value))
    fallback = F.lit(default) if default is not None else F.lit(None).cast("string")
    return fallback if expr is None else expr.otherwise(fallback)


def consolidate(c, mapping: Mapping[str, str]) -> Column:
    """Replace values found in ``mapping``; other values pass through."""
    c = _col(c)
    expr = None
    for key, value in mapping.items():
        expr = (F.when if expr is None else expr.when)(c == F.lit(key), F.lit(value))
    return c if expr is None else expr.otherwise(c)


def canonicalize(c, *alias_tables: Mapping[str, str]) -> Column:
    """Trimmed lower-case value, rewritten through the alias tables."""
    key = F.lower(strip_ws(c))
    merged: dict[str, str] = {}
    for table in alias_tables:
        merged.update(table)
    return consolidate(key, merged)


def age_in_months(purchase_date, model_year, days_per_month: float = 30.44) -> Column:
    """Days from 1 June of the year before the model year, in 30.44-day
    months, rounded half to even."""
    year = _col(model_year)
    start = F.when(year.between(2, 9999), F.make_date(year - 1, F.lit(6), F.lit(1)))
    return F.rint(F.datediff(_col(purchase_date), start) / F.lit(days_per_month)).cast("int")


def composite_key(*cols, sep: str = " / ") -> Column:
    """Join the parts with ``sep``; NULL when any part is NULL."""
    parts: list[Column] = []
    for i, c in enumerate(cols):
        if i:
            parts.append(F.lit(sep))
        parts.append(_col(c))
    return F.concat(*parts)


def calendar_parts(date) -> tuple[Column, Column]:
    """Month number and ``yyyy-MM`` key of a date."""
    d = _col(date)
    return F.month(d), F.date_format(d, "yyyy-MM")


def rate_per_period(amount, periods) -> Column:
    """``rint(10 * amount / periods) / 10``: one decimal, half to even; NULL
    for 0 periods."""
    return F.rint(F.try_divide(F.lit(10.0) * _col(amount).cast("double"), _col(periods))) / 10


def weighted_blend(cols, weights) -> Column:
    """Weighted sum of columns; NULL when any is NULL."""
    total = None
    for c, w in zip(cols, weights):
        term = _col(c).cast("double") * F.lit(float(w))
        total = term if total is None else total + term
    return total


def zip_prefix(c) -> Column:
    """First five characters of a ZIP, without padding."""
    return F.substring(_col(c), 1, 5)


def fill_constant(c, value) -> Column:
    return F.coalesce(_col(c), F.lit(value))


def seeded_hash(seed: int, *cols) -> Column:
    """Deterministic pseudo-random 64-bit value of a row, for a given seed."""
    return F.xxhash64(F.lit(int(seed)), *[_col(c) for c in cols])
