"""Scalar cleaning rules as native Column expressions (no Python on the row path)."""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from tradestar.customs import (
    MONTH_NAMES,
    NULL_TOKENS,
    TRANSPORT_RULES,
    UNIT_RECODES,
)

# Java regex class of every Unicode white-space character.
_WS = r"\p{IsWhite_Space}"


def col_(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def unicode_trim(c: str | Column) -> Column:
    """Remove leading and trailing Unicode white space (tabs, no-break spaces, ...)."""
    return F.regexp_replace(col_(c), rf"^{_WS}+|{_WS}+$", "")


def strip_country_prefix(c: str | Column) -> Column:
    """Drop a leading 'XX - ' code prefix (two ASCII capitals), then trim white space."""
    return unicode_trim(F.regexp_replace(col_(c), r"^[A-Z]{2} - ", ""))


def coalesce_brand(item_brand: str | Column, subitem_brand: str | Column) -> Column:
    """Item brand, else sub-item brand, upper-cased; only NULL falls through."""
    return F.upper(F.coalesce(col_(item_brand), col_(subitem_brand)))


def recode_unit(c: str | Column, recodes: Mapping[str, str] = UNIT_RECODES) -> Column:
    """Rename statistical units by exact match; other values and NULL pass."""
    out = col_(c)
    expr = None
    for old, new in recodes.items():
        expr = (F.when(col_(c) == old, F.lit(new)) if expr is None else expr.when(col_(c) == old, F.lit(new)))
    return out if expr is None else expr.otherwise(out)


def impute_transport(
    mode: str | Column,
    office: str | Column,
    origin: str | Column,
    counterpart: str | Column,
    rules: Sequence[tuple[Iterable[str], str | None, str]] = TRANSPORT_RULES,
) -> Column:
    """Keep a present transport mode; else apply the ordered office rules, first match wins.

    A rule may also require either raw country column to equal a given name.
    Comparisons are exact; with no match the mode stays NULL.
    """
    chain = None
    for offices, country, result in rules:
        cond = col_(office).isin(list(offices))
        if country is not None:
            cond = cond & ((col_(origin) == country) | (col_(counterpart) == country))
        chain = F.when(cond, F.lit(result)) if chain is None else chain.when(cond, F.lit(result))
    return F.coalesce(col_(mode), chain) if chain is not None else col_(mode)


def month_name_to_number(c: str | Column, names: Sequence[str] = MONTH_NAMES) -> Column:
    """Month number 1-12 of an exact upper-case Spanish month name, else NULL."""
    pairs = []
    for i, name in enumerate(names, start=1):
        pairs += [F.lit(name), F.lit(i).cast("bigint")]
    return F.try_element_at(F.create_map(*pairs), col_(c))


def month_start_date(year: str | Column, month_number: str | Column) -> Column:
    """First day of the month; NULL when either part is NULL or the year is out of range."""
    y = col_(year)
    m = col_(month_number)
    ok = y.isNotNull() & m.isNotNull() & y.between(1, 9999) & m.between(1, 12)
    return F.when(ok, F.make_date(y.cast("int"), m.cast("int"), F.lit(1)))


def period_labels(d: str | Column, names: Sequence[str] = MONTH_NAMES) -> tuple[Column, Column]:
    """Four-digit year text and upper-case Spanish month name of a date."""
    year = F.lpad(F.year(col_(d)).cast("string"), 4, "0")
    month = F.element_at(F.array(*[F.lit(n) for n in names]), F.month(col_(d)))
    return year, month


def null_if_token(c: str | Column, tokens: Sequence[str] = NULL_TOKENS) -> Column:
    """NULL when the text equals a missing-value token exactly, else the text."""
    return F.when(~col_(c).isin(list(tokens)), col_(c))


def null_tokens_in_array(c: str | Column, tokens: Sequence[str] = NULL_TOKENS) -> Column:
    """Apply :func:`null_if_token` to every element of an array of texts."""
    return F.transform(col_(c), lambda x: null_if_token(x, tokens))


# Optional sign, digits, and optionally one decimal comma or point followed by digits.
DECIMAL_TEXT = r"^[+-]?[0-9]+([.,][0-9]+)?$"
INTEGER_TEXT = r"^[+-]?[0-9]+$"


def parse_decimal_comma(c: str | Column, scale: int = 6, precision: int = 24) -> Column:
    """Number of a text with a decimal comma or point and no thousands separator, else NULL."""
    text = col_(c)
    return F.when(
        text.rlike(DECIMAL_TEXT),
        F.translate(text, ",", ".").try_cast(f"decimal({precision},{scale})"),
    )


def parse_integer(c: str | Column) -> Column:
    """bigint of a text of an optional sign and digits, else NULL (also on overflow)."""
    text = col_(c)
    return F.when(text.rlike(INTEGER_TEXT), text.try_cast("bigint"))


def clean_header(c: str | Column) -> Column:
    """Column name of a header text: strip, lower-case, drop non-word characters, join words by '_'.

    Letters and digits of any script and the underscore are word characters, so
    accented letters survive and a byte-order mark is removed.
    """
    s = F.lower(unicode_trim(col_(c)))
    s = F.regexp_replace(s, rf"[^\p{{L}}\p{{N}}_{_WS}]", "")
    return F.regexp_replace(s, rf"{_WS}+", "_")
