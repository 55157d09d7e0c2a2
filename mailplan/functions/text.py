"""Parsing and normalising the raw text columns of the planner's inputs."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Unicode white space characters (the White_Space property), by code point.
WHITE_SPACE = "".join(chr(c) for c in [9, 10, 11, 12, 13, 32, 133, 160, 5760, *range(8192, 8203), 8232, 8233,
                                       8239, 8287, 12288])
# A finite decimal number: optional sign, digits, optional fraction, optional exponent.
NUMBER_PATTERN = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$"
_DATE_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"
_DATETIME_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}$"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_ws(c) -> Column:
    """Remove Unicode white space (tabs, newlines, no-break spaces...) at both ends."""
    return F.btrim(_col(c), F.lit(WHITE_SPACE))


def name_key(c) -> Column:
    """The join key of campaign and ISP names: stripped, lower-cased, null as 'none'."""
    return F.coalesce(F.lower(strip_ws(c)), F.lit("none"))


def parse_number_text(c) -> Column:
    """Text that is a finite decimal number after trimming, as a double; else null.

    ``try_cast`` alone would accept 'nan', 'inf' and '1d', so only text of a
    plain number pattern reaches it, and overflow to infinity is rejected
    afterwards.  Every step uses the one before once, so a value is parsed once."""
    d = F.regexp_extract(strip_ws(c), NUMBER_PATTERN, 0).try_cast("double")
    return F.nullif(F.nullif(d, F.lit(float("inf"))), F.lit(float("-inf")))


def parse_money(c) -> Column:
    """Money and count text such as '$1,234.50' or '12,000' as a double; junk is null."""
    return parse_number_text(F.translate(_col(c), "$,", ""))


def bad_money(c) -> Column:
    """True for a non-null value that :func:`parse_money` cannot read."""
    return _col(c).isNotNull() & parse_money(c).isNull()


def parse_count(c) -> Column:
    """A list size: a plain number truncated toward zero.  Thousands
    separators are not removed, so '12,000' is null."""
    return parse_number_text(c).try_cast("long")


def _parse_date_time(c: Column) -> Column:
    return (F.when(c.rlike(_DATE_PATTERN), F.try_to_timestamp(c, F.lit("yyyy-MM-dd")))
            .when(c.rlike(_DATETIME_PATTERN), F.try_to_timestamp(c, F.lit("yyyy-MM-dd HH:mm:ss"))))


def parse_offer_date(c, as_of: str) -> Column:
    """Offer date: 'yyyy-MM-dd' or 'yyyy-MM-dd HH:mm:ss' naming a real
    date-time; anything else becomes ``as_of`` and so counts as recent."""
    return F.coalesce(_parse_date_time(_col(c)), F.to_timestamp(F.lit(as_of)))


def bad_offer_date(c) -> Column:
    """True when :func:`parse_offer_date` would fall back to ``as_of``."""
    return _parse_date_time(_col(c)).isNull()


def parse_log_date(c) -> Column:
    """A send-log date: exactly 'yyyy-MM-dd' and a real calendar date, else null."""
    c = _col(c)
    return F.when(c.rlike(_DATE_PATTERN), F.try_to_timestamp(c, F.lit("yyyy-MM-dd")).cast("date"))
