"""Scalar column expressions.

All money stays in exact decimals until the last step; rounding is explicit
about how halves go, because SQL engines round half away from zero while the
experiment summary rounds half to even.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from basketry.schema import AMOUNT

SECONDS_PER_DAY = 86_400


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def quantity_or_default(quantity: str | Column = "quantity") -> Column:
    """Declared default of a line's quantity: NULL reads as 1."""
    return F.coalesce(_col(quantity), F.lit(1))


def discount_or_default(discount: str | Column = "discount_amount") -> Column:
    """Declared default of a line's discount: NULL reads as 0.00."""
    return F.coalesce(_col(discount), F.lit(0).cast("decimal(10,2)"))


def line_gross(quantity: str | Column = "quantity", unit_price: str | Column = "unit_price") -> Column:
    """quantity x unit_price with the declared quantity default, exact."""
    return quantity_or_default(quantity) * _col(unit_price)


def line_net(
    quantity: str | Column = "quantity",
    unit_price: str | Column = "unit_price",
    discount: str | Column = "discount_amount",
) -> Column:
    """A line's net amount: quantity x unit_price - discount_amount, with declared defaults.

    This is the revenue measure of every report and model. It may be zero or negative.
    """
    return line_gross(quantity, unit_price) - discount_or_default(discount)


def to_amount(c: str | Column) -> Column:
    """Cast a money expression to the reporting type DECIMAL(38,2)."""
    return _col(c).cast(AMOUNT)


def parse_timestamp(text: str | Column, fmt: str = "yyyy-MM-dd HH:mm:ss") -> Column:
    """Text to a timestamp without zone; text that does not match the format fails the job."""
    return F.to_timestamp_ntz(_col(text), F.lit(fmt))


def month_key(ts: str | Column) -> Column:
    """Calendar month of a date or timestamp as 'yyyy-MM'."""
    return F.date_format(_col(ts), "yyyy-MM")


def months_between_keys(later: str | Column, earlier: str | Column) -> Column:
    """(year x 12 + month) of ``later`` minus the same of ``earlier``, an int."""
    later, earlier = _col(later), _col(earlier)
    return ((F.year(later) * 12 + F.month(later)) - (F.year(earlier) * 12 + F.month(earlier))).cast("int")


def calendar_days(start: str | Column, end: str | Column) -> Column:
    """Date boundaries crossed: calendar date of ``end`` minus that of ``start``."""
    return F.datediff(F.to_date(_col(end)), F.to_date(_col(start)))


def _second_of_day(ts: Column) -> Column:
    return F.hour(ts) * 3600 + F.minute(ts) * 60 + F.second(ts)


def elapsed_seconds(start: str | Column, end: str | Column) -> Column:
    """Exact whole seconds from ``start`` to ``end`` as a bigint, for times without a zone.

    Built from calendar days and seconds of the day, so the session time zone
    (and any daylight-saving change in it) never shifts the result.
    """
    start, end = _col(start), _col(end)
    days = F.datediff(F.to_date(end), F.to_date(start)).cast("bigint")
    return days * F.lit(SECONDS_PER_DAY) + (_second_of_day(end) - _second_of_day(start)).cast("bigint")


def clock_moment(ts: str | Column) -> Column:
    """A time without a zone as a moment in UTC, to whole seconds: streams keep watermarks for moments only."""
    return F.timestamp_seconds(elapsed_seconds(F.lit("1970-01-01").cast("timestamp_ntz"), ts))


def hour_start(ts: str | Column) -> Column:
    """Start of the clock hour of a time without a zone."""
    ts = _col(ts)
    return ts - F.make_dt_interval(mins=F.minute(ts), secs=F.extract(F.lit("SECOND"), ts))


def timestamp_ntz_literal(value) -> Column:
    """A TIMESTAMP_NTZ literal from a datetime, date or text, independent of any time zone."""
    import datetime as dt

    if isinstance(value, dt.datetime):
        text = value.strftime("%Y-%m-%d %H:%M:%S")
    elif isinstance(value, dt.date):
        text = value.strftime("%Y-%m-%d 00:00:00")
    else:
        text = str(value)
    return F.lit(text).cast("timestamp_ntz")


def elapsed_days(start: str | Column, end: str | Column) -> Column:
    """Elapsed time in days with a fraction (seconds / 86,400), a double."""
    return elapsed_seconds(start, end) / F.lit(float(SECONDS_PER_DAY))


def whole_days(start: str | Column, end: str | Column) -> Column:
    """Complete 24-hour periods from ``start`` to ``end``, rounded down, a bigint."""
    return F.floor(elapsed_seconds(start, end) / F.lit(SECONDS_PER_DAY)).cast("bigint")


def round_half_up(c: str | Column, places: int) -> Column:
    """Round halves away from zero, as SQL engines round decimals."""
    return F.round(_col(c), places)


def rounded_ratio(numerator: str | Column, denominator: str | Column, places: int = 2, half_even: bool = False) -> Column:
    """numerator / denominator, rounded once from the exact quotient; NULL when the denominator is 0 or NULL.

    Both are whole numbers or money with 2 places. Halves go away from zero, or to the
    even neighbour with ``half_even``. The quotient and its remainder are integers, so no
    digit is cut off before rounding.
    """
    top, bottom = _col(numerator), _col(denominator)
    sign = F.when((top < 0) != (bottom < 0), -1).otherwise(1)
    top = (F.abs(top) * 100 * 10**places).cast("decimal(38,0)")
    bottom = F.nullif((F.abs(bottom) * 100).cast("decimal(38,0)"), F.lit(0))
    whole = F.call_function("div", top, bottom)
    twice_left = (top - whole * bottom) * 2
    up = (twice_left > bottom) | ((twice_left == bottom) & (F.lit(not half_even) | (whole % 2 == 1)))
    return (sign * (whole + up.cast("int")) / F.lit(10**places)).cast(f"decimal(38,{places})")


def safe_ratio(numerator: str | Column, denominator: str | Column) -> Column:
    """numerator / denominator as a double; NULL when the denominator is 0 or NULL."""
    return F.try_divide(_col(numerator).cast("double"), _col(denominator).cast("double"))
