"""Column expressions shared by the jobs; all run inside whole-stage codegen."""

from __future__ import annotations

import sys

from pyspark.sql import Column
from pyspark.sql import functions as F

_MAX = sys.float_info.max


def col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def is_finite(c: Column | str) -> Column:
    """True for an ordinary double; false for NULL, NaN and both infinities."""
    c = col(c)
    return (c >= F.lit(-_MAX)) & (c <= F.lit(_MAX))


def nan_to_null(c: Column | str) -> Column:
    """NaN becomes NULL: Spark orders NaN above every number, so ``NaN >= x`` holds."""
    c = col(c)
    return F.when(~F.isnan(c), c)


def safe_div(a: Column | str, b: Column | str) -> Column:
    """``a / b`` as a double, or 0 when b is 0, either side is NULL, or the quotient
    is not finite. A guarded ratio: missing or undefined figures read as zero."""
    q = F.try_divide(col(a).cast("double"), col(b).cast("double"))
    return F.when(F.abs(q) <= F.lit(_MAX), q).otherwise(F.lit(0.0))


def ieee_div(a: Column | str, b: Column | str) -> Column:
    """``a / b`` with floating-point rules spelled out: non-zero over zero is signed
    infinity, zero over zero is NULL, NULL in gives NULL."""
    a, b = col(a).cast("double"), col(b).cast("double")
    inf = F.lit(float("inf"))
    return (F.when(a.isNull() | b.isNull(), F.lit(None).cast("double"))
            .when(b != 0, a / b)
            .when(a > 0, inf)
            .when(a < 0, -inf)
            .otherwise(F.lit(None).cast("double")))


def relative_change(current: Column | str, previous: Column | str) -> Column:
    """``current / previous - 1``; a zero previous gives signed infinity, or NULL
    when the current value is zero as well."""
    return ieee_div(current, previous) - F.lit(1.0)


def flag(cond: Column) -> Column:
    """1 when the condition holds, 0 when it is false or NULL."""
    return F.when(cond, F.lit(1)).otherwise(F.lit(0))


def zero_if_null(c: Column | str) -> Column:
    return F.coalesce(col(c), F.lit(0))


# Store codes and the store type each maps to; any other value, NULL included,
# is 'TEST'. Matching is exact and case-sensitive.
STORE_TYPES: list[tuple[tuple[str, ...], str]] = [
    (("na", "NA"), "LEAD_GEN"),
    (("Website_Leads",), "ORGANIC"),
    (("Offpeak",), "LEAD_GEN_OFF PEAK"),
    (("PR",), "BID PRICE REJECT"),
    (("Static",), "FIXED LEAD PRICE"),
]
OTHER_STORE_TYPE = "TEST"


def collated(c: Column | str) -> Column:
    """Text as a database without case sensitivity compares it: lower case, no trailing blanks."""
    return F.lower(F.rtrim(col(c)))


def store_type(storeid: Column | str, ignore_case: bool = False) -> Column:
    """Store code to store type, compared exactly or, with ``ignore_case``, as ``collated``."""
    c = collated(storeid) if ignore_case else col(storeid)
    expr = None
    for codes, label in STORE_TYPES:
        cond = c.isin(*{code.lower() for code in codes}) if ignore_case else c.isin(*codes)
        expr = F.when(cond, F.lit(label)) if expr is None else expr.when(cond, F.lit(label))
    return expr.otherwise(F.lit(OTHER_STORE_TYPE))


# Loan status codes and their descriptions; any other code, NULL included, is 'OTHER'.
LOAN_STATUS_DESCRIPTIONS: dict[int, str] = {
    1: "ACTIVE", 2: "PAID IN FULL", 3: "WRITE OFF", 5: "PENDING", 6: "DENIED",
    7: "REVERSED", 8: "WITHDRAWN", 9: "UNKNOWN WHATEVER",
}
OTHER_LOAN_STATUS = "OTHER"


def loan_status_description(status: Column | str) -> Column:
    c = col(status)
    expr = None
    for code, label in LOAN_STATUS_DESCRIPTIONS.items():
        expr = (F.when(c == code, F.lit(label)) if expr is None
                else expr.when(c == code, F.lit(label)))
    return expr.otherwise(F.lit(OTHER_LOAN_STATUS))


def round_half_even_2(x: Column | str) -> Column:
    """Round to two decimals as ``rint(x * 100) / 100``: halves go to the even
    hundredth of the scaled double, as array libraries round."""
    return F.rint(col(x) * F.lit(100.0)) / F.lit(100.0)


def short_decimal(x: Column | str) -> Column:
    """Print a double of at most two decimals in its shortest form, always with a
    point and a digit after it: 5.0, 12.5, 0.12. NULL prints as ``nan``."""
    x = col(x)
    fixed = F.format_string("%.2f", x)
    trimmed = F.regexp_replace(fixed, r"(\.\d*?[1-9])0+$|\.00?$", "$1")
    with_point = F.when(trimmed.contains("."), trimmed).otherwise(F.concat(trimmed, F.lit(".0")))
    return F.when(x.isNull() | F.isnan(x), F.lit("nan")).otherwise(with_point)


TIER_SEPARATOR = " – "  # space, en dash, space


def tier_label(lo: Column | str, hi: Column | str) -> Column:
    """Tier label from a decile's cost bounds, each rounded to two decimals."""
    return F.concat(short_decimal(round_half_even_2(lo)), F.lit(TIER_SEPARATOR),
                    short_decimal(round_half_even_2(hi)))


MONTH_ABBREVIATIONS = ["Jan", "Feb", "Mar", "Apr", "May", "Jun",
                       "Jul", "Aug", "Sep", "Oct", "Nov", "Dec"]


def month_abbreviation(month_num: Column | str) -> Column:
    """English three-letter month name of a month number 1..12."""
    return F.element_at(F.array(*[F.lit(m) for m in MONTH_ABBREVIATIONS]), col(month_num))


def month_start(ts: Column | str) -> Column:
    """First day of the month, as a DATE."""
    return F.trunc(F.to_date(col(ts)), "month")


def week_ending_sunday(ts: Column | str) -> Column:
    """The first Sunday on or after the calendar date."""
    return F.next_day(F.date_sub(F.to_date(col(ts)), 1), "Sun")
