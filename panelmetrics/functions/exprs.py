"""Column expressions shared by every layer.

All of them are built-in Spark expressions, so they stay inside whole-stage
code generation; none is a Python UDF.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from panelmetrics import schema as S


def _exact_quotient(num: Column, den: Column) -> Column:
    """``num div den`` for non-negative longs and a positive divisor: Spark's
    integral division, exact in 64-bit integers."""
    return F.call_function("div", num, den)


def ratio(num: Column, den: Column, precision: int = 10, scale: int = 2) -> Column:
    """``num / den`` rounded half away from zero to ``scale`` places, exactly.

    ``num`` and ``den`` are integral; ``den`` must be positive (guard the
    call with a ``when``).  Doubles would round 100 * 23 / 160 to 14.37, and
    Spark's decimal division rounds to six places before ``round`` rounds
    again, so the quotient is taken in integers instead.
    """
    n = num.cast("long")
    d = den.cast("long")
    unit = 10**scale
    q = _exact_quotient(F.abs(n) * (2 * unit) + d, d * 2)
    signed = F.when(n < 0, -q).otherwise(q)
    # A long count of 10^-scale units, read as a decimal with that scale.
    return (signed.cast(f"decimal({precision + scale},0)") / F.lit(unit)).cast(
        f"decimal({precision},{scale})")


def hundredths(rate: Column) -> Column:
    """A two-place decimal as an exact long count of hundredths."""
    return (rate * 100).cast("long")


def mean_of_rates(rate: Column, precision: int = 5) -> Column:
    """Aggregate: exact mean of a two-place decimal column, rounded to two places.

    Summing hundredths as longs and dividing once avoids the six-place
    intermediate rounding of ``avg`` on decimals.  Null when no rows.
    """
    total = F.sum(hundredths(rate))
    cnt = F.count(rate)
    return F.when(cnt > 0, ratio(total, cnt * 100, precision=precision))


def month_start(date_col: Column) -> Column:
    """First day of the date's calendar month."""
    return F.trunc(date_col, "month")


def fatality_rate_unchecked(deaths: Column, cases: Column, precision: int = 14) -> Column:
    """100 × deaths / cases when cases > 0, else 0; null deaths count as 0.

    Reads the raw values.  The result may exceed 100 (or be negative for a
    negative death total); staging rules check the range before the value is
    narrowed to ``decimal(5,2)``.
    """
    d = F.coalesce(deaths.cast("long"), F.lit(0))
    return F.when(cases > 0, ratio(d * 100, cases, precision=precision)).otherwise(
        F.lit(0).cast(f"decimal({precision},2)")
    )


def anomaly_flag(deaths: Column, cases: Column) -> Column:
    """True if cases < deaths, or cases > 0 and deaths / cases > 0.5, or a total < 0.

    Comparisons with a null are false, so the flag is never null.  The half
    test is done in longs as ``2 × deaths > cases`` (exactly 50% is not
    flagged).
    """
    d = deaths.cast("long")
    c = cases.cast("long")
    cond = (
        (c < d)
        | ((c > 0) & (d * 2 > c))
        | (c < 0)
        | (d < 0)
    )
    return F.coalesce(cond, F.lit(False))


def growth_band(rate: Column) -> Column:
    """Colour band of a growth rate: above 10 red, above 0 orange, else green."""
    return F.when(rate > 10, "red").when(rate > 0, "orange").otherwise("green")


def trend_arrow(direction: Column) -> Column:
    """Arrow for a trend direction; directions other than the three give null."""
    pairs = []
    for key, arrow in S.TREND_ARROWS.items():
        pairs += [F.lit(key), F.lit(arrow)]
    return F.try_element_at(F.create_map(*pairs), direction)


def missing_to_null(cell: Column) -> Column:
    """Null for a null cell, an empty cell or one of the missing-value tokens.

    Tokens match exactly: case-sensitive and untrimmed.
    """
    return F.when(~cell.isin(*S.MISSING_TOKENS) & (cell != ""), cell)


def parse_iso_date(cell: Column) -> Column:
    """The date of a ``YYYY-MM-DD`` cell that names a real calendar day, else null."""
    text = missing_to_null(cell)
    # Shape check without a regex: every digit becomes 'd'.
    shape = F.translate(text, "0123456789", "dddddddddd")
    return F.when(shape == "dddd-dd-dd", F.try_to_date(text, "yyyy-MM-dd"))


def parse_count(cell: Column) -> Column:
    """The int of a cell made of an optional minus, digits and an optional ``.0…``.

    Anything else, and values outside 32 bits, give null.  The shape is
    checked with plain string functions (cheaper than a regex per cell): the
    part before the point must be digits with an optional leading minus, and
    the part after the only point, if any, one or more zeros.
    """
    text = missing_to_null(cell)
    dot = F.instr(text, ".")
    whole = F.when(dot > 0, F.substring_index(text, ".", 1)).otherwise(text)
    tail = F.substring_index(text, ".", -1)
    rest = F.translate(whole, "0123456789", "")
    digits_ok = (F.length(whole) > F.length(rest)) & (
        (rest == "") | ((rest == "-") & whole.startswith("-"))
    )
    zeros_ok = (
        (F.length(tail) > 0)
        & (F.translate(tail, "0", "") == "")
        & (dot + F.length(tail) == F.length(text))
    )
    return F.when(digits_ok & ((dot == 0) | zeros_ok), whole.try_cast("int"))
