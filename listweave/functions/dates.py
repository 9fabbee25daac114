"""Parse partial and approximate dates into inclusive date ranges.

Numeric and textual dates are first split into year, month and day, any of which may be unknown. No
date parser is used, so malformed input raises no exceptions and session settings have no effect.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from listweave.rules import DEFAULT_RULES, CircaPadding

# Month abbreviations used in textual dates.
_MONTHS = "jan,feb,mar,apr,may,jun,jul,aug,sep,oct,nov,dec"


def _parts(year: str, month: str, day: str, month_stands: str) -> str:
    """Build a date-parts SQL struct; ``month_stands`` means the month is usable without a valid day."""
    return f"struct({year} AS year, {month} AS month, {day} AS day, {month_stands} AS month_stands)"


def _numeric_date_parts_sql(text: str, numbers: str) -> str:
    """Build SQL to parse a date like ``17/08/1957`` from its first three slash-separated ``numbers``."""

    def number_sql(index: int, num_digits: int) -> str:
        return f"if(length(get({numbers}, {index})) = {num_digits}, int(get({numbers}, {index})), 0)"

    day = f"if({text} = array_join({numbers}, '/'), {number_sql(0, 2)}, 0)"
    return _parts(number_sql(2, 4), number_sql(1, 2), day, month_stands="true")


def _textual_date_parts_sql(text: str) -> str:
    """Build SQL to parse ``05 mar 1971``, ``mar 1971``, or any string ending in a year."""

    def extract_sql(pattern: str) -> str:
        return f"regexp_extract({text}, r'{pattern}', 1)"

    year, day = (
        f"int('0' || {extract_sql(pattern)})"
        for pattern in (r"(\d{4})\z", r"\A(\d\d) ")
    )
    month_name = extract_sql(r"\A(?:\d\d )?([a-z]{3}) \d{4}\z")
    month = f"find_in_set({month_name}, '{_MONTHS}')"
    return _parts(year, month, day, month_stands=f"length({text}) = length('mar 1971')")


def _period_starts_sql(parts: str) -> str:
    """Build SQL replacing the year and month in ``parts`` with start dates, or null if invalid."""
    year = f"nullif({parts}.year, 0)"
    month = f"if({parts}.month BETWEEN 1 AND 12, {parts}.month, NULL)"
    start_dates = (f"make_date({year}, 1, 1)", f"make_date({year}, {month}, 1)")
    return _parts(*start_dates, f"{parts}.day", f"{parts}.month_stands")


def _date_bound_sql(parts: str, padding: CircaPadding, is_last: bool) -> str:
    """Build SQL for the lower or upper bound at the finest valid precision, padded if ``circa``."""
    year, month, day = (f"{parts}.{unit}" for unit in ("year", "month", "day"))
    month_bound = f"last_day({month})" if is_last else month
    year_bound = f"make_date(year({year}), 12, 31)" if is_last else year
    pad_sign = f"if(circa, {1 if is_last else -1}, 0)"
    return f"""CASE
        WHEN {day} BETWEEN 1 AND day(last_day({month}))
            THEN date_add({month}, {day} - 1 + {pad_sign} * {padding.days_around_day})
        WHEN {month} IS NOT NULL AND {parts}.month_stands
            THEN add_months({month_bound}, {pad_sign} * {padding.months_around_month})
        ELSE add_months({year_bound}, {pad_sign} * {padding.months_around_year}) END"""


def with_date_range(
    rows: DataFrame,
    is_worded: Column | bool = False,
    padding: CircaPadding = DEFAULT_RULES.circa,
) -> DataFrame:
    """Add ``circa``, ``min_dob`` and ``max_dob`` columns parsed from the cleaned ``dob`` string.

    Numeric dates look like ``17/08/1957`` or ``00/00/1957``. An unknown or invalid day widens the
    range to the whole month, and an unknown or invalid month widens it to the whole year.

    Textual dates look like ``05 mar 1971``, ``mar 1971`` or any string ending in a year, optionally
    prefixed with ``circa`` or written as ``... to ...``. Such a range runs from the start of the
    first date to the end of the second (or of the first, if the second cannot be parsed). The
    order of the bounds is not validated.

    Strings without a year get null bounds.

    Args:
        is_worded: Whether a row's date is textual rather than numeric.
    """
    start_sql = "if(contains(dob, ' to '), substring_index(dob, ' to ', 1), replace(dob, 'circa '))"
    split_df = rows.withColumn("_worded", F.lit(is_worded)).selectExpr(
        "*",
        "_worded AND startswith(dob, 'circa') AS circa",
        r"split(regexp_extract(dob, r'(?<!\d)\d+/\d+/\d+', 0), '/') AS _numbers",
        f"{start_sql} AS _from",
        "if(_worded AND contains(dob, ' to '), split_part(dob, ' to ', 2), NULL) AS _until",
    )
    base_cols = [*rows.columns, "circa"]
    parts_df = split_df.selectExpr(
        *base_cols,
        f"if(_worded, {_textual_date_parts_sql('_from')}, {_numeric_date_parts_sql('dob', '_numbers')}) AS _from",
        f"{_textual_date_parts_sql('_until')} AS _until",
    )
    bound_cols = ("_until", "_from")
    periods_df = parts_df.selectExpr(
        *base_cols, *(f"{_period_starts_sql(col)} AS {col}" for col in bound_cols)
    )
    return periods_df.selectExpr(
        *base_cols,
        f"{_date_bound_sql('_from', padding, is_last=False)} AS min_dob",
        f"coalesce({', '.join(_date_bound_sql(col, padding, is_last=True) for col in bound_cols)}) AS max_dob",
    )


def years_covered(prefix: str = "") -> Column:
    """Return the calendar years a range overlaps, or null if it is reversed or has a null bound."""
    min_col = f"{prefix}min_dob"
    max_col = f"{prefix}max_dob"
    return F.expr(
        f"if({min_col} <= {max_col}, sequence(year({min_col}), year({max_col})), NULL)"
    )


def share_a_day(left: str, right: str) -> Column:
    """Check whether the date ranges with column prefixes ``left`` and ``right`` overlap."""
    return F.expr(
        f"{left}min_dob <= {left}max_dob AND {right}min_dob <= {right}max_dob"
        f" AND {left}min_dob <= {right}max_dob AND {right}min_dob <= {left}max_dob"
    )


def ends_within(inner: str, outer: str) -> Column:
    """Like ``share_a_day``, but false if ``inner`` extends beyond ``outer`` at both ends."""
    encloses_sql = (
        f"{inner}min_dob < {outer}min_dob AND {outer}max_dob < {inner}max_dob"
    )
    return share_a_day(inner, outer) & F.expr(f"NOT ({encloses_sql})")
