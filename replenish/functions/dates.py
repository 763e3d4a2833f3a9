"""Strict timestamp parsing and calendar fields, as native Column expressions."""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

from replenish.config import ORDER_TS_LAYOUT

# Layout letters understood by `layout_regex`, with the digits each accepts.
_FIELDS = {
    "yyyy": ("year", "[0-9]{4}"),
    "M": ("month", "[0-9]{1,2}"),
    "MM": ("month", "[0-9]{2}"),
    "d": ("day", "[0-9]{1,2}"),
    "dd": ("day", "[0-9]{2}"),
    "H": ("hour", "[0-9]{1,2}"),
    "HH": ("hour", "[0-9]{2}"),
    "mm": ("minute", "[0-9]{2}"),
    "ss": ("second", "[0-9]{2}"),
}


def layout_regex(layout: str) -> tuple[str, list[str]]:
    """Turn a layout such as ``M/d/yyyy H:mm`` into an anchored regex and its field order.

    Letters group into the fields above; every other character must appear literally.
    The regex has one capture group per field and matches the whole text only.
    """
    regex, fields, _ = _compile_layout(layout)
    return regex, fields


def _compile_layout(layout: str) -> tuple[str, list[str], bool]:
    pattern, fields = [], []
    separated, previous_was_field = True, False
    for run in re.finditer(r"([A-Za-z])\1*|[^A-Za-z]+", layout):
        token = run.group(0)
        if token[0].isalpha():
            if token not in _FIELDS:
                raise ValueError(f"unsupported layout field {token!r} in {layout!r}")
            name, digits = _FIELDS[token]
            if name in fields:
                raise ValueError(f"field {name} appears twice in {layout!r}")
            if previous_was_field:
                separated = False
            fields.append(name)
            pattern.append(f"({digits})")
            previous_was_field = True
        else:
            pattern.append(re.escape(token))
            previous_was_field = False
    missing = {"year", "month", "day"} - set(fields)
    if missing:
        raise ValueError(f"layout {layout!r} lacks {sorted(missing)}")
    # \z, not $: a trailing newline must not match.
    return "^" + "".join(pattern) + r"\z", fields, separated


def parse_timestamp_ntz(text: Column | str, layout: str = ORDER_TS_LAYOUT) -> Column:
    """Parse text in ``layout`` into a zone-less timestamp; NULL unless it matches exactly.

    The text must match the layout with nothing before or after it and name a real
    date and time (no February 30, no hour 24). No time zone is involved, so the
    session time zone cannot shift the result. When literal separators stand
    between all fields, the anchored match is followed by one split on
    non-digits instead of one extraction per field.
    """
    col = F.col(text) if isinstance(text, str) else text
    regex, fields, separated = _compile_layout(layout)
    # The guard sits inside the pieces, not around the result, so the pieces form one
    # common subexpression that is evaluated once per row (subexpressions inside a
    # conditional branch are not shared).
    guarded = F.when(col.rlike(regex), col)
    if separated:
        pieces = F.split(guarded, "[^0-9]+")
        offset = 1 if re.match(r"[^A-Za-z]", layout) and not re.match(r"[0-9]", layout) else 0
        parts = {name: F.get(pieces, i + offset).try_cast("int") for i, name in enumerate(fields)}
    else:
        parts = {
            name: F.regexp_extract(guarded, regex, i + 1).try_cast("int") for i, name in enumerate(fields)
        }
    zero = F.lit(0)
    return F.try_make_timestamp_ntz(
        parts["year"],
        parts["month"],
        parts["day"],
        parts.get("hour", zero),
        parts.get("minute", zero),
        parts.get("second", zero),
    )


def epoch_micros_as_utc(ts_ntz: Column | str) -> Column:
    """Microseconds since 1970-01-01 of a zone-less timestamp, reading its wall time as UTC."""
    col = F.col(ts_ntz) if isinstance(ts_ntz, str) else ts_ntz
    return F.unix_micros(
        F.make_timestamp(
            F.year(col), F.month(col), F.dayofmonth(col),
            F.hour(col), F.minute(col), F.second(col), F.lit("UTC"),
        )
    )


def day_of_week(date: Column | str) -> Column:
    """Weekday with Monday = 0 ... Sunday = 6 (not Spark's ``dayofweek``, where Sunday = 1)."""
    return F.weekday(date)


def calendar_columns(date: str = "order_date") -> list[Column]:
    """Year, month, day, weekday (Monday 0), ISO week and weekend flag of a date column."""
    d = F.col(date)
    dow = day_of_week(d)
    return [
        F.year(d).alias("year"),
        F.month(d).alias("month"),
        F.dayofmonth(d).alias("day"),
        dow.alias("day_of_week"),
        F.weekofyear(d).alias("week_of_year"),
        (dow >= 5).cast("int").alias("is_weekend"),
    ]
