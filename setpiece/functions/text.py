"""Keys, dates, clock text and name repairs."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Leading year-month-day with one- or two-digit month and day.
_LEADING_DATE = r"^([0-9]{4})-([0-9]{1,2})-([0-9]{1,2})"
# Period clock text: two-digit hours, minutes and seconds with milliseconds.
CLOCK_PATTERN = r"^[0-9]{2}:[0-5][0-9]:[0-5][0-9]\.[0-9]{3}$"


def sequence_key(match_id: Column, possession: Column) -> Column:
    """Text key of a possession, match and number joined by '_'."""
    return F.concat_ws(
        "_",
        F.coalesce(match_id.cast("string"), F.lit("NA")),
        F.coalesce(possession.cast("string"), F.lit("NA")),
    )


def parse_match_date(text: Column) -> Column:
    """Date from a leading yyyy-M-d; null if absent or not a real date."""
    lead = F.regexp_extract(text, _LEADING_DATE, 0)
    return F.when(lead != "", F.try_to_date(lead, "yyyy-M-d"))


def day_first(text: Column) -> Column:
    """ISO-like date text as dd/MM/yyyy, null when it does not parse."""
    return F.date_format(parse_match_date(text), "dd/MM/yyyy")


def clock_millis(clock: Column) -> Column:
    """Milliseconds of HH:MM:SS.mmm text, exact as a long."""
    return (
        F.substring(clock, 1, 2).try_cast("long") * 3600000
        + F.substring(clock, 4, 2).try_cast("long") * 60000
        + F.substring(clock, 7, 2).try_cast("long") * 1000
        + F.substring(clock, 10, 3).try_cast("long")
    )


def millis_between(start_clock: Column, end_clock: Column) -> Column:
    """end - start in seconds, exact to the millisecond."""
    return (clock_millis(end_clock) - clock_millis(start_clock)) / F.lit(1000.0)


def valid_clock(clock: Column) -> Column:
    return clock.isNotNull() & clock.rlike(CLOCK_PATTERN)


def repair_first(text: Column, bad: str, good: str) -> Column:
    """Replace the first occurrence of bad with good, leaving all else unchanged."""
    at = F.instr(text, bad)
    return F.when(at > 0, F.overlay(text, F.lit(good), at, F.lit(len(bad)))).otherwise(text)


def repair_names(text: Column, repairs: tuple[tuple[str, str], ...]) -> Column:
    for bad, good in repairs:
        text = repair_first(text, bad, good)
    return text
