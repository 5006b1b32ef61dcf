"""Lenient, field-by-field extraction of a few request fields.

Each field is found on its own, so a damaged line still yields whatever
fields it has, for live views that should show whatever a damaged line
still carries; it accepts any method and either offset sign. Whitespace means ASCII
whitespace only, unlike in the full parser, and a field that "ends the line"
may be followed by one final line break.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

HOST_PATTERN = r"^(\S+)"
# The last bracketed CLF timestamp in the line.
DATE_TIME_PATTERN = r"(?s)^.*\[([0-9]{2}/\w{3}/[0-9]{4}:[0-9]{2}:[0-9]{2}:[0-9]{2} [+-][0-9]{4})\]"
# After the opening quote and a method token, the shortest text up to " HTTP".
ENDPOINT_PATTERN = r'"\S+ ([^\n]*?) HTTP'
STATUS_PATTERN = r"\s([0-9]{3})\s"
TRAILING_DIGITS_PATTERN = r"\s([0-9]+)$"


def stream_host(line: Column) -> Column:
    return F.regexp_extract(line, HOST_PATTERN, 1)


def stream_date_time(line: Column) -> Column:
    return F.regexp_extract(line, DATE_TIME_PATTERN, 1)


def stream_endpoint(line: Column) -> Column:
    return F.regexp_extract(line, ENDPOINT_PATTERN, 1)


def stream_status(line: Column) -> Column:
    return F.regexp_extract(line, STATUS_PATTERN, 1).try_cast("int")


def stream_size(line: Column) -> Column:
    return F.regexp_extract(line, TRAILING_DIGITS_PATTERN, 1).try_cast("bigint")


def date_part(date_time: Column) -> Column:
    """dd/Mon/yyyy of a CLF timestamp string; '' for ''."""
    return F.substring_index(date_time, ":", 1)


def hour_part(date_time: Column) -> Column:
    """The hour of a CLF timestamp string; '' for ''."""
    return F.substring_index(F.substring_index(date_time, ":", 2), ":", -1)
