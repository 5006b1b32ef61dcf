"""Column expressions that read Common Log Format (CLF) lines.

A valid line is, separated by single spaces::

    host identd user [dd/Mon/yyyy:HH:mm:ss +hhmm] "METHOD endpoint PROTOCOL" status size ...

Tokens are runs of characters that are not Unicode whitespace. The request
may omit the protocol and may carry whitespace before its closing quote.
Anything after the size is ignored, except that a tail made only of digits
is read as the processing time in milliseconds.

The whole line is matched by one Java regular expression, evaluated once per
row: ``regexp_replace`` rewrites the line into its captured groups joined by
single spaces, and ``split`` turns that into an array. No captured group can
contain whitespace, so the split is exact. A line that does not have the
shape rewrites to an array of empty strings.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# English month abbreviations as CLF writes them, January first; matched
# case-sensitively.
MONTHS = ("Jan", "Feb", "Mar", "Apr", "May", "Jun", "Jul", "Aug", "Sep", "Oct", "Nov", "Dec")

# Reject reasons, in the order they are tested.
FORMAT = "format"
TIMESTAMP = "timestamp"
SIZE = "size"

# Offsets beyond this many seconds (18 hours) give no instant.
MAX_OFFSET_SECONDS = 18 * 3600

# (?U): \s, \S and \w follow Unicode rules; (?s): '.' also crosses line breaks.
# All quantifiers over long runs are possessive, so the work grows with the
# line's length, even if its closing quote is missing. The quote can end the
# endpoint, end the protocol, or stand alone after white space; each place has
# its own branch. _QUOTED reads a token up to a quote before white space.
# The outer alternation makes every line match: groups stay empty when the
# first branch fails.
_QUOTED = r'([^\s"]*+(?:"(?!\s)[^\s"]*+)*+)"'
CLF_PATTERN = (
    r"(?sU)^(?:"
    r"(\S++) (\S++) (\S++) "  # 1-3 host, identd, user
    r"\[(?:([0-9]{2})/(\w{3})/([0-9]{4}):([0-9]{2}):([0-9]{2}):([0-9]{2})|[\w:/]++)"  # 4-9 wall clock
    r"\s([+\-][0-9]{4})\] "  # 10 offset
    r'"(\S++) '  # 11 method
    rf'(?:(\S++)\s++(?:{_QUOTED}|(\S++)\s++")|(?!"\s){_QUOTED}) '  # 12-14 endpoint, protocol; 15 endpoint alone
    r"([0-9]{3}) (\S++)"  # 16-17 status, size
    r"(?:\s++([0-9]{1,18})\s*+\z|.*+)"  # 18 digits-only tail
    r"|.*+)"
)
GROUPS = 16
_REPLACEMENT = " ".join([*(f"${i}" for i in range(1, 12)), "$12$15", "$13$14", "$16", "$17", "$18"])

# Positions in the token array.
HOST, IDENTD, USER, DAY, MONTH, YEAR, HOUR, MINUTE, SECOND, OFFSET = range(10)
METHOD, ENDPOINT, PROTOCOL, STATUS, SIZE_TOKEN, DURATION = range(10, 16)

_SIGNED_DIGITS = r"^[+-]?[0-9]+$"


def clf_tokens(line: Column) -> Column:
    """Array of the 16 captured fields of a CLF line; all '' when it has no CLF shape."""
    return F.split(F.regexp_replace(line, CLF_PATTERN, _REPLACEMENT), " ", GROUPS)


def has_clf_shape(tokens: Column) -> Column:
    """True when the line matched (a host is never empty); false for a null line."""
    return F.coalesce(tokens.getItem(HOST) != F.lit(""), F.lit(False))


def _clock_parts(tokens: Column) -> tuple[Column, list[Column]]:
    """Whether the written clock is plausible, and its year..second parts.

    The month must be an English abbreviation in its usual case, and seconds
    must be below 60 (Spark would otherwise roll a leap second forward).
    """
    month = F.array_position(F.array(*[F.lit(m) for m in MONTHS]), tokens.getItem(MONTH)).cast("int")
    year = tokens.getItem(YEAR).try_cast("int")
    second = tokens.getItem(SECOND).try_cast("int")
    parts = [
        year,
        month,
        tokens.getItem(DAY).try_cast("int"),
        tokens.getItem(HOUR).try_cast("int"),
        tokens.getItem(MINUTE).try_cast("int"),
        second,
    ]
    return (month > 0) & (year >= 1) & (second < 60), parts


def wall_clock(tokens: Column) -> Column:
    """The written date and time as TIMESTAMP_NTZ; null unless it is a real date-time."""
    plausible, parts = _clock_parts(tokens)
    return F.when(plausible, F.try_make_timestamp_ntz(*parts))


def offset_seconds(tokens: Column) -> Column:
    """The written UTC offset (+hhmm) in seconds east of UTC."""
    hhmm = tokens.getItem(OFFSET).try_cast("int")
    magnitude = F.abs(hhmm)
    return F.signum(hhmm).cast("int") * (F.floor(magnitude / 100).cast("int") * 3600 + (magnitude % 100) * 60)


def instant(tokens: Column) -> Column:
    """The written wall clock minus its offset, as a TIMESTAMP; null beyond +-18:00.

    Built from the parts and the explicit offset, so the session time zone
    plays no part.
    """
    plausible, parts = _clock_parts(tokens)
    offset = offset_seconds(tokens)
    as_utc = F.unix_seconds(F.try_make_timestamp(*parts, F.lit("UTC")))
    return F.when(plausible & (F.abs(offset) <= MAX_OFFSET_SECONDS), F.timestamp_seconds(as_utc - offset))


def content_size(token: Column) -> Column:
    """'-' is 0; optionally signed decimal digits within 64 bits; anything else null."""
    return F.when(token == F.lit("-"), F.lit(0).cast("bigint")).when(
        token.rlike(_SIGNED_DIGITS), token.try_cast("bigint")
    )


def duration_ms(tokens: Column) -> Column:
    """Processing time from a digits-only tail after the size, else null."""
    return tokens.getItem(DURATION).try_cast("bigint")
