"""Column expressions that turn topic message bytes into log lines."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A complete JSON string literal, optionally surrounded by JSON whitespace.
# Runs of plain characters are consumed possessively so long lines do not
# deepen the regex engine's recursion.
JSON_STRING_PATTERN = (
    r'^[ \t\n\r]*"(?:[^"\\\x00-\x1f]++|\\(?:["\\/bfnrt]|u[0-9a-fA-F]{4}))*+"[ \t\n\r]*\z'
)

# One trailing line break, as replayed log files keep it.
TRAILING_LINE_BREAK = r"\r?\n\z"


def utf8_text(value: Column) -> Column:
    """The bytes as text; null when they are null or not valid UTF-8."""
    return F.try_validate_utf8(value.cast("string"))


def unquote_json_string(text: Column) -> Column:
    """The content of a JSON string literal, or the text itself when it is not one."""
    decoded = F.from_json(F.concat(F.lit("["), text, F.lit("]")), "array<string>").getItem(0)
    return F.when(text.rlike(JSON_STRING_PATTERN), decoded).otherwise(text)


def message_line(value: Column, envelope: str = "json") -> Column:
    """The log line a message carries: UTF-8 text, JSON-unquoted, one line break removed.

    ``envelope="raw"`` is for topics whose values are the bare line: the text
    is then taken as it is, apart from the line break.
    """
    text = utf8_text(value)
    if envelope == "json":
        text = unquote_json_string(text)
    elif envelope != "raw":
        raise ValueError(f"envelope must be 'json' or 'raw', not {envelope!r}")
    return F.regexp_replace(text, TRAILING_LINE_BREAK, "")


def json_string_bytes(line: Column) -> Column:
    """The line encoded as a JSON string, as UTF-8 bytes (what the replay producer sends)."""
    quoted = F.to_json(F.array(line))
    return F.encode(F.substring(quoted, 2, F.length(quoted) - 2), "UTF-8")
