"""Column expressions that read one raw access-log line.

A line is space separated: ``IP - - [dd/MM/yyyy:HH:mm:ss +ZZZZ] "METHOD PATH PROTO" STATUS
BYTES "REFERRER" "AGENT" EXTRAS``. Splitting on single spaces keeps empty tokens, so token 0
is the client address, tokens 3 and 4 the bracketed time, token 9 the byte count and token 10
the quoted referrer, which names the course page ``.../TYPE/ID``. Everything here is a
built-in expression, so parsing is a narrow projection that runs in whole-stage code
generation with no Python in the path.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from tablewright.functions import timefmt

# The pattern of the bracketed time, two-digit day and month, four-digit year, numeric offset.
TIME_PATTERN = "dd/MM/yyyy:HH:mm:ss Z"
TIME_SHAPE = r"^[0-9]{2}/[0-9]{2}/[0-9]{4}:[0-9]{2}:[0-9]{2}:[0-9]{2} [+-][0-9]{4}$"
DIGITS = r"^[0-9]+$"
# A line needs tokens 0 to 10: address, time, bytes and referrer.
MIN_TOKENS = 11
# The city recorded on every clean row when no address table is used (Beijing).
DEFAULT_CITY = "北京"

# Reasons a line is set aside, in the order the checks run.
REJECT_REASONS = ("short_line", "bad_time", "bad_bytes", "bad_url")


def tokens(line: Column) -> Column:
    """Split on single spaces, keeping empty tokens."""
    return F.split(line, " ", -1)


def raw_time(toks: Column) -> Column:
    """Tokens 3 and 4 joined by a space, with the square brackets removed."""
    return F.translate(F.concat_ws(" ", F.get(toks, 3), F.get(toks, 4)), "[]", "")


def event_epoch(time_text: Column, time_format: str = TIME_PATTERN) -> Column:
    """Epoch seconds of a time written in ``time_format``, null for anything that is not a real instant."""
    seconds = F.unix_seconds(F.try_to_timestamp(time_text, F.lit(time_format)))
    return F.when(time_text.rlike(TIME_SHAPE), seconds) if time_format == TIME_PATTERN else seconds


def referrer_url(toks: Column) -> Column:
    """Token 10 with every double quote removed."""
    return F.replace(F.get(toks, 10), F.lit('"'), F.lit(""))


def url_parts(url: Column) -> Column:
    """The URL with every ``//`` made ``/``, split on ``/``: scheme, host, type, id, ..."""
    return F.split(F.replace(url, F.lit("//"), F.lit("/")), "/", -1)


def digits_to_long(text: Column) -> Column:
    """A bigint when ``text`` is digits only and fits, else null."""
    return F.when(text.rlike(DIGITS), text.try_cast("long"))
