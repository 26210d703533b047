"""Line parsers for behaviour CSV lines and web access log lines.

Both parsers are plain column expressions: a line is split once, every field check is a
column, and the first failed check becomes the line's ``reason``. Valid lines have a null
reason, so one projection feeds both the typed table and the quarantine of bad lines.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eventlens.functions.times import MAX_EPOCH_SECONDS, col_of

# Base-10 integer text: optional sign, digits, nothing else.
INTEGER_TEXT = r"^[+-]?[0-9]+\z"

# Access-log time token, d/M/yyyy:H:m:s with one- or two-digit day, month and clock fields.
LOG_TIME_TEXT = r"^[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}:[0-9]{1,2}:[0-9]{1,2}:[0-9]{1,2}\z"
LOG_TIME_PATTERN = "d/M/yyyy:H:m:s"

# Field order of a behaviour line.
BEHAVIOR_FIELDS = ("user_id", "item_id", "category_id", "behavior", "timestamp")


def _first_failure(checks: list[tuple[Column, str]]) -> Column:
    """The reason of the first check that fails (``ok`` is false), or null if all pass."""
    expr = None
    for ok, reason in reversed(checks):
        failed = ~F.coalesce(ok, F.lit(False))
        expr = F.when(failed, F.lit(reason)) if expr is None else F.when(failed, F.lit(reason)).otherwise(expr)
    return expr


def _field(parts: Column, i: int) -> Column:
    """Field ``i`` (0-based) of a split line, null when the line has fewer fields."""
    return F.get(parts, F.lit(i))


def _integer(text: Column, kind: str) -> Column:
    """``text`` as an integer of ``kind`` (``bigint`` or ``int``), null unless it is strict integer text that fits."""
    return F.when(text.rlike(INTEGER_TEXT), text.try_cast(kind))


def behavior_fields(value: str | Column = "value") -> list[Column]:
    """Typed behaviour columns and ``reason`` for a CSV line ``user_id,item_id,category_id,behavior,timestamp``.

    Splitting is on every comma, with no quoting; fields after the fifth are ignored. The
    timestamp is epoch seconds. ``reason`` names the first failed check, or is null.
    """
    parts = F.split(col_of(value), ",", -1)
    user_id = _integer(_field(parts, 0), "bigint")
    item_id = _integer(_field(parts, 1), "bigint")
    category_id = _integer(_field(parts, 2), "int")
    seconds = _integer(_field(parts, 4), "bigint")
    enough = F.size(parts) >= 5
    reason = _first_failure([
        (enough, "fewer than 5 fields"),
        (user_id.isNotNull(), "user_id is not a 64-bit integer"),
        (item_id.isNotNull(), "item_id is not a 64-bit integer"),
        (category_id.isNotNull(), "category_id is not a 32-bit integer"),
        (seconds.isNotNull(), "timestamp is not a 64-bit integer"),
        (seconds.between(-MAX_EPOCH_SECONDS, MAX_EPOCH_SECONDS), "timestamp out of range"),
    ])
    valid = reason.isNull()
    return [
        F.when(valid, user_id).alias("user_id"),
        F.when(valid, item_id).alias("item_id"),
        F.when(valid, category_id).alias("category_id"),
        F.when(valid, _field(parts, 3)).alias("behavior"),
        F.when(valid, F.timestamp_seconds(seconds)).alias("event_time"),
        reason.alias("reason"),
    ]


def log_event_time(token: str | Column, zone: str = "+0000") -> Column:
    """Parse an access-log time ``d/M/yyyy:H:m:s`` taken in ``zone`` (an offset such as ``+0800``).

    The zone is explicit, so the result does not depend on the session time zone. Impossible
    dates (day 32, 29 February of a common year), month names and extra text give null.
    """
    tok = col_of(token)
    parsed = F.try_to_timestamp(F.concat(tok, F.lit(" " + zone)), F.lit(LOG_TIME_PATTERN + " Z"))
    return F.when(tok.rlike(LOG_TIME_TEXT), parsed)


def access_log_fields(value: str | Column = "value", zone: str = "+0000") -> list[Column]:
    """Typed request columns and ``reason`` for a space-separated access log line.

    Tokens (0-based) 0, 2, 3, 5 and 6 are ip, user, time, method and url; token 1, the
    zone token 4 and anything after the URL are ignored, so the time is read in ``zone``.
    """
    tokens = F.split(col_of(value), " ", -1)
    event_time = log_event_time(_field(tokens, 3), zone)
    reason = _first_failure([
        (F.size(tokens) >= 7, "fewer than 7 tokens"),
        (event_time.isNotNull(), "time is not d/M/yyyy:H:m:s"),
    ])
    valid = reason.isNull()
    return [
        F.when(valid, _field(tokens, 0)).alias("ip"),
        F.when(valid, _field(tokens, 2)).alias("user_id"),
        F.when(valid, event_time).alias("event_time"),
        F.when(valid, _field(tokens, 5)).alias("method"),
        F.when(valid, _field(tokens, 6)).alias("url"),
        reason.alias("reason"),
    ]


BEHAVIOR_COLUMNS = ["user_id", "item_id", "category_id", "behavior", "event_time"]
ACCESS_COLUMNS = ["ip", "user_id", "event_time", "method", "url"]


def parse_lines(lines: DataFrame, fields: list[Column], keep: list[str] | None = None) -> DataFrame:
    """Project ``fields`` (typed columns plus ``reason``) over ``lines``, keeping columns ``keep`` too."""
    return lines.select(*(keep or []), *fields)


def valid_rows(parsed: DataFrame, columns: list[str]) -> DataFrame:
    """Rows of a parsed table whose line passed every check."""
    return parsed.where(F.col("reason").isNull()).select(*columns)


def rejected_rows(parsed: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """Rows of a parsed table whose line failed a check, with the reason."""
    return parsed.where(F.col("reason").isNotNull()).select(*(keep or ["value"]), "reason")


def parsed_once(parsed: DataFrame) -> DataFrame:
    """The same rows, with every line parsed a single time.

    Otherwise each filter or column that builds on parsed ones takes over their expressions, and parses the line again
    wherever it names one of them.
    """
    return parsed.select(F.struct(*parsed.columns).alias("_line")).select(F.inline(F.array("_line")))
