"""Column builders: text fields, money, times, arrays and JSON, all as native Spark expressions.

Every builder returns a ``Column`` that Spark evaluates inside whole-stage code generation; none
calls back into Python per row.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, DecimalType

MONEY_TYPE = DecimalType(28, 6)

# Shape of a metering timestamp: date, space or T, time, optional 1-6 fraction digits,
# optional Z or +HH:mm / -HH:mm offset.
TIMESTAMP_TEXT_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}[ T][0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,6})?(Z|[+-][0-9]{2}:[0-9]{2})?$"

# A customer id: exactly 32 lower-case hexadecimal digits.
HEX_ID_PATTERN = r"^[0-9a-f]{32}$"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def token(c: Column | str, sep: str, i: int) -> Column:
    """The i-th (0-based) ``sep``-separated field of a string, null when there is no such field."""
    return F.get(F.split(_col(c), re.escape(sep), -1), i)


def token_int(c: Column | str, sep: str, i: int) -> Column:
    """``token`` read as an integer; null when missing or not an integer."""
    return token(c, sep, i).try_cast("int")


def is_hex_id(c: Column | str) -> Column:
    """True for exactly 32 lower-case hexadecimal digits (case matters)."""
    return _col(c).rlike(HEX_ID_PATTERN)


def is_timestamp_text(c: Column | str) -> Column:
    """True when the text has the ``yyyy-MM-dd[ T]HH:mm:ss[.f{1,6}][Z|±HH:mm]`` shape."""
    return _col(c).rlike(TIMESTAMP_TEXT_PATTERN)


def wall_clock_time(c: Column | str) -> Column:
    """Parse metering time text as a wall-clock ``timestamp_ntz``.

    The shape must match ``is_timestamp_text`` and the date-time must exist (``25:61:00`` or
    ``2021-02-30`` give null). Any offset is ignored, not applied; fractions are kept. The
    result does not depend on the session time zone.
    """
    text = _col(c)
    local = F.regexp_extract(text, r"^([0-9]{4}-[0-9]{2}-[0-9]{2})[ T]([0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,6})?)", 1)
    clock = F.regexp_extract(text, r"^([0-9]{4}-[0-9]{2}-[0-9]{2})[ T]([0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,6})?)", 2)
    normalized = F.concat(local, F.lit(" "), clock)
    return F.when(is_timestamp_text(text), parse_timestamp(normalized, ["yyyy-MM-dd HH:mm:ss[.SSSSSS]"]))


def parse_money(c: Column | str) -> Column:
    """The text after the first ``$``, commas removed, read as ``decimal(28,6)``.

    Null when there is no ``$`` or the rest is not a number. A sign before ``$`` is lost:
    ``-$5.00`` gives 5.00.
    """
    text = _col(c)
    rest = F.when(F.instr(text, "$") > 0, F.regexp_extract(text, r"^[^$]*\$(.*)$", 1))
    return F.regexp_replace(rest, ",", "").try_cast(MONEY_TYPE)


def parse_timestamp(c: Column | str, formats: Sequence[str]) -> Column:
    """Text to a wall-clock ``timestamp_ntz``: the first of ``formats`` that parses to a real
    date-time; null when none does.

    Parsing straight to ``timestamp_ntz`` keeps the written clock time whatever the session time
    zone (a session-zone timestamp would move times that fall in a daylight-saving gap).
    """
    text = _col(c)
    parsed = [F.when(F.try_to_timestamp(text, F.lit(fmt)).isNotNull(), F.to_timestamp_ntz(text, F.lit(fmt)))
              for fmt in formats]
    return parsed[0] if len(parsed) == 1 else F.coalesce(*parsed)


_MICROS_PER_SECOND = 1_000_000
_EPOCH_WALL_CLOCK = "1970-01-01 00:00:00"


def _micros_into_day(ts: Column) -> Column:
    return (F.hour(ts).cast("long") * 3600 + F.minute(ts).cast("long") * 60) * _MICROS_PER_SECOND + (
        F.date_part(F.lit("SECOND"), ts) * _MICROS_PER_SECOND).cast("long")


def hour_floor(c: Column | str) -> Column:
    """A ``timestamp_ntz`` floored to its hour, independent of the session time zone."""
    ts = _col(c)
    within = (F.minute(ts).cast("long") * 60) * _MICROS_PER_SECOND + (
        F.date_part(F.lit("SECOND"), ts) * _MICROS_PER_SECOND).cast("long")
    return F.timestamp_add("MICROSECOND", -within, ts)


def floor_time(c: Column | str, unit: str) -> Column:
    """Floor a ``timestamp_ntz`` to ``hour``, ``day`` or ``week`` (Monday) on the wall clock."""
    if unit == "hour":
        return hour_floor(c)
    if unit == "day":
        return F.to_date(_col(c)).cast("timestamp_ntz")
    if unit == "week":
        return week_start(c).cast("timestamp_ntz")
    raise ValueError(f"unsupported unit {unit!r}")


def week_start(c: Column | str) -> Column:
    """The Monday on or before the calendar date of a timestamp or date (date arithmetic only)."""
    d = F.to_date(_col(c))
    return F.date_sub(d, F.pmod(F.dayofweek(d) + 5, F.lit(7)))


def wall_clock_to_instant(c: Column | str) -> Column:
    """A ``timestamp_ntz`` read as UTC wall-clock time, as an instant (``timestamp``).

    Event-time operators (watermarks, windows) need instants; reading the wall clock as UTC
    makes hour windows line up with wall-clock hours in any session time zone.
    """
    ts = _col(c)
    micros = F.unix_date(F.to_date(ts)).cast("long") * 86_400 * _MICROS_PER_SECOND + _micros_into_day(ts)
    return F.timestamp_micros(micros)


def instant_to_wall_clock(c: Column | str) -> Column:
    """Inverse of ``wall_clock_to_instant``: the instant's UTC clock time as ``timestamp_ntz``."""
    return F.timestamp_add("MICROSECOND", F.unix_micros(_col(c)), F.lit(_EPOCH_WALL_CLOCK).cast("timestamp_ntz"))


# English three-letter weekday names, Sunday first (the order of ``dayofweek``).
WEEKDAYS = ["Sun", "Mon", "Tue", "Wed", "Thu", "Fri", "Sat"]


def weekday_abbrev(c: Column | str) -> Column:
    """English three-letter weekday (``Mon`` .. ``Sun``) of the calendar date."""
    return F.element_at(F.array(*[F.lit(d) for d in WEEKDAYS]), F.dayofweek(F.to_date(_col(c))))


def clock_text(c: Column | str) -> Column:
    """``HH:mm:ss`` of a ``timestamp_ntz``, built from its fields so no time zone is involved."""
    ts = _col(c)
    return F.when(ts.isNotNull(), F.format_string("%02d:%02d:%02d", F.hour(ts), F.minute(ts), F.second(ts)))


def hour_text(c: Column | str) -> Column:
    """``yyyy-MM-dd HH:00:00`` of a ``timestamp_ntz``, built from its fields."""
    ts = _col(c)
    text = F.format_string("%04d-%02d-%02d %02d:00:00", F.year(ts), F.month(ts), F.dayofmonth(ts), F.hour(ts))
    return F.when(ts.isNotNull(), text)


def explode_delimited(c: Column | str, sep: str) -> Column:
    """Generator: one row per ``sep``-separated piece, untrimmed, empty pieces kept; null gives none."""
    return F.explode(F.split(_col(c), re.escape(sep), -1))


def array_stats(c: Column | str) -> Column:
    """Struct of size, minimum and mean of a numeric array."""
    arr = _col(c)
    total = F.aggregate(arr, F.lit(0).cast("long"), lambda acc, x: acc + x)
    return F.struct(
        F.size(arr).alias("size"),
        F.array_min(arr).alias("min"),
        (total / F.size(arr)).alias("mean"),
    )


def bucketize(c: Column | str, ranges: Iterable[tuple[str, object, object]], otherwise: object = None) -> Column:
    """Label inclusive ``(label, low, high)`` ranges; values outside every range, or null, get ``otherwise``."""
    value = _col(c)
    expr = None
    for label, low, high in ranges:
        cond = value.between(low, high)
        expr = F.when(cond, F.lit(label)) if expr is None else expr.when(cond, F.lit(label))
    if expr is None:
        return F.lit(otherwise)
    return expr.otherwise(F.lit(otherwise))


def tag_first(text: Column | str, words: Sequence[str], open_mark: str = "*1", close_mark: str = "*12") -> Column:
    """Wrap the first case-sensitive occurrence of each word, applied in list order.

    Each word searches the text as already tagged by the words before it, so a match may fall
    inside an earlier marker. Text without a match is unchanged; null stays null.
    """
    def step(acc: Column, word: Column) -> Column:
        pos = F.instr(acc, word)
        marked = F.concat(F.lit(open_mark), word, F.lit(close_mark))
        return F.when(pos > 0, F.overlay(acc, marked, pos, F.length(word))).otherwise(acc)

    return F.aggregate(F.array(*[F.lit(w) for w in words]), _col(text), step)
