"""Time parsing and calendar bucketing that do not depend on the session zone.

Typed times arrive as ``yyyy-MM-dd HH:mm:ss`` or ``yyyy/MM/dd HH:mm:ss``,
optionally with fractional seconds, and always mean UTC. Parsing appends an
explicit ``Z`` so the result is the same under any ``spark.sql.session.timeZone``.
Day and hour buckets are computed from epoch microseconds for the same reason.
"""

from __future__ import annotations

import datetime as _dt
import re

from pyspark.sql import Column
from pyspark.sql import functions as F

from trackjoin.functions.text import strip_blanks

# Accepted layouts: dash or slash dates, a space, then a 24-hour time with
# optional fractional seconds. The separators must agree.
DASH_TIME = r"^\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}(\.\d+)?$"
SLASH_TIME = r"^\d{4}/\d{2}/\d{2} \d{2}:\d{2}:\d{2}(\.\d+)?$"
# Date, blank, time, point and six digits; what follows is past the microsecond.
_LONGEST = 26

_MICROS_PER_DAY = 86_400_000_000
_MICROS_PER_HOUR = 3_600_000_000


def parse_timestamp(c: Column | str, fractions: bool = True) -> Column:
    """Parse typed time text to a UTC timestamp; null when it does not parse.

    The text is trimmed first. Impossible dates (30 February) give null.
    With ``fractions=False`` a fractional part makes the text unparsable.
    """
    col = F.col(c) if isinstance(c, str) else c
    s = strip_blanks(col)
    ok = s.rlike(DASH_TIME) | s.rlike(SLASH_TIME)
    if not fractions:
        ok = ok & ~s.contains(".")
    norm = F.substring(F.translate(s, "/", "-"), 1, _LONGEST)
    return F.when(ok, F.concat(norm, F.lit("Z")).try_cast("timestamp"))


_PY_DASH = re.compile(DASH_TIME)
_PY_SLASH = re.compile(SLASH_TIME)


def parse_bound(text: str) -> _dt.datetime:
    """Parse one interval bound given by a caller, before any data is read.

    Raises ``ValueError`` for anything but the two accepted layouts or an
    impossible date, so a typo never turns into an empty result.
    """
    if text is None:
        raise ValueError("interval bound is missing")
    s = str(text).strip()
    if not (_PY_DASH.match(s) or _PY_SLASH.match(s)):
        raise ValueError(
            f"interval bound {text!r} is not yyyy-MM-dd HH:mm:ss or yyyy/MM/dd HH:mm:ss"
        )
    s = s.replace("/", "-")
    main, _, frac = s.partition(".")
    try:
        base = _dt.datetime.strptime(main, "%Y-%m-%d %H:%M:%S")
    except ValueError as err:
        raise ValueError(f"interval bound {text!r} is not a valid date and time") from err
    micros = int((frac + "000000")[:6]) if frac else 0
    return base.replace(microsecond=micros, tzinfo=_dt.timezone.utc)


def ts_literal(value: _dt.datetime) -> Column:
    """A timestamp literal for an aware datetime, exact to the microsecond."""
    epoch = _dt.datetime(1970, 1, 1, tzinfo=_dt.timezone.utc)
    micros = (value - epoch) // _dt.timedelta(microseconds=1)
    return F.timestamp_micros(F.lit(micros))


def day_of(ts: Column | str) -> Column:
    """UTC calendar date of a timestamp."""
    col = F.col(ts) if isinstance(ts, str) else ts
    return F.date_from_unix_date(F.floor(F.unix_micros(col) / _MICROS_PER_DAY).cast("int"))


def hour_of(ts: Column | str) -> Column:
    """Timestamp truncated to the UTC hour."""
    col = F.col(ts) if isinstance(ts, str) else ts
    return F.timestamp_micros(F.floor(F.unix_micros(col) / _MICROS_PER_HOUR) * _MICROS_PER_HOUR)


def seconds_between(earlier: Column, later: Column) -> Column:
    """Seconds from ``earlier`` to ``later`` as a double, fractions kept."""
    return (F.unix_micros(later) - F.unix_micros(earlier)) / 1_000_000.0
