"""Time helpers that do not depend on the session time zone.

Window starts are returned as epoch milliseconds (``bigint``) so that
results compare exactly whatever the reader's time zone is. All arithmetic
is integer arithmetic with a floor (``pmod``), so instants before the epoch
fall in the right window too.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

BATCH_MS = 5_000
SLIDE_MS = 3_000
MINUTE_MS = 60_000


def _c(col: Column | str) -> Column:
    return F.col(col) if isinstance(col, str) else col


def epoch_ms(ts: Column | str) -> Column:
    """Epoch milliseconds of a timestamp, floored."""
    return F.unix_millis(_c(ts))


def floor_to(ms: Column, size_ms: int) -> Column:
    """``floor(ms / size) * size`` in exact integer arithmetic."""
    return ms - F.pmod(ms, F.lit(size_ms))


def window_start_ms(ts: Column | str, size_ms: int = BATCH_MS) -> Column:
    """Start, in epoch ms, of the tumbling window of ``size_ms`` holding ``ts``."""
    return floor_to(epoch_ms(ts), size_ms)


def sliding_window_starts(ts: Column | str, size_ms: int = BATCH_MS,
                          slide_ms: int = SLIDE_MS) -> Column:
    """``array<bigint>`` of the starts of every window ``[s, s + size)`` with
    ``s`` a multiple of ``slide_ms`` that contains ``ts``."""
    ms = epoch_ms(ts)
    last = floor_to(ms, slide_ms)
    n = -(-size_ms // slide_ms)  # windows a point can fall in, at most
    starts = F.array(*[last - F.lit(k * slide_ms) for k in range(n)])
    return F.filter(starts, lambda s: ms < s + F.lit(size_ms))


def utc_hour_start(ts: Column | str) -> Column:
    """``ts`` truncated to its UTC hour, as a timestamp."""
    return F.timestamp_millis(floor_to(epoch_ms(ts), 3_600_000))


def utc_date(ts: Column | str) -> Column:
    """UTC calendar date of ``ts``."""
    return F.date_from_unix_date(F.floor(epoch_ms(ts) / F.lit(86_400_000)).cast("int"))


def epoch_ms_text_to_ts(text: Column | str) -> Column:
    """Epoch-millisecond text to a timestamp; anything that is not a base-10
    integer, or lies outside the range of timestamps, gives null."""
    return F.timestamp_millis(parse_epoch_ms(text))


def parse_epoch_ms(text: Column | str) -> Column:
    """Epoch milliseconds of ``text`` if a timestamp (in microseconds) can hold them, else null."""
    ms = parse_int_text(text, "bigint")
    most = (2 ** 63 - 1) // 1000
    return F.when(ms.between(-most, most), ms)


def parse_int_text(text: Column | str, to_type: str = "bigint") -> Column:
    """Strict base-10 integer parse: optional sign then digits, nothing else.

    Spark's cast trims white space and ANSI casts raise on bad input; this
    keeps only well-formed text and returns null for the rest or on overflow.
    """
    t = _c(text)
    return F.when(t.rlike(r"^[+-]?[0-9]+\z"), t.try_cast(to_type))
