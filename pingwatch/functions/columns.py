"""Column expressions shared by the quality operators.

Everything here is a native Spark expression, so it stays inside whole-stage
code generation and never leaves the JVM.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def pct(part: Column | str, whole: Column | str) -> Column:
    """``part / whole * 100`` in double, dividing first; 0.0 when the whole is 0 or NULL."""
    part = F.col(part) if isinstance(part, str) else part
    whole = F.col(whole) if isinstance(whole, str) else whole
    return F.coalesce(F.try_divide(part.cast("double"), whole) * F.lit(100.0), F.lit(0.0))


def ratio(part: Column | str, whole: Column | str) -> Column:
    """``part / whole`` as a fraction in double; NULL when the whole is 0 or NULL."""
    part = F.col(part) if isinstance(part, str) else part
    whole = F.col(whole) if isinstance(whole, str) else whole
    return F.try_divide(part.cast("double"), whole)


def epoch_seconds(ts: Column | str) -> Column:
    """Whole seconds since the epoch, the fraction dropped (independent of the session time zone)."""
    ts = F.col(ts) if isinstance(ts, str) else ts
    return F.unix_seconds(ts)


def utc_date(ts: Column | str) -> Column:
    """Calendar date of an instant in UTC, whatever the session time zone is."""
    return F.date_from_unix_date(F.floor(epoch_seconds(ts) / F.lit(86400)).cast("int"))


def utc_hour(ts: Column | str) -> Column:
    """Hour of day (0-23) of an instant in UTC."""
    return F.floor(F.pmod(epoch_seconds(ts), F.lit(86400)) / F.lit(3600)).cast("int")


def hhmmss(seconds: Column | str) -> Column:
    """Seconds as ``HH:MM:SS``: fraction dropped, hours at least two digits and never wrapped.

    NULL stays NULL (a plain ``format_string`` would print the text ``null``).
    """
    seconds = F.col(seconds) if isinstance(seconds, str) else seconds
    s = F.floor(seconds).cast("long")
    text = F.format_string(
        "%02d:%02d:%02d",
        F.floor(s / F.lit(3600)).cast("long"),
        F.floor(F.pmod(s, F.lit(3600)) / F.lit(60)).cast("long"),
        F.pmod(s, F.lit(60)),
    )
    return F.when(s.isNotNull(), text)
