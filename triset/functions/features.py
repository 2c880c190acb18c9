"""Feature, feed and time expressions for observation rows."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from triset import FEATURES

_INF = float("inf")


def _finite(v: Column) -> Column:
    return v.isNotNull() & ~F.isnan(v) & (F.abs(v) != F.lit(_INF))


def usable_x(x: Column | str = "x", d: int = FEATURES) -> Column:
    """True when the feature array has exactly ``d`` non-null, finite values."""
    x = F.col(x) if isinstance(x, str) else x
    return F.coalesce(
        x.isNotNull() & (F.size(x) == F.lit(d)) & F.forall(x, _finite), F.lit(False)
    )


def unusable_reason(x: Column | str = "x", d: int = FEATURES) -> Column:
    """First reason a feature array is unusable: null, width, null_element, not_finite; null if usable."""
    x = F.col(x) if isinstance(x, str) else x
    return (
        F.when(x.isNull(), F.lit("null"))
        .when(F.size(x) != F.lit(d), F.lit("width"))
        .when(F.exists(x, lambda v: v.isNull()), F.lit("null_element"))
        .when(F.exists(x, lambda v: F.isnan(v) | (F.abs(v) == F.lit(_INF))), F.lit("not_finite"))
    )


def feed_name(source: Column | str = "source") -> Column:
    """Canonical feed name: trimmed, lower case, non-breaking hyphen (U+2011) as '-'."""
    source = F.col(source) if isinstance(source, str) else source
    return F.regexp_replace(F.lower(F.trim(source)), "‑", "-")


def utc_day(ts: Column | str) -> Column:
    """Calendar date of an instant in UTC, whatever the session time zone."""
    ts = F.col(ts) if isinstance(ts, str) else ts
    return F.date_from_unix_date(F.floor(F.unix_micros(ts) / F.lit(86_400_000_000)).cast("int"))


def utc_hour(ts: Column | str) -> Column:
    """The instant truncated to its UTC hour, whatever the session time zone."""
    ts = F.col(ts) if isinstance(ts, str) else ts
    hour = F.lit(3_600_000_000)
    return F.timestamp_micros(F.floor(F.unix_micros(ts) / hour) * hour)


def delay_hours(observed_at: Column | str, ingested_at: Column | str) -> Column:
    """Arrival delay in hours, as a double, exact to the microsecond."""
    o = F.col(observed_at) if isinstance(observed_at, str) else observed_at
    i = F.col(ingested_at) if isinstance(ingested_at, str) else ingested_at
    return (F.unix_micros(i) - F.unix_micros(o)) / F.lit(3_600_000_000.0)
