"""Event time parsing. Results are UTC ``timestamp_ntz`` values regardless of session time zone.

Malformed or invalid timestamps become null. They never fail a job and are never parsed leniently.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_ISO_DATE_AND_TIME = r"\A(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}"
_ISO_SECONDS = _ISO_DATE_AND_TIME + r"Z\z"
_ISO_MILLIS = _ISO_DATE_AND_TIME + r"\.[0-9]{3}Z\z"
_ISO_SECONDS_LENGTH = len("2024-10-14T12:00:07")
_ISO_MILLIS_LENGTH = len("2024-10-14T12:00:07.179")

# Epoch seconds of 0001-01-01 00:00:00 and of 9999-12-31 23:59:59.
_MIN_EPOCH_SECONDS = -62_135_596_800
_MAX_EPOCH_SECONDS = 253_402_300_799

_EPOCH = "TIMESTAMP_NTZ '1970-01-01 00:00:00'"
_MIN_TIMESTAMP = "TIMESTAMP_NTZ '0001-01-01 00:00:00'"


def parse_iso_seconds(text: Column) -> Column:
    """Read text shaped exactly like ``2024-10-14T12:00:07Z``."""
    return _parse_iso(text, _ISO_SECONDS, _ISO_SECONDS_LENGTH)


def parse_iso_millis(text: Column) -> Column:
    """Parse an ISO 8601 timestamp in the exact format ``2024-10-14T12:00:07.179Z``."""
    return _parse_iso(text, _ISO_MILLIS, _ISO_MILLIS_LENGTH)


def parse_iso_millis_to_second(text: Column) -> Column:
    """Parse like :func:`parse_iso_millis`, truncating to whole seconds."""
    return _parse_iso(text, _ISO_MILLIS, _ISO_SECONDS_LENGTH)


def parse_epoch_seconds(seconds: Column) -> Column:
    """Parse Unix epoch seconds within the years 1 to 9999."""
    seconds = seconds.try_cast("bigint")
    return F.when(
        seconds.between(_MIN_EPOCH_SECONDS, _MAX_EPOCH_SECONDS),
        F.expr(_EPOCH) + seconds * F.expr("INTERVAL 1 SECOND"),
    )


def to_utc_ntz(ts: Column) -> Column:
    """Convert a time zone-aware ``timestamp`` to a UTC ``timestamp_ntz``."""
    return F.timestamp_add("MICROSECOND", F.unix_micros(ts), F.expr(_EPOCH))


def truncate_time_sql(ts: str, unit: str) -> str:
    """Build SQL to truncate ``ts`` to ``unit``. ``date_trunc`` would use the session time zone."""
    return f"timestampadd({unit}, timestampdiff({unit}, {_MIN_TIMESTAMP}, {ts}), {_MIN_TIMESTAMP})"


def time_bucket_sql(ts: str, seconds: int) -> str:
    """Build SQL for a time bucket index. Timestamps in one bucket are under ``seconds`` apart."""
    return f"(timestampdiff(SECOND, {_MIN_TIMESTAMP}, {ts}) DIV {seconds})"


def _parse_iso(text: Column, pattern: str, length: int) -> Column:
    return F.when(text.rlike(pattern), text.substr(1, length).try_cast("timestamp_ntz"))
