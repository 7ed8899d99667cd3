"""UTC conversions that are independent of the session time zone."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def to_utc_timestamp_ntz(timestamp: Column | str) -> Column:
    """Convert a timestamp to a UTC ``TIMESTAMP_NTZ``, truncated to the second."""
    epoch = F.expr("TIMESTAMP_NTZ '1970-01-01 00:00:00'")
    return F.timestamp_add("SECOND", F.unix_seconds(timestamp), epoch)


def to_utc_date(timestamp: Column | str) -> Column:
    """Return the UTC date of a timestamp."""
    return to_utc_timestamp_ntz(timestamp).cast("date")
