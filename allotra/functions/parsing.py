"""Parsers for manually entered values. Malformed input never raises, regardless of ANSI mode."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Values that mark an asset as having a tracker (case-sensitive).
TRACKED_VALUES = ("1", "true", "True", "Y", "Sim", "SIM")

# Values that mark an office as active. Only the first set is case-sensitive.
ACTIVE_VALUES = ("Sim", "SIM")
ACTIVE_VALUES_CASE_INSENSITIVE = ("1", "t", "true", "y", "yes")

_PERCENT_PATTERN = r"\A[+-]?[0-9]+([.,][0-9]+)?\z"
_TIMESTAMP_PATTERN = r"\A(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}( ([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9])?\z"


def trim_to_null(name: str) -> Column:
    """Trim spaces (U+0020 only) from the named column and convert empty strings to null."""
    return F.expr(f"nullif(trim(`{name}`), '')")


def parse_flag(text: Column) -> Column:
    """Return 1 for a value in ``TRACKED_VALUES`` and 0 for anything else, including null."""
    return F.when(text.isin(*TRACKED_VALUES), 1).otherwise(0)


def parse_active(text: Column) -> Column:
    """Parse an office's active flag. Null means active, as staff leave the field blank for yes."""
    return (
        text.isNull()
        | text.isin(*ACTIVE_VALUES)
        | F.lower(text).isin(*ACTIVE_VALUES_CASE_INSENSITIVE)
    )


def parse_percent(text: Column) -> Column:
    """Parse a plain number with a decimal comma or point, rounded to six places; null if invalid."""
    number = F.when(text.rlike(_PERCENT_PATTERN), F.translate(text, ",", "."))
    return F.coalesce(
        number.try_cast("decimal(38,6)").cast("double"), number.try_cast("double")
    )


def parse_utc_time(text: Column) -> Column:
    """Parse ``yyyy-MM-dd`` or ``yyyy-MM-dd HH:mm:ss`` as a UTC timestamp; null if invalid."""
    utc_suffix = F.when(F.length(text) == len("yyyy-MM-dd"), " 00:00:00Z").otherwise(
        "Z"
    )
    return F.when(
        text.rlike(_TIMESTAMP_PATTERN), F.concat(text, utc_suffix).try_cast("timestamp")
    )


def finite_or_zero(number: Column) -> Column:
    """Replace null, NaN and infinite values with 0."""
    return F.when(F.abs(number) < float("inf"), number).otherwise(0.0)
