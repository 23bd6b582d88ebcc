"""Order-day validation.

``OrderDate`` is text.  A valid day is written exactly ``yyyy-MM-dd`` (four
digits, hyphen, two digits, hyphen, two digits, nothing else) and names a real
day of the proleptic Gregorian calendar.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import TimestampNTZType

DAY_FORMAT_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}\z"


def well_formed_day(text: Column) -> Column:
    return text.rlike(DAY_FORMAT_PATTERN)


def valid_day(text: Column) -> Column:
    """The date named by ``text``, or null when it is not a valid day."""
    return F.when(well_formed_day(text), F.try_to_date(text, "yyyy-MM-dd"))


def date_kind(text: Column) -> Column:
    """'null', 'bad_format', 'bad_date', or null for a valid day."""
    return (
        F.when(text.isNull(), F.lit("null"))
        .when(~well_formed_day(text), F.lit("bad_format"))
        .when(F.try_to_date(text, "yyyy-MM-dd").isNull(), F.lit("bad_date"))
    )


def utc_micros(df: DataFrame, name: str) -> Column:
    """Microseconds since 1970 of a time column; one without a time zone is taken as UTC, whatever the session's zone."""
    if isinstance(df.schema[name].dataType, TimestampNTZType):
        return F.timestamp_diff("MICROSECOND", F.expr("TIMESTAMP_NTZ'1970-01-01 00:00:00'"), F.col(name))
    return F.unix_micros(name)
