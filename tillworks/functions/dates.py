"""Helpers for timezone-naive timestamps, independent of the session time zone and its daylight-saving gaps."""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from tillworks.functions.columns import ColumnOrName

DAY_COLUMNS = ("invoiceyear", "invoicemonth", "invoiceday")

# ISO 8601 date with an optional time and offset. Spark's cast alone also accepts '1440' and '2024-1-5 8'.
ISO_PATTERN = (
    r"\d{4}-\d\d-\d\d(?:[T ]\d\d:\d\d(?::\d\d(?:\.\d+)?(?:Z|[+-]\d\d(?::?\d\d)?)?)?)?"
)


def extract_date_parts(timestamp: ColumnOrName) -> dict[str, Column]:
    """Return the year, month and day of a date or timestamp, keyed by the names in `DAY_COLUMNS`."""
    return dict(
        zip(
            DAY_COLUMNS,
            (F.year(timestamp), F.month(timestamp), F.day(timestamp)),
            strict=True,
        )
    )


def month_start(timestamp: ColumnOrName) -> Column:
    """Return the first day of the timestamp's month."""
    return F.trunc(F.to_date(timestamp), "month")


def format_receipt_time(timestamp: ColumnOrName) -> Column:
    """Format a timestamp as MM/dd/yyyy H:mm, such as 07/04/2020 8:01."""
    time_of_day = F.concat_ws(
        ":", F.hour(timestamp), F.lpad(F.minute(timestamp).cast("string"), 2, "0")
    )
    return F.concat(F.date_format(F.to_date(timestamp), "MM/dd/yyyy "), time_of_day)


def parse_timestamp(text: Column, formats: Sequence[str] = ()) -> Column:
    """Parse a string as `timestamp_ntz` using the first matching format, or ISO 8601 if `formats` is empty.

    Unrecognized formats and invalid dates return null.
    """
    if not formats:
        return F.when(text.rlike(rf"\A{ISO_PATTERN}\z"), text.try_cast("timestamp_ntz"))
    # Only the timezone-aware parser has a try_ variant, so parse as UTC and add the elapsed time to the epoch.
    utc_text = F.concat(text, F.lit("|Z"))
    instant = F.coalesce(
        *(F.try_to_timestamp(utc_text, F.lit(f"{fmt}'|'X")) for fmt in formats)
    )
    epoch = F.lit("1970-01-01").cast("timestamp_ntz")
    return F.timestamp_add("MICROSECOND", F.unix_micros(instant), epoch)
