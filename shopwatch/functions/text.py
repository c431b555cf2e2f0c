"""Cleaning and strict parsing of raw text fields from feeds."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Padding is every character up to and including the space, U+0020.
PADDING = "".join(map(chr, range(0x21)))

# The web server's time format, dd/MM/yyyy:HH:mm:ss.
LOG_TIME_PATTERN = r"\A\d\d/\d\d/\d{4}:([01]\d|2[0-3]):[0-5]\d:[0-5]\d\z"


def trim_to_null(text: Column | str) -> Column:
    """Trim leading and trailing padding from `text`, returning null if the result is empty."""
    text = F.col(text) if isinstance(text, str) else text
    # Fast path: few values are padded, and checking both ends is much cheaper than trimming.
    is_trimmed = (text >= "!") & (F.substring(text, -1, 1) >= "!")
    return F.when(is_trimmed, text).otherwise(
        F.nullif(F.btrim(text, F.lit(PADDING)), F.lit(""))
    )


def parse_strict_long(text: Column) -> Column:
    """Parse ASCII digits with optional sign and padding as a long, returning null if invalid."""
    # Spark's cast follows the same rules, except that it also treats U+007F as padding.
    return F.when(~text.contains("\x7f"), text.try_cast("long"))


def parse_log_time(text: Column, time_zone: str = "UTC") -> Column:
    """Parse an access log timestamp in `time_zone`, returning null for an invalid date or time."""

    def parse_int(position: int, length: int = 2) -> Column:
        return F.substring(text, position, length).try_cast("int")

    day = parse_int(1)
    month = parse_int(4)
    year = parse_int(7, 4)
    hour = parse_int(12)
    minute = parse_int(15)
    second = parse_int(18)
    parsed = F.try_make_timestamp(
        year, month, day, hour, minute, second, F.lit(time_zone)
    )
    return F.when(text.rlike(LOG_TIME_PATTERN), parsed)
