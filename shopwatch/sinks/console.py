"""Console sink for monitoring job output."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import TimestampType

from shopwatch.functions.times import format_utc


def print_rows(rows: DataFrame, label: Column | str | None = None) -> None:
    """Print the sorted rows as ``label> name=value ...``. `label` is a literal string or a Column."""
    formatted_fields = []
    for field in rows.schema:
        is_timestamp = isinstance(field.dataType, TimestampType)
        value = (
            format_utc(field.name) if is_timestamp else F.col(field.name).cast("string")
        )
        formatted_fields.append(
            F.concat(F.lit(f"{field.name}="), F.coalesce(value, F.lit("null")))
        )
    print_text(rows.orderBy(rows.columns), F.concat_ws(" ", *formatted_fields), label)


def print_text(
    rows: DataFrame, text_col: Column | str, label: Column | str | None = None
) -> None:
    """Print `text_col` for each row in order, fetching one partition at a time."""
    prefix = F.concat(F.nullif(F.lit(label).cast("string"), F.lit("")), F.lit("> "))
    for (line,) in rows.select(F.concat_ws("", prefix, text_col)).toLocalIterator():
        print(f"{line}\n", end="", flush=True)
