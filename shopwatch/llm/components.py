"""Group linked IDs into connected components."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shopwatch.llm.frames import unique_column_name
from shopwatch.operators.graphs import smallest_reachable


def find_connected_components(edges: DataFrame) -> DataFrame:
    """Map each ``id`` in the two-column `edges` to the smallest ID in its component, ``least``.

    IDs that are already the smallest in their component are omitted.
    """
    return smallest_reachable(edges).toDF("id", "least")


def with_component(
    df: DataFrame, components: DataFrame, id_column: str, output_column: str
) -> DataFrame:
    """Add `output_column` with the smallest ID in each row's component, defaulting to its own ID."""
    key_column = unique_column_name(df, "linked_id")
    min_id_column = unique_column_name(df, "least_id")
    joined = df.join(
        components.toDF(key_column, min_id_column),
        F.col(id_column) == F.col(key_column),
        "left",
    )
    return joined.withColumn(output_column, F.coalesce(min_id_column, id_column)).drop(
        key_column, min_id_column
    )
