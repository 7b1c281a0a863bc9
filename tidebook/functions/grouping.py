"""Labels for subtotal rows in rollups, cubes and grouping sets."""

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql.functions import expr


def grouping_label(labels: Mapping[str, str]) -> Column:
    """Return ``grouped_by``: the labels of a row's grouping columns, or ``all`` for the grand total.

    This distinguishes a subtotal over a column from the group where that column is null.
    """
    label_exprs = ", ".join(
        f"IF(grouping({column}) = 0, '{label}', NULL)"
        for column, label in labels.items()
    )
    return expr(
        f"coalesce(nullif(concat_ws(',', {label_exprs}), ''), 'all') AS grouped_by"
    )
