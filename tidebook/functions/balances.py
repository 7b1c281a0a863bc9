"""Aggregate expression for selecting an account's latest balance."""

from pyspark.sql import Column
from pyspark.sql.functions import expr


def latest_balance() -> Column:
    """Aggregate to a struct of ``report_date``, ``loaded_at`` and ``balance`` for the latest non-null balance.

    Records are ordered by date, with ties broken by latest load time and then highest balance.
    Because this uses ``max``, the result is unaffected by arrival order or duplicates.
    """
    return expr(
        "max(IF(balance IS NULL, NULL, struct(report_date, loaded_at, balance)))"
    )
