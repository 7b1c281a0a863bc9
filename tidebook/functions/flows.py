"""Column expressions for purchase and redemption flows in the ledger."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, expr, lit

# Maps each flow name to its ledger column.
FLOWS = {"purchase": "total_purchase_amt", "redeem": "total_redeem_amt"}


def gross_flow() -> Column:
    """Return a record's turnover (purchase plus redemption), or null if either amount is null."""
    return expr("total_purchase_amt + total_redeem_amt")


def net_flow() -> Column:
    """Return purchase minus redemption, treating nulls as 0."""
    return expr("coalesce(total_purchase_amt, 0) - coalesce(total_redeem_amt, 0)")


def volume() -> Column:
    """Return absolute purchase plus absolute redemption, so reversals add to volume. Nulls count as 0."""
    return expr(
        "abs(coalesce(total_purchase_amt, 0)) + abs(coalesce(total_redeem_amt, 0))"
    )


def total(amount: Column | str) -> Column:
    """Sum ``amount``, returning 0 if there are no non-null values."""
    return coalesce(F.sum(amount), lit(0))


def sum_flows(prefix: str = "") -> list[Column]:
    """Return ``purchase`` and ``redeem`` sums over ledger records, treating null amounts as 0."""
    return [total(column).alias(prefix + flow) for flow, column in FLOWS.items()]


def sum_flows_nullable() -> list[Column]:
    """Return ``purchase`` and ``redeem`` sums, each null if all of its amounts are null."""
    return [F.sum(column).alias(flow) for flow, column in FLOWS.items()]


def sum_columns(*columns: str) -> list[Column]:
    """Return a sum for each subtotal column, aliased to its original name."""
    return [total(column).alias(column) for column in columns]
