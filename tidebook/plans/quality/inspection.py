"""Initial checks on a load: record preview, column profiling and join loss audit."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql.functions import (
    array,
    asc_nulls_last,
    count,
    expr,
    inline,
    lit,
    row_number,
    struct,
)

from tidebook.functions.dates import month_start
from tidebook.functions.flows import FLOWS, sum_flows
from tidebook.operators.joins import calendar_join, lookup_join
from tidebook.sources.readers import read_ledger
from tidebook.sources.records import StarSchema, dated, quotes, with_parsed_date
from tidebook.sources.schemas import (
    MONEY_COLUMNS,
    PROFILE_COLUMNS,
    TENOR_COLUMNS,
    YIELD_COLUMN,
)
from tidebook.validation import require_positive

_PREVIEW_COLUMNS = ("report_date", "user_id", "balance", *FLOWS.values())
_STATISTICS = {
    "n_rows": "count(*)",
    "n_null": "count_if({} IS NULL)",
    "n_zero": "count_if({} = 0)",
    "n_negative": "count_if({} < 0)",
    "min_value": "min({})",
    "max_value": "max({})",
    "mean_value": "avg({})",
}


def ledger_preview(ledger: DataFrame, n_rows: int) -> DataFrame:
    """Return the ``n_rows`` earliest records with a valid date, numbered. Each task keeps only its local top N."""
    require_positive(n_rows=n_rows)
    sort_columns = [asc_nulls_last(name) for name in _PREVIEW_COLUMNS]
    earliest_df = (
        dated(ledger).select(*_PREVIEW_COLUMNS).orderBy(*sort_columns).limit(n_rows)
    )
    return earliest_df.select(
        row_number().over(Window.orderBy(*sort_columns)).alias("row_no"), "*"
    )


def run_ledger_preview(
    spark: SparkSession, data_dir: str, *, n_rows: int = 10
) -> DataFrame:
    """Show the earliest ledger records."""
    return ledger_preview(read_ledger(spark, data_dir), n_rows)


def profile_columns(ledger: DataFrame) -> DataFrame:
    """Return one row of statistics per monetary column, computed over all rows in a single aggregation."""
    column_stats = [
        struct(
            lit(column).alias("column_name"),
            *[
                expr(f"{template.format(column)} AS {name}")
                for name, template in _STATISTICS.items()
            ],
        )
        for column in MONEY_COLUMNS
        if column in ledger.columns
    ]
    return ledger.agg(array(*column_stats).alias("profiles")).select(inline("profiles"))


def run_ledger_column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise the null count, range and mean of every monetary column."""
    return profile_columns(read_ledger(spark, data_dir))


def _all_not_null_sql(*columns: str) -> str:
    return " AND ".join(f"{name} IS NOT NULL" for name in columns)


def audit_join_loss(star: StarSchema) -> DataFrame:
    """Aggregate row counts and flows by month and by the first reason for exclusion from record-level models.

    Each dimension is reduced to its join key and one flag before the join. The flag is null if no row
    matches, and false if the matching row has a missing value.
    """
    profiles = star.profiles.selectExpr(
        "user_id", f"{_all_not_null_sql(*PROFILE_COLUMNS)} AS profile_ok"
    )
    yields = quotes(star.yields).selectExpr(
        "report_date", f"{_all_not_null_sql(YIELD_COLUMN)} AS yield_ok"
    )
    rates = quotes(star.rates).selectExpr(
        "report_date", f"{_all_not_null_sql(*TENOR_COLUMNS)} AS rates_ok"
    )
    joined_df = lookup_join(with_parsed_date(star.ledger), profiles, "user_id", "left")
    joined_df = calendar_join(calendar_join(joined_df, yields, "left"), rates, "left")
    outcome = expr(f"""CASE WHEN report_date IS NULL THEN 'bad_date'
                 WHEN user_id IS NULL THEN 'no_user'
                 WHEN profile_ok IS NULL THEN 'no_profile'
                 WHEN yield_ok IS NULL THEN 'no_yield'
                 WHEN rates_ok IS NULL THEN 'no_rates'
                 WHEN profile_ok AND yield_ok AND rates_ok AND {_all_not_null_sql(*FLOWS.values())}
                 THEN 'kept' ELSE 'missing_value' END AS outcome""")
    return joined_df.groupBy(month_start(), outcome).agg(
        count("*").alias("n_rows"), *sum_flows()
    )


def run_join_loss_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the monthly row counts and amounts excluded from the model input, by reason."""
    return audit_join_loss(StarSchema.read(spark, data_dir))
