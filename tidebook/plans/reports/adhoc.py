"""Ad hoc SQL over the four star schema tables, or over user-specified files and tables."""

import re
from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession

from tidebook.sources.inputs import source_from_path
from tidebook.sources.lines import parse_text_table
from tidebook.sources.readers import read_source_lines, read_raw_feed
from tidebook.sources.records import StarSchema, with_compact_date, with_parsed_date
from tidebook.sources.schemas import LEDGER_LINES, PROFILE_LINES

MONTHLY_CITY_FLOWS_SQL = """
WITH user_month AS (
    SELECT user_id, trunc(report_date, 'month') AS month_start, count(*) AS n_rows,
           sum(coalesce(total_purchase_amt, 0) - coalesce(total_redeem_amt, 0)) AS net_inflow
    FROM ledger WHERE report_date IS NOT NULL
    GROUP BY ALL
),
city_month AS (
    SELECT u.month_start, p.city, sum(u.n_rows) AS n_rows, sum(u.net_inflow) AS net_inflow
    FROM user_month u JOIN user_profiles p ON p.user_id = u.user_id
    GROUP BY ALL
),
market_month AS (
    SELECT trunc(mfd_date, 'month') AS month_start,
           avg(nanvl(y.mfd_daily_yield, NULL)) AS mean_yield,
           avg(nanvl(r.interest_o_n, NULL)) AS mean_overnight_rate
    FROM fund_yields y FULL JOIN bank_rates r USING (mfd_date)
    GROUP BY ALL
)
SELECT month_start, city, n_rows, net_inflow, mean_yield, mean_overnight_rate
FROM city_month LEFT JOIN market_month USING (month_start)
ORDER BY month_start, city
"""

RETAINED_HOLDERS_SQL = """
WITH accounts AS (
    SELECT user_id, bool_or(report_date = '20140301') AS is_holder,
           count_if(report_date LIKE '201408%') AS august_rows
    FROM ledger WHERE report_date = '20140301' OR report_date LIKE '201408%'
    GROUP BY user_id
)
SELECT city, count(*) AS n_holders, count_if(august_rows > 0) AS n_stayed, sum(august_rows) AS august_rows
FROM accounts JOIN (SELECT DISTINCT user_id, city FROM profiles) USING (user_id)
WHERE is_holder
GROUP BY city
"""


def query_views(
    spark: SparkSession,
    statement: str,
    views: Mapping[str, DataFrame | str],
    query_params: Mapping[str, object] | None = None,
) -> DataFrame:
    """Run a query over the given named views, binding ``query_params`` to ``:name`` markers.

    Each view is a DataFrame or a path to CSV files, whose values are read as raw strings. Views are
    defined as CTEs scoped to this statement, so they do not replace the session's views, and any
    statement other than a query is rejected.
    """
    if not views or not all(re.fullmatch(r"\w+", name) for name in views):
        raise ValueError(
            f"expected views named with letters, digits and underscores, got {list(views)}"
        )
    tables = {
        f"view_{index}": (
            view
            if isinstance(view, DataFrame)
            else parse_text_table(
                read_source_lines(spark, source_from_path(spark, view))
            )
        )
        for index, view in enumerate(views.values())
    }
    ctes = ", ".join(
        f"`{name}` AS (SELECT * FROM {{{table}}})" for name, table in zip(views, tables)
    )
    escaped_sql = (
        statement.strip().removesuffix(";").replace("{", "{{").replace("}", "}}")
    )
    return spark.sql(
        f"WITH {ctes}\n(\n{escaped_sql}\n)", dict(query_params or {}), **tables
    )


def query_tables(
    star: StarSchema, statement: str, query_params: Mapping[str, object] | None = None
) -> DataFrame:
    """Run a query over ``ledger``, ``user_profiles``, ``fund_yields`` and ``bank_rates``.

    The tables are unfiltered. Date columns are parsed, with invalid dates set to null, and
    ``date_text`` holds the date as stored. Filter on it, as in ``date_text LIKE '201408%'``, so that
    the predicate is pushed down to the scan.
    """

    def with_text_and_parsed_date(df: DataFrame, column: str) -> DataFrame:
        return with_parsed_date(
            with_compact_date(
                df.selectExpr("*", f"{column} AS date_text"), "date_text"
            ),
            column,
        )

    views = {
        "ledger": with_text_and_parsed_date(star.ledger, "report_date"),
        "user_profiles": star.profiles,
        "fund_yields": with_text_and_parsed_date(star.yields, "mfd_date"),
        "bank_rates": with_text_and_parsed_date(star.rates, "mfd_date"),
    }
    return query_views(star.ledger.sparkSession, statement, views, query_params)


def run_adhoc_sql(
    spark: SparkSession, data_dir: str, *, statement: str = MONTHLY_CITY_FLOWS_SQL
) -> DataFrame:
    """Run an ad hoc query. The default reports monthly net inflow per city with market rates."""
    return query_tables(StarSchema.read(spark, data_dir), statement)


def run_sql_over_files(
    spark: SparkSession,
    data_dir: str,
    *,
    statement: str = RETAINED_HOLDERS_SQL,
    views: Mapping[str, DataFrame | str] | None = None,
) -> DataFrame:
    """Run an ad hoc query on CSV files. The default counts March holders retained in August.

    If ``views`` is omitted, the raw ledger and profile feeds are exposed as ``ledger`` and ``profiles``.
    """
    feeds = {"ledger": LEDGER_LINES, "profiles": PROFILE_LINES}
    views = views or {
        name: parse_text_table(read_raw_feed(spark, data_dir, feed), feed.table.types)
        for name, feed in feeds.items()
    }
    return query_views(spark, statement, views)
