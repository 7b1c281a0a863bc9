"""Schema definitions for all input tables."""

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame

from tidebook.errors import SchemaMismatch

# Amounts in minor currency units, in ledger file column order.
MONEY_COLUMNS = (
    "balance",
    "prev_balance",
    "total_purchase_amt",
    "bank_purchase_amt",
    "wallet_purchase_amt",
    "income_amt",
    "total_redeem_amt",
)
PROFILE_COLUMNS = ("sex", "city", "constellation")

# The fund's daily yield, and the interbank rates from overnight to one year.
YIELD_COLUMN = "mfd_daily_yield"
TENOR_COLUMNS = (
    "interest_o_n",
    "interest_1_w",
    "interest_2_w",
    "interest_1_m",
    "interest_3_m",
    "interest_6_m",
    "interest_9_m",
    "interest_1_y",
)
OVERNIGHT_RATE_COLUMN = TENOR_COLUMNS[0]
RATE_COLUMNS = (YIELD_COLUMN, *TENOR_COLUMNS)

LINE_TYPES = {"file_name": "string", "line_no": "bigint", "line_text": "string"}
LINE_COLUMNS = tuple(LINE_TYPES)
# Optional flag that readers set on each file's first line, so headers can be fetched without a full scan.
IS_HEADER = "is_header"

# Schema of a ledger record after date parsing.
RECORD_TYPES = {
    "user_id": "bigint",
    "report_date": "date",
    **dict.fromkeys(MONEY_COLUMNS, "bigint"),
    "memo": "string",
}
RECORD_COLUMNS = tuple(RECORD_TYPES)


def to_ddl(column_types: Mapping[str, str]) -> str:
    """Format column names and types as a DDL schema string."""
    return ", ".join(f"{name} {data_type}" for name, data_type in column_types.items())


@dataclass(frozen=True)
class TableSpec:
    """A table's name and column types. Optional columns are required only by the jobs that use them."""

    name: str
    types: Mapping[str, str]
    optional: tuple[str, ...] = ()

    def conform(self, df: DataFrame) -> DataFrame:
        """Check that the required columns exist (case-insensitively) and apply the declared names and types.

        Undeclared columns are dropped, and values that cannot be cast become null.
        Dates may be ``yyyyMMdd`` strings, ``yyyyMMdd`` integers or ``DateType`` values.
        """
        select_exprs, errors = [], []
        for name, expected_type in self.types.items():
            matches = [column for column in df.dtypes if column[0].lower() == name]
            if len(matches) == 1:
                source_name, actual_type = matches[0]
                skip_cast = actual_type == expected_type or (
                    actual_type,
                    expected_type,
                ) == ("date", "string")
                expr = (
                    f"`{source_name}`"
                    if skip_cast
                    else f"try_cast(`{source_name}` AS {expected_type})"
                )
                select_exprs.append(f"{expr} AS {name}")
            elif matches or name not in self.optional:
                errors.append(f"{name} is {'ambiguous' if matches else 'missing'}")
        if errors:
            raise SchemaMismatch(
                f"table {self.name}: {', '.join(errors)}; has {df.columns}"
            )
        return df.selectExpr(*select_exprs)


LEDGER = TableSpec(
    "ledger",
    {**RECORD_TYPES, "report_date": "string", "loaded_at": "timestamp"},
    optional=(
        "prev_balance",
        "bank_purchase_amt",
        "wallet_purchase_amt",
        "income_amt",
        "memo",
        "loaded_at",
    ),
)
PROFILES = TableSpec(
    "user_profiles",
    {"user_id": "bigint", "sex": "string", "city": "int", "constellation": "string"},
)
YIELDS = TableSpec("fund_yields", {"mfd_date": "string", YIELD_COLUMN: "double"})
RATES = TableSpec(
    "bank_rates", {"mfd_date": "string", **dict.fromkeys(TENOR_COLUMNS, "double")}
)


@dataclass(frozen=True)
class RawFeed:
    """A feed of raw CSV files read as numbered lines, and the table, if any, whose records they contain."""

    name: str
    table: TableSpec | None = None


LEDGER_LINES = RawFeed("ledger_lines", LEDGER)
PROFILE_LINES = RawFeed("profile_lines", PROFILES)
RATE_LINES = RawFeed("rate_lines")
