"""Helpers for building small test datasets."""

from collections.abc import Iterable, Mapping, Sequence
from datetime import UTC, datetime
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from tidebook.sources import schemas

_ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "double": pa.float64(),
    "string": pa.string(),
    "timestamp": pa.timestamp("us", "UTC"),
}
TABLES = (
    schemas.LEDGER,
    schemas.PROFILES,
    schemas.YIELDS,
    schemas.RATES,
    *[
        schemas.TableSpec(name, schemas.LINE_TYPES)
        for name in ("ledger_lines", "profile_lines", "rate_lines")
    ],
)
LEDGER_HEADER = ",".join(schemas.RECORD_COLUMNS)


def record(
    user_id: int | None,
    report_date: str | None,
    balance: int | None = 0,
    purchase: int | None = 0,
    redeem: int | None = 0,
    loaded: str = "2014-10-01 00:00",
    **extra_columns: object,
) -> dict:
    """Build a ledger row. ``loaded`` is the load timestamp in UTC."""
    return {
        "user_id": user_id,
        "report_date": report_date,
        "balance": balance,
        "total_purchase_amt": purchase,
        "total_redeem_amt": redeem,
        "loaded_at": datetime.fromisoformat(loaded).replace(tzinfo=UTC),
        **extra_columns,
    }


def make_profile(
    user_id: int,
    city: int | None,
    sex: str | None = "1",
    constellation: str | None = "leo",
) -> dict:
    """Build a user profile row."""
    return {
        "user_id": user_id,
        "sex": sex,
        "city": city,
        "constellation": constellation,
    }


def make_raw_line_rows(files: Mapping[str, Iterable[str]]) -> list[dict]:
    """Build the rows of a raw lines table from a mapping of file name to lines."""
    return [
        {"file_name": file_name, "line_no": line_no, "line_text": text}
        for file_name, lines in files.items()
        for line_no, text in enumerate(lines, start=1)
    ]


def write_rows(path: Path, table: schemas.TableSpec, rows: Sequence[dict]) -> None:
    """Write rows to a single Parquet file using the table's declared schema."""
    schema = pa.schema(
        [(name, _ARROW_TYPES[dtype]) for name, dtype in table.types.items()]
    )
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(pa.Table.from_pylist(list(rows), schema), path, row_group_size=500)


def write_tables(folder: Path, **rows: Sequence[dict]) -> str:
    """Write all tables to a data directory and return its path. Omitted tables are written empty."""
    for table in TABLES:
        write_rows(folder / f"{table.name}.parquet", table, rows.get(table.name, []))
    return str(folder)


def read_part_file_lines(folder: Path) -> list[list[str]]:
    """Return the lines of each part file in a directory, ordered by file name."""
    return [
        part.read_text(encoding="utf-8").splitlines()
        for part in sorted(folder.glob("part-*"))
    ]
