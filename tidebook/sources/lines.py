"""Parse the numbered lines of raw files into fields.

Raw files vary in header case, column order and column count, and may repeat the header mid-file.
Spark's CSV reader applies one header to all files, so each line is instead joined to its own file's header.
"""

from collections.abc import Callable, Iterable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_position,
    col,
    lit,
    nullif,
    posexplode,
    size,
    xxhash64,
)

from tidebook.functions.delimited import (
    split_csv_fields,
    parse_header,
    split_plain_fields,
    unquote,
)
from tidebook.operators.joins import (
    SMALL_TABLE_BYTES,
    fits_broadcast,
    lookup_join,
    materialise_unless_small,
)
from tidebook.operators.projection import with_column_no_inline
from tidebook.sources.schemas import IS_HEADER, LINE_COLUMNS
from tidebook.storage.scratch import materialize

ACCEPTED = "accepted"
REJECTED = "rejected"
SKIPPED = "skipped"
FIELD_COUNT = "field_count"


def get_header_lines(lines: DataFrame) -> DataFrame:
    """Return the ``file_name`` and ``line_text`` of each file's first line."""
    is_header = IS_HEADER if IS_HEADER in lines.columns else "line_no = 1"
    return materialise_unless_small(
        lines.filter(is_header).select("file_name", "line_text")
    )


def drop_header_lines(lines: DataFrame, headers: DataFrame | None = None) -> DataFrame:
    """Drop every line that matches its file's first line, or its file's entry in ``headers`` if given."""
    headers = get_header_lines(lines) if headers is None else headers
    data_lines = lookup_join(
        lines, headers, ["file_name", "line_text"], "left_anti", SMALL_TABLE_BYTES
    )
    return data_lines.select(*lines.columns).drop(IS_HEADER)


def filter_lines_containing(lines: DataFrame, text: str) -> DataFrame:
    """Keep headers and lines containing ``text``, as a cheap prefilter before joining or parsing."""
    return lines.filter((col("line_no") == 1) | col("line_text").contains(text))


def with_positional_fields(lines: DataFrame, positions: Mapping[str, int]) -> DataFrame:
    """Add fields by zero-based position, splitting on every comma. Out-of-range positions are null."""
    return lines.withColumn("fields", split_plain_fields("line_text")).selectExpr(
        *lines.columns,
        *[f"get(fields, {index}) AS {name}" for name, index in positions.items()],
    )


def with_csv_fields(
    lines: DataFrame,
    header_exprs: Mapping[str, Column],
    headers: DataFrame | None = None,
) -> DataFrame:
    """Add each line's raw ``fields`` and metadata derived from its file's header.

    ``is_filler`` flags empty lines and header lines, and ``is_ragged`` flags a field count that differs
    from the header's. ``header_exprs`` are evaluated once per file against its column ``names``.
    Pass the result of :func:`get_header_lines` as ``headers`` to avoid recomputing it.
    """
    headers = (
        get_header_lines(lines) if headers is None else headers
    ).withColumnRenamed("line_text", "header")

    def with_header_metadata(df: DataFrame) -> DataFrame:
        columns = [
            size("names").alias("width"),
            *[expr.alias(name) for name, expr in header_exprs.items()],
        ]
        return df.withColumn("names", parse_header("header")).select(
            *df.columns, *columns
        )

    if fits_broadcast(headers, SMALL_TABLE_BYTES):
        joined = lookup_join(
            lines, with_header_metadata(headers), "file_name", "left", SMALL_TABLE_BYTES
        )
    else:
        # Even with many files there are few distinct headers, and a hash key is much smaller than the header text.
        keyed_headers = headers.withColumn("header_key", xxhash64("header"))
        joined = lookup_join(
            lines, keyed_headers.drop("header"), "file_name", "left", SMALL_TABLE_BYTES
        )
        distinct_headers = materialize(
            with_header_metadata(keyed_headers.drop("file_name").distinct())
        )
        joined = lookup_join(
            joined, distinct_headers, "header_key", "left", SMALL_TABLE_BYTES
        )
    return with_column_no_inline(
        joined, "fields", split_csv_fields("line_text")
    ).selectExpr(
        *LINE_COLUMNS,
        "fields",
        "line_text = '' OR line_text <=> header AS is_filler",
        "NOT size(fields) <=> width AS is_ragged",
        *header_exprs,
    )


def with_named_fields(lines: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Add the named CSV columns as strings; null if empty or missing from the line or file."""
    positions = {
        f"{name}_at": F.expr(f"int(array_position(names, '{name}')) - 1")
        for name in columns
    }
    extracted = with_csv_fields(lines, positions).selectExpr(
        *LINE_COLUMNS,
        "is_filler",
        "is_ragged",
        *[f"get(fields, {name}_at) AS {name}" for name in columns],
    )
    unquoted = extracted.withColumns({name: unquote(name) for name in columns})
    return unquoted.withColumns(
        {name: F.expr(f"IF({name} = '', NULL, {name})") for name in columns}
    )


def parse_text_table(
    lines: DataFrame, expected_columns: Iterable[str] = ()
) -> DataFrame:
    """Parse lines into string columns named after the lowercased union of all file headers.

    Values are unquoted but otherwise unchanged. Empty and missing fields are null, extra fields are
    ignored, and a file without a line 1 yields no records. ``expected_columns`` are always included.
    """
    headers = get_header_lines(lines)
    header_fields = headers.select(
        posexplode(parse_header("line_text")).alias("place", "name")
    ).filter("name != ''")
    names = [
        name
        for _, name in sorted(
            row[::-1] for row in header_fields.groupBy("name").min("place").collect()
        )
    ]
    names += [name for name in expected_columns if name not in names]
    positions = array(*[array_position("names", name) - 1 for name in names]).cast(
        "array<int>"
    )
    records = with_csv_fields(lines, {"places": positions}, headers).filter(
        "NOT is_filler AND places IS NOT NULL"
    )
    extracted = records.selectExpr(
        *[f"get(fields, places[{i}]) AS field_{i}" for i in range(len(names))]
    )
    return extracted.select(
        *[nullif(unquote(field), lit("")) for field in extracted.columns]
    ).toDF(*names)


@dataclass(frozen=True)
class FieldSpec:
    """The parser for a CSV column, and the rejection reason to report when parsing fails."""

    name: str
    parse: Callable[[str], Column] = col
    reason: str | None = None
    required: bool = False


def validate_lines(lines: DataFrame, fields: Sequence[FieldSpec]) -> DataFrame:
    """Parse each line's fields into typed columns and add a validation ``outcome``.

    Empty lines and headers are skipped. Other lines are rejected with the ``reason`` of the first failed
    check, or accepted if none fails. The field count is checked first, then the fields in the order given.
    """
    raw_fields = with_named_fields(lines, [field.name for field in fields])
    parsed = raw_fields.withColumns(
        {f"{field.name}_value": field.parse(field.name) for field in fields}
    )
    when_clauses = [f"WHEN is_filler THEN NULL WHEN is_ragged THEN '{FIELD_COUNT}'"]
    for field in fields:
        if field.reason is not None:
            should_validate = "TRUE" if field.required else f"{field.name} IS NOT NULL"
            when_clauses.append(
                f"WHEN {should_validate} AND {field.name}_value IS NULL THEN '{field.reason}'"
            )
    validated = with_column_no_inline(
        parsed, "reason", F.expr(f"CASE {' '.join(when_clauses)} END")
    )
    return validated.selectExpr(
        *LINE_COLUMNS,
        *[f"{field.name}_value AS {field.name}" for field in fields],
        "reason",
        f"IF(is_filler, '{SKIPPED}', IF(reason IS NULL, '{ACCEPTED}', '{REJECTED}')) AS outcome",
    )


def accepted(validated: DataFrame) -> DataFrame:
    """Return the file name, line number and typed fields of lines that passed :func:`validate_lines`."""
    return validated.filter(col("outcome") == ACCEPTED).drop(
        "line_text", "reason", "outcome"
    )


def rejected(validated: DataFrame) -> DataFrame:
    """Return the file name, line number, text and reason of lines that failed :func:`validate_lines`."""
    return validated.filter(col("outcome") == REJECTED).select(*LINE_COLUMNS, "reason")
