"""Column expressions for parsing and formatting delimited text."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    array_join,
    col,
    expr,
    lower,
    regexp_replace,
    split,
    transform,
)

# Matches one field and its trailing comma. Possessive quantifiers prevent stack overflow on long fields.
_CSV_FIELD_PATTERN = '("(?:[^"]++|"")*+"|[^,]*+),'


def split_plain_fields(column: str) -> Column:
    """Split a line on every comma, treating quotes as ordinary characters."""
    return split(column, ",", -1)


def split_csv_fields(column: str) -> Column:
    """Split a line on commas outside double quotes. Fields keep their quotes.

    ``from_csv`` is not suitable here because it does not expose the number of fields in a line.
    """
    return expr(f"""IF(contains(`{column}`, '"'),
               regexp_extract_all(concat(`{column}`, ','), r'{_CSV_FIELD_PATTERN}', 1),
               split(`{column}`, ',', -1))""")


def unquote(column: str) -> Column:
    """Strip the enclosing quotes from a CSV field and unescape doubled inner quotes."""
    field = f"`{column}`"
    return expr(f"""IF({field} LIKE '"%"',
               replace(substr({field}, 2, length({field}) - 2), r'""', '"'),
               {field})""")


def parse_header(column: str) -> Column:
    """Parse a header line into unquoted, lowercase column names."""
    return transform(
        split_csv_fields(column),
        lambda name: lower(regexp_replace(name, '^"|"$|"(")', "$1")),
    )


def format_line(*fields: Column | str) -> Column:
    """Join the fields with single spaces, rendering nulls as empty strings."""
    return array_join(
        array(*[(col(f) if isinstance(f, str) else f).cast("string") for f in fields]),
        " ",
        "",
    )
