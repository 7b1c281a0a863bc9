"""Small test corpora and related helpers. All text is synthetic."""

import random
import re
from collections.abc import Callable, Hashable, Iterable, Sequence
from itertools import combinations
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from tests.compare import assert_same_rows

Row = tuple[int | None, str | None]

_SYLLABLES = "an ble er ing on ré sh th tion ü 語".split()
_COMMON = "the of and to in".split()


def generate_text(seed: Hashable, n_words: int) -> str:
    """Generate a random mix of common and rare words. Texts from different seeds have no passages in common."""
    rng = random.Random(str(seed))
    return " ".join(
        (
            rng.choice(_COMMON)
            if rng.random() < 0.3
            else "".join(rng.choices(_SYLLABLES, k=rng.randint(2, 4)))
        )
        for _ in range(n_words)
    )


def replace_random_words(text: str, seed: Hashable, n_edits: int) -> str:
    """Replace ``n_edits`` randomly chosen words with unique tokens."""
    words = text.split(" ")
    for position in random.Random(str(seed)).sample(range(len(words)), n_edits):
        words[position] = f"edit{seed}at{position}"
    return " ".join(words)


def tokenize(text: str | None, *, lower: bool = False) -> list[str]:
    """Split text into words on ASCII whitespace."""
    return re.findall(
        r"[^\x20\x09-\x0D]+",
        (text or "").encode().lower().decode() if lower else text or "",
    )


def lines(seed: Hashable, n_lines: int) -> str:
    """Generate ``n_lines`` distinct lines of eight words each."""
    return "\n".join(generate_text((seed, line_no), 8) for line_no in range(n_lines))


SHARED_TEXT = lines("shared", 5)
# Longer than the chunks that tasks process at a time.
LONG_TEXT = lines("long", 12_000)
EDGE_CASE_ROWS: list[Row] = [
    (1, None),
    (2, ""),
    (3, " \t\r\n\x0b\x0c"),
    (4, "word"),
    (-5, SHARED_TEXT),
    (6, SHARED_TEXT),
    (None, SHARED_TEXT),
    (None, None),
    (7, lines("twice", 4)),
    (7, lines("twice", 4)),
    (8, lines("one id", 4)),
    (8, lines("two texts", 4)),
    (9, "nul\0byte no break 🌱 ÉCOLE École"),
    (2**62, f"{LONG_TEXT}\n{SHARED_TEXT}"),
]
# Names that the operators use for intermediate or output columns.
CONFLICTING_COLUMNS = "text_hash rank variant removed suspect start end row count label node score copies size n_lines a.b".split()


def make_df(
    spark: SparkSession, rows: Iterable[Sequence], **column_types: pa.DataType
) -> DataFrame:
    """Create a multi-partition DataFrame from rows. The default columns are ``doc_id`` and ``text``."""
    schema = pa.schema(column_types or {"doc_id": pa.int64(), "text": pa.string()})
    return spark.createDataFrame(
        pa.Table.from_pylist([dict(zip(schema.names, row)) for row in rows], schema)
    )


def with_conflicting_columns(docs: DataFrame) -> DataFrame:
    """Add each of ``CONFLICTING_COLUMNS`` as a literal column containing its own name."""
    return docs.selectExpr(
        "*", *[f"'{name}' AS `{name}`" for name in CONFLICTING_COLUMNS]
    )


def assert_extra_columns_preserved(
    result: DataFrame, *overwritten_columns: str
) -> None:
    """Assert that column names are unique and the conflicting columns, except those overwritten, are unchanged."""
    preserved_columns = [
        name for name in CONFLICTING_COLUMNS if name not in overwritten_columns
    ]
    assert len(set(result.columns)) == len(result.columns)
    assert set(
        result.select(*[f"`{name}`" for name in preserved_columns]).collect()
    ) == {tuple(preserved_columns)}


def read_sample_rows(
    data_dir: str, table: str = "documents", columns: Sequence[str] = ("doc_id", "text")
) -> list[tuple]:
    """Read the given columns of a sample table as tuples."""
    arrow_table = pq.read_table(
        Path(data_dir, f"{table}.parquet"), columns=list(columns)
    )
    return [tuple(row.values()) for row in arrow_table.to_pylist()]


def assert_matches_corpus_sql(actual: DataFrame, query: str, data_dir: str) -> None:
    """Assert that ``actual`` has the same columns and rows as the DuckDB result of ``query``."""
    with duckdb.connect() as connection:
        for table in ("documents", "benchmark"):
            connection.execute(
                f"CREATE VIEW {table} AS FROM '{Path(data_dir, table)}.parquet'"
            )
        expected = connection.sql(query)
        assert actual.columns == expected.columns
        assert_same_rows(actual, expected.fetchall())


def brute_force_components(
    rows: Sequence[Row], to_set: Callable[[str | None], set], threshold_percent: int
) -> list[tuple]:
    """Return each row's ID, set size and the minimum ID in its connected component at the Jaccard threshold."""
    sets = [to_set(text) for _, text in rows]
    components = [{i} for i in range(len(rows))]
    for i, j in combinations(range(len(rows)), 2):
        n_shared = len(sets[i] & sets[j])
        if n_shared and 100 * n_shared >= threshold_percent * (
            len(sets[i]) + len(sets[j]) - n_shared
        ):
            for member in (merged := components[i] | components[j]):
                components[member] = merged
    min_ids = [
        min({rows[member][0] for member in component} - {None}, default=None)
        for component in components
    ]
    return [
        (doc_id, len(doc_set), component_id)
        for (doc_id, _), doc_set, component_id in zip(rows, sets, min_ids)
    ]
