"""Benchmark decontamination: detect and drop documents that contain benchmark passages."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    array_distinct,
    array_join,
    coalesce,
    col,
    collect_set,
    expr,
    greatest,
    sha2,
    size,
    sort_array,
    struct,
)

from tidebook.llm.documents import (
    DOC_KEY_COLUMNS,
    join_results,
    read_corpus_table,
    materialize_and_clean_up,
)
from tidebook.llm.positional_index import (
    build_index,
    find_phrases,
    get_indexed_documents,
)

WINDOW_WORDS = 10

CONTAMINATION_SQL = r"""
WITH texts AS (
    SELECT 'document' AS side, doc_id AS id, text FROM documents
    UNION ALL SELECT 'item', item_id, text FROM benchmark
), split AS (
    SELECT side, id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS words
    FROM texts
), widths AS (
    SELECT DISTINCT least(len(words), 10) AS width FROM split WHERE side = 'item' AND len(words) > 0
), windows AS (
    SELECT side, id, width, unnest(range(1, len(words) - width + 2)) AS place,
        unnest([array_to_string(words[i:i + width - 1], ' ') FOR i IN range(1, len(words) - width + 2)]) AS phrase
    FROM split JOIN widths ON side = 'document' OR width = least(len(words), 10)
), hits AS (
    SELECT d.id, i.id::VARCHAR AS item, unnest(range(d.place, d.place + d.width)) AS place
    FROM windows d JOIN windows i USING (phrase) WHERE d.side = 'document' AND i.side = 'item'
)
SELECT id AS doc_id, any_value(len(words)) AS n_words, count(DISTINCT place) AS n_hit,
    count(DISTINCT item) AS n_items,
    sha256(coalesce(string_agg(DISTINCT item, ',' ORDER BY item), '')) AS items_sha256,
    count(place) > 0 AS contaminated
FROM split LEFT JOIN hits USING (id) WHERE side = 'document' GROUP BY id
"""


def measure_contamination(
    index: DataFrame, benchmark: DataFrame, window: int = WINDOW_WORDS, slop: int = 0
) -> DataFrame:
    """Measure each indexed document's n-gram overlap with the ``benchmark`` items (``item_id``, ``text``).

    A word is a hit if it is part of a match of ``window`` consecutive words of an item, or of an entire
    shorter item; ``slop`` allows that many inserted words. Returns the document key with ``n_words``,
    ``n_hit``, the sorted ``item_ids``, and ``matches``, an array of (``start``, ``end``, ``item_id``) structs.

    Null and empty texts have no words, in documents and items alike. An item with a null id still produces
    hits but is omitted from ``item_ids``. Duplicate items count once, and duplicate documents each get
    a row. Long texts are not truncated and other columns are ignored. An empty index returns no
    rows, and an empty benchmark produces no hits.
    """
    matches_df = (
        find_phrases(index, benchmark, window, slop)
        .groupBy(*DOC_KEY_COLUMNS)
        .agg(
            sort_array(collect_set(struct("start", "end", "item_id"))).alias("matches")
        )
    )
    matches = coalesce("matches", array())
    return join_results(
        get_indexed_documents(index), matches_df, text_hash=col("text_hash")
    ).select(
        *DOC_KEY_COLUMNS,
        "n_words",
        _covered_length(matches).alias("n_hit"),
        sort_array(array_distinct(array_compact(matches["item_id"]))).alias("item_ids"),
        matches.alias("matches"),
    )


def _covered_length(spans: Column) -> Column:
    """Count the positions covered by at least one span. The spans must be sorted by start."""

    def add_span(acc: Column, span: Column) -> Column:
        max_end = greatest(acc["reach"], span["end"])
        added_length = max_end - greatest(acc["reach"], span["start"])
        return struct(
            (acc["length"] + added_length).alias("length"), max_end.alias("reach")
        )

    return aggregate(spans, expr("struct(0L AS length, 0L AS reach)"), add_span)[
        "length"
    ]


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, window: int = WINDOW_WORDS, slop: int = 0
) -> DataFrame:
    """Return, unchanged, the documents that have no hits as defined by :func:`measure_contamination`."""

    def find_contaminated_keys() -> DataFrame:
        return (
            find_phrases(build_index(docs), benchmark, window, slop)
            .select(*DOC_KEY_COLUMNS)
            .distinct()
        )

    return join_results(
        docs,
        materialize_and_clean_up(docs.sparkSession, find_contaminated_keys),
        "left_anti",
    )


def run_decontamination(
    spark: SparkSession, data_dir: str, window: int = WINDOW_WORDS, slop: int = 0
) -> DataFrame:
    """Report, per document, how many words match the benchmark, with a count and hash of the matched item ids."""
    index = build_index(read_corpus_table(spark, data_dir))
    item_ids_csv = array_join(sort_array(col("item_ids").cast("array<string>")), ",")
    return measure_contamination(
        index, read_corpus_table(spark, data_dir, "benchmark"), window, slop
    ).select(
        "doc_id",
        "n_words",
        "n_hit",
        size("item_ids").cast("long").alias("n_items"),
        sha2(item_ids_csv, 256).alias("items_sha256"),
        (col("n_hit") > 0).alias("contaminated"),
    )
