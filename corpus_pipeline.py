"""Five-stage pipeline that turns raw documents into a training data mix.

Each stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` is the data directory with the ``labels`` and
``benchmark`` tables, and processes the full output of the previous stage. All stages except the last
preserve their input columns, regardless of column name. Empty input produces empty output.
"""

from pyspark.sql import DataFrame, SparkSession

from tidebook.cli import main
from tidebook.llm.decontamination import drop_contaminated
from tidebook.llm.documents import read_corpus_table
from tidebook.llm.line_dedup import drop_repeated_lines
from tidebook.llm.minhash import drop_near_duplicates
from tidebook.llm.mixing import apply_mix, plan_mix
from tidebook.llm.quality import (
    drop_flagged,
    drop_low_quality,
    train_on_label_table,
    train_on_toxic_labels,
)
from tidebook.sources.writers import write_table
from tidebook.storage.files import ManagedDirectory, join_path
from tidebook.storage.scratch import materialize, create_scratch_dir, scratch_scope


def filter_by_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that have a quality score below 0.7 or are classified as toxic.

    The toxicity threshold is tuned on one fold of the labels. A label with no examples filters nothing.
    Null and empty texts are scored like any other, and duplicate rows are kept or dropped together.
    """
    # Materialize between the filters: in a single task, each would hold a Python worker and a text batch at once.
    high_quality_docs = materialize(
        drop_low_quality(docs, train_on_label_table(docs, sf_dir))
    )
    return drop_flagged(high_quality_docs, train_on_toxic_labels(docs, sf_dir))


def deduplicate_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove later occurrences of each three-line window, update ``n_chars``, and drop documents left empty.

    Texts that were already null or empty are unchanged. Duplicate rows are not deduplicated against each other.
    """
    return drop_repeated_lines(docs)


def deduplicate_documents(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the smallest ``doc_id`` in each near-duplicate cluster (five-word shingles, similarity threshold 0.8).

    Texts with no words never match, null IDs sort last, and duplicate rows are reduced to one.
    """
    return drop_near_duplicates(docs)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain ten consecutive words of a benchmark item, or all of a shorter item.

    Null and empty texts are kept, and duplicate rows are kept or dropped together.
    """
    return drop_contaminated(docs, read_corpus_table(spark, sf_dir, "benchmark"))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Upsample or downsample documents so that source weights cycle through 5, 2, 1. ``copy`` numbers the copies.

    The null source sorts last, texts with no words are dropped, and duplicate rows are sampled identically.
    """
    return apply_mix(docs, plan_mix(docs))


STAGES = [
    ("quality_classifier", filter_by_quality),
    ("line_dedup", deduplicate_lines),
    ("minhash_near_dedup", deduplicate_documents),
    ("benchmark_decontamination", decontaminate),
    ("source_mixing", mix_sources),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table, writing each stage's output as Parquet to a scratch directory.

    A stage's intermediate tables and the previous stage's output are deleted as soon as its own output is written.
    """
    docs = read_corpus_table(spark, sf_dir)
    result_dir = create_scratch_dir(spark)
    previous_stage_dir = None
    for name, stage in STAGES:
        stage_dir = ManagedDirectory(spark, result_dir, f"{name}-")
        with scratch_scope():
            docs = write_table(
                stage(spark, docs, sf_dir), join_path(stage_dir.path, "documents")
            )
        if previous_stage_dir:
            previous_stage_dir.remove()
        previous_stage_dir = stage_dir
    return docs


if __name__ == "__main__":
    main(offered={"run": run})
