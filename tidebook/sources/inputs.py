"""Resolve a job's input tables, either by name within a data directory or from explicit paths."""

from collections.abc import Mapping
from dataclasses import dataclass, field
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from tidebook.storage.files import HadoopPath, join_path

_PARQUET, _CSV = ".parquet", ".csv"


@dataclass(frozen=True)
class Inputs:
    """Per-table input paths, accepted as any job's ``data_dir``. Tables not in ``paths`` are read from ``folder``.

    A path is a file or directory with any name. It is read as Parquet if its name, or that of any file
    in it, ends in ``.parquet``, and as CSV otherwise.
    """

    paths: Mapping[str, str] = field(default_factory=dict)
    folder: str | None = None


class Source(NamedTuple):
    """The path (file or directory) and format of a table."""

    path: str
    is_parquet: bool


def resolve_source(
    spark: SparkSession, data_dir: str | Inputs, name: str, csv_of: str | None = None
) -> Source:
    """Locate the table ``name``, falling back to the CSV source of the table ``csv_of``."""
    inputs = data_dir if isinstance(data_dir, Inputs) else Inputs(folder=data_dir)
    if name in inputs.paths:
        return source_from_path(spark, inputs.paths[name])
    if (
        csv_of in inputs.paths
        and not (fallback := source_from_path(spark, inputs.paths[csv_of])).is_parquet
    ):
        return fallback
    if inputs.folder is None:
        raise FileNotFoundError(
            f"no path is given for {name}, and there is no data folder"
        )
    candidates = [name + _PARQUET, name + _CSV, *([csv_of + _CSV] if csv_of else [])]
    for path in (join_path(inputs.folder, file_name) for file_name in candidates):
        if HadoopPath(spark, path).exists():
            return Source(path, path.endswith(_PARQUET))
    raise FileNotFoundError(f"{inputs.folder} has none of {', '.join(candidates)}")


def source_from_path(spark: SparkSession, path: str) -> Source:
    """Build a source from an arbitrary path, detecting the format from file extensions."""
    path = str(path).rstrip("/")
    if not HadoopPath(spark, path).exists():
        raise FileNotFoundError(f"{path} does not exist")
    names = [path, *list_files(spark, path).inputFiles()]
    return Source(path, any(name.endswith(_PARQUET) for name in names))


def list_files(spark: SparkSession, path: str) -> DataFrame:
    """Recursively list each data file's ``path``, ``length`` and ``modificationTime`` without reading it."""
    files = spark.read.format("binaryFile").load(str(path), recursiveFileLookup=True)
    return files.select("path", "length", "modificationTime")
