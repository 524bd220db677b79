"""Load branch files into DataFrames with one row per file."""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from functools import partial

import pyarrow as pa
from pyarrow.fs import FileSelector, FileSystem, FileType
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from routebook.folders import Folder
from routebook.session import get_shuffle_partitions
from routebook.shipping import register_module_by_value
from routebook.sources.layouts import CSV_LAYOUTS, WORKBOOK_LAYOUTS, Layout

register_module_by_value(__name__)


def read_branch_folders(spark: SparkSession, root: str) -> tuple[DataFrame, DataFrame]:
    """Read the five files in each ``root/BRANCH/`` using the ``csv_files`` and ``workbook_files`` schemas.

    Spark's file listing skips empty directories, empty files and names with a leading underscore, so the
    executors open the files by name. Each directory also gets a marker row, ``BRANCH/``, so that branches
    with no files are still detected. Invalid UTF-8 bytes become replacement characters.
    """
    location = Folder(spark, root).uri
    fs, path = FileSystem.from_uri(location)
    branch_names = [
        entry.base_name
        for entry in fs.get_file_info(FileSelector(path))
        if entry.type == FileType.Directory
    ]
    branches_df = spark.createDataFrame(
        pa.table({"branch": pa.array(branch_names, pa.string())})
    )
    branches_df = branches_df.repartition(get_shuffle_partitions(spark), "branch")

    def read_layout_files(layouts: Sequence[Layout]) -> DataFrame:
        read_partition = partial(
            _read_files,
            location=location,
            names=[layout.file_name for layout in layouts],
        )
        return branches_df.mapInArrow(
            read_partition, "file_path string, file_bytes binary"
        )

    text = F.make_valid_utf8(F.col("file_bytes").cast("string"))
    return read_layout_files(CSV_LAYOUTS).select(
        "file_path", text.alias("file_text")
    ), read_layout_files(WORKBOOK_LAYOUTS)


def _read_files(
    batches: Iterator[pa.RecordBatch], location: str, names: Sequence[str]
) -> Iterator[pa.RecordBatch]:
    fs, root = FileSystem.from_uri(location)
    for branch in (
        branch for batch in batches for branch in batch["branch"].to_pylist()
    ):
        contents = {f"{branch}/": b""}
        for path in (f"{branch}/{name}" for name in names):
            try:
                if fs.get_file_info(f"{root}/{path}").is_file:
                    with fs.open_input_stream(f"{root}/{path}") as stream:
                        contents[path] = stream.read()
            except PermissionError:
                contents[path] = b""
        yield pa.record_batch(
            {"file_path": list(contents), "file_bytes": list(contents.values())}
        )


def extract_branch() -> Column:
    """Return the part of ``file_path`` before the first slash, or null if there is no slash."""
    return F.when(
        F.col("file_path").contains("/"), F.substring_index("file_path", "/", 1)
    )


def matches_layout_path(layouts: Sequence[Layout]) -> Column:
    """Check whether ``file_path`` is a branch followed by the exact file name of one of the layouts."""
    file_name = F.substr("file_path", F.length(extract_branch()) + 2)
    return file_name.isin(*(layout.file_name for layout in layouts))


def filter_layout_files(files_df: DataFrame, *layouts: Layout) -> DataFrame:
    """Filter to files matching the layouts and add ``branch``. Extra copies and lock files are excluded."""
    return files_df.where(matches_layout_path(layouts)).withColumn(
        "branch", extract_branch()
    )


def get_files_to_parse(files_df: DataFrame, *layouts: Layout) -> DataFrame:
    """Apply ``filter_layout_files``, repartitioning if the scan has too few partitions to balance the load.

    Spark sizes scan tasks by compressed bytes, which is a poor estimate of parsing cost. The shuffle is
    skipped when the table is large enough to give every core multiple tasks.
    """
    num_cores = files_df.sparkSession.sparkContext.defaultParallelism
    matched_df = filter_layout_files(files_df, *layouts)
    return (
        matched_df
        if files_df.rdd.getNumPartitions() >= 2 * num_cores
        else matched_df.repartition(num_cores, "branch")
    )


def get_valid_records(validated_df: DataFrame) -> DataFrame:
    """Return the records that passed validation, without the error detail columns."""
    return validated_df.where(F.col("problem").isNull()).drop(
        "file_path", "problem", "column_name", "raw_value"
    )


def get_validation_errors(validated_df: DataFrame) -> DataFrame:
    """Return the location and cause of each validation error."""
    errors_df = validated_df.where(F.col("problem").isNotNull())
    return errors_df.select(
        "file_path", "record_no", "problem", "column_name", "raw_value"
    )
