"""Parallel reader for large CSV files whose quoted fields may contain newlines.

Spark's built-in reader processes a multiline file in a single task, because a split cannot tell whether
it starts inside quotes. This reader computes each split's final quote state for both cases, then chains
the results in split order to determine each split's actual starting state.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial
from itertools import groupby, islice
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from routebook.schemas import InputError
from routebook.shipping import register_module_by_value
from routebook.sources.csv_records import ends_within_quotes, split_fields, unquote
from routebook.workspace import materialize

register_module_by_value(__name__)

_POSITION_COLUMNS = ["file", "split", "line"]
_ROWS_PER_BATCH = 10_000
# Sentinel start line for a record that began in an earlier split.
_STARTS_IN_EARLIER_SPLIT = -1


def read_records(spark: SparkSession, path: str) -> tuple[list[str], DataFrame]:
    """Read a CSV file or a directory of part files.

    Returns:
        The column names, and a DataFrame with each non-header ``record`` and its position as ``seq``.

    Raises:
        InputError: If the part files have different headers.
    """
    text = F.col("value")
    lines = spark.read.text(path, lineSep="\n").select(
        F.col("_metadata.file_name").alias("file"),
        F.col("_metadata.file_block_start").alias("split"),
        F.monotonically_increasing_id().alias("line"),
        F.make_valid_utf8(text).alias("text"),
        ends_within_quotes(text).alias("opens"),
        ends_within_quotes(F.concat(F.lit('"'), text)).alias("stays_open"),
    )
    records = _lines_to_records(lines)
    headers = _collect_headers(records)
    if any(header.opens for header in headers):
        records = _lines_to_records(
            _merge_multiline_records(lines).withColumn("opens", F.lit(False))
        )
        headers = _collect_headers(records)
    if len(headers) > 1:
        raise InputError(f"the parts of {path} have different headers")
    column_names, header_record = (
        (headers[0].names, headers[0].record) if headers else ([], "")
    )
    return column_names, records.where(
        (F.col("seq.split") > 0) | (F.col("record") != header_record)
    ).drop("opens")


def _lines_to_records(lines: DataFrame) -> DataFrame:
    text = F.col("text")
    record = F.when(text.endswith("\r"), F.left(text, F.length(text) - 1)).otherwise(
        text
    )
    return lines.where(~text.isin("", "\r")).select(
        F.struct(*_POSITION_COLUMNS).alias("seq"), record.alias("record"), "opens"
    )


def _collect_headers(records: DataFrame) -> list:
    """Collect the distinct headers and their column ``names``; ``opens`` flags files with a line ending in quotes."""
    first_record = F.min_by(
        "record", F.when(F.col("seq.split") == 0, F.col("seq.line"))
    ).alias("record")
    candidates = records.where((F.col("seq.split") == 0) | F.col("opens"))
    file_headers = candidates.groupBy("seq.file").agg(
        first_record, F.bool_or("opens").alias("opens")
    )
    distinct_headers = file_headers.groupBy("record").agg(
        F.bool_or("opens").alias("opens")
    )
    return distinct_headers.withColumn(
        "names", F.transform(split_fields(F.col("record")), unquote)
    ).collect()


def _merge_multiline_records(lines: DataFrame) -> DataFrame:
    """Concatenate the lines of each record. Only the few records that cross a split boundary are shuffled."""
    transitions = lines.where(F.col("opens") | ~F.col("stays_open")).withColumn(
        "text", F.lit("")
    )
    end_states = transitions.mapInArrow(
        _find_unfinished_records,
        "file string, split long, if_outside long, if_inside long",
    ).collect()
    open_after: dict[str, list[tuple]] = {}
    for file, splits in groupby(sorted(end_states), itemgetter(0)):
        record_start = None
        for _, split, if_outside, if_inside in splits:
            line = if_inside if record_start else if_outside
            if line != _STARTS_IN_EARLIER_SPLIT:
                record_start = None if line is None else (split, line)
            open_after.setdefault(file, []).append((split, record_start))

    schema = "file string, split long, line long, text string, part long, whole boolean"
    fragments = materialize(
        lines.mapInArrow(
            partial(_extract_record_fragments, open_after=open_after), schema
        )
    )
    text = F.array_join(
        F.sort_array(F.collect_list(F.struct("part", "text")))["text"], "\n"
    ).alias("text")
    cross_split_records = (
        fragments.where(~F.col("whole")).groupBy(*_POSITION_COLUMNS).agg(text)
    )
    return (
        fragments.where("whole")
        .select(*_POSITION_COLUMNS, "text")
        .union(cross_split_records)
    )


def _group_by_split(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[tuple[str, int], Iterator[tuple]]]:
    rows = (
        row
        for batch in batches
        for row in zip(*(column.to_numpy(False).tolist() for column in batch.columns))
    )
    return groupby(rows, itemgetter(0, 1))


def _find_unfinished_records(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Yield the start line of each split's trailing incomplete record, for both possible initial quote states."""
    for (file, split), lines in _group_by_split(batches):
        start_lines = [None, _STARTS_IN_EARLIER_SPLIT]
        for _, _, line, _, opens, stays_open in lines:
            start_lines = [
                (
                    (line if opens else None)
                    if start is None
                    else (start if stays_open else None)
                )
                for start in start_lines
            ]
        columns = [
            [file],
            [split],
            *(pa.array([start], pa.int64()) for start in start_lines),
        ]
        yield pa.record_batch(columns, ["file", "split", "if_outside", "if_inside"])


def _extract_record_fragments(
    batches: Iterator[pa.RecordBatch], open_after: dict[str, list[tuple]]
) -> Iterator[pa.RecordBatch]:
    """Yield each split's record fragments, keyed by the start position of the record they belong to."""

    def iter_fragments() -> Iterator[tuple]:
        for (file, split), lines in _group_by_split(batches):
            record_start = next(
                (
                    start
                    for offset, start in reversed(open_after.get(file, []))
                    if offset < split
                ),
                None,
            )
            buffer = []
            for _, _, line, text, opens, stays_open in lines:
                in_quotes, record_start = (
                    (stays_open, record_start)
                    if record_start
                    else (opens, (split, line))
                )
                buffer.append(text)
                if not in_quotes:
                    yield file, *record_start, "\n".join(buffer), split, record_start[
                        0
                    ] == split
                    record_start, buffer = None, []
            if buffer:
                yield file, *record_start, "\n".join(buffer), split, False

    fragments = iter_fragments()
    while batch_rows := list(islice(fragments, _ROWS_PER_BATCH)):
        yield pa.record_batch(
            list(map(list, zip(*batch_rows))),
            [*_POSITION_COLUMNS, "text", "part", "whole"],
        )
