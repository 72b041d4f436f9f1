"""Read run CSV files from zip archives, a folder tree, or a table of zip archives or file bodies.

Every source is first normalized to a listing of *members*: ``file_id`` (arrival order), ``archive_name``,
``file_path`` (``machine/dataset/name``), and either the ``body`` or its location (``uri``, plus ``member_no`` for
zips or ``size`` otherwise). A body may span several rows, each with the header and a ``records_before`` offset.
Files are filtered and paired using this listing, so audio, video and other members are never read.
"""

import io
import lzma
import math
import zipfile
import zlib
from collections.abc import Iterator, Mapping
from itertools import batched, groupby, islice
from operator import itemgetter
from typing import BinaryIO

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_remove,
    col,
    expr,
    lit,
    lower,
    posexplode_outer,
    regexp_replace,
    when,
)

from kerfwise.domain import (
    CHANNELS,
    LABEL_NAMES,
    PARAMETER_KEYS,
    PARAMETERS,
    RUN_KEY_COLUMNS,
)
from kerfwise.functions.text import csv_fields, string_array
from kerfwise.operators.cleaning import coerce_numbers
from kerfwise.operators.layout import MAX_TASKS, join_with_auto_broadcast, materialize
from kerfwise.operators.ranking import add_row_numbers
from kerfwise.session import ship_package
from kerfwise.sources.files import open_file, qualify_path
from kerfwise.sources.folders import list_files_recursive

SIGNAL_SUFFIX = "mtc.csv"
LABEL_SUFFIX = "label.csv"
# Map output column names to CSV headers, which are matched case-insensitively.
SIGNAL_HEADERS = {"time_s": "time", **{channel: channel for channel in CHANNELS}}
LABEL_HEADERS = {
    "start_s": "start",
    "end_s": "end",
    "label": "label",
    "direction": "direction",
    **dict(zip(PARAMETERS, PARAMETER_KEYS)),
    "tool": "Tool",
    "workpiece": "Workpiece",
}

LINES_PER_CHUNK = 2048
FILES_PER_TASK = 64
# Byte range size for uncompressed files. Zip members are not splittable: decompression must begin at the start.
RANGE_BYTES = 32 << 20
# Chunk size for decompressing members of zips stored in a table. Each chunk extends to the next line ending.
CSV_CHUNK_BYTES = 1 << 20
_FILE_COLUMNS = ("file_id", *RUN_KEY_COLUMNS)
# Raised by zipfile for corrupt directories, headers, streams and checksums, and for unsupported compression methods.
_ARCHIVE_READ_ERRORS = (
    zipfile.BadZipFile,
    zlib.error,
    lzma.LZMAError,
    EOFError,
    ValueError,
    RuntimeError,
    OSError,
)


def _list_zip_members(zips: DataFrame) -> DataFrame:
    """List the members of the given zip archives. Newer archives and later members get higher IDs."""

    def read_directories(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for archive in (row for batch in batches for row in batch.to_pylist()):
            with open_file(archive["uri"]) as file, zipfile.ZipFile(file) as zip_file:
                members = [
                    {**archive, "member_no": i, "file_path": name}
                    for i, name in enumerate(zip_file.namelist())
                ]
            if members:
                yield pa.RecordBatch.from_pylist(members)

    archives = add_row_numbers(zips, ["modified", "path"]).select(
        "path", "uri", "row_no"
    )
    members = archives.repartition(
        zips.sparkSession.sparkContext.defaultParallelism, "uri"
    ).mapInArrow(
        read_directories,
        "path string, uri string, row_no bigint, member_no bigint, file_path string",
    )
    file_id_expr = "shiftleft(row_no, 32) + member_no AS file_id"
    return members.selectExpr(
        file_id_expr,
        "path AS archive_name",
        "file_path",
        "uri",
        "member_no",
        "0L AS size",
    )


def _list_folder_members(files: DataFrame, root: str) -> DataFrame:
    """List the files of an extracted archive as members, with IDs ordered by modification time."""
    return add_row_numbers(files, ["modified", "path"], name="file_id").select(
        "file_id",
        lit(root).alias("archive_name"),
        expr(f"substring(path, {len(root) + 2}) AS file_path"),
        "uri",
        lit(None).cast("bigint").alias("member_no"),
        "size",
    )


def list_members(spark: SparkSession, path: str) -> DataFrame:
    """List the members of the zip archives at ``path``, or all files under it if there are no archives."""
    files = list_files_recursive(spark, path)
    zips = files.filter(col("path").endswith(".zip"))
    return materialize(
        _list_folder_members(files, qualify_path(spark, path))
        if zips.isEmpty()
        else _list_zip_members(zips)
    )


def unpack_zips(zips: DataFrame) -> DataFrame:
    """Extract members from a table of ``zip_id`` and ``content``, treating each zip as a separate archive.

    Only run files are decompressed, and unreadable zips are skipped. A ``damaged`` run file is treated as empty so
    that it still supersedes earlier versions of its path. Large files are split across rows, indexed by ``piece``
    from 0, so that they are never fully loaded into memory and can be parsed in parallel.
    """

    def extract_member(
        archive: zipfile.ZipFile, member: zipfile.ZipInfo
    ) -> Iterator[dict]:
        should_extract = "/" in member.filename and member.filename.endswith(
            (SIGNAL_SUFFIX, LABEL_SUFFIX)
        )
        is_corrupt = should_extract and not _is_intact(archive, member)
        chunks = _iter_csv_chunks(
            archive.open(member) if should_extract and not is_corrupt else io.BytesIO()
        )
        for chunk_index, (records_before, body) in enumerate(chunks):
            yield {
                "piece": chunk_index,
                "records_before": records_before,
                "body": body,
                "damaged": is_corrupt,
            }

    def extract_archives(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for zip_id, content in (
            row
            for batch in batches
            for row in zip(batch["zip_id"].to_pylist(), batch["content"])
        ):
            try:
                archive = zipfile.ZipFile(io.BytesIO(content.as_py() or b""))
            except _ARCHIVE_READ_ERRORS:
                continue
            for member in archive.infolist():
                for chunk in extract_member(archive, member):
                    yield pa.RecordBatch.from_pylist(
                        [{"zip_id": zip_id, "file_path": member.filename, **chunk}]
                    )

    ship_package(zips.sparkSession)
    schema = "zip_id bigint, file_path string, piece bigint, records_before bigint, body string, damaged boolean"
    # A file's chunks are consecutive within a partition, so subtracting the index gives each the first chunk's ID.
    id_exprs = (
        "monotonically_increasing_id() - piece AS file_id",
        "string(zip_id) AS archive_name",
    )
    return materialize(
        zips.mapInArrow(extract_archives, schema).selectExpr(*id_exprs, "*"),
        CSV_CHUNK_BYTES,
    )


def _is_intact(archive: zipfile.ZipFile, member: zipfile.ZipInfo) -> bool:
    """Validate a member with a full read before emitting its data, as the checksum is only verified at EOF."""
    try:
        with archive.open(member) as file:
            while file.read(CSV_CHUNK_BYTES):
                pass
    except _ARCHIVE_READ_ERRORS:
        return False
    return True


def _iter_csv_chunks(
    file: BinaryIO, size: int = CSV_CHUNK_BYTES
) -> Iterator[tuple[int, str]]:
    """Yield one or more ``(records_before, text)`` chunks of a CSV file, each starting with the header."""
    body = file.read(size) + file.readline()
    records_before = 0
    while next_chunk := file.read(size) + file.readline():
        yield records_before, body.decode(errors="replace")
        lines = _iter_lines_in_range(io.BytesIO(body))
        header = next(lines, "")
        body = f"\ufeff{header}\r\n".encode() + next_chunk
        records_before = records_before + sum(1 for _ in lines)
    yield records_before, body.decode(errors="replace")


def is_run_file(suffix: str) -> Column:
    return col("file_path").endswith(suffix) & col("file_path").contains("/")


def get_latest_files(members: DataFrame, suffix: str) -> DataFrame:
    """Return the latest version of each run file matching ``suffix``, with its ``folder`` and run key."""
    latest = (
        members.filter(is_run_file(suffix))
        .groupBy("archive_name", "file_path")
        .agg(expr("max(file_id) file_id"))
    )
    return latest.selectExpr(
        "*",
        "regexp_extract(file_path, '(?s)^(.*)/') AS folder",
        "split_part(file_path, '/', 1) AS machine",
        "split_part(file_path, '/', 2) AS dataset",
    )


def pair_files(members: DataFrame) -> DataFrame:
    """Join the latest version of each label file to the latest signal file in its folder, dropping unmatched files."""
    join_keys = ["archive_name", "folder"]
    signals = (
        get_latest_files(members, SIGNAL_SUFFIX)
        .groupBy(*join_keys)
        .agg(F.max("file_id").alias("signal_file_id"))
    )
    pairs = get_latest_files(members, LABEL_SUFFIX).join(signals, join_keys)
    return pairs.selectExpr(
        "file_id AS label_file_id",
        "signal_file_id",
        *join_keys,
        "file_path",
        *RUN_KEY_COLUMNS,
    )


def read_signal_files(members: DataFrame, files: DataFrame | None = None) -> DataFrame:
    """Read typed records from signal ``files`` (file ID and run key), defaulting to the latest version of each."""
    files = get_latest_files(members, SIGNAL_SUFFIX) if files is None else files
    records = _read_records(
        members.filter(is_run_file(SIGNAL_SUFFIX)), files, SIGNAL_HEADERS
    )
    return coerce_numbers(records, list(SIGNAL_HEADERS))


def read_label_files(members: DataFrame, files: DataFrame | None = None) -> DataFrame:
    """Read typed records from label ``files``, defaulting to the latest version of each. Unknown labels become null."""
    files = get_latest_files(members, LABEL_SUFFIX) if files is None else files
    records = _read_records(
        members.filter(is_run_file(LABEL_SUFFIX)), files, LABEL_HEADERS
    )
    typed = coerce_numbers(records, ["start_s", "end_s", "label", *PARAMETERS])
    return typed.withColumn(
        "label", when(col("label").isin(*LABEL_NAMES), col("label").try_cast("int"))
    )


def _read_records(
    members: DataFrame, files: DataFrame, headers: Mapping[str, str]
) -> DataFrame:
    """Read the requested columns as strings, with each record's ``line_no``. Missing or empty values become null.

    Spark's CSV reader assumes one column order for all files. Here the order varies, so each chunk resolves
    column positions from its own file's header. Chunking also lets a large file be parsed in parallel.
    """
    selected = join_with_auto_broadcast(
        members, materialize(files.select(*_FILE_COLUMNS)), ["file_id"]
    )
    chunks = (
        _chunk_inline_bodies(selected)
        if "body" in members.columns
        else _read_file_chunks(selected)
    )
    with_positions = (
        chunks.repartition("file_id", "first_line")
        .withColumn("names", csv_fields(lower("header")))
        .withColumn(
            "wanted", string_array(header.lower() for header in headers.values())
        )
        .withColumn(
            "positions",
            expr("transform(wanted, name -> int(array_position(names, name)) - 1)"),
        )
    )
    fields = with_positions.select(
        "*", posexplode_outer("lines").alias("offset", "line")
    ).select(
        *_FILE_COLUMNS,
        expr("first_line + offset AS line_no"),
        "positions",
        csv_fields(col("line")).alias("fields"),
    )
    column_exprs = (
        f"nullif(get(fields, positions[{i}]), '') AS {name}"
        for i, name in enumerate(headers)
    )
    return fields.selectExpr("file_id", "line_no", *RUN_KEY_COLUMNS, *column_exprs)


def _chunk_inline_bodies(members: DataFrame) -> DataFrame:
    """Split the ``body`` column into chunks of non-empty lines."""
    lines = array_remove(
        F.split(regexp_replace("body", r"^\x{FEFF}", ""), r"\r?\n|\r\z"), ""
    )
    first_lines_expr = (
        f"if(size(lines) > 1, sequence(1L, size(lines) - 1, {LINES_PER_CHUNK}), NULL)"
    )
    starts = members.withColumn("lines", lines).selectExpr(
        "*", f"explode({first_lines_expr}) AS first_line"
    )
    chunk_expr = f"slice(lines, int(first_line) + 1, {LINES_PER_CHUNK}) AS lines"
    offset = "records_before" if "records_before" in members.columns else "0"
    return starts.selectExpr(
        *_FILE_COLUMNS,
        "lines[0] AS header",
        f"{offset} + first_line AS first_line",
        chunk_expr,
    )


def _read_file_chunks(members: DataFrame) -> DataFrame:
    """Read files and zip members into chunks of non-empty lines, holding at most one chunk in memory."""

    def iter_chunks(
        member: dict, header: str | None, records: Iterator[str]
    ) -> Iterator[pa.RecordBatch]:
        metadata = {**{name: member[name] for name in _FILE_COLUMNS}, "header": header}
        first_line = member["lines_before"] or 1
        for i, chunk in enumerate(batched(records, LINES_PER_CHUNK)):
            yield pa.RecordBatch.from_pylist(
                [
                    {
                        **metadata,
                        "first_line": first_line + i * LINES_PER_CHUNK,
                        "lines": chunk,
                    }
                ]
            )

    def read_byte_ranges(
        file: BinaryIO, splits: list[dict]
    ) -> Iterator[pa.RecordBatch]:
        header = next(_iter_lines_in_range(file), None)
        for split in splits:
            lines = _iter_lines_in_range(file, split["start"], split["end"])
            yield from iter_chunks(
                split,
                header,
                lines if split["lines_before"] else islice(lines, 1, None),
            )

    def read_zip_members(
        file: BinaryIO, splits: list[dict]
    ) -> Iterator[pa.RecordBatch]:
        with zipfile.ZipFile(file) as archive:
            for split in splits:
                lines = _iter_lines_in_range(
                    io.BufferedReader(
                        archive.open(archive.infolist()[split["member_no"]])
                    )
                )
                yield from iter_chunks(split, next(lines, None), lines)

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for uri, group in groupby(
            (row for batch in batches for row in batch.to_pylist()), itemgetter("uri")
        ):
            with io.BufferedReader(open_file(uri)) as file:
                splits = list(group)
                yield from (
                    read_byte_ranges
                    if splits[0]["member_no"] is None
                    else read_zip_members
                )(file, splits)

    ranges, num_partitions = _split_byte_ranges(members)
    schema = "file_id bigint, machine string, dataset string, header string, first_line bigint, lines array<string>"
    partitioned = ranges.repartition(
        num_partitions, "file_id", "start"
    ).sortWithinPartitions("uri", "member_no")
    return partitioned.mapInArrow(read_partition, schema)


def _split_byte_ranges(members: DataFrame) -> tuple[DataFrame, int]:
    """Split members into byte ranges (``start``, ``end``, ``lines_before``) and return them with a partition count."""

    def count_lines(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for split in (row for batch in batches for row in batch.to_pylist()):
            with io.BufferedReader(open_file(split["uri"])) as file:
                line_count = sum(
                    1 for _ in _iter_lines_in_range(file, split["start"], split["end"])
                )
            yield pa.record_batch(
                {
                    "file_id": [split["file_id"]],
                    "start": [split["end"]],
                    "lines": [line_count],
                }
            )

    ship_package(members.sparkSession)
    starts_expr = f"explode(sequence(0, greatest(size - 1, 0), {RANGE_BYTES})) AS start"
    starts = members.selectExpr(*_FILE_COLUMNS, "uri", "member_no", "size", starts_expr)
    ranges = materialize(starts.withColumn("end", col("start") + RANGE_BYTES))
    # The listing is tiny relative to the data, so base parallelism on the file count. One archive spans many tasks.
    target_partitions = ranges.selectExpr(
        f"count(*) div {FILES_PER_TASK} + count_if(end < size)"
    ).first()[0]
    num_partitions = min(
        max(members.sparkSession.sparkContext.defaultParallelism, target_partitions),
        MAX_TASKS,
    )
    non_final_ranges = ranges.filter("end < size").repartition(
        num_partitions, "file_id", "start"
    )
    counts = non_final_ranges.mapInArrow(
        count_lines, "file_id bigint, start bigint, lines bigint"
    )
    lines_before = (
        F.sum("lines")
        .over(Window.partitionBy("file_id").orderBy("start"))
        .alias("lines_before")
    )
    return (
        ranges.join(
            counts.select("file_id", "start", lines_before),
            ["file_id", "start"],
            "left",
        ),
        num_partitions,
    )


def _iter_lines_in_range(
    file: BinaryIO, start: int = 0, end: float = math.inf
) -> Iterator[str]:
    """Yield the non-empty lines that start within a byte range, stripping line endings and the byte-order mark."""
    file.seek(max(start - 1, 0))
    position = start - 1 + len(file.readline()) if start else 0
    while position < end and (raw := file.readline()):
        line = (
            raw.decode("utf-8" if position else "utf-8-sig", "replace")
            .removesuffix("\n")
            .removesuffix("\r")
        )
        position += len(raw)
        if line:
            yield line
