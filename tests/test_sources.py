"""Tests for the file sources. All file contents are synthetic, and some are deliberately corrupted."""

import io
import json
import zipfile
from math import inf

import pytest

from kerfwise.plans.segment_matrix import prepare_archives
from kerfwise.queries import archives as archive_queries
from kerfwise.sources import archives, knowledge
from kerfwise.sources.manifest import ManifestEntry, read_manifest, upsert_entry
from kerfwise.sources.process_csv import HEADERS, read_process_csv, write_process_csv
from tests.odd_tables import KNOWLEDGE_ENTRIES, archive_files
from tests.support import assert_same_rows, append_input_file, settings, table

LONG_FILE = {
    "file_id": 99,
    "archive_name": "one.zip",
    "file_path": "m/lång run/mtc.csv",
    "body": "watt,time\n"
    + "".join(f"{-i},{i}\n\n" for i in range(1, 2 * archives.LINES_PER_CHUNK + 2)),
}
# Runs with hidden paths or empty files, which Spark's built-in file listing would skip.
HIDDEN_OR_EMPTY_SIGNALS = {
    "m/_x": "time\n1",
    "m/.x": "time\n2",
    "_m/5%41": "time\n3",
    "m/e": "",
}
HIDDEN_OR_EMPTY_FILES = [
    {
        "file_id": 100 + 2 * run_index + file_index,
        "archive_name": "one.zip",
        "file_path": f"{folder}/{name}",
        "body": body,
    }
    for run_index, (folder, signal) in enumerate(HIDDEN_OR_EMPTY_SIGNALS.items())
    for file_index, (name, body) in enumerate(
        [("mtc.csv", signal), ("_label.csv", "start,end,label\n0,9,1")]
    )
]


def assert_same_runs(actual_df, expected_df) -> None:
    pair_dfs = [
        archives.pair_files(members_df).select("file_path", "machine", "dataset")
        for members_df in (actual_df, expected_df)
    ]
    assert_same_rows(*pair_dfs)
    assert {row.dataset for row in pair_dfs[0].collect()} >= {"_x", ".x", "5%41", "e"}
    for reader in (archives.read_signal_files, archives.read_label_files):
        assert_same_rows(
            reader(actual_df).drop("file_id"), reader(expected_df).drop("file_id")
        )


@pytest.mark.filterwarnings("ignore:Duplicate name")
def test_reading_zip_archives_matches_archive_files_table(spark, tmp_path):
    files = sorted(
        [*archive_files(), LONG_FILE, *HIDDEN_OR_EMPTY_FILES],
        key=lambda file: file["file_id"],
    )
    for file in files:
        with zipfile.ZipFile(
            tmp_path / f"a b {file['archive_name']}", "a", zipfile.ZIP_DEFLATED
        ) as archive:
            archive.writestr(file["file_path"], file["body"] or "")
    actual_df = archives.list_members(spark, str(tmp_path))
    expected_df = table(spark, "archive_files", files)
    assert_same_runs(actual_df, expected_df)


def test_reading_directory_tree_matches_archive_files_table(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(archives, "RANGE_BYTES", 5000)
    files = [
        file
        for file in [*archive_files(), LONG_FILE, *HIDDEN_OR_EMPTY_FILES]
        if file["archive_name"] == "one.zip"
    ]
    for file in files:
        (tmp_path / file["file_path"]).parent.mkdir(parents=True, exist_ok=True)
        (tmp_path / file["file_path"]).write_bytes((file["body"] or "").encode())
    actual_df = archives.list_members(spark, f"{tmp_path}/")
    expected_df = table(spark, "archive_files", files)
    assert_same_runs(actual_df, expected_df)


def test_byte_ranges_of_any_size_yield_each_line_exactly_once():
    file = io.BytesIO("\ufeff\nh\r\n\n刀具,1\r\nb\n\n\nlast".encode())
    for range_size in range(1, 40):
        lines = [
            line
            for start in range(0, 40, range_size)
            for line in archives._iter_lines_in_range(file, start, start + range_size)
        ]
        assert lines == ["h", "刀具,1", "b", "last"]


def test_intake_report_handles_corrupt_zips(spark, tmp_path):
    zip_buffer = io.BytesIO()
    with zipfile.ZipFile(zip_buffer, "w") as archive:
        archive.writestr("m/d/mtc.csv", "time\n1\n2\n3\n")
        archive.writestr("m/d/label.csv", "start,end,label\n1,2,0\n2,3,1\n3,4,1\n")
        archive.writestr("m/d/film.mp4", "intact film")
    valid_zip = zip_buffer.getvalue()
    variants = [
        valid_zip,
        valid_zip.replace(b"intact", b"broken"),
        valid_zip.replace(b"time", b"tame"),
        valid_zip[:-30],
        b"",
        None,
    ]
    rows = [
        {"zip_id": i, "archive_name": "a", "content": variant}
        for i, variant in enumerate(variants)
    ]
    append_input_file(tmp_path, "archive_zips", rows)
    report = sorted(archive_queries.zip_intake_report(spark, str(tmp_path)).collect())
    assert [row[2:] for row in report] == [
        (3, 0, 2),
        (3, 0, 2),
        (3, 1, 0),
        (0, 0, 0),
        (0, 0, 0),
        (0, 0, 0),
    ]


@pytest.mark.parametrize(
    "method",
    [zipfile.ZIP_STORED, zipfile.ZIP_DEFLATED, zipfile.ZIP_BZIP2, zipfile.ZIP_LZMA],
)
def test_corrupt_member_does_not_affect_others_for_any_compression_method(
    spark, method
):
    zip_buffer = io.BytesIO()
    with zipfile.ZipFile(zip_buffer, "w", method) as archive:
        archive.writestr("m/d/mtc.csv", LONG_FILE["body"])
        archive.writestr("m/d/label.csv", "start,end,label")
    corrupt_zip = (
        zip_buffer.getvalue()[:60] + b"\xff" * 40 + zip_buffer.getvalue()[100:]
    )
    members_df = archives.unpack_zips(
        table(spark, "archive_zips", [{"zip_id": 1, "content": corrupt_zip}])
    )
    assert members_df.select("body", "damaged").collect() == [
        ("", True),
        ("start,end,label", False),
    ]


def test_csv_chunks_of_any_size_repeat_header_and_yield_each_record_once():
    content = "\ufeff\n\nh\r\n\n刀具,1\r\n\ufeffb\n\n\nlast".encode()
    for chunk_size in range(1, 40):
        records = []
        for record_offset, body in archives._iter_csv_chunks(
            io.BytesIO(content), chunk_size
        ):
            lines = list(archives._iter_lines_in_range(io.BytesIO(body.encode())))
            assert record_offset == len(records) and lines[:1] in ([], ["h"])
            records += lines[1:]
        assert records == ["刀具,1", "\ufeffb", "last"]


@pytest.mark.filterwarnings("ignore:Duplicate name")
def test_large_member_is_unpacked_in_chunks_unless_its_tail_is_corrupt(spark, tmp_path):
    zip_buffer = io.BytesIO()
    body = "note,time\r\n" + "".join(f"{'刀' * 300},{i}\r\n\n" for i in range(1, 4001))
    with zipfile.ZipFile(zip_buffer, "w") as archive:
        archive.writestr("m/d/mtc.csv", body[: len(body) // 2])
        archive.writestr("m/d/mtc.csv", body)
        archive.writestr("m/d/label.csv", "start,end,label\n1,2,0\n3999,4000,1\n")
    variants = [
        zip_buffer.getvalue(),
        zip_buffer.getvalue().replace(b",4000\r", b",4001\r"),
    ]
    rows = [
        {"zip_id": i, "archive_name": "a", "content": variant}
        for i, variant in enumerate(variants)
    ]
    members_df = archives.unpack_zips(table(spark, "archive_zips", rows))
    assert (
        members_df.selectExpr("max(octet_length(body))").first()[0]
        < archives.CSV_CHUNK_BYTES + 1000
    )
    records_df = archives.read_signal_files(members_df).select("line_no", "time_s")
    assert sorted(records_df.collect()) == [(i, i) for i in range(1, 4001)]
    append_input_file(tmp_path, "archive_zips", rows)
    report = sorted(archive_queries.zip_intake_report(spark, str(tmp_path)).collect())
    assert [row[2:] for row in report] == [(3, 0, 2), (3, 1, 0)]


def test_lines_are_numbered_across_chunks(spark):
    records_df = archives.read_signal_files(
        table(spark, "archive_files", [LONG_FILE])
    ).select("line_no", "time_s", "watt")
    assert sorted(records_df.collect()) == [
        (i, i, -i) for i in range(1, 2 * archives.LINES_PER_CHUNK + 2)
    ]


def test_prepare_archives_skips_unrelated_zip_members(spark, tmp_path):
    path = tmp_path / "runs.zip"
    with zipfile.ZipFile(path, "w") as archive:
        archive.writestr("m/d/film.mp4", "intact film")
        archive.writestr(
            "m/d/mtc.csv", "time,watt\n" + "".join(f"{i},{i * i}\n" for i in range(40))
        )
        archive.writestr(
            "m/d/label.csv",
            "start,end,label\n"
            + "".join(f"{i},{i + 3},{i // 30}\n" for i in range(40)),
        )
    # Corrupt the video so that any attempt to read it fails checksum validation.
    path.write_bytes(path.read_bytes().replace(b"intact film", b"broken film"))
    dataset = prepare_archives(spark, str(path), f"{tmp_path}/dataset", balance=True)
    assert (dataset.matrix.count(), dataset.table("gaps").count()) == (39, 1)
    class_counts_df = dataset.table("balanced").groupBy("label", "split").count()
    assert sorted(class_counts_df.collect()) == [(0, "train", 22), (1, "train", 22)]


def test_special_characters_round_trip_through_csv(spark, tmp_path):
    texts = [
        ' Ø "x", y ',
        "two\nlines",
        "a\r\nb\rc",
        "back\\",
        '\\"',
        "#1",
        " ",
        '""',
        "null",
        "\t",
    ]
    rows = [
        {"udi": i, "product_id": text, "air_temp_k": 0.1 + 0.2}
        for i, text in enumerate(texts)
    ]
    missing_values_row = {"udi": -1, "product_id": "", "wear_min": inf}
    path = f"{tmp_path}/csv"
    write_process_csv(
        table(spark, "process_readings", [*rows, missing_values_row]), path
    )
    assert_same_rows(
        read_process_csv(spark, path),
        table(spark, "process_readings", [*rows, {"udi": -1}]),
        0,
    )


def test_csv_columns_are_resolved_by_header_and_missing_column_raises(spark, tmp_path):
    headers = list(HEADERS.values())
    values = ["1", "L-1", "L", "298.1", "308.6", "1551", "42.8", "oops", "0"]
    (tmp_path / "plain.csv").write_text(f"{','.join(headers)}\n{','.join(values)}\n")
    (tmp_path / "öther [1] 5%.csv").write_text(
        f"\ufeff{','.join(headers[::-1])},TWF\r\n{','.join(values[::-1])},9\r\n"
    )
    assert (
        read_process_csv(spark, str(tmp_path)).collect()
        == [(1, "L-1", "L", 298.1, 308.6, 1551, 42.8, None, 0)] * 2
    )
    (tmp_path / "short.csv").write_text(",".join(headers[:-1]))
    with pytest.raises(ValueError, match="short.csv lacks .*Machine failure"):
        read_process_csv(spark, str(tmp_path))


def test_csv_without_multiline_values_is_read_in_multiple_partitions(spark, tmp_path):
    expected_df = table(
        spark,
        "process_readings",
        [{"udi": i, "product_id": 'a "b", c'} for i in range(3000)],
    ).coalesce(1)
    assert not write_process_csv(expected_df, f"{tmp_path}/csv")
    assert write_process_csv(
        table(spark, "process_readings", [{"product_type": "a\nb"}]),
        f"{tmp_path}/broken",
    )
    with settings(spark, {"spark.sql.files.maxPartitionBytes": "10k"}):
        actual_df = read_process_csv(spark, f"{tmp_path}/csv")
        assert actual_df.rdd.getNumPartitions() > 4
        assert_same_rows(actual_df, expected_df)


@pytest.mark.parametrize(
    ("rows", "volumes"), [(KNOWLEDGE_ENTRIES, 1), (KNOWLEDGE_ENTRIES, 3), ([], 1)]
)
def test_knowledge_base_round_trips_through_valid_json(spark, tmp_path, rows, volumes):
    entries_df = table(spark, "knowledge_entries", rows)
    output_dir = tmp_path / "knowledge"
    knowledge.write_knowledge_document(
        entries_df, str(output_dir), 'the "faults"', volumes
    )
    documents = [json.loads(path.read_bytes()) for path in output_dir.glob("part-*")]
    assert [document["description"] for document in documents] == [
        'the "faults"'
    ] * volumes
    assert all(
        None not in entry.values()
        for document in documents
        for entry in document["documents"]
    )
    assert_same_rows(
        knowledge.read_knowledge_document(spark, str(output_dir)), entries_df
    )


@pytest.mark.parametrize(
    ("count", "volumes", "files"),
    [(0, None, 1), (5, None, 1), (4000, None, 3), (4000, 1, 1)],
)
def test_knowledge_base_size_determines_default_file_count(
    spark, tmp_path, count, volumes, files
):
    text_exprs = (f"repeat('刀', 800) AS {name}" for name in knowledge.TEXT_FIELDS)
    entries_df = spark.range(count).selectExpr("string(id) AS entry_id", *text_exprs)
    output_dir = tmp_path / "knowledge"
    knowledge.write_knowledge_document(
        entries_df,
        str(output_dir),
        "faults",
        **({"volumes": volumes} if volumes else {}),
    )
    entry_counts = [
        len(json.loads(path.read_bytes())["documents"])
        for path in output_dir.glob("part-*")
    ]
    assert len(entry_counts) == files and max(entry_counts) <= 1.2 * count / files
    assert_same_rows(
        knowledge.read_knowledge_document(spark, str(output_dir)), entries_df
    )


def test_manifest_upsert_fully_replaces_only_the_matching_entry(spark, tmp_path):
    path = tmp_path / "manifest.json"
    for name, items in [
        ("a", {"rows": 1, "stale": 1}),
        ("b", {"rows": 2**60 + 1}),
        ("a", {"rows": 3}),
    ]:
        upsert_entry(spark, str(path), name, ManifestEntry(items, steps=["count"]))
    assert sorted(read_manifest(spark, str(path)).collect()) == [
        ("a", "rows", 3),
        ("b", "rows", 2**60 + 1),
    ]
    assert json.loads(path.read_bytes())["datasets"]["a"].keys() == {
        "updated",
        "items",
        "inputs",
        "outputs",
        "steps",
    }
