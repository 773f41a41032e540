"""Tests for table, route and file storage, including consistency after reruns and interrupted writes."""

import os
from datetime import timedelta
from pathlib import Path

import pytest
from pyspark.errors import PySparkException
from pyspark.sql.functions import col, lit, raise_error, when

from scanloom.operators.files import FileFilter, filter_files
from scanloom.scratch import materialize, temporary_tables
from scanloom.sinks import table as tables
from scanloom.sinks.files import write_files
from scanloom.sinks.routes import write_routes
from scanloom.sinks.table import Table
from scanloom.sources import folders
from scanloom.sources.folders import list_files, read_contents, scan_files
from scanloom.sources.lookups import load_lookups
from tests.builders import write_tree
from tests.support import at, collect_sorted_tuples

FILE_TREE = {
    "a.pdf": b"a",
    "empty.pdf": b"",
    "_under.pdf": b"u",
    "packed.gz": b"not really gzip",
    "sub/b c+é%20#[1]*:\t.pdf": b"b",
    "k=v/_d/.e/deep": b"d",
    ".hidden.pdf": b"h",
}


def create_key_value_df(spark, *rows):
    return spark.createDataFrame(rows, "key string, value int")


def snapshot_mtimes(directory: Path) -> dict:
    return {
        path: path.stat().st_mtime_ns for path in directory.rglob("*") if path.is_file()
    }


def test_failed_write_leaves_table_unchanged(spark, tmp_path):
    table = Table(spark, str(tmp_path / "t")).replace(
        create_key_value_df(spark, ("a", 1))
    )
    failing_df = create_key_value_df(spark, ("b", 2), ("c", 0)).withColumn(
        "value", when(col("value") > 0, 1).otherwise(raise_error("stop"))
    )
    for write in (table.replace, table.append):
        with pytest.raises(PySparkException):
            write(failing_df)
    assert (
        collect_sorted_tuples(table.read())
        == collect_sorted_tuples(spark.read.parquet(table.path))
        == [("a", 1)]
    )
    assert len(table.obsolete_folders()) == 3


@pytest.mark.parametrize("moves_made", range(7))
def test_interrupted_replace_never_mixes_old_and_new_rows(
    spark, tmp_path, monkeypatch, moves_made
):
    table = Table(spark, str(tmp_path))
    move_all = tables.move_all
    allowed_moves = iter(range(moves_made))
    table.replace(spark.range(0, 1, numPartitions=1))

    def move_until_interrupted(session, folder, moves):
        for move in moves:
            if next(allowed_moves, None) is None:
                raise InterruptedError
            move_all(session, folder, [move])

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(tables, "move_all", move_until_interrupted)
        table.replace(spark.range(1, 3, numPartitions=2))
    raw_parquet_rows = collect_sorted_tuples(
        spark.read.schema("id bigint").parquet(table.path)
    )
    assert raw_parquet_rows == [(0,)] or (0,) not in raw_parquet_rows
    assert (
        collect_sorted_tuples(table.read())
        == collect_sorted_tuples(spark.read.parquet(table.path))
        == ([(1,), (2,)] if moves_made else [(0,)])
    )


def test_replace_rejects_directory_with_unmanaged_data(spark, tmp_path):
    spark.range(3).write.parquet(str(tmp_path / "theirs"))
    with pytest.raises(FileExistsError):
        Table(spark, str(tmp_path / "theirs")).replace(spark.range(1))


def test_append_is_idempotent_per_label(spark, tmp_path):
    table = Table(spark, str(tmp_path))
    assert [
        table.append(create_key_value_df(spark, ("a", 1)), label)
        for label in ("x-1", "x-1", "x-2")
    ] == [True, False, True]
    table.compact()
    assert not table.append(create_key_value_df(spark, ("a", 1)), "x-1")
    assert collect_sorted_tuples(table.read()) == [("a", 1)] * 2


def test_upsert_replaces_all_rows_for_key_across_compactions(spark, tmp_path):
    table = Table(spark, str(tmp_path), key=("key",))
    table.append(create_key_value_df(spark, ("a", 1), ("a", 2), ("b", 3), (None, 4)))
    for update in (("a", 5), (None, 6)):
        table.append(create_key_value_df(spark, update))
        table.compact()
    existing_parts = set(table.parts())
    table.append(create_key_value_df(spark, ("c", 7)))
    assert (
        collect_sorted_tuples(table.read())
        == collect_sorted_tuples(spark.read.parquet(table.path))
        == [("a", 5), ("b", 3), ("c", 7), (None, 6)]
    )
    assert existing_parts < set(table.parts())


def test_replace_supersedes_all_earlier_appends(spark, tmp_path):
    table = Table(spark, str(tmp_path))
    for index in range(11):
        write = table.replace if index == 7 else table.append
        write(spark.range(index, index + 1, numPartitions=1))
    assert sorted(collect_sorted_tuples(table.read())) == [(7,), (8,), (9,), (10,)]


def test_write_routes_partitions_by_route_and_is_idempotent(spark, tmp_path):
    records_df = create_key_value_df(
        spark, ("ocr", 1), ("ocr", 2), ("original", 3), ("failure", 4)
    ).withColumnRenamed("key", "route")
    write_routes(records_df, str(tmp_path), drop=["original", "files"])
    write_result = write_routes(records_df, str(tmp_path), drop=["original", "files"])
    assert sorted(path.name for path in tmp_path.glob("[!_.]*")) == [
        "route=failure",
        "route=ocr",
    ]
    assert collect_sorted_tuples(
        spark.read.parquet(str(tmp_path)), "route", "value"
    ) == [("failure", 4), ("ocr", 1), ("ocr", 2)]
    assert collect_sorted_tuples(spark.read.parquet(str(tmp_path / "route=ocr"))) == [
        (1,),
        (2,),
    ]
    assert collect_sorted_tuples(write_result.report()) == [
        ("failure", 1, 0),
        ("files", 0, 0),
        ("ocr", 2, 0),
        ("original", 0, 1),
    ]
    assert write_routes(records_df.limit(0), str(tmp_path)).report().isEmpty()


def test_materialize_writes_to_checkpoint_dir(spark):
    (materialized_file,) = materialize(
        spark.range(1, numPartitions=1), "test"
    ).inputFiles()
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )
    assert checkpoint_dir.removeprefix("file:") in materialized_file


def test_temporary_tables_deletes_only_tables_created_in_context(spark):
    existing_df = materialize(spark.range(1, numPartitions=1), "test")
    with temporary_tables(spark):
        (temp_file,) = materialize(existing_df, "test").inputFiles()
    assert not Path(temp_file.removeprefix("file://")).exists()
    assert collect_sorted_tuples(existing_df) == [(0,)]


def test_scan_finds_all_visible_files_including_special_names(spark, tmp_path):
    input_dir = write_tree(tmp_path / "in box%41", FILE_TREE)
    visible_files = {
        path: content for path, content in FILE_TREE.items() if path != ".hidden.pdf"
    }
    assert (
        dict(collect_sorted_tuples(scan_files(spark, input_dir), "path", "content"))
        == visible_files
    )
    assert {
        path
        for (path,) in collect_sorted_tuples(
            list_files(spark, input_dir + "/", recursive=False), "path"
        )
    } == {path for path in FILE_TREE if "/" not in path}


def test_missing_directory_raises_and_missing_file_has_null_content(spark, tmp_path):
    with pytest.raises(PySparkException):
        list_files(spark, str(tmp_path / "nowhere"))
    listing_df = list_files(spark, write_tree(tmp_path, {"a": b"a"})).withColumn(
        "path", lit("gone")
    )
    assert collect_sorted_tuples(
        read_contents(listing_df, str(tmp_path)), "content"
    ) == [(None,)]


def test_scan_tolerates_cyclic_or_dangling_symlinks_and_non_utf8_names(spark, tmp_path):
    # The non-UTF-8 filename is synthetic test data.
    input_dir = write_tree(
        tmp_path, {"sub/a.pdf": b"a", os.fsdecode(b"caf\xe9.pdf"): b"latin"}
    )
    (tmp_path / "sub/up").symlink_to(tmp_path)
    (tmp_path / "dangling").symlink_to(tmp_path / "nowhere")
    assert collect_sorted_tuples(scan_files(spark, input_dir), "path", "content") == [
        (r"caf\xe9.pdf", None),
        ("sub/a.pdf", b"a"),
    ]


@pytest.mark.parametrize("recursive", [True, False])
def test_parallel_listing_of_large_directory_matches_single_task_listing(
    spark, tmp_path, monkeypatch, recursive
):
    # The non-UTF-8 filenames are synthetic test data.
    input_dir = write_tree(
        tmp_path,
        FILE_TREE | {os.fsdecode(b"%d\xe9" % size): b"x" * size for size in range(40)},
    )
    for link, target in {
        "up": tmp_path,
        "dangling": tmp_path / "nowhere",
        "alias": tmp_path / "a.pdf",
    }.items():
        (tmp_path / link).symlink_to(target)
    single_task_df = list_files(spark, input_dir, recursive)
    monkeypatch.setattr(folders, "OWN_NAMES", 1)
    parallel_df = list_files(spark, input_dir, recursive)
    assert collect_sorted_tuples(parallel_df) == collect_sorted_tuples(
        single_task_df
    ) and ("alias", 1) in collect_sorted_tuples(parallel_df, "path", "length")
    assert len(parallel_df.inputFiles()) >= len(single_task_df.inputFiles()) + min(
        2, spark.sparkContext.defaultParallelism
    )


def test_filters_files_using_only_listing_metadata(spark, tmp_path):
    input_dir = write_tree(tmp_path, FILE_TREE)
    os.utime(tmp_path / "a.pdf", (0, at("2024-03-01").timestamp()))
    listing_df = list_files(spark, input_dir)
    assert filter_files(listing_df, FileFilter(ignore_hidden=False)).count() == len(
        FILE_TREE
    )
    assert collect_sorted_tuples(
        filter_files(listing_df, FileFilter(min_age=timedelta(days=1))), "path"
    ) == [("a.pdf",)]
    assert collect_sorted_tuples(
        scan_files(spark, input_dir, where=FileFilter(max_size=0).keeps()), "path"
    ) == [("empty.pdf",)]


def test_loads_lookups_from_disk(spark, tmp_path):
    lookup_dir = write_tree(
        tmp_path, {"codes": "# note\r\nfr = fra\r\nfr=Boîte\r\n".encode(), "empty": b""}
    )
    assert collect_sorted_tuples(load_lookups(spark, lookup_dir)) == [
        ("codes", "fr", "Boîte", 3)
    ]


def test_write_files_never_overwrites_existing_files(spark, tmp_path):
    def write(*files):
        return write_files(
            spark.createDataFrame(files, "path string, content binary"), str(tmp_path)
        )

    assert write(*FILE_TREE.items()) == len(FILE_TREE)
    original_mtimes = snapshot_mtimes(tmp_path)
    assert {
        str(path.relative_to(tmp_path)): path.read_bytes() for path in original_mtimes
    } == FILE_TREE
    write(*FILE_TREE.items())
    for invalid_file in (("a.pdf", b"other"), ("../escape", b"")):
        with pytest.raises(PySparkException):
            write(invalid_file)
    assert snapshot_mtimes(tmp_path) == original_mtimes
