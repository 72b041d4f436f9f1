import sys
import zipfile
from collections import Counter
from pathlib import Path
from types import SimpleNamespace
from urllib.parse import urlparse

import pyarrow as pa
import pytest
from pyspark.sql.functions import lit, spark_partition_id

from kerfwise import session
from kerfwise.operators import layout
from kerfwise.operators.layout import (
    MAX_FAN_OUT,
    CogroupInput,
    join_salted,
    join_with_auto_broadcast,
    materialize,
    tiled_cogroup,
    union_all,
)
from kerfwise.queries.matrices import segment_dataset
from kerfwise.queries.process import life_dataset
from kerfwise.session import (
    run_concurrently,
    new_folder,
    scratch_space,
    get_shared_folder,
)
from kerfwise.sources import batches, files
from kerfwise.sources.batches import BatchTable
from kerfwise.sources.files import exists
from tests.support import settings


def test_auto_broadcast_respects_size_threshold(spark, monkeypatch):
    monkeypatch.setattr(layout, "MAX_BROADCAST_BYTES", 20_000)
    df = spark.range(10, numPartitions=1)
    narrow_df = materialize(df)
    wide_df = materialize(
        df.selectExpr("id", "transform(sequence(1, 999), i -> rand()) x")
    )
    joined_dfs = [
        join_with_auto_broadcast(spark.range(99), right_df, ["id"])
        for right_df in (narrow_df, wide_df)
    ]
    assert [
        "broadcast" in str(joined_df._jdf.queryExecution().analyzed())
        for joined_df in joined_dfs
    ] == [True, False]


def test_salted_join_spreads_hot_key_across_partitions_without_aqe(spark, monkeypatch):
    monkeypatch.setattr(layout, "MAX_BROADCAST_BYTES", 0)
    with settings(
        spark,
        {
            "spark.sql.adaptive.enabled": "false",
            "spark.sql.autoBroadcastJoinThreshold": "-1",
        },
    ):
        skewed_df = spark.range(3200, numPartitions=32).selectExpr("id div 9999 AS id")
        partition_sizes = (
            join_salted(skewed_df, materialize(spark.range(5)), ["id"])
            .groupBy(spark_partition_id())
            .count()
            .collect()
        )
    assert (
        sum(size for _, size in partition_sizes) == 3200
        and max(size for _, size in partition_sizes) <= 1000
    )


def test_union_all_aligns_different_schemas_by_column_name(spark):
    union_df = union_all([spark.sql("SELECT 1 a, 2 b"), spark.sql("SELECT 3 c, 4 a")])
    assert union_df.collect() == [(1, 2, None), (4, None, 3)]


def test_tiled_cogroup_bounds_tile_size_and_covers_each_pair_once(spark):
    def collect_tile_ids(left: pa.Table, right: pa.Table) -> pa.Table:
        return pa.table(
            [[left["id"].to_pylist()], [right["id"].to_pylist()]], schema=output_schema
        )

    output_schema = pa.schema(
        {"left": pa.list_(pa.int64()), "right": pa.list_(pa.int64())}
    )
    hot_group_size = 10 * (MAX_FAN_OUT + 2)
    left_df = spark.range(hot_group_size + 5).selectExpr(
        "id", f"if(id < {hot_group_size}, 0, id - {hot_group_size} + 1) AS group"
    )
    right_df = spark.range(22).selectExpr("id", "if(id < 20, 0, id * 7 - 139) AS group")
    cogroup_inputs = (CogroupInput(df, ["id"], lit(0.1)) for df in (left_df, right_df))
    tiles = tiled_cogroup(
        *cogroup_inputs,
        ["group"],
        collect_tile_ids,
        "left array<bigint>, right array<bigint>",
    ).collect()
    pair_counts = Counter(
        (a, b) for tile in tiles for a in tile.left for b in tile.right
    )
    assert pair_counts == Counter(
        [(a, b) for a in range(hot_group_size) for b in range(20)]
        + [(hot_group_size, 20)]
    )
    assert max(len(side) for tile in tiles for side in tile) < 30


def test_materialize_writes_to_shared_folder(spark):
    assert (
        urlparse(get_shared_folder(spark)).path
        in materialize(spark.range(3)).inputFiles()[0]
    )


def test_package_is_shipped_to_executors_via_shared_folder(spark, monkeypatch):
    def get_sys_path(_) -> list[str]:
        return sys.path

    monkeypatch.setattr(session, "_is_single_machine", lambda _: False)
    monkeypatch.setattr(session, "_shipped_contexts", set())
    session.ship_package(spark)
    (archive_path,) = {
        path
        for path in spark.sparkContext.range(1).flatMap(get_sys_path).collect()
        if "/code-" in path
    }
    with zipfile.ZipFile(archive_path) as archive:
        assert "kerfwise/learning/network.py" in archive.namelist()


def test_cluster_without_shared_folder_raises():
    spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_folder(SimpleNamespace(conf={}, sparkContext=spark_context))


def test_scratch_space_deletes_only_its_own_tables(spark):
    outer_df = materialize(spark.range(3))
    with scratch_space(spark):
        (scratch_df,) = run_concurrently(spark, lambda: materialize(spark.range(3)))
        scratch_file = scratch_df.inputFiles()[0]
        assert exists(spark, scratch_file)
    assert not exists(spark, scratch_file)
    assert outer_df.count() == 3 and "scratch" not in new_folder(spark, "later")


@pytest.mark.parametrize("prepare", [segment_dataset, life_dataset])
def test_dataset_preparation_cleans_up_intermediate_tables(spark, odd_tables, prepare):
    work_dir = Path(urlparse(materialize(spark.range(1)).inputFiles()[0]).path).parents[
        1
    ]
    paths_before = set(work_dir.iterdir())
    dataset = prepare(spark, odd_tables)
    assert set(work_dir.iterdir()) - paths_before == {
        Path(urlparse(dataset.folder).path)
    }


def test_batch_writes_are_idempotent_and_visible_only_after_commit(spark, tmp_path):
    def make_batch_df(value: str):
        return spark.sql(
            f"SELECT explode(array(1, {len(value)})) AS key, '{value}' AS value"
        )

    def crash(*_) -> None:
        raise OSError("planned crash")

    table = BatchTable(spark, str(tmp_path), key=["key"])
    table.write(2, make_batch_df("old"))
    with pytest.MonkeyPatch.context() as patch, pytest.raises(
        OSError, match="planned crash"
    ):
        patch.setattr(batches, "write_json", crash)
        table.write(10, make_batch_df("interrupted"))
    assert table.last_batch() == 2 and table.read().count() == 2
    table.write(10, make_batch_df("newer"))
    table.write(10, make_batch_df("repeated"))
    assert sorted(table.latest().collect()) == [
        (1, "newer", 10),
        (3, "old", 2),
        (5, "newer", 10),
    ]


@pytest.mark.parametrize("key", [(), ("key",)])
def test_storage_calls_do_not_grow_with_batch_count(spark, tmp_path, monkeypatch, key):
    calls_by_batch = Counter()
    original_locate = files.locate
    monkeypatch.setattr(batches, "PARTS_PER_MERGE", 3)
    monkeypatch.setattr(
        files,
        "locate",
        lambda *args: calls_by_batch.update([batch_id]) or original_locate(*args),
    )
    table = BatchTable(spark, str(tmp_path), key, partition_by=["side"])
    expected = []
    for batch_id in range(20):
        expected.append((batch_id % 4, "left", batch_id))
        assert (
            table.write(
                batch_id, spark.sql(f"SELECT {batch_id % 4} AS key, 'left' AS side")
            ).collect()
            == expected[-1:]
        )
    assert len({calls_by_batch[batch_id] for batch_id in range(1, 20)}) == 1
    assert len({Path(file).parent for file in table.read().inputFiles()}) == 4
    assert sorted((table.latest() if key else table.read()).collect()) == sorted(
        expected[-4:] if key else expected
    )
