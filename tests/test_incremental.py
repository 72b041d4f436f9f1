"""Test streaming queries and incremental merges with out-of-order batches, restarts and injected crashes."""

from collections.abc import Callable
from pathlib import Path

import numpy as np
import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql.functions import expr, posexplode
from pyspark.sql.streaming import StreamingQuery

from kerfwise.operators import layout
from kerfwise.plans.feature_store import SegmentFeatureStore
from kerfwise.plans.prediction_log import PredictionLog
from kerfwise.plans.serving import ServiceDesk
from kerfwise.queries import requests, signals_sql, streams_sql
from kerfwise.queries.signals import load_segmentation
from kerfwise.sources.batches import BatchTable
from kerfwise.sources.tables import read_stream, read_table
from kerfwise.streaming import runner
from kerfwise.streaming.archive_ingest import ArchiveIngest
from kerfwise.streaming.condition_monitor import ConditionMonitor
from kerfwise.streaming.requests import serve_requests
from kerfwise.streaming.summaries import running_log_totals, running_segment_stats
from tests.support import assert_same_rows, append_input_file, run_sql

pytestmark = pytest.mark.usefixtures("small_ensembles")


def inject_crash_after_write(patch: pytest.MonkeyPatch, table_name: str) -> None:
    original_write = BatchTable.write

    def write_then_crash(self, batch, rows):
        written_df = original_write(self, batch, rows)
        if self.path.endswith(table_name):
            raise OSError("planned crash")
        return written_df

    patch.setattr(BatchTable, "write", write_then_crash)


def run_incrementally_with_crash(
    source_dir: str,
    input_dir: Path,
    table_names: list[str],
    start_query: Callable[[], StreamingQuery],
    crash_at: str,
    seed: int = 1,
):
    """Append the tables in three shuffled batches, restarting the stream for each. The second run crashes once."""
    tables = {name: run_sql(source_dir, f"FROM {name}") for name in table_names}
    for batch_index in range(3):
        for name, table in tables.items():
            append_input_file(
                input_dir,
                name,
                table.take(
                    np.random.default_rng(seed).permutation(len(table))[batch_index::3]
                ),
            )
        if batch_index == 1:
            with pytest.MonkeyPatch.context() as patch, pytest.raises(
                StreamingQueryException, match="planned crash"
            ):
                inject_crash_after_write(patch, crash_at)
                start_query().awaitTermination()
        start_query().awaitTermination()


@pytest.fixture(scope="module")
def services(spark, odd_tables):
    loaders = requests.status_service, requests.life_service, requests.diagnosis_service
    return [load(spark, odd_tables) for load in loaders]


@pytest.mark.parametrize("crash_at", ["rul/answers", "log"])
def test_requests_are_served_exactly_once_across_restarts(
    spark, odd_tables, tmp_path, services, crash_at
):
    stream_runner, batch_runner = (
        ServiceDesk(
            spark,
            f"{tmp_path}/{name}",
            services,
            PredictionLog(spark, f"{tmp_path}/{name}/log"),
        )
        for name in ("streamed", "at-once")
    )

    def start_query() -> StreamingQuery:
        return serve_requests(
            stream_runner,
            {s.kind: read_stream(spark, str(tmp_path), s.table) for s in services},
        )

    run_incrementally_with_crash(
        odd_tables,
        tmp_path,
        [service.table for service in services],
        start_query,
        crash_at,
    )
    batch_runner.handle(
        {
            service.kind: read_table(spark, odd_tables, service.table)
            for service in services
        },
        batch=0,
    )
    for service in services:
        assert_same_rows(
            *(
                service_runner.outcomes(service.kind).drop("batch")
                for service_runner in (stream_runner, batch_runner)
            )
        )
    assert_same_rows(
        *(
            service_runner.log.read().drop("log_id")
            for service_runner in (stream_runner, batch_runner)
        )
    )
    assert_same_rows(
        *(
            service_runner.log.read().select("log_id")
            for service_runner in (stream_runner, batch_runner)
        )
    )


@pytest.mark.parametrize("broadcast_bytes", [1 << 20, 0], ids=["broadcast", "salted"])
def test_segment_stats_include_late_samples(
    spark, odd_tables, tmp_path, monkeypatch, broadcast_bytes
):
    monkeypatch.setattr(layout, "MAX_BROADCAST_BYTES", broadcast_bytes)

    def build_summary():
        samples_df = read_stream(spark, str(tmp_path), "signal_samples")
        return running_segment_stats(
            samples_df, read_table(spark, odd_tables, "cut_labels"), f"{tmp_path}/stats"
        )

    run_incrementally_with_crash(
        odd_tables,
        tmp_path,
        ["signal_samples"],
        lambda: build_summary().start(),
        "table",
    )
    assert_same_rows(
        build_summary().read(), run_sql(odd_tables, signals_sql.CHANNEL_STATS_SQL)
    )


def test_streaming_predictions_converge_to_batch_predictions(
    spark, odd_tables, tmp_path, services
):
    monitor = ConditionMonitor(
        services[0].model,
        read_table(spark, odd_tables, "cut_labels"),
        f"{tmp_path}/monitor",
    )

    def start_query() -> StreamingQuery:
        return monitor.start(read_stream(spark, str(tmp_path), "signal_samples"))

    run_incrementally_with_crash(
        odd_tables, tmp_path, ["signal_samples"], start_query, "features"
    )
    predictions_df = monitor.read()
    assert_same_rows(
        predictions_df,
        services[0]
        .classify_segments(load_segmentation(spark, odd_tables))
        .select(*predictions_df.columns),
    )


def test_micro_batches_persisted_to_table_skip_staging_copy(
    spark, tmp_path, monkeypatch
):
    def process_batch(batch_id: int, batch_df) -> None:
        processed.append((batch_id, batch_df.columns, batch_df.count()))

    append_input_file(tmp_path, "machines", [{"machine": "m1"}, {"machine": "m2"}])
    stream_df = read_stream(spark, str(tmp_path), "machines")
    batch_table = BatchTable(spark, f"{tmp_path}/kept")
    processed = []
    monkeypatch.delattr(runner, "new_folder")
    runner.start_stream(
        stream_df, process_batch, f"{tmp_path}/stream", kept_in=batch_table
    ).awaitTermination()
    assert processed == [(0, stream_df.columns, 2)] and batch_table.read().count() == 2


def test_log_totals_include_late_records(spark, odd_tables, tmp_path):
    def build_summary():
        return running_log_totals(
            read_stream(spark, str(tmp_path), "prediction_log"), f"{tmp_path}/totals"
        )

    run_incrementally_with_crash(
        odd_tables,
        tmp_path,
        ["prediction_log"],
        lambda: build_summary().start(),
        "table",
    )
    assert_same_rows(
        build_summary().read(), run_sql(odd_tables, streams_sql.LOG_TOTALS_SQL)
    )


@pytest.mark.parametrize("seed", [1, 2])
def test_files_are_paired_and_replaced_regardless_of_arrival_order(
    spark, odd_tables, tmp_path, seed
):
    ingest = ArchiveIngest(spark, f"{tmp_path}/ingest")

    def start_query() -> StreamingQuery:
        return ingest.start(read_stream(spark, str(tmp_path), "archive_files"))

    run_incrementally_with_crash(
        odd_tables, tmp_path, ["archive_files"], start_query, "times", seed
    )
    assert_same_rows(ingest.read(), run_sql(odd_tables, streams_sql.CUTS_PER_RUN_SQL))


def test_late_batch_upserts_only_affected_segments(spark, odd_tables, tmp_path):
    samples_df = read_table(spark, odd_tables, "signal_samples")
    labels_df = read_table(spark, odd_tables, "cut_labels")
    is_late = expr("machine = 'p' AND time_s <=> 12.5")
    store = SegmentFeatureStore(spark, str(tmp_path))
    store.merge(1, samples_df.filter(~is_late), labels_df)
    with pytest.MonkeyPatch.context() as patch, pytest.raises(
        OSError, match="planned crash"
    ):
        inject_crash_after_write(patch, "samples")
        store.merge(3, samples_df.filter(is_late), labels_df)
    usable_count = len(run_sql(odd_tables, f"{signals_sql.WITH_SEGMENTS} FROM usable"))
    assert (
        store.read().count() == usable_count - 1
    ), "one segment has no second sample yet"
    for _ in range(2):
        store.merge(3, samples_df.filter(is_late), labels_df)
    expected_df = load_segmentation(spark, odd_tables).feature_vectors()
    assert_same_rows(
        *(
            df.select("segment_id", posexplode("features"))
            for df in (store.read(), expected_df)
        )
    )
    assert dict(store.read().groupBy("revision").count().collect()) == {
        1: usable_count - 2,
        3: 2,
    }
    with pytest.raises(ValueError, match="must rise"):
        store.merge(2, samples_df, labels_df)
