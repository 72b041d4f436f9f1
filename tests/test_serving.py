"""Tests for model serving and prediction logging."""

from datetime import datetime
from threading import Event

import pytest

from kerfwise.domain import LABEL_NAMES
from kerfwise.operators.layout import create_local_dataframe
from kerfwise.plans.prediction_log import (
    PredictionLog,
    get_latest_records,
    summarize_latest,
)
from kerfwise.queries import archives_sql, requests, requests_sql, streams
from kerfwise.queries.models import train_status_forest
from kerfwise.sources.files import read_json, write_json
from kerfwise.sources.tables import read_table
from tests.support import assert_same_rows, macro_f1, r_squared, run_sql, table

pytestmark = pytest.mark.usefixtures("small_ensembles")


@pytest.fixture(scope="module", params=["tables", "odd_tables"])
def folder(request) -> str:
    return request.getfixturevalue(request.param)


@pytest.fixture(scope="module")
def statuses(spark, folder):
    return requests.score_status_requests(spark, folder)


@pytest.fixture(scope="module")
def lives(spark, folder):
    return requests.score_life_requests(spark, folder)


def test_each_request_is_scored_or_rejected_with_reason(folder, statuses, lives):
    for kind, scored_df, prediction_column in [
        ("status", statuses, "label"),
        ("rul", lives, "rul"),
    ]:
        select = "SELECT request_id, reject_reason, reject_reason IS NULL AS answered"
        expected = run_sql(
            folder,
            f"{select} FROM ({requests_sql.REQUEST_VALIDATION_SQL}) WHERE kind = '{kind}'",
        )
        actual = scored_df.selectExpr(
            "request_id",
            "reject_reason",
            f"{prediction_column} IS NOT NULL AS answered",
        )
        assert_same_rows(actual, expected)


def test_prediction_fields_are_consistent(statuses, lives):
    for row in statuses.where("reject_reason IS NULL").collect():
        assert row.label_name == LABEL_NAMES[row.label] and sum(
            row.probabilities.values()
        ) == pytest.approx(1)
        assert (
            row.confidence
            == row.probabilities[row.label_name]
            == max(row.probabilities.values())
        )
    for row in lives.where("reject_reason IS NULL").collect():
        assert row.rul == round(row.rul, 2) >= 0 and row.life_fraction == min(
            1, row.rul / 253
        )
        assert row.warning == (row.rul < 50) or row.rul == 50


def test_streaming_scoring_matches_batch_scoring(spark, folder, statuses, lives):
    for query, batch_df in [
        (streams.stream_status_scoring, statuses),
        (streams.stream_life_scoring, lives),
    ]:
        streamed_df = query(spark, folder)
        assert_same_rows(
            streamed_df,
            batch_df.where("reject_reason IS NULL").select(*streamed_df.columns),
            tolerance=0,
        )


def test_request_service_logs_each_accepted_request_exactly_once(
    spark, folder, statuses, lives
):
    log = {
        row[:2]: row for row in streams.stream_request_service(spark, folder).collect()
    }
    accepted = (
        run_sql(folder, requests_sql.REQUEST_VALIDATION_SQL)
        .to_pandas()
        .query("reject_reason.isna()")
    )
    assert sorted(log) == sorted(zip(accepted.kind, accepted.request_id))
    assert sorted(row.log_id for row in log.values()) == list(
        range(1, len(accepted) + 1)
    )
    for row in (
        statuses.where("label >= 0")
        .join(read_table(spark, folder, "status_requests"), "request_id")
        .collect()
    ):
        record = log["status", row.request_id]
        assert record.input_summary.startswith(f"方向={row.direction} 参数=")
        assert (record.result_text, record.confidence) == (
            f"{row.label_name}({row.label})",
            row.confidence,
        )
    for row in (
        lives.where("rul >= 0")
        .join(read_table(spark, folder, "life_requests"), "request_id")
        .collect()
    ):
        record = log["rul", row.request_id]
        assert (
            record.ts == row.received_at.isoformat(timespec="seconds")
            and record.confidence is None
        )
        assert record.input_summary.startswith(
            f"Type={'M' if row.product_type is None else row.product_type} 空气温度="
        )
        assert float(
            record.result_text.removeprefix("RUL=").removesuffix(" min")
        ) == pytest.approx(row.rul, abs=0.056)


def test_most_predictions_are_normal_and_anomalies_have_higher_vibration(spark, tables):
    requests_df = read_table(spark, tables, "status_requests").selectExpr(
        "request_id", "signals['smarms__std'] AS spread"
    )
    scored_df = requests.score_status_requests(spark, tables).where("label >= 0")
    results = scored_df.join(requests_df.distinct(), "request_id").toPandas()
    mean_stddev = results.groupby("label").spread.mean()
    assert (
        len(results) >= 100
        and 0.6 <= (results.label == 0).mean() <= 0.95
        and mean_stddev[1] > mean_stddev[0]
    )


@pytest.mark.parametrize(
    "steps", [("segment_dataset", "status_service"), ("life_dataset", "life_service")]
)
def test_services_score_unmodified_example_requests(spark, tables, steps):
    dataset, service = (getattr(requests, step)(spark, tables) for step in steps)
    examples = dataset.example_requests()
    assert (
        service.answer(service.accepted(examples))
        .where("result_text IS NOT NULL")
        .count()
        == examples.count()
        >= 5
    )


def test_service_round_trip_logs_every_prediction(spark, tables):
    results = requests.service_round_trip(spark, tables).toPandas()
    logged = results.dropna(subset="log_id")
    diagnosis, life, status = (group for _, group in logged.groupby("kind"))
    assert sorted(logged.log_id) == list(
        range(1, len(logged) + 1)
    ) and diagnosis.log_id.tolist() == [len(logged)]
    assert {*status.split, *life.split} == {"test"} and len(logged) > 0.98 * (
        results.split == "test"
    ).sum()
    assert macro_f1(status.true_value, status.served_value) > 0.5
    assert r_squared(life.true_value, life.served_value) > 0.55
    assert (
        not results.duplicated(["kind", "source_id"]).any()
        and results[results.log_id.isna()].served_value.isna().all()
    )


def test_service_round_trip_runs_training_and_preparation_concurrently(
    spark, tables, monkeypatch
):
    def fake_segment_dataset(*_):
        wait_results.append(training_started.wait(timeout=20))
        raise InterruptedError

    def fake_saved_model(_):
        training_started.set()
        raise InterruptedError

    life_dataset = requests.life_dataset(spark, tables)
    training_started = Event()
    wait_results = []
    monkeypatch.setattr(requests, "life_dataset", lambda *_: life_dataset)
    monkeypatch.setattr(requests, "segment_dataset", fake_segment_dataset)
    monkeypatch.setattr(requests, "saved_model", fake_saved_model)
    with pytest.raises(InterruptedError):
        requests.service_round_trip(spark, tables)
    assert wait_results == [True]


def test_condition_monitor_matches_training_job_predictions(spark, tables):
    actual = streams.stream_condition_monitor(spark, tables).drop("n_points")
    expected = train_status_forest(spark, tables).selectExpr(
        *actual.columns[:-1], "greatest(p0, p1, p2) confidence"
    )
    assert_same_rows(actual, expected)


def test_predicted_rul_decreases_as_temperature_difference_increases(spark, tables):
    service = requests.life_service(spark, tables)
    accepted_df = service.accepted(
        read_table(spark, tables, "life_requests").distinct()
    )
    results = service.answer(accepted_df).join(accepted_df, "request_id").toPandas()
    assert (
        results.rul.rank().corr((results.process_temp_k - results.air_temp_k).rank())
        < -0.6
    )


def test_flagged_requests_get_advice_for_predicted_condition(spark, tables):
    rows = requests.advise_flagged_requests(spark, tables).collect()
    advice = {row[1]: row[2:] for row in rows}
    assert (
        len(rows) >= 100
        and 0.05 <= sum(row.label > 0 for row in rows) / len(rows) <= 0.4
    )
    assert advice.keys() == {0, 1, 2} and advice[0] == ([], [], [])
    service = requests.diagnosis_service(spark, tables)
    for label in (1, 2):
        hits = (
            service.ask(LABEL_NAMES[label])
            .select("entry_id", "cause", "solution")
            .collect()
        )
        assert len(hits) == 3 and list(zip(*advice[label])) == hits
    with pytest.raises(ValueError, match="blank_query"):
        service.ask(" ")


def test_segments_replayed_as_requests_match_direct_predictions(spark, tables):
    results = requests.replay_test_segments(spark, tables).toPandas()
    served = results[results.accepted]
    assert (
        0.8 < results.accepted.mean() < 1
        and (served.direct_label != served.served_label).sum() <= 1
    )
    assert macro_f1(results.label, results.direct_label) > 0.75


def test_labelled_and_unlabelled_archive_segments_are_classified(spark, tables):
    usable_sql = """
        SELECT i.file_id, i.line_no, i.label FROM pairs JOIN intervals i ON i.file_id = label_file_id
        JOIN signals s ON s.file_id = signal_file_id AND time_s BETWEEN start_s AND end_s
        GROUP BY ALL HAVING count(*) >= 2"""
    classified = requests.classify_archive_segments(spark, tables).toArrow()
    assert_same_rows(
        classified.select(range(3)),
        run_sql(tables, f"{archives_sql.WITH_FILES} {usable_sql}"),
    )
    labelled = classified.to_pandas().dropna()
    assert (
        len(labelled) < len(classified)
        and macro_f1(labelled.label, labelled.predicted) > 0.6
    )


def answers(spark, *request_ids):
    rows = [
        ("rul", i, datetime(2025, 3, 1, 0, 0, 59 - i), "asked", "answered", None)
        for i in request_ids
    ]
    display_schema = "input_summary string, result_text string, confidence double"
    return create_local_dataframe(
        spark,
        rows,
        f"kind string, request_id bigint, received_at timestamp_ntz, {display_schema}",
    )


def test_log_append_is_idempotent_and_assigns_consecutive_ids(spark, tmp_path):
    log = PredictionLog(spark, str(tmp_path))
    for request_ids in [(), (1, 2), (1, 2), ()]:
        log.append(answers(spark, *request_ids))
    previous_commits = read_json(spark, f"{tmp_path}/_commits.json")
    log.append(answers(spark, 2, 3, 4))
    expected = [(1, 2), (2, 1), (3, 4), (4, 3)]
    assert sorted(log.read().select("log_id", "request_id").collect()) == expected
    # Simulate the last append crashing just before it commits.
    write_json(spark, f"{tmp_path}/_commits.json", previous_commits)
    assert log.read().count() == 2
    log.append(answers(spark, 2, 3, 4))
    assert sorted(log.read().select("log_id", "request_id").collect()) == expected


def test_history_handles_empty_log_and_rejects_out_of_range_limits(spark):
    empty_df = table(spark, "prediction_log", [])
    assert (
        get_latest_records(empty_df, 500).collect()
        == summarize_latest(empty_df).collect()
        == []
    )
    for limit in (-1, 0, 501):
        with pytest.raises(ValueError, match="between 1 and 500"):
            get_latest_records(empty_df, limit)
