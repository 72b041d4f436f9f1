import json

import pytest

from kerfwise.cli import main
from kerfwise.domain import PARAMETER_KEYS, SIGNAL_FEATURES

pytestmark = pytest.mark.usefixtures("small_ensembles")


def test_commands_run_end_to_end(spark, odd_tables, tmp_path, capsys):
    def run(*arguments: str) -> str:
        main(["--home", str(tmp_path), "--tables", odd_tables, *arguments])
        return capsys.readouterr().out

    run("prepare-segments", "--split", "by_machine")
    run("prepare-life")
    manifest = json.loads((tmp_path / "datasets" / "manifest.json").read_bytes())
    assert manifest["datasets"].keys() == {"segments", "process"}
    run("export", "rul", f"{tmp_path}/csv")
    assert (
        spark.read.csv(f"{tmp_path}/csv/matrix", header=True)
        .select("udi", "power_z")
        .count()
        == 72
    )
    run("train", "status", "--no-tune", "--rows-per-class", "5")
    run("train", "rul", "--stop-after", "0")
    assert [path.name for path in (tmp_path / "models" / "rul").iterdir()] == ["trials"]
    run("train", "rul", "--model", "network")
    assert run("examples", "rul").count("example_no") == 5
    run("serve")
    history = run("history")
    assert all(text in history for text in ("RUL=", "方向=down", "未匹配"))
    run("serve")
    assert run("history") == history
    assert "change the tool" in run("diagnose", "刀具崩刃", "--top-k", "2")
    for _ in range(2):
        run("diagnose", "qqqq")
    assert run("history").count("qqqq") == 2
    request = {
        "direction": "UP",
        "params": dict.fromkeys(PARAMETER_KEYS, 7),
        "signals": {},
    }
    (tmp_path / "bare.json").write_text(json.dumps(request))
    (tmp_path / "cut.json").write_text(
        json.dumps(request | {"signals": dict.fromkeys(SIGNAL_FEATURES, 1)})
    )
    with pytest.raises(SystemExit, match="missing_signal s_axis_load__mean"):
        run("classify", f"{tmp_path}/bare.json")
    assert "confidence" in run("classify", f"{tmp_path}/cut.json")
    assert "life_fraction" in run(
        "estimate", "300", "310", "1234", "40", "--product-type", "H"
    )
    recent_history = run("history", "--limit", "2")
    assert (
        '方向=UP 参数={"N":7.0' in recent_history
        and "Type=H 空气温度=300.0 转速=1234" in recent_history
    )
    run("watch", "conditions")
    assert (
        spark.read.parquet(f"{tmp_path}/conditions/verdicts")
        .select("segment_id", "predicted")
        .count()
        > 0
    )


def test_export_respects_site_and_machine_split_assignments(
    spark, odd_tables, tmp_path
):
    common_args = ["--home", str(tmp_path), "--tables", odd_tables]
    split_args = [
        "--split",
        "by_machine",
        "--sites",
        "lab_a=train",
        "lab_b=test",
        "--machines",
        "p=val",
    ]
    main([*common_args, "prepare-segments", *split_args, "--balance"])
    for _ in range(2):
        main([*common_args, "export", "status", f"{tmp_path}/csv"])
    matrix_df, balanced_df = (
        spark.read.csv(f"{tmp_path}/csv/{name}", header=True)
        for name in ("matrix", "balanced")
    )
    site_splits_df = matrix_df.join(
        spark.read.parquet(f"{odd_tables}/machines.parquet"), "machine"
    ).select("site", "split")
    assert set(site_splits_df.dropna().collect()) == {
        ("lab_a", "train"),
        ("lab_b", "test"),
        ("plant", "val"),
    }
    assert matrix_df.count() == matrix_df.select("segment_id").distinct().count()
    feature_cols = [name for name in matrix_df.columns if "__" in name]
    assert balanced_df.columns == [
        *feature_cols,
        "label",
        "split",
        "row_no",
        "synthetic",
    ]
    assert "'p': 'val'" in (tmp_path / "datasets" / "manifest.json").read_text()


@pytest.mark.parametrize(
    ("arguments", "written"),
    [
        (["watch", "archives"], "archives/runs/batches=0to0"),
        (["watch", "segments"], "segments/table/batches=0to0"),
        (["watch", "totals"], "totals/table/batches=0to0"),
        (["merge-delivery", "4"], "feature-store/features/batches=4to4"),
    ],
)
def test_incremental_commands_write_output_tables(
    spark, odd_tables, tmp_path, arguments, written
):
    main(["--home", str(tmp_path), "--tables", odd_tables, *arguments])
    assert spark.read.parquet(f"{tmp_path}/{written}").count() > 0


def test_missing_upstream_output_exits_with_clear_error(spark, tmp_path):
    with pytest.raises(SystemExit, match="datasets/rul/scaler.json does not exist"):
        main(["--home", str(tmp_path), "train", "rul"])
