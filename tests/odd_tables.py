"""Small versions of all input tables, covering the edge cases that occur in real data.

All values are synthetic, including the malformed file contents and the operator-entered text.
"""

from datetime import datetime, timedelta
from math import inf, nan
from pathlib import Path
from random import Random

from kerfwise.domain import (
    CHANNELS,
    MEASUREMENTS,
    PARAMETER_KEYS,
    PARAMETERS,
    REQUEST_MEASUREMENTS,
    SIGNAL_FEATURES,
)
from tests.support import append_input_file

NON_NUMERIC_VALUES = [None, "", " ", "UNAVAILABLE", "NaN", "inf", "-Infinity"]
NON_NUMERIC_VALUES += ["12,5", "3d", "0x1p3", "1e999", "1e", ".", "7\n"]
START = datetime(2025, 3, 9, 2, 30, 0, 999_999)


def _make_rows(columns: str, *rows: tuple) -> list[dict]:
    return [dict(zip(columns.split(), row)) for row in rows]


def _make_requests(rows: list[dict]) -> list[dict]:
    """Assign request IDs in reverse arrival order, add timestamps with ties, and duplicate two requests."""
    requests = [
        {"request_id": 100 - i, "received_at": START + timedelta(seconds=i // 2), **row}
        for i, row in enumerate(rows)
    ]
    return requests + requests[:2]


def signal_samples(rng: Random) -> list[dict]:
    def make_channel_value(channel: str) -> str | None:
        if channel == "zmdisp":
            return "0.1"
        if channel == "ymarms" or rng.random() < 0.2:
            return rng.choice(NON_NUMERIC_VALUES)
        return rng.choice(["{:.3f}", " {:.1f} ", "{:+.2e}", "{:.0f}."]).format(
            rng.gauss(5, 3)
        )

    times = [*(i / 2 for i in range(60)), 3.0, 3.0, None, nan, -0.0, 1e15, inf]
    runs = [(machine, "d1") for machine in ("a1", "a2", "b", "p", "unlisted")] + [
        ("a1", "only samples")
    ]
    rows = [
        {
            "machine": machine,
            "dataset": dataset,
            "time_s": time,
            **{channel: make_channel_value(channel) for channel in CHANNELS},
        }
        for machine, dataset in runs
        for time in times
    ]
    rng.shuffle(rows)
    rows = [{"sample_id": i - 100, **row} for i, row in enumerate(rows)]
    return rows + rows[:25]


def cut_labels(rng: Random) -> list[dict]:
    bounds = [
        (0, 3),
        (3, 7),
        (3, 7),
        (5, 12),
        (12, 12.5),
        (13, 20),
        (20, 29),
        (-inf, inf),
        (29, 1e18),
    ]
    bounds += [(7, 7), (7.1, 7.2), (9, 4), (None, 5), (1, None), (nan, 5), (1, nan)]
    runs = [(machine, "d1") for machine in ("a1", "a2", "b", "p", "unlisted")] + [
        ("a1", "only labels")
    ]
    rows = [
        {
            "machine": machine,
            "dataset": dataset,
            "start_s": start,
            "end_s": end,
            "label": (0, 1, 1, 0, 2, 0, 0, 0, 1)[i % 9] if machine != "b" else 0,
            "direction": rng.choice(["UP", "DOWN", "UP", "DOWN", "up", "UP ", None]),
            **{
                name: rng.choice(["2", " 1.5 ", "1e3", "4", "5", "6", "tbd", None])
                for name in PARAMETERS
            },
        }
        for machine, dataset in runs
        for i, (start, end) in enumerate(bounds)
    ]
    return [{"segment_id": 7 * i - 20, **row} for i, row in enumerate(rows)]


def archive_files() -> list[dict]:
    signals = "time,Watt,unused,watt,SMARMS\n" + "".join(
        f"{i / 2},{i * i},x,-1,{i % 3}\n" for i in range(12)
    )
    labels = 'start,end,label,direction,N,Tool\n0,2,0,UP,100,"a, ""b"""\n2,5.5,1.0,DOWN , 7 ,""\n9,10,2\n0,1,3\n1,x,0\n'
    return _make_rows(
        "file_id archive_name file_path body",
        (1, "one.zip", "m/d/rec_mtc.csv", "time,watt\n0,1\n"),
        (9, "one.zip", "m/d/rec_mtc.csv", signals),
        (3, "one.zip", "m/d/old_mtc.csv", "time\n5\n"),
        (4, "one.zip", "m/d/label.csv", labels),
        (
            5,
            "one.zip",
            "m/d/draft_label.csv",
            '\ufeff"END",Start,Label,tool\r\n\r\n3,0,2,x,surplus\r\n4,1,1,"cut, of',
        ),
        (6, "one.zip", "m/d/LABEL.CSV", labels),
        (7, "one.zip", "m/d/rec_mtc.csv.bak", signals),
        (8, "one.zip", "m/d/film.mp4", None),
        (10, "one.zip", "m/d/retake/label.csv", labels),
        (11, "one.zip", "label.csv", labels),
        (12, "one.zip", "mtc.csv", signals),
        (13, "two.zip", "m/d/label.csv", labels),
        (
            14,
            "two.zip",
            "m/d/mtc.csv",
            '\n\nsmarms,time\r\n"1",0\r\n \r\nNaN,1\r\n3,1\r\n4\r\n,,,\r\n',
        ),
        (15, "two.zip", "n/e/label.csv", "start,end,label\n"),
        (16, "two.zip", "n/e/mtc.csv", signals),
        (17, "two.zip", "n/f/label.csv", labels),
        (18, "two.zip", "n/f/mtc.csv", None),
        (19, "two.zip", "n/label.csv", labels),
        (20, "two.zip", "n/mtc.csv", signals),
        (21, "two.zip", "o/g/mtc.csv", ""),
    )


def process_readings(rng: Random) -> list[dict]:
    def sample_measurement(mean: float) -> float | None:
        return (
            rng.choice([None, nan, inf, -inf, 1e9])
            if rng.random() < 0.2
            else rng.gauss(mean, mean / 5)
        )

    return [
        {
            "udi": 3 * i - 5,
            "product_id": rng.choice(
                ["b", "a", "", None, ' Ø "x", y ', "two\nlines", "back\\slash", "#1"]
            ),
            "product_type": rng.choice(["L", "L", "M", "H", "l", "H ", "X", "", None]),
            **dict(
                zip(MEASUREMENTS, map(sample_measurement, (300, 310, 1500, 40, 220)))
            ),
            "machine_failure": int(i < 2),
        }
        for i in range(72)
    ]


def status_requests(rng: Random) -> list[dict]:
    params = [(key, 2.0) for key in PARAMETER_KEYS]
    signals = [(name, rng.gauss(5, 3)) for name in SIGNAL_FEATURES]
    return _make_rows(
        "direction params signals",
        ("UP", params, signals),
        ("down", params[::-1], [("extra", 1.0), *signals[::-1]]),
        ("UP ", [*params, ("extra", 1e300)], signals),
        (None, params, signals),
        ("UP", None, [("extra", nan)]),
        ("UP", [], []),
        ("UP", params[:2], [*signals, ("extra", -inf)]),
        ("UP", [*params[1:], ("n", 1.0)], signals),
        ("UP", params, [(signals[0][0], None), *signals[1:]]),
        ("", params, signals[:100] + signals[102:]),
    )


def life_requests() -> list[dict]:
    product_type_rows = [
        (name, 300.25, 310.0, 1500.0, 40.0)
        for name in ("L", "l", "H ", "", None, "X", "m")
    ]
    invalid_rows = [
        ("L", None, nan, 1.0, 1.0),
        ("L", 1.0, nan, 1.0, 1.0),
        ("L", 1.0, 1.0, -inf, 1.0),
    ]
    outlier_row = ("H", -5.0, 9e9, 1e30, 1e30)
    return _make_rows(
        " ".join(["product_type", *REQUEST_MEASUREMENTS]),
        *product_type_rows,
        *invalid_rows,
        outlier_row,
    )


KNOWLEDGE_ENTRIES = _make_rows(
    "entry_id status keywords cause solution",
    ("e1", "正常切削", "steady sharp edge", None, "carry on"),
    ("e2", "加工异常", "Load\tHIGH\u3000chatter", "dull edge, 🔧 𩵋", None),
    ("e10", "刀具缺陷", "崩刃 chipped edge", "", "change the tool"),
    ("E3", "刀具缺陷", "崩刃 chipped edge", "", "the same text again"),
    ("e4", None, "quirk", None, 'say "none"\n'),
    ("e5", None, " ", None, "not searchable"),
)
QUERIES = [
    "edge",
    " \u3000HIGH\u00a0load\n",
    "刀具崩刃",
    "zzz",
    "quirk",
    "🔧𩵋 a",
    "",
    "\u2003\t",
    None,
    "edge zzz edge",
]


def model_outcomes() -> list[dict]:
    rows = _make_rows(
        "model_name true_label predicted_label true_rul predicted_rul",
        *[
            ("forest", *pair)
            for pair in [(0, 0), (0, 0), (0, 7), (1, 0), (2, 2), (None, 1), (1, None)]
        ],
        ("Forest", 1, 1),
        ("unjudged", None, 2),
        *[
            ("line", None, None, *pair)
            for pair in [
                (9, -3),
                (80, 49.999),
                (70, 50),
                (1, 300.125),
                (5, nan),
                (inf, 4),
            ]
        ],
        *[("flat", None, None, 0.1, prediction) for prediction in (0.1, 0.375, inf)],
        *[("exact", None, None, 0.1, 0.1)] * 3,
        ("once", None, None, 3.0, 4.0),
    )
    return [{"outcome_id": i, **row} for i, row in enumerate(rows)]


def write_edge_case_tables(tables_dir: Path) -> None:
    rng = Random(5)
    sites = {
        "a1": "lab_a",
        "a2": "lab_a",
        "b": "lab_b",
        "p": "plant",
        "Unlisted": "plant",
        "c": "Plant",
        "d": None,
    }
    texts = [entry["keywords"] for entry in KNOWLEDGE_ENTRIES] + QUERIES
    log_rows = [
        {
            "log_id": 3 * i - 9,
            "ts": f"2025-01-0{rng.randint(1, 3)}T08:00:0{i % 10}.5",
            "kind": kind,
        }
        for i, kind in enumerate(rng.choices(["rul", "status", "Rul"], k=120))
    ]
    diagnosis_rows = [(text, rng.choice([None, 1, 10])) for text in QUERIES] + [
        ("edge", 0),
        ("", 11),
        (None, -1),
    ]
    rows_by_table = {
        "signal_samples": signal_samples(rng),
        "cut_labels": cut_labels(rng),
        "machines": _make_rows("machine site", *sites.items()),
        "archive_files": archive_files(),
        "process_readings": process_readings(rng),
        "status_requests": _make_requests(status_requests(rng)),
        "life_requests": _make_requests(life_requests()),
        "diagnosis_requests": _make_requests(
            _make_rows("query_text top_k", *diagnosis_rows)
        ),
        "knowledge_entries": KNOWLEDGE_ENTRIES,
        "prediction_log": log_rows,
        "model_outcomes": model_outcomes(),
        "documents": _make_rows("doc_id text", *enumerate(texts)),
        "benchmark": _make_rows("item_id text", *enumerate([*QUERIES, "ЖЖ"])),
    }
    for table_name, rows in rows_by_table.items():
        append_input_file(tables_dir, table_name, rows)
