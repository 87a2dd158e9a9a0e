"""Small test tables of edge-case rows. All data, including the corrupted lines, is synthetic."""

import math
import random
from datetime import datetime, timedelta, timezone
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from flowloom.functions.cells import MISSING_WORDS
from flowloom.schema import (
    CATEGORIES,
    CLASS_METRICS,
    FEATURES,
    STANDARD_HEADERS,
    metric_column,
)

START_TIME = datetime(2025, 3, 3, tzinfo=timezone.utc)
EDGE_CASE_VALUES = [None, math.nan, math.inf, -math.inf, -0.0, 0.0]
FILE_NAMES = [
    f"{stem}_train.pcap.csv"
    for stem in (
        "Benign_after_DDoS",
        "MQTT-DDoS-Storm",
        "Net-DDoS-Echo",
        "Bench 2 DoS 50%+",
        "Recon-Süd_病棟",
        "Name_Spoofing_train.pcap.csv_copy",
        "net-ddos-echo",
        " Net-DoS",
        "Net-DoS",
    )
]
MODEL_NAMES = [
    *[
        f"{model} ({variant})"
        for model in ("SGD", "RF")
        for variant in ("Single", "CV Fold 1", "CV Fold 2", "CV Fold 3")
    ],
    "LSTM (CV Fold 1)",
    "RF  (CV Fold 1)",
    "RF (CV Fold 4) (retry)",
    "SGD (cv fold 5)",
    "RF-CV4",
    "GBT (Single)",
]
_TIMESTAMP = pa.timestamp("us", tz="UTC")


def write_edge_case_tables(folder: Path, seed: int = 7) -> None:
    """Write all eight tables to a folder as Parquet files, with rows in random order."""
    rng = random.Random(seed)
    files, lines = _make_captures(rng)
    tables = {
        "flows": _make_flows(rng),
        "incoming_flows": _make_incoming_flows(rng),
        "capture_files": files,
        "capture_lines": lines,
        "prepared_flows": _make_prepared_flows(rng),
        "predictions": _make_predictions(rng),
        "epoch_scores": _make_epoch_scores(rng),
        "model_results": _make_model_results(rng),
    }
    for name, table in tables.items():
        row_order = rng.sample(range(len(table)), len(table))
        pq.write_table(table.take(row_order), folder / f"{name}.parquet")


def _make_table(rows: list[list], **types: pa.DataType) -> pa.Table:
    return pa.Table.from_pylist(
        [dict(zip(types, row, strict=True)) for row in rows], pa.schema(types)
    )


def _make_feature_rows(
    rng: random.Random, count: int, protocols: list[float]
) -> list[list]:
    """Generate feature rows where about a third duplicate the first row and some duplicate other rows.

    Duplicates may swap null with NaN and 0.0 with -0.0.
    """
    generators = {
        "header_length": lambda: rng.choice(
            [-1.0, -7.0, 8e7, rng.lognormvariate(5, 3), rng.lognormvariate(5, 3)]
        ),
        "protocol_type": lambda: rng.choice([*protocols, round(rng.uniform(0, 18), 1)]),
        "duration": lambda: 1e6 + rng.random(),
        "rate": lambda: rng.choice([1, -1]) * 10 ** rng.uniform(-12, 12),
        "src_rate": lambda: rng.choice([1e39, 5e-324, rng.random(), rng.random()]),
        "iat": lambda: rng.gauss(1, 2),
        "covariance": lambda: float(rng.randrange(104)),
    }
    rows = []
    for _ in range(count):
        values = {
            name: generators.get(name, lambda: float(rng.randrange(4)))()
            for name in FEATURES
        }
        for name in (
            "header_length",
            "protocol_type",
            "rate",
            "iat",
            "number",
            "weight",
        ):
            if rng.random() < 0.08:
                values[name] = rng.choice(EDGE_CASE_VALUES)
        values.update(
            app_smtp=rng.choice([0.0, -0.0]),
            net_llc=0.1,
            radius=rng.choice([None, math.nan]),
        )
        random_value = rng.random()
        if rows and random_value < 0.45:
            original = rows[0] if random_value < 0.33 else rng.choice(rows)
            rows.append([_random_equivalent_value(rng, value) for value in original])
        else:
            rows.append(list(values.values()))
    return rows


def _random_equivalent_value(rng: random.Random, value: float | None) -> float | None:
    if value is None or math.isnan(value):
        return rng.choice([None, math.nan])
    return rng.choice([0.0, -0.0]) if value == 0 else value


def _make_flows(rng: random.Random) -> pa.Table:
    features = _make_feature_rows(rng, 600, [6.0, 17.0, 2.5, 3.5, -0.5, -1.5, 3e9])
    rows = [
        [7 * index - 900, rng.choice(FILE_NAMES), *values]
        for index, values in enumerate(features)
    ]
    rows.append([2**62, "Lonely_train.pcap.csv", *[None] * len(FEATURES)])
    rows += [
        [2**62 + 1 + i, FILE_NAMES[0], *[1.0 if j == i else None for j in range(45)]]
        for i in (2, 3)
    ]
    return _make_table(
        rows,
        flow_id=pa.int64(),
        source_file=pa.string(),
        **dict.fromkeys(FEATURES, pa.float64()),
    )


def _make_incoming_flows(rng: random.Random) -> pa.Table:
    timestamps = [
        None,
        START_TIME,
        START_TIME + timedelta(hours=1),
        START_TIME + timedelta(hours=1, microseconds=-1),
    ]
    timestamps += [
        START_TIME + timedelta(hours=60, minutes=31),
        datetime(1969, 12, 31, 23, 30, tzinfo=timezone.utc),
    ]
    features = _make_feature_rows(rng, 150, [6.0, 2.5, 47.0, 132.0])
    rows = [
        [index, rng.choice(FILE_NAMES), rng.choice(timestamps), *values]
        for index, values in enumerate(features)
    ]
    rows += rng.sample(rows, 20) + [rows[5]] * 60
    types = dict.fromkeys(FEATURES, pa.float64())
    return _make_table(
        rows,
        flow_id=pa.int64(),
        source_file=pa.string(),
        captured_at=_TIMESTAMP,
        **types,
    )


def _make_captures(rng: random.Random) -> tuple[pa.Table, pa.Table]:
    numeric = [
        "6",
        "6.0",
        "+6.",
        "0",
        "-0",
        ".5",
        "1e3",
        "1E+3",
        " 17 ",
        '"17"',
        '" 2.5 "',
        "inf",
        "-Infinity",
        "+INF",
    ]
    invalid = [
        "64d",
        "0x40",
        "1.2.3",
        "e5",
        "-",
        "nAn",
        "١٢",
        "1\t",
        "infinit",
        '"a,b"',
        '"say ""hi"""',
    ]
    invalid.append("9" * 9000 + "x")

    def make_cell() -> str:
        return rng.choice(
            rng.choices(
                [numeric, invalid, ["", " ", '""', '"NA"', *MISSING_WORDS]], [30, 1, 2]
            )[0]
        )

    def make_csv_lines(headers: list[str], count: int) -> list[str]:
        clean = [
            ",".join(str(rng.randrange(30)) for _ in headers) for _ in range(count)
        ]
        dirty = [",".join(make_cell() for _ in headers) for _ in range(count)]
        malformed = [
            clean[0] + ",",
            clean[0] + "," + clean[1],
            '1,"2',
            "1",
            "err",
            "   ",
            "",
            "," * (len(headers) - 1),
        ]
        return [
            ",".join(headers),
            *rng.sample(clean + dirty + malformed + dirty[:2], 2 * count + 10),
        ]

    standard_headers = list(STANDARD_HEADERS.values())
    contents = {
        f"a/{FILE_NAMES[0]}": make_csv_lines(standard_headers, 30),
        f"b Recon/{FILE_NAMES[1]}": [
            "",
            "  ",
            *make_csv_lines(rng.sample(standard_headers, len(standard_headers)), 10),
        ],
        f"b/{FILE_NAMES[2]}": make_csv_lines(
            [f'"{name}"' for name in standard_headers], 10
        ),
        f"b/{FILE_NAMES[3]}": make_csv_lines(
            [*standard_headers[2:-1], "Protocol", '"note, ""free"""', "iat"], 10
        ),
        f"b/{FILE_NAMES[4]}": make_csv_lines([*standard_headers[:-1], " Weight"], 10),
        f"b/{FILE_NAMES[5]}": make_csv_lines(
            ["IAT", "Rate", "IAT", "", "Protocol Type"], 10
        ),
        f"b/{FILE_NAMES[6]}": ["Rate,IAT", "1,2", "1.0,2e0", "x,2", "3"],
        f"c/{FILE_NAMES[6]}": ["IAT,Extra,Rate", "2,,1", '2,NA," x"', "2,,X", ",,3"],
        f"c/{FILE_NAMES[0]}": ["only,a,header"],
        f"c/{FILE_NAMES[1]}": make_csv_lines(standard_headers, 3),
        f"c/{FILE_NAMES[2]}": [],
        f"c/{FILE_NAMES[7]}": ["", " "],
        FILE_NAMES[8]: make_csv_lines(standard_headers, 4),
        "a/Loud_TRAIN.PCAP.CSV": make_csv_lines(standard_headers, 2),
        "a_train.pcap.csv/notes.txt": ["shift log", "nothing happened"],
    }
    hour_offsets = {
        f"c/{FILE_NAMES[0]}": 90,
        f"c/{FILE_NAMES[1]}": -5,
        f"c/{FILE_NAMES[2]}": 1,
        f"b/{FILE_NAMES[3]}": 80,
    }
    files = [
        [path, START_TIME + timedelta(hours=hour_offsets.get(path, 0))]
        for path in contents
    ]
    contents[f"unlisted/{FILE_NAMES[4]}"] = make_csv_lines(standard_headers, 2)
    lines = [
        [path, line_no, text]
        for path, file_lines in contents.items()
        for line_no, text in enumerate(file_lines, start=1)
    ]
    return (
        _make_table(files, file_path=pa.string(), modified_at=_TIMESTAMP),
        _make_table(
            lines, file_path=pa.string(), line_no=pa.int64(), line_text=pa.string()
        ),
    )


def _make_prepared_flows(rng: random.Random) -> pa.Table:
    rows = []
    for index, values in enumerate(_make_feature_rows(rng, 800, [6.0])):
        split = rng.choices(["train", "val", "test", "Train"], [14, 3, 3, 1])[0]
        category = rng.choice(
            [*CATEGORIES, *(["Unknown", "dos"] if split != "train" else [])]
        )
        indicators = [int(protocol == 6) for protocol in range(18)]
        if rng.random() < 0.05:
            indicators[rng.choice([0, 6])] = rng.choice([None, -1, 2])
        scaled = [value if value != 1e39 else 3e38 for value in values[2:]]
        rows.append(
            [
                3 * index,
                split,
                *scaled,
                category,
                rng.choice(["a", "A", "a ", "DoS"]),
                *indicators,
            ]
        )
    rows[0][1], rows[0][45] = "train", "Rare"
    return _make_table(
        rows,
        row_id=pa.int64(),
        split_name=pa.string(),
        **dict.fromkeys(FEATURES[2:], pa.float32()),
        category=pa.string(),
        attack_type=pa.string(),
        **{f"proto_{protocol}": pa.int8() for protocol in range(18)},
    )


def _make_predictions(rng: random.Random) -> pa.Table:
    labels = [*CATEGORIES[:3], *CATEGORIES[:3], "Unknown", "benign", None]
    rows = [
        [
            run_id,
            model,
            row_id,
            rng.choice(["Echo", "Probe", None]),
            rng.choice(labels),
            rng.choice([*labels, "Recon"]),
        ]
        for run_id in (1, 2)
        for model in MODEL_NAMES
        for row_id in rng.sample(range(40), rng.choice([1, 3, 25]))
    ]
    rows += [
        [3, "RF (CV Fold 1)", 1, "Echo", None, "DoS"],
        [3, "RF (CV Fold 2)", 1, "Echo", "DoS", "DoS"],
    ]
    rows += rng.sample(rows, 30) + [rows[0]] * 100
    string_fields = dict.fromkeys(
        ["attack_type", "true_category", "predicted_category"], pa.string()
    )
    return _make_table(
        rows,
        run_id=pa.int64(),
        model_name=pa.string(),
        row_id=pa.int64(),
        **string_fields,
    )


def _make_epoch_scores(rng: random.Random) -> pa.Table:
    invalid = [
        None,
        [],
        [0.5] * 5,
        [0.1] * 7,
        *[[0.2] * 5 + [value] for value in (None, math.nan, math.inf)],
    ]
    edge_cases = [
        [0.0] * 6,
        [0.1, 0.4, 0.4, 0.0, 0.0, 0.1],
        [2.0, -1.0, 0.0, 0.0, 0.0, 0.0],
        [-0.0, 0.0, -1, -1, -1, -1],
    ]

    def make_scores() -> list[float] | None:
        return (
            rng.choice(invalid + edge_cases)
            if rng.random() < 0.3
            else [rng.random() for _ in range(6)]
        )

    rows = [
        [
            training_id,
            epoch,
            row_id,
            rng.choice([*CATEGORIES, "Unknown"]),
            make_scores(),
        ]
        for training_id in range(12)
        for epoch in sorted(rng.sample(range(1, 16), rng.choice([1, 4, 12])))
        for row_id in range(rng.choice([1, 8]))
    ]
    fixed_scores = [[rng.random() for _ in range(6)] for _ in range(30)]
    rows += [
        [20, epoch, row_id, "DoS", scores]
        for epoch in range(1, 7)
        for row_id, scores in enumerate(fixed_scores)
    ]
    rows.append([21, 1, 1, "DoS", None])
    return _make_table(
        rows,
        training_id=pa.int64(),
        epoch_no=pa.int32(),
        row_id=pa.int64(),
        true_category=pa.string(),
        scores=pa.list_(pa.float32()),
    )


def _make_model_results(rng: random.Random) -> pa.Table:
    metrics = ["train_time_s", "inference_time_s", "macro_f1", "weighted_f1"]
    metrics += [
        metric_column(category, metric)
        for category in CATEGORIES
        for metric in CLASS_METRICS
    ]
    rows = [
        [
            experiment,
            model,
            *[
                rng.choice(EDGE_CASE_VALUES) if rng.random() < 0.15 else rng.random()
                for _ in metrics
            ],
        ]
        for experiment in range(4)
        for model in rng.choices(MODEL_NAMES, k=18)
    ]
    rows += [
        [4, f"{model} (CV Fold {fold})", *[0.7] * len(metrics)]
        for model in ("SGD", "RF")
        for fold in (1, 2, 3)
    ]
    rows += [[5, "RF (Single)", *[0.5] * len(metrics)], rows[0]]
    return _make_table(
        rows,
        experiment_id=pa.int64(),
        model_name=pa.string(),
        **dict.fromkeys(metrics, pa.float64()),
    )
