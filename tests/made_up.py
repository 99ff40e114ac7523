"""Synthetic input tables for tests. All values, names and malformed lines are fictional."""

import datetime as dt
import random
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from tests.support import day

NAN = float("nan")
HISTORY_DAYS = 190

_INT = pa.int32()
_LONG = pa.int64()
_DOUBLE = pa.float64()
_TEXT = pa.string()
_DATE = pa.date32()
_BASE_FIELDS = {"id": _LONG, "date": _DATE, "store_nbr": _LONG, "family": _TEXT}
_SALES_FIELDS = _BASE_FIELDS | {"sales": _DOUBLE, "onpromotion": _INT}
_TREE_PARAM_FIELDS = {"n_estimators": _INT, "max_depth": _INT, "learning_rate": _DOUBLE}

SCHEMAS = {
    "daily_sales": _SALES_FIELDS,
    "future_days": _BASE_FIELDS | {"onpromotion": _INT},
    "oil_prices": {"date": _DATE, "dcoilwtico": _DOUBLE},
    "holiday_events": {"date": _DATE, "kind": _TEXT, "description": _TEXT},
    "store_transactions": {"date": _DATE, "store_nbr": _LONG, "transactions": _LONG},
    "csv_lines": {"line_id": _LONG, "source": _TEXT, "file_name": _TEXT, "line": _TEXT},
    "sales_feed": {"delivery_id": _LONG, "received_at": pa.timestamp("us")}
    | _SALES_FIELDS,
    "member_predictions": {"id": _LONG}
    | {f"pred_{m}": _DOUBLE for m in ("xgb", "lgbm", "cat")},
    "run_log_files": {
        "file_id": _LONG,
        "file_name": _TEXT,
        "sep": _TEXT,
        "content": _TEXT,
    },
    "run_records": {"run_id": _LONG, "project": _TEXT, "model": _TEXT}
    | {"model_params": pa.struct(_TREE_PARAM_FIELDS | {"subsample": _DOUBLE})}
    | {
        "holdout_days": _INT,
        "cv_splits": _INT,
        "rmse": _DOUBLE,
        "mae": _DOUBLE,
        "smape": _DOUBLE,
    }
    | {"git": _TEXT, "notes": _TEXT, "cv_log_path": _TEXT},
    "tuning_trials": {
        "trial_id": _LONG,
        "study_id": _LONG,
        "trial_nbr": _INT,
        "status": _TEXT,
    }
    | _TREE_PARAM_FIELDS
    | {"min_child_weight": _DOUBLE, "subsample": _DOUBLE, "colsample_bytree": _DOUBLE}
    | {"fold_smape": pa.list_(_DOUBLE)},
    "events": {
        "event_id": _LONG,
        "ts": pa.timestamp("us"),
        "event_type": _TEXT,
        "value": _DOUBLE,
    },
    "store_forecasts": {"date": _DATE, "store_nbr": _LONG, "forecast": _DOUBLE},
    "family_forecasts": {
        "date": _DATE,
        "depot_id": _LONG,
        "family": _TEXT,
        "forecast": _DOUBLE,
    },
}


def write_rows(path, table_name, rows):
    """Write tuples to a single Parquet file using the named table's schema."""
    schema = pa.schema(SCHEMAS[table_name])
    Path(path).parent.mkdir(parents=True, exist_ok=True)
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    pq.write_table(pa.Table.from_pylist(records, schema), path)


def write_tables(data_dir, tables):
    """Write all input tables to ``data_dir``. Tables missing from ``tables`` are written empty."""
    for name in SCHEMAS:
        write_rows(Path(data_dir) / f"{name}.parquet", name, tables.get(name, []))
    return str(data_dir)


def make_edge_case_tables():
    """Build small input tables with date gaps, missing values, duplicates and near-identical names."""
    rng = random.Random(7)
    history = _generate_history(rng)
    return {
        "daily_sales": history,
        "future_days": _generate_future_days(rng),
        "oil_prices": _generate_oil_prices(rng),
        "holiday_events": [
            (day(n), None, "fair") for n in (-1, 30, 31, 31, 120, 170, 195, 400)
        ],
        "store_transactions": _generate_transactions(rng),
        "csv_lines": [
            (n, name, f"{name}.csv", line) for n, (name, line) in enumerate(_CSV_LINES)
        ],
        "sales_feed": _generate_feed(rng),
        "member_predictions": _generate_predictions(rng, history),
        "run_log_files": [
            (n, f"{n}.csv", sep, text) for n, (sep, text) in enumerate(_LOGS)
        ],
        "run_records": _generate_runs(rng),
        "tuning_trials": _generate_trials(rng),
        "events": _generate_events(rng),
    }


_ALL_DAYS = range(HISTORY_DAYS)

# (store, family, day offsets with a row, base sales). Some family names differ only in case,
# whitespace or Unicode normalization. The last two sort differently in code point and UTF-16 order.
_SERIES = [
    (1, "TEA", _ALL_DAYS, 40),
    (1, "Tea", [n for n in _ALL_DAYS if n % 11], 900),
    (1, "TEA ", range(0, HISTORY_DAYS, 2), 3),
    (1, 'PIES 9", ROUND', range(100), 15),
    (2, "TEA", _ALL_DAYS, 200),
    (2, "CRÈME", range(175, HISTORY_DAYS), 8),
    (2, "CRÈME", [5], 8),
    (2, "", _ALL_DAYS, 1),
    (10, "TEA", [*range(60), *range(185, HISTORY_DAYS)], 70),
    (10, "NA", range(50), 25),
    (3, "Ａ", _ALL_DAYS, 500),
    (3, "\U0001f375", range(0, HISTORY_DAYS, 9), 60),
]
_CONSTANT_SERIES = [(3, "007", 0.1), (4, "ZERO", 0.0), (4, "UNKNOWN", None)]


def _maybe_inject_edge_case(rng, value, edge_cases, probability):
    return rng.choice(edge_cases) if rng.random() < probability else value


def _add_duplicates(rng, rows):
    rows = rows + rng.sample(rows, len(rows) // 10)
    rng.shuffle(rows)
    return rows


def _generate_history(rng):
    rows = []
    for store, family, days, base_sales in _SERIES:
        for n in days:
            on_promotion = _maybe_inject_edge_case(rng, 0, [1, 4, None], 0.2)
            sales = base_sales * (
                1 + 0.3 * (n % 7 > 4) + 0.1 * (on_promotion or 0) + rng.gauss(0, 0.1)
            )
            sales = _maybe_inject_edge_case(
                rng, round(sales, 3), [0.0, 0.0, -2.0], 0.5 if base_sales < 5 else 0.01
            )
            sales = _maybe_inject_edge_case(rng, sales, [None, NAN], 0.006)
            rows.append((day(n), store, family, sales, on_promotion))
    for store, family, sales in _CONSTANT_SERIES:
        rows += [(day(n), store, family, sales, 0) for n in _ALL_DAYS]
    rng.shuffle(rows)
    return [(row_id, *row) for row_id, row in enumerate(rows)]


def _generate_future_days(rng):
    horizon = range(HISTORY_DAYS, HISTORY_DAYS + 10)
    days = {
        (store, family): list(horizon)
        for store, family, *_ in _SERIES[:9] + _CONSTANT_SERIES
    }
    days[1, "TEA"] += [180, 187]
    days[1, "Tea"].remove(HISTORY_DAYS + 2)
    days |= {(99, "TEA"): horizon, (1, "NEW"): horizon[:3]}
    rows = [
        (day(n), *key, rng.choice([0, 0, 2, None])) for key in days for n in days[key]
    ]
    return [(row_id, *row) for row_id, row in enumerate(rows)]


def _generate_oil_prices(rng):
    days = [n for n in range(HISTORY_DAYS + 8) if n % 14 != 6]
    missing_price_days = [n for n in days if n < 2 or n % 20 in (5, 7, 8) or n > 195]
    missing_prices = {n: rng.choice([None, NAN]) for n in missing_price_days}
    return _add_duplicates(
        rng, [(day(n), missing_prices.get(n, 50 + rng.random() * 9)) for n in days]
    )


def _generate_transactions(rng):
    rows = [
        (day(n), store, _maybe_inject_edge_case(rng, rng.randrange(900), [None], 0.02))
        for store in (1, 2, 10, 77)
        for n in range(3, HISTORY_DAYS)
        if rng.random() > 0.05
    ]
    return _add_duplicates(rng, rows)


def _generate_feed(rng):
    series_keys = [
        (store, family) for store, family, *_ in _SERIES[:9] + _CONSTANT_SERIES
    ] + [(50, "FRESH")]
    rows = []
    for delivery_id in range(400):
        day_offset = rng.randrange(HISTORY_DAYS - 4, HISTORY_DAYS + 8)
        key = [
            day(_maybe_inject_edge_case(rng, day_offset, range(120, 180), 0.05)),
            *rng.choice(series_keys),
        ]
        received_at = dt.datetime.combine(
            day(HISTORY_DAYS + rng.randrange(9)), dt.time(23, 59, 59)
        )
        rows.append(
            (
                delivery_id,
                received_at,
                _maybe_inject_edge_case(rng, 5000 + delivery_id, [None], 0.1),
                *[_maybe_inject_edge_case(rng, part, [None], 0.02) for part in key],
                _maybe_inject_edge_case(
                    rng, round(rng.uniform(-5, 300), 2), [None, NAN, 0.0], 0.05
                ),
                rng.choice([0, 3, None]),
            )
        )
    return _add_duplicates(rng, rows) + [rows[0]] * 200


def _generate_predictions(rng, history):
    actuals = [(row[0], row[4]) for row in history if day(130) <= row[1] < day(186)]
    rows = []
    for row_id, sales in [*actuals, (-1, 5.0), (-2, 7.0)]:
        predictions = [
            (sales or 0.0) * rng.gauss(mean, 0.2) for mean in (0.9, 1.1, 1.0)
        ]
        if rng.random() > 0.03:
            rows.append(
                (
                    row_id,
                    *[
                        _maybe_inject_edge_case(rng, p, [None, NAN, -1.5, 0.0], 0.05)
                        for p in predictions
                    ],
                )
            )
    return _add_duplicates(rng, rows) + [rows[0]] * 200


def _generate_runs(rng):
    params = [
        None,
        {},
        {"n_estimators": 400, "learning_rate": 0.05},
        {"learning_rate": NAN},
    ]
    choices = [
        ["north", "North", None],
        ["xgb", "XGB", "lgbm", " lgbm", None],
        params,
        [28, None],
        [4],
        [1.5, NAN],
        [0.5, None],
        [30.0, 30.0, 41.5, NAN, None],
        ["", "abc1234", None],
        ["größer", "x" * 5000],
        [None, "", "folds, second try.csv"],
    ]
    return _add_duplicates(
        rng, [(run_id, *map(rng.choice, choices)) for run_id in range(120)]
    )


def _generate_trials(rng):
    invalid_scores = [
        None,
        [],
        [1.0],
        [1.0, NAN, 1.0, 1.0],
        [1.0, None, 1.0, 1.0],
        [1.0] * 5,
    ]
    trials = [(1, n, "complete", [40.0 + n % 3] * 4) for n in range(30)]
    trials += [(2, 45, "running", [1.0] * 4)]
    for _ in range(80):
        status = _maybe_inject_edge_case(
            rng, "complete", ["failed", "running", "Complete"], 0.3
        )
        scores = _maybe_inject_edge_case(
            rng, [rng.randrange(30, 33) + 0.1] * 4, invalid_scores, 0.3
        )
        trials.append((rng.choice([3, 4]), rng.randrange(-1, 33), status, scores))
    rows = [
        (
            trial_id,
            study_id,
            trial_nbr,
            status,
            400 + trial_id,
            None,
            0.05,
            2.5,
            0.8,
            0.7,
            scores,
        )
        for trial_id, (study_id, trial_nbr, status, scores) in enumerate(trials)
    ]
    return _add_duplicates(rng, rows)


def _generate_events(rng):
    # Many timestamps are tied, and some fall in the European daylight saving time gap.
    start = dt.datetime(2021, 3, 28, 1)
    event_types = ["view"] * 5 + ["purchase", "Purchase", "", None]
    rows = [
        (
            rng.randrange(300),
            _maybe_inject_edge_case(
                rng, start + rng.randrange(90) * dt.timedelta(0, 100, 1), [None], 0.02
            ),
            rng.choice(event_types),
            _maybe_inject_edge_case(
                rng, round(rng.uniform(-5, 300), 2), [None, NAN], 0.01
            ),
        )
        for _ in range(900)
    ]
    return _add_duplicates(rng, rows)


# Synthetic CSV lines, many of them intentionally malformed.
_CSV_LINES = [
    ("train", "id,date,store_nbr,family,sales,onpromotion"),
    ("train", "1,2021-03-01,1,NA,2.5,0"),
    ("train", "1,2021-03-01,1,NA,2.5,0"),
    ("train", '"2","2020-02-29",+1,"PIES 9"", ROUND",-1.5e2,007'),
    ("train", ',2021-03-01,,"",NaN,'),
    ("train", "3,2021-03-01,1, TEA ,4,0"),
    ("train", '4,2021-03-01,1,"' + 'long, ""quoted"" ' * 5000 + '",4,0'),
    ("train", '5,2021-03-01,1,"TEA,4,0'),
    ("train", '6,2021-03-01,1,PIES 9" ROUND,4,0'),
    ("train", '7,2021-03-01,1,"TEA"S,4,0'),
    ("train", "8,2021-03-01,1,TEA,4"),
    ("train", "9,soon,1,TEA,4,0,extra"),
    ("train", "10,2021-02-29,1,TEA,many,0"),
    ("train", "11,2021-3-1,1,TEA,4,0"),
    ("train", "12,,1,TEA,4,0"),
    ("train", "13,2021-03-01 ,1,TEA,4,0"),
    ("train", "14,0000-03-01,1,TEA,4,0"),
    ("train", "15,2021-03-01,1,TEA,4d,0"),
    ("train", "16,2021-03-01,1,TEA,1e999,0"),
    ("train", "17,2021-03-01,1,TEA,Infinity,0"),
    ("train", "18,2021-03-01,1,TEA,4,2147483648"),
    ("train", "9223372036854775808,2021-03-01,1,TEA,4,0"),
    ("train", "19,2021-03-01,1,TEA, 4,0"),
    ("train", "20,2021-03-01,1,TEA,4,0\n"),
    ("train", " "),
    ("train", ""),
    ("train", None),
    ("test", "id,date,store_nbr,family,sales,onpromotion"),
    ("test", "21,2021-03-02,1,007,2147483647"),
    ("test", "22,2021-03-02,1,TEA,1.0"),
    ("test", "23,2021-03-02,1,TEA,NaN"),
    ("oil", "2021-03-01,"),
    ("oil", "2021-03-02,61.25"),
    ("holidays", '2021-03-08,"Fair, first day"'),
    ("holidays", "2021-03-09"),
    ("transactions", "2021-03-01,1,3000000000"),
    ("weather", "2021-03-01,rain"),
]

# Synthetic experiment logs, intentionally malformed.
_LOGS = [
    (
        ",",
        "model,rmse,cv_splits,queue,model,model_params,timestamp\n"
        'xgb,1.5,4.0,night,other,"{""depth"": 3, ""rate"": 0.1}",2021-03-28T02:30:00\n'
        "\n"
        "lgbm,NaN,4.5\n"
        'cat,1,4,night,other,"{""depth""\n'
        "cat,1,4,night,other,{},2021-03-01T10:00:00,extra\n"
        " cat ,failed,99999999999,,,by hand,2021-02-30T10:00:00\n"
        '"",2e1,-3,,,,2021-03-01 10:00:00\n',
    ),
    (";", '"notes";project\none, two;north\n"three; four";süd\none, two;north'),
    (";", "project;model"),
    (",", 'project,"model\nnorth,xgb'),
    ("|", "project|model\nnorth|xgb"),
    (",", ""),
    (",", None),
]
