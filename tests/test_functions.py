"""Tests for column expressions, checked against hand-calculated values."""

import datetime as dt

import pytest
from pyspark.sql.functions import lit
from panelcast.functions.blending import blend, choose_prediction, normalize_weights
from panelcast.functions.calendar import (
    calendar_fields,
    is_friday_month_end,
    week_start,
)
from panelcast.functions.csv_fields import split_fields
from panelcast.functions.metrics import build_metric_columns
from panelcast.functions.values import floor_at_zero, replace_nan_with_null
from panelcast.settings import BlendSpec


@pytest.mark.parametrize(
    ("date", "expected"),
    [
        ("2021-01-01", {"dow": 4, "week": 53, "year": 2021, "is_month_start": 1}),
        (
            "2023-01-01",
            {"dow": 6, "week": 52, "is_weekend": 1, "monday": dt.date(2022, 12, 26)},
        ),
        ("2020-02-28", {"dow": 4, "is_month_end": 0, "payday": 0}),
        ("2020-02-29", {"dom": 29, "is_month_end": 1, "payday": 0}),
        ("2021-04-30", {"month": 4, "is_month_end": 1, "payday": 1}),
    ],
)
def test_calendar_fields(spark, date, expected):
    fields = calendar_fields("d") | {
        "payday": is_friday_month_end("d"),
        "monday": week_start("d"),
    }
    df = spark.range(1).select(lit(dt.date.fromisoformat(date)).alias("d"))
    assert df.withColumns(fields).select(*expected).first().asDict() == expected


def scores(spark, pairs):
    metric_names = ("n_rows", "bias", "rmse", "mae", "smape", "smape_eps")
    df = spark.createDataFrame(pairs, "y double, p double")
    return df.agg(*build_metric_columns("y", "p", *metric_names)).first()


def test_metrics_skip_rows_with_null_actual_or_prediction(spark):
    pairs = [
        (0.0, 0.0),
        (0.0, 5.0),
        (10.0, 8.0),
        (20.0, 20.0),
        (None, 1.0),
        (1.0, None),
    ]
    assert scores(spark, pairs) == pytest.approx(
        (4, -0.75, 2.692582, 1.75, 74.074074, 55.555555)
    )


def test_smape_variants_differ_on_all_zero_rows(spark):
    row = scores(spark, [(0.0, 0.0), (0.0, 0.0)])
    assert (row.smape, row.smape_eps) == (None, 0.0)


def test_blend_is_clipped_after_averaging_and_preserves_nulls(spark):
    df = spark.createDataFrame(
        [(10.0, 20.0), (-4.0, 2.0), (None, 1.0)], ["pred_a", "pred_b"]
    )
    blended = blend(["a", "b"], [13, 7])
    result = df.select(blended, floor_at_zero(blended)).collect()
    assert result == [
        pytest.approx((13.5, 13.5)),
        pytest.approx((-1.9, 0.0)),
        (None, None),
    ]


@pytest.mark.parametrize("weights", [(1, -1, 0), (0, 0, 0), (0.1, 0.2, -0.3), (1, 2)])
def test_rejects_invalid_weights(weights):
    with pytest.raises(ValueError):
        normalize_weights(["a", "b", "c"], weights)


def test_choose_prediction_selects_blend_or_single_model(spark):
    assert choose_prediction(BlendSpec(), ["xgb", "lgbm"])[0] == "blend"
    assert (
        choose_prediction(BlendSpec(weights=(1,)), ["cat", "xgb", "lgbm"])[0] == "lgbm"
    )
    assert choose_prediction(BlendSpec(members=(), weights=()), ["cat"])[0] == "cat"
    with pytest.raises(LookupError, match="lgbm"):
        choose_prediction(BlendSpec(), ["xgb", "cat"])
    with pytest.raises(LookupError, match="no model"):
        choose_prediction(BlendSpec(members=()), [])


def test_replace_nan_with_null_preserves_dtypes(spark):
    df = spark.sql("SELECT double('NaN') AS a, float('NaN') AS b, 'NaN' AS c")
    assert replace_nan_with_null(df).first() == (None, None, "NaN")
    assert replace_nan_with_null(df).dtypes == df.dtypes


def test_split_fields_follows_csv_quoting_rules(spark):
    # The malformed lines are synthetic test data.
    expected = {
        "a;;b;": ["a", "", "b", ""],
        ' a ;"b;c";"say ""hi""";""': [" a ", "b;c", 'say "hi"', ""],
        ';"two\nlines"': ["", "two\nlines"],
        'a;"open': None,
        'a;in"side': None,
        '"a"b': None,
    }
    df = spark.createDataFrame([(line,) for line in expected], "line string")
    assert dict(df.select("line", split_fields(df.line, ";")).collect()) == expected
