"""Test ordered target statistics against a reference implementation, and models that use them."""

import random
from dataclasses import replace
from statistics import fmean

import numpy as np
import pytest
from pyspark.sql.functions import col, lit, when
from panelcast.models.fitting import Model, fit_model
from panelcast.models.presets import PRESETS
from panelcast.operators.lookups import BROADCAST_LIMIT
from panelcast.operators.target_statistics import TargetStatistics, get_past_row_count
from panelcast.plans.categories import category_statistics_refresh
from panelcast.plans.training import (
    coded_training_table,
    many_category_training,
    training_table,
)
from panelcast.run import Run
from tests.support import assert_same_rows, day, make_panel, session_conf, make_settings

CATEGORIES = {"family": ["family"], "series": ["store_nbr", "family"]}
ENCODED_COLUMNS = ["prior", "family_stat", "series_stat"]
BOOSTING_PARAMS = replace(PRESETS["cat"], n_estimators=2, max_depth=3)


@pytest.fixture(scope="module")
def rows(spark):
    """Return data with near-duplicate and null families, series gaps, null sales and empty days."""
    rng = random.Random(1)
    sales = [
        (day(n), store, family, rng.choice([None, -2.0, *[rng.uniform(0, 50)] * 8]))
        for n in (0, 1, 2, 5, 6, 9, 10, 11)
        for store in (1, 2, 3)
        for family in ("TEA", "Tea", "TEA ", "", None, f"NEW {n // 6}")
        if rng.random() < 0.7
    ]
    schema = "id long, date date, store_nbr long, family string, sales double"
    return spark.createDataFrame(
        [(n, *row) for n, row in enumerate(sales)], schema
    ).coalesce(2)


def reference_encodings(row, train_rows, weight=1):
    past_rows = [
        other
        for other in train_rows
        if other.date < row.date and other.sales is not None
    ]
    prior = fmean(other.sales for other in past_rows) if past_rows else 0
    category_sales = [
        [
            other.sales
            for other in past_rows
            if all(other[name] == row[name] for name in columns)
        ]
        for columns in CATEGORIES.values()
    ]
    return [
        prior,
        *(
            (sum(sales) + weight * prior) / (len(sales) + weight)
            for sales in category_sales
        ),
    ]


def collect_encodings(stats, df):
    return np.array(stats.encode(df).orderBy("id").select(*ENCODED_COLUMNS).collect())


@pytest.mark.parametrize("broadcast_limit", ["-1", "1000000"])
def test_encodings_match_reference_after_reload(spark, rows, tmp_path, broadcast_limit):
    train_df = rows.filter((col("date") <= day(6)) & (col("date") != day(2)))
    with session_conf(spark, {BROADCAST_LIMIT: broadcast_limit}):
        TargetStatistics.learn(train_df, CATEGORIES, "sales").save(spark, str(tmp_path))
        stats = TargetStatistics.load(spark, str(tmp_path))
        train_rows = train_df.collect()
        for input_df in (rows, rows.filter(col("date") > day(6))):
            expected = [
                reference_encodings(row, train_rows)
                for row in sorted(input_df.collect())
            ]
            np.testing.assert_allclose(collect_encodings(stats, input_df), expected)


def test_encodings_do_not_leak_current_or_future_targets(rows):
    perturbed_df = rows.withColumn(
        "sales", when(rows.date < day(5), rows.sales).otherwise(1e9)
    )
    before, after = (
        collect_encodings(TargetStatistics.learn(train_df, CATEGORIES, "sales"), rows)
        for train_df in (rows, perturbed_df)
    )
    n_unaffected = rows.filter(col("date") <= day(5)).count()
    np.testing.assert_allclose(after[:n_unaffected], before[:n_unaffected], rtol=1e-12)
    assert (after[n_unaffected:] > 1e6).all()


def test_incremental_update_matches_reference_on_updated_rows(spark, rows, tmp_path):
    train_df = rows.filter(col("date") <= day(6))
    removed_df = train_df.filter(f"id % 5 = 0 OR family = 'Tea' OR date = '{day(1)}'")
    corrected_df = removed_df.filter("id % 10 = 0 AND family != 'Tea'").withColumn(
        "sales", lit(7.0)
    )
    added_df = rows.filter(
        f"date = '{day(9)}' AND family IS DISTINCT FROM 'Tea'"
    ).union(corrected_df)
    TargetStatistics.learn(train_df, CATEGORIES, "sales").save(spark, str(tmp_path))
    updated_stats = TargetStatistics.load(spark, str(tmp_path)).revised(
        added_df, removed_df, "sales"
    )
    updated_rows = [
        *set(train_df.collect()) - set(removed_df.collect()),
        *added_df.collect(),
    ]
    expected = [
        reference_encodings(row, updated_rows) for row in sorted(rows.collect())
    ]
    np.testing.assert_allclose(collect_encodings(updated_stats, rows), expected)
    families = {row.family for row in updated_stats.latest_codes().collect()}
    assert (
        updated_stats.last_day == day(9) and None in families and "Tea" not in families
    )


def test_saved_model_preserves_prior_weight(spark, rows, tmp_path):
    params = replace(
        BOOSTING_PARAMS, n_estimators=1, target_statistics=CATEGORIES, prior_weight=7.5
    )
    fit_model(rows.dropna(), ["store_nbr"], "sales", params).save(spark, str(tmp_path))
    stats = Model.load(spark, str(tmp_path)).layout.statistics
    train_rows = rows.dropna().collect()
    expected = [
        reference_encodings(row, train_rows, 7.5) for row in sorted(rows.collect())
    ]
    np.testing.assert_allclose(collect_encodings(stats, rows), expected)
    with pytest.raises(ValueError, match="prior_weight"):
        params.override({"prior_weight": 0})


def reference_nested_encoding(row, train_rows, weight):
    past_rows = [
        other
        for other in train_rows
        if other.date < row.date and other.sales is not None
    ]
    encoding = fmean(other.sales for other in past_rows) if past_rows else 0
    for name in ("family", "store_nbr"):
        past_rows = [other for other in past_rows if other[name] == row[name]]
        encoding = (sum(other.sales for other in past_rows) + weight * encoding) / (
            len(past_rows) + weight
        )
    return encoding


def test_reloaded_model_shrinks_series_encoding_toward_family_prior(
    spark, rows, tmp_path
):
    overrides = {
        "target_statistics": CATEGORIES,
        "prior_weight": 2.5,
        "nested_priors": True,
    }
    train_df = rows.filter("store_nbr < 3 AND sales IS NOT NULL")
    params = BOOSTING_PARAMS.override(overrides | {"n_estimators": 1, "max_depth": 1})
    fit_model(train_df, ["store_nbr"], "sales", params).save(spark, str(tmp_path))
    encoded_rows = (
        Model.load(spark, str(tmp_path)).layout.statistics.encode(rows).collect()
    )
    train_rows = [row for row in encoded_rows if row.store_nbr < 3]
    for row in encoded_rows:
        assert row.series_stat == pytest.approx(
            reference_nested_encoding(row, train_rows, 2.5)
        )
        assert row.store_nbr < 3 or row.series_stat == pytest.approx(row.family_stat)


def test_latest_nested_encodings_match_reference_for_future_date(spark, rows):
    stats = TargetStatistics.learn(rows, CATEGORIES, "sales")
    train_rows = rows.collect()
    nested_stats = replace(stats, nested_priors=True)
    for broadcast_limit in ("-1", "1000000"):
        with session_conf(spark, {BROADCAST_LIMIT: broadcast_limit}):
            latest_df = nested_stats.latest_codes().filter("category = 'series'")
            actual = latest_df.withColumn("date", lit(day(99))).collect()
        assert sum(row.n_rows for row in actual) == sum(
            row.sales is not None for row in train_rows
        )
        assert all(
            row.code == pytest.approx(reference_nested_encoding(row, train_rows, 1))
            for row in actual
        )
    levels = {
        "b": ["x"],
        "a": ["y"],
        "pair": ["x", "y"],
        "same": ["y", "x"],
        "all": [*"xyz"],
    }
    parents = [*map(replace(nested_stats, categories=levels).parent, levels)]
    assert parents == [None, None, "a", "a", "pair"] and stats.parent("series") is None


def test_refresh_recomputes_statistics_only_when_history_changes(spark, tmp_path):
    data_dir = tmp_path / "data"
    settings = make_settings(tmp_path)
    correction_df = make_panel(spark, {(1, "A"): [9]})
    feed_df = correction_df.selectExpr(
        "*", "1L AS delivery_id", "localtimestamp() AS received_at"
    )
    feed_df.write.parquet(str(data_dir / "sales_feed.parquet"))

    def refresh(first_sales):
        history_df = make_panel(
            spark, {(1, "A"): [first_sales, 3], (1, "B"): [0, None]}
        )
        history_df.write.parquet(str(data_dir / "daily_sales.parquet"), "overwrite")
        encodings = category_statistics_refresh(
            spark, str(data_dir), settings
        ).collect()
        assert {(row.family, row.n_rows, row.code) for row in encodings} == {
            ("A", 2, (9 + 3 + 4) / 3),
            ("B", 1, 4 / 2),
        }
        return len([*tmp_path.glob("category_statistics/*/categories.json")])

    assert [refresh(1), refresh(1), refresh(5)] == [1, 1, 2]


def test_encodings_are_zero_for_empty_training_set(rows):
    stats = TargetStatistics.learn(rows.limit(0), CATEGORIES, "sales")
    assert not collect_encodings(stats, rows.drop("date")).any()


def test_fit_handles_high_cardinality_category_with_default_settings(spark):
    df = spark.range(500_000).selectExpr(
        "date_add(DATE'2021-03-01', int(id div 100000)) AS date",
        "format_string('F%06d', id % 100000) AS family",
        "if(hash(family) > 0, 100d, 0d) AS sales",
    )
    model = fit_model(
        df.filter(col("date") < day(4)), ["family"], "sales", BOOSTING_PARAMS
    )
    assert model.layout.columns == ("family_stat",)
    assert model.layout.statistics.totals["family"].count() == 100_000
    predictions_df = model.predict(df.filter(col("date") == day(4)), "p")
    assert predictions_df.selectExpr("max(abs(sales - p))").first()[0] < 25


def test_series_encoding_above_broadcast_limit_uses_one_shuffle(spark, rows, capsys):
    stats = TargetStatistics.learn(rows, {"series": CATEGORIES["series"]}, "sales")
    duplicated_df = rows.union(rows)
    with session_conf(spark, {BROADCAST_LIMIT: "-1"}):
        encoded_df = stats.encode(duplicated_df)
    encoded_df.explain()
    assert capsys.readouterr().out.count("Exchange hashpartitioning") == 1
    train_rows = rows.collect()
    expected = [
        reference_encodings(row, train_rows)[-1:]
        for row in sorted(duplicated_df.collect())
    ]
    np.testing.assert_allclose(
        encoded_df.orderBy("id").select("series_stat").collect(), expected
    )


def test_series_are_encoded_before_feature_columns_are_added(
    spark, awkward_dir, monkeypatch
):
    run = Run(spark, awkward_dir)
    captured_columns = []
    original_encode = TargetStatistics.encode

    def encode_spy(self, df):
        captured_columns.append(df.columns)
        return original_encode(self, df)

    monkeypatch.setattr(TargetStatistics, "encode", encode_spy)
    params = replace(BOOSTING_PARAMS, target_statistics=CATEGORIES)
    with coded_training_table(run, params) as (encoded_df, _), training_table(
        run
    ) as features_df:
        stats = TargetStatistics.learn(
            features_df.filter(features_df.date <= run.cutoff), CATEGORIES, "sales"
        )
        assert_same_rows(
            encoded_df.toArrow(),
            original_encode(stats, features_df).select(*encoded_df.columns).toArrow(),
        )
    assert captured_columns == [run.history.columns]


def test_training_job_encodings_match_reference_above_broadcast_limit(
    spark, sample_dir, tmp_path
):
    settings = make_settings(
        tmp_path, model={"params_cat": {"n_estimators": 1, "max_depth": 2}}
    )
    with session_conf(spark, {BROADCAST_LIMIT: "1000"}):
        actual = many_category_training(spark, sample_dir, settings).collect()
    train_rows, holdout_rows = (
        [row for row in actual if row.role == role] for role in ("train", "holdout")
    )
    for row in random.Random(0).sample(train_rows, 15) + holdout_rows[:15]:
        assert [row[name] for name in ENCODED_COLUMNS] == pytest.approx(
            reference_encodings(row, train_rows)
        )
    assert len({row.id for row in actual}) == len(actual)
    assert np.isfinite([row.p for row in actual]).all()


def test_in_sample_statistics_match_joined_statistics(spark, rows):
    duplicates_df = rows.filter("id % 5 = 0").withColumn("id", -col("id") - 1)
    train_df = rows.union(duplicates_df).withColumn(
        "date", when(col("id") % 11 != 0, col("date"))
    )
    with session_conf(spark, {BROADCAST_LIMIT: "0"}):
        stats = TargetStatistics.learn(
            train_df, {"series": CATEGORIES["series"]}, "sales"
        )
        output_cols = [
            "id",
            get_past_row_count("series").alias("n"),
            stats.code("series").alias("code"),
        ]
        joined_df, in_sample_df = (
            stats.with_past(train_df, label).select(*output_cols)
            for label in (None, "sales")
        )
        assert_same_rows(in_sample_df.toArrow(), joined_df.toArrow())
    assert (
        "arrays_zip"
        not in in_sample_df._jdf.queryExecution().optimizedPlan().toString()
    )
