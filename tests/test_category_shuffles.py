"""Tests that in-sample scoring of category encodings avoids reshuffling per-series daily sums."""

from panelcast.operators.lookups import BROADCAST_LIMIT
from panelcast.operators.slices import LONG_HISTORY_ROWS
from panelcast.plans.categories import category_prior_comparison
from tests.support import assert_same_rows, session_conf


def test_prior_comparison_is_unchanged_on_long_history_path(spark, awkward_dir):
    expected = category_prior_comparison(spark, awkward_dir).toArrow()
    with session_conf(spark, {BROADCAST_LIMIT: "0", LONG_HISTORY_ROWS: "0"}):
        result_df = category_prior_comparison(spark, awkward_dir)
        assert_same_rows(result_df.toArrow(), expected)
    assert (
        "arrays_zip" not in result_df._jdf.queryExecution().optimizedPlan().toString()
    )
