"""Tests for categorical encoding, column alignment and saved feature column lists."""

import pytest

from panelcast.operators import encoding
from panelcast.operators.encoding import (
    Vocabulary,
    align_columns,
    load_column_list,
    save_column_list,
)
from tests.support import column


def texts(spark, *values):
    return spark.createDataFrame(list(enumerate(values)), "n int, kind string")


@pytest.mark.parametrize("short_limit", [encoding.SHORT_VOCABULARY, 2])
def test_encodes_in_code_point_order_and_maps_unknown_values_to_minus_one(
    spark, monkeypatch, tmp_path, short_limit
):
    monkeypatch.setattr(encoding, "SHORT_VOCABULARY", short_limit)
    fitted = Vocabulary.learn(texts(spark, "b", "a", "B", "a", None), "kind")
    fitted.table.write.parquet(str(tmp_path / "codes"))
    reloaded = Vocabulary.read(spark, str(tmp_path / "codes"), "kind", fitted.size)
    for vocabulary in (fitted, reloaded):
        encoded_df = vocabulary.encode(texts(spark, "a", "B", "z", None))
        assert column(encoded_df, "kind_code", "n") == [1, 0, -1, -1]


def test_align_columns_adds_drops_and_reorders(spark):
    df = spark.sql("SELECT 5 AS b, 6 AS x, 'text' AS t")
    assert align_columns(df, ["a", "b", "c"]).first().asDict() == {
        "a": 0,
        "b": 5,
        "c": 0,
    }
    assert align_columns(df, ["x", "b"], keep=["t"]).columns == ["t", "x", "b"]
    assert align_columns(df, None) is df
    with pytest.raises(TypeError, match="numeric"):
        align_columns(df, ["b", "t"])


def test_column_list_round_trips_and_is_none_when_missing(spark, tmp_path):
    path = str(tmp_path / "inputs.json")
    assert load_column_list(spark, path) is None
    save_column_list(spark, path, ("größe", "dow"))
    assert load_column_list(spark, path) == ["größe", "dow"]
