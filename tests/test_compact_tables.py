"""Tests for compression and shuffle file cleanup when writing full-history tables."""

import time
from urllib.parse import urlparse

import pyarrow.parquet as pq
from pyspark import TaskContext
from pyspark.sql.functions import udf
from panelcast.plans.training import full_refit_and_reload
from panelcast.sources.scratch import staged
from tests.support import session_conf, make_settings


def get_compression_codecs(df):
    footers = [pq.read_metadata(urlparse(file).path) for file in df.inputFiles()]
    return {
        footer.row_group(0).column(0).compression
        for footer in footers
        if footer.num_rows
    }


def list_shuffle_files(spark):
    disk_manager = (
        spark._jvm.org.apache.spark.SparkEnv.get().blockManager().diskBlockManager()
    )
    return {
        path
        for path in disk_manager.getAllFiles().mkString("\n").splitlines()
        if "shuffle_" in path
    }


def test_staging_removes_shuffle_files(spark):
    existing_files = list_shuffle_files(spark)
    original_conf = spark.conf.getAll
    with staged(spark.range(100).repartition(3)) as df:
        deadline = time.monotonic() + 5
        while (
            remaining_files := list_shuffle_files(spark) - existing_files
        ) and time.monotonic() < deadline:
            time.sleep(0.1)
        assert not remaining_files and spark.conf.getAll == original_conf
        assert df.count() == 100


def test_staging_enables_eager_shuffle_cleanup_unless_disabled(spark):
    key = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
    cleanup_flag = udf(lambda: TaskContext.get().getLocalProperty(key))().alias("frees")
    with staged(spark.range(1).select(cleanup_flag)) as df:
        assert df.first().frees == "true" and spark.conf.get(key, None) is None
    with session_conf(spark, {key: "false"}), staged(
        spark.range(1).select(cleanup_flag)
    ) as df:
        assert df.first().frees == spark.conf.get(key, None) == "false"


def test_staging_uses_zstd_unless_overridden(spark):
    with staged(spark.range(9)) as df, staged(
        df, {"compression": "none"}
    ) as uncompressed_df:
        assert (
            get_compression_codecs(df),
            get_compression_codecs(uncompressed_df),
        ) == ({"ZSTD"}, {"UNCOMPRESSED"})


def test_stored_feature_table_uses_zstd(spark, stored_features):
    assert get_compression_codecs(
        spark.read.parquet(stored_features["table_path"])
    ) == {"ZSTD"}


def test_full_refit_writes_predictions_with_zstd(
    spark, sample_dir, stored_features, tmp_path
):
    stump_config = {"params_lgbm": {"n_estimators": 1, "max_depth": 1}}
    settings = make_settings(tmp_path, features=stored_features, model=stump_config)
    assert get_compression_codecs(
        full_refit_and_reload(spark, sample_dir, settings)
    ) == {"ZSTD"}
