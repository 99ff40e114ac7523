"""Tests for the streaming state store in an externally created SparkSession."""

from panelcast.session import STREAM_STATE_CONF
from panelcast.streaming.runner import process_available_batches


def test_state_store_defaults_to_rocksdb(spark, tmp_path):
    session, batch_sizes = spark.newSession(), []
    for key in STREAM_STATE_CONF:
        session.conf.unset(key)
    session.range(5).write.parquet(str(tmp_path / "rows"))
    stream_df = session.readStream.schema("id long").parquet(str(tmp_path / "rows"))
    counts_df = stream_df.groupBy("id").count()
    process_available_batches(
        counts_df, str(tmp_path), lambda df, batch_id: batch_sizes.append(df.count())
    )
    assert (
        batch_sizes == [5] and not STREAM_STATE_CONF.keys() & session.conf.getAll.keys()
    )
    suffixes = {path.suffix for path in (tmp_path / "progress" / "state").rglob("*")}
    assert suffixes & {".zip", ".changelog"} and ".delta" not in suffixes
