"""Tests that hash samples are bounded in size and independent of partitioning."""

from pyspark.sql.functions import xxhash64

from panelcast.llm.selection import hash_sample


def test_samples_rows_with_smallest_hashes_per_group(spark):
    df = spark.range(5000).selectExpr("id AS doc_id", "if(id < 7, NULL, 'hot') AS lang")
    by_hash = df.orderBy(xxhash64("doc_id")).collect()
    expected = {row for row in by_hash if not row.lang} | set(
        [r for r in by_hash if r.lang][:20]
    )
    sampled_rows = hash_sample(df.union(df).repartition(5), 20, ["lang"]).collect()
    assert len(sampled_rows) == 27 and set(sampled_rows) == expected


def test_ungrouped_sample_ignores_duplicates_and_avoids_window(spark, capsys):
    df = spark.range(3000).selectExpr("id AS doc_id")
    sampled_df = hash_sample(df.union(spark.range(1_000_000).selectExpr("7L")), 2000)
    assert sampled_df.collect() == df.orderBy(xxhash64("doc_id")).take(2000)
    sampled_df.explain()
    assert "Window" not in capsys.readouterr().out
