"""Tests for the corpus jobs and pipeline on sample data and edge cases."""

import zlib

import pytest

import corpus_pipeline
from panelcast.llm import jobs
from panelcast.llm.__main__ import main
from panelcast.llm.quality_rules import QualityRules
from tests.llm.corpus import (
    DOCUMENT_SCHEMA,
    EDGE_CASE_TEXTS,
    documents,
    generate_text,
    with_conflicting_columns,
    split_words,
)


def to_pandas(df):
    return df.toArrow().to_pandas()


@pytest.fixture(scope="module")
def docs(spark, sample_dir):
    return to_pandas(jobs.read(spark, sample_dir, "documents"))


def held_out(pdf, remainder, of):
    assert pdf.held_out.tolist() == [
        zlib.crc32(b"%d" % n) % of == remainder for n in pdf.doc_id
    ]
    return pdf[pdf.held_out]


def test_language_model_outperforms_unigram_baseline_on_holdout(spark, sample_dir):
    holdout = held_out(to_pandas(jobs.document_likelihoods(spark, sample_dir)), 2, of=7)
    assert holdout.score.sum() > holdout.base_score.sum()


def test_language_id_holdout_accuracy(spark, sample_dir, docs):
    holdout = held_out(
        to_pandas(jobs.document_languages(spark, sample_dir)), 1, of=3
    ).merge(docs)
    assert (holdout.lang_pred == holdout.lang).mean() > 0.97


def test_quality_classifier_holdout_accuracy(spark, sample_dir):
    labels = to_pandas(jobs.read(spark, sample_dir, "labels"))
    holdout = held_out(
        to_pandas(jobs.quality_scores(spark, sample_dir)), 2, of=4
    ).merge(labels)
    assert (holdout.predicted == holdout.quality).mean() > 0.9


def test_source_mix_meets_targets_within_tolerance(spark, sample_dir, docs):
    result = to_pandas(jobs.source_mix(spark, sample_dir)).merge(docs)
    assert result["size"].tolist() == [len(split_words(text)) for text in result.text]
    assert len(result) == len(docs) and set(result.taken / result["size"]) == {0, 1, 2}
    assert result.groupby("source").target.max().sum() == pytest.approx(
        1.5 * result["size"].sum()
    )
    for (_, target), group in result.groupby(["source", "target"]):
        fraction = target / group["size"].sum() % 1
        stddev = (fraction * (1 - fraction) * (group["size"] ** 2).sum()) ** 0.5
        assert group.taken.sum() == pytest.approx(target, abs=4 * stddev + 1e-6)


def test_archived_pages_preserve_payload_sizes(spark, sample_dir):
    pages = to_pandas(jobs.read(spark, sample_dir, "pages"))
    result = to_pandas(jobs.archived_pages(spark, sample_dir)).merge(pages, how="right")
    assert result.payload_bytes.tolist() == [len(html.encode()) for html in result.html]


def test_cli_writes_packed_pieces_for_every_document(spark, sample_dir, docs, tmp_path):
    main(["packed_pieces", "--data", sample_dir, "--output", str(tmp_path)])
    pieces = to_pandas(spark.read.parquet(str(tmp_path))).groupby("doc_id")
    assert len(pieces) == len(docs) and pieces.length.sum().equals(
        pieces.doc_tokens.max()
    )


def test_each_stage_consumes_previous_stage_output(spark, tmp_path):
    rows = [
        (n, generate_text(n, 60, lang), lang, lang)
        for n, lang in enumerate(["aa", "bb"] * 15)
    ]
    rows += [
        (100 + n, text, None, None)
        for n, text in enumerate([*EDGE_CASE_TEXTS, "again " * 50])
    ]
    rows += [
        (200, " ".join(map(str, range(20))), "aa", "aa"),
        (300, *rows[0][1:]),
        rows[1],
    ]
    input_df = with_conflicting_columns(spark.createDataFrame(rows, DOCUMENT_SCHEMA))
    input_df.write.parquet(str(tmp_path / "documents.parquet"))
    pieces = corpus_pipeline.run(spark, str(tmp_path), str(tmp_path / "work"))

    stage_dfs = [
        spark.read.parquet(f"{tmp_path}/work/{name}")
        for name, _ in corpus_pipeline.STAGES
    ]
    assert [df.columns for df in stage_dfs[:-1]] == [input_df.columns] * 4
    quality_ids, language_ids, deduped_ids, mixed_ids = (
        sorted(to_pandas(df).doc_id) for df in stage_dfs[:-1]
    )
    assert quality_ids == sorted([*range(30), 1, 200, 300]) and language_ids == sorted(
        [*range(30), 1, 300]
    )
    assert deduped_ids == [*range(30)] and mixed_ids == sorted(
        [*range(30), *range(0, 30, 2)]
    )
    assert sorted(to_pandas(pieces.where("start = 0")).doc_id) == mixed_ids

    resumed = corpus_pipeline.run(spark, str(tmp_path), str(tmp_path / "work"))
    assert resumed.inputFiles() == pieces.inputFiles()


def test_rejects_work_dir_with_mismatched_input_or_config(spark, tmp_path, monkeypatch):
    for name in "ab":
        documents(spark, [generate_text(name, 30)]).write.parquet(
            f"{tmp_path}/{name}/documents.parquet"
        )
    monkeypatch.setattr(corpus_pipeline, "STAGES", corpus_pipeline.STAGES[:1])
    corpus_pipeline.run(spark, f"{tmp_path}/a", f"{tmp_path}/work")
    with pytest.raises(ValueError, match="other documents;"):
        corpus_pipeline.run(spark, f"{tmp_path}/b", f"{tmp_path}/work")
    with pytest.raises(FileExistsError):
        corpus_pipeline.run(spark, f"{tmp_path}/a", f"{tmp_path}/b")
    monkeypatch.setitem(
        corpus_pipeline.SPECS, "quality_rules", QualityRules(min_words=50)
    )
    with pytest.raises(ValueError, match="other quality_rules;"):
        corpus_pipeline.run(spark, f"{tmp_path}/a", f"{tmp_path}/work")


def test_pipeline_keeps_long_texts_and_valid_rows_with_null_or_duplicate_ids(
    spark, tmp_path
):
    ids = [1, None, None, 7, 7]
    texts = [
        generate_text(n, 60_000 if doc_id == 1 else 40) for n, doc_id in enumerate(ids)
    ]
    rows = [
        (*row, "aa", "web") for row in [*zip(ids, texts), (None, "few"), (7, "few")]
    ]
    spark.createDataFrame(rows, DOCUMENT_SCHEMA).write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    pieces = to_pandas(
        corpus_pipeline.run(spark, tmp_path, f"{tmp_path}/work").where("doc_id = 1")
    )
    assert set(
        to_pandas(spark.read.parquet(f"{tmp_path}/work/source_mix")).text
    ) == set(texts)
    assert pieces.length.sum() == pieces.doc_tokens[pieces.start == 0].sum() > 60_000


def test_empty_input_returns_no_pieces(spark, tmp_path):
    spark.createDataFrame([], DOCUMENT_SCHEMA).write.parquet(
        str(tmp_path / "documents.parquet")
    )
    assert corpus_pipeline.run(spark, str(tmp_path)).collect() == []
