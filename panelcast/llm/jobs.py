"""Jobs that run each corpus operator with standard settings on a full table in a data directory."""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable
from importlib import resources
from uuid import uuid4

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, concat_ws, crc32, raise_error, sha2, when

from panelcast.llm.alignment import align_documents, count_links, with_link_statistics
from panelcast.llm.embedding_dedup import ProjectionSpec, cluster_embeddings
from panelcast.llm.hard_negatives import mine_hard_negatives
from panelcast.llm.language_id import fit_language_tagger, identify_languages
from panelcast.llm.language_model import fit_language_model, score_documents
from panelcast.llm.mixing import MixSpec, count_sampled_words
from panelcast.llm.packing import pack_documents
from panelcast.llm.quality_classifier import classify_quality, fit_quality_model
from panelcast.llm.quality_rules import evaluate_quality
from panelcast.llm.simhash import cluster_by_simhash
from panelcast.llm.tokenizer_pair import TokenizerPair
from panelcast.llm.url_filter import ALLOW, BLOCK, evaluate_urls
from panelcast.llm.vector_blocks import quantize_vectors
from panelcast.llm.vector_search import ApproximationFile
from panelcast.llm.warc import QUARANTINED, parse_page_id, read_archives, write_archives
from panelcast.sources import files
from panelcast.sources.scratch import checkpoint, ensure_checkpoint_dir

URL_RULES = {
    "org/": ALLOW,
    "example.org/es/": BLOCK,
    "example.org/en/1": BLOCK,
    "com/fr/": ALLOW,
    "com/de/": BLOCK,
}
STANDARD_MIX = MixSpec(weights=(5, 2, 1), budget=1.5, max_repeats=2)


def near_duplicate_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster documents by linking SimHash fingerprints within a Hamming distance of 3."""
    return cluster_by_simhash(read(spark, data_dir, "documents"))


def document_likelihoods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document with a recurrent language model trained on six of seven folds."""
    docs = read(spark, data_dir, "documents")
    is_held_out = _is_in_fold(2, of=7)
    scores = score_documents(docs, fit_language_model(docs.filter(~is_held_out)))
    return _with_held_out(scores, is_held_out)


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allow or block each page using ``URL_RULES``, or their verdicts on its host's other pages."""
    return evaluate_urls(read(spark, data_dir, "pages"), URL_RULES)


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sample documents according to ``STANDARD_MIX`` and report the sampled word count of each."""
    return count_sampled_words(read(spark, data_dir, "documents"), STANDARD_MIX)


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict every document's language with a word tagger trained on two of three folds."""
    docs = read(spark, data_dir, "documents")
    is_held_out = _is_in_fold(1, of=3)
    languages = identify_languages(docs, fit_language_tagger(docs.filter(~is_held_out)))
    return _with_held_out(languages, is_held_out)


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack the documents into sequences of up to 2,048 tokens, with a checksum of each chunk."""
    chunks = pack_documents(read(spark, data_dir, "documents"))
    placement_cols = ["doc_tokens", "sequence_id", "offset", "tier", "step_group"]
    return chunks.select(
        "doc_id", "start", "length", crc32("ids").alias("ids_crc32"), *placement_cols
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate every document against length, repetition and source-level quality rules."""
    return evaluate_quality(read(spark, data_dir, "documents"))


def near_duplicate_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster each label's embeddings by linking pairs with cosine similarity of at least 0.93."""
    return cluster_embeddings(
        read(spark, data_dir, "embeddings"), ProjectionSpec(threshold=0.93)
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document with an additive model trained on three of four quality label folds."""
    docs = read(spark, data_dir, "documents")
    is_held_out = _is_in_fold(2, of=4)
    model = fit_quality_model(
        docs, read(spark, data_dir, "labels").filter(~is_held_out)
    )
    return _with_held_out(classify_quality(docs, model, threshold=0.7), is_held_out)


def archived_pages(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Write the pages to WARC archives, read them back and return the record metadata.

    ``folder`` defaults to a new directory under the shared checkpoint directory. Pages are never
    truncated. Newly written archives must be valid, so any quarantined record fails the job.
    """
    folder = folder or files.resolve_path(
        ensure_checkpoint_dir(spark), f"archives-{uuid4().hex}"
    )
    write_archives(
        read(spark, data_dir, "pages"), folder, dt.datetime.now(dt.timezone.utc)
    )
    record_type = col("record_type")
    error_message = concat_ws(" ", "reason", "path", "offset")
    return read_archives(spark, folder).select(
        parse_page_id(col("record_id")).alias("page_id"),
        "payload_bytes",
        "payload_digest",
        when(record_type == QUARANTINED, raise_error(error_message))
        .otherwise(record_type)
        .alias("record_type"),
        parse_page_id(col("refers_to")).alias("refers_to"),
    )


def token_alignments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Align each document's byte-level tokens with its subword pieces and add corpus link stats.

    ``groups_sha256`` is the digest of the alignment groups, or empty for a text without tokens.
    """
    tokenizers = TokenizerPair.read()
    digest = when(col("n_groups") > 0, sha2("groups", 256)).otherwise("")
    aligned = align_documents(read(spark, data_dir, "documents"), tokenizers)
    aligned = checkpoint(
        aligned.withColumn("groups_sha256", digest).drop("groups", "cuts")
    )
    return with_link_statistics(
        aligned, count_links(aligned, tokenizers), tokenizers
    ).select(
        "doc_id",
        "n_a",
        "n_b",
        "n_groups",
        "n_links",
        "n_best",
        "count_sum",
        "groups_sha256",
    )


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every fiftieth embedding, find the five others with the highest inner product."""
    vectors = quantize_vectors(read(spark, data_dir, "embeddings"))
    return ApproximationFile.build(vectors).search(
        vectors.filter("vec_id % 50 = 0"), k=5
    )


def mined_triplets(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every hundredth embedding, find five positives and ten hard negatives per positive."""
    return mine_triplets(read(spark, data_dir, "embeddings"))


def mine_triplets(embeddings: DataFrame) -> DataFrame:
    """Run the ``mined_triplets`` job on any DataFrame of labelled embeddings."""
    vectors = quantize_vectors(embeddings, labelled=True)
    return mine_hard_negatives(vectors.filter("vec_id % 100 = 0"), vectors)


def equivalent_sql(job: Callable[[SparkSession, str], DataFrame]) -> str:
    """Return the equivalent DuckDB query for one of the two vector search jobs."""
    return (resources.files(__package__) / "sql" / f"{job.__name__}.sql").read_text(
        "utf-8"
    )


def read(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read a Parquet table from the data directory."""
    return spark.read.parquet(
        files.resolve_path(str(data_dir), f"{table_name}.parquet")
    )


def _is_in_fold(fold: int, of: int) -> Column:
    return (crc32(col("doc_id").cast("string")) % of).eqNullSafe(fold)


def _with_held_out(df: DataFrame, is_held_out: Column) -> DataFrame:
    return df.select(
        "doc_id", is_held_out.alias("held_out"), *df.drop("doc_id").columns
    )
