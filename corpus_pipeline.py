"""Pipeline that turns raw documents into packed training sequences.

Each stage consumes the output of the previous one. All stages except the last preserve the input
columns, including any extra ones. Texts are never truncated, null text is treated as empty, and
empty input produces empty output. See each stage's operator for how it handles ties, duplicate
rows and nulls in other columns.
"""

from __future__ import annotations

from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, struct, to_json, xxhash64

from panelcast.llm.jobs import STANDARD_MIX, read
from panelcast.llm.language_id import (
    LanguageSpec,
    filter_by_language,
    fit_language_tagger,
)
from panelcast.llm.mixing import mix_sources
from panelcast.llm.packing import PackingSpec, pack_documents
from panelcast.llm.quality_rules import QualityRules, filter_by_quality
from panelcast.llm.simhash import SimHashSpec, drop_near_duplicates
from panelcast.sources import files
from panelcast.sources.scratch import ensure_checkpoint_dir
from panelcast.sources.tables import write_table

SPECS = {
    "quality_rules": QualityRules(),
    "language_id": LanguageSpec(),
    "near_duplicates": SimHashSpec(shingle=3, max_distance=3),
    "source_mix": STANDARD_MIX,
    "packing": PackingSpec(),
}


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop null, very short and repetitive texts, and block sources whose texts mostly fail.

    A null source is never blocked. Each row is checked on its own text, regardless of its ID.
    """
    return filter_by_quality(docs, SPECS["quality_rules"])


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop texts with no letters or no confident match to a language learned from ``lang``.

    Rows are classified by text only. If no document has a language label, all rows are kept.
    """
    return filter_by_language(docs, fit_language_tagger(docs, SPECS["language_id"]))


def keep_one_per_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove exact and near duplicates, keeping one row with the smallest ID per group.

    Unrelated texts are all kept, even if their IDs are equal or null.
    """
    return drop_near_duplicates(docs, SPECS["near_duplicates"])


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample each source, including null, to its target weight. Upsampled rows keep their ID."""
    return mix_sources(docs, SPECS["source_mix"])


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize every row, including duplicates, and return the pieces of the packed sequences."""
    return pack_documents(docs, SPECS["packing"])


STAGES = [
    ("quality_rules", keep_good_quality),
    ("language_id", keep_known_languages),
    ("near_duplicates", keep_one_per_group),
    ("source_mix", mix),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str, work_dir: str | None = None) -> DataFrame:
    """Run the pipeline on ``documents`` in ``sf_dir``, writing each stage's output as Parquet.

    Output goes to ``work_dir``, which defaults to a new directory on shared storage. Pass the
    directory of an interrupted run to resume it and skip completed stages. A directory initialized
    with different documents or settings is rejected. Empty input produces empty output.
    """
    docs = read(spark, sf_dir, "documents")
    resuming = bool(work_dir) and _register_run(spark, work_dir, docs)
    work_dir = work_dir or files.resolve_path(
        ensure_checkpoint_dir(spark), f"corpus-{uuid4().hex}"
    )
    for name, stage in STAGES:
        path = files.resolve_path(work_dir, name)
        resuming = resuming and files.exists(spark, f"{path}/_SUCCESS")
        if not resuming:
            write_table(stage(spark, docs, sf_dir), path)
        docs = spark.read.parquet(path)
    return docs


def _register_run(spark: SparkSession, work_dir: str, docs: DataFrame) -> bool:
    """Write or validate the manifest of inputs and settings. Return True if it already existed."""
    checksum = F.sum(xxhash64(to_json(struct("*"))).cast("decimal(20)"))
    manifest = {"documents": docs.agg(count("*"), checksum).first(), **SPECS}
    path = files.resolve_path(work_dir, "_conditions.json")
    if not files.exists(spark, path):
        if files.list_names(spark, work_dir):
            raise FileExistsError(f"{work_dir} holds results of unknown origin")
        files.publish_json(spark, path, manifest)
        return False
    if changed_keys := ", ".join(
        files.find_changed_keys(files.read_json(spark, path), manifest)
    ):
        raise ValueError(
            f"{work_dir} was begun with other {changed_keys}; use a new folder"
        )
    return True
