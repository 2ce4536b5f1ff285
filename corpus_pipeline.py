"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage consumes the full output of the previous one. All but the last preserve their input
columns. See each operator for how it handles nulls, duplicate rows and empty tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from marketloom.llm.curriculum import mix_documents
from marketloom.llm.packing import pack_in_stored_order
from marketloom.llm.quality import filter_by_quality
from marketloom.llm.queries import CORPUS_DEFAULTS, read_table, with_checksum
from marketloom.llm.secret_scan import redact_secrets
from marketloom.llm.simhash import drop_near_duplicates
from marketloom.session import new_work_dir, set_defaults
from marketloom.sources.tables import Warehouse


def quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that are null, too short, repetitive, padded or incompressible."""
    set_defaults(spark, CORPUS_DEFAULTS)
    return filter_by_quality(docs)


def near_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove exact and near duplicates, keeping the row with the smallest id in each group."""
    set_defaults(spark, CORPUS_DEFAULTS)
    return drop_near_duplicates(docs)


def secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace every credential with a placeholder. No rows are dropped."""
    set_defaults(spark, CORPUS_DEFAULTS)
    return redact_secrets(docs)


def mixing(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample each document zero to three times and sort the samples into training order."""
    set_defaults(spark, CORPUS_DEFAULTS)
    return mix_documents(docs)


def packing(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack the samples into 1024-token sequences, returning one row per chunk with its ``ids``.

    Ascending ``sequence_id`` preserves the training order from the mixing stage.
    """
    set_defaults(spark, CORPUS_DEFAULTS)
    return with_checksum(pack_in_stored_order(docs))


STAGES = [
    ("quality", quality),
    ("near_dedup", near_dedup),
    ("secrets", secrets),
    ("mixing", mixing),
    ("packing", packing),
]


def run(spark: SparkSession, sf_dir: str, out_dir: str | None = None) -> DataFrame:
    """Apply the stages to ``documents.parquet``, and return what the last one wrote.

    Each stage writes a Parquet table of its name, which the next one reads. Started again with
    the same folders, the run skips the stages that had finished.
    """
    warehouse = Warehouse(spark, out_dir or new_work_dir(spark, "corpus"))
    docs = read_table(spark, sf_dir, "documents")
    origin = str(sf_dir)
    for name, stage in STAGES:
        table = warehouse.table(name)
        version = table.current()
        if version is None or version.notes.get("origin") != origin:
            version = table.replace(
                stage(spark, docs, sf_dir), notes={"origin": origin}
            )
        docs = table.read(version)
        origin = f"{name} {version.number}"
    return docs
