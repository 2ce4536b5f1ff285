"""Deterministic range sharding and a manifest-based commit protocol for shard files."""

from __future__ import annotations

import uuid
from collections.abc import Mapping, Sequence
from typing import Any

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from marketloom.llm.batches import byte_view
from marketloom.sources.files import Folder

SHARD_BYTES = 32 * 2**20
# Caps the sample size and the number of range bounds. Past this limit, shards grow larger instead.
MAX_SHARDS = 50_000
SAMPLES_PER_SHARD = 64

_MANIFEST_FILE = "_manifest.json"
_KEY_DTYPE = np.dtype("S32")


def range_key(id_column: str, tiebreaker: Column) -> Column:
    """Build a 32-character key that sorts by 64-bit id (nulls last), then unsigned 64-bit hash.

    The hash lets range bounds split rows with the same id, so a hot id can span several shards.
    """
    unsigned_id = F.col(id_column).bitwiseXOR(-(2**63))
    high, low = (F.lpad(F.hex(part), 16, "0") for part in (unsigned_id, tiebreaker))
    return F.concat(F.coalesce(high, F.lit("~" * 16)), low)


def compute_range_bounds(sizes: DataFrame, shard_bytes: int) -> np.ndarray:
    """Return the boundary keys that start new shards, targeting about ``shard_bytes`` per shard.

    ``sizes`` has two columns, a key and its size in bytes, and is scanned twice. Unlike Spark's
    range partitioning, sampling is weighted by row size and based on a hash of the key, so every
    run produces the same bounds.
    """
    sizes = sizes.toDF("key", "bytes")
    total_bytes = sizes.agg(F.sum("bytes")).first()[0] or 0
    n_shards = min(-(-total_bytes // shard_bytes), MAX_SHARDS)
    if n_shards <= 1:
        return np.empty(0)
    stride = -(-total_bytes // (n_shards * SAMPLES_PER_SHARD))
    sampled = sizes.filter(F.pmod(F.xxhash64("key"), F.lit(stride)) < F.col("bytes"))
    weighted = sampled.groupBy("key").agg(
        F.sum(F.greatest("bytes", F.lit(stride))).alias("bytes")
    )
    sorted_sample = weighted.toArrow().sort_by("key")
    keys = sorted_sample["key"].to_numpy()
    weights = sorted_sample["bytes"].to_numpy()
    shard_ids = (np.cumsum(weights) - weights) // (max(weights.sum(), 1) / n_shards)
    return keys[1:][np.diff(shard_ids) > 0]


def range_partition_and_sort(
    df: DataFrame,
    id_column: str,
    tiebreaker: Column,
    bounds: np.ndarray,
    then_by: Sequence[str],
) -> DataFrame:
    """Range-partition and sort rows by :func:`range_key`, with one partition per ``shard`` id."""
    key, bounds = range_key(id_column, tiebreaker), bounds.astype(_KEY_DTYPE)

    @F.arrow_udf("int")
    def assign_shard(keys: pa.Array) -> pa.Array:
        data, _ = byte_view(keys)
        return pa.array(
            np.searchsorted(bounds, data.view(_KEY_DTYPE), side="right"), pa.int32()
        )

    sharded = df.withColumn("shard", assign_shard(key)).repartitionById(
        len(bounds) + 1, "shard"
    )
    sort_columns = (F.asc_nulls_last(id_column), "range_key", *then_by)
    return (
        sharded.withColumn("range_key", key)
        .sortWithinPartitions(*sort_columns)
        .drop("range_key")
    )


class ShardFolder:
    """An output directory that is committed only once its manifest exists.

    Tasks rename completed files into place. File names and contents are deterministic, so retries
    are idempotent. Spark then commits a table listing the files, and the manifest pointing to that
    table is written last. Readers use the listing, so they never see orphan files from failed runs.
    """

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._folder = Folder(spark, path)
        self.uri = self._folder.uri()

    def begin(self) -> None:
        """Create the directory, or raise ``FileExistsError`` if it is already committed."""
        if self._folder.contains(_MANIFEST_FILE):
            raise FileExistsError(f"{self.uri} is committed already")
        self._folder.create()

    def commit(self, files: DataFrame, metadata: Mapping[str, Any]) -> None:
        """Materialize ``files``, which has one row per written file, then write the manifest."""
        listing_dir = f"files-{uuid.uuid4().hex}"
        files.write.parquet(f"{self.uri}/{listing_dir}")
        self._folder.write_marker(_MANIFEST_FILE, {**metadata, "files": listing_dir})

    def manifest(self) -> dict[str, Any]:
        """Read the manifest, or raise ``FileNotFoundError`` if the directory is not committed."""
        manifest = self._folder.read_marker(_MANIFEST_FILE)
        if manifest is None:
            raise FileNotFoundError(f"{self.uri} has no manifest")
        return manifest

    def files(self) -> DataFrame:
        """Return one row per committed file."""
        return self._folder.spark.read.parquet(f"{self.uri}/{self.manifest()['files']}")


def repartition_by_shard(files: DataFrame) -> DataFrame:
    """Repartition a file listing so that each task reads one ``shard``, in ``part`` order."""
    n_shards = (files.agg(F.max("shard")).first()[0] or 0) + 1
    return files.repartitionById(n_shards, "shard").sortWithinPartitions(
        "shard", "part"
    )
