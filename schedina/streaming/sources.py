"""Streaming sources and the changelog sink.

A table is read as a stream of Parquet files with its declared schema. New
files dropped into the folder are new input; Spark's checkpoint remembers
which files were processed, so a restarted query neither loses nor repeats
input.

Stateful results are written through :class:`Changelog`: every micro-batch
appends the rows it changed, tagged with the batch id, and readers take the
latest row per key. Appends never delete anything, a replayed batch writes
identical rows (deterministic micro-batches), and the current table is one
aggregation away - an upsert without a transactional table format.
"""

from __future__ import annotations

import os
import uuid
from typing import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from schedina.sources.schemas import SCHEMAS
from schedina.sources.storage import kind_of_path, named_dir, names_in

BATCH = "_batch"


def stream_table(spark: SparkSession, location: str, name: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream the table ``name`` from ``location``.

    ``location`` is a folder, in any file system, that holds ``<name>.parquet``
    (one file, or a folder of part files).
    """
    reader = spark.readStream.schema(SCHEMAS[name])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    single = f"{location.rstrip('/')}/{name}.parquet"
    kind = kind_of_path(spark, single)
    if kind == "file":
        return reader.option("pathGlobFilter", f"{name}.parquet").parquet(location)
    if kind == "folder":
        return reader.parquet(single)
    raise FileNotFoundError(f"no table {name} in {location}")


def state_dir(spark: SparkSession, job: str, source: str) -> str:
    """Stable folder for a job's checkpoint and output, per input location."""
    import hashlib

    tag = hashlib.sha1(os.path.abspath(source).encode()).hexdigest()[:10] if "://" not in source else (
        hashlib.sha1(source.encode()).hexdigest()[:10]
    )
    return named_dir(spark, f"streams/{job}-{tag}")


class Changelog:
    """``foreachBatch`` target adding each batch's changed rows under its batch id."""

    def __init__(self, path: str):
        self.path = path

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("append").parquet(f"{self.path}/changes/{BATCH}={batch_id}")  # an empty batch leaves its schema


def read_latest(spark: SparkSession, path: str, keys: Sequence[str], by: Sequence[str] = ()) -> DataFrame:
    """Current table of a changelog: per key, the row with the greatest ``by``, else of the latest batch.

    The table is kept as a snapshot named after the last batch in it. A call
    merges only newer batches into the last snapshot and writes the next one,
    so its cost follows the table and what is new, not the whole history.
    """
    changes, snapshots = f"{path}/changes", f"{path}/snapshots"
    last = -1
    for name in names_in(spark, snapshots) if kind_of_path(spark, snapshots) else []:
        if kind_of_path(spark, f"{snapshots}/{name}/_SUCCESS"):
            last = max(last, int(name.split("-")[1]))
    new = spark.read.parquet(changes).where(F.col(BATCH) > last)
    newest = new.agg(F.max(BATCH)).first()[0]
    if newest is None and last < 0:  # nothing but empty batches so far
        return new.drop(BATCH)
    if newest is None:
        return spark.read.parquet(_snapshot(spark, snapshots, last)).drop(BATCH)
    if last >= 0:
        new = new.unionByName(spark.read.parquet(_snapshot(spark, snapshots, last)))
    values = [c for c in new.columns if c not in keys and c != BATCH]
    rest = [F.col(c) for c in values if c not in by]
    latest = F.max(F.struct(*by, F.col(BATCH).cast("bigint").alias(BATCH), *rest)).alias("_w")
    table = new.groupBy(*keys).agg(latest).select(*keys, *[F.col(f"_w.{c}").alias(c) for c in [*values, BATCH]])
    target = f"{snapshots}/upto-{newest}-{uuid.uuid4().hex[:8]}"
    table.write.parquet(target)
    return spark.read.parquet(target).drop(BATCH)


def _snapshot(spark: SparkSession, snapshots: str, last: int) -> str:
    """A finished snapshot of batch ``last``; all of one batch are equal."""
    named = [f"{snapshots}/{n}" for n in names_in(spark, snapshots) if n.startswith(f"upto-{last}-")]
    return next(p for p in named if kind_of_path(spark, f"{p}/_SUCCESS"))


def run_available(query_builder, checkpoint: str):
    """Start a streaming write on everything available now and wait for it to finish."""
    q = query_builder.option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    q.awaitTermination()
    return q
