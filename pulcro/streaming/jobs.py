"""Structured Streaming versions of the award cleaning, reject audit and
value-count jobs.

New award rows arrive as parquet files. The cleaning and audit streams run
the batch cleaner on every micro-batch (lookups are static and reloaded per
batch, list hits are scored for the batch's distinct keys) and write the
result to one folder per batch number. A batch that Spark replays after a
failure replaces its own folder, and readers take only folders that were
written completely. With Spark's offset log in the checkpoint this gives
exactly-once output across stops and restarts.

The value-count stream is a stateful streaming aggregation; each trigger
writes the complete count table as a new batch.
"""

from __future__ import annotations


from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pulcro.operators import profile as pf
from pulcro.plans.cleaning import REJECTED, evaluated, prepared, rejected_cells
from pulcro.plans.profiling import AWARD_PROFILE_COLUMNS
from pulcro.plans.routing import AWARD
from pulcro.session import scratch_path
from pulcro.sources.tables import (
    AWARDS, Lookups, batch_paths, declared, table_path, write_batch)


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p, jvm


def read_stream(spark: SparkSession, location: str) -> DataFrame:
    """A parquet table location (a folder that receives new files, or one
    file) as a stream with the table's declared schema."""
    fs, p, _ = _fs(spark, location)
    schema = declared(spark.read.parquet(location)).schema
    reader = spark.readStream.schema(spark.read.parquet(location).schema)
    if fs.getFileStatus(p).isDirectory():
        raw = reader.parquet(location)
    else:
        parent = location.rstrip("/").rsplit("/", 1)[0]
        # A one-character class turns the file into a glob the source lists.
        raw = reader.option("basePath", parent).parquet(location[:-1] + f"[{location[-1]}]")
    return raw.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields])


def read_committed(spark: SparkSession, out: str, schema=None) -> DataFrame:
    """Every complete batch under ``out``, as one table."""
    paths = batch_paths(spark, out)
    if not paths:
        return spark.createDataFrame([], schema)
    return spark.read.parquet(*paths)


def read_latest(spark: SparkSession, out: str, schema=None) -> DataFrame:
    """The last complete batch under ``out`` (complete-mode outputs)."""
    paths = batch_paths(spark, out)
    if not paths:
        return spark.createDataFrame([], schema)
    return spark.read.parquet(paths[-1])


def _run(stream: DataFrame, handler, checkpoint: str, mode: str = "append"):
    q = (stream.writeStream.outputMode(mode).foreachBatch(handler)
         .option("checkpointLocation", checkpoint).trigger(availableNow=True).start())
    q.awaitTermination()
    return q


def start_award_cleaning(spark: SparkSession, source: str, lookups_base: str, out: str,
                         checkpoint: str) -> None:
    """Clean award rows arriving at ``source`` into ``out/cleaned`` and
    ``out/audit``, processing what is available now and then stopping. Run
    it again later (or continuously) to pick up where it stopped."""

    def handle(batch: DataFrame, batch_id: int):
        rows = evaluated(prepared(spark, lookups_base, AWARD, lookups=Lookups(spark, lookups_base), raw=batch), AWARD)
        write_batch(rows.drop(REJECTED), f"{out}/cleaned", batch_id)
        write_batch(rejected_cells(rows, AWARD.keys), f"{out}/audit", batch_id)

    _run(read_stream(spark, source), handle, checkpoint)


def _fresh(spark: SparkSession, name: str) -> tuple[str, str]:
    root = scratch_path(spark, name)
    return root, f"{root}/_checkpoint"


def stream_clean_awards(spark: SparkSession, base: str) -> DataFrame:
    """Cleaned award rows produced by the streaming cleaner."""
    out, ck = _fresh(spark, "stream-clean")
    start_award_cleaning(spark, table_path(base, AWARDS), base, out, ck)
    return read_committed(spark, f"{out}/cleaned")


def stream_reject_audit(spark: SparkSession, base: str) -> DataFrame:
    """Reject-audit rows produced by the streaming cleaner."""
    out, ck = _fresh(spark, "stream-audit")
    start_award_cleaning(spark, table_path(base, AWARDS), base, out, ck)
    return read_committed(spark, f"{out}/audit")


def start_value_counts(spark: SparkSession, source: str, out: str, checkpoint: str) -> None:
    """Running value frequencies of the profiled award columns; each trigger
    writes the complete count table."""
    stream = read_stream(spark, source)
    cols = [c for c in AWARD_PROFILE_COLUMNS if c in stream.columns]
    counts = pf.value_counts(stream, cols)

    def handle(batch: DataFrame, batch_id: int):
        write_batch(batch, out, batch_id)

    _run(counts, handle, checkpoint, mode="complete")


def stream_value_counts(spark: SparkSession, base: str) -> DataFrame:
    out, ck = _fresh(spark, "stream-counts")
    start_value_counts(spark, table_path(base, AWARDS), f"{out}/counts", ck)
    return read_latest(spark, f"{out}/counts")
