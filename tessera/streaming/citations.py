"""Citation jobs that run while dump chunks keep arriving.

Both jobs read chunks as a stream and keep their progress in a checkpoint
folder, so a stopped query resumes where it left off:

* ``start_links_export`` appends each batch's edges to ``<out>/links`` with
  the file sink, whose commit log makes every batch land exactly once;
* ``start_in_degree`` keeps running in-degree counts in Spark's state
  store and writes each batch's changed counts to a partition named after
  the batch id, so a replayed batch overwrites its own output.

No watermark is set: every arriving row counts, however late its harvest
time.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tessera.operators import citations
from tessera.sources.bibliography import BIB_RECORDS_SCHEMA


def read_chunk_stream(spark: SparkSession, path: str, glob: str = "*.parquet", files_per_batch: int = 1) -> DataFrame:
    """Stream parquet chunk files (oldest first), a few per batch; ``path`` is their folder or a single file."""
    path = path.rstrip("/")
    # a stream refuses the path of a single file, but not a pattern that matches one
    pattern = path if any(c in path for c in "*?[{") else f"{path[:-1]}[{path[-1]}]"
    return (
        spark.readStream.schema(BIB_RECORDS_SCHEMA)
        .option("pathGlobFilter", glob)
        .option("maxFilesPerTrigger", files_per_batch)
        .parquet(pattern)
    )


def start_links_export(chunks: DataFrame, out: str, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Append ``src<TAB>dst`` lines for every arriving edge to ``<out>/links``."""
    edges = citations.edges_from_chunks(chunks)
    lines = edges.select(F.concat_ws("\t", "src", "dst").alias("value"))
    writer = lines.writeStream.format("text").option("checkpointLocation", checkpoint).outputMode("append")
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start(f"{out}/links")


def read_links(spark: SparkSession, out: str) -> DataFrame:
    """The exported lines split back into (src, dst); uncommitted files are ignored."""
    parts = F.split(F.col("value"), "\t", -1)
    return spark.read.text(f"{out}/links").select(parts[0].alias("src"), parts[1].alias("dst"))


def start_in_degree(chunks: DataFrame, out: str, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Maintain in-degree counts; each batch's changed counts go to ``<out>/in_degree/batch_id=<n>``."""
    counts = citations.in_degree(citations.edges_from_chunks(chunks))

    def write_batch(changed: DataFrame, batch_id: int) -> None:
        changed.write.mode("overwrite").parquet(f"{out}/in_degree/batch_id={batch_id}")

    writer = (
        counts.writeStream.outputMode("update")
        .option("checkpointLocation", checkpoint)
        .foreachBatch(write_batch)
    )
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()


def read_in_degree(spark: SparkSession, out: str) -> DataFrame:
    """Current counts: for each paper, the count written by the latest batch touching it."""
    updates = spark.read.parquet(f"{out}/in_degree")
    return updates.groupBy("paper_id").agg(
        F.max_by("in_degree", "batch_id").cast("bigint").alias("in_degree")
    )
