"""Exact deduplication with disk-backed streaming state.

Arriving rows are reduced to a digest, the document id and a locator (file and
row) and streamed through an aggregation whose state lives in RocksDB and never
expires.  Per digest the state retains the row that stays and the number of rows
seen, so memory does not grow with the corpus and later arrivals can join old
groups.  Equal digests are only hits: the texts behind them are fetched by
digest and compared byte for byte before a row counts as a copy.
"""

from __future__ import annotations

from collections.abc import Callable
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.llm.common import ascii_lower, may_hold, stored, table
from tessera.session import scratch_path

STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.sql.streaming.stateStore.rocksdb.boundedMemoryUsage": "true",
    "spark.sql.streaming.stateStore.rocksdb.maxMemoryUsageMB": "256",
    # many small stores would each reserve several MB of disk ahead
    "spark.sql.streaming.stateStore.rocksdb.allowFAllocate": "false",
}


def sha256(text: Column) -> Column:
    return F.sha2(text, 256)


@contextmanager
def _settings(spark: SparkSession, wanted: dict[str, str]):
    before = {k: spark.conf.get(k, None) for k in wanted}
    for k, v in wanted.items():
        spark.conf.set(k, v)
    try:
        yield
    finally:
        for k, v in before.items():
            spark.conf.unset(k) if v is None else spark.conf.set(k, v)


def update_state(spark: SparkSession, arrivals: str, state: str) -> DataFrame:
    """Stream the files in ``arrivals`` that ``state`` has not seen yet into it.

    Returns (digest, keeper, copies) as the state now holds them.  Both paths are
    folders in shared storage; call it again after more files have arrived.
    """
    schema = "digest string, doc_id long, file string, row long"
    rows = spark.readStream.schema(schema).parquet(arrivals)
    groups = rows.groupBy("digest").agg(
        F.max(F.struct("doc_id", "file", "row")).alias("keeper"), F.count("*").alias("copies")
    )
    with _settings(spark, STATE_SETTINGS):
        query = (
            groups.writeStream.format("noop")
            .outputMode("update")
            .option("checkpointLocation", state)
            .trigger(availableNow=True)
            .start()
        )
        query.awaitTermination()
        held = spark.read.format("statestore").load(state)
    keeper, copies = (F.col("value").getField(i) for i in held.schema["value"].dataType.names)
    return held.select(
        F.col("key.digest").alias("digest"), keeper.alias("keeper"), copies.alias("copies")
    )


def deduplicate(
    docs: DataFrame,
    normalise: Callable[[Column], Column] = ascii_lower,
    digest: Callable[[Column], Column] = sha256,
) -> DataFrame:
    """Group the rows of ``docs`` by equal normalised text.

    ``docs`` is read from files and has doc_id and text.  Returns one row per row
    of ``docs``: doc_id, file, row (where the text lies), keep_id, group_size,
    kept and digest.  Of equal texts the largest doc_id stays; a null doc_id stays
    only if the whole group has none, and of rows repeated under one doc_id exactly
    one stays.  A null text counts as empty; an empty table gives no rows.  Other
    columns are ignored.
    """
    spark = docs.sparkSession
    text = normalise(F.coalesce(F.col("text"), F.lit("")))
    place = [F.col("_metadata.file_path").alias("file"), F.col("_metadata.row_index").alias("row")]
    arrivals = scratch_path(spark, "arrivals")
    docs.select(digest(text).alias("digest"), "doc_id", *place).write.parquet(arrivals)
    state = stored(update_state(spark, arrivals, scratch_path(spark, "dedup-state")), "dedup-groups")
    rows = spark.read.parquet(arrivals).join(state, "digest")

    repeated = state.where("copies > 1")
    texts = docs.select(text.alias("body"), *place, digest(text).alias("digest")).where(
        may_hold(repeated.select("digest"), F.col("digest"))
    )
    hits = texts.join(repeated, "digest")
    is_keeper = (F.col("file") == F.col("keeper.file")) & (F.col("row") == F.col("keeper.row"))
    kept_texts = texts.join(repeated.select("digest", "keeper"), "digest").where(is_keeper)
    others = hits.where(~is_keeper).join(kept_texts.select("digest", F.col("body").alias("kept_body")), "digest")
    unequal = stored(others.where("body != kept_body").select("digest", "body", "file", "row"), "dedup-unequal")
    if not unequal.isEmpty():
        rows = _regroup(rows, unequal)
    this_row = F.struct("doc_id", "file", "row")
    return rows.select(
        "doc_id", "file", "row",
        F.col("keeper.doc_id").alias("keep_id"),
        F.col("copies").alias("group_size"),
        this_row.eqNullSafe(F.col("keeper")).alias("kept"),
        "digest",
    )


def _regroup(rows: DataFrame, unequal: DataFrame) -> DataFrame:
    """Give rows whose text differs from that of their digest's keeper groups of their own, by full text."""
    loose = rows.drop("keeper", "copies").join(unequal.drop("digest"), ["file", "row"])
    own = loose.groupBy("digest", "body").agg(
        F.max(F.struct("doc_id", "file", "row")).alias("keeper"), F.count("*").alias("copies")
    )
    moved = loose.join(own, ["digest", "body"]).drop("body")
    gone = unequal.groupBy("digest").agg(F.count("*").alias("gone"))
    rest = (
        rows.join(unequal.select("file", "row"), ["file", "row"], "left_anti")
        .join(gone, "digest", "left")
        .withColumn("copies", F.col("copies") - F.coalesce("gone", F.lit(0)))
        .drop("gone")
    )
    return rest.unionByName(moved)


def exact_copies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document with the row that stays for its text, ignoring the case of A-Z."""
    found = deduplicate(table(spark, tables_dir, "documents"))
    return found.select("doc_id", "keep_id", "group_size", "kept", F.col("digest").alias("text_sha256"))


def drop_copies(docs: DataFrame) -> DataFrame:
    """The rows of ``docs`` that stay, with their columns."""
    gone = deduplicate(docs).where("not kept").select("file", "row")
    place = {"_file": F.col("_metadata.file_path"), "_row": F.col("_metadata.row_index")}
    return (
        docs.withColumns(place)
        .join(gone, (F.col("_file") == gone["file"]) & (F.col("_row") == gone["row"]), "left_anti")
        .drop("_file", "_row")
    )
