import os

from pyspark.sql import Window
from pyspark.sql import functions as F

from tessera.operators import paper_store
from tessera.plans import citation_queries as cq
from tessera.streaming import citations as streaming


def _write_batches(spark, chunks, folder, n_batches):
    """Cut the table into rec_id-ordered files, the way a harvester lands them."""
    ordered = chunks.withColumn("_b", F.ntile(n_batches).over(Window.orderBy("rec_id")))
    for b in range(1, n_batches + 1):
        ordered.where(F.col("_b") == b).drop("_b").coalesce(1).write.parquet(os.path.join(folder, f"batch-{b:03d}"))


def test_streaming_links_and_in_degree_survive_restarts(spark, data_dir, out_dir):
    d = os.path.join(data_dir, "sf0.001")
    chunks = spark.read.parquet(cq.bib_path(d))
    landing = os.path.join(out_dir, "landing")
    os.makedirs(landing)
    _write_batches(spark, chunks, landing, 4)
    links_out = os.path.join(out_dir, "links_job")
    counts_out = os.path.join(out_dir, "counts_job")
    folders = sorted(os.listdir(landing))
    # Feed the files one at a time and restart the queries after each.
    feed = os.path.join(out_dir, "feed")
    os.makedirs(feed)
    for name in folders:
        part = [f for f in os.listdir(os.path.join(landing, name)) if f.endswith(".parquet")][0]
        os.rename(os.path.join(landing, name, part), os.path.join(feed, f"{name}.parquet"))
        for _ in range(2):
            stream = streaming.read_chunk_stream(spark, feed, glob="*.parquet")
            streaming.start_links_export(stream, links_out, links_out + "/_ck").awaitTermination()
            stream = streaming.read_chunk_stream(spark, feed, glob="*.parquet")
            streaming.start_in_degree(stream, counts_out, counts_out + "/_ck").awaitTermination()
    got = sorted((r.src, r.dst) for r in streaming.read_links(spark, links_out).collect())
    expected = sorted((r.src, r.dst) for r in cq.citation_edges(spark, d).collect())
    assert got == expected
    got_deg = {r.paper_id: r.in_degree for r in streaming.read_in_degree(spark, counts_out).collect()}
    exp_deg = {r.paper_id: r.in_degree for r in cq.in_degree(spark, d).collect()}
    assert got_deg == exp_deg


def test_upsert_order_and_repeat_invariant(spark, data_dir, out_dir):
    d = os.path.join(data_dir, "odd")
    chunks = spark.read.parquet(cq.bib_path(d))
    first = chunks.where(F.col("rec_id") % 2 == 0)
    second = chunks.where(F.col("rec_id") % 2 == 1)
    a = os.path.join(out_dir, "a")
    b = os.path.join(out_dir, "b")
    paper_store.merge_batch(spark, a, first)
    paper_store.merge_batch(spark, a, second)
    paper_store.merge_batch(spark, b, second)
    paper_store.merge_batch(spark, b, first)
    paper_store.merge_batch(spark, b, first)  # merging a batch twice changes nothing
    ta = sorted(tuple(r) for r in paper_store.read_papers(spark, a).collect())
    tb = sorted(tuple(r) for r in paper_store.read_papers(spark, b).collect())
    assert ta == tb
    assert len({r[0] for r in ta}) == len(ta)


def test_streams_read_a_table_kept_as_one_file_or_as_a_folder(spark, data_dir, out_dir):
    from tessera.plans import citation_queries as queries

    whole = f"{data_dir}/sf0.001"
    spark.read.parquet(f"{whole}/bib_records.parquet").repartition(5).write.parquet(f"{out_dir}/bib_records.parquet")
    edges, degrees = (sorted(map(tuple, df.collect())) for df in (queries.citation_edges(spark, whole).select("src", "dst"), queries.in_degree(spark, whole)))
    for folder in (whole, out_dir):
        assert sorted(map(tuple, queries.streaming_links_export(spark, folder).collect())) == edges
        assert sorted(map(tuple, queries.streaming_in_degree(spark, folder).collect())) == degrees
