"""Queries over labelled vectors: each takes (spark, tables_dir).

``tables_dir`` holds ``embeddings.parquet`` (vec_id, embedding, label).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.operators.positions import ordered_position
from tessera.operators.vector_knn import classify
from tessera.session import cut_lineage
from tessera.sources.ballots import holdout_cut

KNN_K = 10


def vector_label_predictions(spark: SparkSession, tables_dir: str, k: int = KNN_K) -> DataFrame:
    """Learn labels from the first vectors by id and predict those of the rest, by exact nearest neighbours."""
    vectors = spark.read.parquet(f"{tables_dir.rstrip('/')}/embeddings.parquet")
    bad = lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf"))
    usable = vectors.where(F.col("label").isNotNull() & (F.size("embedding") > 0) & ~F.exists("embedding", bad))
    rows = usable.select(F.col("vec_id").alias("id"), "label", F.col("embedding").cast("array<double>").alias("vector"))
    placed = cut_lineage(ordered_position(rows, ["id"]))
    cut = holdout_cut(placed.count())
    test = placed.where(F.col("position") >= cut)
    found = classify(placed.where(F.col("position") < cut).drop("position"), test, k)
    return test.select("id", F.col("label").alias("actual")).join(found, "id").select(
        F.col("id").alias("vec_id"), "actual", "predicted", "n_neighbors", "n_votes", "radius"
    )


# DuckDB rendition used as an independent check (view: embeddings).  It pairs every test
# vector with every training vector.
VECTOR_LABEL_PREDICTIONS_SQL = f"""
WITH u AS (
  SELECT vec_id, label, CAST(embedding AS DOUBLE[]) AS v, row_number() OVER (ORDER BY vec_id) AS place, count(*) OVER () AS n
  FROM embeddings
  WHERE label IS NOT NULL AND len(embedding) > 0 AND len(list_filter(embedding, lambda x: x IS NULL OR NOT isfinite(x))) = 0
),
d AS (SELECT q.vec_id, t.label, list_distance(q.v, t.v) AS dist
      FROM (SELECT * FROM u WHERE place > n * 335 // 435) q JOIN (SELECT * FROM u WHERE place <= n * 335 // 435) t ON len(q.v) = len(t.v)),
r AS (SELECT *, row_number() OVER (PARTITION BY vec_id ORDER BY dist) AS place FROM d),
k AS (SELECT vec_id, max(dist) AS last FROM r WHERE place <= {KNN_K} GROUP BY vec_id),
v AS (SELECT vec_id, label, count(*) AS votes, max(dist) AS dist FROM d JOIN k USING (vec_id) WHERE dist <= last * (1 + 1e-9) GROUP BY ALL)
SELECT u.vec_id, any_value(u.label) AS actual, arg_min(v.label, (-votes, v.label)) AS predicted,
       coalesce(CAST(sum(votes) AS BIGINT), 0) AS n_neighbors, coalesce(max(votes), 0) AS n_votes, max(dist) AS radius
FROM u LEFT JOIN v USING (vec_id) WHERE place > n * 335 // 435 GROUP BY u.vec_id
"""
