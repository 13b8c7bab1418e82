import os

from pyspark.sql import functions as F
from tessera.plans import tree_queries as tq
from tessera.plans.vote_queries import VoteData
from tessera.sources import ballots as bal
from tests.oracle import assert_same


def test_root_split_matches_duckdb(spark, data_dir):
    d = os.path.join(data_dir, "sf0.01")
    assert_same(tq.root_split_gain_ratio(spark, d), d, tq.ROOT_SPLIT_GAIN_RATIO_SQL)


def test_boosted_holdout_beats_majority(spark, data_dir):
    d = os.path.join(data_dir, "sf0.001")
    preds = tq.boosted_trees_holdout(spark, d)
    data = VoteData(spark, d)
    n_test = data.n - bal.holdout_cut(data.n)
    rows = preds.collect()
    assert len(rows) == n_test and len({r.row_id for r in rows}) == n_test
    correct = sum(r.actual == r.predicted for r in rows)
    majority = max(sum(r.actual == p for r in rows) for p in bal.PARTIES)
    assert correct >= majority


def _parity_rows(spark, n_bits=8):
    """Made-up rows whose label is one code bit chosen by others, which needs a deep tree."""
    rows = [(i, i, "a" if i >> (i & 7) & 1 else "b", 2.0) for i in range(1 << n_bits)]
    return spark.createDataFrame(rows, "row_id long, code long, label string, weight double")


def test_tuning_covers_the_whole_grid(spark, data_dir):
    found = tq.tune_tree_bootstrap(spark, os.path.join(data_dir, "sf0.001")).collect()
    grid = {(t, m, w) for t in (1, 10, 20) for m in ("tree", "rules") for w in (False, True)}
    assert {(r.trials, r.model, r.winnow) for r in found} == grid and len(found) == 12
    assert sum(r.is_best for r in found) == 1
    assert next(r for r in found if r.is_best).accuracy_mean == max(r.accuracy_mean for r in found) > 0.6
