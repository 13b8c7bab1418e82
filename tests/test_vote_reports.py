"""Ballots on a line, parties of unlabelled ballots, and the study's comparisons."""

import numpy as np
import pytest

from tessera.operators.ideal_points import ideal_points
from tessera.plans import vote_queries as vq
from tests.oracle import assert_same

VOTES = ["a", "b", "c"]


def test_parties_of_unlabelled_ballots_equal_their_sql(spark, data_dir):
    tables = f"{data_dir}/odd"
    assert_same(vq.unlabelled_ballot_parties(spark, tables), tables, vq.UNLABELLED_BALLOT_PARTIES_SQL)


@pytest.mark.parametrize("flipped", [False, True])
def test_positions_are_the_first_principal_component(spark, flipped):
    random = np.random.default_rng(1)
    side = random.random(500) < 0.4
    x = np.where(random.random((500, 3)) < 0.15, 0, np.where(random.random((500, 3)) < np.where(side, 0.9, 0.2)[:, None], 1, -1))
    shown = x * [-1, 1, 1] if flipped else x
    rows = [(i, "republican" if s else "democrat", *("?yn"[v] for v in own)) for i, (s, own) in enumerate(zip(side, shown.tolist(), strict=True))]
    found = ideal_points(spark.createDataFrame(rows, "row_id long, party string, a string, b string, c string"), VOTES, "republican").toPandas()
    centred = x - x.mean(axis=0)
    expected = centred @ np.linalg.svd(centred, full_matrices=False)[2][0]
    expected *= np.sign(expected[side].mean() - expected[~side].mean())
    assert np.allclose(found.sort_values("row_id")["position"], expected)


def test_positions_without_ballots_or_with_one_party(spark):
    df = spark.createDataFrame([(1, "democrat", "y", "n", "?")] * 2, "row_id long, party string, a string, b string, c string")
    assert [r.position for r in ideal_points(df, VOTES, "republican").collect()] == [0, 0]
    assert ideal_points(df.where("false"), VOTES, "republican").count() == 0
