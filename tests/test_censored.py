"""The fit of ranges against its exact solution and a search over the likelihood."""

from __future__ import annotations

import math
from statistics import NormalDist

import numpy as np
import pytest
from pyspark.sql import functions as F

from ratecraft.operators.censored import fit_ranges, typical_from_ranges
from ratecraft.plans import research


def test_three_ranges_have_an_exact_solution():
    cuts, counts = (4.3, 4.7), np.array([900.0, 70.0, 30.0])
    mean, deviation = fit_ranges(np.array([-np.inf, *cuts]), np.array([*cuts, np.inf]), counts)
    z = [NormalDist().inv_cdf(share) for share in (0.9, 0.97)]
    expected = (cuts[1] - cuts[0]) / (z[1] - z[0])
    assert (mean, deviation) == pytest.approx((cuts[0] - expected * z[0], expected), rel=1e-6)


@pytest.mark.parametrize("seed", range(5))
def test_no_nearby_fit_is_likelier(seed):
    rng = np.random.default_rng(seed)
    cuts = np.log10([20_000, 50_000, 100_000, 200_000, 500_000, 1_000_000, 10_000_000])
    low, high, counts = np.array([-np.inf, *cuts[:-1]]), cuts, rng.integers(1, 5000, 7).astype(float)
    likelihood = lambda m, s: sum(n * math.log(NormalDist(m, s).cdf(h) - (NormalDist(m, s).cdf(l) if l > -np.inf else 0)) for l, h, n in zip(low, high, counts))
    mean, deviation = fit_ranges(low, high, counts)
    best = likelihood(mean, deviation)
    assert all(likelihood(mean + i * 0.002, deviation + j * 0.002) <= best for i in (-1, 0, 1) for j in (-1, 0, 1))


def test_groups_and_unusable_rows(spark):
    rows = [("a", None, 20_000)] * 5 + [("a", 20_000, 50_000)] * 3 + [("a", 50_000, 100_000)] * 2 + [("a", 9, 9), ("a", None, 0)]
    rows += [("one", None, 20_000), ("one", 0, 20_000), ("touching", None, 10), ("touching", 10, 20), (None, 5, 10)]
    frame = spark.createDataFrame(rows, "band string, low long, high long")
    found = {r.band: tuple(r)[1:] for r in typical_from_ranges(frame, "band", F.col("low"), F.col("high"), "typical").collect()}
    assert found["a"][:2] == (10, 5) and found["a"][2] == pytest.approx(20_000, rel=0.2) and found["a"][3] > 0
    assert (found["one"], found["touching"], found[None]) == ((2, 2, None, None), (2, 1, None, None), (1, 0, None, None))


@pytest.mark.parametrize("folder", ["sf0001", "odd_dir"])
def test_catalog_bands(spark, folder, request):
    found = research.censored_owner_estimates(spark, request.getfixturevalue(folder)).collect()
    assert found and all(r.censored <= r["items"] and (r.sigma is None or r.sigma > 0) for r in found)
