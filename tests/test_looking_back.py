"""Backtests, stock checks and intervals on small examples made up for these tests."""

import datetime as dt

import numpy as np
import pytest

from shelfwise.operators import outcomes


def test_resampled_interval_matches_a_bootstrap(spark):
    rng = np.random.default_rng(3)
    groups = {"few": rng.exponential(50, 4), "some": rng.exponential(50, 25), "many": rng.normal(5, 9, 400), "equal": np.full(9, 2.0)}
    rows = [("North", name, float(x)) for name, values in groups.items() for x in values]
    got = outcomes.category_promo_interval(spark.createDataFrame(rows, "region string, category string, net double")).collect()
    assert len(got) == 8
    for r in got:
        x = groups[r["category"]]
        assert r["mean_net"] == pytest.approx(x.mean()) and r["promotions"] == len(x)
        if len(x) < 5:
            assert (r["ci_low"], r["ci_high"]) == pytest.approx((0.8 * x.mean(), 1.2 * x.mean()))
            continue
        means = rng.choice(x, (20_000, len(x))).mean(axis=1)
        allowed = 0.1 * x.std() / np.sqrt(len(x)) + 1e-9
        assert abs(r["ci_low"] - np.quantile(means, 0.1)) <= allowed
        assert abs(r["ci_high"] - np.quantile(means, 0.9)) <= allowed
