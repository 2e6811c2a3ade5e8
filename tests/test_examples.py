"""Worked examples of the report rules, on small frames built here."""

import datetime as dt

import pytest

from shelfwise.operators import explore, impact, learning, pricing, uplift

APPROX = dict(abs=1e-6)


def test_demand_profile_cv_and_adi(spark):
    rows = []
    for sku, qtys in {"A": [0, 4, 0, 0, 2, 6], "B": [0, 0, 0, 0], "C": [0, 5, 0], "D": [7]}.items():
        rows += [("S1", sku, w + 1, q) for w, q in enumerate(qtys)]
    clean = spark.createDataFrame(rows, "store_id string, sku_id string, week_num int, qty long")
    stores = spark.createDataFrame([("S1", "Coastal")], "store_id string, region string")
    got = {r.sku_id: r for r in explore.demand_profile(clean, stores).collect()}
    assert got["A"].cv == pytest.approx(1.264911, **APPROX) and got["A"].adi == 2
    assert got["B"].cv == 0 and got["B"].adi == 4
    assert got["C"].cv == pytest.approx(1.732051, **APPROX) and got["C"].adi == 3
    assert got["D"].cv == 0 and got["D"].adi == 1 and got["D"].std_qty is None


def _sales(spark, pairs, sku="K1", region="Coastal"):
    rows = [(region, sku, float(p), q) for p, q in pairs]
    return spark.createDataFrame(rows, "region string, sku_id string, price double, qty long")


def test_price_elasticity_slope_and_guards(spark):
    pairs = [(1, 64), (2, 16), (4, 4), (8, 1)] * 3
    got = pricing.price_elasticity(_sales(spark, pairs)).filter("region = 'Coastal'").first()
    assert got.beta == pytest.approx(-2.0, **APPROX) and got.n == 12 and got.elastic
    short = pricing.price_elasticity(_sales(spark, pairs[:-1])).filter("region = 'Coastal'").first()
    assert short.beta is None and short.beta_used == -1.2
    flat = pricing.price_elasticity(_sales(spark, [(3, q) for q in range(1, 14)])).filter("region = 'Coastal'").first()
    assert flat.beta is None and flat.beta_used == -1.2


def _curve_inputs(spark, beta):
    return spark.createDataFrame(
        [("Coastal", "K1", beta, beta, 10.0, 10.0, 6.0, "Rice", "B")],
        "region string, sku_id string, beta double, beta_used double, base_units double, base_price double, "
        "cogs double, category string, brand string",
    )


def test_discount_curve_and_best_discount(spark):
    curve = pricing.discount_curve(_curve_inputs(spark, -2.0))
    m = {r.mechanic: r.margin for r in curve.collect()}
    assert m["PCT10"] == pytest.approx(37.037037, **APPROX)
    assert m["PCT15"] == pytest.approx(34.602076, **APPROX)
    assert m["PCT20"] == pytest.approx(31.25, **APPROX)
    best = pricing.best_discount(curve).first()
    assert best.best_mechanic == "PCT10" and best.gain == pytest.approx(-2.962963, **APPROX)
    best4 = pricing.best_discount(pricing.discount_curve(_curve_inputs(spark, -4.0))).first()
    assert best4.best_mechanic == "PCT20"
    assert best4.best_margin == pytest.approx(48.828125, **APPROX) and best4.gain == pytest.approx(8.828125, **APPROX)


def _enriched(spark, rows):
    schema = (
        "region string, store_id string, sku_id string, week_num int, category string, promo_flag int, "
        "promo_mechanic string, qty long, margin double, pull_forward_next long"
    )
    return spark.createDataFrame(rows, schema)


def test_uplift_proxy_band(spark):
    # Eight unpromoted rows of 10 units at prices giving beta -2 would need a fit; here
    # the prior is replaced by a fitted -2 through a price ladder over 12 rows.
    ladder = [(1.0, 64), (2.0, 16), (4.0, 4), (8.0, 1)] * 3
    rows = []
    for i, (p, q) in enumerate(ladder):
        rows.append(("Coastal", f"S{i:02d}", "K1", i + 1, "Rice", 0, "NONE", q, float(q), p))
    enriched = spark.createDataFrame(
        rows,
        "region string, store_id string, sku_id string, week_num int, category string, promo_flag int, "
        "promo_mechanic string, qty long, margin double, price double",
    )
    dim = spark.createDataFrame(
        [("K1", "B", "Value", 10.0, 6.0)], "sku_id string, brand string, price_tier string, base_price double, cogs double"
    )
    got = uplift.uplift_proxy(enriched, dim).filter("region = 'Coastal'").first()
    units = max(1.0, sum(q for _, q in ladder[-8:]) / 8)
    p = (8.5 - 6) * units * 0.85 ** -2 - 4 * units
    assert got.pred_incremental_margin == pytest.approx(p, **APPROX)
    assert got.upl_ci_low == pytest.approx(p - 0.2 * abs(p), **APPROX)
    assert got.upl_ci_high == pytest.approx(p + 0.2 * abs(p), **APPROX)
    # The worked example: 10 units at beta -2 gives -5.397924 and band -6.477509 .. -4.318339.
    p10 = (8.5 - 6) * 10 * 0.85 ** -2 - 4 * 10
    assert p10 == pytest.approx(-5.397924, **APPROX)


def test_capture_curve(spark):
    rows = [("Coastal", "Rice", f"K{i}", v) for i, v in enumerate([6.0, 3.0, 1.0, -2.0])]
    up = spark.createDataFrame(rows, "region string, category string, sku_id string, pred_incremental_margin double")
    got = [r.cum_pct for r in uplift.capture_curve(up).orderBy("rank").collect()]
    assert got == pytest.approx([60.0, 90.0, 100.0, 100.0])


def _series(spark, values):
    rows = [("Coastal", "Rice", "margin", i + 1, float(v)) for i, v in enumerate(values)]
    return spark.createDataFrame(rows, "region string, category string, metric string, week_num int, value double")


def test_naive_counterfactual_and_summary(spark):
    s = _series(spark, [10, 20, 30, 40])
    cf = impact.naive_counterfactual(s)
    assert [r.counterfactual for r in cf.orderBy("week_num").collect()] == [25.0] * 4
    summ = impact.impact_summary(cf).first()
    assert (summ.total_incremental, summ.peak_incremental, summ.pct_positive) == (0.0, 15.0, 50.0)
    cf2 = impact.naive_counterfactual(s, season=2)
    assert [r.counterfactual for r in cf2.orderBy("week_num").collect()] == [25.0, 25.0, 10.0, 20.0]
    summ2 = impact.impact_summary(cf2).first()
    assert (summ2.total_incremental, summ2.peak_incremental, summ2.pct_positive) == (20.0, 20.0, 50.0)


def test_seasonal_counterfactual_falls_back_without_history(spark):
    s = _series(spark, [10, 20, 30, 40])
    got = [r.counterfactual for r in impact.seasonal_counterfactual(s).orderBy("week_num").collect()]
    assert got == [25.0] * 4


def test_arm_values_prior_counts_once(spark):
    priors = spark.createDataFrame([("Coastal", "Rice", 0.1, 1, 4.0)], "region string, category string, discount double, skus long, prior double")
    trials = spark.createDataFrame(
        [
            (1, "S1", "Coastal", "Rice", 1, 0.1, 6.0, dt.datetime(2026, 1, 1)),
            (2, "S1", "Coastal", "Rice", 2, 0.1, 8.0, dt.datetime(2026, 1, 2)),
            (2, "S1", "Coastal", "Rice", 2, 0.1, 8.0, dt.datetime(2026, 1, 2)),
            (3, "S1", "Coastal", "Rice", 3, 0.1, None, dt.datetime(2026, 1, 3)),
        ],
        "trial_id long, store_id string, region string, category string, week int, discount double, reward double, "
        "recorded_at timestamp",
    )
    got = learning.arm_values(priors, trials).filter("region = 'Coastal' AND week = 12").first()
    assert got.n == 2 and got.n + 1 == 3 and got.q == pytest.approx(6.0)


def test_intervention_week_uses_earlier_mean(spark):
    s = _series(spark, [10, 20, 30, 40])
    cf = impact.naive_counterfactual(s, intervention_week=3)
    assert [r.counterfactual for r in cf.orderBy("week_num").collect()] == [15.0] * 4
    summ = impact.impact_summary(cf, intervention_week=3).first()
    assert (summ.total_incremental, summ.peak_incremental, summ.pct_positive) == (40.0, 25.0, 100.0)


def test_filter_scope(spark):
    from shelfwise.functions.scopes import filter_scope

    df = spark.createDataFrame([("Coastal", "Rice"), ("Capital", "Rice"), ("Coastal", "Oils")], "region string, category string")
    assert filter_scope(df, region="All Regions", category="Rice").count() == 2
    assert filter_scope(df, region="Coastal").count() == 2
