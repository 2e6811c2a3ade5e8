"""Validation, repeats and restatements on feed lines made up for the test."""

import datetime as dt

from shelfwise.functions.weeks import week_id_from
from shelfwise.operators import ingest, pricing
from tests.plan_text import sorts_before_a_shuffle

SCHEMA = (
    "store_id string, sku_id string, week_id string, date date, price double, promo_flag int, promo_mechanic string, "
    "qty long, pull_forward_next long, baskets int, stock_on_hand long, loaded_at timestamp"
)


def _line(store, sku, week_id, day, price, flag, mech, qty, loaded):
    return (store, sku, week_id, day, price, flag, mech, qty, 0, 1, None, loaded)


def test_clean_and_quarantine(spark):
    d1, d2 = dt.date(2024, 1, 1), dt.date(2024, 1, 8)
    t1, t2, t3 = (dt.datetime(2024, 1, 10, h) for h in (1, 2, 3))
    lines = [
        _line("S1", "K1", "W001", d1, 5.0, 0, "NONE", 3, t1),
        _line("S1", "K1", "W001", d1, 5.0, 0, "NONE", 3, t1),  # exact repeat
        _line("S1", "K1", " w1 ", d1, 4.5, 1, " pct10", 4, t2),  # restatement, odd id and mechanic
        _line("S1", "K1", "2024-02", d2, 5.0, 0, "none", 2, t1),  # malformed id: week from the date
        _line("S1", "K2", "W002", d2, 5.0, 0, "NONE", 2, t1),  # unknown SKU
        _line("S9", "K1", "W002", d2, 5.0, 0, "NONE", 2, t1),  # unknown store
        _line("S1", "K1", "W003", d2, None, 0, "NONE", 2, t3),  # missing price
        _line("S1", "K1", "W004", d2, 5.0, 0, "NONE", -1, t3),  # negative qty
        _line("S1", "K1", "W005", d2, 5.0, 0, None, 1, t3),  # missing mechanic
        _line("S1", "K1", "W006", d2, 5.0, 0, "PCT20", 1, t3),  # flag disagrees with mechanic
    ]
    epos = spark.createDataFrame(lines, SCHEMA)
    products = spark.createDataFrame([("K1",)], "sku_id string")
    stores = spark.createDataFrame([("S1",)], "store_id string")
    clean = {r.week_num: r for r in ingest.clean_sales(epos, products, stores).collect()}
    assert sorted(clean) == [1, 2]
    assert clean[1].qty == 4 and clean[1].promo_mechanic == "PCT10" and clean[1].week_id == "W001"
    assert clean[2].week_id == "W002"
    reasons = sorted(r.reason for r in ingest.epos_quarantine(epos, products, stores).collect())
    assert reasons == ["bad_mechanic", "bad_price", "bad_qty", "flag_mismatch", "unknown_sku", "unknown_store"]
    checked = ingest.checked_lines(epos, products, stores)
    audit = ingest.late_restatement_audit(checked).collect()
    assert len(audit) == 1 and audit[0].week_num == 1 and audit[0].qty_change == 1
    issues = ingest.feed_issue_counts(checked).filter("store_id = 'S1'").first()
    assert issues.lines == 9 and issues.repeated_lines == 1 and issues.restated_keys == 1
    assert issues.rejected == 5 and issues.bad_week_id == 1


def test_lines_are_not_sorted_before_they_are_dealt_out(spark):
    lines = spark.createDataFrame([_line("S1", "K1", "W001", dt.date(2024, 1, 1), 5.0, 0, "NONE", 3, dt.datetime(2024, 1, 10))], SCHEMA)
    valid = lines.selectExpr("*", "int(substr(week_id, 2)) as week_num", "promo_mechanic as mechanic")
    assert not sorts_before_a_shuffle(ingest.latest_versions(valid))
    assert not sorts_before_a_shuffle(pricing.recent_unpromoted(valid, ["sku_id"]))


def test_week_ids_have_at_least_three_digits(spark):
    weeks = spark.createDataFrame([(7,), (999,), (1000,), (-5,), (None,)], "week int")
    assert [r[0] for r in weeks.select(week_id_from(weeks["week"])).collect()] == ["W007", "W999", "W1000", "W-05", "Wnull"]
