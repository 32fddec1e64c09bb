"""Drawdown episodes, tracking, tax lots, simulated portfolios and churn: their laws and plain versions."""

from __future__ import annotations

import datetime as dt
from collections import defaultdict
from decimal import Decimal

import numpy as np
import pytest
from pyspark.sql import functions as F

from fundlake.config import Params
from fundlake.operators import churn, simulation
from fundlake.operators.tax_lots import capital_gains
from fundlake.plans import entrypoints as jobs
from fundlake.plans.warehouse import Warehouse

START = dt.date(2024, 1, 1)


def test_the_deepest_episode_is_the_maximum_drawdown(spark, tiny):
    deepest = jobs.drawdown_episodes(spark, tiny).groupBy("scheme_code").agg(F.round(F.min("depth_pct"), 4).alias("depth"))
    both = jobs.risk_metrics(spark, tiny).join(deepest, "scheme_code").collect()
    assert both and all(r.max_drawdown == pytest.approx(r.depth, abs=1e-4) for r in both)


def queued_lots(rows):
    """The same lots from plain queues: (sale, purchase or None) -> units."""
    queues, lots = defaultdict(list), {}
    for h, who, fund, day, kind, _, units in sorted((r for r in rows if r[6] and r[6] > 0), key=lambda r: (r[3], r[4] == "Redemption", r[0])):
        queue = queues[who, fund]
        if kind != "Redemption":
            queue.append([h, units])
            continue
        while units and queue:
            taken = min(units, queue[0][1])
            lots[h, queue[0][0]] = taken
            units, queue[0][1] = units - taken, queue[0][1] - taken
            if not queue[0][1]:
                queue.pop(0)
        if units:
            lots[h, None] = units
    return lots


def test_lots_equal_those_of_a_queue(spark):
    pick = np.random.default_rng(4)
    rows = [(f"{pick.integers(10**9):09d}{n}", f"I{pick.integers(3)}", f"F{pick.integers(2)}", START + dt.timedelta(int(pick.integers(60))),
             str(pick.choice(["SIP", "Lumpsum", "Redemption"])), Decimal(int(pick.integers(1, 900))),
             [Decimal(int(pick.integers(-1, 9))), None][int(pick.random() < 0.05)]) for n in range(400)]
    schema = ("transaction_hash string, investor_id string, scheme_code string, transaction_date date, transaction_type string, "
              "amount decimal(18,2), units decimal(18,4)")
    made = capital_gains(spark.createDataFrame(rows, schema)).collect()
    want = queued_lots(rows)
    assert {(r.sale_hash, r.purchase_hash): r.units for r in made} == want and len(made) == len(want)
    assert any(p is None for _, p in want) and any(p for _, p in want)
    amount, units = {r[0]: float(r[5]) for r in rows}, {r[0]: float(r[6] or 0) for r in rows}
    for r in made:
        assert r.proceeds == pytest.approx(amount[r.sale_hash] * float(r.units) / units[r.sale_hash])
        assert r.financial_year == "FY2023-24" if r.sale_date < dt.date(2024, 4, 1) else "FY2024-25"
        if r.purchase_hash:
            assert r.gain == pytest.approx(r.proceeds - amount[r.purchase_hash] * float(r.units) / units[r.purchase_hash])
            assert r.holding_days == (r.sale_date - r.purchase_date).days >= 0
        else:
            assert (r.purchase_date, r.holding_days, r.cost, r.gain) == (None,) * 4


def test_sales_add_up_to_their_units(spark, tiny):
    lots = jobs.capital_gains(spark, tiny).groupBy("sale_hash").agg(F.sum("units").alias("taken"))
    sales = Warehouse(spark, tiny).fact_transactions.where("transaction_type = 'Redemption' and units > 0")
    assert sales.count() == lots.count() == sales.join(lots, F.expr("sale_hash = transaction_hash and taken = units")).count()


def test_simulated_values_equal_plain_draws(spark):
    pick, days = np.random.default_rng(5), 120
    moves = pick.normal(0.0005, 0.01, (2, days))
    moves[1, 60:] = 0  # the second fund has no return on these days
    returns = spark.createDataFrame([(f"F{f}", START + dt.timedelta(d), float(moves[f, d])) for f in (0, 1) for d in range(days) if f == 0 or d < 60]
                                    + [("NEW", START, 0.5)], "scheme_code string, date date, r double")
    held = spark.createDataFrame([("A", "F0", Decimal(100)), ("A", "F1", Decimal(300)), ("A", "NEW", Decimal(5)), ("B", "F1", Decimal(0)), ("C", "F0", Decimal(1)), ("D", "NEW", Decimal(1))],
                                 "investor_id string, scheme_code string, value decimal(38,8)")
    found = {r.investor_id: r for r in simulation.portfolio_simulation(held, returns, Params()).collect()}
    assert found.keys() == {"A", "C"} and found["A"].start_value == 400
    drawn = pick.integers(0, days, (20000, 252))
    ends = 100 * np.prod(1 + moves[0][drawn], axis=1) + 300 * np.prod(1 + moves[1][drawn], axis=1)
    for p, value in ((5, found["A"].value_p05), (50, found["A"].value_p50), (95, found["A"].value_p95)):
        assert abs(np.mean(ends < value) * 100 - p) < 2
    assert abs(np.mean(ends < 399.99) * 100 - found["A"].loss_chance_pct) < 2


def chance_rated_above(score, gone):
    order = score.rank()
    n = gone.sum()
    return (order[gone].sum() - n * (n + 1) / 2) / (n * (len(gone) - n))


def test_churn_is_predicted_from_the_past(spark, small):
    larger = small.replace("sf0.01", "sf0.1")  # the smaller folder has too few investors to judge by
    txns = Warehouse(spark, larger).fact_transactions
    rows = churn.sip_churn(txns).toPandas()
    now = rows.origin.max()
    assert rows[rows.origin == now].churned.isna().all() and rows.churn_probability.between(0, 1).all()
    tested = rows[rows.origin != now]
    gone = tested.churned.astype(bool)
    before = churn.month_shift(now, -churn.GONE_MONTHS - 1)
    funds = (txns.where("transaction_type = 'SIP'").where(F.trunc("transaction_date", "month") == F.lit(before))
             .groupBy("investor_id").agg(F.count_distinct("scheme_code").alias("funds")).toPandas().set_index("investor_id").funds)
    assert set(funds.index) == set(tested.investor_id)
    if min(gone.sum(), (~gone).sum()) >= 50:
        plain = chance_rated_above(-tested.investor_id.map(funds), gone)
        assert chance_rated_above(tested.churn_probability, gone) >= plain - 0.03
        assert gone.mean() / 2 <= tested.churn_probability.mean() <= gone.mean() * 2


def test_a_prediction_uses_no_later_transaction(spark, tiny):
    txns = Warehouse(spark, tiny).fact_transactions
    rated = lambda df: {r.investor_id: r.churn_probability for r in churn.sip_churn(df).where("churned is not null").collect()}
    last = churn.month_shift(txns.agg(F.max("transaction_date")).first()[0], 1)
    origin = churn.month_shift(last, -churn.GONE_MONTHS)
    changed = txns.where((F.col("transaction_date") < F.lit(origin)) | (F.col("transaction_type") != "SIP"))
    same = rated(txns)
    assert same == pytest.approx(rated(changed))


def test_many_small_portfolios_are_simulated_like_single_ones(spark):
    moves = np.random.default_rng(6).normal(0, 0.01, 60)
    returns = spark.createDataFrame([("F", START + dt.timedelta(d), float(r)) for d, r in enumerate(moves)], "scheme_code string, date date, r double")
    held = spark.range(1, 201).selectExpr("cast(id as string) investor_id", "'F' scheme_code", "cast(id as decimal(38,8)) value")
    found = simulation.portfolio_simulation(held, returns, Params()).collect()
    assert len(found) == 200 and len({round(r.value_p50 / float(r.start_value), 9) for r in found}) == 1


def test_a_yearly_rate_takes_few_steps():
    from fundlake.operators.investors import crossing

    seen = []
    assert crossing(lambda x: seen.append(x) or np.exp(x) - 2, 0.6, 0.8) == pytest.approx(np.log(2), abs=1e-14) and len(seen) < 20
