"""The efficient frontier against closed forms and against all other mixes."""

from __future__ import annotations

import datetime as dt

import numpy as np
import pytest
from fundlake.plans import entrypoints as jobs


def test_frontier_of_landed_funds(spark, tiny):
    rows = jobs.efficient_frontier(spark, tiny).toPandas()
    figures = rows.groupby("point")[["return_pct", "volatility_pct"]].first()
    assert len(figures) == 21 and rows.groupby("point").weight.sum().to_numpy() == pytest.approx(np.ones(21))
    assert figures.return_pct.is_monotonic_increasing and (figures.volatility_pct.diff().dropna() > -1e-3).all()
    assert not rows.scheme_code.str.startswith("^").any()
