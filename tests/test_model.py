"""The unit-price model beats a constant on held-out sales."""

from __future__ import annotations

from deedflow.operators.model import held_out_error, predict_unit_prices
from deedflow.sources.feed import Feed


def test_model_beats_median_on_held_out_lines(spark, sf001):
    scored, _ = predict_unit_prices(Feed(spark, sf001).data_with_city())
    err = held_out_error(scored)
    assert err["n_held_out"] > 100
    assert err["model_mae_log"] < err["baseline_mae_log"]
    assert scored.count() == Feed(spark, sf001).data().count()
