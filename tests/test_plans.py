"""Plan shape: no Python in the hot path, no Cartesian products, pruned scans."""

import contextlib
import io

import pytest

from larder.plans import jobs


def plan_text(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain("formatted")
    return out.getvalue()


@pytest.mark.parametrize("name", ["stock_ledger", "stock_as_of", "stock_as_of_month_ends",
                                  "stock_before_each_sale", "count_discrepancies",
                                  "batch_reconciliation", "quality_report", "reset_groups"])
def test_no_python_or_cartesian(spark, data_dir, name):
    text = plan_text(getattr(jobs, name)(spark, f"{data_dir}/sf0.001"))
    for bad in ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin"):
        assert bad not in text


def exchanges_above_union(text: str) -> int:
    """Exchanges between the union of all event rows and the result."""
    tree = text.split("\n\n")[0].splitlines()
    union = next(i for i, line in enumerate(tree) if "Union" in line)
    return sum("Exchange" in line for line in tree[:union])


def test_ledger_shuffles_and_sorts_events_once(spark, data_dir):
    from larder.operators.ledger import stock_ledger
    from larder.plans.model import load_model
    text = plan_text(stock_ledger(load_model(spark, f"{data_dir}/sf0.001").facts, with_prior=True, with_next=True))
    tree = text.split("\n\n")[0].splitlines()
    union = next(i for i, line in enumerate(tree) if "Union" in line)
    assert sum("Window" in line for line in tree[:union]) >= 2
    assert sum("- Sort " in line for line in tree[:union]) == 1
    assert exchanges_above_union(text) == 1


def test_location_filters_events_before_their_shuffle(spark, data_dir):
    text = plan_text(jobs.stock_as_of(spark, f"{data_dir}/sf0.001", location="Central Atrium Campus"))
    tree = text.split("\n\n")[0]
    below = text[text.index("Union"):]
    assert "Union" in tree and "Central Atrium Campus" in below


def test_cutoff_filter_reaches_the_scan(spark, data_dir):
    from larder.plans.model import load_model
    m = load_model(spark, f"{data_dir}/sf0.001")
    text = plan_text(m.staged.orders.where("created_at <= timestamp_ntz'2024-01-01 00:00:00'")
                     .select("order_id"))
    assert "PushedFilters: [IsNotNull(CreatedAt), LessThanOrEqual(CreatedAt" in text
    assert "ReadSchema: struct<OrderId:string,CreatedAt:timestamp_ntz>" in text
