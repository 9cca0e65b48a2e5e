"""Benchmarks kept by batches equal a full build, also when a batch was stopped."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from marketlens.plans.incremental import GROWING, BenchmarkTable
from marketlens.plans.models import Models
from marketlens.sources.tables import raw_tables


def rows(df):
    return sorted(tuple(round(v, 9) if isinstance(v, float) else str(v) for v in r) for r in df.collect())


@pytest.fixture(scope="module")
def batches(spark, sf0001):
    """The growing tables dealt into three batches, so that items and reviews come before and after their orders."""
    raw = raw_tables(spark, sf0001)
    return [{t: raw[t].where(F.pmod(F.xxhash64(*raw[t].columns), F.lit(3)) == n) for t in GROWING} for n in range(3)]


def test_batches_equal_a_full_build(spark, scratch, sf0001, batches):
    raw, table = raw_tables(spark, sf0001), BenchmarkTable(spark, scratch)
    for number, batch in enumerate(batches):
        table.apply(batch, raw, number)
    want = Models(spark, raw).mart_merchant_benchmarks
    assert rows(table.read()) == rows(want.select(*table.read().columns))


def test_batch_stopped_between_its_writes_is_applied_again(spark, scratch, sf0001, batches, monkeypatch):
    raw, table = raw_tables(spark, sf0001), BenchmarkTable(spark, f"{scratch}/stopped")
    clean = BenchmarkTable(spark, f"{scratch}/clean")
    for number in (0, 1):
        clean.apply(batches[number], raw, number)
    table.apply(batches[0], raw, 0)
    for name in ("_replace", "_merchants"):  # after the KPIs, and after the merchants' revenue
        with monkeypatch.context() as patch:
            original = getattr(table, name)

            def stop(*args):
                if name == "_merchants" or args[1] == "mart_merchant_benchmarks":
                    raise RuntimeError("stopped")
                return original(*args)
            patch.setattr(table, name, stop)
            with pytest.raises(RuntimeError, match="stopped"):
                table.apply(batches[1], raw, 1)
    assert rows(table.apply(batches[1], raw, 1)) == rows(clean.read())


def test_only_touched_months_of_the_facts_are_read(spark, scratch, sf0001, batches, monkeypatch):
    raw, table = raw_tables(spark, sf0001), BenchmarkTable(spark, scratch)
    table.apply({t: df for t, df in raw.items() if t in GROWING}, raw, 0)
    one = raw["shop_orders"].where("order_purchase_timestamp >= '2018-03-01'").limit(1).checkpoint()
    item = raw["order_items"].join(one, "order_id", "left_semi").limit(1)
    plans = []
    compute = table.kpis.spec.compute

    def recorded(tables, lookups):
        plans.extend(df._jdf.queryExecution().executedPlan().toString() for df in tables.values())
        return compute(tables, lookups)
    monkeypatch.setattr(table.kpis, "spec", type(table.kpis.spec)(**{**vars(table.kpis.spec), "compute": recorded}))
    nothing = {t: raw[t].limit(0) for t in GROWING}
    table.apply({**nothing, "order_items": item}, raw, 1)
    assert plans and all("PartitionFilters: [" in plan and "_month" in plan.split("PartitionFilters: [")[1].split("]")[0]
                         for plan in plans)
