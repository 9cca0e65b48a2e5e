"""A refresh that was stopped goes on where it stopped, and follows changed exports."""

from __future__ import annotations

import pytest

from marketlens.plans.models import MODEL_INPUTS
from marketlens.plans.resume import resume_refresh
from marketlens.sources.schemas import DEFAULT_FILE_NAMES, RAW_TABLES
from marketlens.sources.storage import TableStore
from marketlens.sources.tables import raw_tables
from tests.exports import write_export

FORECAST = ["category_sales_forecast", "actuals_and_forecast"]


class Stopped(Exception):
    pass


class StoppingStore(TableStore):
    """A store that goes down while it writes ``fct_payments``, leaving files without a commit."""

    def write(self, df, namespace, name):
        if name == "fct_payments":
            df.limit(3).write.parquet(f"{self.table_path(namespace, name)}/v-half")
            raise Stopped
        return super().write(df, namespace, name)


def test_resumes_after_a_stop_and_follows_changed_exports(spark, scratch, sf0001):
    raw, exports = raw_tables(spark, sf0001), f"{scratch}/exports"
    for name in RAW_TABLES:
        write_export(raw[name], f"{exports}/{DEFAULT_FILE_NAMES[name]}")
    with pytest.raises(Stopped):
        resume_refresh(spark, exports, StoppingStore(spark, f"{scratch}/warehouse"))
    store = TableStore(spark, f"{scratch}/warehouse")
    finished = store.current_version("analytics", "fct_orders")
    assert finished and not store.exists("analytics", "fct_payments")
    after = list(MODEL_INPUTS)[list(MODEL_INPUTS).index("fct_payments"):]
    assert resume_refresh(spark, exports, store) == [*after, *FORECAST]
    assert store.current_version("analytics", "fct_orders") == finished
    assert store.read("analytics", "fct_payments").count() > 3
    assert resume_refresh(spark, exports, store) == []

    # Only what reads payments is made again.
    write_export(raw["order_payments"].where("payment_type = 'voucher'"), f"{exports}/order_payments.csv")
    assert resume_refresh(spark, exports, store) == [
        "order_payments", "stg_order_payments", "fct_payments", "mart_payment_mix"]
    assert {r.payment_type for r in store.read("analytics", "mart_payment_mix").collect()} == {"voucher"}
