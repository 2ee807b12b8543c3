"""Physical plans of the report jobs stay distributed and read the ledger once."""

import re

import pytest

from hearthbook.plans import imports, maintenance, reports

UNSCALABLE = ["BroadcastNestedLoopJoin", "CartesianProduct", "SinglePartition", "BatchEvalPython",
              "ArrowEvalPython"]
REPORTS = [n for n in dir(reports) if not n.startswith("_") and callable(getattr(reports, n))
           and getattr(getattr(reports, n), "__module__", "") == reports.__name__]
LAZY = [(imports, n) for n in ["import_normalize", "import_rejects", "import_report", "upload_header_check",
                               "new_members", "new_accounts", "new_categories", "post_import_balances"]] + \
       [(maintenance, n) for n in ["entry_validation", "transaction_id_assignment"]]


def plan_of(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("job", [(reports, n) for n in REPORTS] + LAZY, ids=lambda j: j[1])
def test_no_unscalable_operators(spark, sf001, job):
    module, name = job
    plan = plan_of(getattr(module, name)(spark, sf001))
    assert [op for op in UNSCALABLE if op in plan] == []


@pytest.mark.parametrize("name", ["account_balances", "kpi_summary", "net_balance", "ledger_quality_report"])
def test_ledger_scanned_once(spark, sf001, name):
    plan = plan_of(getattr(reports, name)(spark, sf001))
    assert len(re.findall(r"transactions\.parquet", plan)) == 1


def test_scan_prunes_columns_and_pushes_filters(spark, sf001):
    plan = plan_of(reports.net_balance(spark, sf001))
    scan = [line for line in plan.splitlines() if "transactions.parquet" in line][0]
    assert "IsNotNull(ts)" in scan
    assert "description" not in scan and "member" not in scan
