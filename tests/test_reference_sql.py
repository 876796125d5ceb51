"""Each plan with reference SQL returns the same multiset of rows as DuckDB
running that SQL over the same Parquet tables, on clean and dirty tables."""

import os

import pytest

import oracle
from staffline.plans import (
    change_control, incidents, latency, logs, org,
    
)
from staffline.sources.tables import app_log, hourly_tables, salaried_tables
HOURLY = {"org_employee_search", "org_department_costs", "org_employee_analysis", "org_department_metrics",
          "org_hierarchy", "bulk_department_transfer", "bulk_rate_adjustment", "hourly_integrity_check",
          "rate_change_log"}
ARGS = {"bulk_department_transfer": {"src": 7, "dst": 1},
        "bulk_rate_adjustment": {"department_id": 7, "percent": 5}}


BOTH_MODELS = {"combined_workforce", "double_registered_staff"}


def inputs(spark, base: str, mod, name: str) -> tuple:
    """The tables that a plan takes."""
    if mod in (logs, incidents, latency):
        return (app_log(spark, base),)
    if mod is change_control:
        return salaried_tables(spark, base), app_log(spark, base)
    if name in BOTH_MODELS:
        return salaried_tables(spark, base), hourly_tables(spark, base)
    return (hourly_tables(spark, base) if name in HOURLY else salaried_tables(spark, base),)


LATEST_RATE_COSTS = """
WITH p AS (SELECT business_entity_id, arg_max(rate, struct_pack(d := rate_change_date, r := rate)) AS rate
           FROM pay_history GROUP BY business_entity_id)
SELECT d.department_id, d.name, count(e.business_entity_id), CAST(sum(p.rate * 2080) AS DECIMAL(38,4)),
       CAST(avg(p.rate * 2080) AS DOUBLE), CAST(min(p.rate * 2080) AS DECIMAL(38,4)),
       CAST(max(p.rate * 2080) AS DECIMAL(38,4))
FROM department d
LEFT JOIN department_history h ON h.department_id = d.department_id AND h.end_date IS NULL
LEFT JOIN employee e ON e.business_entity_id = h.business_entity_id
LEFT JOIN p ON p.business_entity_id = e.business_entity_id
GROUP BY d.department_id, d.name
"""


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_latest_rates_mode(spark, data_dir, folder):
    base = f"{data_dir}/{folder}"
    if not os.path.isdir(base):
        pytest.skip(f"no {folder} tables")
    got = oracle.rows_of_spark(org.org_department_costs(hourly_tables(spark, base), rates="latest"))
    assert oracle.diff(got, oracle.rows_of_duck(oracle.duck(base), LATEST_RATE_COSTS)) == ""
