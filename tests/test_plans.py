"""Plan checks: the jobs stay in the JVM, never funnel rows through one
partition, and read only the columns they need."""

import re

import pytest

from sluice.plans import cdc as C
from sluice.plans import readings as R
from sluice.plans import sequences as S

JOBS = [
    R.bounded_watermark, R.late_side_output, R.tumbling_sum, R.tumbling_avg, R.late_rows_per_sensor,
    R.arrival_delay_quantiles, S.non_decreasing_flag, S.pattern_times, S.level_timer_alert,
    S.level_timer_alert_no_drop, C.cdc_upsert_sink, C.cdc_table_as_of, C.cdc_changelog_scan,
    C.multi_table_replication, C.cdc_decode_rows,
]


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("job", JOBS, ids=[j.__name__ for j in JOBS])
def test_no_python_and_no_single_partition_over_rows(spark, sf0001, job):
    plan = _plan(job(spark, sf0001))
    assert "EvalPython" not in plan and "PythonUDF" not in plan
    lines = plan.splitlines()
    for i, line in enumerate(lines):
        if "Exchange SinglePartition" in line:
            child = lines[i + 1]
            assert "Aggregate" in child, f"single-partition exchange over rows: {child.strip()}"


def test_scans_are_pruned_and_filtered(spark, sf0001):
    plan = _plan(R.tumbling_avg(spark, sf0001))
    schemas = re.findall(r"ReadSchema: (struct<[^>]*>)", plan)
    assert schemas and all(s == "struct<sensor_id:string,ts_ms:bigint,temperature:double>" for s in schemas)
    assert "IsNotNull(sensor_id)" in plan and "IsNotNull(temperature)" in plan


def _indent(line: str) -> int:
    return line.find("+- ") if "+- " in line else len(line) - len(line.lstrip())


def _first_exchange_above(lines: list[str], i: int) -> str | None:
    """Climb the printed plan tree from line ``i`` to its nearest exchange."""
    level = _indent(lines[i])
    for j in range(i - 1, -1, -1):
        if _indent(lines[j]) < level:
            if "Exchange" in lines[j]:
                return lines[j]
            level = _indent(lines[j])
    return None


def test_per_sensor_jobs_shuffle_readings_by_sensor_and_chunk(spark, sf0001):
    lines = _plan(S.level_timer_alert(spark, sf0001)).splitlines()
    scans = [i for i, line in enumerate(lines) if "FileScan parquet" in line and "level" in line]
    assert scans
    for i in scans:
        # Readings leave their scan only through a shuffle keyed by sensor and chunk.
        exchange = _first_exchange_above(lines, i)
        assert exchange is not None and "__chunk" in exchange, exchange


def test_order_history_shuffles_changes_once_for_copies_and_once_by_order(spark, sf0001):
    shuffled = re.findall(r"Exchange hashpartitioning\((\w+)", _plan(C.order_history(spark, sf0001)))
    assert sorted(shuffled) == ["id", "source_pos"]
