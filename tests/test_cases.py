import pytest

from countylake.plans import cases
from countylake.sources.tables import Tables
from compare import assert_same

ORACLES = [
    (cases.latest_case_series, cases.CURRENT_SERIES_SQL),
    (cases.daily_new_cases, cases.DAILY_NEW_CASES_SQL),
    (cases.rolling_7day_cases, cases.ROLLING_7DAY_CASES_SQL),
    (cases.state_daily_totals, cases.STATE_DAILY_TOTALS_SQL),
    (cases.cumulative_regressions, cases.CUMULATIVE_REGRESSIONS_SQL),
    (cases.top_counties_weekly, cases.TOP_COUNTIES_WEEKLY_SQL),
    (cases.case_spike_flags, cases.CASE_SPIKE_FLAGS_SQL),
    (cases.case_fatality_by_state, cases.CASE_FATALITY_BY_STATE_SQL),
    (cases.case_revisions, cases.CASE_REVISIONS_SQL),
    (cases.late_case_rows, cases.LATE_CASE_ROWS_SQL),
]


@pytest.mark.parametrize("job,sql", ORACLES, ids=[j.__name__ for j, _ in ORACLES])
def test_matches_reference_sql(spark, sf001, job, sql):
    assert_same(job(spark, sf001), sql, sf001, ["case_reports"])


@pytest.mark.parametrize("job,sql", ORACLES, ids=[j.__name__ for j, _ in ORACLES])
def test_matches_reference_sql_on_odd_rows(spark, job, sql):
    import os

    odd = os.path.join(os.environ["TEST_DATA_DIR"], "odd")
    assert_same(job(spark, odd), sql, odd, ["case_reports"])


@pytest.mark.parametrize(
    "trend",
    [cases.case_fatality_by_state_frame, cases.daily_new_cases_frame, cases.cumulative_regressions_frame, cases.state_daily_totals_frame],
)
def test_trends_carry_only_cases_and_deaths(spark, sf0001, capsys, trend):
    trend(Tables(spark, sf0001).case_reports).explain()
    plan = capsys.readouterr().out
    assert "deaths" in plan and "source_file" not in plan and "confirmed_cases" not in plan


def test_reports_are_dealt_out_before_they_are_sorted(spark, sf0001, capsys):
    cases.current_counts(Tables(spark, sf0001).case_reports).explain()
    plan = capsys.readouterr().out
    assert "SortAggregate" in plan and "Aggregate" not in plan.split("Exchange", 1)[1]
