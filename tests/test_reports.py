"""Approximate reports stay within their stated error of the exact answer; exports round-trip."""

from moistura.plans import probe_jobs, report_jobs
from moistura.plans.report_sql import EXACT_ACTIVE_SENSORS, EXACT_MOISTURE_RANKS_SQL
from tests.oracle import assert_same_rows, run_sql
from moistura.plans.probe_sql import PROBE_DAILY_STATION_TABLE_SQL


def test_percentiles_are_site_values_within_one_percent_rank(spark, sf001):
    got = report_jobs.approx_moisture_quantiles(spark, sf001).toPandas()
    values = run_sql(sf001, EXACT_MOISTURE_RANKS_SQL)
    for _, row in got.iterrows():
        v = values[(values.network == row.network) & (values.site == row.site)].v.sort_values()
        v = v.reset_index(drop=True)
        assert row.n == len(v)
        for q, col in ((0.1, "p10"), (0.5, "p50"), (0.9, "p90")):
            assert (v == row[col]).any()
            lo = int((v < row[col]).sum())
            hi = int((v <= row[col]).sum())
            target = q * len(v)
            slack = 0.01 * len(v) + 1
            assert lo - slack <= target <= hi + slack


def test_active_sensors_within_five_percent(spark, sf001):
    got = report_jobs.approx_active_sensors(spark, sf001).toPandas()
    want = run_sql(sf001, EXACT_ACTIVE_SENSORS)
    got["date"] = got["date"].astype(str)
    want["date"] = want["date"].astype(str).str[:10]
    merged = want.merge(got, on=["network", "date"], how="outer", suffixes=("_exact", "_approx"),
                        indicator=True)
    assert (merged["_merge"] == "both").all()
    rel = (merged.sensors_approx - merged.sensors_exact).abs() / merged.sensors_exact
    assert rel.max() <= 0.05


def test_station_table_export_round_trips_and_replaces(spark, sf001):
    first = probe_jobs.station_table_export(spark, sf001)
    n = first.count()
    second = probe_jobs.station_table_export(spark, sf001)
    assert second.count() == n
    assert_same_rows(second, sf001, PROBE_DAILY_STATION_TABLE_SQL)
    nulls = second.where("SWC IS NULL").count()
    assert nulls == run_sql(sf001, PROBE_DAILY_STATION_TABLE_SQL).SWC.isna().sum()
    assert dict(second.dtypes) == {"site": "string", "date": "date", "SWC": "double",
                                   "TS": "double"}
    names = {r["site"] for r in second.select("site").distinct().collect()}
    stored = set(run_sql(sf001, PROBE_DAILY_STATION_TABLE_SQL).site)
    assert names == stored
