"""Industry records of a large extract are shared by as many tasks as it needs."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from geopanel import preset
from geopanel.operators import industry
from geopanel.plans import county, stages


def _write_tables(spark, folder) -> None:
    # Made-up industry records of 400 codes (states 10 to 13, counties 001-100) in ten years.
    fields = {
        "area_fips": F.format_string("%02d%03d", F.col("id") % 4 + 10, F.floor(F.col("id") / 4) % 100 + 1),
        "year": (F.floor(F.col("id") / 400) + 1990).cast("string"), "own_code": F.lit("5")}
    records = spark.range(4000).select(*[
        fields.get(c, F.lit("1")).alias(c) for c in preset.RAW_COLUMNS if c not in ("loaded_at", "agglvl_code")],
        F.explode(F.array(F.lit("71"), F.lit("74"))).alias("agglvl_code"),
        F.lit("2001-01-01").cast("timestamp_ntz").alias("loaded_at"))
    records.write.parquet(f"{folder}/qcew_annual.parquet")
    for name, columns in {"row_patches": "fips string, year string, action string, new_fips string",
                          "unit_rules": "fips string, new_fips string, reason string",
                          "backfill_ranges": "fips string, new_fips string, first_year int, last_year int"}.items():
        spark.createDataFrame([], columns).write.parquet(f"{folder}/{name}.parquet")


def test_no_task_holds_more_industry_rows_in_a_larger_extract(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(stages, "ROWS_PER_TASK", 200, raising=False)
    _write_tables(spark, tmp_path)
    panel = county.industry_detail_panel(spark, str(tmp_path))
    sizes = [r["count"] for r in panel.groupBy(F.input_file_name()).count().collect()]
    assert sum(sizes) == 4000 and max(sizes) <= 200


def test_dealing_records_over_tasks_changes_no_record(spark, tmp_path):
    _write_tables(spark, tmp_path)
    raw, patches = (spark.read.parquet(f"{tmp_path}/{t}.parquet") for t in ("qcew_annual", "row_patches"))
    plain, dealt = (industry.industry_records(raw, patches, tasks=n) for n in (None, 7))
    assert sorted(plain.collect()) == sorted(dealt.collect())


def test_records_move_once_before_they_meet_the_crosswalk(spark, tmp_path):
    _write_tables(spark, tmp_path)
    raw, patches = (spark.read.parquet(f"{tmp_path}/{t}.parquet") for t in ("qcew_annual", "row_patches"))
    crosswalk = spark.createDataFrame([("10001", "1990", "10001")], "fips string, year string, new_fips string")
    panel = industry.industry_panel(industry.industry_records(raw, patches, tasks=7), crosswalk, 7)
    plan = panel._jdf.queryExecution().executedPlan().toString()
    # The records, the crosswalk, and the joined rows on their way to the sums.
    assert plan.count("REPARTITION_BY_NUM") == 3


@pytest.mark.parametrize("tasks", [None, 7])
def test_recoded_records_stay_apart_from_those_of_the_new_code(spark, tasks):
    # Made-up records: code, year, industry, disclosure code, establishments and day of arrival.
    delivered = [("10001", "1990", "11", "", "1", 1), ("10001", "1990", "11", "N", "2.0", 3),
                 ("10003", "1990", "11", "", "40", 2), ("10003", "1990", "11", "", "40", 2),
                 ("10001", "1991", "11", "", "5", 1), ("10005", "1990", "11", "", "6", 1),
                 ("10007", "1990", None, "", "7", 1), ("10007", "1990", None, "", None, 2)]
    raw = spark.createDataFrame(
        delivered, "area_fips string, year string, industry_code string, disclosure_code string, "
                   "annual_avg_estabs_count string, loaded_at int") \
        .select("*", F.lit("5").alias("own_code"), F.lit("74").alias("agglvl_code"), F.lit("0").alias("size_code"),
                F.lit("A").alias("qtr"), F.lit("1").alias("annual_avg_emplvl"), F.lit("1").alias("total_annual_wages"))
    patches = spark.createDataFrame([("10001", "1990", "recode", "10003"), ("10005", "1990", "delete", None)],
                                    "fips string, year string, action string, new_fips string")
    records = industry.industry_records(raw, patches, tasks=tasks)
    assert sorted(tuple(r) for r in records.select("fips", "year", "disclosure_code", "estabs").collect()) == [
        ("10001", "1991", "", 5), ("10003", "1990", "", 40), ("10003", "1990", "N", 2), ("10007", "1990", "", None)]
    crosswalk = spark.createDataFrame([("10003", "1990", "10007"), ("10007", "1990", "10007")],
                                      "fips string, year string, new_fips string")
    panel = industry.industry_panel(records, crosswalk, tasks)
    assert {tuple(r) for r in panel.collect()} == {
        ("1990", "10007", "11", 42, 2, 2, 1, 1.0), ("1990", "10007", None, 0, 1, 1, 0, 1.0)}
