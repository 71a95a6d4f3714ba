"""Industry detail on stable codes: sums, location quotients, withheld values.

Industry records (aggregation levels 74 to 78) are cleaned like the county
totals and mapped through the same crosswalk.  They are the bulk of the
extract, so all records of a (code, year) cell are brought together once and
stay there until they have met the crosswalk.  Per-unit and per-sector totals are
separate aggregations joined back, never windows over a whole year.

Finding the latest versions and joining sort the records in memory.  ``tasks`` is the
number of tasks that share them, so a caller who knows the size of the extract keeps
each task small; without it Spark's own settings apply.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from geopanel import preset
from geopanel.functions import ratio_whole, strict_whole_number
from geopanel.operators.clean import exclude_codes, latest_records, patch_keyed_rows
from geopanel.operators.quantiles import exact_quantiles

_MEASURES = {"annual_avg_estabs_count": "estabs", "annual_avg_emplvl": "emp",
             "total_annual_wages": "tot_wages"}


def _dealt(rows: DataFrame, tasks: int | None, *keys: str) -> DataFrame:
    """The rows, those with equal ``keys`` together, in ``tasks`` partitions if that is given."""
    return rows if tasks is None else rows.repartition(tasks, *keys)


def industry_records(raw: DataFrame, patches: DataFrame,
                     levels: Iterable[str] = preset.INDUSTRY_LEVELS,
                     owner: str = "5", tasks: int | None = None) -> DataFrame:
    """Latest private industry records, exclusions and patches applied.

    Returns ``fips, year, industry_code, disclosure_code, estabs, emp, tot_wages``
    with the measures as whole numbers.
    """
    scoped = raw.where((F.col("own_code") == owner) & F.col("agglvl_code").isin(*levels))
    kept = exclude_codes(scoped).withColumn("_delivered_as", F.col("area_fips"))
    # Patches change whole (code, year) cells, so they can come before the choice of version.
    # Rows are then dealt and sorted once, by the keys that also join them to the crosswalk.
    patched = patch_keyed_rows(kept, patches, "area_fips", "year") \
        .withColumn("_recoded_from", F.nullif("_delivered_as", "area_fips"))
    key = ["area_fips", "year", "_recoded_from",
           *[c for c in preset.RECORD_KEY if c not in ("area_fips", "year")]]
    latest = latest_records(_dealt(patched, tasks, "area_fips", "year"), key, "loaded_at",
                            ["disclosure_code", *_MEASURES])
    return latest.select(
        F.col("area_fips").alias("fips"), "year", "industry_code", "disclosure_code",
        *[strict_whole_number(src, dst).alias(dst) for src, dst in _MEASURES.items()])


def industry_panel(records: DataFrame, crosswalk: DataFrame, tasks: int | None = None) -> DataFrame:
    """Sums per (year, stable code, industry), withheld count and average pay.

    Records without a crosswalk row drop out.
    """
    stable = _dealt(crosswalk.select("fips", "year", "new_fips"), tasks, "fips", "year")
    j = _dealt(records, tasks, "fips", "year").join(stable, ["fips", "year"], "inner") \
        .select("year", "new_fips", "industry_code", "disclosure_code", *_MEASURES.values())
    out = _dealt(j, tasks, "year", "new_fips", "industry_code") \
        .groupBy("year", F.col("new_fips").alias("fips"), "industry_code").agg(
            *[F.coalesce(F.sum(m), F.lit(0)).cast("long").alias(m) for m in _MEASURES.values()],
            F.count_if(F.col("disclosure_code") == "N").alias("withheld"))
    return out.withColumn("avg_annual_pay", ratio_whole("tot_wages", "emp"))


def location_quotients(ind_panel: DataFrame, sector_digits: int = 2) -> DataFrame:
    """Sector location quotients per (year, stable code, sector).

    lq = (e / unit total) / (sector total / all total) within the year; null
    when a divisor is 0.  The totals are aggregations joined back.  Those of
    sectors have at most a row per year and ``sector_digits``-digit code, a
    bound that doesn't grow with the data, so they are broadcast.
    """
    rows = ind_panel.where(F.length("industry_code") == sector_digits) \
        .select("year", "fips", "industry_code", "emp")
    unit = rows.groupBy("year", "fips").agg(F.sum("emp").alias("unit_total"))
    sector = rows.groupBy("year", "industry_code").agg(F.sum("emp").alias("sector_total"))
    total = rows.groupBy("year").agg(F.sum("emp").alias("all_total"))
    shares = sector.join(total, "year")
    j = rows.join(unit, ["year", "fips"]).join(F.broadcast(shares), ["year", "industry_code"])
    share = F.when(F.col("unit_total") != 0, F.col("emp") / F.col("unit_total"))
    base = F.when(F.col("all_total") != 0, F.col("sector_total") / F.col("all_total"))
    lq = F.when(base != 0, share / base)
    return j.select("year", "fips", "industry_code", "emp", lq.alias("lq"))


def impute_withheld(records: DataFrame) -> DataFrame:
    """Estimates employment and wages of withheld records.

    A withheld record keeps its establishment count but reports zero
    employment and wages.  Its employment is estimated as its establishments
    times employees per establishment, and its wages as that employment times
    wages per employee, taking the rates from the first source that has
    disclosed data, in order:

    1. the same code and industry in the neighbouring years (year - 1, year + 1);
    2. the same industry, state and year;
    3. the same industry and year across all codes.

    Rates are sums over disclosed records only.  Disclosed records keep their
    values.  Returns the records with ``emp_estimate``, ``wages_estimate``
    and ``method`` (``reported``, ``neighbour_years``, ``state_industry``,
    ``industry`` or null when no rate exists).
    """
    r = records.withColumn("state", F.substring("fips", 1, 2)) \
        .withColumn("y", F.col("year").cast("int"))
    disclosed = r.where(F.coalesce(F.col("disclosure_code"), F.lit("")) != "N")

    def rates(df: DataFrame, keys: list[str], tag: str) -> DataFrame:
        return df.groupBy(*keys).agg(
            F.sum("estabs").alias(f"{tag}_estabs"), F.sum("emp").alias(f"{tag}_emp"),
            F.sum("tot_wages").alias(f"{tag}_wages"))

    near = disclosed.select("fips", "industry_code", "estabs", "emp", "tot_wages",
                            F.explode(F.array(F.col("y") - 1, F.col("y") + 1)).alias("y"))
    by_near = rates(near, ["fips", "industry_code", "y"], "n")
    by_state = rates(disclosed, ["state", "industry_code", "y"], "s")
    by_ind = rates(disclosed, ["industry_code", "y"], "i")

    withheld = r.where(F.col("disclosure_code") == "N")
    w = (withheld.join(by_near, ["fips", "industry_code", "y"], "left")
         .join(by_state, ["state", "industry_code", "y"], "left")
         .join(by_ind, ["industry_code", "y"], "left"))

    def per(num: str, den: str) -> F.Column:
        return F.when(F.col(den) > 0, F.col(num) / F.col(den))

    levels = [("n", "neighbour_years"), ("s", "state_industry"), ("i", "industry")]
    emp_rate = F.coalesce(*[per(f"{t}_emp", f"{t}_estabs") for t, _ in levels])
    wage_rate = F.coalesce(*[per(f"{t}_wages", f"{t}_emp") for t, _ in levels])
    method = F.coalesce(*[F.when(per(f"{t}_emp", f"{t}_estabs").isNotNull(), F.lit(name))
                          for t, name in levels])
    emp_est = F.bround(F.col("estabs") * emp_rate, 0)
    est = w.select(*records.columns,
                   emp_est.cast("long").alias("emp_estimate"),
                   F.bround(emp_est * wage_rate, 0).cast("long").alias("wages_estimate"),
                   method.alias("method"))
    kept = disclosed.select(*records.columns,
                            F.col("emp").alias("emp_estimate"),
                            F.col("tot_wages").alias("wages_estimate"),
                            F.lit("reported").alias("method"))
    return kept.unionByName(est)


def pay_inequality(ind_panel: DataFrame, sector_digits: int = 2) -> DataFrame:
    """How far apart places are in average pay, per year and industry.

    Percentiles of pay (wages per job, unrounded) over stable units, weighted by jobs;
    ``gap`` is the ninetieth over the tenth, null when that is 0.  Rows without an
    industry code are over all sectors of the year.  Units without jobs don't count.
    """
    rows = ind_panel.where("emp > 0").select(
        "year", "industry_code", "emp", (F.col("tot_wages") / F.col("emp")).alias("pay"))
    sectors = rows.where(F.length("industry_code") == sector_digits)
    # Keys can't be null, so the rows over all sectors have an empty code until the end.
    groups = rows.unionByName(sectors.withColumn("industry_code", F.lit("")))
    q = exact_quantiles(groups, ["year", "industry_code"], "pay", "emp", [10, 50, 90])
    return q.select("year", F.nullif("industry_code", F.lit("")).alias("industry_code"),
                    F.col("total").alias("jobs"), "p10", "p50", "p90",
                    F.when(F.col("p10") != 0, F.col("p90") / F.col("p10")).alias("gap"))
