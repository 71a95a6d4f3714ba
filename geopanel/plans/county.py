"""Jobs of the county crosswalk method, each a function of (spark, folder).

``folder`` holds the Parquet input tables: the raw yearly extract
``qcew_annual`` and the small tables ``row_patches``, ``unit_rules`` and
``backfill_ranges``.  Outputs that a job keeps are written under the
session's output folder (see :mod:`geopanel.session`), replacing any earlier
copy.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from geopanel import preset
from geopanel.operators import (breaks, clean, coverage, crosswalk, history, industry, lineage, maps,
                                notices, overlap, panel, quality, series, shifts, simplify,
                                surroundings)
from geopanel.plans.outputs import write_output, write_sorted_output
from geopanel.plans.stages import Stages, tasks_for
from geopanel.plans.store import PanelStore
from geopanel.session import checkpoint_dir, output_path
from geopanel.sources import csv as csv_io
from geopanel.sources.archives import read_annual_archives
from geopanel.sources.tables import Inputs


def clean_annual_facts(spark: SparkSession, folder: str) -> DataFrame:
    """The clean fact table: latest private county totals per (fips, year).

    Writes it as the ``clean_facts`` output.
    """
    t = Inputs(spark, folder)
    facts = clean.clean_facts(t.qcew_annual, t.row_patches)
    return write_output(spark, facts, "clean_facts")


def scope_filter(spark: SparkSession, folder: str) -> DataFrame:
    """Raw records of private ownership at county level, all columns."""
    return clean.scope_filter(Inputs(spark, folder).qcew_annual)


def exclude_codes(spark: SparkSession, folder: str) -> DataFrame:
    """Raw records outside excluded states and pseudo units, all columns."""
    return clean.exclude_codes(Inputs(spark, folder).qcew_annual)


def patch_keyed_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Private county records with the cell patches applied (delete, then recode)."""
    t = Inputs(spark, folder)
    return clean.patch_keyed_rows(clean.scope_filter(t.qcew_annual), t.row_patches)


def remap_units(spark: SparkSession, folder: str) -> DataFrame:
    """Observed (fips, year) keys mapped one hop by the rules."""
    s = Stages(spark, folder, keep=())
    return crosswalk.remap_units(s.facts, s.inputs.unit_rules)


def backfill_keys(spark: SparkSession, folder: str) -> DataFrame:
    """Backfill ranges expanded to one row per (fips, year).

    Writes the reversed ranges, which add nothing, as ``reversed_backfill_ranges``.
    """
    bf = Inputs(spark, folder).backfill_ranges
    write_output(spark, crosswalk.reversed_ranges(bf), "reversed_backfill_ranges")
    return crosswalk.backfill_keys(bf)


def build_unit_crosswalk(spark: SparkSession, folder: str) -> DataFrame:
    """The crosswalk from every observed or backfilled (fips, year) to its stable code.

    Writes ``crosswalk`` and the ``reversed_backfill_ranges`` report.
    """
    s = Stages(spark, folder, keep=())
    write_output(spark, crosswalk.reversed_ranges(s.inputs.backfill_ranges),
                 "reversed_backfill_ranges")
    return write_output(spark, crosswalk.build_crosswalk(
        s.facts, s.inputs.unit_rules, s.inputs.backfill_ranges), "crosswalk")


def apply_crosswalk_panel(spark: SparkSession, folder: str) -> DataFrame:
    """The panel on stable codes: sums and average annual pay per (year, fips).

    Writes it as headed CSV (``panel_csv``), keys first, numbers without decimals.
    """
    s = Stages(spark, folder, keep=("facts", "panel"))
    result = s.panel
    csv_io.export_panel_csv(result, spark, "panel_csv")
    return result


def unit_ratios(spark: SparkSession, folder: str) -> DataFrame:
    """Average annual pay and average establishment size per panel row."""
    return panel.unit_ratios(Stages(spark, folder).panel)


def period_slice(spark: SparkSession, folder: str) -> DataFrame:
    """The panel rows of the map year."""
    return panel.period_slice(Stages(spark, folder, years=[preset.MAP_YEAR]).panel, preset.MAP_YEAR)


def reverse_crosswalk(spark: SparkSession, folder: str) -> DataFrame:
    """Each stable unit's map-year values copied to every member code."""
    s = Stages(spark, folder, keep=("facts", "crosswalk"), years=[preset.MAP_YEAR])
    return panel.reverse_crosswalk(s.panel, s.crosswalk, preset.MAP_YEAR)


def totals_conservation_check(spark: SparkSession, folder: str) -> DataFrame:
    """Yearly wage totals before and after the crosswalk, and whether they agree."""
    s = Stages(spark, folder)
    return panel.totals_conservation(s.facts, s.panel)


def panel_year_over_year(spark: SparkSession, folder: str) -> DataFrame:
    """Employment change of each stable unit from the previous year."""
    return panel.year_over_year(Stages(spark, folder, keep=("facts", "panel")).panel, "emp")


def top_growth_units(spark: SparkSession, folder: str) -> DataFrame:
    """The ten stable units with the largest employment growth, first to last year."""
    ends = [str(preset.FIRST_YEAR), str(preset.LAST_YEAR)]
    s = Stages(spark, folder, keep=("facts", "panel"), years=ends)
    return panel.top_growth(s.panel, *ends, 10)


def state_year_rollup(spark: SparkSession, folder: str) -> DataFrame:
    """Panel sums per state and year, with an all-states row per year."""
    return panel.state_year_rollup(Stages(spark, folder).panel)


def panel_balance_check(spark: SparkSession, folder: str) -> DataFrame:
    """Per stable unit: panel years, years with real data, and balance."""
    s = Stages(spark, folder, keep=("facts", "crosswalk"))
    return panel.panel_balance(s.facts, s.crosswalk, s.panel)


def full_range_backfill(spark: SparkSession, folder: str) -> DataFrame:
    """A crosswalk mapping every rule source in every year of the period."""
    s = Stages(spark, folder)
    return crosswalk.full_range_backfill(s.facts, s.inputs.unit_rules)


def uncovered_cells(spark: SparkSession, folder: str) -> DataFrame:
    """Years in which a remapped code has neither data nor a backfill row."""
    s = Stages(spark, folder, keep=())
    return crosswalk.uncovered_cells(s.facts, s.inputs.unit_rules, s.inputs.backfill_ranges)


def resolve_rule_chains(spark: SparkSession, folder: str) -> DataFrame:
    """Each rule source followed through chained rules to its final code."""
    return crosswalk.resolve_rule_chains(Inputs(spark, folder).unit_rules)


def stable_unit_members(spark: SparkSession, folder: str) -> DataFrame:
    """Per stable code: its member codes and the years it spans."""
    return crosswalk.stable_unit_members(Stages(spark, folder, keep=()).crosswalk)


def validate_crosswalk(spark: SparkSession, folder: str) -> DataFrame:
    """Problems in the rule and backfill tables to review before use."""
    s = Stages(spark, folder)
    return crosswalk.validate_crosswalk(s.facts, s.inputs.unit_rules, s.inputs.backfill_ranges)


def crosswalk_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Headline counts of a crosswalk run, in one row."""
    s = Stages(spark, folder, keep=("facts", "crosswalk"))
    facts, xw, pnl = s.facts, s.crosswalk, s.panel
    counts = {
        "observed_codes": facts.agg(F.count_distinct("fips")),
        "stable_units": xw.agg(F.count_distinct("new_fips")),
        "rules": s.inputs.unit_rules.distinct().agg(F.count("*")),
        "crosswalk_rows": xw.agg(F.count("*")),
        "backfilled_rows": xw.join(facts.select("fips", "year"), ["fips", "year"], "left_anti")
        .agg(F.count("*")),
        "panel_rows": pnl.agg(F.count("*")),
    }
    return spark.range(1).select(*[df.scalar().cast("long").alias(name)
                                   for name, df in counts.items()])


# Coverage of codes over the years -------------------------------------------

def presence_grid_report(spark: SparkSession, folder: str) -> DataFrame:
    """One row per code with a 0/1 flag per year and the years observed.

    Writes the grid ordered by fips as ``presence_grid``.
    """
    s = Stages(spark, folder, keep=())
    grid = coverage.presence_grid(s.facts)
    return write_sorted_output(spark, grid, "presence_grid", "fips")


def periods_observed(spark: SparkSession, folder: str) -> DataFrame:
    """Number of distinct years with clean data, per code."""
    return coverage.periods_observed(Stages(spark, folder, keep=()).facts)


def presence_outer_join(spark: SparkSession, folder: str) -> DataFrame:
    """Codes of the last old-layout year and the first new one, by side."""
    facts = Stages(spark, folder, keep=()).facts
    return coverage.presence_outer_join(facts, str(preset.LAYOUT_CUTOVER_YEAR - 1),
                                        str(preset.LAYOUT_CUTOVER_YEAR))


def balance_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Codes in the clean data, those observed every year, and the rest."""
    return coverage.balance_summary(Stages(spark, folder).facts)


def coverage_gaps(spark: SparkSession, folder: str) -> DataFrame:
    """Each run of missing years per code: leading, interior or trailing."""
    return coverage.coverage_gaps(Stages(spark, folder, keep=()).facts)


# Change notices and rules ---------------------------------------------------

def change_edges(spark: SparkSession, folder: str) -> DataFrame:
    """Pairs of codes named together on a line of the change log."""
    return lineage.change_edges(Inputs(spark, folder).change_notices)


def reconcile_changes(spark: SparkSession, folder: str) -> DataFrame:
    """Codes labelled by whether their gaps are explained by a change notice."""
    s = Stages(spark, folder, keep=())
    gaps = coverage.coverage_gaps(s.facts)
    return lineage.reconcile_changes(gaps, lineage.change_edges(s.inputs.change_notices))


def derive_rules(spark: SparkSession, folder: str) -> DataFrame:
    """One stable code per group of codes linked by notices or rules."""
    t = Inputs(spark, folder)
    edges = lineage.change_edges(t.change_notices).select("a", "b").unionByName(
        t.unit_rules.select(F.col("fips").alias("a"), F.col("new_fips").alias("b")))
    preferred = t.county_shapes.select(F.concat("state", "county").alias("fips"))
    return lineage.derive_rules(edges, preferred)


def rule_report(spark: SparkSession, folder: str) -> DataFrame:
    """Each remap rule with the names of both codes and the reason."""
    t = Inputs(spark, folder)
    return lineage.rule_report(t.unit_rules, t.qcew_annual)


# A second series: population ------------------------------------------------

def population_panel(spark: SparkSession, folder: str) -> DataFrame:
    """Population and weighted mean age per (year, stable code)."""
    s = Stages(spark, folder, keep=())
    return series.population_panel(s.inputs.area_population, s.crosswalk)


def collapse_weighted(spark: SparkSession, folder: str) -> DataFrame:
    """Mean age per (year, stable code), weighted by population."""
    s = Stages(spark, folder, keep=())
    mapped = series.map_series(s.inputs.area_population, s.crosswalk)
    return series.collapse_weighted(mapped, ["year", "fips"], "mean_age", "population")


def combine_series(spark: SparkSession, folder: str) -> DataFrame:
    """Employment and population side by side on stable codes."""
    s = Stages(spark, folder, keep=("facts", "crosswalk"))
    pop = series.population_panel(s.inputs.area_population, s.crosswalk)
    return series.combine_series(s.panel, pop)


def employment_per_capita(spark: SparkSession, folder: str) -> DataFrame:
    """Jobs per 1,000 residents per (year, stable code)."""
    s = Stages(spark, folder, keep=("facts", "crosswalk"))
    pop = series.population_panel(s.inputs.area_population, s.crosswalk)
    return series.per_capita(s.panel, pop, 1000)


def unmatched_fact_keys(spark: SparkSession, folder: str) -> DataFrame:
    """Population keys that the crosswalk cannot map and that would drop out."""
    s = Stages(spark, folder, keep=())
    return series.unmatched_keys(s.inputs.area_population, s.crosswalk)


# Maps -----------------------------------------------------------------------

def project_equal_area(spark: SparkSession, folder: str) -> DataFrame:
    """Boundaries projected to metres on the equal-area map."""
    return maps.project_shapes(Inputs(spark, folder).county_shapes)


def projected_unit_area(spark: SparkSession, folder: str) -> DataFrame:
    """Projected area of each boundary next to its published land area."""
    return maps.projected_area(Inputs(spark, folder).county_shapes)


def boundary_value_join(spark: SparkSession, folder: str) -> DataFrame:
    """Map-year values attached to boundaries; shapes without a value drop out."""
    s = Stages(spark, folder, years=[preset.MAP_YEAR])
    return maps.boundary_value_join(s.inputs.county_shapes, s.panel, preset.MAP_YEAR)


def naive_map_layer(spark: SparkSession, folder: str) -> DataFrame:
    """Classed, projected map layer of the map year; merged codes are holes."""
    s = Stages(spark, folder, years=[preset.MAP_YEAR])
    return maps.naive_map_layer(s.inputs.county_shapes, s.panel, preset.MAP_YEAR)


def filled_map_layer(spark: SparkSession, folder: str) -> DataFrame:
    """Classed, projected layer with member boundaries showing their unit's value."""
    s = Stages(spark, folder, keep=("facts", "crosswalk"), years=[preset.MAP_YEAR])
    return maps.filled_map_layer(s.inputs.county_shapes, s.panel, s.crosswalk, preset.MAP_YEAR)


def map_hole_report(spark: SparkSession, folder: str) -> DataFrame:
    """Boundaries that are holes in the naive map and filled in the other."""
    s = Stages(spark, folder, keep=("facts", "crosswalk", "panel"), years=[preset.MAP_YEAR])
    shapes = s.inputs.county_shapes
    naive = maps.naive_map_layer(shapes, s.panel, preset.MAP_YEAR)
    filled = maps.filled_map_layer(shapes, s.panel, s.crosswalk, preset.MAP_YEAR)
    return maps.map_hole_report(naive, filled)


def quantile_breaks(spark: SparkSession, folder: str) -> DataFrame:
    """Legend limits of the naive map layer."""
    s = Stages(spark, folder, years=[preset.MAP_YEAR])
    layer = maps.boundary_value_join(s.inputs.county_shapes, s.panel, preset.MAP_YEAR)
    return maps.quantile_breaks(layer, "avg_size_estabs", preset.MAP_CLASSES)


def quantile_classify(spark: SparkSession, folder: str) -> DataFrame:
    """Each row of the naive map layer with its quantile class."""
    s = Stages(spark, folder, keep=("facts", "panel"), years=[preset.MAP_YEAR])
    layer = maps.boundary_value_join(s.inputs.county_shapes, s.panel, preset.MAP_YEAR)
    return maps.quantile_classify(layer, "avg_size_estabs", preset.MAP_CLASSES) \
        .select("fips", "avg_size_estabs", "class")


def map_layers_all_years(spark: SparkSession, folder: str) -> DataFrame:
    """The classed map layer for every year, each with its own limits."""
    s = Stages(spark, folder)
    return maps.map_layers_all_years(s.inputs.county_shapes, s.panel)


def employment_density(spark: SparkSession, folder: str) -> DataFrame:
    """Jobs per km2 of each stable unit in the map year, over its members' boundaries."""
    s = Stages(spark, folder, keep=("facts", "crosswalk"), years=[preset.MAP_YEAR])
    return maps.employment_density(s.panel, s.crosswalk, s.inputs.county_shapes, preset.MAP_YEAR)


def boundary_adjacency(spark: SparkSession, folder: str) -> DataFrame:
    """Pairs of boundaries that share an edge."""
    return maps.boundary_adjacency(Inputs(spark, folder).county_shapes)


def simplified_boundaries(spark: SparkSession, folder: str) -> DataFrame:
    """Boundaries light enough for web maps, within 500 metres, that still fit together."""
    return simplify.simplified_boundaries(Inputs(spark, folder).county_shapes, 500.0)


# Raw-data checks and reports ------------------------------------------------

def validate_raw_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Rows breaking each format rule; failing rows go to ``raw_quarantine``.

    The failing rows are written with the rules they break, and the counts are
    read from that quarantine.  The rows that pass go, unchanged, to
    ``raw_checked`` for whatever reads the extract next.
    """
    write_output(spark, quality.passing_rows(Inputs(spark, folder).qcew_annual), "raw_checked")
    quarantine = write_output(spark, quality.failing_rows(Inputs(spark, folder).qcew_annual),
                              "raw_quarantine")
    return quality.rule_failure_counts(quarantine)


def parse_measure_text(spark: SparkSession, folder: str) -> DataFrame:
    """Measures read as whole numbers; rows with other text go to ``measure_quarantine``."""
    parsed, quarantined = quality.parse_measures(Inputs(spark, folder).qcew_annual)
    write_output(spark, quarantined, "measure_quarantine")
    return parsed


def raw_duplicate_report(spark: SparkSession, folder: str) -> DataFrame:
    """Per data year: rows, exact repeats and record keys with several versions."""
    return quality.duplicate_report(Inputs(spark, folder).qcew_annual)


def late_revision_report(spark: SparkSession, folder: str) -> DataFrame:
    """Rows per data year and calendar year of arrival."""
    return quality.arrival_report(Inputs(spark, folder).qcew_annual)


def disclosure_suppression_report(spark: SparkSession, folder: str) -> DataFrame:
    """Records and withheld records per year and aggregation level."""
    return quality.suppression_report(Inputs(spark, folder).qcew_annual)


def approx_distinct_units(spark: SparkSession, folder: str) -> DataFrame:
    """Estimated distinct codes per year and aggregation level."""
    return quality.approx_distinct_units(Inputs(spark, folder).qcew_annual)


# Industry detail ------------------------------------------------------------

def _industry_panel(s: Stages) -> DataFrame:
    t = s.inputs
    tasks = tasks_for(t.qcew_annual)
    records = industry.industry_records(t.qcew_annual, t.row_patches, tasks=tasks)
    return industry.industry_panel(records, s.crosswalk, tasks)


def industry_detail_panel(spark: SparkSession, folder: str) -> DataFrame:
    """Sums per year, stable code and industry; written as ``industry_panel``."""
    return write_output(spark, _industry_panel(Stages(spark, folder, keep=())), "industry_panel")


def location_quotients(spark: SparkSession, folder: str) -> DataFrame:
    """Sector location quotients per year and stable code."""
    return industry.location_quotients(_industry_panel(Stages(spark, folder, keep=())))


def approx_quantile_breaks(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate quintile limits of industry average pay per year."""
    ind = _industry_panel(Stages(spark, folder, keep=()))
    return quality.approx_quantile_limits(ind, "avg_annual_pay", ["year"], 5, 0.01)


def impute_suppressed_employment(spark: SparkSession, folder: str) -> DataFrame:
    """Industry records with estimates for withheld employment and wages."""
    t = Inputs(spark, folder)
    checkpoint_dir(spark)
    records = industry.industry_records(t.qcew_annual, t.row_patches,
                                        tasks=tasks_for(t.qcew_annual)).checkpoint()
    return industry.impute_withheld(records)



# The whole pipeline, stored -------------------------------------------------

def run_pipeline(spark: SparkSession, folder: str, root: str,
                 years=preset.YEARS, map_year: str = preset.MAP_YEAR,
                 buckets: int | None = None) -> DataFrame:
    """Raw extract to panel, keeping every stage in the store at ``root``.

    Writes clean facts, presence grid, crosswalk and panel (see
    :class:`geopanel.plans.store.PanelStore`) and the naive and filled map
    layers of ``map_year``.  Every write replaces its table and Spark's
    committer publishes a table only when its write succeeds, so a run
    stopped at any point and started again leaves the same outputs as one
    uninterrupted run.  ``buckets`` splits each year of the stored tables
    by a hash of the code (see :class:`~geopanel.plans.store.PanelStore`).
    Returns the stored panel.
    """
    t = Inputs(spark, folder)
    store = PanelStore(spark, root, years, buckets)
    store.build(t.qcew_annual, t.row_patches, t.unit_rules, t.backfill_ranges)
    pnl, xw = store.table("panel"), store.table("crosswalk")
    shapes = t.county_shapes
    maps.naive_map_layer(shapes, pnl, map_year).write.mode("overwrite") \
        .parquet(f"{store.root}/map_naive_{map_year}")
    maps.filled_map_layer(shapes, pnl, xw, map_year).write.mode("overwrite") \
        .parquet(f"{store.root}/map_filled_{map_year}")
    return pnl


def county_panel_end_to_end(spark: SparkSession, folder: str) -> DataFrame:
    """The whole job from raw extract to panel, stored under ``county_pipeline``."""
    return run_pipeline(spark, folder, output_path(spark, "county_pipeline"))


def extend_period(spark: SparkSession, folder: str, root: str, new_rows: DataFrame,
                  last_year: int) -> DataFrame:
    """Adds a newly released year to a stored pipeline and returns its panel.

    ``new_rows`` are the raw rows of the new year.  Stored records and facts of
    other years stay as they are; the grid gains the new year's column.
    Repeating the update changes nothing.
    """
    t = Inputs(spark, folder)
    years = range(preset.FIRST_YEAR, last_year + 1)
    store = PanelStore(spark, root, years)
    store.merge(new_rows, t.row_patches, t.unit_rules, t.backfill_ranges)
    return store.table("panel")


def export_panel_csv(spark: SparkSession, folder: str) -> DataFrame:
    """The panel written as headed CSV, keys first, whole numbers; read back as text."""
    return csv_io.export_panel_csv(Stages(spark, folder).panel, spark, "panel_export_csv")


def apply_saved_files(spark: SparkSession, facts_path: str, crosswalk_path: str,
                      shapes: DataFrame, map_year: str = preset.MAP_YEAR) -> DataFrame:
    """Applies a crosswalk saved as headed CSV to facts saved as headed CSV.

    Both are read with every column as text, so codes keep their leading
    zeros.  Returns the panel with average establishment size, and writes the
    naive and filled map layers of ``map_year`` as ``saved_map_naive`` and
    ``saved_map_filled``.
    """
    facts = csv_io.read_headed_csv(spark, facts_path, null_token="NA")
    xw = csv_io.read_headed_csv(spark, crosswalk_path, null_token="NA")
    pnl = panel.with_avg_size(panel.panel_from_facts(facts, xw)).checkpoint()
    write_output(spark, maps.naive_map_layer(shapes, pnl, map_year), "saved_map_naive")
    write_output(spark, maps.filled_map_layer(shapes, pnl, xw, map_year), "saved_map_filled")
    return pnl


def dissolve_member_shapes(spark: SparkSession, folder: str) -> DataFrame:
    """One outline per stable unit, merged from its member boundaries."""
    s = Stages(spark, folder, keep=())
    return maps.dissolve_members(s.inputs.county_shapes, s.crosswalk)


def rule_coverage_report(spark: SparkSession, folder: str) -> DataFrame:
    """Per remap rule: years its source is observed, backfilled, or neither."""
    s = Stages(spark, folder, keep=())
    return crosswalk.rule_coverage(s.facts, s.inputs.unit_rules, s.inputs.backfill_ranges)


# Other series, periods and sources ------------------------------------------

def harmonize_any_series(spark: SparkSession, folder: str) -> DataFrame:
    """All-owners county totals on stable codes: wages summed, weekly wage averaged.

    Rows that the crosswalk cannot map go to ``unmatched_series_rows``.
    """
    s = Stages(spark, folder, keep=())
    t = s.inputs
    sums = ["total_annual_wages", "taxable_annual_wages"]
    averages = {"annual_avg_wkly_wage": "annual_avg_emplvl"}
    rows = clean.latest_records(
        clean.scope_filter(t.qcew_annual, {"own_code": "0", "agglvl_code": "70"}),
        columns=[*sums, *averages, *averages.values()])
    merged, unmatched = series.harmonize(clean.patch_keyed_rows(rows, t.row_patches), s.crosswalk,
                                         sums, averages, code="area_fips")
    write_output(spark, unmatched, "unmatched_series_rows")
    return merged


def crosswalk_by_period(spark: SparkSession, folder: str,
                        years=range(1990, preset.LAST_YEAR + 1)) -> DataFrame:
    """A crosswalk for part of the period, merging only units that changed in it.

    Writes it as ``period_crosswalk``, and the rules it left out as
    ``rules_left_out``.
    """
    s = Stages(spark, folder)
    t = s.inputs
    rules = crosswalk.rules_for_period(s.facts, t.unit_rules, t.change_notices, years).checkpoint()
    write_output(spark, t.unit_rules.distinct().join(rules, ["fips", "new_fips", "reason"],
                                                     "left_anti"), "rules_left_out")
    return write_output(spark, crosswalk.crosswalk_for_period(s.facts, rules, t.backfill_ranges, years),
                        "period_crosswalk")


def weighted_reverse_crosswalk(spark: SparkSession, folder: str) -> DataFrame:
    """Each stable unit's totals split over its members by population, on each year's boundaries."""
    s = Stages(spark, folder, keep=("facts", "crosswalk"))
    return maps.weighted_reverse_crosswalk(s.panel, s.crosswalk, s.inputs.area_population,
                                           s.inputs.county_shape_versions)


def panel_from_archives(spark: SparkSession, archives: str, patches: DataFrame | None = None,
                        rules: DataFrame | None = None, backfill: DataFrame | None = None,
                        manifest=None) -> DataFrame:
    """From the published yearly archives to the stable-unit panel.

    ``archives`` is their folder and ``manifest`` names them (see
    :func:`geopanel.sources.archives.read_annual_archives`).  Patches, rules and
    backfill ranges that are not given are the built-in US county ones.  Writes
    ``clean_facts_csv``, ``presence_grid_csv`` (in code order),
    ``crosswalk_csv`` and ``panel_csv`` as headed CSV for use with other data.
    """
    checkpoint_dir(spark)
    given = (rules, backfill, patches)
    rules, backfill, patches = (own if table is None else table for table, own in
                                zip(given, preset.us_county_tables(spark), strict=True))
    facts = clean.clean_facts(read_annual_archives(spark, archives, manifest), patches).checkpoint()
    xw = crosswalk.build_crosswalk(facts, rules, backfill).checkpoint()
    result = panel.panel_from_facts(facts, xw).checkpoint()
    for name, table in (("clean_facts", facts), ("crosswalk", xw),
                        ("presence_grid", coverage.presence_grid(facts).orderBy("fips"))):
        csv_io.write_headed_csv(table, output_path(spark, f"{name}_csv"))
    csv_io.export_panel_csv(result, spark, "panel_csv")
    return result


def draft_rules(spark: SparkSession, folder: str) -> DataFrame:
    """Remap rules drafted from change notices, unexplained gaps and shared borders.

    Codes with such a gap and no neighbour to merge into go to
    ``gaps_without_link``, for review.
    """
    s = Stages(spark, folder)
    facts = s.facts.where(F.col("year").isin(preset.year_labels(preset.YEARS)))
    gaps = coverage.coverage_gaps(s.facts).checkpoint()
    edges = lineage.change_edges(s.inputs.change_notices).checkpoint()
    unexplained = lineage.unexplained_gaps(gaps, edges)
    borders = maps.shared_borders(s.inputs.county_shape_versions, unexplained)
    links = lineage.gap_links(facts, gaps, edges, borders).checkpoint()
    write_output(spark, unexplained.join(links.select(F.col("a").alias("fips")), "fips", "left_anti"),
                 "gaps_without_link")
    return lineage.draft_rules(facts, gaps, edges, links)


def boundary_overlap_shares(spark: SparkSession, folder: str) -> DataFrame:
    """Land that moved between codes over the period, found from the boundaries alone."""
    return overlap.overlap_shares(Inputs(spark, folder).county_shape_versions, preset.FIRST_YEAR,
                                  preset.LAST_YEAR)


# Changes over time ----------------------------------------------------------

def dated_change_events(spark: SparkSession, folder: str) -> DataFrame:
    """One typed, dated event per change in the change log, with the residents moved.

    Statements that give no event go to ``statements_without_event``, for review.
    """
    said = notices.statements(Inputs(spark, folder).change_notices)
    write_output(spark, notices.statements_without_event(said), "statements_without_event")
    return notices.change_events(said)


def stable_groups_any_period(spark: SparkSession, folder: str) -> DataFrame:
    """For every possible period, the codes that changes within it force together.

    Writes ``period_groups``, from which
    :func:`geopanel.operators.notices.groups_of_period` reads any one period.
    """
    t = Inputs(spark, folder)
    events = notices.change_events(notices.statements(t.change_notices))
    known = maps.shapes_with_fips(t.county_shapes, None)
    index = write_output(spark, notices.groups_by_period(events, known, preset.YEARS), "period_groups")
    return notices.every_period(index)


def silent_changes(spark: SparkSession, population: DataFrame, shapes: DataFrame) -> DataFrame:
    """Land that moved between neighbours, seen in ``population`` (``fips, year, population``).

    Returns ``from_fips, to_fips, year``, the first year with the new boundary, and writes
    ``silent_change_error_rate``, the estimated rate of false alarms.
    """
    checkpoint_dir(spark)
    steps = shifts.level_steps(population, preset.YEARS).checkpoint()
    drawn = maps.shapes_with_fips(shapes, None).select(F.col("fips").alias("geo_id"), "geometry")
    matches = shifts.matched_steps(steps, maps.boundary_adjacency(drawn)).checkpoint()
    write_output(spark, shifts.false_alarm_rate(matches), "silent_change_error_rate")
    return matches.where("rises").drop("rises")


def neighbour_density_outliers(spark: SparkSession, folder: str) -> DataFrame:
    """Each code's job density against that of the codes around it, per year."""
    s = Stages(spark, folder, keep=())
    checkpoint_dir(spark)
    facts = s.facts.where(F.col("year").isin(preset.year_labels(preset.YEARS)))
    return surroundings.neighbour_density(facts, s.inputs.county_shape_versions)


def pay_inequality(spark: SparkSession, folder: str) -> DataFrame:
    """Exact job-weighted percentiles of average pay over stable units, per year and industry."""
    return industry.pay_inequality(industry_detail_panel(spark, folder))


def split_share_drift(spark: SparkSession, folder: str) -> DataFrame:
    """How wrong it is to split merged units by an earlier year's shares, by years apart."""
    s = Stages(spark, folder, keep=("facts", "crosswalk"))
    of_period = F.col("year").isin(preset.year_labels(preset.YEARS))
    return panel.split_share_drift(s.facts.where(of_period), s.crosswalk)


def series_coverage_check(spark: SparkSession, folder: str) -> DataFrame:
    """Years and stable units in which the crosswalk maps only part of the population series."""
    s = Stages(spark, folder, keep=())
    return series.partly_mapped_units(s.inputs.area_population, s.crosswalk, s.inputs.unit_rules, "population")


def panel_history(spark: SparkSession, folder: str) -> DataFrame:
    """Every value the panel ever had and when it held; written as ``panel_history``.

    :func:`geopanel.operators.history.as_known` reads the panel of any date from it.
    """
    checkpoint_dir(spark)
    t = Inputs(spark, folder)
    return write_output(spark, history.panel_history(t.qcew_annual, t.row_patches, t.unit_rules,
                                                     t.backfill_ranges), "panel_history")


def stored_panel_changes(store: PanelStore, from_state: int, to_state: int) -> DataFrame:
    """Panel rows that differ between two published states of a store.

    The store must have been updated with ``keep_earlier``.
    """
    changes = panel.panel_changes(store.at(from_state).table("panel"), store.at(to_state).table("panel"))
    return changes.select(F.lit(from_state).alias("from_state"), F.lit(to_state).alias("to_state"), "*")


def shared_legend_maps(spark: SparkSession, folder: str) -> DataFrame:
    """The filled maps of all years classed by one legend with natural breaks."""
    s = Stages(spark, folder, keep=("facts", "crosswalk"))
    units = panel.with_avg_size(s.panel).select("year", F.col("fips").alias("new_fips"), "avg_size_estabs")
    drawn = maps.shapes_with_fips(s.inputs.county_shapes).select("fips")
    layers = s.crosswalk.where(F.col("year").isin(preset.year_labels(preset.YEARS))) \
        .join(units, ["year", "new_fips"]).join(drawn, "fips") \
        .select("year", "fips", "avg_size_estabs").checkpoint()
    return breaks.classify_by_breaks(layers, "avg_size_estabs", preset.MAP_CLASSES) \
        .select("year", "fips", "avg_size_estabs", "class", "lower", "upper")
