"""From the raw annual extract to the clean fact table.

The raw extract holds every delivered record, including exact repeats and
late revisions.  Cleaning keeps the latest version of each record, keeps the
scope (private ownership at county level), drops excluded states and pseudo
units, then applies the single-cell patches: deletes first, then recodes.

All filters are on record-key columns, so they commute with the choice of the
latest version and are applied first, where Spark pushes them into the scan.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from geopanel import preset
from geopanel.functions import code_prefix, code_suffix, has_any_prefix, has_any_suffix


def scope_filter(raw: DataFrame, scope: Mapping[str, str] = preset.SCOPE) -> DataFrame:
    """Rows whose columns equal ``scope`` exactly, e.g. private county records."""
    cond = F.lit(True)
    for name, value in scope.items():
        cond = cond & (F.col(name) == F.lit(value))
    return raw.where(cond)


def exclusion_condition(code: str | Column = "area_fips",
                        states: Iterable[str] = preset.EXCLUDED_STATES,
                        suffixes: Iterable[str] = preset.PSEUDO_SUFFIXES) -> Column:
    """True for codes to keep: not an excluded state, not a pseudo unit."""
    return ~has_any_prefix(code, states) & ~has_any_suffix(code, suffixes)


def exclude_codes(raw: DataFrame, code: str = "area_fips",
                  states: Iterable[str] = preset.EXCLUDED_STATES,
                  suffixes: Iterable[str] = preset.PSEUDO_SUFFIXES) -> DataFrame:
    """Drops excluded states and pseudo units; codes compare as text."""
    return raw.where(exclusion_condition(code, states, suffixes))


def latest_records(raw: DataFrame, key: Iterable[str] = preset.RECORD_KEY,
                   order: str = "loaded_at",
                   columns: Iterable[str] | None = None) -> DataFrame:
    """One row per record key: the version with the greatest ``order``.

    Written as ``max_by`` in a group-by rather than a ranking window, so each
    map task keeps only its latest version per key before the shuffle and a
    key with very many versions never reaches one task whole.  Versions that
    tie on ``order`` are exact copies of each other.
    """
    key = list(key)
    if columns is None:
        columns = [c for c in raw.columns if c not in key]
    columns = [c for c in columns if c not in key]
    rest = [c for c in columns if c != order]
    latest = F.max_by(F.struct(*[F.col(c) for c in rest]), F.col(order))
    out = (raw.groupBy(*key)
           .agg(latest.alias("_v"), F.max(order).alias(order)))
    return out.select(*key, *[F.col("_v")[c].alias(c) for c in rest], order)


def sole_records(raw: DataFrame, key: Iterable[str], columns: Iterable[str]) -> DataFrame:
    """One row per record key of an extract that has one version of each record.

    Exact repeats count once; two different rows for one key fail the job,
    since nothing tells which is the later.
    """
    key, columns = list(key), list(columns)
    content = F.struct(*[c for c in raw.columns if c not in key])
    rows = raw.groupBy(*key).agg(F.min(content).alias("_v"), F.max(content).alias("_other"))
    clash = F.raise_error(F.concat(F.lit("two different rows for record "),
                                   F.concat_ws(" ", *key))).cast("string")
    first, *rest = key
    sole = F.when(F.col("_v").eqNullSafe(F.col("_other")), F.col(first)).otherwise(clash)
    return rows.select(sole.alias(first), *rest, *[F.col("_v")[c].alias(c) for c in columns])


def patch_actions(patches: DataFrame) -> DataFrame:
    """One row per patched cell (fips, year): whether it is deleted, and its recode.

    Repeated patches act once.  ``_recode`` and ``_other`` differ when two
    patches recode the cell to different codes (see :func:`_recoded`).
    """
    recode = F.when(F.col("action") == "recode", F.col("new_fips"))
    agg = (patches.groupBy("fips", "year")
           .agg(F.max((F.col("action") == "delete").cast("int")).alias("_del"),
                F.min(recode).alias("_lo"), F.max(recode).alias("_hi")))
    return agg.select(
        F.col("fips").alias("_pfips"), F.col("year").alias("_pyear"),
        (F.col("_del") == 1).alias("_delete"), F.col("_lo").alias("_recode"),
        F.col("_hi").alias("_other"))


def _recoded(code: str) -> Column:
    """The code a row carries after its patches.

    A row whose cell has two different recodes fails the job rather than pick
    one; patches of cells that no row has do nothing.
    """
    conflict = F.raise_error(F.concat(
        F.lit("conflicting recode patches for "), F.col("_pfips"), F.lit(" "), F.col("_pyear")))
    return F.when(F.col("_recode") != F.col("_other"), conflict.cast("string")) \
        .otherwise(F.coalesce(F.col("_recode"), F.col(code)))


def patch_keyed_rows(rows: DataFrame, patches: DataFrame,
                     code: str = "area_fips", year: str = "year") -> DataFrame:
    """Deletes, then recodes, the (code, year) cells named by ``patches``.

    A cell named by both a delete and a recode is deleted: the recode sees the
    table after the deletes.  Both steps are one left join to the small patch
    table; Spark broadcasts it when its size allows and shuffles otherwise.
    """
    acts = patch_actions(patches)
    joined = rows.join(acts, (F.col(code) == F.col("_pfips")) & (F.col(year) == F.col("_pyear")),
                       "left")
    kept = joined.where(~F.coalesce(F.col("_delete"), F.lit(False)))
    patched = _recoded(code)
    return kept.select(*[patched.alias(code) if c == code else F.col(c) for c in rows.columns])


def fact_records(raw: DataFrame,
                 scope: Mapping[str, str] = preset.SCOPE,
                 states: Iterable[str] = preset.EXCLUDED_STATES,
                 suffixes: Iterable[str] = preset.PSEUDO_SUFFIXES,
                 measures: Iterable[str] = tuple(preset.FACT_MEASURES)) -> DataFrame:
    """Latest in-scope records: record key, ``loaded_at`` and the raw measures.

    An extract without arrival times must hold one version of each record
    (see :func:`sole_records`).
    """
    scoped = exclude_codes(scope_filter(raw, scope), "area_fips", states, suffixes)
    if "loaded_at" not in raw.columns:
        return sole_records(scoped, preset.RECORD_KEY, measures)
    return latest_records(scoped, preset.RECORD_KEY, "loaded_at", list(measures))


def facts_from_records(records: DataFrame, patches: DataFrame,
                       measures: Mapping[str, str] = preset.FACT_MEASURES,
                       carry: Iterable[str] = ()) -> DataFrame:
    """The clean fact table from latest records: patches applied, columns renamed.

    state and county are taken from the code before any recode.  Columns
    named in ``carry`` are passed through after the fact columns.
    """
    carry = list(carry)
    with_parts = records.select(
        "area_fips", "year",
        *[F.col(src).alias(dst) for src, dst in measures.items()],
        code_prefix("area_fips").alias("state"),
        code_suffix("area_fips").alias("county"), *carry)
    patched = patch_keyed_rows(with_parts, patches, "area_fips", "year")
    return patched.select(F.col("area_fips").alias("fips"), "year",
                          *measures.values(), "state", "county", *carry)


def patched_code(records: DataFrame, patches: DataFrame, code: str = "area_fips",
                 year: str = "year") -> DataFrame:
    """Adds ``patched_fips``: the code a record will carry once recode patches apply."""
    acts = patch_actions(patches)
    joined = records.join(acts, (F.col(code) == F.col("_pfips")) & (F.col(year) == F.col("_pyear")),
                          "left")
    return joined.select(*records.columns,
                         F.when(F.coalesce("_delete", F.lit(False)), F.col(code))
                         .otherwise(_recoded(code)).alias("patched_fips"))


def clean_facts(raw: DataFrame, patches: DataFrame,
                scope: Mapping[str, str] = preset.SCOPE,
                states: Iterable[str] = preset.EXCLUDED_STATES,
                suffixes: Iterable[str] = preset.PSEUDO_SUFFIXES,
                measures: Mapping[str, str] = preset.FACT_MEASURES) -> DataFrame:
    """The clean fact table: one row per remaining record, measures as text.

    Columns: fips, year, the renamed measures, state and county.
    """
    records = fact_records(raw, scope, states, suffixes, tuple(measures))
    return facts_from_records(records, patches, measures)
