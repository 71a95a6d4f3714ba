"""The stored pipeline and the streaming feed give the batch answers.

Raw rows are built here: a few county records with repeats, a late revision
years after the first release, a patch and a rule.  All values are made up.
"""

from __future__ import annotations

import datetime as dt
import os
import tempfile
import time

import pytest

from geopanel.operators.clean import clean_facts
from geopanel.operators.crosswalk import build_crosswalk
from geopanel.operators.panel import panel_from_facts
from geopanel.plans.store import PanelStore
from geopanel.streaming.feed import maintain_store, raw_stream

RAW_SCHEMA = (
    "area_fips string, own_code string, industry_code string, agglvl_code string, "
    "size_code string, year string, qtr string, disclosure_code string, area_title string, "
    "own_title string, industry_title string, agglvl_title string, "
    "annual_avg_estabs_count string, annual_avg_emplvl string, total_annual_wages string, "
    "taxable_annual_wages string, annual_contributions string, annual_avg_wkly_wage string, "
    "avg_annual_pay string, source_file string, loaded_at timestamp_ntz")


def _row(fips, year, emp, wages, loaded, own="5", lvl="71"):
    return (fips, own, "10", lvl, "0", year, "A", "", "t", "o", "i", "a", "2", emp, wages,
            None, None, None, None, "f", loaded)


ROWS = [
    _row("01001", "1999", "10", "100", dt.datetime(2000, 3, 1)),
    _row("01001", "1999", "10", "100", dt.datetime(2000, 3, 1)),   # exact repeat
    _row("01001", "2000", "11", "110", dt.datetime(2001, 3, 1)),
    _row("01003", "2000", "5.0", "50", dt.datetime(2001, 3, 1)),
    _row("01009", "1999", "7", "70", dt.datetime(2000, 3, 1)),      # recoded below
    _row("01001", "1999", "12", "120", dt.datetime(2004, 6, 1)),    # late revision
    _row("01005", "2001", "3", "30", dt.datetime(2002, 3, 1)),
    _row("02001", "2001", "3", "30", dt.datetime(2002, 3, 1)),      # excluded state
    _row("01005", "2001", "99", "990", dt.datetime(2002, 3, 1), own="3"),
]


def _tables(spark):
    raw = spark.createDataFrame(ROWS, RAW_SCHEMA)
    patches = spark.createDataFrame([("01009", "1999", "recode", "01007")],
                                    "fips string, year string, action string, new_fips string")
    rules = spark.createDataFrame([("01003", "01001", "merged")],
                                  "fips string, new_fips string, reason string")
    backfill = spark.createDataFrame([("01003", "01001", 1999, 1999)],
                                     "fips string, new_fips string, first_year int, last_year int")
    return raw, patches, rules, backfill


def _sorted(df):
    return sorted(tuple(r) for r in df.collect())


def _batch_answer(raw, patches, rules, backfill):
    facts = clean_facts(raw, patches)
    return _sorted(facts), _sorted(panel_from_facts(facts, build_crosswalk(facts, rules, backfill)))


@pytest.mark.parametrize("buckets", [1, 3])
def test_merge_late_rows_twice_equals_batch(spark, buckets):
    raw, patches, rules, backfill = _tables(spark)
    cutoff = dt.datetime(2001, 1, 1)
    store = PanelStore(spark, tempfile.mkdtemp(prefix="store-"), range(1999, 2002), buckets)
    store.build(raw.where(raw.loaded_at < cutoff), patches, rules, backfill)
    late = raw.where(raw.loaded_at >= cutoff)
    store.merge(late, patches, rules, backfill)
    store.merge(late, patches, rules, backfill)
    facts, panel = _batch_answer(raw, patches, rules, backfill)
    assert _sorted(store.table("facts")) == facts
    assert _sorted(store.table("panel")) == panel
    events = _sorted(store.table("events"))
    assert ("01001", "2001", "disappears") in events
    again = PanelStore(spark, store.root, range(1999, 2002))
    assert again.buckets == buckets


def test_stream_resumes_from_checkpoint(spark):
    raw, patches, rules, backfill = _tables(spark)
    base = tempfile.mkdtemp(prefix="feed-")
    source = os.path.join(base, "source")
    os.makedirs(source)
    pdf = raw.toPandas().sort_values("loaded_at")
    chunks = [pdf.iloc[i:i + 3] for i in range(0, len(pdf), 3)]
    start = time.time() - 100
    store = PanelStore(spark, os.path.join(base, "store"), range(1999, 2002), buckets=2)

    def arrive(i):
        staged = os.path.join(base, "staging", str(i))
        spark.createDataFrame(chunks[i], RAW_SCHEMA).coalesce(1).write.parquet(staged)
        done = [f for f in os.listdir(staged) if f.endswith(".parquet")][0]
        path = os.path.join(source, f"part-{i}.parquet")
        os.link(os.path.join(staged, done), path)
        os.utime(path, (start + i, start + i))

    def run():
        q = maintain_store(raw_stream(spark, source), store, patches,
                           os.path.join(base, "checkpoint"), rules, backfill)
        q.awaitTermination()

    arrive(0)
    run()
    for i in range(1, len(chunks)):
        arrive(i)
    run()
    facts, panel = _batch_answer(raw, patches, rules, backfill)
    assert _sorted(store.table("facts")) == facts
    assert _sorted(store.table("panel")) == panel


def test_replay_after_a_stop_between_facts_and_panel(spark):
    raw, patches, rules, backfill = _tables(spark)
    cutoff = dt.datetime(2001, 1, 1)
    store = PanelStore(spark, tempfile.mkdtemp(prefix="store-"), range(1999, 2002), buckets=2)
    store.build(raw.where(raw.loaded_at < cutoff), patches, rules, backfill)
    late = raw.where(raw.loaded_at >= cutoff)
    # A stop after records and facts were written but before crosswalk and panel:
    # the same batch merged without rules, then replayed in full.
    store.merge(late, patches)
    store.merge(late, patches, rules, backfill)
    facts, panel = _batch_answer(raw, patches, rules, backfill)
    assert _sorted(store.table("facts")) == facts
    assert _sorted(store.table("panel")) == panel


def _built(spark, buckets=2, years=range(1999, 2002)):
    raw, patches, rules, backfill = _tables(spark)
    store = PanelStore(spark, tempfile.mkdtemp(prefix="store-"), years, buckets)
    store.build(raw, patches, rules, backfill)
    return store, raw, patches, rules, backfill


def test_backfill_years_outside_the_grid_stay(spark):
    store, raw, patches, rules, _ = _built(spark)
    longer = spark.createDataFrame([("01003", "01001", 1997, 2011)],
                                   "fips string, new_fips string, first_year int, last_year int")
    store.build(raw, patches, rules, longer)
    facts, panel = _batch_answer(raw, patches, rules, longer)
    assert _sorted(store.table("panel")) == panel
    assert {"1997", "2011"} <= {r["year"] for r in store.table("crosswalk").collect()}
    codes = [r["fips"] for r in store.table("grid").collect()]
    assert codes == sorted(codes) and len(codes) == len({f[0] for f in facts})


def test_changed_rules_never_count_a_unit_twice(spark):
    store, raw, patches, rules, backfill = _built(spark)
    first = _sorted(store.table("panel"))
    other = spark.createDataFrame([("01001", "01005", "made up")],
                                  "fips string, new_fips string, reason string")
    nothing = backfill.limit(0)
    for _ in range(2):
        store.change_rules(other, nothing)
        assert _sorted(store.table("panel")) == _batch_answer(raw, patches, other, nothing)[1]
    # Later records follow the stored rules.
    late = spark.createDataFrame([_row("01001", "2001", "4", "40", dt.datetime(2005, 1, 1))],
                                 RAW_SCHEMA)
    store.merge(late, patches)
    assert _sorted(store.table("panel")) \
        == _batch_answer(raw.unionByName(late), patches, other, nothing)[1]
    store.build(raw, patches, rules, backfill)
    assert _sorted(store.table("panel")) == first


def test_a_stop_at_any_write_leaves_the_last_state(spark, monkeypatch):
    store, raw, patches, rules, backfill = _built(spark)
    late = spark.createDataFrame([_row("01003", "2000", "50", "500", dt.datetime(2005, 1, 1))],
                                 RAW_SCHEMA)
    before = {name: _sorted(store.table(name)) for name in ("facts", "crosswalk", "panel")}
    write, tables = PanelStore._write, []

    def stopping(self, df, name, version):
        if name == stop_at:
            raise RuntimeError("stopped")
        tables.append(name)
        return write(self, df, name, version)

    monkeypatch.setattr(PanelStore, "_write", stopping)
    for stop_at in ("records", "facts", "crosswalk", "panel", "events"):
        with pytest.raises(RuntimeError, match="stopped"):
            store.merge(late, patches, rules, backfill)
        again = PanelStore(spark, store.root, store.years)
        assert {name: _sorted(again.table(name)) for name in before} == before
    monkeypatch.undo()
    again.merge(late, patches, rules, backfill)
    assert _sorted(again.table("panel")) \
        == _batch_answer(raw.unionByName(late), patches, rules, backfill)[1]


def test_an_unreadable_store_is_not_taken_for_an_empty_one(spark, monkeypatch):
    store, *_ = _built(spark, buckets=3)

    def failing(self, folder):
        raise OSError("listing failed")

    monkeypatch.setattr("geopanel.sources.files.SharedFiles.names", failing)
    with pytest.raises(OSError, match="listing failed"):
        PanelStore(spark, store.root)
    monkeypatch.undo()
    assert PanelStore(spark, store.root).buckets == 3


def test_tables_read_before_an_update_stay_readable(spark):
    store, raw, patches, rules, backfill = _built(spark)
    panel, before = store.table("panel"), _sorted(store.table("panel"))
    store.build(raw.limit(0), patches, rules, backfill)
    assert _sorted(panel) == before
    assert {r["tot_wages"] for r in store.table("panel").collect()} == {0}


def test_a_store_keeps_its_years_when_opened_without_them(spark):
    store, raw, patches, rules, backfill = _built(spark)
    years = [*store.years, 2002]
    PanelStore(spark, store.root, years).merge(raw, patches)
    again = PanelStore(spark, store.root)
    again.merge(raw, patches)
    assert again.years == years and "fips_2002" in again.table("grid").columns
