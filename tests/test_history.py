"""The panel's history against panels computed afresh, and changes between stored states."""

from __future__ import annotations

import tempfile

import pytest
from pyspark.sql import functions as F

from geopanel.operators import history, panel
from geopanel.operators.clean import clean_facts
from geopanel.operators.crosswalk import build_crosswalk
from geopanel.plans import county
from geopanel.plans.store import PanelStore
from geopanel.sources.tables import Inputs
from tests.conftest import data_dir, rows_of


def fresh_panel(raw, t):
    facts = clean_facts(raw, t.row_patches)
    return panel.panel_from_facts(facts, build_crosswalk(facts, t.unit_rules, t.backfill_ranges))


def test_the_panel_of_any_date_equals_a_fresh_one(spark):
    t = Inputs(spark, data_dir("odd"))
    raw = t.qcew_annual
    past = history.panel_history(raw, t.row_patches, t.unit_rules, t.backfill_ranges).checkpoint()
    moments = sorted(r[0] for r in raw.select("loaded_at").distinct().collect() if r[0] is not None)
    assert moments[0] <= past.agg(F.min("valid_from")).first()[0]
    for at in (moments[0], moments[len(moments) // 3], moments[len(moments) // 2], moments[-1]):
        expected = rows_of(fresh_panel(raw.where(F.col("loaded_at") <= F.lit(at).cast("timestamp_ntz")), t))
        assert sorted(rows_of(history.as_known(past, at)), key=str) == sorted(expected, key=str)
    # Neighbouring spans of a row differ, and each begins where the last one ends.
    spans = {}
    for r in past.orderBy("valid_from").collect():
        spans.setdefault((r["year"], r["fips"]), []).append(r)
    assert max(map(len, spans.values())) > 1
    for own in spans.values():
        assert own[-1]["valid_to"] is None
        for a, b in zip(own, own[1:], strict=False):
            assert a["valid_to"] == b["valid_from"] and a[4:7] != b[4:7]


def test_no_deliveries_have_no_history(spark):
    t = Inputs(spark, data_dir("sf0.001"))
    empty = history.panel_history(t.qcew_annual.limit(0), t.row_patches, t.unit_rules, t.backfill_ranges)
    assert rows_of(empty) == []


def test_changes_between_stored_states(spark):
    t = Inputs(spark, data_dir("sf0.001"))
    raw = t.qcew_annual.where("year between '1983' and '1986'")
    store = PanelStore(spark, tempfile.mkdtemp(prefix="states-"), keep_earlier=True)
    store.build(raw.where("year < '1985'"), t.row_patches, t.unit_rules.limit(0), t.backfill_ranges.limit(0))
    store.merge(raw, t.row_patches)
    store.change_rules(t.unit_rules, t.backfill_ranges)
    store.merge(raw, t.row_patches)
    panels = {k: {(r["year"], r["fips"]): tuple(r)[2:] for r in store.at(k).table("panel").collect()}
              for k in (1, 2, 3, 4)}
    assert panels[3] == {(r["year"], r["fips"]): tuple(r)[2:] for r in store.table("panel").collect()}
    for a, b in ((1, 2), (2, 3), (3, 1)):
        expected = set()
        for key in panels[a].keys() | panels[b].keys():
            old, new = panels[a].get(key), panels[b].get(key)
            if old is None or new is None or old[:3] != new[:3]:
                kind = "added" if old is None else "removed" if new is None else "changed"
                values = zip(old or [None] * 4, new or [None] * 4, strict=True)
                expected.add((a, b, *key, kind, *[v for pair in values for v in pair]))
        assert expected and set(rows_of(county.stored_panel_changes(store, a, b))) == expected
    assert rows_of(county.stored_panel_changes(store, 3, 4)) == []
    with pytest.raises(ValueError, match="never published"):
        store.at(9)
