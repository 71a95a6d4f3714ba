"""Stored pipeline outputs kept current as new records arrive or rules change.

A store is a folder of Parquet tables:

* ``records``: the latest version of every in-scope record (record key,
  ``loaded_at`` and raw measures) - the state needed to merge revisions;
* ``facts``: the clean fact table;
* ``crosswalk`` and ``panel``, with the ``rules`` and ``backfill`` ranges they
  were made with;
* ``grid`` and ``events``: the presence grid and the codes that appear or
  vanish between years.

Every update writes what it changes into new folders and then publishes one
small file that names the folders in use.  Readers follow the newest such file,
so they see the tables before an update or after it, never a mix, and an update
that stops half-way leaves the store as it was.

Records and facts are split by year and a hash bucket ``b`` of the unit code
(after patches); a batch rewrites only the splits it touches.  The other tables
hold at most a row per code and year.  Their unaffected rows are carried over:
a panel row is recomputed only when a crosswalk row that maps to it, or a fact
below it, has changed.  That comparison is with the stored tables, so it also
covers changed rules, and merging the same batch twice changes nothing.
"""

from __future__ import annotations

import copy
import json
import uuid
from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from geopanel import preset
from geopanel.operators import clean, coverage
from geopanel.operators.crosswalk import build_crosswalk
from geopanel.operators.panel import panel_from_facts
from geopanel.session import checkpoint_dir
from geopanel.sources.files import SharedFiles

_S = T.StringType()
_SPLIT = [T.StructField("b", T.IntegerType())]
_SCHEMAS = {
    "records": T.StructType([T.StructField(c, _S) for c in preset.RECORD_KEY]
                            + [T.StructField(c, _S) for c in preset.FACT_MEASURES]
                            + [T.StructField("loaded_at", T.TimestampNTZType())]),
    "facts": T.StructType([T.StructField(c, _S) for c in preset.FACT_COLUMNS]),
    "crosswalk": T.StructType([T.StructField(c, _S) for c in ("fips", "year", "new_fips")]),
    "panel": T.StructType([
        T.StructField("year", _S), T.StructField("fips", _S), T.StructField("estabs", T.LongType()),
        T.StructField("emp", T.LongType()), T.StructField("tot_wages", T.LongType()),
        T.StructField("avg_annual_pay", T.DoubleType())]),
    "events": T.StructType([T.StructField(c, _S) for c in ("fips", "year", "event")]),
    "rules": T.StructType([T.StructField(c, _S) for c in ("fips", "new_fips")]),
    "backfill": T.StructType([T.StructField("fips", _S), T.StructField("new_fips", _S),
                              T.StructField("first_year", T.IntegerType()),
                              T.StructField("last_year", T.IntegerType())]),
}
# Tables stored in one split per (year, b).
_SPLIT_TABLES = ("records", "facts")


class PanelStore:
    """The stored tables of one pipeline under ``root``."""

    def __init__(self, spark: SparkSession, root: str, years: Iterable[int] | None = None,
                 buckets: int | None = None, keep_earlier: bool = False):
        """``years`` are the grid's columns, by default those the store was last updated with.

        ``buckets`` applies when the store is built anew.  With ``keep_earlier`` the tables
        of every state published from now on stay readable (see :meth:`at`); otherwise only
        the latest two are kept.
        """
        self.spark = spark
        self.root = root.rstrip("/")
        self.files = SharedFiles(spark)
        checkpoint_dir(spark)
        self.state = self._latest = self._published()
        self.years = list(years or self.state.get("years") or preset.YEARS)
        self.buckets = self.state.get("buckets") or buckets or 1
        self._wanted_buckets = buckets
        self._made: set[str] = set()
        self._keep_earlier = keep_earlier

    # what is published -----------------------------------------------------

    def _published(self) -> dict:
        """The folders in use; an empty store when none was ever published."""
        found = [n for n in self.files.names(f"{self.root}/published") if n.endswith(".json")]
        if not found:
            return {"number": 0, "tables": {}}
        return json.loads(self.files.read_text(f"{self.root}/published/{found[-1]}"))

    def _publish(self, tables: dict) -> None:
        """Puts ``tables`` (folders by table and split) in use, all at once."""
        number = self._latest["number"] + 1
        state = {"number": number, "buckets": self.buckets, "years": self.years, "tables": tables}
        path = f"{self.root}/published/{number:012d}.json"
        self.files.publish_text(path, json.dumps(state))
        before, self._latest, self.state = self._latest, state, state
        self._tidy(before)

    def _folders(self, state: dict) -> set[str]:
        return {f"{self.root}/{name}/version={version}/{split}".rstrip("/")
                for name, splits in state["tables"].items() for split, version in splits.items()}

    def _tidy(self, before: dict) -> None:
        """Removes folders this object made that neither the last nor this state uses."""
        for folder in self._made - self._folders(before) - self._folders(self.state):
            self.files.remove(folder)
            self._made.discard(folder)
        if self._keep_earlier:
            self._made -= self._folders(self.state)

    def at(self, number: int) -> PanelStore:
        """The store as published under ``number`` (1 for the first state), for reading."""
        path = f"{self.root}/published/{number:012d}.json"
        if path.rsplit("/", 1)[1] not in self.files.names(f"{self.root}/published"):
            raise ValueError(f"state {number} was never published; the latest is {self._latest['number']}")
        earlier = copy.copy(self)
        earlier.state = json.loads(self.files.read_text(path))
        return earlier

    def has(self, name: str) -> bool:
        """Whether the store keeps this table."""
        return name in self.state["tables"]

    # reading ---------------------------------------------------------------

    def _read(self, name: str, splits: dict[str, str]) -> DataFrame:
        base = f"{self.root}/{name}"
        paths = [f"{base}/version={v}/{split}".rstrip("/") for split, v in sorted(splits.items())]
        if name == "grid":
            return self.spark.read.parquet(*paths)
        fields = _SCHEMAS[name].fields + (_SPLIT if name in _SPLIT_TABLES else [])
        if not paths:
            return self.spark.createDataFrame([], T.StructType(fields))
        return self.spark.read.schema(T.StructType([*fields, T.StructField("version", _S)])) \
            .option("basePath", base).parquet(*paths).select(*[f.name for f in fields])

    def stored(self, name: str) -> DataFrame:
        """A stored table; records and facts with their bucket ``b``."""
        return self._read(name, self.state["tables"].get(name, {}))

    def table(self, name: str) -> DataFrame:
        """A stored table, columns in documented order."""
        df = self.stored(name)
        return df if name == "grid" else df.select(*_SCHEMAS[name].names)

    # writing ---------------------------------------------------------------

    def _write(self, df: DataFrame, name: str, version: str) -> dict[str, str]:
        """Writes a table, or some splits of one, and returns the folders it made."""
        folder = f"{self.root}/{name}/version={version}"
        if name not in (*_SPLIT_TABLES, "incoming"):
            df.write.parquet(folder)
            self._made.add(folder)
            return {"": version}
        df.write.partitionBy("year", "b").parquet(folder)
        splits = [f"{y}/{b}" for y in self.files.names(folder) if y.startswith("year=")
                  for b in self.files.names(f"{folder}/{y}")]
        self._made |= {f"{folder}/{s}" for s in splits}
        return dict.fromkeys(splits, version)

    def bucket(self, code: str | Column) -> Column:
        """Hash bucket of a unit code."""
        c = F.col(code) if isinstance(code, str) else code
        return F.pmod(F.xxhash64(c), F.lit(self.buckets)).cast("int")

    def _with_bucket(self, records: DataFrame, patches: DataFrame) -> DataFrame:
        """Latest records with ``b``, the bucket of the code they carry after patches."""
        recs = clean.patched_code(records, patches)
        return recs.withColumn("b", self.bucket("patched_fips")).drop("patched_fips")

    def _reports(self, tables: dict, version: str) -> None:
        """Writes grid (in code order) and change events of the facts in ``tables``."""
        keys = self._read("facts", tables["facts"]).select("fips", "year")
        grid = coverage.presence_grid(keys, self.years)
        tables["grid"] = self._write(grid.orderBy("fips"), "grid", version)
        tables["events"] = self._write(coverage.code_change_events(keys, self.years), "events",
                                       version)

    def _harmonize(self, tables: dict, version: str, rules: DataFrame, backfill: DataFrame,
                   changed: DataFrame | None) -> None:
        """Brings crosswalk and panel in line with the facts in ``tables`` and the rules.

        ``changed`` names the (year, b) splits whose facts may have changed.
        """
        rules = rules.select("fips", "new_fips").distinct()
        backfill = backfill.select(*[F.col(f.name).cast(f.dataType) for f in _SCHEMAS["backfill"]]) \
            .distinct()
        tables["rules"] = self._write(rules, "rules", version)
        tables["backfill"] = self._write(backfill, "backfill", version)
        facts = self._read("facts", tables["facts"])
        old_crosswalk, old_panel = self.stored("crosswalk"), self.stored("panel")
        tables["crosswalk"] = self._write(build_crosswalk(facts, rules, backfill), "crosswalk",
                                          version)
        crosswalk = self._read("crosswalk", tables["crosswalk"])
        if not self.has("panel"):
            tables["panel"] = self._write(panel_from_facts(facts, crosswalk), "panel", version)
            return
        both = crosswalk.join(old_crosswalk.withColumnRenamed("new_fips", "old_fips"),
                              ["fips", "year"], "full")
        moved = ~F.col("new_fips").eqNullSafe(F.col("old_fips"))
        if changed is not None:
            both = both.withColumn("b", self.bucket("fips")) \
                .join(changed.withColumn("touched", F.lit(True)), ["year", "b"], "left")
            moved = moved | F.col("touched").isNotNull()
        affected = both.where(moved) \
            .select("year", F.explode(F.array("new_fips", "old_fips")).alias("fips")) \
            .where(F.col("fips").isNotNull()).distinct().checkpoint()
        members = crosswalk.join(affected.withColumnRenamed("fips", "new_fips"),
                                 ["year", "new_fips"], "left_semi")
        kept = old_panel.join(affected, ["year", "fips"], "left_anti")
        tables["panel"] = self._write(kept.unionByName(panel_from_facts(facts, members)), "panel",
                                      version)

    def build(self, raw: DataFrame, patches: DataFrame, rules: DataFrame | None = None,
              backfill: DataFrame | None = None) -> None:
        """Builds every table from ``raw``, replacing what the store held.

        Without rules and backfill ranges the store keeps no crosswalk or panel.
        Each table is written and read back for the next, so no stage runs twice.
        """
        self.buckets = self._wanted_buckets or self.buckets
        before, self.state = self.state, self.state | {"tables": {}}
        try:
            self._update(clean.fact_records(raw), patches, rules, backfill)
        except BaseException:
            self.state = before
            raise

    def merge(self, batch: DataFrame, patches: DataFrame, rules: DataFrame | None = None,
              backfill: DataFrame | None = None) -> None:
        """Merges a batch of raw rows.

        A record replaces the stored version of its record key when its
        ``loaded_at`` is later; new keys are inserted.  Without rules and
        backfill ranges, those the store was last updated with apply.
        """
        self._update(clean.fact_records(batch), patches, rules, backfill)

    def change_rules(self, rules: DataFrame, backfill: DataFrame) -> None:
        """Applies other rules and backfill ranges to the stored facts."""
        version, tables = uuid.uuid4().hex, dict(self.state["tables"])
        self._harmonize(tables, version, rules, backfill, None)
        self._publish(tables)

    def _update(self, incoming: DataFrame, patches: DataFrame, rules: DataFrame | None,
                backfill: DataFrame | None) -> None:
        version, tables = uuid.uuid4().hex, dict(self.state["tables"])
        arrived = self._write(self._with_bucket(incoming, patches), "incoming", version)
        batch = self.spark.read.schema(T.StructType(_SCHEMAS["records"].fields + _SPLIT)) \
            .parquet(f"{self.root}/incoming/version={version}")
        for name in _SPLIT_TABLES:
            tables.setdefault(name, {})
        old = {s: v for s, v in tables["records"].items() if s in arrived}
        merged = batch
        if old:
            latest = clean.latest_records(
                self._read("records", old).unionByName(batch), [*preset.RECORD_KEY, "b"], "loaded_at",
                list(preset.FACT_MEASURES))
            merged = latest.select(*batch.columns)
        written = self._write(merged, "records", version)
        tables["records"] = tables["records"] | written
        facts = clean.facts_from_records(self._read("records", written), patches, carry=["b"])
        untouched = {s: v for s, v in tables["facts"].items() if s not in arrived}
        tables["facts"] = untouched | self._write(facts, "facts", version)
        if rules is None and self.has("rules"):
            rules, backfill = self.stored("rules"), self.stored("backfill")
        if rules is not None and backfill is not None:
            self._harmonize(tables, version, rules, backfill, batch.select("year", "b").distinct())
        self._reports(tables, version)
        self._publish(tables)
