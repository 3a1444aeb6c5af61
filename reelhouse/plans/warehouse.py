"""The warehouse refresh: land nine inputs, clean them, upsert four dimensions and three facts.

One :class:`Warehouse` owns a target folder of versioned tables. A refresh
runs bronze, silver, dimensions and facts in dependency order; facts read
the dimension versions written moments before, so their ids resolve. Every
table write is a new version, so a run that fails half-way leaves the
previous complete tables readable.
"""

from __future__ import annotations

import datetime as dt
import os
import threading
from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from functools import reduce

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from reelhouse.functions.columns import inferred_types
from reelhouse.operators.changes import change_feed
from reelhouse.operators.erase import holds_people, without_people
from reelhouse.operators.loads import changes_per_load, load_images, state_after
from reelhouse.operators.profile import missing_values
from reelhouse.operators.quality import RuleLog
from reelhouse.operators.upsert import KeyedTarget, UpsertResult, public_view, row_versions, upsert
from reelhouse.plans import gold, silver
from reelhouse.session import scratch_path
from reelhouse.sources import fs
from reelhouse.sources.landing import INPUTS, Landing
from reelhouse.sources.snapshots import SnapshotStore
from reelhouse.sources.tsv import AUDIT_COLUMNS

def _run_all(jobs: dict[str, Callable[[], int]]) -> dict[str, int]:
    """Run independent table writes concurrently; Spark schedules their jobs side by side.

    Tables of one layer do not read each other, so submitting them together
    keeps every core busy while small tables finish. Results keep the
    insertion order of ``jobs``; the first failure is raised.
    """
    with ThreadPoolExecutor(max_workers=max(1, len(jobs))) as pool:
        futures = {name: pool.submit(job) for name, job in jobs.items()}
        return {name: future.result() for name, future in futures.items()}


def run_graph(steps: dict[str, tuple[tuple[str, ...], Callable[[], object]]]) -> dict[str, object]:
    """Run table writes concurrently, each after the writes it depends on.

    ``steps`` must list every table after the tables it reads. Each job
    waits for its inputs' futures, then submits its own Spark jobs; a failure
    propagates to every table that depends on it.
    """
    with ThreadPoolExecutor(max_workers=max(1, len(steps))) as pool:
        futures = {}
        for name, (deps, job) in steps.items():
            waits = [futures[d] for d in deps]

            def run(job=job, waits=waits) -> object:
                for w in waits:
                    w.result()
                return job()

            futures[name] = pool.submit(run)
        return {name: future.result() for name, future in futures.items()}


BRONZE = tuple(f"bronze_{name}" for name in INPUTS)
SILVER = tuple(silver.RULES)
GOLD = tuple(t.name for t in gold.DIMENSIONS + gold.FACTS)

#: How each named rule judged the rows of every load.
RULE_LOG = "rule_log"
RULE_LOG_SCHEMA = "load_dt timestamp, rule string, table_name string, passed bigint, failed bigint"

#: People who asked to be erased; no load brings them back.
ERASED = "erased_people"

DEFAULT_FIRST_LOAD = dt.datetime(2026, 4, 30, tzinfo=dt.timezone.utc)


class Warehouse:
    """Versioned bronze, silver and gold tables under one root folder."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self.store = SnapshotStore(spark, self.root)
        self._named = False
        self._judged: list[tuple] = []

    # ---- reading -------------------------------------------------------------

    def state(self, name: str) -> DataFrame | None:
        """Stored rows of a table, including hidden version columns of keyed targets."""
        rows, target = self.store.read(name), gold.TARGETS.get(name)
        if rows is None or target is None:
            return rows
        return rows.withColumns({c: v for c, v in row_versions(target).items() if c not in rows.columns})

    def table(self, name: str) -> DataFrame:
        """Rows of a table as readers see them."""
        df = self.store.read(name)
        if df is None:
            raise LookupError(f"table {name} does not exist in {self.root}")
        target = gold.TARGETS.get(name)
        return public_view(target, df) if target else df

    def exists(self, name: str) -> bool:
        return self.store.exists(name)

    def bronze_frames(self) -> dict[str, DataFrame]:
        return {name: self.table(f"bronze_{name}") for name in INPUTS}

    def name_tables(self) -> None:
        """Let SQL in this session read every table by its name, such as ``SELECT * FROM dim_title``.

        Tables that this object writes later show under their names as soon as they are complete.
        """
        self._named = True
        for name in BRONZE + SILVER + GOLD:
            if self.exists(name):
                self._show(name)

    def _show(self, name: str) -> None:
        if self._named:
            self.table(name).createOrReplaceTempView(name)

    # ---- writing -------------------------------------------------------------

    def _write(self, name: str, df: DataFrame) -> int:
        """Write the next version of ``name``; the row count is observed during the write."""
        observation = Observation(f"rows_{name}")
        self.store.write(name, df.observe(observation, F.count(F.lit(1)).alias("rows")))
        self._show(name)
        return int(observation.get["rows"])

    def permitted(self, rows: DataFrame) -> DataFrame:
        """Arriving ``rows`` without the people who asked to be erased."""
        erased = self.store.read(ERASED) if holds_people(rows) else None
        return rows if erased is None else without_people(rows, erased)

    def rewrite(self, name: str, rows: DataFrame) -> int:
        """Replace the stored rows of a table of any kind; ids that are no longer in use stay taken."""
        if name in gold.TARGETS:
            return self.write_keyed(gold.TARGETS[name], rows, self.store.meta(name).get("max_id", 0))
        return self._write(name, rows)

    def upsert_table(self, target: KeyedTarget, changes: DataFrame, whole: bool = False, in_ranges: bool = False) -> int:
        """Fold ``changes`` into ``target``'s latest version and write the result as the next one.

        ``whole`` tells that ``changes`` come from a whole dump and so hold most of the stored keys, ``in_ranges`` that those
        of a first load lie in ranges of their leading key.
        The row count and largest id are observed while writing and kept
        with the version, so the next load need not scan the id column.
        """
        known_max = self.store.meta(target.name).get("max_id") if self.exists(target.name) else None
        result: UpsertResult = upsert(target, self.state(target.name), changes, max_id=known_max,
                                      all_touched=whole, in_ranges=in_ranges)
        try:
            return self.write_keyed(target, result.table, known_max or 0)
        finally:
            result.release()

    def write_keyed(self, target: KeyedTarget, table: DataFrame, used_id: int = 0) -> int:
        """Write the next version of a keyed table; ids up to ``used_id`` are never given out again."""
        metrics = [F.count(F.lit(1)).alias("rows")]
        if target.id_col:
            metrics.append(F.max(target.id_col).alias("max_id"))
        observation = Observation(f"rows_{target.name}")
        path = self.store.write(target.name, table.drop(*row_versions(target)).observe(observation, *metrics))
        seen = observation.get
        meta = {"rows": int(seen["rows"])}
        if target.id_col:
            meta["max_id"] = max(int(seen["max_id"] or 0), used_id)
        self.store.put_meta(path, meta)
        self._show(target.name)
        return meta["rows"]

    def write_clean(self, name: str, rows: DataFrame, loads: list[dt.datetime], to: str | None = None
                    ) -> tuple[int, list[tuple]]:
        """Write the rows of silver table ``name`` that pass its rules; returns their number and the rules' counts.

        ``to`` names the table to write, if it is not the silver table itself.
        """
        log = RuleLog(name, silver.RULES[name], loads)
        written = self._write(to or name, log.drop_invalid(rows))
        return written, log.counts()

    def _clean(self, name: str, rows: DataFrame, load_dt: dt.datetime | None) -> int:
        """Write silver table ``name``; its rule counts wait for the end of the run, which writes the log once."""
        if load_dt is None:
            return self._write(name, silver.clean(name, rows))
        written, counts = self.write_clean(name, rows, [load_dt])
        self._judged += counts
        return written

    def log_rules(self, counts: list[tuple]) -> None:
        """Add counts to the rule log; a load that is logged again replaces its earlier counts."""
        new = self.spark.createDataFrame(counts, RULE_LOG_SCHEMA)
        known = self.store.read(RULE_LOG)
        if known is not None:
            new = known.join(F.broadcast(new.select("load_dt", "rule")), ["load_dt", "rule"], "left_anti").unionByName(new)
        self.store.write(RULE_LOG, new.coalesce(1))

    def fold_loads(self, target: KeyedTarget, changes: DataFrame) -> dict[dt.datetime, tuple[int, int]]:
        """Fold several loads into ``target`` at once; returns the keys that each load inserted and updated.

        The images of the changed keys are kept as table ``<target>_changes``.
        """
        state, known = self.state(target.name), self.store.meta(target.name)
        self.store.write(f"{target.name}_changes", load_images(target, state, changes))
        images = self.store.read(f"{target.name}_changes")
        self.write_keyed(target, state_after(target, state, images, known.get("max_id", 0)), known.get("max_id", 0))
        # One row per load.
        return {r["image_load"]: (r["inserted"], r["updated"]) for r in changes_per_load(images).collect()}

    def load_bronze_table(self, landing: Landing, name: str, load_dt: dt.datetime) -> DataFrame:
        """Land one input as ``bronze_<name>`` and return the written table."""
        self._write(f"bronze_{name}", self.permitted(landing.bronze(name, load_dt)))
        return self.table(f"bronze_{name}")

    def load_typed_table(self, landing: Landing, name: str, load_dt: dt.datetime) -> DataFrame:
        """Land one input as ``typed_<name>``, each column with the type that its whole content fits; returns the table.

        Finding the types takes a pass of its own over the input.
        """
        texts = self.permitted(landing.bronze(name, load_dt))
        types = inferred_types(texts, [c for c in texts.columns if c not in AUDIT_COLUMNS])
        self._write(f"typed_{name}", texts.withColumns({c: F.col(f"`{c}`").cast(t) for c, t in types.items()}))
        return self.table(f"typed_{name}")

    def load_typed(self, landing: Landing, load_dt: dt.datetime) -> DataFrame:
        """Land all inputs with inferred types; lists each column with its type, rows and missing values."""
        landed = run_graph({n: ((), lambda n=n: self.load_typed_table(landing, n, load_dt)) for n in INPUTS})
        return reduce(DataFrame.unionByName, [
            missing_values(table.drop(*AUDIT_COLUMNS), name) for name, table in landed.items()])

    def _steps(self, landing: Landing, load_dt: dt.datetime) -> dict[str, tuple[tuple[str, ...], Callable[[], int]]]:
        """Every table of a refresh: the tables it reads, and the job that writes it."""
        steps: dict[str, tuple[tuple[str, ...], Callable[[], int]]] = {}
        for n in INPUTS:
            steps[f"bronze_{n}"] = ((), lambda n=n: self._write(f"bronze_{n}", self.permitted(landing.bronze(n, load_dt))))
        for t in SILVER:
            inputs = silver.INPUTS_OF[t]
            steps[t] = (tuple(f"bronze_{n}" for n in inputs),
                        lambda t=t, inputs=inputs: self._clean(
                            t, silver.build(t, {n: self.table(f"bronze_{n}") for n in inputs}), load_dt))
        def fold(target: KeyedTarget, changes: Callable[[], DataFrame]) -> Callable[[], int]:
            return lambda: self.upsert_table(target, changes(), whole=True)

        def fold_facts(target: KeyedTarget, changes: Callable[[bool], DataFrame]) -> Callable[[], int]:
            def job() -> int:
                first = not self.exists(target.name)
                return self.upsert_table(target, changes(first), whole=True, in_ranges=first)
            return job

        def ids(name: str, first: bool = False) -> DataFrame:
            # A dump brings credits and releases for most titles and people, many for each. Looking ids up in a hash table
            # of each partition's share spares sorting them for the join.
            return self.table(name) if first else self.table(name).hint("shuffle_hash")

        steps["dim_region"] = (("silver_country_codes",), fold(
            gold.DIM_REGION, lambda: gold.region_staging(self.table("silver_country_codes"), load_dt)))
        steps["dim_language"] = (("silver_language_codes",), fold(
            gold.DIM_LANGUAGE, lambda: gold.language_staging(self.table("silver_language_codes"), load_dt)))
        steps["dim_person"] = (("silver_names",), fold(
            gold.DIM_PERSON, lambda: gold.person_staging(self.table("silver_names"), load_dt)))
        steps["dim_title"] = (("silver_titles_ratings",), fold(
            gold.DIM_TITLE, lambda: gold.title_staging(self.table("silver_titles_ratings"))))
        steps["fact_genre"] = (("silver_titles_ratings", "dim_title"), fold_facts(
            gold.FACT_GENRE,
            lambda first: gold.genre_staging(self.table("silver_titles_ratings"), ids("dim_title", first), first)))
        steps["fact_regional_release"] = (("silver_regional_release", "dim_title"), fold_facts(
            gold.FACT_REGIONAL_RELEASE,
            lambda first: gold.regional_release_staging(self.table("silver_regional_release"), ids("dim_title", first), first)))
        steps["fact_work"] = (("silver_principals", "dim_title", "dim_person"), fold_facts(
            gold.FACT_WORK,
            lambda first: gold.work_staging(self.table("silver_principals"), ids("dim_title", first), ids("dim_person"),
                                            in_ranges=first, whole=True)))
        return steps

    def add_missing(self, landing: Landing, load_dt: dt.datetime, names: tuple[str, ...]) -> dict[str, int]:
        """Write those of ``names`` that do not exist yet, and the missing tables that they read; nothing else."""
        steps = self._steps(landing, load_dt)
        wanted = set(names)
        missing = []
        for name in reversed(steps):
            if name in wanted and not self.exists(name):
                missing.append(name)
                wanted.update(steps[name][0])
        return self._run({name: (tuple(d for d in steps[name][0] if d in missing), steps[name][1])
                          for name in reversed(missing)})

    def _run(self, steps: dict[str, tuple[tuple[str, ...], Callable[[], int]]]) -> dict[str, int]:
        """Run table writes in order of their inputs, and log how the rules judged the rows."""
        self._judged = []
        counts = run_graph(steps)
        if self._judged:
            self.log_rules(self._judged)
        return counts

    def _run_layer(self, landing: Landing | None, load_dt: dt.datetime | None, names: tuple[str, ...]) -> dict[str, int]:
        steps = self._steps(landing, load_dt)
        return _run_all({n: steps[n][1] for n in names})

    def load_bronze(self, landing: Landing, load_dt: dt.datetime) -> dict[str, int]:
        return self._run_layer(landing, load_dt, BRONZE)

    def load_silver(self) -> dict[str, int]:
        return self._run_layer(None, None, SILVER)

    def load_dimensions(self, load_dt: dt.datetime) -> dict[str, int]:
        return self._run_layer(None, load_dt, tuple(t.name for t in gold.DIMENSIONS))

    def load_facts(self) -> dict[str, int]:
        return self._run_layer(None, None, tuple(t.name for t in gold.FACTS))

    def refresh(self, landing: Landing, load_dt: dt.datetime) -> DataFrame:
        """Run the whole refresh once; returns (layer, table_name, rows) for the 22 tables.

        Each table is written as soon as the tables it reads are written, so
        independent branches (codes, people, titles, credits) overlap; a fact
        always waits for the dimensions whose ids it stores.
        """
        counts = self._run(self._steps(landing, load_dt))
        layer = {**{t: "bronze" for t in BRONZE}, **{t: "silver" for t in SILVER}, **{t: "gold" for t in GOLD}}
        rows = [(layer[t], t, counts[t]) for t in BRONZE + SILVER + GOLD]
        return self.spark.createDataFrame(rows, "layer string, table_name string, rows bigint")

    def change_feed(self, name: str) -> DataFrame:
        """Inserted rows and before/after images of updated rows between the two newest versions.

        Compares the id and declared columns of a keyed table by key (NULL
        equals NULL); audit columns are left out because every reload moves
        them. With a single version, every row is an insert.
        """
        target = gold.TARGETS[name]
        cols = ([target.id_col] if target.id_col else []) + target.columns
        versions = self.store.versions(name)
        if not versions:
            raise LookupError(f"table {name} does not exist in {self.root}")
        after = self.spark.read.parquet(versions[-1]).select(*cols)
        before = (self.spark.read.parquet(versions[-2]).select(*cols) if len(versions) > 1
                  else after.limit(0))
        return change_feed(before, after, list(target.keys), cols)

    def reset(self, dimensions: tuple[str, ...]) -> list[str]:
        """Drop dimensions, and the facts that store their ids; returns what was dropped."""
        names = []
        for d in dimensions:
            names.append(d)
            names.extend(gold.FACTS_USING.get(d, ()))
        dropped = []
        for name in dict.fromkeys(names):
            if self.store.drop(name):
                dropped.append(name)
                if self._named:
                    self.spark.catalog.dropTempView(name)
        return dropped


# Warehouses built within this process, by (session, purpose, input folder and
# its files, load time), so several reports over the same inputs share one build.
_BUILT: dict[tuple, object] = {}
_BUILD_LOCK = threading.RLock()


def _fingerprint(spark: SparkSession, folder: str) -> tuple:
    return tuple(fs.data_files(spark, folder))


def built_once(spark: SparkSession, purpose: str, folder: str, build: Callable[[], object],
               valid: Callable[[object], bool] = lambda _: True):
    """Return the result of ``build()`` for these inputs, building it at most once per process."""
    key = (spark.sparkContext.applicationId, purpose,
           os.path.abspath(folder) if "://" not in folder else folder, _fingerprint(spark, folder))
    with _BUILD_LOCK:
        value = _BUILT.get(key)
        if value is not None and valid(value):
            return value
        value = build()
        _BUILT[key] = value
        return value


def warehouse_for(spark: SparkSession, folder: str, load_dt: dt.datetime = DEFAULT_FIRST_LOAD,
                  names: tuple[str, ...] = GOLD) -> Warehouse:
    """A warehouse holding ``names`` after a first load of the inputs in ``folder``.

    One warehouse per process and inputs serves every caller; each call adds the tables that are still
    missing. They are written under the session's checkpoint folder.
    """
    wh = built_once(spark, f"first_load@{load_dt.isoformat()}", folder,
                    lambda: Warehouse(spark, scratch_path(spark, "warehouse")))
    with _BUILD_LOCK:
        wh.add_missing(Landing(spark, folder), load_dt, names)
    return wh


def data_dictionary(spark: SparkSession, folder: str) -> DataFrame:
    """Every column of the 22 tables as SQL sees them: its layer, type, rows and missing values."""
    wh = warehouse_for(spark, folder, names=BRONZE + SILVER + GOLD)
    wh.name_tables()
    parts = [missing_values(spark.table(name), name).select(F.lit(layer).alias("layer"), "*")
             for layer, names in (("bronze", BRONZE), ("silver", SILVER), ("gold", GOLD)) for name in names]
    return reduce(DataFrame.unionByName, parts)


def gold_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Gold table ``name`` (declared columns, no audit) after a first load of the inputs that it needs."""
    target = gold.TARGETS[name]
    cols = ([target.id_col] if target.id_col else []) + target.columns
    return warehouse_for(spark, folder, names=(name,)).table(name).select(*cols)


def silver_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Silver table ``name`` (declared columns, no audit), cleaned from the inputs in ``folder`` and written.

    Only the inputs of this table are read.
    """
    landing = Landing(spark, folder)
    bronze = {n: landing.bronze(n, DEFAULT_FIRST_LOAD) for n in silver.INPUTS_OF[name]}
    wh = Warehouse(spark, scratch_path(spark, "silver"))
    written = wh.store.write(name, silver.clean(name, silver.build(name, bronze)))
    return spark.read.parquet(written).select(*silver.COLUMNS[name])


def rule_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Passed and failed rows of each of the nine rules over the inputs in ``folder``."""
    landing = Landing(spark, folder)
    bronze = {n: landing.bronze(n, DEFAULT_FIRST_LOAD) for n in INPUTS}
    return silver.rule_report(bronze)


__all__ = ["Warehouse", "warehouse_for", "data_dictionary", "gold_table", "silver_table", "rule_counts"]
