"""Nightly jobs over a warehouse: ingest, transform, and the whole night.

* ``ingest`` loads each CSV delivery batch, in date order, into the raw
  tables as one unit, validates raw orders after every batch and logs the
  run. A bad line fails its batch and replaces nothing.
* ``transform`` builds the staging views, the enriched view and the three
  marts from the current raw batch, stores the marts atomically, runs every
  model check and logs the mart row counts. With ``gate=True`` each table is
  checked right after it is built and everything downstream of a failed
  table is skipped.

Both are safe to rerun: a stopped job started again with the same
parameters ends in the state of one clean run, because tables are only
made visible by a final commit record and suite results are stored by
overwriting the partition of their run.

The driver-side work is bounded: a loop over delivery dates and a few
collected rows per suite; all data stays in Spark.
"""

from __future__ import annotations

import datetime as dt
from bisect import bisect_right
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass
from functools import partial, reduce
from itertools import groupby

from pyspark.sql import Column, DataFrame, Observation, Row, SparkSession, Window
from pyspark.sql import functions as F

from ordermart.functions.moments import stamp
from ordermart import schemas
from ordermart.operators import checks, suites
from ordermart.plans import quality
from ordermart.plans.models import Models, models_from_raw
from ordermart.session import run_together, scratch_folder, settle
from ordermart.sources import csv_lines
from ordermart.sources.tables import RawTables, read_source_table, table_path
from ordermart.sources.warehouse import (
    MART_LAYER,
    RAW_LAYER,
    RAW_TABLE_NAMES,
    UNTIL,
    Warehouse,
    new_version,
    parts_of,
    write_fact,
    write_parquet,
)

DEFAULT_AS_OF = quality.DEFAULT_AS_OF
# The nightly transform runs after the last load of 2026-07-01.
NIGHTLY_TRANSFORM_TIME = dt.datetime(2026, 7, 1, 3, 0, 0)
NIGHTLY_LOAD_TIME = dt.datetime(2026, 7, 1, 2, 0, 0)
DEFAULT_RUN_ID = "scheduled__2026-07-01T02:00:00+00:00"
INGEST_DAG_ID = "ingest_orders"

TABLE_ORDER = [
    "raw.orders", "raw.customers", "raw.products",
    "staging.stg_orders", "staging.stg_customers", "staging.stg_products",
    "intermediate.int_orders_enriched",
    "marts.fct_orders", "marts.dim_customers", "marts.agg_daily_kpis",
]
# What each table reads, for gating.
UPSTREAM = {
    "staging.stg_orders": ["raw.orders"],
    "staging.stg_customers": ["raw.customers"],
    "staging.stg_products": ["raw.products"],
    "intermediate.int_orders_enriched": ["staging.stg_orders", "staging.stg_customers",
                                         "staging.stg_products"],
    "marts.fct_orders": ["intermediate.int_orders_enriched"],
    "marts.dim_customers": ["marts.fct_orders", "staging.stg_customers"],
    "marts.agg_daily_kpis": ["marts.fct_orders"],
}
VIEW_NAMES = {"stg_orders": "staging.stg_orders", "stg_customers": "staging.stg_customers",
              "stg_products": "staging.stg_products",
              "int_orders_enriched": "intermediate.int_orders_enriched"}


# ------------------------------------------------------------ warehouse setup
def warehouse_from_source(spark: SparkSession, source_dir: str, label: str,
                          logs: tuple[str, ...] = ("anomaly_log",)) -> Warehouse:
    """A new warehouse whose raw batch is the source folder's raw tables.

    The raw tables are attached in place (no copy); the named logs are
    seeded with the source folder's rows.
    """
    wh = Warehouse(spark, scratch_folder(spark, label))
    wh.attach(RAW_LAYER, {n: table_path(source_dir, n) for n in RAW_TABLE_NAMES})
    for log in logs:
        wh.seed_log(log, read_source_table(spark, source_dir, log))
    return wh


def read_raw_batch(wh: Warehouse) -> RawTables:
    """The current raw batch; an unpublished table reads as empty."""
    records = wh.snapshot(RAW_LAYER)  # one look at the commits, so no publication can fall between the tables

    def one(name):
        if name not in records:
            return wh.spark.createDataFrame([], schemas.RAW_SCHEMAS[name])
        return wh.read_version(records[name], name)
    return RawTables(one("raw_orders"), one("raw_customers"), one("raw_products"))


def register_views(m: Models, layer: str | None = None) -> dict[str, DataFrame]:
    """Make the staging and intermediate models, or those of one layer, queryable by name.

    Temporary views store no data. Every raw publication registers them again,
    so a later change of the raw tables shows in the next query.
    """
    views = {"stg_orders": m.stg_orders, "stg_customers": m.stg_customers,
             "stg_products": m.stg_products, "int_orders_enriched": m.orders_enriched}
    views = {n: df for n, df in views.items() if layer is None or VIEW_NAMES[n].startswith(f"{layer}.")}
    for name, df in views.items():
        df.createOrReplaceTempView(name)
    return views


# ------------------------------------------------------------------ transform
def _results_by_table(rows) -> dict[str, tuple[int, int]]:
    """table -> (row count, failed checks) from collected suite rows."""
    out: dict[str, list] = {}
    for r in rows:
        cnt, failed = out.get(r["table_name"], [None, 0])
        if r["element_count"] is not None:
            cnt = r["element_count"]
        out[r["table_name"]] = [cnt, failed + (0 if r["success"] else 1)]
    return {k: (v[0], v[1]) for k, v in out.items()}


def _job_frame(spark: SparkSession, rows: list[tuple]) -> DataFrame:
    return spark.createDataFrame(rows, schemas.JOB_TABLE_RESULT)


def log_mart_row_counts(wh: Warehouse, marts: Mapping[str, DataFrame],
                        now: dt.datetime) -> DataFrame:
    """Append a row-count check (threshold 0) per mart to the anomaly log."""
    rows = None
    for i, (name, df) in enumerate(marts.items()):
        r = checks.row_count_check(df, f"marts.{name}", "row_count", 0) \
            .withColumn("_seq", F.lit(i))
        rows = r if rows is None else rows.unionByName(r)
    rows = rows.withColumn("detected_at", stamp(now))
    return wh.append_log("anomaly_log", rows, ["_seq"]).drop("_seq")


def build_mart(wh: Warehouse, m: Models, name: str, suite: suites.Suite | None = None,
               watched: dict[str, Observation] | None = None) -> DataFrame:
    """Store one mart in full and return it read back from storage.

    With a ``suite`` its row-level checks are measured while the rows are written, and
    put into ``watched``.
    """
    def watch(rows: DataFrame) -> DataFrame:
        if suite is not None:
            rows, watched[f"marts.{name}"] = suites.watch_rows(suite, f"marts.{name}", rows)
        return rows

    if name == "fct_orders":
        wh.publish(MART_LAYER, {name: m.fct_orders}, {name: lambda rows, path: write_fact(rows, path, m.stg_orders, watch)})
    else:
        mart = m.dim_customers() if name == "dim_customers" else m.agg_daily_kpis()
        wh.publish(MART_LAYER, {name: mart}, {name: lambda rows, path: write_parquet(watch(rows), path)})
    return wh.read(MART_LAYER, name)


def build_marts(wh: Warehouse, m: Models) -> dict[str, DataFrame]:
    """Store the three marts and return them read back from storage.

    The fact is written first and the other marts are built at the same time from the
    *stored* fact, so the join and staging work runs once. Each mart is a full
    replacement, visible only once its commit record exists.
    """
    fct = build_mart(wh, m, "fct_orders")
    m = models_from_raw(m.raw, fct_orders=fct)
    return {"fct_orders": fct} | run_together(wh.spark, {n: partial(build_mart, wh, m, n) for n in ("dim_customers", "agg_daily_kpis")})


LAYERS = ("staging", "intermediate", "marts")


def rebuild_layer(wh: Warehouse, layer: str) -> None:
    """Build the models of one layer alone: its views over the current raw tables, or the stored marts."""
    if layer not in LAYERS:
        raise ValueError(f"unknown layer {layer!r}; one of {LAYERS}")
    m = models_from_raw(read_raw_batch(wh))
    if layer == "marts":
        build_marts(wh, m)
    else:
        register_views(m, layer)


def transform(wh: Warehouse, as_of: dt.date = DEFAULT_AS_OF,
              now: dt.datetime | None = None, gate: bool = False) -> DataFrame:
    """Build, store and check every model; one result row per table."""
    now = now or dt.datetime.now()
    m = models_from_raw(read_raw_batch(wh))
    register_views(m)
    if gate:
        return _gated_transform(wh, m, as_of, now)
    suite, watched, marts = suites.marts_suite(as_of), {}, {}

    def build_and_check(name: str, models: Models) -> list:
        mart = marts[name] = build_mart(wh, models, name, suite, watched)
        by_name = {n: mart if n == name else None for n in schemas.MART_SCHEMAS}
        return quality.marts_results(*by_name.values(), as_of, watched).collect()

    # The later marts need the stored fact only, so they are built and checked side by side.
    first = run_together(wh.spark, {
        "fct_orders": lambda: build_and_check("fct_orders", m),
        "sources": lambda: quality.sources_results(m).collect(), "staging": lambda: quality.staging_results(m).collect()})
    stored = models_from_raw(m.raw, fct_orders=marts["fct_orders"])
    later = run_together(wh.spark, {n: partial(build_and_check, n, stored) for n in ("dim_customers", "agg_daily_kpis")})
    by_table = _results_by_table([row for rows in (first | later).values() for row in rows])
    logged = {r["table_name"]: int(r["metric_value"])
              for r in log_mart_row_counts(wh, {n: marts[n] for n in schemas.MART_SCHEMAS}, now).collect()}
    rows = []
    for t in TABLE_ORDER:
        if t == "intermediate.int_orders_enriched":
            rows.append((t, True, logged["marts.fct_orders"], 0))
        elif t.startswith("marts."):
            rows.append((t, True, logged[t], by_table[t][1]))
        else:
            rows.append((t, True, by_table[t][0], by_table[t][1]))
    return _job_frame(wh.spark, rows)


def _gated_transform(wh: Warehouse, m: Models, as_of: dt.date,
                     now: dt.datetime) -> DataFrame:
    status: dict[str, tuple[bool, int | None, int | None]] = {}

    def passed(t):
        built, _, failed = status[t]
        return built and failed == 0

    def record(label, rows):
        by = _results_by_table(rows)
        status[label] = (True, by[label][0], by[label][1])

    src = quality.sources_results(m).collect()
    for t in ("raw.orders", "raw.customers", "raw.products"):
        record(t, [r for r in src if r["table_name"] == t])
    stg = {"staging.stg_orders": m.stg_orders, "staging.stg_customers": m.stg_customers,
           "staging.stg_products": m.stg_products}
    ready = {t for t in stg if all(passed(u) for u in UPSTREAM[t])}
    if ready:
        rows = quality.staging_results(m).where(F.col("table_name").isin(list(ready))).collect()
        for t in ready:
            record(t, [r for r in rows if r["table_name"] == t])
    for t in stg:
        status.setdefault(t, (False, None, None))
    t = "intermediate.int_orders_enriched"
    if all(passed(u) for u in UPSTREAM[t]):
        status[t] = (True, m.orders_enriched.count(), 0)
    else:
        status[t] = (False, None, None)
    marts: dict[str, DataFrame] = {}
    if passed(t):
        marts["fct_orders"] = build_mart(wh, m, "fct_orders")
        res = quality.marts_results(marts["fct_orders"], None, None, as_of).collect()
        record("marts.fct_orders", res)
    else:
        status["marts.fct_orders"] = (False, None, None)
    later = [n for n in ("dim_customers", "agg_daily_kpis")
             if all(passed(u) for u in UPSTREAM[f"marts.{n}"])]
    if later:
        m2 = models_from_raw(m.raw, fct_orders=marts["fct_orders"])
        marts.update(run_together(wh.spark, {n: partial(build_mart, wh, m2, n) for n in later}))
        res = quality.marts_results(None, marts.get("dim_customers"), marts.get("agg_daily_kpis"), as_of).collect()
        for n in later:
            record(f"marts.{n}", [r for r in res if r["table_name"] == f"marts.{n}"])
    for n in ("dim_customers", "agg_daily_kpis"):
        status.setdefault(f"marts.{n}", (False, None, None))
    if marts:
        logged = {r["table_name"]: int(r["metric_value"])
                  for r in log_mart_row_counts(wh, marts, now).collect()}
        for name in marts:
            built, _, failed = status[f"marts.{name}"]
            status[f"marts.{name}"] = (built, logged[f"marts.{name}"], failed)
    return _job_frame(wh.spark, [(t, *status[t]) for t in TABLE_ORDER])


# --------------------------------------------------------------------- ingest
def _batch_rows(lines: DataFrame, kind: str, days: Sequence[dt.date], now: dt.datetime) -> DataFrame:
    """Typed, stamped rows of one kind of the given batches, with their ``batch_date``."""
    rows = csv_lines.parse_kind(lines.where(csv_lines.batch_date_of(F.col("file_name")).isin(*days)), kind)
    names = [n for n, _ in csv_lines.KIND_COLUMNS[kind]]
    return csv_lines.conform(rows.select("batch_date", *names), now)


def publish_raw(wh: Warehouse, tables: Mapping[str, DataFrame], batch_date: dt.date) -> None:
    """Replace the raw tables together and point the model views at them.

    Raw tables that are not given stay as they are.
    """
    unchanged = tuple(n for n in RAW_TABLE_NAMES if n not in tables)
    wh.publish(RAW_LAYER, tables, batch_date=batch_date, unchanged=unchanged)
    register_views(models_from_raw(read_raw_batch(wh)))


def publish_deliveries(wh: Warehouse, lines: DataFrame, days: Sequence[dt.date], now: dt.datetime, run_id: str | None = None) -> None:
    """Replace the raw tables with one delivery after the other, each a version of all three."""
    wh.publish(RAW_LAYER, {f"raw_{k}": _batch_rows(lines, k, days, now) for k in csv_lines.KINDS}, run_id=run_id, batches=days)
    register_views(models_from_raw(read_raw_batch(wh)))


def refresh_raw(wh: Warehouse, lines: DataFrame, now: dt.datetime) -> dt.date | None:
    """Replace the raw tables with the newest delivery that loads; its date, or None if none does."""
    good = (csv_lines.batch_verdicts(lines).where(F.col("conform_ok") & F.col("batch_date").isNotNull())
            .orderBy(F.col("batch_date").desc()).limit(1).collect())
    if not good:
        return None
    publish_deliveries(wh, lines, [good[0]["batch_date"]], now)
    return good[0]["batch_date"]


#: Parts of a raw table, and the trailing characters of an id that do not choose its part.
#: Ids are given out in order, so the orders of a night share few parts.
RAW_PARTS, PART_DIGITS = 32, 3


def id_part(key: str) -> Column:
    """The label of the part that an id belongs to; ids that differ in their last digits only share it."""
    start = F.coalesce(F.substring(key, F.lit(1), F.length(key) - PART_DIGITS), F.lit(""))
    return F.pmod(F.xxhash64(start), F.lit(RAW_PARTS)).cast("string")


@dataclass(frozen=True)
class Delivery:
    """One delivery date merged into the raw tables: its effective rows by kind, and a result row per kind."""

    batch_date: dt.date
    rows: Mapping[str, DataFrame]
    results: list[tuple]


def _merge_kind(wh: Warehouse, records: Mapping[str, Row], version: str, kind: str, rows: DataFrame) -> tuple[dict[str, str], int, int]:
    """Replace the stored rows of the ids in ``rows``: ``(folders of all parts, new ids, replaced ids)``."""
    table, key = f"raw_{kind}", csv_lines.KIND_COLUMNS[kind][0][0]
    held = parts_of(records[table], table)
    touched = None if held is None else {r[0] for r in rows.select(id_part(key)).distinct().collect()}
    stored = wh.read_version(records[table], table, only=touched)
    replaced = rows.join(stored, key, "left_semi").count()
    merged = stored.join(rows, key, "left_anti").select(*stored.columns).unionByName(rows)
    parts = wh.write_parts(RAW_LAYER, table, version, merged.withColumn("part", id_part(key)), touched, held)
    return parts, rows.count() - replaced, replaced


@dataclass(frozen=True)
class Judged:
    """Judged delivery lines: the effective rows of each kind with their ``batch_date``, and the lines by date and kind."""

    rows: Mapping[str, DataFrame]
    counts: Mapping[dt.date, dict[str, tuple[int, int]]]


def judge_deliveries(wh: Warehouse, lines: DataFrame, now: dt.datetime) -> Judged:
    """Parse every line once and set the bad ones aside with the reason.

    Of several good lines of a delivery date with one id the last one, by file and line
    number, counts.
    """
    judged = run_together(wh.spark, {k: partial(settle, csv_lines.judged_lines(lines, k), f"judged-{k}") for k in csv_lines.KINDS})
    every = reduce(DataFrame.unionByName, (
        rows.select(F.lit(k).alias("kind"), "file_name", "line_no", "line", "reason", "batch_date") for k, rows in judged.items()))
    other = lines.where(~csv_lines.kind_of(F.col("file_name")).isin(*csv_lines.KINDS)).select(
        csv_lines.kind_of(F.col("file_name")).alias("kind"), "file_name", "line_no", "line",
        F.lit("unknown kind").alias("reason"), csv_lines.batch_date_of(F.col("file_name")).alias("batch_date"))

    def effective(kind: str) -> DataFrame:
        names = [n for n, _ in csv_lines.KIND_COLUMNS[kind]]
        last = judged[kind].where("reason is null").groupBy("batch_date", F.col(names[0]).alias("id")).agg(
            F.max_by(F.struct(*names), F.struct("file_name", "line_no")).alias("row")).select("batch_date", "row.*")
        return settle(csv_lines.conform(last, now), f"delivered-{kind}")

    done = run_together(wh.spark, {k: partial(effective, k) for k in csv_lines.KINDS} | {
        "refused": lambda: wh.store_refused(every.where("reason is not null").unionByName(other)),
        "found": lambda: every.where("batch_date is not null").groupBy("batch_date", "kind").agg(
            F.count_if(F.col("reason").isNull()).alias("good"), F.count("reason").alias("bad")).orderBy("batch_date", "kind").collect()})
    counts = {day: {r["kind"]: (r["good"], r["bad"]) for r in batch} for day, batch in groupby(done["found"], key=lambda r: r["batch_date"])}
    return Judged({k: done[k] for k in csv_lines.KINDS}, counts)


def merge_deliveries(wh: Warehouse, lines: DataFrame, now: dt.datetime) -> Iterator[Delivery]:
    """Merge one delivery date after the other into the raw tables by id, for work that follows each.

    A bad line is set aside with the reason and stops no other. A good one replaces
    all rows with its id. The raw tables of a delivery become visible together,
    and merging the same deliveries again changes nothing. Only the parts of a table that
    hold ids of the delivery are written; its first delivery divides a table into parts.
    """
    judged = judge_deliveries(wh, lines, now)
    for batch_date, counts in judged.counts.items():
        rows = {k: judged.rows[k].where(F.col("batch_date") == F.lit(batch_date)).drop("batch_date") for k, (good, _) in counts.items() if good}
        records, version = wh.snapshot(RAW_LAYER), new_version()
        merged = run_together(wh.spark, {k: partial(_merge_kind, wh, records, version, k, df) for k, df in rows.items()})
        wh.publish(RAW_LAYER, {}, batch_date=batch_date, version=version, parts={f"raw_{k}": parts for k, (parts, *_) in merged.items()},
                   unchanged=tuple(n for n in RAW_TABLE_NAMES if n.removeprefix("raw_") not in merged))
        raw = read_raw_batch(wh)
        register_views(models_from_raw(raw))
        sizes = run_together(wh.spark, {k: getattr(raw, k).count for k in counts})
        yield Delivery(batch_date, rows, [
            (batch_date, k, *counts[k], *(merged[k][1:] if k in merged else (0, 0)), sizes[k]) for k in counts])


def _merge_all(wh: Warehouse, record: Row, versions: Mapping[dt.date, str], kind: str, rows: DataFrame) -> tuple[dict[str, str], dict[str, tuple]]:
    """Write a raw table as it is after each delivery, all versions together.

    Returns the folders of its parts and, by version, ``(new ids, replaced ids, rows added)``.
    """
    table, key = f"raw_{kind}", csv_lines.KIND_COLUMNS[kind][0][0]
    version_of = wh.spark.createDataFrame(list(versions.items()), "batch_date date, since string")
    following = Window.partitionBy(key).orderBy("since")
    rows = settle(rows.join(F.broadcast(version_of), "batch_date").drop("batch_date").withColumns({
        "until": F.lead("since").over(following), "again": F.row_number().over(following) > 1}), f"spans-{kind}")
    held = parts_of(record, table)
    touched = None if held is None else {r[0] for r in rows.select(id_part(key)).distinct().collect()}
    stored = wh.read_version(record, table, only=touched)
    first = rows.where("not again").select(key, F.col("since").alias("until"))
    merged = stored.join(first, key, "left").select(*stored.columns, F.lit(None).cast("string").alias("since"), "until").unionByName(rows.drop("again"))
    part = F.coalesce(F.concat(F.lit(UNTIL), "until"), id_part(key))
    last = max(versions.values())
    parts = wh.write_parts(RAW_LAYER, table, last, merged.withColumn("part", part).drop("until"), touched, held)

    delivered = rows.groupBy("since").agg(F.count_if(~F.col("again")), F.count_if("again")).collect()
    # Rows of the given table that a delivery dropped: few, and in folders of their own.
    gone = wh.dropped_rows(RAW_LAYER, table, last).where("since is null").groupBy("until").agg(F.countDistinct(key), F.count(F.lit(1))).collect()
    known = {version: (ids, copies) for version, ids, copies in gone}
    changes = {}
    for version, firsts, repeated in delivered:
        ids, copies = known.get(version, (0, 0))
        changes[version] = (firsts - ids, repeated + ids, firsts - copies)
    return parts, changes


@dataclass(frozen=True)
class MergedDeliveries:
    """Deliveries merged together: their effective rows by kind, the raw version of each date, and a result row per date and kind."""

    rows: Mapping[str, DataFrame]
    versions: Mapping[dt.date, str]
    results: list[tuple]


def merge_together(wh: Warehouse, lines: DataFrame, now: dt.datetime) -> MergedDeliveries:
    """Merge every delivery into the raw tables by id.

    The rules are those of ``merge_deliveries``, and every delivery is a version of the raw
    tables, but all are written together: how many there are hardly matters for the time.
    """
    judged = judge_deliveries(wh, lines, now)
    if not judged.counts:
        return MergedDeliveries({}, {}, [])
    records, first = wh.snapshot(RAW_LAYER), new_version()
    versions = {day: f"{first}-{place:06d}" for place, day in enumerate(judged.counts)}
    kinds = [k for k in csv_lines.KINDS if any(counts.get(k, (0, 0))[0] for counts in judged.counts.values())]
    sizes = run_together(wh.spark, {k: wh.read_version(records[f"raw_{k}"], f"raw_{k}").count for k in csv_lines.KINDS})
    merged = run_together(wh.spark, {k: partial(_merge_all, wh, records[f"raw_{k}"], versions, k, judged.rows[k]) for k in kinds})
    wh.publish_merged(RAW_LAYER, {version: day for day, version in versions.items()}, {f"raw_{k}": parts for k, (parts, _) in merged.items()},
                      unchanged=tuple(n for n in RAW_TABLE_NAMES if n.removeprefix("raw_") not in merged))
    register_views(models_from_raw(read_raw_batch(wh)))
    results = []
    for day, counts in judged.counts.items():
        for kind, lines_of_kind in counts.items():
            new, replaced, added = merged[kind][1].get(versions[day], (0, 0, 0)) if kind in merged else (0, 0, 0)
            sizes[kind] += added
            results.append((day, kind, *lines_of_kind, new, replaced, sizes[kind]))
    return MergedDeliveries({k: judged.rows[k] for k in kinds}, versions, results)


def merge_ingest(wh: Warehouse, lines: DataFrame, now: dt.datetime) -> DataFrame:
    """Merge every delivery into the raw tables by id; one result row per delivery date and kind."""
    return wh.spark.createDataFrame(merge_together(wh, lines, now).results, schemas.MERGE_RESULT)


#: How many times as many batches a group may hold as the one before it.
GROUP_GROWTH = 8


def in_groups(batches: Sequence) -> Iterator[Sequence]:
    """The batches in order, in groups of growing size.

    The steps of a job run once for each group, so many deliveries take few Spark jobs, and
    a stop costs the work of one group.
    """
    start, size = 0, 1
    while start < len(batches):
        yield batches[start:start + size]
        start, size = start + size, size * GROUP_GROWTH


def check_batches(wh: Warehouse, run_id: str, days: Sequence[dt.date]) -> None:
    """Check the raw orders as they were after each of the given batches of a run, and store the results.

    A batch that did not load left the orders of the one before it.
    """
    records = wh.versions(RAW_LAYER, "raw_orders") if wh.snapshot(RAW_LAYER) else []
    own = {r["batch_date"]: r for r in records if r["run_id"] == run_id}
    first = min((r["version"] for r in own.values()), default=None)
    before = next((r for r in records if r["run_id"] != run_id and (first is None or r["version"] < first)), None)
    loaded, dated, rest = sorted(own), [], {}
    for day in days:
        place = bisect_right(loaded, day)
        record = own[loaded[place - 1]] if place else before
        if place and parts_of(record, "raw_orders") is None:
            dated.append((record["version"], day))
        else:  # no orders, or those from before the run
            rest.setdefault(record and record["version"], (record, []))[1].append((day,))
    results = []
    if dated:
        orders = wh.read_versions(RAW_LAYER, "raw_orders", {version for version, _ in dated})
        shown = wh.spark.createDataFrame(dated, "version string, batch_date date")
        results.append(quality.ingest_results(orders, by=("version",)).join(F.broadcast(shown), "version").drop("version"))
    empty = []
    for record, same in rest.values():
        if record is None or parts_of(record, "raw_orders") == {}:
            empty += same
        else:
            results.append(quality.ingest_results(wh.read_version(record, "raw_orders")).crossJoin(wh.spark.createDataFrame(same, "batch_date date")))
    if empty:
        none = wh.spark.createDataFrame([], schemas.RAW_SCHEMAS["raw_orders"])
        results.append(quality.ingest_results(none).crossJoin(wh.spark.createDataFrame(empty, "batch_date date")))
    wh.store_validation(reduce(DataFrame.unionByName, results), run_id)


def ingest(wh: Warehouse, lines: DataFrame, run_id: str, now: dt.datetime,
           dag_id: str = INGEST_DAG_ID, stop_after: int | None = None) -> DataFrame:
    """Load every delivery batch in date order; one result row per batch.

    Each batch takes three steps: publish the tables, store their checks, log the
    run. Batches take them in groups (see ``in_groups``). A restart with the same ``run_id``
    does only the steps that are missing, so it may follow a stop at any point.
    ``stop_after`` ends the run after that many batches, as an interrupted run would.
    """
    verdicts = (csv_lines.batch_verdicts(lines).where(F.col("batch_date").isNotNull())
                .orderBy("batch_date").collect())
    published = set()
    if wh.current(RAW_LAYER, "raw_orders") is not None:
        published = {r["batch_date"] for r in wh.commits().where(F.col("run_id") == run_id).select("batch_date").collect()}
        register_views(models_from_raw(read_raw_batch(wh)))  # a stopped run may not have come to this
    # Batches are logged in date order, one row each.
    logged = wh.read_log("ingest_runs").where((F.col("run_id") == run_id) & (F.col("dag_id") == dag_id)).count()
    checked, results = wh.failed_checks(run_id), []
    for group in in_groups(verdicts[:stop_after]):
        started = dt.datetime.now()
        if new := [v["batch_date"] for v in group if v["conform_ok"] and v["batch_date"] not in published]:
            publish_deliveries(wh, lines, new, now, run_id)
        if unchecked := [v["batch_date"] for v in group if v["batch_date"] not in checked]:
            check_batches(wh, run_id, unchecked)
        for v in group:
            status = "success" if v["conform_ok"] else "failed"
            results.append((v["batch_date"], status, *(v[f"{k}_lines"] if v["conform_ok"] else 0 for k in csv_lines.KINDS)))
        finished = dt.datetime.now()
        if unlogged := results[max(logged, len(results) - len(group)):]:
            log_runs(wh, [(dag_id, run_id, status, orders, started, finished) for _, status, orders, *_ in unlogged])
    checked = wh.failed_checks(run_id)
    return wh.spark.createDataFrame([(*row, checked[row[0]]) for row in results], schemas.INGEST_BATCH_RESULT)


def log_runs(wh: Warehouse, runs: Sequence[tuple]) -> DataFrame:
    """Append audit rows to the ingest run log, in this order; returns the stored rows."""
    rows = wh.spark.createDataFrame(
        [(place, *run) for place, run in enumerate(runs)],
        "_seq int, dag_id string, run_id string, status string, rows_loaded int, "
        "started_at timestamp_ntz, finished_at timestamp_ntz")
    return wh.append_log("ingest_runs", rows, ["_seq"])


def log_run(wh: Warehouse, dag_id: str, run_id: str, status: str, rows_loaded: int | None,
            started_at: dt.datetime | None, finished_at: dt.datetime | None) -> DataFrame:
    """Append one audit row to the ingest run log; returns the stored row."""
    return log_runs(wh, [(dag_id, run_id, status, rows_loaded, started_at, finished_at)])


def nightly(wh: Warehouse, lines: DataFrame, run_id: str, now: dt.datetime,
            as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    """Ingest the deliveries, then transform whatever raw batch is current."""
    ingest(wh, lines, run_id, now)
    return transform(wh, as_of, now)
