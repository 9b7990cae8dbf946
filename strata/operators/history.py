"""The raw history across runs: one representative row per run and id, and what changed.

Runs are full snapshots. Per run and id the representative row is the earliest received
(fetched_at, then page, then position). Comparisons between runs follow the order of the run
ids present, which a small table of distinct run ids (one row per run) carries.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.window import WindowSpec

from strata.functions.text import canonical_type, fill_state
from strata.schemas import CONTENT_FIELDS
from strata.tables import latest_run_id, load_table

ORDER_FIELDS = ("fetched_at", "page", "position")
HISTORY_FIELDS = (
    "name",
    "brewery_type",
    "address_1",
    "city",
    "state_province",
    "postal_code",
    "country",
    "longitude",
    "latitude",
    "phone",
    "website_url",
)


def representative_rows(entries: DataFrame, by_run: bool = True) -> DataFrame:
    """One row per (run_id, id) with non-NULL id: the earliest received, all fields kept.

    A minimum over a struct that leads with the ordering fields, so the choice happens inside a
    (partial, then final) aggregation rather than a sort of each group.
    """
    keys = ["run_id", "id"] if by_run else ["id"]
    carried = [c for c in entries.columns if c not in keys and c not in ORDER_FIELDS]
    agg = (
        entries.where(F.col("id").isNotNull())
        .groupBy(*reversed(keys))
        .agg(F.min(F.struct(*ORDER_FIELDS, *carried)).alias("r"))
    )
    return agg.select(*keys, *[F.col(f"r.{c}").alias(c) for c in (*ORDER_FIELDS, *carried)])


def run_sequence(entries: DataFrame) -> DataFrame:
    """Distinct run ids with their position (0-based) and the next run id.

    One row per run, so the global window below sorts only a handful of rows.
    """
    runs = entries.select("run_id").distinct()
    w = Window.orderBy("run_id")
    return runs.select(
        "run_id",
        (F.row_number().over(w) - 1).alias("run_idx"),
        F.lead("run_id").over(w).alias("next_run"),
    )


def _content(prefix: str = "") -> F.Column:
    return F.struct(*[F.col(f) for f in CONTENT_FIELDS]).alias(f"{prefix}content")


def latest_entries(entries: DataFrame) -> DataFrame:
    """Per id: its row from the last run it appeared in (earliest received there), with the
    first and last run ids. One aggregation: the struct leads with the negated run id."""
    rows = entries.where(F.col("id").isNotNull())
    agg = rows.groupBy("id").agg(
        F.min("run_id").alias("first_run_id"),
        F.min(
            F.struct(
                (-F.col("run_id")).alias("neg_run"),
                *ORDER_FIELDS,
                *[F.col(f) for f in HISTORY_FIELDS],
            )
        ).alias("r"),
    )
    return agg.select(
        "id",
        "first_run_id",
        (-F.col("r.neg_run")).alias("last_run_id"),
        *[F.col(f"r.{f}").alias(f) for f in HISTORY_FIELDS],
    )


def _runs_by_id(entries: DataFrame) -> tuple[DataFrame, WindowSpec]:
    """Representative rows (run_id, id, content fields, content) with their run's position and the next
    run, and a window over each id's rows in run order.

    Rows are shuffled once, by id; the aggregation and the window both work on that layout. The run
    table has one row per run and is broadcast.
    """
    listed = entries.where(F.col("id").isNotNull())
    rep = representative_rows(listed.repartition("id")).select("run_id", "id", *CONTENT_FIELDS, _content())
    return rep.join(F.broadcast(run_sequence(listed)), "run_id"), Window.partitionBy("id").orderBy("run_id")


def change_counts(entries: DataFrame) -> DataFrame:
    """Per run after the first: ids added, removed, changed and unchanged against the run
    before it."""
    rows, w = _runs_by_id(entries)
    before = F.coalesce(F.lag("run_idx").over(w) == F.col("run_idx") - 1, F.lit(False))
    after = F.coalesce(F.lead("run_idx").over(w) == F.col("run_idx") + 1, F.lit(False))
    change = F.when(~before, "added").when(F.lag("content").over(w) == F.col("content"), "unchanged").otherwise("changed")
    # A row tells what became of its id in its own run and, where the id is gone by then, in the next.
    changes = rows.select(
        F.struct(F.when(F.col("run_idx") > 0, F.col("run_id")).alias("run_id"), change.alias("change")).alias("own"),
        F.struct(F.when(~after, F.col("next_run")).alias("run_id"), F.lit("removed").alias("change")).alias("next"),
    ).select(F.inline(F.array("own", "next")))
    return changes.where(F.col("run_id").isNotNull()).groupBy("run_id").agg(
        *[F.count(F.when(F.col("change") == c, 1)).alias(c) for c in ("added", "removed", "changed", "unchanged")]
    )


def _versioned(entries: DataFrame) -> DataFrame:
    """Representative rows with their version number and the runs in which their version and their
    unbroken presence began.

    The window is per id and holds at most one row per run.
    """
    rows, w = _runs_by_id(entries)
    gap = F.coalesce(F.col("run_idx") - F.lag("run_idx").over(w) != 1, F.lit(True))
    new_version = gap | F.coalesce(F.lag("content").over(w) != F.col("content"), F.lit(True))
    so_far = w.rowsBetween(Window.unboundedPreceding, 0)
    return (
        rows.withColumn("_gap", gap)
        .withColumn("_new", new_version)
        .withColumn("version", F.sum(F.col("_new").cast("int")).over(so_far))
        .withColumn("inserted_run_id", F.max(F.when(F.col("_gap"), F.col("run_id"))).over(so_far))
        .withColumn("updated_run_id", F.max(F.when(F.col("_new"), F.col("run_id"))).over(so_far))
    )


def scd2_history(entries: DataFrame) -> DataFrame:
    """One row per version of an id: its first and last run and its content."""
    v = _versioned(entries)
    last = latest_run_id(entries.where(F.col("id").isNotNull()))
    per = v.groupBy("id", "version").agg(
        F.min("run_id").alias("valid_from_run"),
        F.max("run_id").alias("valid_to_run"),
        F.first(F.struct(*[F.col(f) for f in HISTORY_FIELDS])).alias("c"),
    )
    return per.select(
        "id",
        "valid_from_run",
        "valid_to_run",
        (F.col("valid_to_run") == F.lit(last)).alias("is_current"),
        *[F.col(f"c.{f}").alias(f) for f in HISTORY_FIELDS],
    )


def current_table(entries: DataFrame, fields: tuple[str, ...] = HISTORY_FIELDS) -> DataFrame:
    """The table a run-by-run merge by id leaves after the last run: ids present in the last
    run, with their content there, the run of their latest unbroken insertion and the run
    their final content took effect."""
    v = _versioned(entries)
    last = latest_run_id(entries.where(F.col("id").isNotNull()))
    return v.where(F.col("run_id") == F.lit(last)).select("id", "inserted_run_id", "updated_run_id", *fields)


def type_transitions(entries: DataFrame) -> DataFrame:
    """Counts of canonical brewery_type changes of an id between consecutive runs."""
    rep = representative_rows(entries).select(
        "run_id", "id", canonical_type(F.col("brewery_type")).alias("t")
    )
    seq = run_sequence(rep).select("run_id", "next_run")
    prev = rep.join(seq, "run_id").where(F.col("next_run").isNotNull()).select(
        F.col("next_run").alias("run_id"), "id", F.col("t").alias("from_type")
    )
    pairs = prev.join(rep.withColumnRenamed("t", "to_type"), ["run_id", "id"])
    return (
        pairs.where(~F.col("from_type").eqNullSafe(F.col("to_type")))
        .groupBy("from_type", "to_type")
        .agg(F.count(F.lit(1)).alias("transitions"))
    )


# ---- entry points over the input tables ---------------------------------------------------


def _entries(spark: SparkSession, tables_dir: str) -> DataFrame:
    return load_table(spark, tables_dir, "directory_entries")


def run_latest_entries_dedup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One current row per id from the last run it appeared in."""
    return latest_entries(_entries(spark, tables_dir))


def run_daily_change_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ids added, removed, changed and unchanged per run."""
    return change_counts(_entries(spark, tables_dir))


def run_entity_history_scd2(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Versioned history per id with validity ranges in runs."""
    return scd2_history(_entries(spark, tables_dir))


def run_silver_upsert_merge(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The current table after merging every run's snapshot by id: the state after all runs
    but the last is built in one pass over the history, then the last snapshot is merged,
    and merged again to show that re-applying a run changes nothing."""
    from strata.plans.merge import merge_snapshot, read_current, seed_current
    from strata.session import fresh_dir

    entries = _entries(spark, tables_dir)
    path = fresh_dir(spark, "current")
    last = latest_run_id(entries.where(F.col("id").isNotNull()))
    if last is not None:
        seed_current(entries.where(F.col("run_id") < F.lit(last)), path)
        merge_snapshot(spark, path, entries, last)
        merge_snapshot(spark, path, entries, last)
    return read_current(spark, path).select("id", "inserted_run_id", "updated_run_id", *HISTORY_FIELDS)


def run_type_transition_matrix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Counts of brewery_type changes between consecutive runs."""
    return type_transitions(_entries(spark, tables_dir))


def closure_rate(entries: DataFrame) -> DataFrame:
    """Per run and state: distinct ids, ids whose type is 'closed' (trimmed, lower-cased, on
    the id's representative row), and their share."""
    from strata.functions.text import fill_state

    rep = representative_rows(entries).select(
        "run_id",
        "id",
        fill_state().alias("state_province"),
        (canonical_type(F.col("brewery_type")) == "closed").alias("closed"),
    )
    per = rep.groupBy("run_id", "state_province").agg(
        F.count(F.lit(1)).alias("ids"), F.count(F.when(F.col("closed"), 1)).alias("closed_ids")
    )
    return per.withColumn("closed_share", (F.col("closed_ids") / F.col("ids")).cast("double"))


def run_state_closure_rate(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Share of listed ids marked closed, per run and state."""
    return closure_rate(_entries(spark, tables_dir))


def type_churn(entries: DataFrame) -> DataFrame:
    """Per state: its ids, those whose brewery type changed between any of their runs, and the share.

    An id belongs to the state that it was last listed in. A missing type, or a run that lacks the
    id, is no change; neither is another letter case or padding.
    """
    typed = entries.select("run_id", "id", *ORDER_FIELDS, canonical_type().alias("type"), "state_province")
    per_id = representative_rows(typed).groupBy("id").agg(
        (F.min("type") != F.max("type")).alias("changed"),
        F.max(F.when(F.col("state_province").isNotNull(), F.struct("run_id", "state_province")))["state_province"].alias("last_state"),
    )
    per_state = per_id.groupBy(fill_state("last_state").alias("state_province")).agg(
        F.count(F.lit(1)).alias("ids"), F.count(F.when(F.col("changed"), 1)).alias("changed_ids")
    )
    return per_state.withColumn("changed_share", F.col("changed_ids") / F.col("ids"))


def run_type_churn_by_state(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Share of ids whose brewery type ever changed, per state."""
    return type_churn(_entries(spark, tables_dir))


# ---- DuckDB SQL stating the same results over the input tables, for tests

TYPE_CHURN_BY_STATE_SQL = r"""
WITH t AS (
  SELECT *, lower(regexp_replace(brewery_type, '^\s+|\s+$', '', 'g')) AS type FROM directory_entries WHERE id IS NOT NULL),
r AS (
  SELECT * FROM t QUALIFY row_number() OVER (PARTITION BY run_id, id
    ORDER BY fetched_at, page, position, type NULLS FIRST, state_province NULLS FIRST) = 1),
i AS (
  SELECT id, count(DISTINCT type) > 1 AS changed,
         coalesce(arg_max(state_province, run_id) FILTER (state_province IS NOT NULL), 'UNKNOWN') AS state_province
  FROM r GROUP BY id)
SELECT state_province, count(*) AS ids, count(*) FILTER (changed) AS changed_ids,
       count(*) FILTER (changed) / count(*) AS changed_share
FROM i GROUP BY 1
"""

STATE_CLOSURE_RATE_SQL = r"""
WITH r AS (
  SELECT run_id, id, arg_min(struct_pack(s := coalesce(state_province, 'UNKNOWN'), t := brewery_type),
         struct_pack(f := fetched_at, p := page, q := position)) AS v
  FROM directory_entries WHERE id IS NOT NULL GROUP BY 1, 2)
SELECT run_id, v.s AS state_province, count(*) AS ids,
       count(CASE WHEN lower(regexp_replace(v.t, '^\s+|\s+$', '', 'g')) = 'closed' THEN 1 END) AS closed_ids,
       CAST(count(CASE WHEN lower(regexp_replace(v.t, '^\s+|\s+$', '', 'g')) = 'closed' THEN 1 END) AS DOUBLE) / count(*) AS closed_share
FROM r GROUP BY 1, 2
"""

LATEST_ENTRIES_DEDUP_SQL = """
WITH g AS (
  SELECT id, min(run_id) AS first_run_id, max(run_id) AS last_run_id,
         arg_min(struct_pack(name, brewery_type, address_1, city, state_province, postal_code, country,
                 longitude, latitude, phone, website_url),
                 struct_pack(r := -run_id, f := fetched_at, p := page, q := position)) AS v
  FROM directory_entries WHERE id IS NOT NULL GROUP BY id)
SELECT id, first_run_id, last_run_id, v.name AS name, v.brewery_type AS brewery_type,
       v.address_1 AS address_1, v.city AS city, v.state_province AS state_province,
       v.postal_code AS postal_code, v.country AS country, v.longitude AS longitude,
       v.latitude AS latitude, v.phone AS phone, v.website_url AS website_url
FROM g
"""

_REP = """(SELECT run_id, id, arg_min(struct_pack(name, brewery_type, address_1, address_2, address_3, city,
           state_province, postal_code, country, longitude, latitude, phone, website_url, state, street),
           struct_pack(f := fetched_at, p := page, q := position)) AS c
   FROM directory_entries WHERE id IS NOT NULL GROUP BY 1, 2)"""
_SEQ = """(SELECT run_id, row_number() OVER (ORDER BY run_id) - 1 AS idx, lead(run_id) OVER (ORDER BY run_id) AS next_run
   FROM (SELECT DISTINCT run_id FROM directory_entries WHERE id IS NOT NULL))"""

DAILY_CHANGE_COUNTS_SQL = f"""
WITH rep AS {_REP}, seq AS {_SEQ},
prev AS (SELECT s.next_run AS run_id, r.id, r.c AS pc FROM rep r JOIN seq s USING (run_id) WHERE s.next_run IS NOT NULL),
j AS (SELECT coalesce(rep.run_id, prev.run_id) AS run_id, rep.c, prev.pc
      FROM rep FULL OUTER JOIN prev ON rep.run_id = prev.run_id AND rep.id = prev.id)
SELECT run_id, count(CASE WHEN pc IS NULL THEN 1 END) AS added, count(CASE WHEN c IS NULL THEN 1 END) AS removed,
       count(CASE WHEN c IS NOT NULL AND pc IS NOT NULL AND c IS DISTINCT FROM pc THEN 1 END) AS changed,
       count(CASE WHEN c IS NOT DISTINCT FROM pc AND c IS NOT NULL THEN 1 END) AS unchanged
FROM j WHERE run_id <> (SELECT min(run_id) FROM seq) GROUP BY run_id
"""

ENTITY_HISTORY_SCD2_SQL = f"""
WITH rep AS {_REP}, seq AS {_SEQ},
x AS (SELECT rep.*, seq.idx,
        CASE WHEN lag(idx) OVER w = idx - 1 AND lag(c) OVER w IS NOT DISTINCT FROM c THEN 0 ELSE 1 END AS nv
      FROM rep JOIN seq USING (run_id) WINDOW w AS (PARTITION BY id ORDER BY idx)),
v AS (SELECT *, sum(nv) OVER (PARTITION BY id ORDER BY idx) AS version FROM x)
SELECT id, min(run_id) AS valid_from_run, max(run_id) AS valid_to_run,
       max(run_id) = (SELECT max(run_id) FROM seq) AS is_current,
       any_value(c.name) AS name, any_value(c.brewery_type) AS brewery_type, any_value(c.address_1) AS address_1,
       any_value(c.city) AS city, any_value(c.state_province) AS state_province, any_value(c.postal_code) AS postal_code,
       any_value(c.country) AS country, any_value(c.longitude) AS longitude, any_value(c.latitude) AS latitude,
       any_value(c.phone) AS phone, any_value(c.website_url) AS website_url
FROM v GROUP BY id, version
"""

TYPE_TRANSITION_MATRIX_SQL = f"""
WITH rep AS {_REP}, seq AS {_SEQ},
t AS (SELECT run_id, id, lower(regexp_replace(c.brewery_type, '^\\s+|\\s+$', '', 'g')) AS t FROM rep),
prev AS (SELECT s.next_run AS run_id, t.id, t.t AS from_type FROM t JOIN seq s USING (run_id) WHERE s.next_run IS NOT NULL)
SELECT from_type, t.t AS to_type, count(*) AS transitions
FROM prev JOIN t USING (run_id, id) WHERE from_type IS DISTINCT FROM t.t GROUP BY 1, 2
"""


def run_coverage(entries: DataFrame) -> DataFrame:
    """Per run: distinct ids served, distinct ids ever listed in any run, and the share, to
    spot runs that silently lost pages."""
    pairs = entries.where(F.col("id").isNotNull()).select("run_id", "id").distinct()
    # The all-runs total is one number: computed first, then used as a literal.
    ever = pairs.agg(F.countDistinct("id").alias("n")).first()["n"]
    per_run = pairs.groupBy("run_id").agg(F.count(F.lit(1)).alias("ids"))
    return per_run.select(
        "run_id",
        "ids",
        F.lit(ever).cast("bigint").alias("ever_ids"),
        (F.col("ids") / F.lit(ever)).cast("double").alias("coverage"),
    )


def run_run_coverage(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Share of all ids ever listed that each run served."""
    return run_coverage(_entries(spark, tables_dir))


RUN_COVERAGE_SQL = """
WITH p AS (SELECT DISTINCT run_id, id FROM directory_entries WHERE id IS NOT NULL),
e AS (SELECT count(DISTINCT id) AS ever_ids FROM p)
SELECT run_id, count(*) AS ids, (SELECT ever_ids FROM e) AS ever_ids,
       CAST(count(*) AS DOUBLE) / (SELECT ever_ids FROM e) AS coverage
FROM p GROUP BY run_id
"""
