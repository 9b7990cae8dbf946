"""Reports over the API response log: what each fetch asked for, got and failed to get.

Copies of one request share a response_id; counts use distinct response ids, and steps that
need single rows drop copies with a shuffle on response_id.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.schemas import RECORD_FIELDS
from strata.sources.responses import (
    enforce_record_schema,
    page_objects,
    paged_scan,
    with_elements,
)
from strata.tables import load_table


def request_table(responses: DataFrame) -> DataFrame:
    """One small row per distinct request: run_id, page, attempt, response_id, requested_at,
    status_code, per_page, valid and records (array length of a valid body).

    Bodies are parsed once, in the map tasks; only these small columns are shuffled when
    copies of a request are dropped.
    """
    return (
        with_elements(responses)
        .select(
            "run_id",
            "page",
            "attempt",
            "response_id",
            "requested_at",
            "status_code",
            "per_page",
            "valid",
            F.when(F.col("valid"), F.size("elements")).alias("records"),
        )
        .dropDuplicates(["response_id"])
    )


def page_summary(requests: DataFrame) -> DataFrame:
    """Per (run_id, page): attempts, success, final status, the highest valid attempt's
    records and per_page, request counts and request times, in one aggregation."""
    valid_attempt = F.when(F.col("valid"), F.col("attempt"))
    return requests.groupBy("run_id", "page").agg(
        F.size(F.collect_set("attempt")).cast("int").alias("attempts"),
        F.max(F.col("valid").cast("int")).cast("boolean").alias("succeeded"),
        F.max_by("status_code", "attempt").alias("final_status"),
        F.max_by(F.struct("records", "per_page"), valid_attempt).alias("best"),
        F.max("records").alias("most_records"),
        F.count(F.lit(1)).alias("requests"),
        F.count(F.when(~F.col("valid"), 1)).alias("failed"),
        F.min("requested_at").alias("first_request"),
        F.max("requested_at").alias("last_request"),
    )


def fetch_error_summary(responses: DataFrame) -> DataFrame:
    """Per run and kind of failure: distinct failed requests and distinct pages hit."""
    kind = (
        F.when(F.col("status_code").isNull(), F.lit("timeout"))
        .when((F.col("status_code") == 200) & ~F.col("valid"), F.lit("invalid_body"))
        .when(F.col("status_code") != 200, F.col("status_code").cast("string"))
    )
    failed = request_table(responses).select("run_id", "page", kind.alias("outcome")).where(
        F.col("outcome").isNotNull()
    )
    # Requests are already one row each; only the page count needs a distinct.
    return failed.groupBy("run_id", "outcome").agg(
        F.count(F.lit(1)).alias("requests"), F.countDistinct("page").alias("pages")
    )


def fetch_latency_percentiles(responses: DataFrame) -> DataFrame:
    """Per run: request count and nearest-rank p50, p95, p99 and maximum latency.

    percentile_disc keeps one counter per distinct latency value, so its memory is bounded by
    the number of distinct millisecond values, not by the number of requests.
    """
    reqs = responses.select("run_id", "response_id", "latency_ms").dropDuplicates(["response_id"])
    return reqs.groupBy("run_id").agg(
        F.count(F.lit(1)).alias("requests"),
        F.expr("percentile_disc(0.5) WITHIN GROUP (ORDER BY latency_ms)").cast("int").alias("p50_ms"),
        F.expr("percentile_disc(0.95) WITHIN GROUP (ORDER BY latency_ms)").cast("int").alias("p95_ms"),
        F.expr("percentile_disc(0.99) WITHIN GROUP (ORDER BY latency_ms)").cast("int").alias("p99_ms"),
        F.max("latency_ms").cast("int").alias("max_ms"),
    )


def page_fetch_retry(responses: DataFrame, runs: DataFrame) -> DataFrame:
    """Per run and page: attempts, success, final status, records received, exhaustion.

    The run table has one row per daily run and is broadcast.
    """
    pages = page_summary(request_table(responses))
    limits = F.broadcast(runs.select("run_id", "max_attempts"))
    return pages.join(limits, "run_id", "left").select(
        "run_id",
        "page",
        "attempts",
        "succeeded",
        "final_status",
        F.col("best.records").cast("int").alias("records"),
        (~F.col("succeeded") & (F.col("attempts") >= F.col("max_attempts"))).alias("exhausted"),
    )


def page_record_counts(responses: DataFrame) -> DataFrame:
    """Per run and page with a valid response: records delivered and short/empty flags."""
    pages = page_summary(request_table(responses)).where(F.col("succeeded"))
    return pages.select(
        "run_id",
        "page",
        F.col("best.records").cast("int").alias("records"),
        F.col("best.per_page").alias("per_page"),
        (F.col("best.records") < F.col("best.per_page")).alias("is_short"),
        (F.col("best.records") == 0).alias("is_empty"),
    )


def run_health(responses: DataFrame, runs: DataFrame) -> DataFrame:
    """Per logged run: pages delivered, requests, failures, exhausted pages, records and
    duration from the run's start to its last request.

    One pass: requests -> per-page summary -> per-run totals; the run table (one row per daily
    run) is broadcast.
    """
    pages = page_summary(request_table(responses)).join(
        F.broadcast(runs.select("run_id", "max_attempts", "started_at")), "run_id", "left"
    )
    exhausted = ~F.col("succeeded") & (F.col("attempts") >= F.col("max_attempts"))
    per_run = pages.groupBy("run_id").agg(
        F.count(F.when(F.col("most_records") > 0, 1)).alias("pages"),
        F.sum("requests").cast("bigint").alias("requests"),
        F.sum("failed").cast("bigint").alias("failed"),
        F.count(F.when(exhausted, 1)).alias("exhausted"),
        F.coalesce(F.sum("best.records"), F.lit(0)).cast("bigint").alias("records"),
        F.min("first_request").alias("first_request"),
        F.max("last_request").alias("last_request"),
        F.first("started_at").alias("started_at"),
    )
    return per_run.select(
        "run_id",
        "pages",
        "requests",
        "failed",
        "exhausted",
        "records",
        "first_request",
        "last_request",
        F.floor(
            (F.unix_micros("last_request") - F.unix_micros("started_at")) / F.lit(1_000_000)
        )
        .cast("bigint")
        .alias("duration_seconds"),
    )


def api_ids(responses: DataFrame) -> DataFrame:
    """Distinct (run_id, id) of the objects in each page's valid response."""
    objs = page_objects(responses)
    return (
        objs.select("run_id", F.from_json("record", "id variant").getField("id").alias("value"))
        .where(F.schema_of_variant("value") == "STRING")
        .select("run_id", F.variant_get("value", "$", "string").alias("id"))
        .distinct()
    )


def run_record_reconciliation(responses: DataFrame, entries: DataFrame) -> DataFrame:
    """Per run in both the log and the raw history: ids in both, only in the log, only in the
    history."""
    log_runs = responses.select("run_id").distinct()
    entry_runs = entries.select("run_id").distinct()
    common = log_runs.join(entry_runs, "run_id")
    a = api_ids(responses).join(common, "run_id", "left_semi").withColumn("in_api", F.lit(True))
    e = (
        entries.where(F.col("id").isNotNull())
        .join(common, "run_id", "left_semi")
        .select("run_id", "id")
        .distinct()
        .withColumn("in_entries", F.lit(True))
    )
    joined = a.join(e, ["run_id", "id"], "full")
    per = joined.groupBy("run_id").agg(
        F.count(F.when(F.col("in_api") & F.col("in_entries"), 1)).alias("both"),
        F.count(F.when(F.col("in_api") & F.col("in_entries").isNull(), 1)).alias("only_api"),
        F.count(F.when(F.col("in_api").isNull() & F.col("in_entries"), 1)).alias("only_entries"),
    )
    return common.join(per, "run_id", "left").select(
        "run_id",
        *[F.coalesce(c, F.lit(0)).cast("bigint").alias(c) for c in ("both", "only_api", "only_entries")],
    )


def schema_drift(responses: DataFrame) -> DataFrame:
    """Per run: objects carrying keys outside the 16 fields ('extra') or lacking one of them
    ('missing'), per key."""
    objs = page_objects(responses).select(
        "run_id", F.json_object_keys("record").alias("keys")
    )
    fields = F.array(*[F.lit(f) for f in RECORD_FIELDS])
    extra = objs.select("run_id", F.explode(F.array_distinct(F.array_except("keys", fields))).alias("field")).withColumn(
        "kind", F.lit("extra")
    )
    missing = objs.select("run_id", F.explode(F.array_except(fields, "keys")).alias("field")).withColumn(
        "kind", F.lit("missing")
    )
    return (
        extra.unionByName(missing)
        .groupBy("run_id", "field", "kind")
        .agg(F.count(F.lit(1)).alias("objects"))
    )


# ---- entry points over the input tables ---------------------------------------------------


def _log(spark: SparkSession, tables_dir: str) -> DataFrame:
    return load_table(spark, tables_dir, "page_responses")


def run_fetch_error_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Failed requests per run and kind of failure."""
    return fetch_error_summary(_log(spark, tables_dir))


def run_fetch_latency_percentiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Request latency percentiles per run."""
    return fetch_latency_percentiles(_log(spark, tables_dir))


def run_page_fetch_retry(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Attempts and outcome per run and page under the retry rule."""
    return page_fetch_retry(_log(spark, tables_dir), load_table(spark, tables_dir, "refresh_runs"))


def run_page_record_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Records per delivered page, with short and empty pages flagged."""
    return page_record_counts(_log(spark, tables_dir))


def run_run_health_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One health line per logged run."""
    return run_health(_log(spark, tables_dir), load_table(spark, tables_dir, "refresh_runs"))


def run_paged_api_scan(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every logged run's records as a paged fetch would have returned them."""
    return paged_scan(_log(spark, tables_dir))


def run_run_record_reconciliation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ids per run in the response log versus the raw history."""
    return run_record_reconciliation(
        _log(spark, tables_dir), load_table(spark, tables_dir, "directory_entries")
    )


def run_schema_drift_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Objects per run with keys outside, or missing from, the record schema."""
    return schema_drift(_log(spark, tables_dir))


__all__ = ["enforce_record_schema"]


# ---- DuckDB SQL stating the same results over the input tables, for tests

_IS_ARRAY = "coalesce(CASE WHEN json_valid(body) THEN json_type(body) = 'ARRAY' END, false)"

FETCH_ERROR_SUMMARY_SQL = f"""
WITH t AS (
  SELECT run_id, page, response_id,
         CASE WHEN status_code IS NULL THEN 'timeout'
              WHEN status_code = 200 AND NOT {_IS_ARRAY} THEN 'invalid_body'
              WHEN status_code <> 200 THEN CAST(status_code AS VARCHAR)
              ELSE 'ok' END AS outcome
  FROM page_responses)
SELECT run_id, outcome, count(DISTINCT response_id) AS requests, count(DISTINCT page) AS pages
FROM t WHERE outcome <> 'ok' GROUP BY 1, 2
"""

PAGE_RECORD_COUNTS_SQL = f"""
WITH v AS (
  SELECT run_id, page, attempt, per_page,
         CAST(CASE WHEN {_IS_ARRAY} THEN json_array_length(body) END AS INTEGER) AS records
  FROM page_responses WHERE status_code = 200 AND {_IS_ARRAY}),
b AS (SELECT run_id, page, arg_max(struct_pack(per_page, records), attempt) AS x FROM v GROUP BY 1, 2)
SELECT run_id, page, x.records AS records, x.per_page AS per_page,
       x.records < x.per_page AS is_short, x.records = 0 AS is_empty
FROM b
"""

_LOG = "(SELECT DISTINCT * FROM page_responses)"

FETCH_LATENCY_PERCENTILES_SQL = f"""
WITH r AS (
  SELECT run_id, latency_ms,
         row_number() OVER (PARTITION BY run_id ORDER BY latency_ms) AS k,
         count(*) OVER (PARTITION BY run_id) AS n
  FROM {_LOG})
SELECT run_id, max(n) AS requests,
       CAST(min(CASE WHEN k >= 0.5 * n THEN latency_ms END) AS INTEGER) AS p50_ms,
       CAST(min(CASE WHEN k >= 0.95 * n THEN latency_ms END) AS INTEGER) AS p95_ms,
       CAST(min(CASE WHEN k >= 0.99 * n THEN latency_ms END) AS INTEGER) AS p99_ms,
       CAST(max(latency_ms) AS INTEGER) AS max_ms
FROM r GROUP BY run_id
"""

PAGE_FETCH_RETRY_SQL = f"""
WITH t AS (
  SELECT *, coalesce(status_code = 200, false) AND {_IS_ARRAY} AS ok,
         CASE WHEN status_code = 200 AND {_IS_ARRAY} THEN CAST(json_array_length(body) AS INTEGER) END AS n
  FROM {_LOG}),
p AS (
  SELECT run_id, page, CAST(count(DISTINCT attempt) AS INTEGER) AS attempts, bool_or(ok) AS succeeded,
         arg_max_null(status_code, attempt) AS final_status,
         arg_max(n, CASE WHEN ok THEN attempt END) AS records
  FROM t GROUP BY 1, 2)
SELECT p.run_id, page, attempts, succeeded, final_status, records,
       NOT succeeded AND attempts >= r.max_attempts AS exhausted
FROM p LEFT JOIN refresh_runs r USING (run_id)
"""

RUN_HEALTH_REPORT_SQL = f"""
WITH t AS (
  SELECT *, coalesce(status_code = 200, false) AND {_IS_ARRAY} AS ok,
         CASE WHEN status_code = 200 AND {_IS_ARRAY} THEN json_array_length(body) END AS n
  FROM {_LOG}),
pg AS (
  SELECT run_id, page, bool_or(ok) AS succeeded, count(DISTINCT attempt) AS attempts,
         arg_max(n, CASE WHEN ok THEN attempt END) AS records
  FROM t GROUP BY 1, 2),
per AS (
  SELECT run_id, count(DISTINCT response_id) AS requests,
         count(DISTINCT CASE WHEN NOT ok THEN response_id END) AS failed,
         min(requested_at) AS first_request, max(requested_at) AS last_request
  FROM t GROUP BY 1)
SELECT per.run_id,
       (SELECT count(*) FROM pg WHERE pg.run_id = per.run_id AND pg.records > 0) AS pages,
       requests, failed,
       (SELECT count(*) FROM pg JOIN refresh_runs r USING (run_id)
         WHERE pg.run_id = per.run_id AND NOT pg.succeeded AND pg.attempts >= r.max_attempts) AS exhausted,
       coalesce((SELECT CAST(sum(records) AS BIGINT) FROM pg WHERE pg.run_id = per.run_id), 0) AS records,
       first_request, last_request,
       CAST(floor((epoch_us(last_request) - epoch_us(r.started_at)) / 1000000.0) AS BIGINT) AS duration_seconds
FROM per LEFT JOIN refresh_runs r USING (run_id)
"""
