"""Finding records that describe the same brewery: shared websites, names and phones."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.functions.coordinates import strip_space
from strata.functions.text import fill_state, normalize_text, phone_digits, website_host
from strata.schemas import PARTITION_KEY
from strata.session import ensure_checkpoint_dir
from strata.tables import latest_run, load_table

MIN_PHONE_DIGITS = 7


def website_domain_counts(records: DataFrame) -> DataFrame:
    """Per website host: rows, distinct ids and distinct states."""
    hosted = records.select(
        website_host().alias("host"), "id", fill_state().alias(PARTITION_KEY)
    ).where(F.col("host").isNotNull())
    return hosted.groupBy("host").agg(
        F.count(F.lit(1)).alias("rows"),
        F.countDistinct("id").alias("distinct_ids"),
        F.countDistinct(PARTITION_KEY).alias("states"),
    )


def multi_state_chains(records: DataFrame) -> DataFrame:
    """Website hosts seen in two or more states, with the states and distinct ids."""
    hosted = records.select(
        website_host().alias("host"), "id", fill_state().alias(PARTITION_KEY)
    ).where(F.col("host").isNotNull())
    per = hosted.groupBy("host").agg(
        F.sort_array(F.collect_set(PARTITION_KEY)).alias("states"),
        F.countDistinct("id").alias("n_ids"),
    )
    return per.where(F.size("states") >= 2)


def phones_across_states(records: DataFrame, contacts: DataFrame) -> DataFrame:
    """Phone numbers (digits only) that ids of two or more states hold, with the states and how many ids.

    records: one run's rows. contacts: further numbers noted for an id (id, phone); those of ids
    outside `records` don't count. Each id's few states travel with its numbers as one short array,
    so a number that very many ids hold is counted from partial results.
    """
    state = F.lower(strip_space("state_province"))
    listed = records.where(F.col("id").isNotNull()).groupBy("id").agg(
        F.sort_array(F.collect_set(F.when(state != "", state))).alias("states"), F.collect_set(phone_digits()).alias("phones")
    )
    own = listed.select("id", "states", F.explode("phones").alias("digits"))
    noted = contacts.select("id", phone_digits().alias("digits")).join(listed.select("id", "states"), "id")
    held = own.unionByName(noted).where(F.length("digits") >= MIN_PHONE_DIGITS).distinct()
    found = held.groupBy("digits").agg(
        F.sort_array(F.array_distinct(F.flatten(F.collect_set("states")))).alias("states"), F.count(F.lit(1)).alias("n_ids")
    )
    return found.where(F.size("states") >= 2)


def run_phone_shared_across_states(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Phone numbers held in two or more states by ids of the latest run."""
    records = latest_run(load_table(spark, tables_dir, "directory_entries"))
    return phones_across_states(records, load_table(spark, tables_dir, "contact_numbers"))


PHONE_SHARED_ACROSS_STATES_SQL = r"""
WITH l AS (
  SELECT id, phone, nullif(lower(regexp_replace(state_province, '^\s+|\s+$', '', 'g')), '') AS state
  FROM directory_entries WHERE id IS NOT NULL AND run_id = (SELECT max(run_id) FROM directory_entries)),
h AS (
  SELECT DISTINCT id, regexp_replace(phone, '[^0-9]', '', 'g') AS digits
  FROM (SELECT id, phone FROM l UNION ALL SELECT id, phone FROM contact_numbers WHERE id IN (SELECT id FROM l)))
SELECT digits, list_sort(list(DISTINCT state) FILTER (state IS NOT NULL)) AS states, count(DISTINCT h.id) AS n_ids
FROM h JOIN l USING (id) WHERE length(digits) >= 7
GROUP BY digits HAVING count(DISTINCT state) >= 2
"""


def name_city_duplicates(records: DataFrame) -> DataFrame:
    """Groups of two or more distinct ids with the same normalized name, city and state."""
    keyed = (
        records.where(F.col("id").isNotNull() & F.col("name").isNotNull() & F.col("city").isNotNull())
        .select(
            normalize_text(F.col("name")).alias("norm_name"),
            normalize_text(F.col("city")).alias("norm_city"),
            fill_state().alias(PARTITION_KEY),
            "id",
        )
        .distinct()
    )
    per = keyed.groupBy("norm_name", "norm_city", PARTITION_KEY).agg(
        F.sort_array(F.collect_list("id")).alias("ids")
    )
    return per.withColumn("n_ids", F.size("ids").cast("bigint")).where(F.col("n_ids") >= 2)


def link_keys(records: DataFrame) -> DataFrame:
    """Distinct (id, key) links: a key is a phone of 7+ digits or a normalized name and city."""
    rows = records.where(F.col("id").isNotNull())
    digits = phone_digits()
    by_phone = rows.select(
        "id", F.when(F.length(digits) >= MIN_PHONE_DIGITS, F.concat(F.lit("p:"), digits)).alias("key")
    )
    name, city = normalize_text(F.col("name")), normalize_text(F.col("city"))
    by_name = rows.select(
        "id",
        F.when(name.isNotNull() & city.isNotNull(), F.concat(F.lit("n:"), name, F.lit("\u0000"), city)).alias("key"),
    )
    return by_phone.unionByName(by_name).where(F.col("key").isNotNull()).distinct()


def connected_components(ids: DataFrame, links: DataFrame, max_iterations: int = 100) -> DataFrame:
    """Labels every id with the smallest id of its component in the id-key graph.

    Min-label propagation on the bipartite graph of ids and keys: each round gives every key
    the smallest label of its ids, then every id the smallest label of its keys, then lets
    each id take its label's own label (pointer jumping, which halves label chains, so long
    chains settle in a logarithmic number of rounds). A round is hash aggregations and joins;
    links are one row per (id, key), never all pairs of a key's ids. Labels are checkpointed
    to the shared checkpoint folder each round, so lineage stays short and a lost executor
    recomputes one round at most. Stops when no label changes.
    """
    spark = ids.sparkSession
    ensure_checkpoint_dir(spark)
    links = links.select("id", "key").checkpoint()
    labels = ids.select("id").distinct().withColumn("label", F.col("id")).checkpoint()
    for _ in range(max_iterations):
        key_label = links.join(labels, "id").groupBy("key").agg(F.min("label").alias("klabel"))
        proposed = links.join(key_label, "key").groupBy("id").agg(F.min("klabel").alias("plabel"))
        stepped = labels.join(proposed, "id", "left").select(
            "id",
            F.col("label").alias("old"),
            F.least("label", F.coalesce("plabel", "label")).alias("label"),
        )
        parent = stepped.select(F.col("id").alias("label"), F.col("label").alias("grand"))
        updated = (
            stepped.join(parent, "label", "left")
            .select(
                "id",
                "old",
                F.least("label", F.coalesce("grand", "label")).alias("label"),
            )
            .withColumn("changed", F.col("label") < F.col("old"))
            .drop("old")
            .checkpoint()
        )
        changed = updated.where("changed").limit(1).count()
        labels = updated.select("id", "label")
        if changed == 0:
            return labels
    raise RuntimeError(f"labels did not settle within {max_iterations} rounds")


def entity_clusters(records: DataFrame) -> DataFrame:
    """Per id: its cluster (smallest id of the component) and the component's size."""
    rows = records.where(F.col("id").isNotNull())
    labels = connected_components(rows.select("id"), link_keys(rows))
    sizes = labels.groupBy("label").agg(F.count(F.lit(1)).alias("cluster_size"))
    return labels.join(sizes, "label").select(
        "id", F.col("label").alias("cluster_id"), "cluster_size"
    )


# ---- entry points over the input tables ---------------------------------------------------


def _latest(spark: SparkSession, tables_dir: str) -> DataFrame:
    return latest_run(load_table(spark, tables_dir, "directory_entries"))


def run_website_domain_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows, ids and states per website host in the latest run."""
    return website_domain_counts(
        _latest(spark, tables_dir).where(F.col("website_url").isNotNull())
    )


def run_multi_state_chains(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Website hosts shared across states in the latest run."""
    return multi_state_chains(_latest(spark, tables_dir).where(F.col("website_url").isNotNull()))


def run_name_city_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct ids sharing a normalized name, city and state in the latest run."""
    return name_city_duplicates(_latest(spark, tables_dir))


def run_entity_clusters(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Clusters of latest-run ids linked by phone or by name and city."""
    return entity_clusters(_latest(spark, tables_dir))


def host_growth(entries: DataFrame) -> DataFrame:
    """Per website host and run: distinct ids listed under it, to follow chains opening or
    closing locations over time."""
    hosted = entries.select(website_host().alias("host"), "run_id", "id").where(
        F.col("host").isNotNull() & F.col("id").isNotNull()
    )
    return hosted.groupBy("host", "run_id").agg(F.countDistinct("id").alias("distinct_ids"))


def run_chain_growth_by_host(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct ids per website host in every run."""
    return host_growth(load_table(spark, tables_dir, "directory_entries"))


# ---- DuckDB SQL stating the same results over the input tables, for tests

CHAIN_GROWTH_BY_HOST_SQL = r"""
WITH h AS (
  SELECT run_id, id,
         regexp_replace(regexp_extract(regexp_replace(lower(regexp_replace(website_url, '^\s+|\s+$', '', 'g')),
                '^https?://', ''), '^([^/?#:]*)', 1), '^www\.', '') AS host
  FROM directory_entries WHERE website_url IS NOT NULL AND id IS NOT NULL)
SELECT host, run_id, count(DISTINCT id) AS distinct_ids FROM h WHERE host <> '' GROUP BY 1, 2
"""

_HOSTED = r"""(SELECT id, coalesce(state_province, 'UNKNOWN') AS s,
   regexp_replace(regexp_extract(regexp_replace(lower(regexp_replace(website_url, '^\s+|\s+$', '', 'g')),
          '^https?://', ''), '^([^/?#:]*)', 1), '^www\.', '') AS host
 FROM directory_entries
 WHERE website_url IS NOT NULL AND run_id = (SELECT max(run_id) FROM directory_entries))"""

WEBSITE_DOMAIN_COUNTS_SQL = f"""
SELECT host, count(*) AS rows, count(DISTINCT id) AS distinct_ids, count(DISTINCT s) AS states
FROM {_HOSTED} WHERE host <> '' GROUP BY host
"""

MULTI_STATE_CHAINS_SQL = f"""
SELECT host, list_sort(list(DISTINCT s)) AS states, count(DISTINCT id) AS n_ids
FROM {_HOSTED} WHERE host <> '' GROUP BY host HAVING count(DISTINCT s) >= 2
"""
