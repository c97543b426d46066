"""Queries for warehouse data quality audits and repairs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from chipledger.functions.dates import TimestampLike
from chipledger.operators import audits, dating, matching
from chipledger.plans import repairs, results
from chipledger.queries.defaults import REPAIRED_MODEL, RUN_TIME
from chipledger.schemas import WAREHOUSE_SCHEMAS
from chipledger.sources.inputs import read_input, read_inputs
from chipledger.sources.warehouse import Warehouse


def dedup_results(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the results table and return it."""
    warehouse = Warehouse.branch(spark, data_dir)
    results.dedup_results(warehouse)
    return warehouse.results.read()


DEDUP_RESULTS_SQL = "SELECT DISTINCT * FROM cpu_model_results"


def delete_results_since(
    spark: SparkSession,
    data_dir: str,
    cpu_model: str = REPAIRED_MODEL,
    since: TimestampLike = "2025-06-16",
) -> DataFrame:
    """Delete one processor's results from ``since`` onward and return the results table."""
    warehouse = Warehouse.branch(spark, data_dir)
    repairs.delete_results_since(warehouse, cpu_model, since)
    return warehouse.results.read()


DELETE_RESULTS_SINCE_SQL = f"""
SELECT * FROM cpu_model_results
WHERE (uploaded >= TIMESTAMP '2025-06-16' AND cpu_model_id = (
    SELECT max(cpu_model_id) FROM cpu_model_names
    WHERE cpu_model = '{REPAIRED_MODEL}' HAVING count(*) = 1
)) IS NOT TRUE
"""


def reload_model_since(
    spark: SparkSession,
    data_dir: str,
    cpu_model: str = REPAIRED_MODEL,
    since: TimestampLike = "2025-11-15",
    as_of: TimestampLike = RUN_TIME,
) -> DataFrame:
    """Delete and reload one processor's recent results, then report changes per upload day."""
    warehouse = Warehouse.branch(spark, data_dir)
    pages_df = read_input(spark, data_dir, "search_pages")
    return repairs.reload_model_since(warehouse, pages_df, cpu_model, since, as_of)


def merge_repeated_model_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge model ids that share a name and return the retired ids with remapped row counts."""
    return repairs.merge_repeated_model_ids(Warehouse.branch(spark, data_dir)).read()


MERGE_REPEATED_MODEL_IDS_SQL = """
WITH unambiguous AS (
    SELECT * FROM (SELECT DISTINCT * FROM cpu_model_names)
    QUALIFY count(*) OVER (PARTITION BY cpu_model_id) = 1
), moves AS (
    SELECT cpu_model_id AS old_id, max(cpu_model_id) OVER (PARTITION BY cpu_model) AS new_id,
           cpu_model
    FROM unambiguous
)
SELECT *,
       (SELECT count(*) FROM cpu_model_results WHERE cpu_model_id = old_id) AS moved_results,
       (SELECT count(*) FROM cpu_model_details WHERE cpu_model_id = old_id) AS moved_details,
       (SELECT count(*) FROM cpu_model_results r JOIN moves merged ON r.cpu_model_id = merged.old_id
        WHERE merged.new_id = m.new_id) AS results_after
FROM moves m
WHERE old_id <> new_id
"""


def result_id_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find result ids with conflicting rows, which exact deduplication does not resolve."""
    return audits.find_result_id_conflicts(
        read_input(spark, data_dir, "cpu_model_results")
    )


RESULT_ID_CONFLICTS_SQL = """
SELECT cpu_result_id, count(DISTINCT r) AS versions, count(*) AS row_count,
       concat_ws(',',
           CASE WHEN count(DISTINCT [frequency]) > 1 THEN 'frequency' END,
           CASE WHEN count(DISTINCT [cores]) > 1 THEN 'cores' END,
           CASE WHEN count(DISTINCT [uploaded]) > 1 THEN 'uploaded' END,
           CASE WHEN count(DISTINCT [platform]) > 1 THEN 'platform' END,
           CASE WHEN count(DISTINCT [single_core_score]) > 1 THEN 'single_core_score' END,
           CASE WHEN count(DISTINCT [multi_core_score]) > 1 THEN 'multi_core_score' END,
           CASE WHEN count(DISTINCT [cpu_model_id]) > 1 THEN 'cpu_model_id' END,
           CASE WHEN count(DISTINCT [system_id]) > 1 THEN 'system_id' END) AS differing
FROM cpu_model_results r
WHERE cpu_result_id IS NOT NULL
GROUP BY cpu_result_id
HAVING versions > 1
"""


def warehouse_integrity_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count key and referential integrity violations across the five warehouse tables."""
    return audits.audit_integrity(*read_inputs(spark, data_dir, *WAREHOUSE_SCHEMAS))


WAREHOUSE_INTEGRITY_AUDIT_SQL = """
SELECT table_name, unnest(map_keys(found)) AS check_name, checked_rows,
       unnest(map_values(found))::BIGINT AS violations
FROM (
    SELECT 'cpu_model_results' AS table_name, count(*) AS checked_rows, MAP {
        'repeated_row': count(*) - count(DISTINCT r),
        'null_result_id': count(*) - count(cpu_result_id),
        'null_model_id': count(*) - count(cpu_model_id),
        'unknown_model_id': count(cpu_model_id)
            FILTER (cpu_model_id NOT IN (SELECT cpu_model_id FROM cpu_model_names)),
        'unknown_system_id': count(system_id)
            FILTER (system_id NOT IN (SELECT system_id FROM system_names))
    } AS found FROM cpu_model_results r
    UNION ALL
    SELECT 'cpu_model_names', count(*), MAP {
        'repeated_id': count(*) - count(DISTINCT [cpu_model_id]),
        'repeated_name': count(*) - count(DISTINCT [cpu_model])
    } FROM cpu_model_names
    UNION ALL
    SELECT 'system_names', count(*), MAP {
        'repeated_id': count(*) - count(DISTINCT [system_id]),
        'repeated_name': count(*) - count(DISTINCT [system])
    } FROM system_names
    UNION ALL
    SELECT 'cpu_model_details', count(*), MAP {
        'repeated_model_id': count(*) - count(DISTINCT [cpu_model_id]),
        'null_model_id': count(*) - count(cpu_model_id),
        'unknown_result_id': count(cpu_result_id) FILTER (cpu_result_id NOT IN (
            SELECT cpu_result_id FROM cpu_model_results WHERE cpu_result_id IS NOT NULL))
    } FROM cpu_model_details
    UNION ALL
    SELECT 'cpu_model_benchmarks', count(*), MAP {
        'unknown_name': count(*) FILTER (cpu_model NOT IN (
            SELECT cpu_model FROM cpu_model_names WHERE cpu_model IS NOT NULL))
    } FROM cpu_model_benchmarks
)
"""

_NORMALIZED_NAME_SQL = (
    r"lower(regexp_replace(cpu_model, '\(([rR]|[tT][mM])\)|[^A-Za-z0-9]', '', 'g'))"
)


def match_unranked_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fuzzy-match processors to ranking entries where the report's exact name join finds none."""
    input_dfs = read_inputs(spark, data_dir, "cpu_model_names", "cpu_model_benchmarks")
    return matching.match_unranked_names(*input_dfs)


MATCH_UNRANKED_NAMES_SQL = f"""
WITH unranked AS (
    SELECT cpu_model, {_NORMALIZED_NAME_SQL} AS form
    FROM (SELECT cpu_model FROM cpu_model_names EXCEPT SELECT cpu_model FROM cpu_model_benchmarks)
), ranked AS (SELECT cpu_model, {_NORMALIZED_NAME_SQL} AS form FROM cpu_model_benchmarks
), close AS (
    SELECT u.cpu_model, r.cpu_model AS ranked_name, levenshtein(u.form, r.form) AS edits
    FROM unranked u JOIN ranked r ON abs(length(u.form) - length(r.form)) <= 1
    WHERE u.form <> '' AND r.form <> '' AND levenshtein(u.form, r.form) <= 1
)
SELECT cpu_model, first(ranked_name ORDER BY edits, ranked_name) AS benchmark_model,
       min(edits)::INTEGER AS distance, count(*) AS candidates
FROM close GROUP BY cpu_model
"""


def model_alias_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group model ids that likely refer to the same processor, for manual review."""
    input_dfs = read_inputs(spark, data_dir, "cpu_model_names", "cpu_model_results")
    return matching.group_model_aliases(*input_dfs)


MODEL_ALIAS_GROUPS_SQL = f"""
WITH RECURSIVE traits AS (
    SELECT cpu_model_id AS id, 'name ' || nullif({_NORMALIZED_NAME_SQL}, '') AS trait
    FROM cpu_model_names
    UNION
    SELECT cpu_model_id, 'run ' || cpu_result_id FROM cpu_model_results
    WHERE cpu_model_id IS NOT NULL
), links AS (
    SELECT DISTINCT a.id, b.id AS other FROM traits a JOIN traits b USING (trait) WHERE a.id <> b.id
), reach AS (
    SELECT id, id AS reached FROM traits
    UNION
    SELECT reach.id, links.other FROM reach JOIN links ON reach.reached = links.id
)
SELECT id AS cpu_model_id, min(reached) AS group_id, count(*) AS group_size FROM reach GROUP BY id
"""


def date_undated_results(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the dated runs before and after each undated run by id; infer its date if they agree."""
    return dating.infer_missing_upload_dates(
        read_input(spark, data_dir, "cpu_model_results")
    )


DATE_UNDATED_RESULTS_SQL = """
WITH ids AS (
    SELECT cpu_result_id AS id, min(uploaded) AS uploaded
    FROM cpu_model_results WHERE cpu_result_id IS NOT NULL GROUP BY 1
), dated AS (SELECT * FROM ids WHERE uploaded IS NOT NULL)
SELECT undated.id AS cpu_result_id, below.id AS previous_result_id, above.id AS next_result_id,
       below.uploaded AS previous_uploaded, above.uploaded AS next_uploaded,
       CASE WHEN below.uploaded = above.uploaded THEN above.uploaded END AS inferred_uploaded
FROM (SELECT id FROM ids WHERE uploaded IS NULL) undated
ASOF LEFT JOIN dated below ON undated.id > below.id
ASOF LEFT JOIN dated above ON undated.id < above.id
"""
