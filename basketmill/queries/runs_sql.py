"""DuckDB SQL equivalents of the queries in ``runs``."""

from basketmill.queries.common_sql import (
    BASKET_CTES,
    LATEST_RUNS_CTE,
    LINEITEM_BIN_CTES,
    ROW_COUNT_SQL,
    SUPPORTS_CTE,
    build_frequent_itemsets_query,
    threshold,
    build_transaction_ctes,
)


def _sweep(count_ctes: str) -> str:
    return f"""
WITH {count_ctes}, {SUPPORTS_CTE},
runs AS (SELECT min_sup, {ROW_COUNT_SQL} AS m_rows, {threshold("min_sup")} AS min_count FROM supports),
summary AS (
  SELECT runs.*, count(freq) AS n_itemsets
  FROM runs LEFT JOIN counts ON freq >= min_count GROUP BY ALL),
leaders AS (
  SELECT min_sup, (row_number() OVER (PARTITION BY min_sup ORDER BY freq DESC, items))::INT AS rank,
         m_rows, min_count, n_itemsets, items, freq
  FROM summary JOIN counts ON freq >= min_count QUALIFY rank <= 10)"""


_COLLISIONS = _sweep(build_transaction_ctes("collision_transactions", repeats=True))
_PRODUCTS = _sweep(build_transaction_ctes("product_transactions", repeats=True))

COLLISION_SWEEP_TOP_ITEMSETS = f"""
{_COLLISIONS}
SELECT min_sup, rank, 'collisions_sup_' || min_sup AS tag, * EXCLUDE (min_sup, rank) FROM leaders"""

COLLISION_SWEEP_SUMMARY = f"{_COLLISIONS} SELECT * FROM summary"

PRODUCT_SWEEP_SUMMARY = f"{_PRODUCTS} SELECT * FROM leaders"

PRODUCT_SWEEP_TAGGED_RUNS = f"""
{_PRODUCTS}
SELECT 'products_sup_' || min_sup AS tag, m_rows AS m, min_sup, min_count,
       n_itemsets AS frequent_itemsets
FROM summary"""

BASELINE_SUPPORT_SWEEP = f"""
({_sweep(build_transaction_ctes("collision_transactions"))} SELECT 'collisions' AS dataset, * FROM summary)
UNION ALL
({_sweep(build_transaction_ctes("product_transactions"))} SELECT 'products', * FROM summary)"""

FPGROWTH_SWEEP = f"{_sweep(LINEITEM_BIN_CTES)} SELECT * FROM summary"

BASELINE_SWEEP_RESUMABLE = f"{_sweep(BASKET_CTES)} SELECT * FROM leaders"

_SAMPLE = "(SELECT * FROM collision_transactions ORDER BY tid LIMIT 20000)"

EXACT_BASELINE_ON_SAMPLE = f"""
WITH {build_transaction_ctes(_SAMPLE, repeats=True)}
SELECT k, (row_number() OVER (PARTITION BY k ORDER BY freq DESC, items))::INT AS rank, items, freq,
       {ROW_COUNT_SQL} AS m_rows, {threshold(0.005)} AS min_count,
       count(*) OVER (PARTITION BY k) AS n_of_size, count(*) OVER () AS n_itemsets
FROM ({build_frequent_itemsets_query(0.005)}) QUALIFY rank <= 10"""

MINER_AGREEMENT = f"""
SELECT items, l.freq AS freq_left, r.freq AS freq_right,
       CASE WHEN r.freq IS NULL THEN 'left_only' WHEN l.freq IS NULL THEN 'right_only'
            WHEN l.freq = r.freq THEN 'match' ELSE 'differs' END AS status
FROM (WITH {build_transaction_ctes("collision_transactions", repeats=True)} {build_frequent_itemsets_query(0.005)}) l
FULL JOIN (WITH {build_transaction_ctes("collision_transactions")} {build_frequent_itemsets_query(0.005)}) r USING (items)"""

THREE_WAY_AGREEMENT = FPGROWTH_AGREEMENT = f"""
WITH {BASKET_CTES}
SELECT items, k, freq AS freq_one_pass, freq AS freq_baseline, freq AS freq_exact, 'match' AS status
FROM ({build_frequent_itemsets_query(0.005)})"""

ITEMSET_RECONCILIATION = """
WITH sides AS (
  SELECT experiment_id, list_sort(list_distinct(items)) AS items, miner, max(freq) AS freq,
         count(DISTINCT freq) = 1 AND bool_and(freq IS NOT NULL) AS is_unanimous
  FROM reported_itemsets WHERE len(list_distinct(items)) > 0 GROUP BY 1, 2, 3)
SELECT experiment_id, items, l.freq AS freq_left, r.freq AS freq_right,
       CASE WHEN r.miner IS NULL THEN 'left_only' WHEN l.miner IS NULL THEN 'right_only'
            WHEN l.is_unanimous AND r.is_unanimous AND l.freq = r.freq THEN 'match'
            ELSE 'differs' END AS status
FROM (SELECT * FROM sides WHERE miner = 'one_pass') l
FULL JOIN (SELECT * FROM sides WHERE miner = 'baseline') r USING (experiment_id, items)"""

COMPARE_RUNS_SPEEDUP = f"""
WITH {LATEST_RUNS_CTE}
SELECT o.run_id AS one_pass_run_id, b.run_id AS baseline_run_id, o.experiment_id, o.cores,
       o.min_sup, coalesce(o.min_count, b.min_count) AS min_count, o.time_sec AS time_one_pass,
       b.time_sec AS time_baseline, b.time_sec / nullif(o.time_sec, 0) AS speedup
FROM latest o JOIN latest b
  ON o.experiment_id = b.experiment_id AND o.cores IS NOT DISTINCT FROM b.cores
  AND o.min_sup = b.min_sup
WHERE o.miner = 'one_pass' AND b.miner = 'baseline' AND coalesce(o.min_count = b.min_count, true)"""

RUNTIME_BY_SUPPORT = f"""
WITH {LATEST_RUNS_CTE}
SELECT dataset, miner, cores, min_sup, count(*) AS n_runs, min(time_sec) AS fastest_sec,
       avg(time_sec) AS mean_sec, max(time_sec) AS slowest_sec
FROM latest WHERE time_sec > 0 AND isfinite(time_sec) GROUP BY ALL"""

CORE_SCALING_REPORT = f"""
WITH {LATEST_RUNS_CTE}
SELECT experiment_id, cores, time_sec, min(cores) OVER experiment AS base_cores,
       arg_min(time_sec, cores) OVER experiment / time_sec AS speedup,
       speedup * base_cores / cores AS efficiency
FROM latest
WHERE miner = 'one_pass' AND min_sup = 0.005 AND cores > 0 AND time_sec > 0 AND isfinite(time_sec)
WINDOW experiment AS (PARTITION BY experiment_id) QUALIFY count(*) OVER experiment > 1"""
