"""DuckDB SQL equivalents of the queries in ``updates``, computing the final state in one batch."""

from basketmill.queries.common_sql import (
    BASKET_CTES,
    JANUARY_BIN_CTES,
    LATEST_RUNS_CTE,
    WATCHLIST_MATCH_CTES,
    build_frequent_itemsets_query,
    threshold,
    build_transaction_ctes,
)

INCREMENTAL_COUNT_MERGE = f"""
WITH {build_transaction_ctes("baskets", repeats=True)}
SELECT held.items, len(held.items)::INT AS k, count(*) AS freq,
       date_trunc('month', min(sent_at))::DATE AS first_load,
       date_trunc('month', max(sent_at))::DATE AS last_load
FROM held JOIN tx USING (rid) GROUP BY held.items HAVING count(*) >= {threshold(0.001)}"""

_REVISIONS = """(
  SELECT DISTINCT tid, revision, items,
         revision = min(revision) OVER (PARTITION BY tid) AS is_original,
         revision = max(revision) OVER (PARTITION BY tid) AS is_current
  FROM baskets)"""

REVISED_BASKET_COUNTS = f"""
WITH {build_transaction_ctes(_REVISIONS)}
SELECT held.items, len(held.items)::INT AS k, count(*) FILTER (is_original) AS freq_before,
       count(*) FILTER (is_current) AS freq_after
FROM held JOIN tx USING (rid) GROUP BY held.items HAVING freq_before != freq_after"""

RUN_SUMMARY_UPSERT = (
    f"WITH {LATEST_RUNS_CTE} SELECT * EXCLUDE (dataset, finished_at) FROM latest"
)

STREAM_FREQUENT_ITEMSETS = f"WITH {build_transaction_ctes('baskets', repeats=True)} {build_frequent_itemsets_query(0.005)}"

STREAM_DAILY_TOP_PAIRS = f"""
WITH {build_transaction_ctes("baskets WHERE sent_at <= occurred_at + INTERVAL 24 HOURS")},
dated AS (
  SELECT rid, occurred_at::DATE AS event_day, count(*) OVER (PARTITION BY event_day) AS m_rows
  FROM tx)
SELECT event_day,
       (row_number() OVER (PARTITION BY event_day ORDER BY count(*) DESC, items))::INT AS rank,
       items[1] AS item_a, items[2] AS item_b, count(*) AS freq, m_rows
FROM held JOIN dated USING (rid) WHERE len(items) = 2
GROUP BY event_day, items, m_rows QUALIFY rank <= 10"""

STREAM_SLIDING_ITEMSETS = f"""
WITH {BASKET_CTES},
windows AS (
  SELECT rid, occurred_at::DATE - back::INT AS window_start,
         count(*) OVER (PARTITION BY window_start) AS m_rows
  FROM tx, range(7) t(back) WHERE occurred_at IS NOT NULL)
SELECT window_start, items, len(items)::INT AS k, count(*) AS freq, m_rows
FROM held JOIN windows USING (rid)
GROUP BY window_start, items, m_rows HAVING count(*) >= {threshold(0.005, "m_rows")}"""

STREAM_WATCHLIST_ALERTS = f"""
WITH {BASKET_CTES}, {WATCHLIST_MATCH_CTES},
dated AS (
  SELECT rid, occurred_at::DATE AS event_day, count(*) OVER (PARTITION BY event_day) AS m_rows
  FROM tx WHERE occurred_at IS NOT NULL)
SELECT watch_id, event_day, count(*) AS freq, m_rows
FROM hits JOIN dated USING (rid) JOIN watched USING (watch_id)
GROUP BY watch_id, event_day, m_rows, min_sup HAVING count(*) >= {threshold("min_sup", "m_rows")}"""

STREAM_BASKET_UPSERT = """
SELECT tid, revision, source_id, items FROM baskets
QUALIFY row_number() OVER (PARTITION BY tid ORDER BY revision DESC) = 1"""

STREAM_ENCODE_COLLISIONS = f"""
WITH {JANUARY_BIN_CTES}
SELECT row_no, list(item ORDER BY feature[2:]::INT) AS items
FROM occ JOIN tx USING (rid) GROUP BY row_no"""
