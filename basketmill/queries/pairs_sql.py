"""DuckDB SQL equivalents of the queries in ``pairs``."""

from basketmill.queries.common_sql import (
    BASKET_CTES,
    ROW_COUNT_SQL,
    WATCHLIST_MATCH_CTES,
    build_frequent_itemsets_query,
    threshold,
    build_transaction_ctes,
)

_BASKETS = build_transaction_ctes("baskets", repeats=True)

FREQUENT_ITEMSETS = f"""
WITH {build_transaction_ctes("collision_transactions", repeats=True)}
{build_frequent_itemsets_query(0.005)}"""

ITEMSET_SIZE_COUNTS = f"""
SELECT count(*) FILTER (k = 1) AS n_items, count(*) FILTER (k = 2) AS n_pairs,
       count(*) AS n_itemsets
FROM ({FREQUENT_ITEMSETS})"""

TOP_ITEMSETS_PER_SIZE = f"""
SELECT k, (row_number() OVER (PARTITION BY k ORDER BY freq DESC, items))::INT AS rank, items, freq
FROM ({FREQUENT_ITEMSETS}) QUALIFY rank <= 10"""

FREQUENT_ITEMS = (
    f"WITH {_BASKETS} SELECT item, freq FROM singles WHERE freq >= {threshold(0.005)}"
)

FREQUENT_PAIRS = f"""
WITH {_BASKETS}
SELECT item_a, item_b, freq FROM pairs WHERE freq >= {threshold(0.001)}"""

ITEMSET_COUNTS = f"WITH {_BASKETS} SELECT items, k, freq FROM counts"

SUPPORT_CURVE = f"""
WITH {build_transaction_ctes("product_transactions", repeats=True)}
SELECT DISTINCT freq AS min_count, freq / {ROW_COUNT_SQL} AS support,
       count(*) FILTER (k = 1) OVER downward AS n_items,
       count(*) FILTER (k = 2) OVER downward AS n_pairs, count(*) OVER downward AS n_itemsets
FROM counts WINDOW downward AS (ORDER BY freq DESC)"""

_ORDERS = """(
  SELECT list(p_brand) AS items FROM lineitem LEFT JOIN part ON l_partkey = p_partkey
  GROUP BY l_orderkey)"""

ORDER_BRAND_ITEMSETS = (
    f"WITH {build_transaction_ctes(_ORDERS)} {build_frequent_itemsets_query(0.02)}"
)

_PER_SOURCE = """
sized AS (SELECT rid, source_id, count(*) OVER (PARTITION BY source_id) AS m_rows FROM tx),
per_source AS (
  SELECT source_id, items, len(items)::INT AS k, count(*) AS freq, m_rows
  FROM held JOIN sized USING (rid) WHERE source_id IS NOT NULL GROUP BY source_id, items, m_rows)"""

FREQUENT_ITEMSETS_PER_SOURCE = f"""
WITH {BASKET_CTES}, {_PER_SOURCE}
SELECT * FROM per_source WHERE freq >= {threshold(0.005, "m_rows")}"""

TOP_ITEMSETS_PER_SOURCE = f"""
WITH {BASKET_CTES}, {_PER_SOURCE}
SELECT source_id, k,
       (row_number() OVER (PARTITION BY source_id, k ORDER BY freq DESC, items))::INT AS rank,
       items, freq
FROM per_source QUALIFY rank <= 10"""

MONTHLY_ITEMSET_CHANGES = f"""
WITH {BASKET_CTES},
dated AS (
  SELECT rid, date_trunc('month', occurred_at)::DATE AS month_start,
         count(*) OVER (PARTITION BY date_trunc('month', occurred_at)) AS m
  FROM tx WHERE occurred_at IS NOT NULL),
later AS (
  SELECT month_start, items, count(*) AS freq, count(*) >= {threshold(0.005, "m")} AS is_frequent
  FROM held JOIN dated USING (rid) GROUP BY month_start, items, m),
earlier AS (SELECT * REPLACE ((month_start + INTERVAL 1 MONTH)::DATE AS month_start) FROM later)
SELECT month_start, items, coalesce(earlier.freq, 0) AS freq_before,
       coalesce(later.freq, 0) AS freq_now,
       CASE WHEN earlier.is_frequent AND later.is_frequent THEN 'stayed'
            WHEN later.is_frequent THEN 'emerged' ELSE 'vanished' END AS status
FROM earlier FULL JOIN later USING (month_start, items)
WHERE (earlier.is_frequent OR later.is_frequent)
  AND month_start IN (SELECT month_start FROM dated)
  AND month_start IN (SELECT (month_start + INTERVAL 1 MONTH)::DATE FROM dated)"""

WATCHLIST_SUPPORT = f"""
WITH {BASKET_CTES}, {WATCHLIST_MATCH_CTES}
SELECT watch_id, k, count(rid) AS freq,
       count(rid) > 0 AND count(rid) >= {threshold("min_sup")} AS is_frequent
FROM watched LEFT JOIN hits USING (watch_id) GROUP BY watch_id, k, min_sup"""

PAIR_ASSOCIATION_MEASURES = f"""
WITH {build_transaction_ctes("product_transactions")}
SELECT *, freq / {ROW_COUNT_SQL} AS support, freq / freq_a AS confidence_ab,
       freq / freq_b AS confidence_ba, freq * {ROW_COUNT_SQL} / (freq_a * freq_b) AS lift
FROM pairs WHERE freq >= {threshold(0.005)}"""

TOP_PARTNERS_PER_ITEM = f"""
WITH {BASKET_CTES},
directed AS (
  SELECT item_a AS item, item_b AS partner, freq, freq / freq_a AS confidence FROM pairs
  UNION ALL SELECT item_b, item_a, freq, freq / freq_b FROM pairs)
SELECT item, (row_number() OVER (PARTITION BY item ORDER BY freq DESC, partner))::INT AS rank,
       partner, freq, confidence
FROM directed QUALIFY rank <= 10"""

AVOIDED_PAIRS = f"""
WITH {BASKET_CTES},
common AS (SELECT * FROM singles WHERE freq >= {threshold(0.005)})
SELECT a.item AS item_a, b.item AS item_b, coalesce(p.freq, 0) AS freq,
       a.freq * b.freq / {ROW_COUNT_SQL} AS expected
FROM common a JOIN common b ON a.item < b.item
LEFT JOIN pairs p ON p.item_a = a.item AND p.item_b = b.item
WHERE a.freq * b.freq >= 5 * {ROW_COUNT_SQL} AND 4 * coalesce(p.freq, 0) * {ROW_COUNT_SQL} <= a.freq * b.freq"""

RARE_CORRELATED_PAIRS = f"""
WITH {BASKET_CTES}
SELECT item_a, item_b, freq_a, freq_b, freq, freq / (freq_a + freq_b - freq) AS jaccard
FROM pairs WHERE least(freq_a, freq_b) >= 5 AND jaccard >= 0.5"""

ITEM_COMPONENTS = f"""
WITH RECURSIVE {BASKET_CTES},
links AS MATERIALIZED (
  SELECT unnest([item_a, item_b]) AS item, unnest([item_b, item_a]) AS other FROM pairs
  WHERE freq * {ROW_COUNT_SQL} >= 5 * freq_a * freq_b AND freq >= {threshold(0.001)}),
reach AS (
  SELECT item, item AS origin FROM links
  UNION SELECT other, origin FROM reach JOIN links USING (item))
SELECT item, min(origin) AS component, count(*) AS component_size, n_links
FROM reach JOIN (SELECT item, count(*) AS n_links FROM links GROUP BY item) USING (item)
GROUP BY item, n_links"""

GREEDY_PAIR_COVER = f"""
WITH RECURSIVE {BASKET_CTES},
candidates AS MATERIALIZED (
  SELECT rid, items, freq FROM held JOIN counts USING (items)
  WHERE k = 2 AND freq >= {threshold(0.005)}),
picks AS (
  SELECT 0 AS rank, []::VARCHAR[] AS items, 0::BIGINT AS freq, 0::BIGINT AS newly_covered,
         (SELECT list(rid) FROM tx) AS uncovered
  UNION ALL (
  WITH remaining AS (SELECT rank, unnest(uncovered) AS rid FROM picks),
  best AS (
    SELECT rank + 1 AS rank, items, freq, count(*) AS gain
    FROM remaining JOIN candidates USING (rid) GROUP BY ALL ORDER BY gain DESC, items LIMIT 1)
  SELECT *, (SELECT list(rid) FROM remaining
             WHERE rid NOT IN (SELECT rid FROM candidates JOIN best USING (items)))
  FROM best WHERE rank <= 10))
SELECT rank, items[1] AS item_a, items[2] AS item_b, freq, newly_covered,
       (sum(newly_covered) OVER (ORDER BY rank))::BIGINT AS total_covered
FROM picks WHERE rank > 0"""
