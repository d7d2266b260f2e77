"""DuckDB reference SQL for the queries in ``features``."""

from basketmill.queries.common_sql import (
    COLLISION_BIN_CTES,
    JANUARY_BIN_CTES,
    LINEITEM_BIN_CTES,
    ROW_COUNT_SQL,
    PRODUCT_BIN_CTES,
    build_binned_cell_ctes,
    build_frequent_itemsets_query,
    threshold,
)

NUMERIC_FEATURES = "SELECT id, COLUMNS('^feat_')::DOUBLE FROM product_features"

EXACT_CUTPOINTS = f"WITH {COLLISION_BIN_CTES} SELECT * FROM edges"

_BIN_COLUMNS = ", ".join(
    f"max(bin_merged) FILTER (feature = 'f{i}') AS f{i}" for i in range(28)
)

COLLISION_BIN_NUMBERS = f"""
WITH {COLLISION_BIN_CTES}
SELECT row_no, {_BIN_COLUMNS} FROM occ JOIN tx USING (rid) GROUP BY row_no"""

PRODUCT_BIN_HISTOGRAM = f"""
WITH {PRODUCT_BIN_CTES}
SELECT feature, bin_kept, bin_merged, count(*) AS n_rows, count(*) - count(v) AS n_null,
       min(v)::INT AS min_value, max(v)::INT AS max_value
FROM occ GROUP BY ALL"""

BIN_DRIFT_BY_WEEK = f"""
WITH {JANUARY_BIN_CTES},
dated AS (
  SELECT date_trunc('week', recorded_at)::DATE AS week_start, feature, bin_merged AS bin,
         recorded_at < '2025-02-01' AS is_fit
  FROM occ JOIN tx USING (rid) WHERE recorded_at IS NOT NULL),
weeks AS (SELECT week_start, feature, count(*) AS n_rows FROM dated GROUP BY ALL),
weekly AS (SELECT week_start, feature, bin, count(*) AS n_week FROM dated GROUP BY ALL),
fitted AS (SELECT feature, bin, count(*) AS n_fit FROM dated WHERE is_fit GROUP BY ALL),
fit_size AS (SELECT nullif(count(*), 0) AS fit_rows FROM tx WHERE recorded_at < '2025-02-01')
SELECT week_start, feature, n_rows,
       sum(abs(coalesce(n_week, 0) / n_rows - coalesce(n_fit, 0) / fit_rows)) / 2 AS drift
FROM (SELECT * FROM weeks, range(10) t(bin), fit_size)
LEFT JOIN weekly USING (week_start, feature, bin) LEFT JOIN fitted USING (feature, bin)
GROUP BY ALL"""

FEATURE_DEPENDENCE = f"""
WITH {PRODUCT_BIN_CTES},
owners AS (SELECT DISTINCT item, feature FROM occ)
SELECT least(a.feature, b.feature) AS feature_a, greatest(a.feature, b.feature) AS feature_b,
       count(*)::INT AS n_cells,
       round(sum(freq / m * ln((freq / m) / ((freq_a / m) * (freq_b / m)))), 9) AS mutual_info
FROM (SELECT *, {ROW_COUNT_SQL} AS m FROM pairs)
JOIN owners a ON a.item = item_a JOIN owners b ON b.item = item_b
GROUP BY ALL"""

FREQUENT_PAIRS_AS_RANGES = f"""
WITH {COLLISION_BIN_CTES},
ranges AS (
  SELECT item, below.cut AS low, above.cut AS high
  FROM (SELECT DISTINCT item, feature, bin_merged FROM occ) o
  LEFT JOIN edges below ON below.feature = o.feature AND below.cut_idx = bin_merged
  LEFT JOIN edges above ON above.feature = o.feature AND above.cut_idx = bin_merged + 1)
SELECT item_a, item_b, freq, a.low AS low_a, a.high AS high_a, b.low AS low_b, b.high AS high_b
FROM pairs JOIN ranges a ON a.item = item_a JOIN ranges b ON b.item = item_b
WHERE freq >= {threshold(0.005)}"""

LABEL_CONTRAST_ITEMSETS = f"""
WITH {COLLISION_BIN_CTES},
sizes AS (
  SELECT side, count(*) FILTER (label = side) AS m, count(*) FILTER (label = 1 - side) AS m_other
  FROM tx, range(2) t(side) GROUP BY side),
sides AS (
  SELECT side, items, count(*) FILTER (label = side) AS freq,
         count(*) FILTER (label = 1 - side) AS freq_other
  FROM held JOIN tx USING (rid), range(2) t(side) GROUP BY side, items)
SELECT side::INT AS label, items, freq, freq_other,
       (freq / m) / (nullif(freq_other, 0) / m_other) AS growth
FROM sides JOIN sizes USING (side)
WHERE freq > 0 AND freq * m_other >= 2 * freq_other * m AND freq >= {threshold(0.005, "m")}"""

PRODUCT_ITEMSETS_PER_CLASS = f"""
WITH {PRODUCT_BIN_CTES},
sized AS (SELECT rid, target, count(*) OVER (PARTITION BY target) AS m_rows FROM tx)
SELECT target, items, len(items)::INT AS k, count(*) AS freq, m_rows
FROM held JOIN sized USING (rid) WHERE target IS NOT NULL
GROUP BY target, items, m_rows HAVING count(*) >= {threshold(0.005, "m_rows")}"""

LINEITEM_RANGE_ITEMSETS = (
    f"WITH {LINEITEM_BIN_CTES} {build_frequent_itemsets_query(0.005)}"
)

_POSITIONS = """
  SELECT rid, 'f' || i AS feature, embedding[i + 1]::DOUBLE AS v
  FROM tx, (SELECT unnest(range(max(len(embedding)))) AS i FROM tx)"""

EMBEDDING_ITEMSETS = f"WITH {build_binned_cell_ctes('embeddings', _POSITIONS)} {build_frequent_itemsets_query(0.005)}"
