"""DuckDB SQL equivalents of the ``predictions`` queries that have a uniquely defined result."""

from basketmill.queries.common_sql import (
    ROW_COUNT_SQL,
    PRODUCT_BIN_CTES,
    build_binned_ctes,
    threshold,
    build_transaction_ctes,
)

TRANSACTION_OUTLIER_SCORES = f"""
WITH {build_transaction_ctes("collision_transactions")},
looked_up AS (
  SELECT rid, freq, freq >= {threshold(0.005)} AS is_frequent FROM held JOIN counts USING (items))
SELECT tid, count(*) FILTER (is_frequent) AS n_frequent,
       count(*) FILTER (NOT is_frequent) AS n_rare,
       coalesce(sum(freq) FILTER (is_frequent), 0) / {ROW_COUNT_SQL} AS score
FROM tx LEFT JOIN looked_up USING (rid) GROUP BY tid"""

_TRAINS = "label IN (0, 1) AND recorded_at < '2025-03-01'"

COLLISION_RULE_CLASSIFIER = f"""
WITH {build_binned_ctes("collisions", "f[0-9]+", fit_on=_TRAINS)},
training AS (SELECT rid, label FROM tx WHERE {_TRAINS}),
rules AS (
  SELECT items, count(*) AS freq, (2 * sum(label) > count(*))::INT AS predicted,
         greatest(sum(label), sum(1 - label)) / count(*) AS confidence
  FROM held JOIN training USING (rid)
  GROUP BY items HAVING count(*) >= {threshold(0.005, "(SELECT count(*) FROM training)")}),
best AS (
  SELECT * FROM held JOIN rules USING (items)
  QUALIFY row_number() OVER (PARTITION BY rid ORDER BY confidence DESC, freq DESC, items) = 1)
SELECT row_no, items AS rule_items, predicted, confidence
FROM tx LEFT JOIN best USING (rid) WHERE rid NOT IN (SELECT rid FROM training)"""

PRODUCT_CLASS_BAYES = f"""
WITH {PRODUCT_BIN_CTES},
classes AS (SELECT target, count(*) AS n FROM tx WHERE target IS NOT NULL GROUP BY target),
seen AS (SELECT target, item, count(*) AS c FROM occ JOIN tx USING (rid) GROUP BY ALL),
logs AS (
  SELECT rid, target, ln(n) + sum(ln((coalesce(c, 0) + 1) / (n + 10))) AS log_weight
  FROM occ CROSS JOIN classes LEFT JOIN seen USING (target, item) GROUP BY rid, target, n),
weights AS (
  SELECT *, exp(log_weight - max(log_weight) OVER (PARTITION BY rid)) AS weight FROM logs),
winners AS (
  SELECT rid, min(target) FILTER (weight >= 1 - 1e-9) AS predicted,
         arg_min(weight, target) FILTER (weight >= 1 - 1e-9) / sum(weight) AS probability
  FROM weights GROUP BY rid)
SELECT id, predicted, probability FROM tx LEFT JOIN winners USING (rid)"""
