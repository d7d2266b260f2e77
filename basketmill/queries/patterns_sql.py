"""DuckDB SQL equivalents of the queries in ``patterns``."""

from basketmill.queries.common_sql import (
    BASKET_CTES,
    LINEITEM_BIN_CTES,
    ROW_COUNT_SQL,
    build_recursive_itemset_ctes,
    build_transaction_ctes,
)

_FREQUENT_IN_BASKETS = (
    f"WITH RECURSIVE {BASKET_CTES}, {build_recursive_itemset_ctes(0.005)}"
)

_RULES = f"""
rules AS (
  SELECT given.items AS antecedent, consequent, whole.freq, whole.freq / {ROW_COUNT_SQL} AS support,
         whole.freq / given.freq AS confidence,
         whole.freq / given.freq * {ROW_COUNT_SQL} / singles.freq AS lift
  FROM (SELECT *, unnest(items) AS consequent FROM frequent) whole
  JOIN frequent given ON given.items = [i FOR i IN whole.items IF i != consequent]
  JOIN singles ON singles.item = consequent
  WHERE 2 * whole.freq >= given.freq)"""

FREQUENT_ITEMSETS_ANY_SIZE = f"{_FREQUENT_IN_BASKETS} SELECT * FROM frequent"

FPGROWTH_ITEMSETS = f"""
WITH RECURSIVE {LINEITEM_BIN_CTES}, {build_recursive_itemset_ctes(0.002, max_k=3)}
SELECT * FROM frequent"""

FREQUENT_ITEMSETS_UP_TO_TRIPLES = f"""
WITH RECURSIVE {build_transaction_ctes("collision_transactions")}, {build_recursive_itemset_ctes(0.005, max_k=3)}
SELECT * FROM frequent"""

DENSE_ITEMSETS_ANY_SIZE = f"""
WITH RECURSIVE {build_transaction_ctes("product_transactions")}, {build_recursive_itemset_ctes(0.8)}
SELECT * FROM frequent"""

CLOSED_ITEMSETS = f"""
{_FREQUENT_IN_BASKETS}
SELECT * FROM frequent a WHERE NOT EXISTS (
  SELECT 1 FROM frequent b
  WHERE b.k > a.k AND b.freq = a.freq AND list_has_all(b.items, a.items))"""

MAXIMAL_ITEMSETS = f"""
{_FREQUENT_IN_BASKETS}
SELECT * FROM frequent a WHERE NOT EXISTS (
  SELECT 1 FROM frequent b WHERE b.k > a.k AND list_has_all(b.items, a.items))"""

ASSOCIATION_RULES = f"{_FREQUENT_IN_BASKETS}, {_RULES} SELECT * FROM rules"

RULE_BASKET_COMPLETION = f"""
WITH RECURSIVE {build_transaction_ctes("baskets WHERE sent_at < '2025-03-01'")}, {build_recursive_itemset_ctes(0.005)}, {_RULES},
later AS (SELECT DISTINCT tid, revision, items FROM baskets WHERE sent_at >= '2025-03-01'),
fired AS (
  SELECT tid, revision, consequent
  FROM (SELECT *, unnest(items) AS item FROM later) JOIN rules ON item = antecedent[1]
  WHERE list_has_all(items, antecedent) AND NOT list_contains(items, consequent))
SELECT tid, revision, list_sort(list_distinct(list(consequent))) AS suggested
FROM later LEFT JOIN fired USING (tid, revision) GROUP BY tid, revision"""

RULE_BACKTEST = f"""
WITH RECURSIVE {build_transaction_ctes("baskets WHERE sent_at < '2025-03-01'")}, {build_recursive_itemset_ctes(0.005)}, {_RULES},
later AS (SELECT items FROM baskets WHERE sent_at >= '2025-03-01'),
matched AS (
  SELECT antecedent, consequent, list_contains(items, consequent) AS is_hit
  FROM (SELECT *, unnest(list_distinct(items)) AS item FROM later)
  JOIN rules ON item = antecedent[1] WHERE list_has_all(items, antecedent)),
tested AS (
  SELECT antecedent, consequent, freq AS train_freq, confidence AS train_confidence,
         count(is_hit) AS test_matches, count(*) FILTER (is_hit) AS test_freq
  FROM rules LEFT JOIN matched USING (antecedent, consequent) GROUP BY ALL)
SELECT *, test_freq / nullif(test_matches, 0) AS test_confidence,
       2 * test_freq >= test_matches AND test_freq > 0
       AND test_freq >= ceil(0.005::DOUBLE * (SELECT count(*) FROM later)) AS still_holds
FROM tested"""

HIGH_REVENUE_ITEMSETS = """
WITH RECURSIVE lines AS (
  SELECT l_orderkey, p_brand,
         sum(CASE WHEN isfinite(l_extendedprice) AND l_extendedprice > 0
                  THEN round(l_extendedprice::DOUBLE * 100) ELSE 0 END::BIGINT) AS cents
  FROM lineitem LEFT JOIN part ON l_partkey = p_partkey GROUP BY ALL),
subsets AS (
  SELECT l_orderkey, [p_brand] AS items, cents FROM lines WHERE p_brand IS NOT NULL
  UNION ALL
  SELECT l_orderkey, list_append(items, p_brand), subsets.cents + lines.cents
  FROM subsets JOIN lines USING (l_orderkey) WHERE p_brand > items[-1])
SELECT items, len(items)::INT AS k, count(*) AS freq, sum(cents)::BIGINT AS revenue_cents
FROM subsets GROUP BY items
HAVING sum(cents) > 0 AND 1000 * sum(cents) >= (SELECT sum(cents) FROM lines)"""
