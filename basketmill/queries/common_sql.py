"""Common table expressions (CTEs) shared by the DuckDB reference queries.

They deliberately use naive techniques, such as self-joins and full sorts, to stay independent of
the Spark implementation under test.
"""

SUPPORTS_CTE = "supports AS (SELECT unnest([0.001, 0.002, 0.003, 0.004, 0.005]::DOUBLE[]) AS min_sup)"
ROW_COUNT_SQL = "(SELECT count(*) FROM tx)"


def threshold(min_sup: float | str, row_count_sql: str = ROW_COUNT_SQL) -> str:
    return f"ceil({min_sup}::DOUBLE * {row_count_sql})::BIGINT"


def build_transaction_ctes(source: str, repeats: bool = False) -> str:
    """Build CTEs ``tx`` (numbered rows), ``occ`` (items), ``held`` (items and pairs) and ``counts``."""
    items_sql = "items" if repeats else "list_distinct(items)"
    return f"""
tx AS MATERIALIZED (SELECT row_number() OVER () AS rid, * FROM {source}),
occ AS MATERIALIZED (
  SELECT row_number() OVER () AS oid, *
  FROM (SELECT rid, unnest({items_sql}) AS item FROM tx) WHERE item IS NOT NULL),
{_ITEMSET_COUNT_CTES}"""


def build_binned_ctes(
    source: str, feature_regex: str, ties: str = "merge", fit_on: str = "true"
) -> str:
    """Build the transaction CTEs by binning columns that match a regex; cut points are in ``edges``."""
    cells_sql = f"""
  SELECT * FROM (SELECT rid, COLUMNS('^({feature_regex})$')::DOUBLE FROM tx)
  UNPIVOT INCLUDE NULLS (v FOR feature IN (COLUMNS('^({feature_regex})$')))"""
    return build_binned_cell_ctes(source, cells_sql, ties, fit_on)


def build_binned_cell_ctes(
    source: str, cells_sql: str, ties: str = "merge", fit_on: str = "true"
) -> str:
    """Build the same CTEs as ``build_binned_ctes`` from a query returning ``(rid, feature, v)``."""
    bin_col = "bin_merged" if ties == "merge" else "bin_kept"
    return f"""
tx AS MATERIALIZED (SELECT row_number() OVER () AS rid, * FROM {source}),
cells AS MATERIALIZED ({cells_sql}),
ranked AS (
  SELECT feature, v + 0.0 AS v, row_number() OVER (PARTITION BY feature ORDER BY v) AS place,
         count(*) OVER (PARTITION BY feature) AS n
  FROM cells WHERE NOT isnan(v) AND rid IN (SELECT rid FROM tx WHERE {fit_on})),
cuts AS (SELECT feature, v AS cut FROM ranked, range(1, 10) t(i) WHERE place = (i * n + 9) // 10),
edges AS MATERIALIZED (
  SELECT feature, (row_number() OVER (PARTITION BY feature ORDER BY cut))::INT AS cut_idx, cut,
         count(*)::INT AS n_merged
  FROM cuts GROUP BY feature, cut),
occ AS MATERIALIZED (
  SELECT row_number() OVER () AS oid, *, feature || '_q' || {bin_col} AS item
  FROM (SELECT rid, c.feature, v, count(cut)::INT AS bin_merged,
               coalesce(sum(n_merged), 0)::INT AS bin_kept
        FROM cells c LEFT JOIN edges e ON c.feature = e.feature AND v > cut
        GROUP BY rid, c.feature, v)),
{_ITEMSET_COUNT_CTES}"""


def build_recursive_itemset_ctes(min_sup: float, max_k: int | None = None) -> str:
    """Build ``frequent (items, k, freq)``; use after ``build_transaction_ctes`` in ``WITH RECURSIVE``."""
    return f"""
common AS MATERIALIZED (
  SELECT rid, item FROM occ JOIN singles USING (item) WHERE freq >= {threshold(min_sup)}),
levels AS (
  SELECT [item] AS items, item AS last, list(rid) AS rids FROM common GROUP BY item
  UNION ALL (
  WITH parents AS MATERIALIZED (
    SELECT row_number() OVER () AS parent, * FROM levels
    WHERE {f"len(items) < {max_k}" if max_k else "true"}),
  children AS (
    SELECT parent, item, list(rid) AS rids
    FROM (SELECT parent, last, unnest(rids) AS rid FROM parents) JOIN common USING (rid)
    WHERE item > last GROUP BY parent, item HAVING count(*) >= {threshold(min_sup)})
  SELECT list_append(items, item), item, children.rids FROM children JOIN parents USING (parent))),
frequent AS MATERIALIZED (SELECT items, len(items)::INT AS k, len(rids) AS freq FROM levels)"""


def build_frequent_itemsets_query(min_sup: float) -> str:
    """Build the final SELECT of ``(items, k, freq)`` for the given minimum support."""
    return f"SELECT items, k, freq FROM counts WHERE freq >= {threshold(min_sup)}"


_ITEMSET_COUNT_CTES = """
held AS (
  SELECT rid, [item] AS items FROM occ
  UNION ALL
  SELECT rid, [least(a.item, b.item), greatest(a.item, b.item)]
  FROM occ a JOIN occ b USING (rid) WHERE a.oid < b.oid),
counts AS (SELECT items, len(items)::INT AS k, count(*) AS freq FROM held GROUP BY items),
singles AS (SELECT item, count(*) AS freq FROM occ GROUP BY item),
pairs AS (
  SELECT a.item AS item_a, b.item AS item_b, c.freq, a.freq AS freq_a, b.freq AS freq_b
  FROM counts c JOIN singles a ON a.item = items[1] JOIN singles b ON b.item = items[2])"""

BASKET_CTES = build_transaction_ctes("baskets")
COLLISION_BIN_CTES = build_binned_ctes("collisions", "f[0-9]+")
JANUARY_BIN_CTES = build_binned_ctes(
    "collisions", "f[0-9]+", fit_on="recorded_at < '2025-02-01'"
)
PRODUCT_BIN_CTES = build_binned_ctes("product_features", "feat_[0-9]+", ties="keep")
LINEITEM_BIN_CTES = build_binned_ctes(
    "lineitem", "l_linenumber|l_quantity|l_extendedprice|l_discount|l_tax"
)

LATEST_RUNS_CTE = """
latest AS (
  SELECT * FROM run_summaries
  QUALIFY row_number() OVER (PARTITION BY experiment_id, miner, cores, min_sup
                             ORDER BY finished_at DESC, run_id DESC) = 1)"""

WATCHLIST_MATCH_CTES = """
watched AS (
  SELECT watch_id, list_distinct(items) AS wanted, len(list_distinct(items))::INT AS k,
         CASE WHEN min_sup BETWEEN 0 AND 1 THEN min_sup ELSE 0.005 END AS min_sup
  FROM watchlist WHERE len(list_distinct(items)) > 0),
hits AS (
  SELECT watch_id, rid
  FROM (SELECT watch_id, k, unnest(wanted) AS item FROM watched) JOIN occ USING (item)
  GROUP BY watch_id, k, rid HAVING count(*) = k)"""
