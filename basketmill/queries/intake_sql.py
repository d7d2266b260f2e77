"""DuckDB reference SQL for the queries in ``intake``."""

from basketmill.queries.common_sql import BASKET_CTES, threshold

_NUMBER = r"'[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?|NaN|Infinity|-Infinity'"
_DECIMAL = r"'[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?'"
_FEATURE_COLUMNS = ["label", *(f"f{i}" for i in range(28))]


def _split_lines_sql(table: str) -> str:
    return f"""
split AS (
  SELECT file_id, line_no, line_no = min(line_no) OVER (PARTITION BY file_id) AS is_header,
         [trim(f, ' ' || chr(13)) FOR f IN string_split(coalesce(line, ''), ',')] AS fields
  FROM {table}),
headers AS (SELECT file_id, fields AS names FROM split WHERE is_header),
body AS (SELECT * FROM split JOIN headers USING (file_id) WHERE NOT is_header)"""


def _field_sql(*aliases: str) -> str:
    positions_sql = ", ".join(f"list_position(names, '{name}')" for name in aliases)
    return f"nullif(fields[least({positions_sql})], '')"


_FEATURE_VALUES = ", ".join(
    f"CASE WHEN status = 'ok' THEN texts[{i}] END::DOUBLE AS {name}"
    for i, name in enumerate(_FEATURE_COLUMNS, 1)
)

FEATURE_CSV_INGEST = f"""
WITH {_split_lines_sql("feature_lines")},
judged AS (
  SELECT file_id, line_no,
         [nullif(fields[list_position(names, c)], '') FOR c IN {_FEATURE_COLUMNS}] AS texts,
         CASE WHEN list_sort([n FOR n IN names IF list_contains({_FEATURE_COLUMNS}, n)])
                   != list_sort({_FEATURE_COLUMNS}) THEN 'bad_header'
              WHEN fields = [''] THEN 'blank'
              WHEN len(fields) != len(names) THEN 'field_count'
              WHEN len([t FOR t IN texts IF NOT regexp_full_match(t, {_NUMBER})]) > 0
                   THEN 'bad_number'
              ELSE 'ok' END AS status
  FROM body)
SELECT file_id, line_no, status, {_FEATURE_VALUES} FROM judged"""

FEATURE_TYPE_INFERENCE = f"""
WITH {_split_lines_sql("feature_lines")},
named AS (
  SELECT file_id, generate_subscripts(names, 1)::INT AS position, unnest(names) AS column_name
  FROM headers),
cells AS (
  SELECT file_id, generate_subscripts(fields, 1)::INT AS position, nullif(unnest(fields), '') AS v
  FROM body WHERE len(fields) = len(names)),
typed AS (
  SELECT file_id, position, column_name, count(v) AS n_values,
         CASE WHEN bool_and(regexp_full_match(v, '[+-]?[0-9]{{1,18}}')) THEN 'integer'
              WHEN bool_and(regexp_full_match(v, {_NUMBER})) THEN 'double'
              ELSE 'string' END AS inferred_type
  FROM named LEFT JOIN cells USING (file_id, position) GROUP BY file_id, position, column_name)
SELECT *, inferred_type != 'string' AND column_name NOT IN ('label', 'id', 'target') AS is_feature
FROM typed"""

SUMMARY_CSV_INGEST = f"""
WITH {_split_lines_sql("summary_lines")},
picked AS (
  SELECT *, {_field_sql("min_sup", "minSup")} AS min_sup, {_field_sql("m_rows", "m")} AS m_rows,
         {_field_sql("min_count", "minCount")} AS min_count,
         {_field_sql("freq_itemsets_k<=2", "frequent_itemsets")} AS n_itemsets,
         {_field_sql("time_sec")} AS time_sec, {_field_sql("cores")} AS cores, {_field_sql("tag")} AS tag
  FROM body),
judged AS (
  SELECT *,
         CASE WHEN NOT list_has_any(names, ['min_sup', 'minSup'])
                   OR NOT list_contains(names, 'time_sec') THEN 'missing_column'
              WHEN fields = [''] THEN 'blank'
              WHEN len(fields) != len(names) THEN 'field_count'
              WHEN min_sup IS NULL
                   OR len([v FOR v IN [min_sup, time_sec]
                           IF NOT regexp_full_match(v, {_DECIMAL})]) > 0
                   OR len([v FOR v IN [m_rows, min_count, n_itemsets, cores]
                           IF NOT regexp_full_match(v, '[0-9]{{1,18}}')]) > 0 THEN 'bad_value'
              ELSE 'ok' END AS status
  FROM picked)
SELECT file_id, line_no, status, if(status = 'ok', min_sup, NULL)::DOUBLE AS min_sup,
       if(status = 'ok', m_rows, NULL)::BIGINT AS m_rows,
       if(status = 'ok', min_count, NULL)::BIGINT AS min_count,
       if(status = 'ok', n_itemsets, NULL)::BIGINT AS n_itemsets,
       if(status = 'ok', time_sec, NULL)::DOUBLE AS time_sec,
       if(status = 'ok', cores, NULL)::BIGINT AS cores, if(status = 'ok', tag, NULL) AS tag
FROM judged"""

TRANSACTION_VALIDATION = """
WITH judged AS (
  SELECT tid, len(items)::INT AS n_items,
         len(list_distinct([split_part(i, '_', 1) FOR i IN items])) AS n_features,
         CASE WHEN items IS NULL THEN 'null_list'
              WHEN len(items) = 0 THEN 'empty_list'
              WHEN list_count(items) < len(items) THEN 'null_item'
              WHEN NOT list_bool_and(
                  [regexp_full_match(i, 'f(1?[0-9]|2[0-7])_q[0-9]') FOR i IN items])
                  THEN 'bad_token'
              WHEN n_features < len(items) THEN 'repeated_feature'
              WHEN n_features < 28 THEN 'missing_feature' END AS reason
  FROM collision_transactions)
SELECT tid, n_items, reason FROM judged WHERE reason IS NOT NULL"""

TRANSACTION_PROFILE = " UNION ALL ".join(
    f"""
SELECT '{table}' AS dataset, count(*) AS m,
       (SELECT count(DISTINCT item) FROM (SELECT unnest(items) AS item FROM {table})) AS n,
       avg(len(items)) AS avg_len, max(len(items))::INT AS max_len
FROM {table}"""
    for table in ("collision_transactions", "product_transactions", "baskets")
)

FIRST_N_SAMPLE = """
SELECT row_number() OVER (ORDER BY tid, revision) AS position, tid, revision, items
FROM baskets QUALIFY position <= 20000"""

COMPACT_TRANSACTIONS = f"""
WITH {BASKET_CTES},
reduced AS (
  SELECT rid, list(item ORDER BY item) AS kept FROM occ JOIN singles USING (item)
  WHERE freq >= {threshold(0.005)} GROUP BY rid)
SELECT coalesce(kept, []) AS items, count(*) AS weight
FROM tx LEFT JOIN reduced USING (rid) GROUP BY 1"""

PREPARE_RAW_FILES = f"""
WITH {_split_lines_sql("feature_lines")},
records AS (SELECT * FROM body WHERE len(fields) = len(names) AND fields != names),
texts AS (
  SELECT file_id, line_no, generate_subscripts(fields, 1) AS position, unnest(names) AS name,
         nullif(unnest(fields), '') AS text
  FROM records),
features AS (
  SELECT file_id, position FROM texts WHERE name NOT IN ('label', 'id', 'target')
  GROUP BY ALL HAVING bool_and(regexp_full_match(text, {_NUMBER}))),
cells AS (
  SELECT *, TRY_CAST(text AS DOUBLE) + 0.0 AS v FROM texts JOIN features USING (file_id, position)),
ranked AS (
  SELECT file_id, position, v, count(*) OVER (PARTITION BY file_id, position) AS n,
         row_number() OVER (PARTITION BY file_id, position ORDER BY v) AS place
  FROM cells WHERE NOT isnan(v)),
edges AS (
  SELECT DISTINCT file_id, position, v AS cut
  FROM ranked, range(1, 10) t(i) WHERE place = (i * n + 9) // 10),
tokens AS (
  SELECT file_id, line_no, position, name || '_q' || count(*) FILTER (v > cut) AS item
  FROM cells LEFT JOIN edges USING (file_id, position) GROUP BY file_id, line_no, position, name)
SELECT file_id, line_no, coalesce(list(item ORDER BY position) FILTER (item NOTNULL), []) AS items
FROM records LEFT JOIN tokens USING (file_id, line_no) GROUP BY file_id, line_no"""
