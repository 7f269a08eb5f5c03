-- Every candidate rule of every table, counted without pruning. Column '' stands for none.
WITH documents AS (
    SELECT 'fact_trade' AS table_name, to_json(t) AS document
    FROM (
        SELECT * EXCLUDE (primary_value_usd, net_wgt_kg, qty, fob_value_usd, cif_value_usd)
        FROM fact_trade) t
    UNION ALL SELECT 'fact_tariff', to_json(t)
    FROM (SELECT * EXCLUDE (ad_valorem_pct, min_rate, max_rate) FROM fact_tariff) t
    UNION ALL SELECT 'fact_macro', to_json(t) FROM (SELECT * EXCLUDE (value) FROM fact_macro) t
    UNION ALL SELECT 'dim_partner', to_json(t) FROM dim_partner t
    UNION ALL SELECT 'dim_commodity', to_json(t)
    FROM (SELECT * EXCLUDE (split_from) FROM dim_commodity) t
), fields AS MATERIALIZED (
    SELECT table_name, row_no, name,
        dense_rank() OVER (PARTITION BY table_name ORDER BY name)::INT AS place,
        dense_rank() OVER (PARTITION BY table_name, name ORDER BY value)::INT AS code
    FROM (
        SELECT table_name, row_no, unnest([''] || json_keys(document)) AS name,
            unnest([''] || json_extract_string(document, '$.*')) AS value
        FROM (SELECT *, row_number() OVER () AS row_no FROM documents))
), names AS (
    SELECT DISTINCT table_name, name, place FROM fields
), candidates AS MATERIALIZED (
    SELECT row_number() OVER () AS rule_no, table_name, a.place AS i, b.place AS j, d.place AS k,
        list_filter([a.name, b.name], lambda name: name <> '') AS columns, d.name AS dependent
    FROM names a JOIN names b USING (table_name) JOIN names d USING (table_name)
    WHERE (a.name < b.name OR b.name = '' AND a.name = '') AND d.name NOT IN ('', a.name, b.name)
), holding AS MATERIALIZED (
    SELECT rule_no, sum(size)::BIGINT AS row_count, sum(size - commonest)::BIGINT AS violation_rows,
        max(size) = 1 AS is_key
    FROM (
        SELECT rule_no, x, y, sum(n) AS size, max(n) AS commonest
        FROM (
            SELECT rule_no, codes[i] AS x, codes[j] AS y, codes[k] AS z, count(*) AS n
            FROM (
                SELECT table_name, list(code ORDER BY place) AS codes
                FROM fields GROUP BY table_name, row_no)
            JOIN candidates USING (table_name)
            GROUP BY ALL)
        GROUP BY ALL)
    GROUP BY rule_no
    HAVING 100 * violation_rows <= row_count
), rules AS (
    SELECT * FROM holding JOIN candidates USING (rule_no)
)
SELECT table_name, coalesce(array_to_string(columns, ','), '') AS determinant, dependent, row_count,
    violation_rows, is_key
FROM rules r
WHERE NOT EXISTS (
    SELECT 1 FROM rules smaller
    WHERE smaller.table_name = r.table_name AND smaller.dependent = r.dependent
        AND len(smaller.columns) < len(r.columns) AND list_has_all(r.columns, smaller.columns))
