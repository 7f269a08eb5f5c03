-- Every partner's name and status in each month, and the version that the month belongs to.
WITH observed AS (
    SELECT trim(partner_code, ' ') AS partner_code, trim(period, ' ')::INT AS month,
        arg_max(trim(partner_name, ' '), (delivery, line_id)) AS name
    FROM (
        SELECT 1 AS delivery, * FROM trade_landing
        UNION ALL SELECT 2, * FROM trade_landing_next)
    WHERE staging_file = 'core' AND trim(partner_name, ' ') <> ''
        AND regexp_full_match(trim(period, ' '), '[0-9]{4}(0[1-9]|1[0-2])')
    GROUP BY 1, 2
), preferred AS (
    SELECT partner_key, min(date_key) AS since
    FROM fact_tariff
    WHERE combo_code = 'VN_IMPORT_PREF' AND tariff_type_key = 2
    GROUP BY partner_key
), states AS (
    SELECT p.partner_key, (y * 100 + m)::INT AS month_key,
        coalesce(arg_max(name, month) FILTER (month <= y * 100 + m), arg_min(name, month),
            any_value(p.partner_name)) AS name_then,
        coalesce(any_value(since) <= y * 100, false) AS preferential
    FROM dim_partner p
    CROSS JOIN range(2015, 2025) AS years(y)
    CROSS JOIN range(1, 13) AS months(m)
    LEFT JOIN observed USING (partner_code)
    LEFT JOIN preferred USING (partner_key)
    GROUP BY p.partner_key, y, m
), numbered AS (
    SELECT *, (sum(is_change::INT) OVER (PARTITION BY partner_key ORDER BY month_key))::INT AS version
    FROM (
        SELECT *, (name_then, preferential) IS DISTINCT FROM
            lag((name_then, preferential)) OVER (PARTITION BY partner_key ORDER BY month_key)
            AS is_change
        FROM states)
)
SELECT partner_key, month_key, version, name_then AS partner_name, preferential,
    min(month_key) OVER run AS valid_from, max(month_key) OVER run AS valid_to,
    max(month_key) OVER run = 202412 AS is_current
FROM numbered
WINDOW run AS (PARTITION BY partner_key, version)
