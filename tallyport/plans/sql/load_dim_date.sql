-- The months and years in use.
WITH lines AS (
    SELECT * FROM {{trimmed_lines}} WHERE is_month
), used AS (
    SELECT date_key FROM fact_trade
    UNION SELECT date_key FROM fact_tariff
    UNION SELECT date_key FROM fact_macro
    UNION SELECT period::INT FROM lines
    UNION SELECT period[:4]::INT * 100 FROM lines WHERE staging_file = 'core'
)
SELECT date_key, date_key // 100 AS calendar_year, (nullif(date_key % 100, 0) - 1) // 3
    + 1 AS quarter,
    nullif(date_key % 100, 0) AS month, if(month IS NULL, 'YEAR', 'MONTH') AS granularity,
    printf('%04d', calendar_year) || coalesce(printf('-%02d', month), '') AS date_label
FROM used
