-- The latest period of each source and partner.
SELECT source_name, partner_key, max(date_key) AS latest_date_key,
    2024 - latest_date_key // 100 AS lag_years,
    count(*) FILTER (date_key // 100 = 2024) AS target_year_rows,
    target_year_rows > 0 AS has_target_year
FROM {{stored_figures}}
GROUP BY source_name, ROLLUP (partner_key)
