-- Each year's cells by which sides reported them.
SELECT date_key // 100 AS calendar_year, count(*) AS total_cells,
    count(vn_value + mirror_value_raw) AS both_available,
    count(*) - count(mirror_value_raw) AS vn_only, count(*) - count(vn_value) AS mirror_estimated,
    (100 * count(vn_value) / count(*))::DECIMAL(38, 12)::DECIMAL(5, 1) AS vn_coverage_pct,
    100.0 AS total_coverage_pct
FROM {{best_estimate}}
GROUP BY calendar_year
