-- The unpublished year's cells and value by source.
SELECT data_source_flag, count(*) AS cell_count,
    (100 * count(*) / sum(count(*)) OVER ())::DECIMAL(38, 12)::DECIMAL(5, 1) AS pct_share,
    (sum(best_estimate_usd) * 0.000001)::DECIMAL(28, 2) AS total_estimate_million_usd
FROM {{best_estimate}}
WHERE date_key // 100 = 2024
GROUP BY data_source_flag
