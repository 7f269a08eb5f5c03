-- Both sides and the best estimate per month and flow, against the same month a year before.
WITH months AS (
    SELECT date_key, flow_key, count(*) AS cell_count, sum(vn_value) AS vn_value_usd,
        sum(mirror_value_raw) AS mirror_value_usd, sum(best_estimate_usd) AS best
    FROM {{best_estimate}}
    GROUP BY ALL
), shifted AS (
    SELECT date_key + 100 AS date_key, flow_key, best AS earlier FROM months
)
SELECT * EXCLUDE (best, earlier), best AS best_estimate_usd,
    (100 * (best - coalesce(vn_value_usd, 0)) / nullif(best, 0))::DECIMAL(38, 12)::DECIMAL(28, 2)
        AS estimated_pct,
    100 * (best - earlier) / nullif(earlier, 0) AS yoy_pct
FROM months LEFT JOIN shifted USING (date_key, flow_key)
