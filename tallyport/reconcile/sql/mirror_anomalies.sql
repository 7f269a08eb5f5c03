-- The months whose log ratio has a modified z-score beyond 3.5 within its lane.
WITH pairs AS (
    SELECT date_key, partner_key, commodity_key, flow_key, v AS vn_value, m AS mirror_value,
        ln(m / v) AS log_ratio
    FROM {{bilateral_cells}}
    WHERE v > 0 AND m > 0
), lanes AS (
    SELECT partner_key, commodity_key, flow_key, median(log_ratio) AS lane_median,
        mad(log_ratio) AS spread
    FROM pairs
    GROUP BY ALL
    HAVING count(*) >= 12 AND spread >= 0.000001
)
SELECT * EXCLUDE (spread), 0.6745 * (log_ratio - lane_median) / spread AS score
FROM pairs JOIN lanes USING (partner_key, commodity_key, flow_key)
WHERE abs(score) > 3.5
