-- The graded cells once all landed lines have arrived.
WITH cells AS (
    SELECT try_cast(period AS INT) AS date_key, counterparty, code,
        if((flow_code = 'X') <> (staging_file = 'mirror'), 'X', 'M') AS home_flow,
        max(primary_value_usd) FILTER (staging_file <> 'mirror')::DECIMAL(28, 3) AS v,
        max(primary_value_usd) FILTER (staging_file = 'mirror')::DECIMAL(28, 3) AS m
    FROM {{winning_lines}}
    WHERE staging_file = 'mirror' OR partner_code <> '0'
    GROUP BY ALL
)
SELECT date_key, counterparty AS partner_code, code AS hs6, home_flow AS flow_code, v AS vn_value,
    m AS mirror_value, {{grade}} AS discrepancy_level
FROM cells
