-- Cells and values per year, partner and grade, from the latest raw files alone.
WITH winners AS (
    SELECT * FROM {{loadable_records}}
    WHERE is_latest
    QUALIFY row_number() OVER (
        PARTITION BY kind = 'mir', period, counterparty, code, flow_code
        ORDER BY kind = 'vnbr' DESC, saved_at DESC, file_id DESC, position DESC) = 1
), cells AS (
    SELECT year, period, counterparty, code, (flow_code = 'X') <> (kind = 'mir') AS is_export,
        max(primary_value_usd) FILTER (kind <> 'mir')::DECIMAL(28, 3) AS v,
        max(primary_value_usd) FILTER (kind = 'mir')::DECIMAL(28, 3) AS m
    FROM winners WHERE kind = 'mir' OR counterparty <> '0'
    GROUP BY ALL
)
SELECT year AS calendar_year, counterparty AS partner_code, {{grade}} AS discrepancy_level,
    count(*) AS cell_count, sum(v) AS vn_value_usd, sum(m) AS mirror_value_usd
FROM cells
GROUP BY ALL
