-- All months of each lane with a best estimate, and which of the known ones are held out.
WITH known AS (
    SELECT * FROM {{best_estimate}} WHERE date_key BETWEEN 201501 AND 202412
), calendar AS (
    SELECT (y * 100 + m)::INT AS date_key, lanes.*
    FROM (SELECT DISTINCT partner_key, commodity_key, flow_key FROM known) AS lanes,
        range(2015, 2025) AS years(y), range(1, 13) AS months(m)
)
SELECT date_key, partner_key, commodity_key, flow_key,
    coalesce(data_source_flag, 'MODEL_ESTIMATED') AS data_source_flag,
    best_estimate_usd AS known_usd, known_usd IS NULL AS is_estimated,
    known_usd IS NOT NULL AND (date_key + partner_key + commodity_key) % 7 = 0 AS is_held_out
FROM calendar LEFT JOIN known USING (date_key, partner_key, commodity_key, flow_key)
