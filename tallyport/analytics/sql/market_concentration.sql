-- HHI and CR4 from each market's sorted list of partner totals.
WITH markets AS (
    SELECT calendar_year, flow_key, nullif(sum(total), 0) AS whole,
        list(total ORDER BY total DESC) AS totals
    FROM {{partner_years}}
    GROUP BY ALL
), measures AS (
    SELECT *, list_sum([(100 * t / whole) ^ 2 FOR t IN totals])::DECIMAL(38, 9) AS hhi,
        (100 * list_sum([t FOR t IN totals IF t >= totals[:4][-1]]) / whole)::DECIMAL(38, 12) AS cr4
    FROM markets
)
SELECT calendar_year, flow_key, hhi::DECIMAL(28, 0) AS hhi_index,
    if(hhi < 1500, 'DISPERSED', if(hhi <= 2500, 'MODERATE', 'HIGH')) AS hhi_interpretation,
    cr4::DECIMAL(28, 2) AS cr4_pct,
    if(cr4 > 80, 'VERY_CONCENTRATED', if(cr4 > 60, 'CONCENTRATED', 'DISPERSED'))
        AS cr4_interpretation
FROM measures
