-- Growth on the nearest earlier year with data, divided as whole thousandths to be exact.
WITH units AS (
    SELECT *, ((total - earlier) * 1000)::HUGEINT AS gain,
        nullif(earlier * 1000, 0)::HUGEINT AS base
    FROM {{partner_years}}
)
SELECT calendar_year, partner_name, flow_key, total AS total_value_usd, earlier AS prev_year_value,
    (sign(gain) * sign(base) * ((20000 * abs(gain) + abs(base)) // (2 * abs(base))))::DECIMAL(28, 0)
        * 0.01 AS yoy_growth_pct
FROM units
