-- The change to the nearest later year with data.
SELECT calendar_year, partner_name, flow_key, total AS current_value_usd,
    later AS next_year_value_usd, later - total AS change_to_next_year
FROM {{partner_years}}
