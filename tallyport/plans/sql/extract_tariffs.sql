-- The tariff staging file.
SELECT * EXCLUDE (request) FROM {{staged_rates}}
