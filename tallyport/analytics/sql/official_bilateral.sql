-- Home's reports on partner countries, with the partner's attributes.
SELECT * FROM {{official_reports}} JOIN dim_partner USING (partner_key) WHERE NOT is_aggregate
