-- Yearly trade beside home's GDP and exchange rate.
WITH home AS (
    SELECT date_key // 100 AS year, indicator_key, value
    FROM fact_macro JOIN dim_partner USING (partner_key)
    WHERE partner_code = '704'
), years AS (
    SELECT calendar_year,
        (sum(if(flow_key = 1, usd, 0)) * 0.000001)::DECIMAL(28, 2) AS export_mil_usd,
        (sum(if(flow_key = 2, usd, 0)) * 0.000001)::DECIMAL(28, 2) AS import_mil_usd,
        (SELECT value FROM home WHERE year = calendar_year AND indicator_key = 1)
            AS gdp_current_usd,
        (SELECT value FROM home WHERE year = calendar_year AND indicator_key = 4) AS exchange_rate
    FROM {{official_reports}}
    GROUP BY calendar_year
)
SELECT y.*, e.export_mil_usd AS prev_export, e.gdp_current_usd AS prev_gdp
FROM years y ASOF LEFT JOIN years e ON e.calendar_year < y.calendar_year
