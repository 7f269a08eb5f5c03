-- The preference margin per year, partner and product.
SELECT calendar_year, partner_code, partner_name, hs6, mfn_pct, pref_pct, gap_pct
FROM {{tariff_margins}} JOIN dim_partner USING (partner_key) JOIN dim_commodity
    USING (commodity_key)
