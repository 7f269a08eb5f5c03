-- The size and control total of each table after a refresh. In the inner query, the loaded tables
-- take the names of the stored ones, so that the later stages read what the earlier ones left.
WITH partners AS MATERIALIZED {{refreshed_partners}},
    commodities AS MATERIALIZED {{refreshed_commodities}},
    trade AS MATERIALIZED {{merged_trade}}
SELECT table_name, row_count, control_total::DECIMAL(38, 3) AS control_total
FROM (
    WITH dim_partner AS (FROM partners), dim_commodity AS (FROM commodities),
        fact_trade AS (FROM trade), tariffs AS {{load_fact_tariff}}, macro AS {{load_fact_macro}}
    SELECT 'dim_partner', count(*), NULL FROM dim_partner
    UNION ALL SELECT 'dim_commodity', count(*), NULL FROM dim_commodity
    UNION ALL SELECT 'dim_date', count(*), NULL FROM (
        SELECT date_key FROM {{load_dim_date}}
        UNION SELECT date_key FROM tariffs
        UNION SELECT date_key FROM macro)
    UNION ALL SELECT 'dim_audit', count(*) + 2, NULL FROM {{landed_batches}}
    UNION ALL SELECT 'fact_trade', count(*), sum(primary_value_usd) FILTER (perspective_key = 1)
        FROM fact_trade
    UNION ALL SELECT 'fact_tariff', count(*), sum(total_lines)::BIGINT FROM tariffs
    UNION ALL SELECT 'fact_macro', count(*), NULL FROM macro
    UNION ALL SELECT 'mart_reconciliation', count(*), sum(abs_diff_usd) FROM {{mart_reconciliation}}
    UNION ALL SELECT 'mart_trade_summary', count(*),
        sum(primary_value_usd) FILTER (perspective_key = 1) FROM {{mart_trade_summary}}
    UNION ALL SELECT 'mart_trade_balance', count(*), sum(trade_balance_usd)
        FROM {{mart_trade_balance}}
    UNION ALL SELECT 'mart_hhi_yearly', count(*), NULL FROM {{mart_hhi_yearly}}
) AS sizes (table_name, row_count, control_total)
