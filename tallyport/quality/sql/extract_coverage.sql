-- Lines and months of the home files in three breakdowns.
SELECT staging_file, breakdown, if(breakdown = 'FLOW_YEAR', flow_code, NULL) AS flow_code,
    if(breakdown = 'FLOW_YEAR', year, NULL) AS year, if(breakdown = 'CODE', hs6, NULL) AS hs6,
    count(*) AS row_count, count(DISTINCT period) FILTER (is_month) AS month_count
FROM (SELECT *, unnest(['FLOW_YEAR', 'CODE', 'TOTAL']) AS breakdown FROM {{trimmed_lines}})
WHERE staging_file IN ('core', 'bridge')
GROUP BY 1, 2, 3, 4, 5
