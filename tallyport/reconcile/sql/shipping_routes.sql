-- The route to each sub-region that has one.
SELECT 'INTRA_ASIA' AS route,
    unnest(['South-East Asia', 'North-East Asia', 'South Asia']) AS sub_region
UNION ALL
SELECT 'TRANS_PACIFIC', unnest(['North America', 'South America'])
UNION ALL
SELECT 'ASIA_EUROPE', unnest(['West Europe', 'East Europe', 'North Europe', 'South Europe'])
