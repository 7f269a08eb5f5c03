-- Products traded, gained and lost, from a row per member, flow, year and product.
WITH reports AS (
    SELECT *, true AS is_loaded FROM fact_trade
    UNION ALL BY NAME SELECT *, false AS is_loaded FROM extra_trade
), traded AS (
    SELECT level,
        CASE level WHEN 'PARTNER' THEN partner_code WHEN 'REGION' THEN region END AS member,
        flow_key, if(is_yearly, date_key // 100, NULL)::INT AS calendar_year, commodity_key,
        bool_or(is_loaded) AS is_loaded
    FROM reports JOIN dim_partner USING (partner_key),
        (VALUES ('PARTNER'), ('REGION'), ('ALL')) AS levels(level),
        (VALUES (true), (false)) AS spans(is_yearly)
    WHERE perspective_key = 1 AND NOT is_aggregate
    GROUP BY ALL
), counted AS (
    SELECT level, member, flow_key, calendar_year, count(*) AS product_count,
        count(*) FILTER (NOT is_loaded) AS delivered_count,
        count(*) FILTER (last_seen IS DISTINCT FROM calendar_year - 1) AS gained,
        count(*) FILTER (next_seen IS DISTINCT FROM calendar_year + 1) AS leaving,
        count(*) FILTER (last_seen IS NULL) AS first_time
    FROM (
        SELECT *, lag(calendar_year) OVER years AS last_seen,
            lead(calendar_year) OVER years AS next_seen
        FROM traded
        WINDOW years AS (PARTITION BY level, member, flow_key, commodity_key ORDER BY calendar_year))
    GROUP BY ALL
)
SELECT c.* EXCLUDE (gained, leaving, first_time),
    if(c.calendar_year IS NULL, NULL, c.gained) AS gained_count,
    if(c.calendar_year IS NULL, NULL, coalesce(p.leaving, 0)) AS lost_count,
    if(c.calendar_year IS NULL, NULL, c.first_time) AS first_time_count
FROM counted c
LEFT JOIN counted p ON p.level = c.level AND p.member IS NOT DISTINCT FROM c.member
    AND p.flow_key = c.flow_key AND p.calendar_year = c.calendar_year - 1
