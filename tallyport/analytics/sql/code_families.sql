-- Families by transitive closure of the links between codes.
WITH RECURSIVE stated AS (
    SELECT hs6 AS a, unnest(list_concat([old_hs6], split_from)) AS b FROM dim_commodity
), links AS (
    SELECT a, b FROM stated UNION SELECT b, a FROM stated
), reach (hs6, code) AS (
    SELECT hs6, hs6 FROM dim_commodity
    UNION
    SELECT hs6, b FROM reach JOIN links ON a = code
), world AS (
    SELECT commodity_key, sum(primary_value_usd) AS usd
    FROM fact_trade WHERE perspective_key = 1 AND partner_code_src = '0'
    GROUP BY ALL
)
SELECT reach.hs6, min(code) AS family_code, count(*) AS family_size,
    coalesce(sum(usd), 0) AS family_world_usd
FROM reach JOIN dim_commodity c ON c.hs6 = code LEFT JOIN world USING (commodity_key)
GROUP BY reach.hs6
