-- Cells per grade by region and year, with all subtotals.
WITH graded AS (
    SELECT region, date_key // 100 AS calendar_year, {{grade}} AS grade
    FROM {{bilateral_cells}}
    JOIN dim_partner USING (partner_key)
    JOIN dim_commodity USING (commodity_key)
)
SELECT region, calendar_year, count(*) AS total_cells, count(*) FILTER (grade = 'LOW') AS low_count,
    count(*) FILTER (grade = 'MODERATE') AS moderate_count,
    count(*) FILTER (grade = 'HIGH') AS high_count,
    total_cells - low_count - moderate_count - high_count AS missing_count,
    (100 * low_count / total_cells)::DECIMAL(38, 12)::DECIMAL(5, 1) AS pct_low,
    grouping(region, calendar_year)::INT AS gs_id
FROM graded
GROUP BY CUBE (region, calendar_year)
HAVING count(*) > 0
