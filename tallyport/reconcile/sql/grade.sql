-- The grade of home value v against mirror value m.
CASE WHEN v IS NULL THEN 'MISSING_VN_REPORTED'
    WHEN m IS NULL THEN 'MISSING_MIRROR'
    WHEN v = 0 OR 10 * abs(m - v) > 3 * abs(v) THEN 'HIGH'
    WHEN 10 * abs(m - v) > abs(v) THEN 'MODERATE'
    ELSE 'LOW' END
