-- One verdict per task, and the worst of them.
WITH trade AS {{validate_trade_anchors}}, counts (task, check_count, passed_count, failed) AS (
    SELECT 'home_extract', count(*), count(*) FILTER (status = 'MATCH'), 0
        FROM trade WHERE side = 'HOME'
    UNION ALL SELECT 'mirror_extract', count(*), count(*) FILTER (status = 'MATCH'), 0
        FROM trade WHERE side = 'MIRROR'
    UNION ALL SELECT 'tariff_extract', count(*), count(*) FILTER (status = 'MATCH'), 0
        FROM {{validate_tariff_anchors}}
    UNION ALL SELECT 'macro_extract', count(*), count(*) FILTER (status = 'MATCH'), 0
        FROM {{validate_macro_revisions}}
    UNION ALL SELECT 'annual_check', count(*), count(*) FILTER (status = 'MATCH'), 0
        FROM {{annual_vs_monthly}}
    UNION ALL SELECT 'coverage', count(*), count(*) FILTER (severity = 'PASS'),
        count(*) FILTER (severity = 'FAIL') FROM {{coverage_audit}}
), tasks AS (
    SELECT * EXCLUDE (failed), CASE WHEN check_count = 0 OR failed > 0 THEN 'FAIL'
        WHEN task = 'annual_check' OR passed_count = check_count
            THEN 'PASS' ELSE 'WARN' END AS verdict
    FROM counts
)
SELECT * FROM tasks
UNION ALL
SELECT 'overall', sum(check_count)::BIGINT, sum(passed_count)::BIGINT,
    arg_max(verdict, list_position(['PASS', 'WARN', 'FAIL'], verdict))
FROM tasks
