WITH texts AS (
    SELECT doc_id, coalesce(source, '') AS part, coalesce(text, '') AS body,
        regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+') AS words
    FROM documents
    WHERE doc_id IS NOT NULL
), verdicts AS (
    SELECT part,
        concat(
            CASE WHEN len(words) < 50 THEN 'A' END,
            CASE WHEN 100 * len(list_distinct(words)) < 65 * len(words) THEN 'B' END,
            CASE WHEN 100 * len(regexp_extract_all(body, '[A-Z]')) > 5 * length(body) THEN 'C' END,
            CASE WHEN regexp_matches(body, '[#$%&*|]') THEN 'D' END,
            CASE WHEN doc_id > min(doc_id) OVER (PARTITION BY body) THEN 'E' END
        ) AS failed,
        doc_id IN (SELECT doc_id FROM labels WHERE quality = 1) AS is_good,
        doc_id IN (SELECT doc_id FROM labels WHERE toxic = 1) AS is_toxic
    FROM texts
), letters AS (
    SELECT unnest(['A', 'B', 'C', 'D', 'E']) AS letter
), orders AS (
    SELECT a.letter || b.letter || c.letter || d.letter || e.letter AS filter_order
    FROM letters a, letters b, letters c, letters d, letters e
    WHERE len(list_distinct([a.letter, b.letter, c.letter, d.letter, e.letter])) = 5
), fates AS (
    SELECT *, substring(filter_order, step, 1) AS letter, contains(failed, letter) AS fails,
        regexp_matches(failed, '[_' || left(filter_order, step - 1) || ']') AS went_earlier
    FROM (SELECT *, count(*) AS n FROM verdicts GROUP BY part, failed, is_good, is_toxic),
        orders, range(1, 6) AS steps(step)
), counts AS (
    SELECT part, filter_order, step::INT AS step, letter,
        sum(if(fails OR went_earlier, 0, n))::BIGINT AS kept,
        sum(if(fails AND NOT went_earlier, n, 0))::BIGINT AS removed,
        sum(if(fails AND went_earlier, n, 0))::BIGINT AS redundant,
        sum(if(failed = letter, n, 0))::BIGINT AS unique_fails,
        sum(if(fails AND NOT went_earlier AND is_good, n, 0))::BIGINT AS good_lost,
        sum(if(fails AND NOT went_earlier AND is_toxic, n, 0))::BIGINT AS toxic_lost
    FROM fates
    GROUP BY part, filter_order, step, letter
)
SELECT * EXCLUDE (letter), (sum(removed) OVER (PARTITION BY part, letter))::BIGINT AS shapley,
    letter AS "filter"
FROM counts
