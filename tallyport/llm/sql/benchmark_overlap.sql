WITH texts AS (
    SELECT doc_id, NULL AS item_id, text FROM documents WHERE doc_id IS NOT NULL
    UNION ALL
    SELECT NULL, item_id::VARCHAR, text FROM benchmark WHERE item_id IS NOT NULL
), split AS MATERIALIZED (
    SELECT row_number() OVER () AS text_no, doc_id, item_id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS words
    FROM texts
), widths AS (
    SELECT DISTINCT least(len(words), 10) AS width
    FROM split
    WHERE item_id IS NOT NULL AND len(words) > 0
), tails AS (
    SELECT text_no, item_id, n_words, place, list(word) OVER (
        PARTITION BY text_no ORDER BY place ROWS BETWEEN CURRENT ROW AND 9 FOLLOWING) AS tail
    FROM (
        SELECT text_no, item_id, len(words) AS n_words, unnest(words) AS word,
            unnest(range(len(words))) AS place
        FROM split)
), windows AS (
    SELECT text_no, item_id, place, width, array_to_string(tail[1:width], ' ') AS phrase
    FROM tails JOIN widths ON len(tail) >= width
    WHERE item_id IS NULL OR width = least(n_words, 10)
), hits AS (
    SELECT d.text_no, i.item_id, i.text_no AS item_no, d.place, d.width,
        d.place - i.place AS diagonal,
        d.place - row_number() OVER (
            PARTITION BY d.text_no, i.text_no, d.place - i.place ORDER BY d.place) AS run
    FROM windows d JOIN windows i ON d.phrase = i.phrase
    WHERE d.item_id IS NULL AND i.item_id IS NOT NULL
), covered AS (
    SELECT text_no, count(DISTINCT word_no) AS n_hit, max(run_words) AS longest_match,
        list_sort(list(DISTINCT item_id)) AS items
    FROM (
        SELECT *, unnest(range(place, place + width)) AS word_no
        FROM (
            SELECT *, count(*) OVER (PARTITION BY text_no, item_no, diagonal, run) + width - 1
                AS run_words
            FROM hits))
    GROUP BY text_no
)
SELECT doc_id, len(words) AS n_words, coalesce(n_hit, 0) AS n_hit,
    coalesce(len(items), 0) AS n_items,
    sha256(coalesce(array_to_string(items, ','), '')) AS items_sha256,
    covered.text_no IS NOT NULL AS contaminated, coalesce(longest_match, 0) AS longest_match
FROM split LEFT JOIN covered ON split.text_no = covered.text_no
WHERE item_id IS NULL
