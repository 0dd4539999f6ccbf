-- The 20 most searched keywords.
WITH counts AS (
    SELECT lower(trim(search_keyword)) AS keyword, CAST(count(*) AS BIGINT) AS search_count
    FROM user_visit_action
    WHERE search_keyword IS NOT NULL AND trim(search_keyword) <> ''
    GROUP BY 1
)
SELECT keyword, search_count, CAST(row_number() OVER (ORDER BY search_count DESC, keyword) AS INTEGER) AS rank
FROM counts ORDER BY rank LIMIT 20
