WITH clicked AS (
    SELECT DISTINCT session_id, click_product_id AS product_id FROM user_visit_action WHERE click_product_id > 0
), sizes AS (
    SELECT product_id, count(*) AS sessions FROM clicked GROUP BY product_id
), pairs AS (
    SELECT a.product_id, b.product_id AS related_product_id, count(*) AS shared_sessions
    FROM clicked a JOIN clicked b ON a.session_id = b.session_id AND a.product_id <> b.product_id
    GROUP BY ALL
), tied AS (
    SELECT p.*, p.shared_sessions / (s.sessions + r.sessions - p.shared_sessions) AS similarity
    FROM pairs p JOIN sizes s USING (product_id) JOIN sizes r ON r.product_id = p.related_product_id
)
SELECT product_id, related_product_id, shared_sessions, similarity,
       CAST(row_number() OVER (PARTITION BY product_id ORDER BY similarity DESC, related_product_id) AS INTEGER) AS rank
FROM tied
QUALIFY rank <= 10
