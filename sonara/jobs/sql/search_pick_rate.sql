-- Daily searches, picked searches and pick rate (UTC days).
WITH s AS (
  SELECT search_id, min(searched_at) AS t, max(CASE WHEN picked_row_id IS NOT NULL THEN 1 ELSE 0 END) AS p
  FROM label_searches GROUP BY search_id
)
SELECT CAST(timezone('UTC', t) AS DATE) AS day, count(*)::BIGINT AS searches, sum(p)::BIGINT AS picked,
       sum(p) / count(*) AS rate
FROM s GROUP BY 1
