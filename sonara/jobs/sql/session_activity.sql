-- Searches, picks, requests and event span per session.
WITH s AS (
  SELECT session_id, search_id, max(CASE WHEN picked_row_id IS NOT NULL THEN 1 ELSE 0 END) AS picked,
         min(searched_at) AS t0, max(searched_at) AS t1
  FROM label_searches GROUP BY session_id, search_id
), r AS (
  SELECT session_id, request_id, min(requested_at) AS t0, max(requested_at) AS t1
  FROM title_requests GROUP BY session_id, request_id
), u AS (
  SELECT session_id, 1 AS searches, picked AS picks, 0 AS requests, t0, t1 FROM s
  UNION ALL SELECT session_id, 0, 0, 1, t0, t1 FROM r
)
SELECT session_id, sum(searches)::BIGINT AS searches, sum(picks)::BIGINT AS picks,
       sum(requests)::BIGINT AS requests, min(t0) AS first_at, max(t1) AS last_at
FROM u GROUP BY session_id
