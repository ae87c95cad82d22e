-- One request per id: the first-received copy.
SELECT request_id, session_id, requested_at, received_at, title, n FROM (
  SELECT *, row_number() OVER (PARTITION BY request_id
                               ORDER BY received_at, requested_at, title NULLS FIRST, n NULLS FIRST) AS rn
  FROM title_requests)
WHERE rn = 1
