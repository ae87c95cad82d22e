-- Distinct track ids sharing one non-null (title, artist credit).
WITH by_id AS (
  SELECT * FROM track_listings WHERE row_id IN (SELECT min(row_id) FROM track_listings GROUP BY track_id)
)
SELECT track_name, artists AS artist, count(*)::BIGINT AS track_ids, min(row_id) AS kept_row_id,
       (count(*) - 1)::BIGINT AS removed
FROM by_id WHERE track_name IS NOT NULL AND artists IS NOT NULL
GROUP BY track_name, artists HAVING count(*) >= 2
