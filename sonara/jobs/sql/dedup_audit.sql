-- Rows kept and removed by each dedup step.
WITH by_id AS (
  SELECT * FROM track_listings WHERE row_id IN (SELECT min(row_id) FROM track_listings GROUP BY track_id)
), by_name AS (
  SELECT * FROM by_id WHERE row_id IN (SELECT min(row_id) FROM by_id GROUP BY track_name, artists)
), c AS (
  SELECT (SELECT count(*) FROM track_listings) AS raw, (SELECT count(*) FROM by_id) AS ids,
         (SELECT count(*) FROM by_name) AS names
)
SELECT 'raw' AS step, raw AS kept, 0::BIGINT AS removed FROM c
UNION ALL SELECT 'by_track_id', ids, raw - ids FROM c
UNION ALL SELECT 'by_name_artist', names, ids - names FROM c
