-- Outcome of every delivered update row.
WITH u AS (SELECT DISTINCT * FROM listing_updates),
cat AS (
  SELECT DISTINCT track_id FROM (
    SELECT * FROM (SELECT * FROM track_listings
                   WHERE row_id IN (SELECT min(row_id) FROM track_listings GROUP BY track_id))
    WHERE row_id IN (SELECT min(row_id) FROM (SELECT * FROM track_listings WHERE row_id IN
                     (SELECT min(row_id) FROM track_listings GROUP BY track_id)) GROUP BY track_name, artists))
), d AS (
  SELECT track_id, arg_max(action, (crawled_at, update_id)) AS action FROM u GROUP BY track_id
), o AS (
  SELECT CASE WHEN d.action = 'upsert' AND cat.track_id IS NULL THEN 'inserted'
              WHEN d.action = 'upsert' THEN 'updated'
              WHEN cat.track_id IS NULL THEN 'delete_missing' ELSE 'deleted' END AS outcome, count(*) AS n
  FROM d LEFT JOIN cat USING (track_id) GROUP BY 1
), names(outcome) AS (VALUES ('inserted'), ('updated'), ('deleted'), ('delete_missing'), ('superseded'), ('duplicate'))
SELECT names.outcome, CAST(CASE names.outcome
    WHEN 'duplicate' THEN (SELECT count(*) FROM listing_updates) - (SELECT count(*) FROM u)
    WHEN 'superseded' THEN (SELECT count(*) FROM u) - (SELECT count(*) FROM d)
    ELSE coalesce(o.n, 0) END AS BIGINT) AS rows
FROM names LEFT JOIN o USING (outcome)
