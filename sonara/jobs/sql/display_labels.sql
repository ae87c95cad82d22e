-- Sorted distinct 'title — artist' labels of the model rows, each with its first row.
WITH by_id AS (
  SELECT * FROM track_listings WHERE row_id IN (SELECT min(row_id) FROM track_listings GROUP BY track_id)
), clean AS (
  SELECT * FROM by_id WHERE row_id IN (SELECT min(row_id) FROM by_id GROUP BY track_name, artists)
), model AS (
  SELECT row_id, track_name, artists FROM clean
  WHERE popularity IS NOT NULL AND danceability IS NOT NULL AND energy IS NOT NULL AND loudness IS NOT NULL
    AND "mode" IS NOT NULL AND speechiness IS NOT NULL AND instrumentalness IS NOT NULL
    AND liveness IS NOT NULL AND valence IS NOT NULL AND duration_ms IS NOT NULL
    AND time_signature IS NOT NULL AND tempo IS NOT NULL AND "key" IS NOT NULL
), labels AS (
  SELECT track_name || '  —  ' || artists AS label, min(row_id) AS row_id
  FROM model WHERE track_name IS NOT NULL AND artists IS NOT NULL GROUP BY 1
)
SELECT (row_number() OVER (ORDER BY label COLLATE "binary") - 1)::BIGINT AS position, label, row_id FROM labels
