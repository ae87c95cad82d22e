-- The first 3,000 model rows in hash order.
WITH by_id AS (
  SELECT * FROM track_listings WHERE row_id IN (SELECT min(row_id) FROM track_listings GROUP BY track_id)
), clean AS (
  SELECT * FROM by_id WHERE row_id IN (SELECT min(row_id) FROM by_id GROUP BY track_name, artists)
), model AS (
  SELECT row_id FROM clean
  WHERE popularity IS NOT NULL AND danceability IS NOT NULL AND energy IS NOT NULL AND loudness IS NOT NULL
    AND "mode" IS NOT NULL AND speechiness IS NOT NULL AND instrumentalness IS NOT NULL
    AND liveness IS NOT NULL AND valence IS NOT NULL AND duration_ms IS NOT NULL
    AND time_signature IS NOT NULL AND tempo IS NOT NULL AND "key" IS NOT NULL
)
SELECT row_id, (row_number() OVER (ORDER BY md5('42:' || CAST(row_id AS VARCHAR)), row_id) - 1)::INTEGER AS position
FROM model QUALIFY position < 3000
