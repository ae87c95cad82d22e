-- The clean catalogue: conformed listings, genre recoded, first row per track id, then per (title, artist).
WITH conformed AS (
  SELECT row_id, track_id, track_name, artists AS artist, album_name AS album, popularity,
         CASE WHEN track_genre = 'r-n-b' THEN 'r&b' ELSE track_genre END AS genre,
         danceability, energy, "key", loudness, "mode", speechiness, acousticness, instrumentalness,
         liveness, valence, tempo, duration_ms, time_signature
  FROM track_listings
), by_id AS (
  SELECT * FROM conformed WHERE row_id IN (SELECT min(row_id) FROM conformed GROUP BY track_id)
)
SELECT * FROM by_id WHERE row_id IN (SELECT min(row_id) FROM by_id GROUP BY track_name, artist)
