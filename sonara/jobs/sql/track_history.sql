-- Every state of each track with its period of validity.
WITH listings AS (
  SELECT row_id, track_id, track_name, artists AS artist, album_name AS album, popularity,
         CASE WHEN track_genre = 'r-n-b' THEN 'r&b' ELSE track_genre END AS genre, danceability, energy, key, loudness,
         mode, speechiness, acousticness, instrumentalness, liveness, valence, tempo, duration_ms, time_signature
  FROM track_listings
), by_track AS (
  SELECT * FROM listings QUALIFY row_number() OVER (PARTITION BY track_id ORDER BY row_id) = 1
), clean AS (
  SELECT * FROM by_track QUALIFY row_number() OVER (PARTITION BY track_name, artist ORDER BY row_id) = 1
), counting AS (
  SELECT * FROM (SELECT DISTINCT * FROM listing_updates)
  QUALIFY row_number() OVER (PARTITION BY track_id, crawled_at ORDER BY update_id DESC) = 1
), ended AS (
  SELECT *, lead(crawled_at) OVER (PARTITION BY track_id ORDER BY crawled_at) AS valid_to FROM counting
)
SELECT track_id, NULL::TIMESTAMP AS valid_from, (SELECT min(crawled_at) FROM counting u WHERE u.track_id = c.track_id) AS valid_to,
       track_name, artist, album, popularity, genre, danceability, energy, key, loudness, mode, speechiness, acousticness,
       instrumentalness, liveness, valence, tempo, duration_ms, time_signature
FROM clean c
UNION ALL
SELECT track_id, crawled_at, valid_to, track_name, artists, album_name, popularity,
       CASE WHEN track_genre = 'r-n-b' THEN 'r&b' ELSE track_genre END, danceability, energy, key, loudness, mode, speechiness,
       acousticness, instrumentalness, liveness, valence, tempo, duration_ms, time_signature
FROM ended WHERE action = 'upsert'
