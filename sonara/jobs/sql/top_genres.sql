-- The twenty most frequent genres of the clean catalogue.
WITH by_id AS (
  SELECT * FROM track_listings WHERE row_id IN (SELECT min(row_id) FROM track_listings GROUP BY track_id)
), clean AS (
  SELECT CASE WHEN track_genre = 'r-n-b' THEN 'r&b' ELSE track_genre END AS genre
  FROM by_id WHERE row_id IN (SELECT min(row_id) FROM by_id GROUP BY track_name, artists)
), counts AS (
  SELECT genre, count(*)::BIGINT AS tracks FROM clean WHERE genre IS NOT NULL GROUP BY genre
)
SELECT row_number() OVER (ORDER BY tracks DESC, genre)::BIGINT AS rank, genre, tracks
FROM counts ORDER BY tracks DESC, genre LIMIT 20
