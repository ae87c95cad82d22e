-- Track count, data column count and distinct genres of the clean catalogue.
WITH by_id AS (
  SELECT * FROM track_listings WHERE row_id IN (SELECT min(row_id) FROM track_listings GROUP BY track_id)
), clean AS (
  SELECT *, CASE WHEN track_genre = 'r-n-b' THEN 'r&b' ELSE track_genre END AS genre
  FROM by_id WHERE row_id IN (SELECT min(row_id) FROM by_id GROUP BY track_name, artists)
)
SELECT count(*)::BIGINT AS tracks, 19::INTEGER AS columns, count(DISTINCT genre)::BIGINT AS genres FROM clean
