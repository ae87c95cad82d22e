-- Tracks listed under two or more distinct genres.
WITH l AS (
  SELECT row_id, track_id, CASE WHEN track_genre = 'r-n-b' THEN 'r&b' ELSE track_genre END AS genre
  FROM track_listings
), g AS (
  SELECT track_id, count(*)::BIGINT AS listings,
         list_sort(list(DISTINCT genre) FILTER (WHERE genre IS NOT NULL)) AS genres,
         arg_min(genre, row_id) AS kept_genre
  FROM l GROUP BY track_id
)
SELECT * FROM g WHERE len(genres) >= 2
