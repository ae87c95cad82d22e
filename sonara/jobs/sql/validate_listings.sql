-- Quarantined listings with their reasons.
WITH r AS (
  SELECT row_id,
         (popularity IS NULL OR danceability IS NULL OR energy IS NULL OR "key" IS NULL OR loudness IS NULL
          OR "mode" IS NULL OR speechiness IS NULL OR acousticness IS NULL OR instrumentalness IS NULL
          OR liveness IS NULL OR valence IS NULL OR tempo IS NULL OR duration_ms IS NULL
          OR time_signature IS NULL) AS null_feature,
         (coalesce(danceability < 0 OR danceability > 1, false) OR coalesce(energy < 0 OR energy > 1, false)
          OR coalesce(speechiness < 0 OR speechiness > 1, false)
          OR coalesce(instrumentalness < 0 OR instrumentalness > 1, false)
          OR coalesce(liveness < 0 OR liveness > 1, false) OR coalesce(valence < 0 OR valence > 1, false)
          OR coalesce("key" < 0 OR "key" > 11, false)) AS out_of_range
  FROM track_listings
)
SELECT row_id, 'null_feature' AS reason FROM r WHERE null_feature
UNION ALL SELECT row_id, 'out_of_range' FROM r WHERE out_of_range
