"""Music-track preset: column roles, recodes and cluster naming rules.

The operators are column-agnostic; this module says which columns of a track
catalogue play which role.
"""

from __future__ import annotations

# Raw export column -> catalogue column, in catalogue order.  Columns missing
# from the input are skipped; columns not listed (such as ``explicit``) are
# dropped.
CONFORM_MAP = [
    ("track_id", "track_id"),
    ("track_name", "track_name"),
    ("artists", "artist"),
    ("album_name", "album"),
    ("popularity", "popularity"),
    ("track_genre", "genre"),
    ("danceability", "danceability"),
    ("energy", "energy"),
    ("key", "key"),
    ("loudness", "loudness"),
    ("mode", "mode"),
    ("speechiness", "speechiness"),
    ("acousticness", "acousticness"),
    ("instrumentalness", "instrumentalness"),
    ("liveness", "liveness"),
    ("valence", "valence"),
    ("tempo", "tempo"),
    ("duration_ms", "duration_ms"),
    ("time_signature", "time_signature"),
]

# Whole-value genre recodes.
GENRE_RECODE = {"r-n-b": "r&b"}

ID = "track_id"
ORDER = "row_id"
TITLE = "track_name"
ARTIST = "artist"
CATEGORY = "genre"

# Dedup keys, applied in this order: one row per track id, then one per
# (title, artist credit).
DEDUP_KEYS = [["track_id"], ["track_name", "artist"]]

# The fourteen profiled features.
PROFILED = ["popularity", "danceability", "energy", "key", "loudness", "mode",
            "speechiness", "acousticness", "instrumentalness", "liveness", "valence",
            "tempo", "duration_ms", "time_signature"]

# The twelve features z-scored in the scaled table (tempo and key stay raw).
SCALED = ["popularity", "danceability", "energy", "loudness", "mode", "speechiness",
          "acousticness", "instrumentalness", "liveness", "valence", "duration_ms",
          "time_signature"]

# Distance features: eleven z-scored ones, then two kept in raw units.
# acousticness is left out as redundant with energy.
DISTANCE_SCALED = ["popularity", "danceability", "energy", "loudness", "mode",
                   "speechiness", "instrumentalness", "liveness", "valence",
                   "duration_ms", "time_signature"]
DISTANCE_RAW = ["tempo", "key"]
DISTANCE = DISTANCE_SCALED + DISTANCE_RAW

# Features in [0, 1] compared between a track and its recommendations.
COMPARISON = ["danceability", "energy", "valence", "speechiness", "instrumentalness",
              "liveness"]

# Features whose ranks among clusters drive the cluster names.
RANKED = ["energy", "danceability", "valence", "tempo", "speechiness", "instrumentalness",
          "loudness"]

# Value ranges checked at validation: unit-range features and the pitch class.
UNIT_RANGE = ["danceability", "energy", "speechiness", "instrumentalness", "liveness",
              "valence"]
KEY_RANGE = ("key", 0, 11)

# Cluster naming rules, first match wins.  Each rule is (name, condition) where
# the condition is a SQL expression over rank columns ``r_<feature>``, the
# cluster count ``n``, ``high``, ``low``, ``h = floor(n / 2)``, the cluster's
# mean ``m_instrumentalness`` and the unweighted mean of the cluster means
# ``avg_instrumentalness``.
NAMING_RULES = [
    ("Fast & Intense", "r_tempo = high AND r_energy >= n - 2"),
    ("Slow & Reflective", "r_tempo = low AND r_energy = low"),
    ("Quiet Instrumental", "r_tempo = low AND m_instrumentalness > avg_instrumentalness"),
    ("Groovy Mid-Tempo", "r_danceability = high AND r_tempo <= h"),
    ("High Energy Dance", "r_danceability = high AND r_tempo > h"),
    ("Upbeat Hip-Hop", "r_speechiness = high AND r_danceability >= n - 2"),
    ("Vocal / Rap", "r_speechiness = high"),
    ("Driving Rock", "r_energy = high AND r_danceability < h"),
    ("Instrumental", "r_instrumentalness = high"),
    ("Upbeat & Positive", "r_valence = high"),
    ("Dark & Moody", "r_valence = low"),
    ("Energetic & Fast", "r_tempo > h AND r_energy > h"),
]
DEFAULT_NAME = "Mid-Tempo Balanced"
