"""Declared schemas of the input and stage tables.

Inputs are read with these schemas rather than inferred ones, so a changed
upstream type fails loudly at the scan instead of deep inside a job.
"""

from pyspark.sql import types as T

_S, _I, _L, _D, _B = T.StringType(), T.IntegerType(), T.LongType(), T.DoubleType(), T.BooleanType()
_TS = T.TimestampType()


def _struct(fields):
    return T.StructType([T.StructField(name, typ, True) for name, typ in fields])


# Audio and catalogue columns shared by the raw export and the update feed.
_LISTING_BODY = [
    ("artists", _S), ("album_name", _S), ("track_name", _S), ("popularity", _I),
    ("duration_ms", _L), ("explicit", _B), ("danceability", _D), ("energy", _D),
    ("key", _I), ("loudness", _D), ("mode", _I), ("speechiness", _D),
    ("acousticness", _D), ("instrumentalness", _D), ("liveness", _D), ("valence", _D),
    ("tempo", _D), ("time_signature", _I), ("track_genre", _S),
]

TRACK_LISTINGS = _struct([("row_id", _L), ("track_id", _S)] + _LISTING_BODY)

LISTING_UPDATES = _struct([("update_id", _L), ("crawled_at", _TS), ("action", _S),
                           ("track_id", _S)] + _LISTING_BODY)

TITLE_REQUESTS = _struct([("request_id", _L), ("session_id", _L), ("requested_at", _TS),
                          ("received_at", _TS), ("title", _S), ("n", _I)])

LABEL_SEARCHES = _struct([("search_id", _L), ("session_id", _L), ("searched_at", _TS),
                          ("search_text", _S), ("picked_row_id", _L)])

EMBEDDINGS = _struct([("vec_id", _L), ("embedding", T.ArrayType(T.FloatType())),
                      ("label", _I)])

# The clean catalogue: row_id plus the 19 conformed columns.
CATALOG_COLUMNS = [
    ("row_id", _L), ("track_id", _S), ("track_name", _S), ("artist", _S), ("album", _S),
    ("popularity", _I), ("genre", _S), ("danceability", _D), ("energy", _D), ("key", _I),
    ("loudness", _D), ("mode", _I), ("speechiness", _D), ("acousticness", _D),
    ("instrumentalness", _D), ("liveness", _D), ("valence", _D), ("tempo", _D),
    ("duration_ms", _L), ("time_signature", _I),
]
CATALOG = _struct(CATALOG_COLUMNS)

CLUSTERED_CATALOG = _struct(CATALOG_COLUMNS + [("cluster", _I), ("cluster_name", _S)])

INPUT_SCHEMAS = {
    "track_listings": TRACK_LISTINGS,
    "listing_updates": LISTING_UPDATES,
    "title_requests": TITLE_REQUESTS,
    "label_searches": LABEL_SEARCHES,
    "embeddings": EMBEDDINGS,
}
