"""Domain preset for the music-track catalogue: column names, feature order and defaults."""

from __future__ import annotations

# Raw track columns, in the order of the exported catalogue.
RAW_TRACK_COLUMNS = [
    "id", "name", "popularity", "duration_ms", "explicit", "artists", "id_artists",
    "release_date", "danceability", "energy", "key", "loudness", "mode", "speechiness",
    "acousticness", "instrumentalness", "liveness", "valence", "tempo", "time_signature",
]

# Raw text columns that hold numbers and become doubles in the clean table.
NUMERIC_TRACK_COLUMNS = [
    "popularity", "danceability", "energy", "key", "loudness", "mode", "speechiness",
    "acousticness", "instrumentalness", "liveness", "valence", "tempo", "time_signature",
]

# Columns of the clean track table, in order.
CLEAN_TRACK_COLUMNS = [
    "id", "name", "popularity", "explicit", "artists", "id_artists", "release_date",
    "danceability", "energy", "key", "loudness", "mode", "speechiness", "acousticness",
    "instrumentalness", "liveness", "valence", "tempo", "time_signature", "duration", "year",
]

# The 12 audio features of the analysis, in vector order.
FEATURE_COLUMNS = [
    "energy", "loudness", "danceability", "valence", "tempo", "time_signature",
    "acousticness", "instrumentalness", "mode", "duration", "key", "speechiness",
]

# Raw genre-record columns.
GENRE_TRACK_COLUMNS = [
    "track_id", "track_name", "artist_id", "artist_name", "genres", "popularity",
    "release_year", "fetched_at",
]

# Cleaning defaults: kept release dates and the spoken-word rule.
RELEASE_FROM = "1920-01-01"
RELEASE_TO = "2020-12-31"
SPOKEN_INSTRUMENTALNESS_BELOW = 0.001
SPOKEN_SPEECHINESS_ABOVE = 0.75

# Analysis defaults.
VARIANCE_THRESHOLD = 0.95
SVD_MAX_K = 10
KMEANS_K_RANGE = range(2, 13)
KMEANS_SEED = 1
SAMPLE_SEED = 42
CENTROID_WINDOW = 2
DISTANCE_WIDTH = 1.0
DISTANCE_MIN = 1.0
ITS_MAX_BIN = 8
ITS_T0 = 2000
ITS_CYCLE = 40.0
ITS_ORDER = 3
ITS_ORIGIN = 1970
NORMAL_975 = 1.959964
ITEMSET_MIN_SUPPORT = 0.005
RULE_MIN_CONFIDENCE = 0.4
