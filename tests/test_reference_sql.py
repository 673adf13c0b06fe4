"""Every job that plain SQL can state is compared with its reference SQL run by DuckDB."""

import pytest

from cadenza.plans import catalogue, cleaning, decomposition, genres, roundtrip, segments
from tests.helpers import duck, same_rows

CASES = [
    ("clean_tracks", cleaning.clean_tracks, cleaning.CLEAN_TRACKS_SQL),
    ("track_rejects", cleaning.track_rejects, cleaning.TRACK_REJECTS_SQL),
    ("stage_row_counts", cleaning.stage_row_counts, cleaning.STAGE_ROW_COUNTS_SQL),
    ("cast_track_numbers", cleaning.cast_track_numbers, cleaning.CAST_TRACK_NUMBERS_SQL),
    ("parse_release_date", cleaning.parse_release_date, cleaning.PARSE_RELEASE_DATE_SQL),
    ("tracks_in_date_range", cleaning.tracks_in_date_range, cleaning.TRACKS_IN_DATE_RANGE_SQL),
    ("complete_tracks", cleaning.complete_tracks, cleaning.COMPLETE_TRACKS_SQL),
    ("spoken_word_tracks", cleaning.spoken_word_tracks, cleaning.SPOKEN_WORD_TRACKS_SQL),
    ("track_id_duplicates", cleaning.track_id_duplicates, cleaning.TRACK_ID_DUPLICATES_SQL),
    ("clean_tracks_by_year", cleaning.clean_tracks_by_year, cleaning.CLEAN_TRACKS_BY_YEAR_SQL),
    ("track_feature_vectors", decomposition.track_feature_vectors, decomposition.TRACK_FEATURE_VECTORS_SQL),
    ("scaled_track_features", decomposition.scaled_track_features, decomposition.SCALED_TRACK_FEATURES_SQL),
    ("track_sample", decomposition.track_sample, decomposition.TRACK_SAMPLE_SQL),
    ("track_sample_n", decomposition.track_sample_n, decomposition.TRACK_SAMPLE_N_SQL),
    ("top_tracks_per_year", segments.top_tracks_per_year, segments.TOP_TRACKS_PER_YEAR_SQL),
    ("release_date_segments", segments.release_date_segments, segments.RELEASE_DATE_SEGMENTS_SQL),
    ("top_artist_buckets", segments.top_artist_buckets, segments.TOP_ARTIST_BUCKETS_SQL),
    ("popularity_bins", segments.popularity_bins, segments.POPULARITY_BINS_SQL),
    ("genre_baskets", genres.genre_baskets, genres.GENRE_BASKETS_SQL),
    ("genre_feature_profile", genres.genre_feature_profile, genres.GENRE_FEATURE_PROFILE_SQL),
    ("genre_tracks_latest", genres.genre_tracks_upsert_batch, genres.LATEST_RECORDS_SQL),
    ("genre_decade_summary", catalogue.genre_decade_summary, catalogue.GENRE_DECADE_SUMMARY_SQL),
    ("event_study", catalogue.event_study, catalogue.EVENT_STUDY_SQL),
    ("tracks_csv_roundtrip", roundtrip.tracks_csv_roundtrip, roundtrip.TRACKS_CSV_ROUNDTRIP_SQL),
    ("genre_csv_roundtrip", roundtrip.genre_csv_roundtrip, roundtrip.GENRE_CSV_ROUNDTRIP_SQL),
]


@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
def test_matches_reference_sql_on_odd_tables(spark, odd, name, job, sql):
    ok, why = same_rows(job(spark, odd).collect(), duck(odd, sql))
    assert ok, why


@pytest.mark.parametrize("name,job,sql", CASES[:4], ids=[c[0] for c in CASES[:4]])
def test_matches_reference_sql_at_sf001(spark, sf01, name, job, sql):
    ok, why = same_rows(job(spark, sf01).collect(), duck(sf01, sql))
    assert ok, why
