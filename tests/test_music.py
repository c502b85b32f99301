"""Music queries against SQL; parsers on malformed lines; ALS factors and recommendations."""

from __future__ import annotations

import numpy as np
import pytest
from rows import assert_same_rows, rows_of
from pyspark.sql import functions as F

from quarry.operators import  similar
from quarry.plans import music as plans

EXACT = [
    (plans.play_id_stats_query, plans.PLAY_ID_STATS_SQL),
    (plans.user_play_stats_query, plans.USER_PLAY_STATS_SQL),
    (plans.user_artist_lists_query, plans.USER_ARTIST_LISTS_SQL),
    (plans.plays_total_query, plans.PLAYS_TOTAL_SQL),
    (plans.plays_bucket_max_sum_query, plans.PLAYS_BUCKET_MAX_SUM_SQL),
    (plans.user_bucket_max_sum_query, plans.USER_BUCKET_MAX_SUM_SQL),
    (plans.scan_artist_names_query, plans.SCAN_ARTIST_NAMES_SQL),
    (plans.scan_artist_aliases_query, plans.SCAN_ARTIST_ALIASES_SQL),
    (plans.build_ratings_query, plans.BUILD_RATINGS_SQL),
    (plans.user_history_query, plans.USER_HISTORY_SQL),
    (plans.recommended_names_query, plans.RECOMMENDED_NAMES_SQL),
    (plans.top_artists_query, plans.TOP_ARTISTS_SQL),
    (plans.similar_artists_query, plans.SIMILAR_ARTISTS_SQL),
]


@pytest.mark.parametrize("query,sql", EXACT, ids=[q.__name__ for q, _ in EXACT])
def test_matches_sql_on_odd_rows(spark, odd, query, sql):
    assert_same_rows(query(spark, odd), odd, sql)


@pytest.mark.parametrize("query,sql", EXACT[8:], ids=["ratings", "history", "names", "top", "similar"])
def test_matches_sql_at_small_scale(spark, small, query, sql):
    assert_same_rows(query(spark, small), small, sql)


def test_folds_ignore_layout(spark):
    plays = spark.createDataFrame([(1, k, v) for k, v in [(0, 1), (1, 2), (2, 3), (3, 4), (4, 5), (5, 6)]], "user_id long, artist_id long, play_count long")
    for layout in (plays.coalesce(1), plays.repartition(5)):
        assert plans.relational.max_then_sum(layout, "play_count", F.col("artist_id") % 2).first().value == 11


def test_recommendation_job_names_each_pick(spark, odd, scratch):
    out = plans.artist_recommendations(
        spark, f"{odd}/plays.parquet", f"{odd}/artist_names.parquet", f"{odd}/artist_aliases.parquet", f"{scratch}/recs"
    )
    names = {}
    for r in plans.names_of(spark, odd).collect():
        names[r.artist_id] = min(names.get(r.artist_id, r.name), r.name)
    rows = out.collect()
    assert rows and all(r.name == names.get(r.artist_id) for r in rows)
    by_user = {}
    for r in rows:
        by_user.setdefault(r.user_id, []).append((r.rank, r.score))
    assert all([s for _, s in sorted(v)] == sorted((s for _, s in v), reverse=True) for v in by_user.values())


def test_settings_are_compared_on_held_out_plays(spark, tiny):
    rows = plans.recommender_tuning_query(spark, tiny).collect()
    assert [(r.rank, r.regularisation, r.alpha) for r in rows] == plans.SETTINGS
    assert [r.auc for r in rows if r.best] == [max(r.auc for r in rows)] and max(r.auc for r in rows) > 0.5
    assert len({r.popularity_auc for r in rows}) == 1


def test_cut_lists_of_listeners_give_the_same_pairs(spark, tiny):
    ratings = plans.ratings_of(spark, tiny)
    whole = rows_of(similar.similar_artists(ratings))
    assert whole and rows_of(similar.similar_artists(ratings, part=3)) == whole
    assert similar.similar_artists(ratings.limit(0)).count() == 0


def test_new_listeners_play_what_is_recommended(spark, small):
    rows = plans.new_listener_recommendations_query(spark, small).collect()
    ratings = {(r.user_id, r.artist_id) for r in plans.ratings_of(spark, small).collect()}
    listeners, artists = {r.user_id for r in rows}, {artist for _, artist in ratings}
    assert len(rows) == 5 * len(listeners)
    assert all(((r.user_id, r.artist_id) in ratings) == r.held_back for r in rows)
    held_back = sum(user in listeners for user, _ in ratings) / 10
    assert np.mean([r.held_back for r in rows]) > 2 * held_back / (len(listeners) * len(artists))
