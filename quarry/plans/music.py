"""Music jobs over ``plays``, ``artist_names`` and ``artist_aliases``: statistics, ratings,
implicit ALS factors, recommendations and the end-to-end recommendation job."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from quarry.functions.hashing import hash_bucket
from quarry.functions.sizing import broadcast_if_small
from quarry.operators import recommend, relational, similar
from quarry.session import scratch_path, staged
from quarry.sources.music import parse_artist_aliases, parse_artist_names, parse_play_counts
from quarry.sources.tables import read_table

PLAYS_SCHEMA = T.StructType(
    [T.StructField("user_id", T.LongType()), T.StructField("artist_id", T.LongType()), T.StructField("play_count", T.LongType())]
)
LINE_SCHEMA = T.StructType([T.StructField("line", T.StringType())])


def plays_of(spark, folder):
    return read_table(spark, folder, "plays")


def names_of(spark, folder):
    return parse_artist_names(read_table(spark, folder, "artist_names"))


def aliases_of(spark, folder):
    return parse_artist_aliases(read_table(spark, folder, "artist_aliases"))


def ratings_of(spark, folder):
    return recommend.build_ratings(plays_of(spark, folder), aliases_of(spark, folder))


def play_id_stats_query(spark, folder):
    """Count, mean, population deviation, minimum and maximum of user and artist ids."""
    return relational.column_stats(plays_of(spark, folder), ["user_id", "artist_id"])


def user_play_stats_query(spark, folder):
    """Per user: total plays, play rows and mean plays per row."""
    return recommend.user_play_stats(plays_of(spark, folder))


def user_artist_lists_query(spark, folder):
    """Per user, the sorted artist ids of all their play rows."""
    return recommend.user_artist_lists(plays_of(spark, folder))


def plays_total_query(spark, folder):
    """The whole play-count column folded to one summary row."""
    return recommend.plays_total(plays_of(spark, folder))


def plays_bucket_max_sum_query(spark, folder):
    """Maximum play count per artist-id bucket, floored at zero, summed."""
    return relational.max_then_sum(plays_of(spark, folder), "play_count", F.col("artist_id") % 4)


def user_bucket_max_sum_query(spark, folder):
    """The same max-then-sum fold for every user."""
    return relational.max_then_sum(plays_of(spark, folder), "play_count", F.col("artist_id") % 4, keys=["user_id"])


def scan_artist_names_query(spark, folder):
    """Valid artist dictionary lines as (artist_id, name)."""
    return names_of(spark, folder)


def scan_artist_aliases_query(spark, folder):
    """Each misspelt artist id with its smallest canonical target."""
    return aliases_of(spark, folder)


def build_ratings_query(spark, folder):
    """Summed plays per user and canonical artist."""
    return ratings_of(spark, folder)


def user_history_query(spark, folder):
    """Names of the distinct artists each user played, by raw ids."""
    return recommend.user_history(plays_of(spark, folder), names_of(spark, folder))


def recommended_names_query(spark, folder):
    """Names attached to a stand-in list: each user's five most played artists."""
    return recommend.attach_names(recommend.top_played(ratings_of(spark, folder)), names_of(spark, folder)).distinct()


def top_artists_query(spark, folder):
    """The 100 canonical artists with the most plays, with listener counts."""
    return recommend.top_artists(ratings_of(spark, folder), 100)


def als_train_query(spark, folder):
    """Implicit ALS factors for every user and canonical artist."""
    return recommend.fit_factors(ratings_of(spark, folder)).factor_table()


def recommend_top_n_query(spark, folder):
    """Every user's five best artists, played ones included."""
    return recommend.fit_factors(ratings_of(spark, folder)).recommend(recommend.TOP_N)


def recommend_unseen_query(spark, folder):
    """Every user's five best artists they have not played."""
    ratings = ratings_of(spark, folder).persist()
    return recommend.fit_factors(ratings).recommend_unseen(ratings, recommend.TOP_N)


# Ranks, regularisations and alphas that are compared with each other.
SETTINGS = [(rank, regularisation, alpha) for rank in (10, 50) for regularisation in (0.01, 1.0) for alpha in (1.0, 40.0)]


def recommender_tuning_query(spark, folder):
    """Eight settings of the recommender by how well they rank held-out plays, beside plain popularity."""
    pair = F.concat(F.col("user_id").cast("string"), F.lit(":"), F.col("artist_id").cast("string"))
    return recommend.compare_settings(ratings_of(spark, folder), hash_bucket(pair) >= 9000, SETTINGS)


def new_listener_recommendations_query(spark, folder):
    """Artists for listeners who came after the model was fitted, beside what they turned out to play.

    A tenth of the users is new to the model, and a tenth of their ratings is held back.
    """
    pair = F.concat(F.col("user_id").cast("string"), F.lit(":"), F.col("artist_id").cast("string"))
    ratings = staged(ratings_of(spark, folder).withColumns({"new": hash_bucket(F.col("user_id")) >= 9000, "held_back": hash_bucket(pair) >= 9000}), "ratings")
    fitted = recommend.fit_factors(ratings.where("not new").select("user_id", "artist_id", "plays")).factor_table()
    artists = staged(fitted.where("side = 'artist'").select(F.col("id").alias("artist_id"), F.col("factors").alias("vec")), "artist-factors")
    picks = recommend.recommend_to_new(artists, ratings.where("new and not held_back").select("user_id", "artist_id", "plays"))
    held_back = ratings.where("new and held_back").select("user_id", "artist_id", "held_back")
    return picks.join(held_back, ["user_id", "artist_id"], "left").select("user_id", "rank", "artist_id", "score", F.coalesce("held_back", F.lit(False)).alias("held_back"))


def similar_artists(spark: SparkSession, plays_path: str, names_path: str, aliases_path: str, out_path: str, n: int = 10, least_common: int = similar.LEAST_COMMON) -> DataFrame:
    """Read plays and dictionaries and write, for every artist, the ``n`` that share its listeners most.

    ``similar_name`` is the smallest valid name of the similar artist, or null when it has none.
    Returns the written table as read back.
    """
    names, aliases = (spark.read.schema(LINE_SCHEMA).parquet(path) for path in (names_path, aliases_path))
    ratings = recommend.build_ratings(spark.read.schema(PLAYS_SCHEMA).parquet(plays_path), parse_artist_aliases(aliases))
    first_name = parse_artist_names(names).groupBy(F.col("artist_id").alias("similar_id")).agg(F.min("name").alias("similar_name"))
    named = similar.similar_artists(ratings, n, least_common).join(first_name, "similar_id", "left")
    named.select("artist_id", "rank", "similar_id", "similar_name", "common", "score").write.mode("overwrite").parquet(out_path)
    return spark.read.parquet(out_path)


def similar_artists_query(spark, folder):
    """The ten artists closest to each artist by common listeners, written under the checkpoint folder."""
    base = folder.rstrip("/")
    return similar_artists(spark, *(f"{base}/{name}.parquet" for name in ("plays", "artist_names", "artist_aliases")), scratch_path(spark, "similar-artists"))


def read_play_counts(spark: SparkSession, path: str) -> DataFrame:
    """Play counts from text files of ``user artist count`` lines.

    Lines that do not parse are written to a new folder ``plays-quarantine-...`` beside the
    checkpoints.
    """
    plays, bad = parse_play_counts(spark.read.text(path).toDF("line"))
    bad.write.parquet(scratch_path(spark, "plays-quarantine"))
    return plays


def artist_recommendations(
    spark: SparkSession,
    plays_path: str,
    names_path: str,
    aliases_path: str,
    out_path: str,
    n: int = recommend.TOP_N,
    rank: int = recommend.RANK,
    iterations: int = recommend.ITERATIONS,
    reg_param: float = recommend.REG_PARAM,
    alpha: float = recommend.ALPHA,
    text_files: bool = False,
) -> DataFrame:
    """Read plays and dictionaries, fit implicit ALS and write ``n`` named picks per user.

    The inputs are Parquet tables or, with ``text_files``, plain text: play counts
    separated by spaces and dictionary lines separated by tabs. The name is the smallest
    valid name of the artist id, or null when it has none. Returns the written table as
    read back.
    """

    def lines(path: str) -> DataFrame:
        return spark.read.text(path).toDF("line") if text_files else spark.read.schema(LINE_SCHEMA).parquet(path)

    plays = read_play_counts(spark, plays_path) if text_files else spark.read.schema(PLAYS_SCHEMA).parquet(plays_path)
    names = parse_artist_names(lines(names_path))
    aliases = parse_artist_aliases(lines(aliases_path))
    ratings = recommend.build_ratings(plays, aliases).persist()
    factors = recommend.fit_factors(ratings, rank, iterations, reg_param, alpha)
    picks = factors.recommend(n)
    first_name = broadcast_if_small(names.groupBy("artist_id").agg(F.min("name").alias("name")))
    named = picks.join(first_name, "artist_id", "left").select("user_id", "rank", "artist_id", "name", "score")
    named.write.mode("overwrite").parquet(out_path)
    ratings.unpersist()
    return spark.read.parquet(out_path)


def artist_recommendations_query(spark, folder):
    """The end-to-end named recommendations, written under the checkpoint folder."""
    base = folder.rstrip("/")
    return artist_recommendations(
        spark,
        f"{base}/plays.parquet",
        f"{base}/artist_names.parquet",
        f"{base}/artist_aliases.parquet",
        scratch_path(spark, "artist-recommendations"),
    )


# Reference SQL for the exact music queries.
PLAY_ID_STATS_SQL = """
SELECT 'user_id' AS "column", CAST(count(*) AS BIGINT) AS n, avg(user_id) AS mean, stddev_pop(user_id) AS stddev,
       min(user_id) AS min, max(user_id) AS max FROM plays
UNION ALL
SELECT 'artist_id', CAST(count(*) AS BIGINT), avg(artist_id), stddev_pop(artist_id), min(artist_id), max(artist_id) FROM plays
"""

USER_PLAY_STATS_SQL = """
SELECT user_id, CAST(sum(play_count) AS BIGINT) AS total, CAST(count(*) AS BIGINT) AS n, sum(play_count) / count(*) AS mean
FROM plays WHERE play_count IS NOT NULL GROUP BY user_id
"""

USER_ARTIST_LISTS_SQL = "SELECT user_id, list_sort(list(artist_id)) AS artists FROM plays GROUP BY user_id"

PLAYS_TOTAL_SQL = """
SELECT CAST(count(*) AS BIGINT) AS rows, CAST(count(play_count) AS BIGINT) AS counted, CAST(sum(play_count) AS BIGINT) AS total,
       min(play_count) AS smallest, max(play_count) AS largest FROM plays
"""

PLAYS_BUCKET_MAX_SUM_SQL = """
SELECT CAST(sum(m) AS BIGINT) AS value FROM (
  SELECT greatest(0, max(play_count)) AS m FROM plays WHERE play_count IS NOT NULL GROUP BY artist_id % 4)
"""

USER_BUCKET_MAX_SUM_SQL = """
SELECT user_id, CAST(sum(m) AS BIGINT) AS value FROM (
  SELECT user_id, greatest(0, max(play_count)) AS m FROM plays WHERE play_count IS NOT NULL GROUP BY user_id, artist_id % 4)
GROUP BY user_id
"""

SCAN_ARTIST_NAMES_SQL = r"""
SELECT CAST(split_part(line, chr(9), 1) AS BIGINT) AS artist_id,
       regexp_replace(substr(line, strpos(line, chr(9)) + 1), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS name
FROM artist_names
WHERE strpos(line, chr(9)) > 0 AND regexp_full_match(split_part(line, chr(9), 1), '[0-9]{1,18}')
"""

SCAN_ARTIST_ALIASES_SQL = r"""
SELECT CAST(f[1] AS BIGINT) AS bad_id, min(CAST(f[2] AS BIGINT)) AS good_id FROM (
  SELECT string_split(line, chr(9)) AS f FROM artist_aliases)
WHERE len(f) >= 2 AND regexp_full_match(f[1], '[0-9]{1,18}') AND regexp_full_match(f[2], '[0-9]{1,18}')
GROUP BY f[1]
"""

BUILD_RATINGS_SQL = f"""
WITH a AS ({SCAN_ARTIST_ALIASES_SQL})
SELECT p.user_id, coalesce(a.good_id, p.artist_id) AS artist_id, CAST(sum(p.play_count) AS BIGINT) AS plays
FROM plays p LEFT JOIN a ON p.artist_id = a.bad_id WHERE p.play_count IS NOT NULL
GROUP BY p.user_id, coalesce(a.good_id, p.artist_id)
"""

USER_HISTORY_SQL = f"""
WITH n AS ({SCAN_ARTIST_NAMES_SQL})
SELECT DISTINCT p.user_id, p.artist_id, n.name FROM plays p JOIN n ON p.artist_id = n.artist_id
"""

SIMILAR_ARTISTS_SQL = f"""
WITH r AS (SELECT DISTINCT user_id, artist_id FROM ({BUILD_RATINGS_SQL})),
s AS (SELECT artist_id, count(*) AS n FROM r GROUP BY artist_id),
p AS (SELECT a.artist_id, b.artist_id AS similar_id, count(*) AS common FROM r a JOIN r b ON a.user_id = b.user_id AND a.artist_id <> b.artist_id
      GROUP BY a.artist_id, b.artist_id HAVING count(*) >= 3),
c AS (SELECT p.*, common / sqrt(CAST(x.n AS DOUBLE) * y.n) AS score FROM p JOIN s x ON x.artist_id = p.artist_id JOIN s y ON y.artist_id = similar_id),
t AS (SELECT *, CAST(row_number() OVER (PARTITION BY artist_id ORDER BY round(score, 6) DESC, similar_id) AS INTEGER) AS rank FROM c),
n AS (SELECT artist_id, min(name) AS name FROM ({SCAN_ARTIST_NAMES_SQL}) GROUP BY artist_id)
SELECT t.artist_id, t.rank, t.similar_id, n.name AS similar_name, t.common, t.score FROM t LEFT JOIN n ON n.artist_id = t.similar_id WHERE t.rank <= 10
"""

RECOMMENDED_NAMES_SQL = f"""
WITH r AS ({BUILD_RATINGS_SQL}), n AS ({SCAN_ARTIST_NAMES_SQL}),
t AS (SELECT user_id, artist_id, CAST(row_number() OVER (PARTITION BY user_id ORDER BY plays DESC, artist_id) AS INTEGER) AS rank FROM r)
SELECT DISTINCT t.user_id, t.rank, t.artist_id, n.name FROM t JOIN n ON t.artist_id = n.artist_id WHERE t.rank <= 5
"""

TOP_ARTISTS_SQL = f"""
WITH r AS ({BUILD_RATINGS_SQL}),
s AS (SELECT artist_id, CAST(sum(plays) AS BIGINT) AS plays, CAST(count(*) AS BIGINT) AS listeners FROM r GROUP BY artist_id)
SELECT CAST(row_number() OVER (ORDER BY plays DESC, artist_id) AS INTEGER) AS rank, artist_id, plays, listeners
FROM s ORDER BY plays DESC, artist_id LIMIT 100
"""
