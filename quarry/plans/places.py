"""Places: gazetteer geocoding of free-text locations, nearest trend locations, topics by place.

Geocoding is an equi-join on a normalised name.  The nearest trend location is
found with the grid neighbour search on 3-D unit vectors (chord length is a
monotone function of great-circle distance), then re-ranked by the haversine
distance with ties to the smallest place id.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.functions.text import ascii_lower, hashtags
from quarry.operators import relational as R
from quarry.operators.neighbours import grid_neighbours
from quarry.plans.posts import posts_once, topic_authors
from quarry.session import materialize, table

EARTH_RADIUS_KM = 6371.0


def place_key(c) -> Column:
    """Location text as a gazetteer key: surrounding whitespace trimmed, ASCII lower-cased."""
    c = F.col(c) if isinstance(c, str) else c
    return ascii_lower(F.regexp_replace(c, "^\\s+|\\s+$", ""))


def gazetteer(places: DataFrame) -> DataFrame:
    """One row per normalised place name (the smallest place id wins)."""
    keyed = places.select(place_key("name").alias("key"), "place_id", "lon", "lat").where(F.col("key") != "")
    return keyed.groupBy("key").agg(F.min_by(F.struct("place_id", "lon", "lat"), "place_id").alias("p")).select(
        "key", "p.place_id", "p.lon", "p.lat"
    )


def geocode(df: DataFrame, col: str, places: DataFrame) -> DataFrame:
    """Adds ``place_id, lon, lat`` for the row's location text; null when unknown or empty."""
    keyed = df.withColumn("_key", place_key(col))
    return keyed.join(gazetteer(places).withColumnRenamed("key", "_key"), "_key", "left").drop("_key")


def geocode_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every account row with the coordinates of its location text."""
    acc = table(spark, data_dir, "accounts").select("screen_name", "location")
    return geocode(acc, "location", table(spark, data_dir, "places")).select("screen_name", "location", "place_id", "lon", "lat")


def infer_account_places(spark: SparkSession, data_dir: str) -> DataFrame:
    """A place for each account whose location text is unknown: the commonest among accounts it follows or is followed by.

    Only places that an account's own text gives have a vote, so one guess never rests on another.
    """
    coded = geocode_accounts(spark, data_dir).where("screen_name IS NOT NULL").groupBy("screen_name")
    accounts = materialize(coded.agg(F.min("place_id").alias("place_id")))
    lists = table(spark, data_dir, "accounts").select("screen_name", F.explode("friends").alias("friend")).where("screen_name <> friend")
    links = lists.union(lists.select("friend", "screen_name")).distinct()
    unknown = accounts.where("place_id IS NULL").select("screen_name")
    votes = links.join(unknown, "screen_name", "left_semi").join(accounts.where("place_id IS NOT NULL").toDF("friend", "place_id"), "friend")
    votes = votes.groupBy("screen_name", "place_id").agg(F.count("*").alias("votes"))
    best = votes.groupBy("screen_name").agg(
        F.max(F.struct("votes", (-F.col("place_id")).alias("minus_id"))).alias("best"), F.sum("votes").alias("located")
    )
    found = unknown.join(best, "screen_name", "left").select(
        "screen_name", (-F.col("best.minus_id")).alias("place_id"), F.coalesce("best.votes", F.lit(0)).alias("votes"), F.coalesce("located", F.lit(0)).alias("located")
    )
    at = table(spark, data_dir, "places").select("place_id", "lon", "lat")
    return found.join(at, "place_id", "left").select("screen_name", "place_id", "lon", "lat", "votes", "located")


def places_in_box(spark: SparkSession, data_dir: str, lon=(-130.0, -75.0), lat=(22.0, 50.0)) -> DataFrame:
    """Places strictly inside a longitude and latitude box."""
    return R.within_box(table(spark, data_dir, "places"), lon, lat).select("place_id", "name", "lon", "lat")


def haversine_km(lon1, lat1, lon2, lat2) -> Column:
    """Great-circle distance on a sphere of radius 6371 km."""
    p1, p2 = F.radians(lat1), F.radians(lat2)
    dphi = p2 - p1
    dlmb = F.radians(lon2) - F.radians(lon1)
    a = F.pow(F.sin(dphi / 2), 2) + F.cos(p1) * F.cos(p2) * F.pow(F.sin(dlmb / 2), 2)
    return F.lit(2 * EARTH_RADIUS_KM) * F.asin(F.sqrt(a))


def _unit(df: DataFrame, lon: str = "lon", lat: str = "lat") -> DataFrame:
    la, lo = F.radians(lat), F.radians(lon)
    return df.withColumns({"ux": F.cos(la) * F.cos(lo), "uy": F.cos(la) * F.sin(lo), "uz": F.sin(la)})


def nearest_location(points: DataFrame, point_id: str, locations: DataFrame, loc_id: str = "trend_place_id") -> DataFrame:
    """``point_id, loc_id, km``: the closest location of each point, ties to the smallest id.

    ``points`` and ``locations`` carry ``lon`` and ``lat``.
    """
    q = _unit(points.select(point_id, "lon", "lat").where(F.col("lon").isNotNull() & F.col("lat").isNotNull()))
    r = _unit(
        locations.select(F.col("place_id").alias(loc_id), F.col("lon").alias("r_lon"), F.col("lat").alias("r_lat")),
        "r_lon",
        "r_lat",
    )
    cands = grid_neighbours(
        q.select(point_id, "ux", "uy", "uz"), r, point_id, ["ux", "uy", "uz"], 1, [loc_id, "r_lon", "r_lat"],
        start_cell=1.0 / 64, extent=2.0, slack=1e-9,
    )
    coords = q.select(point_id, "lon", "lat")
    scored = cands.join(coords, point_id).withColumn("km", haversine_km("lon", "lat", "r_lon", "r_lat"))
    # Distances equal to the millimetre count as ties, settled by the smaller id.
    best = scored.groupBy(point_id).agg(F.min(F.struct(F.round("km", 6).alias("r"), loc_id, "km")).alias("b"))
    return best.select(point_id, F.col(f"b.{loc_id}").alias(loc_id), F.col("b.km").alias("km"))


def trend_locations(places: DataFrame) -> DataFrame:
    return places.where(F.col("is_trend_location") & F.col("lon").isNotNull() & F.col("lat").isNotNull())


def nearest_trend_location(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every place with coordinates, the closest trend location and its distance."""
    places = table(spark, data_dir, "places")
    return nearest_location(places, "place_id", trend_locations(places))


def reaction_by_place(
    spark: SparkSession, data_dir: str, term: str = "#lumenfest", lon=(-130.0, -75.0), lat=(22.0, 50.0)
) -> DataFrame:
    """Profiles of a topic's authors per coordinate inside a box, scaled to 0-20 after boxing."""
    authors = topic_authors(spark, data_dir, term)
    acc = table(spark, data_dir, "accounts").select("screen_name", "location").distinct()
    profiles = R.rows_with_ids(acc, authors, "screen_name")
    coded = geocode(profiles, "location", table(spark, data_dir, "places")).na.drop(subset=["lon", "lat"])
    freq = R.count_by(coded, ["lon", "lat"], "freq")
    boxed = materialize(R.within_box(freq, lon, lat))
    return R.minmax_scale(boxed, ["freq"], upper=20.0, prefix="s_").select(
        "lon", "lat", "freq", F.col("s_freq").alias("scaled")
    )


def trends_near(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """Top hashtags at each trend location, over posts whose authors live nearest to it."""
    places = table(spark, data_dir, "places")
    acc = table(spark, data_dir, "accounts").select("screen_name", "location")
    coded = geocode(acc, "location", places).where(F.col("place_id").isNotNull())
    home = (
        coded.groupBy("screen_name")
        .agg(F.min_by(F.struct("place_id", "lon", "lat"), "place_id").alias("p"))
        .select("screen_name", "p.place_id", "p.lon", "p.lat")
        .where(F.col("lon").isNotNull() & F.col("lat").isNotNull())
    )
    near = nearest_location(home.select(F.col("place_id").alias("home_id"), "lon", "lat").distinct(), "home_id", trend_locations(places))
    authors = home.select("screen_name", F.col("place_id").alias("home_id")).join(near, "home_id")
    p = posts_once(spark, data_dir, ["screen_name", "text"]).select("id", "screen_name", F.explode(hashtags("text")).alias("hashtag"))
    tagged = p.join(authors.select("screen_name", "trend_place_id"), "screen_name")
    counts = tagged.groupBy("trend_place_id", "hashtag").agg(F.count_distinct("id").alias("posts"))
    top = R.top_n_per_group(counts, ["trend_place_id"], [F.col("posts").desc(), F.col("hashtag").asc()], k)
    names = places.select(F.col("place_id").alias("trend_place_id"), F.col("name").alias("trend_name"))
    return top.join(names, "trend_place_id").select(
        "trend_place_id", "trend_name", F.col("rank").cast("int"), "hashtag", "posts"
    )



def trend_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """One line of text per place with coordinates that names the top hashtags at its nearest trend location."""
    top = trends_near(spark, data_dir).groupBy("trend_place_id").agg(F.sort_array(F.collect_list(F.struct("rank", "hashtag"))).alias("top"))
    near = nearest_trend_location(spark, data_dir).select("place_id", "trend_place_id")
    named = table(spark, data_dir, "places").select("place_id", "name").join(near, "place_id").join(top, "trend_place_id", "left")
    listed = F.coalesce(F.array_join("top.hashtag", " "), F.lit(""))
    summary = F.concat(F.lit("The top 10 trending messages for -  "), "name", F.lit("  - are :  "), listed)
    return named.select("place_id", "name", "trend_place_id", summary.alias("summary"))


# ------------------------------------------------------------------ reference SQL
# DuckDB statements of what the jobs above return, over views named like the tables.

_KEY_SQL = (
    "translate(regexp_replace({}, '^[ \\t\\n\\v\\f\\r]+|[ \\t\\n\\v\\f\\r]+$', '', 'g'), "
    "'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')"
)

GEOCODE_ACCOUNTS_SQL = f"""
WITH g AS (SELECT {_KEY_SQL.format('name')} AS key, place_id, lon, lat FROM places
           QUALIFY row_number() OVER (PARTITION BY key ORDER BY place_id) = 1)
SELECT a.screen_name, a.location, g.place_id, g.lon, g.lat
FROM accounts a LEFT JOIN g ON {_KEY_SQL.format('a.location')} = g.key AND g.key <> ''
"""

PLACES_IN_BOX_SQL = """
SELECT place_id, name, lon, lat FROM places WHERE lon > -130 AND lon < -75 AND lat > 22 AND lat < 50
"""

NEAREST_TREND_LOCATION_SQL = """
WITH t AS (SELECT place_id, lon, lat FROM places WHERE is_trend_location AND lon IS NOT NULL AND lat IS NOT NULL),
d AS (SELECT p.place_id, t.place_id AS trend_place_id,
             2 * 6371.0 * asin(sqrt(pow(sin((radians(t.lat) - radians(p.lat)) / 2), 2)
               + cos(radians(p.lat)) * cos(radians(t.lat)) * pow(sin((radians(t.lon) - radians(p.lon)) / 2), 2))) AS km
      FROM places p, t WHERE p.lon IS NOT NULL AND p.lat IS NOT NULL)
SELECT place_id, trend_place_id, km FROM d
QUALIFY row_number() OVER (PARTITION BY place_id ORDER BY round(km, 6), trend_place_id) = 1
"""

_TOKEN_MATCH_SQL = (
    "list_contains(string_split_regex(translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'), "
    "'[ \\t\\n\\r\\f]+'), '#lumenfest')"
)

REACTION_BY_PLACE_SQL = f"""
WITH authors AS (SELECT DISTINCT screen_name FROM posts WHERE {_TOKEN_MATCH_SQL} AND screen_name IS NOT NULL),
prof AS (SELECT DISTINCT screen_name, location FROM accounts WHERE screen_name IN (SELECT screen_name FROM authors)),
g AS (SELECT {_KEY_SQL.format('name')} AS key, place_id, lon, lat FROM places
      QUALIFY row_number() OVER (PARTITION BY key ORDER BY place_id) = 1),
coded AS (SELECT g.lon, g.lat FROM prof JOIN g ON {_KEY_SQL.format('prof.location')} = g.key AND g.key <> ''
          WHERE g.lon IS NOT NULL AND g.lat IS NOT NULL),
f AS (SELECT lon, lat, count(*) AS freq FROM coded GROUP BY lon, lat),
b AS (SELECT * FROM f WHERE lon > -130 AND lon < -75 AND lat > 22 AND lat < 50)
SELECT lon, lat, freq,
       (freq - min(freq) OVER ()) * 20.0 / nullif(max(freq) OVER () - min(freq) OVER (), 0) AS scaled
FROM b
"""

TRENDS_NEAR_SQL = f"""
WITH once AS (SELECT * FROM posts WHERE id IS NOT NULL QUALIFY row_number() OVER (PARTITION BY id ORDER BY collected_at) = 1),
g AS (SELECT {_KEY_SQL.format('name')} AS key, place_id, lon, lat FROM places
      QUALIFY row_number() OVER (PARTITION BY key ORDER BY place_id) = 1),
home AS (SELECT a.screen_name, arg_min(g.place_id, g.place_id) AS place_id
         FROM accounts a JOIN g ON {_KEY_SQL.format('a.location')} = g.key AND g.key <> '' GROUP BY a.screen_name),
homec AS (SELECT h.screen_name, p.place_id, p.lon, p.lat FROM home h JOIN places p USING (place_id)
          WHERE p.lon IS NOT NULL AND p.lat IS NOT NULL),
t AS (SELECT place_id, name, lon, lat FROM places WHERE is_trend_location AND lon IS NOT NULL AND lat IS NOT NULL),
near AS (SELECT h.screen_name, t.place_id AS trend_place_id, t.name AS trend_name FROM homec h, t
         QUALIFY row_number() OVER (PARTITION BY h.screen_name ORDER BY round(
           2 * 6371.0 * asin(sqrt(pow(sin((radians(t.lat) - radians(h.lat)) / 2), 2)
             + cos(radians(h.lat)) * cos(radians(t.lat)) * pow(sin((radians(t.lon) - radians(h.lon)) / 2), 2))), 6),
           t.place_id) = 1),
tags AS (SELECT DISTINCT id, screen_name, unnest(list_transform(regexp_extract_all(text, '#[A-Za-z0-9_]+'),
           lambda x: translate(x, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'))) AS hashtag FROM once),
c AS (SELECT n.trend_place_id, n.trend_name, tags.hashtag, count(DISTINCT tags.id) AS posts
      FROM tags JOIN near n USING (screen_name) GROUP BY 1, 2, 3)
SELECT trend_place_id, trend_name, CAST(rank AS INTEGER) AS rank, hashtag, posts FROM (
  SELECT *, row_number() OVER (PARTITION BY trend_place_id ORDER BY posts DESC, hashtag) AS rank FROM c) WHERE rank <= 10
"""

TREND_SUMMARY_SQL = f"""
WITH top AS (SELECT trend_place_id, string_agg(hashtag, ' ' ORDER BY rank) AS tags FROM ({TRENDS_NEAR_SQL}) GROUP BY trend_place_id)
SELECT place_id, name, trend_place_id,
       'The top 10 trending messages for -  ' || name || '  - are :  ' || coalesce(tags, '') AS summary
FROM ({NEAREST_TREND_LOCATION_SQL}) JOIN places USING (place_id) LEFT JOIN top USING (trend_place_id)
"""

INFER_ACCOUNT_PLACES_SQL = f"""
WITH k AS (SELECT screen_name, min(place_id) AS place_id FROM ({GEOCODE_ACCOUNTS_SQL}) GROUP BY screen_name),
f AS (SELECT screen_name AS a, unnest(friends) AS b FROM accounts),
l AS (SELECT a, b FROM f WHERE a <> b UNION SELECT b, a FROM f WHERE a <> b),
v AS (SELECT a, place_id, count(*) AS votes FROM l JOIN k ON k.screen_name = b WHERE place_id IS NOT NULL GROUP BY ALL),
r AS (SELECT *, sum(votes) OVER (PARTITION BY a) AS located FROM v QUALIFY row_number() OVER (PARTITION BY a ORDER BY votes DESC, place_id) = 1)
SELECT k.screen_name, r.place_id, lon, lat, coalesce(votes, 0) AS votes, CAST(coalesce(located, 0) AS BIGINT) AS located
FROM k LEFT JOIN r ON r.a = k.screen_name LEFT JOIN places p ON p.place_id = r.place_id WHERE k.place_id IS NULL
"""
