"""Football jobs: team and player profiles, appearances over line-up slots, leaderboards.

Aggregates are computed before they are joined to the dimension tables, so a
join never multiplies fact rows.  The 22 line-up columns are unpivoted in one
scan instead of being matched by 22 separate joins.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quarry.operators import relational as R
from quarry.operators.latest import latest_before
from quarry.session import materialize, table, work_path
from quarry.sources.files import query_tables, write_csv
from quarry.sources.ranges import read_in_ranges

SLOTS = [f"home_player_{i}" for i in range(1, 12)] + [f"away_player_{i}" for i in range(1, 12)]

BUILDUP = ["buildUpPlaySpeed", "buildUpPlayPassing", "buildUpPlayDribbling"]
CHANCE = ["chanceCreationPassing", "chanceCreationCrossing", "chanceCreationShooting"]
DEFENCE = ["defencePressure", "defenceAggression", "defenceTeamWidth"]
GOALKEEPING = ["gk_diving", "gk_handling", "gk_kicking", "gk_positioning", "gk_reflexes"]


def team_attribute_max_sums(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per team with records: the largest build-up, chance-creation and defence sums."""
    attrs = table(spark, data_dir, "team_attributes")
    return attrs.groupBy("team_api_id").agg(
        F.max(R.row_sum(*BUILDUP)).alias("max_buildup"),
        F.max(R.row_sum(*CHANCE)).alias("max_chance_creation"),
        F.max(R.row_sum(*DEFENCE)).alias("max_defence"),
        F.count(F.lit(1)).alias("records"),
    )


def _team_goals(games: DataFrame) -> DataFrame:
    roles = R.sum_over_roles(games, {"home": "home_team_api_id:home_team_goal", "away": "away_team_api_id:away_team_goal"}, "team_api_id")
    return roles.groupBy("team_api_id").agg(
        F.sum(F.when(F.col("role") == "home", F.col("goals"))).cast("long").alias("home_goals"),
        F.sum(F.when(F.col("role") == "away", F.col("goals"))).cast("long").alias("away_goals"),
        F.count(F.lit(1)).alias("games"),
    )


def team_goal_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Home, away and total goals and games of every team."""
    teams = table(spark, data_dir, "teams").select("team_api_id")
    goals = _team_goals(table(spark, data_dir, "games"))
    out = teams.join(goals, "team_api_id", "left").withColumn("games", F.coalesce("games", F.lit(0).cast("long")))
    total = F.when(F.col("games") > 0, F.coalesce("home_goals", F.lit(0)) + F.coalesce("away_goals", F.lit(0)))
    return out.select("team_api_id", "home_goals", "away_goals", total.cast("long").alias("sum_goals"), "games")


def team_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per team: best attribute sums over its records and its total goals."""
    teams = table(spark, data_dir, "teams").select("team_api_id", "team_long_name")
    sums = team_attribute_max_sums(spark, data_dir)
    goals = _team_goals(table(spark, data_dir, "games"))
    total = F.when(F.col("games") > 0, F.coalesce("home_goals", F.lit(0)) + F.coalesce("away_goals", F.lit(0)))
    return teams.join(sums, "team_api_id", "left").join(goals, "team_api_id", "left").select(
        "team_api_id",
        "team_long_name",
        F.col("max_buildup").alias("sum_buildup"),
        F.col("max_chance_creation").alias("sum_chance_creation"),
        F.col("max_defence").alias("sum_defence"),
        total.cast("long").alias("sum_goals"),
    )


def team_profile_job(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """The team profile written as a headed CSV (``NA`` for missing), with stage row counts."""
    out_dir = out_dir or work_path(spark, "team_profile")
    profile = materialize(team_profile(spark, data_dir))
    write_csv(profile, f"{out_dir}/profile")
    counts = R.row_counts(
        teams=table(spark, data_dir, "teams"),
        team_attributes=table(spark, data_dir, "team_attributes"),
        profile=profile,
    )
    write_csv(counts.coalesce(1), f"{out_dir}/row_counts")
    return profile


def teams_without_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Teams with no attribute record or no game: the rows inner joins would drop."""
    teams = table(spark, data_dir, "teams").select("team_api_id", "team_long_name")
    attrs = table(spark, data_dir, "team_attributes").select("team_api_id").distinct().withColumn("has_attributes", F.lit(True))
    games = table(spark, data_dir, "games")
    played = (
        games.select(F.explode(F.array("home_team_api_id", "away_team_api_id")).alias("team_api_id"))
        .distinct()
        .withColumn("has_games", F.lit(True))
    )
    out = teams.join(attrs, "team_api_id", "left").join(played, "team_api_id", "left").select(
        "team_api_id",
        "team_long_name",
        F.coalesce("has_attributes", F.lit(False)).alias("has_attributes"),
        F.coalesce("has_games", F.lit(False)).alias("has_games"),
    )
    return out.where(~F.col("has_attributes") | ~F.col("has_games"))


def appearance_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per filled line-up slot naming a known player: ``player_api_id, league_id, slot``."""
    games = table(spark, data_dir, "games")
    slots = R.unpivot_slots(games, SLOTS, ["league_id"], value="player_api_id")
    players = table(spark, data_dir, "players").select("player_api_id")
    return slots.join(players, "player_api_id", "left_semi")


def player_appearances(spark: SparkSession, data_dir: str) -> DataFrame:
    """Appearances and distinct leagues of every player who filled a line-up slot."""
    players = table(spark, data_dir, "players").select("player_api_id", "player_name")
    apps = appearance_rows(spark, data_dir).groupBy("player_api_id").agg(
        F.count(F.lit(1)).alias("appearances"),
        F.count_distinct("league_id").alias("league_count"),
        F.count_if(F.col("slot").startswith("home")).alias("home_appearances"),
        F.count_if(F.col("slot").startswith("away")).alias("away_appearances"),
    )
    return players.join(apps, "player_api_id", "inner").select(
        "player_api_id", "player_name", "appearances", "league_count", "home_appearances", "away_appearances"
    )


def player_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per attribute record of each player who appeared (a null row if none)."""
    apps = player_appearances(spark, data_dir).select("player_api_id", "player_name", "appearances", "league_count")
    attrs = table(spark, data_dir, "player_attributes").select(
        "player_api_id", "overall_rating", R.row_sum(*GOALKEEPING).alias("sum_gk")
    )
    return apps.join(attrs, "player_api_id", "left").select(
        "player_api_id", "player_name", "overall_rating", "sum_gk", "appearances", "league_count"
    )


def player_profile_job(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """The player profile written as a headed CSV, with row counts around each join."""
    out_dir = out_dir or work_path(spark, "player_profile")
    profile = materialize(player_profile(spark, data_dir))
    write_csv(profile, f"{out_dir}/profile")
    write_csv(profile_stage_counts(spark, data_dir, profile=profile).coalesce(1), f"{out_dir}/row_counts")
    return profile


def profile_stage_counts(spark: SparkSession, data_dir: str, profile: DataFrame | None = None) -> DataFrame:
    """Row counts at each stage of the player profile job."""
    players = table(spark, data_dir, "players")
    attrs = table(spark, data_dir, "player_attributes")
    return R.row_counts(
        players=players,
        player_attributes=attrs,
        appearance_rows=appearance_rows(spark, data_dir),
        appeared_players=player_appearances(spark, data_dir),
        attribute_join=players.select("player_api_id").join(attrs.select("player_api_id"), "player_api_id", "left"),
        profile=profile if profile is not None else player_profile(spark, data_dir),
    )


def player_best_ratings(spark: SparkSession, data_dir: str, skip_nulls: bool = False) -> DataFrame:
    """Each player's attribute records at the player's maximum overall rating, ties kept."""
    attrs = table(spark, data_dir, "player_attributes").select("id", "player_api_id", "date", "overall_rating")
    return R.keep_group_max(attrs, ["player_api_id"], "overall_rating", skip_nulls=skip_nulls)


def _board(df: DataFrame, name: str, id_col: str, name_col: str, value: str) -> DataFrame:
    return df.select(
        F.lit(name).alias("board"), id_col, name_col, F.col(value).cast("long").alias("value")
    ).where(F.col("value").isNotNull()).distinct()


def _rank_boards(boards: list[DataFrame], id_col: str, k: int) -> DataFrame:
    allb = boards[0]
    for b in boards[1:]:
        allb = allb.unionByName(b)
    ranked = R.top_n_per_group(allb, ["board"], [F.col("value").desc(), F.col(id_col).asc()], k)
    return ranked.withColumn("rank", F.col("rank").cast("int"))


def player_leaderboards(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """Top players by goalkeeping sum, leagues, overall rating and appearances.

    For the rating and goalkeeping boards a player's best rows are those equal to
    the player's maximum, and one missing value removes the player from that board.
    """
    profile = materialize(player_profile(spark, data_dir))
    ids = ["player_api_id"]
    boards = [
        _board(R.keep_group_max(profile, ids, "sum_gk"), "gk", "player_api_id", "player_name", "sum_gk"),
        _board(profile, "leagues", "player_api_id", "player_name", "league_count"),
        _board(R.keep_group_max(profile, ids, "overall_rating"), "rating", "player_api_id", "player_name", "overall_rating"),
        _board(profile, "appearances", "player_api_id", "player_name", "appearances"),
    ]
    return _rank_boards(boards, "player_api_id", k).select("board", "rank", "player_api_id", "player_name", "value")


def team_leaderboards(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """Top teams by build-up, chance creation, defence and goals; missing values left off."""
    profile = materialize(team_profile(spark, data_dir))
    boards = [
        _board(profile, "buildup", "team_api_id", "team_long_name", "sum_buildup"),
        _board(profile, "chance_creation", "team_api_id", "team_long_name", "sum_chance_creation"),
        _board(profile, "defence", "team_api_id", "team_long_name", "sum_defence"),
        _board(profile, "goals", "team_api_id", "team_long_name", "sum_goals"),
    ]
    return _rank_boards(boards, "team_api_id", k).select("board", "rank", "team_api_id", "team_long_name", "value")


LEAGUE_SEASON_SQL = """
SELECT g.league_id, g.season,
       count(*) AS games,
       sum(g.home_team_goal) AS home_goals,
       sum(g.away_team_goal) AS away_goals,
       count(DISTINCT t.team_api_id) AS teams
FROM {games} g LEFT JOIN {teams} t ON g.home_team_api_id = t.team_api_id
GROUP BY g.league_id, g.season
"""


def football_table_scan(spark: SparkSession, data_dir: str, partitions: int = 8) -> DataFrame:
    """Games read as parallel ranges of ``match_api_id``, then SQL text over the named tables."""
    games = read_in_ranges(spark, f"{data_dir.rstrip('/')}/games.parquet", "match_api_id", partitions)
    teams = table(spark, data_dir, "teams")
    out = query_tables(spark, LEAGUE_SEASON_SQL, games=games, teams=teams)
    return out.select(
        "league_id", "season", "games", F.col("home_goals").cast("long"), F.col("away_goals").cast("long"), "teams"
    )


def league_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Final standings of every league and season: three points for a win, one for a draw."""
    side = lambda a, b: F.struct(F.col(f"{a}_team_api_id").alias("team_api_id"), F.col(f"{a}_team_goal").alias("own"), F.col(f"{b}_team_goal").alias("other"))
    played = table(spark, data_dir, "games").select("league_id", "season", F.inline(F.array(side("home", "away"), side("away", "home"))))
    own, other = F.col("own"), F.col("other")
    totals = played.groupBy("league_id", "season", "team_api_id").agg(
        F.count("*").alias("played"),
        F.count_if(own > other).alias("won"),
        F.count_if(own == other).alias("drawn"),
        F.count_if(own < other).alias("lost"),
        F.sum("own").alias("goals_for"),
        F.sum("other").alias("goals_against"),
    ).withColumn("points", 3 * F.col("won") + F.col("drawn"))
    best_first = [F.desc("points"), F.desc(F.col("goals_for") - F.col("goals_against")), F.desc("goals_for"), F.asc("team_api_id")]
    place = F.row_number().over(Window.partitionBy("league_id", "season").orderBy(*best_first))
    names = table(spark, data_dir, "teams").select("team_api_id", "team_long_name")
    return totals.withColumn("position", place).join(names, "team_api_id", "left").select(
        "league_id", "season", "position", "team_api_id", "team_long_name", "played", "won", "drawn", "lost", "goals_for", "goals_against", "points"
    )


def match_lineup_strength(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean rating of both line-ups of every match, as the players were rated on the day, beside the result.

    Empty slots and players without an earlier rating stay out of the mean.
    """
    games = table(spark, data_dir, "games")
    slots = games.select("match_api_id", "date", F.explode(F.array(*[F.struct(F.lit(s[:4]).alias("side"), F.col(s).alias("player_api_id")) for s in SLOTS])).alias("s"))
    slots = slots.select("match_api_id", "date", "s.*").where("player_api_id IS NOT NULL")
    rated = latest_before(slots, table(spark, data_dir, "player_attributes"), "player_api_id", "date", "overall_rating", "id")
    side = lambda name: F.when(F.col("side") == name, F.col("overall_rating"))
    strength = rated.groupBy("match_api_id").agg(
        *[f(side(name)).alias(f"{name}_{label}") for name in ("home", "away") for f, label in ((F.avg, "rating"), (F.count, "rated"))]
    )
    return games.join(strength, "match_api_id", "left").na.fill(0, ["home_rated", "away_rated"]).select(
        "match_api_id", "home_rating", "home_rated", "away_rating", "away_rated", "home_team_goal", "away_team_goal"
    )


# ------------------------------------------------------------------ reference SQL
# DuckDB statements of what the jobs above return, over views named like the tables.

TEAM_ATTRIBUTE_MAX_SUMS_SQL = """
SELECT team_api_id,
       max(buildUpPlaySpeed + buildUpPlayPassing + buildUpPlayDribbling) AS max_buildup,
       max(chanceCreationPassing + chanceCreationCrossing + chanceCreationShooting) AS max_chance_creation,
       max(defencePressure + defenceAggression + defenceTeamWidth) AS max_defence,
       count(*) AS records
FROM team_attributes GROUP BY team_api_id
"""

TEAM_GOAL_TOTALS_SQL = """
WITH h AS (SELECT home_team_api_id AS t, sum(home_team_goal) AS g, count(*) AS n FROM games GROUP BY 1),
     a AS (SELECT away_team_api_id AS t, sum(away_team_goal) AS g, count(*) AS n FROM games GROUP BY 1)
SELECT teams.team_api_id, CAST(h.g AS BIGINT) AS home_goals, CAST(a.g AS BIGINT) AS away_goals,
       CASE WHEN coalesce(h.n, 0) + coalesce(a.n, 0) > 0
            THEN CAST(coalesce(h.g, 0) + coalesce(a.g, 0) AS BIGINT) END AS sum_goals,
       coalesce(h.n, 0) + coalesce(a.n, 0) AS games
FROM teams LEFT JOIN h ON teams.team_api_id = h.t LEFT JOIN a ON teams.team_api_id = a.t
"""

TEAM_PROFILE_SQL = """
WITH s AS (
  SELECT team_api_id,
         max(buildUpPlaySpeed + buildUpPlayPassing + buildUpPlayDribbling) AS sum_buildup,
         max(chanceCreationPassing + chanceCreationCrossing + chanceCreationShooting) AS sum_chance_creation,
         max(defencePressure + defenceAggression + defenceTeamWidth) AS sum_defence
  FROM team_attributes GROUP BY team_api_id),
g AS (
  SELECT t, CAST(sum(goals) AS BIGINT) AS sum_goals FROM (
    SELECT home_team_api_id AS t, home_team_goal AS goals FROM games
    UNION ALL SELECT away_team_api_id, away_team_goal FROM games) GROUP BY t)
SELECT teams.team_api_id, teams.team_long_name, s.sum_buildup, s.sum_chance_creation, s.sum_defence, g.sum_goals
FROM teams LEFT JOIN s USING (team_api_id) LEFT JOIN g ON teams.team_api_id = g.t
"""

TEAMS_WITHOUT_RECORDS_SQL = """
SELECT team_api_id, team_long_name,
       team_api_id IN (SELECT team_api_id FROM team_attributes) AS has_attributes,
       team_api_id IN (SELECT home_team_api_id FROM games UNION SELECT away_team_api_id FROM games) AS has_games
FROM teams
WHERE NOT (team_api_id IN (SELECT team_api_id FROM team_attributes))
   OR NOT (team_api_id IN (SELECT home_team_api_id FROM games UNION SELECT away_team_api_id FROM games))
"""

_SLOT_UNION = " UNION ALL ".join(
    f"SELECT {c} AS player_api_id, league_id, '{c[:4]}' AS side FROM games" for c in SLOTS
)

APPEARANCE_ROWS_SQL = f"SELECT s.* FROM ({_SLOT_UNION}) s JOIN players p USING (player_api_id)"

PLAYER_APPEARANCES_SQL = f"""
SELECT p.player_api_id, p.player_name, count(*) AS appearances, count(DISTINCT a.league_id) AS league_count,
       count(*) FILTER (WHERE a.side = 'home') AS home_appearances,
       count(*) FILTER (WHERE a.side = 'away') AS away_appearances
FROM ({APPEARANCE_ROWS_SQL}) a JOIN players p USING (player_api_id)
GROUP BY p.player_api_id, p.player_name
"""

PLAYER_PROFILE_SQL = f"""
WITH apps AS ({PLAYER_APPEARANCES_SQL})
SELECT apps.player_api_id, apps.player_name, pa.overall_rating,
       pa.gk_diving + pa.gk_handling + pa.gk_kicking + pa.gk_positioning + pa.gk_reflexes AS sum_gk,
       apps.appearances, apps.league_count
FROM apps LEFT JOIN player_attributes pa USING (player_api_id)
"""

PLAYER_BEST_RATINGS_SQL = """
SELECT id, player_api_id, date, overall_rating FROM player_attributes pa
WHERE overall_rating = (SELECT max(overall_rating) FROM player_attributes q WHERE q.player_api_id = pa.player_api_id)
  AND NOT EXISTS (SELECT 1 FROM player_attributes q WHERE q.player_api_id = pa.player_api_id AND q.overall_rating IS NULL)
"""

PROFILE_STAGE_COUNTS_SQL = f"""
SELECT 'players' AS stage, count(*) AS n FROM players
UNION ALL SELECT 'player_attributes', count(*) FROM player_attributes
UNION ALL SELECT 'appearance_rows', count(*) FROM ({APPEARANCE_ROWS_SQL})
UNION ALL SELECT 'appeared_players', count(*) FROM ({PLAYER_APPEARANCES_SQL})
UNION ALL SELECT 'attribute_join', count(*) FROM players LEFT JOIN player_attributes USING (player_api_id)
UNION ALL SELECT 'profile', count(*) FROM ({PLAYER_PROFILE_SQL})
"""


def _boards_sql(source: str, id_col: str, name_col: str, boards: dict[str, str], keep_max: set[str]) -> str:
    parts = []
    for board, value in boards.items():
        rows = f"SELECT * FROM prof"
        if board in keep_max:
            rows = (
                f"SELECT * FROM prof p WHERE {value} = (SELECT max({value}) FROM prof q WHERE q.{id_col} = p.{id_col}) "
                f"AND NOT EXISTS (SELECT 1 FROM prof q WHERE q.{id_col} = p.{id_col} AND q.{value} IS NULL)"
            )
        parts.append(
            f"SELECT * FROM (SELECT '{board}' AS board, row_number() OVER (ORDER BY value DESC, {id_col}) AS rank, "
            f"{id_col}, {name_col}, value FROM (SELECT DISTINCT {id_col}, {name_col}, CAST({value} AS BIGINT) AS value "
            f"FROM ({rows}) WHERE {value} IS NOT NULL)) WHERE rank <= 10"
        )
    return f"WITH prof AS ({source}) " + " UNION ALL ".join(parts)


PLAYER_LEADERBOARDS_SQL = _boards_sql(
    PLAYER_PROFILE_SQL, "player_api_id", "player_name",
    {"gk": "sum_gk", "leagues": "league_count", "rating": "overall_rating", "appearances": "appearances"},
    {"gk", "rating"},
)

TEAM_LEADERBOARDS_SQL = _boards_sql(
    TEAM_PROFILE_SQL, "team_api_id", "team_long_name",
    {"buildup": "sum_buildup", "chance_creation": "sum_chance_creation", "defence": "sum_defence", "goals": "sum_goals"},
    set(),
)

LEAGUE_SEASON_DUCKDB_SQL = LEAGUE_SEASON_SQL.replace("{games}", "games").replace("{teams}", "teams")

_LINEUP = ", ".join(f"{{'side': '{s[:4]}', 'player': {s}}}" for s in SLOTS)

MATCH_LINEUP_STRENGTH_SQL = f"""
WITH s AS (SELECT match_api_id, date, unnest(range(1, 23)) AS slot, unnest([{_LINEUP}]) AS p FROM games),
r AS (SELECT s.match_api_id, s.p.side AS side, s.slot, arg_max(a.overall_rating, (a.date, a.id)) AS rating
      FROM s JOIN player_attributes a ON a.player_api_id = s.p.player AND a.date <= s.date AND a.overall_rating IS NOT NULL GROUP BY ALL)
SELECT g.match_api_id, avg(rating) FILTER (side = 'home') AS home_rating, count(rating) FILTER (side = 'home') AS home_rated,
       avg(rating) FILTER (side = 'away') AS away_rating, count(rating) FILTER (side = 'away') AS away_rated, g.home_team_goal, g.away_team_goal
FROM games g LEFT JOIN r ON r.match_api_id = g.match_api_id GROUP BY g.match_api_id, g.home_team_goal, g.away_team_goal
"""

LEAGUE_TABLE_SQL = """
WITH s AS (SELECT league_id, season, home_team_api_id AS team_api_id, home_team_goal AS f, away_team_goal AS a FROM games
           UNION ALL SELECT league_id, season, away_team_api_id, away_team_goal, home_team_goal FROM games),
t AS (SELECT league_id, season, team_api_id, count(*) AS played, count(*) FILTER (f > a) AS won, count(*) FILTER (f = a) AS drawn,
             count(*) FILTER (f < a) AS lost, sum(f) AS goals_for, sum(a) AS goals_against FROM s GROUP BY ALL)
SELECT league_id, season, row_number() OVER (PARTITION BY league_id, season
         ORDER BY 3 * won + drawn DESC, goals_for - goals_against DESC, goals_for DESC, team_api_id) AS position,
       team_api_id, team_long_name, played, won, drawn, lost, goals_for, goals_against, 3 * won + drawn AS points
FROM t LEFT JOIN teams USING (team_api_id)
"""
