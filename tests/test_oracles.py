import pytest

from quarry.plans import corpus, credit, football, places, posts, survey

from .oracle import compare

CASES = {
    "word_count": (corpus.word_count_job, corpus.WORD_COUNT_SQL),
    "lemma_dictionary": (corpus.read_lemma_dictionary, corpus.READ_LEMMA_DICTIONARY_SQL),
    "location_tags": (corpus.split_location_tags, corpus.SPLIT_LOCATION_TAGS_SQL),
    "team_max_sums": (football.team_attribute_max_sums, football.TEAM_ATTRIBUTE_MAX_SUMS_SQL),
    "league_table": (football.league_table, football.LEAGUE_TABLE_SQL),
    "lineup_strength": (football.match_lineup_strength, football.MATCH_LINEUP_STRENGTH_SQL),
    "shared_phrases": (corpus.shared_phrases, corpus.SHARED_PHRASES_SQL),
    "style": (corpus.style_distances, corpus.STYLE_DISTANCES_SQL),
    "suggestions": (posts.follow_suggestions, posts.FOLLOW_SUGGESTIONS_SQL),
    "inferred_places": (places.infer_account_places, places.INFER_ACCOUNT_PLACES_SQL),
    "posts_by_position": (posts.posts_by_position, posts.POSTS_BY_POSITION_SQL),
    "team_goals": (football.team_goal_totals, football.TEAM_GOAL_TOTALS_SQL),
    "team_profile": (football.team_profile_job, football.TEAM_PROFILE_SQL),
    "teams_without_records": (football.teams_without_records, football.TEAMS_WITHOUT_RECORDS_SQL),
    "appearances": (football.player_appearances, football.PLAYER_APPEARANCES_SQL),
    "player_profile": (football.player_profile_job, football.PLAYER_PROFILE_SQL),
    "best_ratings": (football.player_best_ratings, football.PLAYER_BEST_RATINGS_SQL),
    "stage_counts": (football.profile_stage_counts, football.PROFILE_STAGE_COUNTS_SQL),
    "player_boards": (football.player_leaderboards, football.PLAYER_LEADERBOARDS_SQL),
    "team_boards": (football.team_leaderboards, football.TEAM_LEADERBOARDS_SQL),
    "range_scan": (football.football_table_scan, football.LEAGUE_SEASON_DUCKDB_SQL),
    "party_by_race": (survey.party_by_race, survey.PARTY_BY_RACE_SQL),
    "employer_shares": (survey.employer_type_shares, survey.EMPLOYER_TYPE_SHARES_SQL),
    "internet_by_sex": (survey.internet_use_by_sex, survey.INTERNET_USE_BY_SEX_SQL),
    "income_by_sex": (survey.income_by_sex, survey.INCOME_BY_SEX_SQL),
    "employer_rate": (survey.employer_rate_by_race, survey.EMPLOYER_RATE_BY_RACE_SQL),
    "divorce_rate": (survey.divorce_rate_by_race, survey.DIVORCE_RATE_BY_RACE_SQL),
    "clean_answers": (survey.clean_yes_no_answers, survey.CLEAN_YES_NO_ANSWERS_SQL),
    "answer_counts": (survey.yes_no_value_counts, survey.YES_NO_VALUE_COUNTS_SQL),
    "strip_reposts": (posts.strip_reposts, posts.STRIP_REPOSTS_SQL),
    "search": (posts.search_posts, posts.SEARCH_POSTS_SQL),
    "client_share": (posts.client_share, posts.CLIENT_SHARE_SQL),
    "timelines": (posts.user_timelines, posts.USER_TIMELINES_SQL),
    "lookup_authors": (posts.lookup_authors, posts.LOOKUP_AUTHORS_SQL),
    "followed": (posts.followed_accounts, posts.FOLLOWED_ACCOUNTS_SQL),
    "location_counts": (posts.account_location_counts, posts.ACCOUNT_LOCATION_COUNTS_SQL),
    "merge_batches": (posts.merge_post_batches, posts.MERGE_POST_BATCHES_SQL),
    "intake": (posts.post_intake_validation, posts.POST_INTAKE_VALIDATION_SQL),
    "archive": (posts.archive_posts, posts.ARCHIVE_POSTS_SQL),
    "geocode": (places.geocode_accounts, places.GEOCODE_ACCOUNTS_SQL),
    "box": (places.places_in_box, places.PLACES_IN_BOX_SQL),
    "nearest_trend": (places.nearest_trend_location, places.NEAREST_TREND_LOCATION_SQL),
    "reaction": (places.reaction_by_place, places.REACTION_BY_PLACE_SQL),
    "trends_near": (places.trends_near, places.TRENDS_NEAR_SQL),
    "trend_summary": (places.trend_summary, places.TREND_SUMMARY_SQL),
    "scale": (credit.scale_credit_features, credit.SCALE_CREDIT_FEATURES_SQL),
    "split": (credit.ordered_split, credit.ORDERED_SPLIT_SQL),
    "summary": (credit.summarize_columns, credit.SUMMARIZE_COLUMNS_SQL),
    "top_n": (credit.top_n_per_column, credit.TOP_N_PER_COLUMN_SQL),
    "knn": (credit.knn_classify, credit.KNN_CLASSIFY_SQL),
    "knn_error": (credit.knn_error_rate, credit.KNN_ERROR_RATE_SQL),
}


@pytest.mark.parametrize("name", sorted(CASES))
@pytest.mark.parametrize("which", ["odd", "medium"])
def test_matches_reference_sql(spark, request, name, which):
    data_dir = request.getfixturevalue(which)
    job, sql = CASES[name]
    compare(job(spark, data_dir), sql, data_dir)
