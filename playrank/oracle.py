"""Reference SQL per job, for checking the Spark jobs against DuckDB.

Each entry is DuckDB SQL over the raw tables registered as views under
their names; it states what the job of the same name returns. Jobs whose
result depends on a model fit, a sketch or a random choice have no entry.
"""

from playrank.operators import sql_reference as ops_sql
from playrank.operators import sql_reference_serving as serving_sql
from playrank.plans import sql_reference as plans_sql
from playrank.plans import sql_reference_serving as pages_sql
from playrank.sources import sql_reference as sources_sql
from playrank.streaming import sql_reference as stream_sql


def oracle_queries() -> dict[str, str]:
    return {
        "dedupe_owned_games": ops_sql.DEDUPE_OWNED_GAMES,
        "load_interactions": ops_sql.LOAD_INTERACTIONS,
        "validate_owned_games": ops_sql.VALIDATE_OWNED_GAMES,
        "rebase_ids": ops_sql.REBASE_IDS,
        "request_ids": ops_sql.REQUEST_IDS,
        "library_from_table": ops_sql.LIBRARY_FROM_TABLE,
        "app_popularity": ops_sql.APP_POPULARITY,
        "holdout_split": ops_sql.HOLDOUT_SPLIT,
        "sharded_folds": ops_sql.SHARDED_FOLDS,
        "item_stats": ops_sql.ITEM_STATS,
        "item_stats_window": ops_sql.ITEM_STATS_WINDOW,
        "zscore_train": ops_sql.ZSCORE_TRAIN,
        "zscore_holdout": ops_sql.ZSCORE_HOLDOUT,
        "zscore_edge_cases": ops_sql.ZSCORE_EDGE_CASES,
        "fold_scaling": ops_sql.FOLD_SCALING,
        "implicit_preferences": ops_sql.IMPLICIT_PREFERENCES,
        "cold_start_report": ops_sql.COLD_START_REPORT,
        "scored_dropped_counts": ops_sql.SCORED_DROPPED_COUNTS,
        "cv_baseline": ops_sql.CV_BASELINE,
        "score_pairs": serving_sql.SCORE_PAIRS,
        "rmse": serving_sql.RMSE,
        "model_roundtrip": serving_sql.MODEL_ROUNDTRIP,
        "zero_vector_users": serving_sql.ZERO_VECTOR_USERS,
        "top_n_per_user": serving_sql.TOP_N_PER_USER,
        "exclude_owned": serving_sql.EXCLUDE_OWNED,
        "catalog_enrich": serving_sql.CATALOG_ENRICH,
        "display_cut": serving_sql.DISPLAY_CUT,
        "trending_items": serving_sql.TRENDING_ITEMS,
        "trending_from_chart": serving_sql.TRENDING_FROM_CHART,
        "library_from_json": sources_sql.LIBRARY_FROM_JSON,
        "library_refresh": sources_sql.LIBRARY_REFRESH,
        "catalog_from_json": sources_sql.CATALOG_FROM_JSON,
        "catalog_refresh": sources_sql.CATALOG_REFRESH,
        "item_cards": sources_sql.ITEM_CARDS,
        "chart_from_json": sources_sql.CHART_FROM_JSON,
        "recommendation_feed": plans_sql.RECOMMENDATION_FEED,
        "feed_shortfall_report": plans_sql.FEED_SHORTFALL_REPORT,
        "feed_restart_after_stop": plans_sql.RECOMMENDATION_FEED,
        "feed_changes": pages_sql.FEED_CHANGES,
        "pick_outcomes": pages_sql.PICK_OUTCOMES,
        "ranking_report": pages_sql.RANKING_REPORT,
        "similar_games": pages_sql.SIMILAR_GAMES,
        "refetch_worklist": pages_sql.REFETCH_WORKLIST,
        "library_history": pages_sql.LIBRARY_HISTORY,
        "pick_reasons": pages_sql.PICK_REASONS,
        "extract_engaged_playtime": plans_sql.ENGAGED_EXTRACT,
        "tsv_roundtrip": ops_sql.LOAD_INTERACTIONS,
        "interactions_upsert": plans_sql.INTERACTIONS_AFTER_MERGE,
        "request_stream_feed": plans_sql.REQUEST_STREAM_FEED,
        "session_dedupe_stream": stream_sql.UNIQUE_SESSIONS,
        "late_session_audit": stream_sql.LATE_SESSIONS,
        "daily_app_minutes_stream": stream_sql.DAILY_APP_MINUTES,
        "playtime_totals_stream": stream_sql.PLAYTIME_TOTALS,
        "trending_stream": serving_sql.TRENDING_ITEMS,
        "library_stream_upsert": sources_sql.LIBRARY_REFRESH,
    }
