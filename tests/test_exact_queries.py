"""Compare each exact query against its DuckDB reference SQL."""

import pytest

from linemill.plans import (
    accounts,
    accounts_sql,
    activity,
    activity_sql,
    countries,
    countries_sql,
    filters,
    filters_sql,
    history,
    history_sql,
    loads,
    loads_sql,
    network,
    network_sql,
    quality,
    quality_sql,
    steps,
    steps_sql,
    streams,
    streams_sql,
    tokens,
    tokens_sql,
    warehouse,
    warehouse_sql,
)
from tests.support import assert_tables_equal, run_sql

REFERENCE_SQL = {
    accounts.champion_country_activity: accounts_sql.CHAMPION_COUNTRY_ACTIVITY,
    accounts.comment_account_asof: accounts_sql.COMMENTS_WITH_KNOWN_ACCOUNT,
    accounts.orphan_commenters: accounts_sql.ORPHAN_COMMENTERS,
    accounts.reputable_user_activity: accounts_sql.REPUTABLE_USER_ACTIVITY,
    accounts.user_comment_counts: accounts_sql.USER_COMMENT_COUNTS,
    accounts.user_id_near_misses: accounts_sql.USER_ID_NEAR_MISSES,
    activity.cohort_retention: activity_sql.COHORT_RETENTION,
    activity.daily_activity: activity_sql.DAILY_ACTIVITY,
    activity.post_thread_summary: activity_sql.POST_THREAD_SUMMARY,
    activity.user_activity_job: activity_sql.USER_ACTIVITY_AS_TEXT,
    activity.user_sessions: activity_sql.USER_SESSIONS,
    countries.bloom_pruned_join_job: countries_sql.CHAMPION_PLAYER_COUNTS,
    countries.champion_lookup_job: countries_sql.LISTED_COUNTRY_COUNTS,
    countries.champion_report_job: countries_sql.CHAMPION_REPORT_LINES,
    countries.champion_report_refresh: countries_sql.CHAMPION_REPORT_CHANGES,
    countries.join_variant_compare: countries_sql.JOIN_VARIANTS,
    countries.nationality_count_job: countries_sql.NATIONALITY_COUNTS,
    countries.nationality_near_misses: countries_sql.NATIONALITY_NEAR_MISSES,
    countries.non_champion_counts: countries_sql.NON_CHAMPION_COUNTS,
    countries.player_wins_join: countries_sql.PLAYERS_WITH_WINS,
    countries.tagged_input_union: countries_sql.TAGGED_INPUTS,
    filters.indexed_comment_search: filters_sql.TOP_USER_COMMENTS,
    history.account_history: history_sql.ACCOUNT_HISTORY,
    history.comment_edits: history_sql.COMMENT_EDITS,
    history.delivery_lateness: history_sql.DELIVERY_LATENESS,
    history.player_transfers: history_sql.PLAYER_TRANSFERS,
    loads.comment_ingest: loads_sql.TYPED_COMMENTS,
    loads.comment_quarantine: loads_sql.QUARANTINED_COMMENTS,
    loads.comment_upsert: loads_sql.CURRENT_COMMENTS,
    loads.player_ingest: loads_sql.TYPED_PLAYERS,
    loads.player_quarantine: loads_sql.QUARANTINED_PLAYERS,
    loads.player_roster_upsert: loads_sql.CURRENT_ROSTER,
    loads.routed_line_export: loads_sql.ROUTED_PLAYER_LINES,
    loads.sorted_key_export: loads_sql.RECORDS_IN_USER_ORDER,
    loads.user_activity_merge: loads_sql.USER_ACTIVITY_WITH_DELIVERY,
    network.commenter_components: network_sql.COMMENTER_COMPONENTS,
    network.reply_rank: network_sql.REPLY_RANK,
    quality.delimited_input_check: quality_sql.DELIMITED_INPUT_CHECK,
    quality.dump_input_check: quality_sql.DUMP_INPUT_CHECK,
    quality.player_field_profile: quality_sql.PLAYER_FIELD_PROFILE,
    quality.repeated_line_audit: quality_sql.REPEATED_LINE_AUDIT,
    quality.xml_attribute_profile: quality_sql.XML_ATTRIBUTE_PROFILE,
    quality.xml_attribute_rows: quality_sql.XML_ATTRIBUTE_ROWS,
    steps.cast_int: steps_sql.ARCHIVE_INTS,
    steps.cast_timestamp: steps_sql.PARSED_TIMES,
    steps.count_by_key: steps_sql.CLUB_COUNTS,
    steps.explode_tokens: steps_sql.RAW_TOKENS,
    steps.filter_attributes: steps_sql.RECORD_KEYS,
    steps.filter_regex: steps_sql.CAPITALISED_NATIONALITIES,
    steps.format_report: steps_sql.REPORT_SENTENCES,
    steps.format_timestamp: steps_sql.PRINTED_SIGN_UP_TIMES,
    steps.join_bloom_count: steps_sql.ALL_REPUTABLE_COUNTS,
    steps.join_broadcast_semi: steps_sql.ACTIVE_REPUTABLE_COUNTS,
    steps.join_hinted_count: steps_sql.CHAMPION_LINE_PAIRS,
    steps.join_inner_count: steps_sql.LISTING_COMMENT_PAIRS,
    steps.join_shuffle_count: steps_sql.BEST_REPUTATION_AND_COUNT,
    steps.limit_rows: steps_sql.MOST_VIEWED_ROWS,
    steps.min_max_count: streams_sql.USER_ACTIVITY,
    steps.normalize_token: steps_sql.NORMALISED_TOKENS,
    steps.partition_by_rules: steps_sql.ROUTED_NATIONALITY_COUNTS,
    steps.project_fields: steps_sql.NAMES_AND_NATIONALITIES,
    steps.scan_delimited: steps_sql.PLAYER_TEXT_FIELDS,
    steps.scan_text_lines: steps_sql.KEYWORD_LINES,
    steps.scan_xml_rows: steps_sql.ACCOUNT_ATTRIBUTES,
    steps.sink_kv_text: steps_sql.CLUB_COUNT_LINES,
    steps.sort_by_key: steps_sql.LISTINGS_IN_ID_ORDER,
    steps.table_external_load: warehouse_sql.LOADED_PLAYERS,
    steps.table_managed_load: steps_sql.LOADED_SQUADS,
    steps.table_scan: steps_sql.WHOLE_ARCHIVE,
    steps.union_inputs: steps_sql.TAGGED_USER_IDS,
    steps.word_count: tokens_sql.TOKEN_COUNTS,
    streams.stream_champion_report: streams_sql.PLAYERS_PER_CHAMPION,
    streams.stream_comment_dedup: streams_sql.DISTINCT_RECORDS,
    streams.stream_hourly_activity: streams_sql.HOURLY_ACTIVITY,
    streams.stream_late_comments: streams_sql.UNTIMELY_RECORDS,
    streams.stream_new_user_comments: streams_sql.FIRST_WEEK_COMMENTS,
    streams.stream_reputable_comments: streams_sql.REPUTABLE_COMMENTS,
    streams.stream_token_count: tokens_sql.TOKEN_COUNTS,
    streams.stream_user_activity: streams_sql.USER_ACTIVITY,
    tokens.frequent_token_sets: tokens_sql.FREQUENT_TOKEN_SETS,
    tokens.token_count_job: tokens_sql.TOKEN_COUNTS,
    tokens.token_count_merge: tokens_sql.TOKEN_COUNTS_BY_HALF_YEAR,
    tokens.token_file_index: tokens_sql.TOKEN_FILE_INDEX,
    tokens.token_pair_counts: tokens_sql.TOKEN_PAIR_COUNTS,
    tokens.top_tokens_by_delivery: tokens_sql.TOP_TOKENS_BY_DELIVERY,
    warehouse.club_champion_share: warehouse_sql.CLUB_CHAMPION_SHARE,
    warehouse.external_table_load: warehouse_sql.CHAMPIONS_LOADED_TWICE,
    warehouse.hinted_join_count: warehouse_sql.CHAMPION_ARCHIVE_PAIRS,
    warehouse.managed_table_load: warehouse_sql.LOADED_PLAYERS,
    warehouse.squad_value_rollup: warehouse_sql.SQUAD_VALUE_ROLLUP,
    warehouse.top_players_per_champion: warehouse_sql.TOP_PLAYERS_PER_CHAMPION,
    warehouse.urgent_orders_per_customer: warehouse_sql.URGENT_ORDERS_PER_CUSTOMER,
    warehouse.warehouse_join_job: warehouse_sql.CHAMPION_PLAYER_PAIRS,
}

# These queries fall back to a different plan when data exceeds the broadcast or rewrite limit.
SIZE_DEPENDENT_QUERIES = [
    accounts.comment_account_asof,
    accounts.reputable_user_activity,
    countries.bloom_pruned_join_job,
    countries.champion_lookup_job,
    countries.nationality_near_misses,
    countries.player_wins_join,
    filters.indexed_comment_search,
    loads.comment_upsert,
    loads.player_roster_upsert,
    loads.sorted_key_export,
    loads.user_activity_merge,
    network.commenter_components,
    network.reply_rank,
    steps.join_bloom_count,
    streams.stream_champion_report,
    streams.stream_comment_dedup,
    streams.stream_new_user_comments,
    streams.stream_reputable_comments,
    tokens.frequent_token_sets,
    tokens.token_pair_counts,
    warehouse.club_champion_share,
    warehouse.top_players_per_champion,
]


@pytest.mark.parametrize("tables", ["sample", "awkward", "empty"])
@pytest.mark.parametrize("query", REFERENCE_SQL)
def test_query_matches_reference_sql(result, data_dir, query):
    assert_tables_equal(result, run_sql(data_dir, REFERENCE_SQL[query]))


@pytest.mark.parametrize("tables", ["huge"])
@pytest.mark.parametrize("query", SIZE_DEPENDENT_QUERIES)
def test_large_scale_plan_matches_reference_sql(result, data_dir, query):
    assert_tables_equal(result, run_sql(data_dir, REFERENCE_SQL[query]))


@pytest.mark.parametrize("query", REFERENCE_SQL)
def test_reference_sql_returns_multiple_rows_on_edge_case_data(folders, query):
    assert run_sql(folders["awkward"], REFERENCE_SQL[query]).num_rows > 1


@pytest.mark.usefixtures("as_if_huge")
@pytest.mark.parametrize(
    "query", [steps.join_hinted_count, warehouse.hinted_join_count]
)
def test_oversized_broadcast_join_raises_instead_of_shuffling(spark, folders, query):
    with pytest.raises(ValueError, match="broadcasting the"):
        query(spark, folders["huge"])
