"""Check that each named query with a SQL equivalent matches DuckDB's column names, types and rows."""

import pytest

from tallyloom.plans import (
    anagrams,
    anagrams_sql,
    articles,
    articles_sql,
    clustering,
    clustering_sql,
    coding,
    coding_sql,
    diaries,
    diaries_sql,
    inputs,
    inputs_sql,
    pictures,
    pictures_sql,
    posts,
    posts_sql,
    questions,
    questions_sql,
    routes,
    routes_sql,
    sequences,
    sequences_sql,
    spatial,
    spatial_sql,
)
from tests.support.compare import assert_matches_sql

QUERIES_AND_SQL = {
    inputs.read_articles: inputs_sql.ARTICLES,
    inputs.read_postings: inputs_sql.VALID_POSTINGS,
    inputs.read_wide_csv: inputs_sql.VALID_DIARIES,
    inputs.read_posts_json: inputs_sql.FEED_POSTS,
    inputs.read_word_list: inputs_sql.WORD_LIST,
    articles.language_ranking_job: articles_sql.LANGUAGE_RANKING,
    articles.filter_token: articles_sql.JAVA_ARTICLES,
    articles.count_docs_with_term: articles_sql.JAVA_ARTICLE_COUNT,
    articles.rank_terms: articles_sql.MENTIONED_DOCUMENT_TERM_RANKING,
    articles.rank_terms_zero_filled: articles_sql.DOCUMENT_TERM_RANKING,
    articles.inverted_index: articles_sql.LANGUAGE_INDEX,
    articles.rank_terms_from_index: articles_sql.MENTIONED_LANGUAGE_RANKING,
    articles.index_boolean_search: articles_sql.BOOLEAN_SEARCH,
    articles.index_search_job: articles_sql.SEARCH_RANKINGS,
    articles.inverted_index_update: articles_sql.LATEST_PAGES_INDEX,
    articles.term_cooccurrence: articles_sql.LANGUAGE_COOCCURRENCE,
    articles.rank_all_tokens: articles_sql.TOKEN_RANKING,
    coding.symbol_frequencies: coding_sql.SYMBOL_FREQUENCIES,
    anagrams.anagram_index_job: anagrams_sql.ANAGRAM_INDEX,
    anagrams.anagram_lookup_job: anagrams_sql.POST_TOKEN_LOOKUPS,
    anagrams.letter_signature: anagrams_sql.TITLE_SIGNATURES,
    anagrams.anagram_groups: anagrams_sql.TOKEN_ANAGRAM_GROUPS,
    anagrams.anagram_join: anagrams_sql.DICTIONARY_ANAGRAMS,
    questions.join_parent_children: questions_sql.THREADS,
    questions.best_child_score: questions_sql.BEST_SCORES,
    questions.group_forall_exists: questions_sql.ANSWER_QUANTIFIERS,
    questions.group_median: questions_sql.ANSWER_MEDIANS,
    questions.group_dominant_share: questions_sql.DOMINANT_LANGUAGE_BY_SCORE,
    questions.bottom_k_merged: questions_sql.LOWEST_SCORES_BY_TAG,
    questions.language_mentions_vs_questions: questions_sql.MENTIONS_AND_QUESTIONS,
    questions.set_union: questions_sql.ACCEPTED_OR_UPVOTED,
    questions.set_intersect: questions_sql.ACCEPTED_AND_UPVOTED,
    questions.set_except: questions_sql.ACCEPTED_NOT_UPVOTED,
    questions.set_image: questions_sql.SQUARED_SCORES,
    questions.encode_category_vector: questions_sql.QUESTION_VECTORS,
    questions.cluster_summary: questions_sql.CLUSTER_SUMMARY,
    questions.write_cluster_report: questions_sql.CLUSTER_REPORT,
    diaries.survey_means_job: diaries_sql.GROUP_MEANS,
    diaries.sum_column_families: diaries_sql.DIARY_HOURS,
    diaries.recode_ranges: diaries_sql.DIARY_LABELS,
    diaries.survey_summary: diaries_sql.DIARY_SUMMARY,
    diaries.grouped_means: diaries_sql.GROUP_MEANS,
    diaries.grouped_means_sql: diaries_sql.GROUP_MEANS,
    diaries.grouped_means_typed: diaries_sql.GROUP_MEANS,
    posts.trending_posts_job: posts_sql.TRENDING_FEED_POSTS,
    posts.post_store_upsert: posts_sql.UPSERTED_POSTS,
    posts.write_posts_json: posts_sql.EXPORTED_POSTS,
    posts.filter_keywords: posts_sql.KEYWORD_POSTS,
    posts.dedup_by_key: posts_sql.DEDUPLICATED_POSTS,
    posts.union_by_key: posts_sql.ACCOUNT_POSTS_UNION,
    posts.filter_rows: posts_sql.POPULAR_POSTS,
    posts.top_row: posts_sql.MOST_RETWEETED_POST,
    posts.sort_by_metric: posts_sql.RANKED_POSTS,
    posts.trending: posts_sql.TRENDING_POSTS,
    posts.semi_join_members: posts_sql.POSTS_ALSO_RELAYED,
    posts.anti_join_remove: posts_sql.POSTS_NEVER_RELAYED,
    posts.length_budget: posts_sql.REMAINING_CHARACTERS,
    sequences.running_max_ratio: sequences_sql.LINE_OF_SIGHT,
    sequences.global_running_max_ratio: sequences_sql.GLOBAL_LINE_OF_SIGHT,
    sequences.sequence_balance: sequences_sql.EVENT_BALANCE,
    sequences.latest_quadratic_roots: sequences_sql.QUADRATIC_ROOTS,
    sequences.text_bracket_balance: sequences_sql.ARTICLE_BRACKET_BALANCE,
    sequences.global_sequence_balance: sequences_sql.DUMP_BRACKET_BALANCE,
    clustering.sample_strided: clustering_sql.EVENLY_SPACED_POINTS,
    clustering.assign_nearest_centroid: clustering_sql.NEAREST_CENTRES,
    clustering.centroid_update: clustering_sql.UPDATED_CENTRES,
    clustering.cluster_snr: clustering_sql.SIGNAL_TO_NOISE,
    clustering.vector_distance: clustering_sql.DISTANCES_TO_LABEL_MEANS,
    pictures.pixel_channels: pictures_sql.REPACKED_PIXELS,
    pictures.box_blur: pictures_sql.BLURRED_PIXELS,
    pictures.sample_density_grid: pictures_sql.DENSITY_SEEDS,
    spatial.bounding_box: spatial_sql.BOUNDING_BOX,
    spatial.grid_bin: spatial_sql.SECTORS,
    spatial.quadtree_rollup: spatial_sql.QUADTREE,
    spatial.spatial_outliers: spatial_sql.OUTLIERS,
    spatial.escaping_points: spatial_sql.ESCAPE_TESTS,
    spatial.outlier_removal_job: spatial_sql.REMAINING_FAST_POINTS,
    routes.bfs_levels: routes_sql.HOP_COUNTS,
}


@pytest.mark.parametrize("query", QUERIES_AND_SQL, ids=lambda query: query.__name__)
def test_query_matches_reference_sql(spark, dataset, query):
    assert_matches_sql(
        query(spark, dataset.folder), dataset.sql(QUERIES_AND_SQL[query])
    )
