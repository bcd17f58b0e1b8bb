"""Each report equals its reference SQL run by DuckDB over the same tables."""

import duckdb
import pytest

from table_checks import assert_rows_close, data_dir
from plinth.plans import artist_load_jobs as L
from plinth.plans import artist_reports as A
from plinth.plans import artist_table_jobs as J
from plinth.plans import comment_jobs as C
from plinth.plans import file_jobs as FJ
from plinth.plans import price_jobs as P
from plinth.plans import regression_jobs as R
from plinth.plans import stream_jobs as S

TABLES = ["artists", "artist_lines", "artist_crawls", "regression_train", "regression_test", "comments", "price_lines"]

CASES = [
    (A.top_tag_leaders, A.TOP_TAG_LEADERS_SQL),
    (A.top_tag_leaders_mb, A.CATALOG_TAG_LEADERS_SQL),
    (A.top_tag_leaders_trimmed, A.TRIMMED_TAG_LEADERS_SQL),
    (A.explode_lastfm_tags, A.EXPLODE_TAGS_SQL),
    (A.lastfm_tag_counts, A.TAG_COUNTS_SQL),
    (A.lastfm_tag_counts_trimmed, A.TRIMMED_TAG_COUNTS_SQL),
    (S.lastfm_tag_counts_stream, A.TAG_COUNTS_SQL),
    (A.top_lastfm_tags, A.TOP_TAGS_SQL),
    (A.most_common_lastfm_tag, A.MOST_COMMON_TAG_SQL),
    (A.rank_artists_within_tag, A.RANK_WITHIN_TAG_SQL),
    (A.top_artist_by_scrobbles, A.TOP_ARTIST_BY_SCROBBLES_SQL),
    (A.top_artists_by_listeners, A.TOP_ARTISTS_BY_LISTENERS_SQL),
    (A.top_artist_per_country, A.TOP_ARTIST_PER_COUNTRY_SQL),
    (A.top10_artists_per_country, A.TOP10_ARTISTS_PER_COUNTRY_SQL),
    (A.listeners_moments_by_country, A.LISTENER_MOMENTS_BY_COUNTRY_SQL),
    (A.artists_latest_crawl, A.LATEST_CRAWL_SQL),
    (A.related_tags, A.RELATED_TAGS_SQL),
    (A.artist_monthly_growth, A.MONTHLY_GROWTH_SQL),
    (A.listener_chart_daily, A.DAILY_CHART_SQL),
    (J.artist_reports_job, J.ARTIST_REPORTS_SQL),
    (J.artists_crawl_refresh, J.CRAWL_REFRESH_SQL),
    (L.artist_csv_parse_unquoted, L.UNQUOTED_PARSE_SQL),
    (L.artists_table_load, L.QUOTED_LOAD_SQL),
    (L.artists_load_rerun, L.QUOTED_LOAD_SQL),
    (S.artist_lines_ingest_stream, L.QUOTED_LOAD_SQL),
    (L.artist_lines_rejects, L.REJECTS_SQL),
    (FJ.regression_csv_roundtrip, FJ.REGRESSION_ROUNDTRIP_SQL),
    (FJ.comments_csv_roundtrip, FJ.COMMENTS_ROUNDTRIP_SQL),
    (P.price_lines_parse, P.PRICE_LINES_PARSE_SQL),
    (P.price_moments_job, P.PRICE_MOMENTS_SQL),
    (P.price_moments_merge, P.PRICE_MOMENTS_SQL),
    (S.price_moments_stream, P.PRICE_MOMENTS_SQL),
    (P.price_moments_by_day, P.PRICE_MOMENTS_BY_DAY_SQL),
    (P.price_mean_variance, P.PRICE_MEAN_VARIANCE_SQL),
    (R.regression_column_summary, R.COLUMN_SUMMARY_SQL),
    (R.regression_column_norms, R.COLUMN_NORMS_SQL),
    (R.regression_gram_matrix, R.GRAM_MATRIX_SQL),
    (R.regression_scaled_columns, R.SCALED_COLUMNS_SQL),
    (R.regression_mean_gradient, R.MEAN_GRADIENT_SQL),
    (R.regression_residuals, R.RESIDUALS_SQL),
    (R.ols_fit_weights, R.OLS_WEIGHTS_SQL),
    (R.ols_r_squared, R.OLS_R_SQUARED_SQL),
    (R.ols_predict_test, R.OLS_PREDICT_TEST_SQL),
    (R.ols_predict_batch_norms, R.OLS_PREDICT_BATCH_NORMS_SQL),
    (FJ.ols_fit_predict_job, R.OLS_PREDICT_TEST_SQL),
    (FJ.predictions_csv_sink, R.OLS_PREDICTION_LINES_SQL),
    (R.regression_holdout_comparison, R.HOLDOUT_COMPARISON_SQL),
    (R.gd_ten_step_trace, R.TEN_STEP_TRACE_SQL),
    (R.gd_fit_weights, R.GD_FIT_SQL),
    (R.gd_fit_no_intercept, R.GD_FIT_NO_INTERCEPT_SQL),
    (R.gd_predict_test, R.GD_PREDICT_SQL),
    (R.sql_scoring_function, R.GD_PREDICT_SQL),
    (R.saved_model_rescore, R.GD_PREDICT_SQL),
    (R.gd_pipeline_predict, R.GD_PREDICT_SQL),
    (C.comments_train_validation_split, C.TRAIN_VALIDATION_SPLIT_SQL),
    (C.comments_split_label_counts, C.SPLIT_LABEL_COUNTS_SQL),
    (C.tokenize_comments, C.TOKENIZE_SQL),
    (C.comment_vocabulary, C.VOCABULARY_SQL),
    (C.comments_hashed_tf, C.HASHED_TF_SQL),
    (C.comments_idf_weights, C.IDF_WEIGHTS_SQL),
    (C.comments_tfidf_features, C.TFIDF_FEATURES_SQL),
    (C.roc_auc_by_length, C.LENGTH_AUC_SQL),
]


def _duck(scale):
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{data_dir(scale)}/{t}.parquet')")
    return con


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("query,sql", CASES, ids=[q.__name__ for q, _ in CASES])
def test_matches_reference_sql(spark, scale, query, sql):
    df = query(spark, data_dir(scale))
    actual = df.collect()
    cur = _duck(scale).execute(sql)
    expected = cur.fetchall()
    assert [c[0] for c in cur.description] == df.columns
    assert_rows_close(actual, expected)
