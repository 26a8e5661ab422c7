import pytest

from sessionflow.plans import marketplace as M
from tests.helpers import assert_same

CASES = [
    ("explode_nested_sessions", M.EXPLODED_EVENTS_SQL),
    ("split_event_info", M.SPLIT_EVENT_INFO_SQL),
    ("drop_immediate_repeats", M.DROP_IMMEDIATE_REPEATS_SQL),
    ("running_item_history", M.RUNNING_ITEM_HISTORY_SQL),
    ("session_step_and_gaps", M.STEP_AND_GAPS_SQL),
    ("previous_event_lags", M.PREVIOUS_EVENT_LAGS_SQL),
    ("running_price_stats", M.RUNNING_PRICE_STATS_SQL),
    ("last_search_before_event", M.LAST_SEARCH_SQL),
    ("price_zscore", M.PRICE_ZSCORE_SQL),
    ("history_mode_features", M.HISTORY_MODE_SQL),
    ("item_repeat_in_history", M.ITEM_REPEAT_SQL),
    ("global_event_index", M.GLOBAL_EVENT_INDEX_SQL),
    ("split_holdout_lines", M.HOLDOUT_SPLIT_SQL),
    ("class_weights_by_frequency", M.CLASS_WEIGHTS_SQL),
    ("domain_frequency_histogram", M.DOMAIN_HISTOGRAM_SQL),
    ("build_value_dictionaries", M.VALUE_DICTIONARIES_SQL),
    ("encode_events_with_dictionaries", M.ENCODED_EVENTS_SQL),
    ("validate_session_logs", M.VALIDATION_FINDINGS_SQL),
]


@pytest.mark.parametrize("name,sql", CASES, ids=[c[0] for c in CASES])
def test_against_sql(spark, sf001, name, sql):
    # values rounded to 4 decimals may differ in the last place with the summation order
    assert_same(getattr(M, name)(spark, sf001), sf001, sql, tol=1.01e-4)


@pytest.mark.parametrize("name,sql", CASES[:6], ids=[c[0] for c in CASES[:6]])
def test_odd_rows(spark, odd, name, sql):
    assert_same(getattr(M, name)(spark, odd), odd, sql, tol=1.01e-4)
