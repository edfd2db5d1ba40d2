"""Every query with reference SQL returns the same rows as that SQL, on normal and odd data."""

from __future__ import annotations

import pytest

from helpers import assert_same_rows, duck
from quarry.plans import exceptions as exc
from quarry.plans import messages as msg
from quarry.plans import sentiment as sen
from quarry.plans import servicelog as svc
from quarry.plans import text as txt
from quarry.plans import vectors as vec
from quarry.plans.reference_sql import reference_sql
from quarry.streaming import exceptions as sexc
from quarry.streaming import messages as smsg
from quarry.streaming import service as ssvc

QUERIES = {
    "parsed_service_log": svc.parsed_service_log,
    "client_info_parts": svc.client_info_parts,
    "client_os_details": svc.client_os_details,
    "client_os_dimensions": svc.client_os_dimensions,
    "client_device_dimensions": svc.client_device_dimensions,
    "enriched_service_events": svc.enriched_service_events,
    "recover_kpi_totals": svc.recover_kpi_totals,
    "recover_kpi_totals_stream": ssvc.recover_kpi_totals_stream,
    "os_user_rollup": svc.os_user_rollup,
    "device_user_rollup": svc.device_user_rollup,
    "enroll_kpi_totals": svc.enroll_kpi_totals,
    "service_kpi_report": svc.service_kpi_report,
    "service_kpi_report_rdd": svc.service_kpi_report_rdd,
    "recover_kpi_totals_exploratory": svc.recover_kpi_totals_exploratory,
    "users_by_generation": svc.users_by_generation,
    "users_by_family": svc.users_by_family,
    "mac_family_total": svc.mac_family_total,
    "users_by_os_name": svc.users_by_os_name,
    "users_by_os_version": svc.users_by_os_version,
    "outcome_pair_counts": svc.outcome_pair_counts,
    "users_with_both_outcomes": svc.users_with_both_outcomes,
    "daily_service_kpi_report": svc.daily_service_kpi_report,
    "service_log_quality_counts": svc.service_log_quality_counts,
    "service_log_dedup_upsert": svc.service_log_dedup_upsert,
    "hourly_recover_requests_stream": ssvc.hourly_recover_requests_stream,
    "recovery_sessions": svc.recovery_sessions,
    "recovery_device_moves": svc.recovery_device_moves,
    "user_recovery_summary": svc.user_recovery_summary,
    "recover_top_users_by_day": svc.recover_top_users_by_day,
    "os_device_user_matrix": svc.os_device_user_matrix,
    "recover_outcomes_by_os_type": svc.recover_outcomes_by_os_type,
    "recover_outcomes_by_device_type": svc.recover_outcomes_by_device_type,
    "recover_failures_by_error_code": svc.recover_failures_by_error_code,
    "recover_outcomes_by_os_version": svc.recover_outcomes_by_os_version,
    "recover_users_by_label": svc.recover_users_by_label,
    "exception_records": exc.exception_records,
    "exception_count_report": exc.exception_count_report,
    "exception_counts_stream": sexc.exception_counts_stream,
    "exception_counts_by_server": exc.exception_counts_by_server,
    "exception_counts_by_hour": exc.exception_counts_by_hour,
    "exception_type_counts": exc.exception_type_counts,
    "exception_counts_by_day": exc.exception_counts_by_day,
    "server_log_entries": exc.server_log_entries,
    "severe_lines_without_record": exc.severe_lines_without_record,
    "exception_summaries": exc.exception_summaries,
    "word_counts": txt.word_counts,
    "word_index": txt.word_index,
    "phrase_search": txt.phrase_search,
    "feature_matrix_product": sen.feature_matrix_product,
    "sentiment_model_update": sen.sentiment_model_update,
    "recover_users_any_period": svc.recover_users_any_period,
    "enrolment_cohorts": svc.enrolment_cohorts,
    "word_occurrence_count": txt.word_occurrence_count,
    "search_word_by_file": txt.search_word_by_file,
    "stop_word_set": txt.stop_word_set,
    "clean_message_tokens": txt.clean_message_tokens,
    "top_content_words": txt.top_content_words,
    "message_char_bigrams": txt.message_char_bigrams,
    "hashed_bigram_features": sen.hashed_bigram_features,
    "naive_bayes_model": sen.naive_bayes_model,
    "sentiment_predictions": sen.sentiment_predictions,
    "sentiment_accuracy": sen.sentiment_accuracy,
    "libsvm_parsed_points": vec.libsvm_parsed_points,
    "row_matrix_shape": vec.row_matrix_shape,
    "indexed_row_matrix": vec.indexed_row_matrix,
    "coordinate_matrix_entries": vec.coordinate_matrix_entries,
    "feature_column_stats": vec.feature_column_stats,
    "english_keyword_messages_stream": smsg.english_keyword_messages_stream,
    "deduplicated_message_stream": smsg.deduplicated_message_stream,
    "keyword_messages_per_minute": smsg.keyword_messages_per_minute,
    "message_language_counts": msg.message_language_counts,
    "top_keyword_authors": msg.top_keyword_authors,
}


def test_every_reference_has_a_query():
    assert set(reference_sql()) <= set(QUERIES)


@pytest.mark.parametrize("dataset", ["sf0.001", "odd"])
@pytest.mark.parametrize("name", sorted(QUERIES))
def test_query_matches_reference(spark, name, dataset):
    import os

    from conftest import data_root

    data_dir = os.path.join(data_root(), dataset)
    sql = reference_sql()[name]
    df = QUERIES[name](spark, data_dir)
    expected = duck(data_dir).execute(sql).fetchall()
    cols = [d[0] for d in duck(data_dir).execute(sql).description]
    assert [c.lower() for c in df.columns] == [c.lower() for c in cols], (df.columns, cols)
    assert_same_rows([tuple(r) for r in df.collect()], expected)
