"""Check every job expressible in SQL against its reference query on the sample, edge-case and empty archives."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from beatwatch.plans import (
    evaluation,
    evaluation_sql,
    ingestion,
    ingestion_sql,
    monitoring,
    monitoring_sql,
    preparation,
    preparation_sql,
    profiling,
    profiling_sql,
    scoring,
    scoring_sql,
    serving,
    serving_sql,
    system,
    system_sql,
)
from tests.support import LARGE_DATA_SETTINGS
from tests.support.compare import assert_matches_sql

JOBS_WITH_SQL = {
    system.replay_and_serve: system_sql.REPLAY_PREDICTIONS,
    system.monitor_raw_recordings: system_sql.MONITORED_BEATS,
    ingestion.csv_typed_scan: ingestion_sql.LINES_PARSED_BY_POSITION,
    ingestion.csv_conform_by_name: ingestion_sql.LINES_PARSED_BY_NAME,
    ingestion.csv_reject_lines: ingestion_sql.REJECTED_LINES,
    ingestion.csv_header_audit: ingestion_sql.HEADER_AUDIT,
    ingestion.csv_export_cohorts: ingestion_sql.EXPORTED_BEATS,
    ingestion.csv_incremental_load: ingestion_sql.LOADED_FILES,
    ingestion.message_decode: ingestion_sql.DECODED_MESSAGES,
    ingestion.message_rejects: ingestion_sql.REJECTED_MESSAGES,
    ingestion.message_archive_merge: ingestion_sql.ARCHIVED_SENDS,
    preparation.signal_fill_missing: preparation_sql.FILLED_SIGNALS,
    preparation.signal_crop: preparation_sql.CROPPED_SIGNALS,
    preparation.signal_downsample: preparation_sql.DOWNSAMPLED_SIGNALS,
    preparation.signal_pad_to_length: preparation_sql.PADDED_BEATS,
    preparation.cohort_filter: preparation_sql.STUDY_SIGNALS,
    preparation.feature_assembly: preparation_sql.FEATURE_VECTORS,
    preparation.minmax_fit: preparation_sql.SAMPLE_RANGES,
    preparation.minmax_transform: preparation_sql.SCALED_MESSAGES,
    profiling.dataset_profile: profiling_sql.COHORT_COUNTS,
    profiling.diagnosis_profile: profiling_sql.DIAGNOSIS_COUNTS,
    profiling.lead_quality_profile: profiling_sql.LEAD_QUALITY,
    profiling.class_mean_waveform: profiling_sql.MEAN_WAVEFORM,
    scoring.score_logistic: scoring_sql.LOGISTIC_SCORES,
    scoring.score_forest: scoring_sql.FOREST_SCORES,
    scoring.score_mlp: scoring_sql.MLP_SCORES,
    scoring.model_save_and_reload: scoring_sql.SCORES_PER_MODEL,
    scoring.export_models_to_plain_spark: scoring_sql.SCORES_OF_ALL_MODELS,
    scoring.explain_high_risk_beats: scoring_sql.TOP_CONTRIBUTIONS,
    scoring.prediction_preview: scoring_sql.PREVIEW,
    scoring.score_raw_recordings: scoring_sql.SCORES_PER_RECORD,
    scoring.subject_risk_summary: scoring_sql.RISK_PER_SUBJECT,
    scoring.rescore_log_merge: scoring_sql.MERGED_PREDICTIONS,
    evaluation.evaluation_report: evaluation_sql.METRICS_PER_MODEL_AND_SOURCE,
    evaluation.confusion_matrix: evaluation_sql.CONFUSION_MATRICES,
    evaluation.roc_auc_exact: evaluation_sql.ROC_AUC_PER_MODEL,
    evaluation.roc_precision_curve: evaluation_sql.CURVE_POINTS,
    evaluation.threshold_sweep: evaluation_sql.METRICS_PER_THRESHOLD,
    evaluation.warning_threshold_choice: evaluation_sql.WARNING_THRESHOLDS,
    evaluation.score_calibration: evaluation_sql.CALIBRATION,
    evaluation.evaluation_by_subgroup: evaluation_sql.METRICS_PER_SUBGROUP,
    evaluation.model_disagreement: evaluation_sql.DISAGREEMENT,
    evaluation.most_confident_errors: evaluation_sql.CONFIDENT_ERRORS,
    evaluation.forest_sample_importance: evaluation_sql.SAMPLE_IMPORTANCE,
    serving.serve_logistic_stream: serving_sql.LOGISTIC_PREDICTIONS,
    serving.serve_forest_stream: serving_sql.FOREST_PREDICTIONS,
    serving.serve_mlp_stream: serving_sql.MLP_PREDICTIONS,
    serving.serve_model_rollover: serving_sql.PREDICTIONS_ACROSS_ROLLOVER,
    serving.serve_from_start_time: serving_sql.CONSUMED_PER_PARTITION,
    monitoring.stream_early_warnings: monitoring_sql.EARLY_WARNINGS,
    monitoring.stream_sustained_warnings: monitoring_sql.EPISODES,
    monitoring.stream_latest_risk_upsert: monitoring_sql.LATEST_RISK,
    monitoring.stream_monitoring_sessions: monitoring_sql.SESSIONS,
    monitoring.stream_running_metrics: monitoring_sql.RUNNING_METRICS,
    monitoring.stream_sliding_positive_rate: monitoring_sql.SLIDING_POSITIVE_RATE,
    monitoring.stream_range_drift: monitoring_sql.RANGE_DRIFT,
}


@pytest.fixture(scope="module")
def comparisons(request, spark):
    """Run the selected comparisons concurrently, since planning and waiting dominate runtime on small tables."""
    large_data_session = spark.newSession()
    for key, value in LARGE_DATA_SETTINGS.items():
        large_data_session.conf.set(key, value)

    def run_comparison(job, session, archive):
        assert_matches_sql(job(session, archive), JOBS_WITH_SQL[job], archive)

    def submit(job, archive_name):
        session = large_data_session if archive_name == "awkward" else spark
        return pool.submit(
            run_comparison,
            job,
            session,
            request.getfixturevalue(f"{archive_name}_archive"),
        )

    selected_params = [
        item.callspec.params
        for item in request.session.items
        if item.module is request.module
    ]
    pool = ThreadPoolExecutor(6)
    yield {
        (params["job"], params["archive_name"]): submit(**params)
        for params in selected_params
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("job", JOBS_WITH_SQL, ids=lambda job: job.__name__)
@pytest.mark.parametrize("archive_name", ["sample", "awkward", "empty"])
def test_job_output_matches_reference_sql(comparisons, job, archive_name):
    comparisons[job, archive_name].result()
