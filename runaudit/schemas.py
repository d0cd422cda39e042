"""Fixed schemas of the input tables and of the tables the jobs write.

Every read names its schema; nothing is inferred.
"""

from pyspark.sql import types as T

# --- evidence item, metric entry and audit details -------------------------

EVIDENCE_ITEM = T.StructType([
    T.StructField("source", T.StringType()),
    T.StructField("metric", T.StringType()),
    T.StructField("value_text", T.StringType()),
    T.StructField("value_number", T.DoubleType()),
    T.StructField("threshold", T.DoubleType()),
    T.StructField("passed", T.BooleanType()),
    T.StructField("finding", T.StringType()),
])

AUDIT_DETAILS = T.StructType([
    T.StructField("job_name", T.StringType()),
    T.StructField("policy_version", T.StringType()),
    T.StructField("enabled", T.BooleanType()),
])

# --- input tables -------------------------------------------------------------

_PARAM = T.StructType([T.StructField("name", T.StringType()), T.StructField("value", T.StringType())])

INPUTS = {
    "jobs": "job_id long, job_name string, creator string, created_at timestamp",
    "run_periods": "run_id long, job_id long, period_start timestamp, period_end timestamp, result_state string",
    "raw_runs": T.StructType([
        T.StructField("run_id", T.LongType()), T.StructField("job_id", T.LongType()),
        T.StructField("start_ms", T.LongType()), T.StructField("end_ms", T.LongType()),
        T.StructField("setup_ms", T.LongType()), T.StructField("queue_ms", T.LongType()),
        T.StructField("execution_ms", T.LongType()), T.StructField("cleanup_ms", T.LongType()),
        T.StructField("life_cycle_state", T.StringType()), T.StructField("result_state", T.StringType()),
        T.StructField("state_message", T.StringType()),
        T.StructField("parameters", T.ArrayType(_PARAM)),
        T.StructField("listed_at", T.TimestampType()),
    ]),
    "run_tasks": "job_id long, run_id long, task_key string, source_path string",
    "source_files": "source_path string, content binary, error string, exported_at timestamp",
    "analysis_requests": ("source_run_id long, source_job_id long, scenario string, report_locale string, "
                          "status string, analyzer_run_id long, requested_at timestamp, updated_at timestamp, "
                          "error string"),
    "watched_jobs": ("job_id long, job_name string, enabled boolean, status string, policy_version string, "
                     "output_table_overrides string, added_by string, added_at timestamp, updated_at timestamp"),
    "registry_commands": ("seq long, kind string, job_id long, enabled boolean, policy_version string, "
                          "email string, user_name string, event_time timestamp"),
    "customer_events": "customer_id long, event_date date, event_type string, amount double, source_run_id long",
    "customer_ltv": "customer_id long, ltv double, as_of_date date, scenario string, source_run_id long",
    "model_replies": ("source_run_id long, prompt_hash string, reply string, latency_ms long, error string, "
                      "replied_at timestamp"),
    "chat_turns": ("conv_id long, turn long, role string, content string, source_run_id long, locale string, "
                   "sent_at timestamp"),
    "policy_files": "policy_path string, policy_text string, modified_at timestamp",
}

# --- tables the jobs write ------------------------------------------------------

STORED = {
    "analysis_requests": INPUTS["analysis_requests"],
    "watched_jobs": INPUTS["watched_jobs"],
    "customer_ltv": INPUTS["customer_ltv"],
    "model_replies": INPUTS["model_replies"],
    "released_ltv": ("source_job_id long, customer_id long, ltv double, as_of_date date, source_run_id long, held_back long"),
    "held_back_runs": "source_job_id long, source_run_id long, end_time timestamp, verdict string, released_run_id long",
    "customer_sketches": "run_id long, job_id long, end_time timestamp, input_customers binary, written_customers binary",
    "watcher_state": ("job_id long, last_end_time timestamp, last_run_id long, last_checked_at timestamp, "
                      "status string"),
    "run_reports": ("report_id string, source_run_id long, source_job_id long, scenario string, "
                    "report_locale string, verdict string, severity string, score double, summary string, "
                    "evidence_json string, suggested_diff string, policy_version string, policy_hash string, "
                    "policy_snapshot string, model_endpoint string, created_at timestamp"),
    "quality_metrics": ("source_run_id long, metric_key string, metric_value double, threshold_value double, "
                        "passed boolean, measured_at timestamp"),
    "source_snapshots": ("source_run_id long, task_key string, source_path string, source_text string, "
                         "captured_at timestamp"),
    "llm_invocations": ("source_run_id long, endpoint string, status string, latency_ms long, "
                        "input_tokens long, output_tokens long, error string, invoked_at timestamp"),
    "chat_answers": ("conv_id long, source_run_id long, prompt_hash string, answer string, latency_ms long, error string, "
                     "answered_at timestamp"),
    "watch_audit_log": ("event_id string, seq long, job_id long, action string, actor string, "
                        "details_json string, event_time timestamp"),
    "registry_rejections": "seq long, job_id long, kind string, reject_reason string, event_time timestamp",
    "late_runs": ("run_id long, job_id long, end_time timestamp, listed_at timestamp, "
                  "cursor_end_time timestamp, cursor_run_id long"),
    "stream_requests": "source_run_id long, source_job_id long, scenario string, status string, listed_at timestamp",
}
