"""DuckDB reference queries for the ``serving`` jobs."""

from beatwatch.plans.shared_sql import (
    MESSAGES,
    MODEL_CHANGED_AT,
    SERVED,
    scored_by_all,
    scored_by_logistic,
)

LOGISTIC_PREDICTIONS = f"""
WITH {SERVED} SELECT topic, partition_no, msg_offset, label, prediction, score FROM served WHERE reason IS NULL
"""

FOREST_PREDICTIONS = f"""
WITH RECURSIVE {MESSAGES}, {scored_by_all("valid")}
SELECT topic, partition_no, msg_offset, label, prediction, score FROM scored WHERE model_name = 'forest_live'
"""

MLP_PREDICTIONS = f"""
WITH RECURSIVE {MESSAGES}, {scored_by_all("valid")}
SELECT topic, partition_no, msg_offset, label, prediction, score FROM scored WHERE model_name = 'mlp_live'
"""

# Expected output of serve_after_restart and serve_rate_limited, excluding the job-assigned run_no and batch_no.
MESSAGE_RESULTS = f"""
WITH {SERVED}
SELECT topic, partition_no, msg_offset, CASE WHEN reason IS NULL THEN 'scored' ELSE 'rejected' END AS status,
       label, prediction, score
FROM served
"""

PREDICTIONS_ACROSS_ROLLOVER = f"""
WITH {MESSAGES},
assigned AS (
    SELECT *, CASE WHEN arrived_at < {MODEL_CHANGED_AT} THEN 'logistic_prior' ELSE 'logistic_live' END AS model_name
    FROM valid
)
SELECT topic, partition_no, msg_offset, model_name, label, prediction, score
FROM ({scored_by_logistic("assigned", "beat.model_name")})
"""

CONSUMED_PER_PARTITION = f"""
WITH {SERVED},
placed AS (
    SELECT *, min(msg_offset) FILTER (arrived_at >= {MODEL_CHANGED_AT}) OVER (PARTITION BY topic, partition_no)
                  AS start_offset,
           coalesce(msg_offset >= start_offset, false) AS consumed
    FROM served
)
SELECT topic, partition_no, start_offset, count(*) FILTER (NOT consumed) AS n_skipped,
       count(score) FILTER (consumed) AS n_scored, count(*) FILTER (consumed AND prediction = 1) AS n_positive,
       count(reason) FILTER (consumed) AS n_rejected
FROM placed GROUP BY ALL
"""
