"""DuckDB reference queries for the jobs in ``system``."""

from beatwatch.plans.shared_sql import REPLAY_LINES, SCREENING_BEATS, scored_by_logistic

REPLAY_PREDICTIONS = f"""
WITH {REPLAY_LINES},
valid AS (
    SELECT * FROM named_lines WHERE list_count(samples) = 187 AND (coalesce(label_text, '') = '' OR label IN (0, 1))
)
SELECT 'ecg_data_' || cohort AS topic, label, prediction, score FROM ({scored_by_logistic("valid")})
"""

MONITORED_BEATS = f"""
WITH {SCREENING_BEATS}
SELECT CASE WHEN subject_id IS NULL THEN 'ecg_anonymous' ELSE 'ecg_patients' END AS topic, subject_id,
       began_at AS sent_at, prediction, score
FROM ({scored_by_logistic("stretched")})
"""
