"""DuckDB reference queries for the ``scoring`` jobs."""

from beatwatch.plans.shared_sql import (
    BEATS,
    MESSAGES,
    MODEL_CHANGED_AT,
    MODELS,
    SCREENING_BEATS,
    scored_by_all,
    scored_by_logistic,
)

LOGISTIC_SCORES = f"WITH {BEATS} SELECT beat_id, label, prediction, score FROM ({scored_by_logistic('complete')})"

FOREST_SCORES = f"""
WITH RECURSIVE {BEATS}, {scored_by_all("complete")}
SELECT beat_id, label, prediction, score FROM scored WHERE model_name = 'forest_live'
"""

MLP_SCORES = f"""
WITH RECURSIVE {BEATS}, {scored_by_all("complete")}
SELECT beat_id, label, prediction, score FROM scored WHERE model_name = 'mlp_live'
"""

SCORES_PER_MODEL = f"""
WITH RECURSIVE {BEATS}, {MODELS}, {scored_by_all("complete")}
SELECT model_name, kind, count(score) AS n_scored, count(*) FILTER (score > 0.5) AS n_positive,
       avg(score) AS mean_score, min(score) AS min_score, max(score) AS max_score
FROM models LEFT JOIN scored USING (model_name) GROUP BY ALL
"""

SCORES_OF_ALL_MODELS = f"""
WITH RECURSIVE {BEATS}, {scored_by_all("complete")}
SELECT model_name, beat_id, prediction, score FROM scored
"""

TOP_CONTRIBUTIONS = f"""
WITH {BEATS}, {MESSAGES},
healthy AS (
    SELECT sample_no, avg(samples[sample_no]) AS healthy_mean
    FROM usable, range(1, 188) AS positions(sample_no) WHERE label = 0 GROUP BY sample_no
),
contributions AS (
    SELECT topic, partition_no, msg_offset, sample_no, samples[sample_no] AS sample_value, healthy_mean,
           coalesce(coefficients[sample_no] * (sample_value - healthy_mean)
                    / nullif(feature_max[sample_no] - feature_min[sample_no], 0), 0) AS contribution
    FROM ({scored_by_logistic("valid")}), healthy, logistic_models
    WHERE score > 0.9 AND model_name = 'logistic_live'
)
SELECT topic, partition_no, msg_offset,
       row_number() OVER (PARTITION BY topic, partition_no, msg_offset ORDER BY contribution DESC, sample_no)::INTEGER
           AS rank_no,
       sample_no::INTEGER AS sample_no, sample_value, healthy_mean, contribution
FROM contributions QUALIFY rank_no <= 5
"""

PREVIEW = f"""
WITH {BEATS}
SELECT beat_id, label, prediction, 1 - score AS probability_0, score AS probability_1
FROM ({scored_by_logistic("usable")}) ORDER BY beat_id LIMIT 20
"""

SCORES_PER_RECORD = f"""
WITH {SCREENING_BEATS}
SELECT record_id, count(*) AS n_beats, count(*) FILTER (score > 0.5) AS n_positive,
       avg(score) AS mean_score, max(score) AS max_score
FROM ({scored_by_logistic("stretched")}) GROUP BY record_id
"""

RISK_PER_SUBJECT = f"""
WITH {BEATS}
SELECT subject_id, diagnosis, count(*) AS n_beats, count(*) FILTER (score > 0.5) AS n_positive,
       avg(score) AS mean_score, median(score) AS median_score, max(score) AS max_score,
       2 * n_positive > n_beats AS at_risk
FROM ({scored_by_logistic("complete")}) LEFT JOIN subjects USING (subject_id)
WHERE subject_id IS NOT NULL GROUP BY subject_id, diagnosis
"""

MERGED_PREDICTIONS = f"""
WITH {MESSAGES},
live AS ({scored_by_logistic("valid")}),
earlier AS ({scored_by_logistic("valid", "'logistic_prior'")} WHERE arrived_at < {MODEL_CHANGED_AT})
SELECT topic, partition_no, msg_offset, live.score, live.prediction, earlier.prediction AS prior_prediction,
       coalesce(earlier.prediction <> live.prediction, false) AS changed
FROM live LEFT JOIN earlier USING (topic, partition_no, msg_offset)
"""
