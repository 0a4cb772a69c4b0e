"""DuckDB reference queries for the ``monitoring`` jobs. Approximate results and timings are not covered."""

from beatwatch.plans.shared_sql import MESSAGES, OUTCOMES, RATIOS, SERVED

_SENDS = "sends AS (SELECT DISTINCT topic, subject_id, sent_at, payload, score FROM served WHERE reason IS NULL)"

EARLY_WARNINGS = f"""
WITH {SERVED}, {_SENDS}
SELECT topic, subject_id, sent_at, score, sex, age FROM sends LEFT JOIN subjects USING (subject_id) WHERE score > 0.9
"""

EPISODES = f"""
WITH {SERVED}, {_SENDS},
marked AS (
    SELECT subject_id, sent_at, score, row_number() OVER in_order AS beat_no,
           coalesce(lag(score) OVER in_order > 0.5 AND sent_at - lag(sent_at) OVER in_order <= INTERVAL 60 SECOND,
                    false) AS continues
    FROM sends WHERE subject_id IS NOT NULL WINDOW in_order AS (PARTITION BY subject_id ORDER BY sent_at, score)
),
runs AS (SELECT *, count(*) FILTER (NOT continues) OVER (PARTITION BY subject_id ORDER BY beat_no) AS run FROM marked)
SELECT subject_id, min(sent_at) AS started_at, max(sent_at) AS ended_at, count(*) AS n_beats, avg(score) AS mean_score
FROM runs WHERE score > 0.5 GROUP BY subject_id, run HAVING count(*) >= 5
"""

LATEST_RISK = f"""
WITH {SERVED}
SELECT subject_id, max(sent_at) AS last_sent_at, last(score ORDER BY sent_at, score) AS last_score,
       last(prediction ORDER BY sent_at, score) AS last_prediction, count(*) AS n_scored, max(score) AS max_score
FROM served WHERE reason IS NULL AND subject_id IS NOT NULL GROUP BY subject_id
"""

SESSIONS = f"""
WITH {SERVED},
marked AS (
    SELECT *, sent_at - lag(sent_at) OVER (PARTITION BY subject_id ORDER BY sent_at) > INTERVAL 60 SECOND AS after_gap
    FROM served WHERE subject_id IS NOT NULL
),
sessions AS (SELECT *, count(*) FILTER (after_gap) OVER (PARTITION BY subject_id ORDER BY sent_at) AS no FROM marked)
SELECT subject_id, min(sent_at) AS started_at, max(sent_at) AS ended_at, count(*) AS n_messages,
       count(score) AS n_scored, count(*) FILTER (score > 0.5) AS n_positive, max(score) AS max_score
FROM sessions GROUP BY subject_id, no
"""

RUNNING_METRICS = f"""
WITH {SERVED}
SELECT coalesce(topic, 'all') AS topic, count(*) AS n_messages, count(reason) AS n_rejected,
       count(*) FILTER (reason IS NULL AND label IS NULL) AS n_unlabelled, {OUTCOMES}, {RATIOS}
FROM served GROUP BY ROLLUP (served.topic)
"""

SLIDING_POSITIVE_RATE = f"""
WITH {SERVED}
SELECT topic, to_timestamp((floor(epoch(sent_at) / 900) - quarters_back) * 900) AS window_start,
       count(score) AS n_scored, count(reason) AS n_rejected, count(*) FILTER (prediction = 1) AS n_positive,
       avg(prediction) AS positive_rate, avg(score) AS mean_score
FROM served, range(4) AS windows(quarters_back) GROUP BY ALL
"""

RANGE_DRIFT = f"""
WITH {MESSAGES},
arrived AS (
    SELECT make_timestamp(epoch_us(sent_at))::DATE AS sent_day, unnest(samples) AS value,
           unnest(range(1, 188))::INTEGER AS sample_no
    FROM valid
)
SELECT sent_day, sample_no, count(*) AS n_beats, count(*) FILTER (value < feature_min[sample_no]) AS n_below,
       count(*) FILTER (value > feature_max[sample_no]) AS n_above,
       min(value) AS min_value, max(value) AS max_value, avg(value) AS mean_value
FROM arrived JOIN logistic_models ON model_name = 'logistic_live' GROUP BY ALL
"""
