"""DuckDB reference queries for the ``evaluation`` jobs, except the approximate AUC and bootstrap estimates."""

from beatwatch.plans.shared_sql import (
    BEATS,
    MESSAGES,
    MODELS,
    OUTCOMES,
    RATIOS,
    roc_auc_by,
    scored_by_all,
    scored_by_logistic,
)

_SCORED_PER_MODEL = f"WITH RECURSIVE {BEATS}, {MODELS}, {scored_by_all('usable')}"

METRICS_PER_MODEL_AND_SOURCE = f"""
WITH RECURSIVE {BEATS}, {MESSAGES},
labelled AS (
    SELECT 'beats' AS source, label, samples FROM usable
    UNION ALL SELECT 'messages', label, samples FROM valid WHERE label IS NOT NULL
),
{scored_by_all("labelled")}, {roc_auc_by("model_name, source")}
SELECT model_name, source, count(*) AS n_rows, {OUTCOMES}, {RATIOS}, any_value(roc_auc) AS roc_auc
FROM scored JOIN areas USING (model_name, source) GROUP BY model_name, source
"""

CONFUSION_MATRICES = f"""
{_SCORED_PER_MODEL},
cells AS (SELECT model_name, unnest(range(2)) AS label FROM models)
SELECT model_name, label, count(*) FILTER (prediction = 0) AS predicted_0,
       count(*) FILTER (prediction = 1) AS predicted_1
FROM cells LEFT JOIN scored USING (model_name, label) GROUP BY ALL
"""

ROC_AUC_PER_MODEL = f"""
{_SCORED_PER_MODEL}, {roc_auc_by("model_name")}
SELECT model_name, coalesce(n_positive, 0) AS n_positive, coalesce(n_negative, 0) AS n_negative, roc_auc
FROM models LEFT JOIN areas USING (model_name)
"""

CURVE_POINTS = f"""
WITH {BEATS},
coarse AS (SELECT label, floor(score * 1000000)::INTEGER AS score_millionths FROM ({scored_by_logistic("usable")}))
SELECT DISTINCT score_millionths, count(*) FILTER (label = 1) OVER down AS tp,
       count(*) FILTER (label = 0) OVER down AS fp,
       tp / nullif(count(*) FILTER (label = 1) OVER (), 0) AS sensitivity,
       fp / nullif(count(*) FILTER (label = 0) OVER (), 0) AS false_positive_rate, tp / (tp + fp) AS "precision"
FROM coarse WINDOW down AS (ORDER BY score_millionths DESC)
"""

METRICS_PER_THRESHOLD = f"""
{_SCORED_PER_MODEL},
thresholds AS (SELECT model_name, unnest(range(1, 100))::INTEGER AS threshold_pct FROM models),
decided AS (
    SELECT model_name, threshold_pct, label, (score > threshold_pct / 100)::INTEGER AS prediction
    FROM thresholds LEFT JOIN scored USING (model_name)
)
SELECT model_name, threshold_pct, {OUTCOMES}, {RATIOS} FROM decided GROUP BY model_name, threshold_pct
"""

WARNING_THRESHOLDS = f"""
{_SCORED_PER_MODEL},
positives AS (SELECT model_name, list(score ORDER BY score DESC) AS ranked FROM scored WHERE label = 1 GROUP BY ALL),
chosen AS (
    SELECT model_name, target_pct, ranked[(len(ranked) * target_pct + 99) // 100] AS threshold
    FROM positives, unnest([90, 95, 99]) AS targets(target_pct)
)
SELECT model_name, target_pct, threshold, count(*) FILTER (label = 1 AND score >= threshold) AS tp,
       count(*) FILTER (label = 0 AND score >= threshold) AS fp,
       avg((score >= threshold)::INTEGER) FILTER (label = 1) AS sensitivity,
       avg((score < threshold)::INTEGER) FILTER (label = 0) AS specificity
FROM chosen JOIN scored USING (model_name) GROUP BY ALL
"""

CALIBRATION = f"""
{_SCORED_PER_MODEL}
SELECT model_name, least(floor(score * 10), 9)::INTEGER AS score_bin, count(*) AS n_beats, avg(score) AS mean_score,
       avg(label) AS positive_rate, avg((score - label) ^ 2) AS brier
FROM scored GROUP BY ALL
"""

METRICS_PER_SUBGROUP = f"""
WITH {BEATS},
placed AS (
    SELECT usable.*, coalesce(nullif(lower(trim(sex, ' ')), ''), 'unknown') AS sex,
           CASE WHEN age >= 0 THEN age // 10 * 10 ELSE -1 END AS age_decade
    FROM usable LEFT JOIN subjects USING (subject_id)
),
scored AS ({scored_by_logistic("placed")}), {roc_auc_by("sex, age_decade")}
SELECT sex, age_decade, count(DISTINCT subject_id) AS n_subjects, {OUTCOMES},
       tp / nullif(tp + fn, 0) AS sensitivity, tn / nullif(tn + fp, 0) AS specificity, any_value(roc_auc) AS roc_auc
FROM scored JOIN areas USING (sex, age_decade) GROUP BY sex, age_decade
"""

DISAGREEMENT = f"""
{_SCORED_PER_MODEL},
verdicts AS (SELECT row_no, model_name, prediction = label AS is_right FROM scored)
SELECT one.model_name AS model_a, other.model_name AS model_b,
       count(*) FILTER (a.is_right AND b.is_right) AS both_right,
       count(*) FILTER (a.is_right AND NOT b.is_right) AS only_a_right,
       count(*) FILTER (NOT a.is_right AND b.is_right) AS only_b_right,
       count(*) FILTER (NOT a.is_right AND NOT b.is_right) AS both_wrong,
       (only_a_right - only_b_right) ^ 2 / nullif(only_a_right + only_b_right, 0) AS mcnemar
FROM models one JOIN models other ON one.model_name < other.model_name
     LEFT JOIN verdicts a ON a.model_name = one.model_name
     LEFT JOIN verdicts b ON b.model_name = other.model_name AND b.row_no = a.row_no
GROUP BY 1, 2
"""

CONFIDENT_ERRORS = f"""
WITH {BEATS}
SELECT CASE label WHEN 1 THEN 'missed' ELSE 'false_alarm' END AS error_kind,
       row_number() OVER (PARTITION BY label ORDER BY CASE label WHEN 1 THEN score ELSE -score END, beat_id)::INTEGER
           AS error_rank,
       beat_id, subject_id, score
FROM ({scored_by_logistic("usable")}) WHERE prediction <> label QUALIFY error_rank <= 100
"""

SAMPLE_IMPORTANCE = f"""
{_SCORED_PER_MODEL},
reached AS (
    SELECT tree_no, node_no, count(*) AS n, 2 * sum(label) * sum(1 - label) / count(*) AS impurity
    FROM descent JOIN numbered USING (row_no) WHERE model_name = 'forest_live' GROUP BY ALL
),
gains AS (
    SELECT split.sample_no, coalesce(here.n, 0) AS n,
           coalesce(here.impurity, 0) - coalesce(l.impurity, 0) - coalesce(r.impurity, 0) AS gain
    FROM tree_nodes split LEFT JOIN reached here USING (tree_no, node_no)
         LEFT JOIN reached l ON l.tree_no = split.tree_no AND l.node_no = split.left_node
         LEFT JOIN reached r ON r.tree_no = split.tree_no AND r.node_no = split.right_node
    WHERE model_name = 'forest_live' AND split.sample_no IS NOT NULL
)
SELECT sample_no::INTEGER AS sample_no, count(gain) AS n_splits, coalesce(sum(n), 0)::BIGINT AS n_visits,
       coalesce(sum(gain) / nullif(sum(sum(gain)) OVER (), 0), 0) AS importance
FROM range(1, 188) AS positions(sample_no) LEFT JOIN gains USING (sample_no) GROUP BY positions.sample_no
"""
