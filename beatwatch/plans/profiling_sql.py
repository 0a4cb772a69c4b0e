"""DuckDB reference queries for the ``profiling`` jobs. Quantile bands are approximate and are not covered."""

from beatwatch.plans.shared_sql import BEATS, RECORDINGS

COHORT_COUNTS = f"""
WITH {BEATS},
described AS (SELECT *, coalesce(label::VARCHAR, 'unknown') AS label_text FROM packed)
SELECT coalesce(cohort, 'all') AS cohort, coalesce(label_text, 'all') AS label_text, count(*) AS n_beats,
       count(*) FILTER (list_bool_and(is_finite)) AS n_complete,
       count(*) FILTER (len([1 FOR value IN samples IF value = 0]) = 187) AS n_flat,
       count(DISTINCT subject_id) AS n_subjects
FROM described GROUP BY ROLLUP (described.cohort, described.label_text)
"""

DIAGNOSIS_COUNTS = f"""
WITH {RECORDINGS}
SELECT coalesce(nullif(lower(trim(diagnosis, ' ')), ''), 'unknown') AS diagnosis,
       count(DISTINCT subjects.subject_id) AS n_subjects, count(DISTINCT signals.subject_id) AS n_recorded,
       count(DISTINCT record_id) AS n_records, count(DISTINCT signal_id) AS n_signals,
       count(DISTINCT record_id) FILTER (lead = 'II') AS n_lead_ii_records
FROM subjects LEFT JOIN signals ON signals.subject_id = subjects.subject_id GROUP BY 1
"""

LEAD_QUALITY = f"""
WITH {RECORDINGS},
elements AS (
    SELECT signal_id, unnest(samples) AS value, generate_subscripts(samples, 1) AS position FROM signals
),
gaps AS (
    SELECT signal_id, count(*) AS gap
    FROM (SELECT signal_id, position - row_number() OVER (PARTITION BY signal_id ORDER BY position) AS gap_id
          FROM elements WHERE value IS NULL OR isnan(value))
    GROUP BY signal_id, gap_id
),
missing AS (SELECT signal_id, sum(gap) AS n_missing, max(gap) AS longest_gap FROM gaps GROUP BY signal_id)
SELECT coalesce(nullif(lead, ''), 'UNKNOWN') AS lead_name, count(*) AS n_signals,
       count(*) FILTER (coalesce(len(samples), 0) = 0) AS n_empty,
       coalesce(sum(len(samples)), 0)::BIGINT AS n_samples, coalesce(sum(n_missing), 0)::BIGINT AS n_missing,
       coalesce(sum(len([1 FOR value IN samples IF isinf(value)])), 0)::BIGINT AS n_infinite,
       coalesce(max(longest_gap), 0)::INTEGER AS longest_gap,
       min(list_min([value FOR value IN samples IF isfinite(value)])) AS min_mv,
       max(list_max([value FOR value IN samples IF isfinite(value)])) AS max_mv
FROM signals LEFT JOIN missing USING (signal_id) GROUP BY 1
"""

MEAN_WAVEFORM = f"""
WITH {BEATS},
measured AS MATERIALIZED (
    SELECT label, samples, coalesce(list_max([i FOR i IN range(1, 188) IF samples[i] <> 0]), 0) AS last_nonzero
    FROM usable
)
SELECT label, sample_no::INTEGER AS sample_no, count(*) AS n_beats, avg(value) AS mean_value,
       stddev_samp(value) AS std_value, count(*) FILTER (sample_no > last_nonzero) AS n_padding
FROM (SELECT label, last_nonzero, unnest(samples) AS value, unnest(range(1, 188)) AS sample_no FROM measured)
GROUP BY ALL
"""
