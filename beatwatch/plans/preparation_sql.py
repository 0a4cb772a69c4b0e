"""DuckDB reference queries for the ``preparation`` jobs. Random splits are not covered."""

from beatwatch.plans.shared_sql import BEATS, MESSAGES, RECORDINGS, SCALED_SAMPLES

# Expected output of prepare_beat_files, excluding the randomly assigned portion column.
STUDY_BEATS = f"""
WITH {RECORDINGS}
SELECT window_id, signal_id, subject_id, label, list_resize(filled, 187, 0) AS samples
FROM cropped JOIN study USING (subject_id) WHERE lead = 'II'
"""

FILLED_SIGNALS = f"""
WITH {RECORDINGS}
SELECT signal_id, [CASE WHEN NOT isnan(value) THEN value ELSE 0 END FOR value IN samples] AS samples,
       coalesce(len([1 FOR value IN signals.samples IF value IS NULL OR isnan(value)]), 0)::INTEGER AS n_filled
FROM signals
"""

CROPPED_SIGNALS = f"WITH {RECORDINGS} SELECT window_id, signal_id, lead_name, run AS samples, truncated FROM cropped"

DOWNSAMPLED_SIGNALS = f"""
WITH {RECORDINGS}
SELECT signal_id, list_filter(samples, lambda value, i: i % 8 = 1) AS samples,
       ceil(len(signals.samples) / 8)::INTEGER AS n_samples
FROM signals
"""

PADDED_BEATS = f"""
WITH {RECORDINGS}
SELECT window_id, signal_id, list_resize(beat, 187, 0) AS samples,
       greatest(187 - len(beat), 0)::INTEGER AS n_padded, greatest(len(beat) - 187, 0)::INTEGER AS n_cut
FROM cropped
"""

STUDY_SIGNALS = f"""
WITH {RECORDINGS}
SELECT signal_id, record_id, subject_id, label, samples FROM signals JOIN study USING (subject_id) WHERE lead = 'II'
"""

FEATURE_VECTORS = f"""
WITH {BEATS}
SELECT beat_id, CASE WHEN list_bool_and(is_finite) THEN samples END AS features, label,
       len([1 FOR finite IN is_finite IF NOT finite])::INTEGER AS n_invalid,
       list_position(is_finite, false) AS first_invalid
FROM packed
"""

SAMPLE_RANGES = f"""
WITH {BEATS}
SELECT sample_no::INTEGER AS sample_no, min(value) AS feature_min, max(value) AS feature_max,
       feature_min = feature_max AS is_constant
FROM (SELECT unnest(samples) AS value, unnest(range(1, 188)) AS sample_no FROM usable) GROUP BY sample_no
"""

SCALED_MESSAGES = f"""
WITH {MESSAGES},
ranges AS (
    SELECT list(feature_min ORDER BY sample_no) AS feature_min, list(feature_max ORDER BY sample_no) AS feature_max
    FROM ({SAMPLE_RANGES}) HAVING count(*) > 0
)
SELECT topic, partition_no, msg_offset, {SCALED_SAMPLES} AS features FROM valid, ranges
"""
