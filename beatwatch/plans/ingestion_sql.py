"""DuckDB reference queries for the ``ingestion`` jobs."""

from beatwatch.plans.shared_sql import (
    BEATS,
    MESSAGES,
    REPLAY_LINES,
    TRAINING_LINES,
    cells,
)

LINES_PARSED_BY_POSITION = (
    f"WITH {TRAINING_LINES} SELECT cohort, samples, label FROM typed_lines"
)

LINES_PARSED_BY_NAME = f"""
WITH {REPLAY_LINES}
SELECT file_name, line_no, samples, (187 - list_count(samples))::INTEGER AS n_null, label FROM named_lines
"""

REJECTED_LINES = f"""
WITH {TRAINING_LINES}
SELECT file_name, line_no, reason,
       CASE reason WHEN 'short_line' THEN n_cells + 1 WHEN 'invalid_sample' THEN list_position(samples, NULL)
                   ELSE 188 END AS cell_no,
       n_cells, line_text
FROM typed_lines WHERE reason IS NOT NULL
"""

HEADER_AUDIT = f"""
WITH all_lines AS (
    SELECT source, file_name, line_no, {cells("line_text")} AS cells
    FROM (SELECT 'training' AS source, * FROM training_lines UNION ALL SELECT 'replay', * FROM replay_lines)
),
headers AS (
    SELECT source, file_name, coalesce(any_value(cells) FILTER (line_no = 1), []) AS names FROM all_lines GROUP BY ALL
)
SELECT source, file_name, len(names)::INTEGER AS n_names,
       len([i FOR i IN range(1, 188) IF NOT list_contains(names, 't' || i)])::INTEGER AS n_missing_samples,
       list_contains(names, 'label') AS has_label,
       names[1:188] = list_append(['t' || i FOR i IN range(1, 188)], 'label') AS in_standard_order,
       count(*) FILTER (line_no <> 1) AS n_lines,
       count(*) FILTER (line_no <> 1 AND len(cells) <> len(names)) AS n_ragged
FROM all_lines JOIN headers USING (source, file_name) GROUP BY ALL
"""

EXPORTED_BEATS = f"WITH {BEATS} SELECT cohort, samples, label FROM usable"

LOADED_FILES = f"""
WITH {TRAINING_LINES}
SELECT file_name, count(*) FILTER (reason IS NULL) AS n_loaded,
       count(*) FILTER (reason IS NULL AND label = 1) AS n_positive, count(reason) AS n_rejected,
       coalesce(sum(list_sum(samples)) FILTER (reason IS NULL), 0) AS sample_sum
FROM typed_lines GROUP BY file_name
"""

DECODED_MESSAGES = f"""
WITH {MESSAGES}
SELECT topic, partition_no, msg_offset, label,
       {", ".join(f"samples[{position}] AS t{position}" for position in range(1, 188))}
FROM valid
"""

REJECTED_MESSAGES = f"""
WITH {MESSAGES}
SELECT topic, partition_no, msg_offset, reason, sample_no, payload FROM decoded WHERE reason IS NOT NULL
"""

ARCHIVED_SENDS = f"""
WITH {MESSAGES}
SELECT DISTINCT ON (topic, subject_id, sent_at, payload) topic, subject_id, sent_at, samples, label FROM valid
"""
