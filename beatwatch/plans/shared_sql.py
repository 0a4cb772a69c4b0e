"""Shared DuckDB expressions and common table expressions (CTEs) for the ``*_sql`` modules.

The SQL runs on views named after the archive's tables. It favors readability over performance and shares no code
with the Spark jobs, so the two implementations can be validated against each other.
"""

from __future__ import annotations


def number(expr: str) -> str:
    """Return SQL that parses a string as a finite double, yielding null for invalid input."""
    return rf"""CASE WHEN regexp_full_match({expr}, ' *[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)? *')
                      AND isfinite(TRY_CAST({expr} AS DOUBLE)) THEN TRY_CAST({expr} AS DOUBLE) END"""


def parse_integer(expr: str) -> str:
    return (
        f"CASE WHEN {number(expr)} % 1 = 0 THEN TRY_CAST({number(expr)} AS BIGINT) END"
    )


def cells(line: str) -> str:
    """Return SQL that splits a CSV line into unquoted fields."""
    return f"""CASE WHEN {line} = '' THEN [] ELSE list_transform(
        regexp_extract_all({line} || ',', '("(?:[^"]|"")*"|[^,]*),', 1),
        lambda cell: CASE WHEN cell LIKE '"%' THEN replace(cell[2:-2], '""', '"') ELSE cell END) END"""


SCALED_SAMPLES = """list_transform(samples, lambda value, i: CASE WHEN feature_max[i] = feature_min[i] THEN 0.5
    ELSE (value - feature_min[i]) / (feature_max[i] - feature_min[i]) END)"""


def scored_by_logistic(source: str, model_name: str = "'logistic_live'") -> str:
    """Return a query that adds ``score`` and ``prediction`` to ``source``. Both are null if ``samples`` is null."""
    return f"""
    SELECT beat.*, 1 / (1 + exp(-intercept - list_dot_product(coefficients, {SCALED_SAMPLES}))) AS score,
           (score > 0.5)::DOUBLE AS prediction
    FROM {source} beat JOIN logistic_models model ON model.model_name = {model_name}"""


def scored_by_all(source: str) -> str:
    """Build the ``scored`` CTE, which scores ``source`` with every saved model. Requires ``WITH RECURSIVE``."""
    return f"""
numbered AS MATERIALIZED (SELECT row_number() OVER () AS row_no, * FROM {source}),
tree_nodes AS (SELECT model_name, unnest(nodes, recursive := true) FROM forest_models),
tree_inputs AS MATERIALIZED (
    SELECT row_no, model_name, unnest({SCALED_SAMPLES}) AS z, unnest(range(1, 188)) AS sample_no
    FROM numbered, forest_models
),
descent AS (
    SELECT row_no, model_name, tree_no, node_no FROM numbered, tree_nodes WHERE node_no = 0
    UNION ALL
    SELECT row_no, model_name, tree_no, CASE WHEN z <= threshold THEN left_node ELSE right_node END
    FROM descent JOIN tree_nodes USING (model_name, tree_no, node_no)
                 JOIN tree_inputs USING (row_no, model_name, sample_no)
),
layer_shapes AS (
    SELECT model_name, weights, layer_no, layers[layer_no] AS n_in, layers[layer_no + 1] AS n_out,
           layer_no = len(layers) - 1 AS is_last,
           coalesce(list_sum([(layers[k] + 1) * layers[k + 1] FOR k IN range(1, layer_no)]), 0)::BIGINT AS base
    FROM mlp_models, unnest(range(1, len(layers))) AS numbers(layer_no)
),
units AS MATERIALIZED (
    SELECT model_name, layer_no, is_last, unit_no, weights[base + n_in * n_out + unit_no] AS bias,
           [weights[base + i * n_out + unit_no] FOR i IN range(n_in)] AS incoming
    FROM layer_shapes, unnest(range(1, n_out + 1)) AS numbers(unit_no)
),
activations AS (
    SELECT row_no, model_name, 1::BIGINT AS layer_no, false AS is_output, {SCALED_SAMPLES} AS signal
    FROM numbered, mlp_models
    UNION ALL
    SELECT row_no, model_name, layer_no + 1, is_last,
           list(CASE WHEN is_last THEN total ELSE 1 / (1 + exp(-total)) END ORDER BY unit_no)
    FROM (SELECT *, bias + list_dot_product(signal, incoming) AS total
          FROM activations JOIN units USING (model_name, layer_no))
    GROUP BY ALL
),
scores AS (
    SELECT row_no, model_name, 1 / (1 + exp(-intercept - list_dot_product(coefficients, {SCALED_SAMPLES}))) AS score
    FROM numbered, logistic_models
    UNION ALL
    SELECT row_no, model_name, list_avg(list(count_1 / (count_0 + count_1) ORDER BY tree_no))
    FROM descent JOIN tree_nodes USING (model_name, tree_no, node_no) WHERE sample_no IS NULL GROUP BY ALL
    UNION ALL
    SELECT row_no, model_name, 1 / (1 + exp(signal[1] - signal[2])) FROM activations WHERE is_output
),
scored AS (
    SELECT * EXCLUDE (samples), (score > 0.5)::DOUBLE AS prediction FROM numbered JOIN scores USING (row_no)
)"""


def roc_auc_by(group_keys: str) -> str:
    """Build the ``areas`` CTE, which computes the ROC AUC of ``scored`` per group from the positives' average ranks."""
    return f"""
areas AS (
    SELECT {group_keys}, count(*) FILTER (label = 1) AS n_positive, count(*) FILTER (label = 0) AS n_negative,
           (sum(mean_rank) FILTER (label = 1) - n_positive * (n_positive + 1) / 2)
               / nullif(n_positive * n_negative, 0) AS roc_auc
    FROM (SELECT *, (rank() OVER up + count(*) OVER up) / 2 AS mean_rank
          FROM scored WINDOW up AS (PARTITION BY {group_keys} ORDER BY score))
    GROUP BY {group_keys}
)"""


BEATS = f"""
packed AS (
    SELECT beat_id, subject_id, cohort, label, [{", ".join(f"t{position}" for position in range(1, 188))}] AS samples,
           list_transform(samples, lambda value: coalesce(isfinite(value), false)) AS is_finite
    FROM beats
),
complete AS (SELECT * EXCLUDE (is_finite) FROM packed WHERE list_bool_and(is_finite)),
usable AS (SELECT * FROM complete WHERE label IN (0, 1))"""

MESSAGES = f"""
parsed AS MATERIALIZED (SELECT *, TRY_CAST(TRY(decode(payload)) AS JSON) AS document FROM topic_messages),
objects AS (SELECT *, CASE WHEN json_type(document) = 'OBJECT' THEN document END AS body FROM parsed),
last_first AS MATERIALIZED (
    SELECT *, list_reverse(json_keys(body)) AS names, list_reverse(json_extract_string(body, '$.*')) AS texts
    FROM objects
),
fields AS MATERIALIZED (
    SELECT * EXCLUDE (names, texts), [texts[list_position(names, 't' || i)] FOR i IN range(1, 188)] AS sample_texts,
           texts[list_position(names, 'label')] AS label_text
    FROM last_first
),
faults AS MATERIALIZED (
    SELECT *, list_transform(sample_texts, lambda text: {number("text")}) AS numbers,
           list_position(sample_texts, NULL) AS first_missing, list_position(numbers, NULL) AS first_invalid,
           CASE WHEN body IS NULL THEN 'malformed'
                WHEN first_missing > 0 THEN 'missing_sample'
                WHEN first_invalid > 0 THEN 'invalid_sample'
                WHEN label_text <> '' AND NOT coalesce({number("label_text")} IN (0, 1), false) THEN 'invalid_label'
           END AS reason
    FROM fields
),
decoded AS (
    SELECT topic, partition_no, msg_offset, subject_id, sent_at, arrived_at, payload, reason,
           CASE reason WHEN 'missing_sample' THEN first_missing WHEN 'invalid_sample' THEN first_invalid END
               AS sample_no,
           CASE WHEN reason IS NULL THEN numbers END AS samples,
           CASE WHEN reason IS NULL THEN {parse_integer("label_text")} END AS label
    FROM faults
),
valid AS (SELECT * EXCLUDE (reason, sample_no) FROM decoded WHERE reason IS NULL)"""

SERVED = f"{MESSAGES}, served AS ({scored_by_logistic('decoded')})"

TRAINING_LINES = f"""
split_lines AS MATERIALIZED (
    SELECT *, {cells("line_text")} AS cells FROM training_lines WHERE line_no <> 1 AND trim(line_text, ' ') <> ''
),
typed_lines AS (
    SELECT file_name, line_no, cohort, line_text, len(cells)::INTEGER AS n_cells,
           [{number("cells[i]")} FOR i IN range(1, 188)] AS samples, {parse_integer("cells[188]")} AS label,
           CASE WHEN n_cells < 188 THEN 'short_line'
                WHEN list_count(samples) < 187 THEN 'invalid_sample'
                WHEN NOT coalesce(label IN (0, 1), false) THEN 'invalid_label' END AS reason
    FROM split_lines
)"""

REPLAY_LINES = f"""
replay_cells AS MATERIALIZED (SELECT *, {cells("line_text")} AS cells FROM replay_lines),
paired AS MATERIALIZED (
    SELECT line.file_name, line.line_no, line.cohort, least(len(header.cells), len(line.cells)) AS n_paired,
           list_reverse(header.cells[1:n_paired]) AS names, list_reverse(line.cells[1:n_paired]) AS texts
    FROM replay_cells line JOIN replay_cells header ON header.file_name = line.file_name AND header.line_no = 1
    WHERE line.line_no <> 1
),
named AS MATERIALIZED (
    SELECT file_name, line_no, cohort, [texts[list_position(names, 't' || i)] FOR i IN range(1, 188)] AS sample_texts,
           texts[list_position(names, 'label')] AS label_text
    FROM paired
),
named_lines AS (
    SELECT *, list_transform(sample_texts, lambda text: {number("text")}) AS samples,
           {parse_integer("label_text")} AS label
    FROM named
)"""

RECORDINGS = """
signals AS (SELECT DISTINCT ON (signal_id) *, upper(trim(lead_name, ' ')) AS lead FROM lead_signals),
cropped AS (
    SELECT window_id, signal_id, record_id, subject_id, lead_name, lead,
           recorded_at + to_milliseconds(start_sample) AS began_at,
           samples[start_sample::BIGINT + 1:start_sample::BIGINT + n_samples] AS run,
           len(run) < n_samples AS truncated, list_filter(run, lambda value, i: i % 8 = 1) AS beat,
           list_transform(beat[1:187], lambda value: CASE WHEN NOT isnan(value) THEN value ELSE 0 END) AS filled
    FROM signals JOIN (SELECT DISTINCT * FROM beat_windows) USING (record_id)
    WHERE start_sample >= 0 AND start_sample < len(samples) AND n_samples > 0
),
study AS (
    SELECT subject_id, (lower(trim(diagnosis, ' ')) = 'myocardial infarction')::BIGINT AS label
    FROM subjects WHERE lower(trim(diagnosis, ' ')) IN ('myocardial infarction', 'healthy control')
)"""

SCREENING_BEATS = f"""{RECORDINGS},
ranged AS (SELECT *, list_min(filled) AS low, list_max(filled) AS high FROM cropped WHERE lead = 'II'),
stretched AS (
    SELECT record_id, subject_id, began_at,
           list_resize([(value - low) / (high - low) FOR value IN filled], 187, 0) AS samples
    FROM ranged WHERE isfinite(low) AND isfinite(high) AND low < high
)"""

MODELS = """
models AS (
    SELECT model_name, 'logistic' AS kind FROM logistic_models
    UNION ALL SELECT model_name, 'forest' FROM forest_models
    UNION ALL SELECT model_name, 'mlp' FROM mlp_models
)"""

OUTCOMES = """
    count(*) FILTER (label = 1 AND prediction = 1) AS tp, count(*) FILTER (label = 0 AND prediction = 1) AS fp,
    count(*) FILTER (label = 0 AND prediction = 0) AS tn, count(*) FILTER (label = 1 AND prediction = 0) AS fn"""

RATIOS = """
    (tp + tn) / nullif(tp + fp + tn + fn, 0) AS accuracy, tp / nullif(tp + fn, 0) AS sensitivity,
    tn / nullif(tn + fp, 0) AS specificity, tp / nullif(tp + fp, 0) AS "precision",
    2 * tp / nullif(2 * tp + fp + fn, 0) AS f1"""

MODEL_CHANGED_AT = "TIMESTAMPTZ '2025-03-04 00:00:00+00'"
