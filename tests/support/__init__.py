"""Test data, comparison helpers and naive reference implementations."""

# Disable partition coalescing and automatic broadcast joins so small inputs exercise the same plans as large ones.
LARGE_DATA_SETTINGS = {
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
}
