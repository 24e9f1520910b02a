"""Declared schemas and the sensor-audit constants every operator defaults to."""

from __future__ import annotations

from pyspark.sql import types as T

# Raw readings as delivered by the plant feed, bound to source columns by name.
READINGS = T.StructType(
    [
        T.StructField("reading_id", T.LongType()),
        T.StructField("machine_id", T.LongType()),
        T.StructField("product_id", T.StringType()),
        T.StructField("machine_type", T.StringType()),
        T.StructField("site", T.StringType()),
        T.StructField("ts", T.TimestampType()),
        T.StructField("received_at", T.TimestampType()),
        T.StructField("air_temp_k", T.DoubleType()),
        T.StructField("process_temp_k", T.DoubleType()),
        T.StructField("speed_rpm", T.IntegerType()),
        T.StructField("torque_nm", T.DoubleType()),
        T.StructField("tool_wear_min", T.IntegerType()),
        T.StructField("failure", T.IntegerType()),
        T.StructField("twf", T.IntegerType()),
        T.StructField("hdf", T.IntegerType()),
        T.StructField("pwf", T.IntegerType()),
        T.StructField("osf", T.IntegerType()),
        T.StructField("rnf", T.IntegerType()),
    ]
)

OVERSIGHT_LOG = T.StructType(
    [
        T.StructField("log_id", T.LongType()),
        T.StructField("logged_at", T.TimestampType()),
        T.StructField("reading_id", T.LongType()),
        T.StructField("action", T.StringType()),
        T.StructField("reason", T.StringType()),
        T.StructField("model_prediction", T.StringType()),
        T.StructField("human_decision", T.StringType()),
    ]
)

RUN_DOCUMENTS = T.StructType(
    [
        T.StructField("doc_id", T.LongType()),
        T.StructField("run_id", T.LongType()),
        T.StructField("kind", T.StringType()),
        T.StructField("written_at", T.TimestampType()),
        T.StructField("body", T.StringType()),
    ]
)

FOREST_NODES = T.StructType(
    [
        T.StructField("tree_id", T.IntegerType()),
        T.StructField("node_id", T.IntegerType()),
        T.StructField("feature", T.StringType()),
        T.StructField("threshold", T.DoubleType()),
        T.StructField("left_child", T.IntegerType()),
        T.StructField("right_child", T.IntegerType()),
        T.StructField("w0", T.DoubleType()),
        T.StructField("w1", T.DoubleType()),
    ]
)

# Columns a readings source must carry before any work starts.
REQUIRED_COLUMNS = [
    "machine_type", "air_temp_k", "process_temp_k", "speed_rpm", "torque_nm",
    "tool_wear_min", "failure", "twf", "hdf", "pwf", "osf", "rnf",
]

# The ten model features, in the fixed order used for ties and for the model's input vector.
FEATURES = [
    "type_code", "air_temp_k", "process_temp_k", "temp_diff", "speed_rpm",
    "torque_nm", "tool_wear_min", "power_w", "wear_torque", "osf_risk",
]

# The nine continuous features that median imputation fills.
CONTINUOUS_FEATURES = FEATURES[1:]

FAILURE_MODES = ["twf", "hdf", "pwf", "osf", "rnf"]

LABEL = "failure"

# Documented machine-type codes: L 0, M 1, H 2.
TYPE_ORDER = ["L", "M", "H"]

# Overstrain limits (torque x wear) per machine type.
OSF_LIMITS = {"L": 11000, "M": 12000, "H": 13000}

# Share of all readings each machine type is expected to hold.
EXPECTED_SHARES = {"L": 0.5, "M": 0.3, "H": 0.2}

# The five result kinds an audit run writes.
RESULT_KINDS = ["model_metrics", "fairness_report", "drift_report", "lime_meta", "shap_meta"]

# Readable feature labels used by reports.
DISPLAY_NAMES = {
    "type_code": "Type (L/M/H)",
    "air_temp_k": "Air temperature [K]",
    "process_temp_k": "Process temperature [K]",
    "temp_diff": "Temperature Difference",
    "speed_rpm": "Rotational speed [rpm]",
    "torque_nm": "Torque [Nm]",
    "tool_wear_min": "Tool wear [min]",
    "power_w": "Power [W]",
    "wear_torque": "Tool Wear × Torque",
    "osf_risk": "OSF Risk",
}
