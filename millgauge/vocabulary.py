"""Constants and defaults shared by all jobs."""

from datetime import datetime

# Maps each measure's column name to its header in CSV files and live messages.
MEASURE_HEADERS = {
    "air_temp_k": "Air temperature [K]",
    "process_temp_k": "Process temperature [K]",
    "speed_rpm": "Rotational speed [rpm]",
    "torque_nm": "Torque [Nm]",
    "tool_wear_min": "Tool wear [min]",
    "vibration_mm_s": "Vibration [mm/s]",
    "pressure_bar": "Pressure [bar]",
    "humidity_pct": "Humidity [%]",
    "current_a": "Motor current [A]",
}
MEASURES = list(MEASURE_HEADERS)
CORE_MEASURES = MEASURES[:5]

# The failure flag and the failure modes: tool wear, heat dissipation, power, overstrain and random.
FAILURE_LABEL = "machine_failure"
FAILURE_MODES = ["twf", "hdf", "pwf", "osf", "rnf"]
LABELS = [FAILURE_LABEL, *FAILURE_MODES]

# CSV headers of the non-feature columns.
TIME_HEADER = "Timestamp"
FAILURE_HEADER = "Machine failure"
FAILURE_MODE_HEADERS = ["TWF", "HDF", "PWF", "OSF", "RNF"]
IDENTIFIER_HEADERS = ["UDI", "Product ID", "Type"]

IMAGE_TARGET = "image_ok"
CAMERA_FOLDER = "input/"

SEED = 42

# Timestamp that jobs write to their output unless the caller overrides it. Reruns pass the same timestamp.
DEFAULT_RUN_TIME = datetime(2025, 7, 1)
