"""Column names and schemas for each pipeline stage. ``operator`` always means the mobile carrier.

All timestamps are ``TIMESTAMP_NTZ`` values in UTC, so results do not depend on the session time zone.
"""

from datetime import timedelta

# CSV log columns in file order. The "precission" misspelling comes from the handsets.
LOG_COLUMNS = (
    "hour",
    "operator",
    "network",
    "provider",
    "activity",
    "postal_code",
    "signal",
    "precission",
    "status",
    "description",
)
LOG_HEADER = ",".join(LOG_COLUMNS)
# Columns included in a message. A log missing any of them cannot be published.
PUBLISHED_COLUMNS = tuple(name for name in LOG_COLUMNS if name != "description")
LOG_MEASURES = ("signal", "precission")
LOG_CATEGORIES = ("network", "operator", "activity")
# Sentinel strings that represent null.
NULL_TOKENS = ("empty_values",)

# Field names and types of a measurement record in a message payload.
RECORD_TYPES = {
    "timestamp": "STRING",
    "operator": "STRING",
    "network": "STRING",
    "provider": "STRING",
    "activity": "STRING",
    "postal_code": "STRING",
    "signal": "FLOAT",
    "precision": "FLOAT",
    "status": "STRING",
}
RECORD_FIELDS = tuple(RECORD_TYPES)
MEASURES = ("signal", "precision")
TEXT_FIELDS = tuple(name for name in RECORD_FIELDS if name not in MEASURES)
# Records missing any of these fields are excluded from the streaming KPIs.
REQUIRED_FIELDS = ("operator", "postal_code", "signal", "precision", "status")

# Known status and provider values. Other values occur and are preserved.
STATUSES = ("up", "degraded", "emergency", "down", "off")
PROVIDERS = ("gps", "fused", "network", "passive")

RECORD_SCHEMA = ", ".join(
    f"{name} {data_type}" for name, data_type in RECORD_TYPES.items()
)
MEASUREMENT_SCHEMA = f"record_id BIGINT, arrived_at TIMESTAMP_NTZ, {RECORD_SCHEMA}"
MESSAGE_SCHEMA = (
    "message_id BIGINT, message_key STRING, arrived_at TIMESTAMP_NTZ, payload BINARY"
)

# Micro-batch interval of the streaming job.
BATCH_INTERVAL = timedelta(seconds=30)

# The two lake tables written by the streaming job. Each holds one row per group and micro-batch.
OPERATOR_TABLE = "kpi-operator"
OPERATOR_TABLE_SCHEMA = (
    "written_at TIMESTAMP_NTZ, operator STRING, postal_code STRING, n BIGINT, signal_sum DOUBLE, "
    "precision_sum DOUBLE, avg_signal_strength DOUBLE, avg_precision DOUBLE"
)
STATUS_TABLE = "network-status"
STATUS_TABLE_SCHEMA = (
    "written_at TIMESTAMP_NTZ, postal_code STRING, status STRING, status_count BIGINT"
)
