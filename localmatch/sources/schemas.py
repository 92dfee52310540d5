"""Declared schemas of the marketplace tables.

Every job reads its input through these schemas, never through inference,
so a file whose column types drift fails loudly instead of silently
changing results.
"""

from __future__ import annotations

from pyspark.sql import types as T

LONG = T.LongType()
INT = T.IntegerType()
DOUBLE = T.DoubleType()
STRING = T.StringType()
BOOL = T.BooleanType()
TS_NTZ = T.TimestampNTZType()
TS = T.TimestampType()


def _schema(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(name, dtype, True) for name, dtype in fields])


USERS = _schema(("id", LONG), ("role", STRING), ("is_active", BOOL))

SERVICE_CATEGORIES = _schema(
    ("id", LONG), ("name", STRING), ("parent_id", LONG), ("hierarchy", STRING)
)

PROVIDER_PROFILES = _schema(
    ("id", LONG),
    ("user_id", LONG),
    ("category", STRING),
    ("business_name", STRING),
    ("location", STRING),
    ("latitude", DOUBLE),
    ("longitude", DOUBLE),
    ("status", STRING),
    ("is_approved", BOOL),
    ("certificates", STRING),
    ("employee_count", INT),
    ("is_active", BOOL),
)

SERVICES = _schema(
    ("id", LONG),
    ("provider_id", LONG),
    ("category_id", LONG),
    ("title", STRING),
    ("description", STRING),
    ("is_active", BOOL),
)

SERVICE_REQUESTS = _schema(
    ("id", LONG),
    ("seeker_id", LONG),
    ("provider_id", LONG),
    ("service_id", LONG),
    ("status", STRING),
    ("seeker_rating", DOUBLE),
    ("created_at", TS_NTZ),
)

EMPLOYEES = _schema(
    ("id", LONG),
    ("organization_id", LONG),
    ("skills", T.ArrayType(STRING, True)),
    ("is_active", BOOL),
)

ACTIVITY_LOGS = _schema(
    ("id", LONG), ("type", STRING), ("user_id", LONG), ("metadata", STRING), ("created_at", TS_NTZ)
)

MESSAGES = _schema(
    ("id", LONG),
    ("sender_id", LONG),
    ("receiver_id", LONG),
    ("content", STRING),
    ("created_at", TS_NTZ),
)

SEARCH_REQUESTS = _schema(
    ("request_id", LONG),
    ("lat", DOUBLE),
    ("lng", DOUBLE),
    ("category", STRING),
    ("radius", INT),
    ("limit", INT),
    ("offset", INT),
    ("user_id", LONG),
    ("submitted_at", TS_NTZ),
)

GAZETTEER = _schema(("address", STRING), ("country", STRING), ("lat", DOUBLE), ("lng", DOUBLE))

REQUEST_LOG = _schema(("ts", TS), ("status", STRING), ("latency_s", DOUBLE))

PROVIDER_CHANGE_ROW = _schema(
    ("category", STRING),
    ("business_name", STRING),
    ("latitude", DOUBLE),
    ("longitude", DOUBLE),
    ("status", STRING),
    ("is_approved", BOOL),
    ("certificates", STRING),
    ("employee_count", INT),
    ("is_active", BOOL),
)

PROVIDER_CHANGES = _schema(
    ("change_id", LONG),
    ("provider_id", LONG),
    ("op", STRING),
    ("changed_at", TS_NTZ),
    ("after", PROVIDER_CHANGE_ROW),
)

# Vectors used as stand-in factor model input (one row per vector id).
EMBEDDINGS = _schema(
    ("vec_id", LONG), ("embedding", T.ArrayType(T.FloatType(), True)), ("label", INT)
)

TABLES: dict[str, T.StructType] = {
    "users": USERS,
    "service_categories": SERVICE_CATEGORIES,
    "provider_profiles": PROVIDER_PROFILES,
    "services": SERVICES,
    "service_requests": SERVICE_REQUESTS,
    "employees": EMPLOYEES,
    "activity_logs": ACTIVITY_LOGS,
    "messages": MESSAGES,
    "search_requests": SEARCH_REQUESTS,
    "gazetteer": GAZETTEER,
    "request_log": REQUEST_LOG,
    "provider_changes": PROVIDER_CHANGES,
    "embeddings": EMBEDDINGS,
}

# Defaults the marketplace DDL gives a column when a load omits it.
COLUMN_DEFAULTS: dict[str, dict[str, object]] = {
    "provider_profiles": {
        "status": "active",
        "is_active": True,
        "is_approved": False,
        "employee_count": 0,
    },
    "services": {"is_active": True},
    "employees": {"is_active": True},
    "users": {"is_active": True},
}

# The eight core marketplace tables plus the request, gazetteer and log
# tables that the jobs read.
MARKETPLACE_TABLES = (
    "users",
    "service_categories",
    "provider_profiles",
    "services",
    "service_requests",
    "employees",
    "activity_logs",
    "messages",
    "search_requests",
    "gazetteer",
    "request_log",
    "provider_changes",
)
