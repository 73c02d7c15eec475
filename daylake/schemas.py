"""Column names, schemas and constants shared by the feeds, tables and jobs."""

# The partition column of the lake's tables, and the lineage column for each row's source file.
LOAD_DATE = "data_atualizacao"
SOURCE_FILE = "source_file"

# Development, staging and production.
ENVIRONMENTS = ("dev", "hlg", "prd")
DEFAULT_ENVIRONMENT = "dev"

# The columns of the app-event CSV feed, in file order.
EVENT_FIELDS = (
    "is_lat",
    "event_id",
    "event_time",
    "event_name",
    "event_value",
    "revenue",
    "app_id",
    "platform",
    "device_id",
    "customer_id",
)
EVENT_SCHEMA = ", ".join(f"{field} string" for field in EVENT_FIELDS)
RAW_EVENT_SCHEMA = f"{EVENT_SCHEMA}, {LOAD_DATE} date"

# The CSV job's default schema, containing only the limited ad tracking (LAT) flag.
LAT_SCHEMA = "is_lat string"

# Amounts arrive as numbers or strings, so they are declared as variants to preserve the type.
# `data` holds the payload of a pagination envelope, which the loads do not unwrap.
INVOICE_SCHEMA = """
    invoice_id string,
    access_key string,
    issued_at string,
    status string,
    customer variant,
    coupon string,
    discount variant,
    total variant,
    channel string,
    note string,
    items variant,
    data string
"""

# The key columns that identify an object, a copy's source and a copy's destination.
OBJECT_COLUMNS = ("bucket", "object_key")
SOURCE_COLUMNS = ("src_bucket", "src_key")
DESTINATION_COLUMNS = ("dst_bucket", "dst_key")
