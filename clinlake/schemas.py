"""Table names and declared schemas."""

from collections.abc import Collection, Mapping

from clinlake.resources import RESOURCES, Resource

Columns = Mapping[str, str]

LANDED_PAGES = "landed_pages"
EXECUTION_LOG = "execution_log"
PATIENT_SUMMARY = "gold_patient_summary"
CLINICAL_SUMMARY = "gold_clinical_summary"

BRONZE_TABLES = tuple(resource.bronze_table for resource in RESOURCES)
SILVER_TABLES = tuple(resource.silver_table for resource in RESOURCES)
GOLD_TABLES = (
    *(resource.gold_table for resource in RESOURCES),
    PATIENT_SUMMARY,
    CLINICAL_SUMMARY,
)

# Used only for partitioning. In silver, all non-current rows share one partition.
PARTITION_COLUMN = "part"
CLOSED_PARTITION = "closed"

PAGE_COLUMNS = {
    "file_path": "string",
    "resource_name": "string",
    "extraction_timestamp": "timestamp",
    "page_number": "bigint",
    "request_url": "string",
    "body": "string",
}

# Pages polled by this library also record their source server and elapsed fetch time.
POLLING_COLUMNS = {"server": "string", "fetch_seconds": "double"}

LINEAGE_COLUMNS = {
    "extraction_timestamp": "timestamp",
    "api_url_or_params": "string",
    "source_page": "bigint",
    "ingestion_date": "string",
}

BRONZE_COLUMNS = {
    "resource_id": "string",
    "resource_type": "string",
    "resource_json": "string",
    **LINEAGE_COLUMNS,
}

LOG_COLUMNS = {
    "pipeline_name": "string",
    "resource_name": "string",
    "start_time": "timestamp",
    "end_time": "timestamp",
    "records_read": "bigint",
    "pages_read": "bigint",
    "records_written": "bigint",
    "status": "string",
    "api_url_or_params": "string",
    "error_message": "string",
    "ingestion_date": "string",
    "execution_timestamp": "timestamp",
}

VALIDITY_COLUMNS = {
    "effective_start_date": "date",
    "effective_end_date": "date",
    "is_current": "boolean",
}

VERSION_COLUMNS = {
    **VALIDITY_COLUMNS,
    "created_timestamp": "timestamp",
    "updated_timestamp": "timestamp",
}


def record_columns(resource: Resource) -> Columns:
    """Return the schema of a cleaned and hashed record, without the SCD Type 2 columns."""
    return {
        resource.key: "string",
        **({} if resource.is_fact else {"patient_full_name": "string"}),
        **dict.fromkeys(resource.paths, "string"),
        "resource_last_updated": "string",
        **LINEAGE_COLUMNS,
        **({"patient_id": "string"} if resource.is_fact else {}),
        "record_hash": "string",
    }


def silver_columns(resource: Resource) -> Columns:
    return {**record_columns(resource), **VERSION_COLUMNS}


DECLARED_COLUMNS: Mapping[str, Columns] = {
    LANDED_PAGES: PAGE_COLUMNS,
    EXECUTION_LOG: LOG_COLUMNS,
    **dict.fromkeys(BRONZE_TABLES, BRONZE_COLUMNS),
    **{resource.silver_table: silver_columns(resource) for resource in RESOURCES},
}


def partitioning(table: str, columns: Collection[str]) -> list[str]:
    """Return the partition columns for a new table with the given columns."""
    if table in BRONZE_TABLES:
        return ["ingestion_date"]
    return [PARTITION_COLUMN] if PARTITION_COLUMN in columns else []


def quoted(name: str) -> str:
    """Quote a name as a SQL identifier."""
    return "`" + name.replace("`", "``") + "`"


def to_ddl(columns: Columns) -> str:
    return ", ".join(f"{quoted(name)} {dtype}" for name, dtype in columns.items())
