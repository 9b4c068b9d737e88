"""Pure-Python reference implementation of the daily job, used to validate the Spark version."""

import json
import re
from collections import defaultdict
from datetime import date, datetime, timezone
from hashlib import sha256

from clinlake.resources import Resource
from clinlake.schemas import LINEAGE_COLUMNS

OPEN_END = date(9999, 12, 31)

_COMPACT_JSON_OPTIONS = {"separators": (",", ":"), "ensure_ascii": False}


def parse_json_object(text: str) -> dict | None:
    try:
        value = json.loads(text)
    except ValueError:
        return None
    return value if isinstance(value, dict) else None


def value_at(value, path: str):
    for name, index in re.findall(r"(\w+)|\[(\d+)\]", path):
        if name:
            value = value.get(name) if isinstance(value, dict) else None
        else:
            value = (
                dict(enumerate(value)).get(int(index))
                if isinstance(value, list)
                else None
            )
    return value


def text_at(value, path: str) -> str | None:
    value = value_at(value, path)
    if value is None or isinstance(value, list | dict):
        return None
    return value if isinstance(value, str) else json.dumps(value)


def parse_timestamp(text: str | None) -> datetime | None:
    try:
        timestamp = datetime.fromisoformat(text + "????-01-01"[len(text) :])
    except (TypeError, ValueError):
        return None
    return timestamp.replace(tzinfo=timestamp.tzinfo or timezone.utc).astimezone(
        timezone.utc
    )


def parse_local_date(text: str | None) -> date | None:
    timestamp = parse_timestamp(text and text[:10])
    return timestamp and timestamp.date()


def group_rows(rows, *columns: str) -> dict[tuple, list[dict]]:
    groups = defaultdict(list)
    for row in rows:
        groups[tuple(row[name] for name in columns)].append(row)
    return groups


def bronze_rows(page: dict) -> list[dict]:
    entries = value_at(parse_json_object(page["body"]), "entry")
    rows = []
    for entry in entries if isinstance(entries, list) else []:
        payload = value_at(entry, "resource")
        resource_type = text_at(entry, "resource.resourceType")
        rows.append(
            {
                "resource_id": text_at(entry, "resource.id"),
                "resource_type": (
                    page["resource_name"] if resource_type is None else resource_type
                ),
                "resource_json": (
                    "{}"
                    if payload is None
                    else json.dumps(payload, **_COMPACT_JSON_OPTIONS)
                ),
                "extraction_timestamp": page["extraction_timestamp"],
                "api_url_or_params": page["request_url"],
                "source_page": page["page_number"],
                "ingestion_date": page["extraction_timestamp"].date().isoformat(),
            }
        )
    return rows


def group_rows_by_fetch(pages: list[dict]) -> dict[tuple, list[dict] | None]:
    """Map each fetch to its bronze rows, or to None if any page is not a valid JSON object."""
    return {
        fetch_key: (
            [row for page in group for row in bronze_rows(page)]
            if all(parse_json_object(page["body"]) is not None for page in group)
            else None
        )
        for fetch_key, group in group_rows(
            pages, "resource_name", "extraction_timestamp"
        ).items()
    }


def build_silver_record(resource: Resource, bronze_row: dict) -> dict:
    payload = parse_json_object(bronze_row["resource_json"])
    paths = {
        resource.key: "id",
        "resource_last_updated": "meta.lastUpdated",
        **resource.paths,
    }
    row = {name: text_at(payload, path) for name, path in paths.items()}
    row |= {name: bronze_row[name] for name in LINEAGE_COLUMNS}
    if row[resource.code_column]:
        row[resource.code_column] = row[resource.code_column].strip(" ").lower()
    if resource.is_fact:
        subject = row["patient_reference"]
        row["patient_id"] = subject and subject.removeprefix("Patient/")
    else:
        names = (row["patient_given_name"], row["patient_family_name"])
        row["patient_full_name"] = " ".join(
            name for name in names if name is not None
        ).strip(" ")
    hash_input = "||".join(row[name] or "" for name in resource.hashed)
    return row | {"record_hash": sha256(hash_input.encode()).hexdigest()}


def open_scd2_version(row: dict, effective_at: datetime) -> dict:
    return row | {
        "effective_start_date": effective_at.date(),
        "effective_end_date": OPEN_END,
        "is_current": True,
        "created_timestamp": effective_at,
        "updated_timestamp": effective_at,
    }


def merge_scd2(
    resource: Resource, history: list, bronze: list, now: datetime
) -> list[dict]:
    def recency_key(row: dict) -> tuple:
        last_updated = build_silver_record(resource, row)["resource_last_updated"]
        tiebreakers = row["resource_json"], row["api_url_or_params"], row["source_page"]
        return (
            row["extraction_timestamp"],
            last_updated is not None,
            last_updated or "",
            *tiebreakers,
        )

    records = (
        build_silver_record(resource, row) for row in sorted(bronze, key=recency_key)
    )
    latest_by_key = {
        row[resource.key]: row for row in records if row[resource.key] is not None
    }
    history = [dict(row) for row in history]
    current_by_key = group_rows(
        (row for row in history if row["is_current"]), resource.key
    )
    for key, source in latest_by_key.items():
        if {row["record_hash"] for row in current_by_key[key,]} != {
            source["record_hash"]
        }:
            for row in current_by_key[key,]:
                row.update(
                    is_current=False,
                    effective_end_date=now.date(),
                    updated_timestamp=now,
                )
            history.append(open_scd2_version(source, now))
    return history


def edit_distance(a: str, b: str) -> int:
    prev_row = list(range(len(b) + 1))
    for i, char_a in enumerate(a, start=1):
        row = [i]
        for j, char_b in enumerate(b):
            row.append(
                min(prev_row[j] + (char_a != char_b), prev_row[j + 1] + 1, row[-1] + 1)
            )
        prev_row = row
    return prev_row[-1]
