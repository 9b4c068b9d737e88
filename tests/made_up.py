"""Test data builders. All people, servers and corrupted payloads are synthetic."""

import json
from collections.abc import Iterable, Mapping
from datetime import date, datetime, timedelta, timezone
from pathlib import Path
from random import Random

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from clinlake.resources import (
    CONDITION,
    ENCOUNTER,
    OBSERVATION,
    PATIENT,
    RESOURCES,
    Resource,
)
from clinlake.schemas import DECLARED_COLUMNS, EXECUTION_LOG, LANDED_PAGES, Columns
from tests import plain

_ARROW_TYPES = {
    "string": pa.string(),
    "bigint": pa.int64(),
    "double": pa.float64(),
    "boolean": pa.bool_(),
    "date": pa.date32(),
    "timestamp": pa.timestamp("us", "UTC"),
}


def utc(*parts: int) -> datetime:
    return datetime(*parts, tzinfo=timezone.utc)


def make_arrow_table(rows: Iterable[dict | tuple], columns: Columns | str) -> pa.Table:
    if isinstance(columns, str):
        columns = dict(column.split() for column in columns.split(","))
    records = [
        row if isinstance(row, dict) else dict(zip(columns, row)) for row in rows
    ]
    schema = pa.schema((name, _ARROW_TYPES[dtype]) for name, dtype in columns.items())
    return pa.Table.from_pylist(records, schema)


def make_df(
    spark: SparkSession, rows: Iterable[dict | tuple], columns: Columns | str
) -> DataFrame:
    return spark.createDataFrame(make_arrow_table(rows, columns))


def write_exports(output_dir: Path, tables: Mapping[str, list[dict]]) -> Path:
    """Write tables as the Parquet exports used to seed a lakehouse."""
    output_dir.mkdir(exist_ok=True)
    for name, rows in tables.items():
        pq.write_table(
            make_arrow_table(rows, DECLARED_COLUMNS[name]),
            output_dir / f"{name}.parquet",
        )
    return output_dir


def make_patient(key: str | int, city: str = "Ashford", **fields) -> dict:
    name = [{"given": ["Ann"], "family": "Example"}]
    payload = {
        "resourceType": "Patient",
        "id": key,
        "name": name,
        "address": [{"city": city}],
    }
    return payload | fields


def make_encounter(key: str, patient_id: str, **fields) -> dict:
    subject = {"reference": f"Patient/{patient_id}"}
    return {"resourceType": "Encounter", "id": key, "subject": subject} | fields


def bronze_row(
    payload: dict | str, extracted_at: datetime, url: str = "https://a.example/X"
) -> dict:
    text = payload if isinstance(payload, str) else json.dumps(payload)
    return {
        "resource_id": plain.text_at(plain.parse_json_object(text), "id"),
        "resource_type": plain.text_at(plain.parse_json_object(text), "resourceType"),
        "resource_json": text,
        "extraction_timestamp": extracted_at,
        "api_url_or_params": url,
        "source_page": 1,
        "ingestion_date": extracted_at.date().isoformat(),
    }


def make_bundle(*payloads: dict, next_url: str | None = None) -> str:
    links = [{"relation": "next", "url": next_url}] if next_url else []
    entries = [{"resource": payload} for payload in payloads]
    return json.dumps({"link": links, "entry": entries}, indent=2)


def make_page(
    resource: Resource, extracted_at: datetime, page_number: int, body: str, server="a"
) -> dict:
    return {
        "file_path": f"raw/{server}/{resource.name}/{extracted_at.date()}/batch_{page_number:04}.json",
        "resource_name": resource.name,
        "extraction_timestamp": extracted_at,
        "page_number": page_number,
        "request_url": f"https://{server}.example/{resource.name}?page={page_number}",
        "body": body,
    }


class DirtyTableGenerator:
    """Generate small, low-cardinality tables with frequent ties, duplicates and boundary values.

    Keys are skewed: id `0` accounts for about a third of all rows and references.
    """

    # Dates exactly 7 or 30 days apart, or on a reporting period boundary.
    DAYS = (
        "2023-12-31",
        "2024-06-01",
        "2024-06-08",
        "2024-07-01",
        "2024-07-31",
        "2024-09-01",
    )
    ODD_TIMES = (
        None,
        "",
        "n/a",
        "2023-02-30",
        "2024",
        "2024-07",
        "1900-01-01",
        "2025-01-01",
    )
    ODD_PAYLOADS = (
        "{}",
        "[]",
        "null",
        "",
        '{"id": "1", "status": "cut of',
        '{"id": "2"} and more',
    )
    BIRTHS = ("1980-05-17", "1980-05-17", "1960-01-01", "2007-01-02", "2031-05-15")
    NAMES = ("Lund", "Lunde", "LUND ", "Lnud", "Ülund", "Лунд", "Лунда", "Lu", "", None)
    VALUES = (
        72,
        72.0,
        0.1,
        -3.5,
        80,
        81,
        " 80 ",
        "1e2",
        "<5",
        "7,2",
        "",
        "NaN",
        "Infinity",
        None,
    )

    def __init__(self, seed: int):
        self.random = Random(seed)

    def tables(self, num_rows: int = 150) -> dict[str, list[dict]]:
        tables = {
            LANDED_PAGES: self.pages(),
            EXECUTION_LOG: self.repeated(self.log_row, num_rows),
        }
        for resource in RESOURCES:
            size = num_rows * (3 if resource is OBSERVATION else 1)
            tables[resource.bronze_table] = self.repeated(
                self.bronze_row, size, resource
            )
            tables[resource.silver_table] = self.repeated(
                self.silver_row, size, resource
            )
            for i in range(12):
                bronze, silver = self.resent(resource, f"resent{i}")
                tables[resource.bronze_table].append(bronze)
                tables[resource.silver_table] += silver
        return tables

    def pick(self, *values):
        return self.random.choice(values)

    def rarely(self, default, *edge_cases):
        return self.pick(*edge_cases) if self.random.random() < 0.15 else default

    def repeated(self, row_factory, count: int, *args) -> list[dict]:
        rows = [row_factory(*args) for _ in range(count)]
        return rows + self.random.choices(rows, k=count // 5)

    def id(self, cardinality: int = 30) -> str:
        return str(
            self.pick(
                0,
                self.random.randrange(cardinality),
                self.random.randrange(cardinality),
            )
        )

    def time(self) -> str | None:
        timestamp = plain.parse_timestamp(self.pick(*self.DAYS)) + timedelta(
            minutes=self.pick(0, 0, 30, 61)
        )
        timestamp += timedelta(milliseconds=self.rarely(0, 750))
        tz = timezone(timedelta(hours=self.pick(0, -5, 5.5)))
        text = self.rarely(
            timestamp.astimezone(tz).isoformat(), timestamp.isoformat()[:19]
        )
        return self.rarely(text, *self.ODD_TIMES)

    def listed(self, element):
        return self.rarely([element], element, [], [None, element])

    def coded(self, *codes) -> dict:
        coding = {
            "code": self.rarely(self.pick(*codes), None, ""),
            "display": self.pick("a", "A"),
        }
        return {"coding": self.listed(coding)}

    def link(self, resource_type: str, cardinality: int = 30):
        target = f"{resource_type}/{self.id(cardinality)}"
        edge_cases = (
            f"https://b.example/{target}",
            f"{target}/_history/2",
            "Group/1",
            f"{resource_type}/",
            None,
        )
        return self.rarely(
            {"reference": self.rarely(target, *edge_cases)},
            None,
            [{"reference": target}],
        )

    def measurement(self) -> dict:
        value = 9000 if self.random.random() < 0.02 else self.pick(*self.VALUES)
        code = self.coded("OB-001", "OB-001", "OB-002", "OB-007")
        units = ("degF", "lb", "Hz") if "OB-007" in str(code) else ("/min",)
        quantity = {"value": value, "unit": self.rarely(self.pick(*units), "", None)}
        non_quantities = (
            {"valueString": ""},
            {"valueBoolean": False},
            {"valueCodeableConcept": {}},
        )
        return {
            "code": code,
            **self.rarely({"valueQuantity": quantity}, *non_quantities),
        }

    def members(self, resource: Resource) -> dict:
        if resource is PATIENT:
            name = {
                "given": self.listed(self.pick("Al", " Al")),
                "family": self.pick(*self.NAMES),
            }
            address = {
                field: self.pick("A", "a", "", None)
                for field in ("city", "state", "country")
            }
            return {
                "name": self.listed(name),
                "gender": self.pick("female", " Male ", "\tother", None),
                "birthDate": self.rarely(
                    self.pick(*self.BIRTHS), self.time(), *self.ODD_TIMES
                ),
                "active": self.rarely(True, False, None),
                "deceasedBoolean": self.rarely(False, True, None),
                "address": self.listed(address),
                "link": self.rarely(
                    None, self.listed({"other": self.link("Patient", 40)})
                ),
            }
        if resource is ENCOUNTER:
            start, end = sorted(
                (self.time(), self.time()), key=str, reverse=self.rarely(0, 1)
            )
            return {
                "status": self.pick("finished", " Finished", "in-progress", None),
                "class": {"code": self.pick("IMP", "IMP", "AMB", "imp", None)},
                "period": {"start": start, "end": end},
                "partOf": self.pick(
                    None, self.link("Encounter"), self.link("Encounter")
                ),
            }
        if resource is CONDITION:
            return {
                "clinicalStatus": self.coded("active", "ACTIVE ", "resolved"),
                "verificationStatus": self.coded("confirmed", " Refuted"),
                "code": self.coded("CN-001", "CN-001", "CN-002", "CN-003", "cn-003"),
                "onsetDateTime": self.time(),
            }
        return {
            "status": self.pick("final", "FINAL "),
            "effectiveDateTime": self.time(),
            "encounter": self.link("Encounter"),
            "component": self.rarely(
                None, [self.measurement(), None, self.measurement()]
            ),
            **self.measurement(),
        }

    def payload(self, resource: Resource) -> dict:
        last_updated = self.pick(
            "2024-12-25T00:00:00Z", "2024-12-24T20:00:00-05:00", "2024-12-29"
        )
        return {
            "resourceType": self.rarely(resource.name, "OperationOutcome", None),
            "id": self.rarely(self.id(), int(self.id()), ""),
            "meta": {
                "lastUpdated": self.rarely(last_updated, None, "soon"),
                "versionId": self.id(6),
            },
            "subject": self.link("Patient", 12),
            **self.members(resource),
        }

    def run_start(self) -> datetime:
        return utc(2024, 12, self.pick(1, 2, 4, 5, 11, 27, 28), self.pick(0, 23))

    def bronze_row(self, resource: Resource) -> dict:
        payload = self.rarely(self.payload(resource), *self.ODD_PAYLOADS)
        url = f"https://s{self.id(4)}.example/{resource.name}?page=1"
        return bronze_row(payload, self.run_start(), url)

    def resent(self, resource: Resource, key: str) -> tuple[dict, list[dict]]:
        """Return a bronze row and silver rows for one record, differing only in unhashed fields."""
        payload = self.payload(resource) | {"id": key}
        variants = (
            payload | {"deceasedBoolean": self.pick(True, None)} for _ in range(2)
        )
        return bronze_row(payload, self.run_start()), [
            self.silver_row(resource, p) for p in variants
        ]

    def silver_row(self, resource: Resource, payload: dict | None = None) -> dict:
        dates = [date.fromisoformat(day) for day in self.DAYS]
        created_at = plain.parse_timestamp(self.pick(*self.DAYS)) + timedelta(
            seconds=self.random.random()
        )
        row = plain.build_silver_record(
            resource, bronze_row(payload or self.payload(resource), created_at)
        )
        expired = {
            "is_current": self.rarely(False, None),
            "effective_end_date": self.pick(*dates),
        }
        overrides = self.rarely({}, {resource.code_column: "edited"})
        return (
            plain.open_scd2_version(row, created_at)
            | self.pick({}, {}, expired)
            | overrides
        )

    def log_row(self) -> dict:
        start = self.run_start()
        resource_name = self.pick("Patient", "Patient", "Encounter")
        failed = self.pick(True, False)
        record_count = 0 if failed else self.pick(0, 1, 2)
        return {
            "pipeline_name": "daily",
            "resource_name": resource_name,
            "start_time": start,
            "end_time": start + timedelta(seconds=self.pick(-1, 0.25, 2, 2, 7)),
            "records_read": record_count,
            "pages_read": int(not failed),
            "records_written": record_count,
            "status": "FAILED" if failed else "SUCCESS",
            "api_url_or_params": f"https://s{self.id(6)}.example/{resource_name}",
            "error_message": (
                self.pick("timeout\nat line 1", "\nlate", "gone") if failed else None
            ),
            "ingestion_date": start.date().isoformat(),
            "execution_timestamp": start + timedelta(microseconds=self.pick(0, 1)),
        }

    def pages(self) -> list[dict]:
        pages = []
        for server in range(16):
            resource, extracted_at = RESOURCES[server % 4], utc(
                2024, 12, 29 + server % 3, 23, server
            )
            for page_number in range(1, 9 if server == 0 else self.pick(2, 3, 4)):
                next_page = self.rarely(
                    page_number + 1, 1, page_number, page_number + 2
                )
                url = f"https://s{server}.example/{resource.name}?page={next_page}"
                link = {"relation": self.rarely("next", "Next", "self"), "url": url}
                entries = [
                    self.rarely(
                        {"fullUrl": "urn:1", "resource": self.payload(resource)},
                        {},
                        None,
                    )
                    for _ in range(4)
                ]
                bundle = {
                    "link": self.listed(link),
                    "entry": self.rarely(entries, None, {}),
                }
                bundle["total"] = self.pick(4, 8, "many", None)
                body = json.dumps(bundle, indent=2, ensure_ascii=False)
                body = self.rarely(body, body[:-9], "", "[]", '{"issue": []}')
                pages += self.rarely(
                    [
                        make_page(
                            resource, extracted_at, page_number, body, f"s{server}"
                        )
                    ],
                    [],
                )
        return pages
