"""The four clinical resource types and their mappings from JSON payloads to silver columns."""

from collections.abc import Mapping
from dataclasses import dataclass


@dataclass(frozen=True, eq=False)
class Resource:
    """Definition of a clinical resource type.

    `paths` maps silver columns to JSON paths in the payload. `code_column` is the column to trim
    and lowercase. A change in any `hashed` column opens a new version; the stored hashes depend on
    the order of these columns, so it must not change.

    Silver merges support two stricter options: `own_type_only` skips entries of other resource
    types, such as warnings, and `updates_as_instants` compares last-updated values as timestamps
    instead of strings.
    """

    name: str
    paths: Mapping[str, str]
    code_column: str
    hashed: tuple[str, ...]
    own_type_only: bool = False
    updates_as_instants: bool = False

    @property
    def key(self) -> str:
        return f"{self.name.lower()}_id"

    @property
    def is_fact(self) -> bool:
        """Whether this resource is a fact that references a patient."""
        return "patient_reference" in self.paths

    @property
    def bronze_table(self) -> str:
        return f"bronze_{self.name.lower()}"

    @property
    def silver_table(self) -> str:
        return f"silver_{self.name.lower()}"

    @property
    def gold_table(self) -> str:
        return f"gold_{self.name.lower()}"


# Each run fetches records updated on the run date or up to this many days earlier.
LOOKBACK_DAYS = 3

ID_PATH = "id"
LAST_UPDATED_PATH = "meta.lastUpdated"
VERSION_PATH = "meta.versionId"
SUBJECT_PATH = "subject.reference"
ENCOUNTER_PATH = "encounter.reference"

PATIENT = Resource(
    name="Patient",
    paths={
        "patient_family_name": "name[0].family",
        "patient_given_name": "name[0].given[0]",
        "patient_gender": "gender",
        "patient_birth_date": "birthDate",
        "patient_active": "active",
        "patient_deceased": "deceasedBoolean",
        "patient_city": "address[0].city",
        "patient_state": "address[0].state",
        "patient_country": "address[0].country",
    },
    code_column="patient_gender",
    hashed=(
        "patient_full_name",
        "patient_gender",
        "patient_birth_date",
        "patient_active",
        "patient_city",
        "patient_state",
        "patient_country",
    ),
)

ENCOUNTER = Resource(
    name="Encounter",
    paths={
        "encounter_status": "status",
        "encounter_class": "class.code",
        "encounter_start": "period.start",
        "encounter_end": "period.end",
        "patient_reference": SUBJECT_PATH,
    },
    code_column="encounter_status",
    hashed=(
        "encounter_status",
        "encounter_class",
        "encounter_start",
        "encounter_end",
        "patient_id",
    ),
)

OBSERVATION = Resource(
    name="Observation",
    paths={
        "observation_status": "status",
        "observation_code": "code.coding[0].code",
        "observation_display": "code.coding[0].display",
        "observation_value": "valueQuantity.value",
        "observation_unit": "valueQuantity.unit",
        "observation_effective": "effectiveDateTime",
        "patient_reference": SUBJECT_PATH,
    },
    code_column="observation_status",
    hashed=(
        "observation_status",
        "observation_code",
        "observation_display",
        "observation_value",
        "observation_unit",
        "observation_effective",
        "patient_id",
    ),
)

CONDITION = Resource(
    name="Condition",
    paths={
        "condition_clinical_status": "clinicalStatus.coding[0].code",
        "condition_verification_status": "verificationStatus.coding[0].code",
        "condition_code": "code.coding[0].code",
        "condition_display": "code.coding[0].display",
        "onset_date": "onsetDateTime",
        "patient_reference": SUBJECT_PATH,
    },
    code_column="condition_clinical_status",
    hashed=(
        "condition_clinical_status",
        "condition_verification_status",
        "condition_code",
        "condition_display",
        "onset_date",
        "patient_id",
    ),
)

FACTS = (ENCOUNTER, OBSERVATION, CONDITION)
RESOURCES = (PATIENT, *FACTS)
