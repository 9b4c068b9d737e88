"""Nested data omitted from the flat silver tables: panel components and encounter hierarchies."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clinlake.functions.text import strip_reference_prefix
from clinlake.operators.graphs import find_tree_roots
from clinlake.operators.skew import lookup_join
from clinlake.plans.records import get_latest_payloads
from clinlake.resources import ENCOUNTER, OBSERVATION, PATIENT, SUBJECT_PATH
from clinlake.sources.scratch import materialize_with_metrics

# JSON paths for the value of an observation or component; the first non-null value is used.
VALUE_PATHS = {
    "quantity": "valueQuantity.value",
    "string": "valueString",
    "boolean": "valueBoolean",
    "concept": "valueCodeableConcept.coding[0].code",
}


def extract_observation_values(bronze: DataFrame) -> DataFrame:
    """Explode each latest observation into rows for its own (index 0) and component values."""
    fields = {
        "code": "code.coding[0].code",
        "unit": "valueQuantity.unit",
        **VALUE_PATHS,
    }
    paths = {
        "patient_reference": SUBJECT_PATH,
        **{f"own_{name}": path for name, path in fields.items()},
        **{f"parts_{name}": f"component[*].{path}" for name, path in fields.items()},
    }
    value_structs = F.arrays_zip(
        *(
            F.expr(f"array_prepend(coalesce(parts_{n}, array()), own_{n})").alias(n)
            for n in fields
        )
    )
    value_type_cases = " ".join(
        f"WHEN holder.{kind} IS NOT NULL THEN '{kind}'" for kind in VALUE_PATHS
    )
    return (
        get_latest_payloads(bronze, OBSERVATION.key, paths)
        .select(
            OBSERVATION.key,
            strip_reference_prefix("patient_reference", PATIENT.name).alias(
                "patient_id"
            ),
            F.posexplode(value_structs).alias("place", "holder"),
        )
        .selectExpr(
            OBSERVATION.key,
            "bigint(place) AS component_index",
            "patient_id",
            "holder.code AS value_code",
            f"CASE {value_type_cases} END AS value_type",
            f"coalesce({', '.join(f'holder.{kind}' for kind in VALUE_PATHS)}) AS value_text",
            "IF(holder.quantity IS NULL, NULL, holder.unit) AS value_unit",
        )
        .filter("value_text IS NOT NULL")
    )


def find_root_encounters(bronze: DataFrame) -> DataFrame:
    """Find the parent and root encounter for the latest version of each encounter.

    An encounter with an unknown parent is its own root. Encounters in or below a cycle have none.
    """
    encounters = get_latest_payloads(
        bronze, "node", {"part_of": "partOf.reference"}
    ).select("node", strip_reference_prefix("part_of", ENCOUNTER.name).alias("parent"))
    encounters = materialize_with_metrics(encounters, "encounter_parents")
    with_parent = encounters.rows.filter("parent IS NOT NULL")
    children = lookup_join(
        with_parent, encounters.select("node AS parent"), ["parent"], "semi"
    )
    roots = find_tree_roots(children).withColumn("is_child", F.lit(True))
    return encounters.rows.join(roots, "node", "left").selectExpr(
        "node AS encounter_id",
        "parent AS parent_id",
        "IF(is_child, root, node) AS root_id",
        "IF(is_child, depth, 0) AS depth",
    )
