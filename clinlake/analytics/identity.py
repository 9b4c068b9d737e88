"""Patient identity resolution using explicit record links and fuzzy matching."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clinlake.functions.text import normalize_name, extract_relative_id
from clinlake.operators.graphs import connected_components
from clinlake.operators.similarity import find_similar_pairs
from clinlake.operators.skew import tiled_join
from clinlake.plans.records import parse_keyed_payloads
from clinlake.resources import PATIENT
from clinlake.sources.scratch import materialize


def extract_patient_links(bronze_patients: DataFrame) -> DataFrame:
    """Return each `patient_id` with every `linked_id` in any of its versions (null if unlinked)."""
    linked_id = F.nullif(extract_relative_id("link", PATIENT.name), F.lit(""))
    return (
        parse_keyed_payloads(
            bronze_patients, "patient_id", {"links": "link[*].other.reference"}
        )
        .select("patient_id", F.explode_outer("links").alias("link"))
        .select("patient_id", linked_id.alias("linked_id"))
        .distinct()
    )


def cluster_linked_patients(bronze_patients: DataFrame) -> DataFrame:
    """Map each patient ID to the smallest ID in its connected component of the link graph."""
    links = materialize(extract_patient_links(bronze_patients), "patient_links")
    components = connected_components(links.toDF("node", "other"))
    nodes = (
        links.selectExpr(
            "stack(2, patient_id, true, linked_id, false) AS (node, has_record)"
        )
        .filter("node IS NOT NULL")
        .groupBy("node")
        .agg(F.max("has_record").alias("has_record"))
    )
    return nodes.join(components, "node", "left").selectExpr(
        "node AS patient_id",
        "coalesce(component, node) AS master_id",
        "coalesce(size, 1) AS cluster_size",
        "has_record",
    )


def find_fuzzy_matches(patients: DataFrame, max_edits: int) -> DataFrame:
    """Find all ID pairs with the same full birth date and names within edit distance `max_edits`.

    Only distinct names are compared; patient IDs are joined back afterwards.
    """
    patient_names = (
        patients.filter(F.col("patient_birth_date").rlike(r"^\d{4}-\d\d-\d\d\z"))
        .select("patient_id", "patient_birth_date", normalize_name("patient_full_name"))
        .toDF("id", "born", "name")
        .filter("name != ''")
        .distinct()
    )
    patient_names = materialize(patient_names, "names")
    exact_matches = (
        patient_names.groupBy("born", "name")
        .count()
        .filter("count > 1")
        .selectExpr("born", "name AS text_a", "name AS text_b", "0 AS distance")
    )
    name_pairs = find_similar_pairs(
        patient_names, "born", "name", max_edits
    ).unionByName(exact_matches)
    name_pairs = materialize(name_pairs, "similar_names")
    pairs_with_id_a = patient_names.toDF("id_a", "born", "text_a").join(
        name_pairs, ["born", "text_a"]
    )
    return (
        tiled_join(
            pairs_with_id_a,
            patient_names.toDF("id_b", "born", "text_b"),
            ["born", "text_b"],
        )
        .filter("IF(distance = 0, id_a < id_b, id_a != id_b)")
        .groupBy(
            F.least("id_a", "id_b").alias("patient_id_a"),
            F.greatest("id_a", "id_b").alias("patient_id_b"),
        )
        .agg(F.min("distance").alias("name_distance"))
    )
