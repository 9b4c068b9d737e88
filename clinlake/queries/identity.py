"""Patient identity resolution: duplicate detection and record linkage."""

from pyspark.sql import DataFrame, SparkSession

from clinlake.analytics.identity import cluster_linked_patients, find_fuzzy_matches
from clinlake.models.linkage import link_patients
from clinlake.resources import PATIENT
from clinlake.sources.lakehouse import Lakehouse


def duplicate_patient_candidates(
    spark: SparkSession, root: str, *, max_edits: int = 2
) -> DataFrame:
    """Find patient pairs with the same birth date and a fuzzy name match.

    Names are compared ignoring case and spaces. Every pair within an edit distance of `max_edits`
    is returned. The pairs are candidates for manual review.
    """
    return find_fuzzy_matches(Lakehouse(spark, root).current(PATIENT), max_edits)


def patient_identity_clusters(spark: SparkSession, root: str) -> DataFrame:
    """Cluster linked patient records under one master id.

    Links are undirected and taken from every version. The master id is the smallest id in the
    cluster. Ids that appear only as link targets have `has_record` set to false.
    """
    return cluster_linked_patients(Lakehouse(spark, root).read(PATIENT.bronze_table))


def patient_record_linkage(
    spark: SparkSession, root: str, *, confidence: float = 0.8
) -> DataFrame:
    """Learn match weights from linked records, match all patients, and merge the duplicates.

    Returns one golden record per person, with the number of merged records and their best name,
    birth date and address. Also detects duplicates that are not yet linked.
    """
    return link_patients(Lakehouse(spark, root).copy(), confidence)
