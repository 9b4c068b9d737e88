"""Read and write the landing folder, which stores each API response in one of two layouts:

    raw/<server>/<resource>/<YYYY-MM-DD>/batch_<page>.json
    <resource>/<YYYY-MM-DD>/batch_<page>.json

Spark's writers choose their own file names, and its readers collect all paths on the driver and
skip empty files and names starting with `_` or `.`. Tasks therefore use Arrow filesystems instead.
Task functions are nested so that Spark can serialize them for executors without this package.
"""

import logging
import re
from collections.abc import Sequence
from datetime import date
from urllib.parse import quote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clinlake.operators.skew import get_shuffle_partitions
from clinlake.sources.files import Files
from clinlake.sources.scratch import materialize_with_metrics

_DATE_PATTERN = r"\d{4}-\d\d-\d\d"
PAGE_PATH_PATTERN = rf"^(?:raw/([^/]+)/)?([^/]+)/({_DATE_PATTERN})/batch_(\d+)\.json\z"

_LISTING_COLUMNS = "file_path string, is_file boolean, micros bigint"

# A task emits an Arrow batch once its buffered page bodies exceed this size.
_BATCH_BYTES = 8 << 20

log = logging.getLogger(__name__)


def write_landing_folder(pages: DataFrame, folder: str) -> None:
    """Write each `body` as a UTF-8 file at its `file_path`, relative to `folder`."""
    files = Files(pages.sparkSession)
    files.make_folder(folder)
    uri = _to_arrow_uri(files.qualify(folder))

    def write_files(batches):
        from pyarrow.fs import FileSystem

        fs, root = FileSystem.from_uri(uri)
        for batch in batches:
            for path, body in zip(batch["file_path"].to_pylist(), batch["body"]):
                fs.create_dir(f"{root}/{path}".rpartition("/")[0])
                with fs.open_output_stream(f"{root}/{path}") as file:
                    file.write(body.as_buffer())
        return iter(())

    path = F.col("file_path")
    is_valid_path = path.rlike(PAGE_PATH_PATTERN) & ~path.rlike(r"(^|/)\.\./")
    path_error = F.raise_error(F.concat(F.lit("not the path of a page: "), path))
    validated_path = (
        F.when(is_valid_path, path).otherwise(path_error).alias("file_path")
    )
    pages.select(validated_path, "body").mapInArrow(write_files, "saved int").collect()


def list_landing_folder(
    spark: SparkSession, folder: str, landing_dates: Sequence[date] = ()
) -> DataFrame:
    """Return one row per file, with its `modified` time and the lineage parsed from its path.

    Lineage is null for unrecognised paths, and `server` is null for the layout without one. Daily
    jobs should pass `landing_dates` to avoid listing the files of all earlier dates.
    """
    files = Files(spark)
    if not files.exists(folder):
        raise FileNotFoundError(f"no landing folder at {folder}")
    uri = _to_arrow_uri(files.qualify(folder))
    iso_dates = {day.isoformat() for day in landing_dates}
    paths = spark.sql("SELECT '' AS file_path, false AS is_file, 0L AS micros")
    # Repartition after the server level and the date level to spread the listing across tasks.
    for depth in (2, 2):
        paths = _repartition_paths(_descend(paths, uri, depth, iso_dates))
    server, resource, day, page = (
        F.regexp_extract("file_path", PAGE_PATH_PATTERN, n) for n in range(1, 5)
    )
    day, page = day.try_cast("date"), page.try_cast("long")
    file_metadata = _descend(paths, uri, None, iso_dates).select(
        "file_path",
        F.nullif(server, F.lit("")).alias("server"),
        F.when(day.isNotNull() & page.isNotNull(), resource).alias("resource_name"),
        day.alias("landing_date"),
        page.alias("source_page"),
        F.timestamp_micros("micros").alias("modified"),
    )
    invalid_path = F.when(F.isnull("resource_name"), F.col("file_path"))
    listing = materialize_with_metrics(
        file_metadata,
        "listing",
        strays=F.count(invalid_path),
        first=F.min(invalid_path),
    )
    if listing.measures["strays"]:
        log.warning(
            "%(strays)d files have no page's path, first %(first)s", listing.measures
        )
    return listing.rows


def read_pages(listing: DataFrame, folder: str) -> DataFrame:
    """Return the listing rows with valid page paths, adding each file's contents as `body`."""
    uri = _to_arrow_uri(Files(listing.sparkSession).qualify(folder))
    batch_bytes = _BATCH_BYTES

    def read_files(batches):
        import pyarrow as pa
        from pyarrow.fs import FileSystem

        fs, root = FileSystem.from_uri(uri)
        for batch in batches:
            bodies, buffered_bytes = [], 0
            for end, path in enumerate(batch["file_path"].to_pylist(), 1):
                with fs.open_input_stream(f"{root}/{path}") as file:
                    bodies.append(file.read())
                buffered_bytes += len(bodies[-1])
                if buffered_bytes > batch_bytes or end == len(batch):
                    yield batch[end - len(bodies) : end].append_column(
                        "body", pa.array(bodies)
                    )
                    bodies, buffered_bytes = [], 0

    paths = _repartition_paths(listing.dropna(subset="resource_name"))
    pages = paths.mapInArrow(read_files, f"{listing.schema.toDDL()}, body binary")
    return pages.withColumn("body", F.col("body").cast("string"))


def read_landing_folder(
    spark: SparkSession, folder: str, landing_dates: Sequence[date] = ()
) -> DataFrame:
    """Return the listing columns and `body` of each page file, including empty files."""
    return read_pages(list_landing_folder(spark, folder, landing_dates), folder)


def _repartition_paths(paths: DataFrame) -> DataFrame:
    """Repartition to a fixed count, since AQE would size partitions by the path strings alone."""
    return paths.repartition(get_shuffle_partitions(paths.sparkSession), "file_path")


def _descend(
    paths: DataFrame, uri: str, max_depth: int | None, iso_dates: set[str]
) -> DataFrame:
    """Expand each folder into its contents down to `max_depth`, or into all its files if None."""
    is_date = re.compile(_DATE_PATTERN).fullmatch

    def list_folders(batches):
        import pyarrow as pa
        from pyarrow.fs import FileSelector, FileSystem

        fs, root = FileSystem.from_uri(uri)

        def walk(folder, depth):
            for entry in fs.get_file_info(FileSelector(f"{root}/{folder}".rstrip("/"))):
                path = entry.path[len(root) + 1 :]
                if (
                    iso_dates
                    and is_date(entry.base_name)
                    and entry.base_name not in iso_dates
                ):
                    continue
                if entry.is_file or depth == max_depth:
                    mtime_micros = (entry.mtime_ns or 0) // 1000
                    yield {
                        "file_path": path,
                        "is_file": entry.is_file,
                        "micros": mtime_micros,
                    }
                else:
                    yield from walk(path, depth + 1)

        for batch in batches:
            yield batch.filter(batch["is_file"])
            for row in batch.to_pylist():
                if not row["is_file"] and (entries := list(walk(row["file_path"], 1))):
                    yield pa.RecordBatch.from_pylist(entries, batch.schema)

    return paths.mapInArrow(list_folders, _LISTING_COLUMNS)


def _to_arrow_uri(path: str) -> str:
    scheme, _, rest = path.partition(":")
    return f"{'s3' if scheme == 's3a' else scheme}:{quote(rest, safe='/:@')}"
