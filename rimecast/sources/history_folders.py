"""The owners' own history folders: ``<site_id>/<sensor>_history.csv``. They are only read.

Spark's readers pass over empty files and names that start with a dot or an underscore. Here every file has to be
accounted for, so tasks list the folders themselves, and read the few files whose names Spark cannot take.
"""

from __future__ import annotations

import io
import re
from collections.abc import Iterable, Iterator
from functools import partial
from urllib.parse import unquote, urlsplit

import pyarrow as pa
from pyarrow.fs import FileSelector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from rimecast.files import SharedPath, open_file_system
from rimecast.keys import SERIES_KEY
from rimecast.operators.lookup import get_input_sensors
from rimecast.sources.history_csv import HEADER_START
from rimecast.sources.tables import create_small_dataframe

FILE_SUFFIX = "_history.csv"
# Spark ignores names that start with a dot or an underscore, and Hadoop parses a colon as a URI scheme delimiter.
_HIDDEN_PATH_PATTERN = r"(^|/)[._]|:"
_BATCH_BYTES = 1 << 20
_MAX_HEADER_LENGTH = 1 << 16
_FILE_LISTING_SCHEMA = pa.schema(
    {
        "folder": pa.string(),
        "sensor": pa.string(),
        "size": pa.int64(),
        "header": pa.string(),
    }
)


def list_history_files(spark: SparkSession, root: str) -> DataFrame:
    """List each file's site_id, folder, sensor, size and header, plus one row per folder with a null sensor.

    ``site_id`` is null if the folder name is not an integer.
    """
    uri = SharedPath(spark, root).uri()
    fs, path = open_file_system(uri)
    names = [
        (entry.base_name,)
        for entry in fs.get_file_info(FileSelector(path))
        if not entry.is_file
    ]
    folders = create_small_dataframe(spark, names, "folder string").repartition(
        spark.sparkContext.defaultParallelism
    )
    site_id = F.col("folder").try_cast("long")
    listing = folders.mapInArrow(
        partial(_list_folders, uri), from_arrow_schema(_FILE_LISTING_SCHEMA)
    )
    return listing.withColumn(
        "site_id", F.when(site_id.cast("string") == F.col("folder"), site_id)
    )


def check_history_files(
    listing: DataFrame, sites: DataFrame, sensors: DataFrame
) -> DataFrame:
    """Assign a ``status`` to every listed file, and to every file missing from a known site's existing folder.

    The status is the first match among absent, unexpected, empty, bad_header and loaded.
    """
    expected = (
        get_input_sensors(sensors)
        .join(sites, "site_id", "left_semi")
        .join(listing, "site_id", "left_semi")
    )
    status = (
        F.when(F.col("size").isNull(), "absent")
        .when(F.col("data_col").isNull(), "unexpected")
        .when(F.col("size") == 0, "empty")
        .when(
            F.col("header") != F.concat(F.lit(HEADER_START), "data_col"), "bad_header"
        )
        .otherwise("loaded")
    )
    joined = listing.where("sensor IS NOT NULL").join(
        expected.select(*SERIES_KEY, "data_col"), list(SERIES_KEY), "full"
    )
    return joined.withColumn("status", status).drop("data_col")


def read_data_lines(files: DataFrame, root: str) -> DataFrame:
    """Read the non-empty lines after the header of each loaded file. Lines may have a trailing carriage return."""
    spark = files.sparkSession
    uri = SharedPath(spark, root).uri()
    is_hidden = F.col("sensor").rlike(_HIDDEN_PATH_PATTERN)
    lines = _read_visible_files(files.where(~is_hidden), uri)
    if not files.where(is_hidden).isEmpty():
        hidden_files = files.where(is_hidden).repartition(
            spark.sparkContext.defaultParallelism
        )
        lines = lines.unionByName(
            hidden_files.mapInArrow(partial(_read_hidden_files, uri), lines.schema)
        )
    # There are no line numbers, so drop one occurrence of each file's header, ignoring line endings. Keep duplicates.
    has_header_prefix = F.col("line").startswith(HEADER_START)
    headers = lines.where(has_header_prefix).withColumn(
        "line", F.regexp_replace("line", r"(?<!\r)\z", "\r")
    )
    extra_headers = headers.exceptAll(
        files.select(*SERIES_KEY, F.concat("header", F.lit("\r")))
    )
    return lines.where(~has_header_prefix & ~F.col("line").isin("", "\r")).unionByName(
        extra_headers
    )


def _read_visible_files(files: DataFrame, uri: str) -> DataFrame:
    """Read all lines of the given files by explicit path, so that Spark never opens a rejected or unrelated file."""
    relative_paths = files.select(
        F.concat("folder", F.lit("/"), "sensor", F.lit(FILE_SUFFIX))
    ).collect()
    escaped_paths = [
        re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", f"{unquote(uri)}/{path}")
        for (path,) in relative_paths
    ]
    lines = files.sparkSession.read.text(
        escaped_paths, lineSep="\n", recursiveFileLookup=True
    )
    depth = urlsplit(uri).path.rstrip("/").count("/")
    encoded_relative_path = F.regexp_replace(
        "_metadata.file_path", rf"^[^/]*(//[^/]*)?(/[^/]+){{{depth}}}/", ""
    )
    path = F.url_decode(F.replace(encoded_relative_path, F.lit("+"), F.lit("%2B")))
    return lines.select("value", F.split(path, "/", 2).alias("parts")).select(
        F.col("parts")[0].cast("long").alias("site_id"),
        F.left(F.col("parts")[1], F.length(F.col("parts")[1]) - len(FILE_SUFFIX)).alias(
            "sensor"
        ),
        F.make_valid_utf8("value").alias("line"),
    )


def _list_folders(
    uri: str, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    fs, root = open_file_system(uri)
    for batch in batches:
        rows = batch.to_pylist()
        for folder in batch["folder"].to_pylist():
            for entry in fs.get_file_info(
                FileSelector(f"{root}/{folder}", recursive=True)
            ):
                if entry.is_file and entry.path.endswith(FILE_SUFFIX):
                    with fs.open_input_file(entry.path) as stream:
                        first_line = stream.read(
                            min(entry.size, _MAX_HEADER_LENGTH)
                        ).partition(b"\n")[0]
                    sensor = entry.path.removeprefix(f"{root}/{folder}/").removesuffix(
                        FILE_SUFFIX
                    )
                    header = first_line.removesuffix(b"\r").decode(errors="replace")
                    rows.append(
                        {
                            "folder": folder,
                            "sensor": sensor,
                            "size": entry.size,
                            "header": header,
                        }
                    )
        yield pa.RecordBatch.from_pylist(rows, _FILE_LISTING_SCHEMA)


def _read_hidden_files(
    uri: str, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    fs, root = open_file_system(uri)
    for batch in batches:
        for row_index, file in enumerate(batch.to_pylist()):
            path = f"{root}/{file['folder']}/{file['sensor']}{FILE_SUFFIX}"
            with io.TextIOWrapper(
                fs.open_input_file(path), "utf-8", errors="replace", newline="\n"
            ) as stream:
                while lines := [
                    line.removesuffix("\n") for line in stream.readlines(_BATCH_BYTES)
                ]:
                    series_keys = batch.select(list(SERIES_KEY)).take(
                        pa.repeat(row_index, len(lines))
                    )
                    yield series_keys.append_column("line", pa.array(lines))
