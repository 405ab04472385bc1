"""Read the files in a landing folder, with file names and line numbers."""

import hashlib
import uuid
from dataclasses import dataclass, replace
from datetime import UTC, datetime
from pathlib import PurePosixPath
from typing import Self
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    lit,
    monotonically_increasing_id,
    regexp_replace,
    struct,
    substr,
    substring_index,
    unhex,
    url_decode,
    when,
)
from pyspark.sql.streaming import DataStreamReader

from loadloom.filesystem import Location, escape_glob
from loadloom.functions.parsing import is_full_match
from loadloom.literals import create_literal_df
from loadloom.operators.numbering import BLOCK, SEQUENCE, block_key, number_blocks
from loadloom.session import apply_sql_defaults
from loadloom.sources.stage import Stage, is_blank

# Opening a file is cheap compared to parsing text. With Spark's 4 MB default, many small files
# inflate the split size so much that a large file among them becomes a straggler.
OPEN_COST_BYTES = 64 * 1024
_LINE_COLUMNS = {"split_start": "_metadata.file_block_start", "line": "value"}
# Spark's file listing skips these names, even when a file is requested by its explicit path.
_HIDDEN_FILE_GLOB = "{[_.]*,*._COPYING_}"
_ALIAS_ROOT = "viewfs://hidden-files-"
_EMPTY_FILE_SCHEMA = """
    _metadata STRUCT<file_path: STRING, file_modification_time: TIMESTAMP>,
    length BIGINT, value STRING
"""


@dataclass(frozen=True)
class ScannedFiles(Stage):
    """A stage over a direct scan of whole files: ``file_name``, ``split_start`` and ``line``.

    A task reads a split sequentially, so its lines are already in order. Numbering needs no sort of
    the lines: one pass counts each split and a second adds the counts of the file's earlier splits.
    """

    scan: DataFrame

    def matching(self, pattern: str) -> Self:
        return ScannedFiles(self.scan.where(is_full_match(col("file_name"), pattern)))

    def file_names(self) -> DataFrame:
        return self.scan.select("file_name").distinct()

    def lines(self) -> DataFrame:
        position = struct(
            "split_start", monotonically_increasing_id().alias("sequence")
        )
        return self.scan.select("file_name", position.alias("line_pos"), "line")

    def numbered_lines(self, keep_blank: bool = False) -> DataFrame:
        lines_df = self.scan if keep_blank else self.scan.where(~is_blank(col("line")))
        sequenced_df = lines_df.select(
            "file_name",
            "line",
            block_key(["file_name"], col("split_start")).alias(BLOCK),
            monotonically_increasing_id().alias(SEQUENCE),
        )
        return number_blocks(sequenced_df, "line_no", within=["file_name"])


@dataclass(frozen=True)
class Folder(Stage):
    """A stage that reads files recursively from ``path``, which may also be a single file.

    File names are relative to the folder. Filtering by name or modification time prunes Spark's
    listing, so excluded files are never opened. Lines end at LF, CR or CRLF unless ``line_end``
    is set.

    Empty files and files whose names start with '_' or '.' are included. Files with extensions such
    as '.gz' are decompressed. Set ``encoded_names`` to decode names the sender percent-encoded.
    """

    spark: SparkSession
    path: str
    line_end: str | None = None
    encoded_names: bool = False
    conditions: tuple[Column, ...] = ()
    only_hidden: bool = False

    def matching(self, pattern: str) -> Self:
        return self._where(is_full_match(self._file_name(), pattern))

    def modified_since(self, unix_micros: int) -> Self:
        return self._where(
            F.unix_micros("_metadata.file_modification_time") >= unix_micros
        )

    def hidden_files(self) -> Self | None:
        """Return a stage of the hidden files that ``stream`` skips, or None if there are none."""
        return replace(self, only_hidden=True) if self._aliases() else None

    def files(self) -> DataFrame:
        """Return ``file_name``, ``size_bytes`` and ``last_modified`` from the file listing."""
        columns = {
            "size_bytes": "length",
            "last_modified": "_metadata.file_modification_time",
        }
        listing_df = self._load("binaryFile")
        return self._with_empty_files(listing_df, listing_df, **columns)

    def file_names(self) -> DataFrame:
        return self.files().select("file_name")

    def documents(self) -> DataFrame:
        """Return one row per file, with its ``file_name`` and its full text in ``src``."""
        text_df = self._load("text", wholetext=True)
        return self._with_empty_files(text_df, self._load("binaryFile"), src="value")

    def lines(self) -> DataFrame:
        return self._scan().lines()

    def numbered_lines(self, keep_blank: bool = False) -> DataFrame:
        return self._scan().numbered_lines(keep_blank)

    def stream(self, files_per_batch: int | None = None) -> DataFrame:
        """Stream the lines of whole files as they arrive, excluding ``hidden_files``.

        Wrap each micro-batch in ``ScannedFiles``.
        """
        reader = file_stream_reader(_create_scan_session(self.spark), "value STRING")
        if files_per_batch is not None:
            reader = reader.option("maxFilesPerTrigger", files_per_batch)
        df = reader.text(
            escape_glob(self.path), lineSep=self.line_end, recursiveFileLookup=True
        )
        return self._chosen(df, **_LINE_COLUMNS)

    def _scan(self) -> ScannedFiles:
        text_df = self._load(
            "text", **({"lineSep": self.line_end} if self.line_end else {})
        )
        return ScannedFiles(self._chosen(text_df, **_LINE_COLUMNS))

    def _load(self, file_format: str, **options: str | bool) -> DataFrame:
        """Scan all files, mounting hidden ones under ViewFs aliases so that Spark reads them."""
        aliases = self._aliases()
        root = _ALIAS_ROOT + hashlib.sha256(repr(aliases).encode()).hexdigest()[:32]
        mount_prefix = f"fs.viewfs.mounttable.{root.partition('//')[2]}.link."
        options |= {f"{mount_prefix}/{alias}": uri for alias, uri in aliases.items()}
        visible_paths = [] if self.only_hidden else [escape_glob(self.path)]
        paths = [f"{root}/{alias}" for alias in aliases] + visible_paths
        reader = _create_scan_session(self.spark).read
        return reader.load(paths, file_format, recursiveFileLookup=True, **options)

    def _aliases(self) -> dict[str, str]:
        """Map aliases to the URIs of hidden files.

        An alias is the hex-encoded relative URI, plus the file extension if it is alphanumeric.
        """
        location = Location(self.spark, self.path)
        aliases = {}
        folder_uri = location.folder_uri()
        for uri in location.files_named(_HIDDEN_FILE_GLOB):
            extension = PurePosixPath(uri).suffix
            hex_name = uri.removeprefix(folder_uri).encode().hex()
            aliases[hex_name + extension if extension[1:].isalnum() else hex_name] = uri
        return aliases

    def _with_empty_files(
        self, df: DataFrame, listing_df: DataFrame, **columns: str
    ) -> DataFrame:
        """Add a row for each empty file, which Spark lists but schedules no task for."""
        selected_df = self._chosen(df, **columns)
        if listing_df.count() == len(listing_df._jdf.inputFiles()):
            return selected_df
        location = Location(self.spark, self.path)
        paths_df = create_literal_df(
            self.spark, zip(listing_df.inputFiles()), "uri STRING"
        )
        # Normalize URIs without a host: the listing uses '///' where a scan uses '/'.
        paths_df = paths_df.select(
            regexp_replace("uri", ":///", ":/").alias("file_path")
        )
        unread_df = paths_df.subtract(listing_df.select("_metadata.file_path"))
        unread_df = unread_df.select(struct("file_path").alias("_metadata"))
        empty_files = []
        for uri, rel_uri in unread_df.select(
            "_metadata.file_path", self._relative_uri()
        ).collect():
            mtime_seconds = location.modified_millis(unquote(rel_uri)) / 1_000
            empty_files.append(
                ((uri, datetime.fromtimestamp(mtime_seconds, UTC)), 0, "")
            )
        return selected_df.union(
            self._chosen(
                create_literal_df(self.spark, empty_files, _EMPTY_FILE_SCHEMA),
                **columns,
            )
        )

    def _where(self, condition: Column) -> Self:
        return replace(self, conditions=(*self.conditions, condition))

    def _chosen(self, df: DataFrame, **columns: str) -> DataFrame:
        for condition in self.conditions:
            df = df.where(condition)
        projection = (col(source).alias(name) for name, source in columns.items())
        return _transfer_to_session(
            df.select(self._file_name().alias("file_name"), *projection), self.spark
        )

    def _relative_uri(self) -> Column:
        # This runs for every line, so slice the path by byte offset and decode only where needed.
        uri = col("_metadata.file_path")
        start = len(Location(self.spark, self.path).folder_uri().encode()) + 1
        decoded_alias = unhex(substring_index(substring_index(uri, "/", -1), ".", 1))
        rel_uri = substr(uri.cast("binary"), lit(start))
        return (
            when(uri.startswith(_ALIAS_ROOT), decoded_alias)
            .otherwise(rel_uri)
            .cast("string")
        )

    def _file_name(self) -> Column:
        name = self._relative_uri()
        decoded = _percent_decode(_percent_decode(name) if self.encoded_names else name)
        return when(name.contains("%"), decoded).otherwise(name)


def file_stream_reader(spark: SparkSession, schema: str) -> DataStreamReader:
    """Create a stream reader for files of any age; Spark's default ``maxFileAge`` is one week."""
    return spark.readStream.schema(schema).option("maxFileAge", "36500d")


def _create_scan_session(spark: SparkSession) -> SparkSession:
    """Clone the session and pin its file split settings; a scan uses the session that created it.

    Line numbering scans twice. By default Spark sizes splits by the currently available cores, so
    losing an executor between the scans would shift the split boundaries.
    """
    session = SparkSession(spark.sparkContext, spark._jsparkSession.cloneSession())
    parallelism = spark.sparkContext.defaultParallelism
    defaults = {
        "spark.sql.files.minPartitionNum": parallelism,
        "spark.sql.files.openCostInBytes": OPEN_COST_BYTES,
        # A stream would otherwise launch one listing task per new file.
        "spark.sql.sources.parallelPartitionDiscovery.parallelism": parallelism,
    }
    apply_sql_defaults(session, defaults)
    return session


def _transfer_to_session(df: DataFrame, spark: SparkSession) -> DataFrame:
    """Rebind a DataFrame to another session through a global temporary view."""
    view_name = f"handed_over_{uuid.uuid4().hex}"
    df.createGlobalTempView(view_name)
    try:
        return spark.table(
            f"{spark.conf.get('spark.sql.globalTempDatabase')}.{view_name}"
        )
    finally:
        spark.catalog.dropGlobalTempView(view_name)


def _percent_decode(text: Column) -> Column:
    """Percent-decode text, preserving '+', which ``url_decode`` alone would turn into a space."""
    return url_decode(F.replace(text, lit("+"), lit("%2B")))
