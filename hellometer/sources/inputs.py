"""Input table definitions: source schemas and their mapping to the library's short column names."""

from __future__ import annotations

from dataclasses import dataclass
from functools import lru_cache

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from hellometer.session import prepare_session
from hellometer.sources.files import StorageFolder

FILES_PER_BATCH = 1000

# Maps the short name of each client-reported field to its path within an entry's ``raw`` document.
ENTRY_FIELDS = {
    "d": "driver.name",
    "dv": "driver.version",
    "os": "os.name",
    "osa": "os.architecture",
    "osv": "os.version",
    "a": "application.name",
    "p": "platform",
}

ENTRIES_TYPE = """array<struct<raw: struct<
    driver: struct<name: string, version: string>,
    os: struct<name: string, architecture: string, version: string>,
    application: struct<name: string>,
    platform: string>>>"""

# DDL for the handshake columns with their short names, as used in result table schemas.
HANDSHAKE_COLUMNS = "ts timestamp, " + ", ".join(
    f"{name} string" for name in ("gid", "sv", *ENTRY_FIELDS)
)

# Maps each short name to its column name in the warehouse.
FLAT_COLUMN_NAMES = {
    "ts": "rt",
    "gid": "gid__oid",
    "sv": "mv",
    **{
        name: "entries__raw__" + path.replace(".", "__")
        for name, path in ENTRY_FIELDS.items()
    },
}

# The time a batch was stored, taken from the Unix seconds at the start of its ID. Null if the ID is malformed.
STORED_AT_SQL = r"""CASE WHEN batch_id RLIKE r'\A[0-9a-fA-F]{24}\z'
    THEN timestamp_seconds(bigint(conv(left(batch_id, 8), 16, 10))) END"""

# Formats whose files embed their schema. In other formats, a missing column is read as null.
_SELF_DESCRIBING_FORMATS = ("parquet", "orc", "avro")


class InvalidInputError(ValueError):
    """Raised when an input table doesn't exist or is missing a declared column."""


@dataclass(frozen=True)
class Source:
    """An input table. Columns are resolved by name, and the declared schema preserves partition column types.

    A table that is missing a declared column is rejected, unless it matches the schema of ``alternative``.
    """

    name: str
    schema: str
    columns: tuple[str, ...] = ("*",)
    alternative: Source | None = None

    def read(
        self, spark: SparkSession, path: str, file_format: str = "parquet"
    ) -> DataFrame:
        """Read the files at ``path``. For a table published by this library, read only the current snapshot."""
        folder = StorageFolder(prepare_session(spark), path)
        published_folders = folder.latest_record().get("folders")
        active_folders = (
            [""]
            if published_folders is None
            else [name for names in published_folders.values() for name in names]
        )
        sample_file = (
            next(folder.files_in(active_folders[0]), None)
            if active_folders and file_format in _SELF_DESCRIBING_FORMATS
            else None
        )
        source = (
            self._layout_of(_read_file_columns(spark, file_format, *sample_file), path)
            if sample_file
            else self
        )
        if published_folders is None:
            return source.normalize(spark.read.load(path, file_format, source.schema))
        paths = [f"{path}/{name}" for name in active_folders]
        return source.normalize(
            spark.read.load(paths, file_format, source.schema, basePath=path)
        )

    def read_table(self, spark: SparkSession, table: str) -> DataFrame:
        """Read a table or view from the Spark catalog."""
        if not prepare_session(spark).catalog.tableExists(table):
            raise InvalidInputError(
                f"there is no table {table} to read {self.name} from"
            )
        raw_df = spark.table(table)
        source = self._layout_of(raw_df.columns, table)
        return source.normalize(raw_df.to(StructType.fromDDL(source.schema)))

    def stream(
        self,
        spark: SparkSession,
        path: str,
        file_format: str = "parquet",
        files_per_batch: int = FILES_PER_BATCH,
    ) -> DataFrame:
        """Read the files arriving in a folder as a streaming DataFrame."""
        prepare_session(spark)
        if not StorageFolder(spark, path).exists():
            raise ValueError(
                f"{self.name} can only be streamed from a folder, which {path} is not"
            )
        stream_df = spark.readStream.load(
            path, file_format, self.schema, maxFilesPerTrigger=files_per_batch
        )
        return self.normalize(stream_df)

    def normalize(self, raw_df: DataFrame) -> DataFrame:
        """Project the source columns to the library's short column names."""
        return raw_df.selectExpr(*self.columns)

    def _layout_of(self, columns: list[str], location: str) -> Source:
        if not self._missing(columns):
            return self
        if self.alternative and not self.alternative._missing(columns):
            return self.alternative
        raise InvalidInputError(
            f"{location} lacks these columns of {self.name}: {', '.join(self._missing(columns))}"
        )

    def _missing(self, columns: list[str]) -> list[str]:
        return [
            name
            for name in StructType.fromDDL(self.schema).names
            if name not in map(str.lower, columns)
        ]


@lru_cache(maxsize=64)
def _read_file_columns(
    spark: SparkSession, file_format: str, file: str, modified: int
) -> list[str]:
    """Return the column names of a data file, plus the partition columns in its path.

    Reading the schema triggers a Spark job, so the result is cached, with ``modified`` in the key for invalidation.
    """
    partition_cols = [
        segment.partition("=")[0] for segment in file.split("/")[:-1] if "=" in segment
    ]
    return spark.read.load(file, file_format).columns + partition_cols


# Source batches, flattened and with short column names. A handshake's arrival time is when its batch was stored.
FLATTENED_BATCHES = Source(
    "handshakes_lake",
    f"batch_id string, entry_no int, {HANDSHAKE_COLUMNS}, event_date date",
    (*FLAT_COLUMN_NAMES, f"string(date({STORED_AT_SQL})) AS processed_date"),
)

FLAT_HANDSHAKES = Source(
    "handshakes_flat",
    "rt timestamp, "
    + ", ".join(
        f"{name} string"
        for name in (*FLAT_COLUMN_NAMES.values(), "processed_date")
        if name != "rt"
    ),
    (
        *(f"{source_col} AS {name}" for name, source_col in FLAT_COLUMN_NAMES.items()),
        "processed_date",
    ),
    FLATTENED_BATCHES,
)

NESTED_HANDSHAKES = Source(
    "handshakes_nested",
    f"batch_id string, rt timestamp, gid string, mv string, entries {ENTRIES_TYPE}",
    ("batch_id", "rt AS ts", "gid", "mv AS sv", "entries"),
)

DUMP_LINES = Source("handshake_dump", "line_no bigint, line string")

PROJECTS = Source(
    "projects",
    "group_id struct<oid: string>, group_org_id struct<oid: string>, group_internal_flag boolean",
    (
        "group_id.oid AS gid",
        "group_org_id.oid AS org_id",
        "group_internal_flag AS internal",
    ),
)

BILLING = Source(
    "billing_daily",
    "usage_date date, org_id struct<oid: string>, sku_name string, daily_net_revenue decimal(18,2)",
    ("usage_date", "org_id.oid AS org_id", "sku_name", "daily_net_revenue AS revenue"),
)

CLUSTER_HISTORY = Source(
    "cluster_history",
    "cluster_id string, date date, week int, bi_connector boolean, ca_instance_size string, group_id string",
    (
        "cluster_id",
        "date",
        "week",
        "bi_connector",
        "ca_instance_size AS instance_size",
        "group_id AS gid",
    ),
)

DRIVER_CATALOG = Source(
    "driver_catalog",
    "driver_name string, in_daily boolean, daily_style string, monthly_style string, connector string",
)

APP_RULES = Source("app_rules", "rule_set string, match_kind string, match_text string")
