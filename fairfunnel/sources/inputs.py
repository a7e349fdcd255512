"""Read the raw input tables in a data directory."""

from pyspark.sql import DataFrame, SparkSession

from fairfunnel.plans.frames import literal_frame
from fairfunnel.schemas import TABLES
from fairfunnel.sources.csv_files import read_csv, read_mixed_csv
from fairfunnel.sources.event_exports import read_lines
from fairfunnel.sources.scratch import materialize
from fairfunnel.sources.store import RESTRICTED, Outputs

# Landing directories for raw CSV exports and the live feeds' Parquet files, relative to the data directory.
EXPORT_FOLDER = "event_files"
FEED_FOLDER = "event_feed"
RECOMMENDATION_FEED_FOLDER = "recommendation_feed"


class InputReader:
    """Reads each table from ``<name>.parquet`` or ``<name>.csv`` with its declared schema.

    Raw exports may also be supplied as files in ``event_files``. The directory may be another job's output,
    in which case its restricted tables are available too. CSV is parsed once, into Parquet on shared storage.
    """

    def __init__(self, spark: SparkSession, data_dir: str):
        self.spark = spark
        self.folder = Outputs(spark, data_dir).root
        self._tables: dict[str, DataFrame] = {}

    def __getitem__(self, name: str) -> DataFrame:
        """Return a table, opening it only once because file listing is slow for large tables."""
        if name not in self._tables:
            self._tables[name] = self._open(name)
        return self._tables[name]

    def has(self, name: str) -> bool:
        """Return whether the table exists in any supported format."""
        try:
            return self[name] is not None
        except FileNotFoundError:
            return False

    def or_empty(self, name: str) -> DataFrame:
        """Return an optional table, or an empty DataFrame with its schema if it is missing."""
        return (
            self[name]
            if self.has(name)
            else literal_frame(self.spark, [], TABLES[name])
        )

    def _open(self, name: str) -> DataFrame:
        schema = TABLES[name]
        for parquet_path in (
            self.folder / f"{name}.parquet",
            self.folder / f"{RESTRICTED}/{name}.parquet",
        ):
            if parquet_path.exists():
                return self.spark.read.schema(schema).parquet(str(parquet_path))
        if (csv_path := self.folder / f"{name}.csv").exists():
            if name == "user_location":
                return materialize(
                    read_mixed_csv(self.spark, str(csv_path), schema, key="user_id")
                )
            return materialize(read_csv(self.spark, str(csv_path), schema))
        if (
            name == "event_file_lines"
            and (export_dir := self.folder / EXPORT_FOLDER).exists()
        ):
            return read_lines(self.spark, str(export_dir))
        raise FileNotFoundError(
            f"{self.folder} has neither {name}.parquet nor {name}.csv"
        )

    @property
    def events(self) -> DataFrame:
        return self["ecommerce_events"]

    @property
    def export_lines(self) -> DataFrame:
        return self["event_file_lines"]

    @property
    def locations(self) -> DataFrame:
        return self["user_location"]

    @property
    def catalogue(self) -> DataFrame:
        return self["product_catalogue"]

    @property
    def areas(self) -> DataFrame:
        return self["zip_reference"]

    @property
    def responses(self) -> DataFrame:
        return self["api_responses"]

    @property
    def account_changes(self) -> DataFrame:
        return self["account_changes"]

    @property
    def recommendations(self) -> DataFrame:
        return self["recommendation_log"]

    @property
    def features(self) -> DataFrame:
        return self["feature_log"]

    @property
    def models(self) -> DataFrame:
        return self["model_versions"]

    @property
    def consents(self) -> DataFrame:
        return self["consent_log"]

    @property
    def audit_log(self) -> DataFrame:
        return self["audit_log"]
