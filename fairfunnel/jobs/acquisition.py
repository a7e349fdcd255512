"""Ingest downloaded files and landed API responses for downstream jobs."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from fairfunnel.operators.enrichment import (
    aggregate_county_activity,
    get_distinct_users,
)
from fairfunnel.operators.sampling import assign_areas
from fairfunnel.plans.draws import sample_exact
from fairfunnel.plans.frames import run_concurrently, count_table_rows
from fairfunnel.policy import SEED
from fairfunnel.schemas import EVENT_COLUMNS
from fairfunnel.sources import feeds
from fairfunnel.sources.event_exports import (
    write_export_files,
    parse_lines,
    read_exports,
)
from fairfunnel.sources.inputs import EXPORT_FOLDER, InputReader
from fairfunnel.sources.scratch import materialize, scratch_folder
from fairfunnel.sources.store import Commit, Store

SAMPLE_SIZE = 500_000


def read_event_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read raw CSV exports into typed rows, each with its file name and line number.

    The exports may be a table of lines or a directory of files. Missing, malformed or overflowing
    fields become null, and the row is kept so that the quality checks can still count it.
    """
    return parse_lines(InputReader(spark, data_dir).export_lines)


def export_events_csv(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Export the event log as CSV with a header and read it back.

    This is the interchange format for tools that cannot read Parquet. It drops the arrival time, truncates
    event times to whole seconds and converts empty strings to null. All other values are preserved.
    """
    with Store(spark, out_dir).commit("export") as commit:
        commit.write_csv(
            "ecommerce_events",
            InputReader(spark, data_dir).events.select(*EVENT_COLUMNS),
        )
    return commit.store.read("ecommerce_events.csv")


def _write_feed(commit: Commit, responses: DataFrame, feed: str) -> None:
    """Write a feed's records and its skipped responses."""
    run_concurrently(
        responses.sparkSession,
        lambda: commit.write_csv(feed, feeds.FLATTENERS[feed](responses)),
        lambda: commit.write_csv(
            f"skipped_{feed}", feeds.get_skipped_responses(responses, feed)
        ),
    )


def _flatten_feed(
    spark: SparkSession, data_dir: str, out_dir: str | None, feed: str
) -> DataFrame:
    """Write a flattened feed to CSV and return its records.

    The result is recomputed from the responses because CSV cannot distinguish empty strings from nulls.
    """
    responses = InputReader(spark, data_dir).responses
    with Store(spark, out_dir).commit(feed) as commit:
        _write_feed(commit, responses, feed)
    return feeds.FLATTENERS[feed](responses)


def flatten_complaints(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Flatten complaint search responses into CSV records, and list the unusable responses.

    Records are keyed by response and position within it. Pages overlap, so one complaint can appear
    several times.
    """
    return _flatten_feed(spark, data_dir, out_dir, "complaints")


def flatten_census(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Flatten census responses into one CSV record per area, and list the unusable responses.

    The first array in each response is its header row. Values remain raw strings and every fetch
    is kept; ``build_census_profile`` selects the latest and casts the values.
    """
    return _flatten_feed(spark, data_dir, out_dir, "census")


def flatten_crosswalk(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Flatten ZIP-to-county responses into CSV records, and list the unusable responses.

    A ZIP code that spans counties has one record per county, with that county's share of its residences.
    """
    return _flatten_feed(spark, data_dir, out_dir, "crosswalk")


def sample_events(
    spark: SparkSession, data_dir: str, *, size: int | None = None, seed: int = SEED
) -> DataFrame:
    """Draw a reproducible uniform sample: by default 25% of the log, up to 500,000 events.

    All rows, including duplicates, have equal selection probability, and the sample size is exact. The
    same rows and seed produce the same sample regardless of file order.
    """
    events = InputReader(spark, data_dir).events
    n_events = events.count()
    return sample_exact(
        events,
        n_events,
        min(SAMPLE_SIZE, n_events // 4) if size is None else size,
        seed,
    )


def assign_user_locations(
    spark: SparkSession, data_dir: str, *, seed: int = SEED
) -> DataFrame:
    """Assign each user in the log a deterministic pseudorandom area as a synthetic location.

    These locations are for exercising the audits. Any disparity measured with them is noise.
    """
    inputs = InputReader(spark, data_dir)
    areas = inputs.areas.select("zip", "pct_minority", "median_income")
    return assign_areas(get_distinct_users(inputs.events), areas, seed)


def county_enrichment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count shoppers, views, purchases and consumer complaints per county.

    Enriches the shop's metrics with an external signal of how customers are treated. Each ZIP code
    maps to the county with the largest share of its residences in the latest usable crosswalk.
    """
    inputs = InputReader(spark, data_dir)
    responses = inputs.responses
    crosswalk = feeds.get_latest_crosswalk(responses)
    complaints = feeds.flatten_complaints(responses)
    return aggregate_county_activity(
        crosswalk, complaints, inputs.locations, inputs.events
    )


def _load_event_exports(inputs: InputReader) -> DataFrame:
    """Read and materialise the exports so they are parsed once. A table of lines is first staged as files."""
    with scratch_folder(inputs.spark) as staging_dir:
        export_dir = inputs.folder / EXPORT_FOLDER
        if not export_dir.exists():
            export_dir = staging_dir / EXPORT_FOLDER
            write_export_files(inputs.export_lines, str(export_dir))
        return materialize(
            read_exports(inputs.spark, str(export_dir)).select(*EVENT_COLUMNS)
        )


def acquisition_run(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    size: int = SAMPLE_SIZE,
    seed: int = SEED,
) -> DataFrame:
    """Convert event exports and API responses into the CSV datasets that the analysis jobs read.

    Writes a uniform sample of the events, synthetic locations for the sampled users, the ZIP
    reference and the three feeds. Failed responses are listed and do not stop the run. ``out_dir``
    can then serve as ``data_dir`` for other jobs. Returns row counts read back from the outputs.
    """
    inputs = InputReader(spark, data_dir)

    def write_events(commit: Commit) -> None:
        events = _load_event_exports(inputs)
        sample = commit.write_csv(
            "ecommerce_events", sample_exact(events, events.count(), size, seed)
        )
        areas = inputs.areas.select("zip", "pct_minority")
        commit.write_csv(
            "user_location", assign_areas(get_distinct_users(sample), areas, seed)
        )

    with Store(spark, out_dir).commit("acquisition") as commit:
        writers = {
            "ecommerce_events": partial(write_events, commit),
            "zip_reference": partial(commit.write_csv, "zip_reference", inputs.areas),
            **{
                feed: partial(_write_feed, commit, inputs.responses, feed)
                for feed in feeds.FLATTENERS
            },
        }
        run_concurrently(spark, *writers.values())
    return count_table_rows(
        {name: commit.store.read(f"{name}.csv") for name in writers}
    ).toDF("output_name", "n_rows")
