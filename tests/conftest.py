"""Shared fixtures for the Spark session and the test input and output directories."""

import os
from collections.abc import Callable, Iterator
from pathlib import Path

import hypothesis
import pytest
from pyspark.sql import SparkSession

from fairfunnel.plans.skew import HOT_KEY_ROWS
from fairfunnel.session import build_session
from tests.odd_tables import generate_edge_case_tables
from tests.tables import write_tables

pytest.register_assert_rewrite("tests.comparison")

# Property tests check results, not speed. Lazy imports can push the first example past the default deadline.
hypothesis.settings.register_profile("untimed", deadline=None)
hypothesis.settings.load_profile("untimed")


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> Iterator[SparkSession]:
    settings = {
        "spark.master": "local[*]",
        "spark.sql.shuffle.partitions": "8",
        "spark.driver.memory": "6g",
        # Thousands of distinct queries generate more code than the default JVM code cache can hold.
        "spark.driver.extraJavaOptions": "-XX:ReservedCodeCacheSize=1g -XX:+UseParallelGC",
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("checkpoints")),
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("catalog")),
    }
    session = build_session("tests", settings)
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def strained(spark: SparkSession) -> SparkSession:
    """Return a non-UTC session that forces large-table plans (shuffle joins, skew handling) even on small inputs."""
    session = spark.newSession()
    session.conf.set("spark.sql.session.timeZone", "America/St_Johns")
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set(HOT_KEY_ROWS, "1")
    return session


@pytest.fixture(params=["spark", "strained"])
def either_session(request: pytest.FixtureRequest) -> SparkSession:
    return request.getfixturevalue(request.param)


@pytest.fixture(scope="session")
def shop() -> str:
    """Return the path to the sample e-commerce dataset of about 25,000 events."""
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.01")


@pytest.fixture(scope="session")
def odd_shop(tmp_path_factory: pytest.TempPathFactory) -> str:
    return write_tables(tmp_path_factory.mktemp("odd"), **generate_edge_case_tables())


@pytest.fixture(scope="session")
def empty_shop(tmp_path_factory: pytest.TempPathFactory) -> str:
    return write_tables(tmp_path_factory.mktemp("empty"))


@pytest.fixture
def make_shop(tmp_path_factory: pytest.TempPathFactory) -> Callable[..., str]:
    """Return a factory that writes rows, keyed by table name, to a new data directory."""
    return lambda **tables: write_tables(tmp_path_factory.mktemp("shop"), **tables)


@pytest.fixture
def out(tmp_path: Path) -> str:
    return str(tmp_path / "out")


@pytest.fixture(scope="session")
def ten_events(tmp_path_factory: pytest.TempPathFactory) -> str:
    """Write synthetic CSV files that trigger all 14 data quality checks as of 1 December 2023."""
    data_dir = tmp_path_factory.mktemp("ten")
    (data_dir / "ecommerce_events.csv").write_text(
        "event_time,event_type,product_id,category_id,category_code,brand,price,user_id,user_session\n"
        "2023-11-01 00:00:00 UTC,view,1,2500000001,home.audio.speaker,acme,10.00,1,s1\n"
        "2023-11-01 00:00:00 UTC,view,1,2500000001,home.audio.speaker,acme,10.00,1,s1\n"
        "2023-11-01 00:00:01 UTC,view,1,2500000001,,acme,10.00,1,s1\n"
        "2023-11-01 00:05:00 UTC,purchase,1,2500000001,home.audio.speaker,,12.00,1,s1\n"
        "2023-11-03 09:00:00 UTC,view,2,2500000002,garden.tools,bolt,100.00,2,s2\n"
        "2023-11-03 09:01:00 UTC,view,2,2500000002,tools.spade,cog,-1.00,2,s2\n"
        "2023-11-03 09:02:00 UTC,cart,2,2500000002,garden.tools,bolt,0.00,2,\n"
        "2023-11-03 10:00:00 UTC,purchase,3,2500000003,Games,dot,5.00,3,s3\n"
        "junk,click,3,2500000003,play.games,dot,5.00,9,s9\n"
        "2023-12-01 00:03:00 UTC,view,3,2500000003,play.games,dot,5.00,3,s3\n"
    )
    (data_dir / "user_location.csv").write_text(
        "user_id,zip,pct_minority\n1,00501,0.30\n2,90210,0.82\n3,01234,0.60\n"
    )
    return str(data_dir)
