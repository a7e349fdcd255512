"""Compare the reusable plans with brute-force results on skewed data where one key has half of the rows."""

from collections import Counter
from datetime import date
from decimal import Decimal
from itertools import groupby, pairwise
from random import Random

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    desc,
    expr,
    isnotnull,
    isnull,
    lit,
    spark_partition_id,
    timestamp_seconds,
    when,
)

from fairfunnel.plans import layout, quantiles, ranking, skew, timeline
from fairfunnel.plans.components import connected_components
from fairfunnel.plans.frames import literal_frame
from tests.tables import timestamp_at, count_row_values, column, collect_sorted_tuples

SCHEMA = "key bigint, time timestamp, value int, id bigint"


def observations(seed, size=300):
    """Generate skewed rows where about half share a few timestamps and the rest are widely spaced in time."""
    rng = Random(seed)
    seconds = [-1, 0, 0.000001, 7] * 50 + [*range(-1_000, 99_000, 500)]
    keys = [0] * 30 + [*range(1, 30), None]
    return [
        (rng.choice(keys), timestamp_at(rng.choice(seconds)), rng.randrange(3), row_id)
        for row_id in range(size)
    ]


def spread(spark, rows, schema=SCHEMA):
    return literal_frame(spark, rows, schema).repartition(5)


def group_by_key(rows):
    return {
        key: [row for row in rows if row[0] == key] for key in {row[0] for row in rows}
    }


def count_rows_per_partition(df):
    return column(df.groupBy(spark_partition_id()).count(), "count")


def test_with_previous_adds_preceding_timestamp_per_key(either_session):
    rows, expected = observations(1), Counter()
    for group in group_by_key(rows).values():
        sorted_rows = sorted(group, key=lambda row: (row[1], row[3]))
        expected.update(
            (row[3], previous[1])
            for previous, row in pairwise([(None, None), *sorted_rows])
        )
    result = timeline.with_previous(
        spread(either_session, rows), ["key"], "time", ties=["id"]
    )
    assert count_row_values(result, "id", "previous") == expected


def test_validity_intervals_have_no_gaps_or_overlaps(either_session):
    rows = [row for row in observations(2) if row[0] is not None]
    expected = Counter()
    for key, group in group_by_key(rows).items():
        value_by_time = {
            time: value
            for _, time, value, _ in sorted(group, key=lambda row: (row[1], row[3]))
        }
        starts = [
            next(run)
            for _, run in groupby(value_by_time.items(), key=lambda item: item[1])
        ]
        expected.update(
            (key, value, start, end)
            for (start, value), (end, _) in pairwise([*starts, (None, None)])
        )
    result = timeline.build_validity_intervals(
        spread(either_session, rows), "key", "time", "value", "id"
    )
    assert (
        count_row_values(result, "key", "value", "valid_from", "valid_to") == expected
    )


def test_as_of_join_matches_latest_entry_and_preserves_left_rows(either_session):
    rows = [*observations(3), (0, None, 0, -1)]
    entries = [*observations(4, size=40), (0, None, 0, -1)]

    def get_latest_entry_id(key, time):
        candidates = [
            (since, entry_id)
            for entry_key, since, _, entry_id in entries
            if since and time and entry_key == key and since <= time
        ]
        return max(candidates)[1] if candidates and key is not None else None

    duplicated_entries = spread(either_session, entries * 2).toDF(
        "key", "since", "payload", "entry"
    )
    result = timeline.as_of_join(
        spread(either_session, rows),
        duplicated_entries,
        ["key"],
        "time",
        "since",
        precedence=["entry"],
    )
    assert count_row_values(result, "id", "entry") == Counter(
        (row_id, get_latest_entry_id(key, time)) for key, time, _, row_id in rows
    )


@pytest.mark.parametrize(
    "seconds_apart", [0, 0.0001, 7], ids=["copies", "one_burst", "one_key"]
)
def test_hot_key_sort_is_split_across_partitions(spark, seconds_apart):
    session = spark.newSession()
    session.conf.set(skew.HOT_KEY_ROWS, "1")
    session.conf.set("spark.sql.shuffle.partitions", "64")
    df = session.range(0, 30_000, 1, 16).select(
        when(col("id") % 3 == 0, -1).otherwise(col("id")).alias("key"),
        timestamp_seconds(col("id") * seconds_apart).alias("time"),
    )
    lagged = timeline.with_previous(df, ["key"], "time").filter(isnotnull("previous"))
    entries = df.filter("key = -1").toDF("key", "since")
    matched = timeline.as_of_join(df, entries, ["key"], "time", "since").filter(
        "since = time"
    )
    for result, n_rows in ((lagged, 9_999), (matched, 10_000)):
        partition_sizes = count_rows_per_partition(result)
        assert sum(partition_sizes) == n_rows and max(partition_sizes) < 2_500


def test_find_hot_keys_flags_only_skewed_keys(strained):
    uniform = strained.range(5_000)
    assert skew.find_hot_keys(uniform, ["id"]) is None
    skewed = uniform.select(
        when(col("id") < 2_000, None).otherwise(col("id")).alias("id")
    )
    hot_keys = skew.find_hot_keys(skewed, ["id"])
    assert skewed.filter(hot_keys.covers & isnull("id")).count() == 2_000
    assert skewed.filter(hot_keys.covers).count() == hot_keys.n_rows < 2_100


def test_sampling_detects_hot_key_in_large_table(spark):
    df = spark.range(900_000).select(
        when(col("id") % 3 == 0, -1).otherwise(col("id")).alias("id")
    )
    hot_keys = skew.find_hot_keys(df, ["id"])
    assert (
        df.filter(hot_keys.covers & (col("id") == -1)).count()
        == 300_000
        == pytest.approx(hot_keys.n_rows, rel=0.1)
    )


def test_aqe_splits_skewed_join_with_aggregated_lookup_table(strained):
    session = strained.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set(
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes", "10k"
    )
    session.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", "10k")
    df = session.range(0, 50_000, 1, 8).withColumn(
        "key", expr("if(id % 2 = 0, 0, id % 100)")
    )
    joined = skew.skew_join(
        df, session.range(100).groupBy(col("id").alias("key")).count(), ["key"]
    )
    totals = joined.groupBy("key").agg(F.sum(col("id") * col("count")))
    assert sum(amount for _, amount in totals.collect()) == sum(range(50_000))
    assert "skew=true" in totals._jdf.queryExecution().executedPlan().toString()


def test_skew_join_matches_int_and_bigint_keys(spark):
    lookup_df = spark.range(3).select(
        col("id").cast("int"), lit("found").alias("state")
    )
    assert column(skew.skew_join(spark.range(2, 4), lookup_df, ["id"]), "state") == [
        None,
        "found",
    ]


@pytest.mark.parametrize("n_keys", [3, skew.MAX_BROADCAST_KEYS + 1])
def test_key_sets_are_broadcast_only_within_size_limit(strained, n_keys):
    df = strained.range(10)
    keys = strained.range(7, 12)
    matched = skew.restrict(df, keys, n_keys)
    unmatched = skew.without(df, keys, n_keys)
    assert (column(matched, "id"), column(unmatched, "id")) == ([7, 8, 9], [*range(7)])
    for result in (matched, unmatched):
        assert (
            "Broadcast" in result._jdf.queryExecution().executedPlan().toString()
        ) == (n_keys == 3)


@pytest.mark.parametrize("q", [0.1, 0.5, 0.99])
def test_quantiles_from_value_counts_match_numpy(spark, q):
    rng = Random(5)
    groups = {
        "wide": [rng.randrange(-500, 10 ** rng.randrange(1, 10)) for _ in range(400)],
        "tied": [rng.choice([0, 0, 1, 250]) for _ in range(101)],
        "single": [7],
    }
    counts = [
        (name, Decimal(cents) / 100, n)
        for name, values in groups.items()
        for cents, n in Counter(values).items()
    ]
    cumulative_counts = quantiles.with_cumulative_counts(
        spread(spark, counts, "name string, x decimal(12,2), n bigint"), ["name"], "x"
    )
    result = cumulative_counts.groupBy("name").agg(
        quantiles.interpolated_quantile("x", q) * 100,
        quantiles.discrete_quantile("x", q) * 100,
        F.sum(col("n") * quantiles.is_below_quantile(q).cast("int")),
    )
    for name, interpolated, discrete, n_below in result.collect():
        values = np.array(groups[name])
        assert float(interpolated) == pytest.approx(np.quantile(values, q))
        assert int(discrete) == np.quantile(values, q, method="inverted_cdf")
        assert n_below == (values < np.quantile(values, q)).sum()


def test_positions_are_consecutive_across_partitions(strained):
    rows = observations(6)
    ranked = ranking.with_position(
        spread(strained, rows), [desc("time"), "id"], within=["value"]
    )
    for value in range(3):
        group = sorted(
            (row for row in rows if row[2] == value),
            key=lambda row: (-row[1].timestamp(), row[3]),
        )
        expected = [
            (position, len(group), row[3])
            for position, row in enumerate(group, start=1)
        ]
        assert (
            collect_sorted_tuples(
                ranked.filter(col("value") == value), "position", "n_positions", "id"
            )
            == expected
        )


def test_surrogate_keys_are_unique_despite_hash_collisions_and_ignore_row_order(spark):
    def build_keyed_df(n_partitions, generation=0):
        return ranking.with_surrogate_key(
            spark.range(60_000).repartition(n_partitions), "key", ["id"], generation
        )

    assert build_keyed_df(3).union(build_keyed_df(7)).distinct().count() == 60_000
    assert (
        build_keyed_df(3)
        .union(build_keyed_df(3, generation=1))
        .select("key")
        .distinct()
        .count()
        == 120_000
    )


def test_most_frequent_per_key_prefers_non_null_values(spark):
    counts = [
        (1, None, 9),
        (1, "b", 2),
        (1, "a", 1),
        (1, "a", 1),
        (2, None, 1),
        (3, "a", 1),
        (3, "z", 2),
    ]
    result = ranking.most_frequent_per_key(
        literal_frame(spark, counts, "key int, value string, n bigint"), "key", "value"
    )
    assert collect_sorted_tuples(result) == [(1, "a"), (2, None), (3, "z")]


def test_connected_components_handles_long_chains_and_stars(spark):
    rng = Random(7)
    edges = [
        *pairwise(rng.sample(range(150), 150)),
        *((999, leaf) for leaf in range(900, 950)),
        (2_000, 2_000),
    ]
    edges += [(rng.randrange(200, 280), rng.randrange(200, 280)) for _ in range(50)]
    components = []
    for edge in map(set, edges):
        overlapping = [component for component in components if component & edge]
        components = [component for component in components if not component & edge] + [
            edge.union(*overlapping)
        ]
    expected = sorted(
        (node, min(component))
        for component in components
        if len(component) > 1
        for node in component
    )
    assert (
        collect_sorted_tuples(
            connected_components(spread(spark, edges, "a bigint, b bigint"), "a", "b")
        )
        == expected
    )


def test_high_volume_day_is_split_into_file_groups_across_partitions(
    spark, monkeypatch
):
    monkeypatch.setattr(layout, "ROWS_PER_CELL", 200)
    df = spark.range(1_000).withColumn(
        "time", timestamp_seconds(expr("if(id < 50, -1, id)"))
    )
    daily_counts = layout.count_rows_per_day(df, "time")
    assert daily_counts == {date(1969, 12, 31): 50, date(1970, 1, 1): 950}
    clustered = layout.cluster_by_day(df, "time", ["id"], daily_counts)
    assert column(
        clustered.select(layout.DAY, layout.FILE_GROUP).distinct(), layout.FILE_GROUP
    ) == [*range(6)]
    assert max(count_rows_per_partition(clustered)) < 250
    with pytest.raises(Exception, match="a day was not counted"):
        layout.cluster_by_day(df, "time", ["id"], {date(1970, 1, 1): 950}).collect()
