"""Segment noisy label time series using penalised change-point detection.

Each timestamp is assigned one label. A mismatched observation costs 1, and a label change costs a penalty. The
minimum-cost assignment is chosen, with ties broken by the fewest changes and then by the lower label at the first
timestamp that differs. Dynamic programming finds the exact optimum: a backward pass computes the cost-to-go of each
label, and a forward pass follows the minimum-cost path.

Long series are split into slices that are solved in parallel. A slice depends on the others only through its
boundary conditions: the preceding label and the following cost-to-go (``Outlook``). Each slice starts from an initial
guess for both and is re-solved until it is consistent with its neighbours, at which point the result equals that of
the whole series. A few stable observations make a slice independent of the initial guess, so this normally converges
in two or three passes.
"""

import json
from collections.abc import Iterator, Sequence
from functools import partial
from itertools import groupby
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    collect_set,
    count,
    count_if,
    expr,
    isnull,
    lag,
    lead,
    lit,
    max_by,
    min_by,
    posexplode,
    sort_array,
    struct,
    timestamp_micros,
    unix_micros,
)
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

from fairfunnel.plans.frames import union_all
from fairfunnel.plans.ranking import latest_per_key, with_position
from fairfunnel.plans.workers import ship_package
from fairfunnel.sources.scratch import materialize

SLICE_INSTANTS = 20_000

_SOLUTION_SCHEMA = (
    "outlook string, last_label string, "
    "runs array<struct<since long, until long, value string, previous_value string, n_observations long, n_noise long>>"
)


class Step(NamedTuple):
    """``n`` consecutive timestamps, starting at ``time``, with the same observed labels.

    An optimal assignment never changes label within a step.
    """

    time: int
    labels: list[str]
    n: int


class Outlook(NamedTuple):
    """The cost-to-go of each label at a step, as (cost, number of changes) relative to the best label.

    ``regrets`` holds the per-label values, and ``other`` is the default for all remaining labels.
    """

    regrets: dict[str, tuple[int, int]]
    other: tuple[int, int]

    def of(self, label: str) -> tuple[int, int]:
        return self.regrets.get(label, self.other)

    def before(self, step: Step, penalty: int) -> "Outlook":
        """Compute the cost-to-go at the preceding ``step``."""

        def add_step_cost(
            next_regret: tuple[int, int], is_match: bool
        ) -> tuple[int, int]:
            cost, n_changes = min(next_regret, (penalty, 1))
            return cost - step.n * is_match, n_changes

        other = add_step_cost(self.other, False)
        totals = {
            label: add_step_cost(self.of(label), label in step.labels)
            for label in (*self.regrets, *step.labels)
        }
        cost, n_changes = min(totals.values())
        regrets = {
            label: (total[0] - cost, total[1] - n_changes)
            for label, total in totals.items()
            if total != other
        }
        return Outlook(regrets, (other[0] - cost, other[1] - n_changes))

    def choose(self, previous: str | None, penalty: int) -> str:
        """Return the optimal label for this step, given the previous step's label."""
        best = min(self.regrets, key=lambda label: (self.regrets[label], label))
        return (
            previous
            if previous is not None
            and (self.of(previous), previous) < ((penalty, 1), best)
            else best
        )


def solve_slice(
    steps: Sequence[Step],
    previous_label: str | None,
    next_outlook: str | None,
    penalty: int,
) -> dict:
    """Compute a slice's runs, given the preceding label and the following ``Outlook`` as JSON.

    ``previous_label`` is None at the start of a series, and ``next_outlook`` is None at the end.
    """
    regrets, other = json.loads(next_outlook) if next_outlook else ({}, (0, 0))
    outlooks = [
        Outlook(
            {label: tuple(regret) for label, regret in regrets.items()}, tuple(other)
        )
    ]
    for step in reversed(steps):
        outlooks.append(outlooks[-1].before(step, penalty))
    labels = [previous_label]
    for outlook in outlooks[:0:-1]:
        labels.append(outlook.choose(labels[-1], penalty))
    runs = []
    for label, assignments in groupby(
        zip(labels[1:], steps, strict=True), key=lambda pair: pair[0]
    ):
        run_steps = [step for _, step in assignments]
        n_observations = sum(step.n * len(step.labels) for step in run_steps)
        n_noise = n_observations - sum(
            step.n for step in run_steps if label in step.labels
        )
        if runs:
            runs[-1]["until"] = run_steps[0].time
        values = {
            "value": label,
            "previous_value": runs[-1]["value"] if runs else previous_label,
        }
        runs.append(
            {
                "since": run_steps[0].time,
                **values,
                "n_observations": n_observations,
                "n_noise": n_noise,
            }
        )
    return {
        "outlook": json.dumps(outlooks[-1], sort_keys=True),
        "last_label": labels[-1],
        "runs": runs,
    }


def _solve_batches(
    penalty: int, result_type: pa.DataType, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        slices = zip(
            batch["steps"],
            batch["entering"].to_pylist(),
            batch["following"].to_pylist(),
            strict=True,
        )
        solutions = [
            solve_slice([Step(**step) for step in steps.as_py()], *bounds, penalty)
            for steps, *bounds in slices
        ]
        yield batch.drop_columns("steps").append_column(
            "solution", pa.array(solutions, result_type)
        )


def _build_slices(
    observations: DataFrame, series_keys: Sequence[str], slice_size: int
) -> DataFrame:
    """Return one row of ``steps`` per series and ``slice``.

    Timestamps are numbered using range partitioning, so even a single series is spread across tasks.
    """
    by_time = observations.groupBy(*series_keys, unix_micros("time").alias("time"))
    numbered = with_position(
        by_time.agg(sort_array(collect_set("value")).alias("labels")),
        ["time"],
        series_keys,
    )
    window = Window.partitionBy(*series_keys, "slice").orderBy("time")
    return (
        numbered.withColumn("slice", expr(f"(position - 1) div {slice_size}"))
        .withColumn("differs", ~col("labels").eqNullSafe(lag("labels").over(window)))
        .withColumn("step", count_if("differs").over(window))
        .groupBy(*series_keys, "slice", "step", "labels")
        .agg(F.min("time").alias("time"), count("*").alias("n"))
        .groupBy(*series_keys, "slice")
        .agg(sort_array(collect_list(struct(*Step._fields))).alias("steps"))
    )


def _solve_until_converged(
    slices: DataFrame, series_keys: Sequence[str], penalty: int
) -> DataFrame:
    keys = [*series_keys, "slice"]
    solution_type = StructType.fromDDL(_SOLUTION_SCHEMA)
    window = Window.partitionBy(*series_keys).orderBy("slice")
    previous_label = lag("last_label").over(window)
    next_outlook = lead("outlook").over(window)
    boundary_conditions = struct(
        previous_label.alias("entering"), next_outlook.alias("following")
    )
    pending = slices.withColumns(
        dict.fromkeys(["entering", "following"], lit(None).cast("string"))
    )
    multi_slice_series = slices.where(col("slice") == 1).select(*series_keys)
    passes = []
    while True:
        output_schema = pending.drop("steps").schema.add("solution", solution_type)
        solved = pending.mapInArrow(
            partial(_solve_batches, penalty, to_arrow_type(solution_type)),
            output_schema,
        )
        pass_result = solved.select(
            *keys, "entering", "following", "solution.*", lit(len(passes)).alias("pass")
        )
        passes.append(materialize(pass_result))
        latest = latest_per_key(
            union_all(passes).join(multi_slice_series, list(series_keys), "left_semi"),
            keys,
            ["pass"],
        )
        compared = latest.drop("runs").withColumn("ends", boundary_conditions)
        stale = materialize(
            compared.where(col("ends") != struct("entering", "following")).select(
                *keys, "ends.*"
            )
        )
        if stale.isEmpty():
            return (
                passes[0]
                .join(multi_slice_series, list(series_keys), "left_anti")
                .unionByName(latest)
            )
        pending = slices.join(stale, keys)


def compute_penalised_runs(
    observations: DataFrame,
    series_keys: Sequence[str],
    penalty: int = 2,
    slice_size: int = SLICE_INSTANTS,
) -> DataFrame:
    """Return the runs of each series' optimal assignment. The keys, ``time`` and ``value`` must be non-null.

    Duplicate observations count once. Each run has a ``value`` and ``previous_value``, spans ``valid_from`` to
    ``valid_to`` (null for the last run), and covers ``n_observations``, of which ``n_noise`` are mismatches.
    """
    ship_package(observations.sparkSession)
    solved = _solve_until_converged(
        materialize(_build_slices(observations, series_keys, slice_size)),
        series_keys,
        penalty,
    )
    runs = solved.select(*series_keys, posexplode("runs")).select(
        *series_keys, "pos", "col.*"
    )
    # Only a slice's first and last runs can cross a slice boundary, so only those are shuffled for merging.
    is_edge = (col("pos") == 0) | isnull("until")
    merged = (
        runs.where(~is_edge)
        .drop("pos")
        .unionByName(_merge_runs_across_slices(runs.where(is_edge), series_keys))
    )
    validity_cols = timestamp_micros("since").alias("valid_from"), timestamp_micros(
        "until"
    ).alias("valid_to")
    return merged.select(
        *series_keys,
        *validity_cols,
        *merged.drop(*series_keys, "since", "until").columns,
    )


def _merge_runs_across_slices(
    edge_runs: DataFrame, series_keys: Sequence[str]
) -> DataFrame:
    window = Window.partitionBy(*series_keys).orderBy("since")
    is_new = ~col("value").eqNullSafe(col("previous_value"))
    end_time = coalesce("until", lead("since").over(window))
    return (
        edge_runs.withColumns({"run": count_if(is_new).over(window), "until": end_time})
        .groupBy(*series_keys, "run", "value")
        .agg(
            F.min("since").alias("since"),
            max_by("until", "since").alias("until"),
            min_by("previous_value", "since").alias("previous_value"),
            *(F.sum(name).alias(name) for name in ("n_observations", "n_noise")),
        )
        .drop("run")
    )
