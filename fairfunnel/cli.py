"""Run any job from the command line: ``python -m fairfunnel JOB --data DIR --out DIR``."""

import argparse
import inspect
from collections.abc import Callable, Sequence
from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from fairfunnel.jobs import (
    acquisition,
    analysis,
    cleansing,
    drills,
    fairness,
    governance,
    maintenance,
    quality,
    recommender,
    streams,
    warehouse,
)
from fairfunnel.operators.rules import RuleSet
from fairfunnel.schemas import RULE_SCHEMA
from fairfunnel.session import build_session
from fairfunnel.sources.csv_files import read_csv
from fairfunnel.sources.store import SUPERSEDED, Outputs, Store
from fairfunnel.warehouse import nightly_audit

_JOB_MODULES = (
    acquisition,
    analysis,
    fairness,
    quality,
    cleansing,
    drills,
    warehouse,
    recommender,
    governance,
    streams,
    maintenance,
)

# A job is any public function in these modules whose first two parameters are ``spark`` and ``data_dir``.
JOBS: dict[str, Callable[..., DataFrame]] = {
    name: function
    for module in _JOB_MODULES
    for name, function in inspect.getmembers(module, inspect.isfunction)
    if not name.startswith("_")
    and list(inspect.signature(function).parameters)[:2] == ["spark", "data_dir"]
}

# Jobs that gate a release or a load, mapped to the SQL predicate that selects their failing rows.
MODEL_GATES = {
    "model_deployment_gate": "blocked",
    "fairness_ledger_gate": "blocked",
    "warehouse_nightly_audit": "blocked",
    "sequential_fairness_gate": "decision = 'block'",
    "screen_geo_features": "model_blocked",
}
GATES = {
    **MODEL_GATES,
    "rule_catalogue_gate": "NOT passed",
    "warehouse_integrity": "NOT passed",
    "master_key_status": "action != 'none'",
}
GATE_FAILED_EXIT_CODE = 3


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="fairfunnel", description="Clickstream analytics and fairness audits."
    )
    commands = parser.add_subparsers(dest="job", metavar="JOB", required=True)
    for name, job in JOBS.items():
        summary = inspect.getdoc(job).splitlines()[0].replace("%", "%%")
        command = commands.add_parser(
            name,
            help=summary,
            description=inspect.getdoc(job),
            formatter_class=argparse.RawDescriptionHelpFormatter,
        )
        job_params = inspect.signature(job).parameters
        command.add_argument("--data", required=True, help="folder of the input tables")
        command.add_argument(
            "--out",
            dest="out_dir",
            required="out_dir" in job_params,
            help="folder to publish to",
        )
        if "as_of" in job_params:
            now = datetime.now(UTC)
            command.add_argument(
                "--as-of",
                type=datetime.fromisoformat,
                default=now,
                help="UTC time; default now",
            )
        if "seed" in job_params:
            command.add_argument("--seed", type=int, help="seed of the random draws")
        if "size" in job_params:
            command.add_argument("--size", type=int, help="number of events to sample")
        if "rules" in job_params:
            command.add_argument(
                "--rules",
                help=f"CSV file with the columns {', '.join(RULE_SCHEMA.names)}",
            )
        if "weights" in job_params:
            command.add_argument(
                "--weights",
                help="Parquet table of saved terms; default model_weights in --data",
            )
        if "keys_dir" in job_params:
            needs_keys = job is governance.erase_by_key_withdrawal
            command.add_argument(
                "--keys",
                dest="keys_dir",
                required=needs_keys,
                help="folder of the users' keys",
            )
        if name in MODEL_GATES:
            command.add_argument(
                "--model",
                type=int,
                help="fail only if this model version is not cleared",
            )
    return parser


def _gate_fails(job_name: str, result: DataFrame, model_version_id: int | None) -> bool:
    """Return whether the gate fails. A requested model version that is missing from the result also fails."""
    if model_version_id is not None:
        result = result.filter(col("model_version_id") == model_version_id)
        if result.isEmpty():
            return True
    return not result.filter(GATES[job_name]).isEmpty()


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> int:
    """Run one job and return the exit code, which is ``GATE_FAILED_EXIT_CODE`` if a gate fails."""
    parser = _build_parser()
    args = vars(parser.parse_args(argv))
    name, out_dir = args["job"], args["out_dir"]
    spark = spark or build_session(f"fairfunnel {name}")
    job_params = inspect.signature(JOBS[name]).parameters
    options = {
        key: value
        for key, value in args.items()
        if key in job_params and value is not None
    }
    if "rules" in options:
        options["rules"] = RuleSet.from_table(
            read_csv(spark, options["rules"], RULE_SCHEMA)
        ).rules
    try:
        result = JOBS[name](spark, args["data"], **options)
    except FileNotFoundError as exc:
        parser.error(str(exc))
    if out_dir and "out_dir" not in job_params:
        result = Store(spark, out_dir).publish(name, result)
    result.show(truncate=40)
    if out_dir:
        store = Outputs(spark, out_dir)
        print(f"Tables in {store.root}: {', '.join(store.tables())}")
        if (store.root / SUPERSEDED).names():
            print(f"Outputs of earlier runs can be deleted: {store.root / SUPERSEDED}")
    if JOBS[name] is fairness.warehouse_nightly_audit:
        result = nightly_audit.filter_by_evaluation_date(
            Outputs(spark, out_dir).read(nightly_audit.DECISIONS), args["as_of"]
        )
    if name in GATES and _gate_fails(name, result, args.get("model")):
        print(f"{name} failed")
        return GATE_FAILED_EXIT_CODE
    return 0
