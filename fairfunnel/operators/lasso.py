"""Fit an L1-regularised logistic regression (lasso) whose terms may exceed the optimiser's capacity.

Larger problems use a working-set method with the weights stored in a DataFrame. Each iteration computes all gradients
in Spark and passes the terms with the largest optimality (KKT) violations to the optimiser. The remaining nonzero terms
are combined into one aggregate feature, so their weights can only be scaled together. Iteration stops when no term can
improve the fit, so each term gets its own weight, equivalent to fitting all terms jointly.
"""

from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.linalg import VectorUDT
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    collect_list,
    count,
    desc,
    from_json,
    isnotnull,
    lit,
    log1p,
    signum,
    sort_array,
    struct,
    to_json,
    zeroifnull,
)
from pyspark.sql.types import StructType

from fairfunnel.functions.arithmetic import logistic, total
from fairfunnel.plans.ranking import with_position
from fairfunnel.plans.skew import skew_join
from fairfunnel.sources.scratch import materialize

OPTIMISER_SLOTS = 1 << 20

# A weight is considered optimal once its subgradient is within this fraction of the penalty.
_TOLERANCE = 0.01
_DECIMALS = 8


class LassoFit(NamedTuple):
    """A fitted model: the nonzero weights (``term``, ``weight``) and the intercept."""

    weights: DataFrame
    intercept: float


def _to_sparse_vector(entries: Column, size: int) -> Column:
    """Build a sparse vector via a JSON round trip, the only way to do so without leaving the JVM."""
    fields = {
        "type": lit(0),
        "size": lit(size),
        "indices": entries.slot,
        "values": entries.amount,
    }
    vector = struct(*(value.alias(name) for name, value in fields.items())).alias(
        "vector"
    )
    return from_json(
        to_json(struct(vector)), StructType().add("vector", VectorUDT())
    ).vector


class LassoProblem:
    """A lasso over materialized ``labels`` (``example, label``) and sparse ``entries`` (``example, term, amount``).

    Terms are indexed from 0 to ``n_terms - 1``, and both classes must be present.
    """

    def __init__(
        self,
        labels: DataFrame,
        entries: DataFrame,
        n_terms: int,
        n_slots: int = OPTIMISER_SLOTS,
    ):
        self.labels = labels
        self.entries = entries
        self.n_terms = n_terms
        self.n_slots = min(n_slots, n_terms)
        self.spark = labels.sparkSession

    def fit(self, penalty: float) -> LassoFit:
        """Minimise the mean log loss plus ``penalty`` times the L1 norm of the weights."""
        if self.n_terms == self.n_slots:
            identity_slots = self.spark.range(self.n_terms).selectExpr(
                "id AS term", "id AS slot", "1d AS factor"
            )
            return self._optimise(identity_slots, penalty)
        n_examples, prior = self.labels.agg(count("*"), avg("label")).first()
        fit = LassoFit(
            self.spark.range(0).selectExpr("id AS term", "0d AS weight"),
            float(np.log(prior / (1 - prior))),
        )
        best_objective = np.inf
        while True:
            objective, violations = self._assess(fit, penalty, n_examples)
            # The objective stops decreasing once the optimiser reaches its precision limit.
            if (
                objective >= best_objective
                or violations.filter(col("urgency") > _TOLERANCE * penalty).isEmpty()
            ):
                return fit
            best_objective = objective
            fit = self._optimise(self._working_set(violations), penalty)

    def _assess(
        self, fit: LassoFit, penalty: float, n_examples: int
    ) -> tuple[float, DataFrame]:
        """Return the objective value and each term's ``weight`` and KKT violation (``urgency``)."""
        weight = col("weight")
        gradient = col("gradient")
        label = col("label")
        weighted = skew_join(self.entries, fit.weights, ["term"], "inner")
        margins = weighted.groupBy("example").agg(
            F.sum(weight * col("amount")).alias("margin")
        )
        error = (logistic(zeroifnull("margin") + fit.intercept) - label).alias("error")
        errors = materialize(
            self.labels.join(margins, "example", "left").select("example", error)
        )
        gradient_agg = (F.sum(col("error") * col("amount")) / n_examples).alias(
            "gradient"
        )
        terms = (
            self.entries.join(errors, "example")
            .groupBy("term")
            .agg(gradient_agg)
            .join(fit.weights, "term", "left")
        )
        violation = coalesce(
            F.abs(gradient + penalty * signum(weight)), F.abs(gradient) - penalty
        )
        (log_loss,) = errors.agg(avg(-log1p(-F.abs("error")))).first()
        (l1_norm,) = fit.weights.agg(total(F.abs(weight))).first()
        return log_loss + penalty * l1_norm, materialize(
            terms.withColumn("urgency", F.round(violation, 12))
        )

    def _working_set(self, violations: DataFrame) -> DataFrame:
        """Assign each top violator a ``slot``. Other nonzero terms share slot 0, scaled to preserve their penalty."""
        ranked = with_position(violations, [desc("urgency"), "term"])
        in_working_set = col("position") < self.n_slots
        remaining = ranked.filter(~in_working_set & isnotnull("weight"))
        (l1_norm,) = remaining.agg(F.sum(F.abs("weight"))).first()
        working_set = ranked.filter(in_working_set).selectExpr(
            "term", "position AS slot", "1d AS factor"
        )
        return materialize(
            working_set.union(
                remaining.select("term", lit(0), col("weight") / (l1_norm or 1.0))
            )
        )

    def _optimise(self, slots: DataFrame, penalty: float) -> LassoFit:
        """Fit one coefficient per slot. A term's weight is its slot's coefficient times its ``factor``."""
        vectors = (
            skew_join(self.entries, slots, ["term"], "inner")
            .groupBy("example", "slot")
            .agg(F.sum(col("amount") * col("factor")).alias("amount"))
            .groupBy("example")
            .agg(sort_array(collect_list(struct("slot", "amount"))).alias("entries"))
        )
        features = _to_sparse_vector(coalesce("entries", array()), self.n_slots).alias(
            "features"
        )
        examples = materialize(self.labels.join(vectors, "example", "left")).select(
            "label", features
        )
        model = LogisticRegression(
            regParam=penalty, elasticNetParam=1.0, standardization=False
        ).fit(examples)
        coefficients = pa.table(
            {
                "slot": np.arange(self.n_slots),
                "coefficient": model.coefficients.toArray(),
            }
        )
        weight = F.round(col("coefficient") * col("factor"), _DECIMALS).alias("weight")
        weights = skew_join(
            slots, self.spark.createDataFrame(coefficients), ["slot"]
        ).select("term", weight)
        return LassoFit(
            materialize(weights.filter(col("weight") != 0)),
            round(model.intercept, _DECIMALS),
        )
