"""Type 2 slowly changing dimensions (SCD) for addresses and prices, with half-open validity intervals."""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, isnull, nullif, struct, when

from fairfunnel.functions.validation import all_not_null
from fairfunnel.plans.ranking import KeyAssigner, with_surrogate_key
from fairfunnel.plans.skew import skew_join
from fairfunnel.plans.timeline import as_of_join, build_validity_intervals


@dataclass(frozen=True)
class TrackedAttribute:
    """The key, timestamp, value and tie-breaker columns of an SCD Type 2 attribute."""

    key: str
    time: str
    value: str
    precedence: str

    def intervals(self, observations: DataFrame) -> DataFrame:
        """Collapse consecutive equal values into ``valid_from`` to ``valid_to`` intervals."""
        return build_validity_intervals(
            observations, self.key, self.time, self.value, self.precedence
        )

    def changes(self, before: DataFrame, after: DataFrame) -> DataFrame:
        """Diff two histories into inserts, updates and deletes, labelled by ``action``.

        Inserts and updates carry the new values and deletes carry the old ones. All include ``old_valid_to``.
        """
        join_keys = [self.key, "valid_from"]
        payload = struct(self.value, "valid_to")
        old, new = col("old"), col("new")
        joined = before.select(*join_keys, payload.alias("old")).join(
            after.select(*join_keys, payload.alias("new")), join_keys, "full"
        )
        action = (
            when(old.isNull(), "insert")
            .when(new.isNull(), "delete")
            .otherwise("update")
        )
        return (
            joined.filter(~old.eqNullSafe(new))
            .select(
                *join_keys,
                action.alias("action"),
                coalesce(new, old).alias("row"),
                "old",
            )
            .select(*join_keys, "action", "row.*", old.valid_to.alias("old_valid_to"))
        )


ADDRESS = TrackedAttribute(
    key="user_id", time="changed_at", value="zip5", precedence="change_id"
)
PRICE = TrackedAttribute(
    key="product_id", time="event_time", value="price", precedence="price"
)


def with_is_current(intervals: DataFrame) -> DataFrame:
    """Flag each key's single open-ended interval as ``is_current``."""
    return intervals.withColumn("is_current", isnull("valid_to"))


def address_history(
    address_changes: DataFrame,
    fallback_addresses: DataFrame | None = None,
    assign_key: KeyAssigner = with_surrogate_key,
) -> DataFrame:
    """Build address intervals with surrogate keys. Returning to a previous address creates a new row.

    ``fallback_addresses`` may add one open-ended ``user_id, zip5, valid_from`` row per user with no reported address.
    """
    intervals = ADDRESS.intervals(address_changes)
    if fallback_addresses is not None:
        intervals = intervals.unionByName(fallback_addresses, allowMissingColumns=True)
    return assign_key(
        with_is_current(intervals), "address_id", ["user_id", "valid_from"]
    )


def offered_prices(events: DataFrame) -> DataFrame:
    """Extract price observations from events with a product ID, timestamp and non-negative price."""
    valid_events = events.filter(
        all_not_null("product_id", "event_time") & (col("price") >= 0)
    )
    return valid_events.select("product_id", "event_time", "price")


def _get_list_prices(catalogue: DataFrame) -> DataFrame:
    return catalogue.select("product_id", col("base_price").alias("list_price"))


def with_list_price(intervals: DataFrame, catalogue: DataFrame) -> DataFrame:
    """Add ``list_price`` to price intervals, leaving it null where it equals ``price``."""
    list_price = nullif("list_price", "price").alias("list_price")
    joined = skew_join(intervals, _get_list_prices(catalogue), ["product_id"])
    return joined.select("product_id", "price", list_price, "valid_from", "valid_to")


def price_history(events: DataFrame) -> DataFrame:
    """Build one validity interval for each period in which a product's price is unchanged."""
    return PRICE.intervals(offered_prices(events))


def reconcile(events: DataFrame, history: DataFrame, catalogue: DataFrame) -> DataFrame:
    """Reconcile each event's price with the price effective at event time, and flag discounts from list price."""
    prices = history.select(
        "product_id", "valid_from", col("price").alias("price_in_force")
    )
    valid_events = events.filter(all_not_null("product_id", "event_time"))
    priced_events = as_of_join(
        valid_events, prices, ["product_id"], "event_time", "valid_from"
    )
    effective_price = col("price_in_force")
    status = when(effective_price.isNull(), "no_history").when(
        col("price") == effective_price, "match"
    )
    return skew_join(priced_events, _get_list_prices(catalogue), ["product_id"]).select(
        *events.columns,
        effective_price,
        "list_price",
        status.otherwise("mismatch").alias("status"),
        (effective_price < col("list_price")).alias("on_sale"),
    )
