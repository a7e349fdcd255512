"""Build the warehouse's dimension and master tables from the wide event log and its side inputs."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    explode,
    isnotnull,
    isnull,
    length,
    lit,
    lower,
    min_by,
    nullif,
    regexp_extract,
    sha2,
    struct,
    substring_index,
    try_divide,
    when,
)

from fairfunnel.functions.clock import utc_day
from fairfunnel.functions.formats import (
    CATEGORY_PATH,
    EMAIL,
    INTEGER,
    ZIP5,
    category_ancestor_paths,
    category_level,
    matches_fully,
    cast_if_matches,
    normalize_zip5,
)
from fairfunnel.functions.validation import holds, rejection_reasons
from fairfunnel.plans.frames import literal_frame, union_all
from fairfunnel.plans.ranking import (
    KeyAssigner,
    latest_per_key,
    most_frequent_per_key,
    with_surrogate_key,
)
from fairfunnel.plans.skew import skew_join
from fairfunnel.policy import UNMAPPED
from fairfunnel.sources.scratch import materialize

_EVENT_DESCRIPTIONS = {
    "view": "The shopper opened a product page.",
    "cart": "The shopper put a product in the cart.",
    "remove_from_cart": "The shopper took a product out of the cart.",
    "purchase": "The shopper bought a product.",
}
_CENSUS_GROUPS = ("white", "black", "hispanic")
_CHANGE_ORDER = ("changed_at", "change_id")


def build_event_type_dimension(spark: SparkSession) -> DataFrame:
    """Build the dimension of the four event types and their descriptions."""
    return literal_frame(
        spark, _EVENT_DESCRIPTIONS.items(), "event_type_code string, description string"
    )


def product_sightings(events: DataFrame) -> DataFrame:
    """Count the events per combination of product attributes, as ``n``.

    The brand, category and product dimensions are all built from this aggregate, so they share one scan.
    """
    by_attributes = events.groupBy(
        "product_id", "category_id", "category_code", "brand"
    )
    return by_attributes.agg(count("*").alias("n"))


def brands(rows: DataFrame, assign_keys: KeyAssigner = with_surrogate_key) -> DataFrame:
    """Assign a surrogate key to each distinct ``brand``, without normalizing its spelling.

    ``rows`` can be events or the output of :func:`product_sightings`.
    """
    brand_names = rows.select(col("brand").alias("brand_name")).filter(
        isnotnull("brand_name")
    )
    return assign_keys(brand_names.distinct(), "brand_id", ["brand_name"])


def _well_formed_code() -> Column:
    return when(matches_fully("category_code", CATEGORY_PATH), col("category_code"))


def categories(
    rows: DataFrame, assign_keys: KeyAssigner = with_surrogate_key
) -> DataFrame:
    """Build the category hierarchy from well-formed category codes, plus the unmapped node.

    ``rows`` can be events or the output of :func:`product_sightings`.
    Nodes are keyed by their full path, because the same name recurs in different branches.
    """
    codes = rows.groupBy("category_code").agg(F.min("category_id").alias("category_id"))
    ancestors = codes.withColumn(
        "full_path", explode(category_ancestor_paths(_well_formed_code()))
    )
    unmapped = literal_frame(rows.sparkSession, [(UNMAPPED,)], "full_path string")
    source_id = when(col("category_code") == col("full_path"), col("category_id"))
    paths = (
        ancestors.unionByName(unmapped, allowMissingColumns=True)
        .groupBy("full_path")
        .agg(F.min(source_id).alias("source_category_id"))
    )
    nodes = materialize(assign_keys(paths, "category_id", ["full_path"]))
    parents = nodes.select(
        col("full_path").alias("parent_path"), col("category_id").alias("parent_id")
    )
    parent_path = nullif(regexp_extract("full_path", r"^(.*)\.", 1), lit(""))
    return skew_join(
        nodes.withColumn("parent_path", parent_path), parents, ["parent_path"]
    ).select(
        "category_id",
        "parent_id",
        substring_index("full_path", ".", -1).alias("name"),
        category_level("full_path").cast("smallint").alias("level"),
        "full_path",
        "parent_path",
        "source_category_id",
    )


def products(
    attribute_counts: DataFrame, dim_brand: DataFrame, dim_category: DataFrame
) -> DataFrame:
    """Build the product dimension from each product's most frequent brand and well-formed category."""
    product_attributes = attribute_counts.filter(isnotnull("product_id")).select(
        "product_id",
        col("brand").alias("brand_name"),
        _well_formed_code().alias("category_path"),
        "n",
    )
    most_frequent = (
        most_frequent_per_key(product_attributes, "product_id", "brand_name")
        .join(
            most_frequent_per_key(product_attributes, "product_id", "category_path"),
            "product_id",
        )
        .fillna({"category_path": UNMAPPED})
    )
    category_ids = dim_category.select(
        col("full_path").alias("category_path"), "category_id"
    )
    return skew_join(
        skew_join(most_frequent, dim_brand, ["brand_name"]),
        category_ids,
        ["category_path"],
    ).select(
        "product_id",
        "brand_id",
        "brand_name",
        "category_id",
        "category_path",
        isnull("brand_name").alias("is_unbranded"),
    )


def screen_skus(catalogue: DataFrame) -> DataFrame:
    """Return each product's ``sku`` with rejection ``reasons``. A shared SKU is valid only for the lowest id."""
    skus = catalogue.select("product_id", "sku").filter(isnotnull("sku"))
    with_owner = skew_join(
        skus, skus.groupBy("sku").agg(F.min("product_id").alias("_owner")), ["sku"]
    )
    reasons = rejection_reasons({"shared_sku": col("product_id") == col("_owner")})
    return with_owner.select(*skus.columns, reasons.alias("reasons"))


def sessions(facts: DataFrame) -> DataFrame:
    """Aggregate facts to one row per session. A shared session is assigned to the user of its earliest fact."""
    user_sessions = facts.groupBy("session_uuid", "user_id").agg(
        F.min("event_time").alias("started_at"),
        F.max("event_time").alias("last_event_at"),
        count("*").alias("n_events"),
    )
    return user_sessions.groupBy("session_uuid").agg(
        min_by("user_id", struct("started_at", "user_id")).alias("user_id"),
        F.min("started_at").alias("started_at"),
        F.max("last_event_at").alias("last_event_at"),
        F.sum("n_events").alias("n_events"),
        count("*").alias("n_users"),
    )


def validate_areas(areas: DataFrame) -> DataFrame:
    """Validate ZIP reference rows for the ZIP dimension and add their rejection ``reasons``."""
    rules = {
        "bad_zip": normalize_zip5("zip").isNotNull(),
        "missing_city": isnotnull("city"),
        "bad_state": length("state_code") == 2,
    }
    return areas.withColumn("reasons", rejection_reasons(rules))


def zip_codes(areas: DataFrame) -> DataFrame:
    """Deduplicate valid rows by five-digit ZIP code, keeping the city and state that sort first."""
    by_zip = (
        validate_areas(areas)
        .filter(col("reasons") == "")
        .groupBy(normalize_zip5("zip").alias("zip5"))
    )
    return by_zip.agg(F.min(struct("city", "state_code")).alias("place")).select(
        "zip5", "place.*"
    )


def parse_census_counts(records: DataFrame) -> DataFrame:
    """Cast the flattened census estimates to integers and keep the first row per ``zip5`` and ``year``.

    The service marks unavailable estimates with negative numbers; these become null.
    """

    def parse_estimate(name: str) -> Column:
        value = cast_if_matches(name, INTEGER, "int")
        return when(value >= 0, value).alias(name)

    estimate_columns = (
        "total_pop",
        "median_hh_income",
        *(f"n_{group}" for group in _CENSUS_GROUPS),
    )
    return (
        records.filter(matches_fully("zcta", ZIP5))
        .groupBy(col("zcta").alias("zip5"), col("data_year").alias("year"))
        .agg(
            min_by(struct(*map(parse_estimate, estimate_columns)), "position").alias(
                "first"
            )
        )
        .select("zip5", "year", "first.*")
    )


def census_profile(counts: DataFrame) -> DataFrame:
    """Return population, income and group percentages (0 to 100). Invalid percentages become null."""

    def compute_percentage(group: str) -> Column:
        population = col(f"n_{group}").cast("decimal(12,0)")
        percent = F.round(try_divide(population * 100, col("total_pop")), 2)
        return when(percent <= 100, percent.try_cast("decimal(5,2)")).alias(
            f"pct_{group}"
        )

    return counts.select(
        "zip5",
        "year",
        "total_pop",
        "median_hh_income",
        *map(compute_percentage, _CENSUS_GROUPS),
    )


def stated_addresses(account_changes: DataFrame) -> DataFrame:
    """Return the account changes with a valid ZIP code, as ``user_id, changed_at, change_id, zip5``."""
    addresses = account_changes.select(
        "user_id", *_CHANGE_ORDER, normalize_zip5("zip").alias("zip5")
    )
    return addresses.filter(isnotnull("zip5"))


def get_current_addresses(account_changes: DataFrame) -> DataFrame:
    """Return each user's latest valid ``zip5``."""
    latest = latest_per_key(
        stated_addresses(account_changes), ["user_id"], _CHANGE_ORDER
    )
    return latest.select("user_id", "zip5")


def get_current_profiles(account_changes: DataFrame, *fields: str) -> DataFrame:
    """Select ``fields`` from each user's latest signup or update. Request records have no profile data."""
    profiles = account_changes.filter(col("change_type").isin("signup", "update"))
    latest = latest_per_key(
        profiles.select("user_id", *_CHANGE_ORDER, *fields), ["user_id"], _CHANGE_ORDER
    )
    return latest.select("user_id", *fields)


def personal_data(account_changes: DataFrame) -> DataFrame:
    """Return each account's current email, name and phone. Malformed emails are set to null and flagged."""
    is_malformed = ~matches_fully("email", EMAIL)
    return get_current_profiles(
        account_changes, "email", "full_name", "phone"
    ).withColumns(
        {
            "email": when(~is_malformed, col("email")),
            "email_malformed": holds(is_malformed),
        }
    )


def hash_emails(user_pii: DataFrame) -> DataFrame:
    """Compute ``email_hash``, the SHA-256 of the lowercased email, for each user who has one."""
    with_email = user_pii.filter(isnotnull("email"))
    return with_email.select("user_id", sha2(lower("email"), 256).alias("email_hash"))


def email_issues(user_pii: DataFrame) -> DataFrame:
    """Report malformed or shared emails by user id only. ``kept_by`` is the user who retains a shared hash."""
    hashes = hash_emails(user_pii)
    hash_counts = hashes.groupBy("email_hash").agg(
        F.min("user_id").alias("kept_by"), count("*").alias("n")
    )
    duplicates = skew_join(
        hashes, hash_counts.filter(col("n") > 1), ["email_hash"], "inner"
    )
    malformed = user_pii.filter(col("email_malformed")).withColumn("kept_by", lit(None))
    return union_all(
        affected.select("user_id", lit(reason).alias("reasons"), "kept_by")
        for reason, affected in (
            ("shared_email", duplicates),
            ("malformed_email", malformed),
        )
    )


def users(
    user_ids: DataFrame, user_pii: DataFrame, account_changes: DataFrame
) -> DataFrame:
    """Build the pseudonymous user master table: id, email hash and first signup date.

    Hashes must be unique, so when several users share an email only the lowest id gets the hash.
    """
    signups = (
        account_changes.filter(col("change_type") == "signup")
        .groupBy("user_id")
        .agg(utc_day(F.min("changed_at")).alias("signup_date"))
    )
    hashes = (
        hash_emails(user_pii)
        .groupBy("email_hash")
        .agg(F.min("user_id").alias("user_id"))
    )
    return user_ids.join(hashes, "user_id", "left").join(signups, "user_id", "left")
