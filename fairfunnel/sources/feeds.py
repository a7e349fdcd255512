"""Flatten raw API responses from the three enrichment services into records.

A response is usable if its status is 200 and its body is valid JSON matching the feed's schema. Other
responses are skipped without raising an error; :func:`get_skipped_responses` lists them.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_position,
    col,
    forall,
    get,
    isnotnull,
    posexplode,
    posexplode_outer,
    size,
    try_variant_get,
    when,
)

from fairfunnel.functions.formats import parse_json
from fairfunnel.plans.ranking import latest_per_key

COMPLAINT_FIELDS = (
    "complaint_id",
    "date_received",
    "product",
    "issue",
    "company",
    "state",
    "zip_code",
    "narrative",
)

# Maps each output column to its header in the census response.
CENSUS_HEADERS = {
    "zcta": "zip code tabulation area",
    "area_name": "NAME",
    "total_pop": "B01003_001E",
    "median_hh_income": "B19013_001E",
    "n_white": "B02001_002E",
    "n_black": "B02001_003E",
    "n_hispanic": "B03003_003E",
}

_HTTP_OK = 200


def _records_array(feed: str) -> Column:
    """Extract the array of records from a response body, or null if the body has no such array."""
    if feed == "complaints":
        return parse_json(
            "body", "struct<hits: struct<hits: array<variant>>>"
        ).hits.hits
    if feed == "crosswalk":
        return parse_json(
            "body", "struct<data: struct<results: array<variant>>>"
        ).data.results
    if feed == "census":
        table = array(parse_json("body", "array<array<string>>"))
        return get(F.filter(table, lambda rows: forall(rows, isnotnull)), 0)
    raise ValueError(f"unknown feed: {feed}")


def _filter_successful_responses(responses: DataFrame, feed: str) -> DataFrame:
    return responses.filter((col("feed") == feed) & (col("http_status") == _HTTP_OK))


def _explode_json_objects(responses: DataFrame, feed: str, json_path: str) -> DataFrame:
    """Return one row per item that has a JSON object at ``json_path``, with its fields as a string map."""
    items_df = _filter_successful_responses(responses, feed).select(
        "response_id",
        "data_year",
        posexplode(_records_array(feed)).alias("index", "item"),
    )
    record = try_variant_get("item", json_path, "map<string, string>").alias("record")
    position = (col("index") + 1).alias("position")
    return items_df.select("response_id", position, "data_year", record).dropna(
        subset="record"
    )


def flatten_complaints(responses: DataFrame) -> DataFrame:
    """Return one row per complaint record in each usable response, including duplicates."""
    fields = (col("record")[name].alias(name) for name in COMPLAINT_FIELDS)
    return _explode_json_objects(responses, "complaints", "$._source").select(
        "response_id", "position", *fields
    )


def flatten_crosswalk(responses: DataFrame) -> DataFrame:
    """Return one row per ZIP-to-county record in each usable response, including duplicates."""
    record = col("record")
    return _explode_json_objects(responses, "crosswalk", "$").select(
        "response_id",
        "position",
        "data_year",
        *(record[name].alias(name) for name in ("zip", "geoid", "city", "state")),
        record["res_ratio"].try_cast("double").alias("res_ratio"),
    )


def flatten_census(responses: DataFrame) -> DataFrame:
    """Return one row per area in each usable response. Values are looked up by header and kept as strings."""
    tables_df = _filter_successful_responses(responses, "census").withColumn(
        "table", _records_array("census")
    )
    areas_df = tables_df.withColumn("header", get("table", 0)).select(
        "response_id",
        "data_year",
        "header",
        posexplode_outer("table").alias("position", "cells"),
    )
    value_columns = (
        get("cells", (array_position("header", header) - 1).cast("int")).alias(name)
        for name, header in CENSUS_HEADERS.items()
    )
    return areas_df.filter(col("position") > 0).select(
        "response_id", "position", "data_year", *value_columns
    )


FLATTENERS = {
    "complaints": flatten_complaints,
    "census": flatten_census,
    "crosswalk": flatten_crosswalk,
}


def get_skipped_responses(responses: DataFrame, feed: str) -> DataFrame:
    """Return a feed's unusable responses, each with the ``reason`` it was skipped."""
    reason = when(col("http_status") != _HTTP_OK, "error_status").when(
        _records_array(feed).isNull(), "unusable_body"
    )
    return (
        responses.filter(col("feed") == feed)
        .select(
            "response_id", "feed", "fetched_at", "http_status", reason.alias("reason")
        )
        .dropna(subset="reason")
    )


def _get_latest_responses(responses: DataFrame, keys: Sequence[str]) -> DataFrame:
    return latest_per_key(
        responses.dropna(subset=keys), keys, ["fetched_at", "response_id"]
    )


def get_latest_census(responses: DataFrame) -> DataFrame:
    """Return the records from the latest usable response for each census year."""
    usable_df = _filter_successful_responses(responses, "census").filter(
        _records_array("census").isNotNull()
    )
    return flatten_census(_get_latest_responses(usable_df, ["data_year"]))


def get_latest_crosswalk(responses: DataFrame) -> DataFrame:
    """Return the records from the latest non-empty crosswalk response."""
    usable_df = _filter_successful_responses(responses, "crosswalk").filter(
        size(_records_array("crosswalk")) > 0
    )
    return flatten_crosswalk(_get_latest_responses(usable_df, ["feed"]))
