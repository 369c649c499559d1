"""Delivered messages: decoding, validation, routing and fetch manifests.

Two subscriptions deliver JSON envelopes:

* ``data-ingest`` (acquire): ``{"message": {"data": <base64 of a JSON object>}}``
* ``data-loaded`` (load):    ``{"message": {"attributes": {...}}}``

Request fields are ``id`` (the workflow), ``gcs_bucket`` and the optional
``url``, ``filename`` and ``fileprefix``.  Bodies are parsed into Spark's
``VARIANT`` type, which tells a missing key (SQL null) from a JSON null value
and a string from any other JSON type, all inside the JVM.

The same functions work on batch and streaming frames: decoding is stateless.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from countylake.config import checkpoint_dir, parallelism
from countylake.functions.timeparts import utc_date
from countylake.plans.loads import state_name_rows
from countylake.sources.tables import Tables

ACQUIRE = "data-ingest"
LOAD = "data-loaded"
REQUEST_FIELDS = ("id", "gcs_bucket", "url", "filename", "fileprefix")

# Workflow id -> history table it loads (None: fetched but never loaded).
TARGET_TABLES = {
    "STATE_NAMES": "state_names",
    "COUNTY_NAMES": "county_names",
    "POPULATION_BY_RACE": "population_by_race",
    "HOUSEHOLD_INCOME": "SAIPE_household_income_poverty_estimates",
    "COUNTY_ADJACENCY": "county_adjacency",
    "PRIMARY_CARE_ACCESS": "primary_care_access",
    "CDC_COVID_DEATHS": "covid_deaths",
    "URGENT_CARE_FACILITIES": None,
}

# Census API request fields per workflow, in request order.
POPULATION_FIELDS = (
    "DP05_0070E",
    "DP05_0071E",
    "DP05_0077E",
    "DP05_0078E",
    "DP05_0080E",
    "DP05_0079E",
    "DP05_0081E",
    "DP05_0082E",
    "DP05_0083E",
)
INCOME_FIELDS = (
    "COUNTY",
    "GEOCAT",
    "GEOID",
    "SAEMHI_LB90",
    "SAEMHI_MOE",
    "SAEMHI_PT",
    "SAEMHI_UB90",
    "SAEPOVALL_LB90",
    "SAEPOVALL_MOE",
    "SAEPOVALL_PT",
    "SAEPOVALL_UB90",
    "SAEPOVRTALL_LB90",
    "SAEPOVRTALL_MOE",
    "SAEPOVRTALL_PT",
    "SAEPOVRTALL_UB90",
    "SAEPOVU_ALL",
    "STABREV",
    "STATE",
    "YEAR",
)
# Income estimate years: 1989, 1993, then every year from 1995 to 2018.
INCOME_YEARS = (1989, 1993, *range(1995, 2019))


def _variant(text: Column) -> Column:
    """The JSON document that ``text`` is; null if anything else stands before or behind it."""
    marked = F.try_variant_get(
        F.try_parse_json(F.concat(F.lit("["), text, F.lit(",0]"))), "$", "array<variant>"
    )
    # a filter over an array of one keeps the parsed text a single expression
    return F.get(F.get(F.filter(F.array(marked), lambda parts: F.size(parts) == 2), 0), 0)


def _parsed(text: Column) -> Column:
    """The JSON document that ``text`` is, exploded from an array of one.

    Otherwise Spark would move a filter on decoded fields to before the parsing, which it would then repeat for each field.
    """
    return F.explode(F.array(_variant(text)))


def _is_object(v: Column) -> Column:
    return F.coalesce(F.schema_of_variant(v).startswith("OBJECT"), F.lit(False))


def _has(v: Column, key: str) -> Column:
    """Key present in an object variant, even with a JSON null value."""
    return F.try_variant_get(v, f"$.{key}", "variant").isNotNull()


def _string_field(v: Column, key: str) -> Column:
    """A field's value when it is a JSON string; null otherwise."""
    value = F.try_variant_get(v, f"$.{key}", "variant")
    return F.when(F.schema_of_variant(value) == "STRING", F.try_variant_get(v, f"$.{key}", "string"))


def _request_columns(obj: Column, usable: Column) -> list[Column]:
    names = {"id": "workflow_id"}
    return [
        F.when(usable, _string_field(obj, f)).alias(names.get(f, f)) for f in REQUEST_FIELDS
    ]


def decode_acquire_frame(messages: DataFrame) -> DataFrame:
    """One row per acquire delivery with request fields and a reject reason."""
    rows = messages.where(F.col("subscription") == ACQUIRE).select(
        "message_id", "received_at", _parsed(F.col("body")).alias("_b")
    )
    b = F.col("_b")
    msg = F.try_variant_get(b, "$.message", "variant")
    data_text = F.when(
        F.schema_of_variant(F.try_variant_get(b, "$.message.data", "variant")) == "STRING",
        F.try_variant_get(b, "$.message.data", "string"),
    )
    raw = F.try_to_binary(data_text, F.lit("base64"))
    text = raw.cast("string")
    staged = rows.select(
        "message_id",
        "received_at",
        (_is_object(b) & _has(b, "message")).alias("_has_message"),
        (_is_object(msg) & _has(msg, "data")).alias("_has_data"),
        F.when(raw.isNotNull() & F.is_valid_utf8(text), text).alias("_text"),
    ).select("*", _parsed(F.col("_text")).alias("_obj"))
    obj = F.col("_obj")
    reason = (
        F.when(~F.col("_has_message"), "no_message")
        .when(~F.col("_has_data"), "no_data")
        .when(F.col("_text").isNull(), "bad_encoding")
        .when(~_is_object(obj), "bad_json")
        .when(~_has(obj, "id"), "no_id")
        .when(~_has(obj, "gcs_bucket"), "no_gcs_bucket")
    )
    usable = F.col("_has_message") & F.col("_has_data") & F.col("_text").isNotNull() & _is_object(obj)
    return staged.select(
        "message_id",
        "received_at",
        *_request_columns(obj, usable),
        reason.alias("reject_reason"),
    ).select(
        "message_id",
        "received_at",
        "workflow_id",
        "gcs_bucket",
        "url",
        "filename",
        "fileprefix",
        "reject_reason",
    )


def decode_load_frame(messages: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """One row per load delivery with request fields, a reject reason and the columns to ``keep``."""
    rows = messages.where(F.col("subscription") == LOAD).select(
        "message_id", "received_at", *keep, _parsed(F.col("body")).alias("_b")
    )
    b = F.col("_b")
    msg = F.try_variant_get(b, "$.message", "variant")
    attrs = F.try_variant_get(b, "$.message.attributes", "variant")
    has_message = _is_object(b) & _has(b, "message")
    has_attrs = has_message & _is_object(msg) & _has(msg, "attributes") & _is_object(attrs)
    reason = (
        F.when(~has_message, "no_message")
        .when(~has_attrs, "no_attributes")
        .when(~_has(attrs, "id"), "no_id")
        .when(~_has(attrs, "gcs_bucket"), "no_gcs_bucket")
    )
    fields = _request_columns(attrs, has_attrs)
    return rows.select(
        "message_id",
        "received_at",
        fields[0],
        fields[1],
        fields[3],
        fields[4],
        reason.alias("reject_reason"),
        *keep,
    )


def _target_map() -> Column:
    pairs = []
    for workflow, table in TARGET_TABLES.items():
        pairs += [F.lit(workflow), F.lit(table).cast("string")]
    return F.create_map(*pairs)


def route_frame(messages: DataFrame) -> DataFrame:
    """Target table and file locator of each valid delivery of both subscriptions."""
    acquire = decode_acquire_frame(messages).withColumn("subscription", F.lit(ACQUIRE))
    load = decode_load_frame(messages).withColumn("subscription", F.lit(LOAD))
    cols = ["message_id", "received_at", "subscription", "workflow_id", "filename", "fileprefix"]
    valid = (
        acquire.where(F.col("reject_reason").isNull())
        .select(*cols)
        .unionByName(load.where(F.col("reject_reason").isNull()).select(*cols))
    )
    known = F.coalesce(F.map_contains_key(_target_map(), F.col("workflow_id")), F.lit(False))
    locator = F.when(F.col("workflow_id") == "PRIMARY_CARE_ACCESS", F.col("fileprefix")).otherwise(
        F.col("filename")
    )
    return valid.select(
        "message_id",
        "received_at",
        "subscription",
        "workflow_id",
        F.when(known, F.element_at(_target_map(), F.col("workflow_id"))).alias("target_table"),
        F.when(known, locator).alias("locator"),
        F.when(~known, "unknown_id").alias("reject_reason"),
    )


def accepted_requests(messages: DataFrame) -> DataFrame:
    """Accepted acquire requests, one per message id (its earliest delivery)."""
    decoded = decode_acquire_frame(messages).where(F.col("reject_reason").isNull())
    fields = ["workflow_id", "gcs_bucket", "url", "filename", "fileprefix"]
    return decoded.groupBy("message_id").agg(
        F.min(F.struct("received_at", *fields)).alias("_r")
    ).select("message_id", *[F.col(f"_r.{c}").alias(c) for c in ["received_at", *fields]])


def stored_requests(messages: DataFrame) -> DataFrame:
    """The accepted requests, decoded once for all their uses.

    They are spread over the cluster, since each can ask for very many files.
    """
    spark = messages.sparkSession
    checkpoint_dir(spark)
    return accepted_requests(messages).repartition(parallelism(spark), "message_id").checkpoint(eager=True)


def encode_payload(fields: list[tuple[str, Column]]) -> Column:
    """Base64 (no line breaks) of the UTF-8 JSON object of the non-null fields."""
    obj = F.to_json(F.struct(*[c.alias(name) for name, c in fields]))
    return F.regexp_replace(F.base64(F.encode(obj, "UTF-8")), r"[\r\n]", "")


def encode_request_payloads_frame(messages: DataFrame) -> DataFrame:
    req = accepted_requests(messages)
    fields = [
        ("id", F.col("workflow_id")),
        ("gcs_bucket", F.col("gcs_bucket")),
        ("url", F.col("url")),
        ("filename", F.col("filename")),
        ("fileprefix", F.col("fileprefix")),
    ]
    return req.select("message_id", encode_payload(fields).alias("payload"))


def _params(get: Column, geography: str) -> Column:
    pairs = [F.lit("get"), get]
    if geography == "state":
        pairs += [F.lit("for"), F.lit("state:*")]
    else:
        pairs += [F.lit("for"), F.lit("county:*"), F.lit("in"), F.lit("state:*")]
    return F.create_map(*pairs)


def census_request_manifest_frame(messages: DataFrame) -> DataFrame:
    return census_fetches(accepted_requests(messages))


def census_fetches(requests: DataFrame) -> DataFrame:
    req = requests.where(
        F.col("workflow_id").isin("STATE_NAMES", "COUNTY_NAMES", "POPULATION_BY_RACE")
    )
    population_get = F.lit(",".join(POPULATION_FIELDS))
    params = (
        F.when(F.col("workflow_id") == "STATE_NAMES", _params(F.lit("NAME"), "state"))
        .when(F.col("workflow_id") == "COUNTY_NAMES", _params(F.lit("NAME"), "county"))
        .otherwise(_params(population_get, "county"))
    )
    return req.select(
        "message_id",
        "workflow_id",
        "url",
        params.alias("params"),
        "gcs_bucket",
        F.col("filename").alias("dest_file"),
    )


def year_fanout_manifest_frame(messages: DataFrame) -> DataFrame:
    return yearly_fetches(accepted_requests(messages))


def yearly_fetches(requests: DataFrame) -> DataFrame:
    req = requests.where(F.col("workflow_id") == "HOUSEHOLD_INCOME")
    years = F.array(*[F.lit(y) for y in INCOME_YEARS])
    per_year = req.select("*", F.explode(years).alias("year"))
    params = F.map_concat(
        _params(F.lit(",".join(INCOME_FIELDS)), "county"),
        F.create_map(F.lit("time"), F.col("year").cast("string")),
    )
    return per_year.select(
        "message_id",
        F.col("year").cast("int").alias("year"),
        "url",
        params.alias("params"),
        "gcs_bucket",
        F.when(
            F.col("filename").isNotNull(),
            F.format_string("%s_%d.json", F.col("filename"), F.col("year")),
        ).alias("dest_file"),
    )


# Workbook locations tried in order for one state's primary-care release;
# %s is the state name.
PRIMARY_CARE_URL_TEMPLATES = (
    "https://www.countyhealthrankings.org/sites/default/files/media/document/2020 County Health Rankings %s Data - v1_0.xlsx",
    "https://www.countyhealthrankings.org/sites/default/files/media/document/2020 County Health Rankings %s Data - v1.xlsx",
)


def state_list(landed: DataFrame) -> DataFrame:
    """Distinct state names of all accepted state-names files."""
    rows, _ = state_name_rows(landed)
    return rows.where(F.col("state_name").isNotNull()).select("state_name").distinct()


def state_fanout_manifest_frame(
    messages: DataFrame,
    landed: DataFrame,
    url_templates: tuple[str, str] = PRIMARY_CARE_URL_TEMPLATES,
) -> DataFrame:
    return workbook_fetches(accepted_requests(messages), landed, url_templates)


def workbook_fetches(
    requests: DataFrame,
    landed: DataFrame,
    url_templates: tuple[str, str] = PRIMARY_CARE_URL_TEMPLATES,
) -> DataFrame:
    """One workbook fetch per request and state, with two ordered candidate URLs.

    The state list is small and bounded (one name per state), so it is attached
    to each request as a scalar subquery and exploded, with no join.
    """
    req = requests.where(F.col("workflow_id") == "PRIMARY_CARE_ACCESS")
    states = state_list(landed).agg(F.sort_array(F.collect_list("state_name"))).scalar()
    per_state = req.select("*", F.explode(states).alias("state_name"))
    urls = F.array(*[F.format_string(t, F.col("state_name")) for t in url_templates])
    return per_state.select(
        "message_id",
        "state_name",
        urls.alias("candidate_urls"),
        "gcs_bucket",
        F.concat(F.col("fileprefix"), F.lit("-"), F.col("state_name"), F.lit(".xlsx")).alias("dest_file"),
    )


def message_audit_frame(messages: DataFrame) -> DataFrame:
    acquire = decode_acquire_frame(messages).select(
        "message_id", "received_at", "workflow_id", "reject_reason", F.lit(ACQUIRE).alias("subscription")
    )
    load = decode_load_frame(messages).select(
        "message_id", "received_at", "workflow_id", "reject_reason", F.lit(LOAD).alias("subscription")
    )
    decoded = acquire.unionByName(load)
    known = F.coalesce(F.map_contains_key(_target_map(), F.col("workflow_id")), F.lit(False))
    reason = F.when(F.col("reject_reason").isNull() & ~known, "unknown_id").otherwise(
        F.col("reject_reason")
    )
    first = messages.groupBy("message_id").agg(F.min("received_at").alias("_first"))
    tagged = decoded.withColumn("reason", reason).join(first, "message_id")
    return tagged.groupBy(
        utc_date(F.col("received_at")).alias("day"), "subscription", "workflow_id", "reason"
    ).agg(
        F.count("*").alias("deliveries"),
        F.count(F.when(F.col("received_at") > F.col("_first"), 1)).alias("redeliveries"),
    )


# ---------------------------------------------------------------------------
# jobs


def _messages(spark: SparkSession, source_dir: str) -> DataFrame:
    return Tables(spark, source_dir).ingest_messages


def _with_quarantine(spark: SparkSession, source_dir: str, decoded: DataFrame, table: str) -> DataFrame:
    from countylake.sinks.lake import lake_for, quarantine

    quarantine(lake_for(spark, source_dir), decoded.where(F.col("reject_reason").isNotNull()), table)
    return decoded


def decode_acquire_requests(spark: SparkSession, source_dir: str) -> DataFrame:
    """Decoded acquire deliveries; rejected ones also go to a quarantine table."""
    decoded = decode_acquire_frame(_messages(spark, source_dir))
    return _with_quarantine(spark, source_dir, decoded, "acquire_requests_rejected")


def decode_load_requests(spark: SparkSession, source_dir: str) -> DataFrame:
    """Decoded load deliveries; rejected ones also go to a quarantine table."""
    decoded = decode_load_frame(_messages(spark, source_dir))
    return _with_quarantine(spark, source_dir, decoded, "load_requests_rejected")


def route_requests(spark: SparkSession, source_dir: str) -> DataFrame:
    """Routes of valid deliveries; unknown workflow ids are reported as errors."""
    routed = route_frame(_messages(spark, source_dir))
    return _with_quarantine(spark, source_dir, routed, "route_errors")


def encode_request_payloads(spark: SparkSession, source_dir: str) -> DataFrame:
    return encode_request_payloads_frame(_messages(spark, source_dir))


def census_request_manifest(spark: SparkSession, source_dir: str) -> DataFrame:
    return census_request_manifest_frame(_messages(spark, source_dir))


def year_fanout_manifest(spark: SparkSession, source_dir: str) -> DataFrame:
    return year_fanout_manifest_frame(_messages(spark, source_dir))


def state_fanout_manifest(spark: SparkSession, source_dir: str) -> DataFrame:
    t = Tables(spark, source_dir)
    return state_fanout_manifest_frame(t.ingest_messages, t.landed_files)


def message_audit(spark: SparkSession, source_dir: str) -> DataFrame:
    return message_audit_frame(_messages(spark, source_dir))

