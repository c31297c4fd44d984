"""Extract records from landed API responses in any supported envelope format.

Failed or unparseable responses produce no records and never fail a job;
``get_rejected_responses`` lists them.
"""

import logging

from py4j.protocol import Py4JJavaError
from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F

from storegauge.functions import json_fields
from storegauge.functions.frames import computed_once, repartition_full_width
from storegauge.functions.json_fields import (
    as_text,
    members,
    parse_marked_json,
    get_text_field,
)
from storegauge.functions.text import parse_date_prefix, null_if_empty
from storegauge.storage.scratch import materialize

log = logging.getLogger(__name__)

# JSON path of the records in an object body -> endpoint. The first non-empty list is used.
ENVELOPES = {
    "ranking": "top_charts",
    "data": "retention",
    "results": "retention",
    "feed.results": "public_charts",
    "feed.entry": "public_charts",
}

# Aliases of a record's key fields. The first non-empty value is used.
APP_ID_FIELDS = ("app_id", "id", "ai", "aid")
COUNTRY_FIELDS = ("country", "cc", "c")
DATE_FIELDS = ("date", "d")

BARE_LIST_ENVELOPE = "list"
SINGLE_RECORD_ENVELOPE = "record"
RECORD_ORDER = ("response_id", "record_no")
REJECTION_REASONS = (
    "empty_body",
    "http_error",
    "malformed",
    "no_records",
    "over_limit",
    "timeout",
)

_REQUEST_COLUMNS = (
    "response_id",
    "endpoint",
    "os",
    "granularity",
    "chart_type",
    "category_id",
    "request_date",
)


class RejectionTracker:
    """Counts rejected responses in the same pass that reads the valid ones.

    Read the records from the ``responses`` attribute, write the output, and then call ``report``.
    """

    def __init__(self, responses_df: DataFrame, *endpoints: str):
        self._label = ", ".join(endpoints) or "all kinds"
        self._counts = [
            F.expr(f"count_if(problem = '{reason}') AS {reason}")
            for reason in REJECTION_REASONS
        ]
        self._counts.append(F.expr("zeroifnull(sum(array_size(elements))) AS records"))
        self._seen = Observation()
        self._unwrapped = _unwrapped(responses_df, *endpoints)
        self.responses = self._unwrapped.observe(self._seen, *self._counts)

    def report(self) -> int:
        """Log the rejection counts and return the number of records in the valid responses.

        Spark may drop observed metrics from a plan with no rows. Only then is a second pass needed.
        """
        try:
            counts = self._seen.get
        except Py4JJavaError:
            counts = self._unwrapped.agg(*self._counts).first().asDict()
        if rejection_counts := {
            reason: counts[reason] for reason in REJECTION_REASONS if counts[reason]
        }:
            log.warning("Responses of %s skipped: %s", self._label, rejection_counts)
        return counts["records"]


def records(responses_df: DataFrame, *endpoints: str) -> DataFrame:
    """Explode the endpoints' responses into records with request metadata, for ``json_fields``.

    ``app_id``, ``country`` and ``record_date`` come from the record; the request's country is
    ``request_country``. Duplicate responses produce duplicate records, since every loader
    deduplicates by key anyway.
    """
    exploded_df = _unwrapped(responses_df, *endpoints).selectExpr(
        *_REQUEST_COLUMNS,
        "country AS request_country",
        "envelope",
        "posexplode(elements) AS (offset, record)",
    )
    # Repartition first: parsing costs far more than the shuffle, and one response may hold most records.
    return _with_record_keys(
        repartition_full_width(exploded_df).withColumn("record_no", F.col("offset") + 1)
    )


def extract_response_records(responses_df: DataFrame) -> DataFrame:
    """Return the records of all deduplicated responses, numbered from 1 and with their JSON text.

    The result is materialized to scratch space, and rejected response counts are logged.
    """
    tracker = RejectionTracker(responses_df.dropDuplicates(["response_id"]))
    records_df = records(tracker.responses).select(
        *RECORD_ORDER,
        "endpoint",
        "app_id",
        "country",
        "record_date",
        json_fields.as_json(F.col("record")).alias("record_json"),
    )
    materialized_df = materialize(records_df, "records")
    tracker.report()
    return materialized_df


def get_rejected_responses(responses_df: DataFrame) -> DataFrame:
    """Return responses without records, with the reason and the parameters needed to retry them."""
    rejected_df = _unwrapped(responses_df).filter("problem IS NOT NULL")
    return rejected_df.select(
        *_REQUEST_COLUMNS, "country", "app_id", "http_status", "problem"
    ).distinct()


def _unwrapped(responses_df: DataFrame, *endpoints: str) -> DataFrame:
    """Add each response's records as ``elements`` with their ``envelope``, or else its ``problem``.

    Input that is already unwrapped, such as ``RejectionTracker.responses``, is returned unchanged.
    """
    if "elements" in responses_df.columns:
        return responses_df
    if endpoints:
        responses_df = responses_df.filter(F.col("endpoint").isin(*endpoints))
    body = json_fields.marked(F.col("body"))
    is_list = F.when(F.col("http_status") == 200, F.col("body").rlike(r"\A\s*+\["))
    parsed_df = computed_once(
        responses_df,
        as_list=F.when(
            is_list, _whole(body, "array<string>", '["end"]', F.array(F.lit("end")))
        ),
        as_other=F.when(~is_list, _whole(body, "string", '"end"', F.lit("end"))),
    )
    rejection_reason = (
        F.when(F.isnotnull("found"), None)
        .when(F.isnull("http_status"), "timeout")
        .when(F.col("http_status") != 200, "http_error")
        .when(F.expr("coalesce(trim(body), '') = ''"), "empty_body")
        .when(F.expr("as_list IS NOT NULL OR as_other IS NOT NULL"), "no_records")
        .when(json_fields.exceeds_limits(F.col("body")), "over_limit")
        .otherwise("malformed")
    )
    return _with_first_envelope(parsed_df).select(
        "*", "found.*", rejection_reason.alias("problem")
    )


def _whole(body: Column, schema: str, sentinel_json: str, sentinel: Column) -> Column:
    """Return an array starting with the parsed body, or null unless it is one valid JSON value.

    Spark's parser stops after the first value and ignores trailing content. The body is therefore
    wrapped in an array followed by a sentinel, which comes second only if nothing trails the value.
    """
    parsed = parse_marked_json(
        F.concat(F.lit("["), body, F.lit(f",{sentinel_json}]")), f"array<{schema}>"
    )
    return F.get(
        F.filter(F.array(parsed), lambda values: F.get(values, 1) == sentinel), 0
    )


def _with_first_envelope(parsed_df: DataFrame) -> DataFrame:
    """Add ``found``, a struct with the name and elements of the first non-empty envelope.

    An object body and its nested feed are each parsed once and reused for all envelopes.
    """
    object_body = F.when(
        F.col("endpoint").isin(*ENVELOPES.values()), F.get("as_other", 0)
    )
    top_fields = members(
        object_body, "app_id", *dict.fromkeys(path.split(".")[0] for path in ENVELOPES)
    )
    feed_fields = members(
        F.col("top.feed"), *(path.split(".")[1] for path in ENVELOPES if "." in path)
    )
    fields_df = computed_once(
        computed_once(parsed_df, top=top_fields), feed=feed_fields
    )
    elements_by_envelope = {BARE_LIST_ENVELOPE: F.get("as_list", 0)}
    for path, endpoint in ENVELOPES.items():
        value = F.col(path if "." in path else f"top.{path}")
        elements_by_envelope[path] = parse_marked_json(
            F.when(F.col("endpoint") == endpoint, value), "array<string>"
        )
    is_single_record = (F.col("endpoint") == "retention") & (F.col("top.app_id") != "|")
    elements_by_envelope[SINGLE_RECORD_ENVELOPE] = F.when(
        is_single_record, F.array(object_body)
    )
    candidates = (
        F.struct(F.lit(name).alias("envelope"), elements.alias("elements"))
        for name, elements in elements_by_envelope.items()
    )
    non_empty = F.filter(
        F.array(*candidates), lambda candidate: F.size(candidate["elements"]) > 0
    )
    return computed_once(fields_df, found=F.get(non_empty, 0)).drop("top", "feed")


def _with_record_keys(records_df: DataFrame) -> DataFrame:
    """Add each record's app ID, country and date. A missing date defaults to the request date."""

    def first_non_empty(*field_names: str) -> Column:
        return F.get(
            F.array_remove(json_fields.read_fields(as_text, *field_names), ""), 0
        )

    app_id = (
        F.when(F.col("envelope") == "ranking", null_if_empty(as_text(F.col("record"))))
        .when(
            F.col("envelope") == "feed.entry",
            null_if_empty(get_text_field("id.attributes.im:id")),
        )
        .when(F.col("endpoint") == "app_metadata", first_non_empty("id", "app_id"))
        .otherwise(first_non_empty(*APP_ID_FIELDS))
    )
    keyed_df = computed_once(
        json_fields.with_json_fields(records_df, F.col("record")),
        app_id=app_id,
        country=first_non_empty(*COUNTRY_FIELDS),
        stated_date=first_non_empty(*DATE_FIELDS),
    )
    record_date = F.nvl2(
        "stated_date", parse_date_prefix(F.col("stated_date")), "request_date"
    )
    return computed_once(keyed_df, record_date=record_date)
