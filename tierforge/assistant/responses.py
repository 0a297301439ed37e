"""Parse the answering service's raw HTTP responses and convert them to chat messages."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tierforge.assistant.messages import ANALYST, MESSAGE_KEY, SQL, TEXT, USER
from tierforge.functions.arrays import let
from tierforge.functions.numbers import weighted_mode, sum_or_zero
from tierforge.sources.schemas import CONTENT_TYPE, CONTENT_ITEM_TYPE, MESSAGES_SCHEMA
from tierforge.sources.scratch import stage
from tierforge.sources.table import Table

FIRST_ERROR_STATUS = 400
OK, ERROR, MALFORMED = "ok", "error", "malformed"

# The origin column records the source of each appended message. It is null for messages from other writers.
HISTORY_SCHEMA = f"{MESSAGES_SCHEMA}, origin string"

_STRICT_JSON = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}


def json_object_or_null(text: Column | str) -> Column:
    """Return the text if it is exactly one JSON object, otherwise null.

    Spark's parser stops after the first value and ignores trailing content. Wrapping the text in an array
    that ends with a sentinel the text cannot contain forces it to parse the entire input.
    """
    text = F.col(text) if isinstance(text, str) else text
    sentinel = F.md5(text)
    values = F.from_json(
        F.concat(F.lit("["), text, F.lit(',"'), sentinel, F.lit('"]')),
        "array<string>",
        _STRICT_JSON,
    )
    return F.when(text.rlike(r"^\s*\{") & (F.get(values, 1) == sentinel), text)


def parse_responses(responses: DataFrame) -> DataFrame:
    """Replace each row's JSON ``content`` with its ``outcome`` and typed fields.

    A successful response is ``ok`` if it has an ``items`` array; a failed one is an ``error`` if its body is an object.
    Anything else, such as truncated JSON or a gateway's HTML page, is ``malformed`` and its parsed fields are null.
    """

    def parse_body(body: Column) -> Column:
        is_failure = F.col("status") >= FIRST_ERROR_STATUS
        # Parse items individually so that one schema mismatch does not invalidate the whole array.
        raw_items = F.from_json(body, "message struct<content: array<string>>")[
            "message"
        ]["content"]
        items = F.when(
            ~is_failure,
            F.transform(raw_items, lambda item: F.from_json(item, CONTENT_ITEM_TYPE)),
        )
        is_error = is_failure & body.isNotNull()

        def build_response_struct(items: Column) -> Column:
            return F.struct(
                F.when(items.isNotNull(), OK)
                .when(is_error, ERROR)
                .otherwise(MALFORMED)
                .alias("outcome"),
                F.when(
                    items.isNotNull() | is_error,
                    _extract_json_field(body, "request_id"),
                ).alias("request_id"),
                items.alias("items"),
                F.when(is_error, _extract_json_field(body, "error_code")).alias(
                    "error_code"
                ),
                F.when(is_error, F.get_json_object(body, "$.message")).alias(
                    "error_message"
                ),
            )

        return let(items, build_response_struct)

    # Use a generator so the body is parsed only once, regardless of downstream filters on its fields.
    return responses.select(
        "*", F.inline(F.transform(F.array(json_object_or_null("content")), parse_body))
    ).drop("content")


def extract_sql_items(responses: DataFrame) -> DataFrame:
    """Return one row per SQL statement in a successful response, with its index in the response's items."""
    parsed = parse_responses(responses.filter(F.col("status") < FIRST_ERROR_STATUS))
    items = parsed.select(
        "response_id", *MESSAGE_KEY, F.posexplode("items").alias("item_index", "item")
    )
    statements = items.filter(
        (F.col("item.type") == SQL) & F.col("item.statement").isNotNull()
    )
    return statements.select(
        "response_id", "item_index", *MESSAGE_KEY, "item.statement"
    ).distinct()


def daily_error_rates(responses: DataFrame) -> DataFrame:
    """Compute the response count, error rate and most frequent error code per day. Only failures are parsed."""
    reported_code = _extract_json_field(json_object_or_null("content"), "error_code")
    error_code = F.when(
        F.col("status") >= FIRST_ERROR_STATUS,
        F.coalesce(reported_code, F.lit("unknown")),
    )
    with_error_codes = responses.select(
        "response_id",
        F.col("received_at").cast("date").alias("response_day"),
        error_code.alias("code"),
    )
    error_count = sum_or_zero(F.when(F.col("code").isNotNull(), F.col("count")))
    return (
        with_error_codes.distinct()
        .groupBy("response_day", "code")
        .count()
        .groupBy("response_day")
        .agg(
            F.sum("count").alias("responses"),
            error_count.alias("errors"),
            (error_count / F.sum("count")).alias("error_rate"),
            weighted_mode("code", "count").alias("top_error_code"),
        )
    )


def find_unanswered_turns(messages: DataFrame) -> DataFrame:
    """Return the keys of user messages that have no message at the next turn."""
    user_turns = messages.filter(F.col("role") == USER).select(MESSAGE_KEY).distinct()
    answered_turns = messages.select(
        "conv_id", (F.col("turn") - 1).alias("turn")
    ).distinct()
    return user_turns.join(answered_turns, MESSAGE_KEY, "left_anti")


def append_replies(history: Table, responses: DataFrame, quarantine: Table) -> None:
    """Append the latest response for each unanswered question to the history as an analyst message.

    A failed response becomes an error message. If the latest response is malformed, it is written to
    ``quarantine`` and the question stays unanswered. Reruns are idempotent.
    """
    latest_response = F.max(
        F.struct("received_at", "response_id", "status", "content")
    ).alias("response")
    unanswered_turns = find_unanswered_turns(history.read())
    latest = (
        responses.groupBy(MESSAGE_KEY)
        .agg(latest_response)
        .join(unanswered_turns, MESSAGE_KEY, "left_semi")
    )
    parsed = parse_responses(
        latest.select(
            *MESSAGE_KEY, "response.*", F.col("response.content").alias("body")
        )
    )
    is_malformed = F.col("outcome") == MALFORMED
    is_ok = F.col("outcome") == OK
    parsed = stage(parsed.withColumn("body", F.when(is_malformed, F.col("body"))))

    malformed = parsed.filter(is_malformed).select(
        "response_id", *MESSAGE_KEY, "status", "body", "received_at"
    )
    quarantine.append(
        malformed.join(
            quarantine.create(malformed.schema).read(), "response_id", "left_anti"
        )
    )
    history.append(
        parsed.filter(~is_malformed).select(
            "conv_id",
            (F.col("turn") + 1).alias("turn"),
            F.lit(ANALYST).alias("role"),
            F.when(is_ok, F.col("items"))
            .otherwise(_build_error_items())
            .alias("content"),
            "request_id",
            F.col("received_at").alias("sent_at"),
            F.when(is_ok, "reply").otherwise("error").alias("origin"),
        )
    )


def _extract_json_field(body: Column, name: str) -> Column:
    return F.from_json(body, f"{name} string")[name]


def _build_error_items() -> Column:
    details = (
        F.coalesce(name, F.lit(""))
        for name in ("request_id", "error_code", "error_message")
    )
    text = F.format_string(
        "response code: %s; request-id: %s; error code: %s; message: %s",
        "status",
        *details,
    )
    return F.array(F.struct(F.lit(TEXT), text, F.lit(None), F.lit(None))).cast(
        CONTENT_TYPE
    )
