"""Link tool calls to their results, order them and serialise them as canonical JSON.

A message is a row of ``conv_id``, ``turn``, ``role`` and ``text``. It may have ``tool_calls``, an array of ``id``,
``name``, ``arguments`` (JSON text) and ``depends_on`` (the ids of calls that must come first). A result is a
message with the role ``tool`` or with a ``tool_call_id``. The ``tool_calls`` and ``tool_call_id`` columns are optional.

Canonical JSON has sorted keys, no whitespace, no unnecessary escapes and no trailing zeros in decimal fractions.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    array_distinct,
    array_except,
    array_join,
    array_union,
    arrays_overlap,
    coalesce,
    col,
    collect_list,
    collect_set,
    concat,
    count_if,
    explode,
    flatten,
    floor,
    isnotnull,
    isnull,
    lit,
    posexplode,
    size,
    sort_array,
    struct,
    to_json,
    transform,
    try_parse_json,
    when,
    xxhash64,
)

from tillhouse.llm.chat.arguments import validate_arguments
from tillhouse.llm.columns import let, index_range, with_columns_evaluated_once
from tillhouse.operators.joins import join_lookup
from tillhouse.operators.ranking import running_totals
from tillhouse.sources.scratch import stage

TOOL_CALLS = "array<struct<id: string, name: string, arguments: string, depends_on: array<string>>>"
MAX_EVENTS_PER_PART = 1024
CALL_KEY = ["conv_id", "call_id"]
EVENT_KEY = ["conv_id", "place"]


def link_tool_calls(
    messages: DataFrame, tool_schemas: Mapping[str, Mapping]
) -> DataFrame:
    """Return the events of all conversations in training order. ``tool_schemas`` maps tool names to JSON schemas.

    Returns ``conv_id``, ``position``, ``turn``, ``kind`` (``text``, ``call`` or ``result``), ``call_id``, the
    canonical ``json`` and a list of ``problems``. A message's calls follow its text in dependency order, with ties
    in input order. A result directly follows its call, regardless of when it arrived.

    Invalid events are flagged, never dropped. If calls share an id, results link to the first; an orphan result
    stays at its turn. Calls in or downstream of a dependency cycle come last in their message. Null arguments
    become ``{}``, and malformed JSON arguments are kept as a string. Null fields are omitted from the JSON, and
    texts are never truncated. Null is a valid conversation id and null turns sort first, but null call ids never
    match. Messages in the same turn are ordered by content hash, and identical rows are deduplicated. Other columns
    are ignored, and empty input returns no rows.
    """
    events = stage(_explode_events(_deduplicate_messages(messages), tool_schemas))
    ordered_df = _link_and_order_events(events.drop("json", "output"))
    joined_df = join_lookup(
        events.select(*EVENT_KEY, "json", "output"),
        ordered_df,
        EVENT_KEY,
        nulls_match=True,
    )
    event_json = coalesce("json", _result_json()).alias("json")
    return joined_df.select(
        "conv_id", "position", "place.turn", "kind", "call_id", event_json, "problems"
    )


def serialise_conversations(
    events: DataFrame, part_events: int = MAX_EVENTS_PER_PART
) -> DataFrame:
    """Aggregate each conversation into a ``json`` array of events, counts by kind and its distinct ``problems``.

    A conversation with more than ``part_events`` events is split across multiple rows, numbered by ``part``.
    """
    sorted_json = sort_array(collect_list(struct("position", "json")))["json"]
    return events.groupBy(
        "conv_id", floor(col("position") / part_events).alias("part")
    ).agg(
        *[
            count_if(col("kind") == kind).alias(f"n_{kind}s")
            for kind in ("text", "call", "result")
        ],
        concat(lit("["), array_join(sorted_json, ","), lit("]")).alias("json"),
        sort_array(array_distinct(flatten(collect_set("problems")))).alias("problems"),
    )


def _deduplicate_messages(messages: DataFrame) -> DataFrame:
    def column_or_null(name: str, data_type: str) -> Column:
        return (
            col(name) if name in messages.columns else lit(None).cast(data_type)
        ).alias(name)

    df = messages.select(
        "conv_id",
        "turn",
        "role",
        "text",
        column_or_null("tool_calls", TOOL_CALLS),
        column_or_null("tool_call_id", "string"),
    )
    message_hash = xxhash64(
        to_json(struct("role", "text", "tool_calls", "tool_call_id"))
    )
    return df.distinct().withColumn("content", message_hash)


def _explode_events(
    messages: DataFrame, tool_schemas: Mapping[str, Mapping]
) -> DataFrame:
    """Explode each message into events: step 0 is its text or result, and later steps are its tool calls."""
    df = with_columns_evaluated_once(
        messages, calls=coalesce(array_compact("tool_calls"), array())
    )
    df = with_columns_evaluated_once(df, runnable=_topological_order(col("calls")))
    call_order = array_union("runnable", index_range(size("calls")))
    steps = concat(
        array(lit(None)), transform(call_order, lambda index: col("calls")[index])
    )
    df = df.select("*", posexplode(steps).alias("step", "call"))
    is_call = col("step") > 0
    is_result = col("role").eqNullSafe("tool") | isnotnull("tool_call_id")
    df = df.where(is_call | is_result | isnotnull("text") | (size("calls") == 0))
    df = with_columns_evaluated_once(
        df, arguments=try_parse_json(coalesce("call.arguments", lit("{}")))
    )
    call = struct(
        coalesce("arguments", col("call.arguments").cast("variant")).alias("arguments"),
        "call.id",
        "call.name",
    )
    problems = concat(
        validate_arguments(col("call.name"), col("arguments"), tool_schemas),
        _collect_flags(cyclic_dependency=col("step") > size("runnable")),
    )
    return df.select(
        "conv_id",
        struct("turn", "content", "step").alias("place"),
        when(is_call, "call").when(is_result, "result").otherwise("text").alias("kind"),
        when(is_call, col("call.id")).otherwise(col("tool_call_id")).alias("call_id"),
        "call.name",
        "call.depends_on",
        when(~is_call & is_result, col("text")).alias("output"),
        when(is_call, _to_json("role", call.alias("tool_call")))
        .when(~is_result, _to_json(col("text").alias("content"), "role"))
        .alias("json"),
        when(is_call, problems).otherwise(array()).alias("problems"),
    )


def _topological_order(calls: Column) -> Column:
    """Sort a message's call indexes layer by layer with Kahn's algorithm. Calls blocked by a cycle are omitted."""

    def process_layer(state: Column, _: Column) -> Column:
        def find_ready_calls(waiting_ids: Column) -> Column:
            blocked = F.filter(
                state["waiting"],
                lambda i: arrays_overlap(calls[i]["depends_on"], waiting_ids),
            )
            return array_except(state["waiting"], blocked)

        def update_state(layer: Column) -> Column:
            waiting = when(
                size(layer) > 0, array_except(state["waiting"], layer)
            ).otherwise(layer)
            return struct(
                concat(state["done"], layer).alias("done"), waiting.alias("waiting")
            )

        return let(
            let(
                transform(state["waiting"], lambda i: calls[i]["id"]), find_ready_calls
            ),
            update_state,
        )

    initial_state = struct(
        array().cast("array<int>").alias("done"),
        index_range(size(calls)).alias("waiting"),
    )
    return aggregate(calls, initial_state, process_layer, lambda state: state["done"])


def _link_and_order_events(events: DataFrame) -> DataFrame:
    """Link results to calls and assign positions. The input excludes text payloads to keep these shuffles small."""
    first_by_kind = {
        kind: F.min(when(col("kind") == kind, struct("place", "name")))
        for kind in ("call", "result")
    }
    call_lookup = (
        events.where(isnotnull("call_id"))
        .groupBy(*CALL_KEY)
        .agg(
            first_by_kind["call"].alias("call"), first_by_kind["result"].alias("result")
        )
        .hint("shuffle_hash")
    )
    linked_df = join_lookup(events, call_lookup, CALL_KEY, "left", nulls_match=True)
    annotated_df = join_lookup(
        linked_df,
        _find_unmet_dependencies(events, call_lookup),
        EVENT_KEY,
        "left",
        nulls_match=True,
    ).select(
        *CALL_KEY,
        "kind",
        "place",
        "call.name",
        coalesce(when(col("kind") == "result", col("call.place")), "place").alias(
            "anchor"
        ),
        concat("problems", _link_problems()).alias("problems"),
        lit(1).alias("events"),
    )
    ordered_df = running_totals(
        annotated_df,
        ["conv_id"],
        ["anchor", col("kind") == "result", "place"],
        ["events"],
    )
    return ordered_df.withColumnRenamed("events_before", "position")


def _find_unmet_dependencies(events: DataFrame, call_lookup: DataFrame) -> DataFrame:
    """Return the calls with a dependency that is missing or only appears in a later message."""
    dependencies = events.select(
        "conv_id", "place", explode("depends_on").alias("call_id")
    )
    joined_df = join_lookup(
        dependencies, call_lookup, CALL_KEY, "left", nulls_match=True
    )
    is_later = col("call.place").dropFields("step") > col("place").dropFields("step")
    return (
        joined_df.where(isnull("call") | is_later)
        .select("conv_id", "place", lit(True).alias("unmet"))
        .distinct()
    )


def _link_problems() -> Column:
    is_call = col("kind") == "call"
    is_result = col("kind") == "result"
    return _collect_flags(
        duplicate_call_id=is_call & (col("place") != col("call.place")),
        missing_result=is_call & isnull("result"),
        unmet_dependency=col("unmet"),
        orphan_result=is_result & isnull("call"),
        duplicate_result=is_result & (col("place") != col("result.place")),
    )


def _collect_flags(**conditions: Column) -> Column:
    return array_compact(
        array(*[when(condition, name) for name, condition in conditions.items()])
    )


def _result_json() -> Column:
    return _to_json(
        col("output").alias("content"),
        "name",
        lit("tool").alias("role"),
        col("call_id").alias("tool_call_id"),
    )


def _to_json(*fields: Column | str) -> Column:
    return to_json(struct(*fields), {"ignoreNullFields": "true"})
