"""Format chats with tool calls as canonical JSON, using only built-in DataFrame functions.

The input log has one row per message: `conv_id`, `turn`, `role` and `text`. A message may have `tool_calls`,
and a tool result references its call through `tool_call_id`. An argument containing `${id}` depends on the
result of that call. Results are often logged late or out of order, and dependent calls are logged
together. A model must see each call, then its result, and only then the calls that depend on it.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    array_distinct,
    array_except,
    array_join,
    array_position,
    array_sort,
    coalesce,
    col,
    collect_set,
    concat,
    concat_ws,
    element_at,
    exists,
    explode,
    flatten,
    floor,
    greatest,
    inline,
    isnotnull,
    isnull,
    lit,
    posexplode,
    regexp_extract_all,
    size,
    sort_array,
    struct,
    to_json,
    transform,
    try_parse_json,
    when,
    xxhash64,
)

from tallyard.llm.json_schemas import canonicalize_json, find_schema_violations
from tallyard.operators.joins import join_lookup, salted_join, union_tables
from tallyard.operators.ordering import with_running_aggregate
from tallyard.runtime import stage

TOOL_CALLS_SCHEMA = "array<struct<id string, name string, arguments string>>"
ROLES = ("system", "user", "assistant", "tool")

_CALL_REFERENCE_PATTERN = r"\$\{([^${}]+)\}"


def format_chats(
    messages: DataFrame, tools: DataFrame, max_messages: int = 1000
) -> DataFrame:
    """Return one row per conversation: `conv_id`, `part`, `n_messages`, `n_calls`, `errors` and `json`.

    `tools` holds each tool's `name` and the JSON schema of its `parameters`. `json` has sorted keys and no
    extra whitespace, including within arguments. Messages are ordered by turn. The calls in a message
    are sorted topologically and split into rounds, each followed by its results.

    Invalid records are kept and reported. `errors` lists `<call id>: <error>` for `missing_result`,
    `orphan_result`, `duplicate_call`, `duplicate_result`, `cyclic_reference`, `unresolved_reference`,
    `unknown_tool`, `malformed_arguments` and each schema violation. If calls share an id, results attach
    to the first one. A result without a call stays at its original turn.

    Conversations longer than `max_messages` are split into several rows, numbered by `part` from 0. Duplicate
    rows count once. Null turns sort last, and ties are broken by `ROLES` order and then by content hash. A
    null role or text is serialized as null, null ids never match, and rows with a null `conv_id` form
    one conversation. The two tool columns are optional, and any other columns are ignored.
    """
    messages = _normalize_messages(messages)
    rounds = stage(_schedule_call_rounds(messages.filter(size("tool_calls") > 0)))
    calls = rounds.select("conv_id", "message", "round", "cyclic", inline("calls"))
    calls = calls.select(
        "conv_id", _place("round", "slot"), "cyclic", "id", "name", "arguments", "uses"
    )
    non_call_messages = messages.filter(size("tool_calls") == 0)
    is_result = isnotnull("tool_call_id") | col("role").eqNullSafe("tool")
    entries = union_tables(
        non_call_messages.filter(~is_result).select(
            "conv_id", _place(), _message_to_json()
        ),
        rounds.select(
            "conv_id", _place("round"), _round_to_json(), size("calls").alias("n_calls")
        ),
        _link_results_to_calls(calls, non_call_messages.filter(is_result)),
        _validate_calls(calls, tools),
    )
    sorted_entries = sort_array(
        collect_set(struct("place", "json", "n_calls", "errors"))
    ).alias("entries")
    chats = (
        _split_into_parts(entries, messages, max_messages)
        .groupBy("conv_id", "part")
        .agg(sorted_entries)
    )
    json_messages, n_calls, errors = (
        array_compact(f"entries.{name}") for name in ("json", "n_calls", "errors")
    )
    return chats.select(
        "conv_id",
        "part",
        size(json_messages).alias("n_messages"),
        aggregate(n_calls, lit(0), lambda acc, n: acc + n).alias("n_calls"),
        array_sort(array_distinct(flatten(errors))).alias("errors"),
        concat(lit('{"messages":['), array_join(json_messages, ","), lit("]}")).alias(
            "json"
        ),
    )


def _normalize_messages(messages: DataFrame) -> DataFrame:
    """Add any missing tool columns and the `message` sort key."""
    optional_types = {"tool_calls": TOOL_CALLS_SCHEMA, "tool_call_id": "string"}
    missing_columns = {
        name: lit(None).cast(dtype)
        for name, dtype in optional_types.items()
        if name not in messages.columns
    }
    messages = messages.withColumns(missing_columns)
    sort_key = struct(
        isnull("turn").alias("unnumbered"),
        "turn",
        array_position(lit(list(ROLES)), col("role")).alias("speaker"),
        xxhash64("role", "text", "tool_calls", "tool_call_id").alias("content"),
    ).alias("message")
    calls = transform(
        array_compact("tool_calls"),
        lambda c: struct(c["id"], c["name"], c["arguments"]),
    )
    calls = coalesce(calls.cast(TOOL_CALLS_SCHEMA), array().cast(TOOL_CALLS_SCHEMA))
    return messages.select(
        "conv_id", sort_key, "role", "text", calls.alias("tool_calls"), "tool_call_id"
    )


def _place(*available_columns: str) -> Column:
    """Build an entry's sort key: message, call round and slot. Slot 0 is the message that makes the calls."""
    fields = [
        (col(name) if name in available_columns else lit(0)).alias(name)
        for name in ("round", "slot")
    ]
    return struct("message", *fields).alias("place")


def _schedule_call_rounds(messages: DataFrame) -> DataFrame:
    """Run Kahn's algorithm within each message, returning one row per round of independent `calls`.

    Calls in or downstream of a cycle never become ready, and form a final round marked `cyclic`.
    """

    def with_references(call: Column, index: Column) -> Column:
        referenced_ids = regexp_extract_all(
            coalesce(call["arguments"], lit("")), lit(_CALL_REFERENCE_PATTERN), 1
        )
        return call.withField("uses", array_distinct(referenced_ids)).withField(
            "slot", index + 1
        )

    def split_last_round(rounds: Column, _: Column) -> Column:
        pending = element_at(rounds, -1)
        blocked = F.filter(
            pending,
            lambda call: exists(
                call["uses"], lambda call_id: _contains_call_id(call_id, pending)
            ),
        )
        new_rounds = concat(
            F.slice(rounds, 1, size(rounds) - 1),
            array(array_except(pending, blocked), blocked),
        )
        return when(size(blocked).between(1, size(pending) - 1), new_rounds).otherwise(
            rounds
        )

    calls = transform("tool_calls", with_references)
    rounds_type = "array<array<struct<id string, name string, arguments string, uses array<string>, slot int>>>"
    rounds = aggregate("tool_calls", array(calls).cast(rounds_type), split_last_round)
    return messages.select("*", posexplode(rounds).alias("round", "calls")).select(
        "conv_id",
        "message",
        "round",
        "role",
        when(col("round") == 0, col("text")).alias("text"),
        "calls",
        exists(
            flatten("calls.uses"),
            lambda call_id: _contains_call_id(call_id, col("calls")),
        ).alias("cyclic"),
    )


def _contains_call_id(call_id: Column, calls: Column) -> Column:
    return exists(calls, lambda call: call["id"].eqNullSafe(call_id))


def _link_results_to_calls(calls: DataFrame, results: DataFrame) -> DataFrame:
    """Position each result after its call and report missing, duplicate or unresolved links.

    Every occurrence of a call id is hash-joined to a single summary row for that id, so duplicate ids
    cannot cause join fan-out.
    """
    result_entries = results.select(
        "conv_id",
        col("tool_call_id").alias("id"),
        _place(),
        _message_to_json("tool_call_id"),
    )
    dfs_by_kind = {
        "call": calls.select("conv_id", "id", "place"),
        "result": result_entries,
        "use": calls.filter(~col("cyclic")).select(
            "conv_id", explode("uses").alias("id"), "place"
        ),
    }
    occurrences = union_tables(
        *(df.withColumn("kind", lit(kind)) for kind, df in dfs_by_kind.items())
    )
    occurrences = stage(
        occurrences.withColumn("link", to_json(struct("conv_id", "id")))
    )
    is_call, is_result, is_reference = (col("kind") == kind for kind in dfs_by_kind)

    call_position = when(is_call, col("place"))
    result_position = when(is_result, col("place"))
    grouped_by_link = occurrences.filter(isnotnull("id") & ~is_reference).groupBy(
        "link"
    )
    summaries = grouped_by_link.agg(
        F.min(call_position).alias("call"),
        (F.min(call_position) != F.max(call_position)).alias("calls_differ"),
        (F.min(result_position) != F.max(result_position)).alias("results_differ"),
    )
    occurrences = salted_join(occurrences, summaries.hint("shuffle_hash"), ["link"])
    errors = _format_errors(
        missing_result=is_call & isnull("results_differ"),
        duplicate_call=is_call & col("calls_differ"),
        orphan_result=is_result & isnull("call"),
        duplicate_result=is_result & col("results_differ"),
        unresolved_reference=is_reference
        & (isnull("call") | (col("call") > col("place"))),
    )
    sort_key = coalesce(when(is_result, col("call")), "place").alias("place")
    return occurrences.select("conv_id", sort_key, "json", errors).filter(
        "json IS NOT NULL OR size(errors) > 0"
    )


def _validate_calls(calls: DataFrame, tools: DataFrame) -> DataFrame:
    """Return per-call validation errors. If a tool name has several schemas, the first in sort order is used."""
    schemas = tools.groupBy("name").agg(
        coalesce(F.min("parameters"), lit("{}")).alias("parameters")
    )
    calls = join_lookup(calls, schemas, ["name"])
    errors = _format_errors(
        find_schema_violations(col("arguments"), col("parameters")),
        cyclic_reference=col("cyclic"),
        unknown_tool=isnull("parameters"),
        malformed_arguments=isnull(canonicalize_json("arguments")),
    )
    # Use explode to drop valid calls, since a filter would evaluate the checks twice.
    return calls.select("conv_id", "place", explode(errors).alias("error")).select(
        "conv_id", "place", array("error").alias("errors")
    )


def _format_errors(*error_arrays: Column, **conditions: Column) -> Column:
    """Build an array of `<id>: <error>` for each true condition and each element of `error_arrays`."""
    error_names = array_compact(
        array(*[when(condition, name) for name, condition in conditions.items()])
    )
    return transform(
        concat(error_names, *error_arrays), lambda error: concat_ws(": ", "id", error)
    ).alias("errors")


def _split_into_parts(
    entries: DataFrame, messages: DataFrame, max_messages: int
) -> DataFrame:
    """Add `part`. Messages are numbered, using ranges of `place`, only in conversations that may need splitting."""
    join_key = to_json(struct("conv_id")).alias("key")
    sizes = messages.groupBy("conv_id").agg(
        F.sum(greatest(size("tool_calls"), lit(1))).alias("size")
    )
    long_conversations = stage(
        sizes.filter(col("size") > max_messages).select(join_key, "size")
    )
    if long_conversations.isEmpty():
        return entries.withColumn("part", lit(0).cast("long"))

    entries_with_size = stage(
        join_lookup(entries.select("*", join_key), long_conversations, ["key"]).drop(
            "key"
        )
    )
    is_message = isnotnull("json").cast("long")
    long_entries = entries_with_size.filter(isnotnull("size")).distinct()
    long_entries = with_running_aggregate(
        long_entries,
        "number",
        is_message,
        ["place", 1 - is_message, xxhash64("json")],
        ["conv_id"],
    )
    all_entries = union_tables(entries_with_size.filter(isnull("size")), long_entries)
    return all_entries.withColumn(
        "part", floor((coalesce("number", lit(1)) - 1) / max_messages)
    )


def _message_to_json(*extra_fields: Column | str) -> Column:
    fields = struct(col("text").alias("content"), "role", *extra_fields)
    return to_json(fields, {"ignoreNullFields": "false"}).alias("json")


def _round_to_json() -> Column:
    """Serialize a message with one round of calls. Malformed arguments are kept as a JSON string."""

    def format_call(call: Column) -> Column:
        arguments = coalesce(
            try_parse_json(call["arguments"]), call["arguments"].cast("variant")
        )
        return struct(
            arguments.alias("arguments"),
            call["id"].alias("id"),
            call["name"].alias("name"),
        )

    return _message_to_json(transform("calls", format_call).alias("tool_calls"))
