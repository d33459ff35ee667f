"""Format chat logs with tool calls as canonical JSON transcripts, using only DataFrame functions.

The input consists of three tables:

- ``turns``: ``conv_id``, ``turn``, ``role`` and ``text``.
- ``calls``: ``conv_id``, the ``turn`` that made the call, ``call_id``, the tool's ``name``, its
  ``arguments`` as JSON text, and the ids of the calls that it ``depends_on``.
- ``results``: ``conv_id``, ``call_id`` and ``content``.

Each turn is followed by its calls in topological order, and each call by its result. Invalid
messages are kept and list their ``errors``, so that they can be filtered downstream.
"""

from __future__ import annotations

from collections.abc import Mapping
from itertools import count

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pollhouse.llm.tool_schemas import find_schema_violations
from pollhouse.operators.joins import lookup_join
from pollhouse.operators.projection import union_by_name
from pollhouse.operators.running import number_rows
from pollhouse.sources.scratch import stored, materialize_and_count

_TURN, _CALL, _RESULT = range(3)
_MAX_LONG = 2**63 - 1
# Maximum number of dependency edges per turn to collect into a single row.
_WAITS_IN_A_ROW = 4096


def _call_key(id_col: str = "call_id") -> Column:
    """Build a call's join key. Ids are scoped to a conversation; the struct makes it null-safe."""
    return F.struct("conv_id", F.col(id_col).cast("string").alias("call_id"))


def _compute_dependency_levels(edges: DataFrame) -> DataFrame:
    """Return each dependent ``call``'s ``level``: its longest dependency chain within its ``turn``.

    Each step resolves the calls with no pending dependencies (Kahn's algorithm). Calls in or
    downstream of a cycle are never resolved and get the maximum level. All steps for a turn run
    within a single row; only turns too large for that fall back to one round of joins per step.
    """
    keyed = edges.withColumn("place", F.struct("call.conv_id", "turn"))
    large_turns = keyed.groupBy("place").count().where(F.col("count") > _WAITS_IN_A_ROW)
    if large_turns.isEmpty():
        return _compute_levels_with_arrays(edges)
    small_df, large_df = (
        lookup_join(keyed, large_turns, ["place"], how)
        for how in ("left_anti", "left_semi")
    )
    return _compute_levels_with_arrays(small_df).unionByName(
        _levels_by_passes(large_df)
    )


def _compute_levels_with_arrays(edges: DataFrame) -> DataFrame:
    def assign_level(calls: Column, level: Column) -> Column:
        return F.transform(
            calls,
            lambda call_id: F.struct(call_id.alias("call_id"), level.alias("level")),
        )

    def make_state(pending: Column, ready: Column, resolved: Column) -> Column:
        return F.struct(
            pending.alias("left"), ready.alias("free"), resolved.alias("done")
        )

    def resolve_level(acc: Column, level: Column) -> Column:
        pending = F.filter(
            acc.left, lambda edge: ~F.array_contains(acc.free, edge.needed)
        )
        ready = F.array_except(acc.left.call, pending.call)
        next_state = make_state(
            pending, ready, F.concat(acc.done, assign_level(ready, level))
        )
        return F.when(F.size(acc.free) * F.size(acc.left) > 0, next_state).otherwise(
            acc
        )

    def finish(acc: Column) -> Column:
        return F.concat(
            acc.done, assign_level(F.array_distinct(acc.left.call), F.lit(_MAX_LONG))
        )

    edge = F.struct(
        F.col("call.call_id").alias("call"), F.col("needed.call_id").alias("needed")
    )
    turns = edges.groupBy("call.conv_id", "turn").agg(
        F.collect_list(edge).alias("waits")
    )
    edge_list = F.col("waits")
    empty_levels = F.array().cast("array<struct<call_id string, level long>>")
    initial = make_state(
        edge_list, F.array_except(edge_list.needed, edge_list.call), empty_levels
    )
    steps = F.sequence(F.lit(1), F.size(edge_list).cast("long"))
    levels = turns.select(
        "conv_id", "turn", F.inline(F.aggregate(steps, initial, resolve_level, finish))
    )
    return levels.select(_call_key().alias("call"), "turn", "level")


def _levels_by_passes(edges: DataFrame) -> DataFrame:
    (edges, prev_count), level_dfs = materialize_and_count(edges), []
    for level in count(1):
        level_dfs.append(
            edges.select("call", "turn", F.lit(level).cast("long").alias("level"))
        )
        pending = edges.select(F.col("call").alias("needed"), "turn").distinct()
        edges, edge_count = materialize_and_count(
            lookup_join(edges, pending, ["needed", "turn"], "left_semi")
        )
        if edge_count in (0, prev_count):
            level_dfs.append(
                edges.select("call", "turn", F.lit(_MAX_LONG).alias("level"))
            )
            return (
                union_by_name(*level_dfs)
                .groupBy("call", "turn")
                .agg(F.max("level").alias("level"))
            )
        prev_count = edge_count


def _match_calls_to_results(calls: DataFrame, results: DataFrame) -> DataFrame:
    """Return one row per ``call`` key with its turn (``made_in``), ``level`` and error flags."""

    def has_conflicts(*columns: str) -> Column:
        row_hash = F.xxhash64(F.to_json(F.struct(*columns)))
        return F.min(row_hash) != F.max(row_hash)

    calls_with_id = calls.where(F.isnotnull("call_id"))
    call_summary = calls_with_id.groupBy("call").agg(
        F.min("turn").alias("made_in"),
        has_conflicts("turn", "name", "arguments").alias("reused"),
    )
    result_summary = results.groupBy("call").agg(
        has_conflicts("content").alias("disputed")
    )
    call_summary = stored(call_summary.join(result_summary, "call", "left"))

    deps = calls_with_id.withColumn("needed", F.explode("depends_on")).select(
        "call", "turn", _call_key("needed").alias("needed")
    )
    call_turns = call_summary.select(F.col("call").alias("needed"), "made_in")
    deps = stored(lookup_join(deps, call_turns, ["needed"], "left"))
    # Calls from earlier turns have already completed, so only same-turn dependencies affect order.
    edges = deps.where(F.col("made_in") == F.col("turn")).select(
        "call", "turn", "needed"
    )
    levels = _compute_dependency_levels(edges).withColumnRenamed("turn", "made_in")
    unmet = deps.where(F.isnull("made_in") | (F.col("made_in") > F.col("turn")))
    unmet = unmet.select("call", F.lit(True).alias("unmet")).distinct()
    return stored(
        call_summary.join(unmet, "call", "left").join(
            levels, ["call", "made_in"], "left"
        )
    )


def _collect_error_names(checks: Mapping[str, Column]) -> Column:
    return F.array_compact(
        F.array(*(F.when(condition, name) for name, condition in checks.items()))
    )


def _serialize_messages(
    rows: DataFrame, turn: Column, kind: int, tiebreak_cols: list[str], **fields: Column
) -> DataFrame:
    """Return each message's sort key (``place``), ``json`` with sorted keys and ``faulty`` flag."""
    is_tool_message = kind != _TURN
    sort_key = F.struct(
        "conv_id",
        F.coalesce(turn, F.lit(_MAX_LONG)).alias("turn"),
        (F.coalesce("level", F.lit(0)) if is_tool_message else F.lit(-1))
        .cast("long")
        .alias("level"),
        (F.col("call_id") if is_tool_message else F.lit(None))
        .cast("string")
        .alias("call_id"),
        F.lit(kind).alias("kind"),
        F.xxhash64(*tiebreak_cols).alias("tie"),
    )
    has_errors = F.size(fields["errors"]) > 0
    fields["errors"] = F.when(has_errors, F.sort_array(fields["errors"]))
    message = F.struct(*(fields[name].alias(name) for name in sorted(fields)))
    json = F.to_json(message, {"ignoreNullFields": "true"})
    return rows.select(
        sort_key.alias("place"), json.alias("json"), has_errors.alias("faulty")
    )


def _build_call_messages(calls: DataFrame, tools: Mapping[str, Mapping]) -> DataFrame:
    name, parsed = F.col("name"), F.col("parsed")
    call_errors = _collect_error_names(
        {
            "missing_id": F.isnull("call_id"),
            "reused_id": F.col("reused"),
            "missing_result": F.isnull("disputed"),
            "unmet_dependency": F.col("unmet"),
            "dependency_cycle": F.col("level") == _MAX_LONG,
            "unknown_tool": name.isNull() | ~name.isin(*tools),
            "malformed_arguments": parsed.isNull(),
        }
    )
    schema_errors = (
        F.when(name == tool, find_schema_violations(parsed, tools[tool]))
        for tool in tools
    )
    validated = calls.withColumn("parsed", F.try_parse_json("arguments")).withColumn(
        "errors", F.concat(call_errors, F.coalesce(*schema_errors, F.array()))
    )
    dependency_ids = F.sort_array(
        F.array_distinct(F.col("depends_on").cast("array<string>"))
    )
    return _serialize_messages(
        validated,
        F.coalesce("made_in", "turn"),
        _CALL,
        ["name", "arguments", "depends_on"],
        role=F.lit("tool_call"),
        id=F.col("call.call_id"),
        name=name,
        arguments=parsed,
        raw_arguments=F.when(parsed.isNull(), F.col("arguments")),
        depends_on=F.when(F.size(dependency_ids) > 0, dependency_ids),
        errors=F.col("errors"),
    )


def build_messages(
    turns: DataFrame, calls: DataFrame, results: DataFrame, tools: Mapping[str, Mapping]
) -> DataFrame:
    """Return one row per turn, call and result: a sort key (``place``), ``json`` and ``faulty``."""
    key = _call_key().alias("call")
    turn = F.coalesce(F.col("turn").cast("long"), F.lit(_MAX_LONG))
    calls = calls.select(
        key, "conv_id", "call_id", turn.alias("turn"), "name", "arguments", "depends_on"
    )
    results = results.select(key, "conv_id", "call_id", "content")
    call_summary = _match_calls_to_results(calls, results).hint("shuffle_hash")
    turn_messages = _serialize_messages(
        turns,
        turn,
        _TURN,
        ["role", "text"],
        role=F.col("role"),
        content=F.coalesce("text", F.lit("")),
        errors=_collect_error_names(
            {"missing_role": F.isnull("role"), "missing_turn": F.isnull("turn")}
        ),
    )
    result_messages = _serialize_messages(
        lookup_join(results, call_summary, ["call"], "left"),
        F.col("made_in"),
        _RESULT,
        ["content"],
        role=F.lit("tool_result"),
        id=F.col("call.call_id"),
        content=F.coalesce("content", F.lit("")),
        errors=_collect_error_names(
            {
                "missing_call": F.isnull("made_in"),
                "conflicting_results": F.col("disputed"),
            }
        ),
    )
    call_messages = _build_call_messages(
        lookup_join(calls, call_summary, ["call"], "left"), tools
    )
    return union_by_name(turn_messages, call_messages, result_messages)


def _parts(sort_keys: DataFrame, part_messages: int) -> DataFrame:
    """Assign a ``part`` to each ``place``. Messages sharing a call id use the first one's part."""
    row_number = F.col("number")
    first_row = F.col("first")
    numbered = number_rows(sort_keys, ["chat"], ["place"], "number")
    numbered = stored(
        numbered.withColumn("call", F.struct("place.conv_id", "place.call_id"))
    )
    with_call_id = numbered.where(F.isnotnull("call.call_id"))
    first_rows = with_call_id.groupBy("call").agg(F.min(row_number).alias("first"))
    effective_row = F.when(row_number - first_row < part_messages, first_row).otherwise(
        row_number
    )
    part = F.floor((effective_row - 1) / part_messages).alias("part")
    return lookup_join(numbered, first_rows, ["call"], "left").select("place", part)


def format_chats(
    turns: DataFrame,
    calls: DataFrame,
    results: DataFrame,
    tools: Mapping[str, Mapping],
    part_messages: int = 1000,
) -> DataFrame:
    """Return each conversation's ``transcript``, with ``n_messages``, ``n_calls`` and ``n_faulty``.

    The JSON is compact, with keys sorted at every depth. A conversation with more than
    ``part_messages`` messages is split across rows, numbered by ``part``, so no task ever holds all
    of it. A part may exceed the limit to keep a call with its results, unless together they are
    larger than a part.

    Exact duplicates are removed, while distinct rows with the same position are all kept, in a
    deterministic order. Null text is treated as empty, and rows with a null ``conv_id`` form one
    conversation. Messages without a turn and results without a call sort last.
    Texts are never truncated, other columns are ignored, and empty input yields empty output.

    Args:
        tools: Mapping from tool name to the JSON schema of its arguments.
    """
    messages = build_messages(turns, calls, results, tools)
    sort_keys = stored(
        messages.select(F.struct("place.conv_id").alias("chat"), "place")
    )
    long_chats = sort_keys.groupBy("chat").count().where(F.col("count") > part_messages)
    sort_keys = lookup_join(sort_keys, long_chats, ["chat"], "left_semi").distinct()
    parts = stored(_parts(sort_keys, part_messages))

    sorted_messages = F.sort_array(F.collect_set(F.struct("place", "json", "faulty")))
    chats = (
        lookup_join(messages, parts, ["place"], "left")
        .groupBy("place.conv_id", F.coalesce("part", F.lit(0)).alias("part"))
        .agg(sorted_messages.alias("messages"))
    )
    messages_col = F.col("messages")
    transcript = F.concat(
        F.lit('{"messages":['), F.array_join(messages_col.json, ","), F.lit("]}")
    )
    return chats.select(
        "conv_id",
        "part",
        F.size(messages_col).alias("n_messages"),
        F.size(
            F.filter(messages_col, lambda message: message.place.kind == _CALL)
        ).alias("n_calls"),
        F.size(F.filter(messages_col, lambda message: message.faulty)).alias(
            "n_faulty"
        ),
        transcript.alias("transcript"),
    )
