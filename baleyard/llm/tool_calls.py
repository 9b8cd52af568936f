"""Convert chat logs with tool calls into canonical training records.

Tool results are logged in completion order. Each result is hash-joined to its call by ID and moved
directly after the calling message. A message's calls are sorted topologically, so each follows its
dependencies. Arguments are validated against the tool schemas, and the output is serialized as canonical
JSON. Invalid records are kept, and their errors are reported in ``faults``.

Linking uses message metadata only. Text is shuffled twice: once to join it to its position and once to
group it into a part. No step materializes a whole conversation: links are resolved per call ID, order per
message, and positions by a sliced running count. Long conversations are written in parts.
"""

import heapq
import re
from collections.abc import Mapping, Sequence
from contextlib import suppress
from graphlib import CycleError, TopologicalSorter
from typing import Any

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from baleyard.functions.arrow import apply_arrow_udf
from baleyard.llm.runtime import prepare, stored, stores_result
from baleyard.llm.tool_arguments import (
    canonical,
    parse_strict_json,
    parse_arguments,
    violations,
)
from baleyard.operators.joins import lookup_join, salted_lookup_join, union_all
from baleyard.operators.sequences import build_sequences

TOOL_CALLS_SCHEMA = "array<struct<id: string, name: string, arguments: string>>"

_MESSAGE_SCHEMA = f"conv_id long, turn long, role string, text string, tool_calls {TOOL_CALLS_SCHEMA}, tool_call_id string"
_VALIDATION_SCHEMA = (
    "needs array<string>, faults array<struct<kind: string, detail: string>>"
)
_CALL_ORDER_SCHEMA = (
    "call_order array<int>, results array<binary>,"
    " faults array<struct<turn: long, call_id: string, kind: string, detail: string>>"
)
_CALL_KEY = ["conv_id", "call_id"]


@stores_result
def format_chats(
    messages: DataFrame, tools: DataFrame, part_turns: int = 256
) -> DataFrame:
    """Return one row per conversation and ``part``, with its ``json``, counts and ``faults``.

    ``messages`` has ``conv_id``, ``turn``, ``role`` and ``text``, and optionally ``tool_calls`` (each with
    ``id``, ``name`` and JSON ``arguments``) and, on results, ``tool_call_id``. Other columns are ignored.
    ``tools`` has ``name`` and ``parameters``, a JSON Schema; duplicate names use the lexicographic maximum.
    A part contains up to ``part_turns`` messages plus their tool results. Texts are never truncated.

    Rows are deduplicated. Messages are ordered by turn (nulls first), with ties broken by role and then
    row digest. Rows with a null ``conv_id`` form one conversation; null roles and texts are written as
    null. If calls or results share an ID, only the first of each is linked. Empty input returns no rows.

    The fault kinds are ``missing_id``, ``repeated_id``, ``unknown_tool``, ``broken_schema``,
    ``malformed_arguments`` (written as a raw string), ``invalid_arguments``, ``unanswered``,
    ``early_result``, ``unknown_reference``, ``forward_reference`` and ``cycle``. Unlinked results keep
    their logged position and are flagged as ``orphan_result`` or ``repeated_result``.
    """
    prepare(messages.sparkSession)
    keyed_messages = _with_message_keys(messages)
    metadata = stored(keyed_messages.drop("text").distinct())
    calls = stored(_validate_calls(metadata, tools))
    results = metadata.where(F.col("call_id").isNotNull()).drop("tool_calls")
    links = stored(_join_calls_to_results(calls, results))

    unlinked = salted_lookup_join(results, links, _CALL_KEY, ["place"]).where(
        "result IS DISTINCT FROM place"
    )
    top_level_messages = union_all(metadata.where(F.col("call_id").isNull()), unlinked)
    udf_input = F.struct(
        "place.turn",
        "place.role",
        "call_id",
        F.expr("result IS NOT NULL AS is_repeat"),
        "calls",
        "others",
    )
    uses_tools = F.expr(
        "calls IS NOT NULL OR call_id IS NOT NULL OR place.role = 'tool'"
    )
    with_call_order = (
        lookup_join(
            top_level_messages, _group_calls_by_message(calls, links), ["place"]
        )
        .withColumn(
            "arranged",
            apply_arrow_udf(
                _arrange, F.when(uses_tools, udf_input), _CALL_ORDER_SCHEMA
            ),
        )
        .select("conv_id", "place", "arranged.*")
    )
    return _assemble_conversations(
        _assign_positions(stored(with_call_order), part_turns), keyed_messages
    )


def _with_message_keys(messages: DataFrame) -> DataFrame:
    """Add ``place``, the message's identifier and sort key, and ``call_id`` for tool results."""
    missing_cols = {
        name: F.lit(None)
        for name in ("tool_calls", "tool_call_id")
        if name not in messages.columns
    }
    conformed = messages.withColumns(missing_cols).to(
        StructType.fromDDL(_MESSAGE_SCHEMA)
    )
    digest = F.unhex(F.md5(F.to_json(F.struct("*"))))
    calls = F.coalesce(F.array_compact("tool_calls"), F.array().cast(TOOL_CALLS_SCHEMA))
    return conformed.select(
        "conv_id",
        F.struct("turn", "role", digest.alias("digest")).alias("place"),
        "text",
        calls.alias("tool_calls"),
        F.when(F.size(calls) == 0, F.col("tool_call_id")).alias("call_id"),
    )


def _validate_calls(metadata: DataFrame, tools: DataFrame) -> DataFrame:
    schemas = (
        tools.where("name IS NOT NULL")
        .groupBy("name")
        .agg(F.max("parameters").alias("parameters"))
    )
    calls = metadata.select(
        "conv_id", "place", F.posexplode("tool_calls").alias("call_no", "call")
    )
    with_schemas = salted_lookup_join(
        calls.select("*", "call.*").drop("call"), schemas, ["name"], ["place"]
    )
    validated = with_schemas.withColumn(
        "checked",
        apply_arrow_udf(
            _check, F.struct("arguments", "parameters"), _VALIDATION_SCHEMA
        ),
    )
    return validated.selectExpr(
        "conv_id", "place", "call_no", "id AS call_id", "checked.*"
    )


def _check(
    call: Mapping[str, str | None],
) -> tuple[list[str], list[tuple[str, str | None]]]:
    """Validate a call's arguments and return the call IDs they reference, along with any faults."""
    try:
        arguments, dependencies = parse_arguments(call["arguments"])
    except ValueError:
        return [], [("malformed_arguments", None)]
    if call["parameters"] is None:
        faults = [("unknown_tool", None)]
    else:
        try:
            errors = violations(arguments, parse_strict_json(call["parameters"]))
            faults = [
                ("invalid_arguments", _sanitize_surrogates(error)) for error in errors
            ]
        except (ValueError, TypeError, AttributeError, RecursionError, re.error):
            faults = [("broken_schema", None)]
    return list(map(_sanitize_surrogates, dependencies)), faults


def _sanitize_surrogates(text: str) -> str:
    """Escape lone surrogates, which JSON can represent but UTF-8 cannot."""
    return text.encode(errors="backslashreplace").decode()


def _join_calls_to_results(calls: DataFrame, results: DataFrame) -> DataFrame:
    """Return the first ``caller`` and ``result`` per call ID. Both sides are unique on the join key."""
    calls_with_id = calls.where(F.col("call_id").isNotNull())
    first_callers = calls_with_id.groupBy(*_CALL_KEY).agg(
        F.min(F.struct("place", "call_no")).alias("caller")
    )
    first_results = results.groupBy(*_CALL_KEY).agg(F.min("place").alias("result"))
    return lookup_join(first_callers.hint("shuffle_hash"), first_results, _CALL_KEY)


def _group_calls_by_message(calls: DataFrame, links: DataFrame) -> DataFrame:
    """Aggregate each message's ``calls`` with their results and cross-message dependencies (``others``)."""
    dependencies = calls.select("conv_id", "place", F.explode("needs").alias("call_id"))
    resolved = salted_lookup_join(
        dependencies, links.drop("result"), _CALL_KEY, ["place"], "inner"
    )
    dependency = F.struct("call_id", F.expr("caller.place < place AS is_earlier"))
    external_deps = (
        resolved.where("caller.place != place")
        .groupBy("place")
        .agg(F.collect_set(dependency).alias("others"))
    )

    is_first = F.col("caller").eqNullSafe(F.struct("place", "call_no"))
    link_cols = [
        is_first.alias("is_first"),
        F.when(is_first, F.col("result")).alias("result"),
    ]
    call = F.struct("call_no", "call_id", "needs", "faults", *link_cols)
    linked = salted_lookup_join(calls, links, _CALL_KEY, ["place"])
    return (
        linked.groupBy("place")
        .agg(F.collect_list(call).alias("calls"))
        .join(external_deps, "place", "left")
    )


def topological_order(
    dependencies: Sequence[Sequence[int]],
) -> tuple[list[int], list[int]]:
    """Return the topologically sorted nodes (ties by lowest index) and the nodes blocked by a cycle."""
    sorter = TopologicalSorter(dict(enumerate(dependencies)))
    ready = []
    order = []
    with suppress(CycleError):
        sorter.prepare()
    while True:
        for node in sorter.get_ready():
            heapq.heappush(ready, node)
        if not ready:
            return order, sorted(set(range(len(dependencies))) - set(order))
        order.append(heapq.heappop(ready))
        sorter.done(order[-1])


def _sort_calls(message: Mapping[str, Any]) -> list[dict]:
    """Sort a message's calls topologically and append any linking or dependency faults."""
    calls = sorted(message["calls"] or [], key=lambda call: call["call_no"])
    index_by_id = {
        call["call_id"]: call["call_no"] for call in calls if call["is_first"]
    }
    is_earlier = {dep["call_id"]: dep["is_earlier"] for dep in message["others"] or []}
    order, blocked = topological_order(
        [
            [index_by_id[dep_id] for dep_id in call["needs"] if dep_id in index_by_id]
            for call in calls
        ]
    )
    for call in calls:
        if not call["is_first"]:
            call["faults"].append(
                {"kind": "missing_id" if call["call_id"] is None else "repeated_id"}
            )
        elif call["result"] is None:
            call["faults"].append({"kind": "unanswered"})
        elif (
            None not in (turns := (call["result"]["turn"], message["turn"]))
            and turns[0] < turns[1]
        ):
            call["faults"].append({"kind": "early_result"})
        call["faults"] += [
            {
                "kind": (
                    "forward_reference" if dep_id in is_earlier else "unknown_reference"
                ),
                "detail": dep_id,
            }
            for dep_id in call["needs"]
            if dep_id not in index_by_id and not is_earlier.get(dep_id)
        ]
    for index in blocked:
        calls[index]["faults"].append({"kind": "cycle"})
    return [calls[index] for index in (*order, *blocked)]


def _arrange(message: Mapping[str, Any]) -> tuple[list[int], list[bytes], list[dict]]:
    """Return a message's call order, the digests of its linked results, and all faults."""
    calls = _sort_calls(message)
    turn = message["turn"]
    faults = [
        {"turn": turn, "call_id": call["call_id"], **fault}
        for call in calls
        for fault in call["faults"]
    ]
    if not calls:
        kind = "repeated_result" if message["is_repeat"] else "orphan_result"
        faults.append({"turn": turn, "call_id": message["call_id"], "kind": kind})
    results = [call["result"]["digest"] for call in calls if call["result"]]
    return [call["call_no"] for call in calls], results, faults


def _assign_positions(messages: DataFrame, part_turns: int) -> DataFrame:
    """Map each message ``digest`` to a ``part``. A result's ``step`` is its offset from its call's ``position``."""
    numbered = (
        build_sequences(messages, ["conv_id"], ["place"])
        .running({"position": ("sum", F.lit(1))})
        .rows
    )
    digests = F.array_prepend(F.coalesce("results", F.array()), F.col("place.digest"))

    def build_entry(digest: Column, step: Column) -> Column:
        caller_cols = (
            F.when(step == 0, F.col(name)).alias(name)
            for name in ("call_order", "faults")
        )
        return F.struct(digest.alias("digest"), step.alias("step"), *caller_cols)

    part = F.floor((F.col("position") - 1) / part_turns).alias("part")
    return numbered.select(
        "conv_id", part, "position", F.inline(F.transform(digests, build_entry))
    )


def _render(message: Mapping[str, Any]) -> str:
    payload = {"content": message["text"], "role": message["role"]}
    if message["tool_calls"]:
        payload["tool_calls"] = [
            message["tool_calls"][index] for index in message["call_order"]
        ]
        for call in payload["tool_calls"]:
            with suppress(ValueError):
                call["arguments"], _ = parse_arguments(call["arguments"])
    elif message["call_id"] is not None or message["role"] == "tool":
        payload["tool_call_id"] = message["call_id"]
    return canonical(payload)


def _assemble_conversations(
    positions: DataFrame, keyed_messages: DataFrame
) -> DataFrame:
    body = F.struct("place.role", "text", "tool_calls", "call_id")
    bodies = keyed_messages.groupBy("place.digest").agg(F.first(body).alias("body"))
    rendered = apply_arrow_udf(
        _render, F.col("body").withField("call_order", F.col("call_order")), "string"
    )
    messages = positions.join(bodies.hint("merge"), "digest").withColumn(
        "json", rendered
    )
    parts = messages.groupBy("conv_id", "part").agg(
        F.sort_array(
            F.collect_list(F.struct("position", "step", "json", "faults"))
        ).alias("messages"),
        F.count("*").alias("n_messages"),
        F.coalesce(F.sum(F.array_size("call_order")), F.lit(0)).alias("n_calls"),
        F.count_if(F.col("step") > 0).alias("n_linked"),
    )
    faults = F.flatten(F.array_compact("messages.faults"))
    record = F.concat(
        F.lit('{"messages":['), F.array_join("messages.json", ","), F.lit("]}")
    )
    output_cols = {"is_valid": F.size(faults) == 0, "faults": faults, "json": record}
    return parts.withColumns(output_cols).drop("messages")
