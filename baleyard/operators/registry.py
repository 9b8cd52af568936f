"""Replay launches in chronological order, updating the schema registry as they publish.

Launches can affect each other only through the table schemas of one experiment in one bucket,
so each such *scope* is replayed independently. A very large scope is split into slices that are
replayed in parallel, each from an estimate of its initial registry state. The estimates are
then recomputed from what earlier slices published, until they reach a fixed point. The first
slice's initial state is known, so this always converges to the exact result, and since
publications are rare it usually takes two or three iterations.
"""

from collections.abc import Iterable, Iterator
from dataclasses import replace
from functools import cache

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from baleyard.functions.arrow import extend_schema
from baleyard.functions.schema_documents import (
    field_types,
    read_table_schema,
    build_table_columns,
)
from baleyard.operators.gate import DECISIONS, TABLE_KEY, compiled_bodies
from baleyard.operators.joins import latest_per_key, union_all
from baleyard.operators.launches import LAUNCH_ORDER
from baleyard.operators.sequences import SLICE, Slices, build_sequences
from baleyard.sinks.objects import write_documents
from baleyard.storage import Folder
from baleyard.workspace import materialize

_SCOPE_KEY = ["bucket", "scope"]
_TABLE_SLICE_KEY = [*_SCOPE_KEY, SLICE, "table_object"]
_OUTCOME_SCHEMA = "verdict string, decision string, revision bigint"


def initial_registry(table_schemas: DataFrame) -> DataFrame:
    """Build the registry state before any launch, in the format used throughout this module."""
    return table_schemas.selectExpr(
        "bucket",
        "name AS table_object",
        "body",
        "0L AS n_published",
        "bigint(NULL) AS last_launch_id",
        "updated_at",
    )


def _compare_schemas(
    new_fields: dict | None, old_fields: dict | None, table_exists: bool
) -> str:
    if new_fields is None:
        return "invalid"
    if old_fields is None:
        return "compare_error" if table_exists else "not_found"
    if any(
        old_fields.get(path, field_type) != field_type
        for path, field_type in new_fields.items()
    ):
        return "type_mismatch"
    if new_fields.keys() - old_fields.keys():
        return "new_fields"
    return "only_in_old" if len(old_fields) > len(new_fields) else "match"


def _replay_slice(
    proposals: Iterable[tuple], side_inputs: list[dict]
) -> Iterator[tuple]:
    """Replay one slice. ``side_inputs`` holds each schema's fields and each table's initial state."""
    fields_by_id = {
        row["body_id"]: row["fields"] and dict(row["fields"]) for row in side_inputs
    }
    table_states = {
        row["table_object"]: (row["body_id"], row["revision"]) for row in side_inputs
    }

    @cache
    def get_verdict(proposed_id: str | None, current_id: str | None) -> str:
        return _compare_schemas(
            fields_by_id[proposed_id], fields_by_id[current_id], current_id is not None
        )

    refused_launch_id = None
    for launch_id, table, proposed_id, can_upload in proposals:
        if launch_id == refused_launch_id:
            yield None, None, None
            continue
        current_id, revision = table_states[table]
        verdict = get_verdict(proposed_id, current_id)
        decision = DECISIONS.get((verdict, can_upload), "refuse")
        if decision == "publish":
            table_states[table] = proposed_id, revision + 1
        elif decision == "refuse":
            refused_launch_id = launch_id
        yield verdict, decision, table_states[table][1]


def _replay_slices(launches: pa.Table, slices: Slices) -> pa.Table:
    proposals = launches.select(
        ["launch_id", "table_object", "body_id", "upload_schema"]
    )
    outcomes = (
        outcome
        for row_range, side_inputs in slices
        for outcome in _replay_slice(
            zip(*proposals[row_range].to_pydict().values()), side_inputs
        )
    )
    for name, values in zip(("verdict", "decision", "revision"), zip(*outcomes)):
        launches = launches.append_column(name, pa.array(values))
    return launches.filter(launches["verdict"].is_valid())


def _derive_slice_start_states(
    outcomes: DataFrame, base_states: DataFrame
) -> DataFrame:
    """Derive each table's state at the start of each slice from the ``outcomes`` of earlier slices."""
    publications = (
        outcomes.where("decision = 'publish'")
        .groupBy(*_TABLE_SLICE_KEY)
        .agg(
            F.max_by("body_id", "revision").alias("last_id"),
            F.count("*").alias("count"),
        )
    )
    prior_slices = (
        Window.partitionBy(*TABLE_KEY)
        .orderBy(SLICE)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    return base_states.join(publications, _TABLE_SLICE_KEY, "left").select(
        *_TABLE_SLICE_KEY,
        F.coalesce(
            F.last("last_id", ignorenulls=True).over(prior_slices), "body_id"
        ).alias("body_id"),
        (
            F.col("revision") + F.coalesce(F.sum("count").over(prior_slices), F.lit(0))
        ).alias("revision"),
    )


def replay_launches(
    candidates: DataFrame, schemas: DataFrame, registry: DataFrame
) -> DataFrame:
    """Evaluate ``filter_gate_candidates`` rows in time order, against the registry as of each launch.

    A publication takes effect immediately. A refusal aborts its launch, whose remaining datatypes
    are omitted. Adds ``verdict``, ``decision`` and ``revision``, the table's running publication count.
    """
    scope = F.regexp_extract("table_object", r"(?s)\A.*?/tables/[^/]*/", 0)
    scoped = materialize(candidates.withColumn("scope", scope))
    launches = build_sequences(scoped, _SCOPE_KEY, LAUNCH_ORDER, for_python=True)
    # Add position to the sort order only after slicing, so that no launch is split across slices.
    launches = replace(launches, order=[*LAUNCH_ORDER, "position"])

    registry = registry.withColumn(
        "body_id", F.concat(F.lit("published "), F.sha2("body", 256))
    )
    published_schemas = registry.select("body_id", "body").distinct()
    all_schemas = union_all(
        published_schemas.select(
            "body_id", read_table_schema(F.col("body"))["columns"].alias("columns")
        ),
        schemas.select(
            "body_id", build_table_columns(F.col("columns")).alias("columns")
        ),
    )
    fields = all_schemas.select(
        "body_id", field_types(F.col("columns")).alias("fields")
    )
    proposals = launches.rows.select(*_SCOPE_KEY, SLICE, "body_id").distinct()
    base_states = (
        launches.rows.select(*_TABLE_SLICE_KEY)
        .distinct()
        .join(registry, TABLE_KEY, "left")
        .select(
            *_TABLE_SLICE_KEY,
            "body_id",
            F.coalesce("n_published", F.lit(0)).alias("revision"),
        )
    )

    output_schema = extend_schema(launches.rows.schema, _OUTCOME_SCHEMA)
    start_states = base_states
    while True:
        side_inputs = union_all(start_states, proposals).join(fields, "body_id", "left")
        outcomes = materialize(
            launches.map_slices(side_inputs, _replay_slices, output_schema)
        )
        if not launches.is_cut:
            break
        previous_states = start_states
        start_states = materialize(_derive_slice_start_states(outcomes, base_states))
        if start_states.subtract(previous_states).isEmpty():
            break
    return outcomes.drop("scope", SLICE)


def latest_publications(outcomes: DataFrame, schemas: DataFrame) -> DataFrame:
    """Return the latest publication in ``outcomes`` for each table, with its schema ``body``."""
    publications = outcomes.where("decision = 'publish'")
    return latest_per_key(publications, TABLE_KEY, LAUNCH_ORDER).join(
        compiled_bodies(schemas), "body_id"
    )


def upsert_publications(registry: DataFrame, publications: DataFrame) -> DataFrame:
    """Upsert a replay's ``latest_publications`` into the registry."""
    updates = publications.selectExpr(
        *TABLE_KEY,
        "body",
        "revision AS n_published",
        "launch_id AS last_launch_id",
        "started_at AS updated_at",
    )
    return latest_per_key(registry.unionByName(updates), TABLE_KEY, ["n_published"])


def write_table_schemas(tables: DataFrame, store: Folder) -> None:
    """Write each row's ``body`` to ``<bucket>/<table_object>`` in ``store``."""
    write_documents(tables.withColumn("name", F.concat_ws("/", *TABLE_KEY)), store)
