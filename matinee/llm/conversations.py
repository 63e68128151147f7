"""Detect faults in chat transcripts and repair them with a minimum-cost sequence of edits.

A conversation is well formed if it is empty, or consists of an optional system message followed by one or more
user/assistant pairs. Roles are identified by their first character. A message's fault is the first that applies:

- ``blank``: it contains only ASCII whitespace;
- ``duplicate``: an earlier message has the same role and text;
- ``truncated``: its last non-whitespace character is not one of ``.!?``.

The edits are **K**eep, **R**erole to user or assistant, **D**elete, and **I**nsert an empty user or assistant
message. Blank and duplicate messages must be deleted. The *audit* string lists the initials of the edits. Ties
between minimum-cost repairs go to the audit string that sorts first in ASCII order.

Messages are shuffled once and grouped into size-bounded *parts*; a typical conversation fits in one part. The
parts of a longer conversation are solved in separate tasks, which exchange only a few numbers per part.
"""

import hashlib
from collections.abc import Callable
from itertools import groupby

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

from matinee.kernels.arrays import (
    matrix_to_lists,
    lengths_to_offsets,
    flatten_lists,
    to_list_array,
    lists_to_matrix,
    to_numpy,
)
from matinee.llm.frames import limit_arrow_batch_size, sanitize_text
from matinee.llm.kernels import paths
from matinee.llm.kernels.paths import EditCosts
from matinee.llm.kernels.texts import batch_ranges_by_size
from matinee.operators import skew
from matinee.sources.scratch import materialize

FAULT_TYPES = ("blank", "duplicate", "truncated")
PART_BYTES = 2**20
# Fixed overhead added to each message's size, which bounds the number of messages per part.
MESSAGE_BYTES = 256
MESSAGE_BATCH_SIZE = 2**15

_COUNT_COLUMNS = ("gaps", *FAULT_TYPES, "illegal", "cost")
_SPEAKER_CODES = {"s": paths.SYSTEM, "u": paths.USER, "a": paths.ASSISTANT}


def _group_messages(
    df: DataFrame, hot_keys: skew.HotKeys, part_bytes: int
) -> DataFrame:
    """Number the messages, detect faults and group them into parts. Takes one shuffle if there are no hot keys."""
    running_sums = {
        "n_bytes": F.octet_length("role").cast("bigint")
        + F.octet_length("text")
        + MESSAGE_BYTES
    }
    numbered = skew.with_row_number(
        df,
        ["conv_id"],
        ["turn", "role", "text"],
        "position",
        "n_messages",
        running_sums,
        hot=hot_keys,
    )
    numbered = numbered.withColumn(
        "digest",
        F.unhex(F.sha2(F.concat_ws(":", F.length("role"), "role", "text"), 256)),
    )
    dedup_keys = ["conv_id", "digest"]
    numbered, hot_dedup_keys = (
        (materialize(numbered), None)
        if hot_keys
        else (numbered, skew.empty_hot_keys(*dedup_keys))
    )
    numbered = skew.with_group_stats(
        numbered, dedup_keys, {"first": F.min("position")}, hot_dedup_keys
    )

    last_char = F.right(F.rtrim("text", F.lit(" \t\n\x0b\x0c\r")), F.lit(1))
    fault = F.when(last_char == "", "blank").when(
        F.col("first") < F.col("position"), "duplicate"
    )
    message = F.struct(
        "position",
        "turn",
        "role",
        "text",
        fault.when(~last_char.isin(*".!?"), "truncated").alias("fault"),
    )
    parts = numbered.groupBy(
        "conv_id", F.expr(f"n_bytes div {part_bytes} AS stretch")
    ).agg(
        F.min("position").alias("part"),
        F.expr("count(*) = max(n_messages) AS whole"),
        F.expr("max(position) = max(n_messages) AS final"),
        F.sort_array(F.collect_list(message)).alias("messages"),
    )
    return parts.drop("stretch")


def _parts(messages: DataFrame, part_bytes: int) -> DataFrame:
    """Return ``conv_id, part, whole, final, messages``, where ``part`` is the position of the part's first message."""
    role = sanitize_text("role").alias("role")
    text = sanitize_text().alias("text")
    df = messages.select("conv_id", F.col("turn").cast("bigint"), role, text)
    hot_keys = skew.find_hot_keys(df, ["conv_id"])
    hot_df, cold_df = hot_keys.split(df) if hot_keys else (None, df)
    parts = _group_messages(cold_df, skew.empty_hot_keys("conv_id"), part_bytes)
    return materialize(
        parts.union(_group_messages(hot_df, hot_keys, part_bytes))
        if hot_keys
        else parts
    )


def _encode_speaker(role: Column) -> Column:
    cases = (
        F.when(role.startswith(initial), speaker)
        for initial, speaker in _SPEAKER_CODES.items()
    )
    return F.coalesce(*cases, F.lit(paths.NOBODY))


def _encode_condition(fault: Column) -> Column:
    return (
        F.when(fault.isNull(), paths.SOUND)
        .when(fault == "truncated", paths.TRUNCATED)
        .otherwise(paths.UNUSABLE)
    )


def _apply_solver_udf(
    result_type: str, solver: Callable, costs: EditCosts, *columns: str
) -> Column:
    """Apply ``solver`` to each part. Messages are sent to Python as role and fault codes only, without their text."""
    spark_type = DataType.fromDDL(result_type)
    batch_size = MESSAGE_BATCH_SIZE
    arrow_type = to_arrow_type(spark_type)

    def solve_parts(*arrays: pa.Array) -> pa.Array:
        results = []
        for start, end in batch_ranges_by_size(
            np.diff(flatten_lists(arrays[0])[0]), batch_size
        ):
            roles, conditions, *extra_args = (array[start:end] for array in arrays)
            (offsets, roles), conditions = flatten_lists(roles), conditions.flatten()
            results.append(
                solver(
                    paths.MessageRuns(
                        offsets, to_numpy(roles), to_numpy(conditions), costs
                    ),
                    *extra_args,
                )
            )
        return pa.concat_arrays(results).cast(arrow_type)

    roles = F.transform("messages.role", _encode_speaker)
    conditions = F.transform("messages.fault", _encode_condition)
    return F.arrow_udf(solve_parts, spark_type)(roles, conditions, *columns)


def _scan_conversation_parts(
    parts: DataFrame, input_col: str, output_ddl: str, scan_fn: Callable
) -> DataFrame:
    """Apply ``scan_fn`` to each conversation's small ``input_col`` values in part order, giving one value per part."""

    def scan_group(group: pa.Table) -> pa.Table:
        group = group.sort_by("part")
        return group.drop_columns(input_col).append_column(
            output_ddl.split()[0], scan_fn(group[input_col])
        )

    projected = parts.select("conv_id", "part", input_col)
    return projected.groupBy("conv_id").applyInArrow(
        scan_group, f"{projected.drop(input_col).schema.toDDL()}, {output_ddl}"
    )


def _join_part_values(parts: DataFrame, values: DataFrame) -> DataFrame:
    join_key = F.struct("conv_id", "part")
    return (
        parts.withColumn("key", join_key)
        .join(values.withColumn("key", join_key).drop("conv_id", "part"), "key")
        .drop("key")
    )


def _add_boundary_context(parts: DataFrame, costs: EditCosts) -> DataFrame:
    """Add the suffix costs (``onward``), preceding ``speaker`` and ``previous`` message to split conversations."""
    n_states = len(paths.STATES)

    def compute_transfer_costs(runs: paths.MessageRuns) -> pa.Array:
        return matrix_to_lists(runs.transfer_costs().reshape(-1, n_states**2))

    def scan_suffix_costs(transfer_costs: pa.Array) -> pa.Array:
        matrices = lists_to_matrix(transfer_costs, n_states**2).reshape(
            -1, n_states, n_states
        )
        return matrix_to_lists(paths.compute_suffix_costs(matrices, costs))

    def compute_last_speakers(
        runs: paths.MessageRuns, suffix_costs: pa.Array, is_final: pa.Array
    ) -> pa.Array:
        return matrix_to_lists(
            paths.ShortestPaths(
                runs, lists_to_matrix(suffix_costs, n_states), to_numpy(is_final)
            ).last_speakers()
        )

    def scan_preceding_speakers(last_speakers: pa.Array) -> pa.Array:
        return pa.array(
            paths.get_preceding_speakers(
                lists_to_matrix(last_speakers, n_states).astype(int)
            )
        )

    message_metadata = F.arrays_zip(
        *(F.col("messages")[name].alias(name) for name in ("turn", "role", "fault"))
    )
    metadata_df = parts.withColumn("messages", message_metadata)
    transfer_df = metadata_df.withColumn(
        "transfer", _apply_solver_udf("array<double>", compute_transfer_costs, costs)
    )
    metadata_df = materialize(
        _join_part_values(
            metadata_df,
            _scan_conversation_parts(
                transfer_df, "transfer", "onward array<double>", scan_suffix_costs
            ),
        )
    )
    last_speakers_df = metadata_df.withColumn(
        "outcome",
        _apply_solver_udf(
            "array<int>", compute_last_speakers, costs, "onward", "final"
        ),
    )
    previous_message = F.lag("ending").over(
        Window.partitionBy("conv_id").orderBy("part")
    )
    last_message = F.element_at("messages", -1).dropFields("fault")
    context_df = metadata_df.select(
        "conv_id", "part", "onward", last_message.alias("ending")
    )
    context_df = _join_part_values(
        context_df,
        _scan_conversation_parts(
            last_speakers_df, "outcome", "speaker int", scan_preceding_speakers
        ),
    )
    return _join_part_values(
        parts,
        materialize(context_df.withColumn("previous", previous_message).drop("ending")),
    )


def _solve_repairs(parts: DataFrame, costs: EditCosts) -> DataFrame:
    def compute_edit_steps(
        runs: paths.MessageRuns,
        suffix_costs: pa.Array,
        is_final: pa.Array,
        speakers: pa.Array,
    ) -> pa.Array:
        shortest_paths = paths.ShortestPaths(
            runs, lists_to_matrix(suffix_costs, len(paths.STATES)), to_numpy(is_final)
        )
        lengths, edits, message_indices, roles = shortest_paths.spell(
            to_numpy(speakers)
        )
        fields = [
            pa.array(paths.EDIT_CODES[edits].view("S1")),
            message_indices,
            roles == paths.USER,
        ]
        return to_list_array(
            lengths_to_offsets(lengths),
            pa.StructArray.from_arrays(fields, ["edit", "message", "to_user"]),
        )

    def apply_step(step: Column) -> Column:
        original = F.get("messages", F.when(step.edit != "I", step.message))
        role = (
            F.when(step.edit.isin("K", "D"), original.role)
            .when(step.to_user, "user")
            .otherwise("assistant")
        )
        fields = {
            "edit": step.edit,
            "turn": original.turn,
            "role": role,
            "text": F.coalesce(original.text, F.lit("")),
        }
        return F.struct(
            *(
                value.alias(name)
                for name, value in (fields | {"fault": original.fault}).items()
            )
        )

    def compute_edit_cost(edit: Column) -> Column:
        base_cost = (
            F.when(edit.edit == "R", costs.rerole)
            .when(edit.edit == "I", costs.insert)
            .otherwise(0)
        )
        truncation_penalty = F.when(
            edit.fault == "truncated", costs.truncated
        ).otherwise(0)
        return F.when(edit.edit == "D", costs.delete).otherwise(
            base_cost + truncation_penalty
        )

    def sum_array(values: Column) -> Column:
        return F.aggregate(
            values,
            F.lit(0).cast("bigint"),
            lambda acc, x: acc + F.zeroifnull(x.cast("bigint")),
        )

    def sum_adjacent_pairs(field: str, pair_fn: Callable) -> Column:
        values = F.col("messages")[field]
        return sum_array(
            F.zip_with(
                F.array_prepend(values, F.col("previous")[field]), values, pair_fn
            )
        )

    def is_illegal_transition(prev_role: Column, next_role: Column) -> Column:
        return ~F.concat(F.left(prev_role, F.lit(1)), F.left(next_role, F.lit(1))).isin(
            "su", "ua", "au"
        )

    step_type = "array<struct<edit: string, message: int, to_user: boolean>>"
    parts = parts.withColumn(
        "steps",
        _apply_solver_udf(
            step_type, compute_edit_steps, costs, "onward", "final", "speaker"
        ),
    )
    return parts.withColumn("edits", F.transform("steps", apply_step)).select(
        "conv_id",
        "part",
        "whole",
        sum_adjacent_pairs(
            "turn", lambda a, b: F.greatest(F.try_subtract(b, a) - 1, F.lit(0))
        ).alias("gaps"),
        *(
            sum_array(F.expr(f"transform(messages, m -> m.fault = '{fault}')")).alias(
                fault
            )
            for fault in FAULT_TYPES
        ),
        sum_adjacent_pairs("role", is_illegal_transition).alias("illegal"),
        sum_array(F.transform("edits", compute_edit_cost)).alias("cost"),
        "edits",
    )


def plan_repairs(
    messages: DataFrame, costs: EditCosts = EditCosts(), part_bytes: int = PART_BYTES
) -> DataFrame:
    """Plan the minimum-cost repair of ``conv_id, turn, role, text`` rows, returning one row per ``part``.

    ``edits`` lists the part's steps in order: the ``edit``, the ``turn`` and ``fault`` of the affected message, and
    the resulting ``role`` and ``text``. ``part_bytes`` controls the part size and does not affect the repairs.

    - Messages are ordered by turn (nulls first), with ties broken by role and then text.
    - A null role or text is treated as empty. All rows with a null ``conv_id`` form one conversation.
    - A repeated row is a duplicate of its first occurrence. Very long texts are compared and retained in full.
    - Empty input produces empty output. Other columns are ignored, regardless of their names.
    """
    if min(costs.rerole, costs.delete, costs.insert) < 1 or costs.truncated < 0:
        raise ValueError(
            f"every edit but keeping must cost at least 1, and no surcharge be negative; got {costs}"
        )
    parts = _parts(messages, part_bytes)
    default_context = {
        "onward": F.lit(paths.closing_costs(costs).tolist()),
        "speaker": F.lit(paths.NOBODY),
        "previous": F.lit(None).cast("struct<turn: bigint, role: string>"),
    }
    single_part_df = parts.where("whole").withColumns(default_context)
    multi_part_df = parts.where("NOT whole")
    return _solve_repairs(
        (
            single_part_df
            if multi_part_df.isEmpty()
            else single_part_df.unionByName(_add_boundary_context(multi_part_df, costs))
        ),
        costs,
    )


def _non_deleted_edits() -> Column:
    return F.filter("edits", lambda step: step.edit != "D")


def apply_repairs(plan: DataFrame) -> DataFrame:
    """Return the repaired messages: ``conv_id``, a consecutive zero-based ``turn``, ``role``, ``text`` and ``edit``."""
    retained = materialize(
        plan.select("conv_id", "part", "whole", _non_deleted_edits().alias("kept"))
    )
    preceding_window = (
        Window.partitionBy("conv_id")
        .orderBy("part")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    sizes = retained.where("NOT whole").select(
        "conv_id", "part", F.size("kept").alias("n")
    )
    offsets = sizes.select(
        "conv_id", "part", F.sum("n").over(preceding_window).alias("before")
    )
    with_offsets = retained.where("whole").unionByName(
        _join_part_values(retained.where("NOT whole"), offsets),
        allowMissingColumns=True,
    )
    steps = with_offsets.select("conv_id", "before", F.posexplode("kept"))
    return steps.selectExpr(
        "conv_id",
        "zeroifnull(before) + pos AS turn",
        "col.role",
        "col.text",
        "col.edit",
    )


def _compute_streaming_digests(parts: DataFrame) -> DataFrame:
    """Hash each conversation's ``transcript``. SHA-256 is sequential, so the parts are streamed in order."""

    def hash_transcripts(batches):
        rows = (
            row
            for batch in batches
            for row in zip(batch["conv_id"], batch["transcript"])
        )
        for _, group in groupby(rows, lambda row: row[0].as_py()):
            hasher = hashlib.sha256()
            for i, (conv_id, transcript) in enumerate(group):
                hasher.update(b"\n" * bool(i) + transcript.as_buffer())
            yield pa.record_batch(
                {
                    "conv_id": pa.repeat(conv_id, 1),
                    "repaired_sha256": [hasher.hexdigest()],
                }
            )

    limit_arrow_batch_size(parts.sparkSession)
    sorted_parts = (
        parts.where("transcript != ''")
        .repartition("conv_id")
        .sortWithinPartitions("conv_id", "part")
    )
    schema = f"{parts.select('conv_id').schema.toDDL()}, repaired_sha256 string"
    return sorted_parts.select("conv_id", "transcript").mapInArrow(
        hash_transcripts, schema
    )


def build_repair_report(
    plan: DataFrame, expected: DataFrame | None = None
) -> DataFrame:
    """Summarize :func:`plan_repairs` output with one row per ``conv_id`` in either ``plan`` or ``expected``.

    ``gaps`` counts skipped turn numbers; ``blank``, ``duplicate`` and ``truncated`` count faulty messages; and
    ``illegal`` counts invalid role transitions between adjacent messages. ``cost`` and ``audit`` describe the repair,
    and ``repaired_sha256`` is the digest of the result formatted as ``role:text`` lines. A conversation with no
    messages gets zero counts, an empty audit and the digest of the empty string.
    """
    lines = F.transform(
        _non_deleted_edits(),
        lambda message: F.concat_ws(":", message.role, message.text),
    )
    parts = plan.withColumns(
        {
            "audit": F.array_join("edits.edit", ""),
            "transcript": F.array_join(lines, "\n"),
        }
    )
    digest = F.when(F.col("whole"), F.sha2("transcript", 256))
    report_rows = parts.select(
        "conv_id", "part", *_COUNT_COLUMNS, "audit", digest.alias("repaired_sha256")
    )
    report_rows = report_rows.unionByName(
        _compute_streaming_digests(parts.where("NOT whole")), allowMissingColumns=True
    )
    if expected is not None:
        report_rows = report_rows.unionByName(
            expected.select("conv_id"), allowMissingColumns=True
        )
    audits = F.collect_list(F.when(F.isnotnull("part"), F.struct("part", "audit")))
    return report_rows.groupBy("conv_id").agg(
        *(F.zeroifnull(F.sum(name)).alias(name) for name in _COUNT_COLUMNS),
        F.array_join(F.sort_array(audits)["audit"], "").alias("audit"),
        F.coalesce(F.max("repaired_sha256"), F.sha2(F.lit(""), 256)).alias(
            "repaired_sha256"
        ),
    )
