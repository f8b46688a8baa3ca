"""Reassemble multiline CSV records (those with quoted line breaks) of any length.

Spark's ``multiLine`` option reads each file in a single task, because parsing a line depends on whether it
starts inside quotes. This module tracks each slice of a file under both initial quote states, then resolves
the actual state from one summary row per slice. The two usually converge after a slice's first quoted field,
and from there on records are merged map-side. Only the lines of the remaining records are shuffled.
"""

import sys
from collections.abc import Collection, Iterator, Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    coalesce,
    col,
    collect_list,
    concat,
    count_if,
    explode,
    expr,
    lag,
    last,
    lit,
    max_by,
    rtrim,
    sort_array,
    split,
    struct,
    when,
)

from toolscape.functions.csv_fields import ends_inside_quotes
from toolscape.functions.numeric import in_integers
from toolscape.operators.columns import union_all
from toolscape.operators.joins import lookup_join
from toolscape.operators.ranking import max_before, with_running
from toolscape.sources.lines import (
    PER_FILE_HEADROOM,
    POSITION_COLUMNS,
    scan_lines,
    with_serial_number,
)
from toolscape.sources.scratch import materialize

_FILE_ID = "xxhash64(_file)"
_INITIAL_QUOTE_STATES = {"_from_outside": False, "_from_inside": True}

# Pickle the executor-side helpers by value, so executors do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def scan_records(path: str, multiline_files_df: DataFrame) -> DataFrame:
    """Scan like ``scan_input``, but merge each record into its first line and leave its continuation lines empty.

    Quotes are tracked only for files in ``multiline_files_df`` (columns ``_file`` and ``line_count``). If a quote is
    still open at end of file, its record is truncated within its first slice and so is rejected as badly quoted.
    """
    spark = multiline_files_df.sparkSession
    line_counts = dict(multiline_files_df.selectExpr(_FILE_ID, "line_count").collect())
    single_line_df = scan_lines(spark.read, path).filter(
        ~in_integers(_FILE_ID, line_counts)
    )
    return with_serial_number(single_line_df).unionByName(
        _merge_multiline_records(_scan_with_line_endings(spark, path, line_counts))
    )


def _scan_with_line_endings(
    spark: SparkSession, path: str, line_counts: dict[int, int]
) -> DataFrame:
    """Read lines with their endings. Each file is split on its dominant separator (LF or CR), then on the other."""

    def scan_files(
        separator: str, other_separator: str, file_ids: Collection[int]
    ) -> DataFrame:
        terminated = concat("line_text", lit(separator))
        lines = when(
            terminated.contains(other_separator),
            split(terminated, r"(?<=\n|\r(?!\n))(?!\z)"),
        ).otherwise(array(terminated))
        selected_df = scan_lines(spark.read, path, separator).filter(
            in_integers(_FILE_ID, file_ids)
        )
        return selected_df.withColumn("line_text", explode(lines))

    # Skip oversized lines when counting, so that a file with no LF is not loaded as a single line.
    probe_df = scan_lines(
        spark.read.option("mapreduce.input.linerecordreader.line.maxlength", 2**20),
        path,
        "\n",
    )
    lf_counts = (
        probe_df.filter(in_integers(_FILE_ID, line_counts))
        .groupBy(expr(_FILE_ID))
        .count()
        .collect()
    )
    lf_file_ids = {
        file_id
        for file_id, lf_count in lf_counts
        if 2 * lf_count >= line_counts[file_id]
    }
    return with_serial_number(
        scan_files("\n", "\r", lf_file_ids).union(
            scan_files("\r", "\n", line_counts.keys() - lf_file_ids)
        )
    )


def _merge_multiline_records(lines_df: DataFrame) -> DataFrame:
    text = col("line_text")
    slice_keys = ["_file", "_slice"]
    transitions_df = lines_df.select(
        *POSITION_COLUMNS,
        text,
        ends_inside_quotes(text).alias("_from_outside"),
        ends_inside_quotes(concat(lit('"'), text)).alias("_from_inside"),
    )
    fields = [
        *transitions_df.dtypes,
        *((f"_was{state}", "boolean") for state in _INITIAL_QUOTE_STATES),
        ("_first", "bigint"),
    ]
    tracked_df = transitions_df.mapInArrow(
        _track_quotes_in_batches, ", ".join(map(" ".join, fields))
    )
    tracked_df = materialize(tracked_df, dense=True).withColumn(
        "_slice", struct("_block", "_first")
    )
    end_states_df = tracked_df.groupBy(*slice_keys).agg(
        *(max_by(state, "_serial").alias(state) for state in _INITIAL_QUOTE_STATES)
    )
    start_states_df = _propagate_quote_state(
        end_states_df, ["_file"], "_slice"
    ).selectExpr(
        *slice_keys,
        "_was_from_outside AS _entered",
        "first(_from_outside) OVER (PARTITION BY _file ORDER BY _slice DESC) AS _file_ends_open",
    )
    resolved_df = lookup_join(
        tracked_df, start_states_df, slice_keys, headroom=PER_FILE_HEADROOM
    ).selectExpr(
        *POSITION_COLUMNS,
        "line_text",
        "_file_ends_open",
        "IF(_entered, _was_from_inside, _was_from_outside) AS _continues",
        "IF(_entered, _from_inside, _from_outside) AS _runs_on",
    )
    text_or_empty = expr("IF(_continues, '', line_text)")
    passthrough_df = resolved_df.filter("_continues OR NOT _runs_on").withColumn(
        "line_text", text_or_empty
    )
    fragments_df = materialize(
        resolved_df.filter("(_continues OR _runs_on) AND line_text != ''")
    )
    records_df = union_all([passthrough_df, _merge_record_fragments(fragments_df)])
    return records_df.select(
        *POSITION_COLUMNS, rtrim(text, lit("\r\n")).alias("line_text")
    )


def _track_quotes_in_batches(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Track quote state per slice, where a slice is the rows of one Arrow batch that belong to the same block."""
    for batch in filter(len, batches):
        block_changed = pc.or_(
            *(
                pc.not_equal(batch[name][1:], batch[name][:-1])
                for name in ("_file", "_block")
            )
        )
        boundaries = np.flatnonzero(block_changed.to_numpy(zero_copy_only=False)) + 1
        for start, end in pairwise([0, *boundaries, len(batch)]):
            yield _track_quotes_in_slice(batch[start:end])


def _track_quotes_in_slice(lines: pa.RecordBatch) -> pa.RecordBatch:
    """Apply the logic of ``_propagate_quote_state`` within one slice.

    If a line continues a record under both initial states, its text is merged into the preceding line.
    """
    from_outside, from_inside = (
        lines[state].to_numpy(zero_copy_only=False) for state in _INITIAL_QUOTE_STATES
    )
    indices = np.arange(len(lines) + 1)
    toggled = np.logical_xor.accumulate(from_outside & ~from_inside)
    last_reset_idx = np.maximum.accumulate(
        np.where(from_outside == from_inside, indices[:-1], -1)
    )
    reset_state = (from_outside ^ toggled)[last_reset_idx]
    states_after = {
        state: np.where(last_reset_idx < 0, initial, reset_state) ^ toggled
        for state, initial in _INITIAL_QUOTE_STATES.items()
    }
    states_before = {
        f"_was{state}": np.append(initial, states_after[state][:-1])
        for state, initial in _INITIAL_QUOTE_STATES.items()
    }

    fragment_starts = np.append(
        np.flatnonzero(~np.logical_and(*states_before.values())), len(lines)
    )
    offsets = fragment_starts[np.searchsorted(fragment_starts, indices)]
    text = lines["line_text"]
    return pa.record_batch(
        {
            **{name: lines[name] for name in POSITION_COLUMNS},
            "line_text": pc.binary_join(
                pa.LargeListArray.from_arrays(offsets, text), pa.scalar("", text.type)
            ),
            **{
                state: ends_inside[offsets[1:] - 1]
                for state, ends_inside in states_after.items()
            },
            **states_before,
            "_first": pa.repeat(lines["_serial"][0], len(lines)),
        }
    )


def _propagate_quote_state(
    transitions_df: DataFrame, partition_by: Sequence[str], order_by: str
) -> DataFrame:
    """Compute the running quote state. Each input row says whether it ends inside quotes for either initial state.

    A transition preserves the state, toggles it, or resets it to a fixed value. The running state is therefore
    the last reset value, inverted once per toggle since. ``_was_*`` hold the states before each transition.
    """
    window = Window.partitionBy(*partition_by).orderBy(order_by)
    from_outside = col("_from_outside")
    from_inside = col("_from_inside")
    toggled = col("_flipped")
    reset_state = last(
        when(from_outside == from_inside, from_outside != toggled), ignorenulls=True
    ).over(window)
    return (
        transitions_df.withColumn(
            "_flipped", count_if(from_outside & ~from_inside).over(window) % 2 == 1
        )
        .withColumns(
            {
                state: coalesce(reset_state, lit(initial)) != toggled
                for state, initial in _INITIAL_QUOTE_STATES.items()
            }
        )
        .withColumns(
            {
                f"_was{state}": lag(state, 1, initial).over(window)
                for state, initial in _INITIAL_QUOTE_STATES.items()
            }
        )
    )


def _merge_record_fragments(fragments_df: DataFrame) -> DataFrame:
    """Concatenate fragments into one row per record, at the position of the record's first line."""
    record_start = when(~col("_continues"), struct("_block", "_serial"))
    keyed_df = with_running(
        fragments_df, ["_file"], ["_block", "_serial"], _record=max_before(record_start)
    )
    keyed_df = keyed_df.withColumn("_record", coalesce(record_start, "_record"))
    unterminated_df = (
        keyed_df.filter("_file_ends_open")
        .groupBy("_file")
        .agg(F.max("_record").alias("_record"))
    )
    mergeable_df = lookup_join(
        keyed_df,
        unterminated_df.withColumn("_continues", lit(True)),
        ["_file", "_record", "_continues"],
        "anti",
    )
    sorted_fragments = sort_array(
        collect_list(struct("_block", "_serial", "line_text"))
    )
    merged_df = mergeable_df.groupBy("_file", "_record").agg(
        array_join(sorted_fragments["line_text"], "").alias("line_text")
    )
    return merged_df.select("_file", "_record.*", "line_text")
