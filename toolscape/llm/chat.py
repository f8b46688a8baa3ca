"""Build training texts from chat logs, which may contain multiple snapshots of a growing conversation."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_append,
    array_join,
    coalesce,
    col,
    collect_set,
    concat,
    count,
    explode,
    expr,
    isnull,
    length,
    lit,
    sequence,
    size,
    sort_array,
    struct,
    transform,
    when,
    xxhash64,
    zeroifnull,
)

from toolscape.llm.documents import text_or_empty
from toolscape.operators.joins import filter_by_keys, lookup_join
from toolscape.operators.ranking import (
    RunningAggregate,
    Order,
    sum_before,
    with_running,
)
from toolscape.sources.scratch import Stored, materialize, store

_HASH_HALVES = ("high", "low")


@dataclass(frozen=True)
class ChatTemplate:
    """Delimiters around a turn's role and text. Defaults to ChatML."""

    before_role: str = "<|im_start|>"
    after_role: str = "\n"
    after_text: str = "<|im_end|>\n"


def format_chats(
    turns: DataFrame,
    template: ChatTemplate = ChatTemplate(),
    turns_per_part: int = 1000,
) -> DataFrame:
    """Render conversations from ``conv_id``, ``turn``, ``role`` and ``text``, dropping any that are a prefix of another.

    Returns ``conv_id``, ``part``, ``n_turns``, ``n_copies``, the rendered ``text``, and ``assistant_spans``
    (end-exclusive code point offsets of the assistant's messages). Conversations longer than ``turns_per_part``
    turns are split into parts to bound row size. Only built-in functions are used.

    Conversations are compared by their sequence of roles and full texts, ignoring turn numbers. Among
    duplicates, the lowest id is kept. Duplicate rows count once. Turns with the same number are ordered by
    content hash, and null turn numbers sort last. Null roles default to ``unknown`` and null texts to
    empty strings; rows with a null ``conv_id`` are dropped. Texts are not escaped. Extra
    columns are ignored, and empty input produces an empty result.
    """
    message = struct(
        "turn",
        coalesce("role", lit("unknown")).alias("role"),
        text_or_empty().alias("text"),
    )
    messages = turns.filter("conv_id IS NOT NULL").select(
        "conv_id", message.alias("said")
    )
    keyed_turns = messages.withColumn("entry", _turn_key(col("said")))
    long_conv_ids = store(
        keyed_turns.groupBy("conv_id").count().filter(col("count") > turns_per_part)
    )
    short_convs, long_convs = (
        lookup_join(keyed_turns, long_conv_ids, ["conv_id"], how)
        for how in ("anti", "semi")
    )
    prefixes = _prefix_hashes(
        short_convs.drop("said").repartition("conv_id"), _with_running_single_partition
    )
    if long_conv_ids.row_count:
        prefixes = prefixes.union(_prefix_hashes(long_convs, with_running))
    part = expr(f"prefix.position div {turns_per_part}")
    # Most turns are in the first part. Only later turns need to keep `entry` as a join key.
    stored_prefixes = materialize(
        prefixes.withColumn("entry", when(part > 0, col("entry")))
    )
    selected_parts = store(
        _maximal_conversations(stored_prefixes).select(
            "conv_id", explode(sequence(lit(0), part)).alias("part"), "n_copies"
        )
    )
    parts = _group_turns(short_convs, selected_parts, ["conv_id"])
    if long_conv_ids.row_count:
        part_lookup = stored_prefixes.filter(part > 0).select(
            "conv_id", "entry", part.alias("part")
        )
        turns_with_part = lookup_join(
            long_convs, part_lookup, ["conv_id", "entry"]
        ).withColumn("part", zeroifnull("part"))
        parts = parts.unionByName(
            _group_turns(turns_with_part, selected_parts, ["conv_id", "part"])
        )
    return _render(parts, template)


def _turn_key(message: Column) -> Column:
    """Build a key that sorts turns within a conversation and identifies their content by hash."""
    digests = (
        xxhash64(lit(half), message["role"], message["text"]).alias(half)
        for half in _HASH_HALVES
    )
    return struct(
        isnull(message["turn"]).alias("unnumbered"),
        message["turn"].alias("turn"),
        *digests,
    )


def _prefix_hashes(
    keyed_turns: DataFrame, add_running_sums: Callable[..., DataFrame]
) -> DataFrame:
    """Compute each distinct turn's ``prefix``: its 0-based ``position`` and a hash of the conversation through that turn.

    The rolling hash has two independent halves, each a cumulative sum of hashes of turn content and position.
    Because it is additive, the result is the same whether ``add_running_sums`` processes a conversation whole or in slices.
    """
    indexed_turns = add_running_sums(
        keyed_turns.select("conv_id", "entry").distinct(),
        ["conv_id"],
        ["entry"],
        position=sum_before(lit(1)),
    )
    terms = {
        half: xxhash64("position", f"entry.{half}").cast("decimal(20, 0)")
        for half in _HASH_HALVES
    }
    hash_sums = add_running_sums(
        indexed_turns,
        ["conv_id"],
        ["entry"],
        **{half: sum_before(term) for half, term in terms.items()},
    )
    prefix = struct(
        "position", *((col(half) + term).alias(half) for half, term in terms.items())
    )
    return hash_sums.select("conv_id", "entry", prefix.alias("prefix"))


def _with_running_single_partition(
    df: DataFrame, by: Sequence[str], order: Order, **sums: RunningAggregate
) -> DataFrame:
    """Add running sums for groups known to be small, avoiding the two shuffles in ``with_running``."""
    preceding_window = (
        Window.partitionBy(*by)
        .orderBy(*order)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    return df.withColumns(
        {
            name: zeroifnull(F.sum(agg.value).over(preceding_window))
            for name, agg in sums.items()
        }
    )


def _maximal_conversations(prefixes: DataFrame) -> DataFrame:
    """Return ``conv_id``, ``n_copies`` and the final ``prefix`` of each distinct conversation that no other extends.

    Both sides of the anti-join have one row per prefix, so a common opening message does not become a hot key.
    """
    final_prefixes = materialize(
        prefixes.groupBy("conv_id").agg(F.max("prefix").alias("prefix"))
    )
    # A prefix is extended if more conversations start with it than end at it.
    count_deltas = prefixes.selectExpr("prefix", "1 AS onward").union(
        final_prefixes.selectExpr("prefix", "-1")
    )
    extended_prefixes = (
        count_deltas.groupBy("prefix")
        .agg(F.sum("onward").alias("onward"))
        .filter("onward > 0")
    )
    distinct_convs = final_prefixes.groupBy("prefix").agg(
        F.min("conv_id").alias("conv_id"), count("*").alias("n_copies")
    )
    return distinct_convs.join(extended_prefixes, "prefix", "anti")


def _group_turns(
    messages: DataFrame, selected_parts: Stored, keys: list[str]
) -> DataFrame:
    """Collect the ordered ``turns`` of each selected part. The aggregation and join share one shuffle on ``keys``."""
    candidate_messages = (
        filter_by_keys(messages, selected_parts, keys)
        if selected_parts.is_small
        else messages
    )
    parts = candidate_messages.groupBy(*keys).agg(collect_set("said").alias("turns"))
    keyed_turns = transform(
        "turns",
        lambda message: struct(
            _turn_key(message).alias("entry"), message.alias("said")
        ),
    )
    joined = parts.join(
        selected_parts.rows.hint("broadcast" if selected_parts.is_small else "merge"),
        keys,
    )
    return joined.withColumn("turns", sort_array(keyed_turns)["said"])


def _render(parts: DataFrame, template: ChatTemplate) -> DataFrame:
    def render_without_suffix(turn: Column) -> Column:
        return concat(
            lit(template.before_role),
            turn["role"],
            lit(template.after_role),
            turn["text"],
        )

    def accumulate_spans(acc: Column, turn: Column) -> Column:
        end = acc["offset"] + length(render_without_suffix(turn))
        span = struct((end - length(turn["text"])).alias("start"), end.alias("end"))
        spans = when(
            turn["role"] == "assistant", array_append(acc["spans"], span)
        ).otherwise(acc["spans"])
        return struct(
            (end + len(template.after_text)).alias("offset"), spans.alias("spans")
        )

    initial_state = expr(
        "named_struct('offset', 0, 'spans', CAST(array() AS array<struct<start: int, `end`: int>>))"
    )
    text = concat(
        array_join(transform("turns", render_without_suffix), template.after_text),
        lit(template.after_text),
    )
    return parts.select(
        "conv_id",
        "part",
        size("turns").alias("n_turns"),
        "n_copies",
        text.alias("text"),
        aggregate("turns", initial_state, accumulate_spans)["spans"].alias(
            "assistant_spans"
        ),
    )
