"""Chat formatting with prefix-target expansion, using only built-in Spark functions.

Each assistant turn becomes a separate training example: all preceding turns form the context, and the loss mask
covers only the reply. A turn is rendered as ``<|im_start|>role``, a newline, the text, ``<|im_end|>`` and a
trailing newline.
"""

import re

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_compact,
    array_join,
    col,
    collect_list,
    concat,
    explode,
    inline,
    isnull,
    lit,
    regexp_replace,
    sequence,
    size,
    sort_array,
    split,
    struct,
    substr,
    transform,
    url_decode,
    url_encode,
    when,
)

from kelpline.llm.expressions import null_to_empty

TURN_START = "<|im_start|>"
TURN_END = "<|im_end|>\n"

# Output size is quadratic in conversation length, so long conversations are expanded in slices of this many turns.
TURNS_PER_TASK = 128


def escape(text: Column) -> Column:
    r"""Insert a backslash into every '<|' to prevent special token injection.

    Sequences that already have backslashes there get one more, so escaping is reversible. Other text is unchanged.
    """
    return regexp_replace(text, r"<(\\*+)\|", r"<\\$1|")


def unescape(text: Column) -> Column:
    """Remove the backslashes added by ``escape``."""
    return regexp_replace(text, r"<\\(\\*+)\|", r"<$1|")


def _render_turn(turn: Column) -> Column:
    return concat(
        lit(TURN_START),
        url_encode(turn["role"]),
        lit("\n"),
        escape(turn["text"]),
        lit(TURN_END),
    )


def _split_long_conversations(conversations: DataFrame) -> DataFrame:
    """Split conversations into rows that each expand ``turns`` from index ``first``. Only long ones are reshuffled."""
    first_turn = col("first")
    length = size("turns")
    starts = explode(sequence(lit(0), length - 1, lit(TURNS_PER_TASK)))
    short_df = conversations.filter(length <= TURNS_PER_TASK).select(
        "*", length.alias("length"), lit(0).alias("first")
    )
    long_df = conversations.filter(length > TURNS_PER_TASK).select(
        "*", length.alias("length"), starts.alias("first")
    )
    num_partitions = int(
        conversations.sparkSession.conf.get("spark.sql.shuffle.partitions")
    )
    long_df = long_df.withColumn(
        "turns", F.slice("turns", 1, first_turn + TURNS_PER_TASK)
    )
    return short_df.unionByName(
        long_df.repartition(num_partitions, "conv_id", first_turn)
    )


def expand_examples(
    turns: DataFrame, target_role: str = "assistant", keep_unanswered: bool = False
) -> DataFrame:
    """Expand (conv_id, turn, role, text) rows into one training example per turn of the target role.

    Each example has ``conv_id``, ``n_turns``, the formatted ``text`` of those turns, and a loss mask spanning
    ``loss_length`` code points from the zero-based ``loss_start``. ``is_whole`` flags the example that contains
    the entire conversation. With ``keep_unanswered``, a conversation that ends with another role also gets such
    an example, with an empty mask, so no turn is dropped.

    Only turns are shuffled. Examples are then rendered one at a time, with long conversations split across
    tasks. Each example includes its full context, so a conversation must fit in one row; text is never truncated.

    Null texts and roles are treated as empty. Null turn numbers sort last, and ties are broken by role and text.
    Duplicate rows count as separate turns. Rows with a null conv_id form one conversation. Other columns are
    ignored, and empty input returns no rows.
    """
    role = null_to_empty("role").alias("role")
    text = null_to_empty("text").alias("text")
    sorted_turns = sort_array(
        collect_list(struct(isnull("turn").alias("is_unnumbered"), "turn", role, text))
    )
    conversations = _split_long_conversations(
        turns.groupBy("conv_id").agg(sorted_turns.alias("turns"))
    )

    def build_example_metadata(index: Column) -> Column:
        turn = col("turns")[index]
        is_target = turn["role"] == target_role
        is_last = index == col("length") - 1
        loss_length = when(is_target, F.length(escape(turn["text"]))).otherwise(0)
        metadata = struct(
            (index + 1).alias("n_turns"),
            loss_length.alias("loss_length"),
            is_last.alias("is_whole"),
        )
        return when(is_target | is_last & lit(keep_unanswered), metadata)

    example_metadata = array_compact(
        transform(sequence("first", size("turns") - 1), build_example_metadata)
    )
    rendered = conversations.withColumn("rendered", transform("turns", _render_turn))
    examples = rendered.select("conv_id", "rendered", inline(example_metadata))
    examples = examples.withColumn(
        "text", array_join(F.slice("rendered", 1, col("n_turns")), "")
    )
    loss_start = F.length("text") - len(TURN_END) - col("loss_length")
    return examples.select(
        "conv_id",
        "n_turns",
        "text",
        loss_start.alias("loss_start"),
        "loss_length",
        "is_whole",
    )


def parse_turns(text: Column | str) -> Column:
    """Parse a formatted example back into an array of (role, text) structs."""

    def parse_turn(turn: Column) -> Column:
        parts = split(substr(turn, lit(len(TURN_START) + 1)), "\n", 2)
        return struct(
            url_decode(parts[0]).alias("role"), unescape(parts[1]).alias("text")
        )

    return transform(
        F.filter(split(text, re.escape(TURN_END)), lambda turn: turn != ""), parse_turn
    )


def extract_target_text() -> Column:
    """Return the unescaped text covered by the loss mask, for a DataFrame of examples."""
    return unescape(substr("text", col("loss_start") + 1, "loss_length"))
