"""Thread email and forum messages into conversations by quoted text, using only DataFrame functions.

Each message has a `message_id`, a `sent` timestamp or rank, a `role` and a `text`. There is no
reply-to field, so the parent is inferred by matching '>' quotes against the text of earlier messages.

`link_replies` and `build_conversations` handle edge cases the same way. Messages are ordered by `sent`,
then id, then content hash, with nulls first. Rows that match on all of these are deduplicated; rows that
share only an id are separate messages. Null text is treated as empty, and text is never truncated.
Messages are linked only within the same value of the optional `scope` column, with null treated as its
own value. Other columns are ignored, and empty input produces no rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_join,
    array_remove,
    btrim,
    coalesce,
    col,
    collect_list,
    desc,
    exists,
    explode,
    flatten,
    floor,
    format_string,
    inline,
    left,
    length,
    lit,
    lower,
    ltrim,
    monotonically_increasing_id,
    octet_length,
    regexp_replace,
    replace,
    sequence,
    shiftright,
    sort_array,
    split,
    struct,
    to_json,
    transform,
    translate,
    when,
    xxhash64,
)

from tripmart.llm.expressions import bind_once, split_array
from tripmart.llm.partitioning import salted_join
from tripmart.sources.scratch import materialize

# ChatML template for a single turn, formatted with its role and text.
CHAT_TURN_TEMPLATE = "<|im_start|>%s\n%s<|im_end|>\n"
UNKNOWN_ROLE = "unknown"

_ATTRIBUTION_PATTERN = r"(?m)^.* wrote:[ \t]*$(?=\s*^[ \t]*>)"
_PASSAGE_END_PATTERN = r"[.!?]\s|[。！？]|\n\n"
_NON_WORD_PATTERN = r"[\s\p{Z}\p{P}]+"

# monotonically_increasing_id stores the partition id from this bit up. In sorted data, it identifies a time range (epoch).
_EPOCH_SHIFT = 33


def split_quote_blocks(text: Column) -> Column:
    """Split a message into blocks of consecutive lines with the same quote `level`, stripping markers from `text`.

    Level 0 is the author's own text. Attribution lines that precede a quote, such as 'Ann wrote:', are blanked.
    """

    def parse_line(line: Column) -> Column:
        def build_line_struct(stripped: Column) -> Column:
            prefix = left(line, octet_length(line) - octet_length(stripped))
            level = length(translate(prefix, " \t", ""))
            return struct(
                level.alias("level"),
                when(prefix.contains(">"), stripped).otherwise(line).alias("text"),
            )

        return bind_once(ltrim(line, lit(" \t>")), build_line_struct)

    def build_block(run: Column) -> Column:
        lines = run["items"]
        return struct(
            lines[0]["level"].alias("level"),
            array_join(lines["text"], "\n").alias("text"),
        )

    unix_text = replace(coalesce(text, lit("")), lit("\r\n"), lit("\n"))
    lines = transform(
        split(regexp_replace(unix_text, _ATTRIBUTION_PATTERN, ""), "\n"), parse_line
    )
    return transform(
        split_array(lines, lambda line, next_line: line["level"] != next_line["level"]),
        build_block,
    )


def link_replies(messages: DataFrame, scope: str | None = None) -> DataFrame:
    """Return each message's `scope`, `message_id` and `parent_id`, with the match's `quote_level` and `quoted_chars`.

    Each quoted sentence is matched to the latest earlier message that contains it unquoted, ignoring case,
    punctuation and line breaks. Candidate parents are ranked by lowest quote level, then most quoted
    characters, then recency. If the true parent is missing, a nested quote therefore links to the next
    ancestor. Messages with no matching quotes get nulls.
    """
    parsed = _parse_messages(messages, scope)
    linked = parsed.join(
        _with_parent_ids(_find_parent_links(parsed), parsed), "position", "left"
    )
    return linked.select(
        "scope", "message_id", "parent_id", "quote_level", "quoted_chars"
    )


def build_conversations(
    messages: DataFrame,
    scope: str | None = None,
    turn_format: str = CHAT_TURN_TEMPLATE,
    turns_per_row: int = 256,
) -> DataFrame:
    """Link messages as in `link_replies` and format each reply chain as a chat with quotes removed.

    The first reply to a message continues its conversation. Each later reply starts a new one that
    `branches_from` that message, so every message belongs to exactly one conversation. Each row has `scope`,
    `conversation_id` (the first message's id), `turns` in reply order (`message_id`, `role` and `text`),
    and the formatted `chat`. Conversations longer than `turns_per_row` messages are split across
    rows, numbered by `part`. Null roles default to 'unknown'.
    """
    parsed = _parse_messages(messages, scope)
    links = _find_parent_links(parsed)
    chains = _resolve_chains(
        links.groupBy(col("parent").alias("head")).agg(
            F.min("position").alias("position")
        )
    )
    turn_index = coalesce("turn", lit(0))
    content = struct(
        "message_id", coalesce("role", lit(UNKNOWN_ROLE)).alias("role"), "text"
    ).alias("content")
    ordered_turns = sort_array(collect_list(struct(turn_index.alias("turn"), content)))[
        "content"
    ]
    parts = (
        parsed.join(chains, "position", "left")
        .groupBy(
            coalesce("head", "position").alias("position"),
            floor(turn_index / turns_per_row).alias("part"),
        )
        .agg(ordered_turns.alias("turns"))
    )
    formatted_turns = transform(
        "turns", lambda turn: format_string(turn_format, turn["role"], turn["text"])
    )
    return parts.join(
        _build_conversation_headers(parsed, links, chains, turns_per_row),
        ["position", "part"],
    ).select(
        "scope",
        col("message_id").alias("conversation_id"),
        col("parent_id").alias("branches_from"),
        "part",
        "turns",
        array_join(formatted_turns, "").alias("chat"),
    )


def _parse_messages(messages: DataFrame, scope: str | None) -> DataFrame:
    """Deduplicate messages and derive their chronological `position`, unquoted `text` and hashed `passages`."""
    scope_col = col(scope) if scope else lit(None).cast("string")
    messages = messages.select(
        scope_col.alias("scope"), "message_id", "sent", "role", "text"
    )
    sort_keys = ["sent", "message_id", "content_hash"]
    # Deduplicate first, since duplicates would all land in one range partition. Parse last, since sampling
    # the range boundaries evaluates the input a second time.
    numbered = (
        messages.distinct()
        .withColumn("content_hash", xxhash64(to_json(struct("scope", "role")), "text"))
        .repartitionByRange(*sort_keys)
        .sortWithinPartitions(*sort_keys)
        .withColumns(
            {
                "position": monotonically_increasing_id(),
                "blocks": split_quote_blocks(col("text")),
            }
        )
    )

    def extract_passages(block: Column) -> Column:
        def build_passage(sentence: Column) -> Column:
            digest = xxhash64("scope", sentence).alias("digest")
            char_count = length(sentence).alias("chars")
            return struct(digest, block["level"].alias("level"), char_count)

        sentences = split(lower(block["text"]), _PASSAGE_END_PATTERN)
        normalized = transform(
            sentences, lambda sentence: regexp_replace(sentence, _NON_WORD_PATTERN, "")
        )
        return transform(array_remove(array_distinct(normalized), ""), build_passage)

    unquoted_blocks = F.filter("blocks", lambda block: block["level"] == 0)
    unquoted_parts = array_remove(
        transform(unquoted_blocks, lambda block: btrim(block["text"], lit("\n"))), ""
    )
    has_quotes = exists("blocks", lambda block: block["level"] > 0)
    unquoted_text = when(has_quotes, array_join(unquoted_parts, "\n\n")).otherwise(
        coalesce("text", lit(""))
    )
    passages = flatten(transform("blocks", extract_passages)).alias("passages")
    parsed = numbered.select(
        "position", "scope", "message_id", "role", unquoted_text.alias("text"), passages
    )
    return materialize(parsed, "messages")


def _find_parent_links(parsed: DataFrame) -> DataFrame:
    """Find the `parent` of each `position` that has one, using an as-of join of quoted to unquoted passages.

    The join runs as a window partitioned by passage and epoch, seeded with the latest source message
    from earlier epochs. This avoids skew: no task receives every occurrence of a very common passage.
    """
    occurrences = parsed.select(
        "position",
        shiftright("position", _EPOCH_SHIFT).alias("epoch"),
        inline("passages"),
    )
    source_position = when(col("level") == 0, col("position"))
    prior_epochs_window = (
        Window.partitionBy("digest")
        .orderBy("epoch")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    prior_sources = (
        occurrences.groupBy("digest", "epoch")
        .agg(F.max(source_position).alias("last"))
        .select(
            "digest",
            "epoch",
            F.max("last").over(prior_epochs_window).alias("position"),
            lit(0).alias("level"),
        )
        .filter("position IS NOT NULL")
    )
    epoch_window = Window.partitionBy("digest", "epoch").orderBy(
        "position", desc("level")
    )
    candidates = (
        occurrences.unionByName(prior_sources, allowMissingColumns=True)
        .withColumn(
            "parent",
            F.max(source_position).over(
                epoch_window.rowsBetween(Window.unboundedPreceding, 0)
            ),
        )
        .filter("level > 0 AND parent IS NOT NULL")
        .groupBy("position", "level", "parent")
        .agg(F.sum("chars").alias("quoted_chars"))
    )
    best_match = F.max(
        struct((-col("level")).alias("nearness"), "quoted_chars", "parent")
    ).alias("best")
    level = (-col("best.nearness")).alias("quote_level")
    links = (
        candidates.groupBy("position")
        .agg(best_match)
        .select("position", "best.parent", level, "best.quoted_chars")
    )
    return materialize(links, "replies")


def _with_parent_ids(links: DataFrame, parsed: DataFrame) -> DataFrame:
    """Add `parent_id`, using a salted join to spread replies to a heavily quoted message across tasks."""
    parent_ids = parsed.selectExpr("position AS parent", "message_id AS parent_id")
    return salted_join(links, parent_ids, "parent", spread_by="position")


def _build_conversation_headers(
    parsed: DataFrame, links: DataFrame, chains: DataFrame, turns_per_row: int
) -> DataFrame:
    """Return each conversation's identifiers once per `part`, so the parts can be joined without reshuffling them."""
    last_turns = chains.groupBy(col("head").alias("position")).agg(
        F.max("turn").alias("last_turn")
    )
    branches = _with_parent_ids(links.join(chains, "position", "left_anti"), parsed)
    part_numbers = sequence(
        lit(0), floor(coalesce("last_turn", lit(0)) / turns_per_row)
    )
    return (
        parsed.join(chains, "position", "left_anti")
        .join(last_turns, "position", "left")
        .join(branches, "position", "left")
        .select(
            "position",
            "scope",
            "message_id",
            "parent_id",
            explode(part_numbers).alias("part"),
        )
    )


def _resolve_chains(predecessors: DataFrame) -> DataFrame:
    """Find the `turn` and chain `head` of each `position` by pointer doubling, in O(log n) iterations for n turns."""
    chains = materialize(
        predecessors.withColumns({"turn": lit(1).cast("long"), "done": lit(False)}),
        "chains",
    )
    while not (unresolved := chains.filter("NOT done")).isEmpty():
        next_hops = chains.select(
            col("position").alias("head"), struct("head", "turn", "done").alias("next")
        )
        updated = unresolved.join(next_hops, "head", "left").select(
            "position",
            coalesce("next.head", "head").alias("head"),
            (col("turn") + coalesce("next.turn", lit(0))).alias("turn"),
            coalesce("next.done", lit(True)).alias("done"),
        )
        chains = chains.filter("done").unionByName(materialize(updated, "chains"))
    return chains.drop("done")
