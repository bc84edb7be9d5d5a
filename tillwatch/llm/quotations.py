"""Chat formatting for email and forum archives, where reply relationships must be inferred from quoted text.

Each message is split into its unquoted text and the sentences it quotes at each ``>`` level. Full quoted
passages, or individual sentences as a fallback, are joined to their source messages on a hash of the normalized
text. The resulting reply links are used to thread the messages into conversations, with quotes removed.
"""

import re
from itertools import groupby

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_type

from tillwatch.llm import arrays
from tillwatch.llm.frames import (
    broadcast_if_small,
    apply_text_udf,
    materialize,
    text_or_empty,
)
from tillwatch.operators.dedup import first_per_group
from tillwatch.operators.skew import OrderedSlices, join_null_safe

_QUOTE_MARKS = re.compile(r"(?:[ \t]*>)*")
_ATTRIBUTION_SUFFIXES = ("wrote:", "writes:", "schrieb:", "a écrit :", "escribió:")
_SENTENCE_END = r"[.!?][\s\v\pZ]|[。！？]|\n[\s\v\pZ]*\n"

_BLOCK_TYPE = pa.struct(
    {"number": pa.int64(), "level": pa.int32(), "text": pa.string()}
)
_PASSAGE_TYPE = pa.struct(
    {"level": pa.int32(), "hash": pa.int64(), "letters": pa.int32()}
)

# Sentences are grouped into unquoted (own), quoted at the shallowest level (shallow) and nested deeper (deep).
_PARSED_MESSAGE_TYPE = pa.struct(
    {"body": pa.string()}
    | dict.fromkeys(["own", "shallow", "deep"], pa.list_(_PASSAGE_TYPE))
)


def thread_messages(messages: DataFrame) -> DataFrame:
    """Thread messages (``conv_id``, ``turn``, ``role``, ``text``) by quoted text; return one row per distinct message.

    Quotes are matched within a ``conv_id``, such as a mailing list or forum, and ``turn`` is the send
    order. A message's parent is the earlier message it quotes at the shallowest level. Candidates whose
    sentences exactly match the quoted ones rank first, especially if their own quotes match the reply's
    next quote level. Candidates are then ranked by the amount of text quoted, then by recency.

    The first reply to a message continues its conversation. A later reply, or a message with no matched
    quotes, starts a new one. Quote-only replies cannot be quoted themselves, so they do not end a
    conversation: it continues through them to the first reply with unquoted text.

    The result has ``conv_id``, ``conversation`` (which identifies the root message), a zero-based
    ``position``, ``turn``, ``reply_to_turn``, ``role``, and ``text`` with quotes and attribution lines removed.

    A null ``conv_id`` is a valid group key, null text is treated as empty, and null turns sort first.
    Rows are deduplicated, and distinct messages with the same turn are ordered by hash. Other columns
    are ignored. No stage collects an entire ``conv_id`` into a single task.
    """
    digest = F.xxhash64(F.col("role").isNull(), "role", text_or_empty())
    message_key = F.struct("conv_id", "turn", digest.alias("digest")).alias("message")
    parsed = messages.select(
        message_key,
        "role",
        apply_text_udf(_parse_messages, from_arrow_type(_PARSED_MESSAGE_TYPE)).alias(
            "parsed"
        ),
    )
    parsed = materialize(parsed.select("message", "role", "parsed.*"))

    replies = _find_reply_links(parsed)
    chain_roots = _find_chain_roots(_find_continuations(parsed, replies))
    return (
        first_per_group(parsed.select("message", "role", "body"), ["message"], ["role"])
        .join(replies, "message", "left")
        .join(chain_roots, "message", "left")
        .select(
            F.col("message.conv_id"),
            F.coalesce("ancestor", "message")
            .dropFields("conv_id")
            .alias("conversation"),
            F.coalesce("steps", F.lit(0)).alias("position"),
            F.col("message.turn"),
            F.col("original.turn").alias("reply_to_turn"),
            "role",
            F.col("body").alias("text"),
        )
    )


def format_chats(
    threaded: DataFrame, template: str = "<|%s|>\n%s\n", part_messages: int = 64
) -> DataFrame:
    """Render the conversations from ``thread_messages`` as text, formatting each role and message with ``template``.

    Long conversations are split into rows of at most ``part_messages`` messages, numbered by ``part``.
    Returns ``conv_id``, ``first_turn``, ``part``, ``turns`` and ``chat``. A null role is rendered as ``unknown``.
    """
    line = F.format_string(
        template, F.coalesce("role", F.lit("unknown")), "text"
    ).alias("line")
    parts = threaded.groupBy(
        "conv_id",
        "conversation",
        F.floor(F.col("position") / part_messages).alias("part"),
    )
    return parts.agg(
        F.sort_array(F.collect_list(F.struct("position", "turn", line))).alias(
            "messages"
        )
    ).select(
        "conv_id",
        F.col("conversation.turn").alias("first_turn"),
        "part",
        F.col("messages.turn").alias("turns"),
        F.array_join("messages.line", "").alias("chat"),
    )


def split_quote_blocks(text: str) -> list[tuple[int, str]]:
    """Group consecutive lines by quote level, stripping quote markers and attribution lines before deeper blocks."""
    prefixed_lines = (
        (_QUOTE_MARKS.match(line)[0], line)
        for line in text.replace("\r\n", "\n").split("\n")
    )
    blocks = [
        (level, "\n".join(line[len(prefix) :] for prefix, line in lines).rstrip())
        for level, lines in groupby(prefixed_lines, key=lambda pair: pair[0].count(">"))
    ]
    next_levels = [level for level, _ in blocks[1:]] + [0]
    return [
        (
            level,
            (
                block.rpartition("\n")[0].rstrip()
                if next_level > level and block.endswith(_ATTRIBUTION_SUFFIXES)
                else block
            ),
        )
        for (level, block), next_level in zip(blocks, next_levels)
    ]


def _parse_messages(texts: pa.Array) -> pa.StructArray:
    messages = [split_quote_blocks(text) for text in texts.to_pylist()]
    bodies = [
        "\n".join(
            block.lstrip("\n") for level, block in message if level == 0 and block
        )
        for message in messages
    ]
    blocks = [
        (row_id, level, block.casefold())
        for row_id, message in enumerate(messages)
        for level, block in message
    ]
    passages = _hash_sentences(
        pa.Table.from_struct_array(pa.array(blocks, _BLOCK_TYPE))
    )

    row_ids = passages["number"].to_numpy()
    levels = passages["level"].to_numpy()
    min_quote_levels = np.full(len(texts), np.iinfo(levels.dtype).max)
    np.minimum.at(min_quote_levels, row_ids[levels > 0], levels[levels > 0])
    structs = pa.StructArray.from_arrays(
        [passages[name].combine_chunks() for name in _PASSAGE_TYPE.names],
        _PASSAGE_TYPE.names,
    )
    sentence_lists = [
        arrays.list_array(
            structs.filter(mask),
            np.searchsorted(row_ids[mask], np.arange(len(texts) + 1)),
        )
        for mask in (
            levels == 0,
            levels == min_quote_levels[row_ids],
            levels > min_quote_levels[row_ids],
        )
    ]
    return pa.StructArray.from_arrays(
        [pa.array(bodies, pa.string()), *sentence_lists], _PARSED_MESSAGE_TYPE.names
    )


def _hash_sentences(blocks: pa.Table) -> pa.Table:
    """Return ``hash`` and ``letters`` for each distinct sentence per ``number`` and ``level``, sorted by ``number``.

    Sentences are normalized to letters and digits, so a rewrapped or retyped quote has the same hash.
    """
    sentence_lists = pc.split_pattern_regex(
        blocks["text"].combine_chunks(), _SENTENCE_END
    )
    data, offsets = arrays.flatten_bytes(arrays.fold(sentence_lists.flatten()))
    alnum_indices = np.flatnonzero(arrays.ALPHANUMERIC.take(data))
    data = data.take(alnum_indices)
    offsets = np.searchsorted(alnum_indices, offsets)
    hashes = arrays.span_hashes(data, offsets[:-1], offsets[1:]).view(np.int64)
    # Count characters by skipping UTF-8 continuation bytes.
    lengths = arrays.segment_sums(data & 0xC0 != 0x80, offsets).astype(np.int32)
    sentences = blocks.drop_columns("text").take(pc.list_parent_indices(sentence_lists))
    sentences = (
        sentences.append_column("hash", [hashes])
        .append_column("letters", [lengths])
        .filter(lengths > 0)
    )
    return (
        sentences.group_by(sentences.column_names, use_threads=False)
        .aggregate([])
        .sort_by("number")
    )


def _find_reply_links(parsed: DataFrame) -> DataFrame:
    """Link each reply (``message``) to its parent (``original``).

    Each pass handles only the messages that are still unresolved, so nested quotes, which often
    repeat an entire thread, are exploded only when the shallowest level has no match.
    """
    direct_links, unresolved = _resolve(
        parsed, parsed.where(F.size("shallow") > 0).select("message", "shallow", "deep")
    )
    unresolved = unresolved.where(F.size("deep") > 0)
    if unresolved.isEmpty():
        return direct_links
    deep_matches = _join_latest_authors(
        unresolved.select("message", F.inline("deep")), _explode_authored_hashes(parsed)
    )
    promoted = unresolved.join(
        deep_matches.groupBy("message").agg(F.min("level").alias("level")), "message"
    ).select(
        "message",
        F.filter("deep", lambda sentence: sentence["level"] == F.col("level")).alias(
            "shallow"
        ),
        F.filter("deep", lambda sentence: sentence["level"] > F.col("level")).alias(
            "deep"
        ),
    )
    return direct_links.unionByName(_resolve(parsed, materialize(promoted))[0])


def _resolve(parsed: DataFrame, replies: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Match ``replies`` on their ``shallow`` sentences and return the reply links and the unmatched rows."""

    def filter_unmatched(df: DataFrame, links: DataFrame) -> DataFrame:
        unlinked = materialize(df.select("message").join(links, "message", "left_anti"))
        return (
            df.limit(0)
            if unlinked.isEmpty()
            else df.join(broadcast_if_small(unlinked), "message", "left_semi")
        )

    passage_links = materialize(_match_by_passage(parsed, replies))
    unmatched = filter_unmatched(replies, passage_links)
    if unmatched.isEmpty():
        return passage_links, unmatched
    unmatched = materialize(unmatched.dropDuplicates(["message"]))
    sentence_links = materialize(_match_by_sentences(parsed, unmatched))
    return passage_links.unionByName(sentence_links), filter_unmatched(
        unmatched, sentence_links
    )


def _match_by_passage(parsed: DataFrame, replies: DataFrame) -> DataFrame:
    """Link replies to the messages they quote in full, using nested quotes to disambiguate identical messages."""

    def build_join_keys(df: DataFrame, passage: Column, context: Column) -> DataFrame:
        passage_hash = F.xxhash64(F.sort_array(passage["hash"]))
        context_hash = F.when(
            F.size(context) > 0, F.xxhash64(passage_hash, F.sort_array(context["hash"]))
        )
        hashes = F.posexplode(F.array(passage_hash, context_hash)).alias(
            "strength", "hash"
        )
        return (
            df.where(F.size(passage) > 0)
            .select("message", hashes)
            .where(F.col("hash").isNotNull())
        )

    replies = replies.withColumn("next_level", F.array_min("deep.level"))
    quotes = build_join_keys(
        replies,
        F.col("shallow"),
        F.filter("deep", lambda x: x["level"] == F.col("next_level")),
    )
    matches = _join_latest_authors(
        quotes, build_join_keys(parsed, F.col("own"), F.col("shallow"))
    )
    return matches.groupBy("message").agg(
        F.max_by("original", "strength").alias("original")
    )


def _match_by_sentences(parsed: DataFrame, replies: DataFrame) -> DataFrame:
    """Link each reply to the earlier message matching the most characters of ``shallow``, breaking ties by recency.

    The latest source of each sentence is scored first, and is selected if it contains them all. Otherwise, another
    candidate must reach the best score so far, which it cannot do using only the most frequent sentences whose
    total length is below that score. So only the rarer sentences are joined to all their sources (prefix filtering).
    """
    authored = materialize(_explode_authored_hashes(parsed).distinct())
    matches = materialize(
        _join_latest_authors(replies.select("message", F.inline("shallow")), authored)
    )
    sources = authored.withColumnRenamed("message", "original")

    def select_best_match(candidates: DataFrame) -> DataFrame:
        pairs = candidates.select("message", "original").distinct()
        overlap = pairs.join(matches.drop("original"), "message").join(
            sources, ["original", "hash"], "left_semi"
        )
        scores = overlap.groupBy("message", "original").agg(
            F.sum("letters").alias("weight")
        )
        best = scores.groupBy("message").agg(
            F.max(F.struct("weight", "original")).alias("best")
        )
        return best.select("message", "best.*")

    initial_best = materialize(select_best_match(matches))
    window = Window.partitionBy("message")
    ambiguous = matches.join(initial_best.drop("original"), "message").withColumn(
        "total", F.sum("letters").over(window)
    )
    ambiguous = ambiguous.where(F.col("weight") < F.col("total")).select(
        "message", "hash", "letters", "weight"
    )
    keyed_sources = sources.withColumn("conv_id", F.col("original.conv_id"))
    hash_counts = materialize(keyed_sources.groupBy("conv_id", "hash").count())
    rare_quotes = (
        join_null_safe(
            ambiguous.withColumn("conv_id", F.col("message.conv_id")),
            hash_counts,
            ["conv_id", "hash"],
        ).withColumn(
            "reach", F.sum("letters").over(window.orderBy(F.desc("count"), "hash"))
        )
        # A candidate matching only the most frequent sentence cannot outrank that sentence's latest source either.
        .where(
            (F.col("reach") >= F.col("weight")) & (F.col("reach") > F.col("letters"))
        )
    )
    alternatives = join_null_safe(
        rare_quotes, keyed_sources, ["conv_id", "hash"]
    ).where(F.col("original") < F.col("message"))
    grouped_candidates = (
        select_best_match(alternatives).unionByName(initial_best).groupBy("message")
    )
    return grouped_candidates.agg(
        F.max(F.struct("weight", "original"))["original"].alias("original")
    )


def _explode_authored_hashes(parsed: DataFrame) -> DataFrame:
    return parsed.select("message", F.explode("own.hash").alias("hash"))


def _join_latest_authors(quotes: DataFrame, authored: DataFrame) -> DataFrame:
    """As-of join ``quotes`` to the latest earlier source (``original``) with the same ``hash`` and ``conv_id``.

    Unmatched rows are dropped. Both sides are sorted together in slices, so hot keys cause no join fan-out or skew.
    """
    source_events = authored.select("message", "hash", F.lit(True).alias("writes"))
    events = quotes.withColumn("writes", F.lit(False)).unionByName(
        source_events, allowMissingColumns=True
    )
    # A message's quotes sort before its unquoted text, which prevents self-matches.
    slices = OrderedSlices(
        events.select("*", "message.*").drop("message"),
        ["hash", "conv_id"],
        ["turn", "digest", "writes"],
    )
    message_key = F.struct("conv_id", "turn", "digest")
    latest_source = F.max(F.when(F.col("writes"), message_key))
    preceding_source = F.max("latest").over(
        slices.across.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        slices.rows_with(
            slices.summaries(latest_source.alias("latest")), carried=preceding_source
        )
        .withColumns(
            {
                "message": message_key,
                "original": F.coalesce(latest_source.over(slices.within), "carried"),
            }
        )
        .where(~F.col("writes") & F.col("original").isNotNull())
        .select(*quotes.columns, "original")
    )


def _find_continuations(parsed: DataFrame, replies: DataFrame) -> DataFrame:
    """Return each ``message`` that continues a conversation, with its predecessor as ``original``."""

    def get_first_replies(links: DataFrame) -> DataFrame:
        return links.groupBy("original").agg(F.min("message").alias("message"))

    quote_only = parsed.where(F.size("own") == 0).select("message")
    if quote_only.isEmpty():
        return get_first_replies(replies)
    first_with_text = materialize(
        get_first_replies(replies.join(quote_only, "message", "left_anti"))
    )
    empty_replies = replies.join(quote_only, "message", "left_semi").join(
        first_with_text.toDF("original", "limit"), "original", "left"
    )
    key_cols = ["message", F.xxhash64("original").alias("hash")]
    leading_empty = materialize(
        empty_replies.where(
            F.col("limit").isNull() | (F.col("message") < F.col("limit"))
        ).select(*key_cols)
    )
    sibling_links = _join_latest_authors(
        leading_empty.union(first_with_text.select(*key_cols)), leading_empty
    )
    return get_first_replies(replies).unionByName(sibling_links.drop("hash"))


def _find_chain_roots(links: DataFrame) -> DataFrame:
    """Return the chain root (``ancestor``) of each linked ``message`` and its distance from that root (``steps``).

    Uses pointer jumping: each iteration doubles the distance covered, so a million-message chain takes 20 iterations.
    """
    initial_pointers = links.selectExpr(
        "message", "original AS ancestor", "1L AS steps", "false AS done"
    )
    pointers = pending = materialize(initial_pointers)
    while not pending.isEmpty():
        ancestors = pointers.toDF(
            "ancestor", "further", "further_steps", "further_done"
        )
        updated = materialize(
            pending.join(ancestors, "ancestor", "left").select(
                "message",
                F.coalesce("further", "ancestor").alias("ancestor"),
                (F.col("steps") + F.zeroifnull("further_steps")).alias("steps"),
                F.coalesce("further_done", F.lit(True)).alias("done"),
            )
        )
        pointers = pointers.where("done").unionByName(updated)
        pending = updated.where("NOT done")
    return pointers.drop("done")
