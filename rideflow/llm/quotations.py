"""Convert email- and forum-style threads with quoted replies into chats without the quotes.

Reply links are inferred by hashing quoted passages and joining them to the message where they
first appeared. Everything runs in the JVM, and no task has to hold an entire conversation.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    array_prepend,
    array_union,
    btrim,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    dense_rank,
    explode,
    first,
    get,
    isnull,
    length,
    lit,
    lower,
    posexplode,
    regexp_count,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    replace,
    size,
    sort_array,
    split,
    struct,
    when,
    xxhash64,
)

from rideflow.llm.corpus import sanitized_text
from rideflow.llm.thread_order import with_reading_order
from rideflow.operators.joins import lookup_join
from rideflow.sources.scratch import stored

# Inside a fenced code block, a leading ">" is a prompt, not a quote marker.
_FENCED_CODE = r"^```(?s:.*?)^```"
_QUOTE_MARKERS = r"(?:[ \t]*+>)++"
_ATTRIBUTION = r"^[^>\n].*(?:wrote|writes|said):\s*\n"

# Match a quote block with its attribution line, and consecutive lines with identical markers.
_QUOTE = rf"(?md)({_FENCED_CODE})|(?:{_ATTRIBUTION})?(?:^{_QUOTE_MARKERS}.*+\n?)++"
_SAME_DEPTH_QUOTE = (
    rf"(?md){_FENCED_CODE}|^(({_QUOTE_MARKERS}).*+(?:\n\2(?![ \t]*+>).*+)*+)"
)

# A line with no letters or digits, such as an emoji.
_SYMBOL_ONLY_LINE = r"(?md)^[^\p{L}\p{N}\n]++$"


def order_chats_by_reply(messages: DataFrame, min_characters: int = 12) -> DataFrame:
    """Return one row per message (``conv_id``, ``turn``, ``role``, ``text``), with quotes stripped.

    ``position`` orders a conversation so that each message is followed by its replies, ``depth``
    is the number of ancestors, and ``chat`` is the text with role markup. ``reply_to`` is the
    position of the parent message, and ``link`` records how the parent was inferred:

    - ``quote``: the parent is the source of most text quoted at the outermost matched level.
    - ``nested``: another message quotes this one, and quotes the parent one level deeper.
    - ``previous``: no quote identifies a parent, so it defaults to the previous message.

    Passages are lines and sentences. Matching ignores case, whitespace and punctuation, except in
    symbol-only lines. A passage with fewer than ``min_characters`` alphanumeric characters may
    match by chance, so it only links as a full line found in exactly one earlier message. If it is
    found in several, matching does not fall back to a deeper quote level. Ties go to the later
    message. Quotes of later messages or other conversations create no link, but are still stripped.

    Null text is treated as empty, a null role is marked up as ``unknown``, and rows with a null
    ``conv_id`` form one conversation. Null turns sort last, and equal turns sort by a hash of role
    and text. Identical rows are deduplicated and counted in ``copies``. Other columns are ignored.
    """
    turn = col("turn").cast("long")
    content_hash = xxhash64(isnull("role"), "role", sanitized_text())
    # Match the key's type as read back from Parquet, or the join would reshuffle the texts.
    key = struct(turn.isNull(), turn, content_hash).cast(
        "struct<last boolean, turn long, hash long>"
    )
    keyed_messages = messages.select(
        # Wrap the ID in a struct to make the join key null-safe.
        struct("conv_id").alias("thread"),
        key.alias("key"),
        "role",
        sanitized_text().alias("text"),
    )
    positions = with_reading_order(
        stored(_with_quoted_originals(keyed_messages, min_characters))
    )
    texts = keyed_messages.groupBy("thread", "key").agg(
        count("*").alias("copies"),
        first("role").alias("role"),
        first(strip_quotes(col("text"))).alias("text"),
    )
    nesting_depth = col("nested")
    link_type = when(nesting_depth == 0, "quote").when(nesting_depth > 0, "nested")
    return texts.join(positions, ["thread", "key"]).select(
        "thread.conv_id",
        "position",
        "depth",
        "reply_to",
        link_type.when(col("position") > 0, "previous").alias("link"),
        "key.turn",
        "copies",
        "role",
        "text",
        format_chat_turn(col("role"), col("text")).alias("chat"),
    )


def strip_quotes(text: Column) -> Column:
    """Remove quoted lines, their attribution lines, and leading and trailing whitespace."""
    return btrim(regexp_replace(text, _QUOTE, "$1"), lit(" \t\r\n"))


def format_chat_turn(role: Column, text: Column) -> Column:
    """Format one chat turn, escaping embedded special tokens so they cannot end the turn."""
    role = coalesce(role, lit("unknown"))
    role, text = (replace(part, lit("<|"), lit("< |")) for part in (role, text))
    return concat(lit("<|"), role, lit("|>\n"), text, lit("<|end|>\n"))


def _explode_passages(texts: DataFrame, min_characters: int) -> DataFrame:
    """Explode ``text`` into one row per ``passage`` hash, with the passage's ``length``.

    Lines match quotes without sentence punctuation; sentences match quotes that were rewrapped.
    """
    other_cols = [column for column in texts.columns if column != "text"]
    normalized_text = lower(regexp_replace("text", r"[^\p{L}\p{N}.!?\n]+", ""))
    lines = split(regexp_replace("text", r"[.!?]", ""), r"\n")
    sentences = split(regexp_replace("text", r"\n(?!\n)", ""), r"[.!?\n]")
    symbol_lines = array_join(
        regexp_extract_all("text", lit(_SYMBOL_ONLY_LINE), 0), "\n"
    )
    symbol_lines = split(regexp_replace(symbol_lines, r"[\h\r]+", ""), r"\n")
    # array_union preserves order, so lines come before sentences.
    passages = posexplode(array_union("lines", sentences)).alias("number", "text")
    min_length = when(col("number") < col("line_count"), 1).otherwise(min_characters)
    return (
        texts.withColumns({"text": normalized_text, "signs": symbol_lines})
        .withColumn("lines", array_union(lines, "signs"))
        .withColumn("line_count", size("lines"))
        .select(*other_cols, "line_count", passages)
        .withColumns({"passage": xxhash64("text"), "length": length("text")})
        .filter(col("length") >= min_length)
        .select(*other_cols, "passage", "length")
    )


def _first_occurrences(passages: DataFrame) -> DataFrame:
    """Return the first (``original``) and any second (``repeat``) message per thread and passage."""
    # Spark also applies the rank limit before the shuffle, so common lines do not cause skew.
    rank = dense_rank().over(Window.partitionBy("thread", "passage").orderBy("key"))
    return (
        passages.withColumn("rank", rank)
        .filter(col("rank") <= 2)
        .groupBy("thread", "passage")
        .agg(
            F.min("key").alias("original"),
            F.min(when(col("rank") == 2, col("key"))).alias("repeat"),
        )
    )


def _with_quoted_originals(messages: DataFrame, min_characters: int) -> DataFrame:
    """Return each message's ``key``, its parent (``original``) if any, and the ``nested`` depth."""
    unquoted = messages.select("thread", "key", strip_quotes(col("text")).alias("text"))
    originals = _first_occurrences(_explode_passages(unquoted, min_characters))

    blocks = explode(regexp_extract_all("text", lit(_SAME_DEPTH_QUOTE), 1))
    quoted = messages.withColumn("block", blocks).select(
        "thread",
        "key",
        regexp_count(regexp_extract("block", _QUOTE_MARKERS, 0), lit(">")).alias(
            "level"
        ),
        regexp_replace("block", f"(?md)^{_QUOTE_MARKERS}", "").alias("text"),
    )
    is_ambiguous = (col("length") < min_characters) & (col("repeat") < col("key"))
    # Null out ambiguous matches instead of dropping them, so their quote level is not skipped.
    masked_cols = {
        c: when(is_ambiguous, None).otherwise(col(c)) for c in ("original", "length")
    }
    sources = (
        lookup_join(
            _explode_passages(quoted, min_characters),
            originals,
            ["thread", "passage"],
            "inner",
        )
        .filter(col("original") < col("key"))
        .withColumns(masked_cols)
        .groupBy("thread", "key", "level", "original")
        .agg(F.sum("length").alias("length"))
        .groupBy("thread", "key", "level")
        .agg(F.max(struct("length", "original"))["original"].alias("original"))
        .groupBy("thread", "key")
        .agg(sort_array(collect_list(struct("level", "original"))).alias("levels"))
    )

    # A message replies to its first-level quote's source, which replies to the second level's.
    child_key = get(array_prepend("levels.original", col("key")), "nested")
    links = (
        sources.select("*", posexplode("levels.original").alias("nested", "original"))
        .select("thread", child_key.alias("key"), "original", "nested")
        .filter(col("original") < col("key"))
    )
    return (
        links.unionByName(messages.select("thread", "key"), allowMissingColumns=True)
        .groupBy("thread", "key")
        .agg(F.max(struct(-col("nested"), "original", "nested")).alias("best"))
        .select("thread", "key", "best.original", "best.nested")
    )
