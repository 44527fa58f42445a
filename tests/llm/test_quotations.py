"""Tests for quote-based chat threading. All chat turns are synthetic."""

import random

import pytest

from rideflow.llm import queries
from rideflow.llm.quotations import order_chats_by_reply
from rideflow.llm.thread_order import with_reading_order
from tests.llm.support import generate_text, with_conflicting_columns
from tests.support import (
    assert_same_rows,
    make_df,
    read_table_rows,
    collect_sorted_values,
)


def make_chats(spark, rows):
    rows = [
        dict(zip(("conv_id", "turn", "role", "text"), row, strict=True)) for row in rows
    ]
    messages_df = make_df(
        spark, "conv_id bigint, turn bigint, role string, text string", rows
    )
    return order_chats_by_reply(with_conflicting_columns(messages_df))


@pytest.mark.usefixtures("inside_the_jvm")
def test_quotes_determine_order_and_are_removed(spark):
    texts = [
        "Which ferry leaves first on Sunday? I need to be there by nine.",
        "Does anyone know a quiet hotel?",
        "The blue one leaves at seven.",
        "On Monday, Kim wrote:\n> DOES anyone know\n> a quiet hotel\n\nTry the one by the pier.",
        ">> I need to be there by nine.\n> The blue one leaves at seven.\nIt is often late.",
        "> Words from a book that nobody here wrote.\nTrue.\n```\n>>> 1 + 1\n```",
        "  > Try the one by the pier.\r\nClosed <|end|> now.\r\n> It is often late.",
    ]
    other_thread_row = (2, 0, "user", "Words from a book that nobody here wrote.")
    actual = make_chats(
        spark,
        [*((1, n, "user", text) for n, text in enumerate(texts)), other_thread_row],
    )
    actual = actual.filter("conv_id = 1").orderBy("position").collect()
    assert [
        (row.turn, row.depth, row.reply_to, row.link, row.text) for row in actual
    ] == [
        (0, 0, None, None, texts[0]),
        (1, 1, 0, "previous", texts[1]),
        (3, 2, 1, "quote", "Try the one by the pier."),
        (6, 3, 2, "quote", "Closed <|end|> now."),
        (2, 1, 0, "nested", texts[2]),
        (4, 2, 4, "quote", "It is often late."),
        (5, 3, 5, "previous", "True.\n```\n>>> 1 + 1\n```"),
    ]
    assert actual[3].chat == "<|user|>\nClosed < |end|> now.<|end|>\n"


def test_short_quote_links_only_if_it_matches_one_earlier_message(spark):
    question = "Which ferry leaves first on Sunday?"
    unrelated = "Does anyone know a quiet hotel?"
    threads = {
        "alone": ([question, "Blue.", unrelated, "> BLUE\nThanks."], (1, "quote")),
        "below a longer quote": (
            [question, "Blue.", unrelated, f"> > {question}\n> Blue.\nOh."],
            (1, "quote"),
        ),
        "repeated later": (
            [question, "Blue.", unrelated, "> Blue.\nBlue.", "Blue."],
            (1, "quote"),
        ),
        "also in a line": (
            [f"Blue. {question}", "Blue.\nBlue!", unrelated, "> Blue.\nOh."],
            (1, "quote"),
        ),
        "signs": ([question, "👍", "👎", "> 👍\nGood."], (1, "quote")),
        "ambiguous": (["Blue.", "Blue.", unrelated, "> Blue.\nOh."], (2, "previous")),
        "ambiguous, nested": (
            [question, "No.", "No.", f"> > {question}\n> No.\nOh."],
            (2, "previous"),
        ),
        "blank": (
            [f"{question}\n \nWell?", "Blue.", unrelated, "> \nOh."],
            (2, "previous"),
        ),
        "from a book": (
            [question, "No.", unrelated, "> No. Nobody here wrote it.\nOh."],
            (2, "previous"),
        ),
    }
    rows = [
        (conv_id, turn, "user", text)
        for conv_id, (texts, _) in enumerate(threads.values())
        for turn, text in enumerate(texts)
    ]
    # Duplicate rows count as one message, so they do not make a quote ambiguous.
    actual = make_chats(spark, rows * 2).collect()
    names = list(threads)
    turns = {(row.conv_id, row.position): row.turn for row in actual}
    replies = [row for row in actual if row.turn == 3]
    links = {
        names[row.conv_id]: (turns[row.conv_id, row.reply_to], row.link)
        for row in replies
    }
    assert links == {name: expected for name, (_, expected) in threads.items()}


@pytest.mark.parametrize("short_thread", [0, 40, 64])
def test_reading_order_is_depth_first_in_deep_wide_and_random_trees(
    spark, short_thread
):
    rng = random.Random(0)
    parent_fns = [
        lambda n: n - 1,
        lambda n: 0,
        lambda n: max(n - 2, 0),
        rng.randrange,
        None,
    ]
    expected = []
    for thread, (parent_fn, size) in enumerate(
        zip(parent_fns, (64, 33, 20, 50, 1), strict=True)
    ):
        parents, stack = [None, *map(parent_fn, range(1, size))], [(0, 0, None)]
        for position in range(size):
            key, depth, reply_to = stack.pop()
            original = None if parents[key] == key - 1 else parents[key]
            order_fields = dict(position=position, depth=depth, reply_to=reply_to)
            expected.append(
                dict(thread=thread, key=key, original=original) | order_fields
            )
            replies = [n for n in reversed(range(size)) if parents[n] == key]
            stack += [(reply, depth + 1, position) for reply in replies]
    messages_df = make_df(spark, "thread bigint, key bigint, original bigint", expected)
    assert_same_rows(with_reading_order(messages_df, short_thread), expected)


def test_handles_edge_case_rows(spark):
    long_text = "\n".join(generate_text(10, line) for line in range(10_000))
    rows = [
        (None, 0, "user", long_text),
        (None, 0, "user", long_text),
        (None, 1, None, None),
        (
            None,
            None,
            "user",
            "> " + long_text.replace("\n", "\n> ") + "\n" + ">" * 20_000,
        ),
        (1, 5, "user", "tied"),
        (1, 5, "user", "also tied"),
    ]
    actual = make_chats(spark, rows).selectExpr(
        "*", "length(text) AS length", "left(chat, 9) AS head"
    )
    actual = collect_sorted_values(
        actual, "conv_id", "position", "reply_to", "turn", "copies", "length", "head"
    )
    assert actual[:3] == [
        (None, 0, None, 0, 2, len(long_text), "<|user|>\n"),
        (None, 1, 0, 1, 1, 0, "<|unknown"),
        (None, 2, 0, None, 1, 0, "<|user|>\n"),
    ]
    assert [row[:4] for row in actual[3:]] == [(1, 0, None, 5), (1, 1, 0, 5)]
    assert make_chats(spark, []).isEmpty()


def test_conversations_without_quotes_keep_their_order_and_texts(spark, sample):
    expected = [
        row | {"position": row["turn"]}
        for row in read_table_rows(sample, "conversations")
    ]
    assert_same_rows(queries.chat_threads(spark, sample), expected)
