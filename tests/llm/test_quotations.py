"""Tests for quote parsing, message threading and chat formatting. All messages are synthetic."""

import random

import pytest

from tests.llm.corpus import generate_text, with_conflicting_columns
from tillwatch.llm.quotations import format_chats, split_quote_blocks, thread_messages
from tillwatch.session import create_literal_df


def messages(spark, rows):
    return create_literal_df(
        spark, rows, "conv_id bigint, turn bigint, role string, text string"
    )


def collect_reply_links(spark, texts) -> list[int | None]:
    threaded_df = thread_messages(
        messages(spark, [(1, turn, "kim", text) for turn, text in enumerate(texts)])
    )
    return [
        row.reply_to_turn
        for row in sorted(threaded_df.select("turn", "reply_to_turn").collect())
    ]


def test_quote_levels_are_parsed():
    text = "Hi,\r\nOn Monday, Kim wrote:\n> Lee wrote:\n> > inner\n>> still inner\n  > outer\n\nSo 3 > 2, as I wrote:"
    blocks = [
        (level, block.split()) for level, block in split_quote_blocks(text) if block
    ]
    last_block = "So 3 > 2, as I wrote:".split()
    assert blocks == [
        (0, ["Hi,"]),
        (2, ["inner", "still", "inner"]),
        (1, ["outer"]),
        (0, last_block),
    ]


@pytest.mark.usefixtures("as_if_large")
def test_replies_are_linked_by_quoted_text(spark):
    long_text = generate_text(1, 20_000) + ". The very end."
    # Each case is (message, (parent turn, root turn, position, unquoted text or None if unchanged)).
    cases = [
        ((1, 0, "kim", "The build is red. Does anyone know why?"), (None, 0, 0, None)),
        ((1, 1, "lee", "Lunch is at noon."), (None, 1, 0, None)),
        (
            (1, 2, "max", "Kim wrote:\n> DOES anyone\n> know why\n\nA test hangs."),
            (0, 0, 1, "A test hangs."),
        ),
        (
            (1, 3, "kim", "Fixed.\n\n> > Does anyone know why?\n> A test hangs."),
            (2, 0, 2, "Fixed."),
        ),
        ((1, 4, "lee", "> The build is red.\nAgain?"), (0, 4, 0, "Again?")),
        (
            (1, 5, None, "> Lunch is at noon.\nGood.\n> Fixed.\nThanks."),
            (1, 1, 1, "Good.\nThanks."),
        ),
        (
            (1, 6, "max", "> Said only later.\n> Never said.\nOdd."),
            (None, 6, 0, "Odd."),
        ),
        ((1, 7, "max", "Said only later."), (None, 7, 0, None)),
        ((1, 7, "kim", None), (None, 7, 0, "")),
        (
            (1, 8, "lee", "> > A test hangs.\n> This one was lost.\nStill?"),
            (2, 8, 0, "Still?"),
        ),
        ((3, 0, "kim", "Die Straße ist zu。Wer weiß, warum？"), (None, 0, 0, None)),
        ((3, 1, "lee", "> „DIE STRASSE – IST ZU“\nSchnee."), (0, 0, 1, "Schnee.")),
        (
            (2, 9, "kim", "> Lunch is at noon.\nWrong list."),
            (None, 9, 0, "Wrong list."),
        ),
        ((None, None, "kim", long_text), (None, None, 0, None)),
        ((None, 1, "lee", "> The very end.\nAt last."), (None, None, 1, "At last.")),
    ]
    rows = [message for message, _ in cases]
    actual = thread_messages(
        with_conflicting_columns(
            messages(spark, rows[::-1] + rows[:3]), "message", "position"
        )
    ).collect()
    assert len(actual) == len(cases)
    assert {
        (row.conv_id, row.turn, row.role): (
            row.reply_to_turn,
            row.conversation.turn,
            row.position,
            row.text,
        )
        for row in actual
    } == {
        message[:3]: (*links, message[3] if unquoted is None else unquoted)
        for message, (*links, unquoted) in cases
    }


@pytest.mark.usefixtures("as_if_large")
def test_turns_with_identical_text_are_disambiguated(spark):
    texts = [
        "Is it red?",
        "> Is it red?\nYes.",
        "> > Is it red?\n> Yes.\nIs it big?",
        "> Is it big?\nYes.",
    ]
    texts += [
        "> > Is it big?\n> Yes.\nHow big?",
        "> > Is it red?\n> Yes.\nHow red?",
        "> Yes.\nGood.",
    ]
    assert collect_reply_links(spark, texts) == [None, 0, 1, 2, 3, 1, 3]


def test_long_shared_signature_does_not_cause_false_reply_links(spark):
    signature = "This message is meant only for those to whom it is addressed."
    texts = [f"{body} {signature}" for body in ("Hello.", "Noon? Or one?", "Bye.")]
    texts += [f"> {texts[1]}\nOne.", f"> Noon? {signature}\nToo early."]
    assert collect_reply_links(spark, texts) == [None, None, None, 1, 1]


@pytest.mark.usefixtures("as_if_large")
def test_reply_links_match_brute_force(spark):
    rng = random.Random(0)
    sentences = [f"{'a' * size}." for size in range(1, 13)]
    bodies, quotes = (
        [set(rng.sample(sentences, rng.randint(1, 4))) for _ in range(150)]
        for _ in range(2)
    )

    def find_parent_turn(turn: int) -> int | None:
        weights = [
            sum(len(sentence) - 1 for sentence in body & quotes[turn])
            for body in bodies[:turn]
        ]
        candidates = [
            (bodies[i] == quotes[turn], weight, i)
            for i, weight in enumerate(weights)
            if weight
        ]
        return max(candidates, default=[None])[-1]

    texts = [
        f"> {' '.join(sorted(quote))}\n{' '.join(sorted(body))}"
        for quote, body in zip(quotes, bodies)
    ]
    assert collect_reply_links(spark, texts) == [
        find_parent_turn(turn) for turn in range(len(texts))
    ]


def test_long_conversation_is_split_into_parts(spark):
    roles = ["user", None]
    rows = [
        (1, turn, roles[turn % 2], f"> Point {turn - 1}. Bye.\nPoint {turn}. Bye.")
        for turn in range(21)
    ]
    parts = sorted(
        format_chats(thread_messages(messages(spark, rows)), part_messages=10).collect()
    )
    assert [part.turns for part in parts] == [
        list(range(10)),
        list(range(10, 20)),
        [20],
    ]
    assert parts[0].chat.startswith(
        "<|user|>\nPoint 0. Bye.\n<|unknown|>\nPoint 1. Bye.\n<|user|>\n"
    )
    assert parts[2] == (1, 0, 2, [20], "<|user|>\nPoint 20. Bye.\n")


def test_empty_input_returns_no_rows(spark):
    assert format_chats(thread_messages(messages(spark, []))).collect() == []
