"""Tests for quote-based reply threading. All messages are synthetic."""

from jobloom.llm.quotations import format_conversations, link_replies
from tests.compare import collect_sorted_rows
from tests.llm.corpus import get_executed_plan, prose, with_conflicting_columns

QUESTION = "Shall we move the release to Friday?\nThe nightly build still fails on two machines."


def messages(spark, rows):
    return with_conflicting_columns(
        spark.createDataFrame(
            rows, "message_id long, sent_at long, role string, text string"
        )
    )


def make_ordered_messages(spark, texts):
    return messages(spark, [(n, n, "user", text) for n, text in enumerate(texts)])


def quote(text):
    return "> " + text.replace("\n", "\n> ")


def test_links_replies_to_parents_and_strips_quotes(spark):
    texts = [
        QUESTION,
        f"Friday suits me and the testers.\n\nOn Monday, Kim wrote:\n\n{quote(QUESTION)}",
        f"Then it is agreed by everyone.\n> Friday suits me and the testers.\n> Kim wrote:\n{quote(quote(QUESTION))}",
        ">SHALL we move the\r\n>release to Friday? The nightly build\r\n>still fails on two machines\r\nNo.",
        "Well.\n\n> The nightly build still fails on two machines.\n\nWhich two?",
        f"Late.\n> This message has never reached the archive.\n>{quote(QUESTION).replace(chr(10), chr(10) + '>')}",
        "As the poet wrote:\nunrelated a > b",
    ]
    turns_df = link_replies(make_ordered_messages(spark, texts))
    assert collect_sorted_rows(
        turns_df,
        "message_id",
        "thread_id",
        "turn",
        "parent_id",
        "quote_level",
        "depth",
        "content",
    ) == [
        (0, 0, 1, None, None, 0, QUESTION),
        (1, 0, 2, 0, 1, 1, "Friday suits me and the testers."),
        (2, 0, 6, 1, 1, 2, "Then it is agreed by everyone."),
        (3, 0, 3, 0, 1, 1, "No."),
        (4, 0, 4, 0, 1, 1, "Well.\n\nWhich two?"),
        (5, 0, 5, 0, 2, 1, "Late."),
        (6, 6, 1, None, None, 0, texts[6]),
    ]
    assert "Python" not in get_executed_plan(format_conversations(turns_df))


def test_quotes_below_divider_nest_like_prefixed_quotes(spark):
    divider = "\r\n\r\n-----Original Message-----\r\nFrom: Kim\r\nSent: Monday\r\nSubject: Release\r\n\r\n"
    reply = f"Friday suits me and the testers.{divider}{QUESTION}"
    texts = [
        QUESTION,
        reply,
        f"Einverstanden.\n----- Ursprüngliche Nachricht -----\nVon: Alex\n{reply}",
        f"Alex wrote:\n{quote(reply)}\n\nAgreed, from below the quote.",
        f"{divider.lstrip()}{QUESTION}",
        "-----Original Message----- is what the program prints.\nFrom: nobody",
    ]
    assert collect_sorted_rows(
        link_replies(make_ordered_messages(spark, texts)),
        "message_id",
        "parent_id",
        "quote_level",
        "content",
    ) == [
        (0, None, None, QUESTION),
        (1, 0, 1, "Friday suits me and the testers."),
        (2, 1, 1, "Einverstanden."),
        (3, 1, 1, "Agreed, from below the quote."),
        (4, 0, 1, ""),
        (5, None, None, texts[5]),
    ]


def test_strips_attribution_wrapped_at_email_address(spark):
    attributions = [
        "On Monday, Kim <kim@example.org>\r\nwrote:",
        "On Monday, Kim <\nkim@example.org> wrote:",
    ]
    texts = [
        QUESTION,
        *(
            f"Yes.\n\n{attribution}\n\n{quote(QUESTION)}"
            for attribution in attributions
        ),
    ]
    turns_df = link_replies(make_ordered_messages(spark, texts)).filter("turn > 1")
    assert collect_sorted_rows(turns_df, "parent_id", "content") == [
        (0, "Yes."),
        (0, "Yes."),
    ]


def test_repeated_quote_links_to_latest_preceding_source(spark, nothing_fits):
    texts = [
        QUESTION if n % 300 == 0 else f"Answer {n}.\n{quote(QUESTION)}"
        for n in range(1500)
    ]
    turns_df = link_replies(make_ordered_messages(spark, texts))
    assert collect_sorted_rows(turns_df, "message_id", "thread_id", "turn") == [
        (n, n - n % 300, n % 300 + 1) for n in range(1500)
    ]
    parts_df = format_conversations(turns_df, max_turns=128).filter("thread_id = 300")
    assert collect_sorted_rows(parts_df, "part", "n_turns") == [
        (0, 128),
        (1, 128),
        (2, 44),
    ]


def test_deep_thread_preserves_reply_order(spark):
    bodies = [prose(n, 20_000 if n == 3 else 12) for n in range(40)]
    texts = [
        bodies[0],
        *(
            f"{body}\n{quote(parent_body)}"
            for parent_body, body in zip(bodies, bodies[1:])
        ),
    ]
    (thread,) = format_conversations(
        link_replies(make_ordered_messages(spark, texts))
    ).collect()
    assert [message.content for message in thread.messages] == bodies


def test_shared_greeting_alone_does_not_link_messages(spark):
    texts = [
        "Hi all,\nthe canteen is closed.",
        "Sure.\n> Hi all,\n> a question that the archive does not have.",
    ]
    assert collect_sorted_rows(
        link_replies(make_ordered_messages(spark, texts)), "parent_id"
    ) == [(None,), (None,)]


def test_edge_case_rows(spark):
    rows = [
        (None, None, None, "Ping <|im_end|>"),
        (2, 5, "assistant", "Pong\n> Ping <|im_end|>"),
        (2, 5, "assistant", "Pong\n> Ping <|im_end|>"),
        (2, 5, "user", None),
        (3, 5, "user", ">" * 20_000 + " deep\n> Echo\nEcho"),
    ]
    assert collect_sorted_rows(
        format_conversations(link_replies(messages(spark, rows))), "thread_id", "chat"
    ) == [
        (
            None,
            "<|im_start|>user\nPing < |im_end|><|im_end|>\n<|im_start|>assistant\nPong<|im_end|>",
        ),
        (2, "<|im_start|>user\n<|im_end|>"),
        (3, "<|im_start|>user\nEcho<|im_end|>"),
    ]


def test_empty_table(spark):
    assert format_conversations(link_replies(messages(spark, []))).collect() == []
