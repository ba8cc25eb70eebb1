"""Quotation linking over made-up messages."""

from __future__ import annotations

import textwrap
from itertools import groupby

import pytest

from depthbook.llm import quotes

# Invented mail, written for this test.
HELLO = "Hello all,\nwhen do we  meet?"
MAIL = [
    (1, "ann", HELLO),
    (2, "bob", "> Hello all,\n> When do we meet?\n\nAt noon."),
    (3, "cat", "> > Hello all,\n>> when do we meet?\n>\n> At noon.\nFine with me."),
    (4, "ann", HELLO),
    (5, "dan", "> hello all,\n> when do we meet?\nNot today."),
    (6, "eve", "> Something nobody said\nWhat?"),
    (7, "eve", None),
    (7000, "fay", "> Hello all,\n> when do we meet?\nLate, sorry."),
    (None, "gus", "lost"),
]


def test_replies_find_what_they_quote(spark):
    table = spark.createDataFrame([*MAIL, MAIL[1]], "message_id long, author string, text string").selectExpr("*", "1 as turn", "2 as root")
    found = {r.message_id: (r.conversation_id, r.turn, r.reply_to, r.text) for r in quotes.link_quotes(table).collect()}
    assert found == {
        1: (1, 0, None, HELLO),
        2: (1, 1, 1, "At noon."),
        3: (1, 2, 2, "Fine with me."),
        4: (4, 0, None, HELLO),
        5: (4, 1, 4, "Not today."),
        6: (6, 0, None, "What?"),
        7: (7, 0, None, ""),
        7000: (4, 1, 4, "Late, sorry."),
    }
    assert quotes.link_quotes(table.limit(0)).count() == 0


def test_a_long_thread_keeps_its_order(spark):
    mail = [(0, "a", "message 0")]
    for i in range(1, 40):
        quoted = "\n".join(f"> {line}" for line in mail[-1][2].split("\n"))
        mail.append((i, "a", f"{quoted}\nmessage {i}"))
    rows = quotes.link_quotes(spark.createDataFrame(mail, "message_id long, author string, text string")).collect()
    assert sorted((r.conversation_id, r.turn, r.message_id, r.text) for r in rows) == [(0, i, i, f"message {i}") for i in range(40)]


def test_trimmed_quotes_find_their_message(spark):
    # Invented mail: older quotes left out, single passages quoted, the same answer in two threads, a lost message.
    mail = [
        (1, "Shall we move the release? The tests are red.\n\nAlso, who writes the notes?"),
        (2, "> Also, who writes the notes?\nI can do it."),
        (3, ">> Also, who writes the notes?\n> I can do it.\nThanks.\nPlease begin today."),
        (4, "> Please begin today.\nDone."),
        (5, "Where is the key?"),
        (6, "> Where is the key?\nI can do it."),
        (7, ">> Also, who writes the notes?\n> I can do it.\nGood."),
        (8, "> The tests are red.\nNo longer.\n> who knows\nNobody."),
        (9, "> A letter from elsewhere.\n> It has several lines.\n> Thanks.\nWhat is this?"),
        (10, ">> Where is the key?\n> Lost answer.\nFound it."),
    ]
    rows = quotes.link_quotes(spark.createDataFrame([(i, "a", text) for i, text in mail], "message_id long, author string, text string")).collect()
    assert {r.message_id: (r.conversation_id, r.turn, r.reply_to) for r in rows} == {
        1: (1, 0, None),
        2: (1, 1, 1),
        3: (1, 2, 2),
        4: (1, 3, 3),
        5: (5, 0, None),
        6: (5, 1, 5),
        7: (1, 2, 2),
        8: (1, 1, 1),
        9: (9, 0, None),
        10: (5, 2, 5),
    }


@pytest.mark.parametrize("width", [9, 20, 33, 70])
def test_wrapped_quotes_find_their_message(spark, width):
    """Invented mail whose quotes are wrapped anew at every reply."""
    said = ["The build has been red since Monday. Does anybody know which of the changes broke it, and when?", "It was the parser change, I think! Reverting it now.\n\nWill write again tonight.", "Thanks a lot for looking into this so quickly."]
    texts = [said[0]]
    for own in said[1:]:
        levels = [(len(line) - len(line.lstrip(">")), line.lstrip("> ")) for line in texts[-1].split("\n")]
        quoted = []
        for level, lines in groupby(levels, key=lambda x: (x[0], x[1] == "")):
            quoted += [">" * (level[0] + 1) + " " + part for part in textwrap.wrap(" ".join(text for _, text in lines), width) or [""]]
        texts.append("\n".join([*quoted, own]))
    rows = quotes.link_quotes(spark.createDataFrame([(i, "a", text) for i, text in enumerate(texts)], "message_id long, author string, text string")).collect()
    assert sorted((r.message_id, r.reply_to, r.turn) for r in rows) == [(0, None, 0), (1, 0, 1), (2, 1, 2)]
