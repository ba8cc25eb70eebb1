"""Rebuild conversations from mail-like messages that quote what they answer.

Lines beginning with ``>`` quote another message, ``>>`` what that one quoted, and so on.
Replies often quote only a passage, or leave older quotes out. So every quoted sentence is
looked up among the sentences that messages say themselves, and the message that holds most
of what a reply quotes, at the right levels, is the one that it answers.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from depthbook.llm.tables import written

MARKS = r"^\s*(>[\s>]*)"
LEVEL_END = "\x02"
SENTENCE_END = r"(?<=[.!?])\s+"
STRETCH = 1 << 12


def quote_level(line: Column) -> Column:
    """Number of ``>`` marks that a line begins with."""
    return F.length(F.regexp_replace(F.regexp_extract(line, MARKS, 1), r"\s", ""))


def paragraphs(lines: Column) -> Column:
    """Array of ``level`` and text, joined by LEVEL_END: neighbouring lines of one level as one text.

    Mail programs wrap quotes at other places than the original. An empty line ends a paragraph.
    """
    rows = F.transform(lines, lambda line: F.struct(quote_level(line).alias("level"), F.trim(F.regexp_replace(line, MARKS, "")).alias("text")))

    def joined(rows: Column) -> Column:
        def piece(row: Column, place: Column) -> Column:
            before = F.get(rows, place - 1)
            goes_on = (before["level"] == row["level"]) & (before["text"] != "") & (row["text"] != "")
            begins = F.concat(F.lit("\n"), row["level"].cast("string"), F.lit(LEVEL_END))
            return F.concat(F.when(F.coalesce(goes_on, F.lit(False)), F.lit(" ")).otherwise(begins), row["text"])

        return F.filter(F.split(F.array_join(F.transform(rows, piece), ""), "\n"), lambda text: text != "")

    # An array of one element names the rows, so that they are made once.
    return F.element_at(F.transform(F.array(rows), joined), 1)


def sentences(lines: Column) -> Column:
    """Array of structs ``level`` and ``hash``: the sentences of all lines, with case and white space evened out."""

    def of_paragraph(text: Column) -> Column:
        level = F.substring_index(text, LEVEL_END, 1)
        plain = F.trim(F.regexp_replace(F.lower(F.substr(text, F.length(level) + 2)), r"\s+", " "))
        found = F.filter(F.split(plain, SENTENCE_END), lambda s: s != "")
        return F.transform(found, lambda s: F.struct(level.cast("int").alias("level"), F.xxhash64(s).alias("hash")))

    return F.flatten(F.transform(paragraphs(lines), of_paragraph))


def lowered(said: Column, marks: Column | int) -> Column:
    """The sentences that have at least so many marks, with so many taken off."""
    return F.transform(F.filter(said, lambda s: s["level"] >= marks), lambda s: F.struct((s["level"] - marks).alias("level"), s["hash"].alias("hash")))


def split_quotes(messages: DataFrame) -> DataFrame:
    """``message_id``, ``author``, ``own_text`` (no quotes) and ``said``: the sentences with their levels."""
    lines = F.split(F.coalesce("text", F.lit("")), r"\r?\n")
    own = F.filter(lines, lambda line: quote_level(line) == 0)
    return messages.select("message_id", "author", F.regexp_replace(F.array_join(own, "\n"), r"^\s+|\s+\z", "").alias("own_text"), sentences(lines).alias("said"))


def phrases(said: Column) -> Column:
    """Hashes of a message down to each level of its quotes: they tell apart messages that say the same in different threads."""
    levels = F.array_distinct(F.transform(said, lambda s: s["level"]))
    return F.transform(levels, lambda level: F.xxhash64(F.lit("thread"), F.filter(said, lambda s: s["level"] <= level)))


def latest_speakers(split: DataFrame) -> DataFrame:
    """``message_id``, ``hops``, ``parent``: for all that a message quotes, the latest earlier message that said it.

    ``hops`` is the level of the quote. A phrase may be said and quoted any number of
    times. Its events are cut into stretches of ids; each stretch hands its latest speaker
    on to the next, so no task needs all events of a phrase.
    """
    own = F.transform(F.filter("said", lambda s: s["level"] == 0), lambda s: s["hash"])
    said = split.select(F.explode(F.array_distinct(F.concat(own, phrases(F.col("said"))))).alias("phrase"), "message_id", F.col("message_id").alias("speaker"), F.lit(0).alias("hops"))
    quoted = F.filter("said", lambda s: s["level"] > 0)
    whole = F.transform(phrases(lowered(F.col("said"), 1)), lambda h: F.struct(F.lit(1).alias("level"), h.alias("hash")))
    asked = split.select("message_id", F.explode(F.array_distinct(F.concat(quoted, whole))).alias("quote"))
    asked = asked.select(F.col("quote.hash").alias("phrase"), "message_id", F.lit(None).cast("long").alias("speaker"), F.col("quote.level").alias("hops"))
    events = said.union(asked).withColumn("stretch", F.floor(F.col("message_id") / STRETCH))
    earlier = Window.partitionBy("phrase").orderBy("stretch").rowsBetween(Window.unboundedPreceding, -1)
    latest = events.groupBy("phrase", "stretch").agg(F.max("speaker").alias("speaker"))
    before = latest.select("phrase", "stretch", F.max("speaker").over(earlier).alias("before"))
    inside = Window.partitionBy("phrase", "stretch").orderBy("message_id").rangeBetween(Window.unboundedPreceding, -1)
    found = events.join(before, ["phrase", "stretch"]).withColumn("parent", F.coalesce(F.max("speaker").over(inside), "before"))
    return found.filter("speaker is null and parent is not null").select("message_id", "hops", "parent").distinct()


def answered_messages(split: DataFrame) -> DataFrame:
    """``message_id``, ``parent``, ``hops``: the nearest known message that each reply quotes.

    That message said at least half of the sentences quoted at its level, so a common
    phrase within a quote of something unknown links nothing. Of several, the one that
    shares most with the reply counts, older quotes included, then the latest.
    """
    pairs = latest_speakers(split).join(split.select("message_id", F.col("said").alias("reply")), "message_id")
    pairs = pairs.join(split.select(F.col("message_id").alias("parent"), "said"), "parent")
    pairs = pairs.select("message_id", "parent", "hops", "said", F.array_distinct(lowered(F.col("reply"), F.col("hops"))).alias("quoted"))
    pairs = pairs.withColumn("shared", F.array_intersect("quoted", "said"))

    def own(said: str) -> Column:
        return F.size(F.filter(said, lambda s: s["level"] == 0))

    close = pairs.filter((F.size("shared") > 0) & (2 * own("shared") >= own("quoted")))
    best = close.groupBy("message_id").agg(F.max(F.struct((-F.col("hops")).alias("near"), F.size("shared").alias("shared"), "parent")).alias("best"))
    return best.select("message_id", "best.parent", (-F.col("best.near")).alias("hops"))


def link_quotes(messages: DataFrame) -> DataFrame:
    """``conversation_id``, ``turn``, ``message_id``, ``reply_to``, ``author``, ``text``: conversations without quotes.

    ``messages`` has ``message_id`` (rising with time), ``author`` and ``text``. The
    conversation is named after its first message, and ``turn`` counts the replies that
    lead from there to the message. ``reply_to`` is the message answered or, if that one is
    unknown, the nearest known one that is quoted. A message that quotes nothing, or nothing
    known, begins a conversation. Null ids take no part; of repeated ids one row stays; a null
    text is empty. Other columns are ignored.
    """
    split = written(split_quotes(messages.select("message_id", "author", "text").filter("message_id is not null").dropDuplicates(["message_id"])), "messages")
    links = split.select("message_id").join(answered_messages(split), "message_id", "left").withColumnRenamed("parent", "reply_to")
    links = links.withColumns({"root": F.coalesce("reply_to", "message_id"), "turn": F.coalesce("hops", F.lit(0)).cast("long")}).drop("hops")
    links = written(links, "replies")
    # Each pass doubles the way that a message looks back; those that see their first one are done.
    done, moving = links.filter("turn = 0"), links.filter("turn > 0")
    while not moving.isEmpty():
        further = done.union(moving).filter("turn > 0").select(F.col("message_id").alias("root"), F.col("root").alias("next"), F.col("turn").alias("more"))
        moved = moving.join(further, "root", "left").select(
            "message_id", "reply_to", F.coalesce("next", "root").alias("root"), (F.col("turn") + F.coalesce("more", F.lit(0))).alias("turn"), F.col("next").isNotNull().alias("moved")
        )
        moved = written(moved, "replies")
        done, moving = done.union(moved.filter("not moved").drop("moved")), moved.filter("moved").drop("moved")
    return done.join(split, "message_id").select(F.col("root").alias("conversation_id"), "turn", "message_id", "reply_to", "author", F.col("own_text").alias("text"))
