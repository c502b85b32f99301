"""Reply-ordered conversations without quotes, from messages that quote each other.

Quoted lines start with one ``>`` for each level. Consecutive lines of one level form a
passage, so that a quote may break its lines elsewhere than its source. A quoted sentence
or line belongs to the latest earlier message of the same conversation that wrote it, found
by the hash of its text without white space. The message answers the one whose text it
quotes at the lowest level; of several, that of the longest piece, then the latest.
Following the answers back leads to the message that began the thread. Everything is
DataFrame operations.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quarry.session import checkpoint_root, staged

QUOTE = r"^\s*>[\s>]*"
SENTENCE_END = r"(?<=[.!?;:])\s+|(?<=[。！？；])"
# Turns that are searched together for the writer of a line.
SPAN = 1024


def quote_level(line: Column) -> Column:
    """How many ``>`` stand before the text of a line."""
    return F.length(F.regexp_replace(F.regexp_extract(line, QUOTE, 0), r"\s", ""))


def without_quotes(text: Column) -> Column:
    """The lines that are not quoted, without empty lines at either end."""
    own = F.array_join(F.filter(F.split(text, "\n"), lambda line: ~line.rlike(QUOTE)), "\n")
    return F.regexp_replace(own, r"\A\s*\n|\s+\z", "")


def passages(text: Column) -> Column:
    """The lines of a text, those of one quote level joined up to the next empty line.

    Each passage starts with its quote marks, without spaces between them.
    """

    def split_line(line: Column) -> Column:
        found = F.regexp_extract(line, QUOTE, 0)
        return F.struct(F.regexp_replace(found, r"\s", "").alias("marks"), F.trim(F.regexp_replace(line, QUOTE, "")).alias("body"))

    def joined(lines: Column) -> Column:
        def place(line: Column, i: Column) -> Column:
            before = F.get(lines, i - 1)
            follows = (before["marks"] == line["marks"]) & (before["body"] != "") & (line["body"] != "")
            return F.concat(F.when(follows, " ").otherwise(F.concat(F.lit("\n"), line["marks"])), line["body"])

        return F.split(F.array_join(F.transform(lines, place), ""), "\n")

    # A one-element list keeps the lines from being split anew for each of them.
    return F.transform(F.array(F.transform(F.split(text, "\r?\n"), split_line)), joined)[0]


def sentences(passage: Column) -> Column:
    """The sentences of a passage, each with the passage's quote marks."""
    marks = F.regexp_extract(passage, QUOTE, 0)
    return F.transform(F.split(F.regexp_replace(passage, QUOTE, ""), SENTENCE_END), lambda sentence: F.concat(marks, sentence))


def normalised(line: Column) -> Column:
    """A line without quote marks and white space, in lower case."""
    return F.regexp_replace(F.lower(F.regexp_replace(line, QUOTE, "")), r"\s+", "")


def latest_writers(lines: DataFrame, messages: DataFrame) -> DataFrame:
    """The quoted lines with ``source``, the latest earlier turn that wrote the line itself, null if none did.

    Takes ``conv_id, turn, level, hash``, where lines of level 0 are a message's own. Turns
    are searched in spans, so that a line which a very long conversation repeats all the
    time never gathers in one group. Only conversations of several spans look further back,
    from one row for each line and span.
    """
    key = ["conv_id", "hash"]
    span = F.floor(F.col("turn") / SPAN)
    long = staged(messages.groupBy("conv_id").agg(F.min(span).alias("first"), F.max(span).alias("last")).where("first < last").select("conv_id"), "long-conversations")
    lines = lines.withColumns({"span": span, "wrote": F.when(F.col("level") == 0, F.col("turn"))})
    spans = lines.join(long, "conv_id", "left_semi").groupBy(*key, "span").agg(F.max("wrote").alias("wrote"))
    before = F.max("wrote").over(Window.partitionBy(*key).orderBy("span").rowsBetween(Window.unboundedPreceding, -1))
    spans = spans.select(*key, "span", before.alias("before")).where("before is not null")
    inside = F.max("wrote").over(Window.partitionBy(*key, "span").orderBy("turn").rangeBetween(Window.unboundedPreceding, -1))
    found = lines.withColumn("inside", inside).where("level > 0").join(spans, [*key, "span"], "left")
    return found.select("conv_id", "turn", "level", "size", F.coalesce("inside", "before").alias("source"))


def link_quotes(messages: DataFrame) -> DataFrame:
    """Link quotes to their sources and order each conversation by thread.

    Takes ``conv_id, turn, role, text``. Returns every message with its text without quotes
    and ``parent_turn`` (the message it answers, null if none) and ``thread_turn`` (the first
    message of its thread), sorted by conversation, thread and turn, so that replies follow
    what they answer. Only earlier turns can be quoted. Null texts are empty; messages with a
    null conversation or turn stand alone in their thread. Messages that share a turn share
    their parent.
    """
    checkpoint_root(messages.sparkSession)
    messages = messages.select("conv_id", F.col("turn").cast("long").alias("turn"), "role", F.coalesce("text", F.lit("")).alias("text"))
    parts = F.array_distinct(F.concat(F.split("text", "\n"), F.flatten(F.transform(passages(F.col("text")), sentences))))
    lines = messages.where("conv_id is not null and turn is not null").select("conv_id", "turn", F.explode(parts).alias("line"))
    lines = lines.select("conv_id", "turn", quote_level(F.col("line")).alias("level"), normalised(F.col("line")).alias("body")).where("body <> ''")
    lines = lines.select("conv_id", "turn", "level", F.xxhash64("body").alias("hash"), F.length("body").alias("size"))
    quoted = latest_writers(lines, messages.where("conv_id is not null and turn is not null")).where("source is not null")
    nearest = F.max(F.struct((-F.col("level")).alias("near"), "size", "source"))
    parents = quoted.groupBy("conv_id", "turn").agg(nearest.alias("best")).select("conv_id", "turn", F.col("best.source").alias("parent_turn")).checkpoint()

    # Every round doubles how far back a message looks; those that reach the start are settled.
    moving, settled = parents.withColumnRenamed("parent_turn", "thread_turn"), None
    while True:
        heads = moving if settled is None else moving.union(settled)
        further = heads.select("conv_id", F.col("turn").alias("thread_turn"), F.col("thread_turn").alias("further"))
        stepped = moving.join(further, ["conv_id", "thread_turn"], "left").checkpoint()
        done = stepped.where("further is null").select("conv_id", "turn", "thread_turn")
        settled = done if settled is None else settled.union(done)
        moving = stepped.where("further is not null").select("conv_id", "turn", F.col("further").alias("thread_turn"))
        if moving.isEmpty():
            break
    heads = settled
    linked = messages.join(parents, ["conv_id", "turn"], "left").join(heads, ["conv_id", "turn"], "left")
    thread = F.coalesce("thread_turn", "turn")
    return linked.select("conv_id", thread.alias("thread_turn"), "turn", "parent_turn", "role", without_quotes(F.col("text")).alias("text")).orderBy("conv_id", "thread_turn", "turn")
