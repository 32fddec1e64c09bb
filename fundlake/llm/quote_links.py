"""Conversations rebuilt from the quotes in messages.

Replies carry what they answer as quoted lines (``> ...``, nested for older messages). Each quoted passage is
normalised and hashed, and so is each passage that a message adds itself. Joining the two finds the message
that a reply answers; following these links gives conversations in reply order, with all quotes removed.

Replies often quote a part only, or answer between the quoted lines. Sentences and lines are therefore hashed too.
"""

from __future__ import annotations

import re

import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fundlake.llm.texts import each, map_texts, utf8
from fundlake.session import shared_dir, written

#: Leading quote marks of a line.
MARKS = re.compile(rb"^(?:[ \t]*>)+ ?")
#: A line that introduces a quote.
INTRODUCES = re.compile(rb"^.{0,200}\b(?:wrote|writes|said)\s*:\s*$")
#: Places in a normalised passage at which a sentence ends.
SENTENCE_ENDS = re.compile(rb"(?<=[.!?]) |(?<=\xe3\x80\x82)|(?<=\xef\xbc[\x81\x9f])")
#: Sentences and lines of fewer bytes are too common to tell where they come from.
PART_BYTES = 12
#: Consecutive message ids that are searched together for the last message before a reply.
BLOCK_IDS = 1 << 16


def normal(text: bytes) -> bytes:
    """A text in lower case with one blank between its words."""
    return b" ".join(text.lower().split())


def hashes(lines: list[bytes]) -> list[int]:
    """Hashes of a passage (even) and of the sentences and lines in it (odd); one that is a single sentence has both."""
    whole = normal(b" ".join(lines))
    parts = {x for x in (*SENTENCE_ENDS.split(whole), *map(normal, lines)) if len(x) >= PART_BYTES}
    number = lambda x: xxhash.xxh64_intdigest(x) - 2**63
    return [number(whole) & ~1, *(number(x) | 1 for x in parts)]


def parsed(text: bytes) -> tuple[str, list[int], list[int], list[int]]:
    """A message's own text, hashes of its own passages and their parts, and level and hash of each quoted one.

    A passage is a run of lines at one level without a blank line. Case, line breaks and white space don't count.
    """
    own, runs, last = [], [], None
    lines = text.split(b"\n")
    marks = [(m.group().count(b">") if (m := MARKS.match(line)) else 0) for line in lines]
    for at, (line, level) in enumerate(zip(lines, marks, strict=True)):
        body = MARKS.sub(b"", line) if level else line
        following = next((n for n, x in zip(marks[at + 1 : at + 3], lines[at + 1 : at + 3], strict=True) if x.strip()), 0)
        if following > level and INTRODUCES.match(body):
            last = None
            continue
        if not level:
            own.append(line)
        if not body.strip():
            last = None
        elif last == level:
            runs[-1][1].append(body)
        else:
            runs.append((level, [body]))
            last = level
    hashed = [(level, h) for level, x in runs for h in hashes(x)]
    quoted = [(level, h) for level, h in hashed if level]
    return (b"\n".join(own).strip().decode("utf-8", "replace"), [h for level, h in hashed if not level],
            [level for level, _ in quoted], [h for _, h in quoted])


def latest_before(quotes: DataFrame, originals: DataFrame) -> DataFrame:
    """``quotes`` (``passage``, ``message_id``, ``level``) with ``source``, the last earlier message with that passage.

    Ids are searched in blocks, so that a passage found everywhere is spread over tasks: first within a quote's own block,
    then by the last message of each earlier block.
    """
    block = F.floor(F.col("message_id") / BLOCK_IDS).alias("block")
    before = Window.partitionBy("passage", "block").orderBy("message_id", "level").rowsBetween(Window.unboundedPreceding, -1)
    # At one id the message itself (level 0 sorts after its quotes as a large level) is not earlier than its quotes.
    both = (quotes.select("passage", "message_id", "level", F.lit(None).cast("long").alias("own"), block)
            .unionByName(originals.select("passage", "message_id", F.lit(1 << 30).alias("level"), F.col("message_id").alias("own"), block)))
    near = both.withColumn("source", F.last("own", ignorenulls=True).over(before)).where("own is null").drop("own")
    blocks = (originals.select("passage", "message_id", block).groupBy("passage", "block").agg(F.max("message_id").alias("newest"))
              .unionByName(quotes.select("passage", block, F.lit(None).cast("long").alias("newest")).distinct())
              .groupBy("passage", "block").agg(F.max("newest").alias("newest")))
    earlier = Window.partitionBy("passage").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    far = blocks.select("passage", "block", F.last("newest", ignorenulls=True).over(earlier).alias("older"))
    return near.join(far, ["passage", "block"]).select("passage", "message_id", "level", F.coalesce("source", "older").alias("source"))


def sources_of_all(quotes: DataFrame, originals: DataFrame, read: DataFrame) -> DataFrame:
    """``message_id`` and ``whole``, the last earlier message that wrote everything the reply quotes at its lowest level.

    Quotes that nobody wrote don't count. Replies that quote the same are searched as one, among the writers of the rarest
    passage only; whoever wrote all of it is then looked up like the writer of a single passage.
    """
    writers = originals.groupBy("passage").count()
    levels = (quotes.join(writers, "passage").groupBy("message_id", "level")
              .agg(F.sort_array(F.collect_set(F.struct("count", "passage"))).alias("found")))
    lowest = levels.groupBy("message_id").agg(F.min(F.struct("level", "found")).alias("q")).select(
        "message_id", "q.level", F.col("q.found.passage").alias("passages"))
    several = lowest.where(F.size("passages") > 1).withColumn("all", F.xxhash64("passages"))
    once = several.groupBy("all").agg(F.first("passages").alias("passages"))
    complete = (once.withColumn("passage", F.col("passages")[0]).join(originals, "passage").join(read.select("message_id", "own"), "message_id")
                .where(F.size(F.array_except("passages", "own")) == 0).select(F.col("all").alias("passage"), "message_id"))
    asked = several.select(F.col("all").alias("passage"), "message_id", "level")
    return latest_before(asked, complete).where("source is not null").select("message_id", F.col("source").alias("whole"))


def conversations(links: DataFrame) -> DataFrame:
    """``links`` (``message_id``, ``parent_id`` or null) with ``conversation_id``, the first message, and ``depth``, the steps to it.

    Each round doubles the steps that a link spans, so that their number grows with the logarithm of the longest thread.
    Messages whose link has reached the first message take no part in later rounds.
    """
    shared_dir(links.sparkSession)  # names the checkpoint folder where the session has none
    links = links.checkpoint()
    going = links.where("parent_id is not null").select("message_id", F.col("parent_id").alias("top"), F.lit(1).alias("depth"))
    done = going.limit(0)
    while going.take(1):
        above = done.unionByName(going).select(F.col("message_id").alias("top"), F.col("top").alias("next"), F.col("depth").alias("more"))
        step = (going.join(above, "top", "left")
                .select("message_id", F.coalesce("next", "top").alias("top"), (F.col("depth") + F.coalesce("more", F.lit(0))).alias("depth"),
                        F.col("next").isNull().alias("first")).checkpoint())
        done, going = done.unionByName(step.where("first").drop("first")), step.where("not first").drop("first")
    return links.join(done, "message_id", "left").select(
        "message_id", "parent_id", F.coalesce("top", "message_id").alias("conversation_id"), F.coalesce("depth", F.lit(0)).alias("depth"))


def quote_links(messages: DataFrame) -> DataFrame:
    """Every message with its conversation, place in it, and text without quotes.

    ``messages`` has ``message_id`` (later messages have larger ones) and ``text``. A reply's ``parent_id`` is the latest earlier
    message that wrote everything which the reply quotes at the lowest level. If no message did, each quoted passage, and each
    sentence or line of it, stands for its latest earlier writer; the one with most whole passages counts, then with most
    parts, then the latest. Order by ``conversation_id``, ``depth``, ``message_id`` puts every message before its replies.

    Messages without a known quote start a conversation, also those with a null or empty text. Repeated ids count once, with
    the greatest text; rows without id are not messages and are left out. Other columns are not read.
    """
    one = messages.where("message_id is not null").groupBy(F.col("message_id").cast("long").alias("message_id")).agg(F.max(utf8()).alias("text"))
    read = written(map_texts(one, {"own_text": "string", "own": "array<bigint>", "levels": "array<int>", "quoted": "array<bigint>"},
                             lambda: each(parsed)), "messages")
    originals = read.select("message_id", F.explode(F.array_distinct("own")).alias("passage"))
    quotes = read.select("message_id", F.inline(F.arrays_zip(F.col("levels").alias("level"), F.col("quoted").alias("passage"))))
    found = latest_before(quotes, originals).where("source is not null")
    votes = found.groupBy("message_id", "level", "source").agg(
        F.count_if(F.col("passage").bitwiseAND(1) == 0).alias("passages"), F.count("*").alias("count"))
    parent = votes.groupBy("message_id").agg(F.max(F.struct(-F.col("level"), "passages", "count", "source")).getField("source").alias("source"))
    parent = parent.join(sources_of_all(quotes, originals, read), "message_id", "left").select(
        "message_id", F.coalesce("whole", "source").alias("parent_id"))
    threads = conversations(read.select("message_id").join(parent, "message_id", "left"))
    return (threads.join(read.select("message_id", "own_text"), "message_id")
            .select("conversation_id", "depth", "message_id", "parent_id", F.col("own_text").alias("text")))
