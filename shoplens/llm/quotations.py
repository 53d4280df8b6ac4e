"""Rebuild conversations from messages whose only trace of a thread is what they quote.

Mail archives and forum dumps often lose their reply headers. The lines behind ``>`` marks still
name the message that was answered: hashed, they join with the passages that earlier messages wrote
themselves. All of it runs in built-in expressions.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shoplens.functions.checks import require_columns, require_positive
from shoplens.functions.numbers import integer_divide
from shoplens.llm.bloom import might_contain
from shoplens.llm.corpus import materialize
from shoplens.llm.expressions import let
from shoplens.operators.common.ranking import min_per_key
from shoplens.operators.common.windows import SplitWindow

_QUOTE_PREFIX_PATTERN = r"^[ \t]*+>[ \t>]*+"
_ATTRIBUTION_PATTERN = r"(?:wrote|writes|schrieb|a écrit|escribió)[^:]{0,80}:\s*$"
# Some mail programs mark no lines, but put the answered message below this rule and its headers.
_ORIGINAL_MESSAGE_PATTERN = (
    r"(?im)^-{3,}+ ?Original Message ?-{3,}+[ \t]*+$"
    r"(?:\r?\n(?:From|Sent|Date|To|Cc|Subject):.*+){0,8}+"
)
_SENTENCE_END_PATTERN = r"[.!?](?!\S)|[。！？]"


def link_replies(messages: DataFrame, min_sentence: int = 20) -> DataFrame:
    """Place each message (``message_id``, ``sent_at``, ``role``, ``text``) in its conversation.

    A passage is a paragraph at one quote level; its case, punctuation and line breaks do not
    matter. Each ``>`` before a line and each "Original Message" rule above it adds a level. A
    quoted passage points to the latest earlier message that wrote it. If none did, it may have been
    trimmed, and its sentences of ``min_sentence`` letters or more are looked up instead.

    A message's ``parent_id`` is the one it quotes at the shallowest level, then at most length,
    then the latest, so nested quotes bridge a lost message. ``thread_id`` is the first ancestor.

    The earliest reply continues its parent's conversation; each later one begins a conversation of
    its own. In a conversation, named by its first message, every ``turn`` thus answers the one
    before. ``text`` has neither quotes nor the lines that introduce them.

    Messages without an id are dropped, and of those that share one the earliest stays. Equal times
    are ordered by id, and a null time comes first. A null text is an empty one.
    """
    require_columns(messages, "message_id", "sent_at", "role", "text")
    require_positive(min_sentence=min_sentence)
    parsed = materialize(_parse_messages(messages, min_sentence))
    replies = materialize(_resolve_parents(parsed))
    eldest = replies.groupBy("parent_id").agg(
        F.min("stamp")["message_id"].alias("message_id")
    )
    links = replies.drop("stamp").withColumn("whole_thread", F.lit(True))
    roots = _roots(links.unionByName(eldest.withColumn("whole_thread", F.lit(False))))

    whole = F.col("whole_thread")
    places = roots.groupBy("message_id").agg(
        F.max(F.when(whole, F.col("ancestor"))).alias("thread_id"),
        F.max(F.when(~whole, F.col("ancestor"))).alias("conversation_id"),
        F.max(F.when(~whole, F.col("steps"))).alias("turn"),
    )
    return (
        parsed.join(replies.drop("stamp"), "message_id", "left")
        .join(places, "message_id", "left")
        .select(
            F.coalesce("thread_id", "message_id").alias("thread_id"),
            F.coalesce("conversation_id", "message_id").alias("conversation_id"),
            F.coalesce("turn", F.lit(0)).alias("turn"),
            "message_id",
            "parent_id",
            "role",
            "text",
        )
    )


def format_chats(turns: DataFrame, turns_per_part: int = 256) -> DataFrame:
    """Render the rows of ``link_replies`` as one ``chat`` per conversation and ``part``.

    A turn reads ``<|role|>``, a line break, its text and ``<|end|>``. A null role is ``unknown``,
    and ``<|`` in a role or text becomes ``< |``, so that no message can forge a turn. A long
    conversation goes on in further parts, numbered from 0, so no row grows without bound.
    """
    require_positive(turns_per_part=turns_per_part)

    def harmless(text: Column) -> Column:
        return F.replace(text, F.lit("<|"), F.lit("< |"))

    role = harmless(F.coalesce("role", F.lit("unknown")))
    rendered = F.concat(
        F.lit("<|"), role, F.lit("|>\n"), harmless(F.col("text")), F.lit("<|end|>")
    )
    turn = F.struct("turn", "message_id", "parent_id", rendered.alias("rendered"))
    part = integer_divide("turn", turns_per_part).alias("part")
    return (
        turns.groupBy("thread_id", "conversation_id", part)
        .agg(F.sort_array(F.collect_list(turn)).alias("turns"))
        .select(
            "thread_id",
            "conversation_id",
            "part",
            F.col("turns")[0]["parent_id"].alias("replies_to"),
            F.size("turns").cast("long").alias("n_turns"),
            F.col("turns.message_id").alias("message_ids"),
            F.array_join("turns.rendered", "\n").alias("chat"),
        )
    )


def _parse_messages(messages: DataFrame, min_sentence: int) -> DataFrame:
    """One row per id. Quotes shrink to hashes before the shuffle that finds repeated ids."""

    def digest(lines: Column) -> Column:
        passages = _extract_passages(lines, min_sentence)
        return F.array(
            F.struct(
                _extract_unquoted_text(lines).alias("text"), passages.alias("passages")
            )
        )

    digested = messages.dropna(subset="message_id").select(
        "message_id",
        F.struct("sent_at", "message_id").alias("stamp"),
        "role",
        F.inline(let(_parse_lines(F.coalesce("text", F.lit(""))), digest)),
    )
    return min_per_key(digested, ["message_id"], ["stamp", "role", "text", "passages"])


def _parse_lines(text: Column) -> Column:
    """Each line's quote ``level`` and ``text``. A line that introduces a quote counts as blank."""

    def parse(line: Column, rules: Column) -> Column:
        level = rules + F.regexp_count(
            F.regexp_extract(line, _QUOTE_PREFIX_PATTERN, 0), F.lit(">")
        )
        return F.struct(
            level.alias("level"),
            F.regexp_replace(line, _QUOTE_PREFIX_PATTERN, "").alias("text"),
        )

    def parse_section(section: Column, rules: Column) -> Column:
        return F.transform(F.split(section, r"\r?\n"), lambda line: parse(line, rules))

    def without_introductions(lines: Column) -> Column:
        def keep(line: Column, at: Column) -> Column:
            after = F.get(lines, at + 1)
            following = F.when(
                after["text"].rlike(r"\S") | (after["level"] > line["level"]), after
            )
            deeper = (
                F.coalesce(following, F.get(lines, at + 2))["level"] > line["level"]
            )
            introduces = (
                line["text"].contains(":")
                & deeper
                & line["text"].rlike(_ATTRIBUTION_PATTERN)
            )
            return F.when(introduces, line.withField("text", F.lit(""))).otherwise(line)

        return F.transform(lines, keep)

    return let(
        F.flatten(F.transform(F.split(text, _ORIGINAL_MESSAGE_PATTERN), parse_section)),
        without_introductions,
    )


def _extract_unquoted_text(lines: Column) -> Column:
    own = F.transform(
        lines, lambda line: F.when(line["level"] == 0, line["text"]).otherwise("")
    )
    return F.btrim(
        F.regexp_replace(F.array_join(own, "\n"), r"\n{3,}", "\n\n"), F.lit("\n")
    )


def _extract_passages(lines: Column, min_sentence: int) -> Column:
    """The distinct paragraphs: ``level``, ``hash``, ``length``, and the last two of ``sentences``.

    On the way, a paragraph is spelt as its level, a colon, and its letters with a dot per sentence.
    """

    def mark(line: Column, at: Column) -> Column:
        ended = F.regexp_replace(F.lower(line["text"]), _SENTENCE_END_PATTERN, "\n")
        bare = F.regexp_replace(ended, r"[^\p{L}\p{N}\n]+", "")
        letters = F.replace(bare, F.lit("\n"), F.lit("."))
        goes_on = (F.get(lines, at - 1)["level"] == line["level"]) & line["text"].rlike(
            r"\S"
        )
        opening = F.concat(
            F.lit(" "), line["level"].cast("string"), F.lit(":"), letters
        )
        return F.when(goes_on, letters).otherwise(opening)

    def hashed(letters: Column) -> tuple[Column, Column]:
        return F.xxhash64(letters).alias("hash"), F.length(letters).alias("length")

    def describe(marked: Column) -> Column:
        def from_sentences(sentences: Column) -> Column:
            telling = F.array_distinct(
                F.filter(sentences, lambda it: F.length(it) >= min_sentence)
            )
            return F.struct(
                F.substring_index(marked, ":", 1).cast("int").alias("level"),
                *hashed(F.array_join(sentences, "")),
                F.transform(telling, lambda it: F.struct(*hashed(it))).alias(
                    "sentences"
                ),
            )

        return let(F.split(F.substring_index(marked, ":", -1), r"\."), from_sentences)

    spelt = F.array_join(F.transform(lines, mark), "")
    marked = F.regexp_extract_all(spelt, F.lit(r"(?<= )\d+:\.*+\S+"), 0)
    return F.transform(F.array_distinct(marked), describe)


def _find_quote_origins(passages: DataFrame) -> DataFrame:
    """Each quoted passage with the stamp of the message that last wrote it, if any, as ``origin``.

    Quotes meet originals in an as-of join. A greeting that a million messages write and quote is
    thereby one long history, split over tasks, and not a million times a million pairs.
    """
    entries = passages.select(
        "stamp", "hash", "length", (-F.col("level")).alias("nearness")
    )
    written = F.col("nearness") == 0
    return SplitWindow(["hash", "length"], ["stamp", "nearness"]).last_seen(
        entries, {"origin": F.when(written, F.col("stamp"))}, only=~written
    )


def _resolve_parents(parsed: DataFrame) -> DataFrame:
    """The parent of every message that has one.

    A sentence is shuffled only if it may be part of a quote that is no whole paragraph.
    """
    paragraphs = parsed.select("message_id", "stamp", F.inline("passages"))
    whole = materialize(_find_quote_origins(paragraphs))
    trimmed = materialize(
        whole.filter(F.isnull("origin")).select("stamp.message_id", "hash")
    )

    def sentences(chosen: DataFrame) -> DataFrame:
        return chosen.select("stamp", "level", F.inline("sentences"))

    quotes = paragraphs.filter("level > 0").join(
        trimmed, ["message_id", "hash"], "semi"
    )
    quoted = materialize(sentences(quotes))
    wanted = might_contain("hash", quoted.select("hash"))
    written = sentences(paragraphs.filter("level = 0")).filter(wanted)
    return (
        whole.union(_find_quote_origins(quoted.union(written)))
        .dropna(subset="origin")
        .groupBy("stamp", "origin", "nearness")
        .agg(F.sum("length").alias("quoted"))
        .groupBy("stamp")
        .agg(F.max(F.struct("nearness", "quoted", "origin"))["origin"].alias("parent"))
        .select(
            "stamp", "stamp.message_id", F.col("parent.message_id").alias("parent_id")
        )
    )


def _roots(links: DataFrame) -> DataFrame:
    """The first ``ancestor`` of each linked message and the ``steps`` to it, by pointer doubling.

    Parents are earlier than their replies, so there are no cycles. Only the messages that have not
    arrived yet are written again in each pass.
    """
    climbing = materialize(
        links.select(
            "whole_thread",
            "message_id",
            F.col("parent_id").alias("ancestor"),
            F.lit(1).cast("long").alias("steps"),
            F.lit(False).alias("arrived"),
        )
    )
    finished = climbing.limit(0)
    while not climbing.isEmpty():
        ahead = climbing.union(finished).select(
            "whole_thread",
            F.col("message_id").alias("ancestor"),
            F.struct("ancestor", "steps", "arrived").alias("next"),
        )
        moved = materialize(
            climbing.join(ahead, ["whole_thread", "ancestor"], "left").select(
                "whole_thread",
                "message_id",
                F.coalesce("next.ancestor", "ancestor").alias("ancestor"),
                (F.col("steps") + F.coalesce("next.steps", F.lit(0))).alias("steps"),
                F.coalesce("next.arrived", F.lit(True)).alias("arrived"),
            )
        )
        climbing = moved.filter("NOT arrived")
        finished = finished.union(moved.filter("arrived"))
    return finished
