"""Conversations from loose messages, such as mail or forum posts, that are tied together only by what they quote.

Lines that start with ``>`` are quotes, nested as deep as they have marks, and all below a divider such as
``-----Original Message-----`` lies one level deeper. Quoted passages are normalised, hashed and joined to the messages
that wrote them, which gives each reply its parent. Only built-in functions are used.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from jobloom.functions.arrays import let
from jobloom.llm.columns import or_empty
from jobloom.llm.storage import stored
from jobloom.operators.joins import lookup_join
from jobloom.operators.positions import with_slice_ids, with_positions
from jobloom.operators.ranking import first_per_group
from jobloom.session import materialize

# The line that mail programs put above a quote, in English, German, French and Spanish.
ATTRIBUTION = r"(?iu)\b(?:wrote|writes|schrieb\b[^:]{0,120}|a écrit|escribió) ?:\s*+$"
# The titles of the dividers above a quote without marks, and the header fields below them, in the same languages.
DIVIDER_TITLES = (
    "Original Message",
    "Ursprüngliche Nachricht",
    "Message d'origine",
    "Mensaje original",
)
HEADER_FIELDS = (
    "From",
    "Sent",
    "Date",
    "To",
    "Cc",
    "Subject",
    "Von",
    "Gesendet",
    "Datum",
    "An",
    "Betreff",
    "De",
    "Envoyé",
    "À",
    "Objet",
    "Enviado el",
    "Fecha",
    "Para",
    "Asunto",
)
TURN_START = "<|im_start|>"
TURN_END = "<|im_end|>"
UNKNOWN_ROLE = "user"

_QUOTE_MARKS = r"^(?:[ \t]*+>)*+"
_DIVIDER_PATTERN = (
    rf"[ \t>]*+--++ ?(?iu:{'|'.join(DIVIDER_TITLES)}) ?--++[ \t\r]*+(?![^\n])"
)
_HEADERS = rf"(?:\n[ \t>]*+(?:{'|'.join(HEADER_FIELDS)})\h?:[^\n]*+)*+"
# Long attributions are broken just before or after the writer's address.
_BREAK_IN_ATTRIBUTION = r"([<>])\r?\n[ \t>]*+(?=(?:[^\s<>]++> )?(?:wrote|a écrit|escribió) ?:\h*+(?![^\r\n]))"
_NON_ALPHANUMERIC = r"[^\p{L}\p{N}]+"
_NO_PASSAGE = -1


def _count_quote_marks(line: Column) -> Column:
    return F.regexp_count(F.regexp_extract(line, _QUOTE_MARKS, 0), F.lit(">"))


def _section_lines(section: Column, dividers_above: Column) -> Column:
    """The lines from one divider to the next. A divider that is itself quoted has no hold on lines with fewer marks."""

    def below(divider_marks: Column) -> Column:
        def levelled(line: Column) -> Column:
            deeper = F.when(
                (dividers_above > 0) & (_count_quote_marks(line) >= divider_marks),
                dividers_above,
            ).otherwise(0)
            level = _count_quote_marks(line) + deeper
            return F.struct(
                line.alias("line"),
                level.alias("level"),
                line.rlike(r"^[\s>]*+$").alias("blank"),
            )

        body = F.when(
            dividers_above > 0,
            F.regexp_replace(section, rf"\A{_DIVIDER_PATTERN}{_HEADERS}", ""),
        ).otherwise(section)
        return F.transform(F.split(body, r"\r?\n"), levelled)

    return let(F.when(dividers_above > 0, _count_quote_marks(section)), below)


def _lines(text: Column) -> Column:
    """Each line with its quote ``level``, and whether it only ``introduces`` a deeper quote."""

    def marked(lines: Column) -> Column:
        def mark(entry: Column, i: Column) -> Column:
            following = F.when(
                F.get(lines, i + 1).blank, F.get(lines, i + 2)
            ).otherwise(F.get(lines, i + 1))
            introduces = F.when(
                following.level > entry.level, entry.line.rlike(ATTRIBUTION)
            ).otherwise(False)
            return entry.withField("introduces", introduces)

        return F.transform(lines, mark)

    unbroken = F.regexp_replace(text, _BREAK_IN_ATTRIBUTION, "$1 ")
    divided = F.split(F.concat(F.lit("\n"), unbroken), rf"\r?\n(?={_DIVIDER_PATTERN})")
    sections = F.when(text.contains("--"), divided).otherwise(F.array(unbroken))
    return let(F.flatten(F.transform(sections, _section_lines)), marked)


def strip_quotes(text: Column) -> Column:
    """A message's own words: no quoted lines, no lines that introduce them, and no runs of blank lines."""
    own = F.filter(_lines(text), lambda entry: (entry.level == 0) & ~entry.introduces)
    return F.btrim(
        F.regexp_replace(F.array_join(own.line, "\n"), r"\n{3,}", "\n\n"),
        F.lit(" \t\n"),
    )


def _extract_passages(text: Column) -> Column:
    """The ``level``, hash and ``weight`` of every paragraph, and of every line of a longer paragraph.

    Only letters and digits count, in lower case. A paragraph therefore matches however it was wrapped, and its lines
    match where a reply has cut it short.
    """

    def normalised(entry: Column) -> Column:
        level = F.when(entry.blank | entry.introduces, _NO_PASSAGE).otherwise(
            entry.level
        )
        return F.struct(
            level.alias("level"),
            F.lower(F.regexp_replace(entry.line, _NON_ALPHANUMERIC, "")).alias(
                "letters"
            ),
        )

    def of_paragraph(lines: Column) -> Column:
        def passage(letters: Column) -> Column:
            figures = F.xxhash64(letters).alias("passage"), F.length(letters).alias(
                "weight"
            )
            return F.struct(lines[0].level.alias("level"), *figures)

        both = F.array_append(lines.letters, F.array_join(lines.letters, ""))
        return F.transform(
            F.when(F.size(lines) > 1, both).otherwise(lines.letters), passage
        )

    def paragraphs(lines: Column) -> Column:
        def between(bounds: Column) -> Column:
            stops = F.slice(bounds, 2, F.size(bounds))
            return F.transform(
                stops, lambda stop, i: F.slice(lines, bounds[i] + 1, stop - bounds[i])
            )

        places = F.sequence(F.lit(0), F.size(lines))
        return let(
            F.filter(
                places,
                lambda i: ~F.get(lines, i).level.eqNullSafe(F.get(lines, i - 1).level),
            ),
            between,
        )

    found = F.flatten(
        F.transform(
            let(F.transform(_lines(text), normalised), paragraphs), of_paragraph
        )
    )
    return F.filter(
        found, lambda entry: (entry.level != _NO_PASSAGE) & (entry.weight > 0)
    )


def _with_message_keys(messages: DataFrame) -> DataFrame:
    """``key`` tells different rows apart whatever their ids, and ``message`` puts them all in one order."""
    key = F.xxhash64(
        F.to_json(F.struct("message_id", F.xxhash64("sent_at"), "role")),
        or_empty("text"),
    ).alias("key")
    message = F.struct("sent_at", "message_id", key).alias("message")
    return messages.select(key, message, "role", or_empty("text").alias("text"))


def _with_source_messages(passages: DataFrame) -> DataFrame:
    """The quoted passages, each with its ``writer``: the last earlier message that has it among its own words.

    This as-of join runs in slices of the sort order, so a passage that everyone uses is never sorted in one task.
    """
    order = ["message", F.desc("level")]
    events = with_slice_ids(passages, ["passage", *order])
    wrote = F.when(F.col("level") == 0, F.col("message"))
    per_slice = events.groupBy("passage", "slice").agg(F.max(wrote).alias("last"))
    earlier_slices = (
        Window.partitionBy("passage")
        .orderBy("slice")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    carried = per_slice.select(
        "passage", "slice", F.max("last").over(earlier_slices).alias("carried")
    ).dropna()
    earlier_rows = (
        Window.partitionBy("passage", "slice")
        .orderBy(*order)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    writer = F.coalesce(F.max(wrote).over(earlier_rows), "carried")
    return (
        events.join(carried, ["passage", "slice"], "left")
        .withColumn("writer", writer)
        .filter(F.col("level") > 0)
    )


def _find_parents(messages: DataFrame, min_match_chars: int) -> DataFrame:
    passages = stored(
        messages.select("message", F.inline_outer(_extract_passages(F.col("text"))))
        .dropna()
        .distinct()
    )
    matches = _with_source_messages(passages).groupBy(
        F.col("message.key").alias("key"), "level", "writer"
    )
    votes = matches.agg(F.sum("weight").alias("weight"))
    quoted = F.sum("weight").over(Window.partitionBy("key", "level"))
    backed = votes.repartition("key").withColumn(
        "needed", F.least(quoted, F.lit(min_match_chars))
    )
    backed = backed.filter(
        F.col("writer").isNotNull() & (F.col("weight") >= F.col("needed"))
    )
    best = first_per_group(
        backed, ["key"], ["level", F.desc("weight"), F.desc("writer")]
    )
    return materialize(
        best.select(
            "key", F.col("writer").alias("parent"), F.col("level").alias("quote_level")
        )
    )


def _find_roots(parents: DataFrame) -> DataFrame:
    """Every reply's ``root`` and ``depth``. Each step doubles how far up it points, and parents are always earlier."""
    state = parents.select(
        "key",
        F.col("parent").alias("root"),
        F.lit(1).alias("depth"),
        F.lit(False).alias("done"),
    )
    while not (climbing := state.filter(~F.col("done"))).isEmpty():
        above = state.select(
            F.col("key").alias("up"), F.struct("root", "depth", "done").alias("above")
        )
        moved = lookup_join(
            climbing.withColumn("up", F.col("root.key")), above, ["up"], "left"
        ).select(
            "key",
            F.coalesce("above.root", "root").alias("root"),
            (F.col("depth") + F.coalesce("above.depth", F.lit(0))).alias("depth"),
            F.coalesce("above.done", F.lit(True)).alias("done"),
        )
        state = stored(state.filter("done").unionByName(moved))
    return state.drop("done")


def link_replies(messages: DataFrame, min_match_chars: int = 20) -> DataFrame:
    """Place every message (``message_id``, ``sent_at``, ``role``, ``text``) in its thread.

    A message's parent is the earlier message that wrote most of its shallowest quote that can be traced; a tie goes to
    the later one. The match must have ``min_match_chars`` letters and digits, or be the whole quote. If the direct
    parent is missing, a nested quote can still lead to an ancestor, which ``quote_level`` then shows.

    The result has ``thread_id`` (the id of the thread's first message), ``thread_key`` (distinct even where ids are
    not), ``turn`` from 1 by depth and then time, ``message_id``, ``parent_id``, ``quote_level``, ``depth``, ``role``
    and ``content``, the text without quotes.

    A null text counts as empty. A message that quotes nothing traceable starts a thread. Equal times are ordered by
    id, and null times and ids come first. Repeated rows count once, while different rows with one id are different
    messages. Other columns are not read.
    """
    keyed = _with_message_keys(messages)
    parents = _find_parents(keyed, min_match_chars)
    linked = (
        keyed.select("key", "message")
        .distinct()
        .join(parents, "key", "left")
        .join(_find_roots(parents), "key", "left")
    )
    root = F.coalesce("root", "message")
    threads = linked.select(
        "key",
        "message",
        root.message_id.alias("thread_id"),
        root.key.alias("thread_key"),
        F.col("parent.message_id").alias("parent_id"),
        "quote_level",
        F.coalesce("depth", F.lit(0)).alias("depth"),
    )
    turns = with_positions(
        threads, "thread_key", ["depth", "message"]
    ).withColumnRenamed("position", "turn")
    contents = keyed.select(
        "key", "role", strip_quotes(F.col("text")).alias("content")
    ).dropDuplicates(["key"])
    place = (
        "thread_id",
        "thread_key",
        "turn",
        "message.message_id",
        "parent_id",
        "quote_level",
        "depth",
    )
    return turns.join(contents, "key").select(*place, "role", "content")


def format_conversations(turns: DataFrame, max_turns: int = 64) -> DataFrame:
    """Gather the result of ``link_replies`` into ``messages`` arrays, and render each as one ``chat`` text.

    A thread of more than ``max_turns`` continues in further rows, numbered by ``part``. In the rendering a null role
    is ``user``, and turn marks inside a message are broken up so that they cannot start a turn.
    """

    def rendered(message: Column) -> Column:
        body = F.concat(
            F.coalesce(message.role, F.lit(UNKNOWN_ROLE)), F.lit("\n"), message.content
        )
        return F.concat(
            F.lit(TURN_START),
            F.replace(body, F.lit("<|im_"), F.lit("< |im_")),
            F.lit(TURN_END),
        )

    part = F.floor((F.col("turn") - 1) / max_turns).alias("part")
    in_order = F.sort_array(
        F.collect_list(F.struct("turn", "message_id", "parent_id", "role", "content"))
    )
    parts = turns.groupBy("thread_key", "thread_id", part).agg(
        in_order.alias("messages")
    )
    chat = F.array_join(F.transform("messages", rendered), "\n")
    return parts.select(
        "thread_id",
        "part",
        F.size("messages").alias("n_turns"),
        "messages",
        chat.alias("chat"),
    )
