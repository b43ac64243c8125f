"""Chat logs to training text.

A log holds what happened to a conversation: a message starts, streamed pieces
are added to it, a user edits it, an answer is generated anew. Folding the events
in their order gives the final messages. Formatting writes them between turn
marks and says which characters a model should learn from."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

START, END = "<|im_start|>", "<|im_end|>\n"

# Events that begin a message's text afresh; any other adds to it.
AFRESH = ("start", "edit", "regenerate")

# Where a control string of a common chat template would begin: a backslash
# after its first character breaks it up.
CONTROL = r"([<\[])(?=\||/?s>|/?INST\]|<SYS>>|</SYS>>)"


def escaped(text: Column) -> Column:
    return F.regexp_replace(F.replace(text, F.lit("\\"), F.lit("\\\\")), CONTROL, r"$1\\")


def unescaped(text: Column) -> Column:
    return F.regexp_replace(text, r"(?s)\\(.)", "$1")


def fold_events(events: DataFrame) -> DataFrame:
    """The final messages of a log with ``conv_id``, ``message`` (its number in the
    conversation), ``seq``, ``kind``, ``role`` and ``text``: ``conv_id``,
    ``message``, ``role``, ``text``.

    A message's text is that of its last event of a kind in ``AFRESH`` and all
    pieces after it, in order of ``seq``; its role is that event's. A null text
    adds nothing. Repeated events count once. A message without such an event
    starts empty, with the role of its first piece."""
    event = F.struct("seq", F.coalesce(F.col("kind").isin(*AFRESH), F.lit(False)).alias("afresh"), "role", F.coalesce("text", F.lit("")).alias("text"))
    told = events.groupBy("conv_id", "message").agg(F.array_sort(F.collect_set(event)).alias("events"))
    last = F.array_max(F.transform("events", lambda e, i: F.when(e["afresh"], i + 1).otherwise(1)))
    told = told.withColumn("events", F.slice("events", last, F.size("events")))
    return told.select("conv_id", "message", F.col("events")[0]["role"].alias("role"), F.array_join(F.transform("events", lambda e: e["text"]), "").alias("text"))


def format_chats(messages: DataFrame, learned_role: str = "assistant") -> DataFrame:
    """One text for each conversation: ``conv_id``, ``formatted`` and
    ``loss_spans``, for each turn the part of it to learn from, as start and end
    in characters after the turn's start mark; both are 0 in other turns.

    Messages stand in order of ``message``. Control strings inside roles and
    texts are escaped, so the turns can be told apart again. A null role or text
    is empty."""
    role, text = (escaped(F.coalesce(c, F.lit(""))) for c in ("role", "text"))
    turn = F.struct("message", role.alias("role"), text.alias("text"))
    chats = messages.groupBy("conv_id").agg(F.array_sort(F.collect_list(turn)).alias("turns"))

    def span(t):
        start, learned = F.length(t["role"]) + 1, t["role"] == learned_role
        return F.struct(F.when(learned, start).otherwise(0).alias("start"), F.when(learned, start + F.length(t["text"])).otherwise(0).alias("end"))

    written = F.transform("turns", lambda t: F.concat(F.lit(START), t["role"], F.lit("\n"), t["text"], F.lit(END)))
    return chats.select("conv_id", F.array_join(written, "").alias("formatted"), F.transform("turns", span).alias("loss_spans"))


def digests(chats: DataFrame) -> DataFrame:
    """Reads formatted conversations back: ``conv_id``, ``n_turns``; a digest of
    all turns (role and text, a line feed after each); the number of characters
    to learn from and their digest; and the formatted length."""
    marked = F.split("formatted", START.replace("|", r"\|"))
    turns = F.transform(F.slice(marked, 2, F.size(marked)), lambda t: F.substring(t, F.lit(1), F.length(t) - len(END)))
    read = chats.select("conv_id", F.length("formatted").cast("long").alias("formatted_chars"), "loss_spans", turns.alias("turns"))
    learned = F.zip_with("turns", "loss_spans", lambda t, s: unescaped(F.substring(t, s["start"] + 1, s["end"] - s["start"])))
    read = read.withColumn("learned", F.array_join(learned, ""))
    every = F.array_join(F.transform("turns", lambda t: F.concat(unescaped(t), F.lit("\n"))), "")
    return read.select(
        "conv_id",
        F.size("turns").cast("long").alias("n_turns"),
        F.sha2(every, 256).alias("turns_sha256"),
        F.length("learned").cast("long").alias("loss_chars"),
        F.sha2("learned", 256).alias("loss_sha256"),
        "formatted_chars",
    )


def chat_digests(events: DataFrame) -> DataFrame:
    """Folds a log, formats its conversations and returns their digests."""
    return digests(format_chats(fold_events(events)))
