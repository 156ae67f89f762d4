r"""Format conversations as training examples with one reply to learn each.

Every assistant turn becomes an example of its own: all turns before it are
context, and only the reply is trained on.  Turns after the last reply form a
final example without a trainable part, so that nothing is lost.

A turn is written as ``<turn ROLE>TEXT</turn>`` and a line break.  Inside roles
and texts a backslash stands before every backslash, ``<`` and ``>``, so no text
can open or close a turn, and the original comes back when it is removed.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

TRAINED_ROLE = "assistant"
_TURN = re.compile(r"<turn ((?:[^\\>]|\\.)*+)>((?:[^\\<]++|\\.)*+)</turn>\n", re.DOTALL)
_ESCAPED = re.compile(r"\\(.)", re.DOTALL)


def _escaped(text: Column) -> Column:
    return F.regexp_replace(F.coalesce(text, F.lit("")), r"([\\<>])", r"\\$1")


def unescape(text: str) -> str:
    return _ESCAPED.sub(r"\1", text)


def read_turns(example: str) -> list[tuple[str, str]]:
    """The (role, text) pairs that an example was made from."""
    return [(unescape(role), unescape(text)) for role, text in _TURN.findall(example)]


def format_conversations(conversations: DataFrame) -> DataFrame:
    """Turn ``conversations`` (conv_id, turn, role, text) into training examples.

    Returns ``conv_id``, ``example`` (its number in the conversation, from 0),
    ``text``, and ``loss_start`` and ``loss_length``: the characters of
    ``text`` that are trained on.

    Turns are ordered by ``turn``, nulls first, then by role and text.  Null
    roles and texts count as empty, repeated rows stay repeated turns, and
    rows with a null id form one conversation.  Other columns are ignored.
    An example holds its whole context, so a conversation has to fit into the
    memory of a task.
    """
    turn = F.struct("turn", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))
    turns = conversations.groupBy("conv_id").agg(F.sort_array(F.collect_list(turn)).alias("turns"))
    opened = F.transform("turns", lambda t: F.concat(F.lit("<turn "), _escaped(t["role"]), F.lit(">")))
    places = F.sequence(F.lit(0), F.size("turns") - 1)
    replies = F.filter(places, lambda i: F.get(F.col("turns"), i)["role"] == TRAINED_ROLE)
    after = F.coalesce(F.get("replies", F.size("replies") - 1), F.lit(-1)) < F.size("turns") - 1
    written = (turns.select("conv_id", "turns", opened.alias("opened"),
                            F.transform("turns", lambda t: _escaped(t["text"])).alias("texts"), replies.alias("replies"))
               .withColumn("ends", F.when(after, F.concat("replies", F.array(F.size("turns") - 1))).otherwise(F.col("replies")))
               .select("conv_id", "opened", "texts", F.size("replies").alias("n"), F.posexplode("ends").alias("example", "at")))
    whole = F.zip_with("opened", "texts", lambda o, t: F.concat(o, t, F.lit("</turn>\n")))
    before = F.array_join(F.slice(whole, F.lit(1), F.col("at")), "")
    reply, trained = F.get("texts", F.col("at")), F.col("example") < F.col("n")
    return (written.select("conv_id", "example", F.concat(before, F.get("opened", F.col("at"))).alias("context"),
                           reply.alias("reply"), trained.alias("trained"))
            .select("conv_id", "example", F.concat("context", "reply", F.lit("</turn>\n")).alias("text"),
                    F.length("context").alias("loss_start"),
                    F.when(F.col("trained"), F.length("reply")).otherwise(0).alias("loss_length")))


def digest_examples(examples: DataFrame) -> DataFrame:
    """Check sums of each conversation, read back from its examples.

    Returns ``conv_id``, ``n_turns``, ``turns_sha256`` (over role, line break,
    text and line break of every turn), ``loss_chars`` and ``loss_sha256`` (all
    trained text in order, unescaped) and ``formatted_chars``.
    """
    trained = F.when(F.col("loss_length") > 0, F.struct("example", F.substring(
        "text", F.col("loss_start") + 1, F.col("loss_length")).alias("reply")))
    whole = (examples.groupBy("conv_id")
             .agg(F.max_by("text", "example").alias("last"), F.sort_array(F.collect_list(trained)).alias("trained"),
                  F.sum(F.length("text")).alias("formatted_chars"))
             .select("conv_id", "last", F.col("trained")["reply"].alias("replies"), "formatted_chars"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for last, replies in zip(batch.column(1), batch.column(2)):
                turns = read_turns(last.as_py())
                learned = "".join(unescape(r) for r in replies.as_py())
                rows.append((len(turns), hashlib.sha256("".join(f"{r}\n{t}\n" for r, t in turns).encode()).hexdigest(),
                             len(learned), hashlib.sha256(learned.encode()).hexdigest()))
            columns = [pa.array(c) for c in zip(*rows)] if rows else [pa.array([], t) for t in (pa.int64(), pa.string()) * 2]
            yield pa.RecordBatch.from_arrays([batch.column(0), *columns, batch.column(3)],
                                             ["conv_id", "n_turns", "turns_sha256", "loss_chars", "loss_sha256", "formatted_chars"])

    return whole.withColumn("conv_id", F.col("conv_id").cast("long")).mapInArrow(
        run, "conv_id long, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long")


def formatted_conversations(conversations: DataFrame, folder: str) -> DataFrame:
    """Write the examples as Parquet to ``folder``, read them back and return their check sums."""
    spark = conversations.sparkSession
    examples = format_conversations(conversations)
    examples.write.parquet(folder)
    return digest_examples(spark.read.schema(examples.schema).parquet(folder))
