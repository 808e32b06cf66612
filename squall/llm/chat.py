"""Formatting reply trees as training conversations, with a loss mask.

Each chosen path from a root to a leaf becomes one text of turns::

    <|im_start|>role<|im_sep|>text<|im_end|>

Control strings inside roles and texts are escaped: ``<|`` gets a backslash in between,
and so does what already looks escaped, which makes the step reversible. Everything
here is DataFrame expressions.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from squall.llm.common import stored

START, SEPARATOR, END = "<|im_start|>", "<|im_sep|>", "<|im_end|>"
ASSISTANT = "assistant"


def escaped(text: Column) -> Column:
    return F.regexp_replace(text, r"<(\\*)\|", r"<$1\\|")


def unescaped(text: Column) -> Column:
    return F.regexp_replace(text, r"<\\(\\*)\|", r"<$1|")


def reply_chain(rows: DataFrame, tree: str, order: list[str], role: str, text: str) -> DataFrame:
    """Messages of plain conversations as ``branch_paths`` and ``formatted`` take them.

    Rows of a ``tree`` are placed by ``order`` (nulls first), ties by role and text; each
    replies to the one before it.
    """
    by_turn = Window.partitionBy("tree").orderBy(*(f"by{i}" for i in range(len(order))), "role", "text")
    placed = rows.select(
        F.col(tree).alias("tree"),
        *(F.col(c).alias(f"by{i}") for i, c in enumerate(order)),
        F.coalesce(F.col(role), F.lit("")).alias("role"),
        F.coalesce(F.col(text), F.lit("")).alias("text"),
    ).withColumn("place", F.row_number().over(by_turn).cast("long"))
    parent = F.when(F.col("place") > 1, F.col("place") - 1)
    return placed.select("tree", "place", parent.alias("parent"), "role", "text", F.lit(0.0).alias("score"))


def branch_paths(messages: DataFrame, branches: int = 1) -> DataFrame:
    """The messages on the best ``branches`` root-to-leaf paths of each tree, with ``branch`` (its rank).

    ``messages`` has ``tree``, ``place`` (unique in its tree and above its parent's), ``parent``
    (a place; a root has none), ``role``, ``text`` and ``score``. Self-joins double the distance that
    every message sees upwards, so that a path of n messages takes about log2(n) of them, and add
    up scores on the way. The best leaves then gather all messages above them by the same
    distances, longest first. Messages that see their root take no further part, so a long
    conversation costs the short ones nothing. Paths rank by total score, null counting as 0, then by the later
    leaf. A message whose parent isn't there belongs to no path. Without messages, there are no paths.
    """
    up = F.col("parent").cast("long").alias("up")
    hops = [stored(messages.select("tree", F.col("place").cast("long").alias("place"), up, F.coalesce("score", F.lit(0.0)).alias("score"), F.lit(True).alias("whole")))]
    replied = hops[0].select("tree", F.col("up").alias("place")).where("place IS NOT NULL").distinct()
    done = [hops[0].where("up IS NULL")]
    while not (going := hops[-1].where("up IS NOT NULL")).isEmpty():
        known = reduce(DataFrame.unionByName, done, going)
        further = going.alias("m").join(known.alias("above"), F.expr("m.tree <=> above.tree AND m.up = above.place"), "left")
        score = F.col("m.score") + F.coalesce("above.score", F.lit(0.0))
        hops.append(stored(further.select("m.tree", "m.place", "above.up", score.alias("score"), F.coalesce("above.whole", F.lit(False)).alias("whole"))))
        done.append(hops[-1].where("up IS NULL"))
    ends = reduce(DataFrame.unionByName, done).where("whole")
    leaves = ends.alias("m").join(replied.alias("r"), F.expr("m.tree <=> r.tree AND m.place = r.place"), "left_anti")
    rank = F.row_number().over(Window.partitionBy("tree").orderBy(F.desc("score"), F.desc("place")))
    found = [stored(leaves.withColumn("branch", rank).where(F.col("branch") <= branches).select("tree", "branch", "place"))]
    for hop in reversed(hops[:-1]):
        below = reduce(DataFrame.unionByName, found).alias("p")
        above = below.join(hop.where("up IS NOT NULL").alias("h"), F.expr("p.tree <=> h.tree AND p.place = h.place"))
        found.append(stored(above.select("p.tree", "p.branch", F.col("h.up").alias("place"))))
    paths = reduce(DataFrame.unionByName, found)
    return messages.alias("m").join(paths.alias("p"), F.expr("m.tree <=> p.tree AND m.place = p.place")).select(
        "m.tree", "p.branch", "m.place", "m.role", "m.text"
    )


def formatted(paths: DataFrame) -> DataFrame:
    """``tree``, ``branch``, ``formatted`` and ``loss_mask`` (true for each turn whose text is learned)."""
    turn = F.concat(F.lit(START), escaped(F.col("role")), F.lit(SEPARATOR), escaped(F.col("text")), F.lit(END))
    turns = F.sort_array(F.collect_list(F.struct("place", turn.alias("turn"), (F.col("role") == ASSISTANT).alias("learned"))))
    return (
        paths.groupBy("tree", "branch")
        .agg(turns.alias("turns"))
        .select("tree", "branch", F.array_join("turns.turn", "").alias("formatted"), F.col("turns.learned").alias("loss_mask"))
    )


def read_turns(text: Column) -> Column:
    """The ``role`` and ``text`` of every turn of a formatted conversation."""
    parts = F.split(text, r"<\|im_end\|>")
    return F.transform(
        F.slice(parts, 1, F.size(parts) - 1),
        lambda t: F.struct(
            unescaped(F.substring_index(F.substr(t, F.lit(len(START) + 1)), SEPARATOR, 1)).alias("role"),
            unescaped(F.substring_index(t, SEPARATOR, -1)).alias("text"),
        ),
    )


def digests(conversations: DataFrame) -> DataFrame:
    """Per formatted conversation, what a reader gets back from it, as counts and digests."""
    read = conversations.withColumn("read", read_turns(F.col("formatted")))
    whole = F.array_join(F.transform("read", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    learned = F.array_join(
        F.transform(F.filter(F.arrays_zip("read", "loss_mask"), lambda t: t["loss_mask"]), lambda t: t["read"]["text"]), ""
    )
    return read.select(
        F.col("tree").alias("conv_id"),
        F.size("read").cast("long").alias("n_turns"),
        F.sha2(whole, 256).alias("turns_sha256"),
        F.length(learned).cast("long").alias("loss_chars"),
        F.sha2(learned, 256).alias("loss_sha256"),
        F.length("formatted").cast("long").alias("formatted_chars"),
    )
