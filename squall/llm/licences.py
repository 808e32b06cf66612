"""Finding licence notices anywhere in texts by Dice similarity to templates, in DataFrame expressions."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from squall.llm.licence_texts import TEMPLATES

#: Dice coefficient from which a notice counts as found.
SIMILAR = 0.8


def _words(text: Column) -> Column:
    """Lower-case runs of letters and numbers."""
    return F.split(F.trim(F.regexp_replace(F.lower(text), r"[^\p{L}\p{N}]+", " ")), " ")


def _pairs(words: Column) -> Column:
    """All pairs of neighbouring words, in order."""
    n = F.size(words) - 1
    return F.zip_with(F.slice(words, 1, n), F.slice(words, 2, n), lambda a, b: F.concat(a, F.lit(" "), b))


def _anchors(templates: DataFrame) -> DataFrame:
    """``pair``, ``first`` (its first word) and ``uses``: the templates it anchors, and where it stands in them.

    A window as similar as ``SIMILAR`` holds at least SIMILAR / (2 - SIMILAR) of a template's
    distinct pairs. So it holds one of any choice of more than the rest; the longest pairs are
    chosen, since they are rare in other texts.
    """
    longest = F.array_sort(F.transform("pairs", lambda p: F.struct((-F.length(p)).alias("size"), p.alias("pair"))))
    spare = F.floor(F.size("pairs") * (1 - SIMILAR / (2 - SIMILAR)) + 1e-9).cast("int")
    chosen = templates.select("*", F.slice(longest, 1, spare + 1)["pair"].alias("chosen"))
    placed = chosen.select("*", F.posexplode(_pairs(F.col("words"))).alias("offset", "pair")).where(F.array_contains("chosen", F.col("pair")))
    use = F.struct("offset", "place", "licence", F.size("words").alias("length"), "pairs")
    return placed.groupBy("pair").agg(F.collect_list(use).alias("uses")).withColumn("first", F.substring_index("pair", " ", 1))


def notices(docs: DataFrame, key: str = "doc_id", text: str = "text", templates: tuple = TEMPLATES) -> DataFrame:
    """``key``, ``licence``, ``score`` and ``n_notices`` for each licence found in a row's text.

    Texts are read as words, so line breaks, comment marks and punctuation don't matter. Wherever
    a text has a word pair that anchors a template, the window that lines up with the template is
    compared with it, if its number of pairs lets the Dice coefficient reach ``SIMILAR``. Where
    windows overlap, each word belongs to the one with most pairs shared with its template, less
    all pairs that only one of them has (ties: the earlier template, then the earlier window);
    a window counts if over half of its words are its own. So a licence that contains another's
    text is told from it. Null and empty texts hold no notice; rows equal in key and text count once.
    """
    made = docs.sparkSession.createDataFrame([(i, *t) for i, t in enumerate(templates)], "place int, licence string, text string")
    known = made.select("place", "licence", _words(F.col("text")).alias("words")).withColumn("pairs", F.array_distinct(_pairs(F.col("words"))))
    anchors = _anchors(known)
    firsts = [r["first"] for r in anchors.select("first").distinct().orderBy("first").collect()]

    rows = docs.select(F.col(key).alias("key"), F.xxhash64(text).alias("mark"), _words(F.col(text)).alias("words"))
    spots = rows.select("key", "mark", "words", F.posexplode("words").alias("at", "word")).where(F.col("word").isin(firsts))
    pair = F.concat("word", F.lit(" "), F.get("words", F.col("at") + 1))
    # The templates are an argument of a fixed size, whatever the size of the table.
    hits = spots.withColumn("pair", pair).join(F.broadcast(anchors.drop("first")), "pair")
    lined_up = hits.select("key", "mark", "words", "at", F.explode("uses").alias("use")).select(
        "key", "mark", "use", F.greatest(F.lit(0), F.col("at") - F.col("use.offset")).alias("start"), "words"
    )
    windows = lined_up.select("key", "mark", "use", "start", F.slice("words", F.col("start") + 1, F.col("use.length")).alias("words"))
    own, wanted = F.size("pairs"), F.size("use.pairs")
    low, high = SIMILAR / (2 - SIMILAR), (2 - SIMILAR) / SIMILAR
    compared = (
        windows.select("key", "mark", "use", "start", F.size("words").alias("length"), F.array_distinct(_pairs(F.col("words"))).alias("pairs"))
        .where(own.between(wanted * low, wanted * high))
        .select("key", "mark", "use", "start", "length", own.alias("own"), F.size(F.array_intersect("pairs", "use.pairs")).alias("shared"))
        .withColumn("score", 2 * F.col("shared") / (F.col("own") + wanted))
        .where(F.col("score") >= SIMILAR)
    )
    gain = (3 * F.col("shared") - F.col("own") - wanted).alias("gain")
    window = F.struct(gain, (-F.col("use.place")).alias("place"), (-F.col("start")).alias("start"), "length", "score", "use.licence")
    found = compared.select("key", "mark", window.alias("window")).distinct()
    covered = F.explode(F.sequence(-F.col("window.start"), F.col("window.length") - F.col("window.start") - 1)).alias("at")
    owners = found.select("*", covered).groupBy("key", "mark", "at").agg(F.max("window").alias("window"))
    kept = owners.groupBy("key", "mark", "window").count().where(2 * F.col("count") > F.col("window.length"))
    return kept.groupBy(F.col("key").alias(key), F.col("window.licence").alias("licence")).agg(
        F.max("window.score").alias("score"), F.count("*").alias("n_notices")
    )
