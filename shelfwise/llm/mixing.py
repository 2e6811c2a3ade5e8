"""Mixing text sources to target weights with a low-discrepancy schedule.

The mix is a sequence of slots.  Slot i takes the i-th van der Corput point in
[0, 1) and maps it through the cumulative target shares to a source, so every
stretch of the mix, short or long, follows the weights closely.  A source's
documents stand in a hashed (reproducibly shuffled) order, and its stream of
words, repeated as often as needed, is cut into equal blocks, one per slot; the
source's r-th slot takes its r-th block.

Everything is DataFrame expressions.  Order numbers and running sums come from
range-partitioned passes, so a source that holds a third of all rows is spread
over many tasks; only narrow rows without texts are exchanged.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.joins import broadcast_if_small
from ..functions.ranking import rank_within
from .frames import null_safe_key, whole_text

#: Words in a slot, about.  Each source's blocks are equal and near this size.
BLOCK_WORDS = 1024
#: A source is read at most so many times.
MAX_REPEATS = 3
#: Weights of the sources in order of their names, repeating.
WEIGHT_CYCLE = (1, 2, 3)

_SPACES = " \t\n\x0b\x0c\r"


def word_count(text: Column) -> Column:
    """Number of runs of characters other than space, tab, line feed, VT, FF and CR."""
    inner = F.btrim(text, F.lit(_SPACES))
    return F.when(inner == "", 0).otherwise(F.size(F.split(inner, r"[\x20\x09-\x0D]+"))).cast("long")


def source_targets(sized: DataFrame, max_repeats: int = MAX_REPEATS) -> DataFrame:
    """One row per source: source, number, weight, source_size and target.

    All sizes together are shared by weight.  A target stops at ``max_repeats``
    times its source's size and the excess is shared again by weight among the
    others, until none is above.
    """
    sizes = sized.groupBy("source", "name").agg(F.sum("size").alias("source_size"))
    cycle = F.array(*[F.lit(w) for w in WEIGHT_CYCLE])
    numbered = rank_within(sizes, [], [F.col("name").asc_nulls_last()], rank_col="number")
    weighted = numbered.withColumn(
        "weight", F.element_at(cycle, ((F.col("number") - 1) % len(WEIGHT_CYCLE) + 1).cast("int"))
    ).checkpoint()
    most = F.col("source_size") * max_repeats
    per_weight, full = 0.0, -1
    while True:
        above = most <= F.lit(per_weight) * F.col("weight")
        sums = weighted.agg(
            F.sum("source_size").alias("total"),
            F.coalesce(F.sum(F.when(above, most)), F.lit(0)).alias("fixed"),
            F.sum(F.when(~above, F.col("weight"))).alias("free"),
            F.count_if(above).alias("full"),
        ).first()
        if not sums["free"] or sums["full"] == full:
            break
        full = sums["full"]
        per_weight = (sums["total"] - sums["fixed"]) / sums["free"]
    return weighted.withColumn("target", F.least(most.cast("double"), F.lit(per_weight) * F.col("weight")))


def _van_der_corput(i: Column) -> Column:
    """The binary digits of ``i`` mirrored at the point: 0, 1/2, 1/4, 3/4, 1/8, ..."""
    digits = F.bin(i)
    return F.conv(F.reverse(digits), 2, 10).cast("double") / F.pow(F.lit(2.0), F.length(digits))


def slot_schedule(targets: DataFrame, block_words: int = BLOCK_WORDS) -> DataFrame:
    """The slots of the mix: slot, source and turn (0, 1, ... within the source).

    A source whose share is too small for any point gets one slot at the end.
    """
    ends = rank_within(
        targets.filter("target > 0").select("source", "number", "target"), [], [F.col("number")], "target"
    ).checkpoint()
    total, last, n = ends.agg(F.sum("target"), F.max("running_sum"), F.count(F.lit(1))).first()
    if not n:
        return ends.select(F.lit(0).cast("long").alias("slot"), "source", F.lit(0).cast("long").alias("turn"))
    n_slots = int(-(-total // block_words))
    cells = 1 << (4 * n).bit_length()
    low, high = (F.col("running_sum") - F.col("target")) / last, F.col("running_sum") / last
    # Each source covers a few of the equal cells of [0, 1), so a point finds its source by an equality join.
    spans = ends.select("source", low.alias("low"), high.alias("high")).withColumn(
        "cell",
        F.explode(F.sequence(F.floor(F.col("low") * cells), F.least(F.floor(F.col("high") * cells), F.lit(cells - 1)))),
    )
    points = ends.sparkSession.range(n_slots).select(F.col("id").alias("slot"), _van_der_corput(F.col("id")).alias("at"))
    dealt = (
        points.withColumn("cell", F.floor(F.col("at") * cells))
        .join(spans, "cell")
        .filter((F.col("at") >= F.col("low")) & (F.col("at") < F.col("high")))
        .select("slot", "source")
    )
    ranked = rank_within(dealt, ["source"], [F.col("slot")], rank_col="turn")
    turns = ranked.select("slot", "source", (F.col("turn") - 1).alias("turn")).checkpoint()
    missed = ends.join(turns.filter("turn = 0"), "source", "left_anti")
    return turns.unionByName(
        missed.select((F.col("number") + n_slots).alias("slot"), "source", F.lit(0).cast("long").alias("turn"))
    )


def mix_sources(
    docs: DataFrame,
    doc_id: str = "doc_id",
    text: str = "text",
    source: str = "source",
    block_words: int = BLOCK_WORDS,
    max_repeats: int = MAX_REPEATS,
    key: Column | None = None,
) -> DataFrame:
    """The pieces of the mix: which words of which document each slot takes.

    Columns: doc_id, row_key (``key`` evaluated on the input row, or null),
    size, source_size, target, place (the document's place in its source),
    slot, and from_word and to_word (exclusive) within the document.  Documents
    that the mix does not take have one row with null slot and words.  Texts
    that are null or blank have size 0.  Rows whose source is null form one
    source, the last in order.
    """
    sized = docs.select(
        F.col(doc_id).alias("doc_id"),
        (F.lit(None).cast("long") if key is None else key).alias("row_key"),
        null_safe_key(source).alias("source"),
        F.col(source).cast("string").alias("name"),
        word_count(whole_text(text)).alias("size"),
    ).checkpoint()
    targets = source_targets(sized, max_repeats).select("source", "number", "source_size", "target").checkpoint()
    slots = slot_schedule(targets, block_words).checkpoint()
    shuffled = [F.xxhash64("doc_id", F.lit(11)), F.col("doc_id"), F.col("row_key"), F.col("size")]
    placed = rank_within(sized.drop("name"), ["source"], shuffled, "size", rank_col="place")
    blocks = slots.groupBy("source").agg(F.count(F.lit(1)).alias("n_blocks"))
    streams = targets.join(blocks, "source", "left").withColumn("block", F.col("target") / F.col("n_blocks"))
    # Normally a few rows, which spare a source that holds a third of all documents a task of its own.
    streams = broadcast_if_small(streams.drop("number").checkpoint())
    # The document's stretch of the stream in each reading of the source, cut at the target's end.
    first = F.col("running_sum") - F.col("size") + F.col("reading") * F.col("source_size")
    readings = (
        placed.join(streams, "source")
        .withColumn("reading", F.explode(F.sequence(F.lit(0), F.lit(max_repeats - 1))))
        .withColumn("first", first)
        .withColumn("end", F.least(F.col("first") + F.col("size"), F.floor("target")))
    )
    turn = F.greatest(F.floor(F.col("first") / F.col("block")) - 1, F.lit(0))
    last_turn = F.least(F.floor(F.col("end") / F.col("block")) + 1, F.col("n_blocks") - 1)
    taken = F.col("end") > F.col("first")
    cut = readings.withColumn(
        "turn", F.explode(F.when(taken, F.sequence(turn, last_turn)).otherwise(F.array(F.lit(None).cast("long"))))
    )
    last_block = F.col("turn") + 1 >= F.col("n_blocks")
    pieces = (
        cut.withColumn("begin", F.greatest("first", F.floor(F.col("turn") * F.col("block"))))
        .withColumn(
            "stop",
            F.least("end", F.when(last_block, F.col("end")).otherwise(F.floor((F.col("turn") + 1) * F.col("block")))),
        )
        .filter((F.col("stop") > F.col("begin")) | (F.col("turn").isNull() & (F.col("reading") == 0)))
    )
    return pieces.join(slots, ["source", "turn"], "left").select(
        "doc_id",
        "row_key",
        "source",
        "place",
        "size",
        "source_size",
        "target",
        "slot",
        F.when(F.col("turn").isNotNull(), F.col("begin") - F.col("first")).alias("from_word"),
        F.when(F.col("turn").isNotNull(), F.col("stop") - F.col("first")).alias("to_word"),
    )


def words_taken(pieces: DataFrame) -> DataFrame:
    """One row per document: doc_id, row_key, size, source_size, target and taken, the words that the mix takes."""
    return (
        pieces.groupBy("source", "place", "doc_id", "row_key", "size", "source_size", "target")
        .agg(F.coalesce(F.sum(F.col("to_word") - F.col("from_word")), F.lit(0)).alias("taken"))
        .drop("source", "place")
    )


def apply_mix(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", source: str = "source") -> DataFrame:
    """``docs`` as the mix takes them: each document as many times as its words are taken, rounded.

    All columns stay.  A document of which the mix takes less than half goes.
    """
    key = F.xxhash64(null_safe_key(doc_id), null_safe_key(source), whole_text(text))
    taken = words_taken(mix_sources(docs, doc_id, text, source, key=key))
    times = taken.filter("size > 0").groupBy("row_key").agg(F.round(F.avg(F.col("taken") / F.col("size"))).alias("times"))
    return (
        docs.select(F.struct("*").alias("doc"), key.alias("row_key"))
        .join(times.filter("times > 0"), "row_key")
        .select("doc", F.explode(F.sequence(F.lit(1), F.col("times").cast("int"))).alias("copy"))
        .select("doc.*")
    )
