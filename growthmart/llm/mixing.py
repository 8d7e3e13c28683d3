"""Mixing sources to target weights, into shuffled shards of equal size, in built-in functions alone.

A source's documents are laid end to end in a seeded order, over and over if its target calls for it, and
this stream is marked off into blocks of equal length. `growthmart.llm.splitting_tree` decides how many of
each source's blocks every shard gets, a permutation decides which, and each shard shuffles its own
documents. All of that works on sizes; texts move only when the mix is written out.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    asc_nulls_last,
    coalesce,
    col,
    collect_list,
    concat_ws,
    count,
    explode,
    get,
    least,
    lit,
    monotonically_increasing_id,
    pmod,
    row_number,
    sequence,
    shiftright,
    sort_array,
    split,
    struct,
    when,
    xxhash64,
)

from growthmart.functions.numeric import integer_divide
from growthmart.llm.documents import (
    ROW_KEY_COLUMNS,
    to_keyed_rows,
    tiebreak_hash,
    row_key,
    row_with_text,
    word_count,
)
from growthmart.llm.splitting_tree import split_quotas
from growthmart.operators.joins import join_on_keys, skew_aware_join
from growthmart.operators.numbering import number_rows
from growthmart.operators.sizing import get_shuffle_partitions
from growthmart.sources.scratch import stage

# A prime above any number of blocks, so that stepping by it visits each block once.
_STRIDE = 2_850_178_704_830_800_027
_COPIES_PER_CHUNK = 4096
_FULL_KEY_COLUMNS = [*ROW_KEY_COLUMNS, "key_rest"]
_WORD_END = r"(?<=[^\x20\x09-\x0D])(?=[\x20\x09-\x0D])"


@dataclass(frozen=True)
class MixPlan:
    """A planned mix.

    ``entries`` has a row per input row, with its ``size`` and its source's ``source_size`` and ``target``.
    ``placements`` has a row per use of a document: ``shard``, ``position``, ``epoch`` and the ``words`` taken.
    """

    entries: DataFrame
    placements: DataFrame
    shards: int
    dtypes: list[tuple[str, str]]

    def usage(self) -> DataFrame:
        """For every input row, the words ``taken`` and its ``places`` as ``shard:position``, comma-joined."""
        places = sort_array(collect_list(concat_ws(":", "shard", "position")))
        used = self.placements.groupBy("entry").agg(
            F.sum("words").alias("taken"), places.alias("places")
        )
        return self.entries.join(used, "entry", "left").select(
            "doc_id",
            "size",
            "source_size",
            "target",
            coalesce("taken", lit(0)).alias("taken"),
            "source",
            concat_ws(",", "places").alias("places"),
        )

    def rows(self, docs: DataFrame) -> DataFrame:
        """The planned ``docs``, mixed, with all their columns: each shard in one partition, in its shuffled order."""
        if docs.dtypes != self.dtypes:
            raise ValueError(
                f"the mix was planned for rows of {self.dtypes}, not {docs.dtypes}"
            )
        # With keys that are never null, the join reuses the shuffle that sets repeated rows aside.
        texts = (
            to_keyed_rows(docs)
            .withColumn("key_rest", tiebreak_hash(col("row")))
            .dropDuplicates(_FULL_KEY_COLUMNS)
        )
        placed = skew_aware_join(
            self.placements,
            texts,
            _FULL_KEY_COLUMNS,
            spread_by=["shard", "position"],
            keys_like=self.entries,
        )
        opening = array_join(
            F.slice(split("row.text", _WORD_END), 1, col("words").cast("int")), ""
        )
        cut = when(col("words") < col("size"), row_with_text(docs, opening))
        chosen = placed.select(
            "shard", "position", cut.otherwise(col("row")).alias("row")
        )
        dealt = chosen.repartitionById(
            min(self.shards, get_shuffle_partitions(docs)), col("shard").cast("int")
        )
        return dealt.sortWithinPartitions("shard", "position").select("row.*")


def assign_cyclic_weights(
    docs: DataFrame, cycle: Sequence[float] = (5, 2, 1)
) -> DataFrame:
    """Give the sources, in order of code points and with null last, the weights of ``cycle`` over and over."""
    numbered = number_rows(
        docs.select("source").distinct(), "number", [asc_nulls_last("source")], after=-1
    )
    weights = lit([float(weight) for weight in cycle])
    return numbered.select(
        "source", get(weights, (col("number") % len(cycle)).cast("int")).alias("weight")
    )


def plan_mix(
    docs: DataFrame,
    weights: DataFrame,
    share: float = 1.0,
    max_epochs: int = 3,
    whole_documents: bool = False,
    block_words: int = 2048,
    blocks_per_shard: int = 1024,
    seed: int = 0,
) -> MixPlan:
    """Plan a mix of ``share`` times the corpus's words, divided among the sources by their ``weights``.

    No source is used more than ``max_epochs`` times over; what it can't supply goes to the others by
    weight. Each source meets its target to the word, as the one document that crosses it is cut there.
    With ``whole_documents`` that one is instead taken or left, whichever comes nearer.

    Null is a source like any other, and a source without a finite, positive weight gets nothing. Null and
    wordless texts have size 0 and are never placed. Every row is a document, repeated or not, with an id or not.
    The plan depends on the rows and the seed alone, not on their order or partitioning.
    """
    if not 0 <= share < math.inf or min(max_epochs, block_words, blocks_per_shard) < 1:
        raise ValueError(
            "share must be finite and not negative, and epochs and block sizes at least 1"
        )
    identity = [*row_key(), tiebreak_hash(struct("*")).alias("key_rest")]
    measured = docs.select(
        "doc_id", *identity, "source", word_count(col("text")).alias("size")
    )
    sized = stage(measured.groupBy(measured.columns).agg(count("*").alias("copies")))
    sources = _with_targets(sized, weights, share, max_epochs).withColumn(
        "quota", F.round("target").cast("long")
    )
    sources = stage(
        sources.withColumn(
            "blocks", integer_divide(col("quota") + block_words - 1, block_words)
        )
    )
    targeted = skew_aware_join(
        _explode_copies(sized),
        sources,
        ["source"],
        spread_by=[*_FULL_KEY_COLUMNS, "copy"],
        null_safe=True,
    )
    entries = _with_word_offsets(targeted, seed)

    at = col("epoch") * col("source_size") + col("start")
    size, room = col("size"), col("quota") - at
    words = when(2 * room >= size, size) if whole_documents else least(size, room)
    uses = entries.withColumn("epoch", explode(sequence(lit(0), lit(max_epochs - 1))))
    uses = uses.withColumns(
        {"words": words, "block": integer_divide(at, block_words)}
    ).filter(col("words") > 0)

    shards = max(
        math.ceil((sources.agg(F.sum("blocks")).first()[0] or 0) / blocks_per_shard), 1
    )
    dealt = uses.join(
        _assign_blocks_to_shards(sources, shards, seed), ["source_no", "block"]
    )
    use = ["source_no", "epoch", "start"]
    position = (
        row_number().over(
            Window.partitionBy("shard").orderBy(xxhash64(lit(seed), *use), *use)
        )
        - 1
    )
    columns = [
        "entry",
        "doc_id",
        *_FULL_KEY_COLUMNS,
        "source",
        "size",
        "epoch",
        "words",
        "shard",
        position.alias("position"),
    ]
    return MixPlan(entries, dealt.select(columns), shards, docs.dtypes)


def _with_targets(
    sized: DataFrame, weights: DataFrame, share: float, max_epochs: int
) -> DataFrame:
    """Number the sources and fill them, like vessels, to a common level of words per unit of weight."""
    sizes = sized.groupBy("source").agg(
        F.sum(col("size") * col("copies")).alias("source_size")
    )
    usable = weights.filter((col("weight") > 0) & (col("weight") < math.inf))
    given = usable.groupBy("source").agg(F.sum("weight").cast("double").alias("weight"))
    weighted = join_on_keys(sizes, given, ["source"], "left", null_safe=True).fillna(
        0.0, ["weight"]
    )
    sources = number_rows(weighted, "source_no", ["source"], after=-1)

    wanted = share * (sources.agg(F.sum("source_size")).first()[0] or 0)
    capacity = col("source_size") * max_epochs
    level = 0.0
    while True:
        full = col("weight") * level >= capacity
        held, open_weight = sources.agg(
            F.sum(when(full, capacity)), F.sum(when(~full, col("weight")))
        ).first()
        risen = (wanted - (held or 0)) / open_weight if open_weight else level
        if risen <= level:
            return sources.withColumn(
                "target", least(col("weight") * level, capacity)
            ).drop("weight")
        level = risen


def _explode_copies(distinct: DataFrame) -> DataFrame:
    """A row for each of a row's ``copies``, numbered by ``copy`` so that they are drawn apart like any documents.

    The further copies are made in lots, since one row may be repeated too often for a single task.
    """
    last, lot = col("copies") - 1, col("lot")
    lots = distinct.filter(last > 0).withColumn(
        "lot", explode(sequence(lit(1), last, lit(_COPIES_PER_CHUNK)))
    )
    dealt = lots.repartition(
        get_shuffle_partitions(distinct), *_FULL_KEY_COLUMNS, "lot"
    )
    further = dealt.withColumn(
        "copy", explode(sequence(lot, least(lot + _COPIES_PER_CHUNK - 1, last)))
    )
    return (
        distinct.withColumn("copy", lit(0))
        .unionByName(further.drop("lot"))
        .drop("copies")
    )


def _with_word_offsets(rows: DataFrame, seed: int) -> DataFrame:
    """Add a unique ``entry`` and ``start``, the words before the row in its source's seeded order.

    The order is cut into stretches that are summed apart, so no task gets a whole source.
    """
    bits = (4 * get_shuffle_partitions(rows)).bit_length()
    turn = xxhash64(lit(seed), *_FULL_KEY_COLUMNS, "copy")
    stretch = ["source_no", "stretch"]
    earlier = (Window.unboundedPreceding, -1)
    within = F.sum("size").over(
        Window.partitionBy(stretch)
        .orderBy(turn, *_FULL_KEY_COLUMNS, "copy")
        .rowsBetween(*earlier)
    )
    rows = rows.withColumn("stretch", shiftright(turn, 64 - bits))
    before = F.sum(F.sum("size")).over(
        Window.partitionBy("source_no").orderBy("stretch").rowsBetween(*earlier)
    )
    placed = rows.withColumn("within", within).join(
        rows.groupBy(stretch).agg(before.alias("before")), stretch
    )
    start = coalesce("before", lit(0)) + coalesce("within", lit(0))
    numbered = placed.withColumns(
        {"start": start, "entry": monotonically_increasing_id()}
    )
    return stage(numbered.drop("stretch", "within", "before"))


def _assign_blocks_to_shards(sources: DataFrame, shards: int, seed: int) -> DataFrame:
    """The ``shard`` of every ``block``. A shard holds a range of its source's draws, and no two draws are alike."""
    totals = sources.select("source_no", col("blocks").alias("all_blocks"))
    ranges = skew_aware_join(
        stage(split_quotas(sources, shards, seed)),
        totals,
        ["source_no"],
        spread_by=["shard"],
    )
    draws = ranges.withColumn(
        "draw", explode(sequence("first", col("first") + col("blocks") - 1))
    )
    step = col("draw").cast("decimal(19)") * (_STRIDE % col("all_blocks")) + xxhash64(
        lit(seed), "source_no"
    )
    return draws.select(
        "source_no", pmod(step, col("all_blocks")).cast("long").alias("block"), "shard"
    )
