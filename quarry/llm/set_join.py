"""Exact similarity join of word-shingle sets, shared by the line and document operators.

A *unit* is a text with a place (``doc_id``, ``text_hash``, ``at``). Its set holds the hashes of all
runs of ``size`` words. Shingles are ordered by rarity, so two sets with a Jaccard
similarity of at least ``least`` share one of their first few shingles, and only those
are joined.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quarry.llm.columns import WHITE_RUN, runs, with_computed, words
from quarry.llm.stored import checkpointed, stored_table
from quarry.operators.joins import bounded_broadcast

BUCKETS = 1 << 14
PLACE = ["doc_id", "text_hash", "at"]


def rarity_levels(texts: DataFrame) -> Column:
    """How often words occur, as one level per doubling for each of 16,384 hash buckets."""
    each = texts.select(F.explode(F.split("text", WHITE_RUN)).alias("word")).where("word <> ''")
    counts = each.groupBy(F.pmod(F.xxhash64("word"), F.lit(BUCKETS)).cast("int").alias("b")).count().collect()
    levels = [0] * BUCKETS
    for r in counts:
        levels[r["b"]] = int(r["count"]).bit_length()
    return F.from_json(F.lit(str(levels)), "array<tinyint>")


def ranked_shingles(units: DataFrame, levels: Column, size: int) -> DataFrame:
    """Replace ``text`` by ``items``: a hash of each different run of ``size`` words, rarest
    first. The top bits hold the level of the run's rarest word. A shorter text has its whole
    word sequence as one run."""
    def rank(word: Column) -> Column:
        h = F.xxhash64(word)
        return F.shiftleft(F.get(levels, F.pmod(h, F.lit(BUCKETS)).cast("int")).cast("long"), 57).bitwiseOR(F.shiftrightunsigned(h, 7))

    def keyed(rarest: Column, run: Column) -> Column:
        # Arrays known to hold no null are sorted much faster.
        return F.coalesce(rarest.bitwiseAND(-1 << 57).bitwiseOR(F.shiftrightunsigned(F.xxhash64(run), 7)), F.lit(0).cast("long"))

    ranks, shingle = F.col("_ranks"), lambda run: keyed(F.least(*[run[f"w{k}"] for k in range(size)]), run)
    units = with_computed(units, "_ranks", F.transform(words(F.col("text")), rank)).drop("text")
    short = F.when(F.size(ranks).between(1, size - 1), F.array(keyed(F.array_min(ranks), ranks)))
    return with_computed(units, "items", F.coalesce(short, F.sort_array(F.array_distinct(F.transform(runs(ranks, size), shingle))))).drop("_ranks")


def rare_heads(sets: DataFrame, least: float) -> DataFrame:
    """Each unit's place, its set's hash ``set`` and size ``n``, and ``head``: its rarest shingles, as
    many as can hold the first one shared with a similar set. In the signature ``bits``, as long as
    the set is large, each shingle flips one bit."""
    n, last = F.size("items"), F.col("_last")
    sets = with_computed(sets.where(n > 0), "_last", F.pow(F.lit(2), F.ceil(F.log2(F.greatest(n, F.lit(64)) / 64))).cast("int") - 1)

    def flipped(items: Column) -> Column:
        return F.aggregate(items, F.lit(0).cast("long"), lambda bits, x: bits.bitwiseXOR(
            F.call_function("shiftleft", F.lit(1).cast("long"), x.bitwiseAND(63).cast("int"))))

    def in_slot(slot: Column) -> Column:
        return F.filter("items", lambda x: F.shiftright(x, 6).bitwiseAND(last) == slot)

    bits = F.when(last == 0, F.array(flipped(F.col("items")))).otherwise(
        F.transform(F.sequence(F.lit(0), last), lambda slot: flipped(in_slot(slot))))
    return sets.select(*PLACE, F.xxhash64("items", n).alias("set"), n.alias("n"),
                       F.slice("items", F.lit(1), (n - F.ceil(n * F.lit(least) - F.lit(1e-9)) + 1).cast("int")).alias("head"),
                       bits.alias("bits"))


def may_be_similar(least: float) -> Column:
    """Whether sets of sizes ``n`` and ``m`` with the signatures ``bits`` and ``other_bits`` can be similar.

    Every bit that differs stands for at least one shingle that only one of the sets has, so no
    similar pair is refused. A signature twice as long as the other is first folded to its length.
    """
    bits, others = F.col("bits"), F.col("other_bits")
    flipped = lambda a, b: F.zip_with(a, b, lambda x, y: x.bitwiseXOR(y))

    def folded(long: Column, short: Column) -> Column:
        half = F.size(short)
        return F.when(F.size(long) == 2 * half, flipped(F.slice(long, F.lit(1), half), F.slice(long, half + 1, half))).otherwise(long)

    differ = F.aggregate(flipped(folded(bits, others), folded(others, bits)), F.lit(0), lambda total, x: total + F.bit_count(x))
    most = (F.col("n") + F.col("m") - F.coalesce(differ, F.lit(0))) / 2
    return ((F.least("n", "m") >= least * F.greatest("n", "m") - 1e-9)
            & (most >= least / (1 + least) * (F.col("n") + F.col("m")) - 1e-6))


def parts_by_size(lists: DataFrame, least: float) -> DataFrame:
    """Cut the list of each shingle ``item`` into parts, numbered by ``part``, so that only sets of one part can be similar.

    A list names the sets (``id``, of size ``n``) that hold the shingle, and how many rarer shingles each has
    ``before`` it. If it is the first shingle that two sets share, they share at most what each has from there on,
    which is enough only if neither set is too large for the other. In order of size, a part ends where
    the next set is too large for all before it.
    """
    largest = (F.col("n") - F.col("before")) * ((1 + least) / least) - F.col("n") + 1e-6
    order = Window.partitionBy("item").orderBy("n", "id")
    cut = F.coalesce(F.max(largest).over(order.rowsBetween(Window.unboundedPreceding, -1)) < F.col("n"), F.lit(False))
    return (lists.withColumn("cut", cut.cast("int"))
            .withColumn("part", F.sum("cut").over(order.rowsBetween(Window.unboundedPreceding, 0))).drop("cut"))


class SetJoin:
    """Links between different sets of one table.

    ``heads`` is a stored table with the place, ``set``, ``n``, ``head`` and ``bits`` of every unit. Each
    different set gets a number ``id`` in the order of first places.

    The sets that hold one shingle form a list, which is cut into parts of similar sizes, each led by
    its first set. Near copies share many shingles, so they meet in many lists, but these have few leaders. ``met`` therefore keeps each set
    once per leader, and sets are compared if they have a leader in common.

    ``items_of(places)`` gives ``id`` and ``items`` of the units at the given
    places, so that full sets move only for candidate pairs; ``similar`` keeps the pairs
    whose ``items`` and ``others`` are similar enough.
    """

    def __init__(self, heads: DataFrame, least: float, items_of: Callable[[DataFrame], DataFrame],
                 similar: Callable[[DataFrame, float], DataFrame] | None = None):
        self.least, self.items_of, self.similar = least, items_of, similar or similar_arrays
        self.sets = stored_table(heads.groupBy("set").agg(F.min(F.struct(*PLACE)).alias("first"), F.count(F.lit(1)).alias("units"),
                                                          F.min("n").alias("n"), F.min("bits").alias("bits"))
                                 .orderBy("first").withColumn("id", F.monotonically_increasing_id()), "sets")
        # One shuffle by shingle finds the shared ones, however many there are.
        holders = Window.partitionBy("item")
        lists = (heads.select("set", F.posexplode("head").alias("before", "item"))
                 .select("set", "item", "before", F.min("set").over(holders).alias("lo"), F.max("set").over(holders).alias("hi")).where("lo <> hi"))
        # One shuffle by set serves both the removal of repeated sets and the join with their numbers.
        lists = lists.select("set", "item", "before").repartition("set").dropDuplicates(["set", "item"])
        posted = stored_table(lists.join(self.sets.select("set", "id", "n"), "set").select("item", "id", "n", "before"), "shared-shingles")
        part = Window.partitionBy("item", "part")
        met = (parts_by_size(posted, least).select("id", F.min("id").over(part).alias("leader"), F.max("id").over(part).alias("last"))
               .where("leader <> last").groupBy("id", "leader").count())
        self.met = stored_table(met.join(self.sets.select("id", "n", "bits"), "id"), "leaders")

    def links_to_first(self) -> DataFrame:
        """Similar pairs of a set with the leader that it most often meets.

        A group of near copies gives one pair per member here, not all pairs.
        """
        leaders = self.met.where("id = leader").select("leader", F.col("n").alias("m"), F.col("bits").alias("other_bits"))
        near = self.met.where("id <> leader").join(leaders, "leader").where(may_be_similar(self.least))
        best = near.groupBy("id").agg(F.max(F.struct("count", "leader")).alias("b"))
        return self.verified(best.select("id", F.col("b.leader").alias("other")))

    def other_links(self, group: DataFrame) -> DataFrame:
        """Similar pairs of sets that ``group`` (``id``, ``group``) leaves in different groups.

        ``other`` is the earlier set. Sets whose group is null need no partner any more; they are only
        partners of later sets.
        """
        met = checkpointed(self.met.drop("count").join(group, "id"))
        mixed = (met.groupBy("leader").agg(F.min("group").alias("lo"), F.max("group").alias("hi"), F.count_if(F.col("group").isNull()).alias("done"))
                 .where("lo <> hi or (lo is not null and done > 0)").select("leader"))
        met = met.join(mixed, "leader")
        others = met.toDF(*[{"id": "other", "n": "m", "bits": "other_bits", "group": "other_group"}.get(c, c) for c in met.columns])
        pairs = met.where("group is not null").join(others, "leader").where("other < id and not group <=> other_group")
        return self.verified(pairs.where(may_be_similar(self.least)).select("id", "other").distinct())

    def verified(self, pairs: DataFrame) -> DataFrame:
        """The pairs (``id``, ``other``) whose whole sets are similar enough."""
        pairs = checkpointed(pairs)
        wanted = pairs.select("id").union(pairs.select("other")).distinct()
        places = checkpointed(self.sets.select("id", "first.*").join(bounded_broadcast(wanted), "id"))
        whole = stored_table(self.items_of(places).select("id", "items").dropDuplicates(["id"]), "candidates")
        both = whole.join(bounded_broadcast(pairs), "id").join(whole.toDF("other", "others"), "other")
        return checkpointed(self.similar(both, self.least).select("id", "other"))


def similar_arrays(pairs: DataFrame, least: float) -> DataFrame:
    """The rows of ``pairs`` whose arrays ``items`` and ``others`` are similar enough."""
    shared = F.size(F.array_intersect("items", "others"))
    return pairs.where(100 * shared >= round(least * 100) * (F.size("items") + F.size("others") - shared))
