"""Mixing sources to target weights, with DataFrame functions only.

The words of each source form one long sequence, cut into blocks of fixed length. Each output
shard draws its blocks by chance: multinomial counts say how many come from which source. A
source's draws are numbered through all shards, and a pseudorandom permutation of its block
numbers turns each draw into a block, so a block comes again only after all others of its source.
Blocks then meet the documents by their number.

Shares are exact to the word: where chance gives a source too many draws, the last ones are left
out; where it gives too few, one more shard holds the missing ones; the last block is cut.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidymart.staging import stored

WORD = r"[^\x20\x09-\x0D]+"
WEIGHTS = (3.0, 1.0, 2.0)
SHARE = 1.5
MOST = 2.0
BLOCK = 256
SHARD_BLOCKS = 4096
TOGETHER = 4096
TURNS = 24


def source_targets(sizes: DataFrame, weights: tuple[float, ...] = WEIGHTS, share: float = SHARE,
                   most: float = MOST) -> DataFrame:
    """``sizes`` (source, source_size) with ``source_no``, weight and target.

    Sources in code point order, NULL last, take the weights in turn. The targets share ``share``
    times all words by weight; none exceeds ``most`` times its source, and what that leaves goes to
    the others by weight. One row for each source is ordered in one task.
    """
    in_order = Window.orderBy(F.asc_nulls_last("source"))
    weight = F.element_at(F.array(*map(F.lit, weights)), (F.col("source_no") % len(weights) + 1).cast("int"))
    numbered = (sizes.withColumn("source_no", F.row_number().over(in_order) - 1).withColumn("weight", weight)
                .withColumn("most", F.col("source_size") * F.lit(float(most))))
    # Full sources have the least room for their weight. The level at which the others stop is the
    # highest that any number of full sources gives.
    fullest = Window.orderBy(F.col("most") / F.col("weight"), "source_no")
    everything = Window.partitionBy()
    full = F.coalesce(F.sum("most").over(fullest.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0))
    level = (F.sum("source_size").over(everything) * F.lit(float(share)) - full) / F.sum("weight").over(
        fullest.rowsBetween(Window.currentRow, Window.unboundedFollowing))
    return (numbered.withColumn("level", level).withColumn("level", F.max("level").over(everything))
            .withColumn("target", F.least("most", F.greatest(F.lit(0.0), F.col("level") * F.col("weight"))))
            .select("source", "source_no", "source_size", "weight", "target"))


def place_documents(documents: DataFrame, weights: tuple[float, ...] = WEIGHTS, share: float = SHARE,
                    most: float = MOST) -> tuple[DataFrame, DataFrame]:
    """(documents with ``size``, ``source_no`` and ``source_start``; one row for each source).

    ``source_start`` is the number of words of the same source before a document. The order within
    a source follows hashes, in parts of some thousand documents, so no task holds a whole source.
    """
    sized = documents.withColumns({"size": F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast("long"),
                                   "text_hash": F.xxhash64("text")})
    sizes = stored(sized.groupBy("source").agg(F.sum("size").alias("source_size"), F.count("*").alias("rows")),
                   "source-sizes")
    targets = source_targets(sizes, weights, share, most).withColumnRenamed("source", "its_source")
    sources = stored(targets.join(sizes.select(F.col("source").alias("of"), "rows"), F.expr("its_source <=> of"))
                     .drop("of"), "source-targets")
    numbers = sources.select("its_source", "source_no", (F.col("rows") / TOGETHER).cast("long").alias("more"))
    placed = (sized.join(numbers, F.expr("source <=> its_source"))
              .withColumn("part", F.pmod(F.xxhash64("doc_id", "text_hash"), F.col("more") + 1)))
    in_part = Window.partitionBy("source_no", "part").orderBy("doc_id", "text_hash")
    # Rows that tie are equal in every column that counts here, so reruns agree.
    start = F.sum("size").over(in_part.rowsBetween(Window.unboundedPreceding, 0)) - F.col("size")
    parts = placed.groupBy("source_no", "part").agg(F.sum("size").alias("part_size"))
    before = F.sum("part_size").over(Window.partitionBy("source_no").orderBy("part")) - F.col("part_size")
    parts = parts.select("source_no", "part", before.alias("before"))
    return (placed.withColumn("start", start).join(parts, ["source_no", "part"])
            .withColumn("source_start", F.col("start") + F.col("before"))
            .drop("part", "more", "start", "before", "text_hash", "its_source"), sources)


def shuffled(number: Column, count: Column, *seed: Column) -> Column:
    """A pseudorandom permutation of 0 to ``count`` - 1, for every count.

    Each turn pairs the numbers whose sum is a key; a hash of the pair decides if both swap.
    """
    def turn(at: Column, key: Column) -> Column:
        other = F.pmod(F.pmod(F.xxhash64(key, *seed), count) - at, count)
        swap = F.pmod(F.xxhash64(key, F.greatest(at, other), *seed), F.lit(2)) == 1
        return F.when(swap, other).otherwise(at)

    return F.aggregate(F.sequence(F.lit(1), F.lit(TURNS)), number.cast("long"), turn)


def draw_blocks(sources: DataFrame, block: int = BLOCK, shard_blocks: int = SHARD_BLOCKS,
                seed: int = 0) -> DataFrame:
    """(source_no, block, shard, draw, words): the blocks of every output shard.

    ``draw`` numbers the draws of a source, ``words`` says how many of the block's first words
    are taken. ``sources`` has source_no, source_size and target.
    """
    size = F.col("source_size")
    wanted = F.floor("target")
    # A short last block closes each pass through a source.
    sources = (sources.filter((size > 0) & (wanted > 0)).select("source_no", size, wanted.alias("wanted"))
               .withColumns({"full": F.floor(size / block), "in_pass": F.ceil(size / block)})
               .withColumn("draws", F.floor(F.col("wanted") / size) * F.col("in_pass")
                           + F.ceil((F.col("wanted") % size) / block)))
    before = F.sum("draws").over(Window.orderBy("source_no")) - F.col("draws")
    sources = stored(sources.withColumn("first", before), "source-draws")
    total, count = sources.agg(F.coalesce(F.sum("draws"), F.lit(0)), F.count("*")).first()

    # Every place of a shard points at one of all draws. Cells find the source it belongs to.
    cell = max(1, total // max(count, 1))
    ranges = sources.select("source_no", "first", "draws", F.explode(F.sequence(
        F.floor(F.col("first") / cell), F.floor((F.col("first") + F.col("draws") - 1) / cell))).alias("cell"))
    spark = sources.sparkSession
    drawn = (spark.range(total).select(F.floor(F.col("id") / shard_blocks).alias("shard"),
                                       F.pmod(F.xxhash64("id", F.lit(seed)), F.lit(max(total, 1))).alias("at"))
             .withColumn("cell", F.floor(F.col("at") / cell)).join(ranges, "cell")
             .filter((F.col("at") >= F.col("first")) & (F.col("at") < F.col("first") + F.col("draws")))
             .groupBy("shard", "source_no").agg(F.count("*").alias("drawn")))
    so_far = F.sum("drawn").over(Window.partitionBy("source_no").orderBy("shard")) - F.col("drawn")
    drawn = drawn.withColumn("from", so_far)
    reached = drawn.groupBy("source_no").agg(F.sum("drawn").alias("reached"))
    last = F.ceil(F.lit(total) / shard_blocks)
    missing = (sources.join(reached, "source_no", "left").withColumn("reached", F.coalesce("reached", F.lit(0)))
               .select(last.alias("shard"), "source_no", (F.col("draws") - F.col("reached")).alias("drawn"),
                       F.col("reached").alias("from")))
    counts = (drawn.unionByName(missing).join(sources.drop("first"), "source_no")
              .withColumn("drawn", F.least("drawn", F.col("draws") - F.col("from"))).filter("drawn > 0")
              .repartition(int(total // (8 * shard_blocks)) + 1, "shard", "source_no"))

    each = counts.withColumn("draw", F.explode(F.sequence(F.col("from"), F.col("from") + F.col("drawn") - 1)))
    each = each.withColumns({"pass": F.floor(F.col("draw") / F.col("in_pass")), "turn": F.col("draw") % F.col("in_pass")})
    number = F.when(F.col("turn") < F.col("full"), shuffled(F.col("turn"), F.col("full"), F.lit(seed), F.col("source_no"),
                                                            F.col("pass"))).otherwise(F.col("full"))
    left = F.col("wanted") - F.col("pass") * size - F.col("turn") * block
    return each.select("source_no", number.alias("block"), "shard", "draw", F.least(left, F.lit(block)).alias("words"))


def mix_placed(placed: DataFrame, sources: DataFrame, block: int = BLOCK, shard_blocks: int = SHARD_BLOCKS,
               seed: int = 0) -> DataFrame:
    """The mix of :func:`mix_documents` from placed documents; without their text if it was dropped."""
    start, size = F.col("source_start"), F.col("size")
    begin = lambda number: F.greatest(number * block, start) - start
    end = lambda number: F.least((number + 1) * block, start + size) - start
    numbers = F.sequence(F.floor(start / block), F.floor((start + size - 1) / block))
    cut = {"block": lambda b: b, "first_word": begin, "n_words": lambda b: end(b) - begin(b)}
    placed = placed.filter("size > 0")
    if "text" in placed.columns:
        placed = placed.withColumn("words", F.regexp_extract_all("text", F.lit(WORD), F.lit(0)))
        cut["words"] = lambda b: F.slice("words", (begin(b) + 1).cast("int"), (end(b) - begin(b)).cast("int"))
    pieces = placed.select("source_no", "source_start", "doc_id", F.explode(F.transform(
        numbers, lambda b: F.struct(*[make(b).alias(name) for name, make in cut.items()]))).alias("piece")) \
        .select("source_no", "source_start", "doc_id", "piece.*")
    chosen = draw_blocks(sources, block, shard_blocks, seed)
    place = F.col("source_start") + F.col("first_word") - F.col("block") * block
    mixed = pieces.join(chosen.withColumnRenamed("words", "taken"), ["source_no", "block"]) \
        .withColumn("n_words", F.least("n_words", F.col("taken") - place)).filter("n_words > 0")
    found = ["shard", "source_no", "draw", "doc_id", "source_start", "first_word", "n_words"]
    if "words" in cut:
        found.append(F.array_join(F.slice("words", F.lit(1), F.col("n_words").cast("int")), " ").alias("text"))
    return mixed.select(*found)


def mix_documents(documents: DataFrame, weights: tuple[float, ...] = WEIGHTS, share: float = SHARE,
                  most: float = MOST, block: int = BLOCK, shard_blocks: int = SHARD_BLOCKS,
                  seed: int = 0) -> DataFrame:
    """The mixed corpus: one row for each stretch of words that a document gives to a shard.

    ``shard`` says where it goes, ``draw`` which block of its source it belongs to, ``first_word``
    and ``n_words`` which words of the document it is, and ``text`` holds them, one space between.
    Texts without words, NULL included, give nothing. NULL is a source of its own. Rows that
    repeat count each time. The same seed gives the same mix. Other columns are ignored.
    """
    placed, sources = place_documents(documents.select("doc_id", "source", "text"), weights, share, most)
    return mix_placed(placed, sources, block, shard_blocks, seed)


def mixed_amounts(documents: DataFrame, weights: tuple[float, ...] = WEIGHTS, share: float = SHARE,
                  most: float = MOST, block: int = BLOCK, seed: int = 0) -> DataFrame:
    """For every document: words (size), those of its source, the source's target, and words taken.

    One row for each row of ``documents``, with the rules of :func:`mix_documents`.
    """
    placed, sources = place_documents(documents.select("doc_id", "source", "text"), weights, share, most)
    placed = stored(placed.drop("text", "source"), "placed-documents")
    key = ["source_no", "source_start"]  # different for all documents that have words
    taken = mix_placed(placed, sources, block, seed=seed).groupBy(*key).agg(F.sum("n_words").alias("taken"))
    return (placed.join(taken, key, "left").join(sources.select("source_no", "source_size", "target"), "source_no")
            .select("doc_id", "size", "source_size", "target",
                    F.when(F.col("size") > 0, F.coalesce("taken", F.lit(0))).otherwise(0).cast("long").alias("taken")))
