"""Finding benchmark items in documents by SimHash of item-sized windows.

A window similar enough to count shares five-word shingles with its item, so only
stretches around benchmark shingles are cut into windows, each as long as an item.
Windows and items get SimHash fingerprints.  A multi-index over blocks of their
bits finds every fingerprint within the radius, and the exact weighted similarity
of the shingles decides.  All of it is DataFrame expressions.
"""

from __future__ import annotations

from itertools import combinations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from subscope.llm.scratch import Scratch, documents

#: Words of a shingle.
WIDTH = 5
#: A fingerprint has BLOCKS blocks of BLOCK_BITS bits.  Two fingerprints that differ in
#: RADIUS bits at most differ in RADIUS // BLOCKS at most in some block.
BLOCKS, BLOCK_BITS, RADIUS = 5, 12, 14
#: Bits 0, 15, 30 and 45: four counters of 15 bits share one long, so windows may hold
#: up to 16,383 shingles.
LANES, LANE_BITS = sum(1 << bit for bit in (0, 15, 30, 45)), 15
#: Rows of benchmark shingles that are broadcast at once.
ANCHORS = 1_000_000
#: Places of a text that are looked up together with the shingles around them.
STRETCH = 1024


def shingle_hashes(docs: DataFrame, *keep: str) -> DataFrame:
    """``keep`` and the array ``shingles``: a hash per WIDTH words, in order; null
    for fewer words.

    Words are runs without ASCII white space, A-Z lower-cased.  Explode the array
    with the outer functions: the others infer a filter on its size, which would
    compute every hash anew for every word.
    """
    lower = F.translate("text", "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    split = F.array_remove(F.split(lower, r"[ \t\n\x0B\f\r]+"), "")
    words = docs.select(*keep, F.transform(split, lambda word: F.xxhash64(word)).alias("words"))
    ahead = [lambda i, k=k: F.get("words", i + k) for k in range(WIDTH)]
    hashes = F.transform(
        F.sequence(F.lit(0), F.size("words") - WIDTH), lambda i: F.xxhash64(*(at(i) for at in ahead))
    )
    return words.select(*keep, F.when(F.size("words") >= WIDTH, hashes).alias("shingles"))


def fingerprint(shingles: Column) -> Column:
    """SimHash: each bit is what most shingles have there; repeats count again."""
    half = F.floor(F.size(shingles) / 2)

    def bits(lane: Column) -> Column:
        ones = F.aggregate(
            shingles,
            F.lit(0).cast("long"),
            lambda total, x: total
            + F.call_function("shiftrightunsigned", x, lane).bitwiseAND(F.lit(LANES)),
        )
        # Adding 2^14 - 1 - half sets a counter's top bit where it exceeds half.
        most = (ones + (F.lit((1 << LANE_BITS - 1) - 1) - half) * F.lit(LANES)).bitwiseAND(
            F.lit(LANES << LANE_BITS - 1)
        )
        return F.call_function("shiftleft", F.shiftright(most, LANE_BITS - 1), lane)

    return F.aggregate(
        F.transform(F.sequence(F.lit(0), F.lit(LANE_BITS - 1)), bits),
        F.lit(0).cast("long"),
        lambda total, part: total.bitwiseOR(part),
    )


def block_masks() -> list[tuple[int, int]]:
    """(block, flipped bits) for every way to differ within a block."""
    return [
        (block, sum(1 << block * BLOCK_BITS + bit for bit in bits))
        for block in range(BLOCKS)
        for flips in range(RADIUS // BLOCKS + 1)
        for bits in combinations(range(BLOCK_BITS), flips)
    ]


def block_key(print_: Column, block: Column) -> Column:
    """The bits of one block."""
    shifted = F.call_function("shiftright", print_, (block * BLOCK_BITS).cast("int"))
    return shifted.bitwiseAND(F.lit((1 << BLOCK_BITS) - 1))


def weighted_similarity(a: Column, b: Column) -> Column:
    """Jaccard similarity in which a shingle weighs as often as it occurs."""

    def times(shingles: Column, x: Column) -> Column:
        return F.size(F.filter(shingles, lambda y: y == x))

    common = F.aggregate(
        F.array_intersect(a, b), F.lit(0), lambda total, x: total + F.least(times(a, x), times(b, x))
    )
    return common / (F.size(a) + F.size(b) - common)


def find_items(
    docs: DataFrame, items: DataFrame, scratch: Scratch, similarity: float = 0.8
) -> DataFrame:
    """Find texts of ``items(item_id, text)`` inside ``docs(doc_id, text)``.

    Returns ``(doc_id, text_key, item_id, first_word, n_words, similarity)``: the
    most similar window per document and item, where it reaches ``similarity``; of
    equal ones the first.  text_key is ``xxhash64(text)``, which names a row whose
    doc_id is null or not unique.  Repeated rows give one result.  Null texts, and
    texts or items of fewer than five words, match nothing.  Other columns are
    ignored.
    """
    hashed = scratch.keep(shingle_hashes(items, "item_id")).where("shingles is not null")
    known = scratch.keep(hashed.withColumn("print", fingerprint(F.col("shingles"))))
    anchors = scratch.keep(
        known.select(F.size("shingles").alias("size"), F.posexplode("shingles").alias("offset", "shingle")).distinct()
    )
    parts = -(-anchors.count() // ANCHORS) or 1
    texts = docs.select("doc_id", "text", F.xxhash64("text").alias("text_key"))
    places = _places(shingle_hashes(texts, "text_key"), anchors.agg(F.max("size")).scalar())
    # Each window is cut where its anchor is found, so the texts themselves stay in place.
    first = F.greatest(F.lit(0), F.col("place") - F.col("offset"))
    window = F.slice("stretch", first - F.col("begin") + 1, F.col("size"))
    hits = None
    for part in range(parts):  # usually one; a large benchmark is broadcast piece by piece
        piece = F.broadcast(anchors.where(F.pmod("shingle", F.lit(parts)) == part))
        found = places.join(piece, "shingle").select("text_key", first.alias("first"), "size", window.alias("window"))
        hits = found if hits is None else hits.union(found)
    windows = scratch.keep(
        hits.dropDuplicates(["text_key", "first", "size"]).withColumn("print", fingerprint(F.col("window")))
    )
    masks = F.array(*(F.struct(F.lit(b).alias("block"), F.lit(m).alias("mask")) for b, m in block_masks()))
    index = known.select("item_id", "print", "shingles", F.explode(masks).alias("m")).select(
        "item_id",
        F.col("print").alias("item_print"),
        F.size("shingles").alias("size"),
        F.col("m.block").alias("block"),
        block_key(F.col("print").bitwiseXOR(F.col("m.mask")), F.col("m.block")).alias("key"),
    )
    block = F.explode(F.sequence(F.lit(0), F.lit(BLOCKS - 1))).alias("block")
    probes = windows.select("text_key", "first", "size", "print", block)
    near = (
        probes.withColumn("key", block_key(F.col("print"), F.col("block")))
        .join(index, ["size", "block", "key"])
        .where(F.bit_count(F.col("print").bitwiseXOR(F.col("item_print"))) <= RADIUS)
        .select("text_key", "first", "size", "item_id")
        .distinct()
    )
    scored = (
        near.join(windows.select("text_key", "first", "size", "window"), ["text_key", "first", "size"])
        .join(known.select("item_id", "shingles"), "item_id")
        .withColumn("similarity", weighted_similarity(F.col("window"), F.col("shingles")))
        .where(F.col("similarity") >= similarity)
    )
    best = F.max(F.struct("similarity", (-F.col("first")).alias("place"), F.size("window").alias("size")))
    leaks = scratch.keep(scored.groupBy("text_key", "item_id").agg(best.alias("best")))
    return texts.select("doc_id", "text_key").join(leaks, "text_key").distinct().select(
        "doc_id",
        "text_key",
        "item_id",
        (-F.col("best.place")).alias("first_word"),
        (F.col("best.size") + WIDTH - 1).alias("n_words"),
        "best.similarity",
    )


def _places(texts: DataFrame, longest: Column) -> DataFrame:
    """``(text_key, place, shingle, stretch, begin)`` for every place of the texts.

    ``stretch`` holds the shingles from place ``begin`` on, with all that a window of
    ``longest`` shingles around the place can cover.  It is bounded, as it goes along
    with every place."""
    context = F.coalesce(longest, F.lit(0))
    start = F.explode_outer(F.sequence(F.lit(0), F.size("shingles") - 1, F.lit(STRETCH)))
    begin = F.greatest(F.lit(0), F.col("start") - context)
    length = F.col("start") - begin + STRETCH + context
    stretches = texts.select("text_key", "shingles", start.alias("start")).select(
        "text_key", "start", begin.alias("begin"), F.slice("shingles", begin + 1, length).alias("stretch")
    )
    places = stretches.select("*", F.posexplode_outer("stretch").alias("at", "shingle"))
    place = F.col("begin") + F.col("at")
    return places.withColumn("place", place).where(
        (F.col("place") >= F.col("start")) & (F.col("place") < F.col("start") + STRETCH)
    )


def benchmark(spark: SparkSession, folder: str) -> DataFrame:
    """The benchmark items of a data folder."""
    return spark.read.parquet(f"{folder.rstrip('/')}/benchmark.parquet")


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Benchmark items found in the documents."""
    return find_items(documents(spark, folder), benchmark(spark, folder), Scratch(spark, "decontaminate"))
