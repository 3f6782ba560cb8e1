"""Near-duplicate documents by circulant MinHash, banding and exact comparison.

A document is the set of its shingles, runs of a few words (two unless told otherwise). One permutation places a shingle on a circle; a
second one gives every place a value. Coordinate k of the signature is the smallest value found k
places after the document's shingles, so two permutations make the whole signature. Documents that
agree on all coordinates of a band are candidates; they are linked only if their full sets, built
from the texts, are similar enough.

Documents with equal sets are one class from the start. Within a band's bucket, members are compared
with one pivot first. Whoever is then connected needs no further comparison, and only members of
different components are compared one by one, so large groups of copies never form all their pairs.
Members that stay apart are told apart by bitmaps: each shingle flips one bit of its document's
bitmap, so two sets differ in at least as many shingles as their bitmaps in bits. That bound loses
no link, and it spares most texts a comparison. A large bucket is divided into cells by set size and at
random, so that many tasks share its comparisons.
"""

from __future__ import annotations

import functools
import hashlib
import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marquee.llm.tables import SPACED_WORDS, stored
from marquee.operators.graph import edge_components

PLACES = 1 << 20
ROWS, BANDS = 6, 42
WIDTH = 256
#: At similarity 0.8 a pair's signatures differ in the lowest bit of a tenth of their coordinates, give or
#: take 5. Pairs that differ in more than this many, six deviations above, aren't compared.
MOST_DIFFERENT_BITS = 54
#: Bits of the bitmap that tells sets apart.
FLIPS = 1024
#: Members of a bucket for each random part that it is divided into.
CELL = 1000
SIGNATURES = "doc_id long, n_shingles long, set_key binary, bands array<long>, bits array<long>, flips array<long>"


@functools.cache
def _permutations(seed: int = 42) -> tuple[np.ndarray, np.ndarray]:
    """Places of shingles, and the circle's values as windows of WIDTH neighbours."""
    random = np.random.default_rng(seed)
    place, value = random.permutation(PLACES), random.permutation(PLACES).astype(np.int32)
    circle = np.concatenate([value, value[:WIDTH]])
    return place, np.lib.stride_tricks.sliding_window_view(circle, WIDTH)


@functools.cache
def _letters() -> tuple[np.ndarray, int, int]:
    random = np.random.default_rng(7)
    base = int(random.integers(1 << 62)) | 1
    return random.integers(1, 1 << 63, 256, np.uint64), base, pow(base, -1, 1 << 64)


@functools.lru_cache(1)
def _powers(size: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of the base and of its inverse, modulo 2**64."""
    _, base, inverse = _letters()
    up, down = np.full(size, base, np.uint64), np.full(size, inverse, np.uint64)
    up[0] = down[0] = 1
    return np.cumprod(up, dtype=np.uint64), np.cumprod(down, dtype=np.uint64)


def _mixed(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(33))) * np.uint64(0xFF51AFD7ED558CCD)
    x = (x ^ (x >> np.uint64(29))) * np.uint64(0xC4CEB9FE1A85EC53)
    return x ^ (x >> np.uint64(32))


def shingles(text: bytes, length: int = 2) -> np.ndarray:
    """Distinct 64-bit hashes of a text's shingles of ``length`` words, sorted; a shorter text is one shingle."""
    data = np.frombuffer(b" " + text.translate(SPACED_WORDS) + b" ", np.uint8)
    edges = np.flatnonzero(np.diff(data != 0x20)) + 1
    if not len(edges):
        return np.zeros(0, np.uint64)
    starts, stops = edges[::2], edges[1::2]
    up, down = _powers(1 << max(17, len(data).bit_length()))
    sums = np.cumsum(_letters()[0][data] * up[:len(data)], dtype=np.uint64)
    words = _mixed((sums[stops - 1] - sums[starts - 1]) * down[starts])
    found = words
    for place in range(1, min(length, len(words))):
        found = _mixed(found[:-1] * np.uint64(3) + words[place:])
    return np.unique(found)


def signature(found: np.ndarray) -> np.ndarray:
    """The smallest value at each shift over a set's places."""
    place, windows = _permutations()
    places = place[(found & np.uint64(PLACES - 1)).astype(np.int64)]
    lowest = windows[places[:512]].min(0)
    for start in range(512, len(places), 512):
        np.minimum(lowest, windows[places[start:start + 512]].min(0), out=lowest)
    return lowest


def flipped(found: np.ndarray) -> np.ndarray:
    """A bitmap in which every shingle of a set has flipped the bit that its hash names."""
    times = np.bincount((found >> np.uint64(64 - FLIPS.bit_length() + 1)).astype(np.int64), minlength=FLIPS)
    return np.packbits((times & 1).astype(bool)).view(np.int64)


def sign(docs: DataFrame, length: int) -> DataFrame:
    """Set size, fingerprint of the set, band hashes, low signature bits and bitmap of every row."""

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        odd = np.random.default_rng(3).integers(1, 1 << 62, (BANDS, ROWS), np.uint64) | np.uint64(1)
        for batch in batches:
            sizes, keys, signatures, filled = [], [], np.zeros((len(batch), WIDTH), np.int32), np.zeros(len(batch), bool)
            flips = np.zeros((len(batch), FLIPS // 64), np.int64)
            for i, text in enumerate(batch.column(1)):
                found = shingles(text.as_py(), length)
                sizes.append(len(found))
                keys.append(hashlib.blake2b(found.tobytes(), digest_size=16).digest())
                if len(found):
                    signatures[i], flips[i], filled[i] = signature(found), flipped(found), True
            parts = signatures[:, :BANDS * ROWS].reshape(-1, BANDS, ROWS).astype(np.uint64)
            bands = _mixed((_mixed(parts + np.uint64(1)) * odd).sum(2, dtype=np.uint64) + np.arange(BANDS, dtype=np.uint64)).view(np.int64)
            bits = np.packbits((signatures & 1).astype(bool), 1).view(np.int64)
            counts = lambda width: pa.array(np.append(0, np.cumsum(filled * width)), pa.int32())
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(sizes, pa.int64()), pa.array(keys, pa.binary()),
                 pa.ListArray.from_arrays(counts(BANDS), pa.array(bands[filled].ravel())),
                 pa.ListArray.from_arrays(counts(WIDTH // 64), pa.array(bits[filled].ravel())),
                 pa.ListArray.from_arrays(counts(FLIPS // 64), pa.array(flips[filled].ravel()))],
                names=["doc_id", "n_shingles", "set_key", "bands", "bits", "flips"],
            )

    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.coalesce("text", F.lit("")).cast("binary").alias("text"))
    return rows.mapInArrow(work, SIGNATURES)


def linked(pairs: DataFrame, texts: DataFrame, percent: int, length: int) -> DataFrame:
    """The pairs (a, b) whose full shingle sets overlap by ``percent`` of their union or more."""

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pivot, known = None, np.zeros(0, np.uint64)
        for batch in batches:
            keep = []
            for a, b in zip(batch.column(2), batch.column(3)):
                text = a.as_py()
                if text != pivot:
                    pivot, known = text, shingles(text, length)
                other = shingles(b.as_py(), length)
                both = len(np.intersect1d(known, other, assume_unique=True))
                keep.append(100 * both >= percent * (len(known) + len(other) - both))
            yield batch.select(["a", "b"]).filter(pa.array(keep, pa.bool_()))

    with_b = pairs.join(texts.select(F.col("doc_id").alias("b"), F.col("text").alias("text_b")), "b")
    with_a = with_b.join(texts.select(F.col("doc_id").alias("a"), F.col("text").alias("text_a")), "a")
    return with_a.select("a", "b", "text_a", "text_b").mapInArrow(compare, "a long, b long")


def size_class(size: Column, percent: int) -> Column:
    """Sets of which one has at least ``percent`` of the other's size are in the same class or in neighbouring ones."""
    # The steps are a little wider than that ratio, so rounding can't put two such sets further apart.
    return F.floor(F.log(size) / (math.log(100 / percent) + 0.01))


def with_cells(left: DataFrame, right: DataFrame, percent: int) -> tuple[DataFrame, DataFrame]:
    """Adds ``cell`` to members of buckets (id, n, parts): a row on the right is in one cell, a row on the left in
    every cell that can hold a set of similar size. Buckets of one part are one cell."""
    kind, divided = size_class(F.col("n"), percent), F.col("parts") > 1
    cells = F.when(divided, F.sequence((kind - 1) * F.col("parts"), (kind + 2) * F.col("parts") - 1)).otherwise(F.array(F.lit(0).cast("long")))
    cell = F.when(divided, kind * F.col("parts") + F.pmod(F.xxhash64("id"), F.col("parts"))).otherwise(F.lit(0).cast("long"))
    return left.withColumn("cell", F.explode(cells)), right.withColumn("cell", cell)


def near_duplicates(docs: DataFrame, percent: int = 80, length: int = 2) -> DataFrame:
    """``doc_id``, ``n_shingles``, ``component_id`` (smallest doc_id reachable through links) and
    ``kept`` (whether it is the document's own) for every row.

    Texts without words have no shingles and no links. Rows that share an id count as one document;
    a row without an id is linked with nothing, has no component and is kept. ``percent`` can be
    raised; below 80 the bands would miss links. ``length`` is the number of words in a shingle: the
    more, the fewer edits two texts may differ by.
    """
    if percent < 80:
        raise ValueError("bands are laid out for a similarity of at least 80 percent")
    signed = stored(sign(docs, length), "signatures")
    real = signed.where("doc_id is not null and n_shingles > 0")
    classes = real.groupBy("set_key").agg(F.min("doc_id").alias("first_id"))
    heads = real.join(classes.select("set_key", F.col("first_id").alias("doc_id")), ["set_key", "doc_id"], "left_semi")
    spread = heads.select(F.explode("bands").alias("bucket"), F.col("doc_id").alias("id"), F.col("n_shingles").alias("n"), "bits")
    pivots = spread.groupBy("bucket").agg(F.min("id").alias("pivot"), F.count(F.lit(1)).alias("size")).where("size > 1")
    pivots = pivots.select("bucket", "pivot", F.ceil(F.col("size") / CELL).alias("parts"))
    buckets = stored(spread.join(pivots, "bucket").distinct(), "buckets")
    wanted = buckets.select(F.col("id").alias("doc_id")).distinct()
    texts = stored(
        docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("binary").alias("text")).join(wanted, "doc_id", "left_semi"),
        "candidates",
    )

    tasks = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    flips = heads.select(F.col("doc_id").alias("id"), "flips").dropDuplicates(["id"])

    def likely(left: DataFrame, right: DataFrame) -> DataFrame:
        """Pairs from the same bucket whose set sizes, signature bits and bitmaps, if there, allow a link."""
        every_pair = "in_main" in right.columns and "in_main" in left.columns
        widths = {"bits": WIDTH // 64, "flips": FLIPS // 64} if "flips" in left.columns and "flips" in right.columns else {"bits": WIDTH // 64}

        def side(rows: DataFrame, name: str) -> DataFrame:
            # Plain numbers are compared several times faster than elements of arrays.
            numbers = [F.coalesce(F.col(c)[i], F.lit(0)).alias(f"{c}{i}_{name}") for c, width in widths.items() for i in range(width)]
            columns = ["id", "n", "group", *(["in_main"] if every_pair else [])]
            found = rows.select("bucket", "cell", *[F.col(c).alias(f"{c}_{name}") for c in columns], *numbers)
            # Few bytes can mean many pairs, so the cells stay spread over all tasks.
            return found.repartition(tasks, "bucket", "cell").hint("merge") if every_pair else found

        def different(column: str) -> Column:
            return sum((F.bit_count(F.col(f"{column}{i}_a").bitwiseXOR(F.col(f"{column}{i}_b"))) for i in range(widths[column])), F.lit(0))

        left, right = with_cells(left, right, percent)
        fits = (F.col("group_a") != F.col("group_b")) & (100 * F.least("n_a", "n_b") >= percent * F.greatest("n_a", "n_b"))
        if every_pair:
            fits &= F.col("in_main_b") | (F.col("id_a") < F.col("id_b"))
        fits &= different("bits") <= MOST_DIFFERENT_BITS
        if "flips" in widths:
            fits &= (100 + percent) * different("flips") <= (100 - percent) * (F.col("n_a") + F.col("n_b"))
        pairs = side(left, "a").join(side(right, "b"), ["bucket", "cell"]).where(fits)
        return pairs.select(F.least("id_a", "id_b").alias("a"), F.greatest("id_a", "id_b").alias("b")).distinct()

    own = buckets.withColumn("group", F.col("id"))
    tried = stored(likely(own.where("id = pivot"), own), "pairs")
    links = stored(linked(tried, texts, percent, length), "links")
    for against_one in (True, False):
        labels = stored(edge_components(links), "labels")
        grouped = buckets.join(labels.select(F.col("m").alias("id"), "label"), "id", "left").withColumn("group", F.coalesce("label", "id"))
        groups = grouped.groupBy("bucket", "group").agg(F.count(F.lit(1)).alias("size"), F.max("id").alias("centre"))
        largest = groups.groupBy("bucket").agg(F.max(F.struct("size", "group", "centre")).alias("main"), F.count(F.lit(1)).alias("groups"))
        mixed = grouped.join(largest.where("groups > 1").drop("groups"), "bucket")
        mixed = stored(mixed.join(flips, "id").withColumn("in_main", F.col("group") == F.col("main.group")), "buckets")
        # Members of the bucket's largest component need no look at each other. The others are compared
        # with one of its members first, then, as far as they are still apart, with everyone.
        apart = mixed.where(~F.col("in_main"))
        centres = mixed.where(F.col("id") == F.col("main.centre")).drop("in_main")
        pairs = likely(centres, apart) if against_one else likely(apart, mixed)
        new = stored(pairs.join(tried, ["a", "b"], "left_anti"), "pairs")
        tried = tried.unionByName(new)
        links = links.unionByName(stored(linked(new, texts, percent, length), "links"))
    labels = edge_components(links).select(F.col("m").alias("first_id"), "label")
    named = classes.join(labels, "first_id", "left").select("set_key", F.coalesce("label", "first_id").alias("label"))
    out = signed.join(named, "set_key", "left")
    component = F.when(F.col("n_shingles") > 0, F.col("label")).otherwise(F.col("doc_id"))
    component = F.when(F.col("doc_id").isNotNull(), component)
    return out.select(
        "doc_id", "n_shingles", component.alias("component_id"), F.coalesce(component == F.col("doc_id"), F.lit(True)).alias("kept")
    )


def without_near_duplicates(docs: DataFrame, percent: int = 80, length: int = 2) -> DataFrame:
    """One document of each group of near-duplicates, with all its columns.

    Of rows that share an id one stays; rows without an id stay unless their text repeats too.
    """
    gone = near_duplicates(docs, percent, length).where(~F.col("kept")).select("doc_id").distinct()
    repeats = F.when(F.col("doc_id").isNull(), F.xxhash64("text")).alias("text_key")
    kept = docs.select(F.struct("*").alias("doc"), "doc_id", repeats).join(gone, "doc_id", "left_anti")
    return kept.dropDuplicates(["doc_id", "text_key"]).select("doc.*")
