"""What each text filter removes, alone and behind the others, in every order of applying them.

One pass over the bytes of all texts of a batch steps a finite-state transducer: a table gives every
byte its class, which is also the state that it leads to. Words go into a hash table whose entries are
compared byte by byte. Everything after that works on counts per combination of failed filters.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from itertools import permutations
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

OTHER, SPACE, CAPITAL, SYMBOL, CONTINUATION = range(5)
#: The class of every byte in UTF-8: bytes 0x80 to 0xBF continue a character.
CLASSES = np.full(256, OTHER, np.uint8)
CLASSES[[0x20, *range(0x09, 0x0E)]] = SPACE
CLASSES[0x41:0x5B] = CAPITAL
CLASSES[list(b"#$%&*|")] = SYMBOL
CLASSES[0x80:0xC0] = CONTINUATION

#: Conditions under which a document fails, by letter; copies of earlier documents fail E.
FAILURES = {
    "A": "n_words < 100",
    "B": "100 * n_distinct < 80 * n_words",
    "C": "100 * n_capitals > 10 * n_chars",
    "D": "n_symbols > 0",
}
#: Bytes of text that are worked on together; a longer text is worked on alone.
BLOCK = 1 << 19
COUNTS = ("n_words", "n_distinct", "n_capitals", "n_chars", "n_symbols")


def _distinct_words(data: np.ndarray, starts: np.ndarray, sizes: np.ndarray, docs: np.ndarray) -> np.ndarray:
    """Whether each word is the one that stands for its document's equal words in the hash table."""
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    # The eight bytes from every position on, read as one number; bytes beyond the word are cut off.
    eights = np.ndarray(len(data) + 1, "<u8", padded, strides=(1,))
    masks = np.array([(1 << 8 * n) - 1 for n in range(9)], np.uint64)
    piece = lambda at, k: eights[starts[at] + 8 * k] & masks[np.minimum(sizes[at] - 8 * k, 8)]
    every = np.arange(len(starts))
    mix = np.uint64(0x9E3779B97F4A7C15)
    keys = (docs.astype(np.uint64) * mix + sizes.astype(np.uint64)) * mix
    left = every
    for k in range(8):
        left = left[sizes[left] > 8 * k]
        keys[left] = (keys[left] ^ piece(left, k)) * mix
        keys[left] ^= keys[left] >> np.uint64(29)
    raw = data.tobytes() if (sizes > 64).any() else b""
    for word in np.flatnonzero(sizes > 64):
        keys[word] ^= np.uint64(crc32(raw[starts[word]:starts[word] + sizes[word]]))

    def equal(one: np.ndarray, other: np.ndarray) -> np.ndarray:
        same = (docs[one] == docs[other]) & (sizes[one] == sizes[other]) & (keys[one] == keys[other])
        for k in range(8):
            longer = np.flatnonzero(same & (sizes[one] > 8 * k))
            if not len(longer):
                break
            same[longer] = piece(one[longer], k) == piece(other[longer], k)
        for at in np.flatnonzero(same & (sizes[one] > 64)):
            a, b, size = starts[one[at]], starts[other[at]], sizes[one[at]]
            same[at] = raw[a:a + size] == raw[b:b + size]
        return same

    bits = max(4, int(2 * len(starts)).bit_length())
    slots = (keys >> np.uint64(64 - bits)).astype(np.int64)
    table = np.full(1 << bits, -1)
    owner = np.zeros(len(starts), bool)
    waiting = every
    while len(waiting):
        free = waiting[table[slots[waiting]] < 0]
        table[slots[free]] = free
        held = table[slots[waiting]]
        owner[held[held == waiting]] = True
        waiting = waiting[(held != waiting) & ~equal(waiting, held)]
        slots[waiting] = (slots[waiting] + 1) & (len(table) - 1)
    return owner


def count_texts(data: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Words, distinct words, capitals, characters and symbols (columns) of UTF-8 texts that lie end to end."""
    first, last = bounds[:-1], bounds[1:]
    found = np.zeros((len(first), 5), np.int64)
    if not len(data):
        return found
    states = CLASSES[data]
    within = lambda places: np.diff(np.searchsorted(places, bounds))
    found[:, 2] = within(np.flatnonzero(states == CAPITAL))
    found[:, 3] = last - first - within(np.flatnonzero(states == CONTINUATION))
    found[:, 4] = within(np.flatnonzero(states == SYMBOL))
    inside = states != SPACE
    opens, closes = inside.copy(), inside.copy()
    opens[1:] &= ~inside[:-1]
    closes[:-1] &= ~inside[1:]
    # A text's first and last bytes also open and close words.
    filled = last > first
    opens[first[filled]] = inside[first[filled]]
    closes[last[filled] - 1] = inside[last[filled] - 1]
    starts, ends = np.flatnonzero(opens), np.flatnonzero(closes) + 1
    found[:, 0] = within(starts)
    docs = np.repeat(np.arange(len(first)), found[:, 0])
    found[:, 1] = np.bincount(docs[_distinct_words(data, starts, ends - starts, docs)], minlength=len(first))
    return found


def measure(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``part`` (the language, missing ones as ''), the counts of the whole text and its SHA-256."""
    texts = docs.select(
        F.col("doc_id").cast("long").alias("doc_id"), F.coalesce("lang", F.lit("")).alias("part"),
        F.coalesce("text", F.lit("")).cast("binary").alias("text"),
    )
    names = ["doc_id", "part", *COUNTS, "digest"]

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            column = batch.column(2)
            _, offsets, data = column.buffers()
            bounds = np.frombuffer(offsets, np.int32)[column.offset:column.offset + len(column) + 1].astype(np.int64)
            data = np.frombuffer(data, np.uint8) if data else np.zeros(0, np.uint8)
            start = 0
            while start < len(column):
                stop = max(start + 1, int(np.searchsorted(bounds, bounds[start] + BLOCK, "right")) - 1)
                stop = min(stop, len(column))
                here = bounds[start:stop + 1]
                counts = count_texts(data[here[0]:here[-1]], here - here[0])
                digests = [hashlib.sha256(data[a:b]).digest() for a, b in zip(here[:-1], here[1:])]
                yield pa.RecordBatch.from_arrays([
                    batch.column(0).slice(start, stop - start), batch.column(1).slice(start, stop - start),
                    *[pa.array(counts[:, i]) for i in range(5)], pa.array(digests, pa.binary()),
                ], names=names)
                start = stop

    return texts.mapInArrow(count, "doc_id long, part string, " + ", ".join(f"{name} long" for name in COUNTS) + ", digest binary")


def combinations(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """How many documents of each ``part`` fail exactly the filters in ``fails`` and are ``good`` or ``toxic``."""
    failed = F.concat(*[F.when(F.expr(condition), letter).otherwise("") for letter, condition in FAILURES.items()])
    marked = labels.where("doc_id is not null").groupBy(F.col("doc_id").cast("long").alias("doc_id")).agg(
        F.coalesce(F.max(F.expr("quality = 1")), F.lit(False)).alias("good"), F.coalesce(F.max(F.expr("toxic = 1")), F.lit(False)).alias("toxic")
    )
    rows = measure(docs).select("doc_id", "part", "digest", failed.alias("fails")).join(marked, "doc_id", "left")
    alike = ["digest", "part", "fails", "good", "toxic"]
    # Copies meet only as counts: first of each document's rows, then of all documents alike but for their id.
    by_doc = rows.fillna(False, ["good", "toxic"]).groupBy(*alike, "doc_id").agg(F.count(F.lit(1)).alias("n"))
    lowest = F.min(F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", "n")).alias("lowest")
    groups = by_doc.groupBy(*alike).agg(F.sum("n").alias("n"), lowest)
    first = F.struct("lowest.unnamed", "lowest.doc_id")
    groups = groups.withColumn("originals", F.when(first.eqNullSafe(F.min(first).over(Window.partitionBy("digest"))), F.col("lowest.n")).otherwise(0))
    split = F.explode(F.array(
        F.struct(F.col("fails"), F.col("originals").alias("n")), F.struct(F.concat("fails", F.lit("E")).alias("fails"), (F.col("n") - F.col("originals")).alias("n"))
    ))
    return groups.select("part", "good", "toxic", split.alias("split")).groupBy("part", "split.fails", "good", "toxic").agg(F.sum("split.n").alias("n"))


def filter_effects(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """What every filter does at every place of every order, per ``part`` of the documents.

    Columns: ``part``, ``filter_order``, ``step`` and counts of documents: ``kept`` after this step,
    ``removed`` by it, ``redundant`` (would fail here but went earlier), ``unique_fails`` (fail this filter
    only), ``good_lost`` and ``toxic_lost`` (removed and labelled so), ``shapley`` (removed by this step's
    filter, over all orders). All orders and steps are listed for every part that has documents.

    A missing text counts as an empty one, a missing language as the part ''. Of documents with equal
    texts, those with the smallest id are originals; rows repeating an id count one by one, and rows without
    an id come last. A document is good or toxic if any of its label rows says so.
    """
    orders = F.array(*[F.lit("".join(order)) for order in permutations("ABCDE")])
    steps = combinations(docs, labels).withColumn("filter_order", F.explode(orders)).select(
        "*", F.posexplode(F.split("filter_order", "")).alias("place", "letter")
    )
    here = F.col("fails").contains(F.col("letter"))
    earlier = F.expr("translate(substring(filter_order, 1, place), fails, '') != substring(filter_order, 1, place)")
    count = lambda condition: F.sum(F.when(condition, F.col("n")).otherwise(0))
    effects = steps.groupBy("part", "filter_order", "place", "letter").agg(
        count(~earlier & ~here).alias("kept"), count(~earlier & here).alias("removed"), count(earlier & here).alias("redundant"),
        count(F.col("fails") == F.col("letter")).alias("unique_fails"),
        count(~earlier & here & F.col("good")).alias("good_lost"), count(~earlier & here & F.col("toxic")).alias("toxic_lost"),
    )
    return effects.select(
        "part", "filter_order", (F.col("place") + 1).alias("step"), "kept", "removed", "redundant", "unique_fails", "good_lost", "toxic_lost",
        F.sum("removed").over(Window.partitionBy("part", "letter")).alias("shapley"),
    )
