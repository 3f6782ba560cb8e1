"""Finding benchmark passages in documents by Wu-Manber multi-pattern search over words.

Patterns are windows of consecutive benchmark words. The search looks at the last two words of a
possible occurrence: a shift table says how far that pair is from the end of any pattern, so most
words of a clean text are never looked at. A pair that can end a pattern selects a bucket of
patterns by its hash, the first word narrows it, and comparing the words confirms an occurrence.

The benchmark lies in shared storage in blocks of bounded size, and a task reads one. With several blocks every document is searched
for each block, and the findings of a document are put together afterwards.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marquee.llm import files
from marquee.llm.tables import PLAIN_WORDS, scratch_path

#: How many blocks of benchmark text a task writes at most, about.
BLOCKS_A_TASK = 64
FINDINGS = "doc_id long, text_key long, n_words long, hit_spans array<struct<start:int,stop:int>>, items array<string>"


def words_of(text: bytes | None) -> list[bytes]:
    """Lower-cased words of UTF-8 text; no text has no words."""
    return text.translate(PLAIN_WORDS).split() if text else []


class WordPatterns:
    """Wu-Manber tables for word patterns that all have the same length."""

    def __init__(self, length: int):
        self.length = length
        self.block = min(2, length)
        self.far = length - self.block + 1
        self.shift: dict[tuple, int] = {}
        self.buckets: dict[tuple, dict[bytes, dict[tuple, set[str]]]] = {}

    def add(self, pattern: tuple[bytes, ...], item: str) -> None:
        m, b = self.length, self.block
        for end in range(b, m + 1):
            pair = pattern[end - b:end]
            self.shift[pair] = min(self.shift.get(pair, self.far), m - end)
        by_first = self.buckets.setdefault(pattern[m - b:], {})
        by_first.setdefault(pattern[0], {}).setdefault(pattern, set()).add(item)

    def occurrences(self, words: list[bytes]) -> Iterator[tuple[int, set[str]]]:
        """(first word, items) of each occurrence."""
        m, b, far, shift = self.length, self.block, self.far, self.shift
        end, n = m, len(words)
        while end <= n:
            pair = tuple(words[end - b:end])
            step = shift.get(pair, far)
            if step:
                end += step
                continue
            start = end - m
            same_first = self.buckets[pair].get(words[start])
            if same_first:
                items = same_first.get(tuple(words[start:end]))
                if items:
                    yield start, items
            end += 1


def pattern_tables(items: Iterable[tuple[str, bytes]], window: int) -> list[WordPatterns]:
    """Tables for every window of every item, one per pattern length; an item of fewer words is
    one pattern of its own length, an item without words none."""
    tables: dict[int, WordPatterns] = {}
    for item, text in items:
        words = words_of(text)
        m = min(window, len(words))
        for start in range(len(words) - m + 1 if m else 0):
            tables.setdefault(m, WordPatterns(m)).add(tuple(words[start:start + m]), item)
    return list(tables.values())


def merged_spans(spans: list[tuple[int, int]]) -> list[tuple[int, int]]:
    out: list[tuple[int, int]] = []
    for start, stop in sorted(spans):
        if out and start <= out[-1][1]:
            out[-1] = (out[-1][0], max(stop, out[-1][1]))
        else:
            out.append((start, stop))
    return out


def item_blocks(items: DataFrame, block_bytes: int) -> list[str]:
    """Writes the items to shared storage in blocks of at most ``block_bytes`` of text (a longer item is a
    block of its own) and returns the blocks' addresses; no text comes to the driver.
    """
    folder = scratch_path(items.sparkSession, "benchmark")
    rows = items.select(F.coalesce(F.col("item_id").cast("string"), F.lit("")).alias("item"), F.col("text").cast("binary").alias("text")).where("text is not null")

    def save(block: list[tuple[str, bytes]]) -> str:
        names, texts = zip(*block)
        table = pa.table({"item": pa.array(names, pa.string()), "text": pa.array(texts, pa.binary())})
        address, out = files.create(folder, "items.arrow")
        with out, pa.ipc.new_stream(out, table.schema) as writer:
            writer.write_table(table)
        return address

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        block: list[tuple[str, bytes]] = []
        size = 0
        for batch in batches:
            for item, text in zip(batch.column(0), batch.column(1)):
                item, text = item.as_py(), text.as_py()
                if block and size + len(text) > block_bytes:
                    yield pa.RecordBatch.from_arrays([pa.array([save(block)])], names=["address"])
                    block, size = [], 0
                block.append((item, text))
                size += len(text)
        if block:
            yield pa.RecordBatch.from_arrays([pa.array([save(block)])], names=["address"])

    total = rows.agg(F.sum(F.length("text"))).first()[0] or 0
    # Only a task's last block can be nearly empty, so a task fills many.
    tasks = total // (BLOCKS_A_TASK * block_bytes) + 1
    return [row.address for row in rows.repartition(tasks).mapInArrow(write, "address string").collect()]


def read_block(address: str) -> Iterator[tuple[str, bytes]]:
    table = pa.ipc.open_stream(files.read_bytes(address)).read_all()
    return zip(table["item"].to_pylist(), table["text"].to_pylist())


def find_items(docs: DataFrame, items: DataFrame, window: int = 10, block_bytes: int = 4 << 20) -> DataFrame:
    """Benchmark passages in each document: ``doc_id``, ``n_words``, ``hit_spans`` (merged spans of
    word positions inside any occurrence, end exclusive) and ``items`` (ids found, sorted as text).

    ``docs`` needs doc_id and text, ``items`` item_id and text; further columns are ignored. Missing
    and empty texts have no words and no findings; an item without an id is reported as ''. Repeated
    rows are each reported. Without items nothing is found.
    """
    texts = docs.select(
        F.col("doc_id").cast("long").alias("doc_id"), F.xxhash64("text").alias("text_key"), F.col("text").cast("binary").alias("text")
    )

    def search(block: str | None) -> DataFrame:
        def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            tables = pattern_tables(read_block(block) if block else [], window)
            kind = pa.list_(pa.struct([("start", pa.int32()), ("stop", pa.int32())]))
            for batch in batches:
                counts, spans, found = [], [], []
                for text in batch.column(2):
                    words = words_of(text.as_py())
                    hits, ids = [], set()
                    for table in tables:
                        for start, names in table.occurrences(words):
                            hits.append((start, start + table.length))
                            ids |= names
                    counts.append(len(words))
                    spans.append([{"start": a, "stop": b} for a, b in merged_spans(hits)])
                    found.append(sorted(ids))
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0), batch.column(1), pa.array(counts, pa.int64()), pa.array(spans, kind),
                     pa.array(found, pa.list_(pa.string()))],
                    names=["doc_id", "text_key", "n_words", "hit_spans", "items"],
                )

        return texts.mapInArrow(find, FINDINGS)

    parts = [search(block) for block in item_blocks(items, block_bytes) or [None]]
    return (parts[0] if len(parts) == 1 else _together(parts)).drop("text_key")


def _together(parts: list[DataFrame]) -> DataFrame:
    """Findings of several blocks as one row per document row, with word positions united.

    Rows equal in id and text have equal findings; as many of them come out as went in.
    """
    every = parts[0]
    for part in parts[1:]:
        every = every.unionByName(part)
    last = lambda spans: F.element_at(spans, -1)
    union = F.aggregate(
        F.array_sort(F.flatten(F.collect_list("hit_spans"))),
        F.expr("cast(array() as array<struct<start:int,stop:int>>)"),
        lambda done, span: F.when(
            (F.size(done) > 0) & (span["start"] <= last(done)["stop"]),
            F.concat(
                F.slice(done, 1, F.size(done) - 1),
                F.array(F.struct(last(done)["start"].alias("start"), F.greatest(last(done)["stop"], span["stop"]).alias("stop"))),
            ),
        ).otherwise(F.concat(done, F.array(span))),
    )
    rows = every.groupBy("doc_id", "text_key", "n_words").agg(
        union.alias("hit_spans"),
        F.array_sort(F.array_distinct(F.flatten(F.collect_list("items")))).alias("items"),
        (F.count(F.lit(1)) / len(parts)).cast("int").alias("copies"),
    )
    return rows.withColumn("copy", F.explode(F.sequence(F.lit(1), "copies"))).drop("copy", "copies")


def without_contaminated(docs: DataFrame, items: DataFrame, window: int = 10) -> DataFrame:
    """The documents that hold no benchmark passage, with all their columns.

    Rows without an id stay only if their text is clean too: they are searched in the same way.
    """
    key = F.xxhash64("doc_id", "text")
    found = find_items(docs.select(key.alias("doc_id"), "text"), items, window)
    dirty = found.where(F.size("hit_spans") > 0).select(F.col("doc_id").alias("row_key")).distinct()
    return docs.select(F.struct("*").alias("doc"), key.alias("row_key")).join(dirty, "row_key", "left_anti").select("doc.*")
