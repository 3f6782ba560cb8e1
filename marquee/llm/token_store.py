"""Token ids of a corpus in wavelet-matrix files, and reading them back.

Documents are dealt to tasks in ranges of their id and sorted there, so a task encodes and writes
consecutive documents as shards of bounded size. A manifest in shared storage lists the shards; the
number of ids before each comes from their sizes.
"""

from __future__ import annotations

import functools
import os
import re
import zlib
from array import array
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from marquee.llm import files
from marquee.llm.tables import SPACED_WORDS, one_by_one, scratch_path, stored
from marquee.llm.wavelet import WaveletFile, pack

MANIFEST = "part long, shard long, path string, n_docs long, n_tokens long"
#: Marks that can join a letter before them into one character.
MARKS = re.compile("[̀-ͯ]")
#: Signs that are parted from letters before them; an apostrophe can belong to the letters after it.
SIGNS = "!\"#$%&()*+,-./:;<=>?@[\\]^_`{|}~"
#: Words of small Latin letters: normalising changes nothing in them and they aren't parted.
PLAIN = re.compile("[a-zß-öø-ÿ]+")
#: How byte-level vocabularies write each byte: visible Latin-1 characters as they are, others from U+0100 on.
VISIBLE = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
BYTE_CHARACTERS = {byte: 0x100 + i for i, byte in enumerate(sorted(set(range(256)) - VISIBLE))}


class Encoder:
    """Encodes texts with a tokenizer that drops white space and ignores case, word by word.

    Such a tokenizer gives a word the same ids wherever it stands, so the ids of words seen before
    come from a bounded cache. Words aren't parted at white space other than spaces and line ends,
    and case is folded before the cache only where no combining mark could change the outcome. New words of
    plain letters go straight to the tokenizer's model if that gives what the whole tokenizer does. Any other
    kind of tokenizer raises a ValueError.
    """

    def __init__(self, tokenizer_json: str, remember: int = 1_000_000, longest: int = 64):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")  # tasks share the cores already
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_str(tokenizer_json)
        self.model = self.tokenizer.model
        self.remember, self.longest = remember, longest
        self.kind = np.dtype("<u2" if self.tokenizer.get_vocab_size() <= 1 << 16 else "<u4")
        self.width = max(1, (self.tokenizer.get_vocab_size() - 1).bit_length())
        self.seen: dict[bytes, bytes] = {}
        whole = lambda text: self.tokenizer.encode(text, add_special_tokens=False).ids
        if whole("Some words,  É1\n more") != [i for word in ("some", "words", ",", "é", "1", "more") for i in whole(word)]:
            raise ValueError("the tokenizer must drop white space, ignore case and part words from signs")
        tried = ["the", "tokenizers", "x", "straße", "éàüöøÿß", "qzjxkvwpfy", "internationalisation"]
        self.direct = [self._plain(word) for word in tried] == [whole(word) for word in tried]

    def _plain(self, word: str) -> list[int]:
        if not word.isascii():
            word = word.encode().decode("latin-1").translate(BYTE_CHARACTERS)
        return [token.id for token in self.model.tokenize(word)]

    def _learn(self, words: list[bytes]) -> list[bytes]:
        """Put the ids of new words into the cache; returns all words that were added.

        A plain word with signs after it is put together from the word and the signs.
        """
        seen, kind = self.seen, self.kind.char
        added, others, joint = [], set(), []
        for word in words:
            text = word.decode()
            stem = text.rstrip(SIGNS)
            if not self.direct or not PLAIN.fullmatch(stem):
                others.add(text)
                continue
            plain = stem.encode()
            if plain not in seen:
                seen[plain] = array(kind, self._plain(stem)).tobytes()
                added.append(plain)
            if len(stem) < len(text):
                joint.append((word, plain, text[len(stem):]))
                others.add(text[len(stem):])
        fresh = [text for text in others if text.encode() not in seen]
        encoded = self.tokenizer.encode_batch_fast(fresh, add_special_tokens=False)
        seen.update((text.encode(), array(kind, e.ids).tobytes()) for text, e in zip(fresh, encoded))
        seen.update((word, seen[plain] + seen[signs.encode()]) for word, plain, signs in joint)
        return [*added, *(text.encode() for text in fresh), *(word for word, _, _ in joint)]

    def _words(self, text: str) -> list[bytes]:
        data = text.encode()
        if b"<|" not in data and not MARKS.search(text):
            data = data.translate(FOLDED)
        return data.replace(b"\n", b" ").split(b" ")

    def encode(self, texts: list[str]) -> list[bytes]:
        """The ids of each text as little-endian numbers."""
        if len(self.seen) > self.remember:
            self.seen = {}
        seen, split = self.seen, [self._words(text) for text in texts]
        added = self._learn(list(set().union(*split) - seen.keys()))
        out = [b"".join(map(seen.__getitem__, words)) for words in split]
        for word in added:
            if len(word) > self.longest:
                seen.pop(word, None)
        return out


@functools.lru_cache(1)
def shared_encoder(tokenizer_json: str) -> Encoder:
    """One encoder for all tasks that a Python worker runs, so that they share its cache."""
    return Encoder(tokenizer_json)


#: A-Z to lower case, all else as it is.
FOLDED = bytes(new if 0x41 <= old < 0x5B else old for old, new in enumerate(SPACED_WORDS))


def write_shards(docs: DataFrame, tokenizer_path: str, end_id: int, folder: str, shard_tokens: int = 1 << 22, chunk: int = 1024) -> DataFrame:
    """Write the ids of all texts under ``folder``, in ascending order of doc_id, and return the
    manifest: ``part``, ``shard``, ``path``, ``n_docs``, ``n_tokens``, ``start`` (ids before it).

    ``end_id`` follows every document. Missing and empty texts have only that id; rows without an id
    come first; repeated rows are each stored, ordered by their text's hash.
    """
    with open(tokenizer_path, encoding="utf-8") as file:
        sent = docs.sparkSession.sparkContext.broadcast(file.read())

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = shared_encoder(sent.value)
        end = np.array([end_id], encoder.kind).tobytes()
        part, number = TaskContext.get().partitionId(), 0
        ids: list[bytes] = []
        doc_ids: list[int | None] = []
        size = 0

        def shard() -> pa.RecordBatch:
            lengths = np.array([len(x) // encoder.kind.itemsize for x in ids], np.int64)
            path, out = files.create(folder, f"{part:06d}-{number:04d}.wvmx")
            with out:
                out.write(pack(np.frombuffer(b"".join(ids), encoder.kind), doc_ids, lengths, encoder.width))
            return pa.RecordBatch.from_pylist([{"part": part, "shard": number, "path": path, "n_docs": len(ids), "n_tokens": int(lengths.sum())}])

        for batch in batches:
            for start in range(0, len(batch), chunk):
                rows = batch.slice(start, chunk)
                for doc_id, encoded in zip(rows.column(0).to_pylist(), encoder.encode(rows.column(1).to_pylist())):
                    doc_ids.append(doc_id)
                    ids.append(encoded + end)
                    size += len(ids[-1]) // encoder.kind.itemsize
                    if size >= shard_tokens:
                        yield shard()
                        ids, doc_ids, size, number = [], [], 0, number + 1
        if ids:
            yield shard()

    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.coalesce("text", F.lit("")).alias("text"))
    dealt = rows.withColumn("tie", F.xxhash64("text")).repartitionByRange("doc_id", "tie").sortWithinPartitions("doc_id", "tie")
    manifest = stored(dealt.select("doc_id", "text").mapInArrow(write, MANIFEST), "token-manifest")
    # One row per shard: the running total is over their sizes, not over documents.
    before = Window.orderBy("part", "shard").rowsBetween(Window.unboundedPreceding, -1)
    return manifest.withColumn("start", F.coalesce(F.sum("n_tokens").over(before), F.lit(0)))


def read_shards(manifest: DataFrame) -> DataFrame:
    """The stored documents: ``doc_id``, ``start`` (ids of all documents before it), ``n_tokens`` and
    ``ids_crc32`` (unsigned CRC-32 of its ids as little-endian unsigned 32-bit numbers)."""

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                shard = WaveletFile(files.read_bytes(row["path"]))
                ids, ends = shard.ids(), np.cumsum(shard.lengths)
                starts = ends - shard.lengths
                sums = [zlib.crc32(ids[a:b].astype("<u4").tobytes()) for a, b in zip(starts.tolist(), ends.tolist())]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(shard.doc_ids, pa.int64()), pa.array(starts + row["start"]), pa.array(shard.lengths), pa.array(sums, pa.int64())],
                    names=["doc_id", "start", "n_tokens", "ids_crc32"],
                )

    return one_by_one(manifest.select("path", "start"), "path").mapInArrow(read, "doc_id long, start long, n_tokens long, ids_crc32 long")


def store_tokens(docs: DataFrame, tokenizer_path: str, end_id: int = 2) -> DataFrame:
    """Encode and store all documents in the shared work folder; return them read back."""
    return read_shards(write_shards(docs, tokenizer_path, end_id, scratch_path(docs.sparkSession, "tokens")))
