"""Counting byte-pair tokens with numpy: many words are merged at once.

A text falls apart at its spaces into pieces that no merge can join, and most pieces repeat. New
pieces of a batch lie one after another in one array of symbols. Each round finds the best-ranked
pair of every piece and applies it in all pieces at the same time, until no piece has a pair left;
the symbols that survive are the tokens. The counts of pieces seen before come from a bounded cache.
"""

from __future__ import annotations

import functools
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SPACE = "▁"
NONE = np.int32(2**31 - 1)
SYMBOLS = 1 << 21


@dataclass(eq=False)
class Merges:
    """A vocabulary's merges: pairs of symbols by key, their rank, the symbol they make.

    ``letters`` has the symbol of each code point; a character outside the vocabulary has -1 minus
    the number of its UTF-8 bytes, which are its tokens. ``alone`` tells for each rank whether only the leftmost pair may be applied in a round: its
    result can take part in a better-ranked pair, which then comes before the next occurrence.
    """

    letters: np.ndarray
    keys: np.ndarray
    rank: np.ndarray
    made: np.ndarray
    alone: np.ndarray
    width: np.ndarray


def sentencepiece_merges(model: bytes) -> Merges:
    """The merges of a sentencepiece BPE model with byte fallback, read from its vocabulary.

    Any two neighbouring symbols merge if their joined text is a piece; better scores come first.
    """
    from sentencepiece import SentencePieceProcessor

    sp = SentencePieceProcessor(model_proto=model)
    pieces = {
        sp.id_to_piece(i): sp.get_score(i)
        for i in range(sp.get_piece_size())
        if not (sp.is_control(i) or sp.is_unknown(i) or sp.is_byte(i) or sp.is_unused(i))
    }
    if any(SPACE in piece.lstrip(SPACE) for piece in pieces):
        raise ValueError("pieces that run across a space are not supported")
    ids = {text: i for i, text in enumerate(pieces)}
    for text in list(pieces):
        for letter in text:
            ids.setdefault(letter, len(ids))
    order = {score: rank for rank, score in enumerate(sorted(set(pieces.values()), reverse=True))}
    rows = sorted(
        (ids[text[:cut]] << 32 | ids[text[cut:]], order[score], ids[text])
        for text, score in pieces.items()
        for cut in range(1, len(text))
        if text[:cut] in ids and text[cut:] in ids
    )
    keys, rank, made = (np.array(column) for column in zip(*rows))
    best = np.full(len(ids), NONE, np.int64)
    np.minimum.at(best, keys >> 32, rank)
    np.minimum.at(best, keys & 0xFFFFFFFF, rank)
    alone = np.zeros(len(order), bool)
    alone[rank[best[made] <= rank]] = True
    width = np.array([1 if text in pieces else len(text.encode()) for text in ids], np.int64)
    letters = -1 - np.repeat(np.arange(1, 5), [0x80, 0x800 - 0x80, 0x10000 - 0x800, 0x110000 - 0x10000])
    for text, i in ids.items():
        if len(text) == 1:
            letters[ord(text)] = i
    return Merges(letters, keys, rank.astype(np.int32), made.astype(np.int32), alone, width)


def count_pieces(merges: Merges, pieces: list[str]) -> np.ndarray:
    """The number of tokens of each piece; pieces aren't empty."""
    lengths = np.fromiter(map(len, pieces), np.int64, len(pieces))
    codes = np.frombuffer("".join(pieces).encode("utf-32-le", "surrogatepass"), np.uint32)
    symbol = merges.letters[codes]
    owner = np.repeat(np.arange(len(pieces)), lengths)
    counts = np.zeros(len(pieces), np.int64)

    def ranked(left: np.ndarray, right: np.ndarray, joined: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        rank, made = np.full(len(left), NONE, np.int32), np.zeros(len(left), np.int32)
        able = np.flatnonzero(joined & (left >= 0) & (right >= 0))
        key = left[able] << 32 | right[able]
        at = np.minimum(np.searchsorted(merges.keys, key), len(merges.keys) - 1)
        hit = merges.keys[at] == key
        rank[able[hit]], made[able[hit]] = merges.rank[at[hit]], merges.made[at[hit]]
        return rank, made

    follows = np.append(owner[1:] == owner[:-1], False)
    rank, made = ranked(symbol, np.append(symbol[1:], -1), follows)
    while len(symbol):
        first = np.flatnonzero(np.append(True, owner[1:] != owner[:-1]))
        size = np.diff(np.append(first, len(symbol)))
        best = np.minimum.reduceat(rank, first)
        done = best == NONE
        if done.any():
            ended = np.repeat(done, size)
            tokens = np.where(symbol[ended] >= 0, merges.width[np.maximum(symbol[ended], 0)], -1 - symbol[ended])
            counts += np.bincount(owner[ended], tokens, len(pieces)).astype(np.int64)
            going = ~ended
            symbol, owner, rank, made = symbol[going], owner[going], rank[going], made[going]
            size, best = size[~done], best[~done]
            if not len(symbol):
                break
        chosen = np.flatnonzero(rank == np.repeat(best, size))
        # Of pairs that share a symbol, as in aaa, every second one counts from the left.
        start = np.append(True, np.diff(chosen) != 1)
        run = np.maximum.accumulate(np.where(start, np.arange(len(chosen)), 0))
        keep = (np.arange(len(chosen)) - run) % 2 == 0
        new_owner = np.append(True, owner[chosen[1:]] != owner[chosen[:-1]])
        chosen = chosen[keep & (new_owner | ~merges.alone[rank[chosen]])]
        symbol[chosen] = made[chosen]
        stays = np.ones(len(symbol), bool)
        stays[chosen + 1] = False
        symbol, owner, rank, made = symbol[stays], owner[stays], rank[stays], made[stays]
        at = chosen - np.arange(len(chosen))
        touched = np.zeros(len(symbol), bool)
        touched[at] = touched[at[at > 0] - 1] = True
        changed = np.flatnonzero(touched)
        after = np.minimum(changed + 1, len(symbol) - 1)
        rank[changed], made[changed] = ranked(symbol[changed], symbol[after], (after > changed) & (owner[after] == owner[changed]))
    return counts


class TokenCounter:
    """Counts the tokens of texts; remembers up to ``remember`` pieces."""

    def __init__(self, merges: Merges, remember: int = 1_000_000, longest: int = 64):
        self.merges, self.remember, self.longest = merges, remember, longest
        self.seen: dict[str, int] = {}

    def count(self, texts: list[str]) -> list[int]:
        if len(self.seen) > self.remember:
            self.seen = {}
        seen, split = self.seen, [pieces_of(text) for text in texts]
        new = list(set().union(*split) - seen.keys())
        start = 0
        while start < len(new):
            stop, symbols = start, 0
            while stop < len(new) and (stop == start or symbols + len(new[stop]) <= SYMBOLS):
                symbols += len(new[stop])
                stop += 1
            seen.update(zip(new[start:stop], count_pieces(self.merges, new[start:stop]).tolist()))
            start = stop
        counts = [sum(map(seen.__getitem__, pieces)) for pieces in split]
        for piece in new:
            if len(piece) > self.longest:
                del seen[piece]
        return counts


@functools.lru_cache(1)
def shared_counter(merges: Merges) -> TokenCounter:
    """One counter for all tasks that a Python worker runs, so that they share its cache."""
    return TokenCounter(merges)


def pieces_of(text: str) -> list[str]:
    """The text cut before each run of spaces; a first space is put before it, as the model does."""
    if not text:
        return []
    parts = text.split(" ")
    if "" not in parts:
        return [SPACE + part for part in parts]
    pieces, spaces = [], 0
    for part in parts:
        spaces += 1
        if part:
            pieces.append(SPACE * spaces + part)
            spaces = 0
    if spaces:
        pieces.append(SPACE * spaces)
    return pieces


def count_tokens(docs: DataFrame, model_path: str, limit: int = 4096, chunk: int = 512) -> DataFrame:
    """``doc_id``, ``n_bytes`` (UTF-8), ``n_tokens`` and ``over_limit`` of every whole text.

    Missing and empty texts have 0 bytes and 0 tokens; repeated rows are each counted; further
    columns are ignored. The vocabulary file is read here and sent to the tasks (some MB).
    """
    with open(model_path, "rb") as file:
        sent = docs.sparkSession.sparkContext.broadcast(sentencepiece_merges(file.read()))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counter = shared_counter(sent.value)
        for batch in batches:
            for start in range(0, len(batch), chunk):
                rows = batch.slice(start, chunk)
                tokens = counter.count(rows.column(1).to_pylist())
                yield pa.RecordBatch.from_arrays([rows.column(0), pa.array(tokens, pa.int64()), rows.column(2)], names=["doc_id", "n_tokens", "n_bytes"])

    text = F.coalesce(F.col("text"), F.lit(""))
    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), text.alias("text"), F.octet_length(text).cast("long").alias("n_bytes"))
    counted = rows.mapInArrow(count, "doc_id long, n_tokens long, n_bytes long")
    return counted.select("doc_id", "n_bytes", "n_tokens", (F.col("n_tokens") > limit).alias("over_limit"))
