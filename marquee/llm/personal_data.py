"""Personal data in texts: patterns, and a skip-chain conditional random field for what they miss.

Patterns find mail and network addresses, card and phone numbers. They judge each place alone, so a card
number beside another number can be lost. The field's variables are all tokens with a digit or an @. Each
has evidence from its shape; neighbouring tokens share a potential, and so do repeated or similar tokens
anywhere in the document (equal digits, or equal text but for case). Messages passed along these links
until they settle make a document's labels agree. Tokens then labelled with confidence, and outside the
patterns' findings, are added to them. So are numbers written in groups: neighbouring short tokens with
the same most likely label that together pass its check.

The potentials are learned from the corpus itself: how often tokens of a shape, and linked pairs of
tokens, lie inside the patterns' findings.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

KINDS = ("email", "ip", "card", "phone")
NONE = len(KINDS)
LABELS = NONE + 1
BESIDE, SAME = 0, 1

LOCAL = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-"
DOMAIN = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
ADDRESS = re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}")
NUMBER = re.compile(r"[0-9](?:[ -]?[0-9])++")
PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
TOKEN = re.compile(r"(?<!\S)[^\s0-9@]*+[0-9@]\S*")
DIGITS = re.compile("[0-9]")
#: Shapes of tokens too short to be a number on their own; they are added only as parts of one.
FRAGMENTS = {f"{kind}{n}" for kind in ("digits", "plus") for n in range(9)}
AROUND = ".,;:!?\"'()[]{}<>|#*$%&=~"


def luhn(digits: str) -> bool:
    doubled = [2 * int(d) for d in digits[-2::-2]]
    return (sum(map(int, digits[-1::-2])) + sum(d - 9 if d > 9 else d for d in doubled)) % 10 == 0


def is_card(number: str) -> bool:
    digits = number.replace(" ", "").replace("-", "")
    return 12 <= len(digits) <= 19 and luhn(digits)


def is_phone(number: str) -> bool:
    return 9 <= len(DIGITS.findall(number)) <= 15


#: Kinds of numbers that can be written in groups: their pattern and check.
GROUPED = {KINDS.index("card"): (NUMBER, is_card), KINDS.index("phone"): (PHONE, is_phone)}


def grouped_numbers(text: str, kind: int, parts: list[tuple[int, int]]) -> Iterator[tuple[int, int, int]]:
    """(start, kind, end) of the numbers that neighbouring parts make up, from the left, the longest first."""
    pattern, check = GROUPED[kind]
    first = 0
    while first < len(parts):
        start, after = parts[first][0], first + 1
        # Every part has a digit, and no number has more than 19.
        for last in range(min(first + 19, len(parts)) - 1, first, -1):
            end = parts[last][1]
            if pattern.fullmatch(text, start, end) and check(text[start:end]):
                yield start, kind, end
                after = last + 1
                break
        first = after


def pattern_spans(text: str) -> list[tuple[int, int, int]]:
    """(start, kind, end) of every finding: leftmost, not overlapping within a kind; places that match a
    pattern but fail its check are dropped as a whole."""
    found = []
    free, last, at = 0, 0, text.find("@")
    while at >= 0:
        # The name before an @ reaches back to the last character that a name can't hold.
        lead = text[max(free, last):at]
        name = len(lead) - len(lead.rstrip(LOCAL))
        domain = DOMAIN.match(text, at + 1) if name else None
        if domain:
            free = domain.end()
            found.append((at - name, 0, free))
        last = at + 1
        at = text.find("@", max(free, last))
    if not DIGITS.search(text):
        return found
    for m in ADDRESS.finditer(text):
        if all(len(part.lstrip("0")) <= 3 and int(part.lstrip("0") or 0) <= 255 for part in m[0].split(".")):
            found.append((m.start(), 1, m.end()))
    for m in NUMBER.finditer(text):
        if len(m[0]) >= 12 and is_card(m[0]):
            found.append((m.start(), 2, m.end()))
    for m in PHONE.finditer(text) if "+" in text else ():
        if is_phone(m[0]):
            found.append((m.start(), 3, m.end()))
    return sorted(found)


@dataclass
class Tokens:
    """A document's variables: places, shapes and links (first, second, kind of link)."""

    places: list[tuple[int, int]]
    shapes: list[str]
    links: list[tuple[int, int, int]]


def shape(core: str) -> tuple[str, str]:
    """What kind of token it is, and the key it shares with similar ones."""
    digits = "".join(DIGITS.findall(core))
    rest = core.translate(NO_DIGITS)
    if "@" in core:
        return ("mail" if DOMAIN.fullmatch(core.rpartition("@")[2]) else "at"), core.lower()
    if rest.strip("+-.()/"):
        return "mixed", core.lower()
    key = digits if len(digits) >= 7 else core
    if rest == "...":
        return ("quad" if ADDRESS.fullmatch(core) and all(int(p[:9]) <= 255 for p in core.split(".")) else "dotted"), core
    if core[0] == "+":
        return f"plus{min(len(digits), 16)}", key
    if 12 <= len(digits) <= 19:
        return ("checked" if luhn(digits) else "unchecked"), key
    return f"digits{min(len(digits), 20)}", key


NO_DIGITS = {ord(d): None for d in "0123456789"}


def tokens_of(text: str) -> Tokens:
    places, shapes, links = [], [], []
    latest: dict[str, int] = {}
    for m in TOKEN.finditer(text):
        left = len(m[0]) - len(m[0].lstrip(AROUND))
        core = m[0].strip(AROUND)
        if not core:
            continue
        i, start = len(places), m.start() + left
        form, key = shape(core)
        if places and start - places[-1][1] <= 3:
            links.append((i - 1, i, BESIDE))
        # One link to the latest similar token joins them all, without a link for each pair.
        if key in latest:
            links.append((latest[key], i, SAME))
        latest[key] = i
        places.append((start, start + len(core)))
        shapes.append(form)
    return Tokens(places, shapes, links)


def pattern_labels(tokens: Tokens, spans: list[tuple[int, int, int]]) -> list[int]:
    """The kind of the finding that a token lies in, or NONE."""
    labels, first = [], 0
    for start, end in tokens.places:
        while first < len(spans) and spans[first][2] <= start:
            first += 1
        at = first
        while at < len(spans) and spans[at][0] < end and spans[at][2] <= start:
            at += 1
        labels.append(spans[at][1] if at < len(spans) and spans[at][0] < end else NONE)
    return labels


def count_labels(text: str) -> Counter:
    """What one document adds to the corpus counts: (what, label, label or -1)."""
    tokens = tokens_of(text)
    if not tokens.places:
        return Counter()
    labels = pattern_labels(tokens, pattern_spans(text))
    counts = Counter((form, label, -1) for form, label in zip(tokens.shapes, labels))
    counts.update((("beside", "same")[kind], labels[a], labels[b]) for a, b, kind in tokens.links)
    return counts


@dataclass
class Field:
    """Log potentials: of the labels for each shape, and of pairs of labels for both kinds of links."""

    shapes: dict[str, np.ndarray]
    pairs: np.ndarray

    def marginals(self, shapes: list[str], links: np.ndarray, documents: np.ndarray, rounds: int = 20) -> np.ndarray:
        """Each variable's chances of the labels, by passing messages along the links in both directions.

        ``documents`` has the number of the document that each variable lies in. A document's messages stop
        once they have settled, so its chances don't depend on the other documents.
        """
        unseen = np.log(np.array([0.01] * NONE + [1 - 0.01 * NONE]))
        own = np.array([self.shapes.get(form, unseen) for form in shapes])
        if len(links):
            source, target = np.append(links[:, 0], links[:, 1]), np.append(links[:, 1], links[:, 0])
            pairs = np.exp(np.concatenate([self.pairs[links[:, 2]], self.pairs[links[:, 2]].transpose(0, 2, 1)]))
            back = np.roll(np.arange(len(source)), len(links))
            messages = np.zeros((len(source), LABELS))
            document = documents[source]
            active = np.ones(documents.max() + 1, bool)
            for _ in range(rounds):
                belief = own + self._gathered(target, messages, len(own))
                sent = belief[source] - messages[back]
                sent = np.exp(sent - sent.max(1, keepdims=True))
                new = np.log(np.einsum("nl,nlk->nk", sent, pairs))
                new = 0.5 * messages + 0.5 * (new - new.max(1, keepdims=True))
                moved = np.zeros_like(active)
                moved[document[np.abs(new - messages).max(1) >= 1e-3]] = True
                messages = np.where(active[document, None], new, messages)
                active &= moved
                if not active.any():
                    break
            own = own + self._gathered(target, messages, len(own))
        chance = np.exp(own - own.max(1, keepdims=True))
        return chance / chance.sum(1, keepdims=True)

    @staticmethod
    def _gathered(target: np.ndarray, messages: np.ndarray, size: int) -> np.ndarray:
        return np.stack([np.bincount(target, messages[:, label], size) for label in range(LABELS)], 1)


def _texts(docs: DataFrame) -> DataFrame:
    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.coalesce("text", F.lit("")).alias("text"))


def learn_field(docs: DataFrame) -> Field:
    """Learn the potentials from all documents; the driver gets one row per shape and pair of labels."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: Counter = Counter()
        for batch in batches:
            for text in batch.column(0):
                counts.update(count_labels(text.as_py()))
        if counts:
            what, a, b = zip(*counts)
            yield pa.RecordBatch.from_arrays(
                [pa.array(what), pa.array(a, pa.int32()), pa.array(b, pa.int32()), pa.array(list(counts.values()), pa.int64())], names=["what", "a", "b", "n"]
            )

    with_tokens = _texts(docs).select("text").where(F.col("text").rlike("[0-9@]"))
    rows = with_tokens.mapInArrow(count, "what string, a int, b int, n long").groupBy("what", "a", "b").agg(F.sum("n").alias("n")).collect()
    shapes: dict[str, np.ndarray] = {}
    pairs = np.full((2, LABELS, LABELS), 0.5)
    for row in rows:
        if row.b < 0:
            shapes.setdefault(row.what, np.full(LABELS, 0.1))[row.a] += row.n
        else:
            pairs[("beside", "same").index(row.what), row.a, row.b] += row.n
    shares = pairs / pairs.sum((1, 2), keepdims=True)
    # How much more often two labels are linked than if they had nothing to do with each other.
    alone = shares.sum(2, keepdims=True) * shares.sum(1, keepdims=True)
    return Field({form: np.log(n / n.sum()) for form, n in shapes.items()}, np.log(shares / alone))


def find_personal_data(docs: DataFrame, field: Field, confidence: float = 0.9, chunk: int = 512) -> DataFrame:
    """``doc_id``, ``patterns`` and ``added`` for every row: arrays of (kind, start, end) in code points.

    Missing and empty texts have no findings; repeated rows get equal ones; further columns are ignored.
    """
    span = pa.list_(pa.struct([("start", pa.int64()), ("kind", pa.int32()), ("end", pa.int64())]))

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for begin in range(0, len(batch), chunk):
                rows = batch.slice(begin, chunk)
                texts = rows.column(1).to_pylist()
                base = [pattern_spans(text) for text in texts]
                added: list[list[tuple[int, int, int]]] = [[] for _ in texts]
                # The documents' variables lie in one field without links between documents.
                shapes, links, places = [], [], []
                for i, text in enumerate(texts):
                    tokens = tokens_of(text)
                    links += [(a + len(shapes), b + len(shapes), kind) for a, b, kind in tokens.links]
                    labels = pattern_labels(tokens, base[i])
                    places += [(i, *place, label) for place, label in zip(tokens.places, labels)]
                    shapes += tokens.shapes
                if shapes:
                    chances = field.marginals(shapes, np.array(links, np.int64).reshape(-1, 3), np.array([place[0] for place in places]))
                    for n in np.flatnonzero(chances[:, :NONE].max(1) >= confidence):
                        i, start, end, label = places[n]
                        if label == NONE and shapes[n] not in FRAGMENTS:
                            added[i].append((start, int(chances[n, :NONE].argmax()), end))
                    likeliest = chances.argmax(1)
                    runs: list[tuple[int, int, list[tuple[int, int]]]] = []
                    before = -1
                    for n in np.flatnonzero(np.isin(likeliest, list(GROUPED))):
                        i, start, end, label = places[n]
                        if label != NONE or shapes[n] not in FRAGMENTS:
                            continue
                        kind = int(likeliest[n])
                        if n == before + 1 and runs and runs[-1][:2] == (i, kind):
                            runs[-1][2].append((start, end))
                        else:
                            runs.append((i, kind, [(start, end)]))
                        before = n
                    for i, kind, parts in runs:
                        added[i] += grouped_numbers(texts[i], kind, parts)
                yield pa.RecordBatch.from_arrays([
                    rows.column(0), *(pa.array([[dict(zip(("start", "kind", "end"), s)) for s in spans] for spans in column], span) for column in (base, added)),
                ], names=["doc_id", "patterns", "added"])

    kind = "array<struct<start:long,kind:int,end:long>>"
    return _texts(docs).mapInArrow(find, f"doc_id long, patterns {kind}, added {kind}")


def written(spans: Column) -> Column:
    """Spans as kind:start:end by start, then in the order of KINDS, with commas between."""
    names = F.array(*map(F.lit, KINDS))
    return F.array_join(F.transform(F.array_sort(spans), lambda s: F.concat_ws(":", F.get(names, s["kind"]), s["start"], s["end"])), ",")
