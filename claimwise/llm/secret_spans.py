"""Secrets in texts: patterns for the well-known forms, a conditional random field for the rest.

The patterns find what is certainly a secret. The field is trained on a bounded
sample of these finds and of plain text, and tags every word of every document
as beginning a secret (B), inside one (I) or outside (O). It sees a word's
shape, its neighbours and how the whole text looks, not the patterns, so it
also recognises secrets that are written in other ways.

Tagging is exact and fast: only words that some tagging better than all-outside
could include are decoded by the Viterbi recursion; sums over the scores tell
which ones these are.
"""

from __future__ import annotations

import re
import zlib
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from claimwise.llm.columns import stored

# The certain forms, in the order in which spans with the same start are listed.
PATTERNS = {
    "assign": re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
                         re.IGNORECASE | re.ASCII),
    "access": re.compile("AKIA[A-Z0-9]{12,}"),
    "hex": re.compile("[0-9a-f]{32,}"),
}
MIN_ASSIGNED = 8  # letters of an assigned value
MODEL = "model"  # the kind of a span that only the field found

SAMPLE = 3_000  # training pieces with secrets, and as many without
PIECE = 24  # words of a training piece
KNOWN_NAME = 10  # a word is known by name if so many pieces have it
SLOTS = 1 << 13
STEPS = 800  # batches of 64 pieces that the field is fitted on
CACHED = 200_000  # distinct words, and forms of words, that a task keeps
EDGES = "\"'`.,;:()[]{}<>"


def known_secrets(text: str) -> list[tuple[str, int, int]]:
    """kind, start and end of the secrets that the patterns find, in order."""
    found = []
    for kind, pattern in PATTERNS.items():
        # The slowest pattern needs one of two signs, which most texts lack.
        for m in pattern.finditer(text) if kind != "assign" or "=" in text or ":" in text else ():
            if kind != "assign" or m.end(2) - m.start(2) >= MIN_ASSIGNED:
                found.append((kind, m.start(), m.end()))
    order = list(PATTERNS)
    return sorted(found, key=lambda s: (s[1], order.index(s[0])))


# Feature slots. Every word has OWN slots for itself, and NEAR each for the word after it and before it.
OWN, NEAR, FILE = 6, 3, 1


def _slot(*parts) -> int:
    return zlib.crc32(repr(parts).encode("utf-8", "surrogatepass")) % (SLOTS - 1) + 1


def word_form(word: str, names: set[str] | None = None) -> tuple:
    """What the field sees of a word: its name if it is one of `names`, the signs around it, size, variety, make-up."""
    if word.islower() and word.isalpha():  # most words
        return (word if len(word) <= 12 and (names is None or word in names) else "", ("", ""),
                min(len(word), 64).bit_length(), len(set(word)).bit_length(), "a", 0)
    bare = word.strip(EDGES)
    ends = (word[:1] if word[:1] in EDGES else "", "" if word[-1:].isalnum() else word[-1:])
    name = bare.lower() if len(bare) <= 12 else ""
    name = name if names is None or name in names else ""
    size, variety = min(len(bare), 64).bit_length(), len(set(bare)).bit_length()
    if bare.isalpha() and (bare.islower() or bare[1:].islower()):
        return name, ends, size, variety, "a" if bare.islower() else "Aa", 0
    # Random letters mean the same in either case.
    classes = "".join("0" if c.isdigit() else "a" if c.isalpha() else c for c in bare[:64])
    changes = min(sum(a != b for a, b in zip(classes, classes[1:])), 15) // 2
    return name, ends, size, variety, "".join(sorted(set(classes)))[:5], changes


def form_slots(form: tuple) -> list[int]:
    """The slots of a word form's features: first its own, then those its successor and its predecessor see."""
    name, ends, size, variety, kinds, changes = form
    own = [("name", name), ("size", kinds, size), ("mixed", size, changes), ("variety", size, variety), ("ends", ends),
           ("kinds", kinds, changes)]
    near = [("name", name), ("ends", ends[1]), ("size", kinds, size)]
    return [_slot(*o) for o in own] + [_slot(side, *n) for side in ("before", "after") for n in near]


def text_slot(words: list[str]) -> int:
    """How a text looks as a whole: its share of words with a digit or a sign in them."""
    plain = sum(map(str.isalpha, words))
    return _slot("text", int(8 * plain / max(len(words), 1)))


def training_pieces(docs: DataFrame) -> DataFrame:
    """place, secret, words, tags and look: a piece around every known secret, and one of every text without.

    `place` is a hash that orders pieces at random."""
    schema = "place long, secret boolean, words array<string>, tags array<int>, look int"

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for text in batch["text"]:
                text = text.as_py() or ""
                spans, words = known_secrets(text), text.split()
                place = zlib.crc32(text.encode("utf-8", "surrogatepass"))
                if spans:
                    tags = tagged(text, spans)
                    starts = [i for i, tag in enumerate(tags) if tag == 1]
                    cuts = [max(0, i - (place + i) % (PIECE // 2)) for i in starts]
                else:
                    # Half of these pieces show the longest word of their text, such as an address.
                    at = words.index(max(words, key=len)) - place % PIECE if words and place % 2 else place % (len(words) + 1)
                    tags, cuts = [0] * len(words), [max(0, min(at, len(words) - PIECE))] if words else []
                look = text_slot(words) if cuts else 0
                rows += [(zlib.crc32(b"%d" % cut, place), bool(spans), words[cut:cut + PIECE], tags[cut:cut + PIECE], look)
                         for cut in cuts if tags[cut] != 2]
            columns = list(zip(*rows)) or [[]] * 5
            types = (pa.int64(), pa.bool_(), pa.list_(pa.string()), pa.list_(pa.int32()), pa.int32())
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types)],
                                             ["place", "secret", "words", "tags", "look"])

    return docs.select("text").mapInArrow(run, schema)


def tagged(text: str, spans: list[tuple[str, int, int]]) -> list[int]:
    """A tag for each word: 1 where a secret begins, 2 inside it, 0 elsewhere."""
    tags, k, end = [], 0, 0
    spans = sorted((start, stop) for _, start, stop in spans)
    for m in re.finditer(r"\S+", text):
        inside = m.start() < end
        while k < len(spans) and spans[k][0] < m.end():
            end = max(end, spans[k][1])
            k += 1
        tags.append(2 if inside else 1 if m.start() < end else 0)
    return tags


class Field:
    """A linear-chain conditional random field over the tags O, B and I; I never follows O."""

    def __init__(self, names: set[str]):
        self.names = names  # the words it knows by name
        self.weights = np.zeros((SLOTS, 3))
        self.moves = np.zeros((3, 3))
        self.moves[0, 2] = -1e3

    def fit(self, slots: np.ndarray, tags: np.ndarray, real: np.ndarray) -> "Field":
        """Fit on pieces of equal length: slots[piece, word, feature], tags[piece, word]; `real` marks true words."""
        random = np.random.default_rng(2)
        state = [[np.zeros_like(w), np.zeros_like(w)] for w in (self.weights, self.moves)]
        step, batches = 0, max(1, len(slots) // 64)
        while step < STEPS:
            for rows in np.array_split(random.permutation(len(slots)), batches):
                used = slots[rows].copy()
                # Names, and all that a word shows itself, are often hidden, so that its neighbours have to tell, too.
                hidden = random.random(used.shape[:2])
                used[..., 0][hidden < 0.5] = 0
                used[..., OWN][hidden < 0.5] = 0
                used[..., :OWN][hidden < 0.25] = 0
                slopes = self._slopes(used, tags[rows], real[rows])
                step += 1
                for w, slope, (mean, square) in zip((self.weights, self.moves), slopes, state):  # Adam
                    mean += 0.1 * (slope - mean)
                    square += 0.01 * (slope * slope - square)
                    w -= 0.05 * (mean / (1 - 0.9 ** step)) / (np.sqrt(square / (1 - 0.99 ** step)) + 1e-6)
                self.weights[0] = 0
                self.moves[0, 2] = -1e3
        return self

    def _slopes(self, slots, tags, real) -> tuple[np.ndarray, np.ndarray]:
        """Slopes of the mean negative log-likelihood, by the forward and backward recursions."""
        n, length = tags.shape
        scores = self.weights[slots].sum(axis=2)
        scores[~real] = [0.0, -1e3, -1e3]
        moves = self.moves
        forward, backward = np.zeros((length, n, 3)), np.zeros((length + 1, n, 3))
        last = np.tile([0.0, -1e3, -1e3], (n, 1))  # an O comes before the piece
        for t in range(length):
            last = forward[t] = np.logaddexp.reduce(last[:, :, None] + moves, axis=1) + scores[:, t]
        for t in range(length - 1, 0, -1):
            backward[t - 1] = np.logaddexp.reduce(moves + (scores[:, t] + backward[t])[:, None, :], axis=2)
        total = np.logaddexp.reduce(forward[-1], axis=1)
        expected = np.exp(forward + backward[:length] - total[None, :, None]).transpose(1, 0, 2)
        error = (expected - np.eye(3)[tags]) * real[..., None] / n
        weights = np.stack([np.bincount(slots.ravel(), np.repeat(error[..., k].ravel(), slots.shape[2]), SLOTS)
                            for k in range(3)], axis=1) + 1e-4 * self.weights
        pairs = np.zeros((3, 3))
        for t in range(1, length):
            both = (forward[t - 1][:, :, None] + moves + (scores[:, t] + backward[t])[:, None, :] - total[:, None, None])
            pairs += np.exp(both).sum(axis=0)
            np.subtract.at(pairs, (tags[:, t - 1], tags[:, t]), 1)
        return weights, pairs / n + 1e-4 * np.maximum(self.moves, -10)

    def decode(self, scores: np.ndarray) -> list[tuple[int, int]]:
        """First and last word (exclusive) of every secret in the best tagging of a whole text."""
        gain, moves = scores[:, 1:] - scores[:, :1], self.moves - self.moves[0, 0]
        within = moves[1:, 1:].max()
        ends = moves[0, 1] + moves[1:, 0].max() - within
        # An upper bound of what a secret from word i to word j adds is sums[j] - sums[i] + ends.
        sums = np.append(0.0, np.cumsum(gain.max(axis=1) + within))
        highest = np.maximum.accumulate(sums[:0:-1])[::-1]
        possible = highest - np.minimum.accumulate(sums[:-1]) + ends > 0
        edges = np.flatnonzero(np.diff(np.concatenate([[False], possible, [False]])))
        found = []
        for first, end in zip(edges[::2].tolist(), edges[1::2].tolist()):
            found += [(first + a, first + b) for a, b in self._viterbi(gain[first:end].tolist(), moves.tolist())]
        return found

    @staticmethod
    def _viterbi(gain: list[list[float]], moves: list[list[float]]) -> list[tuple[int, int]]:
        best, back = [0.0, -1e9, -1e9], []
        for b, i in gain:
            options = [max((best[k] + moves[k][tag], k) for k in range(3)) for tag in range(3)]
            back.append([k for _, k in options])
            best = [options[0][0], options[1][0] + b, options[2][0] + i]
        tag = max(range(3), key=lambda k: best[k] + moves[k][0])
        found, end = [], len(gain)
        for t in range(len(gain) - 1, -1, -1):
            if tag == 0:
                end = t
            elif tag == 1:
                found.append((t, end))
                end = t
            tag = back[t][tag]
        return found[::-1]


class WordScores(dict):
    """The row of each word in a table of nine scores: for itself, for its successor and for its predecessor."""

    def __init__(self, field: Field):
        super().__init__()
        self.field, self.forms, self.rows = field, {}, np.zeros((1024, 9))

    def __missing__(self, word: str) -> int:
        if word.isalpha() and word.islower() and word not in self.field.names:  # most words: alike if equally varied
            form = len(word) if len(word) < 64 else 64, len(set(word))
        else:
            form = word_form(word, self.field.names)
        row = self.forms.get(form)
        if row is None:
            row = self.forms[form] = len(self.forms)
            if row == len(self.rows):
                self.rows = np.concatenate([self.rows, np.zeros_like(self.rows)])
            slots = self.field.weights[form_slots(word_form(word, self.field.names))]
            self.rows[row] = np.concatenate([slots[:OWN].sum(axis=0), slots[OWN:OWN + NEAR].sum(axis=0),
                                             slots[OWN + NEAR:].sum(axis=0)])
        self[word] = row
        return row

    def score(self, words: list[str]) -> np.ndarray:
        if len(self) > CACHED or len(self.forms) > CACHED:
            self.clear()
            self.forms.clear()
        code = np.fromiter(map(self.__getitem__, ["", *words, ""]), np.int64, len(words) + 2)
        rows = self.rows
        return (rows[code[1:-1], :3] + rows[code[:-2], 3:6] + rows[code[2:], 6:]
                + self.field.weights[text_slot(words)])


def train(pieces: list) -> Field | None:
    """The field for training pieces (rows with words, tags and look); none if no piece has a secret."""
    if not any(1 in p["tags"] for p in pieces):
        return None
    seen = Counter(name for piece in pieces for name in {word_form(w)[0] for w in piece["words"]})
    names = {name for name, n in seen.items() if n >= KNOWN_NAME}
    slots = np.zeros((len(pieces), PIECE, OWN + 2 * NEAR + FILE), np.int64)
    tags, real = np.zeros((len(pieces), PIECE), np.int64), np.zeros((len(pieces), PIECE), bool)
    for i, piece in enumerate(pieces):
        n = len(piece["words"])
        of = np.array([form_slots(word_form(w, names)) for w in ["", *piece["words"], ""]])
        slots[i, :n] = np.hstack([of[1:-1, :OWN], of[:-2, OWN:OWN + NEAR], of[2:, OWN + NEAR:],
                                  np.full((n, 1), piece["look"])])
        tags[i, :n], real[i, :n] = piece["tags"], True
    return Field(names).fit(slots, tags, real)


def more_secrets(text: str, field: Field | None, scores: WordScores | None,
                 known: list[tuple[str, int, int]]) -> list[tuple[str, int, int]]:
    """The secrets that the field finds in a text beside the known ones."""
    words = text.split() if field else []
    found = field.decode(scores.score(words)) if words else []
    if not found:
        return []
    places = [m.span() for m in re.finditer(r"\S+", text)]
    spans = []
    for first, end in found:
        start, stop = places[first][0], places[end - 1][1]
        while start < stop and text[start] in EDGES:
            start += 1
        while stop > start and text[stop - 1] in EDGES:
            stop -= 1
        if start < stop and not any(a < stop and start < b for _, a, b in known):
            spans.append((MODEL, start, stop))
    return spans


def learn_secrets(docs: DataFrame) -> Field | None:
    """A field fitted on a bounded sample of `docs`; none where no text holds a known form."""
    pieces, sample = stored(training_pieces(docs), "secret-pieces"), []
    for secret in (True, False):
        some = pieces.filter(F.col("secret") == secret)
        # Places are spread evenly up to 2 ** 32, so about 1.5 times the sample lies below this one. Without it,
        # every task would send a whole sample to the driver.
        highest = int(2 ** 32 * min(1, 1.5 * SAMPLE / max(1, some.count())))
        sample += some.filter(F.col("place") <= highest).orderBy("place", "words").limit(SAMPLE).collect()
    return train(sample)


def find_secrets(docs: DataFrame, field: Field | None = None) -> DataFrame:
    """doc_id and secrets (kind, start and end in code points, in order) of every document.

    The field is learned from `docs` unless one is given. It takes a secret of an unknown form for plain text if
    it meets it in its sample, so such forms have to be rarer than the known ones. Without known forms it has
    nothing to learn from and adds nothing. Null and empty texts have no secrets."""
    field = docs.sparkSession.sparkContext.broadcast(field or learn_secrets(docs))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        scores = WordScores(field.value) if field.value else None
        order = [*PATTERNS, MODEL]
        for batch in batches:
            rows = []
            for text in batch["text"]:
                text = text.as_py() or ""
                known = known_secrets(text)
                spans = known + more_secrets(text, field.value, scores, known)
                spans.sort(key=lambda s: (s[1], order.index(s[0])))
                rows.append([{"kind": kind, "start": start, "end": end} for kind, start, end in spans])
            kind = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64())]))
            yield pa.RecordBatch.from_arrays([batch["doc_id"], pa.array(rows, kind)], ["doc_id", "secrets"])

    return docs.select("doc_id", "text").mapInArrow(
        run, "doc_id long, secrets array<struct<kind:string,start:long,end:long>>")
