"""Secrets in texts: strict patterns, and a linear-chain conditional random field for the forms that they miss.

The field tags every token of a text as outside a secret, beginning or continuing
one. A token's score for a tag adds up weights of its own traits (shape, length, word),
of the traits of the tokens around it, and of the file it stands in. What
the strict patterns find in a sample of lines teaches the weights.
"""

from __future__ import annotations

import re
from bisect import bisect_left
from collections import Counter
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import reduce
from itertools import accumulate, product
from operator import or_

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Strict patterns by kind; a match is a secret if the given group has the given length.
PATTERNS = {
    "assign": (re.compile(r"(?i:password|passwd|secret|token|api_?key)[\"']?\x20*[:=]\x20*[\"']?([A-Za-z0-9+/_.=-]+)", re.ASCII), 1, 12),
    "access": (re.compile(r"AKIA[A-Z0-9]{14,}"), 0, 18),
    "hex": (re.compile(r"[0-9a-f]{16,}"), 0, 16),
}
#: Lower-case parts of lines that may hold a secret of a known form.
_MENTIONS = ("password", "passwd", "secret", "token", "apikey", "api_key", "akia")
TAGGED = "tagged"
KINDS = (*PATTERNS, TAGGED)
OUTSIDE, BEGIN, INSIDE = range(3)

#: White space belongs to the token after it, so that the tokens of a text are the whole text.
_TOKEN = re.compile(r"\s*(?:[\w+/-]+|[^\w\s])|\s+")
#: Places, relative to a token, whose traits add to its score.
_PLACES = (0, -1, -2, -3, 1)
#: Empty tokens around each text, so that no text sees its neighbour.
_MARGIN = 3
#: Tokens whose kinds a worker remembers before it starts anew.
_REMEMBERED = 200_000


def strict_secrets(text: str) -> list[tuple[str, int, int]]:
    """Kind, start and end of what the strict patterns find: leftmost, non-overlapping per kind, too short matches dropped."""
    found = []
    for kind, (pattern, group, least) in PATTERNS.items():
        found += [(kind, *m.span()) for m in pattern.finditer(text) if m.end(group) - m.start(group) >= least]
    return sorted(found, key=lambda s: (s[1], KINDS.index(s[0])))


def token_kind(token: str, words: frozenset[str]) -> tuple:
    """What the model sees of a token: its word if that is one of ``words``, whether it touches the token before, and its shape.

    The shape is made of character classes, length, and the number of changes between letters and digits.
    """
    body = token.lstrip()
    word, plain = body.lower(), body.isalpha()
    changes = 1 if plain else min(8, len(re.findall(r"\d+|[^\W\d]+", body)))
    return (word if word in words else None, len(body) == len(token), plain, body.isdigit(), body.islower(), body.isupper(),
            len(body).bit_length(), changes)


def kind_traits(kind: tuple) -> list[tuple]:
    """Traits of a kind of token, each of which has weights of its own."""
    word, glued, *classes, size, changes = kind
    return [("word", word), ("glued", glued, classes[0]), ("classes", *classes), ("size", size), ("changes", changes),
            ("shape", *classes, size, changes)]


def file_kind(text: str | Column) -> Column:
    """How much a text looks like code or settings: 0 to 3 by its share of signs."""
    text = F.col(text) if isinstance(text, str) else text
    signs = F.length(text) - F.length(F.translate(text, "=:;{}<>\"", ""))
    return F.coalesce(F.least(F.lit(3), F.floor(F.try_divide(signs * 50, F.length(text)))), F.lit(0)).cast("int")


@dataclass(frozen=True)
class SecretModel:
    """Weights by trait, place and tag, and by file kind and tag; scores of a tag (column) after another (row)."""

    words: frozenset[str]
    traits: dict[tuple, int]
    weights: np.ndarray
    files: np.ndarray
    steps: np.ndarray

    def scores(self, kind: tuple) -> np.ndarray:
        """What a token of this kind adds to the tags of itself and of the tokens around it; unknown traits add nothing."""
        return self.weights[[self.traits[t] for t in kind_traits(kind) if t in self.traits]].sum(axis=0)

    def certainty(self) -> tuple[float, float]:
        """Leads beyond which a token is outside any secret on the best path, whatever stands around it.

        The first holds if the next token does not continue a secret. The second holds if it does
        and begins one instead; the next token's own loss by that comes on top.
        """
        s, tags = self.steps, range(3)
        short = max(s[a, x] + s[x, b] - s[a, 0] - s[0, b] for a, x, b in product(tags, (1, 2), (0, 1)) if s[a, x] > -1e8)
        long = max(s[a, x] + s[x, 2] + s[2, c] - s[a, 0] - s[0, 1] - s[1, c]
                   for a, x, c in product(tags, (1, 2), tags) if s[a, x] > -1e8)
        return short, long


def best_tags(scores: np.ndarray, model: SecretModel) -> np.ndarray:
    """The best path of tags over a chain of tokens that begins and ends outside, by Viterbi's recursion.

    Tokens that no best path can tag are settled first. They cut the chain
    into short independent stretches, which are decoded side by side.
    """
    tags = np.zeros(len(scores), np.int8)
    short, long = model.certainty()
    loss = np.append(np.maximum(scores[1:, INSIDE] - scores[1:, BEGIN], -1e6), 0)
    open_ = scores[:, OUTSIDE] - scores[:, 1:].max(axis=1) <= np.maximum(short, long + loss)
    open_[[0, -1]] = False
    edges = np.flatnonzero(np.diff(open_.astype(np.int8)))
    starts, ends = edges[::2] + 1, edges[1::2] + 1
    order = np.argsort(starts - ends, kind="stable")
    starts, sizes = starts[order], (ends - starts)[order]
    if not len(starts):
        return tags
    active = np.searchsorted(-sizes, -np.arange(sizes[0]), side="left")
    best = np.where(np.arange(3) == OUTSIDE, 0.0, -1e9) + np.zeros((len(starts), 1))
    came = np.zeros((len(scores), 3), np.int8)
    for t, n in enumerate(active):
        paths = best[:n, :, None] + model.steps
        came[starts[:n] + t] = paths.argmax(axis=1)
        best[:n] = paths.max(axis=1) + scores[starts[:n] + t]
    last = (best + model.steps[:, OUTSIDE]).argmax(axis=1)
    for t in range(len(active) - 1, -1, -1):
        at = starts[:active[t]] + t
        tags[at] = last[:active[t]]
        last[:active[t]] = came[at, last[:active[t]]]
    return tags


class SecretTagger:
    """Finds secrets in texts with a trained model, remembering the scores of tokens."""

    def __init__(self, model: SecretModel):
        self.model = model
        self._forget()

    def _forget(self) -> None:
        self.known: dict[str, int] = {}
        self.kinds: dict[tuple, int] = {}
        self.table: list[np.ndarray] = []
        self._number({""})

    def _number(self, tokens: set[str]) -> None:
        for token in tokens.difference(self.known):
            kind = token_kind(token, self.model.words)
            if kind not in self.kinds:
                self.kinds[kind] = len(self.table)
                self.table.append(self.model.scores(kind))
            self.known[token] = self.kinds[kind]

    def find(self, texts: list[str], kinds: np.ndarray) -> list[list[tuple[int, int]]]:
        """Start and end of the tagged secrets of each text; ``kinds`` holds the texts' ``file_kind``."""
        tokens = [_TOKEN.findall(t) for t in texts]
        if len(self.known) > _REMEMBERED:
            self._forget()
        self._number(set().union(*tokens))
        sizes = np.array([len(t) for t in tokens])
        first = np.cumsum(sizes + _MARGIN) - sizes
        ids = np.zeros(int((sizes + _MARGIN).sum()) + _MARGIN, np.int64)
        scores = np.full((len(ids), 3), (0, -1e9, -1e9))
        for start, size, own, kind in zip(first, sizes, tokens, self.model.files[kinds]):
            ids[start:start + size] = list(map(self.known.__getitem__, own))
            scores[start:start + size] = kind
        table = np.array(self.table)
        for column, place in enumerate(_PLACES):
            scores += np.roll(table[:, column][ids], -place, axis=0)
        tags = best_tags(scores, self.model)
        found: list[list[tuple[int, int]]] = [[] for _ in texts]
        begins = np.flatnonzero(tags == BEGIN)
        ends = np.flatnonzero((tags > OUTSIDE) & (np.roll(tags, -1) != INSIDE))
        owners = np.searchsorted(first, begins, side="right") - 1
        for text in np.unique(owners):
            own, at = tokens[text], owners == text
            after = np.cumsum([len(t) for t in own])
            for begin, end in zip(begins[at] - first[text], ends[at] - first[text]):
                found[text].append((int(after[begin]) - len(own[begin].lstrip()), int(after[end])))
        return found


def _joined(strict: list[tuple[str, int, int]], tagged: list[tuple[int, int]]) -> list[tuple[str, int, int]]:
    """Strict secrets and the tagged ones that overlap none of them, in order."""
    starts = [start for _, start, _ in strict]
    reached = [0, *accumulate((end for *_, end in strict), max)]
    new = [(TAGGED, start, end) for start, end in tagged if reached[bisect_left(starts, end)] <= start]
    return sorted(strict + new, key=lambda s: (s[1], KINDS.index(s[0])))


def _taught_tags(tokens: list[str], text: str) -> list[int]:
    """Tags of a text's tokens by the strict patterns; plain numbers are no secrets."""
    values = []
    for kind, start, end in strict_secrets(text):
        if kind == "assign":
            start = PATTERNS[kind][0].match(text, start).start(1)
        if not text[start:end].isdigit():
            values.append((start, end))
    tags, at = [], 0
    for token in tokens:
        begin, at = at + len(token) - len(token.lstrip()), at + len(token)
        inside = next((s for s, e in values if begin < e and at > s), None)
        tags.append(OUTSIDE if inside is None else BEGIN if begin <= inside else INSIDE)
    return tags


def fit_secret_model(lines: list[str], kinds: list[int], rounds: int = 40, penalty: float = 0.1) -> SecretModel:
    """Fit the field's weights to tags that the strict patterns give to lines.

    Each round runs the forward-backward recursion over all lines at once and moves the
    weights towards the taught tags by adaptive gradient steps. Without lines all weights are zero.
    """
    tokens = [_TOKEN.findall(line) for line in lines]
    counts = Counter(t.strip().lower() for own in tokens for t in own)
    words = frozenset(w for w, n in counts.items() if n > 2)
    names = {t: token_kind(t, words) for t in {""}.union(*tokens)}
    known = {kind: i for i, kind in enumerate(dict.fromkeys([names[""], *names.values()]))}
    traits = {t: i for i, t in enumerate(dict.fromkeys(t for kind in known for t in kind_traits(kind)))}
    has = np.zeros((len(known), len(traits)))
    for kind, row in known.items():
        has[row, [traits[t] for t in kind_traits(kind)]] = 1

    width = max(map(len, tokens), default=0) + 2 * _MARGIN
    ids = np.zeros((len(lines), width), np.int64)
    taught = np.zeros((len(lines), width), np.int64)
    real = np.zeros((len(lines), width), bool)
    for row, (own, line) in enumerate(zip(tokens, lines)):
        place = slice(_MARGIN, _MARGIN + len(own))
        ids[row, place], taught[row, place], real[row, place] = [known[names[t]] for t in own], _taught_tags(own, line), True
    seen = np.eye(3)[taught]
    pairs = np.einsum("nta,ntb->ab", seen[:, :-1], seen[:, 1:])
    allowed = np.ones((3, 3))
    allowed[OUTSIDE, INSIDE] = 0
    files = np.eye(4)[np.array(kinds, int)]
    values = [np.zeros((len(traits), len(_PLACES) * 3)), np.zeros((4, 3)), np.zeros((3, 3))]
    moved = [np.full_like(v, 1e-8) for v in values]
    for _ in range(rounds if lines else 0):
        weights, by_file, steps = values
        table = (has @ weights).reshape(len(known), len(_PLACES), 3)
        scores = sum(np.roll(table[:, column][ids], -place, axis=1) for column, place in enumerate(_PLACES)) + (files @ by_file)[:, None]
        local = np.exp(scores - scores.max(axis=2, keepdims=True))
        local[~real] = (1, 0, 0)
        likely, joint = _marginals(local, np.exp(steps) * allowed)
        slope = (seen - likely) * real[:, :, None]
        sums = np.stack([np.bincount(ids.ravel(), np.roll(slope[:, :, tag], place, axis=1).ravel(), len(known))
                         for place in _PLACES for tag in range(3)], axis=1)
        slopes = [has.T @ sums, files.T @ slope.sum(axis=1), (pairs - joint) * allowed]
        for value, change, total in zip(values, slopes, moved):
            change -= penalty * value
            total += change ** 2
            value += 0.3 * change / np.sqrt(total)
    weights, by_file, steps = values
    return SecretModel(words, traits, weights.reshape(-1, len(_PLACES), 3), by_file, np.where(allowed > 0, steps, -1e9))


def _marginals(local: np.ndarray, steps: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Probability of each tag at each token, and expected counts of tag pairs, by scaled forward and backward sums."""
    ahead, back = np.empty_like(local), np.ones_like(local)
    ahead[:, 0] = local[:, 0]
    for t in range(1, local.shape[1]):
        now = ahead[:, t - 1] @ steps * local[:, t]
        ahead[:, t] = now / now.sum(axis=1, keepdims=True)
    joint = np.zeros((3, 3))
    for t in range(local.shape[1] - 1, 0, -1):
        later = local[:, t] * back[:, t]
        weight = later @ steps.T
        total = (ahead[:, t - 1] * weight).sum(axis=1, keepdims=True)
        joint += (ahead[:, t - 1] / total).T @ later * steps
        back[:, t - 1] = weight / weight.sum(axis=1, keepdims=True)
    likely = ahead * back
    return likely / likely.sum(axis=2, keepdims=True), joint


def train_secret_model(docs: DataFrame, text: str = "text", max_lines: int = 1_000, max_length: int = 250) -> SecretModel:
    """Learn from about ``max_lines`` lines that mention a credential and as many that do not.

    Only lines of up to ``max_length`` characters teach; scanning has no such bound.
    """
    mentioned = reduce(or_, [F.lower("line").contains(word) for word in _MENTIONS])
    lines = (docs.select(F.explode(F.split(text, "\n")).alias("line"), file_kind(text).alias("kind"))
             .where(F.length("line").between(1, max_length)).withColumn("mentioned", mentioned))
    sizes = dict(map(tuple, lines.groupBy("mentioned").count().collect()))
    share = F.when(F.col("mentioned"), max_lines / sizes.get(True, 1)).otherwise(max_lines / sizes.get(False, 1))
    found = sorted(lines.where(F.rand(7) < share).select("line", "kind").limit(4 * max_lines).collect())
    return fit_secret_model([r.line for r in found], [r.kind for r in found])


def find_secrets(docs: DataFrame, model: SecretModel, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Find secrets in every whole text: ``key`` and ``spans``, an array of ``kind``, ``start``, ``end`` in order.

    Places count code points from 0, the end is exclusive. What the strict
    patterns find always stays; the field adds spans of kind ``tagged`` where they
    found nothing. Null and empty texts have no spans. Null and repeated keys stay
    separate rows; other columns are ignored; an empty table gives an empty result.
    """
    span = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64())]))
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def scan(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tagger = SecretTagger(shared.value)
        for whole in batches:
            for begin in range(0, len(whole), 1_000):
                batch = whole.slice(begin, 1_000)
                texts = [t or "" for t in batch.column(1).to_pylist()]
                found = []
                for one, tagged in zip(texts, tagger.find(texts, batch.column(2).to_numpy())):
                    found.append(_joined(strict_secrets(one), tagged))
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0), pa.array([[dict(zip(("kind", "start", "end"), s)) for s in f] for f in found], span)], ["key", "spans"])

    texts = docs.select(F.col(key).alias("key"), F.col(text).alias("text"), file_kind(text).alias("kind"))
    kind = texts.schema["key"].dataType.simpleString()
    return (texts.mapInArrow(scan, f"key {kind}, spans array<struct<kind: string, start: long, end: long>>")
            .withColumnRenamed("key", key))


def secret_digests(found: DataFrame, key: str = "doc_id") -> DataFrame:
    """Count the strict secrets of each text by kind, and list all spans as text: ``kind:start:end``, comma-joined."""
    strict = F.filter("spans", lambda s: s["kind"] != TAGGED)

    def listed(spans: Column) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    def number(kind: str) -> Column:
        return F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    return found.select(key, *map(number, PATTERNS), F.sha2(listed(strict), 256).alias("base_sha256"), listed(F.col("spans")).alias("spans"))
