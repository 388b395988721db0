"""Language-model scores from a hidden Markov model trained on the whole corpus.

A latent state emits a word class, and the class emits the word. The most
frequent words are classes of their own; other words share a class with words
of a similar ending. So the state and class tables have a fixed size, while the
count of each word, whatever the vocabulary, enters exactly through a join.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shopframe.llm.storage import cut_lineage, materialise

#: Steps of one training sequence; longer texts are trained on in pieces of this length.
_PIECE = 256
#: Words that a piece sees before and after its own, so that its states know what surrounds them.
_MARGIN = 32
#: Tokens a task holds at once while it trains or scores.
_CHUNK = 1_000_000


@dataclass(frozen=True)
class ClassVocabulary:
    """Classes of all words, and the training counts of the frequent ones.

    Class 0 is the end of a text, the next ``own`` classes are the most frequent
    words, and the last ``endings`` hold all other words by their last two bytes.
    """

    frequent: dict[bytes, int]
    own: int
    endings: int

    @property
    def classes(self) -> int:
        return 1 + self.own + self.endings

    def ending_class(self, word: bytes) -> int:
        return 1 + self.own + zlib.crc32(word[-2:]) % self.endings


@dataclass(frozen=True)
class HiddenMarkovModel:
    """First-state, transition and class probabilities of each latent state."""

    start: np.ndarray
    move: np.ndarray
    emit: np.ndarray

    def log10_likelihood(self, sequences: list[np.ndarray]) -> np.ndarray:
        """log10 probability of each whole class sequence, by the scaled forward recursion."""
        order = np.argsort([-len(s) for s in sequences], kind="stable")
        symbols, begins, sizes = _by_step([sequences[i] for i in order])
        total = np.zeros(len(sequences))
        state = None
        for t, size in enumerate(sizes):
            seen = self.emit[symbols[begins[:size] + t]]
            state = seen * (self.start if state is None else state[:size] @ self.move)
            scale = state.sum(axis=1)
            state /= scale[:, None]
            total[:size] += np.log10(scale)
        found = np.empty(len(sequences))
        found[order] = total
        return found


def _by_step(sequences: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Symbols of sequences sorted longest first, where each begins, and how many are that long at each step."""
    lengths = np.array([len(s) for s in sequences], np.int64)
    sizes = np.searchsorted(-lengths, -np.arange(lengths[0]), side="left")
    return np.concatenate(sequences), np.cumsum(lengths) - lengths, sizes


def expected_counts(model: HiddenMarkovModel, sequences: list[np.ndarray],
                    own: list[tuple[int, int]] | None = None) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Baum-Welch expectations over some sequences: first states, transitions, and (class, state) emissions.

    ``own`` gives the part of each sequence that counts, as begin and end; what lies around it only informs
    the states. The step into its first place counts, and a first state only where the part begins at 0.
    """
    own = own or [(0, len(s)) for s in sequences]
    order = sorted(range(len(sequences)), key=lambda i: -len(sequences[i]))
    symbols, begins, sizes = _by_step([sequences[i] for i in order])
    first, last = np.array([own[i] for i in order]).T
    starts = np.concatenate([[0], np.cumsum(sizes)])
    states, kind = len(model.start), model.emit.dtype
    steps = np.concatenate([symbols[begins[:size] + t] for t, size in enumerate(sizes)]).astype(np.intp)
    counted = np.concatenate([(first[:size] <= t) & (t < last[:size]) for t, size in enumerate(sizes)]).astype(kind)
    # One line per state, so that numpy works along all sequences at once.
    seen = np.take(np.ascontiguousarray(model.emit.T), steps, axis=1)
    forward, enter = np.empty_like(seen), np.ascontiguousarray(model.move.T)
    for t, size in enumerate(sizes):
        now = slice(starts[t], starts[t] + size)
        state = seen[:, now] * (model.start[:, None] if t == 0 else enter @ forward[:, starts[t - 1]:starts[t - 1] + size])
        scale = 1 / state.sum(axis=0)
        np.multiply(state, scale, out=forward[:, now])
        seen[:, now] *= scale
    # From the last step on, the forward values turn into each state's share of the step.
    share, backward, moves = forward, np.ones((states, sizes[-1]), kind), np.zeros((states, states))
    for t in range(len(sizes) - 1, -1, -1):
        now = slice(starts[t], starts[t] + sizes[t])
        ahead = seen[:, now] * backward
        share[:, now] *= backward * counted[now]
        if t:
            backward = np.ones((states, sizes[t - 1]), kind)
            backward[:, :sizes[t]] = model.move @ ahead
            moves += forward[:, starts[t - 1]:starts[t - 1] + sizes[t]] @ (ahead * counted[now]).T
    emissions = np.stack([np.bincount(steps, line, model.emit.shape[0]) for line in share], axis=1)
    return share[:, :sizes[0]].sum(axis=1), moves * model.move, emissions


def _runs(lengths: np.ndarray, most: int) -> Iterator[slice]:
    """Cut a list of lengths into runs that reach ``most`` in total."""
    ends = np.cumsum(lengths)
    begin = 0
    while begin < len(ends):
        end = int(np.searchsorted(ends, most + (ends[begin - 1] if begin else 0))) + 1
        yield slice(begin, end)
        begin = end


def _number_words(texts: pa.Array) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """Different words of some texts with A-Z lower-cased; for each word in reading order its place among them, and its text."""
    lists = pc.ascii_split_whitespace(pc.ascii_lower(texts.fill_null("")))
    found = lists.flatten().dictionary_encode()
    places, rows = found.indices.to_numpy(), np.repeat(np.arange(len(texts)), lists.value_lengths().to_numpy())
    # White space at either end of a text leaves an empty string there.
    words = pc.not_equal(found.dictionary, "").to_numpy(zero_copy_only=False)[places]
    return found.dictionary, places[words], rows[words]


def _text_runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The same rows in batches whose column ``text`` is of bounded size."""
    for batch in batches:
        for run in _runs(pc.binary_length(batch["text"]).fill_null(0).to_numpy(), 8 * _CHUNK):
            yield batch.slice(run.start, run.stop - run.start)


def _encode(rows: DataFrame, vocabulary: ClassVocabulary) -> DataFrame:
    """Per text: its class codes, the sum of its frequent words' log counts, and its other words with their number."""
    shared = rows.sparkSession.sparkContext.broadcast(vocabulary)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = shared.value
        frequent = pa.array(known.frequent, pa.binary()).cast(pa.string())
        tens = np.log10(np.array([*known.frequent.values(), 0], np.float64) + 1)
        for batch in _text_runs(batches):
            words, places, texts = _number_words(batch["text"])
            rank = pc.index_in(words, frequent).fill_null(-1).to_numpy()
            last = pc.binary_slice(words.cast(pa.binary()), -2).dictionary_encode()
            ending = np.array([known.ending_class(w) for w in last.dictionary.to_pylist()], np.uint16)[last.indices.to_numpy()]
            classes = np.where((rank >= 0) & (rank < known.own), rank + 1, ending)
            sizes = np.bincount(texts, minlength=len(batch)) + 1
            codes = np.zeros(sizes.sum(), np.uint16)
            codes[np.arange(len(places)) + texts] = classes[places]
            others = rank[places] < 0
            pairs, times = np.unique(texts[others] * len(words) + places[others], return_counts=True)
            begins = pa.array(np.searchsorted(pairs, np.arange(len(batch) + 1) * len(words)), pa.int32())
            yield pa.RecordBatch.from_arrays(
                [batch["key"], batch["held_out"], pa.array([c.tobytes() for c in np.split(codes, np.cumsum(sizes)[:-1])], pa.binary()),
                 pa.array(sizes, pa.int64()), pa.array(np.bincount(texts, tens[rank[places]], len(batch)), pa.float64()),
                 pa.ListArray.from_arrays(begins, words.take(pa.array(pairs % len(words)))), pa.ListArray.from_arrays(begins, pa.array(times, pa.int64()))],
                ["key", "held_out", "codes", "n_tokens", "tens", "rare", "times"])

    return rows.mapInArrow(encode, "key long, held_out boolean, codes binary, n_tokens long, tens double, "
                                   "rare array<string>, times array<long>")


def _pieces(codes: pd.Series) -> Iterator[tuple[list[np.ndarray], list[tuple[int, int]]]]:
    """Training sequences of bounded length with the part of each that counts, in lists of bounded size.

    The parts that count cover every text once.
    """
    pieces, own = [], []
    for text in (np.frombuffer(c, np.uint16) for c in codes):
        for at in range(0, len(text), _PIECE):
            begin = max(0, at - _MARGIN)
            pieces.append(text[begin:at + _PIECE + _MARGIN])
            own.append((at - begin, min(len(text), at + _PIECE) - begin))
    for run in _runs(np.array([len(p) for p in pieces]), _CHUNK):
        yield pieces[run], own[run]


def _expectations(codes: DataFrame, model: HiddenMarkovModel) -> np.ndarray:
    """Baum-Welch expectations summed over all rows: one line of first states, then transitions, then classes."""
    states, size = len(model.start), 1 + len(model.start) + len(model.emit)
    shared = codes.sparkSession.sparkContext.broadcast(
        HiddenMarkovModel(*(x.astype(np.float32) for x in (model.start, model.move, model.emit))))

    def expect(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total = np.zeros((size, states))
        for frame in frames:
            for pieces, own in _pieces(frame["codes"]):
                first, moves, emissions = expected_counts(shared.value, pieces, own)
                total += np.concatenate([first[None], moves, emissions])
        rows = np.flatnonzero(total.any(axis=1))
        yield pd.DataFrame({"line": rows, **{c: total[rows, k] for k, c in enumerate(columns)}})

    columns = [f"s{k}" for k in range(states)]
    sums = codes.select("codes").mapInPandas(expect, "line long, " + ", ".join(f"{c} double" for c in columns))
    found = sums.groupBy("line").agg(*[F.sum(c).alias(c) for c in columns]).toPandas()
    total = np.full((size, states), 1e-2)
    total[found["line"].to_numpy(np.int64)] += found[columns].to_numpy()
    return total


def train_hidden_markov(codes: DataFrame, classes: int, states: int = 8, rounds: int = 8, seed: int = 7) -> HiddenMarkovModel:
    """Fit latent states to the class sequences in column ``codes`` (16-bit integers) by Baum-Welch.

    Every round learns from every row. Tasks sum the expectations of their rows, Spark adds up those ``classes`` x
    ``states`` sums, and the driver normalises them. States begin with a
    strong tendency to stay, since topics and languages last.
    """
    rng = np.random.default_rng(seed)
    model = HiddenMarkovModel(np.full(states, 1 / states), 0.9 * np.eye(states) + 0.1 / states,
                              rng.dirichlet(np.ones(classes), states).T + 1e-9)
    for _ in range(rounds):
        total = _expectations(codes, model)
        moves, emit = total[1:1 + states], total[1 + states:]
        model = HiddenMarkovModel(total[0] / total[0].sum(), moves / moves.sum(axis=1, keepdims=True), emit / emit.sum(axis=0))
    return model


def count_words(rows: DataFrame) -> tuple[DataFrame, int]:
    """Occurrences ``n`` of every ``word`` in column ``text``, and the number of texts."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in _text_runs(batches):
            words, places, _ = _number_words(batch["text"])
            yield pa.RecordBatch.from_arrays([words, pa.array(np.bincount(places, minlength=len(words)), pa.int64())], ["word", "n"])

    words = rows.select("text").mapInArrow(count, "word string, n long").where("n > 0")
    return cut_lineage(words.groupBy("word").agg(F.sum("n").alias("n"))), rows.count()


def _class_offsets(counts: DataFrame, vocabulary: ClassVocabulary, ends: int) -> np.ndarray:
    """What turns log10(count + 1) of a word into its log10 share of its class.

    A word with a class of its own has all of it. In a shared class each word
    weighs one more than its count, and one more weight is left for unseen words.
    """
    letters = F.encode("word", "utf-8")
    last = F.substring(letters, F.greatest(F.octet_length("word") - 1, F.lit(1)), F.lit(2))
    weights = (counts.groupBy(F.pmod(F.crc32(last), F.lit(vocabulary.endings)).alias("ending"))
               .agg((F.sum("n") + F.count("*")).alias("weight")).collect())
    mass = np.ones(vocabulary.classes)
    for r in weights:
        mass[1 + vocabulary.own + r.ending] += r.weight
    for i, (word, n) in enumerate(vocabulary.frequent.items()):
        if i < vocabulary.own:
            mass[vocabulary.ending_class(word)] -= n + 1
            mass[i + 1] = n + 1
    mass[0] = ends + 1
    return -np.log10(mass)


def _most_frequent(counts: DataFrame, most: int) -> list:
    """The most frequent words, up to ``most``, in order; words of equal count are taken together or not at all.

    The lowest count that fits is found first, so that no more words than that leave the executors.
    """
    fitting, least = 0, None
    for n, size in sorted(map(tuple, counts.groupBy("n").count().collect()), reverse=True):
        fitting += size
        if fitting > most:
            break
        least = n
    found = [] if least is None else counts.where(F.col("n") >= least).collect()
    return sorted(found, key=lambda r: (-r.n, r.word))


def score_texts(docs: DataFrame, held_out: Column, key: str = "doc_id", text: str = "text", frequent_words: int = 50_000,
                own_classes: int = 4_000, endings: int = 512, states: int = 8) -> DataFrame:
    """Train on the rows where ``held_out`` is not true and score every whole text.

    Words are runs of anything but ASCII white space, A-Z lower-cased; the end
    of a text is a token too, so a null or empty text has one token. Returns the
    key, ``held_out``, ``n_tokens``, ``n_known`` (tokens seen in training),
    ``train_tokens``, ``base_score`` (add-one unigram log10 probability) and
    ``score`` (log10 probability under the model). Rows that repeat a key are
    scored as separate texts. Without training rows every token is unseen.

    The driver and the tasks hold ``frequent_words`` words and a table of
    classes by states. All other words meet their counts in a join.
    """
    spark = docs.sparkSession
    rows = docs.select(F.col(key).cast("long").alias("key"), F.coalesce(held_out, F.lit(False)).alias("held_out"),
                       F.col(text).alias("text"))
    counts, ends = count_words(rows.where("not held_out"))
    seen = counts.agg(F.coalesce(F.sum("n"), F.lit(0)).alias("tokens"), F.count("*").alias("words")).first()
    train_tokens, distinct = seen.tokens + ends, seen.words + (ends > 0)
    top = {r.word.encode(): r.n for r in _most_frequent(counts, frequent_words)}
    vocabulary = ClassVocabulary(top, min(own_classes, len(top)), endings)

    coded = _encode(rows, vocabulary).withColumn("row", F.monotonically_increasing_id())
    coded = materialise(coded, "coded-texts")
    model = train_hidden_markov(coded.where("not held_out"), vocabulary.classes, states)
    shared = spark.sparkContext.broadcast((model, _class_offsets(counts, vocabulary, ends)))

    def score(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        fitted, offsets = shared.value
        for frame in frames:
            for run in _runs(frame["codes"].str.len().to_numpy(), 8 * _CHUNK):
                codes = [np.frombuffer(c, np.uint16) for c in frame["codes"].iloc[run]]
                extra = [offsets[c].sum() for c in codes]
                yield pd.DataFrame({"row": frame["row"].iloc[run], "hidden": fitted.log10_likelihood(codes) + extra})

    hidden = coded.select("codes", "row").mapInPandas(score, "row long, hidden double")
    rare = (coded.select("row", F.explode(F.arrays_zip("rare", "times")).alias("r")).select("row", "r.*")
            .join(counts, F.col("rare") == F.col("word")).groupBy("row")
            .agg(F.sum(F.log10(F.col("n") + 1) * F.col("times")).alias("rare_tens"), F.sum("times").alias("rare_known")))
    all_rare = F.aggregate("times", F.lit(0).cast("long"), lambda total, n: total + n)
    known = F.col("n_tokens") - F.col("all_rare") + F.coalesce("rare_known", F.lit(0)) - int(ends == 0)
    tens = F.col("tens") + float(np.log10(ends + 1)) + F.coalesce("rare_tens", F.lit(0.0))
    return (coded.select("row", "key", "held_out", "n_tokens", "tens", all_rare.alias("all_rare"))
            .join(hidden, "row").join(rare, "row", "left")
            .select(F.col("key").alias(key), "held_out", "n_tokens", known.alias("n_known"),
                    F.lit(train_tokens).cast("long").alias("train_tokens"),
                    (tens - F.col("n_tokens") * float(np.log10(train_tokens + distinct + 1))).alias("base_score"),
                    (F.col("hidden") + tens).alias("score")))
