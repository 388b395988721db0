"""Language identification: known words first, then ever shorter character n-grams."""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import regex
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shopframe.llm.storage import cut_lineage

UNDETERMINED = "und"
#: Runs of letters; digits, signs and markup say nothing about the language.
_WORD = regex.compile(r"\p{L}+")
#: Words whose scores a worker remembers before it starts anew.
_REMEMBERED = 200_000


@dataclass(frozen=True)
class LanguageModel:
    """Log frequencies by language of words, and of character n-grams by length."""

    languages: list[str]
    words: dict[str, np.ndarray]
    grams: dict[str, np.ndarray]
    longest: int

    def word_score(self, word: str) -> np.ndarray:
        """Log frequency of a word in each language.

        An unseen word counts as the mean of its n-grams of the greatest length
        of which any is known; zeros if not even a letter of it is.
        """
        if word in self.words:
            return self.words[word]
        padded = f" {word} "
        for size in range(self.longest, 0, -1):
            found = [self.grams[g] for i in range(len(padded) - size + 1) if (g := padded[i:i + size]) in self.grams]
            if found:
                return np.mean(found, axis=0)
        return np.zeros(len(self.languages))


def _log_rates(counts: dict[str, dict[int, float]], languages: int) -> dict[str, np.ndarray]:
    table = np.zeros((len(counts), languages))
    for row, by_language in enumerate(counts.values()):
        for at, n in by_language.items():
            table[row, at] = n
    rates = np.log((table + 0.1) / (table.sum(axis=0) + 0.1 * max(1, len(counts))))
    return dict(zip(counts, rates))


def _most_frequent(counts: DataFrame, most: int) -> DataFrame:
    """About ``most`` of the most frequent words of every language; of the last frequency that still has room, an evenly hashed part."""
    size = Window.partitionBy("lang").orderBy(F.desc("n"))
    places = (counts.groupBy("lang", "n").count().withColumn("before", F.sum("count").over(size) - F.col("count"))
              .where(F.col("before") < most).select("lang", "n", ((most - F.col("before")) / F.col("count")).alias("share")))
    chance = F.pmod(F.xxhash64("word"), F.lit(1 << 30)) / float(1 << 30)
    return counts.join(places, ["lang", "n"]).where(chance < F.col("share")).select("lang", "word", "n")


def train_language_model(labelled: DataFrame, text: str = "text", language: str = "lang", max_documents: int = 20_000,
                         max_words: int = 25_000, longest_gram: int = 4) -> LanguageModel:
    """Learn word and n-gram frequencies from labelled texts.

    Rows without text or language are ignored. Beyond ``max_documents`` labelled
    rows, an evenly hashed sample of about that many is counted. The about
    ``max_words`` most frequent words of every language reach the driver, so that a large language
    takes nothing from a small one. N-grams are counted over
    those distinct words, which resemble unseen words more than running text does.
    """
    rows = labelled.select(F.col(text).alias("text"), F.col(language).alias("lang")).dropna()
    share = min(1.0, max_documents / max(1, rows.count()))
    sample = rows.where(F.pmod(F.xxhash64("text"), F.lit(1 << 30)) < int(share * (1 << 30)))
    words = F.explode(F.regexp_extract_all(F.lower("text"), F.lit(r"\p{L}+"), F.lit(0))).alias("word")
    counts = cut_lineage(sample.select("lang", words).groupBy("lang", "word").agg(F.count("*").alias("n")))
    top = sorted(_most_frequent(counts, max_words).collect(), key=lambda r: (-r.n, r.word, r.lang))
    languages = sorted({r.lang for r in top})
    word_counts: dict[str, dict[int, float]] = defaultdict(dict)
    gram_counts: list[dict[str, dict[int, float]]] = [defaultdict(lambda: defaultdict(float)) for _ in range(longest_gram)]
    for lang, word, n in top:
        at = languages.index(lang)
        word_counts[word][at] = n
        padded = f" {word} "
        for size, grams in enumerate(gram_counts, 1):
            for i in range(len(padded) - size + 1):
                grams[padded[i:i + size]][at] += 1
    grams = {g: rate for counted in gram_counts for g, rate in _log_rates(counted, len(languages)).items() if g.strip()}
    return LanguageModel(languages, _log_rates(word_counts, len(languages)), grams, longest_gram)


def _predictions(texts: Iterator[pd.Series], model: LanguageModel, evidence_words: int) -> Iterator[pd.DataFrame]:
    place: dict[str, int] = {}
    table = np.empty((1024, len(model.languages)))
    for batch in texts:
        found = []
        for text in batch:
            words = _WORD.findall(text.lower()) if text else []
            if not words or not model.languages:
                found.append((UNDETERMINED, 0.0))
                continue
            if len(place) > _REMEMBERED:
                place.clear()
            for word in set(words).difference(place):
                if len(place) == len(table):
                    table = np.concatenate([table, np.empty_like(table)])
                table[len(place)] = model.word_score(word)
                place[word] = len(place)
            mean = table[np.fromiter(map(place.__getitem__, words), np.int64, len(words))].mean(axis=0)
            odds = np.exp((mean - mean.max()) * min(len(words), evidence_words))
            found.append((model.languages[int(odds.argmax())], float(odds.max() / odds.sum())))
        yield pd.DataFrame(found, columns=["lang_pred", "score"])


def identify_language(docs: DataFrame, model: LanguageModel, text: str = "text", evidence_words: int = 20) -> DataFrame:
    """Add ``lang_pred`` and ``score`` (0 to 1) for the whole text of every row.

    A null text or one without a letter is ``und`` with score 0; columns of the
    two names are replaced. The score is the language's posterior for the
    text's mean word, weighted as at most ``evidence_words`` independent words.
    The model's size is bounded by its training limits and it travels with the tasks.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    @F.pandas_udf("lang_pred string, score double")
    def predict(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        return _predictions(batches, shared.value, evidence_words)

    names = [c for c in docs.columns if c not in ("lang_pred", "score", "_language")]
    found = docs.withColumn("_language", predict(F.col(text)))
    return found.select(*names, F.col("_language.lang_pred").alias("lang_pred"), F.col("_language.score").alias("score"))
