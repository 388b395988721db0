"""Spelling variants of a corpus vocabulary, found in tries over letter-group counts.

One edit changes the letter counts of a word by little: an inserted letter adds
one to a single group, a replaced letter moves one from a group to another. A
trie that arranges words by the counts of successive letter groups therefore
holds all near words of a word on the few paths with at most one surplus and one
deficit. The trie's upper levels are spread over the cluster: each word is stored in
its own branch and looked up in every branch that such a path can reach.
"""

from __future__ import annotations

import re
import zlib
from collections import Counter, defaultdict
from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shopframe.llm.storage import cut_lineage

#: Letter groups by trie level, from the groups whose counts differ most between words. All other letters are the last level.
GROUPS = ("e", "t", "n", "i", "a", "o", "s", "r", "h", "l", "c", "d", "u", "m", "gb", "pf")
#: Words that a branch may hold before the trie is cut one level deeper.
BRANCH_WORDS = 50_000
#: Distinct words that a task counts before it hands them over.
_COUNTED = 200_000


def varied_words(key: int | None, text: str | None, min_length: int, one_in: int) -> Iterator[str]:
    """Words of a text, A-Z lower-cased, with a letter left out of one in ``one_in`` of them.

    Which words lose a letter, and which letter, follows from a checksum of the key and the word.
    """
    if not text:
        return
    seed = zlib.crc32(f"{'' if key is None else key}:".encode())
    runs = re.findall("[a-zÀ-ÿ]{%d,}" % min_length, text.encode("utf-8", "replace").lower().decode())
    for word, count in Counter(runs).items():
        code = zlib.crc32(word.encode(), seed)
        if code % one_in == 0:
            gap = code % len(word)
            word = word[:gap] + word[gap + 1:]
        if len(word) >= min_length:
            yield from (word,) * count


def count_words(docs: DataFrame, key: str, text: str, min_length: int, min_count: int, one_in: int) -> DataFrame:
    """Count the words of all whole texts: ``word``, ``n``."""

    def count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found: Counter[str] = Counter()

        def rows() -> pa.RecordBatch:
            batch = pa.RecordBatch.from_arrays([pa.array(found.keys(), pa.string()), pa.array(found.values(), pa.int64())], ["word", "n"])
            found.clear()
            return batch

        for batch in batches:
            for name, one in zip(batch.column(0), batch.column(1)):
                found.update(varied_words(name.as_py(), one.as_py(), min_length, one_in))
                if len(found) > _COUNTED:
                    yield rows()
        yield rows()

    return (docs.select(F.col(key).alias("key"), F.col(text).alias("text")).mapInArrow(count, "word string, n long")
            .groupBy("word").agg(F.sum("n").alias("n")).where(F.col("n") >= min_count))


def _branch(levels: int) -> Column:
    """Counts of the first letter groups of column ``word``."""
    return F.array(*[F.length("word") - F.length(F.translate("word", g, "")) for g in GROUPS[:levels]])


def _reachable(branch: Column, levels: int) -> Column:
    """The branches on paths with at most one surplus and, after it, one deficit."""
    def moved(more: int, less: int | None = None) -> Column:
        return F.array(*[branch[i] + int(i == more) - int(i == less) for i in range(levels)])

    steps = [branch]
    for more in range(levels):
        steps += [moved(more), *[moved(more, less) for less in range(more + 1, levels)]]
    return F.array(*steps)


def _counts(word: bytes) -> list[int]:
    """Counts of every letter group, the other letters last."""
    found = [sum(map(word.count, g)) for g in _GROUP_BYTES]
    return [*found, len(word) - sum(found)]


_GROUP_BYTES = [g.encode() for g in GROUPS]


def one_edit_apart(short: bytes, long: bytes) -> bool:
    """Whether two different words, of equal length or the second longer by one, differ by one edit."""
    same = len(short) - ((int.from_bytes(short) ^ int.from_bytes(long[:len(short)])).bit_length() + 7) // 8
    return short[same + (len(short) == len(long)):] == long[same + 1:]


class CountTrie:
    """Words by the counts of successive letter groups.

    A leaf files its words under their halves: one edit leaves either the first or
    the second half of the shorter word as it was.
    """

    def __init__(self, words: Iterable[bytes]):
        self.root: dict = {}
        for word in words:
            node = self.root
            for count in _counts(word):
                node = node.setdefault(count, {})
            size = len(word)
            for half in {word[:size // 2], word[size // 2:], word[:(size - 1) // 2], word[(size - 1) // 2 + 1:]}:
                node.setdefault(half, []).append(word)

    def leaves(self, counts: list[int]) -> Iterator[tuple[dict, bool]]:
        """Depth-first search for leaves at most one surplus and then one deficit away; tells whether any was spent.

        A pair of words is thus met from one side only, but for pairs with equal counts.
        """
        waiting = [(self.root, 0, 0)]
        while waiting:
            node, level, spent = waiting.pop()
            if level == len(counts):
                yield node, spent > 0
                continue
            steps = [(0, spent)] if spent == 2 else [(0, spent), (-1 if spent else 1, spent + 1)]
            for step, then in steps:
                child = node.get(counts[level] + step)
                if child is not None:
                    waiting.append((child, level + 1, then))

    def near(self, words: Iterable[bytes]) -> Iterator[tuple[bytes, bytes]]:
        """Pairs of a given word and a stored one that differ by one edit, each pair once."""
        alike = defaultdict(list)
        for word in words:
            alike[tuple(_counts(word))].append(word)
        for counts, group in alike.items():
            for leaf, spent in self.leaves(counts):
                for word in group:
                    half = len(word) // 2
                    for other in {*leaf.get(word[:half], ()), *leaf.get(word[half:], ())}:
                        if (spent or word < other) and one_edit_apart(word, other):
                            yield word, other


def near_words(words: DataFrame) -> DataFrame:
    """Both directions of every pair of words that differ by one edit: ``word``, ``near``, ``near_n``.

    ``words`` holds distinct words (``word``, letters up to U+00FF) with their
    number ``n``. The trie is cut as deep as needed to leave at most
    ``BRANCH_WORDS`` in a branch, so a larger vocabulary makes more branches, not larger ones.
    """
    for levels in range(2, len(GROUPS) + 1):
        largest = words.groupBy(_branch(levels).alias("branch")).count().agg(F.max("count")).first()[0] or 0
        if largest <= BRANCH_WORDS:
            break
    placed = words.select("word", "n", _branch(levels).alias("branch"))
    stored = placed.select("branch", "word", "n", F.lit(True).alias("stored"))
    asked = placed.select(F.explode(_reachable(F.col("branch"), levels)).alias("branch"), "word", "n", F.lit(False).alias("stored"))

    def search(rows: pa.Table) -> pa.Table:
        names = [w.encode("latin-1") for w in rows["word"].to_pylist()]
        number, own = dict(zip(names, rows["n"].to_pylist())), rows["stored"].to_pylist()
        trie = CountTrie(w for w, s in zip(names, own) if s)
        pairs = list(trie.near(w for w, s in zip(names, own) if not s)) if any(own) else []
        both = pairs + [(b, a) for a, b in pairs]
        return pa.table({"word": pa.array([a.decode("latin-1") for a, _ in both], pa.string()),
                         "near": pa.array([b.decode("latin-1") for _, b in both], pa.string()),
                         "near_n": pa.array([number[b] for _, b in both], pa.int64())})

    return stored.unionByName(asked).groupBy("branch").applyInArrow(search, "word string, near string, near_n long")


def _roots(forms: DataFrame) -> DataFrame:
    """Follow ``word`` to ``root`` links to their ends; each round doubles the steps taken."""
    while True:
        further = forms.select(F.col("word").alias("root"), F.col("root").alias("next"))
        forms = cut_lineage(forms.join(further, "root", "left")
                            .select("word", F.coalesce("next", "root").alias("root"), F.col("next").isNotNull().alias("moved")))
        if forms.where("moved").isEmpty():
            return forms.drop("moved")
        forms = forms.drop("moved")


def spelling_variants(docs: DataFrame, min_length: int = 7, min_count: int = 2, ratio: int = 10, one_in: int = 31,
                      key: str = "doc_id", text: str = "text") -> DataFrame:
    """Group the words of all whole texts with a much more frequent word one edit away.

    Words are runs of Latin letters of at least ``min_length`` letters that occur
    ``min_count`` times; one in ``one_in`` is first robbed of a letter, as a typist would. Returns per word:
    ``word``; its ``form``, the most frequent word that differs by exactly one
    inserted, deleted or replaced letter (ties: the smallest), if that occurs at least
    ``ratio`` times as often, else null; ``root``, the end of the chain of forms;
    its count ``n``; ``n_near``, the number of words one edit away; and ``form_n``.

    Null and empty texts hold no words. A null key counts as empty text in the
    choice of letters. Repeated rows count each time; other columns are ignored;
    an empty table gives an empty result.
    """
    words = cut_lineage(count_words(docs, key, text, min_length, min_count, one_in))
    best = (near_words(words).groupBy("word")
            .agg(F.count("*").alias("n_near"), F.min(F.struct((-F.col("near_n")).alias("rank"), "near")).alias("best")))
    enough = -F.col("best.rank") >= F.col("n") * ratio
    found = cut_lineage(words.join(best, "word", "left").select(
        "word", F.when(enough, F.col("best.near")).alias("form"), "n", F.coalesce("n_near", F.lit(0)).alias("n_near"),
        F.when(enough, -F.col("best.rank")).alias("form_n")))
    roots = _roots(found.where("form is not null").select("word", F.col("form").alias("root")))
    return found.join(roots, "word", "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
