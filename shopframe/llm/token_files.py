"""Token ids in binary shard files of patched frame-of-reference blocks.

A shard file holds whole documents in ascending key order:

* header: magic, partition and sequence number of the shard, documents, tokens, exceptions;
* per document: its key (with a flag for null) and its number of tokens;
* per block of ``BLOCK`` tokens: the smallest id, the packed width, and where its
  packed words and its exceptions start;
* the packed words, then the exceptions (position in the block, value).

In a block the smallest id is subtracted and the rest is packed at the width
that fits the given share of its values. Values that need more bits keep their
low bits in place and are listed whole as exceptions.
"""

from __future__ import annotations

import os
import struct
import zlib
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shopframe.llm.storage import cut_lineage

MAGIC = b"PFOR0001"
BLOCK = 256
_HEADER = struct.Struct("<8s5q")
_LANES = 64
#: Newly met words after which a worker forgets those that it has not met since the last such time.
_GENERATION = 450_000
#: Words that are encoded as one text.
_ROW = 100
#: Signs that often follow a word.
_SIGNS = ".,;:!?"
_encoders: dict[str, WordCachedEncoder] = {}


class WordCachedEncoder:
    """Encodes texts with a tokenizer file, remembering the ids of words.

    If the tokenizer drops white space, no token spans it, so a text's ids are
    those of its words one after another. Otherwise whole texts are encoded.
    Vocabularies that mark the last token of each word let many new words be
    encoded as one text, which is then cut at those tokens.
    """

    def __init__(self, tokenizer_file: str):
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(tokenizer_file)
        parts = [self._ids(x) for x in ("a b\nb' c", "a", "b", "b'", "c")]
        self.by_word = not self._ids(" \n\t") and parts[0] == [i for p in parts[1:] for i in p]
        self.same_case = self._ids("ABCDEFGHIJKLMNOPQRSTUVWXYZ") == self._ids("abcdefghijklmnopqrstuvwxyz")
        suffix = getattr(self.tokenizer.model, "end_of_word_suffix", None)
        self.last = np.zeros(self.tokenizer.get_vocab_size(), bool)
        self.last[[i for token, i in self.tokenizer.get_vocab().items() if suffix and token.endswith(suffix)]] = True
        self.signs = {x: ids for x, ids in zip(_SIGNS, self._encoded(list(_SIGNS))) if self._ids(f"b{x}") == parts[2] + self._ids(x)}
        self.bare = self._without_preparation()
        self.known: dict[str, bytes] = {}
        self.older: dict[str, bytes] = {}

    def _ids(self, text: str) -> list[int]:
        return self.tokenizer.encode(text, add_special_tokens=False).ids

    def _without_preparation(self):
        """A tokenizer with the same model that only splits at spaces, if words of small ASCII letters need no more."""
        from tokenizers import Tokenizer, pre_tokenizers

        letters, whole = "abcdefghijklmnopqrstuvwxyz", self.tokenizer
        if (whole.normalizer and whole.normalizer.normalize_str(letters) != letters
                or whole.pre_tokenizer is None or whole.pre_tokenizer.pre_tokenize_str(letters) != [(letters, (0, 26))]
                or any(token.content.strip().isalpha() for token in whole.get_added_tokens_decoder().values())):
            return None
        bare = Tokenizer(whole.model)
        bare.pre_tokenizer = pre_tokenizers.WhitespaceSplit()
        return bare

    def _encoded(self, texts: list[str]) -> Iterator[bytes]:
        for found in self.tokenizer.encode_batch_fast(texts, add_special_tokens=False):
            yield np.array(found.ids, "<u4").tobytes()

    def _learn(self, words: list[str]) -> None:
        """Remember the ids of these words.

        Those of letters, with or without a sign after them, are encoded in rows. After an ASCII
        word, a sign's ids just follow those of the word.
        """
        signed = {w: w[:-1] for w in words if w[-1:] in self.signs and w.isascii() and w[:-1].isalpha()}
        new = set(words).difference(signed).union(set(signed.values()).difference(self.known))
        simple = {w: 1 if w.isalpha() else 2 for w in new if w.isalpha() or w[:-1].isalpha() and w[-1] in _SIGNS} if self.last.any() else {}
        bare = [w for w, parts in simple.items() if parts == 1 and w.isascii() and w.islower()] if self.bare else []
        single = list(new.difference(simple))
        for tokenizer, own in (self.bare, bare), (self.tokenizer, list(simple.keys() - set(bare))):
            rows = [own[i:i + _ROW] for i in range(0, len(own), _ROW)]
            for row, found in zip(rows, tokenizer.encode_batch_fast([" ".join(r) for r in rows], add_special_tokens=False) if rows else []):
                ids = np.array(found.ids, "<u4")
                parts, ends = np.cumsum([simple[w] for w in row]), np.flatnonzero(self.last[ids]) + 1
                if len(ends) != parts[-1]:  # some word has other parts than its letters and its sign
                    single += row
                    continue
                whole, ends = ids.tobytes(), (ends[parts - 1] * 4).tolist()
                self.known.update([(w, whole[a:b]) for w, a, b in zip(row, [0, *ends], ends)])
        self.known.update(zip(single, self._encoded(single)))
        self.known.update([(w, self.known[word] + self.signs[w[-1]]) for w, word in signed.items()])

    def encode(self, texts: pa.Array) -> list[np.ndarray]:
        """Ids of each text, without special tokens.

        Arrow numbers the distinct words of these texts, so only those are looked up in the large memory.
        """
        if not self.by_word:
            return [np.frombuffer(x, "<u4") for x in self._encoded(texts.to_pylist())]
        lines = pc.ascii_split_whitespace(pc.ascii_lower(texts) if self.same_case else texts)
        numbered = lines.flatten().dictionary_encode()
        words = numbered.dictionary.to_numpy(zero_copy_only=False).tolist()
        if len(self.known) > _GENERATION:
            self.known, self.older = {}, self.known
        found = list(map(self.known.get, words))
        new = [w for w, ids in zip(words, found) if ids is None]
        kept = {w: self.older[w] for w in new if w in self.older}
        self.known.update(kept)
        self._learn([w for w in new if w not in kept])
        known = [self.known[w] if ids is None else ids for w, ids in zip(words, found)]
        found = pa.array(known, pa.large_binary()).take(numbered.indices)
        _, starts, ids = found.buffers()
        ends = np.frombuffer(starts, np.int64, len(found) + 1)[lines.offsets.to_numpy()] // 4
        return np.split(np.frombuffer(ids, "<u4", ends[-1]), ends[1:-1])


def _encoder(tokenizer_file: str) -> WordCachedEncoder:
    if tokenizer_file not in _encoders:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark runs one task per core
        _encoders[tokenizer_file] = WordCachedEncoder(tokenizer_file)
    return _encoders[tokenizer_file]


def _pack(values: np.ndarray, width: int) -> np.ndarray:
    """Pack rows of ``BLOCK`` values below 2**width into rows of 64-bit words."""
    lanes = np.ascontiguousarray(values.reshape(-1, _LANES).T.astype(np.uint64))
    words = np.zeros((width, lanes.shape[1]), np.uint64)
    for lane in range(_LANES):
        word, shift = divmod(lane * width, 64)
        words[word] |= lanes[lane] << np.uint64(shift)
        if shift + width > 64:
            words[word + 1] |= lanes[lane] >> np.uint64(64 - shift)
    return np.ascontiguousarray(words.T).reshape(len(values), -1)


def _unpack(words: np.ndarray, width: int) -> np.ndarray:
    """Undo ``_pack``."""
    columns = np.ascontiguousarray(words.reshape(-1, width).T)
    lanes = np.empty((_LANES, columns.shape[1]), np.uint32)
    mask = np.uint64((1 << width) - 1)
    for lane in range(_LANES):
        word, shift = divmod(lane * width, 64)
        value = columns[word] >> np.uint64(shift)
        if shift + width > 64:
            value = value | columns[word + 1] << np.uint64(64 - shift)
        lanes[lane] = value & mask
    return np.ascontiguousarray(lanes.T).reshape(-1, BLOCK)


def pack_shard(keys: list[int | None], documents: list[np.ndarray], order: tuple[int, int] = (0, 0),
               fitting_share: float = 0.9) -> bytes:
    """Bytes of one shard file with these documents' ids."""
    ids = np.concatenate([*documents, np.empty(0, np.uint32)]).astype(np.uint32)
    rows = np.resize(ids, (-(-len(ids) // BLOCK), BLOCK)) if len(ids) else np.empty((0, BLOCK), np.uint32)
    if len(ids) % BLOCK:
        rows[-1, len(ids) % BLOCK:] = ids[-1]
    least = rows.min(axis=1, initial=2**32 - 1).astype(np.uint32)
    rest = rows - least[:, None]
    at = min(BLOCK - 1, int(BLOCK * fitting_share))
    fitting = np.partition(rest, at, axis=1)[:, at] if len(rest) else np.empty(0, np.uint32)
    widths = np.frexp(fitting.astype(np.float64))[1].astype(np.uint32)
    block, position = np.nonzero(rest >> np.minimum(widths, 31)[:, None] * (widths < 32)[:, None])
    starts = np.concatenate([[0], np.cumsum(widths * (BLOCK // 64), dtype=np.int64)])
    packed = np.zeros(starts[-1], np.uint64)
    for width in np.unique(widths[widths > 0]):
        own = np.flatnonzero(widths == width)
        low = rest[own] & np.uint32((1 << int(width)) - 1)
        packed[starts[own][:, None] + np.arange(int(width) * (BLOCK // 64))] = _pack(low, int(width))
    outliers = np.searchsorted(block, np.arange(len(rows)))
    known = np.array([k is not None for k in keys], np.uint8)
    return b"".join([
        _HEADER.pack(MAGIC, *order, len(keys), len(ids), len(block)),
        known.tobytes(), np.array([k or 0 for k in keys], "<i8").tobytes(),
        np.array([len(d) for d in documents], "<i8").tobytes(),
        least.astype("<u4").tobytes(), widths.astype("<u4").tobytes(), starts[:-1].astype("<i8").tobytes(),
        outliers.astype("<i8").tobytes(), packed.astype("<u8").tobytes(),
        position.astype("<u4").tobytes(), rest[block, position].astype("<u4").tobytes()])


def read_header(content: bytes) -> tuple[int, int, int, int, int]:
    """Partition, sequence number, documents, tokens and exceptions of a shard."""
    magic, *numbers = _HEADER.unpack_from(content)
    if magic != MAGIC:
        raise ValueError("not a token shard file")
    return tuple(numbers)


def unpack_shard(content: bytes) -> tuple[list[int | None], list[np.ndarray]]:
    """Keys and ids of the documents in one shard file."""
    _, _, n_docs, n_ids, n_exceptions = read_header(content)
    n_blocks, at = -(-n_ids // BLOCK), _HEADER.size

    def take(kind: str, count: int) -> np.ndarray:
        nonlocal at
        found = np.frombuffer(content, kind, count, at)
        at += found.nbytes
        return found

    known, keys, lengths = take("u1", n_docs), take("<i8", n_docs), take("<i8", n_docs)
    least, widths, starts, outliers = take("<u4", n_blocks), take("<u4", n_blocks), take("<i8", n_blocks), take("<i8", n_blocks)
    packed = take("<u8", int(widths.sum(dtype=np.int64)) * (BLOCK // 64))
    position, value = take("<u4", n_exceptions), take("<u4", n_exceptions)
    rows = np.zeros((n_blocks, BLOCK), np.uint32)
    for width in np.unique(widths[widths > 0]):
        own = np.flatnonzero(widths == width)
        words = packed[starts[own][:, None] + np.arange(int(width) * (BLOCK // 64))]
        rows[own] = _unpack(words, int(width))
    rows[np.repeat(np.arange(n_blocks), np.diff(outliers, append=n_exceptions)), position] = value
    ids = (rows + least[:, None]).ravel()[:n_ids]
    ends = np.cumsum(lengths)
    return [int(k) if f else None for k, f in zip(keys, known)], np.split(ids, ends[:-1]) if n_docs else []


def write_token_files(docs: DataFrame, path: str, tokenizer_file: str, end_id: int, key: str = "doc_id",
                      text: str = "text", shard_tokens: int = 1_000_000, batch_chars: int = 1_000_000) -> None:
    """Encode every whole text and write shard files under ``path`` in ascending key order.

    Each document ends with ``end_id``; a null or empty text is that id alone.
    Null keys come first, and repeated keys stay separate documents. A shard
    closes at ``shard_tokens``, so a task holds one shard and ``batch_chars`` of
    text at a time, whatever the partition's size. An empty table writes no shard.
    """

    def encode(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, partition, shards = _encoder(tokenizer_file), TaskContext.get().partitionId(), 0
        end = np.array([end_id], np.uint32)
        keys: list[int | None] = []
        found: list[np.ndarray] = []
        size = 0

        def close() -> pa.RecordBatch:
            nonlocal size, shards
            content = pack_shard(keys, found, (partition, shards))
            keys.clear(), found.clear()
            size, shards = 0, shards + 1
            return pa.RecordBatch.from_arrays([pa.array([content], pa.binary())], ["content"])

        for batch in batches:
            names, texts = batch.column(0).to_pylist(), batch.column(1).fill_null("")
            begin = chars = 0
            for i, length in enumerate(pc.utf8_length(texts).to_pylist()):
                chars += length
                if chars < batch_chars and i + 1 < len(texts):
                    continue
                for name, ids in zip(names[begin:i + 1], encoder.encode(texts[begin:i + 1])):
                    keys.append(name)
                    found.append(np.concatenate([ids, end]))
                    size += len(ids) + 1
                    if size >= shard_tokens:
                        yield close()
                begin, chars = i + 1, 0
        if keys:
            yield close()

    ordered = docs.select(F.col(key).cast("long"), text).repartitionByRange(key).sortWithinPartitions(key)
    shards = ordered.mapInArrow(encode, "content binary")
    # The text writer puts a string's bytes down as they are, followed by one line end.
    (shards.select(F.col("content").cast("string")).write.option("maxRecordsPerFile", 1)
     .option("compression", "none").text(path))


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """Read shard files back: one row per document.

    Returns ``doc_id``, ``start`` (tokens of all documents before it), and its
    ``n_tokens`` and ``ids_crc32`` (of the ids as little-endian unsigned 32-bit
    integers). Every file is read once; a running total over one row per shard
    then places the shards.
    """
    files = spark.read.format("binaryFile").load(path).where("length > 1")

    def documents(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for content in batch.column(0):
                content = content.as_py()
                partition, shard, *_ = read_header(content)
                keys, found = unpack_shard(content)
                lengths = np.array([len(x) for x in found], np.int64)
                yield pa.RecordBatch.from_arrays(
                    [pa.array([partition] * len(keys), pa.int64()), pa.array([shard] * len(keys), pa.int64()),
                     pa.array(keys, pa.int64()), pa.array(np.cumsum(lengths) - lengths), pa.array(lengths),
                     pa.array([zlib.crc32(np.ascontiguousarray(x, "<u4")) for x in found], pa.int64())],
                    ["partition", "shard", "doc_id", "offset", "n_tokens", "ids_crc32"])

    found = cut_lineage(files.select("content").mapInArrow(
        documents, "partition long, shard long, doc_id long, offset long, n_tokens long, ids_crc32 long"))
    before = Window.orderBy("partition", "shard").rowsBetween(Window.unboundedPreceding, -1)
    placed = (found.groupBy("partition", "shard").agg(F.sum("n_tokens").alias("tokens"))
              .select("partition", "shard", F.coalesce(F.sum("tokens").over(before), F.lit(0)).alias("before")))
    return found.join(placed, ["partition", "shard"]).select(
        "doc_id", (F.col("before") + F.col("offset")).alias("start"), "n_tokens", "ids_crc32")
