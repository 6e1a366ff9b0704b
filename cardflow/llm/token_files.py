"""Token ids of a corpus as ORC files in document order.

ORC stores the ids with integer run-length encoding. Its stripes can be read in parallel,
and its row indexes and the Bloom filters on document ids let a reader that asks for some
documents skip the rest of a file.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from itertools import islice

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from cardflow.llm.words import text_slices
from cardflow.session import checkpointed

STRIPE_BYTES = 64 << 20
INDEX_ROWS = 1000
_MOST_WORDS = 700_000


class _Codes(dict):
    """Numbers words in the order in which they are first seen."""

    def __missing__(self, word: bytes) -> int:
        self[word] = code = len(self)
        return code


_END = b"\n\0\n"
_LETTER = np.zeros(256, bool)
_LETTER[[*range(65, 91), *range(97, 123)]] = True
_PUNCTUATION = np.array([33 <= b < 127 and not chr(b).isalnum() for b in range(256)])


def _part_words(data: bytes) -> bytes:
    """Put a space between a Latin letter and the punctuation that follows it."""
    at = np.frombuffer(data, np.uint8)
    letter = _LETTER[at]
    letter[1:] |= (at[:-1] == 0xC3) & (at[1:] != 0x97) & (at[1:] != 0xB7)
    cuts = np.flatnonzero(letter[:-1] & _PUNCTUATION[at[1:]]) + 1
    out = np.full(len(at) + len(cuts), 0x20, np.uint8)
    kept = np.ones(len(out), bool)
    kept[cuts + np.arange(len(cuts))] = False
    out[kept] = at
    return out.tobytes()


class WordEncoder:
    """Token ids of whole texts, running the tokenizer once per distinct word.

    That is exact for tokenizers that only use white space to separate words; others encode
    every text whole. Where the tokenizer also ignores case and always parts letters from
    punctuation, words are brought to one form first, so that fewer are distinct.
    """

    def __init__(self, definition: str):
        self.tokenizer = Tokenizer.from_str(definition)
        ids = self._ids
        self.by_word = ids("One  two\nthree") == ids("One") + ids("two") + ids("three")
        self.one_form = self.by_word and ids("Ab., \u00e9!'s Cd's") == [
            i for w in ("ab", ".,", "\u00e9", "!'s", "cd", "'s") for i in ids(w)]
        special = self.tokenizer.get_added_tokens_decoder()
        self.special = [t.content.encode() for t in special.values()]
        self.mark, self.mark_id = next(((t.content, i) for i, t in special.items() if t.special), ("", -1))
        self._clear()

    def _ids(self, text: str) -> list[int]:
        return self.tokenizer.encode(text, add_special_tokens=False).ids

    def _clear(self) -> None:
        """Forget all words but the mark that ends a text, which has code 0."""
        self.codes = _Codes({b"\0": 0})
        self.ids, self.ends = np.zeros(1, np.uint32), np.array([0, 1])

    def _learn(self) -> None:
        """Encode the words numbered since the last call, some hundred at a time between special tokens."""
        words = [w.decode("utf-8", "surrogatepass") for w in islice(self.codes, len(self.ends) - 1, None)]
        if not words:
            return
        if self.mark and not any("<" in w for w in words):
            groups = [self.mark.join(words[i:i + 200]) + self.mark for i in range(0, len(words), 200)]
            found = self.tokenizer.encode_batch_fast(groups, add_special_tokens=False)
            ids = np.concatenate([np.array(f.ids, np.uint32) for f in found])
            marks = np.flatnonzero(ids == self.mark_id)
            lengths = np.diff(marks, prepend=-1) - 1
            ids = np.delete(ids, marks)
        else:
            found = [self._ids(w) for w in words]
            lengths = np.array([len(f) for f in found])
            ids = np.array([i for f in found for i in f], np.uint32)
        self.ids = np.concatenate((self.ids, ids))
        self.ends = np.concatenate((self.ends, self.ends[-1] + np.cumsum(lengths)))

    def encode(self, texts: list[str | None], end_id: int) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all texts in a row, each text closed by ``end_id``, and where each text ends."""
        row = _END.join([*((t or "").encode("utf-8", "surrogatepass") for t in texts), b""])
        if not self.by_word or row.count(b"\0") != len(texts):
            found = [[*e.ids, end_id] for e in self.tokenizer.encode_batch([t or "" for t in texts], add_special_tokens=False)]
            return np.array([i for f in found for i in f], np.uint32), np.cumsum([len(f) for f in found])
        if len(self.codes) > _MOST_WORDS:
            self._clear()
        # Strings of special tokens are tokens of their own only if spelt exactly.
        if self.one_form and not any(s.lower() in (folded := row.lower()) for s in self.special):
            row = _part_words(folded)
        words = row.split()
        codes = np.fromiter(map(self.codes.__getitem__, words), np.int32, len(words))
        self._learn()
        self.ids[0] = end_id
        lo = self.ends[codes]
        size = self.ends[codes + 1] - lo
        ends = np.cumsum(size)
        at = np.repeat(lo - ends + size, size)
        at += np.arange(len(at))
        return self.ids[at], ends[codes == 0]


_encoders: dict[int, WordEncoder] = {}


def _encoder(definition: str) -> WordEncoder:
    """One encoder per Python worker, so that words stay known from task to task."""
    key = hash(definition)
    if key not in _encoders:
        _encoders[key] = WordEncoder(definition)
    return _encoders[key]


def write_token_ids(docs: DataFrame, path: str, tokenizer_file: str, end_id: int,
                    id_col: str = "doc_id", text_col: str = "text") -> None:
    """Write (doc_id, ids) for every row as ORC files under the new folder ``path``.

    Documents stand in ascending id order within and across files, null ids first; each
    ends with ``end_id``. Null and empty texts hold only that id. Repeated rows are kept.
    Other columns are not written. An empty table gives a readable, empty folder.
    """
    with open(tokenizer_file, encoding="utf-8") as f:
        definition = docs.sparkSession.sparkContext.broadcast(f.read())

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = _encoder(definition.value)
        for batch in batches:
            for part in text_slices(batch):
                ids, ends = encoder.encode(part["text"].to_pylist(), end_id)
                offsets = pa.array(np.concatenate(([0], ends)), pa.int32())
                yield pa.record_batch([part["doc_id"], pa.ListArray.from_arrays(offsets, pa.array(ids.view(np.int32)))], ["doc_id", "ids"])

    rows = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).cast("string").alias("text"))
    (rows.repartitionByRange("doc_id").sortWithinPartitions("doc_id", "text").mapInArrow(encode, "doc_id long, ids array<int>")
     .write.option("compression", "snappy").option("orc.stripe.size", STRIPE_BYTES).option("orc.row.index.stride", INDEX_ROWS)
     .option("orc.create.index", "true").option("orc.bloom.filter.columns", "doc_id").option("orc.bloom.filter.fpp", "0.01")
     .orc(path))


def read_token_ids(spark: SparkSession, path: str) -> DataFrame:
    """The stored (doc_id, ids). A filter on doc_id skips files, stripes and row groups."""
    return spark.read.schema("doc_id long, ids array<int>").orc(path)


def token_index(spark: SparkSession, path: str) -> DataFrame:
    """Where each stored document lies in the corpus-wide row of ids.

    Returns doc_id, start (ids of all documents before it), n_tokens and ids_crc32, the
    checksum of its ids as little-endian 32-bit integers.
    """

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        place = 0
        for batch in batches:
            ids = batch["ids"]
            data, cuts = ids.values.to_numpy().astype("<u4", copy=False), ids.offsets.to_numpy()
            sums = [zlib.crc32(data[a:b]) for a, b in zip(cuts[:-1], cuts[1:], strict=True)]
            places = pa.array(np.arange(place, place := place + len(batch)))
            yield pa.record_batch([batch["file"], batch["part"], places, batch["doc_id"],
                                   pa.array(np.diff(cuts).astype(np.int64)), pa.array(sums, pa.int64())],
                                  ["file", "part", "place", "doc_id", "n_tokens", "ids_crc32"])

    # A part of a file is read in order, so that rows under one id keep the places they have there.
    docs = read_token_ids(spark, path).select(
        F.col("_metadata.file_path").alias("file"), F.col("_metadata.file_block_start").alias("part"), "doc_id", "ids").mapInArrow(
        measure, "file string, part long, place long, doc_id long, n_tokens long, ids_crc32 long")
    docs = checkpointed(docs)
    in_file = Window.partitionBy("file").orderBy("part", "place").rowsBetween(Window.unboundedPreceding, -1)
    docs = docs.withColumn("before", F.coalesce(F.sum("n_tokens").over(in_file), F.lit(0)))
    # Files follow each other in id order; there is one row per file here.
    files = docs.groupBy("file").agg(F.min("doc_id").alias("low"), F.sum("n_tokens").alias("n"))
    earlier = Window.orderBy(F.col("low").asc_nulls_first()).rowsBetween(Window.unboundedPreceding, -1)
    files = files.select("file", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("file_start"))
    return docs.join(files, "file").select("doc_id", (F.col("file_start") + F.col("before")).alias("start"), "n_tokens", "ids_crc32")
