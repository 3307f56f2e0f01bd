"""Token ids of a corpus as Parquet files that can be read in part.

One row holds one document: its id, how many tokens come before it in its file,
its token count and its token ids as a list column.  Rows are in ascending order
of ``doc_id`` within and across files.  Token ids are dictionary-encoded, the
counters delta-encoded; row groups are small and pages indexed, so a reader can
fetch the counters alone, or the tokens of a few documents.

Texts are tokenized word by word: white space always ends a token, so each
distinct word of a batch goes through the tokenizer once.
"""

from __future__ import annotations

import os
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from canicula.llm.storage import new_folder
from canicula.sources.tables import read_table

TOKENIZER_FILE = "word_bpe_49k.json"
END_ID = 1
SLICE_BYTES = 32 << 20
LOOKED_UP = 256
LINES_AT_ONCE = 32
WORDS_AT_ONCE = 1 << 18
COLUMNS = "shard int, doc_id long, before long, n_tokens long, ids array<int>"
FILE_OPTIONS = {
    "compression": "zstd",
    "parquet.writer.version": "PARQUET_2_0",
    "parquet.block.size": str(32 << 20),
    "parquet.page.size": str(256 << 10),
    "parquet.enable.dictionary": "true",
    "parquet.enable.dictionary#doc_id": "false",
    "parquet.enable.dictionary#before": "false",
    "parquet.enable.dictionary#n_tokens": "false",
}


class WordTokenizer:
    """Tokenizes texts by looking up each of their distinct words once.

    Words of Latin letters, the bulk of a text, go to the tokenizer's vocabulary
    many at a time; all others go through the whole tokenizer.
    """

    def __init__(self, definition: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark runs a task on every core already
        from tokenizers import Tokenizer, pre_tokenizers

        self.tokenizer = Tokenizer.from_str(definition)
        self.pieces = Tokenizer(self.tokenizer.model)
        self.pieces.pre_tokenizer = pre_tokenizers.WhitespaceSplit()
        suffix = self.tokenizer.model.end_of_word_suffix
        self.ends_word = np.zeros(self.tokenizer.get_vocab_size(), dtype=bool)
        if suffix:
            self.ends_word[[i for piece, i in self.tokenizer.get_vocab().items() if piece.endswith(suffix)]] = True
        # How the tokenizer spells each Latin letter before it looks up pieces.
        letters = [chr(c) for c in range(256) if chr(c).isalpha()]
        self.spelling = str.maketrans({c: self._spelled(c) for c in letters})
        self.ignores_case = self._spelled("A") == self._spelled("a")
        self.plain = f"^[{''.join(letters)}]+$"

    def _spelled(self, letter: str) -> str:
        text = self.tokenizer.normalizer.normalize_str(letter) if self.tokenizer.normalizer else letter
        return "".join(piece for piece, _ in self.tokenizer.pre_tokenizer.pre_tokenize_str(text))

    def _look_up(self, words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Ids of words one after another, and the number of ids of each word."""
        plain = pc.match_substring_regex(words, self.plain).to_numpy(zero_copy_only=False)
        ascii_ = pc.string_is_ascii(words).to_numpy(zero_copy_only=False)
        order = np.concatenate([np.flatnonzero(plain & ascii_), np.flatnonzero(plain & ~ascii_)])
        texts = words.take(pa.array(order))
        cuts = pa.array(np.append(np.arange(0, len(order), LOOKED_UP), len(order)), pa.int64())
        lines = pc.binary_join(pa.LargeListArray.from_arrays(cuts, texts), pa.scalar(" ", texts.type)).to_pylist()
        lines = [line if line.isascii() and line.islower() else line.translate(self.spelling) for line in lines]
        found = [np.array(e.ids, np.int32) for k in range(0, len(lines), LINES_AT_ONCE)
                 for e in self.pieces.encode_batch_fast(lines[k:k + LINES_AT_ONCE], add_special_tokens=False)]
        ids = np.concatenate([*found, np.zeros(0, np.int32)])
        ends = np.flatnonzero(self.ends_word[ids]) + 1
        if len(ends) != len(order):
            ids, ends, order = ids[:0], ends[:0], order[:0]
        left = np.setdiff1d(np.arange(len(words)), order)
        others = [np.array(e.ids, np.int32) for e in self.tokenizer.encode_batch_fast(
            words.take(pa.array(left)).to_pylist(), add_special_tokens=False)]
        sizes = np.append(np.diff(ends, prepend=0), [len(i) for i in others]).astype(np.int64)
        return _gather(np.concatenate([ids, *others]), sizes, np.argsort(np.append(order, left)))

    def encode(self, texts: pa.Array, end_id: int) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all texts, each followed by ``end_id``, and where each text's ids start."""
        if self.ignores_case and not pc.any(pc.match_substring(texts, "<|")).as_py():
            texts = pc.ascii_lower(texts)  # case matters in special tokens alone
        lists = pc.ascii_split_whitespace(texts)
        words = lists.flatten().dictionary_encode()
        # Punctuation after a letter or digit is always a token of its own, so it is looked up apart.
        parts = pc.extract_regex(words.dictionary, r"^(?P<stem>.*[\p{L}\p{N}])(?P<tail>[.,;:!?]+)$")
        stems = pc.coalesce(pc.struct_field(parts, "stem"), words.dictionary)
        tails = pc.fill_null(pc.struct_field(parts, "tail"), "")
        if pc.any(pc.match_substring(stems, "\u0130")).as_py():
            # Lower-casing a dotted capital I leaves a mark that joins what follows.
            joined = pc.ends_with(stems, "\u0130")
            stems, tails = pc.if_else(joined, words.dictionary, stems), pc.if_else(joined, "", tails)
        both = pa.concat_arrays([stems, tails]).dictionary_encode()
        ids, sizes = self._look_up(both.dictionary)
        halves, word = both.indices.to_numpy().reshape(2, -1).T, words.indices.to_numpy()
        offsets = lists.offsets.to_numpy() - lists.offsets[0].as_py()
        # Spelling words out takes many times their space, so few texts are spelled out at a time.
        found, lengths, first = [np.zeros(0, np.int32)], [np.zeros(1, np.int64)], 0
        while first < len(texts):
            last = max(first + 1, int(np.searchsorted(offsets, offsets[first] + WORDS_AT_ONCE, side="right")) - 1)
            part, counts = _gather(ids, sizes, halves[word[offsets[first]:offsets[last]]].ravel())
            bounds = np.append(0, np.cumsum(counts))[2 * (offsets[first:last + 1] - offsets[first])]
            found.append(np.insert(part, bounds[1:], end_id))
            lengths.append(np.diff(bounds) + 1)
            first = last
        return np.concatenate(found), np.cumsum(np.concatenate(lengths))


def _gather(ids: np.ndarray, sizes: np.ndarray, order: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Runs of ``ids`` with these sizes, in another order, and their sizes."""
    counts = sizes[order]
    shift = (np.cumsum(sizes) - sizes)[order] - np.cumsum(counts) + counts
    return ids[np.arange(counts.sum()) + np.repeat(shift, counts)], counts


def _tokenizer(held: dict) -> WordTokenizer:
    """The tokenizer of a worker process, made by its first task and kept beside its definition.

    A worker runs many tasks, and tokenizers do not give back all of their memory.
    """
    if "tokenizer" not in held:
        held["tokenizer"] = WordTokenizer(held["definition"])
    return held["tokenizer"]


def _encode(batches: Iterator[pa.RecordBatch], held: dict, end_id: int) -> Iterator[pa.RecordBatch]:
    tokenizer, shard, before = _tokenizer(held), TaskContext.get().partitionId(), 0
    for batch in batches:
        sizes = np.cumsum(pc.fill_null(pc.binary_length(batch.column("text")), 0).to_numpy(zero_copy_only=False))
        first = 0
        while first < len(sizes):
            done = sizes[first - 1] if first else 0
            last = max(first + 1, int(np.searchsorted(sizes, done + SLICE_BYTES, side="right")))
            part = batch.slice(first, last - first)
            ids, starts = tokenizer.encode(pc.fill_null(part.column("text"), ""), end_id)
            yield pa.RecordBatch.from_arrays([
                pa.array(np.full(len(part), shard, np.int32)), part.column("doc_id"), pa.array(before + starts[:-1]),
                pa.array(np.diff(starts)), pa.ListArray.from_arrays(pa.array(starts.astype(np.int32)), pa.array(ids))],
                names=["shard", "doc_id", "before", "n_tokens", "ids"])
            before += len(ids)
            first = last


def write_tokens(documents: DataFrame, path: str, tokenizer_file: str, end_id: int = END_ID) -> None:
    """Tokenize whole texts and write them in order of ``doc_id``.

    A null or empty text has only the end id.  Rows that share an id are all
    written, in a fixed order.  The tokenizer's file is read by the driver and its
    contents go to the executors.
    """
    with open(tokenizer_file, encoding="utf-8") as f:
        definition = documents.sparkSession.sparkContext.broadcast({"definition": f.read()})
    parts = int(documents.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    order = ["doc_id", F.xxhash64("text")]
    documents.select(F.col("doc_id").cast("long").alias("doc_id"), "text") \
        .repartitionByRange(parts, *order).sortWithinPartitions(*order) \
        .mapInArrow(lambda batches: _encode(batches, definition.value, end_id), COLUMNS) \
        .write.options(**FILE_OPTIONS).parquet(path)


def read_tokens(spark: SparkSession, path: str) -> DataFrame:
    """Documents of a token folder, with ``start``: the tokens of all documents before each.

    The offsets come from the files' counters alone; unused columns are not read.
    """
    files = spark.read.schema(COLUMNS).parquet(path)
    totals = sorted((r.shard, r.tokens) for r in files.groupBy("shard").agg(F.sum("n_tokens").alias("tokens")).collect())
    bases, base = [], 0
    for shard, tokens in totals:
        bases.append((shard, base))
        base += tokens
    return files.join(F.broadcast(spark.createDataFrame(bases, "shard int, base long")), "shard") \
        .select("doc_id", (F.col("base") + F.col("before")).alias("start"), "n_tokens", "ids")


def with_checksums(tokens: DataFrame) -> DataFrame:
    """Replace the ids by their CRC-32 as little-endian unsigned 32-bit integers."""
    def checksums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lists = batch.column("ids")
            data, at = lists.values.to_numpy().astype("<u4", copy=False), lists.offsets.to_numpy()
            sums = [zlib.crc32(data[a:b]) for a, b in zip(at, at[1:])]
            yield pa.RecordBatch.from_arrays([*batch.columns[:3], pa.array(sums, pa.int64())],
                                             names=["doc_id", "start", "n_tokens", "ids_crc32"])

    return tokens.mapInArrow(checksums, "doc_id long, start long, n_tokens long, ids_crc32 long")


def tokenized_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tokenize all documents into files and describe each from what the files hold."""
    path = new_folder(spark, "tokens")
    write_tokens(read_table(spark, data_dir, "documents"), path, os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE))
    return with_checksums(read_tokens(spark, path))
