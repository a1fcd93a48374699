"""Token ids of a corpus in files of Huffman-coded blocks.

``write_token_files`` tokenizes whole texts with the tokenizers library, counts
every id over the whole corpus, builds one canonical code from the counts and
writes blocks of whole documents in ascending ``doc_id`` order:

* ``code``: ``id, bits`` - the bit length of each used id, which fixes the code
* ``blocks``: ``part, block, first, doc_ids, n_tokens, n_ids, checkpoints,
  stream`` - parts are ascending ranges of ``doc_id``; ``first`` counts the ids
  before the block in its part. A block can be read without any other.

``read_token_files`` decodes the blocks into one row per document.

Null or empty text gives the end id only. A null ``doc_id`` sorts first, and
documents with equal ids are ordered by text. Columns other than ``doc_id``
and ``text`` are ignored. An empty table gives files without blocks.
"""

from __future__ import annotations

import os
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from quern.llm import huffman
from quern.llm.bpe_automaton import LAST_LATIN, chunks
from quern.llm.columns import packed
from quern.workspace import new_job_folder

#: Ids in a block, but for a longer document.
BLOCK_IDS = 1 << 18
#: Chunks of text whose ids a worker keeps; beyond it the memory starts afresh, which changes speed only.
KEPT_CHUNKS = 1_000_000
TOKEN_BLOCKS = "part int, block int, first bigint, doc_ids array<bigint>, n_tokens array<int>, ids binary"
CODED_BLOCKS = (
    "part int, block int, first bigint, doc_ids array<bigint>, n_tokens array<int>, n_ids int, "
    "checkpoints binary, stream binary"
)
DOCUMENTS = "part int, first bigint, doc_id bigint, n_tokens int, ids binary"


class ChunkTokenizer:
    """Ids of texts from the tokenizers library, which is asked once for each chunk between white space.

    The tokenizer must drop white space and case, and cut words from punctuation.
    """

    def __init__(self, tokenizer_json: str):
        self.tokenizer = Tokenizer.from_str(tokenizer_json)
        self.ids: dict[str, bytes] = {}

    @staticmethod
    def _parts(chunk: str) -> tuple[str, ...]:
        """A plain word in lower case and the stop or comma after it, which are tokens of their own; else the chunk."""
        if chunk.isalpha() and max(chunk) <= LAST_LATIN:
            return (chunk.lower(),)
        # The small form of a letter may end in a mark, which would join the stop.
        if chunk[-1] in ".," and chunk[:-1].isalpha() and max(chunk) <= LAST_LATIN and (word := chunk[:-1].lower()).isalpha():
            return word, chunk[-1]
        return (chunk,)

    def encode(self, texts: list[str | None]) -> list[bytes]:
        """Packed ids (unsigned 32-bit) of each text."""
        cut = [chunks(x) if x else [] for x in texts]
        if len(self.ids) > KEPT_CHUNKS:
            self.ids.clear()
        # Unlike a difference with ``keys()``, this does not go through all that is known.
        new = {x: self._parts(x) for x in set().union(*cut).difference(self.ids)}
        words = list(set().union(*new.values()).difference(self.ids))
        for at in range(0, len(words), 2000):
            some = words[at : at + 2000]
            for word, found in zip(some, self.tokenizer.encode_batch_fast(some, add_special_tokens=False), strict=True):
                self.ids[word] = np.array(found.ids, "<u4").tobytes()
        for chunk, parts in new.items():
            self.ids[chunk] = b"".join([self.ids[x] for x in parts])
        return [b"".join(map(self.ids.__getitem__, row)) for row in cut]


@lru_cache(maxsize=2)
def chunk_tokenizer(tokenizer_json: str) -> ChunkTokenizer:
    """The tokenizer of a file, kept by each worker between tasks."""
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    return ChunkTokenizer(tokenizer_json)


def _rows(schema: pa.Schema, rows: list[tuple]) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*rows, strict=True), schema, strict=True)], schema=schema)


def token_blocks(docs: DataFrame, tokenizer_json: str, end_id: int) -> DataFrame:
    """Blocks of token ids, as packed numbers, of documents in ascending order."""
    spec = docs.sparkSession.sparkContext.broadcast(tokenizer_json)

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer, end = chunk_tokenizer(spec.value), np.uint32(end_id).tobytes()
        schema = pa.schema([("part", pa.int32()), ("block", pa.int32()), ("first", pa.int64()), ("doc_ids", pa.list_(pa.int64())), ("n_tokens", pa.list_(pa.int32())), ("ids", pa.binary())])
        part, block, first, size = TaskContext.get().partitionId(), 0, 0, 0
        held: list[tuple[int, bytes]] = []

        def close() -> pa.RecordBatch:
            return _rows(schema, [(part, block, first, [d for d, _ in held], [len(x) // 4 for _, x in held], b"".join(x for _, x in held))])

        for batch in batches:
            for at in range(0, batch.num_rows, 500):
                some = batch.slice(at, 500)
                for doc, ids in zip(some["doc_id"].to_pylist(), tokenizer.encode(some["text"].to_pylist()), strict=True):
                    held.append((doc, ids + end))
                    size += len(ids) // 4 + 1
                    if size >= BLOCK_IDS:
                        yield close()
                        block, first, size, held = block + 1, first + size, 0, []
        if held:
            yield close()

    ordered = docs.select(F.col("doc_id").cast("bigint"), "text").repartitionByRange("doc_id").sortWithinPartitions("doc_id", "text")
    return ordered.mapInArrow(cut, TOKEN_BLOCKS)


def id_counts(blocks: DataFrame, vocabulary: int) -> np.ndarray:
    """How often each id occurs; at most one row for each id of the vocabulary reaches the driver."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(vocabulary, np.int64)
        for batch in batches:
            total += np.bincount(packed(batch["ids"], "<u4")[0], minlength=vocabulary)
        used = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(used, pa.int32()), pa.array(total[used])], names=["id", "n"])

    counts = np.zeros(vocabulary, np.int64)
    for id, n in blocks.select("ids").mapInArrow(count, "id int, n bigint").groupBy("id").agg(F.sum("n")).collect():
        counts[id] = n
    return counts


def write_token_files(docs: DataFrame, path: str, tokenizer_file: str, end_id: int, max_bits: int = 16) -> None:
    """Tokenize ``docs`` and write their ids under ``path``, which must not exist yet."""
    spark = docs.sparkSession
    with open(tokenizer_file, encoding="utf-8") as f:
        spec = f.read()
    held = new_job_folder(spark, "token-blocks")
    token_blocks(docs, spec, end_id).write.option("compression", "zstd").parquet(held)
    blocks = spark.read.schema(TOKEN_BLOCKS).parquet(held)
    lengths = huffman.code_lengths(id_counts(blocks, max(Tokenizer.from_str(spec).get_vocab_size(), end_id + 1)), max_bits)
    words = huffman.code_words(lengths)
    used = np.flatnonzero(lengths).tolist()
    spark.createDataFrame([(i, int(lengths[i])) for i in used], "id int, bits int").coalesce(1).write.parquet(f"{path}/code")

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(batch.num_rows):
                row = batch.slice(at, 1)
                ids, _ = packed(row["ids"], "<u4")
                stream, checkpoints = huffman.encode(ids, lengths, words)
                new = {"n_ids": pa.array([len(ids)], pa.int32()), "checkpoints": pa.array([checkpoints.astype("<u4").tobytes()]), "stream": pa.array([stream])}
                yield pa.RecordBatch.from_arrays([*row.columns[:5], *new.values()], names=[*row.schema.names[:5], *new])

    coded = blocks.mapInArrow(encode, CODED_BLOCKS).sortWithinPartitions("part", "block")
    coded.write.partitionBy("part").option("compression", "uncompressed").parquet(f"{path}/blocks")


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """One row per document: ``doc_id, start`` (ids of all documents before it), ``n_tokens, ids`` (packed)."""
    code = spark.read.parquet(f"{path}/code").collect()  # one row per used id
    lengths = np.zeros(max((r["id"] for r in code), default=0) + 1, np.int64)
    for r in code:
        lengths[r["id"]] = r["bits"]

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        decoder = huffman.Decoder(lengths)
        schema = pa.schema([("part", pa.int32()), ("first", pa.int64()), ("doc_id", pa.int64()), ("n_tokens", pa.int32()), ("ids", pa.binary())])
        for batch in batches:
            for row in (r for at in range(batch.num_rows) for r in batch.slice(at, 1).to_pylist()):
                ids = decoder.decode(row["stream"], np.frombuffer(row["checkpoints"], "<u4"), row["n_ids"]).astype("<u4", copy=False)
                ends = np.cumsum(row["n_tokens"])
                yield _rows(schema, [
                    (row["part"], row["first"] + int(e) - n, d, n, ids[e - n : e].tobytes())
                    for d, n, e in zip(row["doc_ids"], row["n_tokens"], ends, strict=True)
                ])

    blocks = spark.read.schema(CODED_BLOCKS).parquet(f"{path}/blocks")
    parts = blocks.groupBy("part").agg(F.sum("n_ids").alias("size"))
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = parts.select("part", F.coalesce(F.sum("size").over(before), F.lit(0)).alias("offset"))
    columns = [f.split()[0] for f in CODED_BLOCKS.split(", ")]
    # ``offsets`` has one row for each range of documents.
    return blocks.select(*columns).mapInArrow(decode, DOCUMENTS).join(F.broadcast(offsets), "part").select(
        "doc_id", (F.col("offset") + F.col("first")).alias("start"), F.col("n_tokens").cast("bigint").alias("n_tokens"), "ids"
    )
