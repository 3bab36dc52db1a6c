"""Store a tokenized corpus as compact binary files, sorted by document key.

Each token id is stored as its corpus-wide frequency rank, encoded with ``vbyte``, so the 256 most frequent ids take one
byte. The output folder contains ``shards``, ordered by file name; a Parquet ``index`` with each file's size and token
range; and a single-line JSON ``manifest`` with ``ids_by_rank`` and ``part_tokens``. The manifest is written last, after
every shard has been read back and validated.

A part is a range partition that one task wrote to one or more files. A file is a sequence of little-endian blocks:

    4 bytes     "TKV1"
    u32         CRC-32 of the body
    u64         size of the body
    body        u32 part, u32 document count, u64 token offset of this block within the part;
                i64 keys; u32 token counts; u8 null-key flags; control bytes; data bytes
    1 byte      line feed

The trailing byte is added by Spark's text sink, which passes bytes through unchanged. Using that sink supports any file
system that Spark can access and keeps the output of failed task attempts out of the shards.
"""

import os
import struct
import zlib
from collections.abc import Iterator
from functools import partial
from pathlib import Path
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import broadcast, col, lit
from tokenizers import Tokenizer

from recoup.llm import vbyte
from recoup.llm.columns import (
    apply_arrow_udf,
    unflatten_bytes,
    flatten_bytes,
    lengths_to_offsets,
    iter_slices,
    sanitize_text,
)
from recoup.llm.pieces import TOKEN_DTYPE, text_encoder
from recoup.llm.tasks import Batches, map_arrow_batches, stored
from recoup.runtime import materialize
from recoup.sources.files import escape_glob

MAGIC = b"TKV1"
ENVELOPE = struct.Struct("<4sIQ")
HEADER = struct.Struct("<IIQ")
MANIFEST_SCHEMA = "ids_by_rank array<long>, part_tokens array<long>"
INDEX_SCHEMA = "file string, size long, start long, n_tokens long"

# Target number of tokens sorted per task. Each block holds one slice of them, giving files of roughly 25 MB.
TOKENS_PER_PART = 1 << 24
BLOCKS_PER_FILE = 16

# Cap the partition count to bound the manifest size. Beyond this limit, partitions grow instead.
MAX_PARTS = 100_000


class Block(NamedTuple):
    """Consecutive complete documents, with their token ranks still VByte-encoded."""

    part: int
    start: int
    keys: pa.Array
    lengths: np.ndarray
    coded: np.ndarray

    def ranks(self) -> np.ndarray:
        """Decode the frequency ranks of all tokens in the block."""
        token_count = int(self.lengths.sum())
        return vbyte.decode(
            *np.split(self.coded, [vbyte.control_size(token_count)]), token_count
        )

    def to_bytes(self) -> bytes:
        """Serialize the block to its on-disk format, without the trailing line feed."""
        keys = self.keys.fill_null(0).to_numpy()
        is_null = self.keys.is_null().to_numpy(zero_copy_only=False)
        header = HEADER.pack(self.part, len(keys), self.start)
        body = b"".join(
            [
                header,
                keys.astype("<i8"),
                self.lengths.astype("<u4"),
                is_null,
                self.coded,
            ]
        )
        return ENVELOPE.pack(MAGIC, zlib.crc32(body), len(body)) + body


def write_token_files(
    docs: DataFrame,
    folder: str,
    tokenizer_file: str | os.PathLike,
    end_id: int,
    key: str = "doc_id",
    text: str = "text",
) -> None:
    """Write each document's full token ids followed by ``end_id``, in ascending order of the integer ``key``.

    Texts are tokenized once, and only the ids are shuffled. Special token strings are treated as ordinary text, and a
    null or empty text produces only ``end_id``. Null keys sort first. Rows with duplicate keys are all written, ordered
    by a hash of their ids, and distributed across tasks like any other rows. Other columns are ignored, and empty input
    produces a folder with no documents. Fails if the folder already contains shards.
    """
    if not 0 <= end_id < 1 << 24:
        raise ValueError("end_id must be a token id")
    spark = docs.sparkSession
    tokenizer_json = Path(tokenizer_file).read_text(encoding="utf-8")
    vocab_size = (
        max(end_id, *Tokenizer.from_str(tokenizer_json).get_vocab().values()) + 1
    )
    width = np.min_scalar_type(vocab_size - 1)

    def tokenize(texts: pa.Array) -> tuple:
        encoded = text_encoder(tokenizer_json)(texts)
        lengths = encoded.value_lengths().to_numpy()
        ids = np.insert(
            encoded.flatten().to_numpy().astype(width), np.cumsum(lengths), end_id
        )
        return (unflatten_bytes(ids, width.itemsize * lengths_to_offsets(lengths + 1)),)

    ids = apply_arrow_udf(sanitize_text(text), "ids binary", tokenize)["ids"]
    tokenized_df = docs.select(col(key).cast("long").alias("key"), ids.alias("ids"))
    tokens_df = stored(
        tokenized_df.selectExpr(
            "*", "xxhash64(ids) AS digest", "monotonically_increasing_id() AS serial"
        )
    )

    counts = _count_token_ids(tokens_df, width, vocab_size)
    ids_by_rank = np.argsort(-counts, kind="stable")
    num_partitions = int(
        np.clip(
            counts.sum() // TOKENS_PER_PART + 1,
            spark.sparkContext.defaultParallelism,
            MAX_PARTS,
        )
    )
    sort_cols = ("key", "digest", "serial")
    sorted_df = (
        tokens_df.repartitionByRange(num_partitions, *sort_cols)
        .sortWithinPartitions(*sort_cols)
        .select("ids", "key")
    )
    encode_partition = partial(
        _encode_blocks, width=width, rank_of=np.argsort(ids_by_rank).astype(TOKEN_DTYPE)
    )
    blocks_df = map_arrow_batches(
        sorted_df, encode_partition, "block binary"
    ).selectExpr("string(block)")
    blocks_df.write.option("maxRecordsPerFile", BLOCKS_PER_FILE).text(
        f"{folder}/shards", "none", "\n"
    )

    if sum(part_tokens := _write_index(spark, folder)) != counts.sum():
        raise OSError(f"{folder} holds {sum(part_tokens)} of {counts.sum()} tokens")
    manifest = pa.table(
        {
            "ids_by_rank": [ids_by_rank[: np.count_nonzero(counts)]],
            "part_tokens": [part_tokens],
        }
    )
    spark.createDataFrame(manifest).write.json(f"{folder}/manifest")


def read_token_files(
    spark: SparkSession, folder: str, key: str = "doc_id", starts: range | None = None
) -> DataFrame:
    """Read each document's ``key``, ``start`` (global token offset), ``n_tokens`` and ``ids`` (little-endian 32-bit).

    If ``starts`` is given, return only the documents whose ``start`` is in that range and open only their files.
    Adjacent ranges therefore partition the corpus by token offset, e.g. to shard it across trainers or resume training.

    No tokens are shuffled. Fails immediately if the manifest is missing or any file has been removed, added or
    truncated. A corrupt block raises an error when it is read.
    """
    if starts is not None and starts.step != 1:
        raise ValueError("starts must be a range without gaps")
    manifest = (
        spark.read.schema(MANIFEST_SCHEMA)
        .json(escape_glob(f"{folder}/manifest"), mode="FAILFAST")
        .first()
    )
    ids_by_rank = np.array(manifest.ids_by_rank, TOKEN_DTYPE)
    part_offsets = lengths_to_offsets(manifest.part_tokens)
    index_df = spark.read.schema(INDEX_SCHEMA).parquet(escape_glob(f"{folder}/index"))
    shards_df = _read_shards(spark, folder)
    listings_df = index_df.select("file", "size").union(
        shards_df.select("file", "size")
    )
    if (
        mismatch := listings_df.groupBy("file", "size")
        .count()
        .filter("count != 2")
        .first()
    ):
        raise OSError(
            f"{folder}/shards/{mismatch.file} has been lost, added or resized"
        )

    def decode_documents(files: Batches) -> Batches:
        for block in _iter_blocks(files):
            offsets = lengths_to_offsets(block.lengths)
            ids = unflatten_bytes(
                ids_by_rank.take(block.ranks()), TOKEN_DTYPE.itemsize * offsets
            )
            doc_starts = part_offsets[block.part] + block.start + offsets[:-1]
            yield pa.record_batch(
                {
                    "key": block.keys,
                    "start": doc_starts,
                    "n_tokens": np.diff(offsets),
                    "ids": ids,
                }
            )

    in_range = lit(True)
    if starts is not None:
        in_range = col("start").between(starts.start, starts.stop - 1)
        overlapping_df = index_df.filter(
            f"start < {starts.stop:d} AND start + n_tokens > {starts.start:d}"
        )
        shards_df = shards_df.filter(
            col("file").between(
                *overlapping_df.selectExpr("min(file)", "max(file)").first()
            )
        )
    docs_df = map_arrow_batches(
        shards_df.select("content"),
        decode_documents,
        "key long, start long, n_tokens long, ids binary",
    )
    return docs_df.filter(in_range).withColumnRenamed("key", key)


def read_blocks(content: bytes | pa.Buffer) -> Iterator[Block]:
    """Yield the blocks of one file, verifying each checksum. Needs no Spark session, so trainers can call it."""
    remaining = np.frombuffer(content, np.uint8)
    while len(remaining):
        magic, checksum, size = ENVELOPE.unpack(
            remaining[: ENVELOPE.size].tobytes().ljust(ENVELOPE.size)
        )
        body = remaining[ENVELOPE.size :][:size]
        remaining = remaining[ENVELOPE.size + 1 :][size:]
        if magic != MAGIC or len(body) != size or zlib.crc32(body) != checksum:
            raise ValueError("a token file is damaged")
        part, doc_count, start = HEADER.unpack_from(body)
        keys, lengths, is_null, encoded = np.split(
            body[HEADER.size :], [8 * doc_count, 12 * doc_count, 13 * doc_count]
        )
        yield Block(
            part,
            start,
            pa.array(keys.view("<i8").copy(), mask=is_null > 0),
            lengths.view("<u4"),
            encoded,
        )


def _count_token_ids(
    tokens_df: DataFrame, width: np.dtype, vocab_size: int
) -> np.ndarray:
    """Count the occurrences of each token id in the corpus. Each task emits at most one row per vocabulary id."""

    def count_ids(batches: Batches) -> Batches:
        counts = np.zeros(vocab_size, np.int64)
        for batch in batches:
            counts += np.bincount(
                flatten_bytes(batch["ids"])[0].view(width), minlength=vocab_size
            )
        yield pa.record_batch({"id": np.flatnonzero(counts), "n": counts[counts > 0]})

    totals = (
        map_arrow_batches(tokens_df.select("ids"), count_ids, "id long, n long")
        .groupBy("id")
        .sum("n")
        .toArrow()
    )
    counts = np.zeros(vocab_size, np.int64)
    counts[totals[0].to_numpy()] = totals[1].to_numpy()
    return counts


def _encode_blocks(batches: Batches, width: np.dtype, rank_of: np.ndarray) -> Batches:
    partition_id = TaskContext.get().partitionId()
    token_offset = 0
    for batch in batches:
        for rows in iter_slices(batch.to_struct_array()):
            data, offsets = flatten_bytes(rows.field("ids"))
            ranks = rank_of.take(data.view(width))
            lengths = np.diff(offsets) // width.itemsize
            block = Block(
                partition_id,
                token_offset,
                rows.field("key"),
                lengths,
                np.concatenate(vbyte.encode(ranks)),
            )
            yield pa.record_batch({"block": [block.to_bytes()]})
            token_offset += len(ranks)


def _write_index(spark: SparkSession, folder: str) -> list[int]:
    """Read back every shard, write the index (``INDEX_SCHEMA``), and return the token count of each part."""
    entries_df = materialize(
        map_arrow_batches(
            _read_shards(spark, folder),
            _build_index_entries,
            f"{INDEX_SCHEMA}, part long",
        )
    )
    tokens_by_part = dict(entries_df.groupBy("part").sum("n_tokens").collect())
    part_tokens = [
        tokens_by_part.get(part, 0)
        for part in range(max(tokens_by_part, default=0) + 1)
    ]
    part_offsets = pa.table(
        {
            "part": np.arange(len(part_tokens)),
            "part_start": lengths_to_offsets(part_tokens)[:-1],
        }
    )
    joined_df = entries_df.join(broadcast(spark.createDataFrame(part_offsets)), "part")
    index_df = joined_df.selectExpr(
        "file", "size", "part_start + start AS start", "n_tokens"
    )
    index_df.hint("rebalance").write.parquet(f"{folder}/index")
    return part_tokens


def _build_index_entries(files: Batches) -> Batches:
    """Yield one index row per file, with ``start`` still relative to the beginning of its part."""
    for batch in files:
        for row_index, content in enumerate(batch["content"]):
            first_block, *_ = blocks = list(read_blocks(content.as_buffer()))
            token_count = sum(int(block.lengths.sum()) for block in blocks)
            file_info = batch.select(["file", "size"]).slice(row_index, 1).to_pydict()
            yield pa.record_batch(
                {
                    **file_info,
                    "start": [first_block.start],
                    "n_tokens": [token_count],
                    "part": [first_block.part],
                }
            )


def _read_shards(spark: SparkSession, folder: str) -> DataFrame:
    files_df = spark.read.format("binaryFile").load(escape_glob(f"{folder}/shards"))
    return files_df.selectExpr(
        "_metadata.file_name AS file", "length AS size", "content"
    )


def _iter_blocks(files: Batches) -> Iterator[Block]:
    return (
        block
        for batch in files
        for content in batch["content"]
        for block in read_blocks(content.as_buffer())
    )
