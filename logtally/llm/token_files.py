"""Read and write a tokenized corpus as range-coded blocks in document order."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from logtally.folders import escape_glob
from logtally.llm.batches import from_bytes, lengths_to_offsets, slices
from logtally.llm.corpus import select_id_and_text
from logtally.llm.range_coder import CorruptBlockError, decode_block, encode_block
from logtally.llm.tokenizing import encode_with_eos
from logtally.operators.skew import lookup_join
from logtally.shipping import ship_library

_BLOCKS_SCHEMA = (
    "shard int, start long, n_tokens long, first_id long, last_id long, "
    "doc_ids array<long>, lengths array<long>, payload binary"
)
_INDEX_SCHEMA = "shard int, shard_start long"
# Each block holds megabytes of incompressible data, so check the page size after every row.
_PARQUET_OPTIONS = {
    "compression": "uncompressed",
    "parquet.enable.dictionary": "false",
    "parquet.column.statistics.enabled#payload": "false",
    "parquet.page.size.row.check.min": "1",
    "parquet.block.size": str(32 << 20),
}


class TokenStore:
    """Directory-backed storage for token IDs.

    ``blocks`` contains one shard file per ``doc_id`` range. Each row is a block of whole documents: their
    IDs and lengths, the block's token offset in the shard, and the encoded ``payload``. Parquet is only a
    container, which lets Spark commit the files to any storage even if executors are lost. ``index`` holds
    each shard's token offset in the corpus. It is written last, so its presence marks a complete write.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.spark, self.path = spark, path.rstrip("/")
        ship_library(spark)

    def write(
        self,
        docs: DataFrame,
        tokenizer_path: str,
        end_id: int,
        block_bytes: int = 6 << 20,
    ) -> None:
        """Tokenize each full text, append ``end_id``, and write the token IDs in ascending ``doc_id`` order.

        Null or empty text yields only ``end_id``. Rows with duplicate IDs are all stored, ordered by text
        hash, and null IDs sort last. Each block holds about ``block_bytes`` of text, or a single longer
        text. Other columns are ignored, and empty input reads back as no rows. Fails if the directory
        already contains token files.
        """

        def encode_blocks(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            start = 0
            for batch in slices(batches, "text", block_bytes):
                ids, offsets = encode_with_eos(batch["text"], tokenizer_path, end_id)
                yield pa.record_batch(
                    {
                        "shard": pa.array(
                            [TaskContext.get().partitionId()], pa.int32()
                        ),
                        "start": [start],
                        "n_tokens": [len(ids)],
                        "first_id": pa.repeat(pc.min(batch["doc_id"]), 1),
                        "last_id": pa.repeat(pc.max(batch["doc_id"]), 1),
                        "doc_ids": pa.ListArray.from_arrays(
                            [0, len(batch)], batch["doc_id"]
                        ),
                        "lengths": [np.diff(offsets)],
                        "payload": [encode_block(ids)],
                    }
                )
                start += len(ids)

        sort_keys = [F.asc_nulls_last("doc_id"), F.xxhash64("text")]
        ordered = (
            select_id_and_text(docs)
            .repartitionByRange(*sort_keys)
            .sortWithinPartitions(*sort_keys)
        )
        ordered.mapInArrow(encode_blocks, _BLOCKS_SCHEMA).write.options(
            **_PARQUET_OPTIONS
        ).parquet(f"{self.path}/blocks")

        # The unpartitioned window only processes one row per shard.
        shards = self.blocks().groupBy("shard").agg(F.sum("n_tokens").alias("n_tokens"))
        shard_start = F.sum("n_tokens").over(Window.orderBy("shard")) - F.col(
            "n_tokens"
        )
        shards.select("shard", shard_start.alias("shard_start")).write.parquet(
            f"{self.path}/index"
        )

    def read(self) -> DataFrame:
        """Return ``doc_id``, ``start`` (global token offset), ``n_tokens`` and ``ids`` for each document.

        ``ids`` is a binary column of little-endian uint32 values. A corrupt block fails the read.
        """
        return self._decoded(self.blocks())

    def read_range(self, first_id: int, last_id: int) -> DataFrame:
        """Like ``read``, but for an inclusive ``doc_id`` range. Only overlapping blocks are decoded."""
        blocks = self.blocks().filter(
            (F.col("last_id") >= first_id) & (F.col("first_id") <= last_id)
        )
        return self._decoded(blocks).filter(F.col("doc_id").between(first_id, last_id))

    def blocks(self) -> DataFrame:
        """Return the stored blocks without decoding them."""
        return self.spark.read.schema(_BLOCKS_SCHEMA).parquet(
            escape_glob(f"{self.path}/blocks")
        )

    def _decoded(self, blocks: DataFrame) -> DataFrame:
        index = self.spark.read.schema(_INDEX_SCHEMA).parquet(
            escape_glob(f"{self.path}/index")
        )
        indexed = lookup_join(blocks, index, ["shard"]).withColumn(
            "start", F.col("shard_start") + F.col("start")
        )
        return indexed.mapInArrow(
            _decode_documents, "doc_id long, start long, n_tokens long, ids binary"
        )


def _decode_documents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for block in batch.to_struct_array():
            ids = decode_block(block["payload"].as_py())
            lengths = block["lengths"].values.to_numpy()
            offsets = lengths_to_offsets(lengths)
            if offsets[-1] != len(ids):
                raise CorruptBlockError(
                    "a token block's document lengths do not add up to its ids"
                )
            yield pa.record_batch(
                {
                    "doc_id": block["doc_ids"].values,
                    "start": block["start"].as_py() + offsets[:-1],
                    "n_tokens": lengths,
                    "ids": from_bytes(ids, offsets, pa.binary()),
                }
            )
