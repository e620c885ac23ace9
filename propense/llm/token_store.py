"""Storage for a tokenized corpus: shard files with one compressed wavelet matrix each, and a manifest that orders them.

A shard file consists of the magic bytes ``WMX1`` and one checksummed Zstandard frame. The frame holds the document
count, plane count, document ids and document lengths as little-endian 64-bit integers, followed by the bit-planes.
"""

import json
import uuid
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyarrow.fs import FileSystem
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from propense.llm.segments import SegmentEncoder
from propense.llm.texts import (
    to_binary_array,
    iter_chunks,
    lengths_to_offsets,
    configure_arrow_batch_size,
    sanitize_text,
)
from propense.llm.wavelet_matrix import BitPlane, WaveletMatrix
from propense.operators.ordering import add_running_totals
from propense.sources.documents import exists, qualify_path
from propense.sources.workspace import checkpoint

SHARD_TOKENS = 1 << 23

_MAGIC_BYTES = b"WMX1"
# Positions are binned into pages of this many tokens so they can be matched to shards with an equi-join.
_PAGE_TOKENS = 1 << 20


@dataclass(frozen=True)
class Shard:
    """Consecutive documents and their token ids. A shard can be read and queried without Spark."""

    doc_ids: np.ndarray
    lengths: np.ndarray
    tokens: WaveletMatrix

    @classmethod
    def read(cls, uri: str) -> "Shard":
        file_system, path = FileSystem.from_uri(uri)
        with file_system.open_input_stream(path) as file:
            if file.read(len(_MAGIC_BYTES)) != _MAGIC_BYTES:
                raise ValueError(f"{uri} is not a token shard")
            payload = np.frombuffer(zstandard.decompress(file.read()), "<i8")
        num_docs, planes = payload[:2]
        doc_ids, lengths, bits = np.split(payload[2:], [num_docs, 2 * num_docs])
        planes = [
            BitPlane(packed, int(lengths.sum()))
            for packed in bits.view(np.uint8).reshape(planes, -1)
        ]
        return cls(doc_ids, lengths, WaveletMatrix(planes))

    def write(self, uri: str) -> None:
        planes = [plane.packed for plane in self.tokens.planes]
        header = np.concatenate(
            [[len(self.doc_ids), len(planes)], self.doc_ids, self.lengths], dtype="<i8"
        )
        frame = zstandard.ZstdCompressor(level=1, write_checksum=True).compress(
            b"".join([header, *planes])
        )
        file_system, path = FileSystem.from_uri(uri)
        file_system.create_dir(path.rpartition("/")[0])
        with file_system.open_output_stream(path) as file:
            file.write(_MAGIC_BYTES + frame)

    def documents_at(self, local_positions: np.ndarray) -> np.ndarray:
        return self.doc_ids[
            np.searchsorted(np.cumsum(self.lengths), local_positions, "right")
        ]


@dataclass(frozen=True)
class TokenStore:
    """Token shards in ``folder``, which both Spark and PyArrow must be able to access.

    A *position* is a global token offset across all shards.
    """

    spark: SparkSession
    folder: str

    @classmethod
    def write(
        cls,
        docs: DataFrame,
        folder: str,
        tokenizer_path: str,
        end_id: int,
        shard_tokens: int = SHARD_TOKENS,
    ) -> "TokenStore":
        """Tokenize ``docs`` (doc_id, text) into a new folder in doc_id order, appending ``end_id`` to each document.

        A shard is closed once it reaches ``shard_tokens``, always at a document boundary. A null or empty text yields
        only the end id, and special-token strings in a text are encoded as ordinary text. Rows with a null id are
        dropped; rows with duplicate ids are all stored, in a deterministic order. Empty input gives an empty store.

        Each task attempt writes uniquely named files. The manifest is written last and lists only files from
        successful attempts, so a lost executor can leave orphaned files but cannot corrupt the store.
        """
        spark = docs.sparkSession
        if exists(spark, folder):
            raise FileExistsError(f"{folder} exists already")
        configure_arrow_batch_size(spark)
        store = cls(spark, folder)
        uri = qualify_path(spark, folder)
        encode = _load_tokenizer_encoder(tokenizer_path)

        def write_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for shard_index, shard in enumerate(
                _pack_shards(batches, encode, end_id, shard_tokens)
            ):
                partition_id = TaskContext.get().partitionId()
                file_name = (
                    f"shard-{partition_id:06d}-{shard_index:04d}-{uuid.uuid4().hex}.wmx"
                )
                shard.write(f"{uri}/{file_name}")
                entry = {
                    "part": partition_id,
                    "number": shard_index,
                    "file": file_name,
                    "n_tokens": shard.tokens.length,
                }
                yield pa.RecordBatch.from_pylist([entry])

        sort_keys = ["doc_id", F.xxhash64("text")]
        written_shards = checkpoint(
            docs.select(
                F.col("doc_id").cast("bigint"), sanitize_text("text").alias("text")
            )
            .filter(F.col("doc_id").isNotNull())
            .repartitionByRange(*sort_keys)
            .sortWithinPartitions(*sort_keys)
            .mapInArrow(
                write_shards, "part bigint, number bigint, file string, n_tokens bigint"
            )
        )
        manifest = add_running_totals(
            written_shards, [], ["part", "number"], ["n_tokens"]
        )
        manifest.select(
            "file", F.col("n_tokens_before").alias("start"), "n_tokens"
        ).write.parquet(f"{folder}/manifest")
        return store

    def manifest(self) -> DataFrame:
        """Return (file, start, n_tokens) for each shard."""
        return self.spark.read.parquet(f"{self.folder}/manifest")

    def documents(self) -> DataFrame:
        """Return (doc_id, start, n_tokens, ids) for each document, with ``ids`` packed as little-endian uint32."""

        def unpack_documents(shard: Shard, entry: dict) -> dict:
            offsets = lengths_to_offsets(shard.lengths)
            ids = to_binary_array(shard.tokens.to_array().astype("<u4"), 4 * offsets)
            starts = entry["start"] + offsets[:-1]
            return {
                "doc_id": shard.doc_ids,
                "start": starts,
                "n_tokens": shard.lengths,
                "ids": ids,
            }

        return self._ask(
            self.manifest(),
            unpack_documents,
            "doc_id bigint, start bigint, n_tokens bigint, ids binary",
        )

    def tokens_at(self, positions: DataFrame) -> DataFrame:
        """Return (position, doc_id, token) for each distinct in-range ``position``, reading only the shards needed."""
        position = F.col("position")
        start = F.col("start")
        last = F.col("start") + F.col("n_tokens") - 1
        pages = F.explode(
            F.sequence(F.floor(start / _PAGE_TOKENS), F.floor(last / _PAGE_TOKENS))
        )
        positions_by_shard = (
            positions.select(
                position.cast("bigint"), F.floor(position / _PAGE_TOKENS).alias("page")
            )
            .distinct()
            .join(self.manifest().withColumn("page", pages), "page")
            .filter(position.between(start, last))
            .groupBy("file", "start")
            .agg(F.collect_list("position").alias("positions"))
        )

        def look_up_tokens(shard: Shard, entry: dict) -> dict:
            local_positions = np.array(entry["positions"]) - entry["start"]
            doc_ids = shard.documents_at(local_positions)
            tokens = shard.tokens.access(local_positions)
            return {"position": entry["positions"], "doc_id": doc_ids, "token": tokens}

        return self._ask(
            positions_by_shard,
            look_up_tokens,
            "position bigint, doc_id bigint, token bigint",
        )

    def counts(self, tokens: Sequence[int]) -> DataFrame:
        """Return (token, occurrences) across the whole store, using rank queries without decoding the shards."""
        unique_tokens = sorted(set(tokens))

        def count_tokens(shard: Shard, _: dict) -> dict:
            token_counts = [shard.tokens.count(token) for token in unique_tokens]
            return {
                "token": np.array(unique_tokens, np.int64),
                "found": np.array(token_counts, np.int64),
            }

        shard_counts = self._ask(
            self.manifest(), count_tokens, "token bigint, found bigint"
        )
        return shard_counts.groupBy("token").agg(F.sum("found").alias("occurrences"))

    def occurrences(self, token: int) -> DataFrame:
        """Return (position, doc_id) for each occurrence of ``token``, using select queries without decoding the shards."""

        def find_occurrences(shard: Shard, entry: dict) -> dict:
            local_positions = shard.tokens.occurrences(token)
            return {
                "position": entry["start"] + local_positions,
                "doc_id": shard.documents_at(local_positions),
            }

        return self._ask(
            self.manifest(), find_occurrences, "position bigint, doc_id bigint"
        )

    def _ask(
        self, entries: DataFrame, query_func: Callable[[Shard, dict], dict], schema: str
    ) -> DataFrame:
        """Read each entry's shard on an executor, apply ``query_func`` to it, and return the resulting rows."""
        uri = qualify_path(self.spark, self.folder)

        def query_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for entry in batch.to_pylist():
                    yield pa.record_batch(
                        query_func(Shard.read(f"{uri}/{entry['file']}"), entry)
                    )

        # Entries are small but expensive to process, so set an explicit partition count to prevent AQE coalescing.
        num_partitions = int(self.spark.conf.get("spark.sql.shuffle.partitions"))
        return entries.repartition(num_partitions, "file").mapInArrow(
            query_shards, schema
        )


def _load_tokenizer_encoder(path: str) -> Callable[[pa.Array], pa.ListArray]:
    """Build a text encoder from a ``tokenizers`` file, with a segment cache for plain byte-level tokenizers."""
    tokenizer = Tokenizer.from_file(path)
    tokenizer.no_truncation()
    tokenizer.no_padding()

    def encode(texts: list[str]) -> pa.ListArray:
        # Set this on each call because the flag is lost when the tokenizer is serialized to an executor.
        tokenizer.encode_special_tokens = True
        encodings = (tokenizer.encode(text, add_special_tokens=False) for text in texts)
        return pa.array([encoding.ids for encoding in encodings], pa.list_(pa.int32()))

    def encode_segments(segments: list[str]) -> list[bytes]:
        tokenizer.encode_special_tokens, packed_ids = True, []
        for start in range(0, len(segments), 512):
            batch = segments[start : start + 512]
            encoding = tokenizer.encode(
                batch, is_pretokenized=True, add_special_tokens=False
            )
            offsets = 4 * np.searchsorted(encoding.word_ids, np.arange(len(batch) + 1))
            packed_ids.extend(
                to_binary_array(np.array(encoding.ids, np.int32), offsets).to_numpy(
                    zero_copy_only=False
                )
            )
        return packed_ids

    config = json.loads(tokenizer.to_str())
    pre_tokenizer = config["pre_tokenizer"] or {}
    uses_byte_level_regex = (
        pre_tokenizer.get("type") == "ByteLevel" and pre_tokenizer["use_regex"]
    )
    modifies_text = config["normalizer"] or pre_tokenizer.get("add_prefix_space")
    if (
        uses_byte_level_regex
        and not modifies_text
        and all(token["special"] for token in config["added_tokens"])
    ):
        return SegmentEncoder(encode_segments, capacity=500_000)
    return lambda texts: encode(texts.to_pylist())


def _pack_shards(
    batches: Iterator[pa.RecordBatch],
    encode: Callable[[pa.Array], pa.ListArray],
    end_id: int,
    shard_tokens: int,
) -> Iterator[Shard]:
    """Encode documents in input order, yielding a shard whenever ``shard_tokens`` is reached, then any remainder."""
    buffer, buffered_tokens = [], 0
    for batch in batches:
        for chunk in iter_chunks(batch["text"]):
            encoded = pa.table(
                {"doc_id": batch["doc_id"][chunk], "ids": encode(batch["text"][chunk])}
            )
            while len(encoded):
                running_totals = buffered_tokens + np.cumsum(
                    pc.list_value_length(encoded["ids"]).to_numpy() + 1
                )
                num_docs = min(
                    np.searchsorted(running_totals, shard_tokens) + 1, len(encoded)
                )
                buffer = [*buffer, encoded[:num_docs]]
                buffered_tokens = running_totals[num_docs - 1]
                encoded = encoded[num_docs:]
                if buffered_tokens >= shard_tokens:
                    yield _build_shard(pa.concat_tables(buffer), end_id)
                    buffer, buffered_tokens = [], 0
    if buffer:
        yield _build_shard(pa.concat_tables(buffer), end_id)


def _build_shard(encoded: pa.Table, end_id: int) -> Shard:
    lengths = pc.list_value_length(encoded["ids"]).to_numpy()
    ids = np.insert(
        pc.list_flatten(encoded["ids"]).to_numpy(), np.cumsum(lengths), end_id
    )
    return Shard(encoded["doc_id"].to_numpy(), lengths + 1, WaveletMatrix.of(ids))
