"""Read and write a corpus as a single stream of token ids in range-coded files.

Each task writes one file of *frames*, each holding whole documents. Frame layout (little-endian)::

    "KFT2" | n_documents u32 | n_blocks u32
    per document: doc_id i64 | has_id u8 | n_tokens u32
    per block: length u32
    CRC-32 of all the above u32 | blocks (see ``range_coder``)

The Parquet table ``manifest`` lists the frames. It is committed last and references only files from
successful tasks, so orphaned files from a lost executor are never read.
"""

import struct
import uuid
import zlib
from collections.abc import Iterator
from functools import partial
from itertools import chain, pairwise

import numpy as np
import pyarrow as pa
from pyspark import Broadcast, TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col

from keyfold.llm.documents import document_key, utf8_bytes
from keyfold.llm.tasks import Batches, resolve_file_system, map_batches, slice_by_bytes
from keyfold.llm.tokens import range_coder
from keyfold.llm.tokens.tokenizer_files import word_encoder
from keyfold.llm.tokens.words import SLICE_BYTES, WordEncoder, broadcast_model
from keyfold.operators.skew import get_shuffle_partitions
from keyfold.sources import files

FRAME_IDS = range_coder.BLOCK_IDS * range_coder.BLOCKS_PER_BATCH

MANIFEST_SCHEMA = "part_no int, file string, offset bigint, length bigint, start_in_part bigint, n_tokens bigint"

_MAGIC = b"KFT2"
_FRAME_HEADER = struct.Struct("<4sII")
_DOCUMENT = np.dtype([("doc_id", "<i8"), ("has_id", "?"), ("n_tokens", "<u4")])


def write_id_files(
    docs: DataFrame, folder: str, tokenizer_path: str, end_id: int
) -> None:
    """Tokenize each full text, append ``end_id``, and write the ids in ``doc_id`` order.

    ``tokenizer_path`` is a ``tokenizers`` JSON file; no special tokens are added. A null or empty
    text produces only the end id. Null document ids sort first, ties are broken by text hash, and
    duplicate rows are preserved. Other columns are ignored, and empty input produces an empty
    manifest. The write fails if the folder already has a manifest.
    """
    spark = docs.sparkSession
    folder = files.absolute(spark, files.make_folder(spark, folder))
    sorted_df = (
        docs.select(document_key(), utf8_bytes().alias("text"))
        .select("key.*", "text")
        .repartitionByRange("doc_id", "text_hash")
        .sortWithinPartitions("doc_id", "text_hash")
    )
    threads = int(spark.conf.get("spark.task.cpus", "1"))
    model = broadcast_model(spark, tokenizer_path)
    write = partial(
        _write_part, folder=folder, model=model, end_id=end_id, threads=threads
    )
    map_batches(sorted_df, write, MANIFEST_SCHEMA).write.parquet(f"{folder}/manifest")


def read_id_files(
    spark: SparkSession, folder: str, *, with_ids: bool = True
) -> DataFrame:
    """Decode the files into ``doc_id``, ``start``, ``n_tokens``, ``ids_crc32`` and ``ids``.

    ``start`` is the document's token offset in the corpus. If ``with_ids`` is false, all data is
    still decoded and validated, but the ``ids`` column is omitted. Corrupt data fails the read.
    """
    folder = files.absolute(spark, folder)
    manifest = spark.read.schema(MANIFEST_SCHEMA).parquet(
        files.literal(f"{folder}/manifest")
    )
    # The unpartitioned window sees only one row per write task, regardless of corpus size.
    parts = manifest.groupBy("part_no").agg(F.sum("n_tokens").alias("size"))
    part_offset = F.sum("size").over(Window.orderBy("part_no")) - col("size")
    frame_locations = (
        manifest.join(
            broadcast(parts.select("part_no", part_offset.alias("before"))), "part_no"
        )
        .selectExpr("file", "offset", "length", "before + start_in_part AS start")
        .repartitionByRange(get_shuffle_partitions(manifest), "start")
    )
    schema = "doc_id bigint, start bigint, n_tokens bigint, ids_crc32 bigint"
    read = partial(_read_frames, folder=folder, with_ids=with_ids)
    return map_batches(
        frame_locations, read, f"{schema}, ids array<int>" if with_ids else schema
    )


def _write_part(
    batches: Batches, folder: str, model: Broadcast, end_id: int, threads: int
) -> Batches:
    frames = _iter_frames(batches, word_encoder(model.value, threads), end_id)
    if (first_frame := next(frames, None)) is None:
        return
    part_no = TaskContext.get().partitionId()
    file_name = f"part-{part_no:06d}-{uuid.uuid4().hex}.ids"
    file_system, path = resolve_file_system(f"{folder}/{file_name}")
    manifest_rows, start = [], 0
    with file_system.open_output_stream(path) as stream:
        for documents, ids in chain([first_frame], frames):
            offset, length = stream.tell(), stream.write(_pack_frame(documents, ids))
            manifest_rows.append(
                (np.int32(part_no), file_name, offset, length, start, len(ids))
            )
            start += len(ids)
    column_names = [field.split()[0] for field in MANIFEST_SCHEMA.split(",")]
    yield pa.record_batch(
        [*map(pa.array, zip(*manifest_rows, strict=True))], column_names
    )


def _iter_frames(
    batches: Batches, encoder: WordEncoder, end_id: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield ``(documents, ids)`` with at most ``FRAME_IDS`` ids, unless one document has more."""
    documents = np.empty(0, _DOCUMENT)
    ids = np.empty(0, np.int32)
    for batch in (
        b[rows] for b in batches for rows in slice_by_bytes(b["text"], SLICE_BYTES)
    ):
        encoded = encoder.encode(batch["text"])
        meta = np.empty(len(batch), _DOCUMENT)
        meta["doc_id"], meta["has_id"] = (
            batch["doc_id"].fill_null(0),
            batch["doc_id"].is_valid(),
        )
        meta["n_tokens"] = np.diff(encoded.offsets) + 1
        documents = np.append(documents, meta)
        ids = np.append(ids, np.insert(encoded.values, encoded.offsets[1:], end_id))
        while len(ids) >= FRAME_IDS:
            end_offsets = np.cumsum(documents["n_tokens"], dtype=np.int64)
            n_documents = max(np.searchsorted(end_offsets, FRAME_IDS, side="right"), 1)
            yield documents[:n_documents], ids[: end_offsets[n_documents - 1]]
            documents = documents[n_documents:]
            ids = ids[end_offsets[n_documents - 1] :]
    if len(documents):
        yield documents, ids


def _pack_frame(documents: np.ndarray, ids: np.ndarray) -> bytes:
    blocks = range_coder.encode_blocks(ids)
    header = (
        _FRAME_HEADER.pack(_MAGIC, len(documents), len(blocks)) + documents.tobytes()
    )
    header += np.array([*map(len, blocks)], "<u4").tobytes()
    return b"".join([header, zlib.crc32(header).to_bytes(4, "little"), *blocks])


def _unpack_frame(frame: bytes) -> tuple[np.ndarray, np.ndarray]:
    magic, n_documents, n_blocks = _FRAME_HEADER.unpack_from(frame)
    lengths_offset = _FRAME_HEADER.size + n_documents * _DOCUMENT.itemsize
    end = lengths_offset + 4 * n_blocks
    if magic != _MAGIC or zlib.crc32(frame[:end]) != int.from_bytes(
        frame[end : end + 4], "little"
    ):
        raise range_coder.CorruptBlockError(
            "a frame's header does not match its checksum"
        )
    bounds = np.cumsum(
        [end + 4, *np.frombuffer(frame, "<u4", n_blocks, lengths_offset).tolist()]
    )
    ids = range_coder.decode_blocks(
        [frame[start:stop] for start, stop in pairwise(bounds)]
    )
    return np.frombuffer(frame, _DOCUMENT, n_documents, _FRAME_HEADER.size), ids


def _read_frames(batches: Batches, folder: str, with_ids: bool) -> Batches:
    file_system, root = resolve_file_system(folder)
    for frame in (row for batch in batches for row in batch.to_pylist()):
        with file_system.open_input_file(f"{root}/{frame['file']}") as stream:
            documents, ids = _unpack_frame(
                stream.read_at(frame["length"], frame["offset"])
            )
        bounds = np.append(0, np.cumsum(documents["n_tokens"], dtype=np.int64))
        columns = {
            "doc_id": pa.array(documents["doc_id"].copy(), mask=~documents["has_id"]),
            "start": frame["start"] + bounds[:-1],
            "n_tokens": np.diff(bounds),
            "ids_crc32": [*map(range_coder.checksum, np.split(ids, bounds[1:-1]))],
        }
        if with_ids:
            columns["ids"] = pa.ListArray.from_arrays(
                bounds.astype(np.int32), ids.view(np.int32)
            )
        yield pa.record_batch(columns)
