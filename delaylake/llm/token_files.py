"""Token-id files made of independent zstandard frames, one per document.

A file is a valid zstandard stream in the public seekable format:

* one frame per document, holding its ids as little-endian integers of 2 or 4 bytes;
* a skippable frame with the document keys (Arrow IPC) and the width of an id;
* the trailing seek table: compressed size, plain size and checksum of every frame.

A reader fetches the two tables at the end and then only the frames it was asked for.
"""

from __future__ import annotations

import struct
import uuid
import zlib
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import xxhash
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from delaylake.functions.lineage import materialise
from delaylake.llm.byte_pairs import END_OF_DOCUMENT, default_tokenizer, encoder, small_batches
from delaylake.sources.storage import open_storage

# Numbers of the zstandard seekable format.
KEYS_MAGIC, SEEK_MAGIC, FOOTER_MAGIC, HAS_CHECKSUMS = 0x184D2A50, 0x184D2A5E, 0x8F92EAB1, 0x80
FOOTER = struct.Struct("<IBI")


class TokenFileWriter:
    def __init__(self, path: str, width: int) -> None:
        storage, place = open_storage(path)
        self.out, self.width = storage.open_output_stream(place, compression=None), width
        self.frames, self.keys, self.packer = [], [], zstandard.ZstdCompressor(level=1)

    def add(self, key: int | None, ids: np.ndarray) -> None:
        data = ids.astype(f"<u{self.width}").tobytes()
        frame = self.packer.compress(data)
        self.out.write(frame)
        self.keys.append(key)
        self.frames.append((len(frame), len(data), xxhash.xxh64_intdigest(data) & 0xFFFFFFFF))

    def close(self) -> None:
        sink = pa.BufferOutputStream()
        table = pa.table({"doc_id": pa.array(self.keys, pa.int64())}).replace_schema_metadata({"width": str(self.width)})
        with pa.ipc.new_stream(sink, table.schema) as stream:
            stream.write_table(table)
        keys = sink.getvalue().to_pybytes()
        self.out.write(struct.pack("<II", KEYS_MAGIC, len(keys)) + keys)
        entries = np.array(self.frames, "<u4").tobytes()
        self.out.write(struct.pack("<II", SEEK_MAGIC, len(entries) + FOOTER.size) + entries)
        self.out.write(FOOTER.pack(len(self.frames), HAS_CHECKSUMS, FOOTER_MAGIC))
        self.out.close()


def read_token_file(path: str, wanted: Iterable[int] | None = None) -> Iterator[tuple[int | None, np.ndarray]]:
    """Keys and ids of all documents, or only of the wanted ones, in file order.

    Raises ``ValueError`` when a frame doesn't match its checksum.
    """
    storage, place = open_storage(path)
    wanted = None if wanted is None else set(wanted)
    with storage.open_input_file(place) as source:
        size = source.size()
        count, _, magic = FOOTER.unpack(source.read_at(FOOTER.size, size - FOOTER.size))
        if magic != FOOTER_MAGIC:
            raise ValueError(f"no seek table at the end of {path}")
        table_at = size - FOOTER.size - 12 * count
        frames = np.frombuffer(source.read_at(12 * count, table_at), "<u4").reshape(-1, 3)
        begins = np.concatenate([[0], np.cumsum(frames[:, 0], dtype=np.int64)])
        keys_at = int(begins[-1]) + 8
        keys = pa.ipc.open_stream(source.read_at(table_at - 8 - keys_at, keys_at)).read_all()
        width = int(keys.schema.metadata[b"width"])
        unpacker = zstandard.ZstdDecompressor()
        for key, begin, (packed, plain, checksum) in zip(keys["doc_id"].to_pylist(), begins.tolist(), frames.tolist()):
            if wanted is None or key in wanted:
                data = unpacker.decompress(source.read_at(packed, begin), max_output_size=plain)
                if xxhash.xxh64_intdigest(data) & 0xFFFFFFFF != checksum:
                    raise ValueError(f"document {key} in {path} is damaged")
                yield key, np.frombuffer(data, f"<u{width}")


def write_token_files(docs: DataFrame, folder: str, tokenizer_path: str | None = None) -> DataFrame:
    """Encode ``doc_id, text`` into token files in ascending ``doc_id`` order.

    Returns one row per file: ``number`` (its place in the order), ``path``, ``n_docs``,
    ``n_tokens``.  Every document ends with the end id.  Null text is empty; repeated ids
    are kept, next to each other; an empty table gives no file.  ``folder`` must be
    storage that every executor and pyarrow reach.  Each attempt of a task writes a file
    of its own, and only finished attempts are listed, so lost executors do no harm.
    """
    tokenizer_path = tokenizer_path or default_tokenizer()

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = encoder(tokenizer_path)
        width = 2 if encode.tokenizer.get_vocab_size() <= 1 << 16 else 4
        path, out, tokens = f"{folder}/{uuid.uuid4().hex}.zst", None, 0
        for batch in small_batches(batches):
            if out is None and len(batch):
                storage, place = open_storage(folder)
                storage.create_dir(place, recursive=True)
                out = TokenFileWriter(path, width)
            ids, bounds = encode.encode_all(batch["text"])
            for key, low, high in zip(batch["doc_id"].to_pylist(), bounds[:-1].tolist(), bounds[1:].tolist()):
                out.add(key, np.append(ids[low:high], END_OF_DOCUMENT))
            tokens += len(ids) + len(batch)
        if out is not None:
            out.close()
            yield pa.record_batch(
                {"number": [TaskContext.get().partitionId()], "path": [path], "n_docs": [len(out.keys)], "n_tokens": [tokens]}
            )

    ordered = docs.select("doc_id", "text").repartitionByRange("doc_id").sortWithinPartitions("doc_id", "text")
    files = ordered.mapInArrow(write, "number long, path string, n_docs long, n_tokens long")
    return materialise(files, "token-files")


def token_file_contents(files: DataFrame) -> DataFrame:
    """Read token files back: per document its id, first token's place in the whole order, length and CRC-32.

    ``files`` is what ``write_token_files`` returned.  Each task reads whole files frame by frame.
    """
    before = Window.orderBy("number").rowsBetween(Window.unboundedPreceding, -1)
    placed = files.select("path", F.coalesce(F.sum("n_tokens").over(before), F.lit(0)).alias("start"))

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for path, start in zip(batch["path"].to_pylist(), batch["start"].to_pylist()):
                rows = []
                for key, ids in read_token_file(path):
                    rows.append((key, start, len(ids), zlib.crc32(ids.astype("<u4").tobytes())))
                    start += len(ids)
                names = ["doc_id", "start", "n_tokens", "ids_crc32"]
                yield pa.record_batch([pa.array(c, pa.int64()) for c in zip(*rows)], names)

    spread = placed.repartition(max(1, files.count()))
    return spread.mapInArrow(read, "doc_id long, start long, n_tokens long, ids_crc32 long")
