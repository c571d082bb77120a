"""Binary token files: independent zstandard frames and a trailing table to seek in them.

A file holds the ids of documents in ascending order of their number:

    frame ... frame   zstandard frames, each of whole documents' ids or a part of one long document
    table             a skippable frame, so that ordinary zstandard tools still read the file:
                      per frame compressed size, size and CRC-32 (3 x uint32),
                      per document its number and count of ids (2 x int64),
                      then frames, documents (2 x uint32), bytes per id (uint8) and "TOKS"

A reader fetches the table from the end of the file and decompresses only the frames that hold
the documents it wants.
"""

from __future__ import annotations

import uuid
import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import zstandard
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from regimelens.llm.encoding import token_encoder
from regimelens.llm.files import open_store
from regimelens.session import run_folder

FRAME_BYTES = 1 << 20
_SKIPPABLE = np.uint32(0x184D2A5E).tobytes()
_MAGIC = b"TOKS"
_FOOTER = np.dtype([("frames", "<u4"), ("documents", "<u4"), ("width", "u1"), ("magic", "S4")])


class TokenFileWriter:
    """Writes one token file; at most about one frame of ids is held at a time."""

    def __init__(self, path: str, width: int, frame_bytes: int = FRAME_BYTES):
        store, at = open_store(path)
        store.create_dir(at.rpartition("/")[0], recursive=True)
        self._out = store.open_output_stream(at, compression=None)
        self._type, self._frame_bytes = np.dtype(f"<u{width}"), frame_bytes
        self._zstd = zstandard.ZstdCompressor(level=3)
        self._held = bytearray()
        self._frames: list[tuple[int, int, int]] = []
        self._documents: list[tuple[int, int]] = []

    def add(self, document: int, ids: np.ndarray) -> None:
        self._documents.append((document, len(ids)))
        data = memoryview(ids.astype(self._type).tobytes())
        while len(self._held) + len(data) >= self._frame_bytes:
            cut = self._frame_bytes - len(self._held)
            self._held += data[:cut]
            self._flush()
            data = data[cut:]
        self._held += data

    def _flush(self) -> None:
        if self._held:
            packed = self._zstd.compress(self._held)
            self._out.write(packed)
            self._frames.append((len(packed), len(self._held), zlib.crc32(self._held)))
            self._held = bytearray()

    def close(self) -> None:
        self._flush()
        footer = np.array([(len(self._frames), len(self._documents), self._type.itemsize, _MAGIC)], _FOOTER)
        table = np.array(self._frames, "<u4").tobytes() + np.array(self._documents, "<i8").tobytes() + footer.tobytes()
        self._out.write(_SKIPPABLE + np.uint32(len(table)).tobytes() + table)
        self._out.close()


def read_token_file(path: str, documents: set[int] | None = None) -> Iterator[tuple[int, int, np.ndarray]]:
    """(document, ids before it in the file, its ids) for the wanted documents, or for all.

    Frames without wanted documents are neither read nor decompressed. Raises ValueError when a
    frame doesn't match its checksum.
    """
    store, at = open_store(path)
    with store.open_input_file(at) as f:
        f.seek(f.size() - _FOOTER.itemsize)
        footer = np.frombuffer(f.read(), _FOOTER)[0]
        if footer["magic"] != _MAGIC:
            raise ValueError(f"{path} is no token file")
        n, m, width = int(footer["frames"]), int(footer["documents"]), int(footer["width"])
        f.seek(f.size() - _FOOTER.itemsize - 12 * n - 16 * m)
        frames = np.frombuffer(f.read(12 * n), "<u4").reshape(n, 3).astype(np.int64)
        table = np.frombuffer(f.read(16 * m), "<i8").reshape(m, 2)
        places = np.cumsum(frames[:, 0]) - frames[:, 0]
        ends = np.cumsum(frames[:, 1])
        number, data = -1, b""
        starts = np.cumsum(table[:, 1]) - table[:, 1]
        for (document, length), start in zip(table.tolist(), starts.tolist()):
            if documents is not None and document not in documents:
                continue
            parts, at_byte, left = [], start * width, length * width
            while left:
                k = int(np.searchsorted(ends, at_byte, "right"))
                if k != number:
                    f.seek(int(places[k]))
                    data, number = zstandard.ZstdDecompressor().decompress(f.read(int(frames[k, 0]))), k
                    if zlib.crc32(data) != frames[k, 2]:
                        raise ValueError(f"frame {k} of {path} is damaged")
                offset = at_byte - int(ends[k] - frames[k, 1])
                parts.append(data[offset:offset + left])
                at_byte, left = at_byte + len(parts[-1]), left - len(parts[-1])
            yield document, start, np.frombuffer(b"".join(parts), f"<u{width}")


def write_token_files(documents: DataFrame, tokenizer: str, end_id: int, id_col: str = "doc_id",
                      text_col: str = "text") -> DataFrame:
    """Writes the ids of all documents in ascending order of id; returns the table of files.

    Each document is encoded whole with the byte-level tokenizer file, null as empty, and ends
    with ``end_id``. The table has per file its path, first_id, n_tokens and start, the number
    of ids in all files before it. Only files of tasks that succeeded are listed, so a repeated
    task does no harm. A null id counts as -1; rows that repeat an id follow one another.
    """
    spark = documents.sparkSession
    folder = run_folder(spark, "token_files")

    def write(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        encoder = token_encoder(tokenizer)
        width = 2 if max(encoder.size, end_id + 1) <= 1 << 16 else 4
        path, writer, first, total = f"{folder}/files/{uuid.uuid4().hex}.tokens", None, None, 0
        for batch in batches:
            for doc, text in zip(batch["id"], batch["text"]):
                if writer is None:
                    writer, first = TokenFileWriter(path, width), doc
                ids = np.append(encoder.ids(text), np.uint32(end_id))
                writer.add(doc, ids)
                total += len(ids)
        if writer:
            writer.close()
            yield pd.DataFrame({"path": [path], "first_id": [first], "n_tokens": [total]})

    parts = documents.select(F.coalesce(F.col(id_col).cast("long"), F.lit(-1)).alias("id"), F.col(text_col).alias("text"))
    parts.repartitionByRange("id").sortWithinPartitions("id").mapInPandas(
        write, "path string, first_id long, n_tokens long").write.parquet(f"{folder}/table")
    earlier = Window.orderBy("first_id").rowsBetween(Window.unboundedPreceding, -1)
    return spark.read.parquet(f"{folder}/table").withColumn("start", F.coalesce(F.sum("n_tokens").over(earlier), F.lit(0)))


def read_back(files: DataFrame) -> DataFrame:
    """Per document of the files: doc_id, start among all ids, n_tokens and the CRC-32 of its ids as uint32."""
    def read(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for path, base in zip(batch["path"], batch["start"]):
                rows = [(doc, base + start, len(ids), zlib.crc32(ids.astype("<u4")))
                        for doc, start, ids in read_token_file(path)]
                yield pd.DataFrame(rows, columns=["doc_id", "start", "n_tokens", "ids_crc32"])

    # The table of files is so small that Spark would read them all in one task.
    return files.select("path", "start").repartition(max(files.count(), 1), "path").mapInPandas(
        read, "doc_id long, start long, n_tokens long, ids_crc32 long")
