"""A Spark data source that writes files with custom names, which Spark's built-in writers do not support.

The input has ``name`` and ``text`` columns. Each file's rows must be contiguous within one partition. They are streamed
batch by batch, so a file never has to fit in memory. Each task attempt writes to its own hidden staging directory.
Once all tasks have succeeded, the files of the successful attempts are moved into place, each atomically. Readers
therefore see either the old file or the new one, never a partial file, and a failed job leaves the output unchanged.

Files are written with PyArrow, which supports shared file systems, HDFS, S3 and Google Cloud Storage.
"""

import re
import uuid
import zlib
from collections.abc import Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import suppress
from dataclasses import dataclass
from itertools import groupby, pairwise
from operator import itemgetter
from posixpath import basename, dirname
from urllib.parse import quote

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyarrow import fs
from pyspark.sql.datasource import (
    DataSource,
    DataSourceArrowWriter,
    WriterCommitMessage,
)
from pyspark.sql.types import StructType

EMPTY_NAME = "%"

# Few enough subdirectories for Spark to list them on the driver without launching a job.
_NUM_SUBFOLDERS = 16
_MAX_CONCURRENT_MOVES = 32


def escape_file_name(name: str) -> str:
    """Percent-encode ``name`` into a portable file name that Spark does not treat as a hidden file or a glob."""
    return (
        re.sub(r"\A[._]", lambda match: f"%{ord(match[0]):02X}", quote(name, safe="="))
        or EMPTY_NAME
    )


class NamedFileSink(DataSource):
    """File sink with the options ``uri`` (output directory), ``suffix`` (for file names) and ``header`` (per file).

    On a name conflict, "overwrite" mode replaces the existing file and "append" keeps it. Other files are unaffected.
    """

    @classmethod
    def name(cls) -> str:
        return "named_files"

    def writer(self, schema: StructType, overwrite: bool) -> DataSourceArrowWriter:
        if schema.simpleString() != "struct<name:string,text:string>":
            raise ValueError(
                f"Named files are written from the strings name and text, not {schema.simpleString()}"
            )
        suffix = self.options.get("suffix", "")
        header = self.options.get("header", "")
        return _NamedFileWriter(
            self.options["uri"],
            f".staging-{uuid.uuid4().hex}",
            suffix,
            header.encode(),
            overwrite,
        )


@dataclass(frozen=True)
class _TaskCommitMessage(WriterCommitMessage):
    """The staging directory of a task attempt. The message size does not depend on the number of files."""

    folder: str


@dataclass(frozen=True)
class _NamedFileWriter(DataSourceArrowWriter):
    uri: str
    staging: str
    suffix: str
    header: bytes
    replaces: bool

    def write(self, iterator: Iterator[pa.RecordBatch]) -> _TaskCommitMessage:
        file_system, root = fs.FileSystem.from_uri(self.uri)
        attempt_dir = f"{root}/{self.staging}/{uuid.uuid4().hex}"
        for name, chunks in groupby(_iter_file_chunks(iterator), key=itemgetter(0)):
            staged_path = f"{attempt_dir}/{escape_file_name(name)}{self.suffix}"
            if _exists(file_system, staged_path):
                raise ValueError(
                    f"The rows of the file {name!r} do not follow each other"
                )
            file_system.create_dir(attempt_dir)
            with file_system.open_output_stream(
                staged_path, compression=None
            ) as stream:
                stream.write(self.header)
                for _, data in chunks:
                    stream.write(data)
        return _TaskCommitMessage(attempt_dir)

    def commit(self, messages: list[_TaskCommitMessage]) -> None:
        with ThreadPoolExecutor(_MAX_CONCURRENT_MOVES) as pool:
            list(pool.map(self._publish, messages))
        self._discard_staging()

    def abort(self, messages: list[_TaskCommitMessage | None]) -> None:
        self._discard_staging()

    def _publish(self, message: _TaskCommitMessage) -> None:
        file_system, root = fs.FileSystem.from_uri(self.uri)
        for staged_file in file_system.get_file_info(
            fs.FileSelector(message.folder, allow_not_found=True)
        ):
            name = basename(staged_file.path)
            target_path = (
                f"{root}/{zlib.crc32(name.encode()) % _NUM_SUBFOLDERS:02}/{name}"
            )
            if self.replaces or not _exists(file_system, target_path):
                file_system.create_dir(dirname(target_path))
                file_system.move(staged_file.path, target_path)

    def _discard_staging(self) -> None:
        file_system, root = fs.FileSystem.from_uri(self.uri)
        # The directory does not exist if the input was empty, and a task being killed may still be writing to it.
        with suppress(OSError):
            file_system.delete_dir(f"{root}/{self.staging}")


def _exists(file_system: fs.FileSystem, path: str) -> bool:
    return file_system.get_file_info(path).type != fs.FileType.NotFound


def _iter_file_chunks(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[str, pa.Buffer]]:
    """Yield the name and a slice of the Arrow text buffer for each run of rows with the same name in a batch."""
    for batch in filter(len, batches):
        if batch["name"].null_count:
            raise ValueError("A file's name cannot be null")
        name_runs = pc.run_end_encode(batch["name"])
        texts = batch["text"].fill_null("").cast(pa.large_binary())
        _, offsets, data = texts.buffers()
        chunk_offsets = np.frombuffer(offsets, np.int64)[
            texts.offset + np.append(0, name_runs.run_ends)
        ]
        yield from zip(
            name_runs.values.to_pylist(),
            (data[start:end] for start, end in pairwise(chunk_offsets.tolist())),
        )
