"""Read and write files of named arrays on the file system shared by tasks.

Each file uses the Arrow IPC format and holds a single row, with one list column per array.
"""

import uuid
from collections.abc import Mapping

import numpy as np
import pyarrow as pa
from pyarrow import fs


def write_arrays(
    uri: str, arrays: Mapping[str, np.ndarray], *, compress: bool = False
) -> None:
    """Write arrays to a temporary file and rename it, so killed or retried tasks are safe."""
    file_system, path = fs.FileSystem.from_uri(uri)
    columns = {
        name: pa.LargeListArray.from_arrays([0, values.size], values.ravel())
        for name, values in arrays.items()
    }
    batch = pa.record_batch(columns)
    options = pa.ipc.IpcWriteOptions(
        compression="zstd" if compress else None, use_threads=False
    )
    temp_path = f"{path.rpartition('/')[0]}/_draft-{uuid.uuid4().hex}"
    with (
        file_system.open_output_stream(temp_path) as stream,
        pa.ipc.new_file(stream, batch.schema, options=options) as writer,
    ):
        writer.write_batch(batch)
    file_system.move(temp_path, path)


def read_arrays(uri: str) -> dict[str, np.ndarray]:
    """Read a file into flat, read-only arrays.

    Files on a local or mounted file system are memory-mapped: if uncompressed, their pages are
    loaded on demand and shared by all workers on a machine. Remote files are downloaded in full.
    """
    file_system, path = fs.FileSystem.from_uri(uri)
    is_local = isinstance(file_system, fs.LocalFileSystem)
    with (
        pa.memory_map(path) if is_local else file_system.open_input_file(path)
    ) as source:
        buffer = source.read_buffer()
    batch = pa.ipc.open_file(
        buffer, options=pa.ipc.IpcReadOptions(use_threads=False)
    ).get_batch(0)
    return {name: batch[name].values.to_numpy() for name in batch.schema.names}
