"""Fixed-stride shard files of token ids, which allow seeking directly to any slot.

A directory contains `shard-<number>.bin` files of raw token ids and a `layout.json` metadata file.
"""

import json
import math
from collections.abc import Iterable, Iterator
from typing import NamedTuple
from urllib.parse import quote
from uuid import uuid4

import numpy as np
from pyarrow import fs

LAYOUT_FILE = "layout.json"


class ShardLayout(NamedTuple):
    """Shard metadata. `dtype` is the ids' NumPy dtype; `checksum` covers all sequences in order."""

    sequences: int
    sequence_tokens: int
    shard_sequences: int
    dtype: str
    seed: int
    checksum: int

    @property
    def stride(self) -> int:
        """The size of one sequence in bytes."""
        return self.sequence_tokens * np.dtype(self.dtype).itemsize

    @property
    def shards(self) -> int:
        return math.ceil(self.sequences / self.shard_sequences)

    def to_json(self) -> str:
        return json.dumps(self._asdict(), indent=2)


def shard_name(shard: int) -> str:
    return f"shard-{shard:08d}.bin"


def write_shard(directory: str, shard: int, chunks: Iterable[np.ndarray]) -> None:
    """Write a shard atomically unless it exists. Concurrent attempts write identical bytes."""
    filesystem, path = _locate(directory)
    if filesystem.get_file_info(f"{path}/{shard_name(shard)}").is_file:
        return
    temp_path = f"{path}/.{shard_name(shard)}.{uuid4().hex}.draft"
    with filesystem.open_output_stream(temp_path) as stream:
        for chunk in chunks:
            stream.write(chunk)
    filesystem.move(temp_path, f"{path}/{shard_name(shard)}")


def read_sequences(directory: str, start_slot: int = 0) -> Iterator[np.ndarray]:
    """Yield each sequence's token ids in training order, resuming from `start_slot`."""
    filesystem, path = _locate(directory)
    with filesystem.open_input_stream(f"{path}/{LAYOUT_FILE}") as stream:
        layout = ShardLayout(**json.load(stream))
    for shard in range(start_slot // layout.shard_sequences, layout.shards):
        with filesystem.open_input_file(f"{path}/{shard_name(shard)}") as file:
            file.seek(
                max(start_slot - shard * layout.shard_sequences, 0) * layout.stride
            )
            while buffer := file.read(layout.stride):
                yield np.frombuffer(buffer, layout.dtype)


def _locate(directory: str) -> tuple[fs.FileSystem, str]:
    """Resolve a Spark-style path (unescaped, `s3a` for `s3`) to an Arrow filesystem and path."""
    if ":/" not in directory:
        return fs.LocalFileSystem(), directory
    return fs.FileSystem.from_uri(
        quote(directory.replace("s3a://", "s3://"), safe=":/@")
    )
