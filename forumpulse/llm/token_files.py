"""The files of a token store, as tasks and a trainer's data loader see them.

``manifest.json``
    The type of the ids, and the shard and index files in order. It is written last, and only files that it names
    belong to the store.
``ids-*.bin``
    A shard: nothing but little-endian ids, document after document. It can be mapped into memory as it is.
``index-*.bin``
    A part of the index: the byte length of a :class:`PerfectHash`, that function, and one :data:`SLOT` per key.
    Keys are not stored. A slot's fingerprint rejects all but one in 2^32 of the keys that are not its own.
"""

from __future__ import annotations

import json
import re
import uuid
from dataclasses import asdict, dataclass

import numpy as np
import pyarrow as pa
from pyarrow import fs

from forumpulse.llm.hashing import mix64
from forumpulse.llm.perfect_hash import PerfectHash

MANIFEST = "manifest.json"
SLOT_DTYPE = np.dtype(
    [("fingerprint", "<u4"), ("shard", "<i4"), ("offset", "<i8"), ("n_tokens", "<i8")]
)

_HEADER_BYTES = 8
_PART_SEED = 1
_FINGERPRINT_SEED = 2


def assign_index_parts(keys: np.ndarray, parts: int) -> np.ndarray:
    """Which part of the index holds each key."""
    return (mix64(keys, _PART_SEED) % np.uint64(parts)).astype(np.int32)


def _fingerprints(keys: np.ndarray) -> np.ndarray:
    return mix64(keys, _FINGERPRINT_SEED).astype(np.uint32)


def _resolve_path(folder: str, name: str) -> tuple[fs.FileSystem, str]:
    """Arrow's file system and path for a file in a folder that is named as Hadoop names it."""
    local = re.sub("^file:(//)?", "", folder)
    if "://" not in local:
        return fs.LocalFileSystem(), f"{local}/{name}"
    return fs.FileSystem.from_uri(f"{re.sub('^s3a:', 's3:', folder)}/{name}")


def open_file(folder: str, name: str) -> pa.NativeFile:
    file_system, path = _resolve_path(folder, name)
    return file_system.open_input_file(path)


def create_file(folder: str, kind: str, number: int) -> tuple[str, pa.NativeFile]:
    """A new file and its name, which is this attempt's own: a retried task never touches another's file."""
    name = f"{kind}-{number:06d}-{uuid.uuid4().hex}.bin"
    file_system, path = _resolve_path(folder, name)
    return name, file_system.open_output_stream(path)


def write_index_part(folder: str, number: int, entries: pa.Table) -> str:
    """Index ``doc_id`` to ``shard``, ``offset`` and ``n_tokens``. Returns the name of the file."""
    keys = entries["doc_id"].to_numpy()
    function = PerfectHash.build(keys)
    slots = np.empty(len(keys), SLOT_DTYPE)
    fields = [
        _fingerprints(keys),
        *(entries[name].to_numpy() for name in SLOT_DTYPE.names[1:]),
    ]
    slots[function.slots(keys)] = np.rec.fromarrays(fields, SLOT_DTYPE)

    encoded = function.to_bytes()
    name, file = create_file(folder, "index", number)
    with file:
        file.write(
            len(encoded).to_bytes(_HEADER_BYTES, "little") + encoded + slots.tobytes()
        )
    return name


class IndexPart:
    """One index file. Its hash function is held in memory, and its slots are read when they are asked for."""

    def __init__(self, folder: str, name: str):
        self._folder, self._name = folder, name
        with open_file(folder, name) as file:
            size = int.from_bytes(file.read(_HEADER_BYTES), "little")
            self._function = PerfectHash.from_bytes(file.read(size))
        self._slots_start = _HEADER_BYTES + size

    def find(self, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Those of the keys that are indexed, and their slots, from one read."""
        numbers = self._function.slots(keys)
        keys = keys[numbers >= 0]
        numbers = numbers[numbers >= 0]
        if not len(keys):
            return keys, np.empty(0, SLOT_DTYPE)
        first, last = numbers.min(), numbers.max()
        with open_file(self._folder, self._name) as file:
            data = file.read_at(
                (last + 1 - first) * SLOT_DTYPE.itemsize,
                self._slots_start + first * SLOT_DTYPE.itemsize,
            )
        slots = np.frombuffer(data, SLOT_DTYPE)[numbers - first]
        is_own = slots["fingerprint"] == _fingerprints(keys)
        return keys[is_own], slots[is_own]


@dataclass(frozen=True)
class Manifest:
    """``shard_starts`` counts the ids before each shard. A shard or index part without documents has no file."""

    dtype: str
    shard_files: list[str | None]
    shard_starts: list[int]
    index_files: list[str | None]

    def to_json(self) -> str:
        return json.dumps(asdict(self))


class TokenReader:
    """Keyed access to a store: after an index part's first use, a document takes two reads whatever the size."""

    def __init__(self, folder: str):
        self._folder = folder
        self._parts: dict[str, IndexPart] = {}
        with open_file(folder, MANIFEST) as file:
            self.manifest = Manifest(**json.loads(file.read()))

    def get(self, doc_id: int) -> np.ndarray | None:
        """A document's ids, or None if the store does not have it."""
        key = np.array([doc_id], np.int64)
        _, slots = self.find(
            assign_index_parts(key, len(self.manifest.index_files))[0], key
        )
        return (
            self.read(slots["shard"][0], slots["offset"][0], slots["n_tokens"][0])
            if len(slots)
            else None
        )

    def find(self, part: int, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Those of an index part's keys that the store has, and their slots."""
        name = self.manifest.index_files[part]
        if name is None:
            return keys[:0], np.empty(0, SLOT_DTYPE)
        if name not in self._parts:
            self._parts[name] = IndexPart(self._folder, name)
        return self._parts[name].find(keys)

    def read(self, shard: int, offset: int, count: int) -> np.ndarray:
        """``count`` ids of a shard, after its first ``offset``."""
        dtype = np.dtype(self.manifest.dtype)
        with open_file(self._folder, self.manifest.shard_files[shard]) as file:
            return np.frombuffer(
                file.read_at(count * dtype.itemsize, offset * dtype.itemsize),
                dtype,
                count,
            )
