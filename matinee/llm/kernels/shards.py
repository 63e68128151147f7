"""Token shard file format: a header identifying the shared dictionary, then one Zstandard frame per document."""

import hashlib
from collections.abc import Iterator, Sequence
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import zstandard

from matinee.llm.kernels.texts import batch_ranges_by_size, iter_text_slices
from matinee.llm.kernels.tokens import REUSE_BYTES, TokenEncoder

MAGIC = b"TOKZSTD1"
# Frames separated by at most this many bytes are coalesced into one read.
MAX_GAP_BYTES = 2**14
MAX_TOKENS_PER_READ = 2**20
# Minimum sample count and total sample size that Zstandard needs to train a dictionary.
_MIN_SAMPLES, _MIN_SAMPLE_BYTES = 8, 2**12


class ShardError(ValueError):
    """Raised when a shard is corrupt or does not match its dictionary or index."""


class ShardCodec(NamedTuple):
    """Document encoding: little-endian token ids of ``id_bytes`` bytes each, compressed with a shared dictionary."""

    id_bytes: int
    dictionary: bytes

    def header(self) -> bytes:
        """Return the shard header: the magic bytes, the token id width and the dictionary's SHA-256."""
        return MAGIC + bytes([self.id_bytes]) + hashlib.sha256(self.dictionary).digest()

    def compressor(self, level: int) -> zstandard.ZstdCompressor:
        """Create a compressor that writes checksums but omits the dictionary id, as the header identifies it."""
        compression_dict = zstandard.ZstdCompressionDict(self.dictionary)
        return zstandard.ZstdCompressor(
            level, compression_dict, write_checksum=True, write_dict_id=False
        )

    def decompressor(self) -> zstandard.ZstdDecompressor:
        """Create a decompressor for frames written by :meth:`compressor`."""
        return zstandard.ZstdDecompressor(
            zstandard.ZstdCompressionDict(self.dictionary)
        )


def serialize(
    encoder: TokenEncoder, texts: pa.Array, id_bytes: int, end_id: int
) -> Iterator[np.ndarray]:
    """Yield each text's token ids with ``end_id`` appended."""
    for batch in iter_text_slices(texts, REUSE_BYTES):
        for offsets, ids in encoder.encode(batch):
            terminated_ids = np.insert(ids.astype(f"<u{id_bytes}"), offsets[1:], end_id)
            yield from np.split(
                terminated_ids, offsets[1:-1] + np.arange(1, len(offsets) - 1)
            )


def train_dictionary(samples: Sequence[bytes], max_bytes: int, level: int) -> bytes:
    """Train a dictionary of at most a tenth of the total sample size, or return ``b""`` if there is too little data."""
    n_bytes = sum(map(len, samples))
    if len(samples) < _MIN_SAMPLES or n_bytes < _MIN_SAMPLE_BYTES:
        return b""
    size = min(max_bytes, n_bytes // 10)
    dictionary = zstandard.train_dictionary(
        size, list(samples), k=min(size, 256), d=6, split_point=1.0, level=level
    )
    return dictionary.as_bytes()


def _coalesce_reads(
    offsets: np.ndarray, ends: np.ndarray, n_tokens: np.ndarray
) -> Iterator[slice]:
    """Yield slices of nearby frames that can be fetched in a single size-bounded read."""
    gaps = offsets[1:] - ends[:-1]
    boundaries = [
        0,
        *(1 + np.flatnonzero((gaps < 0) | (gaps > MAX_GAP_BYTES))),
        len(offsets),
    ]
    for start, stop in pairwise(boundaries):
        for batch_start, batch_end in batch_ranges_by_size(
            n_tokens[start:stop], MAX_TOKENS_PER_READ
        ):
            yield slice(start + batch_start, start + batch_end)


def read_frames(
    file: pa.NativeFile, codec: ShardCodec, entries: pa.RecordBatch
) -> Iterator[tuple[slice, np.ndarray]]:
    """Read one shard's index ``entries`` in batches, yielding each batch's slice and concatenated uint32 token ids."""
    if file.read_at(len(codec.header()), 0) != codec.header():
        raise ShardError("the shard was not written with this dictionary")
    offsets, sizes, n_tokens = (
        entries[name].to_numpy() for name in ("offset", "n_bytes", "n_tokens")
    )
    ends = offsets + sizes
    decompressor = codec.decompressor()
    for batch in _coalesce_reads(offsets, ends, n_tokens):
        base_offset = int(offsets[batch.start])
        data = memoryview(
            file.read_at(int(ends[batch.stop - 1]) - base_offset, base_offset)
        )
        try:
            decompressed = [
                decompressor.decompress(data[start:end])
                for start, end in zip(
                    offsets[batch] - base_offset, ends[batch] - base_offset
                )
            ]
        except zstandard.ZstdError as error:
            raise ShardError(
                f"a frame after byte {base_offset} is damaged: {error}"
            ) from error
        if list(map(len, decompressed)) != (codec.id_bytes * n_tokens[batch]).tolist():
            raise ShardError(
                f"a frame after byte {base_offset} does not have the length in the index"
            )
        yield batch, np.frombuffer(
            b"".join(decompressed), f"<u{codec.id_bytes}"
        ).astype("<u4")
