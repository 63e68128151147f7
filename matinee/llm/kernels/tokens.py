"""Encode texts as token ids, using a tokenizer definition in the ``tokenizers`` library's format."""

import json
import re
from collections.abc import Iterator
from functools import cached_property
from itertools import chain, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import tiktoken
from tokenizers import Tokenizer

from matinee.kernels.arrays import lengths_to_offsets, to_numpy
from matinee.llm.kernels.texts import (
    build_byte_table,
    classify_bytes,
    flat,
    batch_ranges_by_size,
    iter_text_slices,
    spread,
)

# Words are deduplicated and looked up in batches of this much text.
REUSE_BYTES = 16 * 2**20
# An encoder clears its cache once the cached words and their ids exceed this size.
MEMORY_BYTES = 48 * 2**20
_BYTES_PER_CALL = 2**12
_MARK = "\x01"

# Pre-tokenization patterns for byte-level BPE and for BPE with end-of-word suffixes. The latter drops whitespace.
_PRE_TOKEN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
_WORD = r"""'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"""
# Normalisers that never operate across word boundaries.
_WITHIN_WORDS = (
    {"type": "NFC"},
    {"type": "Lowercase"},
    {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
)
_LETTER = build_byte_table(bytes.isalpha)
_OTHER_ASCII = build_byte_table(lambda byte: byte.isascii() and not byte.isalpha())
_VISIBLE = build_byte_table(lambda byte: b"!" <= byte <= b"~")
_SPACE = build_byte_table(lambda byte: byte == b" ")
_AS_SPACE = build_byte_table(lambda byte: ord(" " if byte.isspace() else byte))


def _is_plain_byte_bpe(config: dict) -> bool:
    """Return whether the tokenizer pre-tokenizes with ``_PRE_TOKEN`` alone and applies merges in token id order."""
    model = config["model"]
    pre_tokenizer = config["pre_tokenizer"] or {}
    if (
        model.get("type") != "BPE"
        or pre_tokenizer.get("type") != "ByteLevel"
        or not pre_tokenizer.get("use_regex", True)
    ):
        return False
    options = (
        model.get(name)
        for name in ("dropout", "continuing_subword_prefix", "end_of_word_suffix")
    )
    if config["normalizer"] or pre_tokenizer.get("add_prefix_space") or any(options):
        return False
    merged_ids = [
        model["vocab"]["".join(pair).replace(" ", "")] for pair in model["merges"]
    ]
    return merged_ids == sorted(merged_ids) and all(
        token["special"] for token in config["added_tokens"]
    )


def _build_merge_ranks(config: dict) -> dict[bytes, int]:
    """Map each token's bytes to its rank. The vocabulary stores non-printable bytes as characters from U+0100 up."""
    non_printable = [
        value for value in range(256) if value == 32 or not chr(value).isprintable()
    ]
    byte_decoder = dict(enumerate(non_printable, 256))
    special_ids = {token["id"] for token in config["added_tokens"]}
    vocabulary = config["model"]["vocab"].items()
    return {
        token.translate(byte_decoder).encode("latin-1"): rank
        for token, rank in vocabulary
        if rank not in special_ids
    }


def _drops_white_space(config: dict) -> bool:
    """Return whether the tokenizer encodes only matches of ``_WORD``, each independently and deterministically."""

    def get_steps(stage: dict | None, key: str) -> list[dict]:
        return stage.get(key, [stage]) if stage else []

    word_split = {
        "type": "Split",
        "pattern": {"Regex": _WORD},
        "behavior": "Removed",
        "invert": True,
    }
    pre_tokenizers = get_steps(config["pre_tokenizer"], "pretokenizers")
    return (
        pre_tokenizers[:1] == [word_split]
        and all(step["type"] == "ByteLevel" for step in pre_tokenizers[1:])
        and all(
            step in _WITHIN_WORDS
            for step in get_steps(config["normalizer"], "normalizers")
        )
        and not config["model"].get("dropout")
    )


def _is_literal_token(token: dict) -> bool:
    """Return whether an added token is matched literally, regardless of the surrounding text."""
    return not any(
        token[option] for option in ("single_word", "lstrip", "rstrip", "normalized")
    )


def ids_to_binary(lengths: np.ndarray, ids: np.ndarray) -> pa.Array:
    """Pack a flat array of ids into a binary column with ``lengths[i]`` ids in row ``i``."""
    buffers = [
        None,
        pa.py_buffer(ids.itemsize * lengths_to_offsets(lengths)),
        pa.py_buffer(ids),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(lengths), buffers)


class TokenEncoder:
    """Caching encoder that produces the same ids as ``tokenizers``.

    No special tokens are added, but any that appear literally in a text are encoded as their ids.

    BPE never merges across words, so each distinct word is encoded once and cached. For byte-level BPE,
    ordinary short words use the faster ``tiktoken`` with the same vocabulary. Tokenizers with unrecognised
    word boundaries fall back to encoding whole texts.
    """

    def __init__(self, definition: str):
        config = json.loads(definition)
        self._definition = definition
        self._quick = None
        all_literal = all(map(_is_literal_token, config["added_tokens"]))
        if all_literal and _is_plain_byte_bpe(config):
            self._quick = tiktoken.Encoding(
                "",
                pat_str=_PRE_TOKEN,
                mergeable_ranks=_build_merge_ranks(config),
                special_tokens={},
            )
        self._drops_white_space = all_literal and _drops_white_space(config)
        self._added = {token["content"] for token in config["added_tokens"]}
        longest_first = (
            re.escape(token.encode())
            for token in sorted(self._added, key=len, reverse=True)
        )
        self._added_pattern = re.compile(b"|".join(longest_first))
        self._forget()

    def _forget(self) -> None:
        self._words, self._ids = pa.array([], pa.large_string()), pa.array(
            [], pa.large_binary()
        )

    @cached_property
    def _tokenizer(self) -> Tokenizer:
        tokenizer = Tokenizer.from_str(self._definition)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        return tokenizer

    def _cut(self, texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
        """Split texts only at guaranteed token boundaries. Return the parts and each text's offset into them."""
        if not (self._quick or self._drops_white_space):
            return texts.cast(pa.large_string()), np.arange(len(texts) + 1)
        data, bounds = flat(texts)
        is_boundary = np.zeros(len(data) + 1, np.uint8)
        if self._quick:
            is_boundary[:-2] = (
                classify_bytes(data, _SPACE)[:-1] & classify_bytes(data, _VISIBLE)[1:]
            )
        else:
            data = data.translate(_AS_SPACE)
            is_boundary[:-1] = classify_bytes(data, _SPACE)
        is_boundary[1:-1] |= (
            classify_bytes(data, _LETTER)[:-1] & classify_bytes(data, _OTHER_ASCII)[1:]
        )
        # An added token terminates the preceding text, so treat it like a boundary between texts.
        hard_boundaries = [bounds]
        if self._added and self._added_pattern.search(data):
            for match in chain.from_iterable(
                self._added_pattern.finditer(data, *span) for span in pairwise(bounds)
            ):
                is_boundary[match.start() : match.end()] = False
                hard_boundaries.append(match.span())
        hard_boundaries = np.concatenate(hard_boundaries)
        is_boundary[hard_boundaries - 1] = False
        is_boundary[hard_boundaries] = True
        split_points = np.flatnonzero(is_boundary.view(bool))
        parts = pa.LargeStringArray.from_buffers(
            len(split_points) - 1, pa.py_buffer(split_points), pa.py_buffer(data)
        )
        return parts, np.searchsorted(split_points, bounds)

    def _encode_part(self, part: str) -> list[int]:
        # The two libraries may use different Unicode versions, so only use tiktoken for older scripts, where they agree.
        if (
            self._quick
            and len(part) <= 64
            and (part.isascii() or ord(max(part)) < 0x800)
            and part not in self._added
        ):
            return self._quick.encode_ordinary(part)
        return self._tokenizer.encode(part, add_special_tokens=False).ids

    def _encode_parts(self, parts: np.ndarray) -> pa.Array:
        """Return each part's token ids as bytes.

        If the tokenizer drops whitespace, the parts are joined with a separator and encoded in a single call.
        """
        if (
            self._drops_white_space
            and len(separator_ids := self._encode_part(_MARK)) == 1
        ):
            (encoded,) = self._tokenizer.encode_batch_fast(
                [f" {_MARK} ".join(parts)], add_special_tokens=False
            )
            ids = np.array(encoded.ids, "<u4")
            if (
                len(separator_positions := np.flatnonzero(ids == separator_ids[0]))
                == len(parts) - 1
            ):
                return ids_to_binary(
                    np.diff(separator_positions, prepend=-1, append=len(ids)) - 1,
                    np.delete(ids, separator_positions),
                )
        encoded = list(map(self._encode_part, parts))
        return ids_to_binary(
            list(map(len, encoded)), np.fromiter(chain.from_iterable(encoded), "<u4")
        )

    def _learn(self, words: pa.Array) -> np.ndarray:
        """Encode and cache any uncached ``words``, which must be distinct. Return each word's index in the cache."""
        if self._words.nbytes + self._ids.nbytes > MEMORY_BYTES:
            self._forget()
        word_indices = to_numpy(pc.index_in(self._words, words), fill=-1)
        cache_indices = np.full(len(words), -1, np.int32)
        cache_indices[word_indices[word_indices >= 0]] = np.flatnonzero(
            word_indices >= 0
        )
        new_words = words.filter(cache_indices < 0)
        ids = [self._ids]
        cache_indices[cache_indices < 0] = len(self._words) + np.arange(len(new_words))
        ids += (
            self._encode_parts(batch.to_numpy(zero_copy_only=False))
            for batch in iter_text_slices(new_words, _BYTES_PER_CALL)
        )
        self._words, self._ids = pa.concat_arrays(
            [self._words, new_words]
        ), pa.concat_arrays(ids)
        return cache_indices

    def _encode_distinct(
        self, texts: pa.Array
    ) -> tuple[np.ndarray, np.ndarray, pa.Array]:
        """Return each text's part offset, each part's dictionary index, and each distinct part's token ids as bytes."""
        parts, part_offsets = self._cut(texts)
        parts = parts.dictionary_encode()
        cache_indices = self._learn(parts.dictionary)
        return part_offsets, parts.indices.to_numpy(), self._ids.take(cache_indices)

    def count(self, texts: pa.Array) -> np.ndarray:
        """Return the number of tokens in each text."""
        part_offsets, indices, ids = self._encode_distinct(texts)
        return (
            np.diff(
                lengths_to_offsets(pc.binary_length(ids).to_numpy()[indices])[
                    part_offsets
                ]
            )
            // 4
        )

    def encode(self, texts: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Encode texts in batches, yielding each batch's per-text offsets and concatenated token ids."""
        part_offsets, indices, ids = self._encode_distinct(texts)
        for start, end in batch_ranges_by_size(np.diff(part_offsets) + 1, 2**16):
            batch_ids = ids.take(indices[part_offsets[start] : part_offsets[end]])
            offsets = (
                lengths_to_offsets(pc.binary_length(batch_ids).to_numpy())[
                    part_offsets[start : end + 1] - part_offsets[start]
                ]
                // 4
            )
            yield offsets, np.frombuffer(
                batch_ids.buffers()[2] or b"", "<u4", offsets[-1]
            )


def split_into_pieces(
    offsets: np.ndarray, ids: np.ndarray, capacity: int, end_id: int
) -> tuple[np.ndarray, dict]:
    """Append ``end_id`` to each text and split it into pieces of ``capacity`` tokens. Only the first may be shorter.

    Returns each piece's source text index and a dict of piece columns.
    """
    ids = np.insert(ids, offsets[1:], end_id)
    sizes = np.diff(offsets) + 1
    text_idx, piece_idx = spread(-(-sizes // capacity))
    end = (sizes[text_idx] - 1) % capacity + 1 + piece_idx * capacity
    length = np.minimum(end, capacity)
    packed_ids = ids_to_binary(length, ids).cast(pa.binary())
    return text_idx, {
        "piece": piece_idx.astype(np.int32),
        "start": end - length,
        "length": length,
        "ids": packed_ids,
    }
