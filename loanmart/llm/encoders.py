"""Encode batches of text as token ids using the vocabulary files of public tokenizers."""

import os
import string
from abc import ABC, abstractmethod
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from loanmart.llm.batches import flatten_text_bytes, list_offsets, build_list_array

TOKEN_ID_DTYPE = np.dtype("<i4")
# Amount of text encoded per call, sized to amortize the full cache scan that each slice requires.
ENCODER_SLICE_SIZE = 1 << 21
_REMEMBERED_BYTES = 1 << 25

# ASCII and Latin-1 letters, and punctuation that never shares a token with a letter.
_PLAIN_LETTERS = string.ascii_letters + "".join(
    filter(str.isalpha, map(chr, range(0xC0, 0x100)))
)
_PLAIN_PUNCTUATION = ".,;:!?#$%&*"
_IS_PUNCTUATION = bytes(chr(byte) in _PLAIN_PUNCTUATION for byte in range(256))
_LETTER_CODES = [int.from_bytes(letter.encode()) for letter in _PLAIN_LETTERS]


def resolve_vocabulary_path(name: str, folder: str | None = None) -> Path:
    """Resolve `name` in `folder` (default: `$TOKENIZER_DIR`). Only the driver needs access."""
    folder = folder or os.environ.get("TOKENIZER_DIR")
    if not folder:
        raise LookupError(f"pass the folder that holds {name}, or set TOKENIZER_DIR")
    return Path(folder, name)


class PieceEncoder(ABC):
    """Base class for tokenizers that split text into pieces and encode each independently.

    Most pieces recur, so each task caches their token ids. The cache is cleared when it exceeds
    its size limit.
    """

    def __init__(self):
        self._forget()

    def _forget(self) -> None:
        self._pieces, self._ids = pa.array([], pa.string()), pa.array(
            [], pa.list_(pa.int32())
        )

    @abstractmethod
    def split(self, texts: pa.StringArray) -> pa.ListArray:
        """Split each text into an ordered list of pieces."""

    @abstractmethod
    def encode_pieces(self, pieces: pa.StringArray) -> pa.ListArray:
        """Return the token ids for each piece."""

    def encode(self, texts: pa.Array) -> pa.ListArray:
        """Return the token ids for each text. Texts must not be null."""
        if self._pieces.nbytes + self._ids.nbytes > _REMEMBERED_BYTES:
            self._forget()
        piece_lists = self.split(texts.cast(pa.string()))
        pieces = piece_lists.flatten().dictionary_encode()
        # Build the hash table on the smaller side (this slice's pieces) and probe with the cache.
        cache_hits = pc.index_in(self._pieces, pieces.dictionary)
        cache_indices = np.full(len(pieces.dictionary), -1)
        cache_indices[cache_hits.drop_null().to_numpy()] = np.flatnonzero(
            cache_hits.is_valid()
        )
        cache_misses = np.flatnonzero(cache_indices < 0)
        cache_indices[cache_misses] = len(self._pieces) + np.arange(len(cache_misses))
        new_pieces = pieces.dictionary.take(cache_misses)
        self._ids = pa.concat_arrays([self._ids, self.encode_pieces(new_pieces)])
        self._pieces = pa.concat_arrays([self._pieces, new_pieces])
        ids = self._ids.take(cache_indices[pieces.indices.to_numpy()])
        return build_list_array(
            ids.flatten(), list_offsets(ids)[list_offsets(piece_lists)]
        )


class WordEncoder(PieceEncoder):
    """Wrapper for a `tokenizers` tokenizer that lowercases text and splits it into words.

    A text's token ids are the concatenated ids of its words, so only uncached words are tokenized.
    Words made of ASCII and Latin-1 letters skip pre-tokenization and go directly to the underlying
    model. Tokenizers incompatible with these optimizations are rejected. No special tokens are
    added.
    """

    def __init__(self, path: str | Path):
        super().__init__()
        self._tokenizer = Tokenizer.from_file(str(path))
        pre_tokenize = self._tokenizer.pre_tokenizer.pre_tokenize_str
        self._spelling = str.maketrans(
            {c: pre_tokenize(c.lower())[0][0] for c in _PLAIN_LETTERS}
        )
        probe = f" It's {_PLAIN_LETTERS},  then\n\t" + "word".join(_PLAIN_PUNCTUATION)
        if self.encode(pa.array([probe])).to_pylist() != [self._whole(probe)]:
            raise ValueError(f"{path} cannot be run word by word")

    def _whole(self, text: str) -> list[int]:
        return self._tokenizer.encode(text, add_special_tokens=False).ids

    def split(self, texts: pa.StringArray) -> pa.ListArray:
        """Split on whitespace, and between an ASCII or Latin-1 letter and trailing punctuation."""
        data, offsets = flatten_text_bytes(texts)
        punct_indices = np.flatnonzero(
            np.frombuffer(data.tobytes().translate(_IS_PUNCTUATION), bool)
        )
        lead, last = (
            data.take(punct_indices - lag, mode="clip").astype(int) for lag in (2, 1)
        )
        split_points = punct_indices[
            np.isin(np.where(last < 0x80, last, lead << 8 | last), _LETTER_CODES)
        ]
        new_offsets = (offsets + np.searchsorted(split_points, offsets)).astype(
            np.int32
        )
        buffers = pa.py_buffer(new_offsets), pa.py_buffer(
            np.insert(data, split_points, ord(" "))
        )
        return pc.ascii_split_whitespace(
            pa.StringArray.from_buffers(len(texts), *buffers)
        )

    def encode_pieces(self, pieces: pa.StringArray) -> pa.ListArray:
        # Disable the model's own cache: it would never be hit and would outlive the task in memory.
        self._tokenizer.model._resize_cache(0)
        plain_mask = pc.match_substring_regex(pieces, f"^[{_PLAIN_LETTERS}]+$")
        tokenize = self._tokenizer.model.tokenize
        ids = []
        offsets = [0]
        for word, is_plain in zip(
            np.asarray(pieces), np.asarray(plain_mask), strict=True
        ):
            if is_plain:
                normalized = (
                    word.lower() if word.isascii() else word.translate(self._spelling)
                )
                ids += [token.id for token in tokenize(normalized)]
            else:
                ids += self._whole(word)
            offsets.append(len(ids))
        return build_list_array(np.array(ids, TOKEN_ID_DTYPE), np.array(offsets))


def id_bytes(id_lists: pa.ListArray) -> pa.BinaryArray:
    """Serialize each list of token ids as little-endian 32-bit integers."""
    packed = id_lists.flatten().to_numpy().astype(TOKEN_ID_DTYPE).tobytes()
    offsets = list_offsets(id_lists) * TOKEN_ID_DTYPE.itemsize
    return pa.array(
        [packed[start:end] for start, end in pairwise(offsets)], pa.binary()
    )
