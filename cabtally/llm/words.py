"""Word tokenization: a token is a run of ASCII letters, digits and non-ASCII characters."""

import string

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

_WORD_BYTES = {*(string.ascii_letters + string.digits).encode(), *range(128, 256)}

# Table for bytes.translate that lowercases A-Z and replaces non-word bytes with spaces.
NORMALIZATION_TABLE = bytes(
    byte if byte in _WORD_BYTES else ord(" ") for byte in range(256)
).lower()


def split_words(texts: pa.Array) -> tuple[np.ndarray, pa.Array]:
    """Split on ASCII whitespace and return flat arrays of (row indices, words), in order."""
    word_lists = pc.ascii_split_whitespace(texts.cast(pa.string()))
    words = word_lists.flatten()
    non_empty = pc.not_equal(words, "")
    return pc.list_parent_indices(word_lists).filter(
        non_empty
    ).to_numpy(), words.filter(non_empty)


def tokenize(texts: pa.Array) -> tuple[np.ndarray, pa.Array]:
    """Lowercase and split on non-word bytes, returning (row indices, words) in order."""
    lowered = pc.utf8_lower(texts.cast(pa.string()))
    _, offsets, data = lowered.buffers()
    normalized = pa.py_buffer(data.to_pybytes().translate(NORMALIZATION_TABLE))
    return split_words(pa.StringArray.from_buffers(len(lowered), offsets, normalized))
