"""Word tokenization for batches of texts."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from varve.llm.batches import from_utf8_bytes, lengths_to_offsets, to_utf8_bytes

# Maps every non-alphanumeric ASCII byte to a space.
_PUNCTUATION_TO_SPACE = np.array(
    [byte if byte > 127 or chr(byte).isalnum() else 32 for byte in range(256)], np.uint8
)
_NON_ASCII_PUNCTUATION = r"[^\x00-\x7F\pL\pN\pM]"
_UNSPACED_SCRIPTS = r"[\p{Han}\p{Hiragana}\p{Katakana}\p{Thai}]"


def _split(texts: pa.StringArray) -> pa.ListArray:
    parts = pc.ascii_split_whitespace(texts)
    is_nonempty = pc.binary_length(parts.values).to_numpy() > 0
    offsets = lengths_to_offsets(is_nonempty)[parts.offsets.to_numpy()]
    return pa.ListArray.from_arrays(
        offsets.astype(np.int32), parts.values.filter(is_nonempty)
    )


def spaced_words(texts: pa.StringArray) -> pa.ListArray:
    """Lowercase ASCII letters and split on ASCII whitespace."""
    return _split(pc.ascii_lower(texts))


def folded_words(texts: pa.StringArray) -> pa.ListArray:
    """Split into lowercase alphanumeric words. In scripts written without spaces, each character is a word."""
    texts = pc.replace_substring_regex(
        pc.utf8_lower(texts), _NON_ASCII_PUNCTUATION, " "
    )
    data, offsets = to_utf8_bytes(
        pc.replace_substring_regex(texts, _UNSPACED_SCRIPTS, r" \0 ")
    )
    return _split(from_utf8_bytes(_PUNCTUATION_TO_SPACE[data], offsets))
