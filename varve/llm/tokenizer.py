"""A `tokenizers` wrapper for Spark tasks that encodes each distinct word once and caches its token ids."""

import itertools
import os
import unicodedata
from functools import cache
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import SparkSession
from tokenizers import AddedToken, Tokenizer

from varve.llm.batches import (
    WorkerSingleton,
    from_utf8_bytes,
    lookup_indices,
    to_utf8_bytes,
)

MAX_CACHED_PIECES = 1_500_000
PIECES_PER_CALL = 64

# Target input size per `encode` call. Each call scans the whole cache, so large batches amortize that cost.
ENCODE_BYTES = 8 << 20

# Delimits pieces encoded in a single call. Texts are split before such a space, so no piece can contain it.
_SEPARATOR = "\x01 \x02"

_IS_WORD_DELIMITER = np.isin(np.arange(256), list(b" .,;:!?\n"))

# The highest three-byte UTF-8 code point, which is neither a letter nor whitespace. Higher ones are clamped to it.
_MAX_CODE_POINT = 0xFFFF


def get_tokenizer_path(name: str, directory: str | None = None) -> str:
    """Return the path of a tokenizer file in `directory`, which defaults to $TOKENIZER_DIR."""
    return os.path.join(directory or os.environ["TOKENIZER_DIR"], name)


def create_shared_encoder(spark: SparkSession, tokenizer_path: str) -> WorkerSingleton:
    """Create a per-worker `Encoder`. The file's contents are shipped to workers, so only the driver needs the file."""
    return WorkerSingleton(
        spark, Encoder, Path(tokenizer_path).read_text(encoding="utf-8")
    )


def _load_tokenizer(tokenizer_json: str) -> Tokenizer:
    tokenizer = Tokenizer.from_str(tokenizer_json)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return tokenizer


def _is_letter_after_normalization(character: str) -> bool:
    """Check that the character and its lowercase, NFC and NFKC forms all end in a letter, even under Unicode 3.2."""
    forms = {
        character,
        character.lower(),
        *(unicodedata.normalize(form, character) for form in ("NFC", "NFKC")),
    }
    return all(
        form[-1].isalpha() and unicodedata.ucd_3_2_0.category(form[-1])[0] == "L"
        for form in forms
    )


@cache
def _build_character_masks() -> tuple[np.ndarray, np.ndarray]:
    """Build whitespace and letter masks, indexed by code point up to `_MAX_CODE_POINT`."""
    characters = list(map(chr, range(_MAX_CODE_POINT + 1)))
    return np.array([c.isspace() for c in characters]), np.array(
        [c.isalpha() and _is_letter_after_normalization(c) for c in characters]
    )


def _get_preceding_code_points(data: np.ndarray, positions: np.ndarray) -> np.ndarray:
    """Decode the code point immediately before each byte position in a UTF-8 buffer."""
    code_points = data[positions - 1].astype(np.uint16)
    multibyte = np.flatnonzero(code_points > 0x7F)
    last, second_last, third_last = (
        data.take(positions[multibyte] - offset, mode="clip").astype(np.uint16)
        for offset in (1, 2, 3)
    )
    low_bits = (second_last & 0x3F) << 6 | last & 0x3F
    code_points[multibyte] = np.select(
        [second_last >= 0xC0, third_last >= 0xE0],
        [low_bits, third_last << 12 | low_bits],
        _MAX_CODE_POINT,
    )
    return code_points


def _pieces(texts: pa.StringArray) -> tuple[pa.StringArray, np.ndarray]:
    """Split before spaces and newlines that follow non-whitespace, and before punctuation that follows a letter.

    Returns the flattened pieces and each text's offset into them.
    """
    data, offsets = to_utf8_bytes(texts)
    delimiter_positions = np.flatnonzero(_IS_WORD_DELIMITER[data[1:]]) + 1
    preceding, (is_space, is_letter) = (
        _get_preceding_code_points(data, delimiter_positions),
        _build_character_masks(),
    )
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[delimiter_positions] = np.where(
        data[delimiter_positions] <= ord(" "),
        ~is_space[preceding],
        is_letter[preceding],
    )
    is_boundary[offsets] = True
    boundaries = np.flatnonzero(is_boundary)
    return from_utf8_bytes(data, boundaries), np.searchsorted(boundaries, offsets)


class Encoder:
    """A caching encoder that exactly matches `Tokenizer.encode` without added special tokens, truncation or padding.

    Most tokenizers pre-tokenize text into words before applying merges, so token ids can be cached per word.
    Probe strings verify this for the given tokenizer; if the check fails, each text is encoded in full instead.
    """

    def __init__(self, tokenizer_json: str):
        self._tokenizer = _load_tokenizer(tokenizer_json)
        self._separated = _load_tokenizer(tokenizer_json)
        self._separated.add_special_tokens([AddedToken(_SEPARATOR, normalized=False)])
        # Without a decoder, `tokenizers` just joins tokens with spaces, which Arrow does much faster.
        vocab_tokens = map(
            self._tokenizer.id_to_token, range(self._tokenizer.get_vocab_size())
        )
        self._spellings = (
            pa.array(vocab_tokens, pa.string())
            if self._tokenizer.decoder is None
            else None
        )
        self._forget()
        self.splits_words = self._passes_probe()

    def encode_one(self, text: str) -> np.ndarray:
        return np.array(
            self._tokenizer.encode(text, add_special_tokens=False).ids, np.int32
        )

    def encode(self, texts: pa.StringArray) -> pa.ListArray:
        if self.splits_words:
            return self._encode_by_pieces(texts)
        return pa.array(
            [self.encode_one(text) for text in texts.to_pylist()], pa.list_(pa.int32())
        )

    def decode(self, ids: pa.ListArray) -> pa.StringArray:
        """Decode id lists, keeping special tokens. Null lists become empty strings; null and unknown ids are skipped."""
        if self._spellings is not None and not ids.null_count:
            flat_ids = ids.flatten()
            offsets = ids.offsets.to_numpy()
            in_vocab = pc.and_(
                pc.greater_equal(flat_ids, 0), pc.less(flat_ids, len(self._spellings))
            )
            tokens = self._spellings.take(pc.if_else(in_vocab, flat_ids, None))
            if not tokens.null_count:
                return pc.binary_join(
                    pa.ListArray.from_arrays(offsets - offsets[0], tokens), " "
                )
        id_lists = (
            row.values.drop_null().to_numpy().tolist() if row.is_valid else []
            for row in ids
        )
        return pa.array(
            [
                self._tokenizer.decode(row, skip_special_tokens=False)
                for row in id_lists
            ],
            pa.string(),
        )

    def _passes_probe(self) -> bool:
        added_tokens = [
            token.content
            for token in self._tokenizer.get_added_tokens_decoder().values()
        ]
        symbols = ["the", "s", "É", "7", " ", "\n", "\u00a0", "'", *".,;:!?"]
        probes = ["".join(parts) for parts in itertools.product(symbols, repeat=3)]
        probes += [
            f"a{separator}{token}{separator}b"
            for token in added_tokens
            for separator in ("", " ", "  ", ".")
        ]
        expected = [self.encode_one(probe).tolist() for probe in probes]
        return self._encode_by_pieces(pa.array(probes)).to_pylist() == expected

    def _forget(self) -> None:
        self._known = pa.array([], pa.string())
        self._known_ids = pa.array([], pa.list_(pa.int32()))

    def _encode_by_pieces(self, texts: pa.StringArray) -> pa.ListArray:
        if max(len(self._known), self._known.nbytes // 16) > MAX_CACHED_PIECES:
            self._forget()
        pieces, text_offsets = _pieces(texts)
        dict_encoded = pieces.dictionary_encode()
        cache_indices = lookup_indices(self._known, dict_encoded.dictionary)
        cache_misses = np.flatnonzero(cache_indices < 0)
        cache_indices[cache_misses] = len(self._known) + np.arange(len(cache_misses))
        self._learn(dict_encoded.dictionary.take(cache_misses))
        ids = self._known_ids.take(cache_indices).take(dict_encoded.indices)
        return pa.ListArray.from_arrays(ids.offsets.take(text_offsets), ids.values)

    def _learn(self, pieces: pa.StringArray) -> None:
        batches = pa.ListArray.from_arrays(
            [*range(0, len(pieces), PIECES_PER_CALL), len(pieces)], pieces
        )
        batch_texts = [
            text + _SEPARATOR
            for text in pc.binary_join(batches, _SEPARATOR).to_pylist()
        ]
        encoded = (
            self._separated.encode_batch_fast([text], add_special_tokens=False)[0].ids
            for text in batch_texts
        )
        ids = np.fromiter(itertools.chain.from_iterable(encoded), np.int32)
        is_separator = ids == self._separated.token_to_id(_SEPARATOR)
        offsets = np.append(
            0, np.flatnonzero(is_separator) - np.arange(len(pieces))
        ).astype(np.int32)
        self._known = pa.concat_arrays([self._known, pieces])
        self._known_ids = pa.concat_arrays(
            [self._known_ids, pa.ListArray.from_arrays(offsets, ids[~is_separator])]
        )
