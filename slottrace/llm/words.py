"""Handing texts to a task in slices of bounded size, and cutting them into words there."""

from __future__ import annotations

import unicodedata
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F

from slottrace.llm.arrays import RaggedArray, concat_ranges, splitmix64

# A task's working memory is a multiple of this, or of its longest text.
SLICE_BYTES = 2 * 2**20

_PUNCTUATION_TO_SPACE = bytes(
    byte if byte >= 0x80 or chr(byte).isalnum() else ord(" ") for byte in range(256)
)
_NON_WORD_PATTERN = r"[^\p{L}\p{M}\p{N}]"
_UNSPACED_SCRIPT_PATTERN = r"[\p{Han}\p{Hiragana}\p{Katakana}\p{Thai}]"


@dataclass(frozen=True)
class TokenizedTexts:
    """The words of some texts: one row of ``ids`` per text, pointing into ``vocabulary``."""

    vocabulary: pa.StringArray
    ids: RaggedArray

    def vocabulary_hashes(self) -> np.ndarray:
        """A 64-bit multilinear hash of each distinct word, the same in every task."""
        spelling = utf8_bytes(self.vocabulary)
        terms = splitmix64(np.arange(spelling.lengths.max(initial=0)))[
            concat_ranges(0, spelling.lengths)
        ]
        terms *= spelling.values + np.uint64(1)
        return splitmix64(RaggedArray(terms, spelling.offsets).reduce(np.add))

    def hashes(self) -> RaggedArray:
        """Each text as the hashes of its words."""
        return self.ids.through(self.vocabulary_hashes())


def sanitize_utf8(name: str) -> Column:
    """The column ``name`` as valid UTF-8, with null read as empty."""
    return F.coalesce(F.make_valid_utf8(F.col(name).cast("string")), F.lit(""))


def map_text_batches(
    compute: Callable[[pa.StringArray], pa.Array], result: str, name: str
) -> Column:
    """A column of type ``result``, which ``compute`` derives from slices of the column ``name``."""

    def in_slices(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays([compute(part) for _, part in iter_text_batches(texts)])

    return F.arrow_udf(in_slices, result)(sanitize_utf8(name))


def iter_text_batches(texts: pa.Array) -> Iterator[tuple[int, pa.StringArray]]:
    """Runs of whole texts of about ``SLICE_BYTES``, each after the position of its first text."""
    texts = texts.cast(pa.string())
    part = np.cumsum(pc.binary_length(texts).to_numpy(), dtype=np.int64) // SLICE_BYTES
    for start, end in pairwise(
        [0, *(np.flatnonzero(np.diff(part)) + 1).tolist(), len(texts)]
    ):
        yield start, texts[start:end]


def utf8_bytes(texts: pa.StringArray) -> RaggedArray:
    """The bytes of each text, without a copy."""
    _, offsets, data = texts.buffers()
    if not len(texts):
        return RaggedArray(np.zeros(0, np.uint8), np.zeros(1, np.int32))
    offsets = np.frombuffer(offsets, np.int32, len(texts) + 1, 4 * texts.offset)
    content = np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]]
    return RaggedArray(content, offsets - offsets[0])


def tokenize_whitespace(texts: pa.StringArray) -> TokenizedTexts:
    """The stretches between ASCII white space, as they stand."""
    pieces = pc.ascii_split_whitespace(texts)
    encoded = pieces.flatten().dictionary_encode()
    ids = RaggedArray.of_lengths(
        encoded.indices.to_numpy(), pieces.value_lengths().to_numpy()
    )
    empty = pc.index(encoded.dictionary, "").as_py()
    return TokenizedTexts(
        encoded.dictionary, ids if empty < 0 else ids.where(ids.values != empty)
    )


def tokenize_simple(texts: pa.StringArray) -> TokenizedTexts:
    """The stretches of ASCII letters, digits and non-ASCII characters, with A-Z lower-cased."""
    content = utf8_bytes(texts)
    spaced = content.values.tobytes().translate(_PUNCTUATION_TO_SPACE.lower())
    buffers = pa.py_buffer(content.offsets), pa.py_buffer(spaced)
    return tokenize_whitespace(pa.StringArray.from_buffers(len(texts), *buffers))


def tokenize_unicode(texts: pa.StringArray) -> TokenizedTexts:
    """The stretches of letters and digits of any script, whatever their case or Unicode form.

    In scripts that are written without spaces, each character is a word. The costly Unicode steps
    run once per distinct word that needs them.
    """
    rough = tokenize_simple(texts)
    beyond_ascii = pc.invert(pc.string_is_ascii(rough.vocabulary))
    foreign = rough.vocabulary.filter(beyond_ascii)
    three_byte = utf8_bytes(foreign).reduce(np.maximum) >= 0xE0
    irregular = pc.or_(pc.invert(pc.utf8_is_alnum(foreign)), three_byte)
    foreign = pc.replace_with_mask(
        foreign, irregular, _normalize_unicode(foreign.filter(irregular))
    )
    foreign = pc.replace_substring(pc.utf8_lower(pc.utf8_upper(foreign)), "ß", "ss")
    parts = tokenize_whitespace(
        pc.replace_with_mask(rough.vocabulary, beyond_ascii, foreign)
    )
    expanded = parts.ids.take(rough.ids.values)
    return TokenizedTexts(
        parts.vocabulary,
        RaggedArray(expanded.values, expanded.offsets[rough.ids.offsets]),
    )


def _normalize_unicode(stretches: pa.StringArray) -> pa.StringArray:
    """``stretches`` in one Unicode form, with spaces between their words."""
    composed = [
        unicodedata.normalize("NFKC", stretch) for stretch in stretches.to_pylist()
    ]
    spaced = pc.replace_substring_regex(
        pa.array(composed, pa.string()), _NON_WORD_PATTERN, " "
    )
    return pc.replace_substring_regex(spaced, _UNSPACED_SCRIPT_PATTERN, r" \0 ")
