"""Tokenize text into single-script words with code point offsets."""

import unicodedata
from typing import NamedTuple, Self

import numpy as np
import pyarrow as pa

from forewatch.llm.support.batches import concat_ranges

# Unicode ranges of the common scripts. All other letters map to OTHER_SCRIPT.
SCRIPT_RANGES = {
    "Latin": [(0x0041, 0x036F), (0x1D00, 0x1EFF), (0x2C60, 0x2C7F), (0xA720, 0xA7FF)],
    "Greek": [(0x0370, 0x03FF), (0x1F00, 0x1FFF)],
    "Cyrillic": [(0x0400, 0x052F), (0xA640, 0xA69F)],
    "Armenian": [(0x0530, 0x058F)],
    "Hebrew": [(0x0590, 0x05FF)],
    "Arabic": [(0x0600, 0x06FF), (0x0750, 0x077F), (0xFB50, 0xFDFF), (0xFE70, 0xFEFF)],
    "Devanagari": [(0x0900, 0x097F)],
    "Bengali": [(0x0980, 0x09FF)],
    "Gurmukhi": [(0x0A00, 0x0A7F)],
    "Gujarati": [(0x0A80, 0x0AFF)],
    "Tamil": [(0x0B80, 0x0BFF)],
    "Telugu": [(0x0C00, 0x0C7F)],
    "Kannada": [(0x0C80, 0x0CFF)],
    "Malayalam": [(0x0D00, 0x0D7F)],
    "Sinhala": [(0x0D80, 0x0DFF)],
    "Thai": [(0x0E00, 0x0E7F)],
    "Lao": [(0x0E80, 0x0EFF)],
    "Tibetan": [(0x0F00, 0x0FFF)],
    "Myanmar": [(0x1000, 0x109F)],
    "Georgian": [(0x10A0, 0x10FF)],
    "Hangul": [(0x1100, 0x11FF), (0x3130, 0x318F), (0xAC00, 0xD7FF)],
    "Ethiopic": [(0x1200, 0x139F)],
    "Khmer": [(0x1780, 0x17FF)],
    "Kana": [(0x3040, 0x30FF), (0xFF66, 0xFF9F)],
    "Han": [(0x3400, 0x9FFF), (0xF900, 0xFAFF), (0x20000, 0x323AF)],
}
# Script ids start at 1; 0 is reserved for non-word characters.
OTHER_SCRIPT = len(SCRIPT_RANGES) + 1


class WordForms(NamedTuple):
    """Vocabulary of lowercased words, stored as concatenated code points with offsets."""

    letters: np.ndarray
    start: np.ndarray
    length: np.ndarray
    script: np.ndarray

    def used_by(self, form_ids: np.ndarray) -> tuple[Self, np.ndarray]:
        """Return the vocabulary restricted to `form_ids`, and those ids remapped to it."""
        is_used = np.bincount(form_ids, minlength=len(self.start)) > 0
        length = self.length[is_used]
        letters = self.letters[concat_ranges(self.start[is_used], length)]
        subset = self._make(
            [letters, np.cumsum(length) - length, length, self.script[is_used]]
        )
        return subset, (np.cumsum(is_used) - 1)[form_ids]


class Words(NamedTuple):
    """Word i has form `form[i]` and spans code points [`start[i]`, `end[i]`) of text `text[i]`."""

    text: np.ndarray
    start: np.ndarray
    end: np.ndarray
    form: np.ndarray
    forms: WordForms


def script_of(code: int) -> int:
    """Return the script id of a letter or combining mark, or 0 for any other character."""
    if unicodedata.category(chr(code))[0] not in "LM":
        return 0
    numbered = enumerate(SCRIPT_RANGES.values(), start=1)
    matches = (
        n for n, ranges in numbered if any(low <= code <= high for low, high in ranges)
    )
    return next(matches, OTHER_SCRIPT)


def segment_words(texts: list[str]) -> Words:
    """Split texts into single-script runs of letters and marks containing at least one letter."""
    codes = np.frombuffer("\n".join([*texts, ""]).encode("utf-32-le"), np.uint32)
    scripts, lower, is_letter = _build_character_tables(codes)
    script = scripts.take(codes)
    boundaries = np.flatnonzero(np.diff(script, prepend=np.uint8(0)))
    word_runs = np.flatnonzero(script[boundaries])
    start = boundaries[word_runs]
    end = boundaries[word_runs + 1]

    offsets = 4 * np.append(0, np.cumsum(end - start))
    buffers = [None, pa.py_buffer(offsets), pa.py_buffer(lower.take(codes[script > 0]))]
    encoded = pa.Array.from_buffers(
        pa.large_binary(), len(start), buffers
    ).dictionary_encode()
    form_ids, (_, form_offsets, data) = (
        encoded.indices.to_numpy(),
        encoded.dictionary.buffers(),
    )
    form_offsets = (
        np.frombuffer(form_offsets, np.int64, len(encoded.dictionary) + 1) // 4
    )
    letters = np.frombuffer(data or b"", np.uint32, form_offsets[-1])
    form_script = np.zeros(len(encoded.dictionary), np.uint8)
    form_script[form_ids] = script[start]
    forms = WordForms(letters, form_offsets[:-1], np.diff(form_offsets), form_script)

    has_letter = np.logical_or.reduceat(is_letter.take(letters), forms.start).take(
        form_ids
    )
    start = start[has_letter]
    end = end[has_letter]
    form_ids = form_ids[has_letter]
    text_offsets = np.cumsum([0, *(len(text) + 1 for text in texts)])
    text_ids = np.repeat(
        np.arange(len(texts)), np.diff(np.searchsorted(start, text_offsets))
    )
    return Words(
        text_ids,
        start - text_offsets[text_ids],
        end - text_offsets[text_ids],
        form_ids,
        forms,
    )


def _build_character_tables(
    codes: np.ndarray,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Build script, lowercase and is-letter lookup tables for the code points in `codes`.

    The is-letter table is indexed by the lowercased code point.
    """
    scripts, lower, is_letter = (
        np.zeros(0x110000, dtype) for dtype in (np.uint8, np.uint32, bool)
    )
    for code in [
        *range(ord("A"), ord("z") + 1),
        *np.unique(codes[codes > 0x7F]).tolist(),
    ]:
        lower_char = chr(code).lower()[0]
        scripts[code], lower[code] = script_of(code), ord(lower_char)
        is_letter[ord(lower_char)] = lower_char.isalpha()
    return scripts, lower, is_letter
