"""Hashed word features: the whole word, its prefixes and its suffix."""

import numpy as np

from forewatch.llm.support.batches import splitmix64
from forewatch.llm.support.letters import WordForms

_PREFIX_LENGTHS = (7, 6, 5, 4, 3)
_SUFFIX_LENGTH = 4

# Row indices of the whole word and its four-letter prefix in the `hash_word_features` output.
WHOLE_WORD_FEATURE = 0
STEM_FEATURE = 1 + _PREFIX_LENGTHS.index(4)


def hash_word_features(forms: WordForms) -> np.ndarray:
    """Return 64-bit hashes of shape (n_features, n_forms), most specific feature first."""
    position = np.arange(len(forms.letters)) - np.repeat(forms.start, forms.length)
    char_hashes = splitmix64(forms.letters + (position.astype(np.uint64) << 32))
    prefix_sums = np.append(np.uint64(0), np.cumsum(char_hashes))

    lengths = [forms.length, *(np.minimum(forms.length, n) for n in _PREFIX_LENGTHS)]
    prefix_hashes = [
        prefix_sums[forms.start + length] - prefix_sums[forms.start]
        for length in lengths
    ]
    suffix_hash = np.zeros(len(forms.start), np.uint64)
    for offset in range(1, _SUFFIX_LENGTH + 1):
        letter = forms.letters[forms.start + np.maximum(forms.length - offset, 0)]
        suffix_hash = splitmix64(suffix_hash + letter * (forms.length >= offset))
    return np.stack(
        [
            splitmix64(hashes + i)
            for i, hashes in enumerate([*prefix_hashes, suffix_hash])
        ]
    )
