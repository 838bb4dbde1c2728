"""Weight template words by inverse document frequency (IDF) and index the rarest ones."""

import math
import string
from collections import defaultdict
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from forewatch.llm.licenses.templates import NOTICES, PHRASES, Template
from forewatch.llm.support.expressions import constant, or_empty

# Every non-alphanumeric ASCII character is a word separator. Translating separators to spaces and
# splitting on spaces is several times faster than using a regex.
_SEPARATORS = "".join(
    character for character in map(chr, range(128)) if not character.isalnum()
)
_NORMALISATION_TABLE = (
    string.ascii_uppercase + _SEPARATORS,
    string.ascii_lowercase + " " * len(_SEPARATORS),
)

TEMPLATES_TYPE = (
    "array<struct<label:string, exact:boolean, slack:int, needed:long, total:long, "
    "terms:array<struct<word:string, weight:long>>, key_phrases:array<string>>>"
)
POSTINGS_TYPE = "map<string, array<struct<template:int, offset:int>>>"


@dataclass(frozen=True)
class LicenseIndex:
    """Weighted templates and an inverted index from anchor word to (template, offset) postings.

    `leads` holds each template's anchors except its most common one. Every match contains two
    anchors, and therefore at least one lead.
    """

    templates: list[dict]
    postings: dict[str, list[dict]]
    leads: list[str]


def tokenise_license_text(text: Column | str) -> Column:
    """Split a text into words, lowercasing ASCII letters. Null yields an empty array."""
    return F.array_remove(
        F.split(F.translate(or_empty(text), *_NORMALISATION_TABLE), " "), ""
    )


def build_license_index(
    docs: DataFrame,
    templates: Sequence[Template] = (*PHRASES, *NOTICES),
    min_coverage: float = 0.7,
    slack: int = 3,
    text_column: str = "text",
) -> LicenseIndex:
    """Build the index, weighting each template word by its inverse document frequency in `docs`.

    A template with key phrases matches when words totalling at least `min_coverage` of its weight
    occur within `slack` positions of their expected offsets. Its anchors are its rarest words,
    enough to guarantee that every match contains two, so looking up only anchors misses no match.
    Null texts count as empty documents. If `docs` is empty, all words have the same weight.
    """
    template_words = [_tokenise(template.text) for template in templates]
    if not template_words or min(map(len, template_words)) < 2:
        raise ValueError("need templates of at least two words each")
    vocabulary = sorted({word for words in template_words for word in words})
    weights = _idf_weights(
        docs.select(tokenise_license_text(text_column).alias("words")), vocabulary
    )

    entries = []
    postings = defaultdict(list)
    leads = set()
    for template_id, (template, words) in enumerate(
        zip(templates, template_words, strict=True)
    ):
        is_exact = not template.key_phrases
        term_weights = [weights[word] for word in words]
        total_weight = sum(term_weights)
        min_weight = (
            total_weight
            if is_exact
            else max(math.ceil(min_coverage * total_weight), max(term_weights) + 1)
        )
        entries.append(
            {
                "label": template.label,
                "exact": is_exact,
                "slack": 0 if is_exact else slack,
                "needed": min_weight,
                "total": total_weight,
                "terms": [{"word": word, "weight": weights[word]} for word in words],
                "key_phrases": [
                    f" {' '.join(_tokenise(phrase))} "
                    for phrase in template.key_phrases
                ],
            }
        )
        anchors = _select_anchors(term_weights, min_weight)
        leads.update(words[offset] for offset in anchors[:-1])
        for offset in anchors:
            postings[words[offset]].append({"template": template_id, "offset": offset})
    return LicenseIndex(entries, dict(postings), sorted(leads))


def _tokenise(text: str) -> list[str]:
    return list(
        filter(None, text.translate(str.maketrans(*_NORMALISATION_TABLE)).split(" "))
    )


def _idf_weights(texts: DataFrame, vocabulary: Sequence[str]) -> Mapping[str, int]:
    """Return smoothed IDF weights scaled by 1000. An empty-string sentinel counts the documents."""
    doc_terms = F.array_intersect("words", constant(vocabulary, "array<string>"))
    exploded = texts.select(F.explode(F.array_append(doc_terms, "")).alias("word"))
    doc_freq = defaultdict(int, exploded.groupBy("word").count().collect())
    return {
        w: round(1000 * (1 + math.log((doc_freq[""] + 1) / (doc_freq[w] + 1))))
        for w in vocabulary
    }


def _select_anchors(weights: Sequence[int], min_weight: int) -> list[int]:
    """Pick top-weighted offsets until one anchor plus all non-anchors cannot reach `min_weight`."""
    offsets = sorted(range(len(weights)), key=lambda offset: -weights[offset])
    n_anchors = 2
    while (
        weights[offsets[0]] + sum(weights[offset] for offset in offsets[n_anchors:])
        >= min_weight
    ):
        n_anchors += 1
    return offsets[:n_anchors]
