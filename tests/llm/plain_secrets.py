"""Pure-Python reference implementation of the secret scan, scoring one candidate at a time."""

import re
import string
from itertools import groupby, pairwise

import regex

from forewatch.llm.secret_scan import features
from forewatch.llm.secret_scan.candidates import CANDIDATE_PATTERN

KEY_PREFIXES = tuple(
    "ghp_ gho_ ghu_ ghs_ ghr_ github_pat_ glpat- xoxa- xoxb- xoxp- xoxr- xoxs- sk_live_ rk_live_ "
    "sk- AIza eyJ -----BEGIN".split()
)


def score_candidates(text, path, trees):
    """Return the start offset, end offset and fraction of positive votes for each candidate."""
    matches = list(regex.finditer(CANDIDATE_PATTERN, text, regex.ASCII))
    prefixes = [re.match("[ \t]*[\"']?", match[0])[0] for match in matches]
    starts = [match.start() + len(prefix) for match, prefix in zip(matches, prefixes)]
    scored = []
    for match, prefix, start, prev_start, next_start in zip(
        matches, prefixes, starts, [0, *starts], [*starts[1:], len(text)]
    ):
        before = text[prev_start : match.start()] + re.sub("[ \t]+", " ", prefix)
        after = text[match.end() : next_start]
        feature_vector = extract_features(
            text[start : match.end()], before[-32:], after[:16], path
        )
        votes = [vote(tree, feature_vector) for tree in trees]
        scored.append((start, match.end(), sum(votes) / len(votes)))
    return scored


def extract_features(value, before, after, path):
    def char_fraction(characters):
        return sum(character in characters for character in value) / len(value)

    def char_class(character):
        return "a" <= character <= "z", "A" <= character <= "Z", "0" <= character <= "9"

    separator = re.search(r"[\W_]*\Z", before)
    name = before[: separator.start()]
    vocabulary = sorted(features.DICTIONARY, key=len, reverse=True)
    suffixes = ("", "word", "wd", "phrase", "orization", "s")
    words = re.split("[ ,.;:!?')-]+", value.rstrip(" ,.;:!?')-"))
    key_pattern = (
        r"(password|passwd|passphrase|pwd|secret|[a-z][_.-]?(key|token)|[_.-]pass)"
    )
    return [
        len(value),
        (len(list(groupby(value, char_class))) - 1) / len(value),
        sum(a == b and a not in "\r\n" for a, b in pairwise(value)) / len(value),
        char_fraction(string.digits),
        char_fraction(string.ascii_uppercase),
        char_fraction(string.hexdigits),
        char_fraction({character for character in value if not character.isalnum()}),
        all(word.isalpha() and word[1:] == word[1:].lower() for word in words)
        and not re.search("[bcdfghjklmnpqrstvwxz]{6}", value),
        sum(map(len, re.findall("|".join(vocabulary), value.lower()))) / len(value),
        value.startswith(KEY_PREFIXES) or bool(re.match("A[KS]IA[0-9A-Z]{16}", value)),
        any(part in path.lower() for part in features.SENSITIVE_PATHS),
        any(part in path.lower() for part in features.BENIGN_PATHS),
        name.lower().endswith(
            tuple(w + s for w in features.CREDENTIAL_WORDS for s in suffixes)
        ),
        any(
            name.lower().endswith(word) and not name[: -len(word)][-1:].islower()
            for word in features.BENIGN_WORDS
        ),
        bool(re.search(f"{key_pattern}(=|[\"']? *[:=]>? ?[\"'])$", before.lower())),
        bool(set(separator[0]) & set(":=")),
        bool(re.search("[\"']$", before)) and after.startswith(("'", '"')),
        bool(re.search(r"://[^/\s:]*:$", before)) and after.startswith("@"),
    ]


def vote(tree, feature_vector):
    """Evaluate a decision tree serialised as nested `IF(features[n] <= threshold, left, right)`."""
    nodes = re.finditer(r"IF\(features\[(\d+)\] <= (\S+)D|\d", tree)

    def evaluate_subtree():
        node = next(nodes)
        if node[1] is None:
            return int(node[0])
        left = evaluate_subtree()
        right = evaluate_subtree()
        return left if feature_vector[int(node[1])] <= float(node[2]) else right

    return evaluate_subtree()
