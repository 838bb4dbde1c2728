"""Classifier features for a candidate: character statistics, keywords, file path and context."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from forewatch.llm.support.expressions import share

# Size of the context window on each side of a candidate, in characters.
CHARACTERS_BEFORE = 32
CHARACTERS_AFTER = 16

# Words commonly used in identifiers and placeholders.
DICTIONARY = """
access account admin api application array async attribute auth buffer build cache callback change
class client column config connection content context controller create credential data default
delete document dummy element enter environ error event example factory false fake field file
function get handler header here hidden http index insert internal item key label length list local
manager message method model module name none null number object option optional output page
password path placeholder private process property provider public redacted replace request required
resource response result sample secret server service session set setting source static storage
string system table test text the this todo token true type undefined update user value variable
version view window with your
""".split()

# Keywords that indicate a credential, and keywords that indicate a benign digest or identifier.
CREDENTIAL_WORDS = (
    "auth",
    "bearer",
    "credential",
    "key",
    "pass",
    "pwd",
    "secret",
    "token",
)
BENIGN_WORDS = (
    *("checksum", "commit", "digest", "etag", "hash", "id", "integrity"),
    *("md5", "revision", "sha1", "sha256", "uuid", "version"),
)
# Path substrings typical of files with credentials, and of files with sample data or digests.
SENSITIVE_PATHS = (
    ".env",
    ".netrc",
    ".npmrc",
    ".pem",
    "config",
    "credential",
    "secret",
    "setting",
)
BENIGN_PATHS = (".lock", ".md", ".sum", "docs/", "example", "fixture", "sample", "test")

# Key prefixes of widely used services and formats.
_KEY_FORMATS = (
    "^((AKIA|ASIA)[0-9A-Z]{16}|gh[pousr]_|github_pat_|glpat-|xox[abprs]-|[sr]k_live_|sk-|AIza|eyJ"
    "|-----BEGIN)"
)
_CHARACTER_CLASS_RUN = "[a-z]+|[A-Z]+|[0-9]+|[^a-zA-Z0-9]+"
# Pronounceable words in which only the first letter may be uppercase.
_PLAIN_WORDS = r"^(?!.*[b-df-hj-np-tv-xz]{6})(?:\p{L}\p{Ll}*+(?:[ ,.;:!?')-]++|$))++$"
# Names specific to config settings, unlike "key", "pass" and "token", which also occur in prose.
_SETTING_NAME = (
    "(?i:password|passwd|passphrase|pwd|secret|[a-z][_.-]?(?:key|token)|[_.-]pass)"
)
_URL_USERINFO_PREFIX = r"://[^/\s:]*:$"


def candidate_features(
    value: Column, before: Column, after: Column, path: Column
) -> dict[str, Column]:
    """Return numeric feature columns keyed by name. All input columns must be non-null."""
    length = F.length(value)

    def match_ratio(pattern: str) -> Column:
        return share(length - F.length(F.regexp_replace(value, pattern, "")), length)

    def keyword_regex(words: list[str] | tuple[str, ...]) -> str:
        longest_first = sorted(words, key=len, reverse=True)
        return f"(?i:{'|'.join(longest_first).replace('.', '[.]')})"

    credential_regex = (
        f"{keyword_regex(CREDENTIAL_WORDS)}(?i:word|wd|phrase|orization|s)?"
    )
    features = {
        "length": length,
        "class_transitions": share(
            F.regexp_count(value, F.lit(_CHARACTER_CLASS_RUN)) - 1, length
        ),
        "repeated_share": match_ratio(r"(.)(?=\1)"),
        "digit_share": match_ratio("[0-9]"),
        "capital_share": match_ratio("[A-Z]"),
        "hex_share": match_ratio("[0-9a-fA-F]"),
        "symbol_share": match_ratio(r"[^\p{L}0-9]"),
        "plain_words": value.rlike(_PLAIN_WORDS),
        "dictionary_coverage": match_ratio(keyword_regex(DICTIONARY)),
        "key_format": value.rlike(_KEY_FORMATS),
        "sensitive_path": path.rlike(keyword_regex(SENSITIVE_PATHS)),
        "harmless_path": path.rlike(keyword_regex(BENIGN_PATHS)),
        "credential_before": before.rlike(rf"{credential_regex}[^\p{{L}}0-9]*$"),
        "harmless_before": before.rlike(
            rf"(?<![a-z]){keyword_regex(BENIGN_WORDS)}[^\p{{L}}0-9]*$"
        ),
        "setting": before.rlike(f"{_SETTING_NAME}(?:=|[\"']? *[:=]>? ?[\"'])$"),
        "assigned": before.rlike(r"[:=][^\p{L}0-9]*$"),
        "quoted": before.rlike("[\"']$") & after.rlike("^[\"']"),
        "in_url": before.rlike(_URL_USERINFO_PREFIX) & after.startswith("@"),
    }
    return {name: feature.cast("double") for name, feature in features.items()}
