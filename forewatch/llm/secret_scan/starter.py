"""Synthetic training data to use until a team has labelled its own findings.

All values are generated from hashes of row numbers. None is or ever was a real credential.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from forewatch.llm.secret_scan.features import DICTIONARY, BENIGN_WORDS
from forewatch.llm.support.expressions import constant

_CREDENTIAL_NAMES = (
    *(
        "password",
        "PASSWORD",
        "passwd",
        "db_pass",
        "pwd",
        "secret",
        "client_secret",
        "token",
    ),
    *(
        "TOKEN",
        "auth_token",
        "accessToken",
        "api_key",
        "apiKey",
        "SECRET_KEY",
        "credentials",
    ),
)
_NEUTRAL_NAMES = (
    "name",
    "url",
    "title",
    "path",
    "host",
    "type",
    "class",
    "src",
    "label",
    "value",
)
_KEY_PREFIXES = ("ghp_", "glpat-", "xoxb-", "sk_live_", "sk-", "AIza", "eyJ")
_ASSIGNMENT_OPERATORS = ("=", " = ", ": ", '="', ' = "', '": "', " = '", " ", " => ")
_SETTING_NAMES = (
    "password",
    "PASSWORD",
    "db_pass",
    "pwd",
    "client_secret",
    "api_key",
    "authToken",
)
_SETTING_OPERATORS = ("=", '="', ' = "', '": "', " = '")
_AMBIGUOUS_NAMES = ("pass", "key", "token", "secret", "password", "credentials")
# Paths grouped by increasing risk level: sample data and digests, general files, config files.
_PATHS = (
    ("docs/a.md", "deps.lock", "tests/fixture.json"),
    ("", "", "src/app.py", "notes.txt"),
    (".env", "config/app.yml", "deploy/credentials"),
)

# (context, value type) pairs, referring to the keys of `_context_prefixes` and `_values`.
_SECRET_CASES = (
    *(("anywhere", kind) for kind in ("access_key", "service_key", "private_key")),
    *(("named", kind) for kind in ("short_hex", "long_hex", "base64", "uuid")),
    *(("named", kind) for kind in ("password", "punctuated")),
    ("in_url", "password"),
    ("in_header", "base64"),
)
_SECRET_CASES_OUTSIDE_SAMPLES = (("set", "word"), ("set", "phrase"))
_SECRET_CASES_IN_CONFIG = (
    *(("in_prose", kind) for kind in ("word", "phrase")),
    *(("alone", kind) for kind in ("long_hex", "base64")),
)
_HARD_NEGATIVE_CASES = (
    *(("otherwise_named", kind) for kind in ("long_hex", "base64", "word")),
    *(("unnamed", kind) for kind in ("short_hex", "uuid", "serial", "number", "file")),
    *(("anywhere", kind) for kind in ("snake_case", "camel_case", "masked_key")),
    *(("named", kind) for kind in ("variable", "expression", "mask", "instruction")),
    ("in_url", "variable"),
)
# Cases in group n are labelled as secrets when the path's risk level (index in `_PATHS`) is >= n.
_CASE_GROUPS = (
    _SECRET_CASES,
    _SECRET_CASES_OUTSIDE_SAMPLES,
    _SECRET_CASES_IN_CONFIG,
    _HARD_NEGATIVE_CASES,
)


def starter_findings(spark: SparkSession, rows_per_kind: int = 300) -> DataFrame:
    """Generate synthetic credentials and hard negatives in the schema `fit_secret_forest` expects.

    Ambiguous cases (plain words, and random strings with no preceding keyword) are labelled by path.
    """
    parts_df = spark.range(rows_per_kind, numPartitions=1).withColumns(
        _random_value_parts()
    )
    parts_df = parts_df.withColumns(_context_prefixes() | _values())
    examples = [
        F.struct(
            F.col(context).alias("before"),
            F.col(kind).alias("value"),
            (F.col("risk") >= min_risk).alias("is_secret"),
        )
        for min_risk, cases in enumerate(_CASE_GROUPS)
        for context, kind in cases
    ]
    examples_df = parts_df.select("id", "risk", F.inline(F.array(*examples)))
    quote = F.regexp_extract("before", "[\"']$", 0)
    terminator = F.when(examples_df.before.contains("://"), "@").otherwise(quote)
    after = F.concat_ws(" ", terminator, _random_choice(1, DICTIONARY)).alias("after")
    path = F.array(*(_random_choice(2, paths) for paths in _PATHS))[
        F.col("risk")
    ].alias("path")
    return examples_df.select("value", "before", after, path, "is_secret")


def _random_value_parts() -> dict[str, Column]:
    digest = F.sha2(F.col("id").cast("string"), 512)
    return {
        "hex": F.when(_number(3, 0, 3) == 0, F.upper(digest)).otherwise(digest),
        "encoded": F.regexp_replace(F.base64(F.unhex(digest)), r"[\s=]", ""),
        "words": F.array(*(_random_choice(seed, DICTIONARY) for seed in (4, 5, 6))),
        "prose": F.concat_ws(
            " ", _random_choice(7, DICTIONARY), _random_choice(8, DICTIONARY), F.lit("")
        ),
        "sign": _random_choice(9, _ASSIGNMENT_OPERATORS),
        "credential_name": _random_choice(10, _CREDENTIAL_NAMES),
        "other_name": _random_choice(11, (*BENIGN_WORDS, *_NEUTRAL_NAMES)),
        "key_prefix": _random_choice(12, _KEY_PREFIXES),
        "risk": _number(19, 0, len(_PATHS) - 1),
    }


def _context_prefixes() -> dict[str, Column]:
    """Return the text that precedes a value, keyed by context name."""
    credential_prefix, other_prefix = (
        F.concat("prose", name, "sign") for name in ("credential_name", "other_name")
    )
    return {
        "named": credential_prefix,
        "otherwise_named": other_prefix,
        "alone": F.col("prose"),
        "set": F.concat(
            "prose",
            _random_choice(20, _SETTING_NAMES),
            _random_choice(21, _SETTING_OPERATORS),
        ),
        "in_prose": F.concat(
            "prose",
            _random_choice(22, _AMBIGUOUS_NAMES),
            _random_choice(23, (": ", " = ")),
        ),
        "unnamed": F.array("prose", other_prefix, other_prefix)[_number(13, 0, 2)],
        "anywhere": F.array("prose", other_prefix, credential_prefix)[
            _number(14, 0, 2)
        ],
        "in_url": F.format_string("%spostgres://%s:", "prose", F.col("words")[0]),
        "in_header": F.lit("Authorization: Bearer "),
    }


def _values() -> dict[str, Column]:
    words = F.col("words")
    snake_case = F.concat_ws("_", "words")
    alphanumeric = F.translate("encoded", "+/", "Qz")
    digits = F.regexp_replace("hex", r"\D", "")
    mask = F.repeat(_random_choice(15, ("x", "X", "0", "*", ".")), _number(16, 8, 40))
    letters = F.translate(F.lower("hex"), "0123456789abcdef", "aeiouaeotnsrldmh")
    word = F.when(_number(24, 0, 1) == 0, F.initcap(letters)).otherwise(letters)
    phrase = F.regexp_replace(word, "^(.{5})(.{3})(.{7}).*", "$1 $2 $3")
    separator = _random_choice(25, ("&", ";", ",", "=", " ", "@"))
    return {
        "access_key": F.concat(F.lit("AKIA"), F.upper(_cut(alphanumeric, 16, 16))),
        "service_key": F.concat("key_prefix", _cut(alphanumeric, 20, 80)),
        "private_key": F.concat(
            F.lit("-----BEGIN PRIVATE KEY-----\n"), F.repeat("encoded", 6)
        ),
        "short_hex": _cut("hex", 10, 24),
        "long_hex": _cut("hex", 24, 64),
        "base64": _cut("encoded", 12, 80),
        "password": F.concat(
            _cut(alphanumeric, 6, 14),
            _random_choice(17, ("", "!", "#", "$7", "%%", "*!*")),
        ),
        "punctuated": F.overlay(
            _cut(alphanumeric, 8, 20), separator, _number(26, 2, 7)
        ),
        "word": F.concat(_cut(word, 6, 13), _random_choice(27, ("", "", "", ".", "!"))),
        "phrase": phrase,
        "instruction": F.concat_ws(" ", F.slice(words, 1, _number(28, 1, 3))),
        "uuid": F.regexp_replace(
            "hex", "^(.{8})(.{4})(.{4})(.{4})(.{12}).*", "$1-$2-$3-$4-$5"
        ),
        "serial": F.upper(_cut(alphanumeric, 8, 24)),
        "number": _cut(digits, 8, 24),
        "file": F.concat(F.concat_ws("/", words), _cut(digits, 1, 4)),
        "snake_case": F.concat(snake_case, _cut(digits, 0, 2)),
        "camel_case": F.replace(F.initcap(F.concat_ws(" ", words)), F.lit(" ")),
        "variable": F.format_string("${%s}", F.upper(snake_case)),
        "expression": F.concat(
            words[0], _random_choice(18, ("", ".", "-", "(")), words[1]
        ),
        "mask": mask,
        "masked_key": F.concat("key_prefix", mask),
    }


def _number(seed: int, low: int, high: int) -> Column:
    return F.pmod(F.hash("id", F.lit(seed)), F.lit(high - low + 1)) + low


def _random_choice(seed: int, choices: Sequence[str]) -> Column:
    return constant(choices, "array<string>")[_number(seed, 0, len(choices) - 1)]


def _cut(text: Column | str, min_length: int, max_length: int) -> Column:
    return F.left(text, _number(100 + max_length, min_length, max_length))
