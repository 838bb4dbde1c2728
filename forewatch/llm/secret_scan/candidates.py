"""Regex for candidate credentials. It favours recall; the classifier filters false positives."""

_KEY_CHARACTER = "[A-Za-z0-9_+/-]"

# A private key consists of a BEGIN marker, optional headers, base64 lines and an optional END
# marker. Lines may be separated by literal or escaped newlines and by source code quoting.
_PEM_SEPARATOR = r"""(?:[\s"',>#*]|\\++[rn]?|[+/]{1,3}(?=[\s"'])|<br ?/?>)*+"""
_PEM_HEADER = r"(?:(?:Proc-Type|DEK-Info): [^\s\\]++|[A-Z][A-Za-z-]{1,30}: [^\r\n\\]*+)"
_PRIVATE_KEY = (
    "-----BEGIN [A-Z0-9 ]{0,24}PRIVATE KEY(?: BLOCK)?-----"
    f"(?:{_PEM_SEPARATOR}{_PEM_HEADER})*+"
    f"(?:{_PEM_SEPARATOR}[A-Za-z0-9+/]{{20,}}+={{0,2}})++"
    f"(?:(?:{_PEM_SEPARATOR}[A-Za-z0-9+/=.]++)*+{_PEM_SEPARATOR}-----END [A-Z0-9 ]{{0,41}}-----"
    r"|\s++[A-Za-z0-9+/]{2,19}+={1,2}(?!\S))?"
)
_JWT = r"eyJ[\w-]{8,}+\.[\w-]++\.[\w-]*+"
_URL_PASSWORD = r"""(?<=://[^\s/:]{0,64}:)[^\s/"']{6,}(?=@)"""
_LONG_RUN = f"(?=[a-z_+/-]*+[A-Z0-9]){_KEY_CHARACTER}{{16,}}+(?:={{1,2}}(?![\\w\"']))?"

# Lookbehinds must have bounded length, so leading whitespace is matched and stripped afterwards.
VALUE_PREFIX_PATTERN = r"""[ \t]*+["']?"""
_AFTER_ASSIGNMENT = r"(?<=[:=]|=>)(?![=>])(?![ \t]*+\S{0,8}?-----BEGIN )"
_AFTER_CREDENTIAL = (
    "(?<=(?i:auth|credentials?|key|pass|passphrase|passwd|password|pwd|secret|token)"
    r"""["']?[ \t]{0,40}(?::|={1,3}|=>|:=))"""
)
# A quoted value assigned to a credential name extends to its closing quote. An unquoted value
# stops at a separator only if the separator ends the word or is followed by another assignment.
_QUOTED_VALUE = "|".join(
    rf"{q}(?![,;)+]?\s)(?:[^{q}\\\r\n]|\\.){{6,}}+(?={q})" for q in "\"'"
)
_UNQUOTED_VALUE = (
    r"""(?!//)(?:[^\s"',;&]|[,;&]++(?![\w-]++(?: [A-Z]\w*+)?[=:])(?=[^\s"'])){6,}+"""
)
# Other values stop at the first separator so that credentials embedded in them are still matched.
_OTHER_VALUE = r"""(?!//|\w++://)[^\s"',;&=]{6,}+={0,2}"""

CANDIDATE_PATTERN = (
    f"{_PRIVATE_KEY}|(?<!{_KEY_CHARACTER})(?:"
    f"{_AFTER_ASSIGNMENT}(?:{_URL_PASSWORD}"
    f"|{_AFTER_CREDENTIAL}(?:[ \\t]*+(?:{_QUOTED_VALUE})|{VALUE_PREFIX_PATTERN}{_UNQUOTED_VALUE})"
    f"|{VALUE_PREFIX_PATTERN}(?:{_JWT}|{_OTHER_VALUE}))"
    f"|(?=\\S{{16}})(?:{_JWT}|{_LONG_RUN}))"
)
