"""Licence notice detection using a positional index of each template's rarest words."""

from forewatch.llm.licenses.index import LicenseIndex, build_license_index
from forewatch.llm.licenses.scan import scan_licenses
from forewatch.llm.licenses.templates import NOTICES, PHRASES, Template

__all__ = [
    "NOTICES",
    "PHRASES",
    "LicenseIndex",
    "Template",
    "build_license_index",
    "scan_licenses",
]
