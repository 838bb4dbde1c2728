"""Detect credentials in text, using a random forest to filter out false positives."""

from forewatch.llm.secret_scan.forest import SecretForest, fit_secret_forest
from forewatch.llm.secret_scan.scan import review_candidates, scan_secrets
from forewatch.llm.secret_scan.starter import starter_findings

__all__ = [
    "SecretForest",
    "fit_secret_forest",
    "review_candidates",
    "scan_secrets",
    "starter_findings",
]
