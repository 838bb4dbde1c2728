"""Language identification with span detection for mixed-language texts."""

from forewatch.llm.language.model import LanguageModel, fit_languages
from forewatch.llm.language.spans import UNDETERMINED, identify_language

__all__ = ["UNDETERMINED", "LanguageModel", "fit_languages", "identify_language"]
