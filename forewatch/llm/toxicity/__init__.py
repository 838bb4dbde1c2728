"""Toxic span detection and document scoring with a linear-chain conditional random field."""

from forewatch.llm.toxicity.detector import ToxicityModel, detect_toxicity, fit_toxicity
from forewatch.llm.toxicity.tagger import Tagger, fit_tagger

__all__ = ["Tagger", "ToxicityModel", "detect_toxicity", "fit_tagger", "fit_toxicity"]
