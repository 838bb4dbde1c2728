"""Class-based bigram language model (Brown et al., 1992) and perplexity scoring."""

from forewatch.llm.class_lm.model import ClassModel, fit_class_model
from forewatch.llm.class_lm.scoring import score_texts

__all__ = ["ClassModel", "fit_class_model", "score_texts"]
