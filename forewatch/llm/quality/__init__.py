"""Classify text quality with a short, interpretable decision list learned from labels."""

from forewatch.llm.quality.decision_list import DecisionList, Rule, learn_decision_list
from forewatch.llm.quality.judging import fit_quality_rules, judge_quality
from forewatch.llm.quality.measures import text_counts

__all__ = [
    "DecisionList",
    "Rule",
    "fit_quality_rules",
    "judge_quality",
    "learn_decision_list",
    "text_counts",
]
