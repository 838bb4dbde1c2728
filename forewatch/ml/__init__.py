"""Fitting, scoring, calibrating and explaining incident models."""
