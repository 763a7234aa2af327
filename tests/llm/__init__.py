"""Tests for the corpus operators. All texts, URLs and labels built here are synthetic."""
