"""Tests for the corpus operators. All texts, labels and addresses are synthetic."""
