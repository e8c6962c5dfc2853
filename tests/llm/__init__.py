"""Tests for the corpus operators. All texts, pages and conversations built here are synthetic."""
