"""Tests for the training-data operators. All texts, pages and URLs are synthetic."""
