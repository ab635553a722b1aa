"""Tests for the library and the weather application."""
