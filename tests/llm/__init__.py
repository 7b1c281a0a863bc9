"""Tests for the LLM training data preprocessing operators."""
