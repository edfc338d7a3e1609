"""Tests for Keyloom."""
