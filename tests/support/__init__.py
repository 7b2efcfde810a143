"""Test data builders and naive reference implementations for validating the library."""
