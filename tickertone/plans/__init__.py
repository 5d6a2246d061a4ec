"""Batch jobs: each reads its inputs, runs the operators, validates the result and writes it."""
