"""Restartable batch jobs: each reads its sources, applies operators and writes the results."""
