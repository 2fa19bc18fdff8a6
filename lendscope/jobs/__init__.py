"""Batch jobs. Each reads its sources, applies the operators, and is safe to rerun after an interruption."""
