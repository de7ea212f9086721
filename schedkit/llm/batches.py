"""Small helpers for steps that read texts in Arrow batches."""

from schedkit.operators.batches import by_size

__all__ = ["by_size"]
