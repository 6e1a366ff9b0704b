"""Column expressions: keyed random draws, planar distance, money and time helpers."""

from cardflow.functions.columns import (
    amount_cents,
    batch_start,
    ieee_greater,
    offset_timestamp,
    planar_distance,
    python_quoted,
    round_cents,
    split_tokens,
)

__all__ = [
    "amount_cents",
    "batch_start",
    "ieee_greater",
    "offset_timestamp",
    "planar_distance",
    "python_quoted",
    "round_cents",
    "split_tokens",
]
