"""Pad and truncate token id sequences to a fixed model input length."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import array_repeat, concat, greatest, lit, size

PADDING_ID = 0
PADDING_SIDES = ("pre", "post")


@dataclass(frozen=True)
class PaddingConfig:
    """Target sequence length, zero-padding side and truncation side."""

    maxlen: int = 50
    padding: str = "pre"
    truncating: str = "post"

    def __post_init__(self) -> None:
        if self.maxlen < 1:
            raise ValueError(f"maxlen must be positive, not {self.maxlen}")
        for field_name, side in (
            ("padding", self.padding),
            ("truncating", self.truncating),
        ):
            if side not in PADDING_SIDES:
                raise ValueError(f"{field_name} must be 'pre' or 'post', not {side!r}")


def pad_sequence(
    token_ids: Column | str, settings: PaddingConfig = PaddingConfig()
) -> Column:
    """Pad or truncate a sequence to exactly ``maxlen`` ids, preserving token order."""
    excess_length = size(token_ids) - settings.maxlen
    start = 1 if settings.truncating == "post" else greatest(excess_length, lit(0)) + 1
    truncated_ids = F.slice(token_ids, start, settings.maxlen)
    padding = array_repeat(lit(PADDING_ID), -excess_length)
    return (
        concat(padding, truncated_ids)
        if settings.padding == "pre"
        else concat(truncated_ids, padding)
    )
