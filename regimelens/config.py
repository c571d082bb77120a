"""Score parameters, labels and bucket rules."""

from __future__ import annotations

from dataclasses import dataclass

# Regime labels, as written to the regime table.
RISK_ON = "RISK_ON"
NEUTRAL = "NEUTRAL"
RISK_OFF = "RISK_OFF"

# Report buckets and the asset classes that map to them; every other class,
# and every symbol outside the universe, falls in the fx bucket.
BUCKET_RISK_ON = "risk_on"
BUCKET_RISK_OFF = "risk_off"
BUCKET_FX = "fx"
RISK_ON_CLASSES = ("equity_us", "equity_eu")
RISK_OFF_CLASSES = ("bonds", "gold")
BUCKETS = (BUCKET_RISK_ON, BUCKET_RISK_OFF, BUCKET_FX)

# Provider tag written into published quote messages.
DEFAULT_PROVIDER = "primary"

# Reject reasons for universe entries, in the order they are tested.
ASSET_REJECT_REASONS = ("duplicate_name", "bad_orientation", "bad_weight")


@dataclass(frozen=True)
class ScoreParams:
    """Window sizes (in quotes, excluding the current one) and label thresholds.

    ``vol_window=15`` means the volatility frame holds the current quote and
    the 15 before it; ``z_window=60`` likewise gives a 61-quote frame.
    """

    z_window: int = 60
    vol_window: int = 15
    hi_threshold: float = 0.5
    lo_threshold: float = -0.5

    @property
    def lookback_minutes(self) -> int:
        """Minutes of quotes an incremental feature run reads before its mark."""
        return self.z_window + 5


DEFAULT_PARAMS = ScoreParams()

# Rows per block when a symbol's series is split for the rolling windows.
# A symbol with more quotes than this is processed by several tasks, each
# block carrying the preceding quotes its frames need.
DEFAULT_BLOCK_ROWS = 1_000_000

# Largest dimension (row count) that is broadcast to every task.
BROADCAST_MAX_ROWS = 200_000
