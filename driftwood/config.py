"""Fixed vocabularies, the feature specification and tunable defaults.

Everything that must agree between the batch backfill, the stream processor,
the registry and training lives here, so one change reaches all of them.
"""

from __future__ import annotations

from dataclasses import dataclass, field

# Accepted values of the three enumerated event fields (exact, case-sensitive).
EVENT_TYPES = ("click", "purchase", "view", "search", "add_to_cart")
PLATFORMS = ("web", "mobile", "tablet")
REGIONS = ("us-east", "us-west", "eu-west", "ap-south")

# The eleven fields of an event, in schema order.
EVENT_FIELDS = (
    "event_id", "event_type", "user_id", "item_id", "category", "price",
    "quantity", "session_id", "timestamp", "platform", "region",
)

# Fields that must be present for an event to be valid, in the order their
# errors are reported.
REQUIRED_FIELDS = ("event_type", "user_id", "item_id", "category", "session_id", "timestamp", "platform", "region")

# Trailing windows (name, length in seconds), outer loop of feature names.
WINDOWS = (("1min", 60), ("5min", 300), ("1hr", 3600))

# Statistics per window, inner loop of feature names.
STATS = (
    "event_count", "purchase_count", "click_count", "view_count", "avg_price",
    "max_price", "total_spend", "unique_items", "unique_categories",
)

# Statistics stored as whole numbers; the rest are money (doubles).
COUNT_STATS = ("event_count", "purchase_count", "click_count", "view_count", "unique_items", "unique_categories")

# The metadata keys that lead every feature vector.
METADATA_KEYS = ("entity_id", "event_id", "timestamp", "event_type", "feature_version")

FEATURE_VERSION = "v1"
EMBEDDING_DIM = 384


def feature_names(windows=WINDOWS, stats=STATS) -> list[str]:
    """The 27 training features: windows outer, statistics inner."""
    return [f"{stat}_{name}" for name, _ in windows for stat in stats]


TRAINING_FEATURES = tuple(feature_names())


def is_count_feature(name: str) -> bool:
    return any(name.startswith(stat + "_") for stat in COUNT_STATS)


@dataclass(frozen=True)
class Settings:
    """Operational thresholds; each job takes these as arguments."""

    online_ttl_seconds: int = 3600
    drift_window_minutes: int = 60
    drift_interval_minutes: int = 5
    psi_bins: int = 10
    psi_epsilon: float = 1e-6
    psi_moderate: float = 0.1
    psi_severe: float = 0.2
    ks_alpha: float = 0.05
    min_drift_samples: int = 30
    min_retrain_samples: int = 1000
    promotion_floor: float = 0.75
    batch_lookup_cap: int = 500
    watermark_delay: str = "10 minutes"
    snapshot_bins: int = 20
    # Gradient boosting settings of the event-type classifier.
    gbt_rounds: int = 100
    gbt_depth: int = 4
    gbt_step: float = 0.1
    gbt_subsample: float = 0.8
    seed: int = 42
    extra: dict = field(default_factory=dict)


DEFAULTS = Settings()
