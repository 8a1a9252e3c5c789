"""Vocabularies, weights and windows that define one vertical.

All of them are arguments of the operators; these are the defaults for the
beauty vertical. Phrases are matched as plain substrings of folded text, so
they are listed here already in lowercase.
"""

from __future__ import annotations

from dataclasses import dataclass, field

# Phrases that mark a paid partnership in a video's title or description.
SPONSOR_PHRASES: tuple[str, ...] = (
    "iş birliği",
    "işbirliği",
    "reklam",
    "sponsor",
    "affiliate",
    "indirim kodu",
    "kodum",
    "trendyol link",
    "gratis link",
    "watsons link",
)

# Phrases that mark purchase intent in a video's title or description.
COMMERCE_PHRASES: tuple[str, ...] = (
    "nereden aldım",
    "fiyatı",
    "link",
    "indirim",
    "alınır mı",
    "muadil",
    "gratis",
    "watsons",
    "trendyol",
    "sephora",
)


@dataclass(frozen=True)
class FitWeights:
    """Weights of the four normalised features in the commercial fit score."""

    relative_performance: float = 0.40
    engagement_rate: float = 0.30
    commerce_intent: float = 0.20
    sponsor_signal: float = 0.10


@dataclass(frozen=True)
class Settings:
    """Everything that parameterises a rebuild of the derived tables."""

    sponsor_phrases: tuple[str, ...] = SPONSOR_PHRASES
    commerce_phrases: tuple[str, ...] = COMMERCE_PHRASES
    weights: FitWeights = field(default_factory=FitWeights)
    baseline_days: int = 30
    trend_days: int = 7
    # Hour (UTC) on the day after a snapshot at which the daily rebuild runs.
    rebuild_hour_utc: int = 8
    # Largest brand or topic list that is shipped to every task for matching.
    max_broadcast_terms: int = 5000


DEFAULT_SETTINGS = Settings()
