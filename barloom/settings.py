"""Library configuration: default settings and overrides loaded from a TOML file."""

from __future__ import annotations

import tomllib
from dataclasses import dataclass, fields, is_dataclass, replace
from datetime import date
from pathlib import Path

DEFAULT_BENCHMARK = "MKTWIDE"


@dataclass(frozen=True)
class PathSettings:
    """Storage locations, as paths or file system URIs. They must be accessible from every cluster node."""

    inputs: str = "data/inputs"
    warehouse: str = "data/warehouse"
    digests: str = "data/digests"


@dataclass(frozen=True)
class RemoteSettings:
    """Concurrency and retry settings for calls to an external service."""

    concurrent_calls: int = 8
    attempts: int = 3
    retry_delay_seconds: float = 2.0


@dataclass(frozen=True)
class LoadSettings:
    """Ingestion settings.

    ``client`` and ``describer`` each name a ``module:function`` that calls the provider. If unset, responses are
    read from a table instead.
    """

    source: str = "main_feed"
    default_start: date = date(2020, 1, 1)
    local_overlay: bool = True
    client: str = ""
    describer: str = ""
    calls: RemoteSettings = RemoteSettings()


@dataclass(frozen=True)
class SignalSettings:
    """Signal parameters. All lengths are measured in bars, not calendar days."""

    horizons: tuple[int, ...] = (5, 21, 63, 252)
    fast_ma: int = 50
    slow_ma: int = 200
    rsi_period: int = 14
    zscore_window: int = 20
    volatility_window: int = 20
    volatility_percentile_window: int = 252
    volume_window: int = 20
    volume_spike_multiple: float = 2.0
    default_benchmark: str = DEFAULT_BENCHMARK

    def __post_init__(self) -> None:
        if not {5, 21, 63} <= set(self.horizons):
            raise ValueError(
                "horizons must include 5, 21 and 63: marts and digests are built on them"
            )
        if min(self._lengths) < 2:
            raise ValueError("horizons and windows must span at least two bars")

    @property
    def _lengths(self) -> tuple[int, ...]:
        return (
            *self.horizons,
            self.fast_ma,
            self.slow_ma,
            self.rsi_period,
            self.zscore_window,
            self.volatility_window,
            self.volatility_percentile_window,
            self.volume_window,
        )

    @property
    def warmup_bars(self) -> int:
        """Number of prior bars required by the signal with the longest lookback."""
        return max(
            *self._lengths,
            self.volatility_window + self.volatility_percentile_window - 1,
        )


@dataclass(frozen=True)
class MartSettings:
    """Data mart settings.

    ``ticker_buckets`` is the number of buckets per month in staging and streaming tables, fixed at their first write.
    """

    lookback_days: int = 7
    ticker_buckets: int = 2


@dataclass(frozen=True)
class QualitySettings:
    max_gap_days: int = 5
    warn_after_hours: float = 24.0
    error_after_hours: float = 72.0


@dataclass(frozen=True)
class DigestSettings:
    """Flag thresholds and report sizes. ``narrator`` names a ``module:function`` that calls a model."""

    zscore_threshold: float = 1.5
    momentum_rank_extreme: float = 0.9
    vol_percentile_threshold: float = 0.9
    relative_return_threshold: float = 0.05
    max_tickers: int = 15
    headlines_per_ticker: int = 5
    narrator: str = ""
    calls: RemoteSettings = RemoteSettings()


@dataclass(frozen=True)
class RunSettings:
    """Failure handling and retries. If ``strict`` is false, partial loads and failed checks only produce warnings."""

    strict: bool = True
    retries: int = 2
    retry_delay_seconds: float = 120.0
    max_retry_delay_seconds: float = 1200.0


@dataclass(frozen=True)
class Settings:
    paths: PathSettings = PathSettings()
    load: LoadSettings = LoadSettings()
    signals: SignalSettings = SignalSettings()
    marts: MartSettings = MartSettings()
    quality: QualitySettings = QualitySettings()
    digest: DigestSettings = DigestSettings()
    run: RunSettings = RunSettings()

    @classmethod
    def from_toml(cls, path: str | Path) -> Settings:
        """Load settings from a TOML file. Omitted keys use their defaults; unknown keys and wrong types are rejected."""
        return _apply_overrides(
            cls(), tomllib.loads(Path(path).read_text(encoding="utf-8"))
        )


def _apply_overrides(section, overrides: dict):
    field_names = {field.name for field in fields(section)}
    changes = {}
    for name, value in overrides.items():
        if name not in field_names:
            raise ValueError(
                f"unknown setting {name!r}; expected one of {sorted(field_names)}"
            )
        default = getattr(section, name)
        if isinstance(value, dict) and is_dataclass(default):
            value = _apply_overrides(default, value)
        elif isinstance(value, list):
            value = tuple(value)
        elif type(value) is int and isinstance(default, float):
            value = float(value)
        if type(value) is not type(default):
            raise ValueError(
                f"setting {name!r} must be of type {type(default).__name__}"
            )
        changes[name] = value
    return replace(section, **changes)
