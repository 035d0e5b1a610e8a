from datetime import date
from pathlib import Path

import pytest

from barloom.settings import Settings, SignalSettings


def _load_settings(tmp_path: Path, text: str) -> Settings:
    (tmp_path / "settings.toml").write_text(text)
    return Settings.from_toml(tmp_path / "settings.toml")


def test_config_file_overrides_only_specified_settings(tmp_path):
    text = "[signals]\nhorizons = [5, 10, 21, 63]\nvolume_spike_multiple = 3\n[load]\ndefault_start = 2015-01-01"
    settings = _load_settings(tmp_path, text)
    assert settings.signals == SignalSettings(
        horizons=(5, 10, 21, 63), volume_spike_multiple=3.0
    )
    assert settings.load.default_start == date(2015, 1, 1)
    assert settings.digest == Settings().digest


def test_example_config_matches_defaults():
    assert (
        Settings.from_toml(Path(__file__).parents[1] / "settings.example.toml")
        == Settings()
    )


@pytest.mark.parametrize(
    "text",
    [
        "[signal]",
        "signals.fast = 3",
        "signals.fast_ma = '50'",
        "signals.fast_ma = 1",
        "signals.horizons = [5]",
    ],
)
def test_rejects_unknown_keys_wrong_types_and_invalid_values(tmp_path, text):
    with pytest.raises(ValueError):
        _load_settings(tmp_path, text)
