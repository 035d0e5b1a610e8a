"""Read the ticker universe from a hand-edited YAML file and an optional private ``<name>.local.yaml`` overlay::

groups:
  holdings:
    description: What we own
    tickers: [AAA, BBB]
sector_etf_map:
  AAA: FUND
"""

from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from barloom.schemas import UNIVERSE_BENCHMARKS, UNIVERSE_GROUPS, SchemaError
from barloom.sources.literals import literal_frame


def read_universe_file(spark: SparkSession, path: Path) -> dict[str, DataFrame]:
    """Return the universe group and benchmark tables, keyed by table name.

    ``path`` provides the base layer. An overlay file in the same directory, if present, provides the local layer.
    """
    layers = {"base": _load_yaml(path)}
    if (overlay_path := path.with_suffix(f".local{path.suffix}")).exists():
        layers["local"] = _load_yaml(overlay_path)
    groups, benchmarks = [], []
    for layer, config in layers.items():
        for name, group in (config.get("groups") or {}).items():
            if not isinstance(group, dict) or not isinstance(
                group.get("tickers"), list
            ):
                raise SchemaError(f"the {layer} group {name} needs a list of tickers")
            groups.append(
                {"description": "", **group, "group_name": name, "layer": layer}
            )
        for ticker, benchmark in (config.get("sector_etf_map") or {}).items():
            benchmarks.append(
                {"ticker": ticker, "layer": layer, "benchmark": benchmark}
            )
    return {
        UNIVERSE_GROUPS.name: literal_frame(spark, UNIVERSE_GROUPS.ddl, groups),
        UNIVERSE_BENCHMARKS.name: literal_frame(
            spark, UNIVERSE_BENCHMARKS.ddl, benchmarks
        ),
    }


def _load_yaml(path: Path) -> dict:
    try:
        import yaml
    except ImportError as error:
        raise ImportError(
            "reading a universe file needs PyYAML: install barloom[yaml]"
        ) from error
    # BaseLoader parses all scalars as strings, so tickers such as ON or 0700 are not coerced to booleans or numbers.
    return yaml.load(path.read_text(encoding="utf-8"), yaml.BaseLoader) or {}
