"""Run settings, with one frozen dataclass per section of the YAML file.

``configs/full.yaml`` lists every key with its default.
"""

from __future__ import annotations

import os
import re
from collections.abc import Mapping
from dataclasses import dataclass, field, is_dataclass
from pathlib import Path
from types import UnionType
from typing import Any, get_args, get_origin, get_type_hints

import yaml

from panelcast.panel import Panel

_TIME_UNITS = {"h": "hours", "min": "minutes", "s": "seconds", "ms": "milliseconds"}
_PERIOD_PATTERN = re.compile(rf"([1-9][0-9]*)?(H|{'|'.join(_TIME_UNITS)})")


def _require_positive(section: str, **values: int) -> None:
    for name, value in values.items():
        if value < 1:
            raise ValueError(f"{section}.{name} must be at least 1, not {value}")


@dataclass(frozen=True)
class DataSpec:
    """Input table paths, relative to the data directory, and column roles."""

    train_path: str = "daily_sales.parquet"
    test_path: str = "future_days.parquet"
    oil_path: str = "oil_prices.parquet"
    hol_path: str = "holiday_events.parquet"
    trans_path: str = "store_transactions.parquet"
    lines_path: str = "csv_lines.parquet"
    quoted_line_breaks: bool = False
    feed_path: str = "sales_feed.parquet"
    predictions_path: str = "member_predictions.parquet"
    old_logs_path: str = "run_log_files.parquet"
    old_logs_sep: str = ","
    runs_path: str = "run_records.parquet"
    trials_path: str = "tuning_trials.parquet"
    store_forecasts_path: str = "store_forecasts.parquet"
    family_forecasts_path: str = "family_forecasts.parquet"
    id_cols: tuple[str, ...] = Panel.keys
    date_col: str = Panel.date
    target_col: str = Panel.target
    row_id_col: str = Panel.row_id
    store_col: str = Panel.store
    family_col: str = Panel.family
    promotion_col: str = Panel.promotion
    freq: str = "D"
    holdout_days: int = 28
    bucketed_table: str | None = None
    buckets: int | None = None

    def __post_init__(self) -> None:
        if self.freq != "D":
            raise ValueError(
                f"data must be daily (freq 'D'), not {self.freq!r}; finer series go under events"
            )
        _require_positive("data", holdout_days=self.holdout_days)


@dataclass(frozen=True)
class GroupSpec:
    """Rolling statistics of the target's daily mean within a group of series."""

    group_by: tuple[str, ...]
    windows: tuple[int, ...] = ()
    stats: tuple[str, ...] = ("mean",)


@dataclass(frozen=True)
class FeatureSpec:
    """Features to build. ``table_path`` points to a precomputed training table to use instead.

    Features in ``exclude`` are dropped last, so excluding them does not change which rows are kept.
    """

    lags: tuple[int, ...] = (1, 7, 14, 28, 56, 84)
    rolling_windows: tuple[int, ...] = (7, 28, 56)
    rolling_stats: tuple[str, ...] = ("mean", "std")
    group_aggregates: tuple[GroupSpec, ...] = (
        GroupSpec(("store_nbr",), (7, 28), ("mean",)),
        GroupSpec(("store_nbr", "family"), (7, 28), ("mean", "std")),
    )
    add_calendar: bool = True
    calendar_extras: bool = True
    add_recent_levels: bool = True
    add_interactions: bool = True
    use_onpromotion: bool = True
    use_oil: bool = True
    use_transactions: bool = True
    use_holidays: bool = True
    prepost_holiday: tuple[int, ...] = (1,)
    swap_prepost_holiday: bool = False
    exclude: tuple[str, ...] = ()
    table_path: str | None = None


@dataclass(frozen=True)
class TransactionsSpec:
    """Column roles and windows for treating the transactions table as a separate panel."""

    id_cols: tuple[str, ...] = (Panel.store,)
    date_col: str = Panel.date
    target_col: str = "transactions"
    lags: tuple[int, ...] = (1, 7, 28)
    rolling_windows: tuple[int, ...] = (7, 28)


@dataclass(frozen=True)
class EventsSpec:
    """A panel finer than days, whose series may be of any length.

    ``freq`` is a period such as 'h', '15min' or '30s', within which each series is averaged. At
    'us', the precision of timestamps, every row stays a row. The values of the ``covariate``
    series, named by its keys, are shared with all others; an empty list names none.
    """

    path: str = "events.parquet"
    id_cols: tuple[str, ...] = ("event_type",)
    date_col: str = "ts"
    target_col: str = "value"
    row_id_col: str = "event_id"
    freq: str = "us"
    covariate: tuple[Any, ...] = ("purchase",)

    def __post_init__(self) -> None:
        if self.freq != "us" and not _PERIOD_PATTERN.fullmatch(self.freq):
            raise ValueError(
                f"events.freq must be finer than days, like 'h', not {self.freq!r}"
            )
        if self.covariate and len(self.covariate) != len(self.id_cols):
            raise ValueError(
                "events.covariate needs one value for each of events.id_cols"
            )

    @property
    def panel(self) -> Panel:
        """The column roles."""
        return Panel(self.id_cols, self.date_col, self.target_col, self.row_id_col)

    @property
    def period(self) -> str | None:
        """``freq`` as a Spark interval, or None if resampling is disabled."""
        match = _PERIOD_PATTERN.fullmatch(self.freq)
        return match and f"{match[1] or 1} {_TIME_UNITS[match[2].lower()]}"


@dataclass(frozen=True)
class ModelSpec:
    """The model kind and hyperparameter overrides for its preset.

    In increasing precedence: the preset, ``params_<kind>``, the kind's JSON file in ``params_paths``,
    and ``params`` (for ``kind`` only). ``params_path`` is shorthand for ``params_paths[kind]``.
    """

    kind: str = "lgbm"
    params: Mapping[str, Any] = field(default_factory=dict)
    params_path: str | None = None
    params_xgb: Mapping[str, Any] = field(default_factory=dict)
    params_lgbm: Mapping[str, Any] = field(default_factory=dict)
    params_cat: Mapping[str, Any] = field(default_factory=dict)
    params_paths: Mapping[str, str] = field(default_factory=dict)
    parallel_fits: int = 4

    def __post_init__(self) -> None:
        _require_positive("model", parallel_fits=self.parallel_fits)


@dataclass(frozen=True)
class BlendSpec:
    """Ensemble members, their blend weights and their model paths.

    If ``enabled`` is false, only the ``model.kind`` model is used.
    """

    enabled: bool = True
    members: tuple[str, ...] = ("xgb", "lgbm")
    weights: tuple[float, ...] = (0.65, 0.35)
    model_paths: Mapping[str, str] = field(default_factory=dict)


@dataclass(frozen=True)
class ForecastSpec:
    """The multi-step forecasting strategy for a configured run.

    'single_pass' scores the blend once with unknown lags as 0, 'recursive' feeds forecasts back as
    lags, 'direct' uses only lags known across the whole horizon, and 'full_horizon' blends members
    trained to predict several weeks ahead.
    """

    strategy: str = "single_pass"

    def __post_init__(self) -> None:
        if self.strategy not in ("single_pass", "recursive", "direct", "full_horizon"):
            raise ValueError(f"unknown forecast.strategy {self.strategy!r}")


@dataclass(frozen=True)
class BacktestSpec:
    """Rolling backtest settings: number of folds, and the step and validation horizon in days."""

    splits: int = 4
    step: int = 7
    horizon: int = 7

    def __post_init__(self) -> None:
        _require_positive(
            "cv", splits=self.splits, step=self.step, horizon=self.horizon
        )


@dataclass(frozen=True)
class Range:
    """An inclusive range from ``low`` to ``high``; continuous if ``step`` is not set."""

    low: float
    high: float
    step: float | None = None

    def __post_init__(self) -> None:
        if self.low > self.high or (self.step is not None and self.step <= 0):
            raise ValueError(f"{self} holds no values")


@dataclass(frozen=True)
class SearchSpace:
    """Hyperparameter ranges. The three regularization penalties are tuned only if given a range."""

    n_estimators: Range = Range(400, 1200, 100)
    max_depth: Range = Range(3, 10, 1)
    learning_rate: Range = Range(0.01, 0.15, 0.01)
    min_child_weight: Range = Range(1.0, 10.0)
    subsample: Range = Range(0.6, 1.0)
    colsample_bytree: Range = Range(0.6, 1.0)
    min_split_gain: Range | None = None
    reg_alpha: Range | None = None
    reg_lambda: Range | None = None

    @property
    def ranges(self) -> dict[str, Range]:
        """The search ranges, keyed by parameter name."""
        return {
            name: param_range for name, param_range in vars(self).items() if param_range
        }


@dataclass(frozen=True)
class TuningSpec:
    """Tuning study settings. Sampling is random until ``warmup_trials`` trials have finished."""

    study_name: str = "smape"
    storage: str = "studies"
    n_trials: int = 30
    warmup_trials: int = 10
    tuners: int = 2
    tuner: int | None = None
    seed: int = 42
    space: SearchSpace = SearchSpace()

    def __post_init__(self) -> None:
        _require_positive("tuning", n_trials=self.n_trials, tuners=self.tuners)
        if self.tuner not in (None, *range(self.tuners)):
            raise ValueError(
                f"tuning.tuner must be from 0 to {self.tuners - 1}, not {self.tuner}"
            )


@dataclass(frozen=True)
class LogSpec:
    """The experiment log path and the labels added to every record."""

    path: str = "experiment_log"
    project: str = "panelcast"
    git: str | None = None
    notes: str | None = None


@dataclass(frozen=True)
class StreamSpec:
    """Streaming settings: the number of files per micro-batch."""

    files_per_batch: int = 1000

    def __post_init__(self) -> None:
        _require_positive("stream", files_per_batch=self.files_per_batch)


@dataclass(frozen=True)
class Settings:
    """Top-level job configuration.

    Relative output paths resolve against ``output_dir``; if unset, each run gets a new directory
    under ``spark.checkpoint.dir``. With ``strict``, data validation jobs fail instead of reporting.
    """

    data: DataSpec = DataSpec()
    features: FeatureSpec = FeatureSpec()
    transactions: TransactionsSpec = TransactionsSpec()
    events: EventsSpec = EventsSpec()
    model: ModelSpec = ModelSpec()
    blend: BlendSpec = BlendSpec()
    forecast: ForecastSpec = ForecastSpec()
    cv: BacktestSpec = BacktestSpec()
    tuning: TuningSpec = TuningSpec()
    log: LogSpec = LogSpec()
    stream: StreamSpec = StreamSpec()
    output_dir: str | None = None
    strict: bool = False

    @classmethod
    def from_dict(cls, values: Mapping[str, Any] | None) -> Settings:
        """Build settings from nested dicts. Missing keys use their defaults; unknown keys raise."""
        return _convert_to_type(cls, values, "settings")

    @property
    def panel(self) -> Panel:
        """The column roles."""
        return Panel(
            keys=self.data.id_cols,
            date=self.data.date_col,
            target=self.data.target_col,
            row_id=self.data.row_id_col,
            store=self.data.store_col,
            family=self.data.family_col,
            promotion=self.data.promotion_col,
        )


SettingsSource = Settings | str | os.PathLike | None


def load_settings(source: SettingsSource = None) -> Settings:
    """Load a YAML or JSON file, return a ``Settings`` instance as is, or use defaults for None."""
    if isinstance(source, Settings | None):
        return source or Settings()
    return Settings.from_dict(yaml.safe_load(Path(source).read_text(encoding="utf-8")))


def _convert_to_type(target_type: Any, value: Any, key_path: str) -> Any:
    """Convert parsed YAML to the dataclass or tuple declared by ``target_type``."""
    if get_origin(target_type) is UnionType and value is not None:
        target_type = get_args(target_type)[0]
    if is_dataclass(target_type):
        hints = get_type_hints(target_type)
        values = value or {}
        if unknown := sorted(set(values) - set(hints)):
            raise ValueError(f"unknown keys in {key_path}: {', '.join(unknown)}")
        return target_type(
            **{
                key: _convert_to_type(hints[key], values[key], f"{key_path}.{key}")
                for key in values
            }
        )
    if get_origin(target_type) is tuple:
        if not isinstance(value, list | tuple | None):
            raise ValueError(f"{key_path} must be a list, not {value!r}")
        return tuple(
            _convert_to_type(get_args(target_type)[0], item, key_path)
            for item in value or ()
        )
    if get_origin(target_type) is Mapping:
        return dict(value or {})
    return value
