"""Constants and settings shared by all jobs."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass, field

METRICS = ("total", "delivered", "cancelled")
FORECAST_COLUMNS = tuple(f"{metric}_forecast" for metric in METRICS)

INTERVAL_LEVEL = 0.95

# Series key columns. An empty key list means a single network-wide series.
STORE_KEYS = ("store_id",)
STORE_DAY_KEYS = ("store_id", "period")


@dataclass(frozen=True)
class StatusCodes:
    """The exact status values a source uses for delivered and cancelled orders."""

    delivered: str
    cancelled: str

    def by_metric(self) -> dict[str, str]:
        return {"delivered": self.delivered, "cancelled": self.cancelled}


# Status values used in the order table and in store-reported summaries.
ORDER_STATUS_CODES = StatusCodes(delivered="ENTREGADO", cancelled="CANCELADO")
SUMMARY_STATUS_CODES = StatusCodes(delivered="Entregado", cancelled="Cancelado")

# Headers of the date, status and quantity columns in summary workbooks and text files.
SUMMARY_HEADERS = ("Fecha", "Estado", "CantidadPedidos")

# Forecast column names that downstream consumers expect in spreadsheets and in the database.
SHEET_COLUMN_NAMES = {
    "period": "Fecha",
    "total_forecast": "TotalPredicho",
    "delivered_forecast": "EntregadosPredicho",
    "cancelled_forecast": "CanceladosPredicho",
    "generated_at": "FechaGeneracion",
}
DATABASE_COLUMN_NAMES = {
    "period": "fecha",
    "total_forecast": "total_predicho",
    "delivered_forecast": "entregados_predicho",
    "cancelled_forecast": "cancelados_predicho",
    "generated_at": "fecha_generacion",
}


@dataclass(frozen=True)
class OrderMapping:
    """Mapping from a source order table to the columns and status codes needed for forecasting.

    ``keys`` maps each series key column in the source to its name in the forecast.
    """

    time: str = "ordered_at"
    status: str = "status"
    codes: StatusCodes = ORDER_STATUS_CODES
    keys: Mapping[str, str] = field(default_factory=dict)

    def columns(self) -> dict[str, str]:
        """Map source column names to standard names, in the order that missing columns are reported."""
        return {self.time: "ordered_at", self.status: "status", **self.keys}


@dataclass(frozen=True)
class ForestSettings:
    """Settings for a bootstrapped, squared-error random forest that considers every feature at every split.

    Forests are trained per series unless ``shared`` is set, which trains one per metric across all series.
    Without ``max_depth``, per-series trees grow until their leaves are pure, and shared trees stop
    at a default depth. ``holdout_share`` is the fraction of each series excluded from training, and
    ``interval_level`` is the fraction of per-tree predictions that a prediction interval covers.

    ``chronological`` holds out each series' latest periods instead of random ones. ``recursive`` computes the
    moving averages of future periods from the preceding forecasts instead of setting them to 0.
    ``holdout_by_date`` samples the holdout periods independently of the series keys, as for a single series.
    """

    trees: int = 100
    seed: int = 42
    max_depth: int | None = None
    min_leaf_rows: int = 1
    holdout_share: float = 0.2
    interval_level: float = INTERVAL_LEVEL
    shared: bool = False
    chronological: bool = False
    recursive: bool = False
    holdout_by_date: bool = False

    def __post_init__(self) -> None:
        if self.trees < 1 or self.min_leaf_rows < 1:
            raise ValueError("trees and min_leaf_rows must be at least 1")
        if self.max_depth is not None and self.max_depth < 0:
            raise ValueError("max_depth must not be negative")
        if not 0 <= self.holdout_share < 1:
            raise ValueError("holdout_share must be at least 0 and below 1")
        if not 0 < self.interval_level <= 1:
            raise ValueError("interval_level must be above 0 and at most 1")
        if self.shared and self.recursive:
            raise ValueError(
                "recursive forecasts need each series' own forests, not shared ones"
            )


DEFAULT_FOREST = ForestSettings()
SHARED_FOREST = ForestSettings(shared=True)
