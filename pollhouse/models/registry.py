"""Model registry that stores fitted models and their evaluation metrics in the warehouse."""

from __future__ import annotations

import json
import logging
from datetime import UTC, datetime
from typing import TypeVar

from pyspark.ml import Model

from pollhouse.sources.locations import Location, ManagedFolder
from pollhouse.sources.warehouse import Warehouse

log = logging.getLogger(__name__)

Fitted = TypeVar("Fitted", bound=Model)

SEED = 7
# Weight of a synthetic neutral example, which allows fitting a model before any history exists.
PRIOR_WEIGHT = 1e-6

_METRICS_FILE = "metrics.json"


class ModelVersion:
    """A model version in a new folder under ``models/<name>``. Earlier versions are retained."""

    def __init__(self, warehouse: Warehouse, name: str):
        self.name = name
        fitted_at = f"{datetime.now(UTC):%Y%m%dT%H%M%S%f}"
        self._folder = ManagedFolder(warehouse.root / f"models/{name}", fitted_at)

    def save(self, model: Fitted) -> Fitted:
        """Save the model and return a reloaded copy, so evaluation uses the persisted model."""
        path = (self._folder / "model").path
        model.save(path)
        return type(model).load(path)

    def report(self, **metrics: float | None) -> None:
        """Log and save the metrics. A version cannot be loaded as the latest until this is done."""
        log.info("%s: %s", self.name, ", ".join(f"{k} {v}" for k, v in metrics.items()))
        (self._folder / _METRICS_FILE).write_text(json.dumps(metrics))


def _latest_version_dir(warehouse: Warehouse, name: str) -> Location:
    model_dir = warehouse.root / f"models/{name}"
    for version in reversed(model_dir.names()):
        if (model_dir / f"{version}/{_METRICS_FILE}").exists():
            return model_dir / version
    raise LookupError(f"no model {name} has been fitted in {warehouse.root}")


def load_latest_model(
    warehouse: Warehouse, name: str, model_class: type[Fitted]
) -> Fitted:
    """Load the most recent complete version of a model."""
    return model_class.load((_latest_version_dir(warehouse, name) / "model").path)


def load_latest_metrics(warehouse: Warehouse, name: str) -> dict[str, float | None]:
    """Load the metrics of the most recent complete version of a model."""
    return json.loads(
        (_latest_version_dir(warehouse, name) / _METRICS_FILE).read_text()
    )
