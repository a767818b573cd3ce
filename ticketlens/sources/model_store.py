"""Versioned model storage, with a separate directory for each model spec."""

import json
import logging
from collections.abc import Callable
from dataclasses import dataclass
from typing import Protocol, Self, TypeVar

from pyspark.sql import SparkSession

from ticketlens.errors import ModelUnavailable, ModelMismatch
from ticketlens.runtime import SPARK_ERRORS, is_missing_or_corrupt
from ticketlens.sources.commits import CommitFolder
from ticketlens.sources.files import HadoopFileSystem

log = logging.getLogger(__name__)

_METADATA_FIELDS = ("task", "model_type", "label_source", "inputs")


class PersistableModel(Protocol):
    """A model that can be saved to a new directory and loaded from it."""

    def save(self, spark: SparkSession, folder: str) -> None: ...

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> Self: ...


Model = TypeVar("Model", bound=PersistableModel)


@dataclass(frozen=True)
class ModelSpec:
    """A model's task, type, label source and inputs.

    The default name combines all four, so models with different specs do not overwrite each other.
    """

    task: str
    model_type: str
    label_source: str
    inputs: str
    chosen_name: str | None = None

    @property
    def description(self) -> dict[str, str]:
        """The metadata saved with the model."""
        return {field: getattr(self, field) for field in _METADATA_FIELDS}

    @property
    def name(self) -> str:
        """The model's directory name in the store."""
        return self.chosen_name or "-".join(self.description.values())

    def accepts(self, metadata: dict[str, str]) -> bool:
        """Return whether ``metadata`` matches. A custom-named spec checks only task and inputs."""
        fields = ("task", "inputs") if self.chosen_name else _METADATA_FIELDS
        return all(metadata[field] == getattr(self, field) for field in fields)


class ModelStore:
    """A directory of versioned models. Saves are atomic, so a partial model is never visible.

    ``actions`` maps each task to this instance's last action for it: ``loaded`` or ``trained``.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder
        self.actions: dict[str, str] = {}

    def save(self, spec: ModelSpec, model: PersistableModel) -> None:
        """Save a newly trained model and its metadata as the latest version for ``spec``."""

        def write(folder: str) -> None:
            HadoopFileSystem(self.spark).create(
                f"{folder}/slot.json", json.dumps(spec.description).encode()
            )
            model.save(self.spark, folder)

        self._versions(spec).publish(write)
        self.actions[spec.task] = "trained"

    def has(self, spec: ModelSpec) -> bool:
        """Return whether a model is saved for ``spec``, without checking that it is readable."""
        return bool(self._versions(spec).live())

    def load(self, spec: ModelSpec, kind: type[Model]) -> Model:
        """Load the latest version of a model.

        Raises ``ModelUnavailable`` if it is missing or corrupt, and ``ModelMismatch`` if its
        metadata does not match ``spec``. Storage errors propagate unchanged.
        """
        versions = self._versions(spec).live()
        if not versions:
            raise ModelUnavailable(
                f"No {spec.name} model is saved under {self.folder}; train it."
            )
        folder = versions[-1].path
        corruption_error = ModelUnavailable(
            f"The {spec.name} model at {folder} is damaged."
        )
        try:
            metadata = json.loads(
                HadoopFileSystem(self.spark).read(f"{folder}/slot.json")
            )
            if not spec.accepts(metadata):
                raise ModelMismatch(
                    f"{spec.name} holds {metadata}, but {spec.description} is needed."
                )
            model = kind.load(self.spark, folder)
        except SPARK_ERRORS as error:
            if not is_missing_or_corrupt(error):
                raise
            raise corruption_error from error
        except (LookupError, TypeError, ValueError) as error:
            raise corruption_error from error
        self.actions[spec.task] = "loaded"
        return model

    def load_or_train(
        self, spec: ModelSpec, kind: type[Model], train: Callable[[], Model]
    ) -> Model:
        """Load the saved model, or train and save a new one if it is unavailable."""
        try:
            return self.load(spec, kind)
        except ModelUnavailable as error:
            log.info("Training the %s model: %s", spec.task, error)
        model = train()
        self.save(spec, model)
        return model

    def _versions(self, spec: ModelSpec) -> CommitFolder:
        return CommitFolder(self.spark, f"{self.folder}/{spec.name}")
