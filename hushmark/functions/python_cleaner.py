"""Wrap a user-defined Python function as a cleaning step that can be stored with a model."""

from __future__ import annotations

import base64
import inspect
import pickle
import sys
from collections.abc import Callable
from dataclasses import dataclass, field
from pathlib import Path

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf, make_valid_utf8

from hushmark.errors import ArtifactError, DataError

_PYTHON = f"{sys.version_info.major}.{sys.version_info.minor}"


@dataclass(frozen=True)
class PythonCleaner:
    """A serialized text cleaning function: its ``name``, the ``python`` version and its pickled ``code``.

    Dependencies from the caller's own modules are pickled by value. Installed packages are pickled by reference and
    must be available at load time. Unpickling executes code, so only load models from trusted sources.
    """

    name: str
    python: str
    code: str = field(repr=False)

    @classmethod
    def of(cls, function: Callable[[str], str]) -> PythonCleaner:
        """Serialize a function, closure or other callable with its current state."""
        unwrapped = inspect.unwrap(getattr(function, "func", function))
        name = getattr(unwrapped, "__qualname__", type(unwrapped).__name__)
        module = inspect.getmodule(unwrapped)
        package = module.__name__.partition(".")[0] if module else "builtins"
        is_installed = {"site-packages", "dist-packages"} & set(
            Path(getattr(module, "__file__", None) or "").parts
        )
        excluded_modules = (
            sys.stdlib_module_names | cloudpickle.list_registry_pickle_by_value()
        )
        needs_registration = not is_installed and package not in excluded_modules
        if needs_registration:
            cloudpickle.register_pickle_by_value(sys.modules[package])
        try:
            return cls(
                name, _PYTHON, base64.b64encode(cloudpickle.dumps(function)).decode()
            )
        except (pickle.PicklingError, TypeError) as error:
            raise ArtifactError(
                f"The cleaning function {name} cannot be stored: {error}"
            ) from error
        finally:
            if needs_registration:
                cloudpickle.unregister_pickle_by_value(sys.modules[package])

    def load(self) -> Callable[[str], str]:
        """Deserialize and return the function."""
        error_prefix = f"The stored cleaning function {self.name} cannot be loaded"
        if self.python != _PYTHON:
            raise ArtifactError(
                f"{error_prefix}: it needs Python {self.python}, and this is {_PYTHON}."
            )
        try:
            return pickle.loads(base64.b64decode(self.code))
        except Exception as error:
            raise ArtifactError(f"{error_prefix}: {error!r}.") from error

    def apply(self, text: Column) -> Column:
        """Apply the function to non-null text as an Arrow UDF, calling it once per distinct value in each batch."""

        def clean(texts: pa.Array) -> pa.Array:
            function_cache[:] = function_cache or [self.load()]
            encoded = texts.dictionary_encode()
            cleaned_texts = list(map(function_cache[0], encoded.dictionary.to_pylist()))
            if invalid_types := {
                type(result).__name__
                for result in cleaned_texts
                if not isinstance(result, str)
            }:
                raise DataError(
                    f"The cleaning function {self.name} must return text, not {min(invalid_types)}."
                )
            return pa.array(cleaned_texts, pa.string()).take(encoded.indices)

        # Each task loads the function once.
        function_cache: list[Callable[[str], str]] = []
        return arrow_udf(clean, "string")(make_valid_utf8(text))
