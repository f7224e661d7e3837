"""Base classes for stages whose params are declared in one line, set by keyword and persisted with the stage."""

from collections.abc import Callable
from typing import Any

from pyspark.ml.param import Param, Params, TypeConverters
from pyspark.ml.util import DefaultParamsReadable, DefaultParamsWritable

_CONVERTERS: dict[type, Callable] = {
    int: TypeConverters.toInt,
    float: TypeConverters.toFloat,
    str: TypeConverters.toString,
}


class Setting(Param):
    """A ``Param`` that infers its name from its class attribute and its type from its default value."""

    def __init__(self, default: int | float | str, doc: str):
        super().__init__(Params._dummy(), "", doc, _CONVERTERS[type(default)])
        self.default = default

    def __set_name__(self, owner: type, name: str) -> None:
        self.name = name


class Configurable(Params):
    """Base class for objects whose params are all ``Setting`` instances."""

    def __init__(self, **kwargs: Any):
        super().__init__()
        self._setDefault(**{param.name: param.default for param in self.params})
        self.setParams(**kwargs)

    def setParams(self, **kwargs: Any) -> "Configurable":
        """Set params by keyword, raising ``TypeError`` for unknown names."""
        if unknown := [name for name in kwargs if not self.hasParam(name)]:
            raise TypeError(f"{type(self).__name__} has no parameter {unknown[0]!r}")
        return self._set(**kwargs)

    def values(self, *names: str) -> list:
        """Return the current values of the named params."""
        return [self.getOrDefault(name) for name in names]


class Stage(Configurable, DefaultParamsReadable, DefaultParamsWritable):
    """A pipeline stage that is fully defined by its params, so no other state needs to be persisted."""
