"""Discovery and introspection of the available commands."""

from __future__ import annotations

import importlib
import inspect
import pkgutil
from collections.abc import Callable

from pyspark.sql import DataFrame

COMMAND_PACKAGES = ("plans", "jobs", "streaming", "models", "recipes")


def discover_commands(*packages: str) -> dict[str, Callable[..., DataFrame]]:
    """Return the commands in ``packages`` (default: ``COMMAND_PACKAGES``), keyed by name.

    A command is a public function whose only required parameters are ``spark`` and ``source``.
    """
    commands = {}
    for package in packages or COMMAND_PACKAGES:
        parent = importlib.import_module(f"tillbook.{package}")
        for module_info in pkgutil.iter_modules(parent.__path__, f"{parent.__name__}."):
            for name, member in vars(importlib.import_module(module_info.name)).items():
                is_module_function = (
                    inspect.isfunction(member) and member.__module__ == module_info.name
                )
                if (
                    is_module_function
                    and not name.startswith("_")
                    and _required_parameters(member) == ["spark", "source"]
                ):
                    if commands.setdefault(name, member) is not member:
                        raise ValueError(f"two commands are named {name}")
    return commands


def summary(command: Callable) -> str:
    """Return the first line of a command's docstring."""
    return inspect.getdoc(command).splitlines()[0].replace("``", "")


def writes_tables(command: Callable) -> bool:
    """Return whether a command takes an ``output`` folder and writes its own tables there."""
    return "output" in inspect.signature(command).parameters


def _required_parameters(function: Callable) -> list[str]:
    parameters = inspect.signature(function).parameters.values()
    return [
        parameter.name
        for parameter in parameters
        if parameter.default is parameter.empty
    ]
