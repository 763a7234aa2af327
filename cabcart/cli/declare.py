"""Decorator-based registration of CLI subcommands and their options."""

from argparse import Namespace
from collections.abc import Callable, Iterator
from dataclasses import dataclass

from pyspark.sql import SparkSession

from cabcart.families import FAMILIES

Action = Callable[[SparkSession, Namespace], None]
Option = tuple[str, dict]


def option(name: str, description: str, **kwargs) -> Option:
    """Define an ``argparse`` argument. A ``--`` option without a default is required."""
    if name.startswith("--") and "default" not in kwargs:
        kwargs["required"] = True
    return name, {"help": description, **kwargs}


FAMILY = option(
    "--family", "the fleet of the trips", choices=FAMILIES, default="yellow"
)
TABLE = option("--table", "folder of the stored table")
OUTPUT = option("--output", "folder to write to")


@dataclass(frozen=True)
class Command:
    """A subcommand whose name and help text come from its handler function."""

    action: Action
    options: tuple[Option, ...]
    uses_metastore: bool

    @property
    def name(self) -> str:
        return self.action.__name__.replace("_", "-")

    def add_to(self, subparsers) -> None:
        summary = self.action.__doc__
        parser = subparsers.add_parser(self.name, help=summary, description=summary)
        parser.set_defaults(command=self)
        for name, kwargs in self.options:
            parser.add_argument(name, **kwargs)


class Commands:
    """A registry of one module's subcommands."""

    def __init__(self):
        self._declared: list[Command] = []

    def __iter__(self) -> Iterator[Command]:
        return iter(self._declared)

    def add(
        self, *options: Option, uses_metastore: bool = False
    ) -> Callable[[Action], Action]:
        """Return a decorator that registers a function as a subcommand."""

        def decorator(action: Action) -> Action:
            self._declared.append(Command(action, options, uses_metastore))
            return action

        return decorator
