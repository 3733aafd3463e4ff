"""Find plans by name, and read their options from JSON values."""

from collections.abc import Callable, Mapping
from datetime import date, datetime
from inspect import isfunction, signature
from typing import Any, get_args

from pyspark.sql import DataFrame, SparkSession

from rowtide.errors import ConfigurationError
from rowtide.functions.times import parse_timestamp
from rowtide.plans import (
    attribution,
    capture,
    change_logs,
    click_streams,
    messages,
    monitoring,
    recovery,
    replicas,
    tables,
)

_MODULES = (
    capture,
    recovery,
    messages,
    change_logs,
    tables,
    replicas,
    monitoring,
    attribution,
    click_streams,
)


def discover_plans() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """The public functions that the plan modules define."""
    return {
        name: member
        for module in _MODULES
        for name, member in vars(module).items()
        if isfunction(member)
        and member.__module__ == module.__name__
        and name[0] != "_"
    }


def get_plan_options(plan: Callable) -> dict[str, Any]:
    """The names and types of what a plan takes after the session and the data folder."""
    _, _, *options = signature(plan).parameters.values()
    return {option.name: option.annotation for option in options}


def parse_plan_arguments(plan: Callable, given: Mapping[str, Any]) -> dict[str, Any]:
    """A plan's keyword arguments, with ISO text turned into the dates and times it expects."""

    def convert(value: Any, expected: Any) -> Any:
        kinds = (expected, *get_args(expected))
        if isinstance(value, list):
            return [convert(item, expected) for item in value]
        if datetime in kinds:
            return parse_timestamp(value)
        return date.fromisoformat(value) if date in kinds else value

    known = get_plan_options(plan)
    if unknown := sorted(set(given) - set(known)):
        raise ConfigurationError(f"unknown option: {', '.join(unknown)}")
    try:
        return {name: convert(value, known[name]) for name, value in given.items()}
    except (TypeError, ValueError) as error:
        raise ConfigurationError(
            f"dates and times must be in ISO format: {error}"
        ) from error
