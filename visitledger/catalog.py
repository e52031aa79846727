"""Query discovery and the stream registry, used by the CLI for lookup by name."""

from __future__ import annotations

import inspect
import pkgutil
from collections.abc import Callable
from importlib import import_module

from pyspark.sql import DataFrame

from visitledger.streaming.activity import SenderSessions, SilentWorkers
from visitledger.streaming.base import Stream
from visitledger.streaming.call_delay import ReportToCall
from visitledger.streaming.intake import (
    DailyVolume,
    DistrictInbox,
    EventIngest,
    MessageStore,
    SurveyAnswers,
)
from visitledger.streaming.tallies import CallQuotas, PayAccrual

STREAMS: dict[str, type[Stream]] = {
    "message_store": MessageStore,
    "enriched_messages": DistrictInbox,
    "event_log": EventIngest,
    "daily_volume": DailyVolume,
    "pay_accrual": PayAccrual,
    "call_quotas": CallQuotas,
    "report_to_call": ReportToCall,
    "sender_sessions": SenderSessions,
    "silent_workers": SilentWorkers,
    "survey_answers": SurveyAnswers,
}


def _is_query(name: str, function: Callable) -> bool:
    parameters = inspect.signature(function).parameters.values()
    required = [
        parameter.name
        for parameter in parameters
        if parameter.default is parameter.empty
    ]
    return not name.startswith("_") and required == ["spark", "data_dir"]


def find_queries() -> dict[str, Callable[..., DataFrame]]:
    """Return all queries by name. A query is a public function that requires only ``spark`` and ``data_dir``."""
    functions = {}
    for subpackage in ("plans", "jobs", "models", "streaming"):
        package = import_module(f"visitledger.{subpackage}")
        for module in pkgutil.walk_packages(package.__path__, f"{package.__name__}."):
            functions.update(
                inspect.getmembers(import_module(module.name), inspect.isfunction)
            )
    return {
        name: function
        for name, function in sorted(functions.items())
        if _is_query(name, function)
    }
