"""Deployment settings and TOML config parsing."""

from __future__ import annotations

import tomllib
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field, fields
from pathlib import Path
from typing import Any

from tillflow.feeds.added_fields import AddedFields
from tillflow.feeds.rules import DEFAULT_RULES, LoadRules
from tillflow.functions.event_time import best_effort_time, plain_time
from tillflow.functions.free_form_time import free_form_time
from tillflow.functions.money import cut_money, round_money
from tillflow.plans.live_tables import LIVE_TABLES
from tillflow.schemas import FEEDS, Feed
from tillflow.sources.topics import TOPIC_FORMATS, Topic
from tillflow.streaming.control import DEFAULT_INTERVAL

FEEDS_BY_NAME = {feed.name: feed for feed in FEEDS}

_NAMED_RULES = {
    "read_time": {
        "plain": plain_time,
        "best_effort": best_effort_time,
        "free_form": free_form_time,
    },
    "to_money": {"cut": cut_money, "round": round_money},
}


@dataclass(frozen=True)
class Settings:
    """Configuration for a deployment's sources, sinks and streams.

    Attributes:
        root: the shared directory for tables, quarantine, checkpoints and the dashboard.
        outbox: a Parquet table of events to publish, if this deployment is also the producer.
        namespace: the catalog database in which the tables are registered.
        topics: each feed's topic; defaults to a JSON Lines directory under ``root``.
        rules: the rules for parsing messages into rows.
        interval: the trigger interval for the dashboard and the live tables.
        live_tables: the names of the ``LIVE_TABLES`` to maintain under ``root/live``.
        load_interval: the trigger interval for the publisher and the feed loaders.
        traced_by: message metadata columns to store with each event, such as ``message_id``.
        retention_days: days to retain a partition after its month ends before archiving it.
    """

    root: str
    outbox: str | None = None
    namespace: str = "tillflow"
    topics: Mapping[Feed, Topic] = field(default_factory=dict)
    rules: LoadRules = DEFAULT_RULES
    interval: str = DEFAULT_INTERVAL
    live_tables: Sequence[str] = ()
    load_interval: str = "500 milliseconds"
    traced_by: Sequence[str] = ()
    retention_days: float = 400

    def __post_init__(self) -> None:
        for name in self.live_tables:
            _resolve_choice(LIVE_TABLES, name)

    @classmethod
    def from_toml(cls, path: str | Path) -> Settings:
        """Load settings from a TOML file. Unknown keys and values raise a ``ValueError``."""
        config = tomllib.loads(Path(path).read_text(encoding="utf-8"))
        topics = {
            _resolve_choice(FEEDS_BY_NAME, name): _build_dataclass(
                _resolve_choice(TOPIC_FORMATS, topic.pop("format")), topic
            )
            for name, topic in config.pop("topics", {}).items()
        }
        rules = {
            rule: (
                _resolve_choice(_NAMED_RULES[rule], value)
                if rule in _NAMED_RULES
                else value
            )
            for rule, value in config.pop("rules", {}).items()
        }
        if "added" in rules:
            rules["added"] = _build_dataclass(AddedFields, rules["added"])
        return _build_dataclass(
            cls,
            config | {"topics": topics, "rules": _build_dataclass(LoadRules, rules)},
        )


def _build_dataclass(cls: type, config: Mapping[str, Any]) -> Any:
    """Instantiate a dataclass from a TOML table, rejecting unknown keys."""
    init_fields = {
        field_def.name: field_def for field_def in fields(cls) if field_def.init
    }
    return cls(
        **{
            _resolve_choice(init_fields, name).name: value
            for name, value in config.items()
        }
    )


def _resolve_choice(choices: Mapping[str, Any], name: str) -> Any:
    if name not in choices:
        raise ValueError(f"{name!r} is not one of {', '.join(choices)}")
    return choices[name]
