"""The queue client interface that sources and sinks talk to.

Queue I/O sits at the edges of every job, behind a client with three
batch calls. The client is built on the executor from an importable
factory name (``"package.module:callable"``) plus plain options, so no
connection or secret is pickled from the driver; credentials come from
the executor's environment.

``receive(max_messages)``
    returns up to ``max_messages`` messages as dicts with the keys of the
    message schema (``message_id``, ``receipt_handle``, ``body``,
    ``attributes``, ``message_attributes``, ``md5_of_body``,
    ``md5_of_message_attributes``).
``delete(entries)``
    takes ``[(entry_id, receipt_handle), ...]`` and returns
    ``[(entry_id, ok, error), ...]``.
``send(entries)``
    takes ``[(entry_id, body), ...]`` and returns
    ``[(entry_id, message_id_or_None, error_or_None), ...]``.
"""

from __future__ import annotations

import importlib
from typing import Any, Protocol


class QueueClient(Protocol):
    """What a queue client offers; see the module docstring for each call."""

    def receive(self, max_messages: int) -> list[dict]: ...

    def delete(self, entries: list[tuple[str, str]]) -> list[tuple[str, bool, str | None]]: ...

    def send(self, entries: list[tuple[str, str]]) -> list[tuple[str, str | None, str | None]]: ...


def load_factory(name: str):
    """Resolve ``"module:attr"`` to the callable it names."""
    module, _, attr = name.partition(":")
    if not attr:
        raise ValueError(f"client factory {name!r} must look like 'module:callable'")
    return getattr(importlib.import_module(module), attr)


def build_client(factory: str, options: dict[str, Any] | None = None) -> QueueClient:
    """Build a client on the executor that runs this call."""
    return load_factory(factory)(**(options or {}))
