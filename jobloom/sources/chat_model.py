"""LLM client used by some jobs. It is called from inside Spark tasks."""

import json
import urllib.request
from dataclasses import dataclass
from typing import Protocol

from jobloom.errors import OptionError


class ChatModel(Protocol):
    name: str

    def reply(self, messages: list[dict[str, str]], temperature: float) -> str:
        """Return the completion for a list of ``role``/``content`` messages. May raise any exception on failure."""


@dataclass(frozen=True)
class HttpChatModel:
    """HTTP client that calls model ``name`` through the chat completions API supported by most model servers."""

    url: str
    name: str
    timeout_seconds: float = 120.0

    @classmethod
    def at(cls, address: str) -> "HttpChatModel":
        """Create a client from an address such as ``http://host:8000/v1/chat/completions#model-name``."""
        url, _, name = address.partition("#")
        if not name:
            raise OptionError(f"{address!r} names no model; append #model-name")
        return cls(url, name)

    def reply(self, messages: list[dict[str, str]], temperature: float) -> str:
        body = json.dumps(
            {"model": self.name, "messages": messages, "temperature": temperature}
        ).encode()
        request = urllib.request.Request(
            self.url, body, {"Content-Type": "application/json"}
        )
        with urllib.request.urlopen(request, timeout=self.timeout_seconds) as response:
            return json.load(response)["choices"][0]["message"]["content"]
