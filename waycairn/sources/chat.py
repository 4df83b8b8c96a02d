"""Client for language models served through a chat-completions HTTP API."""

from __future__ import annotations

import json
import os
import urllib.request
from dataclasses import dataclass


@dataclass(frozen=True)
class ChatModel:
    """A chat-completions client for use with ``with_completion``.

    ``key_variable`` names the executor environment variable that holds the API key, so
    the key itself is never serialized with a job.
    """

    url: str
    name: str
    key_variable: str | None = None
    temperature: float = 0.0
    max_tokens: int = 400
    timeout_s: float = 60

    def __call__(self, system_prompt: str, text: str) -> str:
        """Return the model's completion for ``system_prompt`` and the user message ``text``."""
        messages = [
            {"role": role, "content": content}
            for role, content in (("system", system_prompt), ("user", text))
        ]
        body = {
            "model": self.name,
            "messages": messages,
            "temperature": self.temperature,
            "max_tokens": self.max_tokens,
        }
        request = urllib.request.Request(
            self.url, json.dumps(body).encode(), {"Content-Type": "application/json"}
        )
        if self.key_variable:
            request.add_unredirected_header(
                "Authorization", f"Bearer {os.environ[self.key_variable]}"
            )
        with urllib.request.urlopen(request, timeout=self.timeout_s) as response:
            return json.load(response)["choices"][0]["message"]["content"]
