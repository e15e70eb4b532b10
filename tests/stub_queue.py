"""A minimal made-up queue for tests, shared by separate worker processes.

State lives in a folder: ``messages.jsonl`` holds every message put on the
queue (a redelivery is appended again under a new handle), and the
``received``, ``deleted`` and ``sent`` logs record calls. A file lock keeps
concurrent pollers from taking the same message. Deletes of handles listed
in ``fail_delete`` and sends whose body contains ``fail_marker`` fail.
Nothing here talks to a network.
"""

from __future__ import annotations

import fcntl
import json
import os
import time


class StubQueue:
    def __init__(self, folder: str, fail_delete: list[str] | None = None,
                 fail_marker: str | None = None, **settings):
        # Queue name, region and other settings are accepted and recorded only.
        self.settings = settings
        self.folder = folder
        self.fail_delete = set(fail_delete or [])
        self.fail_marker = fail_marker

    # Test-side helpers.

    @staticmethod
    def create(folder: str, messages: list[dict]) -> None:
        os.makedirs(folder, exist_ok=True)
        for name in ("messages.jsonl", "received.log", "deleted.log", "sent.log"):
            open(os.path.join(folder, name), "a").close()
        StubQueue(folder).put(messages)

    def put(self, messages: list[dict]) -> None:
        with self._locked():
            with open(self._path("messages.jsonl"), "a") as f:
                for m in messages:
                    f.write(json.dumps(m) + "\n")

    def log(self, name: str) -> list[str]:
        with open(self._path(f"{name}.log")) as f:
            return [line.rstrip("\n") for line in f if line.strip()]

    # Client interface.

    def pending(self) -> int:
        with self._locked():
            return len(self._messages()) - len(self.log("received"))

    def receive(self, max_messages: int) -> list[dict]:
        with self._locked():
            taken = len(self.log("received"))
            batch = self._messages()[taken:taken + max_messages]
            with open(self._path("received.log"), "a") as f:
                for m in batch:
                    f.write(m["receipt_handle"] + "\n")
            return batch

    def delete(self, entries):
        out = []
        with self._locked(), open(self._path("deleted.log"), "a") as f:
            for entry_id, handle in entries:
                if handle in self.fail_delete:
                    out.append((entry_id, False, "InternalError"))
                else:
                    f.write(handle + "\n")
                    out.append((entry_id, True, None))
        return out

    def send(self, entries):
        out = []
        with self._locked(), open(self._path("sent.log"), "a") as f:
            for entry_id, body in entries:
                if self.fail_marker and self.fail_marker in body:
                    out.append((entry_id, None, "ServiceUnavailable"))
                else:
                    f.write(json.dumps(body) + "\n")
                    out.append((entry_id, f"sent-{entry_id}", None))
        return out

    # Internals.

    def _path(self, name: str) -> str:
        return os.path.join(self.folder, name)

    def _messages(self) -> list[dict]:
        with open(self._path("messages.jsonl")) as f:
            return [json.loads(line) for line in f if line.strip()]

    def _locked(self):
        return _Lock(self._path(".lock"))


class AcceptingQueue:
    """A made-up queue that is always empty and accepts every call."""

    def __init__(self, **settings):
        self.settings = settings

    def receive(self, max_messages):
        return []

    def delete(self, entries):
        return [(entry_id, True, None) for entry_id, _ in entries]

    def send(self, entries):
        return [(entry_id, f"sent-{entry_id}", None) for entry_id, _ in entries]


class HidingQueue:
    """A made-up queue that hands a message out again, under a new handle, once ``timeout_s`` have passed without its
    deletion. The first delete of every tenth message is refused."""

    def __init__(self, folder: str, timeout_s: float, **settings):
        self.path, self.timeout_s = os.path.join(folder, "queue.json"), timeout_s

    @staticmethod
    def create(folder: str, timeout_s: float, n: int) -> None:
        os.makedirs(folder, exist_ok=True)
        with open(os.path.join(folder, "queue.json"), "w") as f:
            json.dump({str(i): [0, 0, 0] for i in range(n)}, f)  # until when it is hidden, receipts, refusals

    def _change(self, work):
        with _Lock(self.path + ".lock"):
            with open(self.path) as f:
                state = json.load(f)
            result = work(state)
            with open(self.path, "w") as f:
                json.dump(state, f)
            return result

    def left(self) -> int:
        return self._change(lambda state: sum(hidden >= 0 for hidden, *_ in state.values()))

    def received(self) -> dict[str, int]:
        return self._change(lambda state: {key: n for key, (_, n, _) in state.items()})

    def pending(self) -> int:
        return self._change(lambda state: sum(0 <= hidden < time.time() for hidden, *_ in state.values()))

    def receive(self, max_messages: int) -> list[dict]:
        def work(state):
            now = time.time()
            free = [key for key, (hidden, *_) in state.items() if 0 <= hidden < now][:max_messages]
            for key in free:
                state[key][:2] = [now + self.timeout_s, state[key][1] + 1]
            return [{"message_id": key, "receipt_handle": f"{key}/{state[key][1]}", "body": f"a:{key}"} for key in free]
        return self._change(work)

    def delete(self, entries):
        def work(state):
            answers = []
            for entry_id, handle in entries:
                key = handle.split("/")[0]
                if int(key) % 10 == 1 and not state[key][2]:
                    state[key][2] = 1
                    answers.append((entry_id, False, "InternalError"))
                else:
                    state[key][0] = -1
                    answers.append((entry_id, True, None))
            return answers
        return self._change(work)


ACCEPTING = "stub_queue:AcceptingQueue"


class _Lock:
    def __init__(self, path: str):
        self.path = path

    def __enter__(self):
        self.f = open(self.path, "a")
        fcntl.flock(self.f, fcntl.LOCK_EX)
        return self

    def __exit__(self, *exc):
        fcntl.flock(self.f, fcntl.LOCK_UN)
        self.f.close()
