"""Plain-Python statements of the rules, used as brute-force checks."""

from __future__ import annotations

import datetime as dt
import json
import re
from urllib.parse import unquote_to_bytes

STRING_MEMBERS = ["messageId", "receiptHandle", "body", "md5OfBody", "md5OfMessageAttributes"]
OBJECT_MEMBERS = ["attributes", "messageAttributes"]
WIRE = ["messageId", "receiptHandle", "body", "attributes", "messageAttributes", "md5OfBody",
        "md5OfMessageAttributes"]


def envelope_reason(value):
    if value is None:
        return "null"
    if value == "":
        return "empty"
    try:
        obj = json.loads(value)
    except ValueError:
        return "not_json"
    if not isinstance(obj, dict):
        return "not_json"
    for m in STRING_MEMBERS:
        if obj.get(m) is not None and not isinstance(obj[m], str):
            return "wrong_type"
    for m in OBJECT_MEMBERS:
        v = obj.get(m)
        if v is not None and not (isinstance(v, dict) and all(x is None or isinstance(x, str) for x in v.values())):
            return "wrong_type"
    if obj.get("receiptHandle") is None:
        return "missing_receipt_handle"
    if obj.get("body") is None:
        return "missing_body"
    return None


def dumps(obj) -> str:
    return json.dumps(obj, ensure_ascii=False, separators=(",", ":"))


def ts_text(t: dt.datetime | None):
    if t is None:
        return None
    return t.astimezone(dt.timezone.utc).strftime("%Y-%m-%dT%H:%M:%S.%fZ")


def tokens(body: str) -> list[str]:
    if body == "":
        return [""]
    parts = body.split(":")
    while parts and parts[-1] == "":
        parts.pop()
    return parts


def url_decode(key: str) -> str:
    return unquote_to_bytes(key.replace("+", " ")).decode("utf-8", "replace")


def lines(content: bytes) -> list[str]:
    text = content.decode("utf-8", "replace")
    if text == "":
        return []
    parts = re.split(r"\r\n|\r|\n", text)
    if parts[-1] == "":
        parts.pop()
    return parts
