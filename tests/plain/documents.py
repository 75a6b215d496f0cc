"""Strictly typed JSON helpers. Checks evaluate to false on missing or mistyped values."""

import hashlib
import json
from collections.abc import Callable


def sha256(content: str | bytes) -> str:
    return hashlib.sha256(
        content.encode() if isinstance(content, str) else content
    ).hexdigest()


def refuse(constant: str):
    raise ValueError(constant)


def load_object(json_text: str | None, **options) -> dict | None:
    try:
        value = json.loads(json_text, parse_constant=refuse, **options)
    except (TypeError, ValueError):
        return None
    return value if isinstance(value, dict) else None


def to_pretty_json(value) -> str:
    return json.dumps(value, indent=2, sort_keys=True, ensure_ascii=False) + "\n"


def _make_type_validator(*allowed_types: type) -> Callable:
    def validate(value):
        if type(value) not in allowed_types:
            raise TypeError(value)
        return value

    return validate


number = _make_type_validator(int, float)
integer = _make_type_validator(int)
text = _make_type_validator(str)
array = _make_type_validator(list)
mapping = _make_type_validator(dict)


def try_or_none(func: Callable):
    try:
        return func()
    except (LookupError, TypeError):
        return None


def holds(predicate: Callable) -> bool:
    return bool(try_or_none(predicate))


def same(left, right) -> bool:
    if isinstance(left, dict) and isinstance(right, dict):
        return left.keys() == right.keys() and all(
            same(left[key], right[key]) for key in left
        )
    if isinstance(left, list) and isinstance(right, list):
        return len(left) == len(right) and all(map(same, left, right))
    return left == right and isinstance(left, bool) == isinstance(right, bool)
