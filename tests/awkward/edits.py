"""Random mutations for generating corrupted JSON documents."""

import copy
import json
import random
from collections.abc import Iterator

from tests.plain.documents import to_pretty_json

_REPLACEMENTS = (
    None,
    True,
    False,
    0,
    -1,
    1.5,
    10**18,
    "",
    " ",
    "other",
    [],
    {},
    [1, 2],
)


def _walk_entries(value) -> Iterator[tuple]:
    for key in (
        value
        if isinstance(value, dict)
        else range(len(value)) if isinstance(value, list) else ()
    ):
        yield value, key
        yield from _walk_entries(value[key])


def mutate_value(document: dict, rng: random.Random) -> dict:
    """Return a copy with one value, at any depth, removed, replaced, stringified or perturbed."""
    document = copy.deepcopy(document)
    parent, key = rng.choice(list(_walk_entries(document)))
    value, draw = parent[key], rng.random()
    if draw < 0.2:
        del parent[key]
    elif draw < 0.6 and type(value) in (int, float):
        parent[key] = rng.choice([str(value), float(value), value + 1, value + 1e-13])
    elif draw < 0.6 and isinstance(value, list):
        parent[key] = rng.choice(
            [value[::-1], value + value[:1], value + ["TWF", "Machine failure"]]
        )
    elif draw < 0.6 and isinstance(value, dict):
        value["added"] = None
    else:
        parent[key] = rng.choice(_REPLACEMENTS)
    return document


def mutate_formatting(document: dict, rng: random.Random) -> str:
    """Serialize the document with altered formatting. The result may not be a valid JSON object."""
    text = to_pretty_json(document)
    first_key = json.dumps(next(iter(document)))
    return rng.choice(
        [
            json.dumps(dict(reversed(document.items())), separators=(",", ":")),
            f'{{{first_key}: "overruled by the later one",{text[1:]}',
            text.replace('"schema_version": 1', '"schema_versio\\u006e": 1e0'),
            f"\r\n {text}",
            text[: len(text) // 2],
            text + "{}",
            text + "]",
            text + ", 1",
            f"[{text}]",
            "\ufeff" + text,
            text.replace('"schema_version": 1', '"schema_version": NaN'),
            "",
        ]
    )


def corrupt_document(document: dict, rng: random.Random) -> str:
    return (
        to_pretty_json(mutate_value(document, rng))
        if rng.random() < 0.8
        else mutate_formatting(document, rng)
    )
