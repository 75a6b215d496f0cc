"""Synthetic request bodies covering validation edge cases."""

import math
import random
from datetime import UTC, datetime, timedelta

from tests.plain.requests import ENVELOPE

START = datetime(2025, 3, 1, tzinfo=UTC)
_VALID_LITERALS = dict(
    zip(("type", *ENVELOPE), ('"M"', "300.0", "310.0", "1500", "40.0", "100"))
)
_EDGE_CASE_LITERALS = (
    *(
        "0",
        "-0",
        "-0.0",
        "-1",
        "1500.0",
        "15e2",
        "1E+2",
        "1e400",
        "-1e400",
        "1e-400",
        "5e-324",
        "300",
        "300.0" + "0" * 60,
    ),
    *(str(2**63 - 1), str(2**63), "1" + "0" * 309, "-" + "9" * 30, "7" * 5000),
    *("01", "+1", "1.", ".5", "1e", "1d", "NaN", "-Infinity", "١", "'L'", "True", ""),
    *(
        "true",
        "null",
        '"300"',
        '"NaN"',
        '"l"',
        '"L "',
        '"\\u004c"',
        '""',
        '"H"',
        '"a\tb"',
        '"\\ud800"',
        '"\\x"',
    ),
    *(
        "[]",
        "[1]",
        "{}",
        '{"a": 1, "a": 1}',
        '[{"type": "L"}]',
        '"1, \\"torque_nm\\": 2"',
    ),
)


def make_request_body(**literals: str | None) -> str:
    """Build a body from valid defaults and JSON literal overrides. Pass None to omit a field."""
    return (
        "{"
        + ", ".join(
            f'"{key}": {text}'
            for key, text in (_VALID_LITERALS | literals).items()
            if text is not None
        )
        + "}"
    )


def make_request(request_id: int, text: str | None, hours: float = 0) -> dict:
    return {
        "request_id": request_id,
        "received_at": START + timedelta(hours=hours),
        "request_body": text,
    }


def tables(rng: random.Random) -> dict[str, list[dict]]:
    valid_body = make_request_body()
    bodies = [
        make_request_body(**{key: text})
        for key in _VALID_LITERALS
        for text in (*_EDGE_CASE_LITERALS, None)
    ]
    for key, (low, high, _) in ENVELOPE.items():
        out_of_range = (
            (low - 1, high + 1)
            if isinstance(low, int)
            else (math.nextafter(low, 0), math.nextafter(high, 999))
        )
        bodies += [
            make_request_body(**{key: repr(value)})
            for value in (low, high, *out_of_range)
        ]
    bodies += [
        *(
            None,
            "",
            " ",
            "null",
            "7",
            '"text"',
            "{}",
            f"[{valid_body}]",
            valid_body + valid_body,
            valid_body + " x",
            valid_body[:-1],
            "\ufeff" + valid_body,
        ),
        *(
            f"\r\n\t{valid_body}\n",
            "\f" + valid_body,
            valid_body[:-1] + ",}",
            valid_body.replace(" ", "\u00a0"),
            valid_body.replace("type", "\\u0074ype"),
        ),
        *(
            valid_body.ljust(16384),
            valid_body.ljust(16385),
            make_request_body(note='"' + "ü" * 8200 + '"'),
            "[" * 16000,
            "[" * 900 + "]" * 900,
        ),
        *(
            valid_body.replace("torque_nm", "type"),
            valid_body.replace("type", "subtype"),
            make_request_body(**{"\\u0074ype": '"M"'}),
        ),
        *(
            make_request_body(**{"": "1", "a.b": "2", "確認": "3"}),
            '{"a": 1, "a": 2',
            make_request_body(torque_nm="1", tool_wear_min="900"),
        ),
        *(make_request_body(torque_nm=str(torque)) for torque in range(5, 76, 2)),
    ]
    rows = [
        make_request(request_id, text, rng.uniform(0, 100))
        for request_id, text in enumerate(bodies)
    ]
    return {"predict_requests": rows + rng.sample(rows, 40) + rows[-1:] * 200}
