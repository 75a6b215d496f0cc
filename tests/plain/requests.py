import json
import math
from decimal import Decimal

from tests.plain.documents import refuse

# Supported scoring range for each measurement, as (min, max, unit).
ENVELOPE = {
    "air_temperature_k": (295.3, 304.5, "K"),
    "process_temperature_k": (305.7, 313.8, "K"),
    "rotational_speed_rpm": (1168, 2886, "rpm"),
    "torque_nm": (3.8, 76.6, "Nm"),
    "tool_wear_min": (0, 253, "min"),
}
INTEGER_FIELDS = ("rotational_speed_rpm", "tool_wear_min")


def _get_field_error(name: str, fields: dict) -> str | None:
    if name != "type" and name not in ENVELOPE:
        return "extra"
    if name not in fields:
        return "missing"
    value = fields[name]
    if not isinstance(
        value,
        (
            str
            if name == "type"
            else Decimal if name in INTEGER_FIELDS else Decimal | float
        ),
    ):
        return "wrong_type"
    if name == "type":
        return None if value in ("L", "M", "H") else "bad_category"
    if name not in INTEGER_FIELDS and math.isinf(float(value)):
        return "not_finite"
    return "too_small" if value < 0 or value == 0 and "temperature" in name else None


class ValidatedRequest:
    """Validation result for a request body. Integers parse as ``Decimal`` to allow any length."""

    def __init__(self, body: str | None) -> None:
        self.fields = {}
        self.errors = {}
        self._repeats = False
        self.outcome = self._judge(body)

    def _object(self, pairs: list) -> dict:
        self._repeats |= len({key for key, _ in pairs}) != len(pairs)
        return dict(pairs)

    def _judge(self, body: str | None) -> str:
        if body is not None and len(body.encode()) > 16384:
            return "too_large"
        try:
            payload = json.loads(
                body,
                parse_int=Decimal,
                parse_constant=refuse,
                object_pairs_hook=self._object,
            )
        except (TypeError, ValueError, RecursionError):
            return "malformed"
        if self._repeats:
            return "duplicate_key"
        if not isinstance(payload, dict):
            return "invalid"
        self.errors = {
            name: error
            for name in {"type", *ENVELOPE, *payload}
            if (error := _get_field_error(name, payload))
        }
        self.fields = {} if self.errors else payload
        return "invalid" if self.errors else "accepted"

    def value(self, name: str):
        value = self.fields.get(name)
        if value is None or name == "type":
            return value
        return (
            float(value)
            if name not in INTEGER_FIELDS
            else int(value) if value < 2**63 else None
        )

    @property
    def outside(self) -> dict[str, str]:
        return {
            name: "below" if float(self.fields[name]) < low else "above"
            for name, (low, high, _) in ENVELOPE.items()
            if self.fields and not low <= float(self.fields[name]) <= high
        }

    @property
    def fate(self) -> str:
        return (
            "rejected"
            if self.outcome != "accepted"
            else "abstained" if self.outside else "within_envelope"
        )


def validate_requests(rows: list[dict]) -> dict[int, ValidatedRequest]:
    return {row["request_id"]: ValidatedRequest(row["request_body"]) for row in rows}
