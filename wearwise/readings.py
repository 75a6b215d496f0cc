"""Column definitions, valid ranges and table contracts for machine readings."""

from collections.abc import Mapping
from dataclasses import dataclass, field, replace
from typing import NamedTuple


class Field(NamedTuple):
    """A table column and its header in the source CSV file."""

    name: str
    sql_type: str
    header: str


class Range(NamedTuple):
    """An interval with inclusive bounds."""

    low: float
    high: float

    def holds(self, expr: str) -> str:
        """Return a SQL predicate: true if in range, false if out of range or NaN, null if null."""
        low, high = (
            f"{bound!r}D" if isinstance(bound, float) else str(bound) for bound in self
        )
        return f"({expr} >= {low} AND {expr} <= {high})"


class Measure(NamedTuple):
    """A sensor value with valid ranges for source data (guardrail) and scoring (envelope)."""

    name: str
    short_name: str
    unit: str
    guardrail: Range
    envelope: Range


# The columns of a snapshot, in file order.
SOURCE_FIELDS = (
    Field("udi", "bigint", "UDI"),
    Field("product_id", "string", "Product ID"),
    Field("product_type", "string", "Type"),
    Field("air_temperature_k", "double", "Air temperature [K]"),
    Field("process_temperature_k", "double", "Process temperature [K]"),
    Field("rotational_speed_rpm", "bigint", "Rotational speed [rpm]"),
    Field("torque_nm", "double", "Torque [Nm]"),
    Field("tool_wear_min", "bigint", "Tool wear [min]"),
    Field("machine_failure", "int", "Machine failure"),
    Field("twf", "int", "TWF"),
    Field("hdf", "int", "HDF"),
    Field("pwf", "int", "PWF"),
    Field("osf", "int", "OSF"),
    Field("rnf", "int", "RNF"),
)

# Unit, guardrail and pinned scoring envelope of each measure.
MEASURES = (
    Measure("air_temperature_k", "air", "K", Range(295, 305), Range(295.3, 304.5)),
    Measure(
        "process_temperature_k", "process", "K", Range(305, 315), Range(305.7, 313.8)
    ),
    Measure(
        "rotational_speed_rpm", "speed", "rpm", Range(1000, 3000), Range(1168, 2886)
    ),
    Measure("torque_nm", "torque", "Nm", Range(0, 80), Range(3.8, 76.6)),
    Measure("tool_wear_min", "wear", "min", Range(0, 260), Range(0, 253)),
)

TYPE = "product_type"
TYPES = ("L", "M", "H")
LABEL = "machine_failure"
IDENTIFIERS = ("udi", "product_id")
FAILURE_MODES = ("twf", "hdf", "pwf", "osf", "rnf")
PRODUCT_ID_PATTERN = r"\A[LMH][0-9]{5}\z"

MEASURE_NAMES = tuple(measure.name for measure in MEASURES)
FEATURES = (TYPE, *MEASURE_NAMES)
MODELLING_COLUMNS = (*FEATURES, LABEL)
SOURCE_COLUMNS = tuple(column.name for column in SOURCE_FIELDS)
LEAKAGE_COLUMNS = (*IDENTIFIERS, *FAILURE_MODES)
HEADERS = {column.name: column.header for column in SOURCE_FIELDS}
SQL_TYPES = {column.name: column.sql_type for column in SOURCE_FIELDS}

KNOWN_TYPE = f"{TYPE} IN {TYPES}"
KNOWN_LABEL = f"{LABEL} IN (0, 1)"
WITHIN_GUARDRAILS = " AND ".join(m.guardrail.holds(m.name) for m in MEASURES)
# Predicate for rows that are valid for training and evaluation.
USABLE = f"{KNOWN_TYPE} AND {KNOWN_LABEL} AND {WITHIN_GUARDRAILS}"
# The label derived from the failure mode flags.
IMPLIED_LABEL = f"greatest({', '.join(FAILURE_MODES)})"


@dataclass(frozen=True)
class TableContract:
    """The schema and validation rules for a labelled table.

    ``row_rules`` maps each rule name to a SQL predicate that is true for rows that violate it.
    """

    fields: tuple[Field, ...]
    features: tuple[str, ...]
    label: str
    category: str
    categories: tuple[str, ...]
    ranges: Mapping[str, Range]
    flags: tuple[str, ...] = ()
    identifiers: tuple[str, ...] = ()
    row_rules: Mapping[str, str] = field(default_factory=dict)

    @property
    def columns(self) -> tuple[str, ...]:
        return tuple(column.name for column in self.fields)

    @property
    def binary_columns(self) -> tuple[str, ...]:
        return (self.label, *self.flags)


PARTITION_CONTRACT = TableContract(
    fields=tuple(
        column for column in SOURCE_FIELDS if column.name in MODELLING_COLUMNS
    ),
    features=FEATURES,
    label=LABEL,
    category=TYPE,
    categories=TYPES,
    ranges={measure.name: measure.guardrail for measure in MEASURES},
)

SOURCE_CONTRACT = replace(
    PARTITION_CONTRACT,
    fields=SOURCE_FIELDS,
    flags=FAILURE_MODES,
    identifiers=IDENTIFIERS,
    row_rules={
        "udi_not_positive": "udi <= 0",
        "product_id_format": f"NOT coalesce(product_id RLIKE r'{PRODUCT_ID_PATTERN}', false)",
        "type_prefix": f"{TYPE} != substring(product_id, 1, 1)",
    },
)
