"""Parse, validate and score raw requests with transformations shared by batch and streaming."""

from pyspark.sql import DataFrame

from wearwise.functions.request_json import with_json_literals
from wearwise.functions.sql import (
    all_matching_labels,
    with_pushdown_barrier,
    explode_structs,
    first_matching_label,
    is_in,
    literal,
    matches_fully,
    to_named_columns,
    named_struct,
)
from wearwise.models.bundle import ScoringModel
from wearwise.readings import (
    FEATURES,
    MEASURE_NAMES,
    MEASURES,
    SQL_TYPES,
    TYPE,
    TYPES,
    Measure,
)

MAX_BODY_BYTES = 16_384
REQUEST_FIELDS = ("type", *MEASURE_NAMES)
WITHIN_ENVELOPE = "within_reference_envelope"
OUTSIDE_ENVELOPE = "outside_reference_envelope"
IS_ACCEPTED = "outcome = 'accepted'"

_FIELD_LITERALS = {
    name: f"literals[{index}]" for index, name in enumerate(REQUEST_FIELDS)
}


def _field_errors_sql() -> dict[str, str]:
    """Build a SQL expression per field that returns its first validation error."""
    type_literal = _FIELD_LITERALS["type"]
    rules = {
        "type": {
            "wrong_type": f"""NOT startswith({type_literal}, '"')""",
            "bad_category": "NOT "
            + is_in(type_literal, [f'"{name}"' for name in TYPES]),
        }
    }
    for name, _, unit, *_ in MEASURES:
        if SQL_TYPES[name] == "double":
            rules[name] = {
                "wrong_type": f"{name} IS NULL",
                "not_finite": f"abs({name}) = double('inf')",
            }
        else:
            rules[name] = {
                "wrong_type": "NOT "
                + matches_fully(_FIELD_LITERALS[name], "-?+[0-9]++")
            }
        rules[name]["too_small"] = f"{name} <= 0" if unit == "K" else f"{name} < 0"
    return {
        name: first_matching_label(
            {"missing": f"{_FIELD_LITERALS[name]} IS NULL", **cases}
        )
        for name, cases in rules.items()
    }


def _validate_fields(requests: DataFrame) -> DataFrame:
    """Add each measure as a double, and ``errors`` with one entry per request field."""
    with_literals = with_json_literals(
        requests, "request_body", REQUEST_FIELDS, MAX_BODY_BYTES
    )
    measure_casts = {
        name: f"try_cast({_FIELD_LITERALS[name]} AS double)" for name in MEASURE_NAMES
    }
    errors = (
        f"if(fault IS NULL, array({', '.join(_field_errors_sql().values())}), NULL)"
    )
    return with_pushdown_barrier(
        with_literals.select("*", *to_named_columns(**measure_casts)), errors=errors
    )


def parse(requests: DataFrame) -> DataFrame:
    """Parse ``request_body``, replacing it with ``outcome``, six features and ``outside_fields``.

    The features are null unless the request is accepted. An integer that overflows 64 bits is
    valid, but becomes null and its field is flagged as outside the envelope.
    """
    passthrough_columns = [
        column for column in requests.columns if column != "request_body"
    ]
    is_valid = "size(extra_keys) = 0 AND concat_ws('', errors) = ''"
    validated = with_pushdown_barrier(
        _validate_fields(requests),
        outcome=f"coalesce(fault, if({is_valid}, 'accepted', 'invalid'))",
    )
    values = {TYPE: f"""btrim({_FIELD_LITERALS["type"]}, '"')"""} | {
        name: (
            name
            if SQL_TYPES[name] == "double"
            else f"try_cast({_FIELD_LITERALS[name]} AS bigint)"
        )
        for name in MEASURE_NAMES
    }
    outside_envelope = {
        m.name: f"{IS_ACCEPTED} AND NOT {m.envelope.holds(m.name)}" for m in MEASURES
    }
    features = {
        name: f"if({IS_ACCEPTED}, {value}, NULL)" for name, value in values.items()
    }
    return validated.select(
        *passthrough_columns,
        "outcome",
        *to_named_columns(
            **features, outside_fields=all_matching_labels(outside_envelope)
        ),
    )


def find_field_errors(requests: DataFrame) -> DataFrame:
    """Return the field errors of each well-formed request. Field values are never included."""
    field_errors = f"arrays_zip({literal(REQUEST_FIELDS)}, errors)"
    extra_key_errors = "arrays_zip(extra_keys, array_repeat('extra', size(extra_keys)))"
    error_schema = "array<struct<field_name: string, error_kind: string>>"
    return (
        _validate_fields(requests)
        .selectExpr(
            "request_id",
            f"inline(CAST({field_errors} AS {error_schema}) || CAST({extra_key_errors} AS {error_schema}))",
        )
        .filter("error_kind IS NOT NULL")
        .distinct()
    )


def _warning_sql(measure: Measure) -> str:
    low, high = measure.envelope
    return literal(
        f"No score is given: the model was trained on {measure.name} "
        f"from {low} to {high} {measure.unit} only."
    )


_WARNING_TEXTS = ", ".join(
    f"{literal(measure.name)}, {_warning_sql(measure)}" for measure in MEASURES
)
# One warning for each entry in a request's ``outside_fields``.
WARNINGS = f"transform(outside_fields, name -> map({_WARNING_TEXTS})[name])"


def explode_envelope_warnings(parsed: DataFrame) -> DataFrame:
    """Return one warning row for each field of an accepted request that is outside the envelope."""
    warnings = (
        named_struct(
            field_name=literal(measure.name),
            side=f"if({measure.name} < {literal(measure.envelope.low)}, 'below', 'above')",
            envelope_min=literal(float(measure.envelope.low)),
            envelope_max=literal(float(measure.envelope.high)),
            unit=literal(measure.unit),
            warning=_warning_sql(measure),
        )
        for measure in MEASURES
    )
    return (
        parsed.filter("size(outside_fields) > 0")
        .select("request_id", "outside_fields", *MEASURE_NAMES)
        .distinct()
        .select("request_id", "outside_fields", explode_structs(warnings))
        .filter("array_contains(outside_fields, field_name)")
        .drop("outside_fields")
    )


def filter_rejected(parsed: DataFrame) -> DataFrame:
    """Return the rejected requests with their rejection ``reason``."""
    rejected = parsed.filter(f"NOT {IS_ACCEPTED}").drop(*FEATURES, "outside_fields")
    return rejected.withColumnRenamed("outcome", "reason")


def decide(parsed: DataFrame, model: ScoringModel) -> DataFrame:
    """Return a prediction or an abstention for each accepted request.

    Only requests within the envelope are scored. The others get a null score and prediction, and
    one warning per out-of-range field.
    """
    accepted = parsed.filter(IS_ACCEPTED).selectExpr(
        "*", "size(outside_fields) = 0 AS decision_applicable"
    )
    scored = model.score(accepted.filter("decision_applicable"))
    combined = scored.unionByName(
        accepted.filter("NOT decision_applicable"), allowMissingColumns=True
    )
    decision_columns = to_named_columns(
        domain_status=first_matching_label(
            {WITHIN_ENVELOPE: "decision_applicable"}, OUTSIDE_ENVELOPE
        ),
        warnings=WARNINGS,
        run_id=literal(model.run_id),
        threshold=literal(model.threshold),
        risk_score="p_failure",
        predicted_failure=f"p_failure >= {literal(model.threshold)}",
    )
    return combined.select(
        *accepted.drop("outcome", *FEATURES).columns, *decision_columns
    )


def union_outcomes(
    decisions: DataFrame, rejected: DataFrame, model: ScoringModel
) -> DataFrame:
    """Union the results of ``decide`` and ``filter_rejected``, with one row per request."""
    rejection_exprs = {
        "outcome": "'rejected'",
        "outside_fields": "array()",
        "decision_applicable": "false",
        "run_id": literal(model.run_id),
        "threshold": literal(model.threshold),
        "risk_score": "NULL",
        "predicted_failure": "NULL",
    }
    accepted = decisions.withColumnRenamed("domain_status", "outcome").select(
        "request_id", *rejection_exprs
    )
    return accepted.union(
        rejected.select("request_id", *to_named_columns(**rejection_exprs))
    )


def compute_training_envelope(training: DataFrame) -> DataFrame:
    """Compare each measure's min and max in the training data with the pinned envelope."""

    def envelope_stats_sql(measure: Measure) -> str:
        low, high = (literal(float(bound)) for bound in measure.envelope)
        return named_struct(
            feature=literal(measure.name),
            pinned_min=low,
            pinned_max=high,
            training_min=f"double(min({measure.name}))",
            training_max=f"double(max({measure.name}))",
            rows_outside=f"count_if(NOT {measure.envelope.holds(measure.name)})",
            pins_match=f"min({measure.name}) <=> {low} AND max({measure.name}) <=> {high}",
            row_count="count(*)",
        )

    stats = training.agg(
        *to_named_columns(
            **{
                f"of_{measure.name}": envelope_stats_sql(measure)
                for measure in MEASURES
            }
        )
    )
    return stats.select(explode_structs(stats.columns))
