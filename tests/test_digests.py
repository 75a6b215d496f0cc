import pytest

from tests.plain.documents import sha256
from wearwise.functions.digests import fingerprint


@pytest.mark.parametrize("where", ["true", "id % 3 = 0", "id = 7", "false"])
def test_fingerprint_uses_exact_sums_of_row_hashes(spark, where):
    df = spark.range(5000)
    hash_exprs = (f"xxhash64({salt}, false, id)" for salt in (1, 2))
    hashes = df.filter(where).selectExpr(*hash_exprs).collect()
    first_sum, second_sum = (sum(row[i] for row in hashes) for i in (0, 1))
    actual = df.selectExpr(fingerprint(["id"], where)).first()[0]
    assert actual == sha256(f"id:{len(hashes)}:{first_sum}:{second_sum}")


def test_fingerprint_avoids_decimals_in_partial_aggregation(spark, plan_of):
    plan = plan_of(spark.range(10).selectExpr(f"{fingerprint(['id'])} AS digest"))
    partial_sum_lines = [line for line in plan.splitlines() if "partial_sum" in line]
    assert partial_sum_lines and not any(
        "decimal" in line for line in partial_sum_lines
    )
