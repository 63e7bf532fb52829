"""A retried task receives the same rows, but possibly in a different order."""

import random

from millrace.operators.graphs.reach import contract_pointers
from millrace.session import temporary_settings
from millrace.sizing import EDGES_PER_TASK
from tests.support import make_df, collect_rows


def test_contract_pointers_is_independent_of_input_order(spark):
    chain = [(n, n + 1) for n in range(40)]
    orderings = chain, random.Random(0).sample(chain, len(chain))
    with temporary_settings(spark, {EDGES_PER_TASK.setting: 4}):
        first, second = (
            collect_rows(
                contract_pointers(make_df(spark, "node long, parent long", edges))
            )
            for edges in orderings
        )
    assert first == second
    assert first[:5] == [(n, 0) for n in range(1, 6)]
