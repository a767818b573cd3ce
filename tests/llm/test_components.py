import random

from tests.llm.corpus import compute_component_ids
from tests.support import create_df
from ticketlens.llm.components import connected_components
from ticketlens.llm.tables import replicate_rows


def test_connected_components_handles_chains_hubs_self_loops_and_duplicate_edges(spark):
    rng = random.Random(0)
    chain = rng.sample(range(100), 100)
    random_edges = [
        (rng.randrange(300, 400), rng.randrange(300, 400)) for _ in range(60)
    ]
    hub_edges = [(299, leaf) for leaf in range(200, 260)]
    edges = [*zip(chain, chain[1:]), *random_edges, *hub_edges, *hub_edges, (500, 500)]
    component_ids = compute_component_ids(range(501), edges)
    result_df = connected_components(create_df(spark, "node long, other long", edges))
    assert dict(result_df.collect()) == {
        node: root for node, root in component_ids.items() if node != root
    }


def test_replicate_rows_supports_zero_and_large_counts(spark):
    df = replicate_rows(
        create_df(spark, "times long", [(0,), (2,), (25_001,)]), "times"
    )
    assert (
        df.count()
        == df.filter("repeat BETWEEN 0 AND times - 1").distinct().count()
        == 25_003
    )
