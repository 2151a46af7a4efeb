"""Each query with reference SQL gives the same rows as the SQL, run by DuckDB at sf0.01."""

import pytest

from tests.frames import diff, duck, duck_rows, spark_rows
from vaultscope.plans import harvests, pricing, registry, streams, yields
from vaultscope.plans.reference import reference_names, reference_sql

QUERIES = {
    "registry_vaults": registry.registry_vaults,
    "registry_settings": registry.registry_settings,
    "strategy_lifecycle": registry.strategy_lifecycle,
    "harvest_history": registry.harvest_history,
    "label_transactions": registry.label_transactions,
    "backfill_versions": registry.backfill_versions,
    "dependent_tokens": pricing.dependent_tokens,
    "classify_tokens": pricing.classify_tokens,
    "oracle_prices": pricing.oracle_prices,
    "router_prices": pricing.router_prices,
    "price_at_blocks": pricing.price_at_blocks,
    "harvest_candidates": harvests.harvest_candidates,
    "management_fees": harvests.management_fees,
    "match_fee_transfers": harvests.match_fee_transfers,
    "annualized_return": yields.annualized_return,
    "pool_fee_yield": yields.pool_fee_yield,
    "vault_fees": yields.vault_fees,
    "stream_transfers": streams.stream_transfers,
    "stream_confirmed_transfers": streams.stream_confirmed_transfers,
    "stream_registry": streams.stream_registry,
    "stream_strategies": streams.stream_strategies,
    "price_gaps": pricing.price_gaps,
}


@pytest.fixture(scope="module")
def con(sf001):
    return duck(sf001)


@pytest.mark.parametrize("name", sorted(set(reference_names()) & set(QUERIES)))
def test_query_matches_reference_sql(spark, sf001, con, name):
    df = QUERIES[name](spark, sf001)
    cols = df.columns
    got = spark_rows(df, cols)
    want = duck_rows(con, reference_sql(name), cols)
    assert len(got) == len(want), diff(got, want)
    assert got == want, diff(got, want)
