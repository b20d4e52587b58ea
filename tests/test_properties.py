"""Properties of the order-dependent folds against a plain sequential model. Rows are made up."""

from decimal import Decimal

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from parlor.operators import giftcards as G
from tests.builders import money, request, tables

amounts = st.lists(st.tuples(st.integers(0, 3), st.integers(-2, 60)), min_size=1, max_size=25)


def sequential(balances: dict, reqs: list) -> list:
    state = {k: [Decimal(v), "ACTIVE"] for k, v in balances.items()}
    out = []
    for card, amount in reqs:
        a = Decimal(amount)
        if a <= 0:
            out.append((False, "INVALID_AMOUNT"))
        elif card not in state:
            out.append((False, "NOT_FOUND"))
        elif state[card][1] != "ACTIVE":
            out.append((False, "NOT_ACTIVE"))
        elif a > state[card][0]:
            out.append((False, "INSUFFICIENT_BALANCE"))
        else:
            state[card][0] -= a
            if state[card][0] == 0:
                state[card][1] = "USED"
            out.append((True, None))
    return out


@settings(max_examples=12, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(amounts)
def test_redemption_matches_sequential_model(spark, reqs):
    balances = {"c0": 100, "c1": 30, "c2": 0}
    cards = [{"id": k, "code": f"GC-{k}", "remaining_balance": money(v), "status": "ACTIVE"}
             for k, v in balances.items()]
    api = [request("redeem_gift_card", {"amount": a}, f"c{c}", at=f"2025-01-20T09:{i // 60:02d}:{i % 60:02d}")
           for i, (c, a) in enumerate(reqs)]
    t = tables(spark, gift_cards=cards, api_requests=api)
    got = [(r.accepted, r.reason) for r in G.redeem_gift_cards(t).result.orderBy("request_id").collect()]
    want = sequential(balances, [(f"c{c}", a) for c, a in reqs])
    assert got == want
